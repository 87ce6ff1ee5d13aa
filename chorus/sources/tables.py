"""Declared schemas of the stored tables and readers that apply them.

Reading with a declared schema skips inference, fails fast on a table whose
columns changed type, and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chorus.config import join_path
from chorus.functions.json_text import whole_value

COMMENTS = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("forum", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("edited_at", T.TimestampType()),
    T.StructField("votescore", T.LongType()),
    T.StructField("body", T.StringType()),
])

COMMENT_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("comment_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("forum", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("votescore", T.LongType()),
    T.StructField("body", T.StringType()),
])

SEARCH_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("query", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("json", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("valence", T.IntegerType()),
])

LABELED_SENTENCES = T.StructType([
    T.StructField("sentence_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.IntegerType()),
])

TOPIC_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("job", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("min_votes", T.LongType()),
    T.StructField("max_rows", T.LongType()),
    T.StructField("order_by", T.StringType()),
])

TREE_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("vector", T.ArrayType(T.DoubleType())),
])

TREE_UNITS = T.StructType([
    T.StructField("unit", T.StringType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
])

COMMENT_TREES = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("trees", T.ArrayType(T.ArrayType(T.IntegerType()))),
])

SCHEMAS: dict[str, T.StructType] = {
    "comments": COMMENTS,
    "comment_updates": COMMENT_UPDATES,
    "search_responses": SEARCH_RESPONSES,
    "lexicon": LEXICON,
    "labeled_sentences": LABELED_SENTENCES,
    "topic_requests": TOPIC_REQUESTS,
    "tree_words": TREE_WORDS,
    "tree_units": TREE_UNITS,
    "comment_trees": COMMENT_TREES,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table: ``<tables_dir>/<name>.parquet``."""
    return join_path(tables_dir, f"{name}.parquet")


def spread_scan(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan with fewer splits than the session has cores over all cores.

    A table stored as one large row group is read by one task, and all text
    work pipelined into the scan inherits that one task.  Such a scan is
    repartitioned round-robin to the default parallelism; a scan of many
    files or row groups, as on a cluster, already has the splits and is
    returned unchanged, so no shuffle is added there.  Jobs call it on tables
    as read, before the text work of a whole collection; counting the splits
    of a plan that already shuffles would run it.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(table_path(tables_dir, name))


def escaped_path(path: str) -> str:
    """``path`` with the characters that file patterns give a meaning to taken literally."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def _json_value(record: Column, field: T.StructField) -> Column:
    """One field of a parsed record in its declared type; a value of another type fails the job."""
    value = F.try_variant_get(record, f"$.{field.name}", "variant")
    found = F.schema_of_variant(value)
    is_time = isinstance(field.dataType, T.TimestampType)
    wanted = "STRING" if is_time else {"bigint": "BIGINT", "string": "STRING"}[field.dataType.simpleString()]
    text = F.variant_get(value, "$", "string")
    if is_time:
        # A time without a zone is in UTC whatever the session's zone.
        has_zone = text.rlike(r"(?:Z|UTC|[+-]\d{2}:?\d{2})$") | ~text.contains(":")
        read = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z"))).cast("timestamp")
    else:
        read = F.variant_get(value, "$", field.dataType.simpleString())
    wrong = F.raise_error(F.concat(F.lit(f"{field.name} should be {wanted} and is "), found)).cast(field.dataType)
    return F.when(value.isNull() | F.is_variant_null(value), F.lit(None)).when(found == wanted, read).otherwise(wrong)


def scan_comments(spark: SparkSession, path: str, fmt: str = "parquet",
                  columns: list[str] | None = None) -> DataFrame:
    """Read a comment collection from ``path`` and keep ``columns`` (all by default).

    ``path`` is a file or a folder, whatever its name, with files at any depth;
    ``fmt`` is 'parquet' or 'json', with one object per line.  Columns have
    their declared types and an absent one is null.  A line that isn't a JSON
    object, or a value of another type, fails the job when the row is read.
    """
    fields = [COMMENTS[c] for c in columns or COMMENTS.names]
    reader = spark.read.option("recursiveFileLookup", True)
    if fmt == "parquet":
        return reader.schema(T.StructType(fields)).parquet(escaped_path(path))
    if fmt != "json":
        raise ValueError(f"unknown format {fmt!r}: a collection is read from 'parquet' or 'json'")
    line = F.col("value")
    record = F.when(line.rlike(r"^[ \t\r]*\{"), whole_value(line))
    bad = F.raise_error(F.concat(F.lit("not a JSON object: "), F.substring(line, 1, 80)))
    parsed = reader.option("lineSep", "\n").text(escaped_path(path)) \
        .select(F.coalesce(record, bad.cast("string").cast("variant")).alias("record"))
    return parsed.select(*(_json_value(F.col("record"), f).alias(f.name) for f in fields))
