"""Clean a document collection and pack it for training.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)``,
works on everything the step before it kept, and returns the documents that
remain with the columns they came with; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm import packing, perplexity, quality, secrets, simhash
from chorus.llm.common import materialize, read_named
from chorus.llm.encoding import tokenizer_json
from chorus.llm.jobs import BYTE_TOKENIZER


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or have the wrong shape.

    Null and empty texts are too short.  Repeated rows are judged alike.
    """
    return quality.quality_rules(docs, docs.columns).where("kept").select("doc.*")


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that read unlike trusted text.

    Null and empty texts go.  Documents whose perplexity equals the threshold
    stay, and so does all other text if none is trusted.
    """
    labels = read_named(spark, tables_dir, "labels")
    return perplexity.judge_perplexity(docs, labels, docs.columns).where("kept").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Rows are numbered first, so of rows that repeat an id, or have none, one
    stays as well.  Null and empty texts are alike and count as one group.
    """
    rows = materialize(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "rows")
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle=3, radius=2)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets by a mark and bring the length up to date.

    No document goes.  A null text stays null and has no length.
    """
    return secrets.without_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what remains into sequences of 2048 tokens.

    Longer texts are cut; a null or empty text is the end mark alone.
    """
    return packing.pack_documents(docs, tokenizer_json(BYTE_TOKENIZER))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again before the next."""
    docs = read_named(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
