"""Answering search requests from the comment collection, in the form in which a search service takes them.

A request such as ``q=body:stupid&rows=20&fl=id,body&wt=json&fq=votescore:[2 TO *]``
asks for the most relevant comments that hold a term.  Requests that ask the
same are ranked once, and all terms share one pass over the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.config import new_output_dir
from chorus.operators.counts import top_n_per_group
from chorus.operators.joins import broadcast_if_small
from chorus.operators.search import multi_term_relevance, top_of_buckets
from chorus.sources.sinks import write_result
from chorus.sources.tables import read_table

# Values that each parameter may have; all but fq are required.
FORMS = {
    "q": r"^body:([\p{L}\p{N}]+)\z",
    "rows": r"^([0-9]{1,9})\z",
    "fl": r"^((?:id|body|votescore)(?:,(?:id|body|votescore))*)\z",
    "wt": r"^(json)\z",
    "fq": r"^votescore:\[(-?[0-9]{1,18}) TO \*\]\z",
}


def parse_requests(requests: DataFrame, query: Column) -> DataFrame:
    """``requests`` of the known form with ``term``, ``low`` (NULL without a filter), ``rows`` and ``fields``.

    A request with an unknown, repeated, missing or malformed parameter, or
    whose term isn't one run of letters and digits, is left out.
    """
    parameters = F.split(query, "&")

    def values(name: str) -> Column:
        return F.filter(parameters, lambda p: F.startswith(p, F.lit(f"{name}=")))

    def value(name: str) -> Column:
        text = F.expr(f"substring(_{name}[0], {len(name) + 2})")
        return F.when(text.rlike(FORMS[name]), F.regexp_extract(text, FORMS[name], 1))

    split = requests.withColumn("_n", F.size(parameters)).withColumns({f"_{name}": values(name) for name in FORMS})
    once = [F.size(f"_{name}") == 1 for name in FORMS if name != "fq"]
    has_filter = F.size("_fq") == 1
    formed = split.where(F.col("_n") == F.lit(4) + F.size("_fq")).where(F.size("_fq") <= 1)
    for condition in once:
        formed = formed.where(condition)
    return formed.select(
        *requests.columns, F.lower(value("q")).alias("term"), has_filter.alias("is_filtered"),
        F.when(has_filter, value("fq").cast("long")).alias("low"), value("rows").cast("int").alias("rows"),
        F.split(value("fl"), ",").alias("fields"), value("wt").alias("_form")) \
        .where("term is not null and rows is not null and fields is not null and _form is not null") \
        .where(~F.col("is_filtered") | F.col("low").isNotNull()).drop("_form", "is_filtered")


def answer_requests(comments: DataFrame, requests: DataFrame) -> DataFrame:
    """Answers to the parsed ``requests``, whose key is ``response_id``.

    Returns ``(response_id, doc_pos, num_found, id, body, votescore)``, each of
    the last three null unless the request names it.  Only ids are ranked; the
    texts of those that are returned are read afterwards.
    """
    spark = comments.sparkSession
    requests = write_result(requests.withColumn("question", F.concat_ws(":", "term", "low")), new_output_dir(spark, "parsed_requests"))
    questions = requests.groupBy("question", "term", "low").agg(F.max("rows").alias("most"))
    cap = questions.agg(F.max("most")).first()[0] or 0
    relevant = multi_term_relevance(comments.select("comment_id", "votescore", "body"), questions.select("term").distinct())
    found = relevant.join(broadcast_if_small(questions), "term").where(F.col("low").isNull() | (F.col("votescore") >= F.col("low")))
    num_found = found.groupBy("question").agg(F.count("*").alias("num_found"))
    order = [F.desc("relevance"), F.asc("comment_id")]
    ranked = top_n_per_group(top_of_buckets(found.select("question", "comment_id", "relevance"), order, cap, groups=["question"]),
                             ["question"], order, cap, "place")
    ranked = write_result(ranked.join(broadcast_if_small(num_found), "question").select("question", "comment_id", "place", "num_found"),
                          new_output_dir(spark, "ranked_comments"))
    answers = ranked.join(broadcast_if_small(requests.select("response_id", "question", "rows", "fields")), "question") \
        .where(F.col("place") <= F.col("rows"))
    chosen = broadcast_if_small(ranked.select("comment_id").distinct())
    texts = comments.join(chosen, "comment_id", "left_semi").select("comment_id", "body", "votescore")

    def wanted(field: str, column: Column) -> Column:
        return F.when(F.array_contains("fields", field), column).alias(field)

    return answers.join(texts, "comment_id").select(
        "response_id", (F.col("place") - 1).cast("int").alias("doc_pos"), "num_found",
        wanted("id", F.col("comment_id").cast("string")), wanted("body", F.col("body")), wanted("votescore", F.col("votescore")))


def answer_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every saved search request from the collection itself; the saved replies play no part."""
    saved = read_table(spark, tables_dir, "search_responses").select("response_id", "query")
    return answer_requests(read_table(spark, tables_dir, "comments"), parse_requests(saved, F.col("query")))
