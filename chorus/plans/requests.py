"""The topic-request queue: validate every request and answer all of them in one plan.

Requests are validated in Spark; invalid ones go to a quarantine with a
reason.  The valid ones share one tokenising pass over the collection
(``multi_term_relevance``), one per-request ranking window and one scoring
of the distinct selected comments, so the cost does not grow with the number
of requests the way a loop of single jobs would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.config import join_path, new_output_dir, work_dir
from chorus.functions.text import normalized_term_col
from chorus.operators import sentiment as S
from chorus.operators import text as X
from chorus.operators.counts import top_n_per_group
from chorus.operators.joins import broadcast_if_small
from chorus.operators.search import multi_term_relevance, top_of_buckets
from chorus.sources.sinks import write_result
from chorus.sources.tables import read_table

JOB_DEFAULTS = {
    "sentiment": {"min_votes": 2, "max_rows": 100},
    "word_counts": {"min_votes": None, "max_rows": 10000},
}


def request_reason(term: Column) -> Column:
    """First failing check of a request, else NULL."""
    order = F.col("order_by")
    return (
        F.when(F.col("term").isNull(), F.lit("missing_term"))
        .when(term.isNull(), F.lit("invalid_term"))
        .when(F.col("max_rows").isNotNull() & (F.col("max_rows") < 1), F.lit("invalid_max_rows"))
        .when(order.isNotNull() & ~order.isin("relevance", "votescore"), F.lit("invalid_order_by"))
    )


def validate_requests(requests: DataFrame, job: str) -> DataFrame:
    """Requests of ``job`` with normalised settings and a ``reason`` (NULL when valid)."""
    defaults = JOB_DEFAULTS[job]
    term = normalized_term_col(F.col("term"))
    min_votes = F.coalesce(F.col("min_votes"), F.lit(defaults["min_votes"]).cast("long"))
    return requests.where(F.col("job") == job).select(
        "request_id", "term", "min_votes", "max_rows", "order_by",
        term.alias("norm_term"),
        min_votes.alias("use_min_votes"),
        F.coalesce(F.col("max_rows"), F.lit(defaults["max_rows"]).cast("long")).alias("use_rows"),
        F.coalesce(F.col("order_by"), F.lit("relevance")).alias("use_order"),
        request_reason(term).alias("reason"),
    )


def select_for_requests(comments: DataFrame, valid: DataFrame) -> DataFrame:
    """``(request_id, comment_id)`` of the comments each valid request keeps.

    A request's candidates are first ranked in many parts, each cut at the
    largest request cap, so one task ranks a bounded number of them; each
    request then keeps its own number of rows.
    """
    terms = valid.select(F.col("norm_term").alias("term")).distinct()
    rel = multi_term_relevance(comments, terms)
    reqs = broadcast_if_small(valid.select("request_id", F.col("norm_term").alias("term"),
                                           "use_min_votes", "use_rows", "use_order"))
    cands = rel.join(reqs, "term").where(
        F.col("use_min_votes").isNull() | (F.col("votescore") >= F.col("use_min_votes")))
    key = F.when(F.col("use_order") == "votescore", F.col("votescore").cast("double")) \
        .otherwise(F.col("relevance"))
    cap = valid.agg(F.max("use_rows")).first()[0] or 0
    order = [key.desc_nulls_last(), F.col("comment_id").asc()]
    ranked = top_n_per_group(top_of_buckets(cands, order, cap, groups=["request_id"]), ["request_id"], order, cap, "rn")
    return ranked.where(F.col("rn") <= F.col("use_rows")).select("request_id", "comment_id")


def _selected(spark: SparkSession, comments: DataFrame, valid: DataFrame) -> DataFrame:
    """``select_for_requests`` computed once and checkpointed to the work folder.

    The selection (one tokenising pass over the collection and the ranking)
    feeds a size check, the body lookup and the per-request join; without the
    checkpoint each of them would recompute it.  Its size is bounded by the
    sum of the request caps, not by the collection.
    """
    work_dir(spark)
    return select_for_requests(comments, valid).checkpoint()


def _bodies(comments: DataFrame, selected: DataFrame) -> DataFrame:
    ids = broadcast_if_small(selected.select("comment_id").distinct())
    return comments.join(ids, "comment_id", "left_semi").select("comment_id", "body")


def _quarantine(validated: DataFrame, path: str) -> None:
    validated.where(F.col("reason").isNotNull()).select("request_id", "term", "reason") \
        .write.mode("overwrite").parquet(path)


def topic_request_sentiment(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """``(request_id, avg_sentiment, n_scored)`` for every valid sentiment request.

    Invalid requests are written to ``<out>/quarantine``; results to
    ``<out>/result``, keyed by request_id.
    """
    base = out or new_output_dir(spark, "topic_request_sentiment")
    validated = validate_requests(read_table(spark, tables_dir, "topic_requests"), "sentiment")
    _quarantine(validated, join_path(base, "quarantine"))
    valid = validated.where(F.col("reason").isNull())
    comments = read_table(spark, tables_dir, "comments")
    selected = _selected(spark, comments, valid)
    scores = S.score_comments(_bodies(comments, selected), read_table(spark, tables_dir, "lexicon"))
    per_request = selected.join(scores, "comment_id").groupBy("request_id").agg(*S.sentiment_summary())
    result = valid.select("request_id").join(per_request, "request_id", "left").select(
        "request_id",
        F.coalesce("avg_sentiment", F.lit(0.0)).alias("avg_sentiment"),
        F.coalesce("n_scored", F.lit(0)).alias("n_scored"))
    return write_result(result, join_path(base, "result"))


def topic_request_word_counts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """``(request_id, word, n)`` for every valid word-count request.

    Each selected comment's words are counted once and the counts are summed
    per request, so a comment kept by several requests is split only once.
    """
    base = out or new_output_dir(spark, "topic_request_word_counts")
    validated = validate_requests(read_table(spark, tables_dir, "topic_requests"), "word_counts")
    _quarantine(validated, join_path(base, "quarantine"))
    valid = validated.where(F.col("reason").isNull())
    comments = read_table(spark, tables_dir, "comments")
    selected = _selected(spark, comments, valid)
    per_comment = X.split_words(_bodies(comments, selected)).groupBy("comment_id", "word") \
        .agg(F.count("*").alias("n"))
    counts = selected.join(per_comment, "comment_id").groupBy("request_id", "word") \
        .agg(F.sum("n").alias("n"))
    return write_result(counts, join_path(base, "result"))
