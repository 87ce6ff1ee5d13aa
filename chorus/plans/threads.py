"""Thread jobs: roots and depths, per-thread sentiment, reply/parent pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.config import new_output_dir
from chorus.operators import sentiment as S
from chorus.operators import threads as H
from chorus.sources.sinks import write_result
from chorus.sources.tables import read_table, spread_scan


def thread_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root comment and depth of every comment, following parent links."""
    return H.thread_roots(read_table(spark, tables_dir, "comments"))


def thread_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per thread root: comments in the thread, scored comments, mean score.

    The text is scored where it is read; only stored scores are joined with the
    threads, so that no task holds the means and the join at once.
    """
    comments = read_table(spark, tables_dir, "comments")
    roots = H.thread_roots(comments).where(F.col("root_id").isNotNull())
    scored = S.score_comments(spread_scan(comments), read_table(spark, tables_dir, "lexicon"))
    scores = write_result(scored, new_output_dir(spark, "thread_scores"))
    return roots.join(scores, "comment_id", "left").groupBy("root_id") \
        .agg(F.count("*").alias("n_comments"), *S.sentiment_summary())


def reply_sentiment_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scored reply with its scored parent's sentiment.

    The text is scored once; the stored scores are then joined with themselves.
    """
    comments = spread_scan(read_table(spark, tables_dir, "comments"))
    scored = S.score_comments(comments, read_table(spark, tables_dir, "lexicon"), keep=["parent_id"])
    scores = write_result(S.drop_unscored(scored), new_output_dir(spark, "reply_scores"))
    parents = scores.select(F.col("comment_id").alias("p_id"), F.col("sentiment").alias("parent_sentiment"))
    return scores.where(F.col("parent_id").isNotNull()) \
        .join(parents, F.col("parent_id") == F.col("p_id")) \
        .select("comment_id", "parent_id", "sentiment", "parent_sentiment")


