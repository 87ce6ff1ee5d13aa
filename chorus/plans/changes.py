"""Jobs that apply the change feed to the collection and keep scores current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.config import join_path, new_output_dir
from chorus.operators import changes as C
from chorus.operators import sentiment as S
from chorus.operators import versions
from chorus.operators.joins import broadcast_if_small
from chorus.sources.sinks import write_result
from chorus.sources.tables import read_table, spread_scan


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "comments"), read_table(spark, tables_dir, "comment_updates")


def folded_feed(updates: DataFrame) -> DataFrame:
    """The feed as one row per touched comment, stored so that every later step reads that instead."""
    valid = updates.where(C.row_reason().isNull())
    return write_result(C.fold_updates(valid), new_output_dir(updates.sparkSession, "folded_updates"))


def comment_update_rejects(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Change-feed rows that cannot be applied, once per update_id, with the first failing reason.

    The rejects are written to ``out`` (the quarantine) and returned.
    """
    comments, updates = _inputs(spark, tables_dir)
    bad = C.rejects(comments, updates, folded_feed(updates))
    return write_result(bad, out or new_output_dir(spark, "comment_update_quarantine"))


def merged_collection(comments: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(merged collection, rejects)`` for a snapshot and a change feed."""
    folded = folded_feed(updates)
    return C.merge_updates(comments, folded), C.rejects(comments, updates, folded)


def merge_comment_updates(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The collection after the change feed, written as a table.

    Writes ``<out>/quarantine`` and ``<out>/collection`` (overwriting, so a
    rerun on the same inputs leaves the same tables) and returns the
    collection.
    """
    base = out or new_output_dir(spark, "merge_comment_updates")
    comments, updates = _inputs(spark, tables_dir)
    merged, bad = merged_collection(comments, updates)
    write_result(bad, join_path(base, "quarantine"))
    return write_result(merged, join_path(base, "collection"))


def refresh_comment_scores(spark: SparkSession, tables_dir: str, scores_path: str | None = None,
                           out: str | None = None) -> DataFrame:
    """Bring a comment-scores table up to date with the change feed.

    ``scores_path`` holds ``comment_scores`` over the snapshot (it is built
    there when absent).  Only comments whose body changed or that were
    created are rescored; deleted comments and bodies that became NULL lose
    their row.  The refreshed table is written to ``out`` and returned.
    """
    base = out or new_output_dir(spark, "refresh_comment_scores")
    comments, updates = _inputs(spark, tables_dir)
    lexicon = read_table(spark, tables_dir, "lexicon")
    if scores_path is None:
        scores_path = join_path(base, "initial_scores")
        write_result(S.score_comments(spread_scan(comments), lexicon), scores_path)
    scores = spark.read.parquet(scores_path)
    changed = write_result(C.changed_bodies(comments, folded_feed(updates)), join_path(base, "changed_bodies"))
    rescored = S.score_comments(changed.select("comment_id", F.col("new_body").alias("body")), lexicon)
    stale = broadcast_if_small(changed.select("comment_id"))
    refreshed = scores.join(stale, "comment_id", "left_anti").unionByName(rescored)
    return write_result(refreshed, join_path(base, "scores"))


def edit_sentiment_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old and new score of every snapshot comment whose body the feed changed."""
    comments, updates = _inputs(spark, tables_dir)
    changed = write_result(C.changed_bodies(comments, folded_feed(updates)).where("was_present and present"),
                           new_output_dir(spark, "changed_bodies"))
    versions = changed.select("comment_id", F.lit(0).alias("version"), F.col("old_body").alias("body")) \
        .unionByName(changed.select("comment_id", F.lit(1).alias("version"), F.col("new_body").alias("body")))
    scores = S.score_comments(versions, read_table(spark, tables_dir, "lexicon"),
                              key=["comment_id", "version"])
    pivot = scores.groupBy("comment_id").agg(
        F.max(F.when(F.col("version") == 0, F.col("sentiment"))).alias("old_sentiment"),
        F.max(F.when(F.col("version") == 1, F.col("sentiment"))).alias("new_sentiment"))
    return changed.select("comment_id").join(pivot, "comment_id", "left") \
        .select("comment_id", "old_sentiment", "new_sentiment")


def comment_versions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The history of every comment: each version with its period, written as a table.

    The collection at any time is the rows whose period holds it.
    """
    comments, updates = _inputs(spark, tables_dir)
    return write_result(versions.comment_versions(comments, updates), out or new_output_dir(spark, "comment_versions"))
