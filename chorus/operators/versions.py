"""Every version that each comment went through, from the snapshot and the change feed.

What a comment looks like after an update depends on all earlier ones, but only
on the last create or delete, edit and vote among them.  So the feed is cut
into blocks by time.  Within a block these last events run along in a window;
what earlier blocks contribute is one row for each comment and block.  However
many updates one comment gets, no task sees more of them than one block holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.config import new_output_dir
from chorus.operators import changes as C
from chorus.operators.joins import broadcast_if_small
from chorus.operators.search import id_range_blocks, with_id_block
from chorus.sources.sinks import write_result

EVENTS = ("life", "edit", "vote")
VERSION_COLUMNS = ["comment_id", "version", "valid_from", "valid_to", *C.COMMENT_COLUMNS[1:]]
GROUP = ["comment_id", "block"]


def _earlier_blocks(updates: DataFrame) -> DataFrame:
    """For each comment and block, the last events of all blocks before it."""
    before = Window.partitionBy("comment_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    folds = C.fold_updates(updates, GROUP)
    return folds.select(*GROUP, *(F.last(e, ignorenulls=True).over(before).alias(f"old_{e}") for e in EVENTS))


def _last_event(event: str, applies: Column, value: Column, rows) -> Column:
    return F.coalesce(F.last(F.when(applies, value), ignorenulls=True).over(rows), F.col(f"old_{event}"))


def version_starts(comments: DataFrame, updates: DataFrame, block_rows: int = 1_000_000) -> DataFrame:
    """The updates that took effect, each with the comment as it stood after it.

    ``updates`` holds updates that pass the row-level checks, in which repeated
    deliveries are dropped.  ``starts`` is false for deletes, which only end a
    version.
    """
    at = F.unix_micros("changed_at").alias("at")
    blocks = id_range_blocks(updates.select(at), "at", block_rows)
    placed = with_id_block(updates.withColumn("at", at), "at", blocks).drop("at")
    order = Window.partitionBy(*GROUP).orderBy("changed_at", "update_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    life, edit, vote = C.event_structs()
    kind = F.col("kind")
    is_life = kind.isin("create", "delete")
    running = placed.join(_earlier_blocks(placed), GROUP).select(
        *GROUP, "update_id", F.col("kind").alias("update_kind"), F.col("changed_at").alias("valid_from"),
        _last_event("life", is_life, life, order.rowsBetween(Window.unboundedPreceding, -1)).alias("life_before"),
        _last_event("life", is_life, life, so_far).alias("life"),
        _last_event("edit", kind == "edit", edit, so_far).alias("edit"),
        _last_event("vote", kind == "vote", vote, so_far).alias("vote"))
    touched = broadcast_if_small(placed.select("comment_id").distinct())
    snapshot = comments.join(touched, "comment_id", "left_semi")
    states = C.states(snapshot, running, [*GROUP[1:], "update_id", "update_kind", "valid_from", "life_before"])
    was_there = F.coalesce(F.col("life_before.kind") == "create", F.col("was_present"))
    is_delete = F.col("update_kind") == "delete"
    return states.where(F.when(is_delete, was_there).otherwise(F.col("present"))) \
        .select(*C.COMMENT_COLUMNS, "block", "update_id", "valid_from", (~is_delete).alias("starts"))


def comment_versions(comments: DataFrame, updates: DataFrame, block_rows: int = 1_000_000) -> DataFrame:
    """One row for each version of each comment, numbered from 1, with the period in which it was current.

    The state in ``comments`` is a comment's first version and has no
    ``valid_from``; a current version has no ``valid_to``.  ``updates`` is the
    feed as delivered.
    """
    spark = comments.sparkSession
    valid = write_result(C.drop_redeliveries(updates.where(C.row_reason().isNull())), new_output_dir(spark, "valid_updates"))
    effective = write_result(version_starts(comments, valid, block_rows), new_output_dir(spark, "version_starts"))
    # One row for each comment and block: where its versions are numbered from, and when the next block ends its last one.
    blocks = effective.groupBy(*GROUP).agg(F.count_if("starts").alias("n"), F.min("valid_from").alias("first"))
    by_block = Window.partitionBy("comment_id").orderBy("block")
    offsets = blocks.select(
        *GROUP, F.coalesce(F.sum("n").over(by_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.lead("first").over(by_block).alias("next_block_at"))
    ends = write_result(blocks.groupBy("comment_id").agg(F.min("first").alias("valid_to")), new_output_dir(spark, "first_changes"))
    first = comments.join(broadcast_if_small(ends), "comment_id", "left") \
        .withColumns({"version": F.lit(1), "valid_from": F.lit(None).cast("timestamp")})
    changed = broadcast_if_small(ends.select("comment_id"))
    stored = comments.select("comment_id").join(changed, "comment_id", "left_semi").withColumn("stored", F.lit(1))
    order = Window.partitionBy(*GROUP).orderBy("valid_from", "update_id")
    later = effective.join(offsets.join(stored, "comment_id", "left"), GROUP) \
        .withColumn("valid_to", F.coalesce(F.lead("valid_from").over(order), F.col("next_block_at"))) \
        .withColumn("version", (F.count_if("starts").over(order.rowsBetween(Window.unboundedPreceding, 0))
                                + F.col("earlier") + F.coalesce("stored", F.lit(0))).cast("int"))
    return first.select(*VERSION_COLUMNS).unionByName(later.where("starts").select(*VERSION_COLUMNS))
