"""Applying the change feed (creates, edits, votes, deletes) to the collection.

The feed may repeat a change (same ``update_id``) and deliver changes late;
changes to one comment apply in order of ``(changed_at, update_id)``.

The merge is a fold per comment, expressed as one aggregate: only the last
create-or-delete matters for existence, and only the edits and votes after it
(or after the snapshot, when there is none) change the comment.  ``max_by``
picks each of those, and Spark computes them with partial aggregation, so a
comment that receives a large share of the feed costs one partial row per
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.operators.joins import broadcast_if_small

KINDS = ("create", "edit", "delete", "vote")
COMMENT_COLUMNS = ["comment_id", "forum", "author", "parent_id", "created_at", "edited_at", "votescore", "body"]


def drop_redeliveries(updates: DataFrame) -> DataFrame:
    """One row per ``update_id``; repeated deliveries are exact copies."""
    return updates.dropDuplicates(["update_id"])


def row_reason() -> Column:
    """The first failing check that needs only the update row itself, else NULL."""
    kind = F.col("kind")
    return (
        F.when(F.col("comment_id").isNull(), F.lit("missing_comment_id"))
        .when(kind.isNull() | ~kind.isin(*KINDS), F.lit("unknown_kind"))
        .when((kind == "edit") & F.col("body").isNull(), F.lit("missing_body"))
        .when((kind == "vote") & F.col("votescore").isNull(), F.lit("missing_votescore"))
        .when((kind == "create") & F.col("forum").isNull(), F.lit("missing_forum"))
    )


def rejects(comments: DataFrame, updates: DataFrame, folded: DataFrame) -> DataFrame:
    """``(update_id, comment_id, kind, reason)``, once for each update that does not apply.

    ``folded`` is ``fold_updates`` of the updates that pass the row-level
    checks.  It tells which comments the feed touches, so only ids are compared
    with the collection, and a comment with much of the feed counts as one row.
    """
    touched = broadcast_if_small(folded.where(~F.col("created")).select("comment_id"))
    known = comments.select("comment_id").join(touched, "comment_id", "left_semi").distinct()
    unknown = touched.join(known, "comment_id", "left_anti")
    marked = updates.select("update_id", "comment_id", "kind", row_reason().alias("reason"))
    failed = marked.where(F.col("reason").isNotNull())
    lost = marked.where(F.col("reason").isNull()).join(unknown, "comment_id", "left_semi") \
        .withColumn("reason", F.lit("unknown_comment"))
    return drop_redeliveries(failed.unionByName(lost)).select("update_id", "comment_id", "kind", "reason")


def event_structs() -> tuple[Column, Column, Column]:
    """What is kept of a create or delete, of an edit and of a vote, each with its order key ``k``."""
    k = F.struct("changed_at", "update_id").alias("k")
    return (F.struct(k, "kind", "forum", "author", "parent_id", "votescore", "body", "changed_at"),
            F.struct(k, "body", "changed_at"), F.struct(k, "votescore"))


def fold_updates(updates: DataFrame, key: Sequence[str] = ("comment_id",)) -> DataFrame:
    """Per comment, the last create-or-delete and the last edit and vote.

    ``updates`` holds updates that pass the row-level checks; repeated
    deliveries change nothing.  Returns one row per ``key`` with structs
    ``life``, ``edit`` and ``vote`` (NULL when there is no such update), each
    carrying its order key ``k``, and whether the feed ever ``created`` it.
    """
    k = F.struct("changed_at", "update_id")
    kind = F.col("kind")
    life, edit, vote = event_structs()
    return updates.groupBy(*key).agg(
        F.max_by(life, F.when(kind.isin("create", "delete"), k)).alias("life"),
        F.max_by(edit, F.when(kind == "edit", k)).alias("edit"),
        F.max_by(vote, F.when(kind == "vote", k)).alias("vote"),
        F.max(kind == "create").alias("created"),
    )


def combine_folds(folds: DataFrame) -> DataFrame:
    """One fold per comment from the folds of several parts of the feed, which may overlap."""
    latest = [F.max_by(event, F.col(f"{event}.k")).alias(event) for event in ("life", "edit", "vote")]
    return folds.groupBy("comment_id").agg(*latest, F.max("created").alias("created"))


def _after(event: str) -> Column:
    """The event exists and comes after the last create/delete (if any)."""
    e = F.col(f"{event}.k")
    return e.isNotNull() & (F.col("life.k").isNull() | (e > F.col("life.k")))


def states(snapshot: DataFrame, folded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """State of every comment that ``folded`` touches, before and after the feed.

    ``snapshot`` holds the touched comments as they were (any may be absent).
    Returns the collection's columns as they are after the feed, ``present``
    (false for deleted comments and those that never existed), ``was_present``
    and ``old_body``, and the columns of ``folded`` named in ``keep``.
    """
    s = snapshot.select(*[F.col(c).alias(f"s_{c}") for c in COMMENT_COLUMNS])
    j = folded.join(s, folded["comment_id"] == s["s_comment_id"], "left")
    created = F.col("life.kind") == "create"
    was_present = F.col("s_comment_id").isNotNull()

    def base(create_value: Column, snap_col: str) -> Column:
        return F.when(created, create_value).otherwise(F.col(f"s_{snap_col}"))

    return j.select(
        F.col("comment_id"),
        base(F.col("life.forum"), "forum").alias("forum"),
        base(F.col("life.author"), "author").alias("author"),
        base(F.col("life.parent_id"), "parent_id").alias("parent_id"),
        base(F.col("life.changed_at"), "created_at").alias("created_at"),
        F.when(_after("edit"), F.col("edit.changed_at"))
        .otherwise(base(F.lit(None).cast("timestamp"), "edited_at")).alias("edited_at"),
        F.when(_after("vote"), F.col("vote.votescore"))
        .otherwise(base(F.col("life.votescore"), "votescore")).alias("votescore"),
        F.when(_after("edit"), F.col("edit.body"))
        .otherwise(base(F.col("life.body"), "body")).alias("body"),
        F.coalesce(created, was_present).alias("present"),
        was_present.alias("was_present"),
        F.col("s_body").alias("old_body"),
        *keep,
    )


def resolve(snapshot: DataFrame, folded: DataFrame) -> DataFrame:
    """The touched comments that are present after the feed, with the collection's columns."""
    return states(snapshot, folded).where("present").select(*COMMENT_COLUMNS)


def merge_updates(comments: DataFrame, folded: DataFrame) -> DataFrame:
    """The collection after the updates in ``folded``, a stored table.

    Untouched comments pass through where they are read; only the touched
    ones meet the folded updates.  When the touched id set is too large to
    broadcast, both splits fall back to shuffle joins.
    """
    touched = broadcast_if_small(folded.select("comment_id"))
    untouched = comments.join(touched, "comment_id", "left_anti").select(*COMMENT_COLUMNS)
    snapshot = comments.join(touched, "comment_id", "left_semi")
    return untouched.unionByName(resolve(snapshot, folded))


def changed_bodies(comments: DataFrame, folded: DataFrame) -> DataFrame:
    """Touched comments whose body the feed changed; a comment that is absent counts as having none.

    Returns ``(comment_id, was_present, present, old_body, new_body)``.
    Untouched comments are filtered out where they are read.
    """
    touched = broadcast_if_small(folded.select("comment_id"))
    after = states(comments.join(touched, "comment_id", "left_semi"), folded)
    return after.select("comment_id", "was_present", "present", "old_body",
                        F.when(F.col("present"), F.col("body")).alias("new_body")) \
        .where(~F.col("old_body").eqNullSafe(F.col("new_body")))
