"""Reply threads: the root and depth of every comment by pointer doubling.

Each comment starts pointing at its parent (when the parent is in the
table).  Every round replaces a pointer by the pointer of the comment it
points to and adds up the distances, so a chain of length L resolves in about
log2(L) rounds of one join each, not L.  A round that resolves nothing new
proves that every row still open leads into a cycle: on any open chain
without a cycle some comment resolves in every round.  Each round's state is
checkpointed to the session's checkpoint folder, which cuts the lineage and
lets a lost executor recompute from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.config import work_dir


def initial_links(comments: DataFrame) -> DataFrame:
    """``(comment_id, anc, dist, done)``: one step up, or done at a root.

    A parent that names no comment of the table ends the chain like a NULL
    parent does.
    """
    nodes = comments.select("comment_id", "parent_id").groupBy("comment_id") \
        .agg(F.min("parent_id").alias("parent_id"))
    ids = nodes.select(F.col("comment_id").alias("pid"))
    linked = nodes.join(ids, nodes["parent_id"] == ids["pid"], "left")
    has_parent = F.col("pid").isNotNull()
    return linked.select(
        "comment_id",
        F.when(has_parent, F.col("pid")).otherwise(F.col("comment_id")).alias("anc"),
        F.when(has_parent, F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        (~has_parent).alias("done"),
    )


def _double(state: DataFrame) -> DataFrame:
    """One pointer-doubling round over the whole state."""
    look = state.select(F.col("comment_id").alias("l_id"), F.col("anc").alias("l_anc"),
                        F.col("dist").alias("l_dist"), F.col("done").alias("l_done"))
    active = state.where(~F.col("done"))
    stepped = active.join(look, active["anc"] == look["l_id"], "left").select(
        "comment_id",
        F.col("l_anc").alias("anc"),
        (F.col("dist") + F.col("l_dist")).alias("dist"),
        F.col("l_done").alias("done"),
    )
    return state.where(F.col("done")).unionByName(stepped)


def thread_roots(comments: DataFrame) -> DataFrame:
    """``(comment_id, root_id, depth)``; NULL root and depth for chains that enter a cycle."""
    work_dir(comments.sparkSession)
    state = initial_links(comments).checkpoint()
    open_rows = state.where(~F.col("done")).count()
    while open_rows:
        state = _double(state).checkpoint()
        still_open = state.where(~F.col("done")).count()
        if still_open == open_rows:
            break
        open_rows = still_open
    return state.select(
        "comment_id",
        F.when(F.col("done"), F.col("anc")).alias("root_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
    )
