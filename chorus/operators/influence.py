"""Rank authors by the replies they draw, where replies of influential authors weigh more.

Each author starts with one unit and passes on ``PASSED_ON`` of what they have
to those they reply to, in proportion to their replies; these pass on the same
share of what they got, and so on.  What an author has had in all is their
influence, up to a common factor: authors who reply to nobody deal theirs out to
all alike, which scales every influence equally, so the sum is set to 1 at the end.

Every round passes on less, by ``PASSED_ON`` at least, so what one round passes
on bounds all that is still to come, and nobody has less than their unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chorus.config import BROADCAST_ROW_LIMIT, new_output_dir
from chorus.sources.sinks import write_result

PASSED_ON = 0.85


def reply_pairs(comments: DataFrame) -> DataFrame:
    """``sender, receiver, n``: how often one author replied to another.

    A reply counts when its parent is in the table and both authors are known
    and differ.  Only ids and names are shuffled.
    """
    known = comments.where(F.col("author").isNotNull())
    parents = known.select(F.col("comment_id").alias("parent_id"), F.col("author").alias("receiver"))
    replies = known.where(F.col("parent_id").isNotNull()).select("parent_id", F.col("author").alias("sender"))
    return replies.join(parents, "parent_id").where(F.col("sender") != F.col("receiver")) \
        .groupBy("sender", "receiver").agg(F.count("*").alias("n"))


def author_influence(comments: DataFrame, relative_error: float = 1e-4) -> DataFrame:
    """``(author, n_received, influence)`` for every author of ``comments``; the influences sum to 1.

    Every influence is within ``relative_error`` of its exact value.  A round
    reads only what the one before passed on, one row for each author who got
    something, and writes its own.
    """
    spark = comments.sparkSession
    pairs = write_result(reply_pairs(comments), new_output_dir(spark, "reply_pairs"))
    sent = pairs.groupBy("sender").agg(F.sum("n").alias("n_sent"))
    shares = write_result(pairs.join(sent, "sender").select("sender", "receiver", (PASSED_ON * F.col("n") / F.col("n_sent")).alias("share")),
                          new_output_dir(spark, "reply_shares"))
    held = sent.select(F.col("sender").alias("author"), F.lit(1.0).alias("amount"))
    # No later round has more rows than there are receivers.
    most = max(sent.count(), pairs.select("receiver").distinct().count())
    small_enough = F.broadcast if most <= BROADCAST_ROW_LIMIT else lambda df: df
    folder, rounds, passed_on = new_output_dir(spark, "passed_on"), 0, float("inf")
    # Half of the error is left for the sum that all are divided by.
    while passed_on * PASSED_ON / (1 - PASSED_ON) > relative_error / 2:
        senders = small_enough(held.withColumnRenamed("author", "sender"))
        drawn = shares.join(senders, "sender").groupBy(F.col("receiver").alias("author")) \
            .agg(F.sum(F.col("amount") * F.col("share")).alias("amount"))
        total = Observation()
        held = write_result(drawn.observe(total, F.sum("amount").alias("amount")), f"{folder}/round={rounds}")
        rounds, passed_on = rounds + 1, total.get["amount"] or 0.0
    gained = spark.read.schema(held.schema).parquet(folder).groupBy("author").agg(F.sum("amount").alias("gained"))
    received = pairs.groupBy(F.col("receiver").alias("author")).agg(F.sum("n").alias("n_received"))
    authors = comments.where(F.col("author").isNotNull()).select("author").distinct()
    total = write_result(authors.join(gained, "author", "left").join(received, "author", "left").select(
        "author", F.coalesce("n_received", F.lit(0)).alias("n_received"), (F.coalesce("gained", F.lit(0.0)) + 1).alias("had")),
        new_output_dir(spark, "influence"))
    everything = total.agg(F.sum("had").alias("all"))
    return total.crossJoin(F.broadcast(everything)).select("author", "n_received", (F.col("had") / F.col("all")).alias("influence"))
