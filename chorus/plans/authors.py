"""Jobs on authors and how they answer each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chorus.operators import influence
from chorus.sources.tables import read_table


def author_influence(spark: SparkSession, tables_dir: str, relative_error: float = 1e-4) -> DataFrame:
    """Who leads the discussion: every author's replies received and their influence, which sums to 1."""
    return influence.author_influence(read_table(spark, tables_dir, "comments"), relative_error)
