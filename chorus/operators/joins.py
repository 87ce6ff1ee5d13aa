"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.config import BROADCAST_ROW_LIMIT


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``limit`` rows.

    The count stops after ``limit + 1`` rows, so checking a large side costs
    little.  A side over the limit is returned unmarked and Spark shuffles it.
    Use only on sides expected to be small, such as word lists or one-row
    statistics.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
