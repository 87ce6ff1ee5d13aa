"""Word and token counting.

Counts are hash aggregates: each task combines its own rows first, so a word
as frequent as 'the' crosses the shuffle once per task, not once per use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def count_words(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Total occurrences of each distinct word: ``(word, n)``."""
    return words.groupBy(F.col(word_col).alias("word")).agg(F.count("*").alias("n"))


def top_n_per_group(df: DataFrame, group_cols: list[str], order: list, n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, numbered from 1.

    Spark plans a partial group limit before the shuffle, so each task sends
    at most ``n`` rows per group however large the group is.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` with their 1-based rank.

    The sort-and-limit runs as a top-k in every task; only ``n`` rows per
    task reach the final merge, which numbers them.
    """
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
