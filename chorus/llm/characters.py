"""Whole batches of texts as arrays of small symbols."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.common import map_frames


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def symbol_table(characters: Iterable[str], others: int, first: int = 1) -> np.ndarray:
    """Symbol of each code point: ``first, first + 1, ..`` for the given ones, ``others`` for the rest."""
    table = np.full(0x110000, others, "uint8")
    for i, c in enumerate(characters):
        table[ord(c)] = first + i
    return table


def common_characters(texts: DataFrame, limit: int) -> list[str]:
    """The ``limit`` most frequent characters of column ``text``, over all rows."""
    def count(batches):
        total = np.zeros(0x110000, "int64")
        for batch in batches:
            for text in batch.text:
                if text:
                    found = np.bincount(code_points(text))
                    total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pd.DataFrame({"code": used, "n": total[used]})

    counts = map_frames(texts.select("text"), count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n"))
    return [chr(r.code) for r in counts.orderBy(F.desc("n"), "code").limit(limit).collect()]
