"""Pack documents into as few fixed-size training sequences as possible.

Best-fit decreasing: documents are placed from the longest to the shortest,
each into the open sequence with the least room that still holds it.  A
segment tree over remaining room finds that sequence in logarithmic time.

Documents of equal length are interchangeable, so the packing is decided on
the number of pieces of each length, at most ``capacity`` numbers however many
documents there are.  Each decision covers a run of equal pieces and a run of
sequences with equal room; the pieces then look up their places in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.llm.common import map_batches, map_frames, materialize
from chorus.llm.encoding import encoder

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
          "task int, nth long")
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


PLACED_COLUMNS = [c.split()[0] for c in PLACED.split(", ")]
RANKS = 1 << 50  # more than the pieces of any length


class RoomTree:
    """Open sequences by remaining room, as runs ``(first sequence, number)``.

    A segment tree over the rooms 0..capacity marks those with open sequences.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.size)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        node = room + self.size
        self.any[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def push(self, room: int, run: tuple[int, int]) -> None:
        self.runs[room].append(run)
        self._mark(room)

    def pop(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run

    def tightest(self, least: int) -> int | None:
        """The smallest room of at least ``least`` that has an open sequence."""
        node = least + self.size
        if self.any[node]:
            return least
        while node > 1:
            if node % 2 == 0 and self.any[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.any[2 * node] else 2 * node + 1
                return node - self.size
            node //= 2
        return None


def plan_packing(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of each length, as runs.

    The pieces ``first .. first + number - 1`` of a length go to the sequences
    ``sequence, sequence + 1, ..``, each at ``offset``.
    """
    tree, opened, runs = RoomTree(capacity), 0, []
    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            new = room is None
            room = capacity if new else room
            # a sequence is filled before the next is begun, so only as many take part as can be filled
            used = max(1, left // (room // length))
            if new:
                sequence, n = opened, used
                opened += used
            else:
                sequence, n = tree.pop(room)
                used = min(n, used)
            if used < n:
                tree.push(room, (sequence + used, n - used))
            runs.append((length, first, used, sequence, capacity - room))
            tree.push(room - length, (sequence, used))
            first, left = first + used, left - used
    return pd.DataFrame(runs, columns=["length", "first", "number", "sequence", "offset"], dtype="int64")


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of at most ``capacity`` ids.

    ``task`` and ``nth`` number the pieces of each length: ``nth`` counts them
    within the task that made them.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(content.value).encode
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, "int64")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                ids = encode(text) + end
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    # all pieces but the first are full
                    stop = start + ((total - start) % capacity or capacity)
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop]),
                                 task, seen[stop - start]))
                    seen[stop - start] += 1
                    start, piece = stop, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    return map_frames(docs.select(F.col("doc_id").cast("long"), "text"), run, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``capacity`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Each
    document is its token ids followed by ``end_id``.  A longer document is
    cut into pieces, of which the first may be short.  A null or empty text is
    the end id alone; documents with equal or null ids are packed one by one
    as they come; no documents give no rows.  Returns one row per piece with
    its sequence and its offset there.
    """
    pieces = materialize(cut_documents(docs, tokenizer, capacity, end_id), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("number"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = by_task.select("length", "task", F.coalesce(F.sum("number").over(before), F.lit(0)).alias("before"))
    # One row for each length up to the capacity.
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_packing(counts, capacity)
    runs = pieces.sparkSession.sparkContext.broadcast(plan.assign(key=plan["length"] * RANKS + plan["first"])
                                                      .sort_values("key", ignore_index=True))

    def place(batch: pd.DataFrame) -> pd.DataFrame:
        rank = (batch.before + batch.nth).to_numpy()
        at = np.searchsorted(runs.value["key"], batch.length.to_numpy() * RANKS + rank, "right") - 1
        run = runs.value.iloc[at].reset_index(drop=True)
        return batch.assign(sequence_id=(run["sequence"] + rank - run["first"]).to_numpy(),
                            offset=run["offset"].to_numpy())[PLACED_COLUMNS]

    return map_batches(pieces.join(by_task, ["length", "task"]), place, PLACED)
