"""Store token ids as binary blocks with compact document boundaries.

A store is a Parquet table of blocks, so any file system that Spark writes to
can hold it and a failed task leaves nothing behind.  A block concatenates the
ids of consecutive documents as fixed-width little-endian integers.  Where each
document ends is kept in Elias-Fano form: about two bits plus the logarithm of
the mean document length for each document, against 64 bits in a plain table.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm.common import map_frames
from chorus.llm.encoding import encoder

BLOCK_IDS = 1 << 20  # a block is closed once it holds this many ids
BLOCKS = "task int, first long, doc_ids array<long>, n_ids long, width int, ids binary, ends binary"
SELECT_STEP = 256  # one entry of the select directory for so many documents


class EliasFano:
    """A non-decreasing list of non-negative integers in near-minimal space.

    The low bits of each value are stored as they are; the high bits as a bit
    vector in which the i-th set bit lies at ``high(i) + i``.  ``select`` finds
    that bit from a sparse directory and a short scan.
    """

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        per_byte = np.bitwise_count(high).astype("int64")
        self.before = np.concatenate([[0], np.cumsum(per_byte)])
        # byte that holds every SELECT_STEP-th set bit
        self.directory = np.searchsorted(self.before, np.arange(0, n, SELECT_STEP), "right") - 1

    @classmethod
    def encode(cls, values: np.ndarray) -> bytes:
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bits = max(0, (top // n).bit_length() - 1) if n else 0
        values = values.astype("uint64")
        shifts = np.arange(low_bits, dtype="uint64")
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype("uint8"), bitorder="little")
        high = np.zeros((top >> low_bits) + n + 1, "uint8")
        high[(values >> np.uint64(low_bits)).astype("int64") + np.arange(n)] = 1
        return struct.pack("<QB", n, low_bits) + low.tobytes() + np.packbits(high, bitorder="little").tobytes()

    @classmethod
    def decode(cls, data: bytes) -> EliasFano:
        n, low_bits = struct.unpack_from("<QB", data)
        start = struct.calcsize("<QB")
        middle = start + (n * low_bits + 7) // 8
        return cls(n, low_bits, np.frombuffer(data[start:middle], "uint8"), np.frombuffer(data[middle:], "uint8"))

    def _low(self, i: int) -> int:
        first, last = i * self.low_bits, (i + 1) * self.low_bits
        word = int.from_bytes(self.low[first // 8:(last + 7) // 8].tobytes(), "little")
        return word >> first % 8 & (1 << self.low_bits) - 1

    def __getitem__(self, i: int) -> int:
        """The i-th value, without decoding the others."""
        byte = int(self.directory[i // SELECT_STEP])
        while self.before[byte + 1] <= i:
            byte += 1
        bits = np.flatnonzero(np.unpackbits(self.high[byte:byte + 1], bitorder="little"))
        position = 8 * byte + int(bits[i - self.before[byte]])
        return position - i << self.low_bits | self._low(i)

    def values(self) -> np.ndarray:
        """All values at once."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n] - np.arange(self.n)
        bits = np.unpackbits(self.low, bitorder="little")[:self.n * self.low_bits].reshape(self.n, self.low_bits)
        return (high << self.low_bits) + bits.astype("int64") @ (1 << np.arange(self.low_bits, dtype="int64"))


def write_token_store(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1) -> None:
    """Write the ids of all documents to ``path`` in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Each
    document is its token ids followed by ``end_id``, so a null or empty text
    is the end id alone.  Null doc_ids come first and equal ones stay next to
    each other.  No documents make a store without blocks.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc = encoder(content.value)
        width = 2 if enc.tokenizer.get_vocab_size() <= 1 << 16 else 4
        end = np.array([end_id], "<u4").tobytes()
        task, first = TaskContext.get().partitionId(), 0
        doc_ids, parts, total, ends = [], [], 0, []

        def close() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(parts), "<u4").astype(f"<u{width}").tobytes()
            row = (task, first, doc_ids, total, width, ids, EliasFano.encode(np.array(ends)))
            return pd.DataFrame([row], columns=["task", "first", "doc_ids", "n_ids", "width", "ids", "ends"])

        for batch in batches:
            for doc_id, text in zip(batch.doc_id, batch.text):
                parts.append(enc.encode(text) + end)
                total += len(parts[-1]) // 4
                doc_ids.append(doc_id)
                ends.append(total)
                if total >= BLOCK_IDS:
                    yield close()
                    first += total
                    doc_ids, parts, total, ends = [], [], 0, []
        if parts:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    map_frames(ordered.sortWithinPartitions("doc_id"), run, BLOCKS).write.parquet(path)


def read_token_store(spark: SparkSession, path: str, column: str = "ids binary",
                     value: Callable[[bytes], object] = bytes) -> DataFrame:
    """One row per stored document: ``doc_id, start, n_tokens`` and a value of its ids.

    ``start`` counts the ids of all documents before it in the store.
    ``value`` gets a document's ids as little-endian unsigned 32-bit integers
    and fills ``column``; by default it returns them.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row for each task that wrote the store.
    totals = blocks.groupBy("task").agg(F.sum("n_ids").alias("n")).toPandas().sort_values("task")
    before = dict(zip(totals.task, totals.n.cumsum() - totals.n))
    name = column.split()[0]

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in (b for batch in batches for b in batch.itertuples()):
            ends = EliasFano.decode(b.ends).values()
            starts = np.concatenate([[0], ends[:-1]])
            ids = np.frombuffer(b.ids, f"<u{b.width}").astype("<u4")
            yield pd.DataFrame({
                "doc_id": pd.Series(b.doc_ids, dtype="object"), "start": before[b.task] + b.first + starts,
                "n_tokens": ends - starts, name: [value(ids[i:j].tobytes()) for i, j in zip(starts, ends)],
            })

    return map_frames(blocks, documents, f"doc_id long, start long, n_tokens long, {column}")
