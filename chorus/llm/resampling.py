"""Draw the documents that are most like a target collection.

Texts are compared by hashed runs of one to three words.  How much more often a
bucket is used in the target than in the whole collection gives its gain, and a
document weighs as much as its features gain together.  Gumbel noise, fixed for
each document, turns taking the highest scores into drawing by weight without
replacement.

A text's bytes are never decoded: one table lower-cases ASCII letters and
blanks whatever separates words, and the checksum of a longer run goes on from
that of the shorter one.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from operator import mod

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.llm.common import materialize, slices

BUCKETS = 10_000
MAX_RUN = 3  # words in the longest feature
BATCH_FEATURES = 1_000_000  # features of a very long text that are counted at a time
# ASCII letters in lower case, digits and all bytes of longer characters stay; the rest becomes a blank.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


def count_features(words: list[bytes], found: Counter) -> Counter:
    """Add to ``found`` how many features of a text fall in each bucket."""
    for first in range(0, len(words), BATCH_FEATURES):
        part = words[first:first + BATCH_FEATURES + MAX_RUN - 1]
        following = [b" " + w for w in part]
        sums = list(map(zlib.crc32, part[:BATCH_FEATURES]))
        found.update(map(mod, sums, repeat(BUCKETS)))
        for n in range(1, MAX_RUN):
            sums = list(map(zlib.crc32, following[n:], sums))
            found.update(map(mod, sums, repeat(BUCKETS)))
    return found


def count_buckets(texts: DataFrame) -> dict[int, int]:
    """Features of all texts by bucket; each task sends one row for each bucket that it saw."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in slices(batches):
            for text in batch.column(0):
                count_features(words_of(text.as_py()), total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(total.keys(), "int32"), "n": pa.array(total.values(), "int64")})

    counts = texts.select(F.col("text").cast("binary")).mapInArrow(run, "bucket int, n long")
    return {r.bucket: r.n for r in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}


def bucket_gains(source: dict[int, int], target: dict[int, int]) -> list[int]:
    """Thousandths of the logarithm of how much likelier the target uses each bucket, each counted once more."""
    all_source, all_target = (float(sum(counts.values()) + BUCKETS) for counts in (source, target))
    return [math.floor(1000 * math.log((target.get(b, 0) + 1) * all_source / ((source.get(b, 0) + 1) * all_target)))
            for b in range(BUCKETS)]


def noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a Gumbel variate that only depends on the document's id."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, by likeness to ``target``.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other
    columns are ignored.  Returns ``doc_id, n_features, weight, score, rank``
    for every document; ``rank`` counts the drawn ones from 1, by score and
    then by ``doc_id``, and is null for the others.  Null and empty texts have
    no features, weigh 0 and are never drawn.  Repeated rows are scored each on
    its own and a null ``doc_id`` comes first among equal scores.  An empty
    target gives each bucket the gain of its rarity.
    """
    sent = docs.sparkSession.sparkContext.broadcast(bucket_gains(count_buckets(docs), count_buckets(target)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = sent.value
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                counts = count_features(words, Counter())
                weight = sum(gains[b] * n for b, n in counts.items())
                rows.append((doc_id, counts.total(), weight, weight + noise(doc_id, seed), len(words) >= min_words))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, ["int64"] * 4 + ["bool"])],
                names=["doc_id", "n_features", "weight", "score", "eligible"])

    scored = materialize(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
        .mapInArrow(run, "doc_id long, n_features long, weight long, score long, eligible boolean"), "scored")
    # In sorted partitions a row's number holds the partition's and its place there.
    placed = materialize(
        scored.repartitionByRange(F.desc("eligible"), F.desc("score"), "doc_id")
        .sortWithinPartitions(F.desc("eligible"), F.desc("score"), "doc_id")
        .withColumn("row", F.monotonically_increasing_id()), "placed")
    part = F.shiftright("row", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if("eligible").alias("eligible"))
    # One row for each partition.
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("part", before.alias("before"), F.sum("eligible").over(Window.partitionBy()).alias("all"))
    rank = F.col("before") + F.col("row").bitwiseAND((1 << 33) - 1) + 1
    drawn = F.col("eligible") & (rank <= F.floor(F.col("all") * percent / 100))
    return (placed.join(F.broadcast(starts), part == F.col("part"))
            .select("doc_id", "n_features", "weight", "score", F.when(drawn, rank).alias("rank")))
