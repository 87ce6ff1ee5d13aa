"""Judge texts by the perplexity of a model trained on trusted text.

The model is an interpolated Kneser-Ney model with three discounts for each
order, over runs of ``ORDER`` bytes of UTF-8.  Such a run is one number: all but
its last byte are its context, and a shorter run is its remainder.  The model
keeps every run of all trusted texts, so it grows with them.

It is sharded by the two bytes before the last.  All that the longer orders
need lies in the same shard; for the two shortest a table of 256 x 256 is
enough.  Texts are packed into blocks.  A block asks each shard for its different
runs, gets one logarithm in half precision for each, and is scored with them.  Runs
travel as sorted, packed numbers, and no task needs the whole model.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from chorus.llm.common import materialize, slices
from chorus.operators.joins import broadcast_if_small

ORDER = 6
CALIBRATION = 5  # one in so many trusted documents sets the thresholds and isn't trained on
CHUNK = 500_000  # bytes whose runs are looked up together
BLOCK = 16_000_000  # bytes of a block, about
RUNS = 2_000_000  # different runs that a counting task holds before it sends them on
SHARDS = 256
BLOCKS_SERVED = 256  # blocks that one copy of a shard answers
COUNTS = "shard int, runs binary, n binary"


def pack(numbers: np.ndarray) -> bytes:
    """Ascending numbers in few bytes: their differences, equally significant bytes together."""
    steps = np.diff(numbers.astype("uint64"), prepend=np.uint64(0))
    return zlib.compress(steps.view("uint8").reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    steps = np.frombuffer(zlib.decompress(data), "uint8").reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view("uint64")[:, 0], dtype="uint64")


def shard_of(runs: np.ndarray) -> np.ndarray:
    """Shard by the two bytes before the last."""
    return ((runs >> np.uint64(8) & np.uint64(0xFFFF)) * np.uint64(40503) & np.uint64(0xFFFF)).astype("int64") * SHARDS >> 16


def by_shard(runs: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Places of the runs of each shard, in the order in which they come."""
    shards = shard_of(runs)
    order = np.argsort(shards, kind="stable")
    ends = np.searchsorted(shards[order], np.arange(SHARDS + 1))
    return ((s, order[ends[s]:ends[s + 1]]) for s in range(SHARDS) if ends[s] < ends[s + 1])


def parts_of(texts: list[bytes | None]) -> Iterator[list[tuple[int, bytes]]]:
    """The texts with their numbers, about ``CHUNK`` bytes at a time; longer ones are cut.

    The bytes before a part stand before it, and zeros before a text.
    """
    held, size = [], 0
    for i, text in enumerate(texts):
        text = bytes(ORDER - 1) + (text or b"").replace(b"\0", b"\xff")  # no other byte of UTF-8 is 0xff
        for start in range(0, len(text) - ORDER + 1, CHUNK):
            held.append((i, text[start:start + CHUNK + ORDER - 1]))
            size += len(held[-1][1])
            if size >= CHUNK:
                yield held
                held, size = [], 0
    if held:
        yield held


def runs_of(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The runs that end at each byte, for some bytes at a time, as they take many times the memory of these.

    Yields the text of each run, its place among the different ones, and these.
    """
    for held in parts_of(texts):
        data = np.frombuffer(b"".join(part for _, part in held), "uint8")
        keys = np.zeros(len(data) - ORDER + 1, "int64")
        for k in range(ORDER):
            keys <<= 8
            keys |= data[k:len(keys) + k]
        # no run ends in the bytes that stand before a part
        owner = np.repeat([x for i, _ in held for x in (-1, i)], [n for _, part in held for n in (ORDER - 1, len(part) - ORDER + 1)])
        ends = owner >= 0
        place, different = pd.factorize(keys[ends[ORDER - 1:]])
        yield owner[ends], place, different.view("uint64")


def merged(runs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Different runs in ascending order, with their summed counts."""
    different, place = np.unique(np.concatenate([np.zeros(0, "uint64"), *runs]), return_inverse=True)
    return different, np.bincount(place, np.concatenate([np.zeros(0), *counts]), len(different)).astype("int64")


def count_runs(texts: DataFrame) -> DataFrame:
    """``shard, runs, n``: all runs of column ``text`` with their uses, one row for each shard."""
    schema = pa.schema([("shard", pa.int32()), ("runs", pa.binary()), ("n", pa.binary())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, counts = [], []
        for batch in slices(batches):
            for _, place, different in runs_of(batch.column(0).to_pylist()):
                runs.append(different)
                counts.append(np.bincount(place))
                if sum(map(len, runs)) > 2 * RUNS:
                    runs, counts = ([x] for x in merged(runs, counts))
                if len(runs[0]) > RUNS:
                    yield send(*merged(runs, counts))
                    runs, counts = [], []
        if runs:
            yield send(*merged(runs, counts))

    def send(runs: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        rows = [(s, pack(runs[i]), n[i].astype("<i8").tobytes()) for s, i in by_shard(runs)]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def together(shard: pa.Table) -> pa.Table:
        runs, n = merged([unpack(r) for r in shard["runs"].to_pylist()],
                         [np.frombuffer(n, "<i8") for n in shard["n"].to_pylist()])
        return pa.table([[shard["shard"][0].as_py()], [pack(runs)], [n.astype("<i8").tobytes()]], schema=schema)

    return texts.select(F.col("text").cast("binary")).mapInArrow(count, COUNTS).groupBy("shard").applyInArrow(together, COUNTS)


def orders(runs: np.ndarray, n: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The runs of each order from the longest to three bytes; a shorter run counts the different bytes before it."""
    for order in range(ORDER, 2, -1):
        yield order, runs, n
        runs, n = np.unique(runs & np.uint64((1 << 8 * (order - 1)) - 1), return_counts=True)


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken off counts of nought, one, two, and three or more, given how many runs have counts of 1 to 4."""
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1))])


def interpolate(n: np.ndarray, total: np.ndarray, spare: np.ndarray, lower: np.ndarray, off: np.ndarray) -> np.ndarray:
    """Probability of runs used ``n`` times; that of the shorter run where the context is unknown."""
    return np.where(total > 0, (n - off[np.minimum(n, 3)] + spare * lower) / np.maximum(total, 1), lower)


def short_orders(pairs: np.ndarray) -> np.ndarray:
    """Probability of each byte after each other one, from the number of different bytes before each pair."""
    seen = (pairs > 0).sum(axis=0)
    lone, off = (discounts(*(int((x == k).sum()) for k in range(1, 5))) for x in (seen, pairs))
    single = interpolate(seen, seen.sum(), lone[np.minimum(seen, 3)].sum(), 1 / 256, lone)
    return interpolate(pairs, pairs.sum(axis=1, keepdims=True), off[np.minimum(pairs, 3)].sum(axis=1, keepdims=True), single, off)


def shared_parameters(counts: DataFrame) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """The two shortest orders and the discounts of the others, from totals of all shards."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for runs, n in zip(batch["runs"].to_pylist(), batch["n"].to_pylist()):
                for order, known, used in orders(unpack(runs), np.frombuffer(n, "<i8")):
                    few = np.bincount(used[used < 5], minlength=5)[1:]
                    yield pa.RecordBatch.from_pydict({"order": [order] * 4, "item": range(1, 5), "n": few})
                pair, before = np.unique(known & np.uint64(0xFFFF), return_counts=True)
                yield pa.RecordBatch.from_pydict({"order": [2] * len(pair), "item": pair.astype("int64"), "n": before})

    # At most 65,536 pairs and four numbers for each order.
    found = counts.mapInArrow(totals, "order long, item long, n long").groupBy("order", "item").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(1 << 16, "int64")
    short = found[found.order == 2]
    pairs[short.item] = short.n
    longer = {k: found[found.order == k].sort_values("item").n.tolist() or [0] * 4 for k in range(3, ORDER + 1)}
    return short_orders(pairs.reshape(256, 256)), {k: discounts(*n) for k, n in longer.items()}


class Shard:
    """Probabilities of any runs that belong to one shard."""

    def __init__(self, runs: np.ndarray, n: np.ndarray, short: np.ndarray, off: dict[int, np.ndarray]):
        self.short, self.levels = short, []
        for order, known, used in orders(runs, n) if len(runs) else ():
            contexts, place = np.unique(known >> np.uint64(8), return_inverse=True)
            total, spare = (np.bincount(place, x, len(contexts)) for x in (used, off[order][np.minimum(used, 3)]))
            self.levels.insert(0, (order, off[order], known, used, contexts, total, spare))

    @staticmethod
    def look_up(wanted: np.ndarray, known: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
        place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        found = known[place] == wanted
        return [np.where(found, v[place], 0) for v in values]

    def probabilities(self, runs: np.ndarray) -> np.ndarray:
        p = self.short[(runs >> np.uint64(8) & np.uint64(255)).astype("int64"), (runs & np.uint64(255)).astype("int64")]
        for order, off, known, used, contexts, total, spare in self.levels:
            part = runs & np.uint64((1 << 8 * order) - 1)
            [n] = self.look_up(part, known, used)
            p = interpolate(n, *self.look_up(part >> np.uint64(8), contexts, total, spare), p, off)
        return p


def texts_of(batch: pa.RecordBatch) -> pa.Array:
    """The texts of packed documents, which lie among the carried columns if these include them."""
    column = batch["text"] if "text" in batch.schema.names else batch["doc"].field("text")
    return column.cast(pa.binary())


def different_runs(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """The different runs of all texts in ascending order."""
    runs = np.zeros(0, "uint64")
    for batch in batches:
        for _, _, different in runs_of(texts_of(batch).to_pylist()):
            runs = np.sort(np.concatenate([runs, different]))
            runs = runs[np.append(True, runs[1:] != runs[:-1])]
    return runs


def perplexities(batch: pa.RecordBatch, runs: np.ndarray, log: np.ndarray) -> pa.Array:
    """Perplexity of each text, given ascending runs and their logarithms."""
    total, n = np.zeros(len(batch)), np.zeros(len(batch))
    for owner, place, different in runs_of(texts_of(batch).to_pylist()):
        order, found = np.argsort(different), np.zeros(len(different))
        found[order] = log[np.searchsorted(runs, different[order])]  # much faster in ascending order
        total += np.bincount(owner, found[place], len(batch))
        n += np.bincount(owner, minlength=len(batch))
    return pa.array(np.exp(-total / np.maximum(n, 1)), mask=n == 0)


def judge_block(block: pa.Buffer, logs: dict[int, bytes]) -> pa.Table:
    """``doc, perplexity`` of a packed block, given each shard's logarithms of its runs.

    Reads the texts twice, as the places of all their runs take many times their memory.
    """
    runs = different_runs(pa.ipc.open_stream(block))
    log = np.zeros(len(runs))
    for s, i in by_shard(runs):
        log[i] = np.frombuffer(logs[s], "<f2")
    docs, found = zip(*((batch["doc"], perplexities(batch, runs, log)) for batch in pa.ipc.open_stream(block)))
    return pa.table({"doc": pa.chunked_array(docs), "perplexity": pa.chunked_array(found)})


def pack_blocks(docs: DataFrame, carry: list[str]) -> DataFrame:
    """``block, docs``: some documents of a task in each row, compressed, with a struct of the columns in ``carry``."""
    rows = docs.select(F.struct(*carry).alias("doc"), *(["text"] if "text" not in carry else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, n = [], 0, TaskContext.get().partitionId() << 32
        for batch in slices(batches):
            held.append(batch)
            size += pc.sum(pc.binary_length(texts_of(batch))).as_py() or 0
            if size >= BLOCK:
                yield packed(held, n)
                held, size, n = [], 0, n + 1
        if held:
            yield packed(held, n)

    def packed(held: list[pa.RecordBatch], n: int) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            for batch in held:
                out.write_batch(batch)
        return pa.RecordBatch.from_pydict({"block": [n], "docs": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    return rows.mapInArrow(run, "block long, docs binary")


def score(docs: DataFrame, counts: DataFrame, parameters: tuple, carry: list[str]) -> DataFrame:
    """``doc, perplexity``: the columns in ``carry`` and the perplexity of every ``text`` for each of its bytes.

    Both uses of the packed blocks read the same shuffled data.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    copies = size // BLOCK // BLOCKS_SERVED + 1
    sent = docs.sparkSession.sparkContext.broadcast(parameters)
    dealt = pack_blocks(docs, carry).repartition("block")
    target = StructType([StructField("doc", docs.select(F.struct(*carry).alias("doc")).schema["doc"].dataType),
                         StructField("perplexity", DoubleType())])

    def wanted(block: pa.Table) -> pa.Table:
        runs = different_runs(pa.ipc.open_stream(block["docs"][0].as_buffer()))
        rows = [(s, pack(runs[i])) for s, i in by_shard(runs)]
        number = block["block"][0].as_py()
        return pa.table({"shard": pa.array([s for s, _ in rows], "int32"), "copy": pa.array([number % copies] * len(rows), "int32"),
                         "block": pa.array([number] * len(rows), "int64"), "wanted": pa.array([w for _, w in rows], "binary")})

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        short, off = sent.value
        runs, n = (known[c][0].as_py() for c in ("runs", "n")) if len(known) else (pack(np.zeros(0)), b"")
        shard = Shard(unpack(runs), np.frombuffer(n, "<i8"), short, off)
        logs = [np.log(shard.probabilities(unpack(w.as_py()))).astype("<f2").tobytes() for w in asked["wanted"]]
        return pa.table({"block": asked["block"], "shard": asked["shard"], "logs": pa.array(logs, "binary")})

    def judge(block: pa.Table, answers: pa.Table) -> pa.Table:
        return judge_block(block["docs"][0].as_buffer(), dict(zip(answers["shard"].to_pylist(), answers["logs"].to_pylist())))

    asked = dealt.groupBy("block").applyInArrow(wanted, "shard int, copy int, block long, wanted binary")
    served = counts.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    answers = asked.groupBy("shard", "copy").cogroup(served.groupBy("shard", "copy")) \
        .applyInArrow(answer, "block long, shard int, logs binary")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(judge, target)


def judge_perplexity(docs: DataFrame, labels: DataFrame, carry: list[str], quantile: float = 0.995,
                     margin: float = 1.1) -> DataFrame:
    """Perplexity of every text under a model of trusted text, and whether to keep it.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; the columns in ``carry``
    are returned in the struct ``doc``.  ``labels`` needs ``doc_id``,
    ``quality`` and ``toxic``.  Trusted are documents labelled of good quality
    and not toxic.  A text is kept up to ``margin`` times the given quantile of
    its language's trusted documents that the model wasn't trained on; a
    language without any, or none, takes the highest threshold.  Null and
    empty texts have no perplexity and are dropped.  Without trusted text
    nothing can be judged and all others stay.  Repeated labels of a document
    count once.
    """
    trusted = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % CALIBRATION == 0, F.lit(False))
    good = docs.select("doc_id", "text", "lang").join(broadcast_if_small(trusted), "doc_id", "left_semi").where("text != ''")
    counts = materialize(count_runs(good.where(~held_out)), "runs")
    parameters = shared_parameters(counts)
    limits = (score(good.where(held_out), counts, parameters, ["lang"]).groupBy("doc.lang")
              .agg((F.percentile_approx("perplexity", quantile, 10_000) * margin).alias("threshold"))).toPandas()
    by_lang = F.create_map(*(F.lit(x) for r in limits.dropna().itertuples() for x in (r.lang, r.threshold)))
    highest = F.lit(float(limits.threshold.max()) if len(limits) else float("inf"))
    judged = score(docs.withColumn("judged_as", F.col("lang").cast("string")), counts, parameters, [*carry, "judged_as"])
    threshold = F.coalesce(by_lang[F.col("doc.judged_as")], highest) if len(limits.dropna()) else highest
    return (judged.withColumn("threshold", threshold).withColumn("doc", F.col("doc").dropFields("judged_as"))
            .withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False))))
