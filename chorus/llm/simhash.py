"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Equal fingerprints are merged first.  The others are divided among shards by a
vantage-point tree: each inner node splits fingerprints by their Hamming
distance to a vantage point.  By the triangle inequality two fingerprints
within ``radius`` bits have distances that differ by at most ``radius``, so
only fingerprints near a border also visit the shard beyond it.  Every shard
goes on splitting in memory and compares what is left exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.common import map_batches, materialize
from chorus.llm.components import connected_components, local_components

SHARD_ROWS = 20_000  # fingerprints that a shard holds on average
SAMPLE_PER_SHARD = 64  # fingerprints sampled to place the borders, for each shard
LEAF = 512  # fingerprints that are compared directly
SEED = 42
BITS = np.unpackbits(np.arange(256, dtype="uint8")[:, None], axis=1, bitorder="little").astype("int64")


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority vote over the XXH64 hashes of all word shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n, join = min(shingle, len(words)), b" ".join
    hashes = [xxhash.xxh64_intdigest(join(w), SEED) for w in zip(*(words[i:] for i in range(n)))]
    octets = np.array(hashes, "<u8").view("uint8").reshape(-1, 8)
    votes = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * votes > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, bits``: every document's fingerprint as a signed 64-bit integer."""
    def run(batch: pd.DataFrame) -> pd.DataFrame:
        bits = np.array([fingerprint(t, shingle) for t in batch.text], "uint64").view("int64")
        return pd.DataFrame({"doc_id": batch.doc_id, "bits": bits})

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, bits long")


def split(values: np.ndarray) -> tuple[np.uint64, int] | None:
    """A vantage point and the distance that halves ``values``, or None if none of a few points parts them."""
    for vantage in values[:: max(1, len(values) // 4)][:4]:
        distance = np.bitwise_count(values ^ vantage)
        border = int(np.median(distance))
        border -= (distance <= border).all()
        if (distance <= border).any() and (distance > border).any():
            return vantage, border
    return None


def route(node: dict | int, values: np.ndarray, home: np.ndarray, radius: int,
          rows: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Shards of fingerprints: ``(shard, row numbers, whether the shard is their home)``.

    A fingerprint has one home.  Of two that a border parts, the one inside
    visits the other's side; visitors go wherever a partner can be.
    """
    rows = np.arange(len(values)) if rows is None else rows
    if isinstance(node, int):
        yield node, rows, home
        return
    distance = np.bitwise_count(values[rows] ^ node["vantage"]).astype(int)
    border = node["border"]
    inside = np.where(home, distance <= border, distance - radius <= border)
    outside = np.where(home, distance > border - radius, distance + radius > border)
    yield from route(node["inside"], values, home[inside], radius, rows[inside])
    yield from route(node["outside"], values, (home & (distance > border))[outside], radius, rows[outside])


def plan_shards(sample: np.ndarray, shards: int) -> dict | int:
    """A vantage-point tree with about ``shards`` numbered leaves, from sampled fingerprints."""
    count = iter(range(1 << 62))

    def grow(values: np.ndarray, n: int) -> dict | int:
        cut = split(values) if n > 1 and len(values) > 1 else None
        if cut is None:
            return next(count)
        near = np.bitwise_count(values ^ cut[0]) <= cut[1]
        return {"vantage": cut[0], "border": cut[1], "inside": grow(values[near], n // 2),
                "outside": grow(values[~near], n - n // 2)}

    return grow(sample, shards)


def search(values: np.ndarray, home: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions within ``radius`` bits of which at least one is at home in this shard."""
    pending = [(np.arange(len(values)), home)]
    while pending:
        rows, own = pending.pop()
        if not own.any():
            continue
        cut = split(values[rows[own]]) if own.sum() > LEAF else None
        if cut is not None:
            node = {"vantage": cut[0], "border": cut[1], "inside": 0, "outside": 1}
            pending += [(r, h) for _, r, h in route(node, values, own, radius, rows)]
            continue
        for part in np.array_split(rows[own], own.sum() // LEAF + 1):
            a, b = np.nonzero(np.bitwise_count(values[part][:, None] ^ values[rows][None, :]) <= radius)
            yield part[a], rows[b]


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest doc_id of the group.  Null, empty and blank texts have fingerprint
    zero and are linked like any other; a null doc_id is grouped but never
    names a group that has another id; no documents give no rows.
    """
    marked = materialize(fingerprints(docs, shingle), "fingerprints")
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    n = distinct.count()
    shards = n // SHARD_ROWS + 1
    share = min(1.0, shards * SAMPLE_PER_SHARD / max(n, 1))
    # Only places the borders: a constant number of fingerprints for each shard.
    sample = distinct.select("bits").where(F.abs(F.xxhash64("bits") % 1_000_000) < int(share * 1_000_000)).toPandas()
    tree = plan_shards(np.sort(sample.bits.to_numpy("int64").view("uint64")), shards)

    def deal(batch: pd.DataFrame) -> pd.DataFrame:
        values = batch.bits.to_numpy("int64").view("uint64")
        parts = [pd.DataFrame({"shard": shard, "bits": batch.bits.to_numpy()[rows], "home": home})
                 for shard, rows, home in route(tree, values, np.ones(len(values), bool), radius)]
        return pd.concat(parts)

    def link(batch: pd.DataFrame) -> pd.DataFrame:
        values = batch.bits.to_numpy("int64")
        pairs = list(search(values.view("uint64"), batch.home.to_numpy("bool"), radius))
        a, b = (np.concatenate([p[i] for p in pairs] or [np.array([], int)]) for i in (0, 1))
        label = local_components(len(values), a, b)
        joined = label != np.arange(len(values))
        return pd.DataFrame({"a": values[joined], "b": values[label[joined]]})

    links = (map_batches(distinct.select("bits"), deal, "shard long, bits long, home boolean")
             .groupBy("shard").applyInPandas(link, "a long, b long"))
    groups = connected_components(links).withColumnRenamed("node", "bits")
    named = distinct.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    named = materialize(named, "fingerprint_groups")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
