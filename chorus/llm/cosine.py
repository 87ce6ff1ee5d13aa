"""Near-duplicate embeddings by cosine, compared tile by tile in principal-component order.

Vectors are scaled to length one and turned so that their leading components
carry the most variance.  Tiles are boxes in the leading components; a vector
goes to every tile whose box is near enough for a partner.  Two tiles are
compared by their leading components first: what the rest can still add is at
most the product of the lengths of the rests, so few pairs need all components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.common import map_frames, materialize
from chorus.llm.components import connected_components, local_components

TILE_ROWS = 8192  # vectors in a tile on average
SAMPLE_PER_TILE = 64  # vectors sampled to place the tiles' borders, for each tile
BOX_DIMENSIONS = 8  # leading components that tiles are cut in
CHUNK = 512  # rows of a tile that are compared at a time
SLACK = 1e-9  # products this near to the threshold are computed anew from the stored vectors
ROUNDING = 1e-4  # more than products of leading parts lose by single precision
FEW = 0.02  # share of pairs up to which single products cost less than the product of all rows
PAIRS = 10_000  # single products computed at a time
VALID = "size(embedding) = {n} and forall(embedding, x -> x is not null and abs(x) < double('inf')) " \
        "and exists(embedding, x -> x != 0)"


def unit_rows(embeddings: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The vectors in double precision and their lengths."""
    x = np.concatenate(embeddings.to_numpy()).reshape(len(embeddings), -1).astype("float64")
    return x, np.sqrt((x * x).sum(axis=1))


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Axes as columns, by falling variance; the products are summed up where the vectors are."""
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for batch in batches:
            if len(batch):
                x, norm = unit_rows(batch.embedding)
                x = x / norm[:, None]
                total = total + x.T @ x
        if np.ndim(total):
            i, j = np.indices(total.shape)
            yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "value": total.ravel()})

    cells = map_frames(vectors.select("embedding"), products, "i int, j int, value double")
    cells = cells.groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()  # dimension squared
    return np.linalg.eigh(cells.pivot(index="i", columns="j", values="value").to_numpy())[1][:, ::-1]


def plan_tiles(sample: np.ndarray, tiles: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper corners of ``tiles`` boxes that share out the sampled points evenly."""
    dimensions = sample.shape[1]
    done, pending = [], [(sample, tiles, np.full(dimensions, -np.inf), np.full(dimensions, np.inf))]
    while pending:
        points, n, low, high = pending.pop()
        if n <= 1 or len(points) < 2:
            done.append((low, high))
            continue
        axis = int(np.ptp(points, axis=0).argmax())
        border = np.quantile(points[:, axis], (n // 2) / n)
        below = points[:, axis] < border
        upper, lower = high.copy(), low.copy()
        upper[axis] = lower[axis] = border
        pending += [(points[below], n // 2, low, upper), (points[~below], n - n // 2, lower, high)]
    return np.stack([d[0] for d in done]), np.stack([d[1] for d in done])


def leading_parts(unit: np.ndarray) -> np.ndarray:
    """The leading third of the components and the length of the rest.

    Products of these are never smaller than products of the whole rows, but for rounding.
    """
    lead = unit.shape[1] // 3
    return np.column_stack([unit[:, :lead], np.linalg.norm(unit[:, lead:], axis=1)]).astype("float32")


def row_products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Products of the rows ``a[i]`` and ``b[j]``, some pairs at a time."""
    parts = [slice(start, start + PAIRS) for start in range(0, len(i), PAIRS)]
    return np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", a[i[p]], b[j[p]]) for p in parts)])


def similar_pairs(a: np.ndarray, b: np.ndarray, lead_a: np.ndarray, lead_b: np.ndarray,
                  threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows ``i`` of ``a`` and ``j`` of ``b`` with every product that may reach the threshold, and the products."""
    near = lead_a @ lead_b.T >= threshold - ROUNDING
    if np.count_nonzero(near) <= FEW * near.size:
        i, j = np.unravel_index(np.flatnonzero(near), near.shape)
        return i, j, row_products(a, b, i, j)
    products = a @ b.T
    i, j = np.unravel_index(np.flatnonzero(products >= threshold - SLACK), products.shape)
    return i, j, products[i, j]


def similar_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group what is linked.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``vec_id, n_links`` (others linked directly), ``component_id`` (the
    smallest vec_id reachable) and ``kept`` (whether that is the vector's own).
    A vector that is null, empty, zero, of another dimension than most, or
    holds a null or non-finite component links with nothing.  Equal vectors
    are compared once and counted as often as they occur.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    sizes = vectors.where("size(embedding) > 0").groupBy(F.size("embedding").alias("n")).count()
    common = sizes.orderBy(F.desc("count"), F.desc("n")).first()
    valid = F.expr(VALID.format(n=common.n if common else 1))
    distinct = materialize(vectors.where(valid).groupBy("embedding")
                           .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    n = distinct.count()
    axes = principal_axes(distinct) if n else np.eye(1)
    tiles = n // TILE_ROWS + 1
    # Only places the borders: a constant number of vectors for each tile.
    share = min(1.0, tiles * SAMPLE_PER_TILE / max(n, 1))
    sample = distinct.where(F.abs(F.xxhash64("id") % 1_000_000) < int(share * 1_000_000)).select("embedding").toPandas()

    def turned(embeddings: pd.Series) -> np.ndarray:
        x, norm = unit_rows(embeddings)
        return x / norm[:, None] @ axes

    low, high = plan_tiles(turned(sample.embedding)[:, :BOX_DIMENSIONS] if len(sample) else np.zeros((0, 1)), tiles)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                part = batch.iloc[start:start + CHUNK]
                z = turned(part.embedding)[:, None, :low.shape[1]]
                tile = ((z >= low) & (z < high)).all(axis=2).argmax(axis=1)
                gap = np.maximum(np.maximum(low - z, z - high), 0)
                near = (gap * gap).sum(axis=2) <= 2 - 2 * threshold + SLACK
                yield part.assign(tile=tile, others=[np.flatnonzero(row) for row in near])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", ignore_index=True)
        x, norm = unit_rows(group.embedding)
        unit, copies = x / norm[:, None] @ axes, group.copies.to_numpy()
        lead = leading_parts(unit)
        same = group.one[0] == group.two[0]
        first = np.arange(len(group)) if same else np.flatnonzero(group.tile == group.one)
        second = first if same else np.flatnonzero(group.tile == group.two)
        links, label = np.zeros(len(group), "int64"), np.arange(len(group))
        for start in range(0, len(first), CHUNK):
            rows, others = first[start:start + CHUNK], second[start:] if same else second
            i, j, products = similar_pairs(unit[rows], unit[others], lead[rows], lead[others], threshold)
            a, b = rows[i], others[j]
            close = np.flatnonzero(np.abs(products - threshold) < SLACK)
            i, j = a[close], b[close]
            products[close] = row_products(x, x, i, j) / (norm[i] * norm[j])
            linked = products >= threshold
            if same:
                linked &= a < b  # a pair within the tile counts once, a vector with itself never
            a, b = a[linked], b[linked]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            a, b = label[a], label[b]
            if (a != b).any():
                label = local_components(len(group), a[a != b], b[a != b])[label]
        found = links > 0
        return pd.DataFrame({"id": group.id[found], "n": links[found], "leader": group.id.to_numpy()[label[found]]})

    dealt = map_frames(distinct, deal, "embedding array<float>, id long, copies long, tile long, others array<long>")
    dealt = dealt.withColumn("other", F.explode("others")).select(
        "embedding", "id", "copies", "tile",
        F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"))
    found = materialize(dealt.groupBy("one", "two").applyInPandas(compare, "id long, n long, leader long"), "links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("leader").alias("b")))
    known = (distinct.join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
             .join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("embedding", F.xxhash64("embedding").alias("hash"),
                     (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    # Sorting for the join compares one number of most rows, not whole vectors.
    return (vectors.withColumn("hash", F.xxhash64("embedding")).join(known, ["hash", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
