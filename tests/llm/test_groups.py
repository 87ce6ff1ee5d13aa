"""Near-duplicates by fingerprint and by cosine, and connected components, against brute force."""

import numpy as np
import pytest
import xxhash

from chorus.llm import components, cosine, simhash


def smallest_reachable(n, pairs):
    label = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_connected_components(spark):
    rng = np.random.default_rng(3)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 120, (90, 2))] + [(i, i + 1) for i in range(200, 260)] + [(7, 7)]
    want = smallest_reachable(261, pairs)
    got = {r.node: r.component for r in components.connected_components(
        spark.createDataFrame(pairs, "a long, b long")).collect()}
    touched = {x for a, b in pairs if a != b for x in (a, b)}
    assert got == {x: want[x] for x in touched}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("shards", [1, 16])
def test_search_finds_every_near_pair(shards):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 200, dtype="u8")
    values = np.unique(np.concatenate([base] + [base ^ (np.uint64(1) << rng.integers(0, 64, 200, dtype="u8"))
                                                for _ in range(20)]))
    want = set(zip(*np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values) <= 2, 1))))
    found = set()
    tree = simhash.plan_shards(values[::3], shards)
    for _, rows, home in simhash.route(tree, values, np.ones(len(values), bool), 2):
        for a, b in simhash.search(values[rows], home, 2):
            found |= {(min(x, y), max(x, y)) for x, y in zip(rows[a], rows[b]) if x != y}
    assert found == want


def test_near_duplicates(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    texts = [None, "", " \t\n", "one", "One", "one two three", "É one two three", long, long + " end", long.upper()]
    rows = simhash.near_duplicates(spark.createDataFrame(
        [(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, bits string")).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts)
    assert [got[i].component_id for i in range(10)] == [0, 0, 0, 3, 3, 5, 6, 7, 7, 7]
    assert got[3].fingerprint == f"{xxhash.xxh64_intdigest(b'one', 42):016x}" and got[0].fingerprint == "0" * 16
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_vectors(spark, monkeypatch):
    monkeypatch.setattr(cosine, "TILE_ROWS", 60)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    near = [base[i % 60] + rng.normal(size=16) * rng.choice([0.1, 0.3, 0.45]) for i in range(200)]
    vectors = [v.astype("float32").tolist() for v in [*base, *near]] + [base[0].astype("float32").tolist()] * 5
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3]
    x = np.array(vectors, "float32").astype("float64")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    want = smallest_reachable(len(vectors), list(zip(*np.nonzero(linked))))
    rows = cosine.similar_vectors(spark.createDataFrame(
        [(i, v, i) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<float>, n_links int")).collect()
    got = {r.vec_id: r for r in rows}
    assert len(rows) == len(vectors) + len(odd) and linked.sum() > 300
    for i in range(len(vectors)):
        assert (got[i].n_links, got[i].component_id) == (linked[i].sum(), want[i])
    for i in range(len(vectors), len(got)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    assert cosine.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("few", [0.0, 1.0])
def test_similar_pairs(monkeypatch, few):
    monkeypatch.setattr(cosine, "FEW", few)
    rng = np.random.default_rng(4)
    a = rng.normal(size=(50, 24))
    b = np.concatenate([a + rng.normal(size=a.shape) * scale for scale in (0.1, 0.4, 0.5, 3)])
    a, b = (x / np.linalg.norm(x, axis=1)[:, None] for x in (a, b))
    i, j, products = cosine.similar_pairs(a, b, cosine.leading_parts(a), cosine.leading_parts(b), 0.9)
    assert np.allclose(products, (a @ b.T)[i, j])
    near = products >= 0.9
    assert sorted(zip(i[near], j[near])) == sorted(zip(*np.nonzero(a @ b.T >= 0.9))) and near.sum() > 50


def test_similar_vectors_with_signed_zeros_and_repeated_ids(spark):
    vectors = [(5, [0.0, 1.0, 0.0]), (5, [-0.0, 1.0, 0.0]), (7, [0.0, 1.0, -0.0]), (7, [1.0, 0.0, 0.0]), (8, None), (8, None)]
    found = cosine.similar_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    assert sorted(tuple(r) for r in found.collect()) == [
        (5, 2, 5, True), (5, 2, 5, True), (7, 0, 7, True), (7, 2, 5, False), (8, 0, 8, True), (8, 0, 8, True)]
    # whole vectors are compared only where their hashes are equal
    assert "Join LeftOuter, ((hash" in found._jdf.queryExecution().optimizedPlan().toString()
