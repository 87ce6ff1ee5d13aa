"""Author influence against the exact solution of its equations."""

import numpy as np
import pytest

from chorus.operators.influence import author_influence
from chorus.plans import authors

COMMENTS = "comment_id long, author string, parent_id long"


def exact(rows):
    """Solve influence = 0.15/N + 0.85 * (what silent authors and repliers pass on) directly."""
    author_of = {i: a for i, a, _ in rows}
    names = sorted({a for _, a, _ in rows if a is not None})
    place = {a: i for i, a in enumerate(names)}
    sent = np.zeros((len(names), len(names)))
    for _, a, parent in rows:
        to = author_of.get(parent)
        if a is not None and to is not None and to != a:
            sent[place[a], place[to]] += 1
    passed = np.where(sent.sum(axis=1, keepdims=True) > 0, sent / np.maximum(sent.sum(axis=1, keepdims=True), 1), 1 / len(names))
    x = np.linalg.solve(np.eye(len(names)) - 0.85 * passed.T, np.full(len(names), 0.15 / len(names)))
    return {a: (int(sent[:, i].sum()), x[i]) for a, i in place.items()}


def check(got, want):
    got = {r.author: (r.n_received, r.influence) for r in got}
    assert {a: n for a, (n, _) in got.items()} == {a: n for a, (n, _) in want.items()}
    assert all(got[a][1] == pytest.approx(x, rel=1e-4) for a, (_, x) in want.items())
    assert sum(x for _, x in got.values()) == pytest.approx(1)
    unanswered = {round(x, 12) for n, x in got.values() if not n}
    assert len(unanswered) <= 1 and all(x >= min(unanswered, default=0) - 1e-12 for _, x in got.values())


@pytest.mark.parametrize("rows", [
    [(1, "a", None), (2, "b", 1), (3, "b", 1), (4, "c", 2), (5, "a", 4), (6, None, 1), (7, "d", 6), (8, "a", 1), (9, "e", 99),
     (11, "x", 12), (12, "y", 11),  # they only answer each other
     *((i, f"u{i}", i - 1) for i in range(21, 30))],  # a chain
    [(1, "alone", None)],
])
def test_small_graphs(spark, rows):
    check(author_influence(spark.createDataFrame(rows, COMMENTS)).collect(), exact(rows))


def test_no_authors(spark):
    assert author_influence(spark.createDataFrame([(1, None, None)], COMMENTS)).collect() == []


def test_stored_tables(spark, small):
    rows = spark.read.parquet(f"{small}/comments.parquet").select("comment_id", "author", "parent_id").collect()
    check(authors.author_influence(spark, small).collect(), exact([tuple(r) for r in rows]))
