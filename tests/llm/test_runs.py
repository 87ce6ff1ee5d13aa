"""Runs of repeated words, against a search that tries every period at every word."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chorus.llm import runs


def plain_runs(words, min_length, repeats):
    smallest = {}
    for q in range(len(words) // repeats, 0, -1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(min_length, repeats * q):
                smallest[start, i + q - start] = q
            i += i == start
    return sorted((s, n, q) for (s, n), q in smallest.items())


def plain_collapse(words, found):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in found))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_common_prefixes(words):
    index = runs.CommonPrefixes(np.array(words, "int64"))
    pairs = [(i, j) for i in range(len(words) + 1) for j in range(len(words) + 1) if i != j]
    for (i, j), got in zip(pairs, index(*np.array(pairs, "int64").reshape(-1, 2).T)):
        assert got == next((k for k in range(len(words)) if words[i + k:i + k + 1] != words[j + k:j + k + 1]
                            or max(i, j) + k >= len(words)), 0)


def texts():
    """Random texts, most with passages that repeat, also within each other."""
    rng = random.Random(5)
    for _ in range(300):
        words = [rng.choice("abcdefgh"[:rng.choice([1, 2, 8])]) for _ in range(rng.randrange(150))]
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(words) + 1)
            piece = [rng.choice("abcdefgh") for _ in range(rng.randint(1, 20))]
            words[at:at] = (piece * 12)[:rng.randint(1, 12 * len(piece))]
        yield words


@pytest.mark.parametrize("min_length,repeats,queries", [(24, 3, 500_000), (6, 3, 3), (1, 5, 50)])
def test_equals_plain_search(monkeypatch, min_length, repeats, queries):
    monkeypatch.setattr(runs, "QUERIES", queries)
    given_texts = list(texts())
    some = 0
    for i in range(0, len(given_texts), 7):
        for words, found in zip(given_texts[i:i + 7], runs.runs_of_texts(given_texts[i:i + 7], min_length, repeats)):
            want = plain_runs(words, min_length, repeats)
            assert [*map(tuple, found.tolist())] == sorted(want, key=lambda r: (r[0], r[2]))
            assert runs.collapse(words, found) == plain_collapse(words, want)
            some += len(want)
    assert some > 100


def test_table_of_texts(spark):
    rows = [None, "", " \n", "one", "go on " * 30, "a b c\n" * 9 + "d", "x " * 24, "x " * 23, "x " * 24, "w " * 100_000,
            "start " + "a b " * 20 + "middle " + "c d e " * 20 + "end"]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(rows)], "doc_id long, text string, runs string")
    for r in runs.periodic_runs(docs, ["doc_id", "runs"]).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", rows[r.doc.doc_id] or "")
        want = plain_runs(words, 24, 3) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(x) for x in r.runs] == want and r.doc.runs == "r"
        if len(words) < 1000:
            assert r.collapsed == plain_collapse(words, want)
        best = max(want, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=None)
        assert (r.strongest and tuple(r.strongest)) == best
    assert runs.periodic_runs(docs.limit(0), ["doc_id"]).collect() == []
