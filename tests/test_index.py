"""The blocked word-to-comments index against a brute-force index.

Rows are made up for these tests; ids are spread unevenly on purpose, with
large gaps like those of ids assigned per input partition.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from chorus.operators import search as Q

WORDS = ["the", "cat", "sat", "on", "mat", "Dog", "dog's", "ÉTÉ", "été", "42", "x"]


def _rows():
    rows = []
    for i in range(240):
        cid = (i // 40) * (1 << 33) + i * 7 + 1
        words = [WORDS[(i * j + j) % len(WORDS)] for j in range(1 + i % 6)]
        body = " ".join(words) if i % 17 else None
        if i % 23 == 0:
            body = ""
        rows.append((cid, body))
    rows.append((5, "the the THE, the."))
    return rows


def _brute(rows):
    index = defaultdict(set)
    for cid, body in rows:
        if body is None:
            continue
        for tok in re.findall(r"[^\W_]+", body.lower()):
            index[tok].add(cid)
    return {t: sorted(ids) for t, ids in index.items()}


@pytest.fixture(scope="module")
def comments(spark):
    return spark.createDataFrame(_rows(), "comment_id long, body string")


@pytest.mark.parametrize("block_rows", [1, 7, 50, 10_000])
def test_blocks_concatenate_to_the_brute_force_index(comments, block_rows):
    want = _brute(_rows())
    blocks = Q.blocked_postings(comments, block_rows).collect()
    by_token = defaultdict(list)
    for r in blocks:
        assert r.n_comments == len(r.comment_ids) and r.first_comment_id == r.comment_ids[0]
        by_token[r.token].append((r.block, r.comment_ids))
    got = {}
    for tok, parts in by_token.items():
        parts.sort()
        assert len({b for b, _ in parts}) == len(parts)
        got[tok] = [cid for _, ids in parts for cid in ids]
    assert got == want


def test_blocks_stay_bounded_for_a_token_in_every_comment(spark):
    rows = [(i * 1009 + (i // 100) * (1 << 40), "the" + (" cat" if i % 3 else "")) for i in range(2000)]
    comments = spark.createDataFrame(rows, "comment_id long, body string")
    blocks = [r for r in Q.blocked_postings(comments, 200).collect() if r.token == "the"]
    assert sum(r.n_comments for r in blocks) == 2000
    assert len(blocks) >= 8
    assert max(r.n_comments for r in blocks) <= 300


def test_index_job_equals_brute_force(spark, tmp_path):
    from chorus.plans import search

    rows = _rows()
    spark.createDataFrame(rows, "comment_id long, body string").write.parquet(str(tmp_path / "comments.parquet"))
    got = {r.token: (list(r.comment_ids), r.n_comments)
           for r in search.inverted_index(spark, str(tmp_path), block_rows=9).collect()}
    want = {t: (ids, len(ids)) for t, ids in _brute(rows).items()}
    assert got == want
