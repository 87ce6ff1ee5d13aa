"""The change-feed merge against a literal row-by-row fold, and the jobs built on it."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chorus.operators import sentiment as S
from chorus.plans import changes as P
from chorus.sources.tables import read_table
from tests.feed_reference import reference_merge, reference_rejects

COLS = ["comment_id", "forum", "author", "parent_id", "created_at", "edited_at", "votescore", "body"]


def _plain(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "item"):
        v = v.item()
    return v


def _frames(spark, tables_dir):
    c = read_table(spark, tables_dir, "comments").toPandas()
    u = read_table(spark, tables_dir, "comment_updates").toPandas()
    return c, u


@pytest.mark.parametrize("which", ["small", "odd"])
def test_merge_and_rejects_match_the_fold(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    c, u = _frames(spark, tables_dir)
    want = Counter(tuple(_plain(r[k]) for k in COLS) for r in reference_merge(c, u).values())
    got = Counter(tuple(_plain(x) for x in r) for r in P.merge_comment_updates(spark, tables_dir).collect())
    assert got == want
    bad, _ = reference_rejects(c, u)
    want_bad = Counter((k, _plain(v[0]), v[1], v[2]) for k, v in bad.items())
    got_bad = Counter(tuple(_plain(x) for x in r) for r in P.comment_update_rejects(spark, tables_dir).collect())
    assert got_bad == want_bad


def test_merge_ignores_row_order_and_redelivery(spark, small):
    comments = read_table(spark, small, "comments")
    updates = read_table(spark, small, "comment_updates")
    shuffled = updates.unionByName(updates.sample(fraction=0.3, seed=7)).orderBy(F.rand(3))
    a = Counter(tuple(r) for r in P.merged_collection(comments, updates)[0].collect())
    b = Counter(tuple(r) for r in P.merged_collection(comments, shuffled)[0].collect())
    assert a == b


def test_refresh_equals_scores_of_the_merged_collection(spark, small):
    refreshed = {r.comment_id: r.sentiment for r in P.refresh_comment_scores(spark, small).collect()}
    merged, _ = P.merged_collection(read_table(spark, small, "comments"),
                                    read_table(spark, small, "comment_updates"))
    want = {r.comment_id: r.sentiment
            for r in S.score_comments(merged, read_table(spark, small, "lexicon")).collect()}
    assert refreshed.keys() == want.keys()
    for k, v in want.items():
        assert (math.isnan(v) and math.isnan(refreshed[k])) or v == refreshed[k]


def test_edit_shift_compares_snapshot_and_merged_bodies(spark, small):
    rows = P.edit_sentiment_shift(spark, small).collect()
    comments = {r.comment_id: r.body for r in read_table(spark, small, "comments").collect()}
    merged, _ = P.merged_collection(read_table(spark, small, "comments"),
                                    read_table(spark, small, "comment_updates"))
    after = {r.comment_id: r.body for r in merged.collect()}
    want = {k for k in comments if k in after and comments[k] != after[k]}
    assert {r.comment_id for r in rows} == want
    for r in rows:
        if comments[r.comment_id] is None:
            assert r.old_sentiment is None
        if after[r.comment_id] is None:
            assert r.new_sentiment is None
