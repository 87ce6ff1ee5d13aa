"""Estimates within their stated error of the exact values."""

from __future__ import annotations

import math

import pytest

from chorus.plans import rollups, topic
from chorus.plans.topic import topic_word_counts_of
from chorus.sources.tables import read_table
from tests.conftest import duck_rows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_distinct_counts_within_five_percent(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    for job, sql in [(rollups.approx_distinct_authors, rollups.APPROX_DISTINCT_AUTHORS_EXACT_SQL),
                     (rollups.approx_distinct_words, rollups.APPROX_DISTINCT_WORDS_EXACT_SQL)]:
        exact = {r[0]: r[1] for r in duck_rows(tables_dir, sql)}
        got = {r[0]: r[1] for r in job(spark, tables_dir).collect()}
        assert got.keys() == exact.keys()
        for k, e in exact.items():
            assert abs(got[k] - e) <= max(1, 0.05 * e), (k, got[k], e)


def test_quantiles_within_rank_error(spark, small):
    from chorus.operators import sentiment as S
    scores = S.score_comments(read_table(spark, small, "comments"), read_table(spark, small, "lexicon"),
                              keep=["forum"]).collect()
    per_forum = {}
    for r in scores:
        if not math.isnan(r.sentiment):
            per_forum.setdefault(r.forum, []).append(r.sentiment)
    got = {r.forum: r for r in rollups.approx_sentiment_quantiles(spark, small).collect()}
    assert got.keys() == per_forum.keys()
    for forum, values in per_forum.items():
        values.sort()
        n = len(values)
        assert got[forum].n_scored == n
        for p, est in [(0.5, got[forum].p50), (0.9, got[forum].p90)]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (forum, est)
            assert min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_heavy_words_bounds(spark, small):
    exact = {r.word: r.n for r in topic_word_counts_of(read_table(spark, small, "comments"), "the", None).collect()}
    total = sum(exact.values())
    got = {r.word: r.est_n for r in topic.approx_topic_heavy_words(spark, small, term="the").collect()}
    for w, n in exact.items():
        if n >= 0.001 * total:
            assert w in got
        if n < 0.0005 * total:
            assert w not in got
    for w, e in got.items():
        assert abs(e - exact[w]) <= 0.0005 * total
