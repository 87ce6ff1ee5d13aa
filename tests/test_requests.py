"""The request queue against running each valid request on its own."""

from __future__ import annotations

from chorus.functions.text import normalize_term
from chorus.plans import requests as P
from chorus.plans.topic import topic_sentiment_of, topic_word_counts_of
from chorus.sources.tables import read_table


def _settings(r, rows_default, votes_default):
    try:
        term = normalize_term(r.term)
    except ValueError:
        return None
    if r.max_rows is not None and r.max_rows < 1:
        return None
    if r.order_by not in (None, "relevance", "votescore"):
        return None
    votes = votes_default if r.min_votes is None else r.min_votes
    rows = rows_default if r.max_rows is None else r.max_rows
    return term, votes, rows, r.order_by or "relevance"


def test_queue_answers_equal_single_runs(spark, small):
    reqs = read_table(spark, small, "topic_requests").collect()
    comments = read_table(spark, small, "comments")
    lexicon = read_table(spark, small, "lexicon")
    sentiment = {r.request_id: (r.avg_sentiment, r.n_scored)
                 for r in P.topic_request_sentiment(spark, small).collect()}
    words = {}
    for r in P.topic_request_word_counts(spark, small).collect():
        words.setdefault(r.request_id, {})[r.word] = r.n
    checked = 0
    for r in reqs:
        if r.job == "sentiment":
            s = _settings(r, 100, 2)
            if s is None:
                assert r.request_id not in sentiment
                continue
            want = topic_sentiment_of(comments, lexicon, s[0], s[1], s[2], s[3]).first()
            got = sentiment[r.request_id]
            assert abs(got[0] - want[0]) < 1e-9 and got[1] == want[1], r
        else:
            s = _settings(r, 10000, None)
            if s is None:
                assert r.request_id not in words
                continue
            want = {x.word: x.n for x in topic_word_counts_of(comments, s[0], s[2], s[1], s[3]).collect()}
            assert words.get(r.request_id, {}) == want, r
        checked += 1
    assert checked > 50
