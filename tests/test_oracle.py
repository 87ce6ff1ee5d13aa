"""Each exactly defined job against its DuckDB checking SQL.

Runs on the smallest tables and on the odd copy (nulls, repeated rows and
keys).  Floats are compared to 6 places and NaN equals NaN.
"""

from __future__ import annotations

import pytest

from chorus.plans import collection, rollups, search, topic, words
from tests.conftest import duck_rows, rows_of

CASES = [
    (collection, "comment_fragments"), (collection, "comment_words"),
    (collection, "fragment_sentences"), (collection, "sentence_tokens"),
    (collection, "sentence_classes"), (collection, "fragment_scores"),
    (collection, "comment_scores"), (collection, "sentence_class_counts"),
    (collection, "corpus_sentiment"), (collection, "corpus_word_counts"),
    (search, "term_matches"), (search, "vote_range_filter"), (search, "relevance_scores"),
    (search, "top_relevant_comments"), (search, "top_voted_comments"),
    (search, "term_document_frequency"), (search, "inverted_index"), (search, "term_match_counts"),
    (topic, "topic_sentiment"), (topic, "topic_sentiment_by_votes"), (topic, "topic_word_counts"),
    (topic, "topic_top_words"), (topic, "topic_daily_sentiment"), (topic, "forum_topic_sentiment"),
    (topic, "approx_topic_heavy_words"),
    (rollups, "forum_sentiment"), (rollups, "author_sentiment"), (rollups, "daily_sentiment"),
    (rollups, "forum_daily_sentiment"),
    (rollups, "sentiment_by_votescore"), (rollups, "most_negative_comments"),
    (rollups, "forum_top_words"), (rollups, "comment_quality_report"),
    (words, "word_sentiment"), (words, "topic_keywords"), (words, "weekly_rising_words"), (words, "lexicon_gaps"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_checking_sql(spark, request, module, name, which):
    tables_dir = request.getfixturevalue(which)
    got = rows_of(getattr(module, name)(spark, tables_dir))
    want = duck_rows(tables_dir, getattr(module, name.upper() + "_SQL"))
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
