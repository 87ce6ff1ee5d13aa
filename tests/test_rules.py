"""The scoring and search rules on small hand-built rows.

All rows and the word list are made up for these tests.
"""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chorus.functions.text import java_split, normalize_term
from chorus.operators import search as Q
from chorus.operators import sentiment as S
from chorus.operators import text as X
from chorus.plans.topic import topic_sentiment_of, topic_word_counts_of

LEXICON = [("good", 3), ("great", 3), ("superb", 5), ("bad", -3), ("awful", -3),
           ("terrible", -3), ("hate", -3), ("stupid", -2)]

ROLL_UP = [
    (1, "Good.", 3.0), (2, "Good! Bad! Bad. Superb.", 2.833333), (3, "Good..Bad", None),
    (4, "Good...", 3.0), (5, "Good. ", None), (6, ".Good", None), (7, "", None), (8, "...", None),
    (9, "Not good", 1.0), (10, "Pi is 3.14", 2.0), (11, "Awful terrible!", 0.0),
    (12, "Good.\n", None), (13, "Good!  ", 3.0), (14, "?!", 2.0),
]

SEARCH = [
    (1, "Reddit is good.", 5), (2, "reddit reddit bad.", 2), (3, "I hate reddit.", 1),
    (4, "subreddit is great.", 9), (5, "reddit..good", 3), (6, "reddit, superb!", None),
    (7, "stupid  Stupid stupid. ", -4), (8, " stupid\nidea", 0),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "word string, valence int")


@pytest.fixture(scope="module")
def rollup(spark):
    return spark.createDataFrame([(i, b) for i, b, _ in ROLL_UP], "comment_id long, body string")


@pytest.fixture(scope="module")
def search_rows(spark):
    return spark.createDataFrame(SEARCH, "comment_id long, body string, votescore long")


def test_comment_scores_follow_the_three_means(rollup, lexicon):
    got = {r.comment_id: r.sentiment for r in S.score_comments(rollup, lexicon).collect()}
    for cid, _, want in ROLL_UP:
        if want is None:
            assert math.isnan(got[cid]), cid
        else:
            assert round(got[cid], 6) == want, cid


def test_mean_over_scored_comments(rollup, lexicon, spark):
    row = S.mean_sentiment(S.score_comments(rollup, lexicon)).first()
    assert (round(row.avg_sentiment, 6), row.n_scored) == (2.104167, 8)
    only_nan = rollup.where(F.col("comment_id").isin(3, 5, 6, 7, 8, 12))
    assert tuple(S.mean_sentiment(S.score_comments(only_nan, lexicon)).first()) == (0.0, 0)
    empty = rollup.where(F.lit(False))
    assert tuple(S.mean_sentiment(S.score_comments(empty, lexicon)).first()) == (0.0, 0)


def test_totals_of_odd_sentences_and_word_lists(spark):
    words = spark.createDataFrame([("good", 3), ("good", 1), ("odd", None), (None, 2), ("not", 5)], "word string, valence int")
    texts = [(1, "Good day"), (2, "not good"), (3, None), (4, ""), (5, " \t"), (6, "An odd thing"), (7, "isn't never good"),
             (8, "not odd good"), (9, "n't good"), (10, None), (10, "good"), (11, "not a good"), (12, "good not"), (12, "good")]
    found = S.lexicon_totals(spark.createDataFrame(texts, "id long, sentence string"), words, ["id"]).collect()
    assert {r.id: r.total for r in found} == {1: 4, 2: -4, 3: None, 4: None, 5: None, 6: 0, 7: -4, 8: 4, 9: 4, 10: 4, 11: 4, 12: 8}
    assert len(found) == 12


def test_fragment_scores_keep_empty_fragments(rollup, lexicon):
    got = {(r.comment_id, r.fragment_pos): r.sentiment for r in S.score_fragments(rollup, lexicon).collect()}
    assert math.isnan(got[(3, 1)]) and got[(3, 0)] == 3.0 and got[(3, 2)] == 1.0
    assert math.isnan(got[(7, 0)])
    assert not any(k[0] == 8 for k in got)


def test_sentences_and_tokens(spark):
    df = spark.createDataFrame([(1, "Good! Bad! Bad"), (2, "?!"), (3, "don't don’t x")],
                               "comment_id long, body string")
    sents = {(r.comment_id, r.sentence_pos): r.sentence for r in X.comment_sentences(df).collect()}
    assert [sents[(1, i)] for i in range(3)] == ["Good!", " Bad!", " Bad"]
    assert sents[(2, 0)] == "?!"
    toks = [r.token for r in X.tokenize(X.comment_sentences(df.where("comment_id = 3")))
            .orderBy("token_pos").collect()]
    assert toks == ["don't", "don", "’", "t", " ", "x"]


def java_split_reference(s: str, sep: str) -> list[str]:
    """String.split(sep) of the JDK: trailing empty strings removed."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="a. \n", max_size=8), min_size=1, max_size=40))
def test_split_matches_the_jdk(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(java_split(F.col("s"), ".").alias("p"), java_split(F.col("s"), " ").alias("w")).collect()
    for t, r in zip(texts, got):
        assert r.p == java_split_reference(t, ".")
        assert r.w == java_split_reference(t, " ")


def test_words_keep_case_punctuation_and_empty_words(search_rows):
    got = {r.word: r.n for r in topic_word_counts_of(search_rows, "stupid", None).collect()}
    assert got == {"": 2, "stupid": 1, "Stupid": 1, "stupid.": 1, "stupid\nidea": 1}


def test_term_match_vote_filter_and_orders(search_rows):
    ids = sorted(r.comment_id for r in Q.filter_term(search_rows, "reddit").collect())
    assert ids == [1, 2, 3, 5, 6]
    ranged = sorted(r.comment_id for r in Q.filter_range(search_rows, "votescore", 2).collect())
    assert ranged == [1, 2, 4, 5]
    by_rel = [r.comment_id for r in Q.select_topic(search_rows, "reddit", 2, 100, "relevance").collect()]
    assert by_rel == [2, 5, 1]
    by_votes = [r.comment_id for r in Q.select_topic(search_rows, "reddit", 2, 100, "votescore").collect()]
    assert by_votes == [1, 5, 2]


def test_topic_sentiment_drops_without_replacing(search_rows, lexicon):
    assert tuple(topic_sentiment_of(search_rows, lexicon, "reddit").first()) == (2.0, 2)
    assert tuple(topic_sentiment_of(search_rows, lexicon, "Reddit ", rows=2).first()) == (1.0, 1)


@pytest.mark.parametrize("term", [None, "", "  ", "two words", "re-ddit", "reddit!"])
def test_invalid_terms_are_rejected(term):
    with pytest.raises(ValueError):
        normalize_term(term)


def test_valid_terms_are_normalised():
    assert normalize_term("  Réddit\t") == "réddit"


def test_an_author_without_bodies_has_a_row_of_zeros(spark, tmp_path):
    from chorus.plans.rollups import author_sentiment
    from chorus.sources.tables import COMMENTS, LEXICON

    rows = [(1, "f", "silent", None, None, None, 1, None), (2, "f", "loud", None, None, None, 1, "fine."),
            (3, "f", None, None, None, None, 1, "no name")]
    spark.createDataFrame(rows, COMMENTS).write.parquet(str(tmp_path / "comments.parquet"))
    spark.createDataFrame([("fine", 3)], LEXICON).write.parquet(str(tmp_path / "lexicon.parquet"))
    got = {r.author: tuple(r)[1:] for r in author_sentiment(spark, str(tmp_path)).collect()}
    assert got == {"silent": (0, 0, 0.0), "loud": (1, 1, 3.0)}
