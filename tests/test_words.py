"""Word jobs: agreement with the single-topic job, and hand-made counts with empty cells."""

import math

import pytest

from chorus.plans import topic, words
from chorus.sources.tables import COMMENTS, LABELED_SENTENCES, LEXICON


def stored(spark, path, bodies, created=None):
    """A tables folder with made-up comments, one for each body."""
    created = created or ["2026-01-05 00:00:00"] * len(bodies)
    rows = [(i, "f", "a", None, at, None, 5, body) for i, (body, at) in enumerate(zip(bodies, created))]
    raw = spark.createDataFrame(rows, "a long, b string, c string, d long, e string, f string, g long, h string").toDF(*COMMENTS.names)
    raw.select(*(raw[f.name].cast(f.dataType) for f in COMMENTS)).write.parquet(f"{path}/comments.parquet")
    return str(path)


@pytest.mark.parametrize("term", ["reddit", "stupid", "the", "not"])
def test_word_sentiment_equals_topic_sentiment(spark, small, term):
    got = {r.token: r for r in words.word_sentiment(spark, small).where(f"token = '{term}'").collect()}
    want = topic.topic_sentiment(spark, small, term, rows=None).first()
    if want.n_scored:
        assert got[term].n_scored == want.n_scored and got[term].avg_sentiment == pytest.approx(want.avg_sentiment)


def test_keywords_with_empty_cells(spark, tmp_path):
    tables = stored(spark, tmp_path, ["stupid only only", "stupid only both", "both rest", "rest", None, ""])
    got = {r.token: r for r in words.topic_keywords(spark, tables).collect()}
    # 'only' is in both of the two comments on the topic and in none of the three others
    want = 2 * (2 * math.log(2 / (2 * 2 / 5)) + 3 * math.log(3 / (3 * 3 / 5)))
    assert got["only"].n_topic == 2 and got["only"].score == pytest.approx(want) and got["only"].rank == 1
    assert set(got) == {"only", "both"}


@pytest.mark.parametrize("bodies", [["nothing here", None], ["stupid a", "so stupid"]])
def test_no_keywords_without_both_sides(spark, tmp_path, bodies):
    assert words.topic_keywords(spark, stored(spark, tmp_path, bodies)).collect() == []


def test_invalid_term_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="search term"):
        words.topic_keywords(spark, str(tmp_path), "two words")


def test_rising_words_compare_with_all_earlier_weeks(spark, tmp_path):
    bodies = ["old news", "old old", "new old", "new news", "late"]
    created = ["2026-01-04 23:59:59.999999", "2026-01-05 00:00:00", "2026-01-12 10:00:00", "2026-01-18 10:00:00", "2026-02-02 00:00:00"]
    got = [(str(r.week), r.token, r.n_week, r.n_before) for r in
           words.weekly_rising_words(spark, stored(spark, tmp_path, bodies, created)).orderBy("week", "rank").collect()]
    assert got == [("2026-01-12", "new", 2, 0), ("2026-02-02", "late", 1, 0)]


def test_gaps_count_repeated_tokens_once(spark, tmp_path):
    tables = stored(spark, tmp_path, ["Zorb zorb! ZORB. good don't 42", "zorb never", None])
    spark.createDataFrame([("good", 3)], LEXICON).write.parquet(f"{tables}/lexicon.parquet")
    spark.createDataFrame([(1, "Zorb zorb", 4), (2, "zorb?", 1), (3, "zorb", None), (4, "zorb", -1)], LABELED_SENTENCES) \
        .write.parquet(f"{tables}/labeled_sentences.parquet")
    assert [tuple(r) for r in words.lexicon_gaps(spark, tables).collect()] == [("zorb", 2, 2, 2.5)]
