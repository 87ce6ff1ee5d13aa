"""Sentence models: a user model's batching and checks, and the trained classifier."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from chorus.operators import model as M
from chorus.operators import sentiment as S
from chorus.operators import text as X
from chorus.plans import collection, models
from chorus.plans.topic import topic_sentiment_of
from chorus.sources.tables import read_table


def length_model():
    return lambda texts: [len(t) % 5 for t in texts]


def test_user_model_keeps_rows_aligned(spark, small):
    got = {tuple(r[:3]): r[3] for r in models.sentence_classes_model(spark, small, length_model, 7).collect()}
    sentences = X.comment_sentences(read_table(spark, small, "comments")).collect()
    assert len(got) == len(sentences)
    for r in sentences:
        assert got[(r.comment_id, r.fragment_pos, r.sentence_pos)] == len(r.sentence) % 5


@pytest.mark.parametrize("bad", [lambda ts: [5 for _ in ts], lambda ts: [0 for _ in ts][1:]],
                         ids=["out_of_range", "wrong_length"])
def test_user_model_output_is_checked(spark, small, bad):
    with pytest.raises(Exception):
        models.sentence_classes_model(spark, small, lambda: bad).collect()


def test_user_model_on_empty_input(spark, small):
    comments = read_table(spark, small, "comments").where(F.lit(False))
    assert S.sentence_classes(comments, scorer=S.model_scorer(length_model)).count() == 0


def test_trained_model_keeps_the_unscorable_set(spark, small):
    trained = {r.comment_id: r.sentiment for r in models.comment_scores_trained_model(spark, small).collect()}
    lex = {r.comment_id: r.sentiment for r in collection.comment_scores(spark, small).collect()}
    assert trained.keys() == lex.keys()
    for k, v in lex.items():
        assert math.isnan(v) == math.isnan(trained[k])
        if not math.isnan(v):
            assert 0.0 <= trained[k] <= 4.0
    a = models.topic_sentiment_trained_model(spark, small, term="the").first()
    b = topic_sentiment_of(read_table(spark, small, "comments"), read_table(spark, small, "lexicon"), "the").first()
    assert a.n_scored == b.n_scored


def test_classifier_beats_the_bar(spark, data_root):
    tables_dir = f"{data_root}/sf0.1"
    predicted = models.train_sentence_classifier(spark, tables_dir)
    labels = read_table(spark, tables_dir, "labeled_sentences")
    joined = predicted.join(labels, "sentence_id")
    n = joined.count()
    acc = joined.agg(F.avg((F.col("predicted_class") == F.col("label")).cast("double"))).first()[0]
    assert n >= 500 and acc >= 0.35
    assert joined.where(~F.col("label").between(0, 4)).count() == 0
    assert joined.where(F.pmod("sentence_id", F.lit(10)) != 0).count() == 0


def test_features_are_the_same_with_a_lexicon_of_any_size(spark, monkeypatch):
    texts = ["not good, good", "isn't bad", "n't bad", "", None, "never no good", "good not", "Good\tGOOD odd", "!"]
    sentences = spark.createDataFrame(list(enumerate(texts)), "id long, sentence string")
    lexicon = spark.createDataFrame([("good", 3), ("good", 1), ("bad", -2), ("not", 4), ("odd", None), (None, 5)], "word string, valence int")
    rows = lambda: sorted(map(tuple, M.sentence_features(sentences, lexicon).select("id", "tokens", "lex_total", "lex_class").collect()))
    held = rows()
    assert [r[2] for r in held] == [0, 2, -2, 0, 0, -4, 4, 8, 0]
    monkeypatch.setattr(M, "BROADCAST_ROW_LIMIT", 1)
    assert rows() == held
