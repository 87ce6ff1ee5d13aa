"""Physical plans: shuffles, broadcasts, pushdown and map-side top-k."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from chorus.operators import changes as C
from chorus.operators import sentiment as S
from chorus.operators import search as Q
from chorus.operators.counts import top_n_per_group
from chorus.operators.model import sentence_features
from chorus.plans.rollups import most_negative_comments
from chorus.plans.threads import thread_sentiment
from chorus.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(spark, df) -> list[str]:
    """The columns that each exchange between tasks moves."""
    text = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", text)


def test_scoring_shuffles_no_text_and_broadcasts_the_lexicon(spark, small):
    scores = S.score_comments(read_table(spark, small, "comments"), read_table(spark, small, "lexicon"),
                              keep=["forum"])
    text = plan(scores)
    assert text.count("Exchange hashpartitioning") == 2
    assert "BroadcastHashJoin" in text and "BroadcastExchange" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text
    moved = shuffled_columns(spark, scores)
    assert len(moved) == 2
    assert not any(c in cols for cols in moved for c in ("body", "fragment#", "sentence#", "token"))


def test_scoring_compiles_the_work_on_tokens(spark, small):
    text = plan(S.lexicon_totals(S.sentence_frame(read_table(spark, small, "comments")).where("sentence_pos >= 0"),
                                 read_table(spark, small, "lexicon"), ["comment_id", "fragment_pos", "sentence_pos"]))
    assert "inline(arrays_zip(" in text and "transform(" not in text


def test_words_without_a_valence_are_dropped_before_they_are_summed(spark, small):
    text = plan(S.score_comments(read_table(spark, small, "comments"), read_table(spark, small, "lexicon")))
    assert re.search(r"Filter \(isnotnull\(valence#\d+\) OR isnull\(previous#\d+\)\)\n.*BroadcastHashJoin", text)


def test_most_negative_comments_sum_only_words_with_a_valence(spark, small):
    text = plan(most_negative_comments(spark, small))
    assert "transform(" not in text
    assert re.search(r"HashAggregate.*\n\s*\+- Project.*\n\s*\+- Filter \(isnotnull\(valence", text)


def test_features_of_a_trained_model_read_the_text_once(spark, small):
    sentences = S.sentence_frame(read_table(spark, small, "comments"))
    text = plan(sentence_features(sentences, read_table(spark, small, "lexicon")))
    assert len(re.findall(r"FileScan parquet \[[^\]]*body", text)) == 1


def test_features_of_a_trained_model_move_no_text(spark, small):
    sentences = S.sentence_frame(read_table(spark, small, "comments"))
    assert shuffled_columns(spark, sentence_features(sentences, read_table(spark, small, "lexicon"))) == []


def test_threads_are_joined_with_scores_and_not_with_text(spark, small):
    text = spark._jvm.PythonSQLUtils.explainString(thread_sentiment(spark, small)._jdf.queryExecution(), "formatted")
    assert "sentiment" in text and "body" not in text


def test_feed_is_folded_before_it_is_shuffled(spark, small):
    folded = C.fold_updates(read_table(spark, small, "comment_updates"))
    moved = shuffled_columns(spark, folded)
    assert len(moved) == 1 and "update_id" not in moved[0]


def test_vote_filter_reaches_the_scan_and_only_needed_columns_are_read(spark, small):
    df = Q.filter_range(read_table(spark, small, "comments"), "votescore", 2).select("comment_id", "votescore")
    text = plan(df)
    assert "GreaterThanOrEqual(votescore,2)" in text
    assert "body" not in text.split("ReadSchema")[1].split("\n")[0]


def test_per_group_top_k_limits_before_the_shuffle(spark, small):
    df = top_n_per_group(read_table(spark, small, "comments"), ["forum"], [F.desc("votescore")], 10)
    text = plan(df)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_top_k_needs_no_global_sort(spark, small):
    df = Q.select_topic(read_table(spark, small, "comments"), "the", 2, 100)
    text = plan(df)
    assert "TakeOrderedAndProject" in text
    assert "rangepartitioning" not in text


def test_topic_ranking_moves_no_bodies_and_starts_no_job(spark, small):
    comments = read_table(spark, small, "comments")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("plan-only", "building a plan")
    df = Q.select_topic(comments, "the", 2, 100)
    assert not tracker.getJobIdsForGroup("plan-only")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    moved = [line for line in df._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Window [" in line]
    assert moved and not any("body" in line for line in moved)


def test_top_of_buckets_keeps_the_first_rows_of_all(spark):
    df = spark.range(5000).selectExpr("id as comment_id", "id % 97 as votescore")
    order = [F.desc("votescore"), F.asc("comment_id")]
    few = Q.top_of_buckets(df, order, 7, buckets=20)
    assert few.count() == 140
    assert few.orderBy(*order).limit(7).collect() == df.orderBy(*order).limit(7).collect()
