"""Jobs over the whole comment collection: text steps, scores and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.config import new_output_dir
from chorus.operators import sentiment as S
from chorus.operators import text as X
from chorus.operators.counts import count_words
from chorus.plans.sql_steps import SCORING_CTES, WORDS_CTES, with_ctes
from chorus.sources.sinks import write_result
from chorus.sources.tables import read_table, spread_scan


def _comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comments")


def _lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lexicon")


def comment_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every body cut at each period: ``(comment_id, fragment_pos, fragment)``."""
    return X.split_fragments(_comments(spark, tables_dir))


def comment_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every body cut at single spaces: ``(comment_id, word_pos, word)``."""
    return X.split_words(_comments(spark, tables_dir))


def fragment_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences of every fragment: ``(comment_id, fragment_pos, sentence_pos, sentence)``."""
    return X.comment_sentences(_comments(spark, tables_dir))


def sentence_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case scoring tokens of every sentence, with ``token_pos``."""
    return X.tokenize(X.comment_sentences(_comments(spark, tables_dir)))


def sentence_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon class 0..4 of every sentence."""
    return S.sentence_classes(spread_scan(_comments(spark, tables_dir)), _lexicon(spark, tables_dir))


def fragment_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sentence class of every fragment; NaN for a fragment without sentences."""
    return S.score_fragments(spread_scan(_comments(spark, tables_dir)), _lexicon(spark, tables_dir))


def comment_scores(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Score every comment and write the scores table ``(comment_id, sentiment)``.

    The scores come out hash partitioned by ``comment_id``, so each written
    file holds one hash range of keys.  Returns the written table.
    """
    scores = S.score_comments(spread_scan(_comments(spark, tables_dir)), _lexicon(spark, tables_dir))
    return write_result(scores, out or new_output_dir(spark, "comment_scores"))


def sentence_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of sentences in each class 0..4, all five classes present."""
    counts = S.sentence_classes(spread_scan(_comments(spark, tables_dir)), _lexicon(spark, tables_dir)) \
        .groupBy("sentiment_class").agg(F.count("*").alias("n"))
    classes = spark.range(5).select(F.col("id").cast("int").alias("sentiment_class"))
    return (classes.join(F.broadcast(counts), "sentiment_class", "left")
            .select("sentiment_class", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def corpus_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: average score of the scored comments, their count, and all bodies."""
    scores = S.score_comments(spread_scan(_comments(spark, tables_dir)), _lexicon(spark, tables_dir))
    return scores.agg(*S.sentiment_summary(), F.count("*").alias("n_comments")) \
        .select("avg_sentiment", "n_scored", "n_comments")


def corpus_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every raw word over the whole collection: ``(word, n)``."""
    return count_words(X.split_words(spread_scan(_comments(spark, tables_dir).select("comment_id", "body"))))


COMMENT_FRAGMENTS_SQL = with_ctes(SCORING_CTES) + \
    "SELECT comment_id, fragment_pos, fragment FROM c_fr"

COMMENT_WORDS_SQL = with_ctes(WORDS_CTES) + "SELECT comment_id, word_pos, word FROM w_words"

FRAGMENT_SENTENCES_SQL = with_ctes(SCORING_CTES) + \
    "SELECT comment_id, fragment_pos, sentence_pos, sentence FROM c_se"

SENTENCE_TOKENS_SQL = with_ctes(SCORING_CTES) + \
    "SELECT comment_id, fragment_pos, sentence_pos, token_pos, token FROM c_tk"

SENTENCE_CLASSES_SQL = with_ctes(SCORING_CTES) + \
    "SELECT comment_id, fragment_pos, sentence_pos, sentiment_class FROM c_cls"

FRAGMENT_SCORES_SQL = with_ctes(SCORING_CTES) + \
    "SELECT comment_id, fragment_pos, sentiment FROM c_fs"

COMMENT_SCORES_SQL = with_ctes(SCORING_CTES) + "SELECT comment_id, sentiment FROM c_scores"

SENTENCE_CLASS_COUNTS_SQL = with_ctes(SCORING_CTES) + """
SELECT k.sentiment_class, count(c.sentiment_class) AS n
FROM range(5) r(sentiment_class_l)
CROSS JOIN LATERAL (SELECT r.sentiment_class_l::INTEGER AS sentiment_class) k
LEFT JOIN c_cls c ON c.sentiment_class = k.sentiment_class
GROUP BY k.sentiment_class
"""

CORPUS_SENTIMENT_SQL = with_ctes(SCORING_CTES) + """
SELECT coalesce(avg(sentiment) FILTER (WHERE is_scored), 0.0) AS avg_sentiment,
       count(*) FILTER (WHERE is_scored) AS n_scored,
       count(*) AS n_comments
FROM c_scored
"""

CORPUS_WORD_COUNTS_SQL = with_ctes(WORDS_CTES) + "SELECT word, count(*) AS n FROM w_words GROUP BY word"
