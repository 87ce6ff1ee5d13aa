"""Topic jobs: the comments that mention a term, their sentiment and their words.

``topic_sentiment`` is the flagship: match a term, keep comments reaching a
vote score, take the most relevant ``rows`` of them, score each, drop the
unscorable ones without replacing them, and average the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.config import new_output_dir
from chorus.functions.text import normalize_term
from chorus.functions.time import utc_date
from chorus.operators import search as Q
from chorus.operators import sentiment as S
from chorus.operators import text as X
from chorus.operators.counts import count_words, top_n, top_n_per_group
from chorus.operators.joins import broadcast_if_small
from chorus.plans.sql_steps import SCORING_CTES, SEARCH_CTES, WORDS_CTES, with_ctes
from chorus.sources.sinks import write_result
from chorus.sources.tables import read_table, spread_scan


def topic_sentiment_of(comments: DataFrame, lexicon: DataFrame | None, term: str,
                       min_votes: int | None = 2, rows: int | None = 100,
                       order: str = "relevance", scorer: S.Scorer | None = None) -> DataFrame:
    """One row ``(avg_sentiment, n_scored)`` for the top comments on ``term``."""
    comments = comments.select("comment_id", "votescore", "body")
    if rows is None:
        comments = spread_scan(comments)  # every match is scored where it is read
    selected = Q.select_topic(comments, term, min_votes, rows, order)
    scores = S.score_comments(selected.select("comment_id", "body"), lexicon, scorer)
    return S.mean_sentiment(scores)


def topic_word_counts_of(comments: DataFrame, term: str, rows: int | None = 10000,
                         min_votes: int | None = None, order: str = "relevance") -> DataFrame:
    """``(word, n)`` over the raw words of the top comments on ``term``."""
    selected = Q.select_topic(comments.select("comment_id", "votescore", "body"),
                              term, min_votes, rows, order)
    return count_words(X.split_words(selected.select("comment_id", "body")))


def topic_sentiment(spark: SparkSession, tables_dir: str, term: str = "reddit",
                    min_votes: int | None = 2, rows: int | None = 100,
                    order: str = "relevance", scorer: S.Scorer | None = None,
                    out: str | None = None) -> DataFrame:
    """Average sentiment of the top comments on a term; writes and prints the result.

    The term is checked before any table is read.  The one-row result is
    written to ``out`` (a fresh folder under the work folder by default) and
    printed as ``AVERAGE : <avg_sentiment>``.
    """
    t = normalize_term(term)
    comments = read_table(spark, tables_dir, "comments")
    lexicon = read_table(spark, tables_dir, "lexicon") if scorer is None else None
    result = topic_sentiment_of(comments, lexicon, t, min_votes, rows, order, scorer)
    written = write_result(result, out or new_output_dir(spark, "topic_sentiment"))
    print(f"AVERAGE : {written.first()['avg_sentiment']}")
    return written


def topic_sentiment_by_votes(spark: SparkSession, tables_dir: str, term: str = "reddit",
                             min_votes: int | None = 2, rows: int | None = 100,
                             out: str | None = None) -> DataFrame:
    """Topic sentiment with the top comments chosen by vote score; writes the result."""
    t = normalize_term(term)
    comments = read_table(spark, tables_dir, "comments")
    lexicon = read_table(spark, tables_dir, "lexicon")
    result = topic_sentiment_of(comments, lexicon, t, min_votes, rows, "votescore")
    return write_result(result, out or new_output_dir(spark, "topic_sentiment_by_votes"))


def topic_word_counts(spark: SparkSession, tables_dir: str, term: str = "stupid",
                      rows: int | None = 10000, out: str | None = None) -> DataFrame:
    """Raw word counts of the top comments on a term; writes ``(word, n)``."""
    t = normalize_term(term)
    comments = read_table(spark, tables_dir, "comments")
    result = topic_word_counts_of(comments, t, rows)
    return write_result(result, out or new_output_dir(spark, "topic_word_counts"))


def topic_top_words(spark: SparkSession, tables_dir: str, term: str = "stupid",
                    rows: int | None = 10000, top: int = 50) -> DataFrame:
    """The ``top`` most frequent raw words of the topic, ranked from 1."""
    t = normalize_term(term)
    counts = topic_word_counts_of(read_table(spark, tables_dir, "comments"), t, rows)
    return top_n(counts, [F.desc("n"), F.asc("word")], top) \
        .select("word", "n", F.col("rank").cast("int"))


def topic_daily_sentiment(spark: SparkSession, tables_dir: str, term: str = "reddit",
                          min_votes: int | None = 2) -> DataFrame:
    """Per UTC day of posting: matches reaching ``min_votes``, scored count, mean score."""
    t = normalize_term(term)
    comments = read_table(spark, tables_dir, "comments")
    matched = Q.filter_term(comments, t)
    if min_votes is not None:
        matched = Q.filter_range(matched, "votescore", min_votes)
    dated = matched.select("comment_id", utc_date(F.col("created_at")).alias("day"), "body")
    scores = S.score_comments(dated, read_table(spark, tables_dir, "lexicon"), keep=["day"])
    return scores.groupBy("day").agg(F.count("*").alias("n_matched"), *S.sentiment_summary()) \
        .select("day", "n_matched", "n_scored", "avg_sentiment")


def forum_topic_sentiment(spark: SparkSession, tables_dir: str, term: str = "reddit",
                          min_votes: int | None = 2, rows: int = 100) -> DataFrame:
    """Topic sentiment inside each forum, each with its own top ``rows`` by relevance.

    The per-forum cap is a row-number window; Spark applies the limit inside
    every task before the shuffle, so a large forum sends at most ``rows``
    candidates per task.  Only ids are ranked; bodies are read for the chosen.
    """
    t = normalize_term(term)
    comments = read_table(spark, tables_dir, "comments").select("comment_id", "forum", "votescore", "body")
    scored = Q.score_relevance(comments, t)
    if min_votes is not None:
        scored = Q.filter_range(scored, "votescore", min_votes)
    ranked = top_n_per_group(scored.select("comment_id", "forum", "relevance"), ["forum"],
                             [F.desc("relevance"), F.asc("comment_id")], rows)
    kept = write_result(ranked.select("comment_id"), new_output_dir(spark, "forum_topic_choice"))
    chosen = comments.join(broadcast_if_small(kept), "comment_id", "left_semi")
    scores = S.score_comments(chosen.select("comment_id", "forum", "body"),
                              read_table(spark, tables_dir, "lexicon"), keep=["forum"])
    return scores.groupBy("forum").agg(F.count("*").alias("n_selected"), *S.sentiment_summary()) \
        .select("forum", "n_selected", "n_scored", "avg_sentiment")


def approx_topic_heavy_words(spark: SparkSession, tables_dir: str, term: str = "stupid",
                             share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all raw words of the comments on a term.

    Counts are exact hash-aggregate counts, so the reported words and their
    counts carry no estimation error; the total comes from the same shuffle.
    """
    t = normalize_term(term)
    counts = topic_word_counts_of(read_table(spark, tables_dir, "comments"), t, None)
    total = counts.agg(F.sum("n").alias("_total"))
    return counts.crossJoin(F.broadcast(total)) \
        .where(F.col("n") >= F.col("_total") * F.lit(share)) \
        .select("word", F.col("n").alias("est_n"))


_BM25_CTES = r"""
s_stats AS (SELECT count(*) AS n_docs, avg(len(toks)) AS avgdl,
                   count(*) FILTER (WHERE list_contains(toks, '{term}')) AS df FROM s_tok),
s_rel AS (
  SELECT t.comment_id,
         ln(1 + (st.n_docs - st.df + 0.5) / (st.df + 0.5)) * tf * 2.2
           / (tf + 1.2 * (0.25 + 0.75 * dl / st.avgdl)) AS relevance
  FROM (SELECT comment_id, len(list_filter(toks, lambda x: x = '{term}')) AS tf, len(toks) AS dl FROM s_tok) t,
       s_stats st
  WHERE tf >= 1)
"""

TOPIC_SENTIMENT_SQL = with_ctes(SCORING_CTES, SEARCH_CTES, _BM25_CTES.format(term="reddit")) + """
SELECT coalesce(avg(s.sentiment) FILTER (WHERE NOT isnan(s.sentiment)), 0.0) AS avg_sentiment,
       count(*) FILTER (WHERE NOT isnan(s.sentiment)) AS n_scored
FROM (SELECT r.comment_id FROM s_rel r JOIN comments c USING (comment_id)
      WHERE c.votescore >= 2 ORDER BY r.relevance DESC, r.comment_id LIMIT 100) k
JOIN c_scores s USING (comment_id)
"""

TOPIC_SENTIMENT_BY_VOTES_SQL = with_ctes(SCORING_CTES, SEARCH_CTES) + """
SELECT coalesce(avg(s.sentiment) FILTER (WHERE NOT isnan(s.sentiment)), 0.0) AS avg_sentiment,
       count(*) FILTER (WHERE NOT isnan(s.sentiment)) AS n_scored
FROM (SELECT c.comment_id FROM s_tok t JOIN comments c USING (comment_id)
      WHERE list_contains(t.toks, 'reddit') AND c.votescore >= 2
      ORDER BY c.votescore DESC, c.comment_id LIMIT 100) k
JOIN c_scores s USING (comment_id)
"""

TOPIC_WORD_COUNTS_SQL = with_ctes(WORDS_CTES, SEARCH_CTES, _BM25_CTES.format(term="stupid"),
                                  "kept AS (SELECT comment_id FROM s_rel ORDER BY relevance DESC, comment_id LIMIT 10000)") + """
SELECT word, count(*) AS n FROM w_words JOIN kept USING (comment_id) GROUP BY word
"""

TOPIC_TOP_WORDS_SQL = with_ctes(WORDS_CTES, SEARCH_CTES, _BM25_CTES.format(term="stupid"),
                                "kept AS (SELECT comment_id FROM s_rel ORDER BY relevance DESC, comment_id LIMIT 10000)",
                                "cnt AS (SELECT word, count(*) AS n FROM w_words JOIN kept USING (comment_id) GROUP BY word)") + """
SELECT word, n, rank::INTEGER AS rank FROM (
  SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank FROM cnt) WHERE rank <= 50
"""

TOPIC_DAILY_SENTIMENT_SQL = with_ctes(SCORING_CTES, SEARCH_CTES) + """
SELECT CAST(timezone('UTC', c.created_at) AS DATE) AS day, count(*) AS n_matched,
       count(*) FILTER (WHERE c.is_scored) AS n_scored,
       coalesce(avg(c.sentiment) FILTER (WHERE c.is_scored), 0.0) AS avg_sentiment
FROM c_scored c JOIN s_tok t USING (comment_id)
WHERE list_contains(t.toks, 'reddit') AND c.votescore >= 2
GROUP BY 1
"""

FORUM_TOPIC_SENTIMENT_SQL = with_ctes(SCORING_CTES, SEARCH_CTES, _BM25_CTES.format(term="reddit")) + """
SELECT forum, count(*) AS n_selected, count(*) FILTER (WHERE is_scored) AS n_scored,
       coalesce(avg(sentiment) FILTER (WHERE is_scored), 0.0) AS avg_sentiment
FROM (SELECT c.forum, c.sentiment, c.is_scored,
             row_number() OVER (PARTITION BY c.forum ORDER BY r.relevance DESC, c.comment_id) AS rn
      FROM s_rel r JOIN c_scored c USING (comment_id) WHERE c.votescore >= 2)
WHERE rn <= 100 GROUP BY forum
"""

APPROX_TOPIC_HEAVY_WORDS_SQL = with_ctes(
    WORDS_CTES, SEARCH_CTES,
    "cnt AS (SELECT word, count(*) AS n FROM w_words JOIN s_tok USING (comment_id) "
    "WHERE list_contains(s_tok.toks, 'stupid') GROUP BY word)") + """
SELECT word, n AS est_n FROM cnt WHERE n >= 0.001 * (SELECT sum(n) FROM cnt)
"""
