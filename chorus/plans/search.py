"""Search jobs: matches, vote ranges, relevance, top-k, term statistics, index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions.text import normalize_term, normalized_term_col, search_tokens_of
from chorus.operators import search as Q
from chorus.operators.counts import top_n
from chorus.operators.joins import broadcast_if_small
from chorus.plans.sql_steps import SEARCH_CTES, with_ctes
from chorus.sources.tables import read_table, spread_scan


def _comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comments")


def term_matches(spark: SparkSession, tables_dir: str, term: str = "reddit") -> DataFrame:
    """Ids of the comments that contain ``term`` as a whole word, case ignored."""
    t = normalize_term(term)
    return Q.filter_term(_comments(spark, tables_dir), t).select("comment_id")


def vote_range_filter(spark: SparkSession, tables_dir: str, low: int | None = 2,
                      high: int | None = None) -> DataFrame:
    """Comments with ``low <= votescore <= high`` (None is open): ``(comment_id, votescore)``."""
    return Q.filter_range(_comments(spark, tables_dir).select("comment_id", "votescore"),
                          "votescore", low, high)


def relevance_scores(spark: SparkSession, tables_dir: str, term: str = "reddit") -> DataFrame:
    """BM25 relevance of every comment matching ``term``: ``(comment_id, relevance)``."""
    t = normalize_term(term)
    comments = _comments(spark, tables_dir).select("comment_id", "body")
    return Q.score_relevance(comments, t).select("comment_id", "relevance")


def top_relevant_comments(spark: SparkSession, tables_dir: str, term: str = "reddit",
                          min_votes: int | None = 2, rows: int = 100) -> DataFrame:
    """The ``rows`` most relevant matches with ``votescore >= min_votes``, ranked from 1."""
    t = normalize_term(term)
    comments = _comments(spark, tables_dir).select("comment_id", "votescore", "body")
    scored = Q.score_relevance(comments, t)
    if min_votes is not None:
        scored = Q.filter_range(scored, "votescore", min_votes)
    ranked = top_n(scored.select("comment_id", "relevance"),
                   [F.desc("relevance"), F.asc("comment_id")], rows)
    return ranked.select("comment_id", "relevance", F.col("rank").cast("int"))


def top_voted_comments(spark: SparkSession, tables_dir: str, term: str = "reddit",
                       min_votes: int | None = 2, rows: int = 100) -> DataFrame:
    """The ``rows`` highest-voted matches with ``votescore >= min_votes``, ranked from 1."""
    t = normalize_term(term)
    matched = Q.filter_term(_comments(spark, tables_dir).select("comment_id", "votescore", "body"), t)
    if min_votes is not None:
        matched = Q.filter_range(matched, "votescore", min_votes)
    ranked = top_n(matched.select("comment_id", "votescore"),
                   [F.desc_nulls_last("votescore"), F.asc("comment_id")], rows)
    return ranked.select("comment_id", "votescore", F.col("rank").cast("int"))


def term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search token: comments containing it and its total occurrences.

    Occurrences come from every token, comment counts from each comment's
    distinct tokens; both feed one hash aggregate whose partial step runs in
    every task, so a token as common as 'the' crosses the shuffle once per
    task.  Two plain generators measured faster than one generator building
    structs in an array lambda.
    """
    bodies = spread_scan(_comments(spark, tables_dir).where(F.col("body").isNotNull()).select("body")) \
        .select(search_tokens_of(F.col("body")).alias("toks"))
    occurrences = bodies.select(F.explode("toks").alias("token"), F.lit(1).alias("occ"), F.lit(0).alias("doc"))
    documents = bodies.select(F.explode(F.array_distinct("toks")).alias("token"),
                              F.lit(0).alias("occ"), F.lit(1).alias("doc"))
    return (
        occurrences.unionByName(documents)
        .groupBy("token")
        .agg(F.sum("doc").cast("long").alias("n_comments"), F.sum("occ").cast("long").alias("n_occurrences"))
    )


def inverted_index(spark: SparkSession, tables_dir: str, block_rows: int = 1_000_000) -> DataFrame:
    """Token to the sorted ids of the comments containing it, with the list length.

    The lists are first built as bounded blocks of ascending ids
    (``inverted_index_blocks``), so grouping and sorting run in many tasks;
    this form then joins each token's blocks into one list, which for a very
    common token is as long as the share of comments holding it.
    """
    blocks = Q.blocked_postings(_comments(spark, tables_dir), block_rows)
    return blocks.groupBy("token").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("block", "comment_ids"))),
                              lambda b: b["comment_ids"])).alias("comment_ids"),
        F.sum("n_comments").alias("n_comments"),
    )


def inverted_index_blocks(spark: SparkSession, tables_dir: str, block_rows: int = 1_000_000) -> DataFrame:
    """The word-to-comments index as bounded rows: one per token and comment-id range.

    ``(token, block, first_comment_id, comment_ids, n_comments)``; a lookup
    reads a token's rows in ``block`` order, and no row holds more than about
    ``block_rows`` ids however common the token is.
    """
    return Q.blocked_postings(_comments(spark, tables_dir), block_rows)


def term_match_counts(spark: SparkSession, tables_dir: str, min_votes: int = 2) -> DataFrame:
    """For each valid term in the request queue: matches, and matches reaching ``min_votes``."""
    terms = (read_table(spark, tables_dir, "topic_requests")
             .select(normalized_term_col(F.col("term")).alias("term"))
             .where(F.col("term").isNotNull()).distinct())
    terms = broadcast_if_small(terms)
    postings = spread_scan(_comments(spark, tables_dir).where(F.col("body").isNotNull())
                           .select("votescore", "body")).select(
        "votescore", F.explode(F.array_distinct(search_tokens_of(F.col("body")))).alias("token"))
    hits = postings.join(terms, postings["token"] == terms["term"], "left_semi").groupBy("token").agg(
        F.count("*").alias("n_matches"),
        F.count(F.when(F.col("votescore") >= min_votes, 1)).alias("n_matches_min2"))
    return terms.join(hits, terms["term"] == hits["token"], "left").select(
        "term", F.coalesce("n_matches", F.lit(0)).alias("n_matches"),
        F.coalesce("n_matches_min2", F.lit(0)).alias("n_matches_min2"))


_BM25_SQL = r"""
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

TERM_MATCHES_SQL = with_ctes(SEARCH_CTES) + \
    "SELECT comment_id FROM s_tok WHERE list_contains(toks, 'reddit')"

VOTE_RANGE_FILTER_SQL = "SELECT comment_id, votescore FROM comments WHERE votescore >= 2"

RELEVANCE_SCORES_SQL = with_ctes(SEARCH_CTES, _BM25_SQL.format(term="reddit")) + \
    "SELECT comment_id, relevance FROM s_rel"

TOP_RELEVANT_COMMENTS_SQL = with_ctes(SEARCH_CTES, _BM25_SQL.format(term="reddit")) + """
SELECT comment_id, relevance, rank::INTEGER AS rank FROM (
  SELECT r.comment_id, r.relevance, row_number() OVER (ORDER BY r.relevance DESC, r.comment_id) AS rank
  FROM s_rel r JOIN comments c ON c.comment_id = r.comment_id WHERE c.votescore >= 2)
WHERE rank <= 100
"""

TOP_VOTED_COMMENTS_SQL = with_ctes(SEARCH_CTES) + """
SELECT comment_id, votescore, rank::INTEGER AS rank FROM (
  SELECT c.comment_id, c.votescore, row_number() OVER (ORDER BY c.votescore DESC, c.comment_id) AS rank
  FROM s_tok t JOIN comments c ON c.comment_id = t.comment_id
  WHERE list_contains(t.toks, 'reddit') AND c.votescore >= 2)
WHERE rank <= 100
"""

TERM_DOCUMENT_FREQUENCY_SQL = with_ctes(SEARCH_CTES) + """
SELECT token, count(DISTINCT comment_id) AS n_comments, count(*) AS n_occurrences
FROM (SELECT comment_id, unnest(toks) AS token FROM s_tok) GROUP BY token
"""

INVERTED_INDEX_SQL = with_ctes(SEARCH_CTES) + """
SELECT token, list_sort(list(DISTINCT comment_id)) AS comment_ids, count(DISTINCT comment_id) AS n_comments
FROM (SELECT comment_id, unnest(toks) AS token FROM s_tok) GROUP BY token
"""

_REQUEST_TERMS_SQL = r"""
terms AS (SELECT DISTINCT lower(regexp_replace(term, '^\s+|\s+$', '', 'g')) AS term FROM topic_requests
          WHERE regexp_full_match(lower(regexp_replace(term, '^\s+|\s+$', '', 'g')), '[\p{L}\p{N}]+'))
"""

TERM_MATCH_COUNTS_SQL = with_ctes(SEARCH_CTES, _REQUEST_TERMS_SQL) + """
SELECT t.term, count(c.comment_id) AS n_matches, count(c.comment_id) FILTER (WHERE c.votescore >= 2) AS n_matches_min2
FROM terms t LEFT JOIN (SELECT s.comment_id, s.toks, x.votescore FROM s_tok s JOIN comments x USING (comment_id)) c
  ON list_contains(c.toks, t.term)
GROUP BY t.term
"""
