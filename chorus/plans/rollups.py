"""Roll-ups of comment scores and words by forum, author, day and vote score.

Every roll-up scores comments with ``score_comments`` and carries the grouping
column through it, so the only shuffle beyond those of scoring is the final
partial-then-final aggregate over a handful of groups.  A forum holding a
large share of the rows costs nothing extra: each task sends one partial row
per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions.text import search_tokens_of
from chorus.functions.time import utc_date
from chorus.operators import sentiment as S
from chorus.operators import text as X
from chorus.operators.counts import top_n_per_group
from chorus.plans.sql_steps import SCORING_CTES, SEARCH_CTES, WORDS_CTES, with_ctes
from chorus.sources.tables import read_table, spread_scan


def _scores_by(spark: SparkSession, tables_dir: str, col_name: str, col=None) -> DataFrame:
    comments = spread_scan(read_table(spark, tables_dir, "comments"))
    if col is not None:
        comments = comments.withColumn(col_name, col)
    comments = comments.where(F.col(col_name).isNotNull())
    return S.score_comments(comments, read_table(spark, tables_dir, "lexicon"), keep=[col_name])


def _summary(scores: DataFrame, col_name: str) -> DataFrame:
    return scores.groupBy(col_name).agg(F.count("*").alias("n_comments"), *S.sentiment_summary()) \
        .select(col_name, "n_comments", "n_scored", "avg_sentiment")


def forum_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per forum (as stored): bodies, scored comments and their mean score."""
    return _summary(_scores_by(spark, tables_dir, "forum"), "forum")


def author_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-null author: bodies, scored comments and their mean score; zeros for an author without bodies."""
    authors = read_table(spark, tables_dir, "comments").where(F.col("author").isNotNull()).select("author").distinct()
    return authors.join(_summary(_scores_by(spark, tables_dir, "author"), "author"), "author", "left") \
        .na.fill({"n_comments": 0, "n_scored": 0, "avg_sentiment": 0.0})


def daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of posting: bodies, scored comments and their mean score."""
    return _summary(_scores_by(spark, tables_dir, "day", utc_date(F.col("created_at"))), "day")


def forum_daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per forum and UTC day of posting: bodies, scored comments and their mean score.

    The time series behind ``forum_sentiment``.  The roll-up groups on (forum, day), so a
    forum holding a third of all comments spreads over its days, and the
    partial aggregate in every task sends one row per group it saw.
    """
    comments = spread_scan(read_table(spark, tables_dir, "comments")).withColumn("day", utc_date(F.col("created_at")))
    scores = S.score_comments(comments, read_table(spark, tables_dir, "lexicon"), keep=["forum", "day"])
    return scores.groupBy("forum", "day").agg(F.count("*").alias("n_comments"), *S.sentiment_summary()) \
        .select("forum", "day", "n_comments", "n_scored", "avg_sentiment")


def sentiment_by_votescore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-null vote score: bodies, scored comments and their mean score."""
    return _summary(_scores_by(spark, tables_dir, "votescore"), "votescore")


def most_negative_comments(spark: SparkSession, tables_dir: str, per_forum: int = 10) -> DataFrame:
    """The ``per_forum`` lowest-scored comments of every forum, ranked from 1.

    Scores are means of means, so equal scores reached by different sums can
    differ in their last bits; ranking on the score rounded to 12 places makes
    such scores tie, and ties go to the smaller comment id.
    """
    scores = S.drop_unscored(_scores_by(spark, tables_dir, "forum"))
    ranked = top_n_per_group(scores, ["forum"], [F.asc(F.round("sentiment", 12)), F.asc("comment_id")], per_forum)
    return ranked.select("forum", "comment_id", "sentiment", F.col("rank").cast("int"))


def forum_top_words(spark: SparkSession, tables_dir: str, per_forum: int = 20) -> DataFrame:
    """The ``per_forum`` most frequent search tokens of every forum, ranked from 1."""
    comments = spread_scan(read_table(spark, tables_dir, "comments").where(F.col("body").isNotNull())
                           .select("forum", "body"))
    tokens = comments.select("forum", F.explode(search_tokens_of(F.col("body"))).alias("token"))
    counts = tokens.groupBy("forum", "token").agg(F.count("*").alias("n"))
    ranked = top_n_per_group(counts, ["forum"], [F.desc("n"), F.asc("token")], per_forum)
    return ranked.select("forum", "token", "n", F.col("rank").cast("int"))


def approx_distinct_authors(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct non-null authors of every forum."""
    comments = read_table(spark, tables_dir, "comments").where(F.col("author").isNotNull())
    return comments.groupBy("forum").agg(F.approx_count_distinct("author", rsd).alias("approx_authors"))


def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct raw words of every forum."""
    comments = spread_scan(read_table(spark, tables_dir, "comments").where(F.col("body").isNotNull())
                           .select("forum", "body"))
    words = comments.select(
        "forum", F.explode(X.words_of(F.col("body"))).alias("word"))
    return words.groupBy("forum").agg(F.approx_count_distinct("word", rsd).alias("approx_distinct"))


def approx_sentiment_quantiles(spark: SparkSession, tables_dir: str,
                               accuracy: int = 10000) -> DataFrame:
    """Per forum: scored comments, and estimated median and 90th percentile score."""
    scores = S.drop_unscored(_scores_by(spark, tables_dir, "forum"))
    q = F.percentile_approx("sentiment", [0.5, 0.9], accuracy)
    return scores.groupBy("forum").agg(F.count("*").alias("n_scored"), q.alias("_q")) \
        .select("forum", "n_scored", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def comment_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row data-quality profile of the comment collection.

    Simple counts come from one scan.  Dangling parents are an anti join of
    parent ids against comment ids (ids only cross the shuffle).  Repeated
    bodies are grouped by their SHA-256 digest, so the shuffle moves 32 bytes
    per row instead of the text.
    """
    comments = read_table(spark, tables_dir, "comments")
    body = F.col("body")
    simple = comments.agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(body.isNull(), 1)).alias("n_null_body"),
        F.count(F.when(body.rlike(r"^[ \t\n\r\f]*\z"), 1)).alias("n_blank_body"),
        F.count(F.when(body.isin("[deleted]", "[removed]"), 1)).alias("n_removed_body"),
        F.count(F.when(F.col("votescore").isNull(), 1)).alias("n_null_votescore"),
        F.count(F.when(F.col("author").isNull(), 1)).alias("n_null_author"),
        F.count_if(S.is_unscorable(body)).alias("n_unscorable"),
    )
    parents = comments.where(F.col("parent_id").isNotNull()).select("parent_id")
    ids = comments.select(F.col("comment_id").alias("parent_id"))
    dangling = parents.join(ids, "parent_id", "left_anti").agg(F.count("*").alias("n_dangling_parent"))
    repeated = (comments.where(body.isNotNull())
                .groupBy(F.sha2(body, 256).alias("digest")).agg(F.count("*").alias("k"))
                .agg(F.coalesce(F.sum(F.when(F.col("k") > 1, F.col("k"))), F.lit(0)).cast("long")
                     .alias("n_repeated_body")))
    columns = [c for c in simple.columns if c != "n_unscorable"]
    return simple.crossJoin(F.broadcast(dangling)).crossJoin(F.broadcast(repeated)) \
        .select(*columns, "n_dangling_parent", "n_repeated_body", "n_unscorable")


def _summary_sql(key_expr: str, key: str, where: str = "TRUE") -> str:
    return with_ctes(SCORING_CTES) + f"""
SELECT {key_expr} AS {key}, count(*) AS n_comments, count(*) FILTER (WHERE is_scored) AS n_scored,
       coalesce(avg(sentiment) FILTER (WHERE is_scored), 0.0) AS avg_sentiment
FROM c_scored WHERE {where} GROUP BY 1
"""


FORUM_SENTIMENT_SQL = _summary_sql("forum", "forum")
AUTHOR_SENTIMENT_SQL = f"""
SELECT author, coalesce(n_comments, 0) AS n_comments, coalesce(n_scored, 0) AS n_scored,
       coalesce(avg_sentiment, 0.0) AS avg_sentiment
FROM (SELECT DISTINCT author FROM comments WHERE author IS NOT NULL)
LEFT JOIN ({_summary_sql("author", "author", "author IS NOT NULL")}) USING (author)
"""
DAILY_SENTIMENT_SQL = _summary_sql("CAST(timezone('UTC', created_at) AS DATE)", "day")
FORUM_DAILY_SENTIMENT_SQL = with_ctes(SCORING_CTES) + """
SELECT forum, CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS n_comments,
       count(*) FILTER (WHERE is_scored) AS n_scored,
       coalesce(avg(sentiment) FILTER (WHERE is_scored), 0.0) AS avg_sentiment
FROM c_scored GROUP BY 1, 2
"""
SENTIMENT_BY_VOTESCORE_SQL = _summary_sql("votescore", "votescore", "votescore IS NOT NULL")

MOST_NEGATIVE_COMMENTS_SQL = with_ctes(SCORING_CTES) + """
SELECT forum, comment_id, sentiment, rank::INTEGER AS rank FROM (
  SELECT forum, comment_id, sentiment,
         row_number() OVER (PARTITION BY forum ORDER BY round(sentiment, 12), comment_id) AS rank
  FROM c_scored WHERE is_scored) WHERE rank <= 10
"""

FORUM_TOP_WORDS_SQL = with_ctes(SEARCH_CTES) + """
SELECT forum, token, n, rank::INTEGER AS rank FROM (
  SELECT forum, token, n, row_number() OVER (PARTITION BY forum ORDER BY n DESC, token) AS rank
  FROM (SELECT c.forum, t.token, count(*) AS n
        FROM (SELECT comment_id, unnest(toks) AS token FROM s_tok) t JOIN comments c USING (comment_id)
        GROUP BY c.forum, t.token)) WHERE rank <= 20
"""

COMMENT_QUALITY_REPORT_SQL = with_ctes(SCORING_CTES) + r"""
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE body IS NULL) AS n_null_body,
       count(*) FILTER (WHERE regexp_full_match(body, '[ \t\n\r\f]*')) AS n_blank_body,
       count(*) FILTER (WHERE body IN ('[deleted]', '[removed]')) AS n_removed_body,
       count(*) FILTER (WHERE votescore IS NULL) AS n_null_votescore,
       count(*) FILTER (WHERE author IS NULL) AS n_null_author,
       (SELECT count(*) FROM comments p WHERE p.parent_id IS NOT NULL
          AND p.parent_id NOT IN (SELECT comment_id FROM comments)) AS n_dangling_parent,
       (SELECT coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM comments WHERE body IS NOT NULL
          GROUP BY body HAVING count(*) > 1)) AS n_repeated_body,
       (SELECT count(*) FROM c_scores WHERE isnan(sentiment)) AS n_unscorable
FROM comments
"""

# The exact values the estimates approximate; tests compare within the allowed error.
APPROX_DISTINCT_AUTHORS_EXACT_SQL = """
SELECT forum, count(DISTINCT author) AS approx_authors FROM comments WHERE author IS NOT NULL GROUP BY forum
"""

APPROX_DISTINCT_WORDS_EXACT_SQL = with_ctes(WORDS_CTES) + """
SELECT c.forum, count(DISTINCT w.word) AS approx_distinct
FROM w_words w JOIN comments c USING (comment_id) GROUP BY c.forum
"""
