"""Jobs on single words: their tone, what they set apart, what rises, and what the lexicon lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chorus.config import new_output_dir
from chorus.functions.text import (
    fragments_of,
    is_negator,
    normalize_term,
    scoring_tokens_of,
    search_tokens_of,
    sentences_of,
)
from chorus.functions.time import utc_date
from chorus.operators import sentiment as S
from chorus.operators.counts import top_n, top_n_per_group
from chorus.operators.joins import broadcast_if_small
from chorus.operators.search import filter_range
from chorus.plans.sql_steps import SCORING_CTES, SEARCH_CTES, with_ctes
from chorus.sources.sinks import write_result
from chorus.sources.tables import read_table, spread_scan


def word_sentiment(spark: SparkSession, tables_dir: str, min_votes: int = 2) -> DataFrame:
    """Topic sentiment of every word: the mean score of all comments that mention it and reach ``min_votes``.

    Each comment is scored once.  Its score then meets its distinct tokens,
    whose sums are combined inside each task before they move.
    """
    comments = spread_scan(read_table(spark, tables_dir, "comments").select("comment_id", "votescore", "body"))
    counted = filter_range(comments, "votescore", min_votes).where(F.col("body").isNotNull())
    scores = write_result(S.score_comments(counted, read_table(spark, tables_dir, "lexicon")), new_output_dir(spark, "word_scores"))
    tokens = counted.select("comment_id", F.array_distinct(search_tokens_of(F.col("body"))).alias("tokens"))
    return tokens.join(broadcast_if_small(scores), "comment_id").select(F.explode("tokens").alias("token"), "sentiment") \
        .groupBy("token").agg(F.count("*").alias("n_matched"), *S.sentiment_summary())


def log_likelihood_ratio(a: Column, all_a: Column, b: Column, all_b: Column) -> Column:
    """How unlikely it is that ``a`` of ``all_a`` and ``b`` of ``all_b`` are the same share."""
    def part(seen: Column, in_row: Column, in_column: Column) -> Column:
        expected = in_row.cast("double") * in_column / (all_a + all_b)
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(F.lit(0.0))

    others = all_a + all_b - a - b
    return 2 * (part(a, a + b, all_a) + part(all_a - a, others, all_a) + part(b, a + b, all_b) + part(all_b - b, others, all_b))


def topic_keywords(spark: SparkSession, tables_dir: str, term: str = "stupid", top: int = 100) -> DataFrame:
    """The ``top`` words that most set comments on ``term`` apart from all others, ranked from 1.

    Comments are counted once for each word.  The term is a word of all its
    comments, so its own count is the number of them.
    """
    t = normalize_term(term)
    bodies = spread_scan(read_table(spark, tables_dir, "comments").where(F.col("body").isNotNull()).select("body"))
    tokens = bodies.select(F.array_distinct(search_tokens_of(F.col("body"))).alias("tokens"))
    counts = tokens.select(F.array_contains("tokens", t).alias("on_topic"), F.explode("tokens").alias("token")) \
        .groupBy("token").agg(F.count_if("on_topic").alias("n_topic"), F.count_if(~F.col("on_topic")).alias("n_other"))
    counts = write_result(counts, new_output_dir(spark, "topic_tokens"))
    on_topic = counts.where(F.col("token") == t).agg(F.coalesce(F.max("n_topic"), F.lit(0)).alias("all_topic"))
    totals = on_topic.crossJoin(bodies.agg(F.count("*").alias("n"))).select("all_topic", (F.col("n") - F.col("all_topic")).alias("all_other"))
    n_topic, n_other, all_topic, all_other = map(F.col, ("n_topic", "n_other", "all_topic", "all_other"))
    scored = counts.where(F.col("token") != t).crossJoin(F.broadcast(totals)).where((all_topic > 0) & (all_other > 0)) \
        .where(n_topic / all_topic > n_other / all_other) \
        .withColumn("score", log_likelihood_ratio(n_topic, all_topic, n_other, all_other))
    return top_n(scored.select("token", "n_topic", "n_other", "score"), [F.desc("score"), F.asc("token")], top) \
        .withColumn("rank", F.col("rank").cast("int"))


def weekly_rising_words(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` words of each week that rose most against everything written before.

    The text is read once, for counts by word and week; what was written
    before a week is the running total of these.  Weeks begin on Monday, UTC.
    """
    comments = spread_scan(read_table(spark, tables_dir, "comments").where(F.col("body").isNotNull()).select("created_at", "body"))
    day = utc_date(F.col("created_at"))
    dated = comments.withColumn("week", F.date_sub(day, F.weekday(day)))
    counts = dated.select("week", F.explode(F.array_distinct(search_tokens_of(F.col("body")))).alias("token")) \
        .groupBy("week", "token").agg(F.count("*").alias("n_week"))

    def before(column: str, *key: str) -> Column:
        earlier = Window.partitionBy(*key).orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(earlier), F.lit(0))

    # One row for each week.
    weeks = dated.groupBy("week").agg(F.count("*").alias("all_week")).withColumn("all_before", before("all_week"))
    rising = counts.withColumn("n_before", before("n_week", "token")).join(F.broadcast(weeks), "week") \
        .where(F.col("all_before") > 0).where(F.col("n_week") / F.col("all_week") > F.col("n_before") / F.col("all_before"))
    scored = rising.select("week", "token", "n_week", "n_before", log_likelihood_ratio(
        *map(F.col, ("n_week", "all_week", "n_before", "all_before"))).alias("score"))
    return top_n_per_group(scored, ["week"], [F.desc("score"), F.asc("token")], top).withColumn("rank", F.col("rank").cast("int"))


def lexicon_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the comments that the lexicon lacks, with the tone of labelled sentences that hold them.

    A comment or sentence counts once for each word.  Negators have a meaning
    of their own and aren't gaps.
    """
    def words(tokens: Column) -> Column:
        return F.explode(F.array_distinct(F.filter(tokens, lambda t: t.rlike(r"\p{L}")))).alias("token")

    def tokens_of_body(body: Column) -> Column:
        sentences = F.flatten(F.transform(fragments_of(body), sentences_of))
        return F.flatten(F.transform(sentences, scoring_tokens_of))

    comments = spread_scan(read_table(spark, tables_dir, "comments").where(F.col("body").isNotNull()).select("body"))
    used = comments.select(words(tokens_of_body(F.col("body")))).groupBy("token").agg(F.count("*").alias("n_comments"))
    known = broadcast_if_small(read_table(spark, tables_dir, "lexicon").select(F.col("word").alias("token")))
    gaps = used.where(~is_negator(F.col("token"))).join(known, "token", "left_anti")
    labelled = read_table(spark, tables_dir, "labeled_sentences").where(F.col("label").between(0, 4))
    tone = labelled.select("label", words(scoring_tokens_of(F.col("text")))).groupBy("token") \
        .agg(F.count("*").alias("n_sentences"), F.avg("label").alias("avg_label"))
    return gaps.join(tone, "token", "left").select("token", "n_comments", F.coalesce("n_sentences", F.lit(0)).alias("n_sentences"), "avg_label")


WORD_SENTIMENT_SQL = with_ctes(SCORING_CTES, SEARCH_CTES) + """
SELECT token, count(*) AS n_matched, count(*) FILTER (WHERE NOT isnan(sentiment)) AS n_scored,
       coalesce(avg(sentiment) FILTER (WHERE NOT isnan(sentiment)), 0.0) AS avg_sentiment
FROM (SELECT DISTINCT comment_id, unnest(toks) AS token FROM s_tok)
JOIN comments c USING (comment_id) JOIN c_scores USING (comment_id)
WHERE c.votescore >= 2 GROUP BY token
"""

# Twice the sum of O * ln(O / E) over the four cells.
_RATIO_SQL = """2 * (
  CASE WHEN a > 0 THEN a * ln(a / ((a + b) * all_a::DOUBLE / (all_a + all_b))) ELSE 0 END
  + CASE WHEN all_a > a THEN (all_a - a) * ln((all_a - a) / ((all_a + all_b - a - b) * all_a::DOUBLE / (all_a + all_b))) ELSE 0 END
  + CASE WHEN b > 0 THEN b * ln(b / ((a + b) * all_b::DOUBLE / (all_a + all_b))) ELSE 0 END
  + CASE WHEN all_b > b THEN (all_b - b) * ln((all_b - b) / ((all_a + all_b - a - b) * all_b::DOUBLE / (all_a + all_b))) ELSE 0 END)"""

TOPIC_KEYWORDS_SQL = with_ctes(SEARCH_CTES) + f"""
SELECT token, a AS n_topic, b AS n_other, score, row_number() OVER (ORDER BY score DESC, token)::INTEGER AS rank FROM (
  SELECT *, {_RATIO_SQL} AS score FROM (
    SELECT token, count(*) FILTER (WHERE hit) AS a, count(*) FILTER (WHERE NOT hit) AS b,
           (SELECT count(*) FROM s_tok WHERE list_contains(toks, 'stupid')) AS all_a,
           (SELECT count(*) FROM s_tok WHERE NOT list_contains(toks, 'stupid')) AS all_b
    FROM (SELECT list_contains(toks, 'stupid') AS hit, unnest(list_distinct(toks)) AS token FROM s_tok)
    WHERE token <> 'stupid' GROUP BY token)
  WHERE all_a > 0 AND all_b > 0 AND a / all_a > b / all_b)
ORDER BY score DESC, token LIMIT 100
"""

WEEKLY_RISING_WORDS_SQL = with_ctes(SEARCH_CTES, """
dated AS (SELECT CAST(date_trunc('week', timezone('UTC', created_at)) AS DATE) AS week, toks FROM s_tok JOIN comments USING (comment_id)),
used AS (SELECT DISTINCT week, token FROM (SELECT week, unnest(toks) AS token FROM dated)),
hits AS (SELECT week, unnest(list_distinct(toks)) AS token FROM dated)""") + f"""
SELECT week, token, a AS n_week, b AS n_before, score, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY score DESC, token) AS rank FROM (
    SELECT *, {_RATIO_SQL} AS score FROM (
      SELECT u.week, u.token, count(*) FILTER (WHERE h.week = u.week) AS a, count(*) FILTER (WHERE h.week < u.week) AS b,
             (SELECT count(*) FROM dated d WHERE d.week = u.week) AS all_a, (SELECT count(*) FROM dated d WHERE d.week < u.week) AS all_b
      FROM used u JOIN hits h ON h.token = u.token AND h.week <= u.week GROUP BY u.week, u.token)
    WHERE all_b > 0 AND a / all_a > b / all_b))
WHERE rank <= 20
"""

LEXICON_GAPS_SQL = with_ctes(SCORING_CTES) + r"""
SELECT token, n_comments, coalesce(n_sentences, 0) AS n_sentences, avg_label
FROM (SELECT token, count(DISTINCT comment_id) AS n_comments FROM c_tn
      WHERE NOT neg AND regexp_matches(token, '\p{L}') AND token NOT IN (SELECT word FROM lexicon) GROUP BY token)
LEFT JOIN (
  SELECT token, count(*) AS n_sentences, avg(label) AS avg_label
  FROM (SELECT label, unnest(list_distinct(regexp_extract_all(
          lower(text), '[\p{L}\p{N}]+(?:''\p{L}+)?|[^\p{L}\p{N} \t\n\r\f]'))) AS token
        FROM labeled_sentences WHERE label BETWEEN 0 AND 4)
  GROUP BY token) USING (token)
"""
