"""Search over the comment collection: term matching, vote ranges, BM25 and top-k.

A comment matches a term when the term equals one of its search tokens (the
letter/digit runs of the lower-cased body).  Relevance is single-term BM25
with k1 = 1.2 and b = 0.75 over corpus statistics of all non-null bodies,
taken before any vote filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.config import BROADCAST_ROW_LIMIT, new_output_dir
from chorus.functions.text import normalize_term, search_tokens_of
from chorus.sources.sinks import write_result
from chorus.sources.tables import spread_scan

K1 = 1.2
B = 0.75


def filter_term(comments: DataFrame, term: str, body_col: str = "body") -> DataFrame:
    """Rows of ``comments`` whose body contains ``term`` as a whole search token.

    A plain substring test runs first, so only candidate bodies are tokenised.
    """
    t = normalize_term(term)
    body = F.col(body_col)
    return comments.where(
        body.isNotNull()
        & F.lower(body).contains(t)
        & F.array_contains(search_tokens_of(body), t)
    )


def filter_range(df: DataFrame, field: str, low=None, high=None) -> DataFrame:
    """Rows with ``low <= field <= high``; a None bound is open, NULL never passes."""
    cond = F.col(field).isNotNull()
    if low is not None:
        cond = cond & (F.col(field) >= F.lit(low))
    if high is not None:
        cond = cond & (F.col(field) <= F.lit(high))
    return df.where(cond)


def project_fields(df: DataFrame, fields: list[str]) -> DataFrame:
    """Only the listed fields; duplicate rows stay."""
    return df.select(*fields)


def corpus_stats(comments: DataFrame, term: str, body_col: str = "body") -> DataFrame:
    """One row ``(n_docs, avgdl, df)`` for BM25 over all non-null bodies."""
    t = normalize_term(term)
    tokens = search_tokens_of(F.col(body_col))
    return (
        comments.where(F.col(body_col).isNotNull())
        .select(tokens.alias("toks"))
        .agg(
            F.count("*").alias("n_docs"),
            F.avg(F.size("toks")).alias("avgdl"),
            F.count(F.when(F.array_contains("toks", t), 1)).alias("df"),
        )
    )


def bm25(tf: Column, dl: Column, n_docs: Column, df: Column, avgdl: Column) -> Column:
    """Single-term BM25 score."""
    idf = F.log(F.lit(1.0) + (n_docs - df + F.lit(0.5)) / (df + F.lit(0.5)))
    return idf * tf * F.lit(K1 + 1) / (tf + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * dl / avgdl))


def score_relevance(comments: DataFrame, term: str, body_col: str = "body") -> DataFrame:
    """Matching rows of ``comments`` with a ``relevance`` column.

    Statistics come from all of ``comments``; the one-row statistics table is
    broadcast to the matching rows.
    """
    t = normalize_term(term)
    stats = corpus_stats(comments, t, body_col)
    matches = filter_term(comments, t, body_col).withColumn("_toks", search_tokens_of(F.col(body_col)))
    with_tf = matches.withColumn("_tf", F.size(F.filter("_toks", lambda x: x == F.lit(t)))) \
        .withColumn("_dl", F.size("_toks"))
    joined = with_tf.crossJoin(F.broadcast(stats))
    rel = bm25(F.col("_tf").cast("double"), F.col("_dl").cast("double"), F.col("n_docs").cast("double"),
               F.col("df").cast("double"), F.col("avgdl"))
    return joined.withColumn("relevance", rel).drop("_toks", "_tf", "_dl", "n_docs", "avgdl", "df")


def top_by_relevance(scored: DataFrame, rows: int | None) -> DataFrame:
    """The first ``rows`` rows by relevance descending, then comment_id (all when None)."""
    if rows is None:
        return scored
    return scored.orderBy(F.desc("relevance"), F.asc("comment_id")).limit(rows)


def top_by_votes(comments: DataFrame, rows: int | None) -> DataFrame:
    """The first ``rows`` rows by votescore descending, then comment_id (all when None)."""
    if rows is None:
        return comments
    return comments.orderBy(F.desc_nulls_last("votescore"), F.asc("comment_id")).limit(rows)


def top_of_buckets(ranked: DataFrame, order: list[Column], rows: int, buckets: int = 200,
                   groups: Sequence[str] = ()) -> DataFrame:
    """The first ``rows`` rows of each of ``buckets`` parts, among which are the first ``rows`` of all, or of each group.

    Tasks send their best rows to many tasks instead of one, so the last step
    ranks at most ``rows * buckets`` rows however large the collection is.
    """
    part = Window.partitionBy(*groups, F.pmod(F.xxhash64("comment_id"), F.lit(buckets))).orderBy(*order)
    return ranked.withColumn("_nth", F.row_number().over(part)).where(F.col("_nth") <= rows).drop("_nth")


def select_topic(comments: DataFrame, term: str, min_votes: int | None = None,
                 rows: int | None = None, order: str = "relevance") -> DataFrame:
    """The comments a topic job works on: match, vote filter, order, cap.

    ``order`` is 'relevance' (BM25, statistics before the vote filter) or
    'votescore'.  Relevance is only computed when a cap makes order matter.
    """
    t = normalize_term(term)
    if order not in ("relevance", "votescore"):
        raise ValueError(f"unknown order {order!r}")
    by_relevance = order == "relevance" and rows is not None
    matched = score_relevance(comments, t) if by_relevance else filter_term(comments, t)
    if min_votes is not None:
        matched = filter_range(matched, "votescore", min_votes)
    if rows is None:
        return matched
    ranked = matched.select("comment_id", "relevance" if by_relevance else "votescore")
    first = F.desc("relevance") if by_relevance else F.desc_nulls_last("votescore")
    chosen = top_of_buckets(ranked, [first, F.asc("comment_id")], rows)
    top = top_by_relevance if by_relevance else top_by_votes
    chosen = top(chosen, rows) if by_relevance else top(chosen, rows).select("comment_id")
    # Bodies are fetched for the chosen rows alone, and only those are put in order.
    return top(comments.join(F.broadcast(chosen) if rows <= BROADCAST_ROW_LIMIT else chosen, "comment_id"), rows)


def multi_term_relevance(comments: DataFrame, terms: DataFrame) -> DataFrame:
    """BM25 relevance of every comment for every term of ``terms`` it contains.

    ``terms`` has one column ``term`` of normalised, distinct terms.  One pass
    tokenises every body and keeps only tokens in the (broadcast when small)
    term set; the counts of these matches are stored once, and the number of
    comments by term, at most one row for each term asked for, is broadcast to
    them.  Returns
    ``(term, comment_id, votescore, relevance)``.
    """
    few = terms.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT
    by_term = F.broadcast if few else lambda df: df
    toks = spread_scan(comments.where(F.col("body").isNotNull()).select("comment_id", "votescore", "body")) \
        .select("comment_id", "votescore", search_tokens_of(F.col("body")).alias("toks"))
    stats = toks.agg(F.count("*").alias("n_docs"), F.avg(F.size("toks")).alias("avgdl"))
    occ = toks.select("comment_id", "votescore", F.size("toks").alias("dl"),
                      F.explode("toks").alias("term"))
    occ = occ.join(by_term(terms.select("term")), "term", "left_semi")
    tfs = occ.groupBy("term", "comment_id", "votescore", "dl").agg(F.count("*").alias("tf"))
    tfs = write_result(tfs, new_output_dir(comments.sparkSession, "term_counts"))
    dfs = tfs.groupBy("term").agg(F.count("*").alias("df"))
    joined = tfs.join(by_term(dfs), "term").crossJoin(F.broadcast(stats))
    rel = bm25(F.col("tf").cast("double"), F.col("dl").cast("double"), F.col("n_docs").cast("double"),
               F.col("df").cast("double"), F.col("avgdl"))
    return joined.select("term", "comment_id", "votescore", rel.alias("relevance"))


def id_range_blocks(ids: DataFrame, id_col: str, block_rows: int, rel_error: float | None = None) -> list[float]:
    """Cut points that split the ``id_col`` values of ``ids`` into ranges of about ``block_rows``.

    The points are approximate quantiles (one per block boundary, so their
    number grows with the table divided by ``block_rows``, not with the table).
    The default rank error is a tenth of a block, so blocks stay within about
    20% of ``block_rows``.
    """
    n = ids.count()
    k = max(1, -(-n // block_rows))
    if k == 1:
        return []
    eps = rel_error if rel_error is not None else 0.1 / k
    cuts = ids.select(F.col(id_col).cast("double").alias("_id")) \
        .approxQuantile("_id", [i / k for i in range(1, k)], eps)
    return sorted(set(cuts))


def with_id_block(df: DataFrame, id_col: str, cuts: list[float], block_col: str = "block") -> DataFrame:
    """Add the 0-based number of the id range each row falls in (ranges ascend with the id)."""
    from pyspark.ml.feature import Bucketizer

    if not cuts:
        return df.withColumn(block_col, F.lit(0))
    tmp = f"_{block_col}_id"
    splits = [float("-inf"), *cuts, float("inf")]
    staged = df.withColumn(tmp, F.col(id_col).cast("double"))
    return Bucketizer(splits=splits, inputCol=tmp, outputCol=block_col).transform(staged) \
        .withColumn(block_col, F.col(block_col).cast("int")).drop(tmp)


def token_postings(comments: DataFrame, body_col: str = "body") -> DataFrame:
    """``(comment_id, token)`` once for each distinct search token of each non-null body."""
    bodies = spread_scan(comments.where(F.col(body_col).isNotNull()).select("comment_id", body_col))
    return bodies.select(
        "comment_id", F.explode(F.array_distinct(search_tokens_of(F.col(body_col)))).alias("token"))


def blocked_postings(comments: DataFrame, block_rows: int = 1_000_000) -> DataFrame:
    """The word-to-comments index cut into bounded blocks of ascending comment ids.

    One row per token and id range holding any of its comments: ``(token,
    block, first_comment_id, comment_ids, n_comments)``.  A row holds at most
    the comments of one range (about ``block_rows``), so a token found in a
    third of all comments becomes many bounded rows built by many tasks, not
    one unbounded list.  Concatenating a token's blocks in ``block`` order
    gives all its comment ids in ascending order.
    """
    cuts = id_range_blocks(comments.where(F.col("body").isNotNull()).select("comment_id"),
                           "comment_id", block_rows)
    postings = with_id_block(token_postings(comments), "comment_id", cuts)
    return postings.groupBy("token", "block").agg(
        F.min("comment_id").alias("first_comment_id"),
        F.sort_array(F.collect_list("comment_id")).alias("comment_ids"),
        F.count("*").alias("n_comments"),
    )
