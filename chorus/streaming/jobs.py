"""Streaming jobs: forum sentiment, topic word counts, hourly change counts,
reply ingestion, and the comment collection and its scores kept current from
the change feed.

Each has a ``start_*`` function that starts the stream (any trigger), a
``*_result`` function that reads the current result from the output folder,
and a job function of ``(spark, tables_dir)`` that processes all available
input and returns the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chorus.config import join_path, new_output_dir, path_kind
from chorus.functions.text import normalize_term, normalized_term_col, search_tokens_of
from chorus.operators import changes as C
from chorus.operators import replies as R
from chorus.operators import search as Q
from chorus.operators import sentiment as S
from chorus.operators import text as X
from chorus.operators.joins import broadcast_if_small
from chorus.sources.sinks import write_result
from chorus.sources.tables import COMMENT_UPDATES, COMMENTS, SEARCH_RESPONSES, read_table, table_path
from chorus.streaming.common import (
    batch_folder,
    default_dirs,
    latest_per_key,
    read_batches,
    run_to_end,
    start_query,
    table_stream,
    write_batch,
)

# ---------------------------------------------------------------- forum sentiment

FORUM_PARTIALS = T.StructType([
    T.StructField("forum", T.StringType()),
    T.StructField("n_comments", T.LongType()),
    T.StructField("n_scored", T.LongType()),
    T.StructField("total", T.DoubleType()),
])


def start_forum_sentiment(spark: SparkSession, comments_path: str, lexicon: DataFrame, out: str,
                          checkpoint: str, available_now: bool = False,
                          max_files_per_trigger: int | None = None,
                          processing_time: str | None = None) -> StreamingQuery:
    """Stream comments; each micro-batch adds its per-forum partial sums.

    Scoring needs three levels of aggregation, which a streaming plan cannot
    chain, so each micro-batch is scored as a batch DataFrame and only its
    per-forum sums are kept.
    """
    stream = table_stream(spark, comments_path, COMMENTS, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        scores = S.score_comments(batch, lexicon, keep=["forum"])
        ok = S.scored_flag()
        partial = scores.groupBy("forum").agg(
            F.count("*").alias("n_comments"),
            F.count(F.when(ok, 1)).alias("n_scored"),
            F.coalesce(F.sum(F.when(ok, F.col("sentiment"))), F.lit(0.0)).alias("total"))
        write_batch(partial, out, batch_id)

    return start_query(stream, process, checkpoint, available_now, processing_time=processing_time)


def forum_sentiment_result(spark: SparkSession, out: str) -> DataFrame:
    """Per forum: comments, scored comments and mean score over all processed batches."""
    sums = read_batches(spark, out, FORUM_PARTIALS).groupBy("forum").agg(
        F.sum("n_comments").alias("n_comments"), F.sum("n_scored").alias("n_scored"),
        F.sum("total").alias("total"))
    return sums.select(
        "forum", "n_comments", "n_scored",
        F.when(F.col("n_scored") > 0, F.col("total") / F.col("n_scored")).otherwise(F.lit(0.0))
        .alias("avg_sentiment"))


def stream_forum_sentiment(spark: SparkSession, tables_dir: str, out: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Process all available comments as a stream and return per-forum sentiment."""
    out, checkpoint = default_dirs(spark, "stream_forum_sentiment", out, checkpoint)
    run_to_end(start_forum_sentiment, spark=spark, comments_path=table_path(tables_dir, "comments"),
               lexicon=read_table(spark, tables_dir, "lexicon"), out=out, checkpoint=checkpoint)
    return forum_sentiment_result(spark, out)


# ---------------------------------------------------------------- topic word counts

WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])


def start_topic_word_counts(spark: SparkSession, comments_path: str, term: str, out: str,
                            checkpoint: str, available_now: bool = False,
                            max_files_per_trigger: int | None = None,
                            processing_time: str | None = None) -> StreamingQuery:
    """Stream comments; keep raw word counts of those matching ``term`` in streaming state.

    Matching and splitting are stateless; the count is a streaming
    aggregate whose updated rows each micro-batch writes out.
    """
    t = normalize_term(term)
    stream = table_stream(spark, comments_path, COMMENTS, max_files_per_trigger)
    words = X.split_words(Q.filter_term(stream.select("comment_id", "body"), t))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    return start_query(counts, lambda df, i: write_batch(df, out, i), checkpoint, available_now,
                       mode="update", processing_time=processing_time)


def topic_word_counts_result(spark: SparkSession, out: str) -> DataFrame:
    """Current ``(word, n)``: the latest count written for each word."""
    return latest_per_key(read_batches(spark, out, WORD_COUNTS), ["word"], ["n"])


def stream_topic_word_counts(spark: SparkSession, tables_dir: str, term: str = "stupid",
                             out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Process all available comments as a stream and return the topic's word counts."""
    t = normalize_term(term)
    out, checkpoint = default_dirs(spark, "stream_topic_word_counts", out, checkpoint)
    run_to_end(start_topic_word_counts, spark=spark, comments_path=table_path(tables_dir, "comments"),
               term=t, out=out, checkpoint=checkpoint)
    return topic_word_counts_result(spark, out)


# ---------------------------------------------------------------- mention alerts

ALERTS = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("comment_id", T.LongType())])


def start_mention_alerts(spark: SparkSession, comments_path: str, requests: DataFrame, out: str, checkpoint: str,
                         available_now: bool = False, max_files_per_trigger: int | None = None,
                         processing_time: str | None = None) -> StreamingQuery:
    """Stream comments; append an alert for each standing request whose term a new comment mentions.

    Each micro-batch is joined with the valid requests and writes its alerts
    to a folder of its own.  A batch that is repeated after a stop replaces
    that folder, so no alert is lost or appears twice.
    """
    term = normalized_term_col(F.col("term"))
    standing = requests.select("request_id", "submitted_at", term.alias("token")).where(F.col("token").isNotNull())
    stream = table_stream(spark, comments_path, COMMENTS, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        tokens = batch.where(F.col("body").isNotNull()).select(
            "comment_id", "created_at", F.explode(F.array_distinct(search_tokens_of(F.col("body")))).alias("token"))
        alerts = tokens.join(broadcast_if_small(standing), "token").where(F.col("created_at") >= F.col("submitted_at"))
        write_batch(alerts.select("request_id", "comment_id"), out, batch_id)

    return start_query(stream, process, checkpoint, available_now, processing_time=processing_time)


def mention_alerts_result(spark: SparkSession, out: str) -> DataFrame:
    """All alerts so far: ``(request_id, comment_id)``."""
    return read_batches(spark, out, ALERTS).drop("batch_id")


def stream_mention_alerts(spark: SparkSession, tables_dir: str, out: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Process all available comments as a stream and return who is alerted of which."""
    out, checkpoint = default_dirs(spark, "stream_mention_alerts", out, checkpoint)
    run_to_end(start_mention_alerts, spark=spark, comments_path=table_path(tables_dir, "comments"),
               requests=read_table(spark, tables_dir, "topic_requests"), out=out, checkpoint=checkpoint)
    return mention_alerts_result(spark, out)


# ---------------------------------------------------------------- hourly change counts

HOURLY = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("kind", T.StringType()),
    T.StructField("n_on_time", T.LongType()), T.StructField("n_late", T.LongType()),
])


def start_update_counts_hourly(spark: SparkSession, updates_path: str, out: str, checkpoint: str,
                               available_now: bool = False, max_files_per_trigger: int | None = None,
                               processing_time: str | None = None,
                               on_time_within: str = "2 hours") -> StreamingQuery:
    """Stream the change feed; count distinct updates per UTC hour of change and kind.

    Repeated deliveries are dropped by ``update_id`` in streaming state; a
    copy can arrive long after the original, so the state keeps every id.
    """
    stream = table_stream(spark, updates_path, COMMENT_UPDATES, max_files_per_trigger)
    distinct = stream.dropDuplicates(["update_id"]).where(F.col("kind").isin(*C.KINDS))
    late = F.col("received_at") > F.col("changed_at") + F.expr(f"INTERVAL {on_time_within}")
    counts = distinct.groupBy(F.window("changed_at", "1 hour").start.alias("window_start"), "kind").agg(
        F.count(F.when(~late, 1)).alias("n_on_time"), F.count(F.when(late, 1)).alias("n_late"))
    return start_query(counts, lambda df, i: write_batch(df, out, i), checkpoint, available_now,
                       mode="update", processing_time=processing_time)


def update_counts_hourly_result(spark: SparkSession, out: str) -> DataFrame:
    """Current hourly counts: the latest row written for each hour and kind."""
    return latest_per_key(read_batches(spark, out, HOURLY), ["window_start", "kind"], ["n_on_time", "n_late"])


def stream_update_counts_hourly(spark: SparkSession, tables_dir: str, out: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """Process the whole change feed as a stream and return the hourly counts."""
    out, checkpoint = default_dirs(spark, "stream_update_counts_hourly", out, checkpoint)
    run_to_end(start_update_counts_hourly, spark=spark,
               updates_path=table_path(tables_dir, "comment_updates"), out=out, checkpoint=checkpoint)
    return update_counts_hourly_result(spark, out)


# ---------------------------------------------------------------- reply ingestion

DOCS = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("doc_pos", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
REJECTS = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("doc_pos", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])


def start_response_docs(spark: SparkSession, responses_path: str, out: str, checkpoint: str,
                        available_now: bool = False, max_files_per_trigger: int | None = None,
                        processing_time: str | None = None) -> StreamingQuery:
    """Stream saved replies into ``<out>/docs``; bad ones go to ``<out>/quarantine``.

    A reply already ingested (same ``response_id``) is dropped by streaming
    state, so re-delivering it adds nothing.
    """
    stream = table_stream(spark, responses_path, SEARCH_RESPONSES, max_files_per_trigger) \
        .dropDuplicates(["response_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(R.usable_documents(batch), join_path(out, "docs"), batch_id)
        write_batch(R.rejected(batch), join_path(out, "quarantine"), batch_id)
        batch.unpersist()

    return start_query(stream, process, checkpoint, available_now, processing_time=processing_time)


def response_docs_result(spark: SparkSession, out: str) -> DataFrame:
    """All ingested documents ``(response_id, doc_pos, body)``."""
    return read_batches(spark, join_path(out, "docs"), DOCS).drop("batch_id")


def response_docs_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """All set-aside replies and documents with their reasons."""
    return read_batches(spark, join_path(out, "quarantine"), REJECTS).drop("batch_id")


def stream_response_docs(spark: SparkSession, tables_dir: str, out: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Ingest all available saved replies as a stream and return the documents table."""
    out, checkpoint = default_dirs(spark, "stream_response_docs", out, checkpoint)
    run_to_end(start_response_docs, spark=spark,
               responses_path=table_path(tables_dir, "search_responses"), out=out, checkpoint=checkpoint)
    return response_docs_result(spark, out)


# ---------------------------------------------------------------- collection from the change feed

DELIVERIES = T.StructType([
    T.StructField("update_id", T.LongType()), T.StructField("comment_id", T.LongType()),
    T.StructField("kind", T.StringType()), T.StructField("reason", T.StringType()),
])


def _folds_schema(spark: SparkSession) -> T.StructType:
    return C.fold_updates(spark.createDataFrame([], COMMENT_UPDATES)).schema


def start_comment_updates(spark: SparkSession, updates_path: str, out: str, checkpoint: str,
                          available_now: bool = False, max_files_per_trigger: int | None = None,
                          processing_time: str | None = None,
                          on_fold: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Keep what the change feed has done to each comment.

    Each micro-batch folds its own updates into one row per touched comment
    (the last create or delete, edit and vote) and writes those rows to
    ``<out>/folds``; the ids of all updates, with the reason if one fails a
    row-level check, go to ``<out>/deliveries``.  Neither earlier batches nor
    the collection are read.  Folds of different batches combine to the fold
    of the whole feed, so late updates take their place by ``(changed_at,
    update_id)`` and repeated deliveries change nothing; no state is kept.
    ``on_fold(folds, batch_id)``, when given, is called with the rows just
    written, so that derived results can follow in the same micro-batch.
    """
    stream = table_stream(spark, updates_path, COMMENT_UPDATES, max_files_per_trigger)
    folds_dir, deliveries_dir = join_path(out, "folds"), join_path(out, "deliveries")
    schema = _folds_schema(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        marked = batch.withColumn("reason", C.row_reason()).persist()
        write_batch(marked.select(*DELIVERIES.fieldNames()), deliveries_dir, batch_id)
        write_batch(C.fold_updates(marked.where(F.col("reason").isNull())), folds_dir, batch_id)
        marked.unpersist()
        if on_fold is not None:
            on_fold(spark.read.schema(schema).parquet(batch_folder(folds_dir, batch_id)), batch_id)

    return start_query(stream, process, checkpoint, available_now, processing_time=processing_time)


def comment_updates_result(spark: SparkSession, snapshot: DataFrame, out: str) -> DataFrame:
    """The current collection: the snapshot with the combined folds of all batches applied."""
    folds = C.combine_folds(read_batches(spark, join_path(out, "folds"), _folds_schema(spark)))
    return C.merge_updates(snapshot, write_result(folds, new_output_dir(spark, "folded_updates")))


def comment_updates_quarantine(spark: SparkSession, snapshot: DataFrame, out: str) -> DataFrame:
    """Rejected updates so far: row-level failures plus updates naming no comment."""
    seen = read_batches(spark, join_path(out, "deliveries"), DELIVERIES).drop("batch_id")
    valid = seen.where(F.col("reason").isNull())
    known = snapshot.select("comment_id").unionByName(
        valid.where(F.col("kind") == "create").select("comment_id")).distinct()
    unknown = valid.join(known, "comment_id", "left_anti") \
        .select("update_id", "comment_id", "kind", F.lit("unknown_comment").alias("reason"))
    return C.drop_redeliveries(seen.where(F.col("reason").isNotNull()).unionByName(unknown))


def stream_comment_updates(spark: SparkSession, tables_dir: str, out: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Apply the whole change feed as a stream and return the current collection."""
    out, checkpoint = default_dirs(spark, "stream_comment_updates", out, checkpoint)
    run_to_end(start_comment_updates, spark=spark, updates_path=table_path(tables_dir, "comment_updates"),
               out=out, checkpoint=checkpoint)
    return comment_updates_result(spark, read_table(spark, tables_dir, "comments"), out)


# ---------------------------------------------------------------- comment scores from the feed

TEXT_EVENTS = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("update_id", T.LongType()),
    T.StructField("has_body", T.BooleanType()),
    T.StructField("sentiment", T.DoubleType()),
])


def start_comment_scores(spark: SparkSession, lexicon: DataFrame, updates_path: str, out: str, checkpoint: str,
                         available_now: bool = False, max_files_per_trigger: int | None = None,
                         processing_time: str | None = None) -> StreamingQuery:
    """Score the texts that the change feed brings, each when it arrives.

    Runs the stream of ``start_comment_updates`` into ``<out>/collection``.
    In the same micro-batch the newest created and edited text of each touched
    comment is scored, and ``<out>/scores`` gets one row for each of its
    creates, edits and deletes that may still count.  A vote scores nothing.
    """
    scores_dir = join_path(out, "scores")
    key = ["comment_id", "kind"]

    def score(folds: DataFrame, batch_id: int) -> None:
        life = folds.where(F.col("life").isNotNull()).select("comment_id", "life.kind", "life.k.*", "life.body")
        edit = folds.where(F.col("edit").isNotNull()).select(
            "comment_id", F.lit("edit").alias("kind"), "edit.k.*", "edit.body")
        events = life.unionByName(edit)
        scored = events.join(S.score_comments(events.where(F.col("kind") != "delete"), lexicon, key=key), key, "left")
        write_batch(scored.withColumn("has_body", F.col("body").isNotNull()).select(*TEXT_EVENTS.fieldNames()),
                    scores_dir, batch_id)

    return start_comment_updates(spark, updates_path, join_path(out, "collection"), checkpoint, available_now,
                                 max_files_per_trigger, processing_time, on_fold=score)


def comment_scores_result(spark: SparkSession, snapshot: DataFrame, initial_scores: DataFrame,
                          out: str) -> DataFrame:
    """The current scores: those of the snapshot's texts that still stand, and of newer texts.

    Of a comment's events the last counts, but edits before its last create or
    delete don't, nor do edits of a comment that never existed.
    """
    events = read_batches(spark, join_path(out, "scores"), TEXT_EVENTS)
    k = F.struct("changed_at", "update_id")
    is_edit = F.col("kind") == "edit"
    last = events.groupBy("comment_id").agg(
        F.max_by(F.struct("kind", "has_body", "sentiment"), k).alias("last"),
        F.max_by("kind", F.when(~is_edit, k)).alias("life"))
    last = write_result(last.select("comment_id", "last.*", "life"), new_output_dir(spark, "text_events"))
    kept = initial_scores.select("comment_id", "sentiment").join(last, "comment_id", "left_anti")
    live = last.where((F.col("kind") != "delete") & F.col("has_body"))
    created = live.where(F.col("life") == "create")
    edited = live.where(F.col("life").isNull()).join(snapshot.select("comment_id"), "comment_id", "left_semi")
    return kept.unionByName(created.unionByName(edited).select("comment_id", "sentiment"))


def stream_comment_scores(spark: SparkSession, tables_dir: str, out: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Apply the whole change feed as a stream and return the refreshed comment scores.

    The scores of the snapshot are written once to ``<out>/initial_scores``
    (kept across restarts); the stream then scores only new texts.
    """
    out, checkpoint = default_dirs(spark, "stream_comment_scores", out, checkpoint)
    snapshot = read_table(spark, tables_dir, "comments")
    lexicon = read_table(spark, tables_dir, "lexicon")
    initial = join_path(out, "initial_scores")
    if path_kind(spark, join_path(initial, "_SUCCESS")) != "file":
        S.score_comments(snapshot, lexicon).write.mode("overwrite").parquet(initial)
    run_to_end(start_comment_scores, spark=spark, lexicon=lexicon,
               updates_path=table_path(tables_dir, "comment_updates"), out=out, checkpoint=checkpoint)
    return comment_scores_result(spark, snapshot, spark.read.parquet(initial), out)
