"""Streaming jobs fed in several micro-batches with a stop and restart in between.

Each stored table is cut into five files.  Two are processed, the stream
stops, the other three arrive (for the change feed and the replies, one part
is also delivered a second time as a new file), and the stream restarts from
its checkpoint.  The result must equal the batch job on the whole table.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from chorus.operators import sentiment as S
from chorus.plans import changes, rollups
from chorus.plans.topic import topic_word_counts_of
from chorus.sources.tables import read_table
from chorus.streaming import jobs as J
from chorus.streaming.common import run_to_end
from tests.conftest import rows_of


def _two_goes(tables_dir, table, path_key, starter, redeliver=False, **kwargs):
    data = pq.read_table(os.path.join(tables_dir, f"{table}.parquet"))
    step = -(-data.num_rows // 5)
    parts = [data.slice(i * step, step) for i in range(5)]
    src = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-out-")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    args = dict(kwargs, out=out, checkpoint=ck, max_files_per_trigger=1)
    args[path_key] = src

    def feed(batch, start):
        for i, part in enumerate(batch):
            pq.write_table(part, os.path.join(src, f"part-{start + i:04d}.parquet"))

    feed(parts[:2], 0)
    run_to_end(starter, **args)
    feed(parts[2:] + (parts[1:2] if redeliver else []), 2)
    run_to_end(starter, **args)
    return out


def test_forum_sentiment(spark, small):
    out = _two_goes(small, "comments", "comments_path", J.start_forum_sentiment,
                    spark=spark, lexicon=read_table(spark, small, "lexicon"))
    assert rows_of(J.forum_sentiment_result(spark, out)) == rows_of(rollups.forum_sentiment(spark, small))


def test_topic_word_counts(spark, small):
    out = _two_goes(small, "comments", "comments_path", J.start_topic_word_counts, spark=spark, term="the")
    want = topic_word_counts_of(read_table(spark, small, "comments"), "the", None)
    assert rows_of(J.topic_word_counts_result(spark, out)) == rows_of(want)


def test_mention_alerts(spark, small):
    requests = read_table(spark, small, "topic_requests")
    early = requests.select("request_id", "term", F.lit("2026-03-01 00:00:00").cast("timestamp").alias("submitted_at"))
    out = _two_goes(small, "comments", "comments_path", J.start_mention_alerts, spark=spark, requests=early)
    terms = [(r.request_id, (r.term or "").strip().lower(), r.submitted_at) for r in early.collect()]
    want = Counter((i, c.comment_id) for c in read_table(spark, small, "comments").collect() for i, term, since in terms
                   if c.body is not None and c.created_at >= since and term in regex.findall(r"[\p{L}\p{N}]+", c.body.lower()))
    assert rows_of(J.mention_alerts_result(spark, out)) == want and want


def test_hourly_counts_with_redelivery(spark, small):
    out = _two_goes(small, "comment_updates", "updates_path", J.start_update_counts_hourly,
                    redeliver=True, spark=spark)
    updates = read_table(spark, small, "comment_updates").toPandas().drop_duplicates("update_id")
    updates = updates[updates.kind.isin(["create", "edit", "delete", "vote"])]
    hour = updates.changed_at.dt.floor("h")
    late = (updates.received_at - updates.changed_at).dt.total_seconds() > 7200
    want = {}
    for h, k, is_late in zip(hour, updates.kind, late):
        key = (h.tz_localize(None).isoformat() if h.tzinfo else h.isoformat(), k)
        on, lt = want.get(key, (0, 0))
        want[key] = (on + (not is_late), lt + is_late)
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows_of(J.update_counts_hourly_result(spark, out))}
    assert got == want


@pytest.mark.parametrize("which", ["small", "odd"])
def test_collection_from_the_feed(spark, request, which):
    small = request.getfixturevalue(which)
    snapshot = read_table(spark, small, "comments")
    out = _two_goes(small, "comment_updates", "updates_path", J.start_comment_updates,
                    redeliver=True, spark=spark)
    want = rows_of(changes.merge_comment_updates(spark, small))
    assert rows_of(J.comment_updates_result(spark, snapshot, out)) == want
    rejects = rows_of(J.comment_updates_quarantine(spark, snapshot, out))
    assert rejects == rows_of(changes.comment_update_rejects(spark, small))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_scores_from_the_feed(spark, request, which):
    small = request.getfixturevalue(which)
    snapshot = read_table(spark, small, "comments")
    lexicon = read_table(spark, small, "lexicon")
    out = _two_goes(small, "comment_updates", "updates_path", J.start_comment_scores,
                    redeliver=True, spark=spark, lexicon=lexicon)
    initial = S.score_comments(snapshot, lexicon)
    merged, _ = changes.merged_collection(snapshot, read_table(spark, small, "comment_updates"))
    want = rows_of(S.score_comments(merged, lexicon))
    assert rows_of(J.comment_scores_result(spark, snapshot, initial, out)) == want
    assert want == rows_of(changes.refresh_comment_scores(spark, small))


def test_a_vote_alone_rescores_nothing(spark, small):
    snapshot = read_table(spark, small, "comments")
    lexicon = read_table(spark, small, "lexicon")
    cid = snapshot.where("body IS NOT NULL").orderBy("comment_id").first().comment_id
    updates = read_table(spark, small, "comment_updates").limit(0).toPandas()
    import pandas as pd

    # a made-up vote on an existing comment
    vote = {c: None for c in updates.columns}
    vote.update(update_id=1, comment_id=int(cid), kind="vote", votescore=7,
                changed_at=pd.Timestamp("2030-01-01", tz="UTC"), received_at=pd.Timestamp("2030-01-01", tz="UTC"))
    src = tempfile.mkdtemp(prefix="stream-src-")
    spark.createDataFrame(pd.DataFrame([vote]), schema=read_table(spark, small, "comment_updates").schema) \
        .write.parquet(os.path.join(src, "feed"))
    work = tempfile.mkdtemp(prefix="stream-out-")
    run_to_end(J.start_comment_scores, spark=spark, lexicon=lexicon,
               updates_path=os.path.join(src, "feed"), out=work, checkpoint=os.path.join(work, "ck"))
    assert spark.read.parquet(os.path.join(work, "scores")).count() == 0
    assert spark.read.parquet(os.path.join(work, "collection", "folds")).count() == 1
