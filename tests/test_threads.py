"""Thread roots on made-up chains, dangling parents and cycles, and on the stored table."""

from __future__ import annotations

from chorus.operators.threads import thread_roots
from chorus.plans import threads as P
from chorus.sources.tables import read_table


def walk(parents: dict) -> dict:
    out = {}
    for cid in parents:
        cur, depth, seen = cid, 0, {cid}
        while parents.get(cur) is not None and parents[cur] in parents:
            cur = parents[cur]
            if cur in seen:
                out[cid] = (None, None)
                break
            seen.add(cur)
            depth += 1
        else:
            out[cid] = (cur, depth)
    return out


def test_chains_dangling_parents_and_cycles(spark):
    # Made up: a 40-link chain, a dangling parent, a 3-cycle with a tail, a self-loop.
    parents = {1: None}
    parents.update({i: i - 1 for i in range(2, 42)})
    parents.update({100: 999, 101: 100})
    parents.update({200: 201, 201: 202, 202: 200, 203: 202})
    parents.update({300: 300})
    df = spark.createDataFrame(list(parents.items()), "comment_id long, parent_id long")
    got = {r.comment_id: (r.root_id, r.depth) for r in thread_roots(df).collect()}
    assert got == walk(parents)
    assert got[41] == (1, 40) and got[101] == (100, 1) and got[203] == (None, None)


def test_stored_threads(spark, small):
    comments = read_table(spark, small, "comments")
    parents = {r.comment_id: r.parent_id for r in comments.collect()}
    got = {r.comment_id: (r.root_id, r.depth) for r in P.thread_roots(spark, small).collect()}
    assert got == walk(parents)
    sizes = {r.root_id: r.n_comments for r in P.thread_sentiment(spark, small).collect()}
    want = {}
    for root, _ in got.values():
        if root is not None:
            want[root] = want.get(root, 0) + 1
    assert sizes == want


def test_reply_pairs_have_scored_parents(spark, small):
    pairs = P.reply_sentiment_pairs(spark, small).collect()
    ids = {r.comment_id for r in read_table(spark, small, "comments").collect()}
    assert all(p.parent_id in ids for p in pairs)
    assert all(p.sentiment == p.sentiment and p.parent_sentiment == p.parent_sentiment for p in pairs)
