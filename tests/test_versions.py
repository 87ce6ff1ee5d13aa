"""Comment versions against a plain replay of the feed, one comment and update at a time."""

import random
from datetime import UTC, datetime

import pytest

from chorus.operators.changes import COMMENT_COLUMNS
from chorus.operators.versions import VERSION_COLUMNS, comment_versions
from chorus.plans import changes
from chorus.sources.tables import COMMENT_UPDATES, COMMENTS, read_table
from tests.conftest import rows_of

KINDS = ("create", "edit", "delete", "vote")


def usable(u):
    needed = {"edit": "body", "vote": "votescore", "create": "forum"}
    return u["comment_id"] is not None and u["kind"] in KINDS and (u["kind"] == "delete" or u[needed[u["kind"]]] is not None)


def replay(comments, updates):
    now = {c["comment_id"]: dict(c, version=1, valid_from=None) for c in comments}
    count, done = dict.fromkeys(now, 1), []
    for u in sorted({u["update_id"]: u for u in updates}.values(), key=lambda u: (u["changed_at"], u["update_id"])):
        i, at = u["comment_id"], u["changed_at"]
        if not usable(u) or (u["kind"] != "create" and i not in now):
            continue
        old = now.pop(i, None)
        if old:
            done.append(dict(old, valid_to=at))
        if u["kind"] == "create":
            new = {c: u.get(c) for c in COMMENT_COLUMNS} | {"created_at": at, "edited_at": None}
        elif u["kind"] == "edit":
            new = dict(old, body=u["body"], edited_at=at)
        elif u["kind"] == "vote":
            new = dict(old, votescore=u["votescore"])
        else:
            continue
        count[i] = count.get(i, 0) + 1
        now[i] = dict(new, version=count[i], valid_from=at)
    return done + [dict(v, valid_to=None) for v in now.values()]


def check(spark, comments, updates, block_rows):
    want = replay(*([r.asDict() for r in df.collect()] for df in (comments, updates)))
    got = comment_versions(comments, updates, block_rows)
    assert got.columns == VERSION_COLUMNS
    assert rows_of(got) == rows_of(spark.createDataFrame([tuple(v[c] for c in VERSION_COLUMNS) for v in want], got.schema))
    return max(v["version"] for v in want)


@pytest.mark.parametrize("which,block_rows", [("small", 1_000_000), ("small", 20), ("odd", 150)])
def test_equals_replay(spark, request, which, block_rows):
    tables = request.getfixturevalue(which)
    assert check(spark, *(read_table(spark, tables, t) for t in ("comments", "comment_updates")), block_rows) > 1


def test_much_changed_comments(spark):
    # A made-up feed: 400 updates of four comments, many at the same time, some delivered twice.
    rng = random.Random(3)
    time = lambda: datetime(2026, 1, 1, rng.randrange(24), tzinfo=UTC)
    updates = [(i, rng.choice([1, 1, 1, 2, 3, 4]), rng.choice(["create", "edit", "edit", "vote", "vote", "delete"]), time(), time(),
                "f", rng.choice(["a", None]), None, i, f"text {i}") for i in range(400)]
    comments = [(i, "f", "a", None, time(), None, 0, "first") for i in (1, 2)]
    feed = spark.createDataFrame(updates + updates[::7], COMMENT_UPDATES).repartition(3)
    for block_rows in (40, 1000):
        assert check(spark, spark.createDataFrame(comments, COMMENTS), feed, block_rows) > 50


def test_open_versions_are_the_merged_collection(spark, small):
    current = changes.comment_versions(spark, small).where("valid_to is null").select(*COMMENT_COLUMNS)
    assert rows_of(current) == rows_of(changes.merge_comment_updates(spark, small))
