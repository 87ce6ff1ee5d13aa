"""Importing collections: exact values from both formats, and failure on bad records."""

import json
from datetime import UTC, datetime

import pytest

from chorus.plans.imports import import_collection
from chorus.sources.tables import COMMENTS, read_table
from tests.conftest import rows_of

TIMES = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@pytest.mark.parametrize("which", ["small", "odd"])
def test_both_formats_give_the_stored_rows(spark, request, tmp_path, which):
    comments = read_table(spark, request.getfixturevalue(which), "comments")
    folder = tmp_path / "votescore=7 [a]{b}*"
    comments.repartition(3).write.option("timestampFormat", TIMES).json(f"{folder}/lines/day=1")
    comments.repartition(2).write.parquet(f"{folder}/table")
    want = rows_of(comments)
    for fmt, path in (("json", f"{folder}/lines"), ("parquet", f"{folder}/table")):
        got = import_collection(spark, path, fmt)
        assert got.schema == COMMENTS and rows_of(got) == want
        some = import_collection(spark, path, fmt, ["body", "comment_id"])
        assert some.columns == ["body", "comment_id"] and rows_of(some) == rows_of(comments.select("body", "comment_id"))


def test_values_are_exact(spark, tmp_path):
    text = 'a\r\n "\\ \x00 é😀  B\t'
    lines = [{"comment_id": 2 ** 63 - 1, "body": text, "created_at": "2026-01-02T03:04:05.123456"},
             {"comment_id": -5, "body": "", "created_at": "2026-01-02T03:04:05.000001+02:00", "extra": [1]},
             {"comment_id": -5, "body": None}, {"comment_id": -5, "body": None}]
    (tmp_path / "c.txt").write_text("\n".join(json.dumps(x, ensure_ascii=i % 2 == 0) for i, x in enumerate(lines)) + "\n", "utf-8")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = import_collection(spark, str(tmp_path / "c.txt"), fields=["comment_id", "body", "created_at"])
        micros = got.selectExpr("comment_id", "body", "unix_micros(created_at) as at").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    at = lambda *t: int(datetime(*t, tzinfo=UTC).timestamp()) * 1_000_000
    assert sorted(map(tuple, micros), key=repr) == sorted([
        (2 ** 63 - 1, text, at(2026, 1, 2, 3, 4, 5) + 123456), (-5, "", at(2026, 1, 2, 1, 4, 5) + 1),
        (-5, None, None), (-5, None, None)], key=repr)


@pytest.mark.parametrize("line", [  # deliberately bad records
    "not json", "", "null", "[]", '[{"comment_id": 1}]', '{"comment_id": 1', '{"comment_id": 1} {"comment_id": 2}',
    '{"comment_id": 1},{"comment_id": 2}', '{"comment_id": 1}]', '{"comment_id": "1"}', '{"comment_id": 1.5}',
    '{"comment_id": 9223372036854775808}', '{"body": 5}', '{"body": ["a"]}', '{"created_at": 5}', '{"created_at": "soon"}',
])
def test_bad_records_fail(spark, tmp_path, line):
    (tmp_path / "c.json").write_text('{"comment_id": 1, "body": "fine"}\n' + line + '\n{"comment_id": 2}\n')
    with pytest.raises(Exception, match="should be|not a JSON object|CAST_INVALID_INPUT"):
        import_collection(spark, str(tmp_path / "c.json"))


def test_wrong_types_and_unknown_fields_fail(spark, tmp_path):
    spark.createDataFrame([("x",)], "comment_id string").write.parquet(f"{tmp_path}/t")
    with pytest.raises(Exception, match="(?i)parquet|column"):
        import_collection(spark, f"{tmp_path}/t", "parquet")
    with pytest.raises(ValueError, match="no field votes"):
        import_collection(spark, f"{tmp_path}/t", "parquet", ["votes"])
    with pytest.raises(ValueError, match="unknown format"):
        import_collection(spark, f"{tmp_path}/t", "csv")
