"""Pages written to archives and read back, and each record's member by its place in the index."""

import base64
import gzip
import hashlib
import zlib

import pytest

from chorus.config import new_output_dir
from chorus.llm import warc

PAGES = [  # made up for the test
    (1, "https://a.example/ü x\r\nB: c", "<p>same</p>"), (7, "https://b.example/", "<p>same</p>"), (3, None, "<p>same</p>"),
    (4, "u", None), (9, "v", ""), (5, "w", "WARC/1.1\r\n\r\n\r\nContent-Length: 3\r\n\r\n"), (6, "", "é日本😀\x00" * 50_000),
    (None, "n", "<p>same</p>"), (None, "n", "alone"), (None, "m", "alone"), (8, "twice", "twice"), (8, "twice", "twice"),
]


def plain(pages, min_bytes):
    rows = []
    for page_id, _, html in pages:
        equal = [p for p, _, h in pages if (h or "") == (html or "") and p is not None]
        data = (html or "").encode()
        to = max(equal) if equal and len(data) >= min_bytes and page_id != max(equal) else None
        rows.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "response" if to is None else "revisit", to))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("min_bytes,archive_bytes", [(0, 1 << 27), (8, 2000), (10 ** 6, 1)])
def test_round_trip(spark, monkeypatch, min_bytes, archive_bytes):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", archive_bytes)
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    path = new_output_dir(spark, "archives")
    streams = warc.write_archives(pages.coalesce(2), f"{path}/streams", min_bytes)
    warc.normalise_archives(streams, f"{path}/records")
    got = warc.read_archives(spark, f"{path}/records").collect()
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=repr) \
        == plain(PAGES, min_bytes)
    html = {(p, h or "") for p, _, h in PAGES}
    assert all((r.page_id, bytes(r.payload).decode()) in html for r in got if r.record_type == "response")
    assert all(r.payload is None for r in got if r.record_type == "revisit")
    assert {r.url for r in got} == {"https://a.example/ü%20x%0D%0AB:%20c", "https://b.example/", None, "u", "v", "w", "", "n",
                                    "m", "twice"}


def test_members_hold_the_records_of_the_stream(spark):
    path = new_output_dir(spark, "archives")
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1)
    [stream] = [r.archive for r in warc.write_archives(pages, f"{path}/streams").collect()]
    warc.normalise_archives(spark.createDataFrame([(stream,)], "archive string"), f"{path}/records")
    index = spark.read.parquet(f"{path}/records/index").orderBy("offset").collect()
    data = {}
    for name in (stream, index[0].archive):
        filesystem, file = warc.location(name)
        with filesystem.open_input_file(file) as f:
            data[name] = f.read()
    whole = zlib.decompressobj(31)
    assert whole.decompress(data[stream]) == gzip.decompress(data[index[0].archive])
    assert whole.eof and not whole.unused_data
    end = 0
    for r in index:
        assert r.offset == end
        end += r.length
        member = zlib.decompressobj(31)
        assert member.decompress(data[r.archive][r.offset:end]).startswith(b"WARC/1.1\r\nWARC-Type: " + r.record_type.encode())
        assert member.eof and not member.unused_data
    assert end == len(data[index[0].archive]) and len(index) == len(PAGES)


def test_damaged_and_empty_archives(spark, tmp_path):
    record = warc.page_record(1, "u", b"payload", None, False, "2026-01-01T00:00:00Z")
    for name, content in {"cut": record[:-9], "other": b"no archive\r\n\r\n", "empty": b""}.items():
        (tmp_path / name).write_bytes(gzip.compress(content))
        archives = spark.createDataFrame([(str(tmp_path / name),)], "archive string")
        out = new_output_dir(spark, "archives")
        if content:
            with pytest.raises(Exception, match="ends within a record|not a WARC record"):
                warc.normalise_archives(archives, out)
        else:
            warc.normalise_archives(archives, out)
            assert warc.read_archives(spark, out).collect() == []


def test_no_pages(spark):
    path = new_output_dir(spark, "archives")
    streams = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{path}/streams")
    warc.normalise_archives(streams, f"{path}/records")
    assert warc.read_archives(spark, f"{path}/records").collect() == []
