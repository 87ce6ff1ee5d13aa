"""Keep web pages in WARC archives in which each record can be read on its own.

An archive compressed as one gzip stream can only be read from its start.
``normalise_archives`` inflates such a stream once and writes every record as a
gzip member of its own, with a table beside the archives that tells where each
member lies; ``read_archives`` fetches records by that table.  Page payloads
that are equal are stored once, the other pages refer to that record.

Tasks write archives straight to the shared folder under names of their own and
return what they wrote.  A repeated task writes new archives, and those of a
lost attempt are named in no index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BufferedReader
from urllib.parse import quote

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.config import join_path
from chorus.llm.common import map_frames, materialize
from chorus.operators.joins import broadcast_if_small

ARCHIVE_BYTES = 128 << 20  # an archive is closed once its records hold this much before compression
COPY_BYTES = 1 << 20  # a record is copied in pieces of this size
GZIP = 31  # zlib's number for the gzip format
REPEATED_LIMIT = 500_000  # most repeated payloads whose digests are sent to every task
INDEX = "archive string, offset long, length long, record_id string, record_type string"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def location(uri: str) -> tuple[FileSystem, str]:
    """File system and path of a URI; Hadoop writes local ones with a single slash."""
    return FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and uri[6:7] != "/" else uri)


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, is_revisit: bool,
                date: str) -> bytes:
    """A page as a WARC record; a revisit keeps the head of the reply alone."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        # white space and control characters can't stand in a header
        fields["WARC-Target-URI"] = "".join(quote(c) if c <= " " or c == "\x7f" else c for c in url)
    if is_revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    else:
        block += payload
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_head(head: bytes) -> dict[str, str]:
    """Fields of a record's or reply's head by lower-case name."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


def next_head(source: BufferedReader) -> bytes:
    """The head of the next record with its empty line, or nothing at the end of the archive."""
    lines = [source.readline()]
    while lines[-1].strip():
        lines.append(source.readline())
    head = b"".join(lines)
    if head and not (head.startswith(b"WARC/") and head.endswith(b"\r\n\r\n")):
        raise ValueError(f"not a WARC record: {head[:80]!r}")
    return head


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> DataFrame:
    """Write every page as a record to archives in ``path``, each one gzip stream; returns their ``archive`` URIs.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  The payload is the page in UTF-8, empty for a null page.  Of
    pages with equal payloads of ``min_bytes`` or more, that with the largest
    ``page_id`` is a response and the others revisit it; all shorter ones are
    responses.  A null ``page_id`` is less than any other; rows that share the
    largest one, or have none, are all responses.  A null ``url`` is left out.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    digest = F.when(F.octet_length("payload") >= min_bytes, F.unhex(F.sha1("payload")))
    repeated = (pages.select("page_id", digest.alias("digest")).where("digest is not null").groupBy("digest")
                .agg(F.max("page_id").alias("newest"), F.count("*").alias("n")).where("n > 1 and newest is not null"))
    repeated = broadcast_if_small(materialize(repeated.select("digest", "newest"), "repeated"), REPEATED_LIMIT)
    marked = pages.withColumn("digest", digest).join(repeated, "digest", "left").drop("digest")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, folder = location(path)
        filesystem.create_dir(folder)
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        row = next(rows, None)
        while row is not None:
            name, size, stream = f"{uuid.uuid4().hex}.warc.gz", 0, zlib.compressobj(wbits=GZIP)
            with filesystem.open_output_stream(f"{folder}/{name}", compression=None) as out:
                while row is not None and size < ARCHIVE_BYTES:
                    ids = [None if pd.isna(i) else int(i) for i in (row.page_id, row.newest)]
                    is_revisit = ids[1] is not None and ids[0] != ids[1]
                    record = page_record(ids[0], row.url, row.payload, ids[1], is_revisit, date)
                    out.write(stream.compress(record))
                    size += len(record)
                    row = next(rows, None)
                out.write(stream.flush())
            yield pd.DataFrame({"archive": [join_path(path, name)]})

    return materialize(map_frames(marked, run, "archive string"), "archives")


def normalise_archives(archives: DataFrame, path: str) -> None:
    """Rewrite archives so that every record is a gzip member of its own, and index them.

    ``archives`` has the URI of a gzip-compressed WARC file in each row of
    ``archive``.  Records are copied as they are, in pieces, so neither an
    archive nor a record needs to fit in memory.  The new archives lie in
    ``path``, and the table ``path/index`` tells for each record where its
    member starts and how long it is.  A damaged archive fails the job; an
    empty one has no records.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, folder = location(path)
        filesystem.create_dir(folder)
        for archive in (a for batch in batches for a in batch.archive):
            old_filesystem, old = location(archive)
            name, rows = f"{uuid.uuid4().hex}.warc.gz", []
            with (old_filesystem.open_input_stream(old, compression=None) as packed,
                  BufferedReader(gzip.GzipFile(fileobj=packed), COPY_BYTES) as source,
                  filesystem.open_output_stream(f"{folder}/{name}", compression=None) as out):
                while head := next_head(source):
                    fields, offset, member = parse_head(head), out.tell(), zlib.compressobj(wbits=GZIP)
                    out.write(member.compress(head))
                    left = int(fields["content-length"]) + len(b"\r\n\r\n")
                    while left:
                        piece = source.read(min(left, COPY_BYTES))
                        if not piece:
                            raise ValueError(f"{archive} ends within a record")
                        out.write(member.compress(piece))
                        left -= len(piece)
                    out.write(member.flush())
                    rows.append((join_path(path, name), offset, out.tell() - offset,
                                 fields.get("warc-record-id"), fields.get("warc-type")))
            yield pd.DataFrame(rows, columns=["archive", "offset", "length", "record_id", "record_type"])

    dealt = archives.select("archive").repartition(max(archives.count(), 1))
    map_frames(dealt, run, INDEX).write.parquet(join_path(path, "index"))


def page_of(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The pages in the archives of ``path``, each fetched by its place in the index.

    Length and digest are those of the full payload, for revisits as their
    records state them.  ``payload`` is null for revisits, and for all records
    unless ``payloads`` are wanted.  A payload that doesn't have the digest
    that its record states fails the job.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for archive, members in batch.groupby("archive", sort=False):
                filesystem, file = location(archive)
                with filesystem.open_input_file(file) as source:
                    for offset, length in zip(members.offset, members.length):
                        head, _, block = gzip.decompress(source.read_at(length, offset)).partition(b"\r\n\r\n")
                        fields = parse_head(head)
                        reply, _, payload = block[:int(fields["content-length"])].partition(b"\r\n\r\n")
                        size, digest = int(parse_head(reply)["content-length"]), fields["warc-payload-digest"][len("sha1:"):]
                        stored = fields["warc-type"] == "response"
                        if stored and (len(payload), digest_of(payload)) != (size, digest):
                            raise ValueError(f"damaged record {fields['warc-record-id']} in {archive}")
                        rows.append((page_of(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"],
                                     page_of(fields.get("warc-refers-to")), size, digest,
                                     payload if stored and payloads else None))
            columns = [c.split()[0] for c in RECORDS.split(", ")]
            yield pd.DataFrame(rows, columns=columns, dtype="object")

    return map_frames(spark.read.schema(INDEX).parquet(join_path(path, "index")), run, RECORDS)
