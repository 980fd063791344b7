"""WARC archive source and sink for any file system that Spark supports."""

import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.llm.blocks import broadcast_join_if_small
from civitally.llm.columns import text_or_empty
from civitally.llm.tasks import Rows, map_rows
from civitally.llm.warc.records import (
    BLANK_LINE,
    Gap,
    Record,
    content_length,
    encode_record,
    parse_fields,
    recover_records,
    sha1_base32,
)
from civitally.session import run_concurrently
from civitally.sources.files import move, list_folder

GAP = "gap"

# Standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Spark rolls files by row count, so each row holds a run (batch) of gzip members. Runs are
# similar in size and small enough to copy cheaply.
_MAX_RUN_BYTES = 1 << 17
_MIN_RUNS_PER_FILE = 16
_PAGE_ID_PATTERN = re.compile(r"<urn:page:(-?[0-9]{1,19}):")
_UNSAFE_IN_URL = re.compile(r"[\s\x00-\x1f\x7f]")
_ENTRY_SCHEMA = (
    "file string, offset long, length long, record_type string, reason string, record_id string, "
    "page_id long, refers_to long, url string, date string, payload_bytes long, "
    "payload_digest string, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 32 << 20,
) -> None:
    """Write ``.warc.gz`` files to a new ``folder``, with one record and gzip member per row.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes a response record and the others become revisit records. Spark commits the files, so
    task retries leave no extra output. Files roll over at about ``file_bytes``, and records are
    never split, regardless of size. ``captured_at`` defaults to the current time.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Revisits never refer
    to a row with a null id. Duplicate rows produce duplicate records, empty input produces no
    records, and other columns are ignored.
    """
    payload = F.coalesce(F.col(html_column).cast("binary"), F.lit(b""))
    df = pages.select(F.col(id_column).cast("long"), text_or_empty(url_column), payload)
    df = df.toDF("id", "url", "payload").withColumn("content", F.sha2("payload", 256))
    originals = (
        df.where(F.length("payload") >= min_revisit_bytes)
        .select(
            "content",
            F.when(F.col("id").isNotNull(), F.struct("id", "url")).alias("page"),
        )
        .groupBy("content")
        .agg(F.min("page").alias("first"), F.count("*").alias("pages"))
        .where("pages > 1")
        .selectExpr("content", "first.id AS first_id", "first.url AS first_url")
    )
    with_originals = broadcast_join_if_small(df, originals, "content", "left")
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")
    runs_per_file = max(_MIN_RUNS_PER_FILE, file_bytes // _MAX_RUN_BYTES)
    encode = partial(_encode_pages, date=date, run_bytes=file_bytes // runs_per_file)
    runs = map_rows(
        with_originals.select("id", "url", "payload", "first_id", "first_url"),
        encode,
        "run binary",
    )
    _write_runs(runs, folder, runs_per_file)


def read_archives(
    spark: SparkSession, path: str, max_member_bytes: int = 1 << 30
) -> DataFrame:
    """Read the archives under ``path``, returning one row per valid record or corrupt byte range.

    All rows have ``file``, ``offset``, ``length`` and ``record_type``. A corrupt range has the
    type ``gap``, a ``reason`` and its quarantined bytes as ``payload``. A record has ``record_id``,
    ``url``, ``date`` and ``payload``; its ``payload_bytes`` and base32 SHA-1 ``payload_digest``
    describe the full payload, even for a revisit. Records from ``write_archives`` also have a
    ``page_id`` and, for revisits, the original page's id in ``refers_to``.

    Each task loads one file at a time, which must be under 2 GB. Empty files produce no rows.
    """

    def parse_files(files: Rows) -> Rows:
        for file_path, data in files:
            for entry in recover_records(data, max_member_bytes):
                fields = (
                    _gap_to_row(entry, data)
                    if isinstance(entry, Gap)
                    else _record_to_row(entry)
                )
                yield file_path, entry.offset, entry.length, *fields

    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return map_rows(files.select("path", "content"), parse_files, _ENTRY_SCHEMA)


def _write_runs(runs: DataFrame, folder: str, runs_per_file: int) -> None:
    """Write the bytes with Spark's text writer, then rename the part files to ``.warc.gz``."""
    spark = runs.sparkSession
    writer = runs.select(F.col("run").cast("string")).write.mode("errorifexists")
    writer.option("maxRecordsPerFile", runs_per_file).text(folder, "none", lineSep="\0")
    parts = [
        name.removesuffix(".txt")
        for name in list_folder(spark, folder)
        if name.endswith(".txt")
    ]

    def rename_part_file(part: str) -> None:
        move(spark, f"{folder}/{part}.txt", f"{folder}/{part}.warc.gz")

    run_concurrently(spark, rename_part_file, parts)


def _encode_pages(pages: Rows, date: str, run_bytes: int) -> Rows:
    """Encode pages as runs of gzip members, dropping each run's trailing zero byte.

    The writer restores that byte as its line separator. A member ends with the most significant
    byte of its uncompressed size, so an empty member is appended if a run does not end in zero.
    """
    members = (
        gzip.compress(_encode_page_record(*page, date), compresslevel=6, mtime=0)
        for page in pages
    )
    for run in _batch_into_runs(members, run_bytes):
        yield ((run + gzip.compress(b"", mtime=0) if run[-1] else run)[:-1],)


def _batch_into_runs(members: Iterable[bytes], run_bytes: int) -> Iterator[bytes]:
    run = bytearray()
    for member in members:
        run += member
        if len(run) >= run_bytes:
            yield bytes(run)
            run.clear()
    if run:
        yield bytes(run)


def _encode_page_record(
    page_id: int | None,
    url: str,
    payload: bytes,
    original_id: int | None,
    original_url: str,
    date: str,
) -> bytes:
    is_revisit = original_id not in (None, page_id)
    digest = sha1_base32(payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _build_record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(original_id, original_url, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original_url),
            "WARC-Refers-To-Date": date,
        }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    return encode_record(headers, http_header if is_revisit else http_header + payload)


def _build_record_id(page_id: int | None, *capture_fields: str) -> str:
    capture_hash = hashlib.sha256("\n".join(capture_fields).encode()).hexdigest()[:24]
    return f"<urn:page:{'' if page_id is None else page_id}:{capture_hash}>"


def _target_uri(url: str) -> str:
    return _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url) or "about:blank"


def _parse_page_id(record_id: str) -> int | None:
    match = _PAGE_ID_PATTERN.match(record_id)
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None


def _gap_to_row(gap: Gap, data: bytes) -> tuple:
    return GAP, gap.reason, *[None] * 7, data[gap.offset : gap.offset + gap.length]


def _record_to_row(record: Record) -> tuple:
    headers = record.headers
    payload = record.block
    http_header = b""
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(BLANK_LINE)
    if headers["warc-type"] == "revisit":
        size = content_length(parse_fields(http_header))
        digest = (
            headers.get("warc-payload-digest", "").partition("sha1:")[2].upper() or None
        )
    else:
        size, digest = len(payload), sha1_base32(payload)
    return (
        headers["warc-type"],
        None,
        headers["warc-record-id"],
        _parse_page_id(headers["warc-record-id"]),
        _parse_page_id(headers.get("warc-refers-to", "")),
        headers.get("warc-target-uri"),
        headers["warc-date"],
        size,
        digest,
        payload,
    )
