"""Tests for WARC round trips and record recovery from synthetically corrupted archives."""

import base64
import gzip
import hashlib
from collections import Counter
from itertools import accumulate
from random import Random

import pyarrow.parquet
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civitally.llm.jobs import archived_pages
from civitally.llm.warc.archives import read_archives, write_archives
from civitally.llm.warc.records import Gap, Record, encode_record, recover_records
from tests.llm.rows import make_df
from tests.tables import collect_by_key

PAGES_SCHEMA = "page_id long, url string, html string"
BLOCKS = [
    b"first",
    b"",
    b"WARC/1.1\r\n\r\n\x1f\x8b\x08",
    gzip.compress(b"a body"),
    b"last" * 99,
]


def make_record(block: bytes) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x:1>",
        "WARC-Date": "2020-01-01",
    }
    return encode_record(headers, block)


def extract_blocks(items: list) -> list[bytes]:
    return [item.block for item in items if isinstance(item, Record)]


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(
    pack=st.sampled_from([bytes, gzip.compress]),
    where=st.floats(0, 1),
    cut=st.integers(0, 300),
    junk=st.binary(max_size=9),
)
def test_recovers_intact_records_and_reports_corrupt_bytes(pack, where, cut, junk):
    encoded_records = [pack(make_record(block)) for block in BLOCKS]
    archive = b"".join(encoded_records)
    offsets = [0, *accumulate(map(len, encoded_records))]
    start = int(where * len(archive))
    corrupted = archive[:start] + junk + archive[start + cut :]

    items = list(recover_records(corrupted))
    block_ranges = zip(BLOCKS, offsets, offsets[1:])
    intact = [
        block
        for block, low, high in block_ranges
        if high <= start or low >= start + cut
    ]
    assert set(intact) <= set(extract_blocks(items)) <= set(BLOCKS)
    unaccounted = bytearray(corrupted)
    for item in reversed(items):
        del unaccounted[item.offset : item.offset + item.length]
    assert not unaccounted.strip(b"\r\n")


@pytest.mark.parametrize(
    ("broken", "reason"),
    [
        (make_record(b"abc").replace(b"abc", b"abd"), "wrong digest"),
        (make_record(b"abc").replace(b"Length: 3", b"Length: 30"), "wrong length"),
        (make_record(b"abc").replace(b"Length: 3", b"Length: x"), "bad header"),
        (make_record(b"abc")[:40], "unfinished header"),
        (gzip.compress(make_record(b"abc"))[:-8] + bytes(8), "corrupt gzip member"),
        (gzip.compress(make_record(bytes(5_000))), "oversized gzip member"),
        (b"noise", "no version line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_failure_reason(broken, reason):
    valid = gzip.compress(make_record(b"one") + make_record(b"two"))
    items = list(
        recover_records(valid + broken + make_record(b"three"), max_member_bytes=4_000)
    )
    assert items[2] == Gap(len(valid), len(broken), reason)
    assert extract_blocks(items) == [b"one", b"two", b"three"]


def test_edge_case_pages_round_trip_with_revisits(spark, tmp_path):
    shared = "<p>é\r\n\r\nWARC/1.1\r\n\0</p>"
    large = "x" * (17 << 20)
    pages = [
        *[
            (5, "http://a/x y\r\nWARC-Type: z", shared),
            (3, None, shared),
            (None, "http://b/", shared),
        ],
        *[(7, "http://c/", None), (8, "http://d/", ""), (9, "http://e/", large)],
        *[(-1, "http://f/", "twice")] * 2,
    ]
    write_archives(
        make_df(spark, pages, PAGES_SCHEMA), str(tmp_path / "out"), min_revisit_bytes=1
    )
    rows = read_archives(spark, str(tmp_path / "out")).toArrow().to_pylist()

    columns = ("page_id", "record_type", "refers_to", "payload_bytes")
    assert Counter(tuple(map(row.get, columns)) for row in rows) == {
        (3, "response", None, 24): 1,
        (5, "revisit", 3, 24): 1,
        (None, "revisit", 3, 24): 1,
        (7, "response", None, 0): 1,
        (8, "response", None, 0): 1,
        (9, "response", None, len(large)): 1,
        (-1, "response", None, 5): 2,
    }
    actual = {row["page_id"]: (row["url"], row["payload"]) for row in rows}
    assert actual[3] == ("about:blank", shared.encode())
    assert actual[5] == ("http://a/x%20y%0D%0AWARC-Type:%20z", b"")
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.warc.gz")
    )
    assert content.count(b"\r\nWARC-Record-ID: ") == len(pages)


def test_files_roll_over_by_size_regardless_of_record_count(spark, tmp_path):
    rng, file_bytes = Random(0), 200_000
    html = {key: rng.randbytes(rng.choice([10, 3_000])).hex() for key in range(800)}
    pages = make_df(
        spark, [(key, "http://a/", text) for key, text in html.items()], PAGES_SCHEMA
    )
    write_archives(pages.coalesce(1), str(tmp_path / "out"), file_bytes=file_bytes)

    _, *sizes = sorted(file.stat().st_size for file in tmp_path.glob("out/*.warc.gz"))
    assert len(sizes) > 5 and file_bytes <= min(sizes) <= max(sizes) < 1.35 * file_bytes
    actual = collect_by_key(
        read_archives(spark, str(tmp_path / "out")), "page_id", "payload"
    )
    assert actual == {key: text.encode() for key, text in html.items()}


def test_corrupt_file_yields_valid_records_and_quarantined_bytes(spark, tmp_path):
    (tmp_path / "empty.warc").touch()
    (tmp_path / "torn.warc.gz").write_bytes(
        b"noise" + gzip.compress(make_record(b"kept"))
    )
    df = read_archives(spark, str(tmp_path))
    actual = collect_by_key(df, "record_type", "offset", "reason", "payload")
    assert actual == {
        "gap": (0, "no version line", b"noise"),
        "resource": (5, None, b"kept"),
    }


def test_all_pages_round_trip_with_matching_digests(spark, typical):
    expected = {}
    for page in pyarrow.parquet.read_table(f"{typical}/pages.parquet").to_pylist():
        payload = page["html"].encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page["page_id"]] = len(payload), digest, "response", None
    df = archived_pages(spark, typical)
    assert collect_by_key(df, *df.columns) == expected


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "out"))
    assert read_archives(spark, str(tmp_path / "out")).collect() == []
