from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from starmart.llm.queries import warc_round_trip
from starmart.llm.warc import WebArchive, coalesce_spans
from starmart.llm.warc_records import parse_record
from tests.llm.samples import generate_text
from tests.support import assert_rows, create_df

SCHEMA = "page_id long, url string, html string"
# Synthetic pages, some of which contain text that looks like WARC headers.
PAGES = [
    *[(key, f"https://a.example/{key}", "é" * 500) for key in range(30)],
    (None, "https://a.example/", "é" * 500),
    *[(key, None, "x" * 999) for key in (30, 31)],
    *[(32, "https://b.example/", "y" * 1000)] * 2,
    (33, "https://b.example/ä b\r\nWARC-Type: revisit", None),
    (34, "", ""),
    (35, "https://b.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"),
    (36, "https://b.example/long", generate_text(500_000, 1)),
]


@pytest.fixture
def archive(spark, tmp_path) -> WebArchive:
    rows = [(key, f"https://c.example/{key}", f"{key} " * 200_000) for key in range(12)]
    archive = WebArchive(spark, str(tmp_path / "the archive"))
    archive.write(create_df(spark, rows, SCHEMA).coalesce(1), file_bytes=1)
    return archive


def list_archive_files(archive: WebArchive) -> dict[str, Path]:
    folder = Path(archive.folder.path.removeprefix("file:"), "archives")
    return {file.name: file for file in folder.iterdir()}


def test_edge_case_pages_round_trip_with_duplicates_as_revisits(spread_spark, tmp_path):
    rows = [(*row, 1, 1) for row in PAGES]
    pages_df = create_df(spread_spark, rows, f"{SCHEMA}, digest int, page int")
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for key, _, html in PAGES:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 29) if html == "é" * 500 and key != 29 else ("response", None)
        )
        expected.append(
            (key, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert_rows(warc_round_trip(spread_spark, str(tmp_path)), expected)


def test_index_points_to_valid_warc_records(archive):
    files = {
        name: file.read_bytes() for name, file in list_archive_files(archive).items()
    }
    assert len(files) > 1
    for content in files.values():
        assert gzip.decompress(content).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
    for row in archive.index().collect():
        record = gzip.decompress(files[row.file][row.offset : row.offset + row.length])
        warc_header, http_header, payload, trailer = record.split(b"\r\n\r\n")
        assert f"WARC-Target-URI: {row.url}\r\n".encode() in warc_header
        assert warc_header.endswith(
            b"Content-Length: %d" % (len(http_header) + 4 + len(payload))
        )
        assert (hashlib.sha1(payload).hexdigest(), trailer) == (row.payload_digest, b"")


def test_reads_only_selected_records(archive):
    # Deliberately corrupt the unselected records and simulate an orphan file from a failed task.
    files = list_archive_files(archive)
    for row in archive.index().filter("page_id % 3 > 0").collect():
        with files[row.file].open("r+b") as file:
            file.seek(row.offset)
            file.write(b"?" * row.length)
    next(iter(files.values())).with_name("abandoned.warc.gz").write_bytes(
        b"half a record"
    )
    actual_df = archive.read(archive.index().filter("page_id % 3 = 0")).select(
        "page_id", "payload"
    )
    assert_rows(actual_df, [(key, b"%d " % key * 200_000) for key in (0, 3, 6, 9)])


def test_write_fails_if_archive_exists(spark, archive):
    with pytest.raises(AnalysisException, match="already exists"):
        archive.write(create_df(spark, PAGES[:1], SCHEMA))


def test_coalesces_nearby_spans_up_to_max_bytes():
    spans = [(0, 10), (10, 20), (25, 30), (40, 50), (50, 200), (200, 210)]
    span_groups = coalesce_spans(spans, max_gap=5, max_bytes=100)
    assert list(span_groups) == [spans[:3], spans[3:4], spans[4:5], spans[5:]]


def test_rejects_truncated_record():
    with pytest.raises(ValueError, match="not a whole"):
        parse_record(
            gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n")
        )
