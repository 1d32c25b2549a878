"""Write WARC archives and read them through a Parquet index.

Writing produces ``.warc.gz`` files and a Parquet index with the file, offset, length, URL and
digest of every record. Reading takes any subset of index rows, sorts them by file and offset,
coalesces nearby records into byte ranges, and fetches only those ranges.

The index is also the source of truth for the archive's contents. Each task attempt writes its own
files, and Spark commits the index rows of only one attempt, so a lost executor can leave an orphan
file but never a missing or duplicate record.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm.tasks import chunks, prepare_session, sanitize_text
from starmart.llm.warc_records import (
    Capture,
    build_warcinfo_record,
    build_page_record,
    parse_record,
)
from starmart.operators.joins import lookup_join
from starmart.session import materialized, get_shuffle_partitions
from starmart.storage.folders import Folder

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30
MAX_GAP_BYTES = 64 << 10
MAX_RANGE_BYTES = 4 << 20
_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)

Span = tuple[int, int]


class WebArchive:
    """A directory of WARC files and their index, accessible to both Spark and Arrow."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        prepare_session(spark)

    def write(
        self,
        pages: DataFrame,
        key: str = "page_id",
        url: str = "url",
        html: str = "html",
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        captured_at: datetime | None = None,
        file_bytes: int = FILE_BYTES,
    ) -> None:
        """Write one WARC record per row, with the UTF-8 encoded HTML as its payload.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest key
        (ties broken by URL) is written as a response record and the others as revisit records.
        Null keys sort first, null HTML is treated as empty, and a null URL is written as
        ``about:blank``. Rows with the same key, URL and HTML count as one capture, and each gets an
        identical record. Pages are never truncated, other columns are ignored, and empty input
        produces an empty index. Raises if the directory already contains an index.
        """
        payloads = pages.select(
            F.struct(
                F.col(key).cast("long").alias("page_id"),
                F.make_valid_utf8(F.col(url).cast("string")).alias("url"),
            ).alias("page"),
            sanitize_text(html).cast("binary").alias("payload"),
        ).withColumn("digest", F.sha1("payload"))
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        archive_dir = (self.folder / "archives").create().path

        payload_sizes = payloads.select(
            "page", "digest", F.length("payload").alias("bytes")
        )
        with materialized(payload_sizes, "digests") as digests:
            by_digest = digests.where(F.col("bytes") >= min_revisit_bytes).groupBy(
                "digest"
            )
            counts = by_digest.agg(
                F.max("page").alias("original"), F.count("*").alias("copies")
            )
            duplicate_digests = counts.where(F.col("copies") > 1).drop("copies")
            with materialized(duplicate_digests, "originals") as originals:
                records = lookup_join(
                    payloads, originals, "digest", "left", skew_from=digests
                )
                index = records.mapInArrow(
                    lambda batches: _write_files(
                        batches, archive_dir, date, file_bytes
                    ),
                    from_arrow_schema(_INDEX_SCHEMA),
                )
                index.write.parquet((self.folder / "index").path)

    def index(self) -> DataFrame:
        """Load the index: each record's page ID, URL, type, digest, file, offset and length."""
        reader = self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA))
        return reader.parquet((self.folder / "index").path)

    def read(
        self, index_df: DataFrame | None = None, max_gap: int = MAX_GAP_BYTES
    ) -> DataFrame:
        """Read the records referenced by ``index_df``, or all records if it is omitted.

        Every record has a ``page_id``, ``url``, ``record_type`` and ``payload_digest``. Responses
        carry a ``payload``, and revisits carry the original page ID in ``refers_to``. Records at
        most ``max_gap`` bytes apart are fetched in one read, and large files are split across tasks.
        """
        locations = (self.index() if index_df is None else index_df).select(
            "file", "offset", "length"
        )
        offset_bucket = F.floor(F.col("offset") / MAX_RANGE_BYTES)
        archive_dir = (self.folder / "archives").path
        return (
            locations.repartition(
                get_shuffle_partitions(self.spark), "file", offset_bucket
            )
            .sortWithinPartitions("file", "offset")
            .mapInArrow(
                lambda batches: _read_files(batches, archive_dir, max_gap),
                from_arrow_schema(_RECORDS_SCHEMA),
            )
        )


def coalesce_spans(
    spans: Iterable[Span],
    max_gap: int = MAX_GAP_BYTES,
    max_bytes: int = MAX_RANGE_BYTES,
) -> Iterator[list[Span]]:
    """Group sorted ``(start, end)`` spans so that each group can be fetched in one range read."""
    group: list[Span] = []
    for start, end in spans:
        if group and (start - group[-1][1] > max_gap or end - group[0][0] > max_bytes):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _write_files(
    batches: Iterator[pa.RecordBatch], archive_dir: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_file_system(archive_dir)
    sub_batches = (
        batch[chunk] for batch in batches for chunk in chunks(batch["payload"])
    )
    for first_batch in sub_batches:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        with file_system.open_output_stream(
            f"{path}/{file_name}", compression=None
        ) as stream:
            offset = stream.write(build_warcinfo_record(file_name, date))
            for sub_batch in chain([first_batch], sub_batches):
                gzip_members, entries = [], []
                for row in sub_batch.to_pylist():
                    member, entry = _encode(row, date)
                    gzip_members.append(member)
                    entries.append(
                        entry
                        | {"file": file_name, "offset": offset, "length": len(member)}
                    )
                    offset += len(member)
                stream.write(b"".join(gzip_members))
                yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
                if offset >= file_bytes:
                    break


def _encode(row: dict, date: str) -> tuple[bytes, dict]:
    """Return a row's serialized WARC record and its index entry, without the location fields."""
    is_revisit = row["original"] not in (None, row["page"])
    capture = Capture(**row["page"], date=date, digest=row["digest"])
    original = capture._replace(**row["original"]) if is_revisit else None
    record_type = "revisit" if is_revisit else "response"
    entry = row["page"] | {"record_type": record_type, "payload_digest": row["digest"]}
    return build_page_record(capture, row["payload"], original), entry


def _read_files(
    batches: Iterator[pa.RecordBatch], archive_dir: str, max_gap: int
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_file_system(archive_dir)
    rows = chain.from_iterable(
        zip(*batch.to_pydict().values(), strict=True) for batch in batches
    )
    for file_name, entries in groupby(rows, itemgetter(0)):
        spans = ((offset, offset + length) for _, offset, length in entries)
        with file_system.open_input_file(f"{path}/{file_name}") as file:
            for group in coalesce_spans(spans, max_gap):
                base = group[0][0]
                data = file.read_at(group[-1][1] - base, base)
                records = [
                    parse_record(data[start - base : end - base])
                    for start, end in group
                ]
                yield pa.record_batch(
                    list(map(list, zip(*records, strict=True))), schema=_RECORDS_SCHEMA
                )


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri).replace(" ", "%20"))
