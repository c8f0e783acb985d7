"""Write pages to sharded, byte-for-byte reproducible WARC archives, and read them back.

Records are range-partitioned and sorted by payload digest, page id and URL. Duplicates then follow their original,
so one shuffle handles both sorting and deduplication, and a heavily skewed payload is spread over many shards.

Each task writes a file under a temporary name and renames it on completion. Task retries produce identical
files. The archive is complete once Spark has committed the manifest, and consists of the files listed there.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime
from itertools import chain, count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terrace.functions.values import named
from terrace.llm.batches import BATCH_BYTES
from terrace.llm.columns import text_or_empty
from terrace.llm.ranges import KeyRanges
from terrace.llm.warc_records import (
    RECORD_FIELDS,
    Capture,
    CorruptArchiveError,
    build_warcinfo_record,
    page_record,
    read_page_rows,
)
from terrace.sources.scratch import materialize
from terrace.sources.storage import Folder

MAX_FILE_BYTES = 1_000_000_000
MIN_REVISIT_BYTES = 100

_MANIFEST = "manifest"
_MANIFEST_FIELDS = "file_name string, records long, file_bytes long, sha256 string"
_GZIP_LEVEL = 4
_GZIP_WBITS = 31


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
        schema=schema,
    )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(location, ":/@"))


def _compress_record(record: bytes) -> bytes:
    """Compress a record as a standalone gzip member with no timestamp."""
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_WBITS)


@dataclass(frozen=True)
class _ShardWriter:
    """Writes sorted shards. ``carried_over`` maps each shard to the original capture of the last payload before it."""

    location: str
    date: str
    max_file_bytes: int
    min_revisit_bytes: int
    carried_over: dict[int, Capture]

    def _members(self, shard: int, rows: Iterable[tuple]) -> Iterator[bytes]:
        original = previous = self.carried_over.get(shard)
        for _, digest, page_id, url, payload in rows:
            is_duplicate = previous is not None and previous[:3] == (
                digest,
                page_id,
                url,
            )
            capture = previous = Capture(
                digest, page_id, url, previous.repeat + 1 if is_duplicate else 0
            )
            if original is None or original.digest != digest:
                original = capture
            is_revisit = (
                capture is not original and len(payload) >= self.min_revisit_bytes
            )
            yield _compress_record(
                page_record(
                    capture, payload, self.date, original if is_revisit else None
                )
            )

    def write(self, shard: int, rows: Iterable[tuple]) -> Iterator[tuple]:
        """Write a shard and yield one manifest row per file, rolling over before a file would exceed the size limit."""
        fs, folder = _resolve_filesystem(self.location)
        members = self._members(shard, rows)
        member = next(members)
        for file_index in count():
            file_name = f"part-{shard:05d}-{file_index:05d}.warc.gz"
            temp_path = f"{folder}/.{file_name}.{uuid.uuid4().hex}.open"
            warcinfo = _compress_record(build_warcinfo_record(file_name, self.date))
            record_count = 0
            size = len(warcinfo)
            checksum = hashlib.sha256(warcinfo)
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as stream:
                stream.write(warcinfo)
                while member and (
                    not record_count or size + len(member) <= self.max_file_bytes
                ):
                    stream.write(member)
                    checksum.update(member)
                    record_count, size, member = (
                        record_count + 1,
                        size + len(member),
                        next(members, None),
                    )
            fs.move(temp_path, f"{folder}/{file_name}")
            yield file_name, record_count, size, checksum.hexdigest()
            if not member:
                return


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    *keys, payloads = batch.columns
    return zip(
        *(key.to_pylist() for key in keys), (payload.as_py() for payload in payloads)
    )


def write_archive(
    pages: DataFrame,
    location: str,
    captured_at: datetime,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    shards: int | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one record per row to ``location`` and return the manifest. Fail if a committed archive already exists.

    Among identical payloads of at least ``min_revisit_bytes``, the smallest id gets a response record and the rest
    get revisit records, as do exact duplicate rows. Null ids sort last and ties are broken by URL. A null payload is
    written as empty and a null URL as ``about:blank``. Other columns are ignored. Empty input produces no WARC files.

    ``captured_at`` is in UTC. ``shards`` defaults to the session's shuffle partitions. Only a file with a single page
    can exceed ``max_file_bytes``. Executors access the folder through Arrow's filesystem API.
    """
    spark = pages.sparkSession
    folder = Folder(spark, location)
    if folder.has(_MANIFEST):
        raise FileExistsError(f"{folder.location} already holds an archive")
    folder.create()

    payload = text_or_empty(payload_column).cast("binary")
    page_id = named(id_column).cast("long")
    sort_key = F.struct(
        F.sha2(payload, 256).alias("digest"),
        page_id.isNull().alias("anonymous"),
        page_id.alias("page_id"),
        F.make_valid_utf8(named(url_column)).alias("url"),
    )
    records = pages.select(sort_key.alias("key"), payload.alias("payload"))
    # Plan shards from materialized keys, so payloads are scanned once for planning and once for writing.
    keys = materialize(records.select("key"))
    ranges = KeyRanges.of(
        keys,
        F.col("key"),
        shards or int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    keys, records = (
        df.withColumn("shard", ranges.index(F.col("key"))) for df in (keys, records)
    )

    # Duplicates of a payload can span shard boundaries. Collect their originals (at most one row per shard).
    boundary_keys = keys.where(
        F.col("key.digest") == ranges.boundary(F.col("shard"))["digest"]
    )
    min_keys = sorted(
        boundary_keys.groupBy("shard").agg(F.min("key")).collect(), key=itemgetter(0)
    )
    originals: dict[str, Capture] = {}
    carried_over = {
        shard
        + 1: originals.setdefault(
            min_key.digest, Capture(min_key.digest, min_key.page_id, min_key.url)
        )
        for shard, min_key in min_keys
    }

    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    writer = _ShardWriter(
        folder.location, date, max_file_bytes, min_revisit_bytes, carried_over
    )
    schema = _arrow_schema(_MANIFEST_FIELDS)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(
            chain.from_iterable(map(_rows, batches)), itemgetter(0)
        ):
            yield _to_record_batch(list(writer.write(shard, rows)), schema)

    flattened = records.select(
        "shard", "key.digest", "key.page_id", "key.url", "payload"
    )
    partitioned = flattened.repartitionById(ranges.count, "shard")
    sorted_records = partitioned.sortWithinPartitions(
        "digest", F.asc_nulls_last("page_id"), "url"
    )
    temp_manifest = f"{_MANIFEST}-{uuid.uuid4().hex}.open"
    sorted_records.mapInArrow(write_partition, _MANIFEST_FIELDS).write.json(
        f"{folder.location}/{temp_manifest}"
    )
    if not folder.move(temp_manifest, _MANIFEST):
        raise FileExistsError(f"{folder.location} already holds an archive")
    return read_manifest(spark, folder.location)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read a committed archive's manifest: ``file_name``, page ``records``, ``file_bytes`` and ``sha256`` per file."""
    return spark.read.json(f"{location}/{_MANIFEST}", _MANIFEST_FIELDS, mode="FAILFAST")


def _read_file_rows(location: str, entry: dict) -> Iterator[tuple]:
    fs, folder = _resolve_filesystem(location)
    path = f"{folder}/{entry['file_name']}"
    record_count = 0
    if fs.get_file_info(path).size != entry["file_bytes"]:
        raise CorruptArchiveError(
            f"{path} does not have the size that the manifest gives"
        )
    with closing(fs.open_input_stream(path, compression=None)) as stream:
        for row in read_page_rows(
            io.BufferedReader(gzip.GzipFile(fileobj=stream, mode="rb"), 1 << 20)
        ):
            record_count += 1
            yield *row, entry["file_name"]
    if record_count != entry["records"]:
        raise CorruptArchiveError(
            f"{path} holds {record_count} pages instead of {entry['records']}"
        )


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Stream the files listed in an archive's manifest and return one row per response or revisit record.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to``, ``record_id``, ``payload_bytes``,
    ``payload_digest``, ``payload`` (null for revisits) and ``file_name``. Sizes, counts and all digests are verified,
    and corruption fails the job. Files not listed in the manifest, such as orphans from failed tasks, are ignored.
    """
    location = Folder(spark, location).location
    ddl = f"{RECORD_FIELDS}, file_name string"
    schema = _arrow_schema(ddl)
    payload_bytes_index = schema.get_field_index("payload_bytes")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for row in _read_file_rows(location, entry):
                rows.append(row)
                buffered_bytes += max(row[payload_bytes_index], 512)
                if buffered_bytes >= BATCH_BYTES:
                    yield _to_record_batch(rows, schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield _to_record_batch(rows, schema)

    manifest = read_manifest(spark, location)
    return manifest.repartitionByRange(
        max(manifest.count(), 1), "file_name"
    ).mapInArrow(read_partition, ddl)
