"""Write web pages to WARC archives, and read archives in parallel by byte range.

Executors open the files through PyArrow, so a folder may be on HDFS, in an object store or on a
mounted file system.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bidsift.errors import InputError
from bidsift.functions.sql import aliased_columns, with_columns
from bidsift.llm.rows import deduplicate_by_row_key, with_row_key
from bidsift.llm.warc_format import (
    ArchiveReader,
    CorruptArchiveError,
    WarcRecord,
    encode_record,
    extract_payload,
)
from bidsift.operators.lookup import Lookup, attach
from bidsift.sources.storage import checkpoint, list_names, ensure_dir

RANGE_BYTES = 32 * 2**20
GZIP_LEVEL = 3

_BATCH_BYTES = 4 * 2**20
_ROW_OVERHEAD_BYTES = 1024
_PAGES_PER_CHUNK = 256

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "about:blank"

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    level: int = GZIP_LEVEL,
) -> int:
    """Write one record per (`page_id`, `url`, `html`) row to a new or empty folder and return the record count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID (nulls last)
    becomes a response record, and the rest, including duplicate rows, become revisit records. Null HTML is
    written as an empty payload and a null URL as `about:blank`. Spaces and control characters in URLs are
    percent-encoded. Each task writes one temporary file and renames it on completion, so retries are idempotent.
    """
    if list_names(pages.sparkSession, folder):
        raise InputError(f"{folder} is not empty")
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_file,
        folder=ensure_dir(pages.sparkSession, folder),
        date=timestamp,
        level=level,
    )
    record_counts = _plan_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, "n_records long"
    )
    return record_counts.selectExpr("coalesce(sum(n_records), 0)").first()[0]


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read all records from the `.warc.gz` files at `path`, using roughly one task per `range_bytes`.

    The columns are `file`, `offset`, `record_type`, `record_id`, `original_id` (the record that a revisit
    refers to), `date`, `url`, `page_id`, `payload_digest` and `payload`. The digest is the base32 SHA-1 of
    the payload as read; revisits have no payload and use the digest from their header. A corrupt file
    fails the job, and an empty folder yields an empty DataFrame.
    """
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    files = listing.select("path", "length").where("length > 0")
    ranges = files.selectExpr(
        "path", f"explode(sequence(0L, length - 1, {range_bytes}L)) AS start"
    )
    total_bytes = files.selectExpr("coalesce(sum(length), 0)").first()[0]
    n_partitions = max(
        spark.sparkContext.defaultParallelism, -(-total_bytes // range_bytes)
    )
    read_partition = partial(_read_ranges, range_bytes=range_bytes)
    return ranges.repartition(n_partitions).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Replace `payload` with its size, `payload_bytes`, and add `refers_to`, the ID of a revisit's original page.

    Revisits take both from the response they refer to. Both are null if that response is not in `records`.
    """
    metadata = checkpoint(
        with_columns(records, payload_bytes="CAST(length(payload) AS LONG)").drop(
            "payload"
        )
    )
    referenced_ids = (
        metadata.where("original_id IS NOT NULL")
        .selectExpr("original_id AS record_id")
        .distinct()
    )
    originals = metadata.join(referenced_ids, "record_id").groupBy(
        F.col("record_id").alias("original_id")
    )
    originals = originals.agg(
        *aliased_columns(refers_to="min(page_id)", original_bytes="min(payload_bytes)")
    )
    resolved = attach(
        metadata, Lookup.stage(originals, "original_id"), spread_by="file, offset"
    )
    return with_columns(
        resolved, payload_bytes="coalesce(payload_bytes, original_bytes)"
    ).drop("original_bytes")


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the records to write. `payload` is null for revisits, and `payload_key` for pages too small to deduplicate."""
    rows = pages.selectExpr(
        "CAST(page_id AS LONG) AS page_id",
        "CAST(url AS STRING) AS url",
        "CAST(coalesce(html, '') AS BINARY) AS payload",
    )
    # Deduplicate on SHA-256, because the SHA-1 used in the headers is vulnerable to collision attacks.
    payload_exprs = {
        "payload_key": "unhex(sha2(payload, 256))",
        "sha1": "unhex(sha1(payload))",
        "n_bytes": "length(payload)",
    }
    large_pages = with_row_key(
        rows.where(f"length(payload) >= {min_revisit_bytes}"),
        *rows.columns,
        text="payload",
    ).drop("row")
    metadata = checkpoint(
        with_columns(
            large_pages, **payload_exprs, serial="monotonically_increasing_id()"
        ).drop("payload")
    )

    first_serial = "min(struct(page_id IS NULL, page_id, row_key, serial)).serial"
    duplicates = (
        metadata.groupBy("payload_key")
        .agg(*aliased_columns(first=first_serial, n_rows="count(*)"))
        .where("n_rows > 1")
    )
    dedup_flags = attach(
        metadata,
        Lookup.stage(duplicates.drop("n_rows"), "payload_key"),
        spread_by="serial",
    )
    dedup_flags = with_columns(dedup_flags, kept="coalesce(serial = first, true)")

    records = with_columns(
        deduplicate_by_row_key(large_pages, dedup_flags), **payload_exprs
    )
    records = records.unionByName(
        dedup_flags.where("NOT kept"), allowMissingColumns=True
    )
    if min_revisit_bytes > 0:
        small_pages = with_columns(
            rows.where(f"length(payload) < {min_revisit_bytes}"), **payload_exprs
        ).drop("payload_key")
        records = records.unionByName(small_pages, allowMissingColumns=True)
    return records.select(*rows.columns, *payload_exprs)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), "/" + unquote(uri.removeprefix("file:")).lstrip("/")
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_page(
    page: dict, folder: str, record_name: str, date: str, level: int
) -> bytes:
    """Encode a planned record. A response's ID comes from its `payload_key`, if set, so revisits can derive it."""
    is_revisit = page["payload"] is None
    response_id = page["payload_key"] and _make_record_id(
        f"{folder}#{page['payload_key'].hex()}"
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            response_id
            if response_id and not is_revisit
            else _make_record_id(f"{folder}/{record_name}")
        ),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or _UNKNOWN_URL,
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
        "WARC-Refers-To": response_id if is_revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        fields, _HTTP_HEADER % page["n_bytes"] + (page["payload"] or b""), level
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, _PAGES_PER_CHUNK)
        for batch in batches
        for start in range(0, len(batch), _PAGES_PER_CHUNK)
    )
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    if (first_page := next(pages, None)) is None:
        return

    file_system, path = _resolve_filesystem(folder)
    file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as file:
        for n_records, page in enumerate(chain([first_page], pages), 1):
            file.write(
                _encode_page(page, folder, f"{file_name}#{n_records}", date, level)
            )
    file_system.move(temp_path, f"{path}/{file_name}")
    yield pa.record_batch({"n_records": [n_records]})


def _record_to_row(file: str, record: WarcRecord) -> dict:
    fields = record.fields
    if fields.get("warc-type") == "revisit":
        payload = None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        payload = extract_payload(record)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "file": file,
        "offset": record.offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "original_id": fields.get("warc-refers-to") if payload is None else None,
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "payload_digest": digest,
        "payload": payload,
    }


def _read_range_records(uri: str, start: int, stop: int) -> Iterator[dict]:
    file_system, path = _resolve_filesystem(uri)
    with file_system.open_input_file(path) as file:
        try:
            yield from (
                _record_to_row(uri, record)
                for record in ArchiveReader(file).records(start, stop)
            )
        except CorruptArchiveError as error:
            error.add_note(f"in {uri}")
            raise


def _read_ranges(
    batches: Iterable[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        for record in _read_range_records(
            quote(split["path"], safe="/:@"),
            split["start"],
            split["start"] + range_bytes,
        ):
            buffer.append(record)
            buffered_bytes += _ROW_OVERHEAD_BYTES + len(record["payload"] or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
