"""Exact deduplication by Grace hashing (Kitsuregawa, Tanaka and Moto-Oka, 1983).

Texts are duplicates if they are identical after removing ASCII whitespace. Hashes only route a text to a
bucket and a slot; equality is always checked on the full content.

1. Each scan task deduplicates its own partition, so a heavily duplicated text is shuffled once per task.
2. The remaining texts are spilled and hash-partitioned into buckets sized to fit one hash table.
3. Each bucket is deduplicated with an open-addressing hash table. Overflow records are spilled again
   and repartitioned with a new hash seed until every bucket fits.

Spill files are written to the shared folder so they survive executor loss, and are deleted at the end.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsift.functions.sql import aliased_columns, with_columns
from bidsift.llm.rows import DOCUMENT_ORDER, deduplicate_by_row_key, with_row_key
from bidsift.llm.text import WHITESPACE, iter_row_chunks
from bidsift.operators.lookup import Lookup, attach
from bidsift.sources.storage import checkpoint, scratch_folder

TABLE_BYTES = 64 * 2**20

# Per-entry overhead excluding content, and the target bucket size as a fraction of hash table capacity.
_ENTRY_BYTES = 128
_PLANNED_LOAD = 0.75


def _sha256(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()


class ContentHashTable:
    """An open-addressing hash table with linear probing that maps content to its first-seen serial number."""

    def __init__(self, max_bytes: int):
        self._free_bytes = max_bytes
        self._slots: list[tuple[int, bytes, int] | None] = [None] * 16
        self._n_entries = 0

    def first_serial(self, digest: bytes, content: bytes, serial: int) -> int | None:
        """Return the serial stored for `content`, inserting it if new. Return None if it is new and the table is full."""
        code = int.from_bytes(digest[:8])
        slot = self._probe(code, content)
        if entry := self._slots[slot]:
            return entry[2]
        if self._free_bytes <= 0:
            return None
        self._slots[slot] = (code, content, serial)
        self._free_bytes -= len(content) + _ENTRY_BYTES
        self._n_entries += 1
        if 2 * self._n_entries > len(self._slots):
            self._grow()
        return serial

    def _probe(self, code: int, content: bytes) -> int:
        slot = code % len(self._slots)
        while (entry := self._slots[slot]) and (
            entry[0] != code or entry[1] != content
        ):
            slot = (slot + 1) % len(self._slots)
        return slot

    def _grow(self) -> None:
        entries, self._slots = filter(None, self._slots), [None] * (
            2 * len(self._slots)
        )
        for entry in entries:
            self._slots[self._probe(entry[0], entry[1])] = entry


def find_exact_duplicates(
    documents: DataFrame,
    table_bytes: int = TABLE_BYTES,
    digest_of: Callable[[bytes], bytes] = _sha256,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `row_key` for every row.

    Each duplicate group keeps the row with the most code points, breaking ties by smallest ID.
    Exactly one row per group is kept, even among identical rows. Null, empty and blank texts form one
    group. A hash table may exceed `table_bytes` by one text, so a text of any length fits.
    """
    keyed_df = with_row_key(documents, "doc_id", "text").selectExpr(
        "doc_id",
        "row_key",
        "coalesce(length(text), 0) AS n_chars",
        "monotonically_increasing_id() AS serial",
        "CAST(coalesce(text, '') AS BINARY) AS content",
    )
    schema = with_columns(
        keyed_df, digest="content", leader="serial"
    ).schema.toNullable()
    deduplicate_locally = partial(
        _deduplicate_partition, table_bytes=table_bytes, digest_of=digest_of
    )

    with scratch_folder(documents.sparkSession) as folder:
        spilled_df = _spill(
            keyed_df.mapInArrow(deduplicate_locally, schema), f"{folder}/0"
        )
        group_lookup = Lookup.measure(
            _deduplicate_buckets(
                spilled_df.filter("serial = leader"), folder, 1, table_bytes
            ),
            "leader",
        )
        members_df = attach(
            spilled_df.drop("content"), group_lookup, spread_by="serial"
        )
        members_df = checkpoint(
            with_columns(members_df, group="coalesce(group, leader)")
        )

    canonical_expr = f"min(struct(-n_chars AS shortness, {DOCUMENT_ORDER}, serial))"
    groups_df = (
        members_df.groupBy("group")
        .agg(*aliased_columns(best=canonical_expr, group_size="count(*)"))
        .filter("group_size > 1")
    )
    canonical_df = groups_df.selectExpr(
        "group", "group_size", "best.doc_id AS keep_id", "best.serial AS keep_serial"
    )
    return attach(
        members_df, Lookup.stage(canonical_df, "group"), spread_by="serial"
    ).selectExpr(
        "doc_id",
        "if(group_size IS NULL, doc_id, keep_id) AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        "coalesce(serial = keep_serial, true) AS kept",
        "digest",
        "row_key",
    )


def drop_exact_duplicates(
    documents: DataFrame, table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Deduplicate documents by text, returning the canonical row of each group with all its columns."""
    return deduplicate_by_row_key(
        with_row_key(documents), find_exact_duplicates(documents, table_bytes)
    ).select("row.*")


def _spill(records: DataFrame, path: str) -> DataFrame:
    # Small row groups limit memory usage when writing and reading long texts.
    records.write.options(
        **{"compression": "zstd", "parquet.block.size": 2**24}
    ).parquet(path)
    return records.sparkSession.read.schema(records.schema).parquet(path)


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
    table_bytes: int,
    digest_of: Callable[[bytes], bytes],
) -> Iterator[pa.RecordBatch]:
    """Normalise the texts and assign each row a `leader` with the same content. Non-leaders get null content."""
    table = ContentHashTable(table_bytes)
    for chunk in iter_row_chunks(batches, "content"):
        contents, digests, leaders = [], [], []
        for serial, text in zip(
            chunk["serial"].to_pylist(), chunk["content"].to_pylist()
        ):
            content = text.translate(None, WHITESPACE)
            digest = digest_of(content)
            if (leader := table.first_serial(digest, content, serial)) is None:
                table = ContentHashTable(table_bytes)
                leader = table.first_serial(digest, content, serial)
            contents.append(content if leader == serial else None)
            digests.append(digest)
            leaders.append(leader)
        new_columns = {
            "content": pa.array(contents, pa.binary()),
            "digest": digests,
            "leader": leaders,
        }
        yield pa.record_batch(
            dict(zip(chunk.column_names, chunk.columns)) | new_columns
        )


def _deduplicate_buckets(
    records: DataFrame, folder: str, level: int, table_bytes: int
) -> DataFrame:
    """Return the `group` of every `leader` that duplicates another leader, recursing on overflow records."""
    total_bytes = records.selectExpr(
        f"coalesce(sum(length(content) + {_ENTRY_BYTES}L), 0)"
    ).first()[0]
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(parallelism, math.ceil(total_bytes / (_PLANNED_LOAD * table_bytes)))
    partitioned_df = records.select("leader", "digest", "content").repartition(
        n_buckets, F.xxhash64(F.lit(level), "digest")
    )

    schema = "leader long, digest binary, content binary, group long"
    result_df = _spill(
        partitioned_df.mapInArrow(
            partial(_deduplicate_bucket, table_bytes=table_bytes), schema
        ),
        f"{folder}/{level}",
    )
    duplicates_df = result_df.filter("group IS NOT NULL").select("leader", "group")
    overflow_df = result_df.filter("group IS NULL")
    if overflow_df.count() == 0:
        return duplicates_df
    return duplicates_df.unionByName(
        _deduplicate_buckets(overflow_df, folder, level + 1, table_bytes)
    )


def _deduplicate_bucket(
    batches: Iterator[pa.RecordBatch], table_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate records with their `group`, and records that overflow the hash table with a null `group`."""
    table = ContentHashTable(table_bytes)
    schema = pa.schema(
        {
            "leader": pa.int64(),
            "digest": pa.binary(),
            "content": pa.binary(),
            "group": pa.int64(),
        }
    )
    for batch in batches:
        output_rows = []
        for leader, digest, content_scalar in zip(
            batch["leader"].to_pylist(), batch["digest"].to_pylist(), batch["content"]
        ):
            content = content_scalar.as_py()
            group = table.first_serial(digest, content, leader)
            if group is None:
                output_rows.append(
                    {"leader": leader, "digest": digest, "content": content}
                )
            elif group != leader:
                output_rows.append({"leader": leader, "group": group})
        yield pa.RecordBatch.from_pylist(output_rows, schema)
