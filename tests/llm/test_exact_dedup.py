"""Tests for Grace hash deduplication, checked against in-memory and SQL reference implementations."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from bidsift.llm import exact_dedup, queries
from bidsift.llm.exact_dedup import (
    ContentHashTable,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from bidsift.llm.queries_sql import EXACT_DUPLICATES
from bidsift.sources.storage import exists
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    id_order,
    preserves_colliding_columns,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_tables_equal, run_sql


def corpus():
    rng = random.Random(1)
    texts = [generate_text(rng, 8) for _ in range(60)] + [generate_text(rng, 200_000)]
    rows = [
        (id_, texts[id_ % 61].replace(" ", rng.choice([" ", "  ", "\n", ""])))
        for id_ in range(150)
    ]
    return (
        rows
        + [(200 + id_, "a much copied text") for id_ in range(80)]
        + [(300, "A much copied text"), *EDGE_CASE_ROWS]
    )


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), id_order(doc_id), doc_id)
        )
    ranked_groups = (
        sorted(group, key=lambda entry: entry[:2]) for group in groups.values()
    )
    return Counter(
        (row[2], group[0][2], len(group), rank == 0)
        for group in ranked_groups
        for rank, row in enumerate(group)
    )


def collect_dedup_results(result_df):
    return Counter(
        map(
            tuple, result_df.select("doc_id", "keep_id", "group_size", "kept").collect()
        )
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(
        EXACT_DUPLICATES,
        sample_dir,
        documents=pq.read_table(f"{sample_dir}/documents.parquet"),
    )
    assert_tables_equal(queries.exact_duplicates(spark, sample_dir).toArrow(), expected)


def test_full_hash_tables_spill_and_repartition(spark, monkeypatch):
    spill_paths = []
    original_spill = exact_dedup._spill
    monkeypatch.setattr(
        exact_dedup,
        "_spill",
        lambda records, path: spill_paths.append(path) or original_spill(records, path),
    )
    monkeypatch.setattr(exact_dedup, "_PLANNED_LOAD", 10_000)

    assert collect_dedup_results(
        find_exact_duplicates(documents(spark, corpus()), table_bytes=900)
    ) == brute_force_exact_dedup(corpus())
    assert len(spill_paths) > 2 and not any(exists(spark, path) for path in spill_paths)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    result_df = find_exact_duplicates(
        documents(spark, corpus()), digest_of=lambda content: bytes([len(content) % 2])
    )
    assert collect_dedup_results(result_df) == brute_force_exact_dedup(corpus())


def test_full_hash_table_still_finds_existing_entries():
    hash_table = ContentHashTable(max_bytes=1)
    assert hash_table.first_serial(b"h", b"larger than the table", 7) == 7
    assert hash_table.first_serial(b"h", b"new", 8) is None
    assert hash_table.first_serial(b"h", b"larger than the table", 9) == 7


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_keeps_one_row_per_group_and_preserves_columns(request, session):
    rows = drop_exact_duplicates(
        with_colliding_columns(
            documents(request.getfixturevalue(session), EDGE_CASE_ROWS)
        )
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        [902, None, 903, 903, 904, -5]
    )
    assert preserves_colliding_columns(rows)
