"""Tests for suffix-array benchmark decontamination, checked against a brute-force n-gram lookup."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidsift.llm import queries
from bidsift.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    build_suffix_array,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    preserves_colliding_columns,
    generate_text,
    read_sample_rows,
    with_colliding_columns,
)
from tests.support import create_df

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_contamination(rows, items, width=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - width + 1, min(len(words), 1))):
            item_ids_by_ngram[words[start : start + width]].add(
                "" if item_id is None else str(item_id)
            )
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield doc_id, len(words), len(matched_positions), tuple(sorted(matched_ids))


@settings(deadline=None)
@given(st.lists(st.integers(-1, 2), max_size=60))
def test_suffixes_are_sorted_up_to_first_sentinel(token_ids):
    token_ids = [*token_ids, -1]
    suffix_array = build_suffix_array(np.array(token_ids)).tolist()
    assert sorted(suffix_array) == [
        index for index, token_id in enumerate(token_ids) if token_id >= 0
    ]
    suffixes = [token_ids[start : token_ids.index(-1, start)] for start in suffix_array]
    assert suffixes == sorted(suffixes)


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = {
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(ids),
        )
        for *counts, ids in brute_force_contamination(
            rows, read_sample_rows(sample_dir, "benchmark", "item_id", "text")
        )
    }
    assert {
        row[:6] for row in queries.benchmark_overlaps(spark, sample_dir).collect()
    } == expected
    assert {row[-1] for row in expected} == {True, False}


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 500}])
def test_handles_edge_case_items_across_shard_and_block_sizes(spark, sizes):
    rng = random.Random(6)

    def generate_repetitive_text(n_words):
        return "".join(
            rng.choice(["a", "B", "é"]) + rng.choice([" ", ", ", "_"])
            for _ in range(n_words)
        )

    items = [(id_, generate_repetitive_text(rng.randint(3, 12))) for id_ in range(14)]
    items += [
        (2, "row twice"),
        (None, "WITHOUT an"),
        (20, None),
        (21, "..."),
        (22, "a " * 30),
        (23, "a " * 30),
    ]
    rows = [
        (id_, generate_repetitive_text(rng.randint(0, 40))) for id_ in range(80)
    ] + [(99, "a " * 150_000), *EDGE_CASE_ROWS]

    overlaps_df = find_overlaps(
        documents(spark, rows),
        create_df(spark, items, ITEMS_SCHEMA),
        window_words=6,
        **sizes,
    )
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids))
        for row in overlaps_df.collect()
    )
    assert actual == Counter(brute_force_contamination(rows, items, width=6))


def test_locates_longest_match_and_drops_contaminated_document(spark):
    item_words = [f"w{i}" for i in range(30)]
    rows = [
        (
            1,
            f"{generate_text(random.Random(7), 5)} {' '.join(item_words[4:21]).upper()}!",
        ),
        (2, " ".join(item_words[:9])),
        (3, item_words[9]),
    ]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS).coalesce(1)
    benchmark_df = create_df(spark, [(8, " ".join(item_words))], ITEMS_SCHEMA)

    assert find_overlaps(docs_df, benchmark_df).selectExpr(
        "inline(matches)"
    ).collect() == [(5, 17, "8", 4)]
    clean_rows = drop_contaminated(
        with_colliding_columns(docs_df), benchmark_df
    ).collect()
    assert Counter(row[:2] for row in clean_rows) == Counter(
        rows[1:] + EDGE_CASE_ROWS
    ) and preserves_colliding_columns(clean_rows)


def test_empty_benchmark_keeps_all_rows(spark):
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), create_df(spark, [], ITEMS_SCHEMA)
    ).count() == len(EDGE_CASE_ROWS)
