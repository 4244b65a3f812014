"""Tests for the line-level set-similarity join, checked against a brute-force comparison with all earlier lines."""

import random
from collections import Counter
from itertools import combinations

import pytest

from bidsift.llm import line_dedup, queries
from bidsift.llm.line_dedup import LineIndex, drop_similar_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    id_order,
    preserves_colliding_columns,
    generate_text,
    read_sample_rows,
    tokens,
    with_colliding_columns,
)
from tests.support import data_dir


def is_similar(left, right, threshold_pct):
    min_size, max_size = sorted((len(left), len(right)))
    return 100 * min_size >= threshold_pct * max_size and 100 * len(
        left & right
    ) >= threshold_pct * len(left | right)


def brute_force_line_dedup(rows, threshold_pct=80):
    seen, deduped_texts = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: id_order(row[0])):
        retained_lines = []
        for line in (text or "").split("\n"):
            line_tokens = frozenset(tokens(line))
            if not line_tokens or not any(
                is_similar(line_tokens, seen_tokens, threshold_pct)
                for seen_tokens in seen
            ):
                retained_lines.append(line)
            seen.add(line_tokens)
        deduped_texts[doc_id, text] = text and "\n".join(retained_lines)
    return Counter((doc_id, deduped_texts[doc_id, text]) for doc_id, text in rows)


def corpus():
    """Generate documents that stress line deduplication.

    Includes small-vocabulary lines, many near-duplicates around the similarity threshold, a heavily repeated
    line and two very long lines.
    """
    rng = random.Random(5)
    base_line = generate_text(rng, 20)
    long_line = " ".join(f"w{i}" for i in range(70_000))
    lines = [
        *(
            " ".join(rng.choices("abcdefghijkL", k=rng.randint(0, 14)))
            for _ in range(400)
        ),
        *(replace_random_words(rng, base_line, rng.randint(1, 3)) for _ in range(250)),
        *["All rights  reserved", "reserved all RIGHTS\r"] * 100,
        *(long_line, replace_random_words(rng, long_line, 7_000)),
    ]
    rng.shuffle(lines)
    return [(id_, "\n".join(lines[id_::90])) for id_ in range(90)] + EDGE_CASE_ROWS


def assert_valid_matches(rows, input_rows):
    texts = dict(input_rows)
    for row in rows:
        for removal in row.removed:
            removed_tokens = set(tokens(texts[row.doc_id].split("\n")[removal.line_no]))
            match_tokens = set(
                tokens(texts[removal.match_doc_id].split("\n")[removal.match_line_no])
            )
            assert (removal.match_doc_id, removal.match_line_no) < (
                row.doc_id,
                removal.line_no,
            )
            assert removal.similarity == len(removed_tokens & match_tokens) / len(
                removed_tokens | match_tokens
            )


def test_query_matches_brute_force_on_sample(spark):
    input_rows = read_sample_rows(data_dir("sf0.001"), "documents", "doc_id", "text")
    rows = queries.line_dedup(spark, data_dir("sf0.001")).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == brute_force_line_dedup(
        input_rows
    )
    assert_valid_matches(rows, input_rows)


@pytest.mark.parametrize("percent", [80, 55])
def test_candidate_filters_have_no_false_negatives(spark, percent):
    docs_df = with_colliding_columns(documents(spark, corpus()))
    rows = drop_similar_lines(
        docs_df, percent, rarity_counters=512, bucket_postings=5_000
    ).collect()
    assert Counter(row[:2] for row in rows) == brute_force_line_dedup(corpus(), percent)
    assert_valid_matches(rows, corpus())
    assert preserves_colliding_columns(rows)
    assert all(row.removed == [] for row in rows if row.text is None)


def test_results_are_exact_with_skewed_tokens_and_bucket_overflow(
    cramped_spark, monkeypatch
):
    for name, value in {
        "_HOT_IN_BATCH": 8,
        "_HOT_IN_ALL": 20,
        "_BUCKET_SLACK": 1,
    }.items():
        monkeypatch.setattr(line_dedup, name, value)
    rows = drop_similar_lines(
        documents(cramped_spark, corpus()), rarity_counters=64, bucket_postings=150
    ).collect()
    assert Counter(row[:2] for row in rows) == brute_force_line_dedup(corpus())


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_index_returns_all_similar_pairs_of_distinct_lines(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(20)
    token_sets = sorted(
        {frozenset(rng.sample("abcdefghijkl", rng.randint(4, 11))) for _ in range(120)},
        key=sorted,
    )
    index = LineIndex.build(
        documents(spark, enumerate(map(" ".join, token_sets))), rarity_counters=64
    )
    expected = [
        pair
        for pair in combinations(range(len(token_sets)), 2)
        if is_similar(*map(token_sets.__getitem__, pair), 80)
    ]
    assert (
        sorted(index.links().select("match.doc_id", "place.doc_id").collect())
        == expected
    )
    assert index.salts.table.isEmpty() == (session == "spark")


def test_empty_input_returns_no_rows(spark):
    assert drop_similar_lines(documents(spark, []), rarity_counters=64).collect() == []
