"""Tests for MinHash clustering and connected components, checked against a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from bidsift.llm import queries
from bidsift.llm.components import connected_components
from bidsift.llm.near_dedup import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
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
from tests.support import create_df


def build_shingles(text, width):
    words = tokens(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def brute_force_near_dedup(rows, width):
    shingle_sets = [build_shingles(text, width) for _, text in rows]
    inverted_index = defaultdict(list)
    for index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(index)
    clusters = list(range(len(rows)))
    for i, j in {
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    }:
        if clusters[i] != clusters[j] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= 80 * len(shingle_sets[i] | shingle_sets[j]):
            clusters = [
                clusters[i] if cluster == clusters[j] else cluster
                for cluster in clusters
            ]
    ids_by_cluster = defaultdict(list)
    for cluster, (doc_id, _) in zip(clusters, rows):
        ids_by_cluster[cluster].append(doc_id)
    return Counter(
        (row[0], len(shingles), min(ids_by_cluster[cluster], key=id_order))
        for row, shingles, cluster in zip(rows, shingle_sets, clusters)
    )


def collect_dedup_results(result_df):
    return Counter(
        map(tuple, result_df.select("doc_id", "n_shingles", "component_id").collect())
    )


def corpus():
    """Generate documents that stress near-duplicate detection.

    Includes many near-duplicates around the similarity threshold, a chain of successive edits, pairs at and
    just below the threshold, and two very long texts.
    """
    rng = random.Random(2)
    base_text = generate_text(rng, 100)
    edit_chain = [generate_text(rng, 120)]
    long_text = generate_text(rng, 120_000)
    for _ in range(12):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    unique_words = [f"w{i}" for i in range(300)]
    texts = [
        *(replace_random_words(rng, base_text, rng.randint(1, 3)) for _ in range(120)),
        *edit_chain,
        *(
            " ".join(unique_words[start:stop])
            for start, stop in [(0, 104), (0, 84), (150, 254), (150, 233)]
        ),
        *(
            long_text,
            replace_random_words(rng, long_text, 50),
            "Two  WORDS",
            "two\nwords",
            "two words more",
        ),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    expected = brute_force_near_dedup(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), width=4
    )
    assert collect_dedup_results(queries.near_duplicates(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "session, tile_shingles",
    [("spark", MinHashSettings.tile_shingles), ("cramped_spark", 4_000)],
)
def test_finds_all_near_duplicates_regardless_of_tile_size(
    request, session, tile_shingles
):
    docs_df = documents(request.getfixturevalue(session), corpus())
    assert collect_dedup_results(
        find_near_duplicates(docs_df, MinHashSettings(tile_shingles=tile_shingles))
    ) == brute_force_near_dedup(corpus(), width=5)


def test_signature_agreement_approximates_jaccard_similarity():
    texts = [
        " ".join(f"w{i}" for i in range(start, start + 3000)) for start in (0, 1000)
    ]
    left, right = (
        MinHashSettings(shingle_words=1, bands=400)
        .sketch(pa.array(texts))
        .field("signature")
        .to_pylist()
    )
    assert sum(a == b for a, b in zip(left, right)) / len(left) == pytest.approx(
        0.5, abs=0.04
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(random.Random(3), 200)
    docs_df = with_colliding_columns(
        documents(
            spark, [(2, text), (1, f"{text} more"), (None, text), *EDGE_CASE_ROWS]
        )
    )
    rows = drop_near_duplicates(docs_df).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        {(1, f"{text} more"), *EDGE_CASE_ROWS}
    )
    assert preserves_colliding_columns(rows)


def test_connected_components_handles_shuffled_path_and_high_degree_node(spark):
    path = random.Random(4).sample(range(40), 40)
    edges = [
        *pairwise(path),
        *((500, leaf) for leaf in range(100, 300)),
        (600, 600),
        (None, 601),
    ]
    components = connected_components(
        create_df(spark, edges, "a long, b long")
    ).collect()
    assert dict(components) == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 300), 500], 100
    )
