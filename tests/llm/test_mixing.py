"""Tests for per-source target allocation, tree-based shard assignment and the shuffled training mix."""

import random
import re
from collections import Counter, defaultdict
from math import comb

import pytest
from pytest import approx

from bidsift.llm import queries
from bidsift.llm.mixing import (
    MixPlan,
    MixSettings,
    assign_blocks_to_shards,
    allocate_targets,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    preserves_colliding_columns,
    generate_text,
    read_sample_rows,
    tokens,
    with_colliding_columns,
)
from tests.support import get_physical_plan

SMALL_SHARD_SETTINGS = MixSettings(block_words=100, shard_blocks=8)


def compute_reference_allocation(sizes, weights):
    capped = set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            source: (
                2 * size
                if source in capped
                else remaining_budget * weights[source] / uncapped_weight
            )
            for source, size in sizes.items()
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def corpus():
    rng = random.Random(17)
    sources = ["hot"] * 5 + ["Zed", "é", None]
    rows = [
        (id_, generate_text(rng, rng.randint(1, 40)), sources[id_ % 8])
        for id_ in range(240)
    ]
    return rows + [
        (300, generate_text(rng, 900), "hot"),
        (301, "", "wordless"),
        *((*row, "Zed") for row in EDGE_CASE_ROWS),
    ]


def test_query_samples_each_source_to_its_target(spark, sample_dir):
    input_rows = read_sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    sizes = Counter()
    for _, text, source in input_rows:
        sizes[source] += len(tokens(text))
    targets = compute_reference_allocation(
        sizes, {name: (5, 2, 1)[index % 3] for index, name in enumerate(sorted(sizes))}
    )

    result_df = queries.source_mix(spark, sample_dir)
    result_pdf = result_df.toPandas()
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    assert sorted(zip(result_pdf.doc_id, result_pdf["size"])) == sorted(
        (id_, len(tokens(text))) for id_, text, _ in input_rows
    )
    assert (result_pdf.taken <= 2 * result_pdf["size"]).all()
    for source, source_pdf in result_pdf.groupby("source"):
        assert set(source_pdf.source_size) == {
            sizes[source]
        } and source_pdf.target.to_numpy() == approx(targets[source])
        assert (
            abs(source_pdf.taken.sum() - targets[source])
            <= source_pdf["size"].max() / 2 + 1
        )


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    assert allocate_targets([10, 40, 0, 150], [5, 2, 1, 1], 1.5, 2) == [20, 80, 0, 200]
    assert allocate_targets([10, 10], [1, 0], 1.5, 2) == [20, 0]


def test_mix_matches_plan_regardless_of_partitioning(spark, cramped_spark):
    def build_mix(session, n_partitions):
        docs_df = with_colliding_columns(
            documents(session, corpus(), "source string")
        ).repartition(n_partitions)
        mix = MixPlan.plan(docs_df, queries.rotating_weights, SMALL_SHARD_SETTINGS)
        shards = defaultdict(list)
        for row in mix.shuffled().collect():
            shards[row.shard].append(row)
        return mix, shards

    mix, shards = build_mix(spark, 2)
    assert shards == build_mix(cramped_spark, 5)[1] and len(shards) == mix.n_shards > 8

    rows = [row for shard in shards.values() for row in shard]
    plan_rows = mix.rows.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )
    assert all(tokens(row.text) for row in rows) and preserves_colliding_columns(rows)
    weights = {"Zed": 5, "hot": 2, "wordless": 1, "é": 5, None: 2}
    expected = compute_reference_allocation(
        {row.source: row.source_size for row in plan_rows}, weights
    )
    assert {row.source: row.target for row in plan_rows} == approx(expected)


@pytest.mark.parametrize(
    "quotas, n_shards", [([7, 0, 1, 30], 5), ([3], 1), ([2, 1], 7), ([], 1)]
)
def test_assigns_each_block_once_and_balances_shards(spark, quotas, n_shards):
    assignments = assign_blocks_to_shards(spark, quotas, n_shards, seed=1).collect()
    blocks = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted(row[:2] for row in assignments) == blocks
    shard_sizes = [
        sum(row.shard == shard for row in assignments) for shard in range(n_shards)
    ]
    assert max(shard_sizes) - min(shard_sizes) <= 1


def test_source_counts_per_shard_are_hypergeometric(spark):
    quotas = [6000, 4000, 2000]
    n_shards = 2000
    blocks_per_shard = 6
    counts_df = (
        assign_blocks_to_shards(spark, quotas, n_shards, seed=2)
        .groupBy("shard")
        .pivot("source_no", [0, 1, 2])
        .count()
    )
    for quota, observed in zip(quotas, list(zip(*counts_df.fillna(0).collect()))[1:]):
        n_other_blocks = sum(quotas) - quota
        expected = [
            comb(quota, n)
            * comb(n_other_blocks, blocks_per_shard - n)
            / comb(sum(quotas), blocks_per_shard)
            for n in range(7)
        ]
        assert [observed.count(n) / n_shards for n in range(7)] == approx(
            expected, abs=0.03
        )


def test_duplicate_rows_are_emitted_once_per_planned_copy(cramped_spark):
    rows = [(1, "one row many times", "web")] * 300 + [
        (id_, "a row by itself", "web") for id_ in range(2, 100)
    ]
    mix = MixPlan.plan(
        documents(cramped_spark, rows, "source string"),
        {"web": 1},
        MixSettings(2, 2, 20, 4),
    )
    assert Counter(row[:3] for row in mix.shuffled().collect()) == Counter(rows * 2)
