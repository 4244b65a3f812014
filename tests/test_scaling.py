"""Core join and window operators must return exact results and handle data skew."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from bidsift.operators.keywords import Vocabulary, add_terms
from bidsift.operators.lookup import BROADCAST_BYTES, Lookup, SaltingPlan, attach
from bidsift.operators.ranking import (
    keep_first_per_key,
    with_row_number,
    with_running_sums,
    with_shuffled_positions,
    get_top_rows,
)
from bidsift.queries import enrichment, labels
from bidsift.sources.tables import read_table
from tests.support import collect_by_id, create_df, get_physical_plan

N_ROWS = 3000


def make_skewed_df(session):
    """Return a DataFrame where a third of the rows have the key 'hot' and a third have a null key."""
    return session.range(N_ROWS).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    )


def max_partition_fraction(df):
    return (
        max(row[1] for row in df.groupBy(F.spark_partition_id()).count().collect())
        / N_ROWS
    )


@pytest.mark.parametrize(
    ("session", "join"),
    [("spark", "BroadcastHashJoin"), ("cramped_spark", "SortMergeJoin")],
)
def test_broadcast_and_shuffle_lookups_return_same_rows(request, session, join):
    session = request.getfixturevalue(session)
    values = {"hot": 1, None: 2, "4": 3, "absent": 4}
    lookup = Lookup.measure(
        create_df(session, values.items(), "key string, value int"), "key"
    )
    joined_df = attach(make_skewed_df(session), lookup)

    assert join in get_physical_plan(joined_df)
    assert joined_df.columns == ["id", "key", "value"]
    assert collect_by_id(joined_df, "value") == [
        values.get(key) for key in collect_by_id(make_skewed_df(session), "key")
    ]


def test_shuffle_lookup_distributes_hot_keys_across_partitions(cramped_spark):
    df = make_skewed_df(cramped_spark)
    joined_df = attach(df, Lookup.stage(df.groupBy("key").count(), "key"))
    assert max_partition_fraction(joined_df) < 0.25


def test_salting_balances_many_to_many_join(cramped_spark):
    left_df = make_skewed_df(cramped_spark)
    right_df = create_df(
        cramped_spark, [("hot", 1), ("hot", 2), ("4", 3)], "key string, value int"
    )
    salting_plan = SaltingPlan.of(left_df, "key")
    joined_df = salting_plan.deal(left_df, "id", "salt").join(
        salting_plan.repeat(right_df, "salt"), ["key", "salt"]
    )

    expected = [(id_, value) for id_ in range(0, N_ROWS, 3) for value in (1, 2)] + [
        (4, 3)
    ]
    assert sorted(joined_df.select("id", "value").collect()) == sorted(expected)
    assert max_partition_fraction(joined_df) < 0.25


def test_multiple_large_lookups_shuffle_input_once(cramped_spark):
    df = make_skewed_df(cramped_spark).selectExpr(
        "*", "id % 5 AS other", "uuid() AS payload"
    )
    lookups = [
        Lookup.stage(df.groupBy(key).count().toDF(key, f"n_{key}"), key)
        for key in ("key", "other")
    ]
    joined_df = attach(df, *lookups)

    assert collect_by_id(joined_df, "n_key", "n_other") == [
        (1 if id_ % 3 == 1 else 1000, 600) for id_ in range(N_ROWS)
    ]
    assert max_partition_fraction(joined_df) < 0.25
    downstream_plan = get_physical_plan(joined_df).split("uuid(")[0]
    assert downstream_plan.count("Exchange hashpartitioning") == 1


def test_lookup_size_is_measured_in_bytes_not_rows(spark):
    df = spark.range(2).selectExpr(
        "id", "array_repeat(struct(repeat('x', 1000) AS text), 500) AS entries"
    )
    assert Lookup.measure(df, "id").size_bytes > 1_000_000


def test_running_sums_split_large_group_across_partitions(cramped_spark):
    df = cramped_spark.range(N_ROWS).selectExpr(
        "id", "if(id < 10, NULL, 'large') AS key"
    )
    sums_df = with_running_sums(df, ["key"], ["id"], so_far="id")

    assert collect_by_id(sums_df, "so_far") == [
        *accumulate(range(10)),
        *accumulate(range(10, N_ROWS)),
    ]
    assert set(collect_by_id(sums_df, "so_far_total")) == {
        sum(range(10)),
        sum(range(10, N_ROWS)),
    }
    assert max_partition_fraction(sums_df) < 0.55


def test_rows_are_numbered_across_partitions(cramped_spark):
    numbered_df = with_row_number(cramped_spark.range(N_ROWS), ["-id"], "number")
    assert collect_by_id(numbered_df, "number") == list(reversed(range(N_ROWS)))
    assert max_partition_fraction(numbered_df) < 0.25


def test_shuffled_positions_form_permutation_independent_of_partitioning(
    spark, cramped_spark
):
    def make_positions_df(session, n_partitions):
        return with_shuffled_positions(
            session.range(0, N_ROWS, 1, n_partitions).selectExpr("id", "1 AS key"),
            ["key"],
            seed=5,
        )

    baseline = collect_by_id(make_positions_df(spark, 1), "position")
    assert sorted(baseline) == list(range(N_ROWS)) != baseline
    assert collect_by_id(make_positions_df(cramped_spark, 7), "position") == baseline
    assert max_partition_fraction(make_positions_df(cramped_spark, 7)) < 0.25


def test_top_rows_and_first_per_key_apply_limit_before_shuffle(spark):
    df = make_skewed_df(spark)
    top_df = get_top_rows(df, ["-id"], 2)
    assert collect_by_id(top_df, "id", "position") == [(N_ROWS - 2, 2), (N_ROWS - 1, 1)]
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)
    assert "1, Partial" in get_physical_plan(keep_first_per_key(df, "key", "id"))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_physical_plan(labels.propagate_label(spark, sample_dir))
    assert "ReadSchema: struct<id:bigint,userplatformuid:string,is_hcp:int>" in plan
    assert "PushedFilters: [IsNotNull(is_hcp)]" in plan
    assert "ReadSchema: struct<id:bigint,useragent:string>" in get_physical_plan(
        enrichment.enrich_user_agent(spark, sample_dir)
    )
    assert "Exchange" not in get_physical_plan(
        enrichment.url_features(spark, sample_dir)
    )


def test_term_weights_over_broadcast_threshold_are_computed_inline_and_match_join(
    spark, sample_dir
):
    session = spark.newSession()
    requests_df = read_table(session, sample_dir, "scoring_requests")
    vocabulary = Vocabulary.fit(requests_df.filter("id % 4 = 0"), "term_rank")
    joined_df = add_terms(requests_df, vocabulary.weigh(requests_df))

    session.conf.set(BROADCAST_BYTES[0], str(vocabulary.size_bytes))
    inline_df = add_terms(requests_df, vocabulary.weigh(requests_df))
    assert (
        "Exchange" not in get_physical_plan(inline_df)
        and inline_df.dtypes == joined_df.dtypes
    )
    assert collect_by_id(inline_df, "terms") == collect_by_id(joined_df, "terms")
