"""Compare each approximate query with its exact counterpart."""

import pytest
from pytest import approx

from bidsift.operators import sketches
from bidsift.queries import profiles, profiles_sql, score_logs, score_logs_sql
from tests.support import run_sql


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def within_5_percent(count):
    return approx(count, rel=0.05, abs=2)


def test_column_cardinalities(spark, folder):
    estimates = {
        row[:2]: row[2:]
        for row in profiles.approx_column_cardinality(spark, folder).collect()
    }
    assert estimates == {
        (row["source"], row["column_name"]): (
            row["n_rows"] - row["n_null"],
            within_5_percent(row["n_distinct"]),
        )
        for row in run_sql(profiles_sql.PROFILE_COLUMNS, folder).to_pylist()
    }


def test_specialty_reach(spark, folder):
    estimates = {
        row[:2]: row[2:]
        for row in profiles.approx_specialty_reach(spark, folder).collect()
    }
    assert estimates == {
        (row["base_path"], row["taxonomy_pred"]): (
            row["n_requests"],
            within_5_percent(row["n_users"]),
        )
        for row in run_sql(profiles_sql.EXACT_SPECIALTY_REACH, folder).to_pylist()
    }


def test_frequent_levels(spark, folder):
    estimates = {
        row[:2]: row[2]
        for row in profiles.approx_frequent_levels(spark, folder).collect()
    }
    exact_shares = {
        (row["column_name"], row["level"]): row["share"]
        for row in run_sql(profiles_sql.VALUE_SHARES, folder).to_pylist()
        if row["column_name"] in ("platform_id", "usercity", "userzipcode")
    }
    assert {level for level, share in exact_shares.items() if share > 0.009} <= set(
        estimates
    )
    assert all(exact_shares[level] >= 0.008 for level in estimates)
    assert estimates == approx(
        {level: exact_shares[level] for level in estimates}, abs=0.001
    )


def test_frequent_levels_when_cardinality_exceeds_sketch_capacity(spark):
    city_expr = "CASE WHEN id % 10000 < 91 THEN 'above' WHEN id % 10000 < 170 THEN 'below' ELSE string(id) END AS city"
    frequent_df = sketches.estimate_frequent_levels(
        spark.range(400_000).selectExpr(city_expr), ["city"], 0.009
    )
    assert frequent_df.collect() == [("city", "above", approx(0.0091, abs=0.001))]


def test_roc_auc(spark, folder):
    estimates = {
        row[0]: row[1:] for row in score_logs.approx_roc_auc(spark, folder).collect()
    }
    assert estimates == {
        row["model"]: (
            row["n_positive"],
            row["n_negative"],
            approx(row["auc"], abs=0.0012),
        )
        for row in run_sql(score_logs_sql.EXACT_ROC_AUC, folder).to_pylist()
    }
