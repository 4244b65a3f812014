"""Tests for the iterative imputers against a brute-force reference and masked ground-truth values."""

import numpy as np
import pandas as pd
import pytest

from bidsift.functions.sql import with_columns
from bidsift.operators.category_imputation import CategoryImputer
from bidsift.operators.imputation import RegressionImputer
from bidsift.operators.levels import LevelStats
from tests.support import collect_by_id, create_df


def impute_by_brute_force(matrix: np.ndarray) -> np.ndarray:
    missing = np.isnan(matrix)
    means = np.nansum(matrix, axis=0) / np.maximum((~missing).sum(axis=0), 1)
    values = np.where(missing, means, matrix)
    for column in list(np.flatnonzero(missing.any(axis=0) & ~missing.all(axis=0))) * 5:
        missing_rows = missing[:, column]
        predictors = np.delete(values, column, axis=1)
        predictors = predictors - predictors[~missing_rows].mean(axis=0)
        slopes = np.linalg.lstsq(
            predictors[~missing_rows],
            values[~missing_rows, column] - means[column],
            rcond=1e-13,
        )[0]
        values[missing_rows, column] = means[column] + predictors[missing_rows] @ slopes
    return values


def make_test_matrices():
    rng = np.random.default_rng(3)
    base = rng.normal(size=(200, 3)) @ rng.normal(size=(3, 5)) + rng.normal(
        size=(200, 5)
    )
    masked = np.where(rng.random(base.shape) < 0.2, np.nan, base)
    degenerate = [
        masked[:, 0],
        base[:, 1],
        3 * base[:, 1] + 1,
        np.full(200, 0.1),
        np.full(200, np.nan),
    ]
    underdetermined = [
        [1, 20, 3, 4, 5],
        [2, 50, 1, 4, 9],
        [np.nan, 70, 8, 6, 2],
        [7, 10, np.nan, 1, 1],
    ]
    return {
        "scattered gaps": masked,
        "collinear, constant and empty columns": np.column_stack(degenerate),
        "fewer rows than columns": np.array(underdetermined),
    }


@pytest.mark.parametrize("name", make_test_matrices())
def test_regression_imputer_matches_brute_force_reference(spark, name):
    matrix = make_test_matrices()[name]
    columns = list("abcde")
    records = [
        (id_, *(None if np.isnan(value) else value for value in row))
        for id_, row in enumerate(matrix)
    ]
    df = create_df(
        spark,
        records,
        "id long, " + ", ".join(f"{column} double" for column in columns),
    )

    imputed_df = RegressionImputer.fit(df, columns).transform(df)
    np.testing.assert_allclose(
        collect_by_id(imputed_df, *columns), impute_by_brute_force(matrix), atol=1e-8
    )
    assert (
        collect_by_id(imputed_df, "n_imputed") == np.isnan(matrix).sum(axis=1).tolist()
    )


def test_masked_categories_are_recovered_from_other_columns(spark):
    complete_df = with_columns(
        spark.range(600),
        colour="concat('c', id % 3)",
        flag="id % 3 = 2",
        size="id % 3 * 50",
    )
    masked_df = with_columns(
        complete_df,
        colour="if(id % 7 = 0, NULL, colour)",
        flag="if(id % 5 = 0, NULL, flag)",
    )
    stats = LevelStats.fit(masked_df, ["colour", "flag"])

    imputed_df = CategoryImputer.fit(
        masked_df, stats, ["colour", "flag", "size"], sweeps=2
    ).transform(masked_df)
    assert collect_by_id(imputed_df, "colour", "flag") == collect_by_id(
        complete_df, "colour", "flag"
    )

    mode_imputed_df = CategoryImputer.fit(
        masked_df, stats, ["colour", "flag", "size"], sweeps=0
    ).transform(masked_df)
    assert set(collect_by_id(mode_imputed_df.where("id % 5 = 0"), "flag")) == {False}


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_high_cardinality_column_is_recovered_from_two_predictors(
    request, tmp_path, session
):
    spark = request.getfixturevalue(session)
    columns = ["site", "tens", "units"]
    digit_exprs = {"tens": "string(id % 150 div 10)", "units": "string(id % 10)"}
    complete_df = with_columns(
        spark.range(1500), site="string(id % 150)", **digit_exprs
    )
    masked_df = with_columns(complete_df, site="if(id < 150, NULL, site)")

    CategoryImputer.fit(
        masked_df, LevelStats.fit(masked_df, columns), columns, sweeps=2
    ).save(spark, str(tmp_path))
    imputer = CategoryImputer.load(spark, str(tmp_path))
    assert (imputer.sweeps[0].n_blocks > 1) == (session == "cramped_spark")
    assert collect_by_id(imputer.transform(masked_df), "site") == collect_by_id(
        complete_df, "site"
    )
