"""Tests for the imputers' vectorized computations against naive counts and sums."""

from collections import Counter
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from bidsift.operators import category_imputation
from bidsift.operators.imputation import RegressionImputer
from bidsift.operators.levels import LevelStats
from tests.support import collect_by_id, create_df, get_physical_plan


def test_cooccurrence_counts_are_exact_without_explode(spark):
    values = np.random.default_rng(5).integers([3, 40, 4], size=(300, 3))
    cell_lists = [
        [f"{column}:{value}" if value else None for column, value in enumerate(row)]
        for row in values
    ]
    records = [(cells, [cell is None for cell in cells[:2]]) for cells in cell_lists]
    counts_df = category_imputation._count_cooccurrences(
        create_df(spark, records, "_cells array<string>, _gaps array<boolean>")
    )

    pairs = (
        (target, cells[target], predictor)
        for cells in cell_lists
        for target in (0, 1)
        for predictor in cells
    )
    assert "Generate" not in get_physical_plan(counts_df)
    assert {row[:3]: row.n_pair for row in counts_df.collect()} == Counter(
        pair for pair in pairs if None not in pair
    )


def test_approximate_scores_resolve_near_ties_and_preserve_tie_break_order():
    level_counts = {"0:a": 10**9 + 1, "0:b": 10**9, "0:c": 10**9}
    pairs = [
        (level, predictor, count, 0.5)
        for level, count in level_counts.items()
        for predictor in (level, "1:common")
    ]
    pairs += [(level, "2:rare", 10**6, 0.001) for level in ("0:b", "0:c")]
    table = pa.table(
        list(map(list, zip(*pairs))), ["level", "clue", "n_pair", "clue_share"]
    )
    level_weights = category_imputation._build_level_weights(table.sort_by("clue"))

    common, rare, unseen = range(3)
    _, codes = category_imputation._vote(
        level_weights, np.array([[common, unseen], [common, rare], [unseen, unseen]])
    )
    assert level_weights.levels.take(codes).to_pylist() == ["0:a", "0:c", "0:a"]


def test_regression_imputer_avoids_interpreted_lambdas(spark):
    df = spark.range(6).selectExpr("id", "id AS x", "if(id = 4, NULL, 2 * id) AS y")
    imputed_df = RegressionImputer.fit(df, ["x", "y"]).transform(df)
    assert "lambdafunction" not in get_physical_plan(imputed_df)
    np.testing.assert_allclose(collect_by_id(imputed_df, "y"), range(0, 12, 2))


def test_complete_rows_are_passed_to_arrow_udfs_as_empty_lists_not_nulls(
    spark, monkeypatch
):
    def reject_nulls(func):
        @wraps(func)
        def wrapper(*columns):
            if any(column.null_count for column in columns):
                raise ValueError("A null list was handed to Arrow")
            return func(*columns)

        return wrapper

    arrow_udf = F.arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: arrow_udf(return_type)(reject_nulls(func)),
    )
    df = spark.range(0, 8, 1, 2).selectExpr(
        "id",
        "id % 2 AS x",
        "if(id = 5, NULL, 2 * x) AS y",
        "if(id = 7, NULL, string(x)) AS colour",
    )
    category_imputer = category_imputation.CategoryImputer.fit(
        df, LevelStats.fit(df, ["colour"]), ["colour", "x"]
    )
    imputed_df = RegressionImputer.fit(df, ["x", "y"]).transform(
        category_imputer.transform(df)
    )
    assert collect_by_id(imputed_df, "colour") == ["0", "1"] * 4
    np.testing.assert_allclose(collect_by_id(imputed_df, "y"), [0, 2] * 4, atol=1e-12)


def test_raw_value_cooccurrences_match_string_encoding_without_per_row_concat(spark):
    df = spark.range(0, 200, 1, 2).selectExpr(
        "if(id % 7 = 0, NULL, repeat('é', int(id % 3))) AS colour",
        "if(id % 11 = 0, NULL, id % 2 = 0) AS flag",
        "if(id % 13 = 0, NULL, id % 9 - 4.5D) AS size",
        "CAST(NULL AS INT) AS unknown",
    )
    modes = {"colour": "é", "flag": "true"}
    imputer = category_imputation.CategoryImputer(
        modes, ["size", "unknown"], list(modes)
    )
    raw_counts_df, string_counts_df = (
        category_imputation._count_cooccurrences(
            df.selectExpr(f"{cells_expr} AS _cells", f"{imputer._gaps} AS _gaps")
        )
        for cells_expr in (imputer._plain_cells, imputer._cells)
    )
    assert "concat" not in get_physical_plan(raw_counts_df)
    assert sorted(raw_counts_df.collect()) == sorted(string_counts_df.collect())
