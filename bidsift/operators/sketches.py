"""Single-pass approximate aggregations using mergeable sketches, for logs where exact counts are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsift.functions.sql import (
    json_literal,
    aliased_columns,
    safe_divide,
    with_columns,
)
from bidsift.operators.levels import unpivot_levels

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# This many counters keep the frequent-items sketch error below 0.025% of the row count.
_MAX_TRACKED_LEVELS = 10_000
# Merge per-partition sketches into this many groups first to avoid a single-task bottleneck.
_NUM_MERGE_GROUPS = 64
_MERGE_GROUP_EXPR = f"pmod(spark_partition_id(), {_NUM_MERGE_GROUPS})"


def _hll_sketch_expr(value_expr: str) -> str:
    # Hash values first because the sketch ignores empty strings.
    return f"hll_sketch_agg(if({value_expr} IS NULL, NULL, xxhash64({value_expr})), {_REGISTER_BITS})"


def approx_distinct(value_expr: str) -> str:
    """Return an aggregate expression that estimates the number of distinct non-null values."""
    return f"hll_sketch_estimate({_hll_sketch_expr(value_expr)})"


def column_cardinalities(table: DataFrame) -> DataFrame:
    """Return each column's exact non-null count (`n_values`) and estimated cardinality (`approx_distinct`)."""
    count_exprs = {f"{column}_n": f"count(`{column}`)" for column in table.columns}
    sketch_exprs = {
        f"{column}_sketch": _hll_sketch_expr(f"`{column}`") for column in table.columns
    }
    partial_sketches = (
        with_columns(table, _group=_MERGE_GROUP_EXPR)
        .groupBy("_group")
        .agg(*aliased_columns(**count_exprs, **sketch_exprs))
    )
    entries = ", ".join(
        f"""struct(
            '{column}' AS column_name,
            coalesce(sum(`{column}_n`), 0) AS n_values,
            hll_sketch_estimate(hll_union_agg(`{column}_sketch`)) AS approx_distinct)"""
        for column in table.columns
    )
    return partial_sketches.selectExpr(f"array({entries}) AS entries").selectExpr(
        "inline(entries)"
    )


def estimate_frequent_levels(
    df: DataFrame, columns: Sequence[str], min_share: float, tolerance: float = 0.001
) -> DataFrame:
    """Return every level that exceeds `min_share` of its column's non-null rows, with its `approx_share`.

    Levels within `tolerance` below the threshold may also be returned.
    """
    levels = with_columns(
        unpivot_levels(df, columns).filter("level IS NOT NULL"),
        _group=_MERGE_GROUP_EXPR,
    )
    partial_sketches = levels.groupBy("column_name", "_group").agg(
        *aliased_columns(
            n_rows="count(*)",
            sketch=f"approx_top_k_accumulate(level, {_MAX_TRACKED_LEVELS})",
        )
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        *aliased_columns(
            n_rows="sum(n_rows)",
            sketch=f"approx_top_k_combine(sketch, {_MAX_TRACKED_LEVELS})",
        )
    )
    max_frequent_levels = int(1 / (min_share - tolerance)) + 1
    return (
        merged_sketches.selectExpr(
            "column_name",
            "n_rows",
            f"inline(approx_top_k_estimate(sketch, {max_frequent_levels}))",
        )
        .selectExpr("column_name", "item AS level", "count / n_rows AS approx_share")
        .filter(f"approx_share > {min_share - tolerance / 2}")
    )


def estimate_roc_auc(
    predictions: DataFrame, group_col: str, n_quantiles: int = 1_000
) -> DataFrame:
    """Estimate each group's ROC AUC from `score` and the 0/1 `actual` label, to within 1.2 / n_quantiles.

    Scores are summarized per class and merge group as evenly spaced quantiles, weighted by the number
    of rows they represent. The AUC is computed from these weighted quantiles.
    """
    midpoints = json_literal(
        [(i + 0.5) / n_quantiles for i in range(n_quantiles)], "array<double>"
    )
    quantiles_df = (
        with_columns(predictions, _group=_MERGE_GROUP_EXPR)
        .groupBy(group_col, "actual", "_group")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.percentile_approx("score", midpoints, 10 * n_quantiles).alias(
                "quantiles"
            ),
        )
    )
    points = (
        quantiles_df.selectExpr(
            group_col, "actual", "n_rows", "explode(quantiles) AS score"
        )
        .repartition(group_col)
        .groupBy(group_col, "score")
        .agg(
            *aliased_columns(
                positives="sum(n_rows * actual)", negatives="sum(n_rows * (1 - actual))"
            )
        )
    )
    negatives_below = (
        f"sum(negatives) OVER (PARTITION BY {group_col} ORDER BY score) - negatives / 2"
    )
    auc_expr = safe_divide(
        "sum(positives * beaten)", "1D * sum(positives) * sum(negatives)"
    )
    count_exprs = {
        "n_positive": f"sum(positives) div {n_quantiles}",
        "n_negative": f"sum(negatives) div {n_quantiles}",
    }
    return (
        with_columns(points, beaten=negatives_below)
        .groupBy(group_col)
        .agg(*aliased_columns(**count_exprs, approx_auc=auc_expr))
    )
