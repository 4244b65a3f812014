"""Exact, distributed ROC curves and AUC. Scores are never rounded or binned, and no curve is confined to one task.

All metrics are derived from score counts: the number of `positives` and `negatives` at each distinct
`threshold` of each curve.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsift.functions.sql import aliased_columns, safe_divide, with_columns
from bidsift.operators.ranking import with_running_sums
from bidsift.sources.storage import checkpoint

MICRO = "(micro)"
MACRO = "(macro)"

# Aggregates a curve's points into its AUC: the fraction of concordant positive-negative pairs, with ties weighted 0.5.
AUC_EXPR = safe_divide(
    "sum(negatives * (tp - positives / 2))",
    "CAST(sum(positives) AS DOUBLE) * sum(negatives)",
)


def count_binary_scores(
    predictions: DataFrame, group_cols: Sequence[str], **extra_conditions: str
) -> DataFrame:
    """Count positives and negatives per group and threshold, given a `score` and a 0/1 `actual` label.

    Each keyword argument adds a column that counts the rows matching its SQL condition.
    """
    conditions = {
        "positives": "actual = 1",
        "negatives": "actual = 0",
        **extra_conditions,
    }
    count_exprs = aliased_columns(
        **{name: f"count_if({condition})" for name, condition in conditions.items()}
    )
    return predictions.groupBy(*group_cols, F.expr("score AS threshold")).agg(
        *count_exprs
    )


def count_class_scores(
    predictions: DataFrame, group_cols: Sequence[str], classes: DataFrame | None = None
) -> DataFrame:
    """Compute one-vs-rest score counts for multiclass predictions, with one curve per group and `class`.

    Each row has an `actual` class and `scores`, a sparse array of (`class`, `score`) structs in which
    missing classes score 0. These implicit zeros are counted by subtraction rather than materialized.

    By default, every class that appears in a group's scores or labels gets a curve. Pass `classes` to
    specify each group's classes instead; it must include every scored class. The input is scanned twice.
    """
    curve_cols = [*group_cols, "class"]
    explicit_counts = checkpoint(
        predictions.selectExpr(*group_cols, "actual", "inline(scores)")
        .groupBy(*curve_cols, F.expr("score AS threshold"))
        .agg(
            *aliased_columns(
                positives="count_if(class = actual)",
                negatives="count_if(class <> actual)",
            )
        )
    )
    counts = explicit_counts.unionByName(
        predictions.groupBy(*group_cols, F.expr("actual AS class")).agg(
            *aliased_columns(n_actual="count(*)")
        ),
        allowMissingColumns=True,
    )
    if classes is None:
        counts = with_columns(counts, wanted="1")
    else:
        counts = counts.unionByName(
            with_columns(classes, wanted="1"), allowMissingColumns=True
        )
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("n_actual", "positives", "negatives", "wanted")
    }
    class_totals = counts.groupBy(*curve_cols).agg(*aliased_columns(**sum_exprs))
    totals = with_columns(
        class_totals,
        n_cases=f"sum(n_actual) OVER (PARTITION BY {', '.join(group_cols)})",
    )
    zero_counts = totals.filter("wanted > 0").select(
        *curve_cols,
        *aliased_columns(
            threshold="0D",
            positives="n_actual - positives",
            negatives="n_cases - n_actual - negatives",
        ),
    )
    return _sum_by_threshold(
        explicit_counts.unionByName(zero_counts.filter("positives + negatives > 0")),
        curve_cols,
    )


def with_micro_curve(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the micro-average curve '(micro)', which pools the score counts of all classes in a group."""
    exploded_df = with_columns(counts, **{"class": f"explode(array(class, '{MICRO}'))"})
    return _sum_by_threshold(exploded_df, [*group_cols, "class"])


def _sum_by_threshold(counts: DataFrame, curve_cols: Sequence[str]) -> DataFrame:
    return counts.groupBy(*curve_cols, "threshold").agg(
        *aliased_columns(positives="sum(positives)", negatives="sum(negatives)")
    )


def compute_roc_points(counts: DataFrame, curve_cols: Sequence[str]) -> DataFrame:
    """Add cumulative `tp` and `fp` counts at or above each threshold, their totals, and `tpr` and `fpr`."""
    points = with_running_sums(
        counts, curve_cols, [F.desc("threshold")], tp="positives", fp="negatives"
    )
    return with_columns(
        points, tpr=safe_divide("tp", "tp_total"), fpr=safe_divide("fp", "fp_total")
    )


def roc_areas(points: DataFrame, curve_cols: Sequence[str]) -> DataFrame:
    """Return each curve's `n_positive`, `n_negative` and `auc`."""
    return points.groupBy(*curve_cols).agg(
        *aliased_columns(
            n_positive="sum(positives)", n_negative="sum(negatives)", auc=AUC_EXPR
        )
    )


def with_macro_auc(auc_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add a '(macro)' row per group with the unweighted mean AUC of classes that have both positives and negatives."""
    exploded_df = with_columns(auc_df, is_macro="explode(array(false, true))")
    macro_filter = f"class <> '{MICRO}' AND n_positive > 0 AND n_negative > 0"
    return exploded_df.groupBy(
        *group_cols, F.expr(f"if(is_macro, '{MACRO}', class) AS class")
    ).agg(
        *aliased_columns(
            n_positive="sum(n_positive) FILTER (WHERE NOT is_macro)",
            n_negative="sum(n_negative) FILTER (WHERE NOT is_macro)",
            auc=f"coalesce(avg(auc) FILTER (WHERE NOT is_macro OR ({macro_filter})), 0D)",
        )
    )
