"""Classification metrics for many models and folds at once.

Each input row is one prediction, with non-null grouping columns, `actual` and `predicted`.
Division by zero returns 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bidsift.functions.sql import aliased_columns, safe_divide
from bidsift.operators.class_areas import compute_dense_class_auc
from bidsift.operators.ranking import get_top_rows
from bidsift.operators.roc import (
    AUC_EXPR,
    count_binary_scores,
    count_class_scores,
    roc_areas,
    compute_roc_points,
)

METRICS = ("accuracy", "auc", "recall", "precision", "f1", "kappa", "mcc")

BINARY_OUTCOMES = {
    "tp": "predicted = 1 AND actual = 1",
    "fp": "predicted = 1 AND actual = 0",
    "fn": "predicted = 0 AND actual = 1",
    "tn": "predicted = 0 AND actual = 0",
}


def compute_confusion_counts(
    predictions: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Count `n_rows` per group, actual class and predicted class."""
    return predictions.groupBy(*group_keys, "actual", "predicted").agg(
        *aliased_columns(n_rows="count(*)")
    )


def compute_binary_metrics(
    predictions: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute `n_rows` and the `METRICS` for class 1 in one pass over 0/1 predictions with a `score`."""
    outcomes = {f"n_{name}": condition for name, condition in BINARY_OUTCOMES.items()}
    roc_points = compute_roc_points(
        count_binary_scores(predictions, group_keys, **outcomes), group_keys
    )
    totals = roc_points.groupBy(*group_keys).agg(
        *aliased_columns(n_rows="sum(positives + negatives)", auc=AUC_EXPR),
        *aliased_columns(
            **{name: f"CAST(sum(n_{name}) AS DOUBLE)" for name in BINARY_OUTCOMES}
        ),
    )
    metrics = aliased_columns(
        accuracy="(tp + tn) / n_rows",
        auc="auc",
        recall=safe_divide("tp", "tp + fn"),
        precision=safe_divide("tp", "tp + fp"),
        f1=safe_divide("2 * tp", "2 * tp + fp + fn"),
        kappa=safe_divide(
            "2 * (tp * tn - fp * fn)", "(tp + fp) * (fp + tn) + (tp + fn) * (fn + tn)"
        ),
        mcc=safe_divide(
            "tp * tn - fp * fn", "sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))"
        ),
    )
    return totals.select(*group_keys, "n_rows", *metrics)


def compute_multiclass_metrics(
    predictions: DataFrame, group_keys: Sequence[str], dense: bool = False
) -> DataFrame:
    """Compute `n_rows` and the `METRICS`, weighted by class support, from predictions with `scores`.

    The input is scanned three times. For its schema, see `count_class_scores` or, if `dense`,
    `compute_dense_class_auc`.
    """
    curve_keys = [*group_keys, "class"]
    if dense:
        class_auc = compute_dense_class_auc(predictions, group_keys)
    else:
        class_auc = roc_areas(
            compute_roc_points(count_class_scores(predictions, group_keys), curve_keys),
            curve_keys,
        )
    weighted_auc = class_auc.groupBy(*group_keys).agg(
        *aliased_columns(auc=safe_divide("sum(auc * n_positive)", "sum(n_positive)"))
    )
    return (
        _compute_label_metrics(predictions, group_keys)
        .join(weighted_auc, list(group_keys))
        .select(*group_keys, "n_rows", *METRICS)
    )


def _compute_label_metrics(
    predictions: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute all metrics except AUC from the marginals and diagonal of the confusion matrix."""
    class_indicators = predictions.selectExpr(
        *group_keys,
        """stack(2,
            actual, 1D, 0D, if(actual = predicted, 1D, 0D),
            predicted, 0D, 1D, 0D
        ) AS (class, n_actual, n_predicted, n_right)""",
    )
    class_counts = class_indicators.groupBy(*group_keys, "class").agg(
        *aliased_columns(
            n_actual="sum(n_actual)",
            n_predicted="sum(n_predicted)",
            n_right="sum(n_right)",
        )
    )

    def weighted_avg_expr(numerator: str, denominator: str) -> str:
        return f"sum(n_actual * {safe_divide(numerator, denominator)}) / sum(n_actual)"

    n_squared = "sum(n_actual) * sum(n_actual)"
    covariance = "sum(n_right) * sum(n_actual) - sum(n_actual * n_predicted)"
    variance_product = f"({n_squared} - sum(n_actual * n_actual)) * ({n_squared} - sum(n_predicted * n_predicted))"
    return class_counts.groupBy(*group_keys).agg(
        *aliased_columns(
            n_rows="CAST(sum(n_actual) AS BIGINT)",
            accuracy="sum(n_right) / sum(n_actual)",
            recall=weighted_avg_expr("n_right", "n_actual"),
            precision=weighted_avg_expr("n_right", "n_predicted"),
            f1=weighted_avg_expr("2 * n_right", "n_actual + n_predicted"),
            kappa=safe_divide(covariance, f"{n_squared} - sum(n_actual * n_predicted)"),
            mcc=safe_divide(covariance, f"sqrt({variance_product})"),
        )
    )


def rank_models(predictions: DataFrame, n: int) -> DataFrame:
    """Return the top n models by mean accuracy across `cv_fold`, breaking ties by model name."""
    fold_accuracy = predictions.groupBy("model", "cv_fold").agg(
        *aliased_columns(accuracy="count_if(actual = predicted) / count(*)")
    )
    means = fold_accuracy.groupBy("model").agg(
        *aliased_columns(n_folds="CAST(count(*) AS INT)", mean_accuracy="avg(accuracy)")
    )
    return get_top_rows(means, ["-round(mean_accuracy, 9)", "model"], n).select(
        "position", *means.columns
    )
