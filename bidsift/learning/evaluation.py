"""Metrics, confusion matrices and ROC curves from rows with a `label` and one score array per model."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsift.functions.sql import arg_max, json_literal, with_columns
from bidsift.operators import roc
from bidsift.operators.metrics import compute_binary_metrics, compute_multiclass_metrics

METRICS = ("accuracy", "auc", "recall", "precision", "f1", "kappa", "mcc")


def to_predictions(
    scored_df: DataFrame, models: Iterable[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per input row and `model`, with `class_scores` and the labels `actual` and `predicted`."""
    model_structs = ", ".join(
        f"struct('{name}' AS model, {name} AS class_scores)" for name in models
    )
    unpivoted_df = scored_df.selectExpr(
        *keep_cols, "label AS actual", f"inline(array({model_structs}))"
    )
    return with_columns(unpivoted_df, predicted=arg_max("class_scores"))


def compute_model_metrics(
    scored_df: DataFrame, models: Iterable[str], by: Sequence[str], is_binary: bool
) -> DataFrame:
    """Return all metrics per model and group. The input is scanned several times, so checkpoint it first."""
    predictions = to_predictions(scored_df, models, by)
    if is_binary:
        return compute_binary_metrics(
            with_columns(predictions, score="class_scores[1]"), ["model", *by]
        )
    return compute_multiclass_metrics(predictions, ["model", *by], dense=True)


def to_named_predictions(
    scored_df: DataFrame, model: str, classes: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return one model's predictions with class names, for confusion matrices and ROC curves."""
    df = scored_df.withColumns(
        {"class": json_literal(list(classes), "array<string>"), "score": F.col(model)}
    )
    return df.selectExpr(
        *by,
        "target AS actual",
        f"class[{arg_max('score')}] AS predicted",
        "arrays_zip(class, score) AS scores",
    )


def compute_roc_curves(
    predictions: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the per-class and micro-average ROC points, and their AUCs along with the macro-average AUC."""
    curve_keys = [*by, "class"]
    points = roc.compute_roc_points(
        roc.with_micro_curve(roc.count_class_scores(predictions, by), by), curve_keys
    )
    auc_df = roc.with_macro_auc(roc.roc_areas(points, curve_keys), by)
    return points.select(*curve_keys, "threshold", "tp", "fp", "tpr", "fpr"), auc_df
