"""Predictions, model rankings, ensembles and evaluation metrics computed from logged model scores."""

from pyspark.sql import DataFrame, SparkSession

from bidsift.constants import HOLDOUT
from bidsift.functions.sql import aliased_columns, with_columns
from bidsift.learning.experiment import ENSEMBLE_SIZES
from bidsift.learning.logistic import LoggedScoreStacker
from bidsift.operators import cascade, metrics, roc, score_logs, sketches
from bidsift.operators.labels import USER_COLUMN
from bidsift.operators.lookup import Lookup, attach
from bidsift.queries.common import union_with_name_column
from bidsift.sources import schemas
from bidsift.sources.storage import checkpoint, resolve_output_dir
from bidsift.sources.tables import read_table, write_result, write_table

BLENDS = {f"blend{size}": size for size in ENSEMBLE_SIZES}
STACKS = {f"stack{size}": size for size in ENSEMBLE_SIZES}

_FOLD_OR_HOLDOUT = "coalesce(cv_fold, -1)"


def _read_binary_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = score_logs.binary_predictions(
        read_table(spark, data_dir, "hcp_scores")
    )
    return score_logs.join_ground_truth(
        predictions, read_table(spark, data_dir, "audit_requests"), "is_hcp"
    )


def _read_specialty_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = score_logs.get_specialty_predictions(
        read_table(spark, data_dir, "specialty_scores")
    )
    return score_logs.join_ground_truth(
        predictions, read_table(spark, data_dir, "audit_requests"), "true_specialty"
    )


def _rank_cv_models(predictions: DataFrame) -> DataFrame:
    return metrics.rank_models(
        predictions.filter("cv_fold IS NOT NULL"), max(ENSEMBLE_SIZES)
    )


def _get_top_model_names(predictions: DataFrame) -> list[str]:
    return [row.model for row in sorted(_rank_cv_models(predictions).collect())]


def predict_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the predicted class and its probability for each model and request."""
    binary_predictions = score_logs.binary_predictions(
        read_table(spark, data_dir, "hcp_scores")
    )
    predictions_by_task = {
        "hcp": with_columns(
            binary_predictions,
            probability="if(predicted = 1, p_hcp, round(1 - p_hcp, 15))",
        ),
        "specialty": score_logs.get_specialty_predictions(
            read_table(spark, data_dir, "specialty_scores")
        ),
    }
    prediction_columns = aliased_columns(
        prediction_label="CAST(predicted AS STRING)",
        prediction_score="round(probability, 4)",
    )
    predictions = union_with_name_column(
        "task",
        {
            task: df.select("model", "id", *prediction_columns)
            for task, df in predictions_by_task.items()
        },
    )
    return write_table(
        predictions, f"{resolve_output_dir(spark, output_dir)}/predictions"
    )


def top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's top five models by mean cross-validation accuracy."""
    predictions_by_task = {
        "hcp": _read_binary_cases(spark, data_dir),
        "specialty": _read_specialty_cases(spark, data_dir),
    }
    return union_with_name_column(
        "task", {task: _rank_cv_models(df) for task, df in predictions_by_task.items()}
    )


def blend_models_hcp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request with voting ensembles of the top five and top two binary models."""
    members = _get_top_model_names(_read_binary_cases(spark, data_dir))
    return score_logs.blend_binary(
        read_table(spark, data_dir, "hcp_scores"), members, BLENDS
    )


def blend_models_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the class probabilities of the top five and top two specialty models."""
    members = _get_top_model_names(_read_specialty_cases(spark, data_dir))
    return score_logs.blend_specialty(
        read_table(spark, data_dir, "specialty_scores"), members, BLENDS
    )


def stack_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit logistic stacks on the fold scores of the top five and top two binary models, then save and apply them."""
    members = _get_top_model_names(_read_binary_cases(spark, data_dir))
    cv_requests = read_table(spark, data_dir, "audit_requests").filter(
        "cv_fold IS NOT NULL AND is_hcp IS NOT NULL"
    )
    scores = score_logs.pivot_member_scores(
        read_table(spark, data_dir, "hcp_scores"), members
    )
    meta_features = checkpoint(
        scores.join(cv_requests.selectExpr("id", "is_hcp AS label"), "id", "left")
    )

    stacks = LoggedScoreStacker.fit_each(
        meta_features.filter("label IS NOT NULL"), members, STACKS
    )
    folder = resolve_output_dir(spark, output_dir)
    for name, stack in stacks.items():
        stack.save(spark, f"{folder}/{name}.json")
    unpivot_args = ", ".join(
        f"'{name}', {stack.p_hcp}" for name, stack in stacks.items()
    )
    scored_df = meta_features.selectExpr(
        "*", f"stack({len(stacks)}, {unpivot_args}) AS (stack, p_hcp)"
    )
    return scored_df.selectExpr(
        "stack", "id", "label IS NOT NULL AS trained_on", "p_hcp"
    )


def _build_binary_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = score_logs.compute_consensus_label(
        read_table(spark, data_dir, "hcp_scores")
    )
    predictions_with_users = cascade.attach_user(
        predictions, read_table(spark, data_dir, "audit_requests")
    )
    known_hcps = cascade.known_professionals(
        read_table(spark, data_dir, "bid_requests")
    )
    return cascade.override_known_positives(predictions_with_users, known_hcps).drop(
        USER_COLUMN
    )


def override_known_positives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify requests by mean model probability, override known HCPs to 1, and write the result as CSV."""
    predictions = checkpoint(_build_binary_predictions(spark, data_dir))
    write_result(
        predictions,
        f"{resolve_output_dir(spark, output_dir)}/binary_result",
        schemas.BINARY_RESULT,
    )
    return predictions


def cascade_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the binary result, predict a specialty for each positive, then write and return the final result."""
    folder = resolve_output_dir(spark, output_dir)
    binary_result = write_result(
        _build_binary_predictions(spark, data_dir),
        f"{folder}/binary_result",
        schemas.BINARY_RESULT,
    )
    # Deduplicate first so that heavily duplicated rows cannot skew the join.
    scores = read_table(spark, data_dir, "specialty_scores").distinct()
    final_result = cascade.name_specialties(
        binary_result, scores, score_logs.consensus_specialty
    )
    return write_result(final_result, f"{folder}/result", schemas.FINAL_RESULT)


def classification_metrics_hcp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold metrics for each binary model, reporting the holdout set as fold -1."""
    predictions = with_columns(
        _read_binary_cases(spark, data_dir), cv_fold=_FOLD_OR_HOLDOUT
    )
    return metrics.compute_binary_metrics(predictions, ["model", "cv_fold"])


def classification_metrics_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold metrics for each specialty model, reporting the holdout set as fold -1."""
    predictions = with_columns(
        _read_specialty_cases(spark, data_dir), cv_fold=_FOLD_OR_HOLDOUT
    )
    return metrics.compute_multiclass_metrics(
        checkpoint(predictions), ["model", "cv_fold"]
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by model, actual class and predicted class, separately for the folds and the holdout set."""
    columns = (
        "model",
        f"if(cv_fold IS NULL, '{HOLDOUT}', 'folds') AS dataset",
        "CAST(actual AS STRING) AS actual",
        "CAST(predicted AS STRING) AS predicted",
    )
    predictions_by_task = {
        "hcp": _read_binary_cases(spark, data_dir),
        "specialty": _read_specialty_cases(spark, data_dir),
    }
    predictions = union_with_name_column(
        "task",
        {task: df.selectExpr(*columns) for task, df in predictions_by_task.items()},
    )
    return metrics.compute_confusion_counts(predictions, ["task", "model", "dataset"])


def roc_curve_hcp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC curve points and AUC for each binary model."""
    points = roc.compute_roc_points(
        roc.count_binary_scores(_read_binary_cases(spark, data_dir), ["model"]),
        ["model"],
    )
    auc_lookup = Lookup.stage(roc.roc_areas(points, ["model"]), "model")
    return attach(points, auc_lookup, spread_by="threshold").select(
        "model", "threshold", "tp", "fp", "tpr", "fpr", "auc"
    )


def _compute_specialty_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC points for every class in a model's score log, plus the micro-averaged curve."""
    classes = (
        read_table(spark, data_dir, "specialty_scores")
        .selectExpr("model", "specialty AS class")
        .distinct()
    )
    counts = roc.count_class_scores(
        checkpoint(_read_specialty_cases(spark, data_dir)), ["model"], classes
    )
    return roc.compute_roc_points(
        roc.with_micro_curve(counts, ["model"]), ["model", "class"]
    )


def roc_curve_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-class and micro-averaged ROC curve points for each specialty model."""
    points = _compute_specialty_roc_points(spark, data_dir)
    return points.selectExpr(
        "model", "class AS specialty", "threshold", "tp", "fp", "tpr", "fpr"
    )


def roc_auc_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each specialty model's per-class ROC AUC, with the micro and macro averages."""
    auc_df = roc.roc_areas(
        _compute_specialty_roc_points(spark, data_dir), ["model", "class"]
    )
    return roc.with_macro_auc(auc_df, ["model"]).withColumnRenamed("class", "specialty")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each binary model's ROC AUC from quantile sketches, without sorting its scores."""
    return sketches.estimate_roc_auc(_read_binary_cases(spark, data_dir), "model")
