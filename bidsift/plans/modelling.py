"""Model search, ensembling, evaluation and scoring, first for the binary HCP task and then for the specialty task.

Each job writes the following to its own output directory:

    models/         the vectorizer and 14 models: five base, five tuned, two blends, two stacks
    reports/        leaderboard, tuning, holdout_metrics, and the final model's confusion_matrix,
                    roc_curves, roc_areas and feature_ranking; optionally fold_metrics for all models
    predictions/    the final model's raw predictions for `holdout` and `scoring` rows
    result/         the CSV result for the scoring requests
"""

import logging
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from bidsift.constants import HOLDOUT, INNER_HOLDOUT, SCORING
from bidsift.functions.sql import json_literal, with_columns
from bidsift.learning.evaluation import (
    compute_roc_curves,
    compute_model_metrics,
    to_named_predictions,
)
from bidsift.learning.experiment import Experiment, ModelSettings, select_top_families
from bidsift.learning.families import Candidate
from bidsift.learning.importance import permutation_importance
from bidsift.learning.model_set import ModelSet
from bidsift.learning.tasks import HCP_TASK, SPECIALTY_TASK, Task
from bidsift.operators.cascade import (
    known_professionals,
    name_specialties,
    override_known_positives,
)
from bidsift.operators.labels import USER_COLUMN
from bidsift.operators.metrics import compute_confusion_counts
from bidsift.plans.preprocessing import FeatureTables
from bidsift.session import run_concurrently
from bidsift.sources import schemas
from bidsift.sources.storage import checkpoint
from bidsift.sources.tables import read_result, write_result, write_table

log = logging.getLogger(__name__)

HOLDOUT_FOLD = -1


@dataclass(frozen=True)
class JobOutput:
    """The predictions and result written by a model job."""

    holdout: DataFrame
    scoring: DataFrame
    result: DataFrame


def get_task_input(
    tables: FeatureTables,
    task: Task,
    dataset: str,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return a task's model input for one dataset."""
    return task.model_input(tables.features, settings.features).filter(
        f"dataset = '{dataset}'"
    )


def start_experiment(
    tables: FeatureTables, task: Task, settings: ModelSettings = ModelSettings()
) -> Experiment:
    """Start a task's model search on saved feature tables."""
    input_df = task.model_input(tables.features, settings.features)
    return Experiment.start(input_df, task, tables.state.vocabulary.n_terms, settings)


def classify_hcp(
    tables: FeatureTables, path: str, settings: ModelSettings = ModelSettings()
) -> JobOutput:
    """Predict which scoring requests come from healthcare professionals (HCPs).

    Predictions are overridden to positive for users with any positive label.
    """
    models, holdout_df = _train_and_evaluate(tables, HCP_TASK, path, settings)
    predictions = models.predict(
        get_task_input(tables, HCP_TASK, SCORING, settings), ["id", USER_COLUMN]
    )
    scoring_df = write_table(
        with_columns(predictions, prediction_label="CAST(prediction_label AS INT)"),
        f"{path}/predictions/{SCORING}",
    )
    final_df = override_known_positives(
        scoring_df, known_professionals(tables.features)
    )
    return JobOutput(
        holdout_df,
        scoring_df,
        write_result(final_df, f"{path}/result", schemas.BINARY_RESULT),
    )


def classify_specialty(
    tables: FeatureTables,
    binary_result_path: str,
    path: str,
    settings: ModelSettings = ModelSettings(),
) -> JobOutput:
    """Predict a specialty for each scoring request marked positive in the binary result; the rest get none."""
    spark = tables.features.sparkSession
    binary_result = read_result(spark, binary_result_path, schemas.BINARY_RESULT)
    models, holdout_df = _train_and_evaluate(tables, SPECIALTY_TASK, path, settings)
    scoring_path = f"{path}/predictions/{SCORING}"

    def predict_specialty(hcp_df: DataFrame) -> DataFrame:
        predictions = write_table(models.predict(hcp_df, ["id"]), scoring_path)
        return predictions.selectExpr("id", "prediction_label AS taxonomy")

    final_df = name_specialties(
        binary_result,
        get_task_input(tables, SPECIALTY_TASK, SCORING, settings),
        predict_specialty,
    )
    result = write_result(final_df, f"{path}/result", schemas.FINAL_RESULT)
    return JobOutput(holdout_df, spark.read.parquet(scoring_path), result)


def build_scorecard(
    tables: FeatureTables,
    task: Task,
    path: str,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Run a task's model search, save the 14 models and return their per-fold and holdout (fold -1) metrics.

    Base and tuned models are named by leaderboard rank and include their `family`.
    """
    spark = tables.features.sparkSession
    with start_experiment(
        tables, task, replace(settings, cross_validate_ensembles=True)
    ) as experiment:
        models = _run_model_search(experiment, path)
    models.save(spark, f"{path}/models")

    holdout_df = models.vectorizer.with_label(
        get_task_input(tables, task, HOLDOUT, settings)
    )
    metrics = compute_model_metrics(
        checkpoint(models.score(holdout_df, ["label"])),
        models.models,
        [],
        task.is_binary,
    )
    holdout_metrics = with_columns(
        _write_report(path, "holdout_metrics", metrics), cv_fold=str(HOLDOUT_FOLD)
    )
    all_metrics = spark.read.parquet(f"{path}/reports/fold_metrics").unionByName(
        holdout_metrics
    )

    families = list(
        dict.fromkeys(candidate.family for candidate in models.candidates.values())
    )
    name_mapping = {
        name: {
            "model": f"{name.partition('_')[0]}{families.index(candidate.family) + 1}",
            "family": candidate.family,
        }
        for name, candidate in models.candidates.items()
    }
    mapped_df = all_metrics.withColumn(
        "names",
        json_literal(
            name_mapping, "map<string, struct<model: string, family: string>>"
        ),
    )
    mean_accuracy_expr = (
        "round(avg(if(cv_fold >= 0, accuracy, NULL)) OVER (PARTITION BY model), 12)"
    )
    renamed_df = with_columns(
        mapped_df,
        model="coalesce(names[model].model, model)",
        family="names[model].family",
    )
    return with_columns(renamed_df.drop("names"), mean_accuracy=mean_accuracy_expr)


def _write_report(path: str, name: str, table: DataFrame) -> DataFrame:
    return write_table(table, f"{path}/reports/{name}")


def _run_model_search(experiment: Experiment, path: str) -> ModelSet:
    """Compare, tune, blend and stack models. Ensemble members are ordered by pre-tuning leaderboard rank."""
    settings = experiment.settings
    families = select_top_families(
        _write_report(path, "leaderboard", experiment.compare(settings.families))
    )
    log.info("Best families for %s: %s", experiment.task.name, ", ".join(families))
    tuned_candidates = experiment.chosen(
        _write_report(path, "tuning", experiment.tune(families, settings.tuning_draws))
    )

    base_candidates = {
        f"base_{family}": Candidate.original(family) for family in families
    }
    members = {f"tuned_{family}": tuned_candidates[family] for family in families}
    if settings.cross_validate_ensembles:
        oof_scores = checkpoint(
            experiment.out_of_fold_ensembles(members, base_candidates)
        )
        model_names = [
            name
            for name in oof_scores.columns
            if name not in ("id", "cv_fold", "label")
        ]
        _write_report(
            path,
            "fold_metrics",
            compute_model_metrics(
                oof_scores, model_names, ["cv_fold"], experiment.task.is_binary
            ),
        )
    return experiment.combine(members, base_candidates)


def _train_and_evaluate(
    tables: FeatureTables, task: Task, path: str, settings: ModelSettings
) -> tuple[ModelSet, DataFrame]:
    """Train and save a task's models, write the reports, and return the models and holdout predictions."""
    spark = tables.features.sparkSession
    with start_experiment(tables, task, settings) as experiment:
        models = _run_model_search(experiment, path)
    holdout_df = get_task_input(tables, task, HOLDOUT, settings)
    inner_holdout_df = with_columns(
        experiment.inner_holdout, dataset=f"'{INNER_HOLDOUT}'"
    )

    def write_feature_ranking() -> None:
        _write_report(
            path,
            "feature_ranking",
            permutation_importance(models, holdout_df, settings.seed),
        )

    evaluate = partial(
        _evaluate, models, task, holdout_df.unionByName(inner_holdout_df), path
    )
    predictions, *_ = run_concurrently(
        spark,
        [
            evaluate,
            write_feature_ranking,
            partial(models.save, spark, f"{path}/models"),
        ],
    )
    return models, predictions


def _evaluate(models: ModelSet, task: Task, unseen: DataFrame, path: str) -> DataFrame:
    """Score held-out rows, write the evaluation reports and return the holdout predictions."""
    scored_df = checkpoint(
        models.score(
            models.vectorizer.with_label(unseen), ["dataset", "id", "target", "label"]
        )
    )
    eval_df = to_named_predictions(
        scored_df, models.final, models.vectorizer.classes, ["dataset"]
    )
    holdout_df = scored_df.filter(f"dataset = '{HOLDOUT}'")

    def write_metrics() -> None:
        _write_report(
            path,
            "holdout_metrics",
            compute_model_metrics(holdout_df, models.models, [], task.is_binary),
        )

    def write_roc_reports() -> None:
        points, auc_df = compute_roc_curves(eval_df, ["dataset"])
        _write_report(path, "roc_curves", points)
        _write_report(path, "roc_areas", auc_df)

    write_predictions = partial(
        write_table,
        models.predictions(holdout_df, ["id", "target"]),
        f"{path}/predictions/{HOLDOUT}",
    )
    write_confusion_matrix = partial(
        _write_report,
        path,
        "confusion_matrix",
        compute_confusion_counts(eval_df, ["dataset"]),
    )
    predictions, *_ = run_concurrently(
        unseen.sparkSession,
        [write_predictions, write_metrics, write_confusion_matrix, write_roc_reports],
    )
    return predictions
