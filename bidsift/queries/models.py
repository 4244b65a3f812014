"""Model search, ensembles, feature importance and end-to-end classification jobs."""

import hashlib
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsift.constants import HOLDOUT, SCORING, TRAIN
from bidsift.functions.sql import json_literal, with_columns
from bidsift.learning import importance
from bidsift.learning.evaluation import METRICS, to_predictions
from bidsift.learning.experiment import (
    ModelSettings,
    select_top_families,
    fit_single_model,
    fit_stack,
)
from bidsift.learning.families import Candidate
from bidsift.learning.model_set import ModelSet
from bidsift.learning.tasks import HCP_TASK, SPECIALTY_TASK, TASKS, Task
from bidsift.learning.training_set import choose_parallelism
from bidsift.operators.features import FeatureState
from bidsift.plans import modelling, studies
from bidsift.plans.deployment import DEFAULT_MODEL, RequestClassifier
from bidsift.plans.inputs import Inputs, InputPaths
from bidsift.plans.modelling import start_experiment, get_task_input
from bidsift.plans.preprocessing import FeatureTables, build_feature_tables
from bidsift.plans.workflow import Workflow
from bidsift.queries.common import (
    build_labelled_model_tables,
    build_model_tables,
    union_with_name_column,
)
from bidsift.session import run_concurrently
from bidsift.sources import schemas
from bidsift.sources.storage import resolve_output_dir, resolve_shared_dir
from bidsift.sources.tables import read_table, write_result, write_table

# Soft voting requires base models that output probabilities.
ENSEMBLE_FAMILIES = ("logistic", "bayes", "tree", "forest", "boosting")

_SHORT_VARIANT_NAMES = {
    "mee_tfidf": "mee_tf",
    "mee_counts": "mee_v",
    "ce_tfidf": "ce_tf",
    "ce_counts": "ce_v",
}


def _compare_models(
    spark: SparkSession, data_dir: str, folder: str, task: Task
) -> DataFrame:
    with start_experiment(
        build_labelled_model_tables(spark, data_dir, folder), task
    ) as experiment:
        leaderboard = write_table(
            experiment.compare(experiment.settings.families), f"{folder}/leaderboard"
        )
        top_models = experiment.refit(
            {
                family: Candidate.original(family)
                for family in select_top_families(leaderboard)
            }
        )
    top_models.save(spark, f"{folder}/models")
    return leaderboard


def compare_models_hcp(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank classifier families for the HCP task by cross-validation and save the top five models."""
    return _compare_models(
        spark, data_dir, resolve_output_dir(spark, output_dir), HCP_TASK
    )


def compare_models_specialty(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank classifier families for the specialty task by cross-validation and save the top five models."""
    return _compare_models(
        spark, data_dir, resolve_output_dir(spark, output_dir), SPECIALTY_TASK
    )


def _tune_model(
    spark: SparkSession, data_dir: str, folder: str, task: Task, family: str
) -> DataFrame:
    with start_experiment(
        build_labelled_model_tables(spark, data_dir, folder), task
    ) as experiment:
        trials = write_table(
            experiment.tune([family], experiment.settings.tuning_draws),
            f"{folder}/trials",
        )
        best_model = experiment.refit(experiment.chosen(trials))
    best_model.save(spark, f"{folder}/models")
    return trials


def tune_model_hcp(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = "ridge",
) -> DataFrame:
    """Tune one HCP classifier family with a ten-trial random search and save the best model."""
    return _tune_model(
        spark, data_dir, resolve_output_dir(spark, output_dir), HCP_TASK, family
    )


def tune_model_specialty(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = "ridge",
) -> DataFrame:
    """Tune one specialty classifier family with a ten-trial random search and save the best model."""
    return _tune_model(
        spark, data_dir, resolve_output_dir(spark, output_dir), SPECIALTY_TASK, family
    )


def _build_ensemble_cases(
    spark: SparkSession, data_dir: str, folder: str, task: Task
) -> DataFrame:
    """Fit and save five base models with their blends and stacks, and return their holdout predictions."""
    tables = build_labelled_model_tables(spark, data_dir, folder)
    with start_experiment(tables, task) as experiment:
        experiment.fit_ahead(map(Candidate.original, ENSEMBLE_FAMILIES))
        ranked_candidates = experiment.chosen(
            experiment.tune(ENSEMBLE_FAMILIES, draws=0)
        )
        models = experiment.combine(
            {
                f"member{rank}": member
                for rank, member in enumerate(ranked_candidates.values(), 1)
            }
        )
    models.save(spark, f"{folder}/models")

    holdout_df = models.vectorizer.with_label(get_task_input(tables, task, HOLDOUT))
    predictions = to_predictions(
        models.score(holdout_df, ["id", "target", "label"]),
        models.models,
        ["id", "target"],
    )
    return predictions.withColumn(
        "classes", json_literal(models.vectorizer.classes, "array<string>")
    )


def ensemble_models_hcp(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the holdout set with five binary classifiers, their two blends and their two stacks."""
    predictions = _build_ensemble_cases(
        spark, data_dir, resolve_output_dir(spark, output_dir), HCP_TASK
    )
    probabilities = predictions.selectExpr(
        "model", "id", "actual AS is_h", "class_scores[1] AS p_hcp"
    )
    return with_columns(probabilities, prediction_label="CAST(p_hcp > 0.5 AS INT)")


def ensemble_models_specialty(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return holdout class probabilities from five specialty classifiers, two blends and two stacks."""
    predictions = _build_ensemble_cases(
        spark, data_dir, resolve_output_dir(spark, output_dir), SPECIALTY_TASK
    )
    return predictions.selectExpr(
        "*", "posexplode(class_scores) AS (label, probability)"
    ).selectExpr(
        "model",
        "id",
        "classes[label] AS specialty",
        "target",
        "probability",
        "label = predicted AS predicted",
    )


def _run_for_both_tasks(
    spark: SparkSession, job: Callable[[Task], DataFrame]
) -> DataFrame:
    results = run_concurrently(spark, [partial(job, task) for task in TASKS])
    return union_with_name_column(
        "task", {task.name: result for task, result in zip(TASKS, results)}
    )


def _fit_on_train(tables: FeatureTables, task: Task, candidate: Candidate) -> ModelSet:
    return fit_single_model(
        get_task_input(tables, task, TRAIN),
        task,
        tables.state.vocabulary.n_terms,
        candidate,
    )


def tree_feature_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each task's top ten encoded features and terms by random forest feature importance."""
    tables = build_labelled_model_tables(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    )

    def rank_features(task: Task) -> DataFrame:
        forest = _fit_on_train(tables, task, Candidate.original("forest"))
        return importance.tree_importance(forest, tables.state.vocabulary)

    return _run_for_both_tasks(spark, rank_features)


def permutation_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each task's features by permutation importance: the drop in a two-model stack's holdout accuracy."""
    tables = build_labelled_model_tables(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    )

    def rank_features(task: Task) -> DataFrame:
        members = {family: Candidate.original(family) for family in ("ridge", "bayes")}
        stack = fit_stack(
            get_task_input(tables, task, TRAIN),
            task,
            tables.state.vocabulary.n_terms,
            members,
        )
        return importance.permutation_importance(
            stack, get_task_input(tables, task, HOLDOUT)
        )

    return _run_for_both_tasks(spark, rank_features)


def _read_labelled_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs.read(
        spark, replace(InputPaths.in_folder(data_dir), scoring_requests=None)
    )


def compare_feature_variants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the four saved feature variants per task by holdout accuracy, using the same classifier for each."""
    tables = build_feature_tables(
        _read_labelled_inputs(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    parallelism = choose_parallelism(
        spark, tables.state.level_stats.totals["n_rows"], len(_SHORT_VARIANT_NAMES)
    )

    def evaluate_variants(task: Task) -> DataFrame:
        trials = [
            partial(studies.judge_variant, tables, name, task, DEFAULT_MODEL)
            for name in _SHORT_VARIANT_NAMES
        ]
        return union_with_name_column(
            "variant",
            dict(
                zip(
                    _SHORT_VARIANT_NAMES.values(),
                    run_concurrently(spark, trials, parallelism),
                )
            ),
        )

    rank_expr = "row_number() OVER (PARTITION BY task ORDER BY accuracy DESC, variant)"
    return with_columns(
        _run_for_both_tasks(spark, evaluate_variants), position=rank_expr
    )


def compare_models_by_user(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Rank model families on request-level and user-grouped folds to measure the former's optimistic bias."""
    tables = build_feature_tables(
        _read_labelled_inputs(spark, data_dir),
        resolve_output_dir(spark, output_dir),
        variants=(),
    )

    def compare_splits(task: Task) -> DataFrame:
        leaderboards = {
            split: studies.leaderboard(tables, task, split == "user", settings)
            for split in ("request", "user")
        }
        return union_with_name_column("split", leaderboards)

    accuracy_template = (
        "max(if(split = '{}', mean_accuracy, NULL)) OVER (PARTITION BY task, model)"
    )
    return with_columns(
        _run_for_both_tasks(spark, compare_splits),
        optimism=f"{accuracy_template.format('request')} - {accuracy_template.format('user')}",
    )


def model_search_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Run the model search for each task and evaluate all 14 models on every fold and on the holdout set."""
    folder = resolve_output_dir(spark, output_dir)
    tables = build_labelled_model_tables(spark, data_dir, folder)
    scorecards = _run_for_both_tasks(
        spark,
        lambda task: modelling.build_scorecard(
            tables, task, f"{folder}/{task.name}", settings
        ),
    )
    return scorecards.select(
        "task", "model", "cv_fold", "family", "n_rows", *METRICS, "mean_accuracy"
    )


def classify_hcp(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Run the binary classification job and return the final stack's predictions for holdout and scoring requests."""
    folder = resolve_output_dir(spark, output_dir)
    output = modelling.classify_hcp(
        build_model_tables(spark, data_dir, folder), f"{folder}/hcp", settings
    )
    holdout_df = output.holdout.selectExpr(
        "id",
        "CAST(target AS INT) AS is_h",
        "CAST(prediction_label AS INT) AS prediction_label",
        "prediction_score",
        "CAST(prediction_label AS INT) AS is_hcp",
    )
    scoring_df = (
        output.scoring.join(output.result, "id")
        .withColumn("is_h", F.lit(None))
        .select(*holdout_df.columns)
    )
    return union_with_name_column("dataset", {HOLDOUT: holdout_df, SCORING: scoring_df})


def _get_workflow(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: ModelSettings
) -> Workflow:
    """Return the workflow for a data directory. By default, queries in the same session share and resume it."""
    workflow_id = hashlib.sha256(
        f"{spark.sparkContext.applicationId} {data_dir}".encode()
    ).hexdigest()[:32]
    folder = (
        output_dir
        or f"{resolve_shared_dir(spark).rstrip('/')}/bidsift-workflow-{workflow_id}"
    )
    return Workflow(
        spark, InputPaths.in_folder(data_dir), folder, model_settings=settings
    )


def classify_requests_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Run the workflow through preprocessing, resume it to completion, and return the final result."""
    workflow = _get_workflow(spark, data_dir, output_dir, settings)
    workflow.run(stop_after="preprocessing")
    workflow.run()
    return (
        workflow.binary_predictions()
        .select("id", "prediction_label")
        .join(workflow.result(), "id")
    )


def _classify_from_files(
    spark: SparkSession, data_dir: str, folder: str, *details: str
) -> DataFrame:
    """Classify the raw scoring requests with the classifier saved under `folder` and write the results there."""
    requests = read_table(spark, data_dir, "scoring_requests")
    classified_df = RequestClassifier.load(spark, f"{folder}/classifier").classify(
        requests, details
    )
    predictions = write_table(classified_df, f"{folder}/predictions")
    write_result(predictions, f"{folder}/result", schemas.FINAL_RESULT)
    return predictions


def export_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Export the completed workflow's stacks, classify raw requests with them, and join the workflow's results."""
    workflow = _get_workflow(spark, data_dir, output_dir, settings)
    workflow.run()
    RequestClassifier.from_workflow(spark, workflow.path).save(
        f"{workflow.path}/export/classifier"
    )
    predictions = _classify_from_files(
        spark, data_dir, f"{workflow.path}/export", "prediction_score", "known_positive"
    )

    workflow_predictions = workflow.binary_predictions()
    workflow_predictions = workflow_predictions.selectExpr(
        "id", "prediction_label AS workflow_label", "prediction_score AS workflow_score"
    )
    workflow_result = workflow.result().selectExpr(
        "id", "is_hcp AS workflow_is_hcp", "taxonomy AS workflow_taxonomy"
    )
    return predictions.join(workflow_predictions, "id").join(workflow_result, "id")


def refit_chosen_stacks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Refit the completed workflow's stacks on all labelled requests and classify raw requests with them."""
    workflow = _get_workflow(spark, data_dir, output_dir, settings)
    workflow.run()
    classifier = RequestClassifier.refit_workflow(
        workflow, f"{workflow.path}/refit/preprocessing"
    )
    classifier.save(f"{workflow.path}/refit/classifier")
    predictions = _classify_from_files(
        spark, data_dir, f"{workflow.path}/refit", "prediction_score"
    )

    workflow_scores = workflow.binary_predictions().selectExpr(
        "id", "prediction_score AS workflow_score"
    )
    return predictions.join(workflow_scores, "id").selectExpr(
        "id",
        "prediction_label",
        "prediction_score",
        "workflow_score",
        "is_hcp",
        "taxonomy",
        f"{classifier.hcp.n_fitted}L AS n_fitted_hcp",
        f"{classifier.specialty.n_fitted}L AS n_fitted_specialty",
    )


def refit_full(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit features and both models on all labelled requests, save them, and classify the scoring requests."""
    folder = resolve_output_dir(spark, output_dir)
    tables = build_model_tables(spark, data_dir, folder, with_holdout=False)
    classifier = RequestClassifier.fit(tables)
    classifier.save(f"{folder}/classifier")
    classified_df = classifier.classify_features(
        tables.features.filter(f"dataset = '{SCORING}'")
    )
    predictions = write_table(classified_df, f"{folder}/predictions")
    write_result(predictions, f"{folder}/result", schemas.FINAL_RESULT)
    return predictions


def score_with_saved_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each task's model, score raw requests using only the saved artifacts, and join the original predictions."""
    folder = resolve_output_dir(spark, output_dir)
    tables = build_model_tables(spark, data_dir, folder)
    join_keys = ["dataset", "id"]

    def save_and_score(task: Task) -> DataFrame:
        path = f"{folder}/{task.name}"
        model = _fit_on_train(tables, task, DEFAULT_MODEL)
        model.save(spark, f"{path}/model")
        tables.state.save(f"{path}/state")
        original_predictions = model.predict(
            task.model_input(tables.features).filter(f"dataset <> '{TRAIN}'"),
            [*join_keys, "target"],
        )

        holdout_df = read_table(spark, data_dir, "bid_requests").join(
            get_task_input(tables, task, HOLDOUT), "id", "left_semi"
        )
        raw_datasets = {
            HOLDOUT: holdout_df.drop("taxonomy", "is_hcp"),
            SCORING: read_table(spark, data_dir, "scoring_requests"),
        }
        features = FeatureState.load(spark, f"{path}/state").featurize(
            union_with_name_column("dataset", raw_datasets)
        )
        reloaded_predictions = write_table(
            ModelSet.load(spark, f"{path}/model").predict(features, join_keys),
            f"{path}/predictions",
        )
        baseline_df = original_predictions.withColumnsRenamed(
            {"prediction_label": "label_before", "prediction_score": "score_before"}
        )
        return reloaded_predictions.join(baseline_df, join_keys).select(
            *join_keys,
            "target",
            "prediction_label",
            "prediction_score",
            "label_before",
            "score_before",
        )

    return _run_for_both_tasks(spark, save_and_score)
