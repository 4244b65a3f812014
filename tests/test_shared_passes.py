"""Tests for model search efficiency: fitting logistic models in shared passes over the data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from bidsift.learning import margins
from bidsift.learning.families import Candidate, fit_candidates, fit_logistic
from bidsift.learning.training_set import TrainingBudget, cached_entries
from bidsift.operators.array_sums import sum_arrays
from tests.test_learning import make_training_set


def make_synthetic_training_set(spark, classes, n_classes, n_noisy=3):
    """Build a training set with informative and noise features, plus a rare, an all-zero and a constant feature."""
    rng = np.random.default_rng(len(classes) + n_noisy)
    labels = rng.choice(classes, 200)
    signal_features = (rng.random((200, 5)) + labels[:, None]) * (
        rng.random((200, 5)) < [0.9, 0.5, 0.3, 0.02, 0]
    )
    features = np.column_stack(
        [signal_features, np.full(200, 0.3), rng.normal(size=(200, n_noisy))]
    )
    return make_training_set(spark, features, labels, n_classes)


@pytest.mark.parametrize(
    ("classes", "n_classes"), [([[0, 1], [0, 1]], 2), ([[0, 1, 3], [1, 2]], 4)]
)
def test_logistic_trials_share_passes_across_folds_and_match_mllib(
    spark, monkeypatch, classes, n_classes
):
    folds = [
        make_synthetic_training_set(spark, fold_classes, n_classes, n_noisy)
        for fold_classes, n_noisy in zip(classes, (3, 1))
    ]
    passes = []
    param_grid = [
        (("elasticNetParam", l1_ratio), ("regParam", reg))
        for l1_ratio, reg in [(0, 0.003), (0.1, 0.003), (0.02, 0.2)]
    ]
    jobs = [
        (Candidate("logistic", trial, params), data)
        for trial, params in enumerate(param_grid)
        for data in folds
    ]
    with monkeypatch.context() as patch:
        patch.setattr(LogisticRegression, "fit", None)
        patch.setattr(
            margins, "sum_arrays", lambda *args: passes.append(1) or sum_arrays(*args)
        )
        models = fit_candidates(
            [*jobs, (Candidate.original("svm"), folds[0])], TrainingBudget()
        )
    assert len(passes) < 2 * TrainingBudget().max_iterations

    for (candidate, data), model in zip(jobs, models):
        mllib = fit_logistic(data, TrainingBudget(), **dict(candidate.settings))
        weights = mllib.model.coefficientMatrix.toArray()
        intercepts = mllib.model.interceptVector.toArray()
        assert model.labels.tolist() == mllib.labels
        np.testing.assert_allclose(model.weights[-len(weights) :], weights, atol=1e-8)
        np.testing.assert_allclose(
            model.intercepts[-len(weights) :], intercepts, atol=1e-8
        )


def test_margin_models_are_unchanged_when_batched_with_logistic_models(spark):
    data = make_synthetic_training_set(spark, [0, 1, 2], 3)
    jobs = [
        (Candidate.original(family), data) for family in ("logistic", "ridge", "svm")
    ]
    for actual, expected in zip(
        fit_candidates(jobs, TrainingBudget(4))[1:],
        fit_candidates(jobs[1:], TrainingBudget(4)),
    ):
        np.testing.assert_allclose(actual.weights, expected.weights, atol=1e-12)


def test_logistic_model_predicts_class_priors_for_all_zero_features(spark):
    data = make_training_set(spark, np.zeros((10, 2)), np.array([0, 1, 2, 3, 4] * 2), 5)
    (model,) = fit_candidates(
        [(Candidate.original("logistic"), data)], TrainingBudget()
    )
    np.testing.assert_allclose(model.score(data.rows, "s").first().s, [0.2] * 5)


def test_single_partition_folds_run_in_separate_tasks(spark, monkeypatch):
    data = make_synthetic_training_set(spark, [0, 1], 2)
    monkeypatch.setattr("bidsift.learning.training_set.tasks_per_pass", len)
    with cached_entries(
        [replace(data, rows=data.rows.coalesce(1)) for _ in range(3)]
    ) as entries_df:
        assert entries_df.rdd.glom().map(len).collect() == [200] * 3
