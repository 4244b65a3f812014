"""Tests for aggregation size, closure size and the sparse code path of the margin models (ridge and SVM)."""

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from bidsift.learning import margins
from bidsift.learning.classifiers import LinearClassifier
from bidsift.learning.families import Candidate, fit_candidates
from bidsift.learning.training_set import TrainingBudget
from bidsift.operators.array_sums import sum_arrays
from tests.support import collect_by_id
from tests.test_learning import make_training_set


def test_binary_ridge_fits_single_margin_and_matches_closed_form_solution(
    spark, monkeypatch
):
    rng, array_sizes = np.random.default_rng(2), []
    labels = rng.integers(2, size=300)
    features = (rng.random((300, 3)) + labels[:, None]) * (rng.random((300, 3)) < 0.5)
    monkeypatch.setattr(
        margins,
        "sum_arrays",
        lambda *args: array_sizes.append(args[2]) or sum_arrays(*args),
    )

    job = (Candidate.original("ridge"), make_training_set(spark, features, labels, 2))
    (model,) = fit_candidates([job], TrainingBudget(tolerance=1e-14))
    design = np.column_stack([features, np.ones(300)])
    expected = np.linalg.solve(
        design.T @ design + np.diag([1, 1, 1, 0]),
        design.T @ (2 * np.eye(2)[labels] - 1),
    )
    np.testing.assert_allclose(
        np.vstack([model.weights.T, model.intercepts]), expected, atol=1e-5
    )
    assert set(array_sizes[1:]) == {len(expected) + 1}


def test_scoring_udf_closure_does_not_capture_weights(spark, monkeypatch):
    rng = np.random.default_rng(3)
    udf_funcs = []
    arrow_udf = F.arrow_udf
    features = rng.random((4, 500)) * np.array([0, 1, 1, 0])[:, None]
    df = make_training_set(spark, features, [0] * 4, 1).rows
    model = LinearClassifier(rng.random((50, 500)), rng.random(50))
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: udf_funcs.append(func)
        or arrow_udf(return_type)(func),
    )

    np.testing.assert_allclose(
        collect_by_id(model.score(df, "s"), "s"),
        features @ model.weights.T + model.intercepts,
    )
    assert len(cloudpickle.dumps(udf_funcs)) < model.weights.nbytes / 10


@pytest.mark.parametrize(
    ("n_classes", "families"), [(2, ["ridge", "svm"]), (3, ["svm"])]
)
def test_few_margins_use_sparse_path_and_match_dense_weights(
    spark, monkeypatch, n_classes, families
):
    rng = np.random.default_rng(8)
    labels = rng.integers(n_classes, size=200)
    features = (rng.random((200, 3)) + labels[:, None]) * (rng.random((200, 3)) < 0.4)
    data = make_training_set(spark, features, labels, n_classes)

    def fit_weights_with_patch(attr_name, value):
        with monkeypatch.context() as patch:
            patch.setattr(margins, attr_name, value)
            models = fit_candidates(
                [(Candidate.original(family), data) for family in families],
                TrainingBudget(4),
            )
        return [np.column_stack([model.weights, model.intercepts]) for model in models]

    np.testing.assert_allclose(
        fit_weights_with_patch("_dense_blocks", None),
        fit_weights_with_patch("_FEW_MARGINS", 0),
        atol=1e-10,
    )
