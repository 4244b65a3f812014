"""Tests that sparse Naive Bayes scoring matches MLlib's dense scoring."""

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes

from bidsift.learning.classifiers import Classifier, Mllib
from bidsift.learning.families import Candidate, fit_candidates, fit_mllib
from bidsift.learning.model_set import score_vectors
from bidsift.learning.training_set import TrainingBudget
from bidsift.learning.vectors import FEATURES_COL
from tests.support import collect_by_id, get_physical_plan
from tests.test_learning import make_training_set


def test_reloaded_sparse_gaussian_model_matches_dense_mllib_scores(spark, tmp_path):
    rng = np.random.default_rng(4)
    labels = rng.choice([0, 1, 3], 120)
    features = (rng.random((120, 5)) + labels[:, None] / 4) * (
        rng.random((120, 5)) < [0.5, 0.5, 0.3, 0.02, 0]
    )
    data = make_training_set(spark, features, labels, 4)

    (fitted_model,) = fit_candidates(
        [(Candidate("bayes", 1, (("modelType", "gaussian"),)), data)], TrainingBudget()
    )
    fitted_model.save(spark, str(tmp_path))
    sparse_model = Classifier.load(spark, str(tmp_path))
    dense_model = fit_mllib(
        NaiveBayes, data.rows, data.class_sizes, FEATURES_COL, modelType="gaussian"
    )
    assert not isinstance(sparse_model, Mllib)
    np.testing.assert_allclose(
        *(
            collect_by_id(model.score(data.rows, "s"), "s")
            for model in (sparse_model, dense_model)
        ),
        atol=1e-9
    )


@pytest.mark.parametrize("form", ["multinomial", "complement"])
def test_count_based_models_match_mllib_in_shared_scoring_pass(spark, form):
    rng = np.random.default_rng(9)
    labels = rng.choice([0, 1, 3], 120, p=[0.6, 0.3, 0.1])
    features = rng.random((120, 4)) * (rng.random((120, 4)) < 0.5) + np.eye(4)[labels]
    data = make_training_set(spark, features, labels, 4)
    candidates = [
        Candidate.original("logistic"),
        Candidate("bayes", 1, (("modelType", form),)),
    ]
    models = fit_candidates(
        [(candidate, data) for candidate in candidates],
        TrainingBudget(max_iterations=2),
    )

    scored_df = score_vectors(data.rows, dict(zip(("logistic", "s"), models)))
    mllib_model = fit_mllib(
        NaiveBayes, data.rows, data.class_sizes, FEATURES_COL, modelType=form
    )
    assert get_physical_plan(scored_df).count(
        "ArrowEvalPython"
    ) == 1 and "UDF(" not in get_physical_plan(scored_df)
    np.testing.assert_allclose(
        collect_by_id(scored_df, "s"),
        collect_by_id(mllib_model.score(data.rows, "s"), "s"),
        atol=1e-12,
    )
