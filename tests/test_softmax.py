"""Compare scores from logistic models stored as plain weights with MLlib's scores."""

import numpy as np
import pytest

from bidsift.learning.classifiers import Classifier
from bidsift.learning.families import Candidate, fit_candidates, fit_logistic
from bidsift.learning.training_set import TrainingBudget
from tests.support import collect_by_id
from tests.test_learning import make_training_set


@pytest.mark.parametrize(("classes", "elastic_net"), [([1, 3], 0.0), ([0, 1, 3], 0.9)])
def test_logistic_model_saves_to_single_file_and_matches_mllib_scores(
    spark, tmp_path, classes, elastic_net
):
    rng = np.random.default_rng(7)
    labels = rng.choice(classes, 120)
    features = (rng.random((120, 5)) + labels[:, None] / 2) * (
        rng.random((120, 5)) < [0.6, 0.5, 0.3, 0.02, 0]
    )
    data = make_training_set(spark, features, labels, 4)
    settings = {"regParam": 0.05, "elasticNetParam": elastic_net}

    (model,) = fit_candidates(
        [(Candidate("logistic", 1, tuple(settings.items())), data)], TrainingBudget()
    )
    model.save(spark, f"{tmp_path}/plain")
    fit_logistic(data, TrainingBudget(), **settings).save(spark, f"{tmp_path}/mllib")
    plain_df, mllib_df = (
        Classifier.load(spark, f"{tmp_path}/{name}").score(data.rows, "s")
        for name in ("plain", "mllib")
    )
    assert [file.name for file in tmp_path.glob("plain/[!.]*")] == ["model.json"]
    np.testing.assert_allclose(
        collect_by_id(plain_df, "s"), collect_by_id(mllib_df, "s"), atol=1e-12
    )
