"""Tests for tree models on sparse vectors: parity with MLlib's dense trees and independence from partitioning."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier

from bidsift.learning import splits, trees
from bidsift.learning.experiment import Experiment, ModelSettings
from bidsift.learning.families import Candidate, fit_candidates, fit_mllib
from bidsift.learning.tasks import HCP_TASK
from bidsift.learning.training_set import TrainingBudget, TrainingSet
from bidsift.learning.vectors import FEATURES_COL, sparse_vector
from tests.support import collect_by_id
from tests.test_learning import make_training_set

BUDGET = TrainingBudget(forest_trees=3, boosting_rounds=3)


def make_noisy_training_set(spark, n_classes):
    rng = np.random.default_rng(1)
    features = rng.integers(-1, 3, (600, 5)).astype(float)
    signal = features @ [1, -0.8, 0.6, 0.4, 0] + rng.normal(size=600)
    labels = np.searchsorted(
        np.quantile(signal, np.arange(1, n_classes) / n_classes), signal
    )
    return make_training_set(spark, features, labels, n_classes)


def scores(model, data):
    return np.array(collect_by_id(model.score(data.rows, "s"), "s"))


@pytest.mark.parametrize(
    ("family", "n_classes", "settings", "estimator", "options"),
    [
        (
            "tree",
            3,
            {"maxDepth": 3, "minInstancesPerNode": 20},
            DecisionTreeClassifier,
            {},
        ),
        (
            "boosting",
            2,
            {"maxDepth": 2, "stepSize": 0.3},
            GBTClassifier,
            {"maxIter": BUDGET.boosting_rounds},
        ),
    ],
)
def test_sparse_trees_match_mllib_probabilities_and_importances(
    spark, family, n_classes, settings, estimator, options
):
    data = make_noisy_training_set(spark, n_classes)
    (sparse,) = fit_candidates(
        [(Candidate(family, 0, tuple(settings.items())), data)], BUDGET
    )
    dense = fit_mllib(
        estimator, data.rows, data.class_sizes, FEATURES_COL, **settings, **options
    )
    np.testing.assert_allclose(scores(sparse, data), scores(dense, data), atol=1e-9)
    np.testing.assert_allclose(
        sparse.importances, dense.model.featureImportances.toArray(), atol=1e-9
    )


def test_forest_is_independent_of_partitioning_and_model_batching(spark):
    data = make_noisy_training_set(spark, 3)
    shallow, deep = (
        Candidate("forest", 0, (("featureSubsetStrategy", "0.5"), ("maxDepth", n)))
        for n in (2, 3)
    )
    repartitioned = replace(data, rows=data.rows.repartition(3))
    (standalone_model,) = fit_candidates([(shallow, data)], BUDGET)
    batched_model, _ = fit_candidates(
        [(shallow, repartitioned), (deep, repartitioned)], BUDGET
    )
    np.testing.assert_array_equal(
        scores(standalone_model, data), scores(batched_model, data)
    )


def test_tree_cost_scales_with_nonzero_entries_not_vocabulary_size(spark):
    """A dense representation of these rows would take 24 GB."""
    n_rows, n_features = 30_000, 200_000
    vector = sparse_vector(
        f"array(id * 5, if(id % 2 = 1, {n_features - 1}, NULL))",
        "array(1D, 0.5D)",
        n_features,
    )
    df = (
        spark.range(0, n_rows, 1, 2)
        .selectExpr("id", "int(id % 2) AS label")
        .select("id", "label", vector)
    )
    data = TrainingSet(df, np.full(2, n_rows / 2), n_features)
    (tree,) = fit_candidates([(Candidate.original("tree"), data)], BUDGET)
    assert tree.score(df, "s").filter("s[label] <> 1").isEmpty()


@pytest.mark.parametrize("n_classes", [2, 30])
def test_forest_node_counts_sampled_features_without_unpacking_frequent_features(
    monkeypatch, n_classes
):
    rng = np.random.default_rng(6)
    unpacked_counts = []
    unpack = splits.unpack
    rows, features = np.nonzero(rng.random((500, 60)) < np.repeat([1, 0.5, 0.02], 20))
    bin_ids = (
        features * splits.BINS + rng.integers(splits.BINS, size=len(rows))
    ).astype(np.int32)
    labels = rng.integers(n_classes, size=500, dtype=np.int32)
    node_rows = rng.integers(500, size=5_000)
    is_sampled = np.arange(60) % 3 == 0
    monkeypatch.setattr(
        splits,
        "unpack",
        lambda *args: unpacked_counts.append(len(unpack(*args)[1])) or unpack(*args),
    )

    histogram_keys = splits._HistogramKeys(
        np.searchsorted(rows, np.arange(501)), bin_ids, labels, n_classes
    )
    expected_keys = (
        bin_id * n_classes + labels[row]
        for row in node_rows
        for bin_id in bin_ids[(rows == row) & is_sampled[features]]
    )
    assert sorted(zip(*histogram_keys.count_drawn(node_rows, is_sampled))) == sorted(
        Counter(expected_keys).items()
    )
    assert (
        sum(unpacked_counts)
        == np.bincount(rows[features >= 40], minlength=500)[node_rows].sum()
    )


@pytest.mark.parametrize(
    ("family", "name", "values"),
    [
        ("tree", "minInstancesPerNode", (5, 90)),
        ("forest", "minInstancesPerNode", (5, 200)),
        ("boosting", "stepSize", (0.1, 0.5)),
    ],
)
def test_candidates_share_node_histograms_but_choose_splits_independently(
    spark, monkeypatch, family, name, values
):
    data = make_noisy_training_set(spark, 2)
    passes = []
    jobs = [
        (Candidate(family, 0, (("maxDepth", 2), (name, value))), data)
        for value in values
    ]
    standalone_scores = [scores(fit_candidates([job], BUDGET)[0], data) for job in jobs]
    monkeypatch.setattr(
        trees,
        "best_splits",
        lambda *args: passes.append(args[1]) or splits.best_splits(*args),
    )

    np.testing.assert_array_equal(
        [scores(model, data) for model in fit_candidates(jobs, BUDGET)],
        standalone_scores,
    )
    assert not np.array_equal(*standalone_scores)
    assert len(passes[0][0].searches) == (
        BUDGET.forest_trees if family == "forest" else 1
    )
    assert family != "boosting" or len(passes[2][0].searches) == 1


def test_fit_ahead_trains_fold_and_final_trees_in_shared_passes(spark, monkeypatch):
    df = spark.range(0, 120, 1, 1).selectExpr(
        "id",
        "int(id < 60) AS cv_fold",
        "string(id % 2) AS target",
        "string(id % 2) AS colour",
        "array(struct(0L AS term_rank, 1D AS weight)) AS terms",
    )
    candidates = {"tree": Candidate.original("tree")}
    passes = []
    monkeypatch.setattr(
        trees,
        "best_splits",
        lambda *args: passes.append(len(args[1])) or splits.best_splits(*args),
    )
    with Experiment(df, HCP_TASK, 1, ModelSettings(["colour"], folds=2)) as experiment:
        experiment.fit_ahead(candidates.values())
        assert (
            experiment.out_of_fold(candidates).filter("tree[label] = 1").count() == 120
        )
        assert experiment.refit(candidates).n_fitted == 120
    assert passes == [3]
