"""Tests for vectorization, model families, ensembles and persistence, using synthetic data with a known signal."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector
from pytest import approx

from bidsift.errors import InputError
from bidsift.functions.sql import with_columns
from bidsift.learning import families
from bidsift.learning.classifiers import VotingClassifier, Constant
from bidsift.learning.experiment import Experiment, ModelSettings, fit_single_model
from bidsift.learning.families import (
    MODEL_FAMILIES,
    Candidate,
    ModelFamily,
    fit_candidates,
)
from bidsift.learning.model_set import ModelSet
from bidsift.learning.tasks import SPECIALTY_TASK
from bidsift.learning.training_set import TrainingBudget, TrainingSet
from bidsift.learning.vectors import FEATURES_COL, sparse_vector
from bidsift.operators.keywords import Vocabulary
from tests.support import collect_by_id, create_df

FEATURES = ("colour", "noise", "constant", "site")
SETTINGS = ModelSettings(FEATURES, folds=2, stack_passthrough=True, imputation_sweeps=1)
N_TERMS = 400
ENTRIES_SCHEMA = "slots array<int>, weights array<double>"
DEFAULT_CANDIDATES = {family: Candidate.original(family) for family in MODEL_FAMILIES}


@pytest.fixture(scope="module")
def rows(spark):
    """Three-class data where `colour` determines the target. `site` has too many levels for one-hot encoding."""
    return spark.range(0, 900, 1, 2).selectExpr(
        "if(id < 750, 'train', 'holdout') AS dataset",
        "id",
        "concat('class ', id % 3) AS target",
        "concat('colour ', id % 3) AS colour",
        "if(id % 11 = 0, NULL, pmod(hash(id), 10)) AS noise",
        "if(id % 13 = 0, NULL, true) AS constant",
        "concat('site ', id % 101) AS site",
        f"array(struct(id % {N_TERMS} AS term_rank, 0.2D AS weight)) AS terms",
    )


@pytest.fixture(scope="module")
def holdout(rows):
    return rows.where("dataset = 'holdout'")


@pytest.fixture(scope="module")
def experiment(rows):
    with Experiment.start(rows, SPECIALTY_TASK, N_TERMS, SETTINGS) as active_experiment:
        yield active_experiment


@pytest.fixture(scope="module")
def models(experiment):
    return experiment.combine(
        {family: DEFAULT_CANDIDATES[family] for family in ("bayes", "tree", "ridge")},
        DEFAULT_CANDIDATES,
    )


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary(
        spark.range(N_TERMS).selectExpr(
            "concat('term ', id) AS term", "id AS term_rank"
        ),
        N_TERMS,
        0,
    )


def test_sparse_vector_skips_nulls_and_zeros_and_sums_duplicate_indices(spark):
    entries = [(1, [3, None, 1, 3, 2, 0], [1.0, 5.0, 2.0, 0.5, 0.0, None]), (2, [], [])]
    vectors_df = create_df(spark, entries, f"id long, {ENTRIES_SCHEMA}").select(
        "id", sparse_vector("slots", "weights", 4)
    )
    assert collect_by_id(vectors_df, FEATURES_COL) == [
        SparseVector(4, {1: 2.0, 3: 1.5}),
        SparseVector(4, {}),
    ]


def test_each_term_has_unique_vector_index(models, holdout):
    term_offset = len(models.vectorizer.encoder.names)
    for id_, vector in models.vectorizer.transform(holdout, ["id"]).collect():
        assert vector.toArray()[term_offset:].tolist() == [
            0.2 * (rank == id_ % N_TERMS) for rank in range(N_TERMS)
        ]


def test_passthrough_feature_columns_are_unchanged(models, holdout):
    vectors_df = models.vectorizer.transform(holdout, ["id", "noise", "constant"])
    assert collect_by_id(vectors_df, "noise", "constant") == collect_by_id(
        holdout, "noise", "constant"
    )


def test_all_families_and_ensembles_learn_the_signal(models, holdout):
    scored = models.score(models.vectorizer.with_label(holdout), ["label"]).toPandas()
    for name, model in models.models.items():
        scores = np.stack(scored[name])
        accuracy = (scores.argmax(axis=1) == scored.label).mean()
        assert (
            accuracy == approx(1 / 3) if name == "majority" else accuracy > 0.95
        ), name
        assert model.gives_margins or scores.sum(axis=1) == approx(1), name


@pytest.mark.parametrize("name", ["stack5", "blend2", "svm", "boosting", "majority"])
def test_save_load_round_trip_preserves_predictions(
    spark, models, holdout, tmp_path, name
):
    original = replace(models, final=name).only_final()
    original.save(spark, str(tmp_path))
    loaded = ModelSet.load(spark, str(tmp_path))
    assert (loaded.candidates, loaded.n_fitted) == (original.candidates, 600)
    assert sorted(loaded.predict(holdout, ["id"]).collect()) == sorted(
        original.predict(holdout, ["id"]).collect()
    )


def test_out_of_fold_scores_cover_all_folds_using_models_fit_on_other_folds(
    experiment, monkeypatch
):
    monkeypatch.setitem(
        families.MODEL_FAMILIES,
        "spy",
        ModelFamily(lambda data, _: Constant([float(data.rows.count())]), {}, {}),
    )
    scored = experiment.out_of_fold({"seen": Candidate.original("spy")}).collect()
    assert len(scored) == 600 == 750 - experiment.inner_holdout.count()
    assert all(row.seen == [300] for row in scored)


def test_validation_fold_labels_do_not_leak_into_encodings_models_or_stacks(spark):
    """The labels are random and `site` is target-encoded, so target leakage would show as accuracy above chance."""
    folds_df = spark.range(0, 900, 1, 1).selectExpr(
        "id",
        "int(id % 3) AS cv_fold",
        "concat('class ', pmod(hash(id), 3)) AS target",
        "concat('site ', pmod(hash(id, 1), 400)) AS site",
        "array(struct(id % 5 AS term_rank, 1D AS weight)) AS terms",
    )

    def score_out_of_fold(rows):
        with Experiment(
            rows, SPECIALTY_TASK, 5, ModelSettings(["site"], folds=3)
        ) as experiment:
            members = {
                family: DEFAULT_CANDIDATES[family] for family in ("tree", "bayes")
            }
            return (
                experiment.out_of_fold_ensembles(members, {}).orderBy("id").toPandas()
            )

    before = score_out_of_fold(folds_df)
    after = score_out_of_fold(
        with_columns(
            folds_df, target="if(cv_fold = 1, concat('class ', id % 2), target)"
        )
    )
    for name in ("tree", "bayes", "blend2", "stack2"):
        old_scores = np.stack(before[name])
        new_scores = np.stack(after[name])
        assert (old_scores.argmax(axis=1) == before.label).mean() == approx(
            1 / 3, abs=0.05
        ), name
        assert np.allclose(old_scores[1::3], new_scores[1::3]) and not np.allclose(
            old_scores[::3], new_scores[::3]
        ), name


def make_training_set(spark, features, labels, n_classes):
    n_features = features.shape[1]
    records = [
        (id_, int(labels[id_]), list(range(n_features)), list(values))
        for id_, values in enumerate(features)
    ]
    df = create_df(spark, records, f"id long, label int, {ENTRIES_SCHEMA}").coalesce(2)
    vectors_df = df.select(
        "id", "label", sparse_vector("slots", "weights", n_features)
    ).checkpoint()
    return TrainingSet(vectors_df, np.bincount(labels, minlength=n_classes), n_features)


def test_batched_margin_models_each_converge_to_their_own_optimum(spark):
    rng = np.random.default_rng(0)
    jobs = []
    matrices = []
    for n_features in (4, 2):
        labels = rng.integers(3, size=90)
        features = rng.random((90, n_features)) + (
            labels[:, None] == np.arange(n_features)
        )
        data = make_training_set(spark, features, labels, 3)
        jobs += [(DEFAULT_CANDIDATES["ridge"], data), (DEFAULT_CANDIDATES["svm"], data)]
        matrices += [(features, 2.0 * np.eye(3)[labels] - 1)] * 2

    fitted_models = fit_candidates(
        jobs, TrainingBudget(max_iterations=100, tolerance=1e-12)
    )
    for (candidate, data), (features, targets), model in zip(
        jobs, matrices, fitted_models
    ):
        margins = np.array(collect_by_id(model.score(data.rows, "s"), "s"))
        residuals = (margins - targets) * (
            (margins * targets < 1) | (candidate.family == "ridge")
        )
        gradient = (
            features.T @ residuals
            + dict(candidate.settings)["penalty"] * model.weights.T
        )
        np.testing.assert_allclose([*gradient, residuals.sum(axis=0)], 0, atol=1e-3)


def test_all_families_handle_classes_missing_from_training_data(spark):
    labels = np.array([1, 3] * 20)
    two_classes = make_training_set(spark, np.eye(4)[labels], labels, 4)
    one_class = make_training_set(spark, np.eye(4)[[2] * 5], [2] * 5, 4)
    for data, expected in [(two_classes, [1, 3] * 20), (one_class, [2] * 40)]:
        jobs = [(DEFAULT_CANDIDATES[family], data) for family in SETTINGS.families]
        for family, model in zip(
            SETTINGS.families, fit_candidates(jobs, TrainingBudget(), parallelism=4)
        ):
            assert (
                np.argmax(
                    collect_by_id(model.score(two_classes.rows, "s"), "s"), axis=1
                ).tolist()
                == expected
            ), family


def test_rejects_model_too_large_for_memory(spark):
    with pytest.raises(InputError, match="fit in memory"):
        fit_candidates(
            [
                (
                    DEFAULT_CANDIDATES["ridge"],
                    TrainingSet(spark.range(1), np.ones(100), width=10**6),
                )
            ],
            TrainingBudget(),
        )


def test_soft_and_hard_voting_can_disagree(spark):
    scores_df = spark.range(1).selectExpr(
        "array(0.1D, 0.9D) AS a", "array(0.6D, 0.4D) AS b", "array(0.6D, 0.4D) AS c"
    )
    assert VotingClassifier(list("abc"), 2, hard=False).score(
        scores_df, "s"
    ).first().s == approx([1.3 / 3, 1.7 / 3])
    assert VotingClassifier(list("abc"), 2, hard=True).score(
        scores_df, "s"
    ).first().s == approx([2 / 3, 1 / 3])


@pytest.mark.parametrize(
    "family", [family for family in MODEL_FAMILIES if family != "majority"]
)
def test_hyperparameter_search_starts_with_defaults_and_samples_distinct_settings(
    family,
):
    trials = Candidate.search(family, 10)
    assert trials[0] == Candidate.original(family)
    assert len({trial.settings for trial in trials}) == 11
    assert Candidate.search(family, 3) == trials[:4]


def test_rejects_empty_training_data(rows):
    with pytest.raises(InputError, match="no labelled rows"):
        fit_single_model(
            rows.limit(0),
            SPECIALTY_TASK,
            N_TERMS,
            Candidate.original("ridge"),
            SETTINGS,
        )
