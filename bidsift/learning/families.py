"""Classifier families with their default hyperparameters and search spaces."""

from __future__ import annotations

import itertools
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsift.constants import SEED
from bidsift.learning.classifiers import (
    MLLIB_OUTPUT_COL,
    Classifier,
    Constant,
    Gaussian,
    Mllib,
    Softmax,
)
from bidsift.learning.margins import MarginProblem, fit_margins
from bidsift.learning.softmax import SoftmaxProblem
from bidsift.learning.training_set import (
    TrainingBudget,
    TrainingSet,
    validate_model_size,
    choose_parallelism,
)
from bidsift.learning.trees import TreeProblem, fit_trees
from bidsift.learning.vectors import FEATURES_COL
from bidsift.session import run_concurrently

BASELINE_FAMILY = "majority"


def fit_mllib(
    estimator: type,
    rows: DataFrame,
    class_sizes: np.ndarray,
    features_col: str,
    **settings: Any,
) -> Classifier:
    """Fit an MLlib classifier on `label`, handling classes that are absent from the training rows."""
    labels = np.flatnonzero(class_sizes).tolist()
    if len(labels) < 2:
        return _class_shares(class_sizes)
    label_index = F.expr(
        f"CAST(array_position(array({', '.join(map(str, labels))}), label) - 1 AS DOUBLE)"
    )
    label_col = label_index.alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": len(labels)}}
    )
    model = estimator(featuresCol=features_col, **settings).fit(
        rows.withColumn("label", label_col)
    )

    model.setPredictionCol("")
    if model.hasParam("probabilityCol"):
        model.setRawPredictionCol("").setProbabilityCol(MLLIB_OUTPUT_COL)
    else:
        model.setRawPredictionCol(MLLIB_OUTPUT_COL)
    # copy() transfers these params to the JVM now, before the model is shared across threads.
    return Mllib(model.copy(), labels, len(class_sizes))


def _class_shares(class_sizes: np.ndarray) -> Constant:
    sizes = class_sizes if class_sizes.any() else np.ones_like(class_sizes)
    return Constant((sizes / sizes.sum()).tolist())


def _fit_majority(data: TrainingSet, budget: TrainingBudget) -> Classifier:
    return _class_shares(data.class_sizes)


def fit_logistic(
    data: TrainingSet,
    budget: TrainingBudget,
    features_col: str = FEATURES_COL,
    **settings: Any,
) -> Classifier:
    """Fit a logistic regression on the given feature vector column."""
    stopping_params = {"maxIter": budget.max_iterations, "tol": budget.tolerance}
    return fit_mllib(
        LogisticRegression,
        data.rows,
        data.class_sizes,
        features_col,
        **stopping_params,
        **settings,
    )


def _build_softmax_problem(data: TrainingSet, **settings: Any) -> SoftmaxProblem:
    return SoftmaxProblem(data, settings["regParam"], settings["elasticNetParam"])


def _fit_naive_bayes(
    data: TrainingSet, budget: TrainingBudget, **settings: Any
) -> Classifier:
    model = fit_mllib(NaiveBayes, data.rows, data.class_sizes, FEATURES_COL, **settings)
    model_type = settings.get("modelType", "multinomial")
    if model_type in ("multinomial", "complement"):
        return Softmax.of_bayes(model)
    return Gaussian.of(model) if model_type == "gaussian" else model


def _build_tree_problem(data: TrainingSet, **settings: Any) -> TreeProblem:
    feature_fraction = settings.get("featureSubsetStrategy")
    min_rows = settings.get("minInstancesPerNode", 0)
    return TreeProblem(
        data,
        settings["maxDepth"],
        min_rows,
        feature_fraction and float(feature_fraction),
        settings.get("stepSize"),
    )


@dataclass(frozen=True)
class ModelFamily:
    """A fit function with its default hyperparameters and search space.

    If `solver` is set, `fit` only builds the problem; problems with the same solver share passes over the data.
    """

    fit: Callable[..., Classifier | MarginProblem | SoftmaxProblem | TreeProblem]
    defaults: Mapping[str, Any]
    space: Mapping[str, Sequence[Any]]
    solver: Callable[[Sequence, TrainingBudget], Sequence[Classifier]] | None = None


_MARGIN_SEARCH_SPACE = {
    "penalty": (0.1, 0.2, 0.5, 1.0, 2.0, 3.0, 5.0, 10.0, 20.0, 30.0, 50.0, 100.0)
}

MODEL_FAMILIES = {
    BASELINE_FAMILY: ModelFamily(_fit_majority, {}, {}),
    "logistic": ModelFamily(
        _build_softmax_problem,
        {"regParam": 0.05, "elasticNetParam": 0.0},
        {
            "regParam": (0.003, 0.01, 0.02, 0.05, 0.1, 0.2),
            "elasticNetParam": (0.0, 0.02, 0.1),
        },
        fit_margins,
    ),
    "ridge": ModelFamily(
        partial(MarginProblem, hinge=False),
        {"penalty": 1.0},
        _MARGIN_SEARCH_SPACE,
        fit_margins,
    ),
    "svm": ModelFamily(
        partial(MarginProblem, hinge=True),
        {"penalty": 3.0},
        _MARGIN_SEARCH_SPACE,
        fit_margins,
    ),
    "bayes": ModelFamily(
        _fit_naive_bayes,
        {"smoothing": 0.1, "modelType": "multinomial"},
        {
            "smoothing": (0.01, 0.03, 0.1, 0.3, 1.0),
            "modelType": ("multinomial", "complement", "gaussian"),
        },
    ),
    "tree": ModelFamily(
        _build_tree_problem,
        {"maxDepth": 8, "minInstancesPerNode": 10},
        {"maxDepth": (4, 6, 8, 10), "minInstancesPerNode": (5, 10, 20, 50)},
        fit_trees,
    ),
    "forest": ModelFamily(
        _build_tree_problem,
        {"maxDepth": 7, "featureSubsetStrategy": "0.2", "minInstancesPerNode": 5},
        {
            "maxDepth": (6, 7, 8),
            "featureSubsetStrategy": ("0.1", "0.2", "0.3"),
            "minInstancesPerNode": (5, 10),
        },
        fit_trees,
    ),
    "boosting": ModelFamily(
        _build_tree_problem,
        {"maxDepth": 3, "stepSize": 0.3},
        {"maxDepth": (2, 3, 4), "stepSize": (0.1, 0.2, 0.3, 0.5)},
        fit_trees,
    ),
}


@dataclass(frozen=True)
class Candidate:
    """A model family with a hyperparameter configuration. Trial 0 uses the defaults."""

    family: str
    trial: int
    settings: tuple[tuple[str, Any], ...]

    @classmethod
    def original(cls, family: str) -> Candidate:
        """Return the candidate with the family's default hyperparameters."""
        return cls(family, 0, tuple(sorted(MODEL_FAMILIES[family].defaults.items())))

    @classmethod
    def search(cls, family: str, draws: int, seed: int = SEED) -> list[Candidate]:
        """Return the default and up to `draws` other distinct random search candidates (Bergstra and Bengio, 2012)."""
        default = cls.original(family)
        names = sorted(MODEL_FAMILIES[family].space)
        grid = [
            tuple(zip(names, values))
            for values in itertools.product(
                *map(MODEL_FAMILIES[family].space.get, names)
            )
        ]
        alternatives = [settings for settings in grid if settings != default.settings]
        random.Random(seed).shuffle(alternatives)
        return [
            default,
            *(
                cls(family, trial, settings)
                for trial, settings in enumerate(alternatives[:draws], 1)
            ),
        ]

    @property
    def description(self) -> str:
        """The hyperparameters as comma-separated `name=value` pairs."""
        return ", ".join(f"{name}={value}" for name, value in self.settings)


def fit_candidates(
    jobs: Sequence[tuple[Candidate, TrainingSet]],
    budget: TrainingBudget,
    parallelism: int = 1,
) -> list[Classifier]:
    """Fit each candidate on its training set, up to `parallelism` at a time.

    Training sets with fewer than two classes get a constant classifier that predicts the class priors.
    """
    models = {}
    problems_by_solver = {}
    standalone_fits = {}
    for index, (candidate, data) in enumerate(jobs):
        validate_model_size(data.width * len(data.class_sizes))
        family = MODEL_FAMILIES[candidate.family]
        settings = dict(candidate.settings)
        if np.count_nonzero(data.class_sizes) < 2:
            models[index] = _class_shares(data.class_sizes)
        elif family.solver:
            problems_by_solver.setdefault(family.solver, {})[index] = family.fit(
                data, **{**family.defaults, **settings}
            )
        else:
            standalone_fits[index] = partial(family.fit, data, budget, **settings)
    if problems_by_solver or standalone_fits:
        spark = jobs[0][1].rows.sparkSession
        n_rows = max(data.class_sizes.sum() for _, data in jobs)
        batched_fits = [
            partial(solver, list(problems.values()), budget)
            for solver, problems in problems_by_solver.items()
        ]
        results = run_concurrently(
            spark,
            [*batched_fits, *standalone_fits.values()],
            choose_parallelism(spark, n_rows, parallelism),
        )
        for problems, fitted_models in zip(problems_by_solver.values(), results):
            models.update(zip(problems, fitted_models))
        models.update(zip(standalone_fits, results[len(batched_fits) :]))
    return [models[index] for index in range(len(jobs))]
