"""Model selection for one task: compare, tune and ensemble model families on shared cross-validation folds."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsift.constants import NUM_FOLDS, SEED, TRAIN
from bidsift.errors import InputError
from bidsift.functions.sql import json_literal, aliased_columns, with_columns
from bidsift.learning.classifiers import (
    STACKED_FEATURES_COL,
    VotingClassifier,
    Classifier,
    Stack,
    with_stacked_features,
)
from bidsift.learning.encoding import BINARY_CLASSES
from bidsift.learning.evaluation import to_predictions, compute_model_metrics
from bidsift.learning.families import (
    BASELINE_FAMILY,
    MODEL_FAMILIES,
    Candidate,
    fit_candidates,
    fit_logistic,
)
from bidsift.learning.model_set import ModelSet, score_vectors
from bidsift.learning.tasks import FEATURE_COLUMNS, Task
from bidsift.learning.training_set import (
    TrainingBudget,
    TrainingSet,
    choose_num_partitions,
)
from bidsift.learning.vectors import FEATURES_COL, Vectorizer
from bidsift.operators.encoders import MAX_CLASSES
from bidsift.operators.imputation import SWEEPS
from bidsift.operators.sampling import assign_folds, assign_stratified_folds
from bidsift.session import run_concurrently
from bidsift.sources.storage import checkpoint, collect_bounded

ENSEMBLE_SIZES = (5, 2)
_STACK_PENALTY = 0.01

# The folds excluded from a model's training data.
ExcludedFolds = frozenset[int]
_NO_FOLDS: ExcludedFolds = frozenset()

# Round off floating-point summation error so that equal means tie.
_MEAN_ACCURACY_SQL = "round(avg(accuracy) OVER (PARTITION BY {}), 12)"


@dataclass(frozen=True)
class ModelSettings:
    """Configuration for the model jobs.

    Attributes:
        features: The feature columns; keyword weights are always added.
        families: The classifier families to compare.
        folds: The number of cross-validation folds.
        tuning_draws: The number of random search trials for each of the top families.
        seed: The random seed for fold assignment, sampling and permutations.
        stack_passthrough: Pass the features to the stacking meta-learner along with the base model scores.
        imputation_sweeps: Rounds of iterative imputation; with 0, missing values get the mean or the mode.
        cross_validate_ensembles: Also report per-fold scores for the ensembles, using nested cross-validation.
        budget: The stopping criteria for a single fit.
        parallelism: The maximum number of concurrent fits. Each caches its own copy of the training rows.
    """

    features: Sequence[str] = FEATURE_COLUMNS
    families: Sequence[str] = tuple(
        family for family in MODEL_FAMILIES if family != BASELINE_FAMILY
    )
    folds: int = NUM_FOLDS
    tuning_draws: int = 10
    seed: int = SEED
    stack_passthrough: bool = False
    imputation_sweeps: int = SWEEPS
    cross_validate_ensembles: bool = False
    budget: TrainingBudget = TrainingBudget()
    parallelism: int = 8


def fit_single_model(
    train_df: DataFrame,
    task: Task,
    n_terms: int,
    candidate: Candidate,
    settings: ModelSettings = ModelSettings(),
) -> ModelSet:
    """Fit a single model on all given rows of a task's model input, without cross-validation."""
    with Experiment(
        with_columns(train_df, cv_fold="0"),
        task,
        n_terms,
        replace(settings, parallelism=1),
    ) as experiment:
        return experiment.refit({candidate.family: candidate})


def fit_stack(
    train_df: DataFrame,
    task: Task,
    n_terms: int,
    members: Mapping[str, Candidate],
    settings: ModelSettings = ModelSettings(),
) -> ModelSet:
    """Fit a stacking ensemble and its members on all given rows of a task's model input, without an inner holdout."""
    folds_df = checkpoint(
        assign_stratified_folds(
            train_df, ["target"], settings.folds, seed=settings.seed
        )
    )
    with Experiment(folds_df, task, n_terms, settings) as experiment:
        return experiment.combine(members, sizes=[len(members)]).only_final()


@dataclass(frozen=True)
class _FoldSplit:
    """A vectorizer fitted on the training folds, the feature vectors of all rows, and the training subset."""

    vectorizer: Vectorizer
    vectors: DataFrame
    training: TrainingSet


class Experiment:
    """Context manager that holds the cross-validation splits for one task.

    Imputers, encoders and models are never fitted on the fold they score. Fitted models are cached and
    reused across comparison, tuning and stacking. Rows with a null `cv_fold` are the inner holdout.
    The optional `refresh` callback takes a SQL predicate and returns the rows with features refitted on the matches.
    """

    def __init__(
        self,
        folds_df: DataFrame,
        task: Task,
        n_terms: int,
        settings: ModelSettings = ModelSettings(),
        refresh: Callable[[str], DataFrame] | None = None,
    ):
        self.task, self.settings = task, settings
        self.inner_holdout = folds_df.filter("cv_fold IS NULL").drop("cv_fold")
        self._rows = folds_df.filter("cv_fold IS NOT NULL")
        self._n_terms = n_terms
        self._refresh = refresh
        self._splits: dict[ExcludedFolds, _FoldSplit] = {}
        self._fitted: dict[tuple[Candidate, ExcludedFolds], Classifier] = {}

        counts = self._rows.groupBy("cv_fold", "target").count()
        counts = collect_bounded(
            counts, MAX_CLASSES * settings.folds, "classes in all folds"
        )
        if not counts:
            raise InputError("There are no labelled rows to learn from")
        self._folds = sorted({fold for fold, _, _ in counts})
        self._classes = (
            list(BINARY_CLASSES)
            if task.is_binary
            else sorted({target for _, target, _ in counts})
        )
        self._class_sizes = np.zeros((settings.folds, len(self._classes)))
        for fold, target, n_rows in counts:
            self._class_sizes[fold, self._classes.index(target)] = n_rows
        self._max_partitions = choose_num_partitions(
            self._class_sizes.sum(), settings.parallelism
        )

    @classmethod
    def start(
        cls,
        df: DataFrame,
        task: Task,
        n_terms: int,
        settings: ModelSettings = ModelSettings(),
    ) -> Experiment:
        """Create an experiment by splitting the model input's training rows into an inner holdout and folds."""
        train_df = df.filter(f"dataset = '{TRAIN}'")
        return cls(
            checkpoint(
                assign_folds(train_df, folds=settings.folds, seed=settings.seed)
            ),
            task,
            n_terms,
            settings,
        )

    def __enter__(self) -> Experiment:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._splits.clear()
        self._fitted.clear()

    def fit_ahead(self, candidates: Iterable[Candidate]) -> None:
        """Run the candidates' cross-validation fits and final refit up front, so they share passes over the data."""
        self._fit(candidates, [*(frozenset([fold]) for fold in self._folds), _NO_FOLDS])

    def out_of_fold(
        self, candidates: Mapping[str, Candidate], excluded: ExcludedFolds = _NO_FOLDS
    ) -> DataFrame:
        """Return out-of-fold scores, with one named column per candidate."""
        folds = [fold for fold in self._folds if fold not in excluded]
        self._fit(candidates.values(), [excluded | {fold} for fold in folds])
        return self._score_folds(folds, excluded, partial(self.refit, candidates))

    def out_of_fold_ensembles(
        self, members: Mapping[str, Candidate], others: Mapping[str, Candidate]
    ) -> DataFrame:
        """Return out-of-fold scores for all candidates and the members' ensembles, using nested cross-validation."""
        self._fit(
            members.values(),
            [
                frozenset(folds)
                for n in (1, 2)
                for folds in combinations(self._folds, n)
            ],
        )
        self._fit(others.values(), [frozenset([fold]) for fold in self._folds])
        return self._score_folds(
            self._folds,
            _NO_FOLDS,
            partial(self.combine, members, others, ENSEMBLE_SIZES),
        )

    def refit(
        self, candidates: Mapping[str, Candidate], excluded: ExcludedFolds = _NO_FOLDS
    ) -> ModelSet:
        """Fit the candidates on all folds not in `excluded`. The first candidate is the final model."""
        self._fit(candidates.values(), [excluded])
        models = {
            name: self._fitted[candidate, excluded]
            for name, candidate in candidates.items()
        }
        split = self._splits[excluded]
        return ModelSet(
            split.vectorizer,
            models,
            next(iter(models)),
            candidates,
            int(split.training.class_sizes.sum()),
        )

    def compare(self, families: Sequence[str]) -> DataFrame:
        """Return the leaderboard: each family's metrics per fold, its `mean_accuracy` and its `position`."""
        candidates = {
            family: Candidate.original(family)
            for family in (*families, BASELINE_FAMILY)
        }
        metrics = compute_model_metrics(
            checkpoint(self.out_of_fold(candidates)),
            candidates,
            ["cv_fold"],
            self.task.is_binary,
        )
        means = with_columns(metrics, mean_accuracy=_MEAN_ACCURACY_SQL.format("model"))
        return with_columns(
            means, position="dense_rank() OVER (ORDER BY mean_accuracy DESC, model)"
        )

    def tune(self, families: Sequence[str], draws: int) -> DataFrame:
        """Return each trial's accuracy per fold. `chosen` flags each family's best trial; ties go to the earliest."""
        candidates = {
            f"{c.family}_{c.trial}": c
            for family in families
            for c in self._trials(family, draws)
        }
        accuracies = (
            to_predictions(self.out_of_fold(candidates), candidates, ["cv_fold"])
            .groupBy("model", "cv_fold")
            .agg(
                *aliased_columns(
                    n_rows="count(*)",
                    accuracy="count_if(actual = predicted) / count(*)",
                )
            )
        )
        details = json_literal(
            {
                name: {"trial": c.trial, "model": c.family, "settings": c.description}
                for name, c in candidates.items()
            },
            "map<string, struct<trial: int, model: string, settings: string>>",
        )
        trials = accuracies.withColumn(
            "details", F.element_at(details, F.col("model"))
        ).select(
            "details.trial",
            "cv_fold",
            "details.model",
            "details.settings",
            "n_rows",
            "accuracy",
        )
        best_trial_expr = (
            "first(trial) OVER (PARTITION BY model ORDER BY mean_accuracy DESC, trial)"
        )
        means = with_columns(
            trials, mean_accuracy=_MEAN_ACCURACY_SQL.format("model, trial")
        )
        return with_columns(means, chosen=f"trial = {best_trial_expr}")

    def chosen(self, trials: DataFrame) -> dict[str, Candidate]:
        """Return each family's best candidate from the output of `tune`, in descending order of accuracy."""
        rows = (
            trials.filter("chosen")
            .select("model", "trial", "mean_accuracy")
            .distinct()
            .collect()
        )
        ranked = sorted(rows, key=lambda row: (-row.mean_accuracy, row.model))
        return {
            row.model: self._trials(row.model, row.trial)[row.trial] for row in ranked
        }

    def combine(
        self,
        members: Mapping[str, Candidate],
        others: Mapping[str, Candidate] | None = None,
        sizes: Sequence[int] = ENSEMBLE_SIZES,
        excluded: ExcludedFolds = _NO_FOLDS,
    ) -> ModelSet:
        """Refit the ranked members and other candidates, and ensemble the top n members as `blend<n>` and `stack<n>`.

        The largest stacking ensemble is the final model. Meta-learners train on out-of-fold scores to
        avoid leakage from the members' training rows.
        """

        def compute_oof_scores() -> DataFrame:
            return checkpoint(self.out_of_fold(members, excluded)).coalesce(
                self._max_partitions
            )

        model_set, scores = self._run(
            [
                partial(self.refit, {**(others or {}), **members}, excluded),
                compute_oof_scores,
            ]
        )
        split = self._splits[excluded]
        n_classes = len(self._classes)
        if self.settings.stack_passthrough:
            scores = scores.join(split.vectors.select("id", FEATURES_COL), "id")

        def fit_stacker(names: list[str]) -> Stack:
            n_features = (
                split.vectorizer.width + len(names) * n_classes
                if self.settings.stack_passthrough
                else None
            )
            data = replace(
                split.training, rows=with_stacked_features(scores, names, n_features)
            )
            return Stack(
                names,
                n_features,
                fit_logistic(
                    data,
                    self.settings.budget,
                    STACKED_FEATURES_COL,
                    regParam=_STACK_PENALTY,
                ),
            )

        models = dict(model_set.models)
        names_by_size = {size: list(members)[:size] for size in sizes}
        for size, names in names_by_size.items():
            models[f"blend{size}"] = VotingClassifier(
                names, n_classes, hard=any(models[name].gives_margins for name in names)
            )
        stackers = self._run(
            [partial(fit_stacker, names) for names in names_by_size.values()]
        )
        models.update(
            (f"stack{size}", model) for size, model in zip(names_by_size, stackers)
        )
        return replace(model_set, models=models, final=f"stack{max(sizes)}")

    def _trials(self, family: str, draws: int) -> list[Candidate]:
        return Candidate.search(family, draws, self.settings.seed)

    def _score_folds(
        self,
        folds: Sequence[int],
        excluded: ExcludedFolds,
        fit: Callable[[ExcludedFolds], ModelSet],
    ) -> DataFrame:
        def score_fold(fold: int) -> DataFrame:
            models = fit(excluded | {fold}).models
            vectors = self._splits[excluded | {fold}].vectors.filter(
                f"cv_fold = {fold}"
            )
            return score_vectors(vectors, models).select(
                "id", "cv_fold", "label", *models
            )

        return reduce(
            DataFrame.unionByName,
            self._run([partial(score_fold, fold) for fold in folds]),
        )

    def _split(self, excluded: ExcludedFolds) -> _FoldSplit:
        """Vectorize and checkpoint the rows, so fits can reload their caches after executor loss without recomputing."""
        train_folds = [fold for fold in self._folds if fold not in excluded]
        train_filter = (
            f"cv_fold IN ({', '.join(map(str, train_folds))})"
            if train_folds
            else "false"
        )
        df = self._refresh(train_filter) if self._refresh else self._rows
        settings = self.settings
        vectorizer = Vectorizer.fit(
            df.filter(train_filter),
            settings.features,
            self._n_terms,
            self._classes,
            settings.imputation_sweeps,
        )
        vectors = checkpoint(
            vectorizer.transform(vectorizer.with_label(df), ["id", "cv_fold", "label"])
        )
        vectors = vectors.coalesce(self._max_partitions)
        train_df = vectors.filter(train_filter).select("id", "label", FEATURES_COL)
        return _FoldSplit(
            vectorizer,
            vectors,
            TrainingSet(
                train_df, self._class_sizes[train_folds].sum(axis=0), vectorizer.width
            ),
        )

    def _fit(
        self, candidates: Iterable[Candidate], exclusions: Sequence[ExcludedFolds]
    ) -> None:
        uncached = [excluded for excluded in exclusions if excluded not in self._splits]
        self._splits.update(
            zip(
                uncached,
                self._run([partial(self._split, excluded) for excluded in uncached]),
            )
        )
        distinct = dict.fromkeys(candidates)
        unfitted = [
            (c, excluded)
            for excluded in exclusions
            for c in distinct
            if (c, excluded) not in self._fitted
        ]
        jobs = [
            (candidate, self._splits[excluded].training)
            for candidate, excluded in unfitted
        ]
        self._fitted.update(
            zip(
                unfitted,
                fit_candidates(jobs, self.settings.budget, self.settings.parallelism),
            )
        )

    def _run(self, jobs: Sequence) -> list:
        return run_concurrently(
            self._rows.sparkSession, jobs, self.settings.parallelism
        )


def select_top_families(
    leaderboard: DataFrame, n: int = max(ENSEMBLE_SIZES)
) -> list[str]:
    """Return the top n families on a leaderboard, excluding the baseline."""
    ranking = sorted(leaderboard.select("position", "model").distinct().collect())
    return [model for _, model in ranking if model != BASELINE_FAMILY][:n]
