"""Two small, interpretable logistic regression models for the professional flag, each fitted to convergence.

Both minimise the summed log loss plus half the sum of squared coefficients, with an unregularized intercept
and unscaled features. Scoring uses plain SQL, without MLlib.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsift.functions.sql import double, aliased_columns, with_columns
from bidsift.learning.training_set import validate_model_size, choose_num_partitions
from bidsift.learning.vectors import sparse_vector
from bidsift.operators.keywords import Vocabulary, join_by_text_key, aggregate_by_text
from bidsift.operators.lookup import Lookup, attach
from bidsift.session import run_concurrently
from bidsift.sources.storage import checkpoint, read_json, write_json

_SOLVER_PARAMS = {"standardization": False, "tol": 1e-8, "maxIter": 1_000}


def _build_preconditioner_row(spark: SparkSession, n_features: int) -> DataFrame:
    """Return a row that adds 10 to every feature's sum of squares, with a weight too small to affect the optimum.

    MLlib's solver always divides features by their standard deviation. For a rare term this is tiny, which
    inflates its penalty so much that convergence takes hundreds of passes. With this floor it takes about 40.
    """
    features = array_to_vector(F.expr(f"array_repeat(1e10D, {n_features})")).alias(
        "features"
    )
    return spark.range(1, numPartitions=1).select(
        features, *aliased_columns(label="0", weight="1e-19D")
    )


def _fit_coefficients(
    rows: DataFrame, n_features: int
) -> tuple[np.ndarray, float | None]:
    """Return the coefficients and intercept for rows with `features`, `label` and `weight`.

    The intercept is infinite if only one class is present, and None if the input is empty.
    """
    train_df = checkpoint(rows)
    n_rows, total_weight, positive_weight = train_df.selectExpr(
        "count(*)", "sum(weight)", "sum(weight * label)"
    ).first()
    if not n_rows:
        return np.zeros(n_features), None
    if positive_weight in (0, total_weight):
        return np.zeros(n_features), math.inf if positive_weight else -math.inf
    estimator = LogisticRegression(
        weightCol="weight", regParam=1 / total_weight, **_SOLVER_PARAMS
    )
    preconditioned_df = train_df.unionByName(
        _build_preconditioner_row(rows.sparkSession, n_features)
    )
    model = estimator.fit(preconditioned_df.coalesce(choose_num_partitions(n_rows)))
    return model.coefficients.toArray(), model.intercept


def _sigmoid_expr(margin: str) -> str:
    return f"1 / (1 + exp(-({margin})))"


@dataclass(frozen=True)
class KeywordModel:
    """Logistic regression on TF-IDF weights. The vocabulary table holds each term's `coefficient`."""

    vocabulary: Vocabulary
    intercept: float | None

    @classmethod
    def fit(cls, rows: DataFrame) -> KeywordModel:
        """Fit on requests with `keywords` and `is_h`. Requests are deduplicated and weighted by their count."""
        texts = checkpoint(
            aggregate_by_text(
                rows, n_requests="count(*)", n_positive="count_if(is_h = 1)"
            )
        )
        vocabulary = Vocabulary.fit_texts(texts, "term_rank")
        n_features = max(vocabulary.n_terms, 1)
        validate_model_size(n_features)

        empty_texts = texts.filter("size(tokens) = 0")
        tfidf_df = vocabulary.weigh_texts(texts, ["term_rank"]).unionByName(
            empty_texts, allowMissingColumns=True
        )
        examples = tfidf_df.selectExpr(
            "coalesce(terms, array()) AS terms",
            "stack(2, 1, n_positive, 0, n_requests - n_positive) AS (label, weight)",
        )
        features = sparse_vector("terms.term_rank", "terms.weight", n_features)
        coefficients, intercept = _fit_coefficients(
            examples.filter("weight > 0").select(features, "label", "weight"),
            n_features,
        )

        coefficients_by_rank = pa.table(
            {"term_rank": np.arange(n_features), "coefficient": coefficients}
        )
        coefficient_lookup = Lookup.measure(
            rows.sparkSession.createDataFrame(coefficients_by_rank), "term_rank"
        )
        table = attach(vocabulary.table, coefficient_lookup, spread_by="term")
        return cls(
            Vocabulary(table, vocabulary.n_terms, vocabulary.size_bytes), intercept
        )

    @property
    def has_two_classes(self) -> bool:
        """Whether the training data contained both classes."""
        return self.intercept is not None and math.isfinite(self.intercept)

    def score(self, requests: DataFrame) -> DataFrame:
        """Add `p_hcp`. Requests with no in-vocabulary terms are scored from the intercept alone."""
        tfidf_df = self.vocabulary.weigh_texts(
            aggregate_by_text(requests), ["coefficient"]
        )
        margin_expr = (
            "aggregate(terms, 0D, (total, t) -> total + t.weight * t.coefficient)"
        )
        margin_lookup = Lookup.stage(
            tfidf_df.select("text_key", *aliased_columns(margin=margin_expr)),
            "text_key",
        )
        p_hcp = _sigmoid_expr(f"{double(self.intercept)} + coalesce(margin, 0D)")
        return with_columns(
            join_by_text_key(requests, margin_lookup), p_hcp=p_hcp
        ).drop("margin")

    def save(self, path: str) -> KeywordModel:
        """Save the vocabulary, coefficients and intercept, and return the saved model."""
        saved_vocabulary = self.vocabulary.save(path)
        write_json(
            saved_vocabulary.table.sparkSession,
            f"{path}/intercept.json",
            self.intercept,
        )
        return KeywordModel(saved_vocabulary, self.intercept)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KeywordModel:
        """Load a model written by `save`."""
        return cls(
            Vocabulary.load(spark, path), read_json(spark, f"{path}/intercept.json")
        )


def _member_score_expr(index: int) -> str:
    return f"coalesce(probabilities[{index}], margins[{index}])"


def _member_feature_exprs(fill_values: Sequence[float]) -> list[str]:
    return [
        f"coalesce({_member_score_expr(index)}, {double(value)})"
        for index, value in enumerate(fill_values)
    ]


@dataclass(frozen=True)
class LoggedScoreStacker:
    """A stacking model on logged scores. Uses each member's probability, falling back to margin, then `fill_values`."""

    members: Sequence[str]
    fill_values: Sequence[float]
    coefficients: Sequence[float]
    intercept: float | None

    @classmethod
    def fit_each(
        cls, train_df: DataFrame, members: Sequence[str], sizes: Mapping[str, int]
    ) -> dict[str, LoggedScoreStacker]:
        """Fit a stacker of the first n members for each n in `sizes`, on `pivot_member_scores` rows with a 0/1 `label`."""
        mean_exprs = [
            f"coalesce(avg({_member_score_expr(index)}), 0D)"
            for index in range(len(members))
        ]
        fill_values = list(train_df.selectExpr(*mean_exprs).first()) if members else []

        def fit_stacker(n_members: int) -> LoggedScoreStacker:
            member_fill_values = fill_values[:n_members]
            features = F.expr(
                f"CAST(array({', '.join(_member_feature_exprs(member_fill_values))}) AS ARRAY<DOUBLE>)"
            )
            rows = train_df.select(
                array_to_vector(features).alias("features"),
                "label",
                *aliased_columns(weight="1D"),
            )
            coefficients, intercept = _fit_coefficients(rows, len(member_fill_values))
            return cls(
                members[:n_members],
                member_fill_values,
                coefficients.tolist(),
                intercept,
            )

        stackers = run_concurrently(
            train_df.sparkSession,
            [partial(fit_stacker, size) for size in sizes.values()],
        )
        return dict(zip(sizes, stackers))

    @property
    def p_hcp(self) -> str:
        """The predicted probability, as a SQL expression over a `pivot_member_scores` row."""
        terms = [
            f"{double(w)} * {x}"
            for w, x in zip(self.coefficients, _member_feature_exprs(self.fill_values))
        ]
        return _sigmoid_expr(" + ".join([double(self.intercept), *terms]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file."""
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LoggedScoreStacker:
        """Load a model written by `save`."""
        return cls(**read_json(spark, path))
