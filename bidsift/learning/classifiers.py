"""Fitted classifiers with a common interface: each adds an array column with one score per class."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import classification
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsift.functions.sql import arg_max, double, json_literal, with_columns
from bidsift.learning.vectors import FEATURES_COL, sparse_vector, vector_entries
from bidsift.operators.batches import matrix_to_list_array
from bidsift.sources.storage import read_json, write_json

# The only output column that fitted MLlib models are configured to write.
MLLIB_OUTPUT_COL = "_mllib_output"
STACKED_FEATURES_COL = "_stacked"

_MAX_DENSE_BLOCK_SIZE = 2**18


class Classifier(ABC):
    """Base class for fitted models. Scores are probabilities, or signed margins if `gives_margins` is true."""

    _kinds: ClassVar[dict[str, type[Classifier]]] = {}

    def __init_subclass__(cls) -> None:
        Classifier._kinds[cls.__name__] = cls

    @property
    def gives_margins(self) -> bool:
        """Whether the scores are raw margins rather than probabilities."""
        return False

    @property
    @abstractmethod
    def inputs(self) -> Sequence[str]:
        """The input column names: feature vectors, or score columns named after the models that produce them."""

    @abstractmethod
    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the per-class scores as `output_col`."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory, overwriting any existing model."""
        write_json(
            spark,
            f"{path}/model.json",
            {"kind": type(self).__name__, "fields": self._store(spark, path)},
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> Classifier:
        """Load a model of any subclass written by `save`."""
        metadata = read_json(spark, f"{path}/model.json")
        return Classifier._kinds[metadata["kind"]]._restore(
            spark, path, metadata["fields"]
        )

    def _store(self, spark: SparkSession, path: str) -> dict:
        return asdict(self)

    @classmethod
    def _restore(cls, spark: SparkSession, path: str, fields: dict) -> Classifier:
        return cls(**fields)


@dataclass(frozen=True)
class Constant(Classifier):
    """Classifier that assigns the same scores to every row."""

    scores: Sequence[float]

    @property
    def inputs(self) -> Sequence[str]:
        return []

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, json_literal(self.scores, "array<double>"))


def _sparse_dot(
    weights: np.ndarray, offsets: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the dot product of each sparse row with each class's weights. Rounding is independent of other rows."""
    products = np.zeros((len(offsets) - 1, len(weights)))
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    indices = indices.astype(np.intp)
    row_starts = offsets[non_empty_rows]
    for label, class_weights in enumerate(weights):
        products[non_empty_rows, label] = np.add.reduceat(
            class_weights.take(indices) * values, row_starts
        )
    return products


@dataclass(frozen=True, eq=False)
class LinearClassifier(Classifier):
    """Linear model that outputs one margin per class."""

    weights: np.ndarray
    intercepts: np.ndarray

    @property
    def gives_margins(self) -> bool:
        return True

    @property
    def inputs(self) -> Sequence[str]:
        return [FEATURES_COL]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        broadcast_params = df.sparkSession.sparkContext.broadcast(
            (self.weights, self.intercepts)
        )

        @F.arrow_udf("array<double>")
        def linear_scores(vectors: pa.Array) -> pa.Array:
            weights, intercepts = broadcast_params.value
            return matrix_to_list_array(
                _sparse_dot(weights, *vector_entries(vectors)) + intercepts
            )

        return df.withColumn(output_col, linear_scores(F.unwrap_udt(FEATURES_COL)))

    def _store(self, spark: SparkSession, path: str) -> dict:
        return {
            "weights": self.weights.tolist(),
            "intercepts": self.intercepts.tolist(),
        }

    @classmethod
    def _restore(cls, spark: SparkSession, path: str, fields: dict) -> Classifier:
        return cls(np.array(fields["weights"]), np.array(fields["intercepts"]))


def _softmax_probabilities(
    logits: np.ndarray, labels: np.ndarray, n_classes: int
) -> pa.Array:
    """Apply softmax to the logits of the classes in `labels`. All other classes get probability 0."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    scores = np.zeros((len(logits), n_classes))
    scores[:, labels] = exp_logits / exp_logits.sum(axis=1, keepdims=True)
    return matrix_to_list_array(scores)


def _serialize_fields(model: Classifier) -> dict:
    return {name: np.asarray(value).tolist() for name, value in vars(model).items()}


def _deserialize_fields(fields: dict) -> dict:
    return {
        name: np.array(value) if isinstance(value, list) else value
        for name, value in fields.items()
    }


@dataclass(frozen=True, eq=False)
class Softmax(Classifier):
    """Linear softmax model over the classes in `labels`. All other classes get probability 0."""

    weights: np.ndarray
    intercepts: np.ndarray
    labels: np.ndarray
    n_classes: int

    @classmethod
    def of_bayes(cls, fitted: Mllib) -> Softmax:
        """Convert an MLlib multinomial or complement naive Bayes model. The complement variant uses no priors."""
        weights = np.ascontiguousarray(fitted.model.theta.toArray())
        priors = fitted.model.pi.toArray()
        intercepts = (
            np.zeros_like(priors)
            if fitted.model.getModelType() == "complement"
            else priors
        )
        return cls(weights, intercepts, np.array(fitted.labels), fitted.n_classes)

    @property
    def inputs(self) -> Sequence[str]:
        return [FEATURES_COL]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        broadcast_weights = df.sparkSession.sparkContext.broadcast(self.weights)
        intercepts = self.intercepts
        labels = self.labels
        n_classes = self.n_classes

        @F.arrow_udf("array<double>")
        def softmax_scores(vectors: pa.Array) -> pa.Array:
            return _softmax_probabilities(
                _sparse_dot(broadcast_weights.value, *vector_entries(vectors))
                + intercepts,
                labels,
                n_classes,
            )

        return df.withColumn(output_col, softmax_scores(F.unwrap_udt(FEATURES_COL)))

    def _store(self, spark: SparkSession, path: str) -> dict:
        return _serialize_fields(self)

    @classmethod
    def _restore(cls, spark: SparkSession, path: str, fields: dict) -> Classifier:
        return cls(**_deserialize_fields(fields))


@dataclass(frozen=True, eq=False)
class Gaussian(Classifier):
    """Gaussian naive Bayes, stored as per-class log-likelihoods at the zero vector plus linear and quadratic terms."""

    at_zero: np.ndarray
    of_values: np.ndarray
    of_squares: np.ndarray
    labels: np.ndarray
    n_classes: int

    @classmethod
    def of(cls, fitted: Mllib) -> Gaussian:
        """Convert an MLlib model for sparse scoring, since MLlib iterates over every feature of every row."""
        means = fitted.model.theta.toArray()
        variances = fitted.model.sigma.toArray()
        intercepts = (
            fitted.model.pi.toArray()
            - (np.log(variances) + means**2 / variances).sum(axis=1) / 2
        )
        return cls(
            intercepts,
            means / variances,
            -0.5 / variances,
            np.array(fitted.labels),
            fitted.n_classes,
        )

    @property
    def inputs(self) -> Sequence[str]:
        return [FEATURES_COL]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        broadcast_weights = df.sparkSession.sparkContext.broadcast(
            (self.of_values, self.of_squares)
        )
        intercepts = self.at_zero
        labels = self.labels
        n_classes = self.n_classes

        @F.arrow_udf("array<double>")
        def gaussian_scores(vectors: pa.Array) -> pa.Array:
            (linear_weights, quadratic_weights), (*index_arrays, values) = (
                broadcast_weights.value,
                vector_entries(vectors),
            )
            logits = (
                intercepts
                + _sparse_dot(linear_weights, *index_arrays, values)
                + _sparse_dot(quadratic_weights, *index_arrays, values**2)
            )
            return _softmax_probabilities(logits, labels, n_classes)

        return df.withColumn(output_col, gaussian_scores(F.unwrap_udt(FEATURES_COL)))

    def _store(self, spark: SparkSession, path: str) -> dict:
        return _serialize_fields(self)

    @classmethod
    def _restore(cls, spark: SparkSession, path: str, fields: dict) -> Classifier:
        return cls(**_deserialize_fields(fields))


class Nodes(NamedTuple):
    """Flat node arrays for several trees. A row goes to the right child (left + 1) if its feature exceeds the threshold.

    A leaf is its own left child and has a threshold that no value exceeds.
    """

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    lefts: np.ndarray
    depth: int


def split_features_by_sign(
    indices: np.ndarray, values: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return feature indices and magnitudes. Negative values map to a separate feature, so zeros always go left."""
    limits = np.finfo(np.float32)
    return np.where(values < 0, indices + n_features, indices), np.abs(values).clip(
        limits.tiny, limits.max
    ).astype(np.float32)


def find_leaves(
    nodes: Nodes, offsets: np.ndarray, features: np.ndarray, magnitudes: np.ndarray
) -> np.ndarray:
    """Return each sparse row's leaf index per tree. Only split features are densified, one batch of rows at a time."""
    n_rows = len(offsets) - 1
    leaf_ids = np.repeat(nodes.roots[:, None], n_rows, axis=1)
    if not nodes.depth:
        return leaf_ids
    used_features, node_to_column = np.unique(nodes.features, return_inverse=True)
    feature_to_column = np.full(used_features[-1] + 2, len(used_features))
    n_columns = len(used_features) + 1
    feature_to_column[used_features] = np.arange(len(used_features))
    batch_size = 1 + _MAX_DENSE_BLOCK_SIZE // (n_columns + 8 * len(nodes.roots))
    for start in range(0, n_rows, batch_size):
        batch_offsets = offsets[start : start + batch_size + 1]
        batch_slice = slice(batch_offsets[0], batch_offsets[-1])
        row_starts = np.arange(len(batch_offsets) - 1) * n_columns
        block = np.zeros(len(row_starts) * n_columns, magnitudes.dtype)
        block[
            np.repeat(row_starts, np.diff(batch_offsets))
            + feature_to_column.take(features[batch_slice], mode="clip")
        ] = magnitudes[batch_slice]
        node_ids = nodes.roots[:, None]
        for _ in range(nodes.depth):
            node_ids = nodes.lefts.take(node_ids) + (
                block.take(row_starts + node_to_column.take(node_ids))
                > nodes.thresholds.take(node_ids)
            )
        leaf_ids[:, start : start + batch_size] = node_ids
    return leaf_ids


@dataclass(frozen=True, eq=False)
class Trees(Classifier):
    """Tree ensemble whose leaf `values` sum to probabilities, or to half the log-odds of the two classes in `sides`."""

    nodes: Nodes
    values: np.ndarray
    gains: np.ndarray
    width: int
    n_classes: int
    sides: Sequence[int]

    @property
    def inputs(self) -> Sequence[str]:
        return [FEATURES_COL]

    @property
    def importances(self) -> np.ndarray:
        """Feature importances, computed as each feature's fraction of the total impurity decrease."""
        return np.bincount(self.nodes.features % self.width, self.gains, self.width) / (
            self.gains.sum() or 1
        )

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        broadcast_trees = df.sparkSession.sparkContext.broadcast(
            (tuple(self.nodes), self.values)
        )
        n_features = self.width
        n_classes = self.n_classes
        binary_labels = list(self.sides)

        @F.arrow_udf("array<double>")
        def tree_scores(vectors: pa.Array) -> pa.Array:
            (nodes, leaf_values), (offsets, indices, values) = (
                broadcast_trees.value,
                vector_entries(vectors),
            )
            leaf_ids = find_leaves(
                Nodes(*nodes),
                offsets,
                *split_features_by_sign(indices, values, n_features),
            )
            sums = sum(
                leaf_values.take(tree_leaf_ids, axis=0) for tree_leaf_ids in leaf_ids
            )
            if not binary_labels:
                return matrix_to_list_array(sums.clip(max=1))
            scores = np.zeros((len(vectors), n_classes))
            scores[:, binary_labels] = (1 + np.tanh(sums) * [-1, 1]) / 2
            return matrix_to_list_array(scores)

        return df.withColumn(output_col, tree_scores(F.unwrap_udt(FEATURES_COL)))

    def _store(self, spark: SparkSession, path: str) -> dict:
        nodes = [np.asarray(field).tolist() for field in self.nodes]
        return vars(self) | {
            "nodes": nodes,
            "values": self.values.tolist(),
            "gains": self.gains.tolist(),
        }

    @classmethod
    def _restore(cls, spark: SparkSession, path: str, fields: dict) -> Classifier:
        *node_arrays, depth = fields["nodes"]
        arrays = {name: np.array(fields[name]) for name in ("values", "gains")}
        return cls(
            **fields | arrays | {"nodes": Nodes(*map(np.array, node_arrays), depth)}
        )


@dataclass(frozen=True)
class Mllib(Classifier):
    """Wrapper for an MLlib model fitted on the subset `labels` of `n_classes` classes. All other classes score 0."""

    model: classification.ClassificationModel
    labels: Sequence[int]
    n_classes: int

    @property
    def gives_margins(self) -> bool:
        return not self.model.hasParam("probabilityCol")

    @property
    def inputs(self) -> Sequence[str]:
        return [self.model.getFeaturesCol()]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        scored_df = (
            self.model.transform(df)
            .withColumn(output_col, vector_to_array(MLLIB_OUTPUT_COL))
            .drop(MLLIB_OUTPUT_COL)
        )
        if len(self.labels) == self.n_classes:
            return scored_df
        score_by_label = {
            label: f"{output_col}[{index}]" for index, label in enumerate(self.labels)
        }
        padded_scores = ", ".join(
            score_by_label.get(label, "0D") for label in range(self.n_classes)
        )
        return with_columns(scored_df, **{output_col: f"array({padded_scores})"})

    def _store(self, spark: SparkSession, path: str) -> dict:
        self.model.write().session(spark).overwrite().save(f"{path}/mllib")
        return {
            "type": type(self.model).__name__,
            "labels": self.labels,
            "n_classes": self.n_classes,
        }

    @classmethod
    def _restore(cls, spark: SparkSession, path: str, fields: dict) -> Classifier:
        model = (
            getattr(classification, fields["type"])
            .read()
            .session(spark)
            .load(f"{path}/mllib")
        )
        return cls(model, fields["labels"], fields["n_classes"])


@dataclass(frozen=True)
class WeightedEnsemble(Classifier):
    """Weighted average of model probabilities, with weights (`shares`) summing to 1. Legacy boosted models use this."""

    models: Sequence[Classifier]
    shares: Sequence[float]

    @property
    def inputs(self) -> Sequence[str]:
        return sorted({column for model in self.models for column in model.inputs})

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        score_cols = [f"{output_col}_part_{index}" for index in range(len(self.models))]
        for score_col, model in zip(score_cols, self.models):
            df = model.score(df, score_col)
        weighted_sum = " + ".join(
            f"{double(weight)} * scores.{score_col}"
            for score_col, weight in zip(score_cols, self.shares)
        )
        weighted_scores = (
            f"transform(arrays_zip({', '.join(score_cols)}), scores -> {weighted_sum})"
        )
        return with_columns(df, **{output_col: weighted_scores}).drop(*score_cols)

    def _store(self, spark: SparkSession, path: str) -> dict:
        for index, model in enumerate(self.models):
            model.save(spark, f"{path}/member_{index}")
        return {"shares": self.shares}

    @classmethod
    def _restore(cls, spark: SparkSession, path: str, fields: dict) -> Classifier:
        weights = fields["shares"]
        return cls(
            [
                Classifier.load(spark, f"{path}/member_{index}")
                for index in range(len(weights))
            ],
            weights,
        )


@dataclass(frozen=True)
class VotingClassifier(Classifier):
    """Unweighted voting ensemble. Scores are mean member probabilities, or per-class vote fractions if `hard`."""

    members: Sequence[str]
    n_classes: int
    hard: bool

    @property
    def inputs(self) -> Sequence[str]:
        return self.members

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        vote_exprs = {f"_{member}_vote": arg_max(member) for member in self.members}

        def class_score_expr(label: int) -> str:
            if self.hard:
                terms = [f"if({vote_col} = {label}, 1D, 0D)" for vote_col in vote_exprs]
            else:
                terms = [f"{member}[{label}]" for member in self.members]
            return f"({' + '.join(terms)}) / {len(terms)}"

        class_scores = ", ".join(
            class_score_expr(label) for label in range(self.n_classes)
        )
        return with_columns(
            with_columns(df, **vote_exprs), **{output_col: f"array({class_scores})"}
        ).drop(*vote_exprs)


def with_stacked_features(
    df: DataFrame, members: Sequence[str], passthrough_size: int | None
) -> DataFrame:
    """Add the meta-model's input: member scores, preceded by the features if `passthrough_size` (total size) is set."""
    scores = f"concat({', '.join(members)})"
    if passthrough_size is None:
        return df.withColumn(STACKED_FEATURES_COL, array_to_vector(F.expr(scores)))
    indices = (
        f"concat(_entries.indices, sequence(_entries.size, {passthrough_size - 1}))"
    )
    vector = sparse_vector(
        indices, f"concat(_entries.values, {scores})", passthrough_size
    )
    return (
        df.withColumn("_entries", F.unwrap_udt(FEATURES_COL))
        .withColumn(STACKED_FEATURES_COL, vector)
        .drop("_entries")
    )


@dataclass(frozen=True)
class Stack(Classifier):
    """Stacking ensemble that applies a meta-model (`top`) to the members' scores (Wolpert, 1992)."""

    members: Sequence[str]
    passthrough_size: int | None
    top: Classifier

    @property
    def inputs(self) -> Sequence[str]:
        return [*self.members, FEATURES_COL] if self.passthrough_size else self.members

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        return self.top.score(
            with_stacked_features(df, self.members, self.passthrough_size), output_col
        ).drop(STACKED_FEATURES_COL)

    def _store(self, spark: SparkSession, path: str) -> dict:
        self.top.save(spark, f"{path}/top")
        return {"members": self.members, "passthrough_size": self.passthrough_size}

    @classmethod
    def _restore(cls, spark: SparkSession, path: str, fields: dict) -> Classifier:
        return cls(**fields, top=Classifier.load(spark, f"{path}/top"))
