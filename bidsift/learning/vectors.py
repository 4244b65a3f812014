"""Build sparse MLlib feature vectors from model input."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsift.errors import InputError
from bidsift.functions.sql import (
    add_codegen_barrier,
    double,
    aliased_columns,
    with_columns,
)
from bidsift.learning.encoding import (
    FeatureEncoder,
    FeatureSlotSources,
    compute_category_stats,
    label_index,
)
from bidsift.operators.category_imputation import CategoryImputer
from bidsift.operators.imputation import SWEEPS, RegressionImputer
from bidsift.session import run_concurrently
from bidsift.sources.storage import read_json, write_json

FEATURES_COL = "features"


def sparse_vector(
    indices_expr: str, values_expr: str, size: int, index_base: int = 0
) -> Column:
    """Build a sparse vector column from SQL expressions for index and value arrays of equal length.

    Indices start at `index_base`. Null and zero entries are dropped, and values with the same index are
    summed. This uses an Arrow UDF because Spark SQL cannot construct a sparse vector.
    """

    @F.arrow_udf(VectorUDT())
    def to_vectors(index_lists: pa.Array, value_lists: pa.Array) -> pa.Array:
        n_rows = len(index_lists)
        row_ids = np.repeat(np.arange(n_rows), index_lists.value_lengths())
        indices = (
            index_lists.flatten().fill_null(index_base - 1).to_numpy() - index_base
        )
        values = value_lists.flatten().fill_null(0).to_numpy()
        return _assemble_vectors(n_rows, size, row_ids, indices, values)

    return to_vectors(
        F.expr(indices_expr).cast("array<long>"),
        F.expr(values_expr).cast("array<double>"),
    ).alias(FEATURES_COL)


def _assemble_vectors(
    n_rows: int, size: int, row_ids: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> pa.Array:
    valid = np.flatnonzero((indices >= 0) & (values != 0))
    flat_indices = (row_ids * size + indices).take(valid)
    # The entries arrive in long sorted runs, so a stable sort only has to merge them.
    order = np.argsort(flat_indices, kind="stable")
    flat_indices = flat_indices.take(order)
    values = values.take(valid.take(order))
    is_first = np.diff(flat_indices, prepend=-1) > 0
    if not is_first.all():
        flat_indices = flat_indices[is_first]
        values = np.bincount(is_first.cumsum() - 1, values)
    offsets = np.searchsorted(flat_indices, np.arange(n_rows + 1) * size).astype(
        np.int32
    )
    fields = {
        "type": np.zeros(n_rows, np.int8),
        "size": np.full(n_rows, size, np.int32),
        "indices": pa.ListArray.from_arrays(
            offsets, (flat_indices % size).astype(np.int32)
        ),
        "values": pa.ListArray.from_arrays(offsets, values),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _build_feature_vector(
    sources: FeatureSlotSources,
    ranks_col: str,
    weights_col: str,
    term_offset: int,
    size: int,
) -> Column:
    """Assemble features and terms into a vector. Categories use a hash lookup, since SQL map lookups are linear."""
    numeric_indices = np.array(list(sources.numbers), int)
    level_lookups = [
        (list(index_by_level), np.array([*index_by_level.values(), -1]))
        for index_by_level in sources.level_slots.values()
    ]

    @F.arrow_udf(VectorUDT())
    def to_vectors(
        numeric_lists: pa.Array,
        level_lists: pa.Array,
        rank_lists: pa.Array,
        weight_lists: pa.Array,
    ) -> pa.Array:
        n_rows = len(numeric_lists)
        n_numeric = len(numeric_indices)
        levels = level_lists.flatten()
        indices, values = np.empty(
            (n_rows, n_numeric + len(level_lookups)), int
        ), np.ones((n_rows, n_numeric + len(level_lookups)))
        indices[:, :n_numeric] = numeric_indices
        values[:, :n_numeric] = (
            numeric_lists.flatten().fill_null(0).to_numpy().reshape(n_rows, n_numeric)
        )
        for i, (level_names, level_indices) in enumerate(level_lookups):
            positions = pc.index_in(
                levels.take(np.arange(i, len(levels), len(level_lookups))),
                pa.array(level_names, levels.type),
            )
            indices[:, n_numeric + i] = level_indices[
                positions.fill_null(-1).to_numpy()
            ]

        row_ids = np.append(
            *(
                np.repeat(np.arange(n_rows), n)
                for n in (indices.shape[1], rank_lists.value_lengths())
            )
        )
        indices = np.append(
            indices,
            rank_lists.flatten().fill_null(-term_offset - 1).to_numpy() + term_offset,
        )
        return _assemble_vectors(
            n_rows,
            size,
            row_ids,
            indices,
            np.append(values, weight_lists.flatten().fill_null(0).to_numpy()),
        )

    return to_vectors(
        F.expr(f"array({', '.join(sources.numbers.values())})").cast("array<double>"),
        F.array(*sources.level_slots).cast("array<string>"),
        F.col(ranks_col).cast("array<long>"),
        F.col(weights_col).cast("array<double>"),
    ).alias(FEATURES_COL)


def vector_entries(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-zero entries of unwrapped sparse vectors in CSR format: offsets, indices and values."""
    _, _, index_lists, value_lists = vectors.flatten()
    offsets = np.append(0, np.cumsum(index_lists.value_lengths().to_numpy()))
    indices = index_lists.flatten().to_numpy()
    values = value_lists.flatten().to_numpy()
    if values.all():
        return offsets, indices, values
    nonzero = np.flatnonzero(values)
    return np.searchsorted(nonzero, offsets), indices[nonzero], values[nonzero]


@dataclass(frozen=True)
class Vectorizer:
    """Imputes and encodes features, then appends one dimension per vocabulary term."""

    numbers: RegressionImputer
    categories: CategoryImputer
    encoder: FeatureEncoder
    n_terms: int

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        n_terms: int,
        classes: Sequence[str],
        sweeps: int = SWEEPS,
    ) -> Vectorizer:
        """Fit on a task's training set. If `sweeps` is 0, missing values are imputed with the mean or mode."""
        dtypes = dict(train_df.dtypes)
        numeric_cols = [
            name for name in columns if dtypes[name] not in ("string", "boolean")
        ]

        def fit_categories() -> tuple[CategoryImputer, FeatureEncoder]:
            stats = compute_category_stats(train_df, columns)
            if not stats.totals["n_rows"]:
                raise InputError("There are no labelled rows to learn from")
            imputer = CategoryImputer.fit(train_df, stats, columns, sweeps)
            return imputer, FeatureEncoder.fit(
                imputer.transform(train_df), stats, columns, classes
            )

        fit_jobs = [
            partial(RegressionImputer.fit, train_df, numeric_cols, sweeps),
            fit_categories,
        ]
        numeric_imputer, (category_imputer, encoder) = run_concurrently(
            train_df.sparkSession, fit_jobs
        )
        return cls(numeric_imputer, category_imputer, encoder, n_terms)

    @property
    def classes(self) -> Sequence[str]:
        """The task's classes in code point order, which defines the label and score indices."""
        return self.encoder.classes

    @property
    def columns(self) -> list[str]:
        """The feature columns."""
        return [encoding.column for encoding in self.encoder.encodings]

    @property
    def width(self) -> int:
        """The size of the feature vector."""
        return len(self.encoder.names) + self.n_terms

    def with_label(self, df: DataFrame) -> DataFrame:
        """Add `label`, the class index of `target`, or -1 for a class not seen in training."""
        return df.withColumn("label", label_index(self.classes))

    def transform(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Return the passthrough columns, unchanged even if they are features, and the feature vector."""
        input_df = with_columns(
            df, **{f"_kept_{name}": name for name in passthrough_cols}
        )
        # Extract the nested fields before imputation so that column pruning skips the term text.
        input_df = with_columns(
            input_df, _ranks="terms.term_rank", _weights="terms.weight"
        )
        imputed_df = self.numbers.transform(self.categories.transform(input_df))
        # Scale counts to about 1 and clip at zero, since naive Bayes requires non-negative features.
        scales = {
            name: double(max(mean, 1))
            for name, mean in zip(self.numbers.columns, self.numbers.start_values)
        }
        scaled_df = with_columns(
            imputed_df,
            **{
                name: f"greatest({name} / {scale}, 0D)"
                for name, scale in scales.items()
            },
        )

        sources = self.encoder.sources(add_codegen_barrier(scaled_df))
        vector = _build_feature_vector(
            sources, "_ranks", "_weights", len(self.encoder.names), self.width
        )
        return sources.rows.select(
            *aliased_columns(**{name: f"_kept_{name}" for name in passthrough_cols}),
            vector,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the vectorizer to `path`, overwriting any existing one."""
        self.encoder.save(spark, path)
        self.categories.save(spark, f"{path}/categories")
        write_json(
            spark,
            f"{path}/vectorizer.json",
            {"numbers": asdict(self.numbers), "n_terms": self.n_terms},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vectorizer:
        """Load a vectorizer written by `save`."""
        metadata = read_json(spark, f"{path}/vectorizer.json")
        return cls(
            RegressionImputer(**metadata["numbers"]),
            CategoryImputer.load(spark, f"{path}/categories"),
            FeatureEncoder.load(spark, path),
            metadata["n_terms"],
        )
