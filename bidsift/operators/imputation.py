"""Impute missing features with the mode, or by iteratively regressing each numeric feature on the others.

Iterative imputation follows the chained equations of van Buuren and Groothuis-Oudshoorn (2011).
A sweep is one iteration over all incomplete columns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsift.constants import UNKNOWN
from bidsift.functions.sql import double, aliased_columns, with_columns
from bidsift.operators.levels import LevelStats
from bidsift.sources.storage import collect_bounded

SWEEPS = 5
MAX_COMPRESSED_ROWS = 1_000_000

_MAX_MERGE_TASKS = 64
# With unit-norm columns, singular values below this threshold are rounding noise.
_RANK_TOLERANCE = 1e-11


def impute_mode(
    rows: DataFrame, stats: LevelStats, column: str, sentinel: str = UNKNOWN
) -> DataFrame:
    """Replace a sentinel with the column's fitted mode. Nulls are preserved, and the sentinel may be the mode."""
    mode = stats.columns[column].top_value
    return rows if mode is None else rows.replace(sentinel, mode, [column])


def _compress_rows_qr(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compress the rows of each missingness pattern into a few rows with the same Gram matrix.

    These are the rows of the R factor of a QR decomposition, computed per partition and then merged
    (TSQR; Demmel et al., 2012). Returns their intercept column, values and missing-value mask.
    """
    width = 1 + len(columns)

    def compute_r_factors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        factors = {}
        for batch in batches:
            patterns = batch["pattern"].to_numpy()
            block = batch["row"].flatten().to_numpy().reshape(-1, width)
            for pattern in np.unique(patterns):
                previous_factor = factors.get(pattern, block[:0])
                factors[pattern] = np.linalg.qr(
                    np.vstack([previous_factor, block[patterns == pattern]]), mode="r"
                )
        for pattern, factor in factors.items():
            yield pa.record_batch(
                {"pattern": np.full(len(factor), pattern), "row": factor.tolist()}
            )

    design_df = rows.select(
        *aliased_columns(
            pattern=" + ".join(
                [
                    "0L",
                    *(
                        f"if({name} IS NULL, {1 << bit}L, 0L)"
                        for bit, name in enumerate(columns)
                    ),
                ]
            ),
            row=f"array({', '.join(['1D', *(f'coalesce({name}, 0D)' for name in columns)])})",
        )
    )
    schema = "pattern bigint, row array<double>"
    n_merge_tasks = min(
        rows.sparkSession.sparkContext.defaultParallelism, _MAX_MERGE_TASKS
    )
    merged_df = (
        design_df.mapInArrow(compute_r_factors, schema)
        .repartition(n_merge_tasks, "pattern")
        .mapInArrow(compute_r_factors, schema)
    )
    compressed_rows = collect_bounded(
        merged_df,
        MAX_COMPRESSED_ROWS,
        "condensed rows; there are too many patterns of missing values",
    )

    matrix = np.reshape([row for _, row in compressed_rows], (-1, width))
    patterns = np.array([pattern for pattern, _ in compressed_rows], np.int64)
    return (
        matrix[:, 0],
        matrix[:, 1:],
        (patterns[:, None] >> np.arange(len(columns)) & 1).astype(bool),
    )


def _fit_least_squares(
    intercept_column: np.ndarray, values: np.ndarray, target: int
) -> tuple[float, np.ndarray]:
    """Regress one column on the others. Return the intercept and minimum-norm slopes; the target's slope is 0."""
    means = intercept_column @ values / (intercept_column @ intercept_column)
    centred = values - np.outer(intercept_column, means)
    # Determine the rank on scaled columns, so that a large-magnitude column does not dominate.
    norms = np.linalg.norm(values, axis=0)
    is_predictor = (norms > 0) & (np.arange(len(means)) != target)
    padded = np.vstack([centred, np.zeros((len(means), len(means)))])
    u, singular_values, vt = np.linalg.svd(
        padded[:, is_predictor] / norms[is_predictor], full_matrices=False
    )
    basis = (vt / norms[is_predictor]).T
    is_nonzero = singular_values > _RANK_TOLERANCE

    solution = basis[:, is_nonzero] @ (
        padded[:, target] @ u[:, is_nonzero] / singular_values[is_nonzero]
    )
    null_space, _ = np.linalg.qr(basis[:, ~is_nonzero])
    slopes = np.zeros(len(means))
    slopes[is_predictor] = solution - null_space @ (null_space.T @ solution)
    return float(means[target] - slopes @ means), slopes


@dataclass(frozen=True)
class RegressionImputer:
    """Iterative linear imputation of numeric columns, fitted in a single pass.

    Imputed values are linear in a row's observed values, with one function per missingness
    pattern. Every regression in every sweep therefore gives the same result on the compressed rows.
    """

    columns: Sequence[str]
    start_values: Sequence[float]
    steps: Sequence[dict]

    @classmethod
    def fit(
        cls, rows: DataFrame, columns: Sequence[str], sweeps: int = SWEEPS
    ) -> RegressionImputer:
        """Fit the regressions. Missing values are initialised to the observed mean, or to 0 if there is none."""
        intercept_column, values, missing = _compress_rows_qr(rows, columns)
        start_values = (
            intercept_column @ values / np.maximum(intercept_column**2 @ ~missing, 1)
        )
        values = np.where(missing, np.outer(intercept_column, start_values), values)

        steps = []
        partly_missing = np.flatnonzero(
            missing.any(axis=0) & ~missing.all(axis=0)
        ).tolist()
        for column in partly_missing * sweeps:
            is_missing = missing[:, column]
            intercept, slopes = _fit_least_squares(
                intercept_column[~is_missing], values[~is_missing], column
            )
            values[is_missing, column] = (
                intercept * intercept_column[is_missing] + values[is_missing] @ slopes
            )
            steps.append(
                {"target": column, "intercept": intercept, "slopes": slopes.tolist()}
            )
        return cls(list(columns), start_values.tolist(), steps)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Convert the columns to doubles, impute their nulls and add `n_imputed`. Observed values never change."""
        if not self.columns:
            return with_columns(rows, n_imputed="0")
        n_imputed = " + ".join(f"CAST({name} IS NULL AS INT)" for name in self.columns)
        df, fill_exprs = with_columns(rows, n_imputed=n_imputed), map(
            double, self.start_values
        )
        if self.steps:
            inputs = ", ".join(f"CAST({name} AS DOUBLE)" for name in self.columns)
            # Use empty arrays for complete rows: Spark takes quadratic time to convert a run of nulls to Arrow.
            df = df.withColumn(
                "_filled",
                self._swept(F.expr(f"if(n_imputed > 0, array({inputs}), array())")),
            )
            fill_exprs = (
                f"get(_filled, {index})" for index in range(len(self.columns))
            )
        imputed_columns = {
            name: f"coalesce({name}, {fill_expr})"
            for name, fill_expr in zip(self.columns, fill_exprs)
        }
        return with_columns(df, **imputed_columns).drop("_filled")

    def _swept(self, inputs: Column) -> Column:
        """Return the array of column values after all imputation steps. Each step is vectorised over the batch."""
        start_values = self.start_values
        steps = self.steps
        width = len(self.columns)

        @F.arrow_udf("array<double>")
        def impute_batch(value_lists: pa.Array) -> pa.Array:
            flat_values = value_lists.flatten()
            missing = (
                flat_values.is_null().to_numpy(zero_copy_only=False).reshape(-1, width)
            )
            values = np.where(
                missing,
                start_values,
                flat_values.fill_null(0).to_numpy().reshape(-1, width),
            )
            for step in steps:
                missing_rows = np.flatnonzero(missing[:, step["target"]])
                terms = values[missing_rows] * step["slopes"]
                terms[:, 0] += step["intercept"]
                # Sum in column order so that identical rows get exactly the same result in any batch.
                values[missing_rows, step["target"]] = terms.cumsum(axis=1)[:, -1]
            offsets = np.append(0, np.cumsum(value_lists.value_lengths().to_numpy()))
            return pa.ListArray.from_arrays(offsets.astype(np.int32), values.ravel())

        return impute_batch(inputs)
