"""Iterative imputation of string and boolean columns.

Each incomplete column is predicted from all other columns by naive Bayes, which needs only
co-occurrence counts. The counts are kept in a table, and every level can be imputed. The first sweep
ignores missing predictors; later sweeps use the values imputed by the previous sweep.

`_cells` holds a row's values as strings prefixed with the column index. Numeric values are log-binned.
The incomplete columns come first, and `_gaps` is their null mask. A cell used as a feature is stored
in the `clue` column of the co-occurrence table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsift.functions.sql import aliased_columns, with_columns
from bidsift.operators.batches import sum_by_key, coalesce_batches
from bidsift.operators.imputation import SWEEPS
from bidsift.operators.levels import LevelStats
from bidsift.operators.lookup import Lookup, get_broadcast_limit
from bidsift.sources.storage import checkpoint, read_json, write_json
from bidsift.sources.tables import write_table

# Weight of a feature's marginal frequency in P(feature | level), so that unseen pairs get a small but
# nonzero probability.
_SMOOTHING = 0.05
_MAX_SCORES_PER_CHUNK = 2**18
# Features in at least this share of rows co-occur with most levels, so their weights are stored densely.
_FREQUENT_FEATURE_SHARE = 1 / 64
# Relative tolerance, well above the rounding error of float32 scores.
_APPROX_SCORE_TOLERANCE = 1e-4
_MIN_BLOCK_BYTES = 2**15


class _LevelWeights(NamedTuple):
    """Naive Bayes weights for a subset of one column's levels. `offsets` gives each feature's range in `gains`."""

    levels: pa.Array
    log_priors: np.ndarray
    clues: pa.Array
    offsets: np.ndarray
    level_codes: np.ndarray
    gains: np.ndarray
    pair_keys: np.ndarray
    common_clues: np.ndarray
    common_gains: np.ndarray


@dataclass(frozen=True)
class _CooccurrenceTable:
    """A table of `target`, `level`, `clue`, `n_pair` and `clue_share`, broadcast in blocks partitioned by level."""

    pairs: Lookup

    @property
    def n_blocks(self) -> int:
        limit = max(
            get_broadcast_limit(self.pairs.table.sparkSession), _MIN_BLOCK_BYTES
        )
        return max(1, math.ceil(self.pairs.size_bytes / limit))

    @cached_property
    def only_block(self) -> Broadcast:
        return self.block(0)

    def block(self, block_id: int) -> Broadcast:
        table = self.pairs.table
        pairs = (
            table.filter(f"pmod(xxhash64(level), {self.n_blocks}) = {block_id}")
            .toArrow()
            .sort_by("clue")
        )
        targets = pc.unique(pairs["target"]).to_pylist()
        # Unlike task code, broadcasts pickle classes by reference, so they must not contain this library's classes.
        weights = {
            target: tuple(
                _build_level_weights(pairs.filter(pc.field("target") == target))
            )
            for target in targets
        }
        return table.sparkSession.sparkContext.broadcast(weights)


@dataclass(frozen=True)
class CategoryImputer:
    """Predicts the `targets` from all columns, with one co-occurrence table per sweep. Other nulls get the mode."""

    modes: Mapping[str, str]
    numbers: Sequence[str]
    targets: Sequence[str]
    sweeps: Sequence[_CooccurrenceTable] = ()

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        stats: LevelStats,
        columns: Sequence[str],
        sweeps: int = SWEEPS,
    ) -> CategoryImputer:
        """Fit the imputer. Columns in `stats` are categorical; the others are numeric and used only as predictors."""
        summaries = {
            name: stats.columns[name] for name in columns if name in stats.columns
        }
        modes = {
            name: summary.top_value
            for name, summary in summaries.items()
            if summary.n_distinct
        }
        targets = [name for name in modes if summaries[name].n_null]
        imputer = cls(
            modes, [name for name in columns if name not in summaries], targets
        )
        if not (sweeps and targets):
            return imputer

        n_observed = [
            stats.totals["n_rows"] - summaries[name].n_null for name in targets
        ]
        encoded_df = rows.select(
            *aliased_columns(_cells=imputer._cells, _gaps=imputer._gaps)
        )
        struct_df = rows.select(
            *aliased_columns(_cells=imputer._plain_cells, _gaps=imputer._gaps)
        )
        if encoded_df.filter("array_max(_gaps) AND NOT array_min(_gaps)").count() == 0:
            # No row has both missing and observed targets, so imputed values never affect the counts.
            return replace(
                imputer,
                sweeps=[
                    _build_cooccurrence_table(
                        _count_cooccurrences(struct_df), n_observed
                    )
                ]
                * sweeps,
            )

        complete_counts_df = checkpoint(
            _count_cooccurrences(struct_df.filter("NOT array_max(_gaps)"))
        )
        incomplete_df = encoded_df.filter("array_max(_gaps)")
        tables = []
        for _ in range(sweeps):
            incomplete_df = checkpoint(_swept(incomplete_df, tables[-1:]).drop("_best"))
            counts = complete_counts_df.union(
                _count_cooccurrences(incomplete_df)
            ).groupBy("target", "level", "clue")
            tables.append(
                _build_cooccurrence_table(
                    counts.agg(*aliased_columns(n_pair="sum(n_pair)")), n_observed
                )
            )
        return replace(imputer, sweeps=tables)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Fill nulls in every categorical column that had values at fit time. Observed values never change."""
        types = dict(rows.dtypes)
        is_incomplete = f"array_max({self._gaps})"

        def impute_targets(df: DataFrame) -> DataFrame:
            # Use empty arrays for complete rows: Spark takes quadratic time to convert a run of nulls to Arrow.
            encoded_df = with_columns(
                df,
                _cells=f"if({is_incomplete}, {self._cells}, array())",
                _gaps=self._gaps,
            )
            fill_exprs = {
                name: f"coalesce({name}, CAST(substr(get(_best, {i}).level, {len(f'{i}:') + 1}) AS {types[name]}))"
                for i, name in enumerate(self.targets)
            }
            return with_columns(_swept(encoded_df, self.sweeps), **fill_exprs).drop(
                "_cells", "_gaps", "_best"
            )

        if any(table.n_blocks > 1 for table in self.sweeps):
            rows = rows.filter(f"NOT {is_incomplete}").unionByName(
                impute_targets(rows.filter(is_incomplete))
            )
        elif self.sweeps:
            rows = impute_targets(rows)
        modes = {
            name: mode == "true" if types[name] == "boolean" else mode
            for name, mode in self.modes.items()
        }
        return rows.fillna(modes)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the imputer, overwriting any existing one. A table shared by several sweeps is written once."""
        index_by_id: dict[int, int] = {}
        for table in self.sweeps:
            if id(table) not in index_by_id:
                write_table(table.pairs.table, f"{path}/pairs_{len(index_by_id)}")
                index_by_id[id(table)] = len(index_by_id)
        sweeps = [index_by_id[id(table)] for table in self.sweeps]
        metadata = {
            "modes": self.modes,
            "numbers": self.numbers,
            "targets": self.targets,
            "sweeps": sweeps,
        }
        write_json(spark, f"{path}/imputer.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryImputer:
        """Load an imputer written by `save`."""
        metadata = read_json(spark, f"{path}/imputer.json")
        table_indices = metadata.pop("sweeps")
        pair_dfs = {
            index: spark.read.parquet(f"{path}/pairs_{index}")
            for index in set(table_indices)
        }
        tables = {
            index: _CooccurrenceTable(Lookup.measure(df))
            for index, df in pair_dfs.items()
        }
        return cls(**metadata, sweeps=[tables[index] for index in table_indices])

    @property
    def _values(self) -> list[str]:
        categorical_columns = [
            *self.targets,
            *(name for name in self.modes if name not in self.targets),
        ]
        bins = (
            f"floor(6 * sign({name}) * log1p(abs({name})))" for name in self.numbers
        )
        return [*(f"CAST({name} AS STRING)" for name in categorical_columns), *bins]

    @property
    def _cells(self) -> str:
        cells = (
            f"concat('{index}:', CAST({value} AS STRING))"
            for index, value in enumerate(self._values)
        )
        return f"array({', '.join(cells)})"

    @property
    def _plain_cells(self) -> str:
        """The values as a struct, so that prefixed strings are built once per distinct value instead of per row."""
        return f"struct({', '.join(f'{value} AS `{index}`' for index, value in enumerate(self._values))})"

    @property
    def _gaps(self) -> str:
        return f"array({', '.join(f'{name} IS NULL' for name in self.targets)})"


def _factorize_cells(cell_lists: pa.Array, n_rows: int) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the cells. Return the dictionary, with null at index 0, and each row's indices into it."""
    encoded = pc.dictionary_encode(cell_lists.flatten().cast(pa.string()))
    dictionary = pa.concat_arrays([pa.nulls(1, pa.string()), encoded.dictionary])
    return dictionary, (encoded.indices.fill_null(-1).to_numpy() + 1).reshape(
        n_rows, -1
    )


def _factorize_plain_cells(
    structs: pa.Array, n_rows: int
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode `_plain_cells` structs into the same format as `_factorize_cells`."""
    dictionaries = [pa.nulls(1, pa.string())]
    codes = np.empty((structs.type.num_fields, n_rows), np.int32)
    for index, encoded in enumerate(map(pc.dictionary_encode, structs.flatten())):
        codes[index] = (
            pc.add(encoded.indices, np.int32(sum(map(len, dictionaries))))
            .fill_null(0)
            .to_numpy()
        )
        dictionaries.append(
            pc.binary_join_element_wise(
                str(index), encoded.dictionary.cast(pa.string()), ":"
            )
        )
    return pa.concat_arrays(dictionaries), codes.T.copy()


def _count_cooccurrences(encoded_df: DataFrame) -> DataFrame:
    """Count rows by each observed target's `level` and each feature (`clue`), which can be any cell of the row.

    A row has hundreds of pairs, so tasks pre-aggregate them by integer key and emit only the distinct ones.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            factorize = (
                _factorize_plain_cells
                if pa.types.is_struct(batch["_cells"].type)
                else _factorize_cells
            )
            dictionary, codes = factorize(batch["_cells"], len(batch))
            missing = (
                batch["_gaps"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), -1)
            )
            for target, is_missing in enumerate(missing.T):
                keys = codes[~is_missing].astype(
                    np.int32 if len(dictionary) < 2**15 else np.int64, copy=False
                )
                min_code = keys[:, target].min(initial=len(dictionary))
                keys += (keys[:, [target]] - min_code) * len(dictionary)
                pairs, counts = sum_by_key(keys.ravel())
                levels = dictionary.take(min_code + pairs // len(dictionary))
                features = dictionary.take(pairs % len(dictionary))
                targets = np.full(len(pairs), target, np.int32)
                yield pa.record_batch(
                    {
                        "target": targets,
                        "level": levels,
                        "clue": features,
                        "n_pair": counts,
                    }
                )

    pairs_df = encoded_df.select("_cells", "_gaps").mapInArrow(
        count_pairs, "target int, level string, clue string, n_pair long"
    )
    return (
        pairs_df.filter("clue IS NOT NULL")
        .groupBy("target", "level", "clue")
        .agg(*aliased_columns(n_pair="sum(n_pair)"))
    )


def _build_cooccurrence_table(
    counts_df: DataFrame, n_observed: Sequence[int]
) -> _CooccurrenceTable:
    totals = ", ".join(f"{n_rows}L" for n_rows in n_observed)
    share = f"sum(n_pair) OVER (PARTITION BY target, clue) / array({totals})[target]"
    return _CooccurrenceTable(Lookup.stage(with_columns(counts_df, clue_share=share)))


def _build_level_weights(pairs: pa.Table) -> _LevelWeights:
    """Build weights from one target's pairs, which must be sorted by `clue`. Self-pairs give the level counts."""
    is_self_pair = pc.field("level") == pc.field("clue")
    self_pairs = pairs.filter(is_self_pair).sort_by([("level", "descending")])
    pairs = pairs.filter(~is_self_pair)
    level_counts = self_pairs["n_pair"].to_numpy()
    level_codes = pc.index_in(pairs["level"], self_pairs["level"]).to_numpy()
    lifts = (
        pairs["n_pair"].to_numpy()
        / level_counts[level_codes]
        / pairs["clue_share"].to_numpy()
    )
    runs = pc.run_end_encode(pairs["clue"].combine_chunks())
    # Append an empty range for unseen features.
    offsets = np.concatenate([[0], runs.run_ends, [len(pairs)]])
    weights = np.log1p((1 - _SMOOTHING) / _SMOOTHING * lifts)
    feature_codes = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))

    is_frequent = pairs["clue_share"].to_numpy() >= _FREQUENT_FEATURE_SHARE
    frequent_features, dense_indices = np.unique(
        feature_codes[is_frequent], return_inverse=True
    )
    dense_weights = np.zeros((len(frequent_features), len(self_pairs)), np.float32)
    dense_weights[dense_indices, level_codes[is_frequent]] = weights[is_frequent]
    keys = feature_codes * len(self_pairs) + level_codes
    order = np.argsort(keys)
    # Append a zero-weight sentinel for unseen pairs.
    sparse_arrays = (
        level_codes[order],
        np.append(weights[order], 0),
        np.append(keys[order], len(offsets) * len(self_pairs)),
    )
    levels = self_pairs["level"].combine_chunks().cast(pa.string())
    return _LevelWeights(
        levels,
        np.log(level_counts),
        runs.values,
        offsets,
        *sparse_arrays,
        frequent_features,
        dense_weights,
    )


def _swept(encoded_df: DataFrame, sweeps: Sequence[_CooccurrenceTable]) -> DataFrame:
    """Run the imputation sweeps: all in one pass if each table fits in a broadcast, otherwise one pass per block.

    `_best` holds the predictions of the last sweep.
    """

    def fill_cells(df: DataFrame) -> DataFrame:
        cells = "zip_with(_cells, _best, (cell, best) -> coalesce(best.level, cell))"
        return with_columns(df, _cells=cells)

    if sweeps and all(table.n_blocks == 1 for table in sweeps):
        return fill_cells(
            encoded_df.withColumn(
                "_best", _predict_best_levels([table.only_block for table in sweeps])
            )
        )
    for table in sweeps:
        for block_id in range(table.n_blocks):
            scored_df = encoded_df.withColumn(
                "_found", _predict_best_levels([table.block(block_id)])
            )
            best_expr = (
                "zip_with(_best, _found, (a, b) -> greatest(a, b))"
                if block_id
                else "_found"
            )
            encoded_df = checkpoint(
                with_columns(scored_df, _best=best_expr).drop("_found")
            )
        encoded_df = fill_cells(encoded_df)
    return encoded_df


def _predict_best_levels(blocks: Sequence[Broadcast]) -> Column:
    """Return the best score and level for each null after one sweep per block. Ties go to the level that sorts last."""

    @F.arrow_udf("array<struct<score: double, level: string>>")
    def predict_levels(cell_lists: pa.Array, null_masks: pa.Array) -> pa.Array:
        is_incomplete = pc.greater(cell_lists.value_lengths(), 0)
        n_targets = len(null_masks[0])
        missing = (
            null_masks.filter(is_incomplete)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, n_targets)
        )
        dictionary, cell_codes = (
            _factorize_cells(cell_lists, len(missing))
            if len(missing)
            else (pa.nulls(1, pa.string()), None)
        )
        scores = np.full(missing.shape, -np.inf)
        levels = np.zeros(missing.shape, np.int32)
        for block in blocks if len(missing) else ():
            for target, fields in block.value.items():
                weights = _LevelWeights(*fields)
                row_indices = np.flatnonzero(missing[:, target])
                feature_codes = (
                    pc.index_in(dictionary, weights.clues)
                    .fill_null(len(weights.clues))
                    .to_numpy()
                )
                scores[row_indices, target], level_codes = _vote(
                    weights, feature_codes[cell_codes[row_indices]]
                )
                unique_codes, inverse = np.unique(level_codes, return_inverse=True)
                levels[row_indices, target] = len(dictionary) + inverse
                dictionary = pa.concat_arrays(
                    [dictionary, weights.levels.take(unique_codes)]
                )
            cell_codes[:, :n_targets][missing] = levels[missing]
        predictions = pa.StructArray.from_arrays(
            [scores.ravel(), dictionary.take(levels.ravel())], ["score", "level"]
        )
        offsets = n_targets * np.append(
            0, np.cumsum(is_incomplete.to_numpy(zero_copy_only=False))
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), predictions)

    return predict_levels("_cells", "_gaps")


def _vote(
    weights: _LevelWeights, feature_codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest unnormalised log-probability and its level code for each row of feature codes.

    Approximate scores prune nearly all levels. Candidates within the rounding tolerance are rescored exactly.
    """
    n_levels = len(weights.levels)
    best_scores = np.zeros(len(feature_codes))
    best_codes = np.zeros(len(feature_codes), int)
    chunk_size = 1 + _MAX_SCORES_PER_CHUNK // n_levels
    for start in range(0, len(feature_codes), chunk_size):
        chunk = feature_codes[start : start + chunk_size].astype(np.int64)
        approx_scores = _compute_approx_scores(weights, chunk)
        is_candidate = approx_scores >= approx_scores.max(axis=1, keepdims=True) * (
            1 - _APPROX_SCORE_TOLERANCE
        )
        row_indices, codes = np.divmod(np.flatnonzero(is_candidate), n_levels)

        keys = chunk[row_indices].T * n_levels + codes
        pairs = np.searchsorted(weights.pair_keys, keys)
        scores = (weights.gains[pairs] * (weights.pair_keys[pairs] == keys)).cumsum(
            axis=0
        )[-1] + weights.log_priors[codes]
        best = np.lexsort((-scores, row_indices))[
            np.searchsorted(row_indices, np.arange(len(chunk)))
        ]
        (
            best_scores[start : start + chunk_size],
            best_codes[start : start + chunk_size],
        ) = (scores[best], codes[best])
    return best_scores, best_codes


def _compute_approx_scores(
    weights: _LevelWeights, feature_codes: np.ndarray
) -> np.ndarray:
    """Score every level in float32, using a matrix product for frequent features and a scatter-add for rare ones."""
    n_frequent, n_levels = weights.common_gains.shape
    column_by_feature = np.full(len(weights.offsets), n_frequent)
    column_by_feature[weights.common_clues] = np.arange(n_frequent)
    columns = column_by_feature[feature_codes]
    indicators = np.zeros((len(feature_codes), n_frequent + 1), np.float32)
    indicators[np.arange(len(feature_codes))[:, None], columns] = 1
    scores = indicators[:, :-1] @ weights.common_gains + weights.log_priors.astype(
        np.float32
    )

    rare_indices = np.flatnonzero(columns == n_frequent)
    rare_codes = feature_codes.ravel()[rare_indices]
    stops = weights.offsets[rare_codes + 1]
    sizes = weights.offsets[rare_codes + 1] - weights.offsets[rare_codes]
    pairs = np.repeat(stops - sizes.cumsum(), sizes) + np.arange(sizes.sum())
    score_indices = (
        np.repeat(rare_indices // feature_codes.shape[1] * n_levels, sizes)
        + weights.level_codes[pairs]
    )
    np.add.at(scores.ravel(), score_indices, weights.gains[pairs].astype(np.float32))
    return scores
