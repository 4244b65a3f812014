"""Model training inputs: feature vectors and a training budget."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsift.errors import InputError
from bidsift.functions.sql import aliased_columns
from bidsift.learning.vectors import FEATURES_COL, vector_entries
from bidsift.operators.batches import pack_binary

# Iterative fits launch many jobs. Below this partition size, task startup overhead exceeds compute time.
MIN_PARTITION_ROWS = 2_500
# Approximate number of cached vectors that fit in the memory available per core.
MAX_PARTITION_ROWS = 1_000_000

# Every task holds the full model and the solver keeps several copies, so limit each copy to 256 MB.
MAX_MODEL_NUMBERS = 2**25


def choose_num_partitions(n_rows: float, concurrent_fits: int = 1) -> int:
    """Return the maximum useful partition count for a fit. Concurrent fits need fewer to saturate the cores."""
    return max(1, math.ceil(n_rows / MIN_PARTITION_ROWS / concurrent_fits))


def choose_parallelism(spark: SparkSession, n_rows: float, max_fits: int) -> int:
    """Return how many fits on `n_rows` rows can run concurrently without evicting each other's cached data."""
    return min(
        max_fits,
        math.ceil(
            spark.sparkContext.defaultParallelism
            * MAX_PARTITION_ROWS
            / 2
            / max(n_rows, 1)
        ),
    )


def validate_model_size(n_params: int) -> None:
    """Raise `InputError` if the model is too large for memory. Terms are never merged or dropped to make it fit."""
    if n_params > MAX_MODEL_NUMBERS:
        raise InputError(
            f"The model needs {n_params:,} numbers, but at most {MAX_MODEL_NUMBERS:,} fit in memory"
        )


@dataclass(frozen=True)
class TrainingBudget:
    """Compute limits for a single fit.

    Attributes:
        max_iterations: Maximum number of passes for a linear model or stacking ensemble.
        tolerance: Relative improvement below which those models stop early.
        forest_trees: Number of trees in a random forest.
        boosting_rounds: Number of trees in a boosted model.
    """

    max_iterations: int = 25
    tolerance: float = 0.002
    forest_trees: int = 12
    boosting_rounds: int = 8


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Training rows (`id`, `label` and a vector of size `width`) that are cheap to scan, with their class counts."""

    rows: DataFrame
    class_sizes: np.ndarray
    width: int


def tasks_per_pass(sets: Sequence[TrainingSet]) -> int:
    """Return the task count for one pass over the sets. Each shuffles model-sized aggregates, so fewer is better."""
    n_cores = sets[0].rows.sparkSession.sparkContext.defaultParallelism
    n_rows = sum(data.class_sizes.sum() for data in sets)
    return min(
        choose_num_partitions(n_rows),
        n_cores * math.ceil(n_rows / MAX_PARTITION_ROWS / n_cores),
    )


@contextmanager
def cached_entries(
    sets: Sequence[TrainingSet],
    **columns: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[DataFrame]:
    """Union and cache the training sets for repeated passes, with each row's `set`, `label` and hash (`draw`).

    Each keyword argument adds a packed binary column. Its function takes the set ID, vector indices and
    values, and returns one number per vector entry.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for set_id, set_batches in group_batches_by_set(batches):
            for batch in set_batches:
                offsets, slots, values = vector_entries(batch["vector"])
                packed = {
                    name: pack_binary(offsets, func(set_id, slots, values))
                    for name, func in columns.items()
                }
                yield pa.record_batch(
                    {name: batch[name] for name in ("set", "label", "draw")} | packed
                )

    exprs = [
        *aliased_columns(label="CAST(label AS INT)", draw="xxhash64(id)"),
        F.unwrap_udt(FEATURES_COL).alias("vector"),
    ]
    n_tasks = tasks_per_pass(sets)
    # Spark runs a union of known single-partition inputs in one task. Coalesce each input to hide its partitioning.
    dfs = (
        data.rows.select(F.lit(set_id).alias("set"), *exprs).coalesce(n_tasks)
        for set_id, data in enumerate(sets)
    )
    schema = ", ".join(
        ["set int, label int, draw long", *(f"`{name}` binary" for name in columns)]
    )
    cached_df = (
        reduce(DataFrame.union, dfs)
        .coalesce(n_tasks)
        .mapInArrow(pack_batches, schema)
        .persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def group_batches_by_set(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group a task's batches into consecutive runs with the same `set`, returning (set ID, batches) pairs."""

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        boundaries = np.flatnonzero(
            np.diff(batch["set"].to_numpy(), prepend=-1, append=-1)
        )
        return (
            batch.slice(start, stop - start) for start, stop in pairwise(boundaries)
        )

    return groupby(
        (chunk for batch in batches for chunk in split_batch(batch)),
        lambda chunk: chunk["set"][0].as_py(),
    )
