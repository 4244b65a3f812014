"""Exact one-vs-rest ROC AUC for predictions that have a score for every class.

Exploding to one row per prediction and class would take several shuffles and sorts. Instead, tasks
pre-aggregate scores into packed arrays, one per curve and slice of the score range, which are shuffled once.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsift.constants import SEED
from bidsift.functions.sql import aliased_columns, safe_divide, with_columns
from bidsift.operators.batches import coalesce_batches, unpack
from bidsift.sources.storage import collect_bounded

SLICE_ROWS = 2**20

_MAX_CURVES = 1_000_000
# Boundaries only balance the slice sizes; they do not affect the AUC.
_SAMPLES_PER_SLICE = 100


def compute_dense_class_auc(
    df: DataFrame, group_columns: Sequence[str], slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return `n_positive` and `auc` per group and `class`, for predictions with `class_scores`.

    `actual` is an index into that array, or -1 for a class that always scores 0.
    """
    group_columns, curve_keys = list(group_columns), [*group_columns, "class"]
    df = df.select(*group_columns, "actual", "class_scores")
    boundaries = _compute_slice_boundaries(df, group_columns, slice_rows)
    group_schema = df.select(*group_columns).schema.toNullable().toDDL()

    def count_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            scores = batch["class_scores"].flatten().to_numpy().reshape(len(batch), -1)
            actual = batch["actual"].to_numpy()
            indexed = pa.table(
                batch.select(group_columns).append_column(
                    "place", pa.array(np.arange(len(batch)))
                )
            )
            for index_list in indexed.group_by(
                group_columns, use_threads=False
            ).aggregate([("place", "list")])["place_list"]:
                indices = index_list.values.to_numpy()
                group = batch.select(group_columns).slice(indices[0], 1)
                counts = _count_scores_by_slice(
                    scores[indices],
                    actual[indices],
                    boundaries.get(tuple(group.to_pylist()[0].values()), {}),
                )
                repeated_keys = group.take(np.zeros(len(counts), int))
                yield pa.record_batch(
                    [*repeated_keys.columns, *counts.columns],
                    [*group_columns, *counts.column_names],
                )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        scores, positives, negatives = (
            unpack(partial_counts[name].combine_chunks(), dtype)[1]
            for name, dtype in (
                ("scores", np.float64),
                ("positives", np.int32),
                ("negatives", np.int32),
            )
        )
        _, inverse = np.unique(scores, return_inverse=True)
        positives = np.bincount(inverse, positives)
        negatives = np.bincount(inverse, negatives)
        concordant_pairs = positives @ (negatives.cumsum() - negatives / 2)
        sums = {
            "positives": [positives.sum()],
            "negatives": [negatives.sum()],
            "ordered": [concordant_pairs],
        }
        return pa.table(
            {name: partial_counts[name][:1] for name in (*curve_keys, "slice")} | sums
        )

    key_schema = f"{group_schema}, class long, slice long"
    counts_df = df.mapInArrow(
        count_scores, f"{key_schema}, scores binary, positives binary, negatives binary"
    )
    merged_schema = f"{key_schema}, positives double, negatives double, ordered double"
    slices_df = counts_df.groupBy(*curve_keys, "slice").applyInArrow(
        merge_counts, merged_schema
    )
    negatives_below = f"sum(negatives) OVER (PARTITION BY {', '.join(curve_keys)} ORDER BY slice) - negatives"
    auc_expr = safe_divide(
        "sum(ordered + positives * below)", "sum(positives) * sum(negatives)"
    )
    aggregations = aliased_columns(
        n_positive="CAST(sum(positives) AS BIGINT)", auc=auc_expr
    )
    return (
        with_columns(slices_df, below=negatives_below)
        .groupBy(*curve_keys)
        .agg(*aggregations)
    )


def _compute_slice_boundaries(
    df: DataFrame, group_columns: Sequence[str], slice_rows: int
) -> dict[tuple, dict[int, list[float]]]:
    """Return the score boundaries, by group and class, that split a curve into slices of about `slice_rows` rows."""
    max_group_size = (
        df.groupBy(*group_columns).count().agg(F.max("count")).first()[0] or 0
    )
    n_slices = math.ceil(max_group_size / slice_rows)
    boundaries = {}
    if n_slices > 1:
        sample_df = df.sample(min(1.0, _SAMPLES_PER_SLICE / slice_rows), SEED)
        scores_df = sample_df.selectExpr(
            *group_columns, "posexplode(class_scores) AS (class, score)"
        )
        quantiles = F.percentile_approx(
            "score", [i / n_slices for i in range(1, n_slices)]
        )
        for *group, label, splits in collect_bounded(
            scores_df.groupBy(*group_columns, "class").agg(quantiles),
            _MAX_CURVES,
            "curves",
        ):
            boundaries.setdefault(tuple(group), {})[label] = splits
    return boundaries


def _count_scores_by_slice(
    scores: np.ndarray, actual: np.ndarray, boundaries: dict[int, list[float]]
) -> pa.RecordBatch:
    """Return one group's distinct scores, with their positive and negative counts, per class and slice."""
    slices = []
    for label, class_scores in enumerate([np.zeros(len(scores)), *scores.T], -1):
        distinct, counts = np.unique(class_scores, return_counts=True)
        positives = np.bincount(
            np.searchsorted(distinct, class_scores[actual == label]),
            minlength=len(distinct),
        )
        arrays = {
            "scores": distinct,
            "positives": np.int32(positives),
            "negatives": np.int32(counts - positives),
        }
        offsets = [
            0,
            *np.searchsorted(distinct, boundaries.get(label, [])),
            len(distinct),
        ]
        for slice_id, (start, stop) in enumerate(pairwise(offsets)):
            if start < stop:
                packed = {
                    name: values[start:stop].tobytes()
                    for name, values in arrays.items()
                }
                slices.append({"class": label, "slice": slice_id, **packed})
    return pa.RecordBatch.from_pylist(slices)
