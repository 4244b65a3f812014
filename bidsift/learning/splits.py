"""Find the best split for every open node across many trees in a single Spark job (Panda et al., 2009).

Tasks build a class histogram for each node by `cell`, which is a (feature, bin) pair. Only non-empty cells
are counted; totals for the zero-valued side of a split are derived by subtraction. The histograms are
shuffled by node, so only the best splits are collected to the driver.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bidsift.constants import SEED
from bidsift.learning.classifiers import Nodes, find_leaves
from bidsift.learning.training_set import group_batches_by_set
from bidsift.operators.batches import sum_by_key, coalesce_batches, pack_binary, unpack

BINS = 16

# Values below this fraction of a node's weight are treated as rounding error.
_NOISE = 1e-9
_MERGED_AT_ONCE = 16
# Features present in at least this fraction of rows are stored as dense columns, so only nodes that sample
# them read them.
_COMMON_SHARE = 1 / 8
_SIFTED_AT_ONCE = 2**12
_DRAW_BITS = 12
_POISSON_SHARES = np.cumsum([1 / math.e / math.factorial(count) for count in range(8)])
_POISSON_DRAWS = np.searchsorted(
    _POISSON_SHARES, (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS
).astype(np.uint8)

_HISTOGRAMS = "tree long, node long, totals binary, keys binary, sums binary"
_SPLITS = (
    "tree long, node long, totals binary, cell long, gain double, right_totals binary"
)

# Maps each representative (tree, node) to the (tree, node, min_rows) of all nodes that share its histogram.
SharedNodeGroups = Mapping[tuple[int, int], Sequence[tuple[int, int, int]]]


class SplitSearch(NamedTuple):
    """Split search parameters for one tree. `place` and `earlier` index the trees of its training set.

    Random forest trees have a `seed`. Boosted trees weight rows using the `earlier` trees and their estimator
    weights (`says`) or, if `sides` holds the two class labels, fit the gradient of the logistic loss.
    """

    tree: int
    place: int
    open_nodes: Sequence[int]
    feature_share: float
    seed: int | None
    earlier: Sequence[int]
    says: Sequence[float]
    sides: Sequence[int]


class TreeLevel(NamedTuple):
    """Snapshot of the partially grown trees of one training set, with each node's prediction."""

    width: int
    n_classes: int
    nodes: Nodes
    outputs: np.ndarray
    searches: Sequence[SplitSearch]


def best_splits(
    binned_df: DataFrame,
    levels: Mapping[int, TreeLevel],
    groups: SharedNodeGroups,
    n_tasks: int,
) -> list[dict]:
    """For each node in `groups`, return its class `totals` and the first `cell` sent right (-1 if there is no gain)."""
    # Unlike task closures, broadcasts pickle classes by reference, so they must not contain this library's classes.
    level_tuples = {
        set_id: tuple(
            level._replace(
                nodes=tuple(level.nodes), searches=list(map(tuple, level.searches))
            )
        )
        for set_id, level in levels.items()
    }
    levels_bc = binned_df.sparkSession.sparkContext.broadcast(level_tuples)
    groups_bc = binned_df.sparkSession.sparkContext.broadcast(groups)

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for set_id, set_batches in group_batches_by_set(batches):
            if set_id in levels_bc.value:
                for rows in coalesce_batches(set_batches):
                    yield from _build_histograms(
                        rows, TreeLevel(*levels_bc.value[set_id])
                    )

    def select_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_node = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("tree", "node"),
        )
        records = []
        for node_key, histograms in by_node:
            trees, nodes, limits = zip(*groups_bc.value[node_key])
            best = _find_best_splits(histograms, set(limits))
            records += [
                {"tree": tree, "node": node, **best[limit]}
                for tree, node, limit in zip(trees, nodes, limits)
            ]
        if records:
            yield pa.RecordBatch.from_pylist(records)

    histograms_df = binned_df.mapInArrow(compute_histograms, _HISTOGRAMS).repartition(
        n_tasks, "tree", "node"
    )
    splits = (
        histograms_df.sortWithinPartitions("tree", "node")
        .mapInArrow(select_splits, _SPLITS)
        .toArrow()
    )
    levels_bc.destroy()
    groups_bc.destroy()
    return splits.sort_by([("tree", "ascending"), ("node", "ascending")]).to_pylist()


class _HistogramKeys:
    """A batch's vector entries as histogram keys, each encoding a (cell, class) pair."""

    def __init__(
        self, offsets: np.ndarray, cells: np.ndarray, labels: np.ndarray, n_classes: int
    ):
        self._offsets = offsets
        self._cells = cells
        self._labels = labels
        self._n_classes = n_classes

    def of_rows(self, row_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and all keys of the given rows."""
        return unpack(self._lists.take(row_indices), np.int32)

    def count_drawn(
        self, row_indices: np.ndarray, feature_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys and their counts for the given rows, restricted to the sampled features."""
        (frequent, columns, rare_lists), n_classes = self._by_frequency, self._n_classes
        keys_per_feature = BINS * n_classes
        sampled = np.flatnonzero(feature_mask[frequent])
        rare_chunks = []
        counts = np.zeros((len(sampled), keys_per_feature), int)
        for i, col in enumerate(sampled):
            counts[i] = np.bincount(
                columns[col].take(row_indices), minlength=keys_per_feature + n_classes
            )[n_classes:]
        positions, codes = counts.nonzero()

        for start in range(0, len(row_indices), _SIFTED_AT_ONCE):
            _, keys = unpack(
                rare_lists.take(row_indices[start : start + _SIFTED_AT_ONCE]), np.int32
            )
            rare_chunks.append(
                keys.compress(feature_mask.take(keys // keys_per_feature))
            )
        rare_keys, rare_counts = sum_by_key(np.concatenate(rare_chunks))
        keys = np.concatenate(
            [frequent[sampled[positions]] * keys_per_feature + codes, rare_keys],
            dtype=np.int32,
        )
        return keys, np.concatenate([counts[positions, codes], rare_counts])

    @cached_property
    def _lists(self) -> pa.Array:
        return self._listed(self._offsets, self._cells)

    @cached_property
    def _by_frequency(self) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """The frequent features, a dense column of (bin, class) codes for each, and per-row keys for rare features."""
        n_rows = len(self._labels)
        features = (self._cells // BINS).astype(np.intp)
        is_frequent = np.bincount(features) >= _COMMON_SHARE * n_rows
        frequent = np.flatnonzero(is_frequent)
        rare = np.flatnonzero(~is_frequent.take(features))
        # Bins are 1-based here. All rare features are written to the first column, which is then dropped.
        columns = np.zeros(
            (1 + len(frequent), n_rows),
            np.min_scalar_type((BINS + 1) * self._n_classes),
        )
        flat_indices = (is_frequent.cumsum() * is_frequent * n_rows).take(features)
        flat_indices += np.repeat(
            np.arange(n_rows, dtype=np.int32), np.diff(self._offsets)
        )
        columns.ravel()[flat_indices] = (self._cells & BINS - 1).astype(
            columns.dtype
        ) + 1
        columns = columns[1:] * self._n_classes + self._labels.astype(columns.dtype)
        return (
            frequent,
            columns,
            self._listed(np.searchsorted(rare, self._offsets), self._cells.take(rare)),
        )

    def _listed(self, offsets: np.ndarray, cells: np.ndarray) -> pa.Array:
        return pack_binary(
            offsets, cells * self._n_classes + np.repeat(self._labels, np.diff(offsets))
        )


def _build_histograms(
    rows: pa.RecordBatch, level: TreeLevel
) -> Iterator[pa.RecordBatch]:
    """Aggregate each open node's rows into a histogram keyed by (cell, class)."""
    nodes = Nodes(*level.nodes)
    n_classes = level.n_classes
    labels = rows["label"].to_numpy()
    draws = rows["draw"].to_numpy().view(np.uint64)
    offsets, cells = unpack(rows["cells"], np.int32)
    leaves = find_leaves(
        nodes, offsets, cells // BINS, (cells & BINS - 1).astype(np.uint8) + 1
    )
    entries = _HistogramKeys(offsets, cells, labels, n_classes)

    for search in map(SplitSearch._make, level.searches):
        node_ids = leaves[search.place] - nodes.roots[search.place]
        node_ids = node_ids.astype(np.min_scalar_type(node_ids.max()))
        row_indices = np.arange(len(labels))
        if search.seed is not None:
            row_indices = np.repeat(row_indices, _bootstrap_counts(draws, search.seed))
        row_indices = row_indices.take(
            np.argsort(node_ids.take(row_indices), kind="stable")
        )
        weights = (
            _boosting_weights(search, level.outputs, leaves, labels)
            if search.earlier
            else None
        )
        starts, stops = np.searchsorted(
            node_ids.take(row_indices), np.add.outer([0, 1], search.open_nodes)
        )

        records = []
        for node, start, stop in zip(search.open_nodes, starts, stops):
            if start < stop:
                node_rows = row_indices[start:stop]
                row_weights = None if weights is None else weights[node_rows]
                totals = np.bincount(
                    *_aggregate_class_weights(
                        labels.take(node_rows), row_weights, search.sides, n_classes
                    ),
                    n_classes
                )
                if search.feature_share < 1:
                    keys, sums = entries.count_drawn(
                        node_rows, _sample_features(search, node, level.width)
                    )
                else:
                    row_offsets, keys = entries.of_rows(node_rows)
                    key_weights = (
                        None
                        if weights is None
                        else np.repeat(row_weights, np.diff(row_offsets))
                    )
                    keys, sums = _aggregate_class_weights(
                        keys, key_weights, search.sides, n_classes
                    )
                arrays = {"totals": totals, "keys": keys, "sums": sums.astype(float)}
                records.append(
                    {"tree": search.tree, "node": node}
                    | {name: a.tobytes() for name, a in arrays.items()}
                )
        if records:
            yield pa.RecordBatch.from_pylist(records)


def _bootstrap_counts(draws: np.ndarray, seed: int) -> np.ndarray:
    """Return each row's bootstrap count for one tree. Counts depend on the row hash, not on partitioning."""
    multiplier = np.random.default_rng([SEED, seed]).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)
    return _POISSON_DRAWS[
        (draws * multiplier >> np.uint64(64 - _DRAW_BITS)).view(np.int64)
    ]


def _sample_features(search: SplitSearch, node: int, width: int) -> np.ndarray:
    """Return a mask of the features a node may split on. Sampling is deterministic across tasks."""
    rng = np.random.default_rng([SEED, search.seed, 1 + node])
    feature_mask = np.zeros((2, width), bool)
    feature_mask[
        :,
        rng.choice(
            width, math.ceil(search.feature_share * width), replace=False, shuffle=False
        ),
    ] = True
    return feature_mask.ravel()


def _boosting_weights(
    search: SplitSearch, outputs: np.ndarray, leaves: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each row's sample weight or, in the binary case, the fraction assigned to the positive class."""
    predictions = (
        (weight, outputs[leaves[tree_idx]])
        for weight, tree_idx in zip(search.says, search.earlier)
    )
    if not search.sides:
        return np.exp(sum(weight * (pred != labels) for weight, pred in predictions))
    signs = np.where(labels == search.sides[1], 1.0, -1.0)
    margins = sum(weight * pred for weight, pred in predictions)
    return 0.5 + signs * (1 - np.tanh(signs * margins))


def _aggregate_class_weights(
    keys: np.ndarray,
    weights: np.ndarray | None,
    class_pair: Sequence[int],
    n_classes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sum weights by key. With rows split fractionally across `class_pair`, Gini measures the fractions' variance."""
    if weights is None or not class_pair:
        return sum_by_key(keys, weights)
    (count_keys, counts), (sum_keys, sums) = sum_by_key(keys), sum_by_key(keys, weights)
    count_keys = count_keys // n_classes * n_classes
    sum_keys = sum_keys // n_classes * n_classes
    remapped_keys = np.concatenate(
        [count_keys + class_pair[0], sum_keys + class_pair[0], sum_keys + class_pair[1]]
    )
    return sum_by_key(remapped_keys, np.concatenate([counts, -sums, sums]))


def _find_best_splits(
    histograms: Iterable[dict], min_rows_limits: Iterable[int]
) -> dict[int, dict]:
    """Merge a node's partial histograms and find the best split for each minimum child size."""
    totals, keys, sums = 0, np.zeros(0, np.int32), np.zeros(0)
    for batch in batched(histograms, _MERGED_AT_ONCE):
        totals += sum(np.frombuffer(histogram["totals"]) for histogram in batch)
        keys, sums = sum_by_key(
            np.concatenate(
                [
                    keys,
                    *(
                        np.frombuffer(histogram["keys"], np.int32)
                        for histogram in batch
                    ),
                ]
            ),
            np.concatenate(
                [sums, *(np.frombuffer(histogram["sums"]) for histogram in batch)]
            ),
        )
    key_cells, key_labels = np.divmod(keys, len(totals))
    is_new_cell = np.diff(key_cells, prepend=-1) > 0
    cells = key_cells[is_new_cell]
    prefix_sums = np.zeros((len(totals), len(cells) + 1))
    prefix_sums[key_labels, is_new_cell.cumsum()] = sums
    prefix_sums.cumsum(axis=1, out=prefix_sums)

    right = (
        prefix_sums.take(np.searchsorted(cells, (cells // BINS + 1) * BINS), axis=1)
        - prefix_sums[:, :-1]
    )
    return {
        min_rows: _find_best_split(totals, cells, right, min_rows)
        for min_rows in min_rows_limits
    }


def _find_best_split(
    totals: np.ndarray, cells: np.ndarray, right: np.ndarray, min_rows: int
) -> dict:
    """Return the first split with the highest Gini gain. `right` holds the right child's class totals per cell."""
    weight = totals.sum()
    right_weights = right.sum(axis=0)
    candidates = np.flatnonzero(
        np.minimum(right_weights, weight - right_weights)
        >= max(min_rows, _NOISE * weight)
    )
    right = right.take(candidates, axis=1)
    right_weights = right_weights[candidates]
    left = totals[:, None] - right
    gains = (left * left).sum(axis=0) / (weight - right_weights) + (right * right).sum(
        axis=0
    ) / right_weights
    gains -= totals @ totals / weight
    if gains.max(initial=0) <= _NOISE * weight:
        return {
            "totals": totals.tobytes(),
            "cell": -1,
            "gain": 0.0,
            "right_totals": b"",
        }
    best = np.argmax(gains >= gains.max() * (1 - _NOISE))
    split = {
        "cell": int(cells[candidates[best]]),
        "gain": float(gains[best]),
        "right_totals": right[:, best].tobytes(),
    }
    return {"totals": totals.tobytes(), **split}
