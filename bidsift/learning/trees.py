"""Decision trees, random forests and boosted trees on sparse vectors.

MLlib's trees store rows densely and need separate passes for every hyperparameter setting and fold.
This implementation stores only non-zero entries and grows all trees by one level per pass.
It uses gradient boosting for binary problems (Friedman, 2001) and SAMME for multiclass (Zhu et al., 2009).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsift.constants import SEED
from bidsift.functions.hashing import uniform_hash
from bidsift.learning.classifiers import Nodes, Trees, split_features_by_sign
from bidsift.learning.splits import (
    BINS,
    TreeLevel,
    SplitSearch,
    SharedNodeGroups,
    best_splits,
)
from bidsift.learning.training_set import (
    TrainingBudget,
    TrainingSet,
    cached_entries,
    validate_model_size,
    tasks_per_pass,
)
from bidsift.learning.vectors import FEATURES_COL, vector_entries
from bidsift.session import run_concurrently

# As in MLlib, bin boundaries are estimated from a sample of about this many rows. All rows are then binned
# and counted, and every feature can be split on zero vs. non-zero, even if it is absent from the sample.
_BORDER_ROWS = 10_000
_LEAST_BIN_SHARE = 1 / BINS**2
_LEAST_ERROR = 1e-6


@dataclass(frozen=True)
class TreeProblem:
    """Training spec for a single tree, a random forest (with `feature_share`) or boosted trees (with `step_size`)."""

    data: TrainingSet
    depth: int
    min_rows: int = 0
    feature_share: float | None = None
    step_size: float | None = None

    @property
    def sides(self) -> list[int]:
        """The two class labels for binary gradient boosting, or an empty list for any other problem."""
        labels = np.flatnonzero(self.data.class_sizes).tolist()
        return labels if self.step_size and len(labels) == 2 else []


@dataclass
class _Node:
    depth: int
    totals: np.ndarray
    cell: int = 0
    left: int = 0
    gain: float = 0.0
    path: tuple[tuple[int, int], ...] = ()


@dataclass(eq=False)
class _Tree:
    """A tree being trained. Nodes are stored in breadth-first order, so a shallower tree is a prefix of the list."""

    problem: TreeProblem
    seed: int | None = None
    earlier: Sequence[_EnsembleMember] = ()
    nodes: list[_Node] = field(init=False)
    open_nodes: list[int] = field(init=False)

    def __post_init__(self) -> None:
        self.nodes = [_Node(0, self.problem.data.class_sizes.astype(float))]
        self.open_nodes = [0] if self.problem.depth else []

    def split(
        self, node: int, totals: bytes, cell: int, gain: float, right_totals: bytes
    ) -> None:
        parent = self.nodes[node]
        parent.totals = np.frombuffer(totals)
        if cell < 0:
            return
        parent.cell, parent.left, parent.gain = cell, len(self.nodes), gain
        for side, sums in enumerate(
            (parent.totals - np.frombuffer(right_totals), np.frombuffer(right_totals))
        ):
            can_split = (
                sums.sum() >= 2 * self.problem.min_rows and np.count_nonzero(sums) > 1
            )
            if can_split and parent.depth + 1 < self.problem.depth:
                self.open_nodes.append(len(self.nodes))
            self.nodes.append(
                _Node(parent.depth + 1, sums, path=(*parent.path, (cell, side)))
            )

    def counting_key(self, node: int) -> tuple:
        """Return a key that identifies a node's histogram by its rows, sample weights and sampled features."""
        problem = self.problem
        boosting_key = tuple(
            (member.tree, member.problem.depth, member.say) for member in self.earlier
        )
        sampling_key = (
            (self.seed, problem.feature_share, node) if problem.feature_share else None
        )
        return problem.data, self.nodes[node].path, boosting_key, sampling_key


@dataclass(eq=False)
class _EnsembleMember:
    """A tree in an ensemble, truncated to the problem's maximum depth, with an estimator weight (`say`)."""

    tree: _Tree
    problem: TreeProblem
    say: float = 1.0

    @property
    def nodes(self) -> list[_Node]:
        max_depth = self.problem.depth
        nodes_within_depth = (
            node for node in self.tree.nodes if node.depth <= max_depth
        )
        return [
            node if node.depth < max_depth else _Node(max_depth, node.totals)
            for node in nodes_within_depth
        ]

    @property
    def values(self) -> np.ndarray:
        """Each node's class probabilities or, for gradient boosting, its margin."""
        totals = np.array([node.totals for node in self.nodes])
        class_pair = self.problem.sides
        if class_pair:
            return np.diff(totals[:, class_pair]) / totals.sum(axis=1, keepdims=True)
        totals = totals.clip(min=0)
        return totals / totals.sum(axis=1, keepdims=True)


def fit_trees(problems: Sequence[TreeProblem], budget: TrainingBudget) -> list[Trees]:
    """Fit one model per problem using shared data passes. Each result is independent of the other problems."""
    sets = list(dict.fromkeys(problem.data for problem in problems))
    for data in sets:
        validate_model_size(data.width * len(data.class_sizes) * BINS)
    spark = sets[0].rows.sparkSession
    widths = [data.width for data in sets]
    boundaries = run_concurrently(
        spark, [partial(_compute_bin_boundaries, data) for data in sets]
    )
    boundaries_bc = spark.sparkContext.broadcast(boundaries)

    def assign_cells(set_id: int, slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        boundary_keys, bin_cells = boundaries_bc.value[set_id]
        return bin_cells[
            np.searchsorted(
                boundary_keys, _encode_sort_keys(slots, values, widths[set_id])
            )
            - 1
        ]

    ensembles = _init_members(problems, budget)
    with cached_entries(sets, cells=assign_cells) as binned_df:
        _grow(
            binned_df,
            sets,
            list(
                dict.fromkeys(
                    member.tree for members in ensembles for member in members
                )
            ),
        )
        boosted = [members for members in ensembles if members[0].problem.step_size]
        while boosted := [
            members
            for members in boosted
            if _update_boosting_weight(members)
            and len(members) < budget.boosting_rounds
        ]:
            for members in boosted:
                members.append(
                    _EnsembleMember(
                        _Tree(members[0].problem, earlier=tuple(members)),
                        members[0].problem,
                    )
                )
            _grow(binned_df, sets, [members[-1].tree for members in boosted])
    boundaries_bc.destroy()
    return [
        _build_model(members, *boundaries[sets.index(problem.data)])
        for problem, members in zip(problems, ensembles)
    ]


def _encode_sort_keys(slots: np.ndarray, values: np.ndarray, width: int) -> np.ndarray:
    """Encode vector entries as int64 keys that sort by feature, then by magnitude."""
    features, magnitudes = split_features_by_sign(slots, values, width)
    return features.astype(np.int64) << 32 | magnitudes.view(np.int32)


def _compute_bin_boundaries(data: TrainingSet) -> tuple[np.ndarray, np.ndarray]:
    """Return the exclusive lower bounds (see `_encode_sort_keys`) and cells of approximate quantile bins."""
    is_sampled = F.expr(uniform_hash("id", SEED)) < float(
        _BORDER_ROWS / data.class_sizes.sum()
    )
    vectors = (
        data.rows.filter(is_sampled)
        .select(F.unwrap_udt(FEATURES_COL))
        .toArrow()[0]
        .combine_chunks()
    )
    _, slots, values = vector_entries(vectors)
    sort_keys = np.sort(_encode_sort_keys(slots, values, data.width))

    zero_keys = np.arange(2 * data.width + 1) << 32
    feature_starts = np.searchsorted(sort_keys, zero_keys)
    run_starts = np.flatnonzero(np.diff(sort_keys, prepend=-1))
    features = sort_keys[run_starts] >> 32
    rows_per_bin = np.maximum(
        np.diff(feature_starts) / BINS, _LEAST_BIN_SHARE * len(vectors)
    )
    bins = (run_starts - feature_starts[features]) // rows_per_bin[features]
    bin_starts = run_starts[np.diff(bins, prepend=0) > 0]
    bounds = np.sort(
        np.concatenate(
            [zero_keys, (sort_keys[bin_starts - 1] + sort_keys[bin_starts]) // 2]
        )
    )
    features = bounds >> 32
    return bounds, (
        features * BINS + np.arange(len(bounds)) - np.searchsorted(features, features)
    ).astype(np.int32)


def _init_members(
    problems: Sequence[TreeProblem], budget: TrainingBudget
) -> list[list[_EnsembleMember]]:
    """Return each problem's initial ensemble members. Members that differ only in depth share the deepest tree."""
    trees: dict[tuple, _Tree] = {}

    def create_members(problem: TreeProblem) -> list[_EnsembleMember]:
        seeds = range(budget.forest_trees) if problem.feature_share else [None]
        config_key = (problem.data, problem.min_rows, problem.feature_share)
        return [
            _EnsembleMember(
                trees.setdefault((config_key, seed), _Tree(problem, seed)), problem
            )
            for seed in seeds
        ]

    deepest_first = sorted(range(len(problems)), key=lambda i: -problems[i].depth)
    ensembles = {i: create_members(problems[i]) for i in deepest_first}
    return [ensembles[i] for i in range(len(problems))]


def _update_boosting_weight(members: Sequence[_EnsembleMember]) -> bool:
    """Set the latest tree's estimator weight and return whether boosting should continue."""
    latest, problem = members[-1], members[-1].problem
    if problem.sides:
        latest.say = problem.step_size if len(members) > 1 else 1.0
        return True
    leaf_totals = np.array([node.totals for node in latest.nodes if not node.left])
    error = 1 - leaf_totals.max(axis=1).sum() / leaf_totals.sum()
    odds = (
        (1 - error)
        / max(error, _LEAST_ERROR)
        * (np.count_nonzero(problem.data.class_sizes) - 1)
    )
    latest.say = max(problem.step_size * math.log(odds), _LEAST_ERROR)
    return error >= _LEAST_ERROR and odds > 1


def _grow(
    binned_df: DataFrame, sets: Sequence[TrainingSet], trees: Sequence[_Tree]
) -> None:
    while any(tree.open_nodes for tree in trees):
        groups, nodes_by_set = _group_shared_nodes(trees), {}
        for tree_id, node in groups:
            nodes_by_set.setdefault(
                sets.index(trees[tree_id].problem.data), {}
            ).setdefault(tree_id, []).append(node)
        levels = {
            i: _build_level(sets[i], trees, nodes_by_tree)
            for i, nodes_by_tree in nodes_by_set.items()
        }
        for tree in trees:
            tree.open_nodes = []
        for split in best_splits(binned_df, levels, groups, tasks_per_pass(sets)):
            trees[split.pop("tree")].split(**split)


def _group_shared_nodes(trees: Sequence[_Tree]) -> SharedNodeGroups:
    """Group open nodes that share a histogram. Trees with different hyperparameters often match for many levels."""
    groups: dict[tuple, list[tuple[int, int, int]]] = {}
    for tree_id, tree in enumerate(trees):
        for node in tree.open_nodes:
            groups.setdefault(tree.counting_key(node), []).append(
                (tree_id, node, tree.problem.min_rows)
            )
    return {group[0][:2]: group for group in groups.values()}


def _build_level(
    data: TrainingSet, trees: Sequence[_Tree], nodes_by_tree: dict[int, list[int]]
) -> TreeLevel:
    members, searches = [], []
    for tree_id, open_nodes in nodes_by_tree.items():
        tree = trees[tree_id]
        problem = tree.problem
        earlier_indices = list(range(len(members), len(members) + len(tree.earlier)))
        members += [*tree.earlier, _EnsembleMember(tree, problem)]
        sampling_args = (problem.feature_share or 1.0, tree.seed)
        boosting_args = (
            earlier_indices,
            [member.say for member in tree.earlier],
            problem.sides,
        )
        searches.append(
            SplitSearch(
                tree_id, len(members) - 1, open_nodes, *sampling_args, *boosting_args
            )
        )
    outputs = [
        member.values[:, 0] if member.problem.sides else member.values.argmax(axis=1)
        for member in members
    ]
    return TreeLevel(
        data.width,
        len(data.class_sizes),
        _build_binned_nodes(members),
        np.concatenate(outputs),
        searches,
    )


def _build_binned_nodes(members: Sequence[_EnsembleMember]) -> Nodes:
    """Flatten the members' nodes into arrays, with thresholds expressed as bin indices."""
    trees = [member.nodes for member in members]
    roots = np.cumsum([0, *map(len, trees)], dtype=np.int32)
    cells, left_ids, depths = np.array(
        [(node.cell, node.left, node.depth) for nodes in trees for node in nodes]
    ).T
    thresholds = np.where(left_ids, cells % BINS, np.finfo(np.float32).max).astype(
        np.float32
    )
    left_ids = np.where(
        left_ids,
        left_ids + np.repeat(roots[:-1], np.diff(roots)),
        np.arange(len(left_ids)),
    )
    return Nodes(roots[:-1], cells // BINS, thresholds, left_ids, int(depths.max()))


def _prune_tree(member: _EnsembleMember) -> _EnsembleMember:
    """Merge sibling leaves that predict the same class, from the bottom up."""
    tree = _Tree(member.problem)
    nodes = tree.nodes = member.nodes
    for i, node in reversed(list(enumerate(nodes))):
        if node.left:
            left, right = nodes[node.left : node.left + 2]
            if (
                not (left.left or right.left)
                and left.totals.argmax() == right.totals.argmax()
            ):
                nodes[i] = _Node(node.depth, node.totals)
    return _EnsembleMember(tree, member.problem, member.say)


def _build_model(
    members: Sequence[_EnsembleMember], boundaries: np.ndarray, cells: np.ndarray
) -> Trees:
    problem = members[0].problem
    members = members if problem.sides else list(map(_prune_tree, members))
    nodes = _build_binned_nodes(members)
    width = problem.data.width
    splits = np.flatnonzero(nodes.thresholds < BINS)
    boundary_indices = np.searchsorted(
        cells, nodes.features[splits] * BINS + nodes.thresholds[splits].astype(int)
    )
    nodes.thresholds[splits] = (
        boundaries[boundary_indices].astype(np.int32).view(np.float32)
    )

    tree_weights = np.array([member.say for member in members])
    gains = [np.array([node.gain for node in member.nodes]) for member in members]
    if not problem.sides:
        tree_weights /= tree_weights.sum()
        gains = [
            weight * tree_gains / (tree_gains.sum() or 1)
            for weight, tree_gains in zip(tree_weights, gains)
        ]
    values = np.concatenate(
        [weight * member.values for weight, member in zip(tree_weights, members)]
    )
    return Trees(
        nodes,
        values,
        np.concatenate(gains),
        width,
        len(problem.data.class_sizes),
        problem.sides,
    )
