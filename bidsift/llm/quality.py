"""Document quality scoring with a Bradley-Terry ranking model (Bradley and Terry, 1952).

Preference pairs come from raters or from pairing documents labelled good and bad. A document's strength
is a sum of piecewise-linear functions of its full-text features, fitted with logistic loss on pairwise
differences. Pairs only determine strengths up to a constant, so the cutoff is a quantile of all strengths.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsift.functions.hashing import uniform_hash
from bidsift.functions.sql import aliased_columns
from bidsift.llm.fitting import fit_logistic
from bidsift.llm.rows import join_on_row_key
from bidsift.llm.text import (
    GOLDEN_RATIO,
    WHITESPACE,
    find_words,
    group_sums,
    hash_words,
    map_texts,
    matrix_to_list_array,
    offsets_to_group_ids,
    pack_texts,
    list_array_to_matrix,
    to_packed_sets,
)
from bidsift.operators.lookup import Lookup
from bidsift.sources.storage import checkpoint

SAMPLE_ROWS = 20_000
PASS_SCORE = 0.3

_PAIRS_PER_DOCUMENT = 4
_PENALTY = 1.0
# Sample quantiles used as the knots of each feature's piecewise-linear curve.
_KNOT_QUANTILES = (0, 0.02, 0.25, 0.5, 0.75, 0.98, 1)
# Strengths are bounded, so a fixed bin width also bounds the histogram size.
_HISTOGRAM_BIN_WIDTH = 1 / 64

# Uppercase letters, digits, sentence punctuation, exclamation and question marks, whitespace, and other symbols.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"-()",
    "!?",
    WHITESPACE.decode(),
    string.punctuation,
)
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (index for index, chars in enumerate(_BYTE_CLASSES) if chr(byte) in chars),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_N_FEATURES = len(_BYTE_CLASSES) + 8


def _extract_text_features(texts: pa.Array) -> pa.Array:
    """Compute character-class, length, word and repetition features for each text."""
    data, offsets = pack_texts(texts)
    n_classes = len(_BYTE_CLASSES) + 1
    class_bins = offsets_to_group_ids(offsets) * n_classes + np.frombuffer(
        data.translate(_BYTE_CLASS_LOOKUP), np.uint8
    )
    class_ratios = (
        np.bincount(class_bins, minlength=len(texts) * n_classes).reshape(-1, n_classes)
        / np.diff(offsets)[:, None]
    )

    starts, lengths = find_words(data)
    word_hashes = hash_words(data.lower(), starts, lengths)
    word_offsets = np.searchsorted(starts, offsets)
    n_words = np.diff(word_offsets)
    prev_hashes = np.roll(word_hashes, 1)
    prev_hashes[word_offsets[:-1][n_words > 0]] = 0
    word_counts = (
        group_sums(lengths, word_offsets),
        group_sums(lengths <= 3, word_offsets),
        group_sums(lengths > 20, word_offsets),
        group_sums(word_hashes == prev_hashes, word_offsets),
        np.diff(to_packed_sets(word_hashes, word_offsets).offsets),
        np.diff(
            to_packed_sets(
                prev_hashes * GOLDEN_RATIO + word_hashes, word_offsets
            ).offsets
        ),
    )
    n_lines = np.diff(
        np.searchsorted(
            np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")), offsets
        )
    )
    word_ratios = np.column_stack(word_counts) / np.maximum(n_words, 1)[:, None]
    length_features = np.log1p([n_words, n_words / n_lines]).T
    return matrix_to_list_array(
        np.hstack([class_ratios[:, :-1], word_ratios, length_features])
    )


def features() -> Column:
    """Return the `features` column, computed only from the full `text`. Null text is treated as empty."""
    return map_texts(_extract_text_features, "array<double>").alias("features")


@dataclass(frozen=True)
class QualityRanker:
    """Bradley-Terry ranker with a piecewise-linear curve per feature and a minimum passing strength."""

    knots: Sequence[np.ndarray] = ()
    heights: Sequence[np.ndarray] = ()
    cutoff: float = math.log(PASS_SCORE / (1 - PASS_SCORE))

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        labels: DataFrame,
        reject_share: float | None = None,
        sample_rows: int = SAMPLE_ROWS,
    ) -> QualityRanker:
        """Fit on a materialised table of `doc_id` and `features`, and labels with `doc_id` and `quality` (0 or 1).

        Pairs are sampled from at most `sample_rows` labelled documents, half of them good. The cutoff is
        the `reject_share` quantile over all documents, or by default the quantile that best matches all
        labels. Null labels and ids are ignored, and duplicate labels are resolved by majority vote. If
        either class is missing there are no pairs, so every document scores 0.5 and passes.
        """
        mean_labels = (
            labels.filter("doc_id IS NOT NULL")
            .groupBy("doc_id")
            .agg(*aliased_columns(mean="avg(quality)"))
        )
        label_lookup = Lookup.stage(
            mean_labels.filter("mean <> 0.5").selectExpr(
                "doc_id", "mean > 0.5 AS is_good"
            ),
            "doc_id",
        )
        labelled_df = join_on_row_key(
            features_df.select("doc_id", "features"), label_lookup
        )

        class_dfs = (
            labelled_df.filter(condition).select("features")
            for condition in ("is_good", "NOT is_good")
        )
        positives, negatives = (
            list_array_to_matrix(
                _sample_distinct_rows(df, sample_rows // 2)["features"], _N_FEATURES
            )
            for df in class_dfs
        )
        if not len(positives) or not len(negatives):
            return cls()
        rng = np.random.default_rng(0)
        n_pairs = _PAIRS_PER_DOCUMENT * max(len(positives), len(negatives))
        ranker = cls.fit_pairs(
            *(
                samples[rng.permutation(n_pairs) % len(samples)]
                for samples in (positives, negatives)
            )
        )
        return replace(
            ranker,
            cutoff=_quantile_cutoff(
                labelled_df.withColumn("strength", ranker.strength()), reject_share
            ),
        )

    @classmethod
    def fit_preferences(
        cls,
        features_df: DataFrame,
        preferences: DataFrame,
        reject_share: float,
        sample_rows: int = SAMPLE_ROWS,
    ) -> QualityRanker:
        """Fit on (`winner_id`, `loser_id`) pairs, with the cutoff at the `reject_share` quantile of all documents.

        Training uses pairs from at most `sample_rows` documents. Pairs are deduplicated, and those with
        null, equal or unknown ids are ignored. For a duplicate id, the smallest feature array is used.
        If there are no valid pairs, every document scores 0.5 and passes.
        """
        id_cols = aliased_columns(
            winner_id="CAST(winner_id AS LONG)", loser_id="CAST(loser_id AS LONG)"
        )
        pairs = _sample_distinct_rows(
            preferences.select(*id_cols).filter("winner_id <> loser_id"),
            sample_rows // 2,
        )
        if not len(pairs):
            return cls()
        ids = pa.table({"doc_id": np.union1d(*pairs.columns)})
        sampled_df = features_df.join(
            F.broadcast(features_df.sparkSession.createDataFrame(ids)), "doc_id", "semi"
        )
        doc_features = (
            sampled_df.groupBy("doc_id")
            .agg(*aliased_columns(features="min(features)"))
            .toArrow()
        )

        pair_indices = pa.table(
            {
                name: pc.index_in(pairs[name], doc_features["doc_id"])
                for name in pairs.column_names
            }
        ).drop_null()
        if not len(pair_indices):
            return cls()
        ranker = cls.fit_pairs(
            *(
                list_array_to_matrix(
                    doc_features["features"].take(indices), _N_FEATURES
                )
                for indices in pair_indices.columns
            )
        )
        strengths_df = features_df.select(
            ranker.strength().alias("strength"),
            *aliased_columns(is_good="CAST(NULL AS BOOLEAN)"),
        )
        return replace(ranker, cutoff=_quantile_cutoff(strengths_df, reject_share))

    @classmethod
    def fit_pairs(cls, winners: np.ndarray, losers: np.ndarray) -> QualityRanker:
        """Fit the curves to rank each feature row in `winners` above the corresponding row in `losers`."""
        knots = [
            np.unique(np.quantile(values, _KNOT_QUANTILES))
            for values in np.vstack([winners, losers]).T
        ]

        def expand_ramp_basis(matrix: np.ndarray) -> np.ndarray:
            return np.hstack(
                [
                    np.clip((x[:, None] - x_knots[:-1]) / np.diff(x_knots), 0, 1)
                    for x, x_knots in zip(matrix.T, knots)
                ]
            )

        wins = np.ones(len(winners))
        coefs = fit_logistic(
            expand_ramp_basis(winners) - expand_ramp_basis(losers), wins, wins, _PENALTY
        )
        coefs_by_feature = np.split(
            coefs, np.cumsum([len(x_knots) - 1 for x_knots in knots])[:-1]
        )
        return cls(
            knots,
            [
                np.append(0, np.cumsum(feature_coefs))
                for feature_coefs in coefs_by_feature
            ],
        )

    def strength(self) -> Column:
        """Compute the strength from `features`. A strength difference is the log-odds of preferring one document."""
        knots, heights = self.knots, self.heights

        def compute_strengths(batch: pa.Array) -> pa.Array:
            curves = zip(list_array_to_matrix(batch, _N_FEATURES).T, knots, heights)
            return pa.array(
                sum((np.interp(*curve) for curve in curves), np.zeros(len(batch)))
            )

        return F.arrow_udf(compute_strengths, "double").asNondeterministic()("features")

    def score(self) -> Column:
        """Convert the strength to a score between 0 and 1, mapping the cutoff to `PASS_SCORE`."""
        odds_against = (
            (1 - PASS_SCORE) / PASS_SCORE * F.exp(self.cutoff - self.strength())
        )
        return (1 / (1 + odds_against)).alias("score")


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> DataFrame:
    """Fit a ranker on the documents and return the rows that pass. Identical texts get the same result."""
    ranker = QualityRanker.fit(
        checkpoint(documents.select("doc_id", features())), labels, reject_share
    )
    scored_df = documents.select(F.struct("*").alias("row"), features()).select(
        "row", ranker.score()
    )
    return scored_df.filter(F.col("score") >= PASS_SCORE).select("row.*")


def _sample_distinct_rows(df: DataFrame, n_rows: int) -> pa.Table:
    """Return up to `n_rows` distinct rows with the lowest hashes, sorting only about twice that many.

    The sampling rate is based on the distinct count, so heavily duplicated rows do not shrink the sample.
    """
    row_hash = F.expr(uniform_hash(", ".join(df.columns), seed=0))
    n_distinct = df.select(F.approx_count_distinct(row_hash)).first()[0]
    return (
        df.filter(row_hash * n_distinct < 2 * n_rows)
        .distinct()
        .orderBy(row_hash)
        .limit(n_rows)
        .toArrow()
    )


def _quantile_cutoff(strengths_df: DataFrame, reject_share: float | None) -> float:
    """Choose a quantile from the strength histogram and return the midpoint between the bins on either side.

    Documents in the same bin are kept or dropped together, so `reject_share` is an upper bound.
    """
    counts = aliased_columns(
        n_rows="count(*)", n_good="count_if(is_good)", n_bad="count_if(NOT is_good)"
    )
    histogram = (
        strengths_df.groupBy(F.floor(F.col("strength") / _HISTOGRAM_BIN_WIDTH))
        .agg(*counts)
        .collect()
    )
    bins, *bin_counts = np.array(sorted(histogram)).T
    n_below, good_below, bad_below = (
        np.append(0, np.cumsum(count)) for count in bin_counts
    )

    if reject_share is None:
        # These costs favour keeping a document if its probability of being good is at least PASS_SCORE.
        costs = (1 - PASS_SCORE) * good_below - PASS_SCORE * bad_below
        best_splits = np.flatnonzero(np.isclose(costs, costs.min(), rtol=0))
    else:
        best_splits = np.flatnonzero(n_below <= reject_share * n_below[-1])[-1:]
    padded_bins = np.concatenate([[bins[0] - 2], bins, [bins[-1] + 2]])
    return float(
        _HISTOGRAM_BIN_WIDTH
        * (padded_bins[best_splits[0]] + 1 + padded_bins[best_splits[-1] + 1])
        / 2
    )
