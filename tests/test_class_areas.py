"""Tests that per-class AUC from score arrays matches a brute-force comparison of all positive-negative pairs."""

import numpy as np
import pytest

from bidsift.operators.class_areas import SLICE_ROWS, compute_dense_class_auc
from tests.support import create_df


@pytest.mark.parametrize("slice_rows", [SLICE_ROWS, 15])
def test_auc_is_exact_with_ties_and_unscored_class_for_any_slice_size(
    spark, slice_rows
):
    rng = np.random.default_rng(6)
    labels = rng.integers(-1, 3, 200)
    scores = np.round(rng.normal(size=(200, 3)) + (labels[:, None] == np.arange(3)), 1)
    records = [
        (index % 2, int(label), row_scores.tolist())
        for index, (label, row_scores) in enumerate(zip(labels, scores))
    ]
    scores_df = create_df(
        spark, records, "fold int, actual int, class_scores array<double>"
    ).repartition(3)

    auc_rows = compute_dense_class_auc(scores_df, ["fold"], slice_rows).collect()
    assert len(auc_rows) == 8
    for fold, label, n_positive, auc in auc_rows:
        class_scores = scores[fold::2, label] * (label >= 0)
        is_positive = labels[fold::2] == label
        assert n_positive == is_positive.sum()
        assert auc == pytest.approx(
            (
                1
                + np.sign(
                    class_scores[is_positive, None] - class_scores[~is_positive]
                ).mean()
            )
            / 2,
            abs=1e-12,
        )
