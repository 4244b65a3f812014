"""Tests for the pairwise quality ranker. All low-quality texts are synthetic."""

import random

import numpy as np
import pytest

from bidsift.llm import queries
from bidsift.llm.quality import PASS_SCORE, QualityRanker, drop_low_quality, features
from bidsift.sources.storage import checkpoint
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    preserves_colliding_columns,
    generate_text,
    read_sample_rows,
    with_colliding_columns,
)
from tests.support import data_dir, create_df

LABELS_SCHEMA = "doc_id long, quality int"
PREFERENCES_SCHEMA = "winner_id long, loser_id long"


def corpus():
    """Generate (doc_id, text) rows where every fourth text is low quality: all caps or one repeated word."""
    rng = random.Random(15)
    texts = [generate_text(rng, rng.randint(30, 90)) for _ in range(160)]
    corruptions = {
        0: lambda text: text.upper().replace(" ", "!! "),
        4: lambda text: f"{text.split()[0]} " * len(text.split()),
    }
    return [
        (id_, corruptions.get(id_ % 8, str)(text)) for id_, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [(None, 0), (1, None), (2, 1), (2, 0), (3, 0), (5000, 0)]
    return create_df(
        spark,
        [(id_, int(id_ % 4 > 0)) for id_ in range(80)] + edge_cases,
        LABELS_SCHEMA,
    )


def test_quality_scores_are_accurate_on_held_out_labels(spark, sample_dir):
    true_labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in true_labels
            ]
        )
        >= 0.97
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    spark.read.parquet(f"{input_dir}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flip_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    flipped_df = spark.read.parquet(f"{input_dir}/labels.parquet").selectExpr(
        "doc_id", flip_expr
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    original_scores, flipped_scores = (
        sorted(queries.quality_scores(spark, path).collect())
        for path in (input_dir, str(tmp_path))
    )
    assert original_scores == flipped_scores


def test_drops_unlabelled_low_quality_documents_even_with_clean_prefix(spark, labels):
    corrupted_text = f"{generate_text(random.Random(16), 2_000)} {'KALO!! ' * 150_000}"
    df = with_colliding_columns(
        documents(spark, [*corpus(), (200, corrupted_text), *EDGE_CASE_ROWS])
    )
    retained_rows = drop_low_quality(df, labels).collect()
    assert {row.doc_id for row in retained_rows} & set(range(201)) == {
        id_ for id_ in range(160) if id_ % 4
    }
    assert preserves_colliding_columns(retained_rows)


def test_reject_share_sets_fraction_of_documents_dropped(spark, labels):
    assert (
        80
        <= drop_low_quality(
            documents(spark, corpus()), labels, reject_share=0.5
        ).count()
        <= 84
    )


def test_scores_default_to_one_half_without_training_pairs(spark):
    features_df = checkpoint(
        documents(spark, EDGE_CASE_ROWS).select("doc_id", features())
    )
    ranker = QualityRanker.fit(features_df, create_df(spark, [(903, 1)], LABELS_SCHEMA))
    assert [
        row.score for row in features_df.select(ranker.score()).collect()
    ] == pytest.approx([0.5] * len(EDGE_CASE_ROWS))


def test_fit_preferences_generalizes_to_unrated_documents(spark):
    features_df = checkpoint(documents(spark, corpus()).select("doc_id", features()))
    pairs = [
        (loser_id + offset, loser_id)
        for loser_id in range(0, 80, 4)
        for offset in (1, 2, 3)
    ]
    edge_cases = [(None, 0), (1, None), (2, 2), (1, 0), (5000, 1)]
    ranker = QualityRanker.fit_preferences(
        features_df,
        create_df(spark, pairs + edge_cases, PREFERENCES_SCHEMA),
        reject_share=0.25,
    )
    scores = features_df.select("doc_id", ranker.score()).collect()
    assert {doc_id for doc_id, score in scores if score < PASS_SCORE} == set(
        range(0, 160, 4)
    )


@pytest.mark.parametrize("pairs", [[], [(903, 5000), (None, 903)]])
def test_fit_preferences_returns_default_ranker_without_valid_pairs(spark, pairs):
    features_df = checkpoint(
        documents(spark, EDGE_CASE_ROWS).select("doc_id", features())
    )
    assert (
        QualityRanker.fit_preferences(
            features_df, create_df(spark, pairs, PREFERENCES_SCHEMA), 0.5
        )
        == QualityRanker()
    )


def test_duplicate_documents_do_not_skew_training_sample(spark):
    _, duplicate_text = corpus()[1]
    rows = corpus() + [(id_, duplicate_text) for id_ in range(1001, 21_001, 4)]
    features_df = checkpoint(documents(spark, rows).select("doc_id", features()))
    labels_df = create_df(
        spark, [(id_, int(id_ % 4 > 0)) for id_, _ in rows], LABELS_SCHEMA
    )
    input_dfs = (features_df, features_df.filter("doc_id < 160"))
    with_duplicates, without_duplicates = (
        QualityRanker.fit(df, labels_df, sample_rows=80) for df in input_dfs
    )
    assert np.concatenate(with_duplicates.heights) == pytest.approx(
        np.concatenate(without_duplicates.heights)
    )


def test_fit_pairs_recovers_feature_effects_from_noisy_comparisons():
    rng = np.random.default_rng(1)
    left, right = rng.random((2, 40_000, 2))
    left_wins = rng.random((40_000, 1)) < 1 / (1 + np.exp(-3 * (left - right)[:, :1]))
    ranker = QualityRanker.fit_pairs(
        np.where(left_wins, left, right), np.where(left_wins, right, left)
    )
    effects = [
        np.diff(np.interp([0.1, 0.9], *curve))[0]
        for curve in zip(ranker.knots, ranker.heights)
    ]
    assert effects == pytest.approx([2.4, 0], abs=0.12)
