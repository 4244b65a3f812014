"""Tests for category bucketing, encoders and term weights using worked examples."""

import pytest
from pytest import approx

from bidsift.operators import buckets
from bidsift.operators.buckets import LevelAllowlists
from bidsift.operators.encoders import encode_levels, fit_target_stats
from bidsift.operators.imputation import impute_mode
from bidsift.operators.keywords import Vocabulary, add_terms
from bidsift.operators.levels import LevelStats
from tests.support import collect_by_id, requests


def make_city_requests(spark, cities, labels=None):
    return requests(
        spark, usercity=cities, is_hcp=labels or [0] * len(cities)
    ).withColumnRenamed("is_hcp", "is_h")


@pytest.mark.parametrize("inline_limit", [100, 0])
def test_only_levels_above_threshold_are_allowlisted(
    spark, tmp_path, monkeypatch, inline_limit
):
    monkeypatch.setattr(buckets, "MAX_INLINE_LEVELS", inline_limit)
    stats = LevelStats.fit(
        make_city_requests(
            spark, ["nine"] * 9 + ["ten"] * 10 + ["rest"] * 981 + [None] * 500
        ),
        ["usercity"],
    )
    test_df = make_city_requests(spark, ["nine", "ten", "rest", "unseen", None])

    LevelAllowlists.fit(stats, {"usercity": 0.009}, {}).save(str(tmp_path))
    by_share_df = LevelAllowlists.load(spark, str(tmp_path)).bucket(test_df)
    assert by_share_df.columns == [*test_df.columns, "usercity_top"]
    assert collect_by_id(by_share_df, "usercity_top") == [
        "Others",
        "ten",
        "rest",
        "Others",
        "Others",
    ]

    by_count_df = LevelAllowlists.fit(stats, {}, {"usercity": 10}).bucket(test_df)
    assert collect_by_id(by_count_df, "usercity_top") == [
        "Others",
        "Others",
        "rest",
        "Others",
        "Others",
    ]


def test_impute_mode_replaces_only_sentinel_and_breaks_ties_by_lowest_value(spark):
    df = make_city_requests(spark, ["b", "b", "B", "B", "Unknown", None, None, None])
    imputed_df = impute_mode(df, LevelStats.fit(df, ["usercity"]), "usercity")
    assert collect_by_id(imputed_df, "usercity") == [
        "b",
        "b",
        "B",
        "B",
        "B",
        None,
        None,
        None,
    ]


def test_reloaded_stats_encode_seen_null_and_unseen_levels(spark, tmp_path):
    train_df = make_city_requests(
        spark, ["a"] * 3 + ["b"] + [None] * 6, [1, 1, 0, 0, 1, 1, 1, 0, 0, 0]
    )
    fit_target_stats(train_df, ["usercity"]).save(str(tmp_path))
    encoded_df = encode_levels(
        make_city_requests(spark, ["a", "b", None, "new"]),
        LevelStats.load(spark, str(tmp_path)),
        ["usercity"],
    )
    assert collect_by_id(encoded_df, "usercity_mee", "usercity_ce") == [
        (0.625, 3),
        (0.25, 1),
        (0.5, 6),
        (0.5, 0),
    ]


def test_column_with_only_unique_levels_encodes_as_prior(spark):
    train_df = make_city_requests(spark, ["a", "b", "c", None], [1, 0, 0, 0])
    encoded_df = encode_levels(
        train_df, fit_target_stats(train_df, ["usercity"]), ["usercity"]
    )
    assert collect_by_id(encoded_df, "usercity_mee") == [0.25] * 4


def test_term_weights_drop_unseen_terms_before_normalizing(spark, tmp_path):
    texts = ["Heart care|heart", "skin care", "A"]
    Vocabulary.fit(requests(spark, keywords=texts), "term_rank").save(str(tmp_path))
    test_df = requests(spark, keywords=[*texts, "heart unseen", None])
    terms_df = add_terms(test_df, Vocabulary.load(spark, str(tmp_path)).weigh(test_df))

    def approx_weight(weight):
        return approx(weight, abs=1e-6)

    assert collect_by_id(terms_df, "terms") == [
        [
            ("care", 0, 1, approx_weight(0.355432)),
            ("heart", 1, 2, approx_weight(0.934702)),
        ],
        [
            ("care", 0, 1, approx_weight(0.605349)),
            ("skin", 2, 1, approx_weight(0.795961)),
        ],
        [],
        [("heart", 1, 1, approx_weight(1))],
        [],
    ]
