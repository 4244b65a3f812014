"""Tests for label repair and the train/holdout splits that depend on it."""

import math
from collections import Counter

import pytest

from bidsift.errors import InputError
from bidsift.operators import sampling
from bidsift.operators.labels import (
    LabelRepair,
    build_specialty_lookup,
    propagate_label,
)
from bidsift.queries.splits import approx_stratified_split
from bidsift.sources import schemas
from tests.support import collect_by_id, create_df, requests


@pytest.fixture
def log(spark):
    return requests(
        spark,
        userplatformuid=["a", "a", "b", "b", None, "Unidentified", "c", "c", "d"],
        is_hcp=[1, 0, 0, None, 1, 0, 1, 1, 1],
        taxonomy=["H", None, None, "S", "S", None, "S", "H", "retired"],
    )


@pytest.fixture
def specialties(spark):
    return create_df(spark, [("H", "Heart"), ("S", "Skin")], schemas.SPECIALTIES)


def test_labels_propagate_within_user_but_not_across_anonymous_requests(
    log, specialties
):
    repaired_df = LabelRepair.fit(log, specialties, min_class_rows=0).apply(log)
    assert collect_by_id(repaired_df, "id", "is_h", "tax1", "taxonomy_pred") == [
        (1, 1, "Heart", "Heart"),
        (2, 1, "Heart", "Unknown"),
        (3, 0, None, "Not Doctor"),
        (5, 1, "Skin", "Skin"),
        (6, 0, None, "Not Doctor"),
        (7, 1, "Heart", "Skin"),
        (8, 1, "Heart", "Heart"),
        (9, 1, None, None),
    ]


def test_merges_rare_classes_and_preserves_nulls(log, specialties):
    repaired_df = LabelRepair.fit(
        log, specialties, from_user_mode=True, min_class_rows=4
    ).apply(log)
    assert Counter(collect_by_id(repaired_df, "taxonomy_pred")) == {
        "Heart": 4,
        "Others": 3,
        None: 1,
    }


def test_label_propagation_is_idempotent(log):
    once_df = propagate_label(log)
    twice_df = propagate_label(
        once_df.drop("is_hcp").withColumnRenamed("is_h", "is_hcp")
    )
    assert collect_by_id(twice_df, "is_h") == collect_by_id(once_df, "is_h")


@pytest.mark.parametrize("second_code", ["H", None])
def test_specialty_lookup_rejects_duplicate_or_null_codes(spark, second_code):
    with pytest.raises(InputError, match="null or repeated code"):
        build_specialty_lookup(
            create_df(
                spark, [("H", "Heart"), (second_code, "Skin")], schemas.SPECIALTIES
            )
        )


def test_stratified_split_rounds_holdout_size_for_small_strata(spark):
    stratum_sizes = {"one": 1, "two": 2, "three": 3, "ten": 10, None: 13}
    requests_df = requests(spark, taxonomy=list(Counter(stratum_sizes).elements()))
    holdout_df = sampling.stratified_split(requests_df, ["taxonomy"]).filter(
        "dataset = 'holdout'"
    )
    assert Counter(collect_by_id(holdout_df, "taxonomy")) == {
        "three": 1,
        "ten": 2,
        None: 3,
    }


def test_hash_split_is_stable_when_rows_are_added(spark):
    before, after = (
        collect_by_id(sampling.split_by_hash(spark.range(size)), "dataset")
        for size in (500, 900)
    )
    assert before == after[:500]


def test_hash_split_is_approximately_stratified(spark, sample_dir):
    strata = approx_stratified_split(spark, sample_dir).groupBy(*sampling.LABEL_STRATA)
    for row in (
        strata.pivot("dataset", ["train", "holdout"]).count().fillna(0).collect()
    ):
        size = row.train + row.holdout
        assert abs(row.holdout - 0.2 * size) <= 2 * math.sqrt(size) + 1
