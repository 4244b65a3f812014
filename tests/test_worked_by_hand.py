"""Check query results and written outputs against small, hand-computed examples."""

import csv
from math import sqrt

import pyarrow.parquet as pq
import pytest
from pytest import approx

from bidsift.learning.encoding import (
    BINARY_CLASSES,
    FeatureEncoder,
    compute_category_stats,
)
from bidsift.queries import encodings, enrichment, score_logs
from tests.support import create_df, write_tables

AUDIT = [
    (1, "u1", 0, 1, "A"),
    (2, "u2", 0, 0, "A"),
    (3, "u3", 1, 1, "B"),
    (4, "known", 0, None, "C"),
]

# Model p is correct on all three labelled requests, q misclassifies request 2, and m (margins only) misclassifies 1 and 3.
HCP_SCORES = [
    *[
        (1, "p", 0.9, None),
        (2, "p", 0.2, None),
        (3, "p", 0.7, None),
        (4, "p", 0.5, None),
        (4, "p", 0.5, None),
    ],
    *[
        (1, "q", 0.6, None),
        (2, "q", 0.8, None),
        (3, "q", 0.87655, None),
        (4, "q", None, None),
    ],
    *[
        (1, "m", None, -1.0),
        (2, "m", None, 0.0),
        (3, "m", None, -2.0),
        (4, "m", None, 3.0),
    ],
]

# Model s predicts A, B, B and, on a tie, A. Model t scores only request 1 and misclassifies it.
SPECIALTY_SCORES = [
    *[
        (1, "s", "A", 0.8),
        (1, "s", "B", 0.2),
        (2, "s", "A", 0.4),
        (2, "s", "B", 0.6),
        (3, "s", "B", 1.0),
    ],
    *[(4, "s", "A", 0.5), (4, "s", "B", 0.5), (4, "s", "B", 0.5), (1, "t", "B", 0.9)],
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    requests = [{"id": 1, "userplatformuid": "known", "is_hcp": 1}]
    tables = {
        "audit_requests": AUDIT,
        "hcp_scores": HCP_SCORES,
        "specialty_scores": SPECIALTY_SCORES,
    }
    return write_tables(
        tmp_path_factory.mktemp("by_hand"), bid_requests=requests, **tables
    )


def assert_rows_equal(df, expected):
    assert sorted(map(tuple, df.collect())) == [approx(row) for row in sorted(expected)]


def csv_rows(folder):
    readers = (
        csv.DictReader(file.read_text().splitlines()) for file in folder.glob("*.csv")
    )
    return sorted(tuple(row.values()) for reader in readers for row in reader)


def test_predict_labels_returns_and_writes_predictions(spark, folder, tmp_path):
    labels_df = score_logs.predict_labels(spark, folder, str(tmp_path))
    assert_rows_equal(
        labels_df.filter("id > 2").drop("task"),
        [
            *[
                ("p", 3, "1", 0.7),
                ("p", 4, "0", 0.5),
                ("q", 3, "1", 0.8766),
                ("m", 3, "0", None),
                ("m", 4, "1", None),
            ],
            *[("s", 3, "B", 1.0), ("s", 4, "A", 0.5)],
        ],
    )
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 11 + 5
    )


def test_top_models_are_ranked_by_mean_fold_accuracy(spark, folder):
    expected = [
        ("hcp", 1, "p", 2, 1.0),
        ("hcp", 2, "q", 2, 0.75),
        ("hcp", 3, "m", 2, 0.25),
    ]
    expected += [
        ("specialty", 1, "s", 2, (1 / 3 + 1) / 2),
        ("specialty", 2, "t", 1, 0.0),
    ]
    assert_rows_equal(score_logs.top_models(spark, folder), expected)


def test_binary_blends_use_hard_voting_with_margin_only_model(spark, folder):
    soft = [
        (1, 2, "soft", 0.75, 1),
        (2, 2, "soft", 0.5, 0),
        (3, 2, "soft", 0.788275, 1),
        (4, 1, "soft", 0.5, 0),
    ]
    hard = [
        (1, 3, "hard", None, 1),
        (2, 3, "hard", None, 0),
        (3, 3, "hard", None, 1),
        (4, 2, "hard", None, 0),
    ]
    expected = [("blend2", *row) for row in soft] + [("blend5", *row) for row in hard]
    assert_rows_equal(score_logs.blend_models_hcp(spark, folder), expected)


def test_specialty_blends_score_missing_class_as_zero(spark, folder):
    rows = [
        (1, 2, "B", (0.2 + 0.9) / 2),
        (2, 1, "B", 0.6),
        (3, 1, "B", 1.0),
        (4, 1, "A", 0.5),
    ]
    expected = [(blend, *row) for blend in ("blend2", "blend5") for row in rows]
    assert_rows_equal(score_logs.blend_models_specialty(spark, folder), expected)


def test_cascade_overrides_prediction_for_known_user_and_writes_both_results(
    spark, folder, tmp_path
):
    result_df = score_logs.cascade_predict(spark, folder, str(tmp_path))
    assert_rows_equal(result_df, [(1, 1, "B"), (2, 0, None), (3, 1, "B"), (4, 1, "A")])
    expected_csv = [("1", "1", "B"), ("2", "0", ""), ("3", "1", "B"), ("4", "1", "A")]
    assert sorted(map(csv_rows, tmp_path.iterdir())) == [
        [row[:2] for row in expected_csv],
        expected_csv,
    ]


def test_per_class_roc_curve_scores_missing_class_as_zero(spark, folder):
    curve_df = score_logs.roc_curve_specialty(spark, folder).filter(
        "model = 's' AND specialty = 'A'"
    )
    points = [
        (0.8, 1, 0, 0.5, 0.0),
        (0.5, 1, 1, 0.5, 0.5),
        (0.4, 2, 1, 1.0, 0.5),
        (0.0, 2, 2, 1.0, 1.0),
    ]
    assert_rows_equal(curve_df.drop("model", "specialty"), points)


def test_per_class_roc_auc_with_micro_and_macro_averages(spark, folder):
    # Micro average: the positives 1.0 and 0.8 rank above all five negatives, and 0.4 ranks above two.
    expected = [
        ("s", "A", 2, 2, 0.75),
        ("s", "B", 1, 3, 1.0),
        ("s", "(micro)", 3, 5, 12 / 15),
    ]
    expected += [("s", "(macro)", None, None, 0.875), ("t", "(macro)", None, None, 0.0)]
    expected += [("t", "B", 0, 1, 0.0), ("t", "(micro)", 0, 1, 0.0)]
    assert_rows_equal(score_logs.roc_auc_specialty(spark, folder), expected)


def test_multiclass_kappa_and_mcc(spark, tmp_path):
    # Two of four predictions are correct. The true (2, 1, 1) and predicted (2, 2, 0) class counts have dot product 6.
    audit = [
        (id_, user, 0, is_hcp, specialty) for id_, user, _, is_hcp, specialty in AUDIT
    ]
    folder = write_tables(
        tmp_path, audit_requests=audit, specialty_scores=SPECIALTY_SCORES
    )
    metrics = (
        score_logs.classification_metrics_specialty(spark, folder)
        .filter("model = 's'")
        .first()
    )
    assert (metrics.accuracy, metrics.recall, metrics.precision) == approx(
        (0.5, 0.5, 0.375)
    )
    assert (metrics.kappa, metrics.mcc) == approx(
        ((8 - 6) / (16 - 6), (8 - 6) / sqrt((16 - 8) * (16 - 6)))
    )


def test_per_class_m_estimate_encoding_for_two_sites(spark, tmp_path):
    visits = [("one", "a")] * 10 + [("one", "b")] * 5 + [("two", "b")] * 25
    requests = [
        {"id": id_, "url": f"http://{site}.example/", "taxonomy": code, "is_hcp": 1}
        for id_, (site, code) in enumerate(visits)
    ]
    folder = write_tables(
        tmp_path, bid_requests=requests, specialties=[("a", "A"), ("b", "B")]
    )
    expected = [
        ("one", "A", 15, 10, 0.25, 10.25 / 16),
        ("one", "B", 15, 5, 0.75, 5.75 / 16),
    ]
    expected += [
        ("two", "A", 25, 0, 0.25, 0.25 / 26),
        ("two", "B", 25, 25, 0.75, 25.75 / 26),
    ]
    assert_rows_equal(encodings.m_estimate_encode_per_class(spark, folder), expected)


def test_all_feature_encoding_types(spark):
    schema = "id long, target string, size int, is_new boolean, pair string, few string, many string"
    records = [
        (
            id_,
            str(int(id_ < 51)),
            0,
            False,
            "ab"[id_ % 2],
            str(id_ % 100),
            str(id_ % 101),
        )
        for id_ in range(102)
    ]
    train_df = create_df(spark, records, schema)
    feature_cols = train_df.columns[2:]
    encoder = FeatureEncoder.fit(
        train_df,
        compute_category_stats(train_df, feature_cols),
        feature_cols,
        BINARY_CLASSES,
    )

    test_df = create_df(
        spark,
        [(1, None, 7, True, "b", "3", "1"), (2, None, 0, False, "a", "new", "new")],
        schema,
    )
    expected = [
        (1, "size", 7),
        (1, "is_new", 1),
        (1, "pair", 1),
        (1, "few=3", 1),
        (1, "many", 0.75),
        (2, "many", 0.5),
    ]
    assert_rows_equal(encoder.long_form(test_df, ["id"]), expected)


def test_ip_scope_writes_request_counts_per_scope(spark, tmp_path):
    addresses = ["10.x", "172.31.0.1", "172.32.0.1", "127.0.0.1", None]
    folder = write_tables(
        tmp_path,
        bid_requests=[
            {"id": id_, "bidrequestip": ip} for id_, ip in enumerate(addresses)
        ],
    )
    enrichment.ip_scope(spark, folder, f"{tmp_path}/out")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/requests_per_scope"),
        [("Private", 2), ("Public", 3)],
    )
