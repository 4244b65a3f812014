"""Tests for classification metrics against hand-computed values and MLlib's evaluators."""

from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pytest import approx

from bidsift.learning.evaluation import to_predictions, compute_model_metrics
from bidsift.operators.metrics import compute_binary_metrics
from tests.support import create_df


def test_binary_metrics_match_hand_computed_values(spark):
    records = [(1, 1, 0.9)] * 3 + [(1, 0, 0.4)] + [(0, 1, 0.9)] * 2 + [(0, 0, 0.1)] * 4
    predictions_df = create_df(
        spark, records, "actual int, predicted int, score double"
    ).selectExpr("*", "'m' AS model")
    metrics = (
        compute_binary_metrics(predictions_df, ["model"]).drop("model").first().asDict()
    )
    expected = {
        "accuracy": 0.7,
        "auc": 19 / 24,
        "recall": 0.75,
        "precision": 0.6,
        "f1": 2 / 3,
        "kappa": 0.4,
    }
    assert metrics == approx({"n_rows": 10, **expected, "mcc": 0.408248}, abs=1e-6)


def test_auc_matches_mllib(cramped_spark):
    scored_df = cramped_spark.range(2000).selectExpr(
        "int(id % 2) AS label", "array(0D, id % 2 * 20 + id % 97) AS m"
    )
    expected = BinaryClassificationEvaluator(numBins=0).evaluate(
        scored_df.selectExpr("label", "m[1] AS rawPrediction")
    )
    assert compute_model_metrics(
        scored_df, ["m"], [], is_binary=True
    ).first().auc == approx(expected)


def test_multiclass_metrics_match_mllib(spark):
    scores_expr = "transform(sequence(0, 3), k -> double(pmod(hash(id, k), 10) + if(k = id % 7 % 4, 4, 0))) AS m"
    scored_df = spark.range(500).selectExpr("int(id % 7 % 4) AS label", scores_expr)
    metrics = compute_model_metrics(scored_df, ["m"], [], is_binary=False).first()

    predictions_df = to_predictions(scored_df, ["m"], []).selectExpr(
        "double(actual) AS label", "double(predicted) AS prediction"
    )
    mllib_names = {
        "accuracy": "accuracy",
        "recall": "weightedRecall",
        "precision": "weightedPrecision",
        "f1": "f1",
    }
    for name, mllib_name in mllib_names.items():
        assert metrics[name] == approx(
            MulticlassClassificationEvaluator(metricName=mllib_name).evaluate(
                predictions_df
            )
        )
