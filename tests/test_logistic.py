"""Tests for the keyword model and logged-score stacker against a dense Newton's method reference."""

import numpy as np
import pytest
from pytest import approx

from bidsift.errors import InputError
from bidsift.learning.logistic import KeywordModel, LoggedScoreStacker
from bidsift.queries import (
    keywords,
    keywords_sql,
    labels_sql,
    score_logs,
    score_logs_sql,
)
from tests.support import collect_by_id, requests, run_sql, write_tables


def predict_probabilities(features, coefficients):
    return 1 / (1 + np.exp(-(features @ coefficients[:-1] + coefficients[-1])))


def fit_newton_reference(features, labels):
    """Fit L2-regularized logistic regression and return the coefficients, with the intercept last."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    coefficients = np.zeros(design.shape[1])
    for _ in range(15):
        p = predict_probabilities(features, coefficients)
        gradient = design.T @ (p - labels) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            design.T * (p * (1 - p)) @ design + penalty, gradient
        )
    return coefficients


def test_keyword_model_matches_newton_reference(spark, odd_dir, tmp_path):
    tfidf = run_sql(keywords_sql.TFIDF, odd_dir).to_pandas()
    tfidf = tfidf.pivot(index=["dataset", "id"], columns="term", values="weight")
    labels = run_sql(labels_sql.PROPAGATE_LABEL, odd_dir).to_pandas()
    ref_coefs = fit_newton_reference(
        tfidf.loc["labelled"].reindex(labels.id).fillna(0).to_numpy(),
        labels.is_h.to_numpy(),
    )
    coef_by_term = dict(zip(tfidf.columns, ref_coefs))

    scored = keywords.keyword_logistic_model(spark, odd_dir, str(tmp_path)).toPandas()
    assert (
        sorted(scored.id)
        == run_sql("SELECT id FROM scoring_requests ORDER BY id", odd_dir)[
            "id"
        ].to_pylist()
    )
    expected = predict_probabilities(
        tfidf.loc["scoring"].reindex(scored.id).fillna(0).to_numpy(), ref_coefs
    )
    np.testing.assert_allclose(scored.p_hcp, expected, atol=1e-5)

    loaded = KeywordModel.load(spark, f"{tmp_path}/keyword_model")
    assert dict(
        loaded.vocabulary.table.select("term", "coefficient").collect()
    ) == approx(coef_by_term, abs=1e-4)

    ranking = keywords.feature_importance(spark, odd_dir).orderBy("position").collect()
    assert [abs(row.coefficient) for row in ranking] == approx(
        sorted(abs(ref_coefs[:-1]), reverse=True)[:10], abs=1e-4
    )
    assert [row.coefficient for row in ranking] == approx(
        [coef_by_term[row.term] for row in ranking], abs=1e-4
    )


@pytest.mark.parametrize(
    ("labels", "text", "expected"),
    [([1, 1], "heart", 1), ([0, 0], "heart", 0), ([1, 0, 0, 0], None, 0.25)],
)
def test_keyword_model_predicts_base_rate_with_single_class_or_no_keywords(
    spark, tmp_path, labels, text, expected
):
    records = [
        {"id": id_, "is_hcp": label, "keywords": text}
        for id_, label in enumerate(labels)
    ]
    input_dir = write_tables(
        tmp_path,
        bid_requests=records,
        scoring_requests=[{"id": 1, "keywords": "heart"}],
    )
    assert keywords.keyword_logistic_model(spark, input_dir).collect() == [
        (1, approx(expected))
    ]
    assert keywords.feature_importance(spark, input_dir).collect() == []


def test_rejects_oversized_vocabulary_instead_of_merging_terms(spark, monkeypatch):
    requests_df = requests(
        spark, keywords=["aa"] * 3 + ["bb", "cc"], is_hcp=[0, 0, 0, 1, 1]
    )
    monkeypatch.setattr("bidsift.learning.training_set.MAX_MODEL_NUMBERS", 2)
    with pytest.raises(InputError, match="needs 3 numbers"):
        KeywordModel.fit(requests_df.withColumnRenamed("is_hcp", "is_h"))


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_stacks_match_newton_reference(spark, request, tmp_path, folder):
    folder = request.getfixturevalue(folder)
    ranking_sql = f"SELECT model FROM ({score_logs_sql.TOP_MODELS}) WHERE task = 'hcp' ORDER BY position"
    members = run_sql(ranking_sql, folder)["model"].to_pylist()
    scores = run_sql(
        "SELECT DISTINCT id, model, coalesce(p_hcp, margin) AS score FROM hcp_scores",
        folder,
    ).to_pandas()
    scores = scores.pivot(index="id", columns="model", values="score")
    audit = run_sql("FROM audit_requests WHERE cv_fold IS NOT NULL", folder).to_pandas()
    labels = audit.set_index("id").is_hcp.reindex(scores.index)
    train_mask = labels.notna().to_numpy()

    result_df = score_logs.stack_models(spark, folder, str(tmp_path))
    for name, size in score_logs.STACKS.items():
        features = scores[members[:size]].fillna(scores[train_mask].mean()).to_numpy()
        ref_coefs = fit_newton_reference(
            features[train_mask], labels[train_mask].to_numpy()
        )
        stack_df = result_df.where(f"stack = '{name}'")
        assert collect_by_id(stack_df, "trained_on") == train_mask.tolist()
        np.testing.assert_allclose(
            collect_by_id(stack_df, "p_hcp"),
            predict_probabilities(features, ref_coefs),
            atol=1e-6,
        )
        assert (
            LoggedScoreStacker.load(spark, f"{tmp_path}/{name}.json").members
            == members[:size]
        )


@pytest.mark.parametrize(("cv_fold", "expected"), [(0, 1.0), (None, None)])
def test_stacks_handle_single_class_or_empty_training_data(
    spark, tmp_path, cv_fold, expected
):
    scores = [(1, "m", 0.2, None), (2, "m", None, None)]
    audit = [(1, "u", cv_fold, 1, None)]
    result_df = score_logs.stack_models(
        spark, write_tables(tmp_path, hcp_scores=scores, audit_requests=audit)
    )
    assert collect_by_id(result_df, "p_hcp") == [expected] * 4
