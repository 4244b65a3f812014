"""Queries for the keyword vocabulary, per-request term features and the keyword logistic regression model."""

from pyspark.sql import DataFrame, SparkSession

from bidsift.constants import LABELLED
from bidsift.learning.logistic import KeywordModel
from bidsift.operators.keywords import Vocabulary, add_terms, get_top_terms
from bidsift.operators.labels import propagate_label
from bidsift.operators.ranking import get_top_rows
from bidsift.queries.common import (
    read_all_requests,
    read_labelled_requests,
    read_repaired_requests,
)
from bidsift.sources.storage import resolve_output_dir
from bidsift.sources.tables import read_table


def keyword_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the vocabulary of the labelled requests, with each term's frequencies and IDF."""
    vocabulary = Vocabulary.fit(
        read_labelled_requests(spark, data_dir), numbered="term_index"
    )
    saved_vocabulary = vocabulary.save(
        f"{resolve_output_dir(spark, output_dir)}/vocabulary"
    )
    return saved_vocabulary.table.select(
        "term", "term_index", "df", "n_occurrences", "idf"
    )


def _get_request_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_all_requests(spark, data_dir)
    _, terms_by_text = Vocabulary.fit_and_weigh(
        requests, fitted_on=f"dataset = '{LABELLED}'"
    )
    return add_terms(requests, terms_by_text).selectExpr(
        "dataset", "id", "inline(terms)"
    )


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per request and in-vocabulary term, with its normalized TF-IDF weight."""
    return _get_request_terms(spark, data_dir).drop("n_occurrences")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per request and in-vocabulary term, with its occurrence count."""
    return _get_request_terms(spark, data_dir).drop("weight")


def top_terms_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms for each class, ranked by mean TF-IDF weight."""
    return get_top_terms(read_repaired_requests(spark, data_dir), "taxonomy_pred")


def keyword_logistic_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the keyword model, then predict the HCP probability of each scoring request."""
    model = KeywordModel.fit(
        propagate_label(read_table(spark, data_dir, "bid_requests"))
    )
    saved_model = model.save(f"{resolve_output_dir(spark, output_dir)}/keyword_model")
    return saved_model.score(read_table(spark, data_dir, "scoring_requests")).select(
        "id", "p_hcp"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword model's top ten terms, ranked by absolute coefficient."""
    model = KeywordModel.fit(
        propagate_label(read_table(spark, data_dir, "bid_requests"))
    )
    coefficients = model.vocabulary.table.select("term", "coefficient")
    return get_top_rows(
        coefficients, ["-abs(coefficient)", "term"], 10 if model.has_two_classes else 0
    )
