"""Tests that per-row expressions use Spark codegen and stay within the JVM's JIT method size limit."""

import re

import pytest

from bidsift.learning.tasks import FEATURE_COLUMNS
from bidsift.learning.vectors import Vectorizer
from bidsift.operators.features import FeatureSettings, FeatureState
from bidsift.queries.common import agent_rules, add_row_features, read_repaired_requests
from bidsift.sources.tables import read_table
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(0, 30, 1, 1).selectExpr(
        "id",
        "string(id % 2) AS target",
        "if(id = 7, NULL, concat('c', id % 3)) AS colour",
        "if(id = 9, NULL, id % 3) AS size",
        "array(struct(id % 4 AS term_rank, 1D AS weight)) AS terms",
    )


@pytest.fixture(scope="module")
def vectorizer(rows):
    return Vectorizer.fit(rows, ["colour", "size"], 4, ["0", "1"])


def test_long_form_encoding_avoids_interpreted_lambdas(rows, vectorizer):
    long_df = vectorizer.encoder.long_form(rows, ["id"])
    assert "lambdafunction" not in get_physical_plan(long_df)
    assert sorted(long_df.filter("id IN (2, 7)").collect()) == [
        (2, "colour=c2", 1),
        (2, "size", 2),
        (7, "size", 1),
    ]


def test_vectorizer_avoids_interpreted_lambdas_and_explode(rows, vectorizer):
    plan = get_physical_plan(vectorizer.transform(rows, ["id"]))
    assert "lambdafunction" not in plan and "Generate" not in plan


@pytest.fixture(scope="module")
def featurized(spark, odd_dir):
    session = spark.newSession()
    labelled_df = add_row_features(
        session, odd_dir, read_repaired_requests(session, odd_dir)
    )
    state = FeatureState.fit(
        labelled_df, agent_rules(session, odd_dir), FeatureSettings()
    )
    features_df = state.featurize(read_table(session, odd_dir, "scoring_requests"))
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return features_df


def get_max_method_size(df, capsys):
    df.explain("codegen")
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    )


def test_model_feature_codegen_stays_within_jit_method_limit(featurized, capsys):
    assert (
        get_max_method_size(featurized.select("id", *FEATURE_COLUMNS, "terms"), capsys)
        <= 8_000
    )


def test_full_feature_table_codegen_stays_within_jit_method_limit(featurized, capsys):
    assert get_max_method_size(featurized.select("*"), capsys) <= 8_000
