"""Tests for feature vector contents and the query plan that builds them."""

import numpy as np

from bidsift.learning.vectors import FEATURES_COL, Vectorizer
from tests.support import collect_by_id, get_physical_plan


def test_vectorizer_encodes_features_without_map_lookups_or_reading_term_text(
    spark, tmp_path, capsys
):
    ranks_expr = "slice(array(3L, id % 4), 1, int(id % 3))"
    spark.range(0, 330, 1, 1).selectExpr(
        "id",
        "string(id % 2) AS target",
        "if(id = 7, NULL, concat('c', id % if(id < 300, 3, 5))) AS colour",
        "id % 5 = 0 AS flag",
        "concat('site ', id % 101) AS site",
        "concat('c', id % 2) AS side",
        f"transform({ranks_expr}, n -> struct(string(n) AS term, n AS term_rank, 2D AS weight)) AS terms",
    ).write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    vectorizer = Vectorizer.fit(
        df.filter("id < 300"), ["colour", "flag", "site", "side"], 4, ["0", "1"]
    )

    feature_names = vectorizer.encoder.names
    expected = np.zeros((330, vectorizer.width))
    for id_, name, value in vectorizer.encoder.long_form(
        vectorizer.categories.transform(df), ["id"]
    ).collect():
        expected[id_, feature_names.index(name)] = value
    for id_, _, rank, weight in df.selectExpr("id", "inline(terms)").collect():
        expected[id_, len(feature_names) + rank] += weight
    vectors_df = vectorizer.transform(df, ["id"])
    assert "map(keys" not in get_physical_plan(vectors_df)
    vectors_df.explain("formatted")
    assert (
        "terms:array<struct<term_rank:bigint,weight:double>>" in capsys.readouterr().out
    )
    np.testing.assert_array_equal(
        [vector.toArray() for vector in collect_by_id(vectors_df, FEATURES_COL)],
        expected,
    )
