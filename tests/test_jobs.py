"""Tests for job outputs, rerun behavior and the CLI."""

import json
from dataclasses import replace
from itertools import product

import pyarrow.parquet as pq
import pytest

from bidsift import cli
from bidsift.errors import InputError
from bidsift.operators.features import FeatureSettings
from bidsift.plans.inputs import Inputs, InputPaths
from bidsift.plans.preprocessing import VARIANTS, FeatureTables, build_feature_tables
from bidsift.queries.feature_tables_sql import BUILD_FEATURE_TABLES
from bidsift.sources import schemas
from bidsift.sources.tables import read_result
from tests.support import (
    assert_tables_equal,
    collect_by_id,
    data_dir,
    run_sql,
    write_tables,
)


def test_rerun_overwrites_all_variant_tables_and_state(spark, odd_dir, tmp_path):
    inputs = Inputs.read(spark, InputPaths.in_folder(odd_dir))
    custom_settings = FeatureSettings(
        split_by_user=True, encode_octets=False, encode_out_of_fold=True
    )
    first_run = build_feature_tables(inputs, str(tmp_path), custom_settings)
    single_request_sites = first_run.features.where(
        "dataset = 'train' AND base_path_ce = 1"
    ).toPandas()
    assert (
        single_request_sites.is_h.nunique() == 2
        and single_request_sites.base_path_mee.std() < 0.05
    )
    assert first_run.features.where(
        "NOT ip1_mee <=> ip1 OR NOT ip3_ce <=> ip3"
    ).isEmpty()
    assert (
        first_run.features.where("userplatformuid = 'shared' AND is_h = 1")
        .select("dataset")
        .distinct()
        .count()
        == 1
    )

    build_feature_tables(inputs, str(tmp_path))
    tables = FeatureTables.load(spark, str(tmp_path))
    assert tables.state.settings == FeatureSettings()
    expected = run_sql(BUILD_FEATURE_TABLES, odd_dir)
    sum_sql = {
        "weight": "0D, (a, b) -> a + b) AS tfidf_sum",
        "n_occurrences": "0L, (a, b) -> a + b) AS term_count_sum",
    }
    for (name, (encoder, term_field)), dataset in product(
        VARIANTS.items(), ["train", "holdout", "scoring"]
    ):
        variant_df = tables.variant(name, dataset)
        assert variant_df.schema == tables.variant(name, "train").schema
        assert {*schemas.BID_REQUESTS.names, "code", "ip4", "device_brand"} <= set(
            variant_df.columns
        )
        assert ("usercity_mee" in variant_df.columns) != (
            "usercity_ce" in variant_df.columns
        )
        actual_df = variant_df.selectExpr(
            "id",
            f"usercity_{encoder}",
            f"aggregate(terms.{term_field}, {sum_sql[term_field]}",
        )
        sql = f"SELECT {', '.join(actual_df.columns)} FROM expected WHERE dataset = '{dataset}'"
        assert_tables_equal(
            actual_df.toArrow(), run_sql(sql, odd_dir, expected=expected)
        )
    assert (
        sum(pq.read_table(tmp_path / "report/labels")["n_rows"].to_pylist())
        == expected.num_rows
    )
    shapes = json.loads((tmp_path / "report/shapes.json").read_text())
    assert shapes["scoring_requests"] == {
        "n_rows": shapes["scoring"]["n_rows"],
        "n_columns": 12,
    }


def test_rerun_with_fewer_variants_and_different_datasets_leaves_no_stale_tables(
    spark, odd_dir, tmp_path
):
    inputs = Inputs.read(spark, InputPaths.in_folder(odd_dir))
    build_feature_tables(inputs, str(tmp_path), variants=["ce_counts"])
    tables = build_feature_tables(
        inputs, str(tmp_path), variants=(), with_holdout=False
    )

    assert {path.name for path in tmp_path.glob("variants/*/dataset=*")} == {
        "dataset=labelled",
        "dataset=scoring",
    }
    variant_df = tables.variant("ce_counts", "scoring")
    features_df = tables.features.where("dataset = 'scoring'")
    assert collect_by_id(variant_df, "usercity_ce") == collect_by_id(
        features_df, "usercity_ce"
    )


def test_duplicate_request_id_fails_job_before_writing(spark, tmp_path):
    input_dir = write_tables(tmp_path, bid_requests=[{"id": 1, "is_hcp": 1}] * 2)
    with pytest.raises(InputError, match="bid_requests has a null or repeated id"):
        build_feature_tables(
            Inputs.read(spark, InputPaths.in_folder(input_dir)), f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()


def test_cli_trains_and_scores_from_csv(spark, tmp_path):
    for name in ("bid_requests", "scoring_requests", "specialties"):
        table = (
            pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet")
            .to_pandas()
            .replace(r"[\r\n]", "", regex=True)
        )
        table.rename(columns=str.upper).to_csv(
            tmp_path / f"{name}.csv", index=False, encoding="latin-1"
        )

    cli.main(
        f"""refit --requests {tmp_path}/bid_requests.csv --specialties {tmp_path}/specialties.csv
        --hcp-family ridge --specialty-family bayes --output {tmp_path}/fit""".split()
    )
    cli.main(
        f"""score --classifier {tmp_path}/fit/classifier --scoring {tmp_path}/scoring_requests.csv
        --output {tmp_path}/out""".split()
    )

    result = read_result(
        spark, f"{tmp_path}/out/result", schemas.FINAL_RESULT
    ).collect()
    expected_ids = pq.read_table(f"{data_dir('sf0.001')}/scoring_requests.parquet")[
        "id"
    ].to_pylist()
    assert sorted(row.id for row in result) == sorted(expected_ids)
    assert {(row.is_hcp, row.taxonomy is None) for row in result} == {
        (0, True),
        (1, False),
    }


def test_cli_lists_and_runs_queries(spark, odd_dir, capsys):
    cli.main(["list"])
    assert "specialty_summary" in capsys.readouterr().out
    cli.main(["query", "table_shape", odd_dir])
    assert "scoring_requests" in capsys.readouterr().out
