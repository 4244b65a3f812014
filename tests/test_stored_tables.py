"""Tests for the partition layout and compression of the feature tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from bidsift.plans.inputs import Inputs, InputPaths
from bidsift.plans.preprocessing import build_feature_tables


@pytest.fixture(scope="module")
def written(spark, odd_dir, tmp_path_factory):
    """Build the feature tables. Return the output directory and any partitionBy columns, which force a sort."""
    output_dir = tmp_path_factory.mktemp("written")
    partition_cols = []
    partition_by = DataFrameWriter.partitionBy
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "partitionBy",
            lambda writer, *cols: partition_cols.extend(cols)
            or partition_by(writer, *cols),
        )
        inputs = Inputs.read(spark, InputPaths.in_folder(odd_dir))
        build_feature_tables(
            inputs, str(output_dir), variants=["ce_counts"], with_holdout=False
        )
    return output_dir, partition_cols


def test_requests_are_partitioned_by_dataset_without_sorting(written):
    output_dir, partition_cols = written
    assert {path.name for path in output_dir.glob("features/*")} == {
        "dataset=labelled",
        "dataset=scoring",
    }
    assert partition_cols == []


def test_all_request_files_use_zstd_compression(written):
    footers = [
        pq.read_metadata(file) for file in written[0].glob("**/dataset=*/*.parquet")
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
