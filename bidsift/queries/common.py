"""Shared input readers and helpers for the queries."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from bidsift.operators.agents import AgentRules
from bidsift.operators.enrichment import enrich
from bidsift.operators.labels import LabelRepair, filter_labelled_rows, union_datasets
from bidsift.plans.inputs import Inputs, InputPaths
from bidsift.plans.preprocessing import FeatureTables, build_model_table
from bidsift.sources.tables import read_table


def read_labelled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bid requests that have a label."""
    return filter_labelled_rows(read_table(spark, data_dir, "bid_requests"))


def read_all_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the labelled and scoring requests, tagged with a `dataset` column."""
    return union_datasets(
        read_labelled_requests(spark, data_dir),
        read_table(spark, data_dir, "scoring_requests"),
    )


def build_label_repair(
    spark: SparkSession, data_dir: str, from_user_mode: bool = False
) -> LabelRepair:
    """Fit a `LabelRepair` on the bid requests."""
    requests, specialties = (
        read_table(spark, data_dir, name) for name in ("bid_requests", "specialties")
    )
    return LabelRepair.fit(requests, specialties, from_user_mode)


def read_repaired_requests(
    spark: SparkSession, data_dir: str, from_user_mode: bool = False
) -> DataFrame:
    """Return the labelled requests with their repaired labels."""
    return build_label_repair(spark, data_dir, from_user_mode).apply(
        read_table(spark, data_dir, "bid_requests")
    )


def agent_rules(spark: SparkSession, data_dir: str) -> AgentRules:
    """Load the user agent parsing rules from `data_dir`."""
    return AgentRules.from_table(read_table(spark, data_dir, "agent_rules"))


def add_row_features(
    spark: SparkSession, data_dir: str, requests: DataFrame
) -> DataFrame:
    """Add all row-level features to the requests, using the user agent rules in `data_dir`."""
    return enrich(requests, agent_rules(spark, data_dir).describe(requests))


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read the input tables for the feature and model jobs."""
    return Inputs.read(spark, InputPaths.in_folder(data_dir))


def build_model_tables(
    spark: SparkSession, data_dir: str, folder: str, with_holdout: bool = True
) -> FeatureTables:
    """Build and write only the feature data that the models need."""
    return build_model_table(
        read_inputs(spark, data_dir),
        f"{folder}/preprocessing",
        with_holdout=with_holdout,
    )


def build_labelled_model_tables(
    spark: SparkSession, data_dir: str, folder: str, with_holdout: bool = True
) -> FeatureTables:
    """Build and write the model input for the labelled requests only."""
    inputs = Inputs.read(
        spark, replace(InputPaths.in_folder(data_dir), scoring_requests=None)
    )
    return build_model_table(
        inputs, f"{folder}/preprocessing", with_holdout=with_holdout
    )


def union_with_name_column(
    column: str, dfs_by_name: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames, prepending a column that holds each DataFrame's name."""
    return reduce(
        DataFrame.unionByName,
        (
            df.selectExpr(f"'{name}' AS {column}", "*")
            for name, df in dfs_by_name.items()
        ),
    )


def describe_both_sources(
    spark: SparkSession, data_dir: str, describe: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `describe` to both request tables and union the results, with the table name in `source`."""
    table_names = ("bid_requests", "scoring_requests")
    return union_with_name_column(
        "source",
        {name: describe(read_table(spark, data_dir, name)) for name in table_names},
    )
