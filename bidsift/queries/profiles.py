"""Exact and approximate profiling queries for the request tables."""

from pyspark.sql import DataFrame, SparkSession

from bidsift.functions.sql import aliased_columns
from bidsift.operators import profiling, sketches
from bidsift.operators.buckets import MIN_SHARES
from bidsift.operators.encoders import ENCODED_COLUMNS
from bidsift.operators.enrichment import (
    with_encoder_inputs,
    with_postal_code,
    with_site,
)
from bidsift.operators.labels import IS_IDENTIFIED, USER_COLUMN
from bidsift.operators.levels import compute_level_shares
from bidsift.queries.common import (
    read_all_requests,
    describe_both_sources,
    read_labelled_requests,
    read_repaired_requests,
)

CATEGORY_COLUMNS = (
    "devicetype",
    "platform_id",
    "usercity",
    "userzipcode",
    "platformtype",
    "channeltype",
    "taxonomy",
    "is_hcp",
)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and most frequent value of each column in both request tables."""
    return describe_both_sources(spark, data_dir, profiling.profile_table)


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the levels of each categorical column by their share of the labelled requests."""
    return compute_level_shares(
        with_postal_code(read_labelled_requests(spark, data_dir)), CATEGORY_COLUMNS
    )


def unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categorical levels and terms in scoring requests that were not seen when fitting the encoders."""
    return profiling.find_unseen_levels(
        with_encoder_inputs(read_all_requests(spark, data_dir)), ENCODED_COLUMNS
    )


def site_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each site's audience: request, user and HCP counts, and the most frequent specialty."""
    return profiling.summarize_audience(
        with_site(read_repaired_requests(spark, data_dir)), "base_path"
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each request column without shuffling its values."""
    return describe_both_sources(spark, data_dir, sketches.column_cardinalities)


def approx_frequent_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find the platforms, cities and postal codes that meet the minimum frequency threshold."""
    requests = with_postal_code(read_labelled_requests(spark, data_dir))
    return sketches.estimate_frequent_levels(
        requests, list(MIN_SHARES), min(MIN_SHARES.values())
    )


def approx_specialty_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct identified users per site and taxonomy class."""
    requests = with_site(read_repaired_requests(spark, data_dir)).filter(
        f"taxonomy_pred IS NOT NULL AND {IS_IDENTIFIED}"
    )
    aggregations = aliased_columns(
        n_requests="count(*)", approx_users=sketches.approx_distinct(USER_COLUMN)
    )
    return requests.groupBy("base_path", "taxonomy_pred").agg(*aggregations)
