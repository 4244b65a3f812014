"""Row-level features derived from each request's IP address, user agent and URL."""

from pyspark.sql import DataFrame, SparkSession

from bidsift.functions import address, fields
from bidsift.functions.sql import aliased_columns
from bidsift.operators.agents import AGENT_FEATURES, fill_missing_user_agent
from bidsift.operators.enrichment import (
    ADDRESS_FEATURES,
    URL_FEATURES,
    with_address_features,
    with_url_features,
)
from bidsift.operators.labels import USER_COLUMN, fill_missing_user
from bidsift.plans.preprocessing import write_enriched_snapshot
from bidsift.queries.common import agent_rules, add_row_features, read_inputs
from bidsift.sources.storage import resolve_output_dir
from bidsift.sources.tables import read_table, write_table


def ip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four octets and the class of each request's IP address."""
    return with_address_features(read_table(spark, data_dir, "bid_requests")).select(
        "id", *ADDRESS_FEATURES
    )


def ip_scope(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each request's IP address as private or public, and write the request counts per scope."""
    octets_df = with_address_features(read_table(spark, data_dir, "bid_requests"))
    scope_df = octets_df.select(
        "id",
        "ip1",
        "ip2",
        *aliased_columns(ip_scope=address.network_scope("ip1", "ip2")),
    )
    scope_counts = scope_df.groupBy("ip_scope").agg(
        *aliased_columns(n_requests="count(*)")
    )
    write_table(
        scope_counts, f"{resolve_output_dir(spark, output_dir)}/requests_per_scope"
    )
    return scope_df


def enrich_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the device, operating system and browser from each request's user agent."""
    return add_row_features(
        spark, data_dir, read_table(spark, data_dir, "bid_requests")
    ).select("id", *AGENT_FEATURES)


def agent_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests classified by each user agent rule, to identify unused and missing rules."""
    return agent_rules(spark, data_dir).coverage(
        read_table(spark, data_dir, "bid_requests")
    )


def url_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lexical features from each request's URL."""
    return with_url_features(read_table(spark, data_dir, "bid_requests")).select(
        "id", *URL_FEATURES
    )


def normalize_request_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values with sentinels and normalize the postal code, keywords and platform type."""
    normalized_columns = aliased_columns(
        userzipcode=fields.normalize_zip("userzipcode"),
        keywords=fields.normalize_keywords("keywords"),
        platformtype_top=fields.bucket_by_list("platformtype"),
    )
    filled_df = fill_missing_user_agent(
        fill_missing_user(read_table(spark, data_dir, "bid_requests"))
    )
    return filled_df.select("id", USER_COLUMN, "useragent", *normalized_columns)


def enrich_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a snapshot of all requests with repaired labels and row-level features, and read it back."""
    snapshot = write_enriched_snapshot(
        read_inputs(spark, data_dir),
        f"{resolve_output_dir(spark, output_dir)}/enriched",
    )
    feature_columns = (*ADDRESS_FEATURES, *AGENT_FEATURES, *URL_FEATURES)
    return snapshot.select(
        "dataset",
        "id",
        USER_COLUMN,
        "is_h",
        "tax1",
        "taxonomy_pred",
        *feature_columns,
        "keywords",
    )
