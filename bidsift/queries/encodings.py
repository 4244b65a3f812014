"""Mode imputation, bucketing and categorical encoding, fitted on labelled requests and applied to all requests."""

from pyspark.sql import DataFrame, SparkSession

from bidsift.constants import LABELLED, UNKNOWN
from bidsift.functions.sql import aliased_columns
from bidsift.operators import encoders, imputation
from bidsift.operators.buckets import MIN_COUNTS, MIN_SHARES, LevelAllowlists
from bidsift.operators.encoders import ENCODED_COLUMNS
from bidsift.operators.enrichment import (
    with_encoder_inputs,
    with_postal_code,
    with_site,
)
from bidsift.operators.features import fill_unknown
from bidsift.operators.labels import HAS_SPECIALTY, propagate_label
from bidsift.operators.levels import LevelStats
from bidsift.operators.sampling import assign_stratified_folds
from bidsift.queries.common import (
    read_all_requests,
    add_row_features,
    read_labelled_requests,
    read_repaired_requests,
)
from bidsift.sources.storage import checkpoint, resolve_output_dir
from bidsift.sources.tables import read_table


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute 'Unknown' device types with the mode of the labelled requests."""
    stats = LevelStats.fit(read_labelled_requests(spark, data_dir), ["devicetype"])
    requests = read_all_requests(spark, data_dir).selectExpr(
        "dataset", "id", "devicetype", f"devicetype <=> '{UNKNOWN}' AS was_unknown"
    )
    return imputation.impute_mode(requests, stats, "devicetype")


def frequent_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the allowlists of levels that are frequent enough not to be bucketed."""
    requests = fill_unknown(
        add_row_features(spark, data_dir, read_labelled_requests(spark, data_dir))
    )
    allowlists = LevelAllowlists.fit(
        LevelStats.fit(requests, [*MIN_SHARES, *MIN_COUNTS])
    )
    return allowlists.save(f"{resolve_output_dir(spark, output_dir)}/keep_lists").table


def bucket_by_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket platforms, cities and postal codes with at most 0.9% of the labelled requests into 'Others'."""
    requests = with_postal_code(read_all_requests(spark, data_dir))
    stats = LevelStats.fit(requests.filter(f"dataset = '{LABELLED}'"), list(MIN_SHARES))
    bucketed_df = LevelAllowlists.fit(stats, min_counts={}).bucket(requests)
    return bucketed_df.select(
        "dataset", "id", *(f"{column}_top" for column in MIN_SHARES)
    )


def bucket_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket devices, operating systems, browsers and sites with too few labelled requests into 'Others'."""
    requests = fill_unknown(
        add_row_features(spark, data_dir, read_all_requests(spark, data_dir))
    )
    stats = LevelStats.fit(requests.filter(f"dataset = '{LABELLED}'"), list(MIN_COUNTS))
    bucketed_df = LevelAllowlists.fit(stats, min_shares={}).bucket(requests)
    return bucketed_df.select(
        "dataset", "id", *(f"{column}_top" for column in MIN_COUNTS)
    )


def m_estimate_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Target-encode city, postal code, IP octets and site by smoothed HCP rate, and save the level statistics."""
    labelled_df = with_encoder_inputs(
        propagate_label(read_table(spark, data_dir, "bid_requests"))
    )
    stats = encoders.fit_target_stats(labelled_df).save(
        f"{resolve_output_dir(spark, output_dir)}/level_stats"
    )
    encoded_df = encoders.encode_levels(
        with_encoder_inputs(read_all_requests(spark, data_dir)), stats
    )
    return encoded_df.select(
        "dataset", "id", *(f"{column}_mee" for column in ENCODED_COLUMNS)
    )


def count_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count-encode city, postal code, IP octets and site from the labelled requests, and save the level statistics."""
    labelled_df = with_encoder_inputs(read_labelled_requests(spark, data_dir))
    stats = LevelStats.fit(labelled_df, ENCODED_COLUMNS).save(
        f"{resolve_output_dir(spark, output_dir)}/level_stats"
    )
    encoded_df = encoders.encode_levels(
        with_encoder_inputs(read_all_requests(spark, data_dir)), stats
    )
    return encoded_df.select(
        "dataset", "id", *(f"{column}_ce" for column in ENCODED_COLUMNS)
    )


def m_estimate_encode_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each labelled request with out-of-fold statistics to prevent target leakage."""
    requests = with_encoder_inputs(
        propagate_label(read_table(spark, data_dir, "bid_requests"))
    )
    folds_df = checkpoint(
        assign_stratified_folds(
            requests.select("id", "is_h", *ENCODED_COLUMNS), ["is_h"]
        )
    )
    encoded_df = encoders.encode_out_of_fold(folds_df)
    return encoded_df.select(
        "id", "is_h", "cv_fold", *(f"{column}_mee" for column in ENCODED_COLUMNS)
    )


def m_estimate_encode_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the m-estimate encoding for every (site, specialty) pair."""
    requests = with_site(read_repaired_requests(spark, data_dir).filter(HAS_SPECIALTY))
    pair_counts = requests.groupBy("base_path", "taxonomy_pred").agg(
        *aliased_columns(n_pair="count(*)")
    )
    return encoders.compute_class_encodings(
        checkpoint(pair_counts), "base_path", "taxonomy_pred"
    )
