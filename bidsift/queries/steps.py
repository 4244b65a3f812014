"""Individual steps of the larger jobs, exposed as standalone queries for inspecting their output."""

from pyspark.sql import DataFrame, SparkSession

from bidsift.constants import HOLDOUT, TRAIN
from bidsift.functions import fields
from bidsift.functions.sql import aliased_columns
from bidsift.operators import cascade, labels, sampling, score_logs
from bidsift.operators.agents import AGENT_FEATURES
from bidsift.operators.encoders import ENCODED_COLUMNS, encode_levels
from bidsift.operators.enrichment import (
    OCTETS,
    with_address_features,
    with_encoder_inputs,
)
from bidsift.operators.features import fill_unknown
from bidsift.operators.keywords import Vocabulary, add_terms
from bidsift.operators.labels import USER_COLUMN, LabelRepair
from bidsift.operators.levels import LevelStats, count_levels, profile_levels
from bidsift.operators.lookup import Lookup, attach
from bidsift.queries.common import (
    add_row_features,
    describe_both_sources,
    build_label_repair,
    read_labelled_requests,
    read_repaired_requests,
    union_with_name_column,
)
from bidsift.sources import schemas
from bidsift.sources.storage import checkpoint, resolve_output_dir
from bidsift.sources.tables import (
    read_validated_parquet,
    read_table,
    table_path,
    write_result,
    write_table,
)


def _read_bid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bid_requests")


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request log, validating its column types against the declared schema."""
    return read_validated_parquet(
        spark, table_path(data_dir, "bid_requests"), schemas.BID_REQUESTS
    )


def sink_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the request log to Parquet, partitioned by label, and read it back."""
    return write_table(
        _read_bid_requests(spark, data_dir),
        f"{resolve_output_dir(spark, output_dir)}/requests",
        ["is_hcp"],
    )


def sink_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the repaired labels to CSV using the final result schema, and read them back."""
    labels_df = read_repaired_requests(spark, data_dir).selectExpr(
        "id", "is_h AS is_hcp", "tax1 AS taxonomy"
    )
    return write_result(
        labels_df,
        f"{resolve_output_dir(spark, output_dir)}/labels",
        schemas.FINAL_RESULT,
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the label columns from the request log to match the scoring schema."""
    return _read_bid_requests(spark, data_dir).select(*schemas.SCORING_REQUESTS.names)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the request log's column names to uppercase to match the delivered files."""
    return _read_bid_requests(spark, data_dir).toDF(
        *(name.upper() for name in schemas.BID_REQUESTS.names)
    )


def drop_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to labelled requests, filling null user keys with the anonymous sentinel."""
    return read_labelled_requests(spark, data_dir)


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls with sentinel values and return the affected columns."""
    filled_df = fill_unknown(
        add_row_features(spark, data_dir, _read_bid_requests(spark, data_dir))
    )
    return filled_df.select(
        "id", USER_COLUMN, "useragent", "userzipcode", *AGENT_FEATURES, "base_path"
    )


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join requests to the specialty lookup on the specialty code."""
    specialty_lookup = labels.build_specialty_lookup(
        read_table(spark, data_dir, "specialties")
    )
    return attach(_read_bid_requests(spark, data_dir), specialty_lookup).select(
        "id", "taxonomy", "code", "classification"
    )


def group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum label for each identified user."""
    return labels.count_user_labels(_read_bid_requests(spark, data_dir)).select(
        USER_COLUMN, "is_h"
    )


def join_group_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join per-user label counts to each labelled request; anonymous requests get nulls."""
    user_lookup = Lookup.stage(
        labels.count_user_labels(_read_bid_requests(spark, data_dir)), USER_COLUMN
    )
    return attach(
        read_labelled_requests(spark, data_dir).select("id", USER_COLUMN), user_lookup
    )


def derive_class_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class of each labelled request before rare classes are merged."""
    requests_df = _read_bid_requests(spark, data_dir)
    repair = LabelRepair.fit(
        requests_df, read_table(spark, data_dir, "specialties"), min_class_rows=0
    )
    return repair.apply(requests_df).selectExpr("id", "taxonomy_pred AS raw_class")


def exclude_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out the 'Not Doctor' and 'Unknown' classes, keeping requests with an unmatched code."""
    return labels.exclude_classes(read_repaired_requests(spark, data_dir)).select(
        "id", "taxonomy_pred"
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled requests by their user's most frequent specialty, sorted by descending count."""
    groups_df = build_label_repair(spark, data_dir).label_groups.filter(
        "tax1 IS NOT NULL"
    )
    return (
        groups_df.groupBy("tax1")
        .agg(*aliased_columns(n_rows="sum(n_rows)"))
        .orderBy(["n_rows", "tax1"], ascending=[False, True])
    )


def column_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent device type among labelled requests."""
    counts_df = count_levels(read_labelled_requests(spark, data_dir), ["devicetype"])
    return profile_levels(counts_df, ["devicetype"]).selectExpr(
        "top_value AS devicetype", "top_count AS n_rows"
    )


def null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled requests whose class is null after label repair."""
    null_class_df = (
        build_label_repair(spark, data_dir).groups().filter("taxonomy_pred IS NULL")
    )
    return null_class_df.agg(*aliased_columns(n_null_class="coalesce(sum(n_rows), 0)"))


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct classes after label repair."""
    return (
        build_label_repair(spark, data_dir)
        .classes()
        .agg(*aliased_columns(n_classes="count(DISTINCT taxonomy_pred)"))
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of both request tables."""
    return describe_both_sources(
        spark,
        data_dir,
        lambda df: df.agg(
            *aliased_columns(n_rows="count(*)", n_columns=str(len(df.columns)))
        ),
    )


def ip_octets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each IP address into its octets."""
    return with_address_features(_read_bid_requests(spark, data_dir)).select(
        "id", "bidrequestip", *OCTETS
    )


def ip_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the network class of each IP address."""
    return with_address_features(_read_bid_requests(spark, data_dir)).select(
        "id", "bidrequestip", "ip_class"
    )


def normalize_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's keywords before and after replacing pipes with spaces."""
    return _read_bid_requests(spark, data_dir).select(
        "id",
        "keywords",
        *aliased_columns(normalized=fields.normalize_keywords("keywords")),
    )


def normalize_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's raw and normalized postal code."""
    return _read_bid_requests(spark, data_dir).select(
        "id",
        "userzipcode",
        *aliased_columns(normalized=fields.normalize_zip("userzipcode")),
    )


def bucket_by_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's platform type and the bucket it maps to."""
    bucket_expr = fields.bucket_by_list("platformtype")
    return _read_bid_requests(spark, data_dir).select(
        "id", "platformtype", *aliased_columns(platformtype_top=bucket_expr)
    )


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user keys before and after converting blanks to null, for logs where blank means anonymous."""
    return _read_bid_requests(spark, data_dir).select(
        "id",
        USER_COLUMN,
        *aliased_columns(normalized=fields.blank_to_null(USER_COLUMN)),
    )


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring request's categorical levels with count encodings fitted on the labelled requests."""
    stats = LevelStats.fit(
        with_encoder_inputs(read_labelled_requests(spark, data_dir)), ENCODED_COLUMNS
    )
    scoring_df = with_encoder_inputs(read_table(spark, data_dir, "scoring_requests"))
    return encode_levels(scoring_df.select("id", *ENCODED_COLUMNS), stats)


def join_feature_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring request's keywords and any matching vocabulary terms."""
    vocabulary = Vocabulary.fit(read_labelled_requests(spark, data_dir))
    scoring_df = read_table(spark, data_dir, "scoring_requests")
    enriched_df = add_terms(scoring_df, vocabulary.weigh(scoring_df))
    return enriched_df.selectExpr(
        "id", "keywords", "array_join(terms.term, ' ') AS terms"
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the users of the positive train and holdout requests, keeping duplicates."""
    requests_df = read_repaired_requests(spark, data_dir).select(
        "id", USER_COLUMN, "is_hcp", *sampling.LABEL_STRATA
    )
    positives_df = sampling.stratified_split(checkpoint(requests_df)).filter(
        "is_hcp = 1"
    )
    splits = {
        dataset: positives_df.filter(f"dataset = '{dataset}'").select("id", USER_COLUMN)
        for dataset in (TRAIN, HOLDOUT)
    }
    return union_with_name_column("dataset", splits)


def attach_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the user key to the logged models' consensus prediction for each audited request."""
    predictions_df = score_logs.compute_consensus_label(
        read_table(spark, data_dir, "hcp_scores")
    )
    return cascade.attach_user(
        predictions_df, read_table(spark, data_dir, "audit_requests")
    )


def exclude_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude audited requests for which the logged models' consensus prediction is negative."""
    predictions_df = score_logs.compute_consensus_label(
        read_table(spark, data_dir, "hcp_scores")
    )
    binary_result_df = predictions_df.withColumnRenamed("prediction_label", "is_hcp")
    return cascade.exclude_negatives(
        read_table(spark, data_dir, "audit_requests"), binary_result_df
    )
