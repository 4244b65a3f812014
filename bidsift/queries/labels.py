"""Label repair queries and summary reports."""

from pyspark.sql import DataFrame, SparkSession

from bidsift.constants import OTHERS
from bidsift.functions.sql import aliased_columns, with_columns
from bidsift.operators import labels
from bidsift.operators.labels import IDENTIFIED_USER, IS_IDENTIFIED, USER_COLUMN
from bidsift.operators.profiling import compute_code_coverage
from bidsift.queries.common import (
    build_label_repair,
    read_labelled_requests,
    read_repaired_requests,
)
from bidsift.sources.tables import read_table


def repair_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired HCP flag, specialty names and target class for each labelled request."""
    requests = read_repaired_requests(spark, data_dir)
    return requests.select(
        "id",
        USER_COLUMN,
        "is_hcp",
        "is_h",
        "code",
        "classification",
        "tax1",
        "taxonomy_pred",
    )


def label_from_user_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each request with its user's most frequent specialty, including requests with no specialty code."""
    return read_repaired_requests(spark, data_dir, from_user_mode=True).select(
        "id", "is_h", "tax1", "taxonomy_pred"
    )


def propagate_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate a positive label to all requests from the same user; anonymous requests keep their own label."""
    return labels.propagate_label(read_table(spark, data_dir, "bid_requests")).select(
        "id", USER_COLUMN, "is_hcp", "is_h"
    )


def propagate_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's specialty alongside its user's most frequent specialty."""
    requests = build_label_repair(spark, data_dir).apply_user_labels(
        read_table(spark, data_dir, "bid_requests")
    )
    return requests.select("id", "classification", "tax1")


def group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most frequent specialties, including ties."""
    specialty_lookup = labels.build_specialty_lookup(
        read_table(spark, data_dir, "specialties")
    )
    return labels.compute_user_modes(
        read_table(spark, data_dir, "bid_requests"), specialty_lookup
    )


def positive_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users labelled as an HCP at least once, with their positive and negative request counts."""
    return labels.get_positive_users(read_table(spark, data_dir, "bid_requests"))


def specialty_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and users per specialty code, and flag codes missing from the lookup table."""
    specialty_lookup = labels.build_specialty_lookup(
        read_table(spark, data_dir, "specialties")
    )
    return compute_code_coverage(
        read_labelled_requests(spark, data_dir), specialty_lookup
    )


def collapse_rare_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's row count before and after rare classes are merged into 'Others'."""
    class_counts = build_label_repair(spark, data_dir).classes()
    return with_columns(
        class_counts, n_rows_after="sum(n_rows) OVER (PARTITION BY taxonomy_pred)"
    )


def specialty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests and distinct identified users in each repaired class."""
    count_exprs = aliased_columns(
        n_requests="sum(n_rows)", n_users=f"count(DISTINCT {IDENTIFIED_USER})"
    )
    return (
        build_label_repair(spark, data_dir)
        .groups()
        .groupBy("taxonomy_pred")
        .agg(*count_exprs)
    )


def label_repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of how many requests label repair dropped, flipped, merged or left without a class."""

    def count_where(condition: str) -> str:
        return f"coalesce(sum(n_rows) FILTER (WHERE {condition}), 0)"

    dropped_count_df = (
        read_table(spark, data_dir, "bid_requests")
        .filter("is_hcp IS NULL")
        .selectExpr("count(*) AS n_rows")
    )
    group_counts = (
        build_label_repair(spark, data_dir)
        .groups()
        .unionByName(dropped_count_df, allowMissingColumns=True)
    )
    return group_counts.agg(
        *aliased_columns(
            n_input="sum(n_rows)",
            n_dropped=count_where("is_hcp IS NULL"),
            n_anonymous=count_where(f"NOT {IS_IDENTIFIED}"),
            n_users=f"count(DISTINCT {IDENTIFIED_USER})",
            n_positive_raw=count_where("is_hcp = 1"),
            n_positive=count_where("is_h = 1"),
            n_conflicting_users=f"count(DISTINCT if(is_h > is_hcp, {USER_COLUMN}, NULL))",
            n_null_class=count_where("is_hcp IS NOT NULL AND taxonomy_pred IS NULL"),
            n_others=count_where(f"taxonomy_pred = '{OTHERS}'"),
            n_classes="count(DISTINCT taxonomy_pred)",
        )
    )
