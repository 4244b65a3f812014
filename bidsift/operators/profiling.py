"""Exact profiling statistics for request tables and their audiences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bidsift.constants import LABELLED, SCORING
from bidsift.functions.sql import max_by_score, aliased_columns, with_columns
from bidsift.operators.keywords import aggregate_by_text
from bidsift.operators.labels import HAS_SPECIALTY, IDENTIFIED_USER
from bidsift.operators.levels import count_levels, profile_levels
from bidsift.operators.lookup import Lookup, attach


def profile_table(table: DataFrame) -> DataFrame:
    """Return each column's null count, distinct count and most frequent value, along with the table's shape."""
    profile = profile_levels(count_levels(table, table.columns), table.columns)
    n_columns_expr = f"{len(table.columns)} AS n_columns"
    return profile.selectExpr(
        "column_name",
        "n_rows",
        n_columns_expr,
        "n_null",
        "n_distinct",
        "top_value",
        "top_count",
    )


def find_unseen_levels(requests: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the levels and keyword terms found in scoring rows but not in labelled rows, with `n_requests`."""
    conditions = {
        "n_labelled": f"dataset = '{LABELLED}'",
        "n_requests": f"dataset = '{SCORING}'",
    }
    term_counts = (
        aggregate_by_text(
            requests,
            **{
                name: f"count_if({condition})" for name, condition in conditions.items()
            },
        )
        .selectExpr(
            "'keywords' AS column_name",
            "explode(array_distinct(tokens)) AS level",
            *conditions,
        )
        .groupBy("column_name", "level")
        .agg(*aliased_columns(**{name: f"sum({name})" for name in conditions}))
    )
    level_counts = (
        count_levels(requests, columns, **conditions)
        .drop("n_rows")
        .unionByName(term_counts)
    )
    return level_counts.filter("level IS NOT NULL AND n_labelled = 0").drop(
        "n_labelled"
    )


def compute_code_coverage(labelled: DataFrame, codes: Lookup) -> DataFrame:
    """Count requests and users per observed specialty code, and flag whether the code is in the lookup."""
    code_counts = (
        labelled.filter("taxonomy IS NOT NULL")
        .groupBy("taxonomy")
        .agg(
            *aliased_columns(
                n_requests="count(*)", n_users=f"count(DISTINCT {IDENTIFIED_USER})"
            )
        )
    )
    return attach(code_counts, codes, spread_by="taxonomy").selectExpr(
        "taxonomy",
        "code IS NOT NULL AS matched",
        "classification",
        "n_requests",
        "n_users",
    )


def summarize_audience(repaired: DataFrame, group_key: str) -> DataFrame:
    """Return request, user and professional counts and the top specialty for each value of `group_key`.

    Grouping sets compute the per-user and per-specialty counts in one pass, before any shuffle on
    `group_key` alone.
    """
    rows = repaired.selectExpr(
        group_key,
        "is_h",
        f"{IDENTIFIED_USER} AS person",
        f"if({HAS_SPECIALTY}, taxonomy_pred, NULL) AS specialty",
    )
    counts = rows.groupingSets(
        [[group_key, "person"], [group_key, "specialty"]],
        group_key,
        "person",
        "specialty",
    ).agg(
        *aliased_columns(
            per_person="grouping(person) = 0", n_rows="count(*)", n_positive="sum(is_h)"
        )
    )
    totals = counts.groupBy(group_key).agg(
        *aliased_columns(
            n_requests="sum(if(per_person, n_rows, 0))",
            n_hcp_requests="sum(if(per_person, n_positive, 0))",
            n_users="count(person)",
            n_hcp_users="count_if(person IS NOT NULL AND n_positive > 0)",
            top_specialty=max_by_score("specialty", "n_rows"),
        )
    )
    return with_columns(totals, hcp_share="n_hcp_requests / n_requests").select(
        group_key,
        "n_requests",
        "n_hcp_requests",
        "hcp_share",
        "n_users",
        "n_hcp_users",
        "top_specialty",
    )
