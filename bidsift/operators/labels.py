"""Repair of the two training labels: the professional flag `is_h` and the class `taxonomy_pred`.

Raw labels are assigned per request and can conflict within a user. Any positive request marks the user
as a professional, and `tax1` is their most frequent specialty. Anonymous requests keep their own labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsift.constants import (
    ANONYMOUS_USER,
    LABELLED,
    NOT_DOCTOR,
    OTHERS,
    SCORING,
    UNKNOWN,
)
from bidsift.errors import InputError
from bidsift.functions.sql import aliased_columns, with_columns
from bidsift.operators.lookup import Lookup, attach, total_bytes_expr
from bidsift.sources.storage import checkpoint

USER_COLUMN = "userplatformuid"
IS_IDENTIFIED = f"{USER_COLUMN} <> '{ANONYMOUS_USER}'"
IDENTIFIED_USER = f"nullif({USER_COLUMN}, '{ANONYMOUS_USER}')"
HAS_SPECIALTY = f"taxonomy_pred NOT IN ('{NOT_DOCTOR}', '{UNKNOWN}')"

# Classes with fewer requests than this are merged into OTHERS.
MIN_CLASS_ROWS = 10


def fill_missing_user(requests: DataFrame) -> DataFrame:
    """Fill null user IDs with the anonymous sentinel."""
    return requests.fillna({USER_COLUMN: ANONYMOUS_USER})


def filter_labelled_rows(requests: DataFrame) -> DataFrame:
    """Keep the labelled requests and fill their null user IDs."""
    return fill_missing_user(requests.filter("is_hcp IS NOT NULL"))


def union_datasets(labelled: DataFrame, scoring: DataFrame) -> DataFrame:
    """Union labelled and scoring requests, tagging the source in `dataset`; scoring rows have null labels."""
    return labelled.selectExpr(f"'{LABELLED}' AS dataset", "*").unionByName(
        scoring.selectExpr(f"'{SCORING}' AS dataset", "*"), allowMissingColumns=True
    )


def exclude_classes(
    repaired: DataFrame, classes: Sequence[str] = (NOT_DOCTOR, UNKNOWN)
) -> DataFrame:
    """Filter out requests in the given classes. Unlike NOT IN, this keeps rows with a null class."""
    return repaired.filter(
        ~F.coalesce(F.col("taxonomy_pred").isin(list(classes)), F.lit(False))
    )


def count_user_labels(requests: DataFrame) -> DataFrame:
    """Count positive and negative requests per identified user and derive the `is_h` flag."""
    counts = (
        requests.filter(f"is_hcp IS NOT NULL AND {IS_IDENTIFIED}")
        .groupBy(USER_COLUMN)
        .agg(
            *aliased_columns(
                n_positive="count_if(is_hcp = 1)", n_negative="count_if(is_hcp = 0)"
            )
        )
    )
    return with_columns(counts, is_h="CAST(n_positive > 0 AS INT)")


def get_positive_users(requests: DataFrame) -> DataFrame:
    """Return the identified users that were labelled as professionals at least once."""
    return count_user_labels(requests).filter("is_h = 1").drop("is_h")


def propagate_label(requests: DataFrame) -> DataFrame:
    """Return the labelled requests with `is_h`. Only users with conflicting labels are joined back."""
    conflicting_users = (
        get_positive_users(requests)
        .filter("n_negative > 0")
        .selectExpr(USER_COLUMN, "1 AS is_h")
    )
    rows = attach(
        filter_labelled_rows(requests), Lookup.stage(conflicting_users, USER_COLUMN)
    )
    return with_columns(rows, is_h="coalesce(is_h, is_hcp)")


def build_specialty_lookup(specialties: DataFrame) -> Lookup:
    """Validate that specialty codes are unique and non-null, and return a lookup keyed by `taxonomy`."""
    table = specialties.selectExpr("code AS taxonomy", "code", "classification")
    n_rows, n_codes, size_bytes = table.selectExpr(
        "count(*)", "count(DISTINCT code)", total_bytes_expr(table)
    ).first()
    if n_codes != n_rows:
        raise InputError(
            f"specialties has {n_rows - n_codes} rows with a null or repeated code"
        )
    return Lookup(table, ("taxonomy",), size_bytes)


def compute_user_modes(requests: DataFrame, codes: Lookup) -> DataFrame:
    """Return each identified user's most frequent classifications, including ties."""
    coded_requests = requests.filter(
        f"is_hcp IS NOT NULL AND {IS_IDENTIFIED} AND taxonomy IS NOT NULL"
    )
    class_counts = (
        attach(coded_requests, codes)
        .filter("classification IS NOT NULL")
        .groupBy(USER_COLUMN, "classification")
        .agg(*aliased_columns(n_rows="count(*)"))
    )
    user_window = f"OVER (PARTITION BY {USER_COLUMN})"
    totals = with_columns(
        class_counts,
        n_classified=f"sum(n_rows) {user_window}",
        n_classes=f"count(*) {user_window}",
        most=f"max(n_rows) {user_window}",
    )
    return with_columns(
        totals.filter("n_rows = most"), n_winners=f"count(*) {user_window}"
    ).drop("most")


def _join_specialty_codes(requests: DataFrame, codes: Lookup) -> DataFrame:
    return with_columns(
        attach(filter_labelled_rows(requests), codes), has_code="taxonomy IS NOT NULL"
    )


@dataclass(frozen=True)
class LabelRepair:
    """The repaired labels of one request log.

    Requests with the same user, raw label and specialty get the same repair, so the log is first
    aggregated to one row per group. Groups per user are bounded by the code list, regardless of
    request volume. Reports only need the groups; `apply` joins the result back to the requests.
    """

    codes: Lookup
    label_groups: DataFrame
    from_user_mode: bool
    min_class_rows: int

    GROUP_KEYS = (USER_COLUMN, "is_hcp", "has_code", "classification")

    @classmethod
    def fit(
        cls,
        requests: DataFrame,
        specialties: DataFrame,
        from_user_mode: bool = False,
        min_class_rows: int = MIN_CLASS_ROWS,
    ) -> LabelRepair:
        """Compute repaired labels. With `from_user_mode`, a request's class is `tax1` instead of its own specialty."""
        codes = build_specialty_lookup(specialties)
        groups = (
            _join_specialty_codes(requests, codes)
            .groupBy(*cls.GROUP_KEYS)
            .agg(*aliased_columns(n_rows="count(*)"))
        )
        groups_with_votes = with_columns(
            groups.repartition(USER_COLUMN),
            votes=f"sum(if(classification IS NULL, 0, n_rows)) OVER (PARTITION BY {USER_COLUMN}, classification)",
        )
        repaired = with_columns(
            groups_with_votes,
            is_h=f"if({IS_IDENTIFIED}, max(is_hcp) OVER (PARTITION BY {USER_COLUMN}), is_hcp)",
            tax1=f"""if({IS_IDENTIFIED},
                first(classification) OVER (PARTITION BY {USER_COLUMN} ORDER BY votes DESC, classification),
                classification)""",
        )
        return cls(
            codes, checkpoint(repaired.drop("votes")), from_user_mode, min_class_rows
        )

    def classes(self) -> DataFrame:
        """Return each `raw_class` with its `n_rows` and its `taxonomy_pred` after merging rare classes."""
        counts = (
            self._with_raw_class(self.label_groups)
            .filter("raw_class IS NOT NULL")
            .groupBy("raw_class")
            .agg(*aliased_columns(n_rows="sum(n_rows)"))
        )
        merged_class_expr = f"if(n_rows < {self.min_class_rows}, '{OTHERS}', raw_class)"
        return with_columns(counts, taxonomy_pred=merged_class_expr)

    def groups(self) -> DataFrame:
        """Return the groups with their `n_rows`, `is_h`, `tax1` and `taxonomy_pred`."""
        return self._with_class(self.label_groups)

    def apply_user_labels(self, requests: DataFrame) -> DataFrame:
        """Return the labelled requests with `code`, `classification`, `is_h` and `tax1`."""
        changed_groups = self.label_groups.filter(
            "is_h <> is_hcp OR NOT tax1 <=> classification"
        ).drop("n_rows")
        corrections = Lookup.measure(
            changed_groups, *self.GROUP_KEYS, key_counts=self.label_groups
        )
        rows = attach(_join_specialty_codes(requests, self.codes), corrections)
        return with_columns(
            rows, is_h="coalesce(is_h, is_hcp)", tax1="coalesce(tax1, classification)"
        )

    def apply(self, requests: DataFrame) -> DataFrame:
        """Return the labelled requests of the fitted log with all repaired labels."""
        return self._with_class(self.apply_user_labels(requests))

    def _with_raw_class(self, rows: DataFrame) -> DataFrame:
        specialty_column = "tax1" if self.from_user_mode else "classification"
        raw_class_expr = f"""CASE
            WHEN is_h = 0 THEN '{NOT_DOCTOR}'
            WHEN {specialty_column} IS NOT NULL THEN {specialty_column}
            WHEN NOT has_code THEN '{UNKNOWN}'
        END"""
        return with_columns(rows, raw_class=raw_class_expr)

    def _with_class(self, rows: DataFrame) -> DataFrame:
        # Apart from two sentinels, class names come from the code list, which bounds the size of this lookup.
        class_lookup = Lookup(
            self.classes().drop("n_rows"), ("raw_class",), 2 * self.codes.size_bytes
        )
        spread_by = "id" if "id" in rows.columns else USER_COLUMN
        return attach(
            self._with_raw_class(rows), class_lookup, spread_by=spread_by
        ).drop("raw_class", "has_code")
