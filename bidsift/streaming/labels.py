"""Incremental label repair and encoder statistics over a stream of labelled requests."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from bidsift.functions.sql import double, aliased_columns, with_columns
from bidsift.operators.batches import coalesce_batches
from bidsift.operators.encoders import ENCODED_COLUMNS, m_estimate
from bidsift.operators.enrichment import with_encoder_inputs
from bidsift.operators.labels import (
    IDENTIFIED_USER,
    IS_IDENTIFIED,
    USER_COLUMN,
    build_specialty_lookup,
    filter_labelled_rows,
)
from bidsift.operators.levels import unpivot_levels
from bidsift.operators.lookup import broadcast_if_small
from bidsift.sources.batch_table import BatchTable, KeyedTable
from bidsift.streaming.runner import build_stateful_writer


class UserLabels:
    """Maintains each identified user's request counts, `is_h` flag and most frequent specialty `tax1`.

    Counts are held in Spark's state store and never expire. Each micro-batch writes only the users it
    updated.
    """

    INPUT_COLUMNS = (USER_COLUMN, "taxonomy", "is_hcp")

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        # A user's request count increases monotonically, so it serves as the version column.
        self.users = KeyedTable(spark, f"{path}/users", USER_COLUMN, ["n_requests"])

    def writer(
        self, requests_df: DataFrame, specialties_df: DataFrame
    ) -> DataStreamWriter:
        """Build the writer for a stream of labelled requests."""
        identified_df = requests_df.filter(f"is_hcp IS NOT NULL AND {IS_IDENTIFIED}")
        user_labels_df = (
            identified_df.join(
                broadcast_if_small(build_specialty_lookup(specialties_df)),
                "taxonomy",
                "left",
            )
            .groupBy(USER_COLUMN)
            .agg(
                *aliased_columns(
                    n_requests="count(*)",
                    n_positive="count_if(is_hcp = 1)",
                    is_h="max(is_hcp)",
                    tax1="mode(classification, true)",
                )
            )
        )
        return build_stateful_writer(
            user_labels_df, self.path, self.users.write_stateful
        )


def _sum_level_counts(changes: DataFrame) -> DataFrame:
    return changes.groupBy("column_name", "level").agg(
        *aliased_columns(n_rows="sum(n_rows)", n_positive="sum(n_positive)")
    )


class EncoderStats:
    """Maintains per-level counts for the count and target encoders, using repaired labels.

    A user's first positive request relabels all their other requests as positive. Each request is counted
    immediately under its original label, and a stream-stream join of negative requests to positive users
    emits one correction per request, regardless of arrival order. The state store holds the negative
    requests' levels and a key per positive user. Each micro-batch accesses state only for its own users.
    """

    INPUT_COLUMNS = (
        USER_COLUMN,
        "bidrequestip",
        "usercity",
        "userzipcode",
        "url",
        "is_hcp",
    )

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.levels = BatchTable(spark, f"{path}/levels", _sum_level_counts)

    def writer(self, requests_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of labelled requests."""
        labelled_df = with_columns(
            with_encoder_inputs(filter_labelled_rows(requests_df)),
            owner=IDENTIFIED_USER,
        )
        level_columns = aliased_columns(
            **{column: f"CAST({column} AS STRING)" for column in ENCODED_COLUMNS}
        )
        initial_counts_df = labelled_df.select(
            *level_columns,
            *aliased_columns(
                n_rows="1L", n_positive="if(owner IS NULL OR is_hcp = 1, is_hcp, 0)"
            ),
        )

        fields_ddl = ", ".join(f"{column}: string" for column in ENCODED_COLUMNS)
        negatives_df = labelled_df.filter("owner IS NOT NULL AND is_hcp <> 1").select(
            "owner", *level_columns
        )
        negative_counts_df = negatives_df.mapInArrow(
            _preaggregate_levels_by_user,
            f"owner string, requests array<struct<{fields_ddl}, n: long>>",
        )
        positive_users_df = labelled_df.filter(
            "owner IS NOT NULL AND is_hcp = 1"
        ).select("owner")
        matched_df = negative_counts_df.join(
            positive_users_df.mapInArrow(
                _deduplicate_user_keys, "owner string"
            ).dropDuplicates(),
            "owner",
        )
        corrections_df = matched_df.selectExpr("inline(requests)").selectExpr(
            *ENCODED_COLUMNS, "0L AS n_rows", "n AS n_positive"
        )
        deltas_df = unpivot_levels(
            initial_counts_df.unionByName(corrections_df),
            ENCODED_COLUMNS,
            ["n_rows", "n_positive"],
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.levels.write_stateful(_sum_level_counts(batch_df), batch_id)

        return build_stateful_writer(deltas_df, self.path, write_batch).outputMode(
            "append"
        )

    def read(self, m: float = 1.0) -> DataFrame:
        """Read the current `n_rows`, `n_positive` and `m_estimate` for each level."""
        levels_df = self.levels.read()
        prior = levels_df.selectExpr("sum(n_positive) / sum(n_rows)").first()[0]
        return with_columns(
            levels_df, m_estimate=m_estimate("n_positive", "n_rows", double(prior), m)
        )


def _deduplicate_user_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate user keys before the shuffle to limit skew from high-volume users."""
    for batch in coalesce_batches(batches):
        yield pa.record_batch({"owner": pc.unique(batch["owner"])})


def _preaggregate_levels_by_user(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate request counts by level combination into one row per user and batch, to limit shuffle skew."""
    for batch in coalesce_batches(batches):
        encoded_users = pc.dictionary_encode(batch["owner"])
        table = pa.table(
            batch.drop_columns("owner").append_column("owner", encoded_users.indices)
        )
        counts = (
            table.group_by(table.column_names, use_threads=False)
            .aggregate([([], "count_all")])
            .sort_by("owner")
        )
        offsets = np.searchsorted(
            counts["owner"].to_numpy(), np.arange(len(encoded_users.dictionary) + 1)
        )
        field_arrays = [
            counts[name].combine_chunks() for name in (*ENCODED_COLUMNS, "count_all")
        ]
        entries = pa.StructArray.from_arrays(field_arrays, [*ENCODED_COLUMNS, "n"])
        counts_by_user = pa.ListArray.from_arrays(offsets.astype(np.int32), entries)
        yield pa.record_batch(
            {"owner": encoded_users.dictionary, "requests": counts_by_user}
        )
