"""Running accuracy of the binary models, computed from a stream of logged scores."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from bidsift.functions.sql import aliased_columns, with_columns
from bidsift.operators.lookup import Lookup, broadcast_if_small
from bidsift.operators.metrics import BINARY_OUTCOMES
from bidsift.operators.score_logs import get_binary_predictions
from bidsift.sources.batch_table import BatchTable
from bidsift.streaming.runner import build_stateful_writer


def _aggregate_confusion_counts(counts: DataFrame) -> DataFrame:
    totals_df = counts.groupBy("model").agg(
        *aliased_columns(**{name: f"sum({name})" for name in BINARY_OUTCOMES})
    )
    return with_columns(totals_df, accuracy="(tp + tn) / (tp + fp + fn + tn)")


def _deduplicate_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate within each Arrow batch so that heavily duplicated scores do not skew the join."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def _prepare_verified_labels(audit_df: DataFrame) -> DataFrame:
    """Prepare the audit labels once: broadcast if small, otherwise partition and sort by the join key and cache."""
    label_lookup = Lookup.stage(
        audit_df.filter("is_hcp IS NOT NULL").selectExpr("id", "is_hcp AS actual"), "id"
    )
    if label_lookup.fits_broadcast:
        return broadcast_if_small(label_lookup)
    return label_lookup.table.repartition("id").sortWithinPartitions("id").persist()


class ModelAccuracy:
    """Maintains each model's confusion counts and accuracy against the verified labels.

    Duplicate scores can arrive arbitrarily late, so the state store retains every audited (id, model)
    pair. Scores for unaudited requests are filtered out before they reach the state store.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.counts = BatchTable(spark, f"{path}/counts", _aggregate_confusion_counts)

    def writer(self, scores_df: DataFrame, audit_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of binary scores."""
        predictions_df = get_binary_predictions(scores_df).select(
            "id", "model", "predicted"
        )
        labelled_df = predictions_df.mapInArrow(
            _deduplicate_scores, predictions_df.schema.toNullable()
        ).join(_prepare_verified_labels(audit_df), "id")

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            outcome_exprs = {
                name: f"CAST({condition} AS BIGINT)"
                for name, condition in BINARY_OUTCOMES.items()
            }
            self.counts.write_stateful(
                _aggregate_confusion_counts(with_columns(batch_df, **outcome_exprs)),
                batch_id,
            )

        return build_stateful_writer(
            labelled_df.dropDuplicates(["id", "model"]), self.path, write_batch
        )
