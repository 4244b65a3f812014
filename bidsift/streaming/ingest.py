"""Streaming ingestion of delivered CSV lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from bidsift.sources import deliveries, schemas
from bidsift.streaming.runner import checkpoint_location


@dataclass(frozen=True)
class LineIngest:
    """Appends accepted and rejected lines to a single table partitioned by outcome.

    Spark's file sink commits both partitions in one log entry, so each line is written exactly once.
    There is no watermark, so late data is never dropped.
    """

    spark: SparkSession
    path: str

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of delivered lines."""
        return (
            deliveries.drop_skipped_lines(deliveries.parse_lines(lines_df))
            .writeStream.format("parquet")
            .partitionBy("outcome")
            .options(
                path=f"{self.path}/lines",
                checkpointLocation=checkpoint_location(self.path),
            )
        )

    def requests(self) -> DataFrame:
        """Read the typed requests ingested so far."""
        return deliveries.accepted(self._stored())

    def quarantine(self) -> DataFrame:
        """Read the quarantined lines with their rejection reasons."""
        return deliveries.rejected(self._stored())

    def _stored(self) -> DataFrame:
        schema = deliveries.parse_lines(
            self.spark.createDataFrame([], schemas.REQUEST_CSV_LINES)
        ).schema
        return self.spark.read.schema(schema).parquet(f"{self.path}/lines")
