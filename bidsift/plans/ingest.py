"""Ingest raw request files into typed tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bidsift.sources import deliveries, schemas
from bidsift.sources.batch_table import BatchTable, KeyedTable
from bidsift.sources.storage import checkpoint, exists
from bidsift.sources.tables import write_table

log = logging.getLogger(__name__)


def load_lines(
    lines: DataFrame, path: str, schema: StructType = schemas.BID_REQUESTS
) -> DataFrame:
    """Parse and write raw lines in a single pass, and return the accepted rows from the written table.

    Valid requests go to `<path>/outcome=accepted`; invalid lines are quarantined in `<path>/outcome=rejected`.
    """
    parsed_df = deliveries.drop_skipped_lines(deliveries.parse_lines(lines, schema))
    written_df = write_table(parsed_df, path, partition_by=["outcome"])
    quarantine_path = f"{path}/outcome={deliveries.REJECTED}"
    if exists(lines.sparkSession, quarantine_path):
        log.warning("Some lines were rejected; see %s", quarantine_path)
    return deliveries.accepted(written_df)


def load_files(
    spark: SparkSession,
    source_path: str,
    path: str,
    schema: StructType = schemas.BID_REQUESTS,
) -> DataFrame:
    """Validate the headers of a CSV file or directory of CSV files, then ingest it with `load_lines`."""
    lines = deliveries.read_lines(spark, source_path)
    deliveries.validate_headers(lines, schema)
    return load_lines(lines, path, schema)


class RequestLog:
    """A persistent request log, deduplicated by id.

    Keeps the record with the latest `exported_at`, breaking ties by highest `line_id`.
    Deliveries may arrive out of order or be replayed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.requests = KeyedTable(
            spark, f"{path}/requests", "id", ["exported_at", "line_id"]
        )
        self.quarantine = BatchTable(
            spark, f"{path}/quarantine", lambda df: df.distinct()
        )

    def merge(self, lines: DataFrame) -> None:
        """Upsert the requests from one delivery and quarantine its rejected lines."""
        parsed_df = checkpoint(deliveries.parse_lines(lines))
        self.quarantine.append(deliveries.rejected(parsed_df))
        self.requests.append(deliveries.accepted(parsed_df))
