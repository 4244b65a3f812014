"""Queries that ingest, upsert and validate delivered requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bidsift.constants import SEED
from bidsift.functions.hashing import uniform_hash
from bidsift.functions.sql import with_columns
from bidsift.operators.labels import build_specialty_lookup
from bidsift.operators.validation import faulty_requests, require_unique_key
from bidsift.plans.ingest import RequestLog, load_lines
from bidsift.session import run_concurrently
from bidsift.sources import deliveries, schemas
from bidsift.sources.storage import resolve_output_dir
from bidsift.sources.tables import (
    read_validated_parquet,
    read_table,
    table_path,
    write_table,
)


def scan_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered CSV lines into a typed table and quarantine malformed lines.

    `plans.ingest.load_files` does the same for a directory of CSV files.
    """
    lines = read_table(spark, data_dir, "request_csv_lines")
    requests = load_lines(lines, f"{resolve_output_dir(spark, output_dir)}/lines")
    return requests.select("line_id", *schemas.BID_REQUESTS.names)


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the skipped, rejected and accepted lines in each delivered file."""
    return deliveries.build_load_report(
        deliveries.parse_lines(read_table(spark, data_dir, "request_csv_lines"))
    )


def upsert_request_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert all deliveries into the request log in batches of whole files, keeping the latest record per id."""
    request_log = RequestLog(spark, resolve_output_dir(spark, output_dir))
    lines = read_table(spark, data_dir, "request_csv_lines")
    batched_df = with_columns(
        lines, batch=f"floor({batches} * {uniform_hash('file_name', SEED)})"
    )
    for batch_id in range(batches):
        request_log.merge(batched_df.filter(f"batch = {batch_id}").drop("batch"))
    request_log.requests.compact()
    return request_log.requests.read().select(
        *schemas.BID_REQUESTS.names, "line_id", "file_name"
    )


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per validation error and write the invalid requests to a separate table.

    Column type mismatches and null or duplicate keys fail the whole input instead of being reported per row.
    """

    def read_validated_table(table_name: str) -> DataFrame:
        return read_validated_parquet(
            spark, table_path(data_dir, table_name), schemas.TABLES[table_name]
        )

    def read_requests(table_name: str) -> DataFrame:
        df = read_validated_table(table_name)
        require_unique_key(df, "id", table_name)
        return df.selectExpr(f"'{table_name}' AS source", "*")

    labelled_df, scoring_df, specialty_lookup = run_concurrently(
        spark,
        [
            partial(read_requests, "bid_requests"),
            partial(read_requests, "scoring_requests"),
            lambda: build_specialty_lookup(read_validated_table("specialties")),
        ],
    )
    invalid_df = faulty_requests(labelled_df, specialty_lookup).unionByName(
        faulty_requests(scoring_df), allowMissingColumns=True
    )
    saved_df = write_table(
        invalid_df, f"{resolve_output_dir(spark, output_dir)}/faulty_requests"
    )
    return saved_df.selectExpr("source", "id", "explode(faults) AS fault")
