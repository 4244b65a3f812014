"""Paths and readers for the four inputs to the feature and model jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bidsift.operators.agents import AgentRules
from bidsift.operators.common_agents import COMMON_AGENT_RULES
from bidsift.operators.validation import require_unique_key
from bidsift.plans.ingest import load_files
from bidsift.session import run_concurrently
from bidsift.sources import schemas
from bidsift.sources.storage import glob_exists, resolve_output_dir
from bidsift.sources.tables import read_validated_parquet, read_csv, table_path


@dataclass(frozen=True)
class InputPaths:
    """Input paths, each pointing to a Parquet table, a Latin-1 `.csv` file or a directory of such files.

    Training-only jobs do not need `scoring_requests`. If `agent_rules` is omitted, the built-in rules
    for common user agents are used.
    """

    bid_requests: str
    scoring_requests: str | None
    specialties: str
    agent_rules: str | None = None

    @classmethod
    def in_folder(cls, data_dir: str) -> InputPaths:
        """Return the paths of the Parquet tables in `data_dir`."""
        table_names = ("bid_requests", "scoring_requests", "specialties", "agent_rules")
        return cls(*(table_path(data_dir, name) for name in table_names))


def _is_csv_source(spark: SparkSession, path: str) -> bool:
    return path.lower().endswith((".csv", ".csv.gz")) or glob_exists(
        spark, path + "/*.{csv,CSV,csv.gz}"
    )


def read_requests(
    spark: SparkSession,
    path: str | None,
    schema: StructType,
    load_dir: str | None = None,
) -> DataFrame:
    """Read requests. CSV input is first staged in `load_dir`, where rejected lines are also quarantined."""
    if path is None:
        return spark.createDataFrame([], schema).limit(0)
    if _is_csv_source(spark, path):
        return load_files(
            spark, path, resolve_output_dir(spark, load_dir), schema
        ).select(*schema.names)
    return read_validated_parquet(spark, path, schema)


def _read_reference_table(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    return (
        read_csv(spark, path, schema)
        if _is_csv_source(spark, path)
        else read_validated_parquet(spark, path, schema)
    )


def _read_rules(spark: SparkSession, path: str | None) -> AgentRules:
    return (
        AgentRules.from_table(_read_reference_table(spark, path, schemas.AGENT_RULES))
        if path
        else COMMON_AGENT_RULES
    )


@dataclass(frozen=True)
class Inputs:
    """The labelled requests, the requests to score, the specialty code table and the user agent rules."""

    bid_requests: DataFrame
    scoring_requests: DataFrame
    specialties: DataFrame
    agent_rules: AgentRules = COMMON_AGENT_RULES

    @classmethod
    def read(
        cls, spark: SparkSession, paths: InputPaths, load_dir: str | None = None
    ) -> Inputs:
        """Read all inputs using their declared schemas."""
        load_dir = resolve_output_dir(spark, load_dir)
        read_tasks = [
            partial(
                read_requests,
                spark,
                getattr(paths, name),
                schemas.TABLES[name],
                f"{load_dir}/{name}",
            )
            for name in ("bid_requests", "scoring_requests")
        ]
        read_tasks.append(
            partial(
                _read_reference_table, spark, paths.specialties, schemas.SPECIALTIES
            )
        )
        read_tasks.append(partial(_read_rules, spark, paths.agent_rules))
        return cls(*run_concurrently(spark, read_tasks))

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the input DataFrames."""
        return self.bid_requests.sparkSession

    def check_ids(self) -> None:
        """Raise `InputError` on null or duplicate request ids. Specialty codes are validated where they are used."""
        table_names = ("bid_requests", "scoring_requests")
        run_concurrently(
            self.spark,
            [
                partial(require_unique_key, getattr(self, name), "id", name)
                for name in table_names
            ],
        )
