"""Readers and writers for Parquet tables and well-formed CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidsift.errors import InputError
from bidsift.sources import schemas
from bidsift.sources.storage import all_matches_are_dirs, count_glob_matches

LATIN_1 = "ISO-8859-1"

# Strings that represent null in delivered files.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")

# Entries that Spark writers create in a table directory, excluding partition directories.
_SPARK_OUTPUT_GLOB = (
    "{_SUCCESS,_temporary,part-[0-9][0-9][0-9][0-9][0-9]*,.*.crc,.spark-staging-*}"
)

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from `data_dir` using its declared schema."""
    return spark.read.schema(schemas.TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_validated_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the schema's columns from Parquet, raising `InputError` if any is missing or has the wrong type."""
    df = spark.read.parquet(path)
    actual_types = {name.lower(): data_type for name, data_type in df.dtypes}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise InputError(
            f"{path} does not match its declared schema: {'; '.join(mismatches)}"
        )
    return df.select(*schema.names)


def rebalance_if_underpartitioned(df: DataFrame) -> DataFrame:
    """Rebalance a table scan with fewer partitions than the default parallelism, ahead of expensive per-row work."""
    is_underpartitioned = (
        df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    )
    return df.hint("rebalance") if is_underpartitioned else df


def validate_overwrite_path(spark: SparkSession, path: str) -> None:
    """Raise `InputError` if `path` contains anything other than Spark output, since an overwrite would delete it."""
    dir_glob = path
    while count_glob_matches(spark, dir_glob):
        expected_count = count_glob_matches(
            spark, f"{dir_glob}/{_SPARK_OUTPUT_GLOB}"
        ) + count_glob_matches(spark, f"{dir_glob}/*=*")
        if (
            not all_matches_are_dirs(spark, dir_glob)
            or count_glob_matches(spark, f"{dir_glob}/*") != expected_count
        ):
            raise InputError(
                f"{path} is not empty and holds no table to replace, or other files beside it"
            )
        dir_glob = f"{dir_glob}/*=*"


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write a Parquet table, overwriting any existing one, and read it back."""
    validate_overwrite_path(frame.sparkSession, path)
    writer = frame.write.mode("overwrite").options(
        partitionOverwriteMode="static", **options
    )
    writer.partitionBy(*partition_by).parquet(path)
    written_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return written_df.select(*frame.columns) if partition_by else written_df


def read_csv(
    spark: SparkSession, path: str, schema: StructType, encoding: str = LATIN_1
) -> DataFrame:
    """Read the schema's columns from a delivered CSV file by header name, ignoring case and column order.

    Intended for code lists and rule tables. Request files go through `sources.deliveries`, which
    quarantines malformed lines.
    """
    df = spark.read.options(
        **_CSV_OPTIONS, encoding=encoding, multiLine=True, mode="FAILFAST"
    ).csv(path)
    missing_columns = set(schema.names) - {name.lower() for name in df.columns}
    if missing_columns:
        raise InputError(
            f"{path} lacks the columns {', '.join(sorted(missing_columns))}"
        )
    return df.select(
        *[
            F.when(~df[field.name].isin(*NULL_TOKENS), df[field.name])
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def write_result(frame: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Write a result as a directory of UTF-8 CSV files with headers, and read it back."""
    validate_overwrite_path(frame.sparkSession, path)
    frame.select(*schema.names).write.mode("overwrite").options(**_CSV_OPTIONS).csv(
        path
    )
    return read_result(frame.sparkSession, path, schema)


def read_result(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a result CSV. Unquoted empty fields are read as null, and quoted ones as empty strings."""
    strict_options = {
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": "\0",
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **strict_options).csv(path)
