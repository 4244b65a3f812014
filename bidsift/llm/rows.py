"""Helpers for joining operator results back to a table whose ids may be null or duplicated.

Operators work on a narrow projection of the table, and a hash of the full row serves as the join key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsift.functions.sql import aliased_columns
from bidsift.operators.lookup import Lookup, attach

# Struct fields that sort documents by id (nulls last), then by row key.
DOCUMENT_ORDER = "doc_id IS NULL AS unnamed, doc_id, row_key"


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def with_row_key(df: DataFrame, *columns: str, text: str = "text") -> DataFrame:
    """Return the given columns, `row_key` and a `row` struct that nests all columns to avoid name collisions.

    The key is a 128-bit hash shared only by rows that are equal in every column.
    """
    metadata_json = F.to_json(
        F.struct(*[_quoted_col(name) for name in df.columns if name != text])
    )
    key = F.unhex(F.md5(F.concat(F.xxhash64(text).cast("string"), metadata_json)))
    return df.select(*columns, key.alias("row_key"), F.struct("*").alias("row"))


def unpack_rows(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Expand the `row` struct into columns, adding or replacing a column for each keyword argument."""
    row = F.col("row")
    for name, column in extra_columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def deduplicate_by_row_key(rows: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row per `row_key` flagged as `kept` at least once. Every row needs an entry in `keep_flags`.

    Only dropped or duplicated keys are joined back, and only duplicated rows are grouped.
    """
    key_stats = keep_flags.groupBy("row_key").agg(
        *aliased_columns(_stays="bool_or(kept)", n_rows="count(*)")
    )
    affected_keys = Lookup.stage(
        key_stats.filter("NOT _stays OR n_rows > 1").drop("n_rows"), "row_key"
    )
    flagged_df = join_on_row_key(rows, affected_keys)
    unique_df = flagged_df.filter("_stays IS NULL")
    if affected_keys.table.filter("_stays").count() == 0:
        return unique_df.drop("_stays")
    return unique_df.unionByName(
        flagged_df.filter("_stays").dropDuplicates(["row_key"])
    ).drop("_stays")


def join_on_row_key(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """Join a lookup on the row key, salting by partition id because no column distinguishes duplicate rows."""
    return attach(rows, lookup, spread_by="spark_partition_id()")
