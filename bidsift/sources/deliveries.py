"""Parsing and validation of delivered request files: Latin-1 CSV with a header and one record per line.

Spark's CSV reader silently repairs malformed quoting. Every delivered line must be accounted for, so
records are split with a native regular expression and each line is assigned an explicit outcome.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from bidsift.errors import InputError
from bidsift.functions.sql import add_pushdown_barrier, aliased_columns, with_columns
from bidsift.operators.lookup import Lookup, attach
from bidsift.operators.ranking import with_running_sums
from bidsift.sources import schemas
from bidsift.sources.storage import checkpoint
from bidsift.sources.tables import LATIN_1, NULL_TOKENS

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"
BAD_SHAPE, BAD_VALUE = "bad_shape", "bad_value"
QUARANTINE_COLUMNS = ("line_id", "file_name", "line_no", "reason", "line_bytes")

# Matches a field and its trailing comma, anchored to the previous match. Stops at a malformed quoted field.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'
# Exporters write integers as '7' or '7.0'.
_INTEGER_PATTERN = r"^[0-9]{1,18}(\.0)?\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory into a DataFrame with the `request_csv_lines` schema.

    `exported_at` is the file's modification time. `line_id` is assigned in order of modification time,
    file path and line number. Large files are read in parallel blocks.
    """
    # Generated ids are consecutive and follow line order within each block.
    lines_df = checkpoint(
        spark.read.text(path).select(
            *aliased_columns(
                file_name="_metadata.file_name",
                file_path="_metadata.file_path",
                exported_at="_metadata.file_modification_time",
                block="_metadata.file_block_start",
                serial="monotonically_increasing_id()",
                line_bytes="CAST(value AS BINARY)",
            )
        )
    )
    order_columns = ["exported_at", "file_path", "block"]
    blocks_df = lines_df.groupBy(*order_columns).agg(
        *aliased_columns(n_lines="count(*)", first_serial="min(serial)")
    )
    offsets_df = with_running_sums(blocks_df, [], order_columns, seen="n_lines").select(
        "file_path",
        "block",
        *aliased_columns(
            id_offset="seen - n_lines - first_serial + 1",
            line_offset="sum(n_lines) OVER (PARTITION BY file_path ORDER BY block) - n_lines - first_serial + 1",
        ),
    )
    numbered_df = with_columns(
        attach(
            lines_df, Lookup.stage(offsets_df, "file_path", "block"), spread_by="serial"
        ),
        line_id="serial + id_offset",
        line_no="CAST(serial + line_offset AS INT)",
    )
    return numbered_df.select(*schemas.REQUEST_CSV_LINES.names)


def validate_headers(lines_df: DataFrame, schema: StructType) -> None:
    """Raise `InputError` unless every header lists the schema's columns in order, since fields are read by position."""
    header_expr = (
        f"regexp_replace(lower(decode(line_bytes, '{LATIN_1}')), '[^a-z0-9_,]', '')"
    )
    expected_header = ",".join(schema.names)
    invalid_files = (
        lines_df.filter(f"line_no = 1 AND {header_expr} <> '{expected_header}'")
        .select("file_name")
        .take(3)
    )
    if invalid_files:
        raise InputError(
            f"The header of {', '.join(row.file_name for row in invalid_files)} is not {expected_header.upper()}"
        )


def parse_lines(
    lines_df: DataFrame, schema: StructType = schemas.BID_REQUESTS
) -> DataFrame:
    """Parse lines into typed fields, adding an `outcome` and, for rejected lines, a `reason`.

    Headers and empty lines are skipped. A line is rejected as `bad_shape` if a quoted field is malformed
    or the field count is wrong, and as `bad_value` if the id is missing, a number cannot be parsed or the
    label is neither 0 nor 1. Only rejected lines retain `line_bytes`; their fields are parsed on a
    best-effort basis. Also supports streaming DataFrames.
    """
    decoded_df = with_columns(lines_df, _line=f"decode(line_bytes, '{LATIN_1}')")
    split_df = decoded_df.withColumn(
        "_fields",
        F.regexp_extract_all(
            F.expr("concat(_line, ',')"), F.lit(_CSV_FIELD_PATTERN), 1
        ),
    )
    unquoted_df = with_columns(
        add_pushdown_barrier(split_df, "_fields"),
        **{
            name: _unquote(f"get(_fields, {index})")
            for index, name in enumerate(schema.names)
        },
    )
    null_tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    normalized_df = with_columns(
        unquoted_df,
        **{
            name: f"if({name} IN ({null_tokens}), NULL, {name})"
            for name in schema.names
        },
    )

    numeric_types = {
        field.name: field.dataType.simpleString()
        for field in schema
        if field.dataType != StringType()
    }
    bad_value_conditions = [
        "id IS NULL",
        *(f"NOT {name} RLIKE r'{_INTEGER_PATTERN}'" for name in numeric_types),
    ]
    if "is_hcp" in numeric_types:
        bad_value_conditions.append("try_cast(is_hcp AS DOUBLE) > 1")
    validated_df = with_columns(
        normalized_df,
        _verdict=f"""CASE
            WHEN line_no = 1 OR _line = '' THEN '{SKIPPED}'
            WHEN size(_fields) <> {len(schema)} OR array_join(_fields, ',') <> _line THEN '{BAD_SHAPE}'
            WHEN {" OR ".join(bad_value_conditions)} THEN '{BAD_VALUE}'
            ELSE '{ACCEPTED}'
        END""",
    )

    is_rejected = f"_verdict IN ('{BAD_SHAPE}', '{BAD_VALUE}')"
    return with_columns(
        add_pushdown_barrier(validated_df, "_verdict"),
        **{
            name: f"try_cast(substring_index({name}, '.', 1) AS {sql_type})"
            for name, sql_type in numeric_types.items()
        },
        line_bytes=f"if({is_rejected}, line_bytes, NULL)",
        reason=f"if({is_rejected}, _verdict, NULL)",
        outcome=f"if({is_rejected}, '{REJECTED}', _verdict)",
    ).drop("_line", "_fields", "_verdict")


def _unquote(field_expr: str) -> str:
    inner_expr = f"substr({field_expr}, 2, length({field_expr}) - 2)"
    return f"""if(startswith({field_expr}, '"'), replace({inner_expr}, '""', '"'), {field_expr})"""


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted lines."""
    return parsed_df.filter(f"outcome = '{ACCEPTED}'").drop(
        "outcome", "reason", "line_bytes"
    )


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their file name, line number, rejection reason and raw bytes."""
    return parsed_df.filter(f"outcome = '{REJECTED}'").select(*QUARANTINE_COLUMNS)


def drop_skipped_lines(parsed_df: DataFrame) -> DataFrame:
    """Drop headers and empty lines."""
    return parsed_df.filter(f"outcome <> '{SKIPPED}'")


def build_load_report(parsed_df: DataFrame) -> DataFrame:
    """Count lines by outcome for each labelled request file."""
    return parsed_df.groupBy("file_name").agg(
        *aliased_columns(
            n_lines="count(*)",
            n_skipped=f"count_if(outcome = '{SKIPPED}')",
            n_bad_shape=f"count_if(reason = '{BAD_SHAPE}')",
            n_bad_value=f"count_if(reason = '{BAD_VALUE}')",
            n_accepted=f"count_if(outcome = '{ACCEPTED}')",
            n_ids=f"count(DISTINCT if(outcome = '{ACCEPTED}', id, NULL))",
            n_unlabelled=f"count_if(outcome = '{ACCEPTED}' AND is_hcp IS NULL)",
        )
    )
