"""Frequency tables of categorical columns. All columns are counted together in one pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsift.functions.sql import (
    max_by_score,
    create_literal_df,
    aliased_columns,
    with_columns,
)
from bidsift.operators.lookup import Lookup, attach, total_bytes_expr
from bidsift.operators.ranking import with_running_sums
from bidsift.sources.storage import checkpoint, read_json, write_json
from bidsift.sources.tables import write_table


def unpivot_levels(
    rows: DataFrame, columns: Sequence[str], passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and column, with `column_name` and the value as a string in `level`."""
    stack_args = ", ".join(
        f"'{column}', CAST(`{column}` AS STRING)" for column in columns
    )
    return rows.selectExpr(
        *passthrough_columns,
        f"stack({len(columns)}, {stack_args}) AS (column_name, level)",
    )


def count_levels(
    rows: DataFrame, columns: Sequence[str], **conditions: str
) -> DataFrame:
    """Return `n_rows` and a count for each condition per column and level, including null levels."""
    flagged = with_columns(rows, **conditions)
    count_exprs = {"n_rows": "count(*)"} | {
        name: f"count_if({name})" for name in conditions
    }
    return (
        unpivot_levels(flagged, columns, list(conditions))
        .groupBy("column_name", "level")
        .agg(*aliased_columns(**count_exprs))
    )


def profile_levels(
    counts: DataFrame, columns: Sequence[str], **extra_aggregates: str
) -> DataFrame:
    """Aggregate level counts to one row per column, including columns with no rows.

    Each row has `n_rows`, `n_null`, `n_distinct`, `top_value`, `top_count` and any extra aggregates.
    """
    placeholder_rows = [{"column_name": name} for name in columns]
    placeholders = create_literal_df(
        counts.sparkSession, placeholder_rows, "column_name: string"
    )
    aggregates = aliased_columns(
        n_rows="coalesce(sum(n_rows), 0)",
        n_null="coalesce(sum(if(level IS NULL, n_rows, 0)), 0)",
        n_distinct="count(level)",
        top_value=max_by_score("level", "n_rows"),
        top_count="max(if(level IS NULL, 0, n_rows))",
        **extra_aggregates,
    )
    return (
        counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*aggregates)
    )


def compute_level_shares(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each non-null level's `n_rows`, `share` of the column and frequency rank as `position`."""
    counts = count_levels(rows, columns).filter("level IS NOT NULL")
    ranked = with_running_sums(
        counts,
        ["column_name"],
        [F.desc("n_rows"), "level"],
        position="1L",
        seen="n_rows",
    )
    return ranked.selectExpr(
        "column_name", "level", "n_rows", "n_rows / seen_total AS share", "position"
    )


@dataclass(frozen=True)
class ColumnSummary:
    """Summary statistics for one column. `size_bytes` is the estimated size of its level counts."""

    n_null: int
    n_distinct: int
    top_value: str | None
    top_count: int
    size_bytes: int


@dataclass(frozen=True)
class LevelStats:
    """Fitted level counts, used to derive modes, buckets and encodings.

    The counts stay a distributed table, since cardinality grows with the data.
    `totals` holds the sum of each count over all fitted rows.
    """

    table: DataFrame
    totals: Mapping[str, int]
    columns: Mapping[str, ColumnSummary]

    @classmethod
    def fit(
        cls, rows: DataFrame, columns: Sequence[str], **conditions: str
    ) -> LevelStats:
        """Count the levels of the columns; each named condition adds a count of matching rows."""
        table = checkpoint(count_levels(rows, columns, **conditions))
        sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in conditions}
        profile = profile_levels(
            table, columns, size_bytes=total_bytes_expr(table), **sum_exprs
        ).collect()
        summaries = {
            row.column_name: ColumnSummary(
                row.n_null, row.n_distinct, row.top_value, row.top_count, row.size_bytes
            )
            for row in profile
        }
        return cls(
            table,
            {name: profile[0][name] for name in ("n_rows", *conditions)},
            summaries,
        )

    def save(self, path: str) -> LevelStats:
        """Write the counts to `path` and return the stored copy."""
        stored = write_table(self.table, f"{path}/levels")
        summary = {
            "totals": self.totals,
            "columns": {name: asdict(s) for name, s in self.columns.items()},
        }
        write_json(stored.sparkSession, f"{path}/summary.json", summary)
        return LevelStats(stored, self.totals, self.columns)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LevelStats:
        """Load counts written by `save`."""
        summary = read_json(spark, f"{path}/summary.json")
        columns = {
            name: ColumnSummary(**values) for name, values in summary["columns"].items()
        }
        return cls(spark.read.parquet(f"{path}/levels"), summary["totals"], columns)

    def share(self, count_name: str) -> float | None:
        """Return the named count as a fraction of all fitted rows, or None if there are no rows."""
        return (
            self.totals[count_name] / self.totals["n_rows"]
            if self.totals["n_rows"]
            else None
        )

    def attach(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add `<column>_stats`: the counts of the row's level as a struct, or null if it is unseen."""
        dtypes = dict(rows.dtypes)
        lookups = [
            Lookup(
                self.table.filter(f"column_name = '{column}'").selectExpr(
                    f"try_cast(level AS {dtypes[column]}) AS {column}",
                    f"struct({', '.join(self.totals)}) AS {column}_stats",
                ),
                (column,),
                self.columns[column].size_bytes,
            )
            for column in columns
        ]
        return attach(rows, *lookups)


def level_count_expr(column: str, count_name: str = "n_rows") -> str:
    """Return the SQL expression for a count added by `LevelStats.attach`, defaulting to 0 for unseen levels."""
    return f"coalesce({column}_stats.{count_name}, 0L)"


def drop_stats(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the `<column>_stats` columns added by `LevelStats.attach`."""
    return rows.drop(*(f"{column}_stats" for column in columns))
