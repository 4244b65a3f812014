"""Keep the frequent levels of a categorical column and bucket the rest as 'Others'."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsift.constants import OTHERS
from bidsift.functions.sql import with_columns
from bidsift.operators.levels import LevelStats
from bidsift.operators.lookup import Lookup, attach
from bidsift.sources.storage import read_json, write_json
from bidsift.sources.tables import write_table

# A level is kept if its share of the column's non-null rows strictly exceeds this threshold ...
MIN_SHARES = {"platform_id": 0.009, "usercity": 0.009, "userzipcode": 0.009}
# ... or if its row count strictly exceeds this one.
MIN_COUNTS = {
    "device_brand": 500,
    "device_family": 500,
    "device_model": 500,
    "os": 500,
    "ua": 10,
    "base_path": 100,
}

# Up to this many allowed levels are inlined in the query plan; larger allowlists use a join.
MAX_INLINE_LEVELS = 2_000


@dataclass(frozen=True)
class LevelAllowlists:
    """Per-column allowlists of frequent levels, stored as a table of `column_name`, `level` and `n_rows`."""

    table: DataFrame
    columns: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        stats: LevelStats,
        min_shares: Mapping[str, float] = MIN_SHARES,
        min_counts: Mapping[str, int] = MIN_COUNTS,
    ) -> LevelAllowlists:
        """Select the non-null levels whose frequency exceeds their column's threshold."""
        # Use exact fractions so that floating-point error cannot admit a level exactly at the threshold.
        thresholds = {
            column: int(
                Fraction(str(share))
                * (stats.totals["n_rows"] - stats.columns[column].n_null)
            )
            for column, share in min_shares.items()
        } | dict(min_counts)
        above_threshold = " OR ".join(
            f"(column_name = '{name}' AND n_rows > {n})"
            for name, n in thresholds.items()
        )
        allowed_levels = stats.table.filter(
            f"level IS NOT NULL AND ({above_threshold})"
        )
        return cls(
            allowed_levels.select("column_name", "level", "n_rows"), tuple(thresholds)
        )

    def save(self, path: str) -> LevelAllowlists:
        """Write the allowlists to `path` and return a copy backed by the saved table."""
        saved_table = write_table(self.table, f"{path}/levels")
        write_json(saved_table.sparkSession, f"{path}/columns.json", self.columns)
        return LevelAllowlists(saved_table, self.columns)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LevelAllowlists:
        """Load allowlists written by `save`."""
        return cls(
            spark.read.parquet(f"{path}/levels"),
            tuple(read_json(spark, f"{path}/columns.json")),
        )

    def bucket(self, rows: DataFrame) -> DataFrame:
        """Add `<column>_top`: the level as a string if allowlisted, or 'Others' if rare, unseen or null."""
        if self._inline_buckets is not None:
            return rows.withColumns(self._inline_buckets)
        keyed_df = with_columns(
            rows, **{f"{name}_top": f"CAST({name} AS STRING)" for name in self.columns}
        )
        buckets = {
            f"{name}_top": f"if({name}_kept, {name}_top, '{OTHERS}')"
            for name in self.columns
        }
        flagged_df = attach(keyed_df, *self._lookups)
        return with_columns(flagged_df, **buckets).drop(
            *(f"{name}_kept" for name in self.columns)
        )

    @cached_property
    def _inline_buckets(self) -> dict[str, Column] | None:
        allowlist_rows = self.table.limit(MAX_INLINE_LEVELS + 1).collect()
        if len(allowlist_rows) > MAX_INLINE_LEVELS:
            return None
        buckets = {}
        for name in self.columns:
            string_col = F.expr(f"CAST({name} AS STRING)")
            levels = [row.level for row in allowlist_rows if row.column_name == name]
            buckets[f"{name}_top"] = F.when(
                string_col.isin(levels), string_col
            ).otherwise(OTHERS)
        return buckets

    @cached_property
    def _lookups(self) -> list[Lookup]:
        lookups = []
        for name in self.columns:
            levels = self.table.filter(f"column_name = '{name}'")
            lookup_df = levels.selectExpr(
                f"level AS {name}_top", f"true AS {name}_kept"
            )
            lookups.append(Lookup.measure(lookup_df, f"{name}_top"))
        return lookups
