"""Feature encoding: binary flags for two levels, one-hot for low cardinality, target encoding for high cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsift.functions.sql import double, json_literal, with_columns
from bidsift.operators.encoders import m_estimate
from bidsift.operators.levels import LevelStats, drop_stats, level_count_expr
from bidsift.sources.storage import collect_bounded, read_json, write_json

MAX_ONE_HOT_LEVELS = 100
BINARY_CLASSES = ("0", "1")

NUMBER = "number"
FLAG = "flag"
ONE_HOT = "one_hot"
TARGET = "target"


def compute_category_stats(train_df: DataFrame, columns: Sequence[str]) -> LevelStats:
    """Compute level counts for the string and boolean features, falling back to `target` if there are none."""
    dtypes = dict(train_df.dtypes)
    return LevelStats.fit(
        train_df,
        [name for name in columns if dtypes[name] in ("string", "boolean")]
        or ["target"],
    )


def label_index(classes: Sequence[str]) -> Column:
    """Return the index of `target` in `classes`: -1 if it is not listed, or null if `target` is null."""
    return (
        F.array_position(json_literal(list(classes), "array<string>"), F.col("target"))
        - 1
    ).cast("int")


@dataclass(frozen=True)
class ColumnEncoding:
    """Encoding for one column. `levels` holds the levels that get indicators, or the classes for target encoding."""

    column: str
    kind: str
    levels: Sequence[str] = ()

    @property
    def names(self) -> list[str]:
        """The names of the encoded features."""
        if self.kind == ONE_HOT:
            return [f"{self.column}={level}" for level in self.levels]
        if self.kind == TARGET and len(self.levels) != 1:
            return [f"{self.column}~{name}" for name in self.levels]
        return [self.column]


class FeatureSlotSources(NamedTuple):
    """Rows joined with level statistics, a SQL expression per numeric slot, and a level-to-slot map per column."""

    rows: DataFrame
    numbers: dict[int, str]
    level_slots: dict[str, dict[str, int]]


@dataclass(frozen=True)
class FeatureEncoder:
    """Encoder that holds a task's classes and assigns each encoded feature a slot in the feature vector.

    Only low-cardinality columns have their levels collected. High-cardinality statistics stay in a DataFrame.
    """

    classes: Sequence[str]
    encodings: Sequence[ColumnEncoding]
    class_stats: LevelStats | None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        stats: LevelStats,
        columns: Sequence[str],
        classes: Sequence[str],
    ) -> FeatureEncoder:
        """Choose each column's encoding from the `compute_category_stats` result for the training data."""
        dtypes = dict(train_df.dtypes)
        string_cols = [name for name in columns if dtypes[name] == "string"]
        high_cardinality_cols = [
            name
            for name in string_cols
            if stats.columns[name].n_distinct > MAX_ONE_HOT_LEVELS
        ]
        levels = {name: [] for name in string_cols if name not in high_cardinality_cols}
        levels_df = stats.table.filter(F.col("column_name").isin(*levels)).filter(
            "level IS NOT NULL"
        )
        for row in sorted(
            collect_bounded(levels_df, MAX_ONE_HOT_LEVELS * len(string_cols), "levels")
        ):
            levels[row.column_name].append(row.level)

        classes = list(classes)
        encoded_classes = classes[1:] if tuple(classes) == BINARY_CLASSES else classes

        def choose_encoding(name: str) -> ColumnEncoding:
            if name not in string_cols:
                return ColumnEncoding(name, NUMBER)
            if name in high_cardinality_cols:
                return ColumnEncoding(name, TARGET, encoded_classes)
            if len(levels[name]) <= 2:
                return ColumnEncoding(name, FLAG, levels[name][-1:])
            return ColumnEncoding(name, ONE_HOT, levels[name])

        class_stats = None
        if high_cardinality_cols:
            conditions = {
                f"n_class_{index}": f"label = {index}"
                for index in range(len(encoded_classes))
            }
            class_stats = LevelStats.fit(
                train_df.withColumn("label", label_index(encoded_classes)),
                high_cardinality_cols,
                **conditions,
            )
        return cls(classes, [choose_encoding(name) for name in columns], class_stats)

    @property
    def names(self) -> list[str]:
        """The encoded feature names, in slot order."""
        return [name for encoding in self.encodings for name in encoding.names]

    def sources(self, df: DataFrame, offset: int = 0) -> FeatureSlotSources:
        """Return the inputs needed to populate the feature slots, with slot indices starting at `offset`."""
        numeric_exprs: dict[int, str] = {}
        level_slots: dict[str, dict[str, int]] = {}
        for encoding in self.encodings:
            if encoding.kind == NUMBER:
                numeric_exprs[offset] = f"CAST({encoding.column} AS DOUBLE)"
            elif encoding.kind == TARGET:
                numeric_exprs.update(enumerate(self._class_shares(encoding), offset))
            else:
                level_slots[encoding.column] = {
                    level: slot for slot, level in enumerate(encoding.levels, offset)
                }
            offset += len(encoding.names)

        high_cardinality_cols = (
            list(self.class_stats.columns) if self.class_stats else []
        )
        return FeatureSlotSources(
            (
                self.class_stats.attach(df, high_cardinality_cols)
                if high_cardinality_cols
                else df
            ),
            numeric_exprs,
            level_slots,
        )

    def encode(self, df: DataFrame, offset: int = 0) -> DataFrame:
        """Add the arrays `slots` (indices starting at `offset`) and `values`. A null in either marks an absent entry."""
        with_stats_df, numeric_exprs, level_slots = self.sources(df, offset)
        indicator_slots = (
            json_literal(slots, "map<string, int>")[F.col(column)]
            for column, slots in level_slots.items()
        )
        array_cols = {
            "slots": F.concat(
                json_literal(list(numeric_exprs), "array<int>"),
                F.array(*indicator_slots),
            ),
            "values": F.expr(
                f"array({', '.join([*numeric_exprs.values(), *['1D'] * len(level_slots)])})"
            ),
        }
        return drop_stats(
            with_stats_df.withColumns(array_cols),
            self.class_stats.columns if self.class_stats else [],
        )

    def _class_shares(self, encoding: ColumnEncoding) -> list[str]:
        column = encoding.column
        count_names = [f"n_class_{index}" for index in range(len(encoding.levels))]
        return [
            m_estimate(
                level_count_expr(column, count_name),
                level_count_expr(column),
                double(self.class_stats.share(count_name)),
            )
            for count_name in count_names
        ]

    def long_form(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return encoded features in long format: one row per key and `feature`, omitting null and zero values."""
        entries_df = self.encode(df).selectExpr(
            *keys, "inline(arrays_zip(slots, `values`)) AS (slot, feature_value)"
        )
        feature_name = F.get(json_literal(self.names, "array<string>"), "slot")
        return entries_df.filter("slot IS NOT NULL AND feature_value <> 0").select(
            *keys, feature_name.alias("feature"), "feature_value"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoder to a directory, overwriting any existing encoder."""
        if self.class_stats:
            self.class_stats.save(f"{path}/class_stats")
        metadata = {
            "classes": self.classes,
            "encodings": [asdict(encoding) for encoding in self.encodings],
        }
        write_json(spark, f"{path}/encoder.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureEncoder:
        """Load an encoder written by `save`."""
        metadata = read_json(spark, f"{path}/encoder.json")
        encodings = [ColumnEncoding(**encoding) for encoding in metadata["encodings"]]
        has_stats = any(encoding.kind == TARGET for encoding in encodings)
        return cls(
            metadata["classes"],
            encodings,
            LevelStats.load(spark, f"{path}/class_stats") if has_stats else None,
        )
