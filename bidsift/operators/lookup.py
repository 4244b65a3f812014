"""Many-to-one left joins that handle lookup tables of any size and skewed join keys.

A lookup table's size is estimated before use. Small tables are broadcast. Large tables use a
shuffle join, with hot keys salted to distribute their rows across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from bidsift.functions.sql import aliased_columns, with_columns
from bidsift.sources.storage import checkpoint

# Session config keys and their defaults.
BROADCAST_BYTES = ("spark.bidsift.broadcastBytes", 64 * 2**20)
ROWS_PER_SALT = ("spark.bidsift.rowsPerSalt", 20_000)

# Salt only the most frequent keys, which caps the hot key list at a few megabytes. Any other key
# accounts for less than 1/100,000 of the rows and is joined unsalted.
MAX_SALTED_KEYS = 100_000
MAX_SALTS = 2**16
SALT = "_salt"

_FIELD_BYTES = 8
_ROW_BYTES = 40
_UNKNOWN_SIZE_BYTES = 2**63


def _value_bytes_expr(value: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"{_FIELD_BYTES} + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _value_bytes_expr(f"{value}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_bytes = _value_bytes_expr("element", data_type.elementType)
        return f"{_ROW_BYTES} + coalesce(aggregate({value}, 0L, (total, element) -> total + {element_bytes}), 0)"
    return str(_FIELD_BYTES)


def total_bytes_expr(table: DataFrame) -> str:
    """Return an aggregate expression estimating the table's memory use in a hash join, in bytes."""
    field_bytes = " + ".join(
        _value_bytes_expr(f"`{field.name}`", field.dataType) for field in table.schema
    )
    return f"coalesce(sum({_ROW_BYTES}L + {field_bytes}), 0)"


def _get_int_conf(spark: SparkSession, setting: tuple[str, int]) -> int:
    name, default = setting
    return int(spark.conf.get(name, str(default)))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return _get_int_conf(spark, BROADCAST_BYTES)


@dataclass(frozen=True)
class Lookup:
    """A lookup table that is unique on `keys`, with an upper bound on its size.

    `key_counts` optionally provides `n_rows` for every key on the left side of the join. It is
    used to detect hot keys without another scan of that side.
    """

    table: DataFrame
    keys: tuple[str, ...]
    size_bytes: int
    key_counts: DataFrame | None = None

    @classmethod
    def measure(
        cls, table: DataFrame, *keys: str, key_counts: DataFrame | None = None
    ) -> Lookup:
        """Build a lookup and estimate its size. The table should be cheap to re-read, such as a stored one."""
        return cls(
            table,
            keys,
            table.selectExpr(total_bytes_expr(table)).first()[0],
            key_counts,
        )

    @classmethod
    def stage(
        cls, table: DataFrame, *keys: str, key_counts: DataFrame | None = None
    ) -> Lookup:
        """Checkpoint a computed table, then build a lookup and estimate its size."""
        return cls.measure(checkpoint(table), *keys, key_counts=key_counts)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= get_broadcast_limit(self.table.sparkSession)


@dataclass(frozen=True)
class SaltingPlan:
    """The hashes of the hot keys and the number of salts for each.

    To salt a join, call `deal` on the side that was counted and `repeat` on the other, then join on the
    keys and the salt. Key types must match on both sides for equal keys to have equal hashes.
    """

    table: DataFrame
    keys: tuple[str, ...]

    @classmethod
    def of(
        cls, rows: DataFrame, *keys: str, key_counts: DataFrame | None = None
    ) -> SaltingPlan:
        """Build a plan from per-key row counts, reusing `n_rows` from `key_counts` if provided."""
        rows_per_salt = _get_int_conf(rows.sparkSession, ROWS_PER_SALT)
        is_hot = f"n_rows > {rows_per_salt}"
        row_counts = (
            with_columns(rows, n_rows="1L")
            if key_counts is None
            else key_counts.filter(is_hot)
        )
        hash_counts = row_counts.groupBy(F.xxhash64(*keys).alias("_key_hash")).agg(
            *aliased_columns(n_rows="sum(n_rows)")
        )
        hot_keys = (
            hash_counts.filter(is_hot).orderBy(F.desc("n_rows")).limit(MAX_SALTED_KEYS)
        )
        n_salts_expr = (
            f"CAST(least(ceil(n_rows / {rows_per_salt}), {MAX_SALTS}) AS INT)"
        )
        return cls(
            checkpoint(
                hot_keys.select("_key_hash", *aliased_columns(_salts=n_salts_expr))
            ),
            keys,
        )

    def deal(
        self, rows: DataFrame, spread_by: str, salt_column: str = SALT
    ) -> DataFrame:
        """Assign each row a salt by hashing the `spread_by` columns, which should vary within a key."""
        return self._salted(
            rows, salt_column, f"CAST(pmod(xxhash64({spread_by}), _salts) AS INT)"
        )

    def repeat(self, rows: DataFrame, salt_column: str = SALT) -> DataFrame:
        """Replicate each row once per salt of its key."""
        return self._salted(rows, salt_column, "explode(sequence(0, _salts - 1))")

    def _salted(self, rows: DataFrame, salt_column: str, salt_expr: str) -> DataFrame:
        hashed = rows.withColumn("_key_hash", F.xxhash64(*self.keys))
        with_salt_counts = hashed.join(
            F.broadcast(self.table), "_key_hash", "left"
        ).fillna({"_salts": 1})
        return with_columns(with_salt_counts, **{salt_column: salt_expr}).drop(
            "_key_hash", "_salts"
        )


def broadcast_if_small(lookup: Lookup) -> DataFrame:
    """Return the lookup table for use in a custom join, with a broadcast hint if it fits the limit."""
    return F.broadcast(lookup.table) if lookup.fits_broadcast else lookup.table


def attach(rows: DataFrame, *lookups: Lookup, spread_by: str = "id") -> DataFrame:
    """Add each lookup's non-key columns to the rows using a null-safe left join.

    No row is dropped or duplicated. `spread_by` names the columns to salt by, which should vary within a key.
    """
    large_lookups = [lookup for lookup in lookups if not lookup.fits_broadcast]
    if large_lookups:
        combined = (
            _combine_lookups(rows, large_lookups)
            if len(large_lookups) > 1
            else large_lookups[0]
        )
        rows = _salted_join(
            rows,
            combined,
            SaltingPlan.of(rows, *combined.keys, key_counts=combined.key_counts),
            spread_by,
        )
    for lookup in lookups:
        if lookup.fits_broadcast:
            rows = _null_safe_left_join(rows, F.broadcast(lookup.table), lookup.keys)
    return rows


def _combine_lookups(rows: DataFrame, lookups: list[Lookup]) -> Lookup:
    """Join the lookups to the rows' distinct key combinations, so that the wide rows are shuffled only once."""
    keys = tuple(dict.fromkeys(key for lookup in lookups for key in lookup.keys))
    key_counts = checkpoint(
        rows.groupBy(*keys).agg(*aliased_columns(n_rows="count(*)"))
    )
    table = distinct_keys = key_counts.select(*keys)
    for lookup in lookups:
        table = _salted_join(
            table,
            lookup,
            SaltingPlan.of(distinct_keys, *lookup.keys),
            spread_by=", ".join(keys),
        )
    return Lookup(table, keys, _UNKNOWN_SIZE_BYTES, key_counts)


def _null_safe_left_join(
    left: DataFrame, right: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """Left join on `keys` with null-safe equality, keeping only the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), "left").drop(
        *aliases.values()
    )


def _salted_join(
    rows: DataFrame, lookup: Lookup, plan: SaltingPlan, spread_by: str
) -> DataFrame:
    """Left join on the keys and a salt, replicating each hot key's lookup row once per salt."""
    table = lookup.table.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in lookup.keys}
    )
    replicated = plan.repeat(table).hint("merge")
    return _null_safe_left_join(
        plan.deal(rows, spread_by), replicated, (*lookup.keys, SALT)
    ).drop(SALT)
