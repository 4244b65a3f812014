"""Exact ranks and running sums within groups that are too large for one task.

A standard window processes each group in a single task. Here each group is split into contiguous slices
that are summed independently, and one offset row per slice holds the sum of all preceding slices.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidsift.functions.hashing import shuffle_hash
from bidsift.functions.sql import json_literal, aliased_columns, with_columns
from bidsift.sources.storage import checkpoint

SortOrder = Sequence[Column | str]


def with_running_sums(
    rows: DataFrame, group_keys: Sequence[str], order_by: SortOrder, **sum_exprs: str
) -> DataFrame:
    """Add a running sum for each named expression, up to and including the current row.

    `<name>_total` holds the sum over the whole group. The sort key must be unique within a group.
    """
    partitioned = rows.repartitionByRange(*group_keys, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    # Range boundaries are resampled on every evaluation, so checkpoint to keep the slices stable.
    return _sum_across_slices(checkpoint(partitioned), group_keys, order_by, sum_exprs)


def with_row_number(
    rows: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Sort by the SQL expressions in `order_by`, checkpoint, and add a zero-based global row number."""
    # Generated IDs are consecutive within a sorted partition, so only a per-partition offset is needed.
    ordered = rows.orderBy(*map(F.expr, order_by))
    checkpointed = checkpoint(
        with_columns(
            ordered,
            _slice="spark_partition_id()",
            _serial="monotonically_increasing_id()",
        )
    )
    partition_stats = sorted(
        checkpointed.groupBy("_slice")
        .agg(*aliased_columns(size="count(*)", first="min(_serial)"))
        .collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    start = 0
    for partition_id, n_rows, first_id in partition_stats:
        offsets[partition_id] = start - first_id
        start += n_rows
    row_number = F.get(json_literal(offsets, "array<bigint>"), "_slice") + F.col(
        "_serial"
    )
    return checkpointed.withColumn(output_column, row_number).drop("_slice", "_serial")


def keep_first_per_key(rows: DataFrame, key: str, order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order_by`. Spark pre-filters each partition before the shuffle."""
    ranked = with_columns(
        rows, _place=f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by})"
    )
    return ranked.filter("_place = 1").drop("_place")


def get_top_rows(rows: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first n rows sorted by the SQL expressions in `order_by`, with a one-based `position`."""
    sort_keys = ", ".join(f"{key} AS key{index}" for index, key in enumerate(order_by))
    entries = (
        rows.selectExpr(f"struct({sort_keys}, struct(*) AS fields) AS entry")
        .orderBy("entry")
        .limit(n)
    )
    ranked = entries.selectExpr(
        "posexplode(sort_array(collect_list(entry))) AS (place, entry)"
    )
    return ranked.selectExpr("entry.fields.*", "place + 1 AS position")


def get_hash_prefix_length(spark: SparkSession) -> int:
    """Return the number of hex digits needed for at least 16 slices per shuffle partition."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return 1 + math.ceil(math.log(max(n_partitions, 16), 16))


def with_shuffled_positions(
    rows: DataFrame, group_keys: Sequence[str], seed: int | str, key: str = "id"
) -> DataFrame:
    """Add `group_size` and a zero-based `position` in seeded random order within each group.

    Rows are ordered by `shuffle_hash`, so for a given seed the order depends only on the keys.
    Hashes are uniformly distributed, so their prefixes can serve as slice IDs.
    """
    hashed = with_columns(rows, _hash=shuffle_hash(key, seed))
    sliced = with_columns(
        hashed, _slice=f"left(_hash, {get_hash_prefix_length(rows.sparkSession)})"
    )
    ranked = _sum_across_slices(sliced, group_keys, ["_hash", key], {"_count": "1L"})
    return ranked.select(
        *rows.columns,
        *aliased_columns(position="_count - 1", group_size="_count_total"),
    )


def _sum_across_slices(
    sliced: DataFrame,
    group_keys: Sequence[str],
    order_by: SortOrder,
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    rows = with_columns(sliced, **sum_exprs, _is_data="true")
    slice_totals = rows.groupBy(*group_keys, "_slice").agg(
        *aliased_columns(**{name: f"sum({name})" for name in sum_exprs})
    )

    group_window = Window.partitionBy(*group_keys).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_rows = slice_totals.withColumns(
        {name: F.sum(name).over(preceding_window) for name in sum_exprs}
        | {f"{name}_total": F.sum(name).over(full_window) for name in sum_exprs}
        | {"_is_data": F.lit(False)}
    )

    running_window = (
        Window.partitionBy(*group_keys, "_slice")
        .orderBy("_is_data", *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    output_columns = [*sum_exprs, *(f"{name}_total" for name in sum_exprs)]
    return (
        rows.unionByName(offset_rows, allowMissingColumns=True)
        .withColumns(
            {name: F.sum(name).over(running_window) for name in output_columns}
        )
        .filter("_is_data")
        .drop("_slice", "_is_data")
    )
