"""Seeded train/holdout splits and cross-validation folds.

Assignments depend on keys and labels, never on row order or partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bidsift.constants import NUM_FOLDS, HOLDOUT, HOLDOUT_FRACTION, SEED, TRAIN
from bidsift.functions.hashing import shuffle_hash, uniform_hash
from bidsift.functions.sql import aliased_columns, with_columns
from bidsift.operators.labels import IS_IDENTIFIED, USER_COLUMN
from bidsift.operators.lookup import Lookup, attach
from bidsift.operators.ranking import get_hash_prefix_length, with_shuffled_positions
from bidsift.sources.storage import checkpoint

LABEL_STRATA = ("is_h", "taxonomy_pred")


def _holdout_size_expr(size_expr: str, share: float) -> str:
    return f"CAST(floor({share} * {size_expr} + 0.5) AS BIGINT)"


def _shuffle_key_expr(key_col: str, seed: int) -> str:
    return f"named_struct('hash', {shuffle_hash(key_col, seed)}, 'key', {key_col})"


def _find_holdout_cutoffs(
    units: DataFrame, strata: Sequence[str], key_col: str, share: float, seed: int
) -> Lookup:
    """Find `last_draw`, the sort key of each stratum's last holdout unit, without a full sort.

    A histogram of hash prefixes locates the bucket containing the cutoff; only that bucket is sorted.
    """
    hashed_df = units.select(
        *strata, *aliased_columns(draw=_shuffle_key_expr(key_col, seed))
    )
    bucketed_df = with_columns(
        hashed_df,
        slice=f"left(draw.hash, {get_hash_prefix_length(units.sparkSession)})",
    )
    partition_clause = f"PARTITION BY {', '.join(strata)}"

    histogram = bucketed_df.groupBy(*strata, "slice").agg(
        *aliased_columns(n="count(*)")
    )
    holdout_size = _holdout_size_expr(f"sum(n) OVER ({partition_clause})", share)
    bucket_offset = f"sum(n) OVER ({partition_clause} ORDER BY slice) - n"
    cutoff_buckets = with_columns(
        histogram, wanted=f"{holdout_size} - ({bucket_offset})"
    ).filter("wanted BETWEEN 1 AND n")

    candidates = attach(
        bucketed_df, Lookup.stage(cutoff_buckets, *strata, "slice"), spread_by="draw"
    ).filter("wanted IS NOT NULL")
    cutoffs = with_columns(
        candidates, place=f"row_number() OVER ({partition_clause} ORDER BY draw)"
    ).filter("place = wanted")
    return Lookup.stage(cutoffs.selectExpr(*strata, "draw AS last_draw"), *strata)


def _with_dataset(
    rows: DataFrame, cutoffs: Lookup, key_col: str, seed: int
) -> DataFrame:
    dataset_expr = (
        f"if({_shuffle_key_expr(key_col, seed)} <= last_draw, '{HOLDOUT}', '{TRAIN}')"
    )
    return with_columns(attach(rows, cutoffs), dataset=dataset_expr).drop("last_draw")


def stratified_split(
    rows: DataFrame,
    strata: Sequence[str] = LABEL_STRATA,
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Set `dataset` to 'holdout' for exactly floor(share * n + 0.5) of each stratum's n rows.

    The input is scanned three times but never shuffled, so pass a DataFrame that is cheap to read.
    """
    return _with_dataset(
        rows, _find_holdout_cutoffs(rows, strata, "id", share, seed), "id", seed
    )


def split_by_user(
    rows: DataFrame, share: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Split at the user level, stratified by `is_h`. Each anonymous request is its own sampling unit."""
    keyed_df = with_columns(
        rows,
        unit=f"if({IS_IDENTIFIED}, concat('user ', {USER_COLUMN}), concat('request ', id))",
    )
    units = checkpoint(keyed_df.select("unit", "is_h").distinct())
    cutoffs = _find_holdout_cutoffs(units, ["is_h"], "unit", share, seed)
    return _with_dataset(keyed_df, cutoffs, "unit", seed).drop("unit")


def split_by_hash(
    rows: DataFrame, share: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Split by request id hash. Stratification is approximate, but assignments are stable as the data changes."""
    return with_columns(
        rows,
        dataset=f"if({uniform_hash('id', seed)} < {share}, '{HOLDOUT}', '{TRAIN}')",
    )


def assign_hash_folds(
    rows: DataFrame, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign `cv_fold` by request id hash, producing folds of roughly equal size without a shuffle."""
    return with_columns(
        rows, cv_fold=f"CAST({folds} * {uniform_hash('id', seed)} AS INT)"
    )


def assign_stratified_folds(
    rows: DataFrame,
    strata: Sequence[str],
    folds: int = NUM_FOLDS,
    holdout_share: float = 0,
    seed: int | str = SEED,
) -> DataFrame:
    """Randomly order each stratum, hold out a fraction (null `cv_fold`) and assign the rest to folds round-robin."""
    index_expr = f"position - {_holdout_size_expr('group_size', holdout_share)}"
    fold_expr = f"if({index_expr} >= 0, CAST(({index_expr}) % {folds} AS INT), NULL)"
    return with_columns(
        with_shuffled_positions(rows, strata, seed), cv_fold=fold_expr
    ).drop("position", "group_size")


def assign_folds(
    train_df: DataFrame,
    strata: Sequence[str] = ("target",),
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Split training rows into an inner holdout and folds, using an ordering independent of the outer split."""
    return assign_stratified_folds(
        train_df, strata, folds, HOLDOUT_FRACTION, f"{seed}:folds"
    )
