"""Target and count encoding for high-cardinality categorical columns.

The target encoding is the m-estimate of Micci-Barreca (2001): a level's positive rate, shrunk
towards the global rate as if `m` average rows had been added to it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsift.constants import NUM_FOLDS
from bidsift.functions.sql import double, json_literal, with_columns
from bidsift.operators.levels import LevelStats, drop_stats, level_count_expr
from bidsift.sources.storage import collect_bounded

ENCODED_COLUMNS = ("usercity", "userzipcode", "ip1", "ip2", "ip3", "base_path")
MAX_CLASSES = 2_000


def m_estimate(n_positive: str, n_rows: str, prior: str, m: float = 1.0) -> str:
    """Return a SQL expression for the smoothed positive rate."""
    return f"(({n_positive}) + {double(m)} * {prior}) / (({n_rows}) + {double(m)})"


def fit_target_stats(
    df: DataFrame, columns: Sequence[str] = ENCODED_COLUMNS
) -> LevelStats:
    """Count the total and positive (professional) rows for every level."""
    return LevelStats.fit(df, columns, n_positive="is_h = 1")


def encode_levels(
    df: DataFrame,
    stats: LevelStats,
    columns: Sequence[str] = ENCODED_COLUMNS,
    m: float = 1.0,
) -> DataFrame:
    """Add the count encoding `<column>_ce` and, given target statistics, the target encoding `<column>_mee`.

    Null is treated as a level. An unseen level gets a count of 0 and the prior. If no level in a column
    occurs more than once, every row gets the prior, because the encoding would only leak the label.
    """
    encodings = {}
    if "n_positive" in stats.totals:
        prior = double(stats.share("n_positive"))
        for column in columns:
            summary = stats.columns[column]
            smoothed = m_estimate(
                level_count_expr(column, "n_positive"),
                level_count_expr(column),
                prior,
                m,
            )
            encodings[f"{column}_mee"] = (
                smoothed if max(summary.top_count, summary.n_null) > 1 else prior
            )
    encodings |= {f"{column}_ce": level_count_expr(column) for column in columns}
    return drop_stats(with_columns(stats.attach(df, columns), **encodings), columns)


def encode_out_of_fold(
    df: DataFrame,
    columns: Sequence[str] = ENCODED_COLUMNS,
    n_folds: int = NUM_FOLDS,
    m: float = 1.0,
) -> DataFrame:
    """Add `<column>_mee`, fitted on all folds except the row's own `cv_fold`. All folds are fitted in one pass."""
    stats = LevelStats.fit(
        df,
        columns,
        **{f"n_outside_{fold}": f"cv_fold <> {fold}" for fold in range(n_folds)},
        **{
            f"n_positive_outside_{fold}": f"cv_fold <> {fold} AND is_h = 1"
            for fold in range(n_folds)
        },
    )

    def select_by_fold(values: Sequence[str]) -> str:
        return f"CASE cv_fold {' '.join(f'WHEN {fold} THEN {value}' for fold, value in enumerate(values))} END"

    def out_of_fold_count_expr(column: str, count_name: str) -> str:
        return select_by_fold(
            [
                level_count_expr(column, f"{count_name}_outside_{fold}")
                for fold in range(n_folds)
            ]
        )

    totals = stats.totals
    prior = select_by_fold(
        [
            f"try_divide({totals[f'n_positive_outside_{fold}']}D, {totals[f'n_outside_{fold}']}D)"
            for fold in range(n_folds)
        ]
    )
    encodings = {
        f"{column}_mee": m_estimate(
            out_of_fold_count_expr(column, "n_positive"),
            out_of_fold_count_expr(column, "n"),
            prior,
            m,
        )
        for column in columns
    }
    return drop_stats(with_columns(stats.attach(df, columns), **encodings), columns)


def compute_class_encodings(
    pair_counts_df: DataFrame, column: str, target: str, m: float = 1.0
) -> DataFrame:
    """Return the multiclass target encoding: one smoothed rate per level and class.

    `pair_counts_df` holds the co-occurrence count `n_pair` of each observed level and class. It is read twice.
    """
    class_sizes = collect_bounded(
        pair_counts_df.groupBy(target).sum("n_pair"), MAX_CLASSES, "classes"
    )
    n_rows = sum(size for _, size in class_sizes)
    priors = [{target: name, "prior": size / n_rows} for name, size in class_sizes]

    levels_df = pair_counts_df.groupBy(column).agg(
        F.expr("sum(n_pair) AS n_level"),
        F.expr(f"map_from_entries(collect_list(struct({target}, n_pair))) AS by_class"),
    )
    pairs_df = levels_df.select(
        "*",
        F.inline(
            json_literal(priors, f"array<struct<{target}: string, prior: double>>")
        ),
    )
    counts_df = pairs_df.selectExpr(
        column,
        target,
        "n_level",
        f"coalesce(by_class[{target}], 0L) AS n_pair",
        "prior",
    )
    return with_columns(counts_df, encoding=m_estimate("n_pair", "n_level", "prior", m))
