"""DuckDB SQL equivalents of the mode imputation, bucketing and encoding queries.

Fitted statistics are computed with window expressions. Input rows must have a boolean `fitted`
column that marks the rows to fit on.
"""

from collections.abc import Callable, Iterable

from bidsift.queries.enrichment_sql import with_agent, with_levels, with_scoring_rows
from bidsift.queries.labels_sql import FLAGGED_REQUESTS, REPAIRED_REQUESTS

ENCODED_COLUMNS = ("usercity", "userzipcode", "ip1", "ip2", "ip3", "base_path")
SHARE_BUCKET_COLUMNS = ("platform_id", "usercity", "userzipcode")
BUCKET_MIN_COUNTS = {
    "device_brand": 500,
    "device_family": 500,
    "device_model": 500,
    "os": 500,
    "ua": 10,
    "base_path": 100,
}


def _select_exprs(
    columns: Iterable[str], build_expr: Callable[[str], str], suffix: str
) -> str:
    return ", ".join(f"{build_expr(column)} AS {column}_{suffix}" for column in columns)


def _fitted_count_expr(level: str) -> str:
    return f"count(*) FILTER (fitted) OVER (PARTITION BY {level})"


def _level_expr(column: str) -> str:
    return (
        f"{column}::VARCHAR"
        if column in SHARE_BUCKET_COLUMNS
        else f"coalesce({column}, 'Unknown')"
    )


def _is_frequent_expr(column: str) -> str:
    if column in BUCKET_MIN_COUNTS:
        return (
            f"{_fitted_count_expr(_level_expr(column))} > {BUCKET_MIN_COUNTS[column]}"
        )
    return f"{column} IS NOT NULL AND 1000 * {_fitted_count_expr(column)} > 9 * count({column}) FILTER (fitted) OVER ()"


def buckets(columns: Iterable[str]) -> str:
    """Return select expressions for the `_top` columns, which bucket rare levels into 'Others'."""
    return _select_exprs(
        columns,
        lambda column: f"if({_is_frequent_expr(column)}, {_level_expr(column)}, 'Others')",
        "top",
    )


def _target_encoding_expr(column: str) -> str:
    prior = "avg(is_h) FILTER (fitted) OVER ()"
    positive_count = (
        f"count(*) FILTER (fitted AND is_h = 1) OVER (PARTITION BY {column})"
    )
    return f"if(max({column}_ce) OVER () > 1, ({positive_count} + {prior}) / ({column}_ce + 1), {prior})"


def with_encodings(requests_sql: str) -> str:
    """Add the count encoding (`_ce`) and m-estimate encoding (`_mee`) columns to a query."""
    count_encoded_sql = f"SELECT *, {_select_exprs(ENCODED_COLUMNS, _fitted_count_expr, 'ce')} FROM ({requests_sql})"
    return f"SELECT *, {_select_exprs(ENCODED_COLUMNS, _target_encoding_expr, 'mee')} FROM ({count_encoded_sql})"


def imputed_device_expr(table: str) -> str:
    """Return an expression that imputes 'Unknown' device types with the mode of the table's `fitted` rows."""
    mode_sql = f"SELECT devicetype FROM {table} WHERE fitted AND devicetype NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1"
    return f"if(devicetype = 'Unknown', coalesce(({mode_sql} LIMIT 1), devicetype), devicetype)"


MEE_COLUMNS = ", ".join(f"{column}_mee" for column in ENCODED_COLUMNS)
CE_COLUMNS = ", ".join(f"{column}_ce" for column in ENCODED_COLUMNS)

ALL_REQUESTS = f"""
SELECT *, dataset = 'labelled' AS fitted
FROM ({with_scoring_rows(f"SELECT 'labelled' AS dataset, * FROM ({FLAGGED_REQUESTS})")})
"""
_REQUESTS_WITH_LEVELS = with_levels(ALL_REQUESTS)

IMPUTE_MODE = f"""
WITH requests AS ({ALL_REQUESTS})
SELECT dataset, id, {imputed_device_expr("requests")} AS devicetype,
       requests.devicetype IS NOT DISTINCT FROM 'Unknown' AS was_unknown
FROM requests
"""

_FREQUENT_LEVEL_ROWS = " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, {_level_expr(column)} AS level FROM requests QUALIFY {_is_frequent_expr(column)}"
    for column in (*SHARE_BUCKET_COLUMNS, *BUCKET_MIN_COUNTS)
)
FREQUENT_LEVELS = f"""
WITH requests AS (FROM ({with_agent(_REQUESTS_WITH_LEVELS)}) WHERE fitted)
SELECT column_name, level, count(*) AS n_rows FROM ({_FREQUENT_LEVEL_ROWS}) GROUP BY ALL
"""

BUCKET_BY_SHARE = f"SELECT dataset, id, {buckets(SHARE_BUCKET_COLUMNS)} FROM ({_REQUESTS_WITH_LEVELS})"
BUCKET_BY_COUNT = f"SELECT dataset, id, {buckets(BUCKET_MIN_COUNTS)} FROM ({with_agent(_REQUESTS_WITH_LEVELS)})"
M_ESTIMATE_ENCODE = (
    f"SELECT dataset, id, {MEE_COLUMNS} FROM ({with_encodings(_REQUESTS_WITH_LEVELS)})"
)
COUNT_ENCODE = (
    f"SELECT dataset, id, {CE_COLUMNS} FROM ({with_encodings(_REQUESTS_WITH_LEVELS)})"
)


def _out_of_fold_encoding_expr(column: str) -> str:
    def out_of_fold_agg(agg_expr: str, group_key: str) -> str:
        return f"({agg_expr} OVER (PARTITION BY {group_key}) - {agg_expr} OVER (PARTITION BY {group_key}, cv_fold))"

    prior = f"{out_of_fold_agg('sum(is_h)', 'true')} / nullif({out_of_fold_agg('count(*)', 'true')}, 0)"
    return f"({out_of_fold_agg('sum(is_h)', column)} + {prior}) / ({out_of_fold_agg('count(*)', column)} + 1)"


M_ESTIMATE_ENCODE_OUT_OF_FOLD = f"""
SELECT id, is_h, cv_fold, {_select_exprs(ENCODED_COLUMNS, _out_of_fold_encoding_expr, "mee")}
FROM (
    SELECT *, ((row_number() OVER (PARTITION BY is_h ORDER BY md5('101:' || id), id) - 1) % 5)::INT AS cv_fold
    FROM ({with_levels(FLAGGED_REQUESTS)})
)
"""

M_ESTIMATE_ENCODE_PER_CLASS = f"""
WITH requests AS (
    SELECT base_path, taxonomy_pred FROM ({with_levels(REPAIRED_REQUESTS)})
    WHERE taxonomy_pred NOT IN ('Not Doctor', 'Unknown')
), classes AS (
    SELECT taxonomy_pred, count(*) / (SELECT count(*) FROM requests) AS prior FROM requests GROUP BY taxonomy_pred
), grid AS (
    SELECT base_path, count(*) AS n_level, unnest((SELECT list(taxonomy_pred) FROM classes)) AS taxonomy_pred
    FROM requests GROUP BY base_path
)
SELECT base_path, taxonomy_pred, n_level, coalesce(n, 0) AS n_pair, prior, (n_pair + prior) / (n_level + 1) AS encoding
FROM grid
JOIN classes USING (taxonomy_pred)
LEFT JOIN (SELECT *, count(*) AS n FROM requests GROUP BY ALL) USING (base_path, taxonomy_pred)
"""
