"""DuckDB SQL equivalents of the feature table and model input queries."""

from bidsift.queries.encodings_sql import (
    BUCKET_MIN_COUNTS,
    SHARE_BUCKET_COLUMNS,
    CE_COLUMNS,
    MEE_COLUMNS,
    buckets,
    imputed_device_expr,
    with_encodings,
)
from bidsift.queries.enrichment_sql import (
    PLATFORM_TYPE,
    URL_COLUMNS,
    with_agent,
    with_levels,
    with_scoring_rows,
)
from bidsift.queries.keywords_sql import term_values_sql
from bidsift.queries.labels_sql import REPAIRED_REQUESTS
from bidsift.queries.splits_sql import SPLIT_REQUESTS


def _features_sql(labelled_sql: str, fit_dataset: str) -> str:
    return f"""
    WITH requests AS (
        SELECT *, dataset = '{fit_dataset}' AS fitted FROM ({with_agent(with_levels(with_scoring_rows(labelled_sql)))})
    ), term_sums AS (
        SELECT dataset, id, count(*) AS n, sum(n_occurrences) AS occurrences, sum(weight) AS weights,
               string_agg(term, ' ' ORDER BY term) AS words
        FROM ({term_values_sql("FROM requests")}) GROUP BY ALL
    )
    SELECT dataset, id, is_h, tax1, taxonomy_pred, {imputed_device_expr("requests")} AS devicetype, ip_class,
           {URL_COLUMNS}, {PLATFORM_TYPE} AS platformtype_top, {buckets([*SHARE_BUCKET_COLUMNS, *BUCKET_MIN_COUNTS])},
           {MEE_COLUMNS}, {CE_COLUMNS}, coalesce(n, 0)::INT AS n_terms,
           coalesce(occurrences, 0)::BIGINT AS term_count_sum, coalesce(weights, 0) AS tfidf_sum,
           coalesce(words, '') AS terms
    FROM ({with_encodings("FROM requests")}) LEFT JOIN term_sums USING (dataset, id)
    """


_SPLIT_FEATURES = _features_sql(SPLIT_REQUESTS, "train")

BUILD_FEATURE_TABLES = f"SELECT * EXCLUDE (terms) FROM ({_SPLIT_FEATURES})"

REFIT_FULL_FEATURES = f"""
SELECT * EXCLUDE (terms) FROM ({_features_sql(f"SELECT 'labelled' AS dataset, * FROM ({REPAIRED_REQUESTS})", "labelled")})
"""

_BUCKET_COLUMNS = """platformtype_top, usercity_top, userzipcode_top, device_brand_top, device_family_top, device_model_top,
    os_top, ua_top, base_path_top"""
_MODEL_COLUMNS = (
    f"ip_class, {URL_COLUMNS}, {_BUCKET_COLUMNS}, {MEE_COLUMNS}, terms, tfidf_sum"
)

MODEL_INPUT = f"""
WITH features AS ({_SPLIT_FEATURES})
SELECT 'hcp' AS task, dataset, id, is_h::VARCHAR AS target, {_MODEL_COLUMNS} FROM features
UNION ALL
SELECT 'specialty', dataset, id, taxonomy_pred, {_MODEL_COLUMNS} FROM features
WHERE dataset = 'scoring' OR taxonomy_pred NOT IN ('Not Doctor', 'Unknown')
"""

_STRING_COLUMNS = f"ip_class, sch, base_path, end_path, {_BUCKET_COLUMNS}"

ENCODE_FEATURES = f"""
WITH input AS (SELECT * EXCLUDE (task, terms, tfidf_sum) FROM ({MODEL_INPUT}) WHERE task = 'hcp'), numbers AS (
    UNPIVOT (SELECT dataset, id, COLUMNS(* EXCLUDE (dataset, id, target, {_STRING_COLUMNS}))::DOUBLE FROM input)
    ON COLUMNS(* EXCLUDE (dataset, id)) INTO NAME feature VALUE feature_value
), texts AS (
    SELECT dataset, id, name, level,
           count(*) FILTER (dataset = 'train') OVER (PARTITION BY name, level) AS n,
           count(*) FILTER (dataset = 'train' AND target = '1') OVER (PARTITION BY name, level) AS s
    FROM input UNPIVOT INCLUDE NULLS (level FOR name IN ({_STRING_COLUMNS}))
), widths AS (
    SELECT name, count(DISTINCT level) AS n_levels, max(level) AS highest FROM texts WHERE n > 0 GROUP BY name
), encoded AS (
    SELECT dataset, id, if(n_levels BETWEEN 3 AND 100, name || '=' || level, name) AS feature, CASE
        WHEN n_levels <= 2 THEN (level = highest)::DOUBLE
        WHEN n_levels <= 100 THEN (level IS NOT NULL AND n > 0)::DOUBLE
        ELSE (s + (SELECT avg(target::INT) FROM input WHERE dataset = 'train')) / (n + 1)
    END AS feature_value
    FROM texts JOIN widths USING (name)
)
FROM (FROM numbers UNION ALL FROM encoded) WHERE feature_value <> 0
"""
