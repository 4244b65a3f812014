"""DuckDB SQL equivalents of the exact profiling queries."""

from bidsift.queries.encodings_sql import ALL_REQUESTS, ENCODED_COLUMNS
from bidsift.queries.enrichment_sql import POSTAL_CODE, with_levels
from bidsift.queries.keywords_sql import TOKENS
from bidsift.queries.labels_sql import REPAIRED_REQUESTS


def _profile_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS source, column_name, (SELECT count(*) FROM {table}) AS n_rows,
           (count(*) OVER ())::INT AS n_columns,
           ((SELECT count(*) FROM {table}) - coalesce(sum(n), 0))::BIGINT AS n_null, count(level) AS n_distinct,
           first(level ORDER BY n DESC, level) AS top_value, coalesce(max(n), 0) AS top_count
    FROM (DESCRIBE {table}) LEFT JOIN (
        SELECT *, count(*) AS n
        FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE level)
        GROUP BY ALL
    ) USING (column_name)
    GROUP BY column_name
    """


PROFILE_COLUMNS = (
    f"{_profile_sql('bid_requests')} UNION ALL {_profile_sql('scoring_requests')}"
)

VALUE_SHARES = f"""
WITH levels AS (
    UNPIVOT (
        SELECT devicetype, platform_id::VARCHAR AS platform_id, usercity, {POSTAL_CODE} AS userzipcode, platformtype,
               channeltype, taxonomy, is_hcp::VARCHAR AS is_hcp
        FROM bid_requests WHERE is_hcp IS NOT NULL
    ) ON COLUMNS(*) INTO NAME column_name VALUE level
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS share,
       row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, level) AS position
FROM (SELECT column_name, level, count(*) AS n_rows FROM levels GROUP BY ALL)
"""

UNSEEN_LEVELS = f"""
WITH requests AS ({with_levels(ALL_REQUESTS)}), levels AS (
    SELECT fitted, 'keywords' AS column_name, unnest(list_distinct({TOKENS})) AS level FROM requests
    {"".join(f" UNION ALL SELECT fitted, '{column}', {column}::VARCHAR FROM requests" for column in ENCODED_COLUMNS)}
)
SELECT column_name, level, count(*) AS n_requests FROM levels WHERE level IS NOT NULL
GROUP BY ALL HAVING NOT bool_or(fitted)
"""

SITE_AUDIENCE = f"""
WITH requests AS ({with_levels(REPAIRED_REQUESTS)}), leaders AS (
    SELECT base_path, taxonomy_pred AS top_specialty FROM requests WHERE taxonomy_pred NOT IN ('Not Doctor', 'Unknown')
    GROUP BY base_path, taxonomy_pred
    QUALIFY row_number() OVER (PARTITION BY base_path ORDER BY count(*) DESC, taxonomy_pred) = 1
)
SELECT base_path, count(*) AS n_requests, count(*) FILTER (is_h = 1) AS n_hcp_requests, avg(is_h) AS hcp_share,
       count(DISTINCT nullif(userplatformuid, 'Unidentified')) AS n_users,
       count(DISTINCT nullif(userplatformuid, 'Unidentified')) FILTER (is_h = 1) AS n_hcp_users, top_specialty
FROM requests LEFT JOIN leaders USING (base_path) GROUP BY ALL
"""

EXACT_SPECIALTY_REACH = f"""
SELECT base_path, taxonomy_pred, count(*) AS n_requests, count(DISTINCT userplatformuid) AS n_users
FROM ({with_levels(REPAIRED_REQUESTS)})
WHERE taxonomy_pred IS NOT NULL AND userplatformuid <> 'Unidentified' GROUP BY ALL
"""
