"""DuckDB SQL equivalents of the exact split queries."""

from bidsift.queries.labels_sql import FLAGGED_REQUESTS, REPAIRED_REQUESTS

SPLIT_REQUESTS = f"""
SELECT *, if(
    row_number() OVER (stratum ORDER BY md5('101:' || id), id) <= floor(0.2 * count(*) OVER stratum + 0.5),
    'holdout', 'train') AS dataset
FROM ({REPAIRED_REQUESTS})
WINDOW stratum AS (PARTITION BY is_h, taxonomy_pred)
"""

STRATIFIED_SPLIT = f"SELECT id, is_h, taxonomy_pred, dataset FROM ({SPLIT_REQUESTS})"

SPLIT_BY_USER = f"""
WITH requests AS (
    SELECT *, if(userplatformuid = 'Unidentified', 'request ' || id, 'user ' || userplatformuid) AS unit
    FROM ({FLAGGED_REQUESTS})
), units AS (
    SELECT unit, row_number() OVER (PARTITION BY is_h ORDER BY md5('101:' || unit), unit)
        <= floor(0.2 * count(*) OVER (PARTITION BY is_h) + 0.5) AS held_out
    FROM (SELECT DISTINCT unit, is_h FROM requests)
)
SELECT id, userplatformuid, is_h, if(held_out, 'holdout', 'train') AS dataset FROM requests JOIN units USING (unit)
"""

ASSIGN_FOLDS = f"""
WITH train AS (FROM ({STRATIFIED_SPLIT}) WHERE dataset = 'train'), targets AS (
    SELECT 'hcp' AS task, id, is_h::VARCHAR AS target FROM train
    UNION ALL
    SELECT 'specialty', id, taxonomy_pred FROM train WHERE taxonomy_pred NOT IN ('Not Doctor', 'Unknown')
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY task, target ORDER BY md5('101:folds:' || id), id) - 1
        - floor(0.2 * count(*) OVER (PARTITION BY task, target) + 0.5) AS place
    FROM targets
)
SELECT task, id, target, if(place >= 0, place % 5, NULL)::INT AS cv_fold FROM placed
"""
