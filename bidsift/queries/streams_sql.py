"""DuckDB SQL equivalents of the streaming jobs' final tables, computed over the full input."""

from bidsift.queries.deliveries_sql import VALIDATED_LINES
from bidsift.queries.encodings_sql import ENCODED_COLUMNS
from bidsift.queries.enrichment_sql import with_levels
from bidsift.queries.feature_tables_sql import REFIT_FULL_FEATURES
from bidsift.queries.labels_sql import FLAGGED_REQUESTS, REQUESTS_WITH_MODE
from bidsift.queries.score_logs_sql import BINARY_CASES, OUTCOME_COUNTS

STREAM_CSV_INGEST = f"SELECT * EXCLUDE (exported_at, verdict) FROM ({VALIDATED_LINES}) WHERE verdict = 'accepted'"

STREAM_USER_LABELS = f"""
SELECT userplatformuid, count(*) AS n_requests, count(*) FILTER (is_hcp = 1) AS n_positive, is_h, tax1
FROM ({REQUESTS_WITH_MODE}) WHERE userplatformuid <> 'Unidentified' GROUP BY ALL
"""

_LEVEL_ROWS = " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, {column}::VARCHAR AS level, is_h FROM requests"
    for column in ENCODED_COLUMNS
)
STREAM_ENCODER_STATS = f"""
WITH requests AS ({with_levels(FLAGGED_REQUESTS)})
SELECT column_name, level, count(*) AS n_rows, count(*) FILTER (is_h = 1) AS n_positive,
       (n_positive + (SELECT avg(is_h) FROM requests)) / (n_rows + 1) AS m_estimate
FROM ({_LEVEL_ROWS}) GROUP BY column_name, level
"""

STREAM_SCORING_FEATURES = f"""
SELECT * EXCLUDE (dataset, is_h, tax1, taxonomy_pred) FROM ({REFIT_FULL_FEATURES}) WHERE dataset = 'scoring'
"""

STREAM_MODEL_ACCURACY = f"""
SELECT model, {OUTCOME_COUNTS}, avg((actual = predicted)::INT) AS accuracy FROM ({BINARY_CASES}) GROUP BY model
"""
