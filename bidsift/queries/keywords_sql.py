"""DuckDB SQL equivalents of the vocabulary and term queries."""

from bidsift.queries.encodings_sql import ALL_REQUESTS
from bidsift.queries.labels_sql import REPAIRED_REQUESTS

TOKENS = r"regexp_extract_all(lower(keywords), '[\p{L}\p{N}_]{2,}')"


def term_values_sql(requests_sql: str) -> str:
    """Build SQL for counts and TF-IDF weights per request and term, using the vocabulary of the `fitted` rows."""
    return f"""
    WITH texts AS (SELECT dataset, id, fitted, keywords FROM ({requests_sql})), counts AS (
        SELECT *, count(*) AS n_occurrences
        FROM (SELECT dataset, id, fitted, unnest({TOKENS}) AS term FROM texts) GROUP BY ALL
    ), vocabulary AS (
        SELECT term, ln((1 + (SELECT count(*) FROM texts WHERE fitted)) / (1 + count(*))) + 1 AS idf
        FROM counts WHERE fitted GROUP BY term
    )
    SELECT *, n_occurrences * idf / sqrt(sum((n_occurrences * idf) ** 2) OVER (PARTITION BY dataset, id)) AS weight
    FROM counts JOIN vocabulary USING (term)
    """


_TERM_VALUES = term_values_sql(ALL_REQUESTS)

KEYWORD_VOCABULARY = f"""
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, count(*) AS df,
       sum(n_occurrences)::BIGINT AS n_occurrences, any_value(idf) AS idf
FROM ({_TERM_VALUES}) WHERE fitted GROUP BY term
"""

TFIDF = f"SELECT dataset, id, term, weight FROM ({_TERM_VALUES})"
TERM_COUNTS = f"SELECT dataset, id, term, n_occurrences FROM ({_TERM_VALUES})"

TOP_TERMS_BY_SPECIALTY = f"""
WITH classes AS (
    SELECT id, taxonomy_pred, count(*) OVER (PARTITION BY taxonomy_pred) AS size
    FROM ({REPAIRED_REQUESTS}) WHERE taxonomy_pred IS NOT NULL
), means AS (
    SELECT taxonomy_pred, term, count(*) AS n_requests, sum(weight) / any_value(size) AS mean_weight
    FROM ({_TERM_VALUES}) JOIN classes USING (id) WHERE fitted GROUP BY ALL
)
SELECT taxonomy_pred,
       (row_number() OVER (PARTITION BY taxonomy_pred ORDER BY round(mean_weight, 9) DESC, term))::INT AS position,
       term, n_requests, mean_weight
FROM means QUALIFY position <= 10
"""
