"""DuckDB SQL equivalents of the label queries."""

LABELLED_REQUESTS = """
SELECT * REPLACE (coalesce(userplatformuid, 'Unidentified') AS userplatformuid)
FROM bid_requests WHERE is_hcp IS NOT NULL
"""

FLAGGED_REQUESTS = f"""
SELECT *, if(userplatformuid = 'Unidentified', is_hcp, max(is_hcp) OVER (PARTITION BY userplatformuid)) AS is_h
FROM ({LABELLED_REQUESTS})
"""

PROPAGATE_LABEL = f"SELECT id, userplatformuid, is_hcp, is_h FROM ({FLAGGED_REQUESTS})"

GROUP_MODE = f"""
WITH votes AS (
    SELECT userplatformuid, classification, count(*) AS n_rows
    FROM ({LABELLED_REQUESTS}) JOIN specialties ON taxonomy = code
    WHERE userplatformuid <> 'Unidentified' AND classification IS NOT NULL
    GROUP BY ALL
), users AS (
    SELECT userplatformuid, max(n_rows) AS n_rows, sum(n_rows)::BIGINT AS n_classified, count(*) AS n_classes
    FROM votes GROUP BY ALL
)
SELECT userplatformuid, classification, n_rows, n_classified, n_classes,
       count(*) OVER (PARTITION BY userplatformuid) AS n_winners
FROM votes JOIN users USING (userplatformuid, n_rows)
"""

REQUESTS_WITH_MODE = f"""
SELECT r.*, code, classification, if(r.userplatformuid = 'Unidentified', classification, leader) AS tax1
FROM ({FLAGGED_REQUESTS}) r
LEFT JOIN specialties ON taxonomy = code
LEFT JOIN (SELECT userplatformuid, min(classification) AS leader FROM ({GROUP_MODE}) GROUP BY ALL) m
    ON r.userplatformuid = m.userplatformuid
"""

PROPAGATE_MODE = f"SELECT id, classification, tax1 FROM ({REQUESTS_WITH_MODE})"


def _with_classes(raw_class_expr: str) -> str:
    return f"""
    SELECT *, if(raw_class IS NOT NULL AND count(*) OVER (PARTITION BY raw_class) < 10, 'Others', raw_class)
        AS taxonomy_pred
    FROM (SELECT *, if(is_h = 0, 'Not Doctor', {raw_class_expr}) AS raw_class FROM ({REQUESTS_WITH_MODE}))
    """


REPAIRED_REQUESTS = _with_classes("if(taxonomy IS NULL, 'Unknown', classification)")

REPAIR_LABELS = f"""
SELECT id, userplatformuid, is_hcp, is_h, code, classification, tax1, taxonomy_pred FROM ({REPAIRED_REQUESTS})
"""

LABEL_FROM_USER_MODE = f"""
SELECT id, is_h, tax1, taxonomy_pred
FROM ({_with_classes("coalesce(tax1, if(taxonomy IS NULL, 'Unknown', NULL))")})
"""

POSITIVE_ENTITIES = """
SELECT userplatformuid, count(*) FILTER (is_hcp = 1) AS n_positive, count(*) FILTER (is_hcp = 0) AS n_negative
FROM bid_requests WHERE userplatformuid <> 'Unidentified'
GROUP BY ALL HAVING n_positive > 0
"""

SPECIALTY_CODE_COVERAGE = f"""
SELECT taxonomy, code IS NOT NULL AS matched, classification, count(*) AS n_requests,
       count(DISTINCT nullif(userplatformuid, 'Unidentified')) AS n_users
FROM ({LABELLED_REQUESTS}) LEFT JOIN specialties ON taxonomy = code
WHERE taxonomy IS NOT NULL GROUP BY ALL
"""

COLLAPSE_RARE_LABELS = f"""
SELECT raw_class, count(*) AS n_rows, taxonomy_pred,
       (sum(count(*)) OVER (PARTITION BY taxonomy_pred))::BIGINT AS n_rows_after
FROM ({REPAIRED_REQUESTS}) WHERE raw_class IS NOT NULL GROUP BY raw_class, taxonomy_pred
"""

SPECIALTY_SUMMARY = f"""
SELECT taxonomy_pred, count(*) AS n_requests, count(DISTINCT nullif(userplatformuid, 'Unidentified')) AS n_users
FROM ({REPAIRED_REQUESTS}) GROUP BY ALL
"""

LABEL_REPAIR_REPORT = f"""
SELECT (SELECT count(*) FROM bid_requests) AS n_input,
       (SELECT count(*) FROM bid_requests WHERE is_hcp IS NULL) AS n_dropped,
       count(*) FILTER (userplatformuid = 'Unidentified') AS n_anonymous,
       count(DISTINCT nullif(userplatformuid, 'Unidentified')) AS n_users,
       count(*) FILTER (is_hcp = 1) AS n_positive_raw,
       count(*) FILTER (is_h = 1) AS n_positive,
       (SELECT count(*) FROM ({POSITIVE_ENTITIES}) WHERE n_negative > 0) AS n_conflicting_users,
       count(*) FILTER (taxonomy_pred IS NULL) AS n_null_class,
       count(*) FILTER (taxonomy_pred = 'Others') AS n_others,
       count(DISTINCT taxonomy_pred) AS n_classes
FROM ({REPAIRED_REQUESTS})
"""
