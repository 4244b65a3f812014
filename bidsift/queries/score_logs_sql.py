"""DuckDB SQL equivalents of the score log queries."""

from bidsift.queries.labels_sql import POSITIVE_ENTITIES

BINARY_PREDICTIONS = """
SELECT DISTINCT *, coalesce(p_hcp, margin) AS score, if(p_hcp IS NULL, margin > 0, p_hcp > 0.5)::INT AS predicted
FROM hcp_scores WHERE coalesce(p_hcp, margin) IS NOT NULL
"""

SPECIALTY_PREDICTIONS = """
SELECT id, model, specialty AS predicted, probability FROM specialty_scores
QUALIFY row_number() OVER (PARTITION BY id, model ORDER BY probability DESC, specialty) = 1
"""

BINARY_CASES = f"""
SELECT id, model, cv_fold, is_hcp::VARCHAR AS actual, predicted::VARCHAR AS predicted, score
FROM ({BINARY_PREDICTIONS}) JOIN audit_requests USING (id) WHERE is_hcp IS NOT NULL
"""

SPECIALTY_CASES = f"""
SELECT id, model, cv_fold, true_specialty AS actual, predicted
FROM ({SPECIALTY_PREDICTIONS}) JOIN audit_requests USING (id) WHERE true_specialty IS NOT NULL
"""

_ALL_CASES = f"""
SELECT 'hcp' AS task, * EXCLUDE (score) FROM ({BINARY_CASES}) UNION ALL SELECT 'specialty', * FROM ({SPECIALTY_CASES})
"""

PREDICT_LABELS = f"""
SELECT task, model, id, prediction_label, round(probability::DECIMAL(18, 15), 4)::DOUBLE AS prediction_score
FROM (
    SELECT 'hcp' AS task, model, id, predicted::VARCHAR AS prediction_label,
           if(predicted = 1, p_hcp, 1 - p_hcp) AS probability
    FROM ({BINARY_PREDICTIONS})
    UNION ALL SELECT 'specialty', model, id, predicted, probability FROM ({SPECIALTY_PREDICTIONS})
)
"""

TOP_MODELS = f"""
WITH folds AS (
    SELECT task, model, cv_fold, avg((actual = predicted)::INT) AS accuracy
    FROM ({_ALL_CASES}) WHERE cv_fold IS NOT NULL GROUP BY ALL
)
SELECT task, (row_number() OVER (PARTITION BY task ORDER BY round(avg(accuracy), 9) DESC, model))::INT AS position,
       model, count(*)::INT AS n_folds, avg(accuracy) AS mean_accuracy
FROM folds GROUP BY task, model QUALIFY position <= 5
"""

_BLEND_MEMBERS = f"""
SELECT task, model, unnest(if(position <= 2, ['blend5', 'blend2'], ['blend5'])) AS blend FROM ({TOP_MODELS})
"""

BLEND_MODELS_HCP = f"""
SELECT blend, id, n_members, if(is_soft, 'soft', 'hard') AS method, if(is_soft, mean, NULL) AS p_hcp,
       if(is_soft, round(mean, 9) > 0.5, votes > n_members / 2)::INT AS prediction_label
FROM (
    SELECT blend, id, count(*)::INT AS n_members, count(p_hcp) = count(*) AS is_soft, avg(p_hcp) AS mean,
           sum(predicted) AS votes
    FROM ({BINARY_PREDICTIONS}) JOIN ({_BLEND_MEMBERS}) USING (model) WHERE task = 'hcp' GROUP BY ALL
)
"""

BLEND_MODELS_SPECIALTY = f"""
WITH scores AS (
    SELECT *, (count(DISTINCT model) OVER (PARTITION BY blend, id))::INT AS n_members
    FROM (SELECT DISTINCT * FROM specialty_scores) JOIN ({_BLEND_MEMBERS}) USING (model) WHERE task = 'specialty'
)
SELECT blend, id, n_members, specialty AS prediction_label, sum(probability) / n_members AS prediction_score
FROM scores GROUP BY blend, id, n_members, specialty
QUALIFY row_number() OVER (PARTITION BY blend, id ORDER BY round(prediction_score, 9) DESC, specialty) = 1
"""

CONSENSUS_FLAGS = f"""
SELECT id, (round(avg(p_hcp), 9) > 0.5)::INT AS prediction_label
FROM ({BINARY_PREDICTIONS}) WHERE p_hcp IS NOT NULL GROUP BY id
"""

OVERRIDE_KNOWN_POSITIVES = f"""
SELECT id, prediction_label, n_positive IS NOT NULL AS known_positive, if(known_positive, 1, prediction_label) AS is_hcp
FROM ({CONSENSUS_FLAGS}) JOIN audit_requests USING (id) LEFT JOIN ({POSITIVE_ENTITIES}) USING (userplatformuid)
"""

CASCADE_PREDICT = f"""
SELECT id, is_hcp, if(is_hcp = 1, specialty, NULL) AS taxonomy
FROM ({OVERRIDE_KNOWN_POSITIVES}) LEFT JOIN (
    SELECT id, specialty FROM (SELECT DISTINCT * FROM specialty_scores) GROUP BY id, specialty
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(sum(probability), 9) DESC, specialty) = 1
) USING (id)
"""

CONFUSION_MATRIX = f"""
SELECT task, model, if(cv_fold IS NULL, 'holdout', 'folds') AS dataset, actual, predicted, count(*) AS n_rows
FROM ({_ALL_CASES}) GROUP BY ALL
"""


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def _roc_auc_sql(score_labels_sql: str, group_keys: str) -> str:
    """Build SQL for ROC AUC from `score` and `positive`, using the Mann-Whitney U statistic with mid-ranks for ties."""
    u_statistic = "sum(mid_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2"
    return f"""
    SELECT {group_keys}, count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative,
           {_safe_divide_sql(u_statistic, "n_positive * n_negative")} AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY score)
            + (count(*) OVER (PARTITION BY {group_keys}, score) - 1) / 2 AS mid_rank
        FROM ({score_labels_sql})
    ) GROUP BY {group_keys}
    """


def _roc_points_sql(score_labels_sql: str, group_keys: str) -> str:
    return f"""
    SELECT *, {_safe_divide_sql("tp", f"max(tp) OVER (PARTITION BY {group_keys})")} AS tpr,
           {_safe_divide_sql("fp", f"max(fp) OVER (PARTITION BY {group_keys})")} AS fpr
    FROM (
        SELECT DISTINCT {group_keys}, score AS threshold, count(*) FILTER (positive) OVER above AS tp,
               count(*) FILTER (NOT positive) OVER above AS fp
        FROM ({score_labels_sql}) WINDOW above AS (PARTITION BY {group_keys} ORDER BY score DESC)
    )
    """


_BINARY_SCORE_LABELS = f"SELECT * REPLACE (coalesce(cv_fold, -1) AS cv_fold), actual = '1' AS positive FROM ({BINARY_CASES})"

ROC_CURVE_HCP = f"""
SELECT model, threshold, tp, fp, tpr, fpr, auc
FROM ({_roc_points_sql(_BINARY_SCORE_LABELS, "model")}) JOIN ({_roc_auc_sql(_BINARY_SCORE_LABELS, "model")}) USING (model)
"""

EXACT_ROC_AUC = _roc_auc_sql(_BINARY_SCORE_LABELS, "model")

OUTCOME_COUNTS = """count(*) FILTER (predicted = '1' AND actual = '1') AS tp,
    count(*) FILTER (predicted = '1' AND actual = '0') AS fp,
    count(*) FILTER (predicted = '0' AND actual = '1') AS fn,
    count(*) FILTER (predicted = '0' AND actual = '0') AS tn"""

CLASSIFICATION_METRICS_HCP = f"""
SELECT model, cv_fold, n_rows, (tp + tn) / n_rows AS accuracy, auc,
       {_safe_divide_sql("tp", "tp + fn")} AS recall,
       {_safe_divide_sql("tp", "tp + fp")} AS precision,
       {_safe_divide_sql("2 * tp", "2 * tp + fp + fn")} AS f1,
       {_safe_divide_sql("2 * (tp * tn - fn * fp)", "(tp + fp) * (fp + tn) + (tp + fn) * (fn + tn)")} AS kappa,
       {_safe_divide_sql("tp * tn - fp * fn", "sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn))")} AS mcc
FROM (SELECT model, cv_fold, count(*) AS n_rows, {OUTCOME_COUNTS} FROM ({_BINARY_SCORE_LABELS}) GROUP BY ALL)
JOIN ({_roc_auc_sql(_BINARY_SCORE_LABELS, "model, cv_fold")}) USING (model, cv_fold)
"""


def _one_vs_rest_sql(class_predictions_sql: str) -> str:
    return f"""
    SELECT *, coalesce(probability, 0) AS score, specialty = actual AS positive
    FROM ({class_predictions_sql}) LEFT JOIN (SELECT DISTINCT * FROM specialty_scores) USING (id, model, specialty)
    """


_MODEL_CLASS_SCORE_LABELS = _one_vs_rest_sql(
    f"FROM ({SPECIALTY_CASES}) JOIN (SELECT DISTINCT model, specialty FROM specialty_scores) USING (model)"
)
_SPECIALTY_ROC_INPUT = f"SELECT model, unnest([specialty, '(micro)']) AS specialty, score, positive FROM ({_MODEL_CLASS_SCORE_LABELS})"

ROC_CURVE_SPECIALTY = _roc_points_sql(_SPECIALTY_ROC_INPUT, "model, specialty")

ROC_AUC_SPECIALTY = f"""
WITH areas AS ({_roc_auc_sql(_SPECIALTY_ROC_INPUT, "model, specialty")})
FROM areas
UNION ALL
SELECT model, '(macro)', NULL, NULL,
       coalesce(avg(auc) FILTER (specialty <> '(micro)' AND n_positive > 0 AND n_negative > 0), 0)
FROM areas GROUP BY model
"""

CLASSIFICATION_METRICS_SPECIALTY = f"""
WITH cases AS (SELECT * REPLACE (coalesce(cv_fold, -1) AS cv_fold) FROM ({SPECIALTY_CASES})), names AS (
    SELECT DISTINCT model, cv_fold, unnest([actual, predicted]) AS specialty FROM cases
), pairs AS ({_one_vs_rest_sql("FROM cases JOIN names USING (model, cv_fold)")}), classes AS (
    SELECT model, cv_fold, specialty, count(*) AS n, count(*) FILTER (positive) AS t,
           count(*) FILTER (predicted = specialty) AS p, count(*) FILTER (positive AND predicted = specialty) AS c
    FROM pairs GROUP BY ALL
)
SELECT model, cv_fold, n AS n_rows, sum(c) / n AS accuracy, sum(t * auc) / n AS auc,
       sum(t * {_safe_divide_sql("c", "t")}) / n AS recall,
       sum(t * {_safe_divide_sql("c", "p")}) / n AS precision,
       sum(t * {_safe_divide_sql("2 * c", "t + p")}) / n AS f1,
       {_safe_divide_sql("sum(c) * n - sum(p * t)", "n * n - sum(p * t)")} AS kappa,
       {_safe_divide_sql("sum(c) * n - sum(p * t)", "sqrt((n * n - sum(p * p)) * (n * n - sum(t * t)))")} AS mcc
FROM classes JOIN ({_roc_auc_sql("FROM pairs", "model, cv_fold, specialty")}) USING (model, cv_fold, specialty)
GROUP BY model, cv_fold, n
"""
