"""DuckDB reference queries for the evaluation jobs."""

from counterweight.plans.common_sql import SCORES

CONFUSION_CELLS = """
    count(*) FILTER (class_label = 0 AND prediction = 0) AS tn,
        count(*) FILTER (class_label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (class_label = 1 AND prediction = 0) AS fn,
        count(*) FILTER (class_label = 1 AND prediction = 1) AS tp"""
THRESHOLD_METRICS = """
    (tp + tn) / (tn + fp + fn + tp) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score"""
_FIVE_METRICS = "accuracy, precision_score, recall_score, f1_score, roc_auc"


def _metrics_subquery(source: str, keys: str) -> str:
    """Build a subquery that computes all metrics per group. ROC AUC is derived from the Mann-Whitney rank sum."""
    return f"""(SELECT *, {THRESHOLD_METRICS}, (doubled_ranks - (tp + fn) * (tp + fn + 1))::BIGINT AS points,
            nullif(2 * (tp + fn) * (tn + fp), 0) AS most_points, points / most_points AS roc_auc
        FROM (SELECT {keys}, count(*) AS n, {CONFUSION_CELLS}, sum(class_label * doubled_rank) AS doubled_ranks
            FROM (SELECT *, rank() OVER up_to + count(*) OVER up_to AS doubled_rank FROM {source}
                WINDOW up_to AS (PARTITION BY {keys} ORDER BY score))
            GROUP BY {keys}))"""


def _format_four_decimals(numerator: str, denominator: str) -> str:
    quotient = f"10000 * ({numerator}) // ({denominator})"
    remainder = f"10000 * ({numerator}) % ({denominator})"
    return f"printf('%.4f', ({quotient} + (2 * ({remainder}) + ({quotient}) % 2 > {denominator})::INT) / 10000)"


_METRICS_BY_MODEL = _metrics_subquery(SCORES, "model_id")
_METRICS_WITH_MODEL_NAMES = f"{_METRICS_BY_MODEL} JOIN model_arms USING (model_id)"

BINARY_METRICS = f"SELECT *, {THRESHOLD_METRICS} FROM (SELECT model_id, {CONFUSION_CELLS} FROM {SCORES} GROUP BY ALL)"

CONFUSION_MATRIX = f"""
SELECT model_id, actual, predicted, count(*) FILTER (class_label = actual AND prediction = predicted) AS n
FROM {SCORES}, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(actual, predicted) GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model_id, class::VARCHAR AS entry, count(*) FILTER (class_label = class AND prediction = class) AS hits,
        count(*) FILTER (prediction = class) AS predicted, count(*) FILTER (class_label = class) AS support,
        coalesce(hits / nullif(predicted, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM {SCORES}, (VALUES (0), (1)) AS both_classes(class) GROUP BY 1, 2 HAVING predicted + support > 0)
SELECT model_id, entry, p AS precision_score, r AS recall_score, f AS f1_score, support FROM classes
UNION ALL SELECT model_id, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL SELECT model_id, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support),
    sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL SELECT model_id, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT FROM classes
    GROUP BY 1
"""

ROC_AUC = f"SELECT model_id, fn + tp AS frauds, tn + fp AS non_frauds, roc_auc FROM {_METRICS_BY_MODEL}"

ROC_CURVE = f"""
WITH steps AS (SELECT model_id, score, sum(class_label) AS up, sum(1 - class_label) AS across FROM {SCORES}
    GROUP BY ALL),
corners AS (
    SELECT model_id, score, sum(across) OVER down_to / sum(across) OVER whole AS fpr,
        sum(up) OVER down_to / sum(up) OVER whole AS tpr
    FROM steps WINDOW whole AS (PARTITION BY model_id), down_to AS (PARTITION BY model_id ORDER BY score DESC)
    QUALIFY sum(up) OVER whole > 0 AND sum(across) OVER whole > 0
        AND (row_number() OVER down_to = 1 OR lead([up, across]) OVER down_to IS DISTINCT FROM [up, across]))
SELECT model_id, row_number() OVER (PARTITION BY model_id ORDER BY score DESC) - 1 AS point_no, score AS threshold, fpr,
    tpr
FROM (SELECT * FROM corners UNION ALL SELECT DISTINCT model_id, 'inf'::DOUBLE, 0, 0 FROM corners)
"""

METRICS_LONG = f"""
SELECT model_id, unnest(['accuracy', 'precision', 'recall', 'f1_score', 'roc_auc']) AS metric,
    unnest([{_FIVE_METRICS}]) AS metric_value
FROM {_METRICS_BY_MODEL}
"""

COMPARISON_TABLE = f"""
SELECT model_id, model_name, {_format_four_decimals("tp + tn", "n")} AS accuracy,
    {_format_four_decimals("tp", "greatest(tp + fp, 1)")} AS precision_score,
    {_format_four_decimals("tp", "greatest(tp + fn, 1)")} AS recall_score,
    {_format_four_decimals("2 * tp", "greatest(2 * tp + fp + fn, 1)")} AS f1_score,
    {_format_four_decimals("points", "most_points")} AS roc_auc
FROM {_METRICS_WITH_MODEL_NAMES}
"""

BEST_MODEL = f"""
SELECT metric, model_id, model_name, metric_value FROM ({METRICS_LONG}) JOIN model_arms USING (model_id)
WHERE metric IN ('recall', 'f1_score', 'roc_auc') AND metric_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY metric_value DESC, model_id) = 1
"""

_MERCHANT_SCORES = f"(SELECT * FROM {SCORES} LEFT JOIN (SELECT txn_id, merchant_id FROM card_txns) USING (txn_id))"
MERCHANT_MODEL_METRICS = f"""
SELECT model_id, merchant_id, n, fn + tp AS frauds, {_FIVE_METRICS}
FROM {_metrics_subquery(_MERCHANT_SCORES, "model_id, merchant_id")}
"""

AUGMENTATION_GAIN = f"""
WITH scores AS (SELECT * FROM {SCORES} JOIN model_arms USING (model_id)),
common AS (
    SELECT a.model_id AS challenger_id, b.model_id AS baseline_id, txn_id FROM scores a JOIN scores b USING (txn_id)
    WHERE a.arm = 'synthetic' AND b.arm IN ('original', 'smote')),
sides AS (
    SELECT *, {THRESHOLD_METRICS} FROM (
        SELECT challenger_id, baseline_id, arm, count(*) AS n, {CONFUSION_CELLS}
        FROM common JOIN scores USING (txn_id) WHERE model_id IN (challenger_id, baseline_id) GROUP BY ALL))
SELECT challenger_id AS model_id, baseline_id, b.arm AS baseline_arm, a.n, a.recall_score,
    b.recall_score AS baseline_recall, a.f1_score, b.f1_score AS baseline_f1,
    if(b.arm = 'original', a.recall_score > b.recall_score AND a.f1_score > b.f1_score,
        a.recall_score >= b.recall_score) AS as_expected
FROM sides a JOIN sides b USING (challenger_id, baseline_id) WHERE a.arm = 'synthetic' AND b.arm <> 'synthetic'
"""

EVALUATION_REPORT = f"SELECT model_id, model_name, n, tn, fp, fn, tp, {_FIVE_METRICS} FROM {_METRICS_WITH_MODEL_NAMES}"
