"""DuckDB reference queries for the output of the streaming jobs after all input files have been processed."""

from counterweight.plans.common_sql import (
    CLEAN,
    DATA_LIST,
    FRAUD_DISPUTES,
    LABELLED,
    SCORES,
    melt_finite_sql,
    melt_sql,
)
from counterweight.plans.evaluation_sql import CONFUSION_CELLS, THRESHOLD_METRICS
from counterweight.plans.fidelity_sql import stack_real_and_synthetic, tv_scores
from counterweight.sources.tables import DISPUTE_CATEGORICAL_COLUMNS, FEATURES

STREAM_CLEAN_INGEST = f"SELECT {DATA_LIST} FROM {CLEAN}"

STREAM_CLASS_BALANCE = f"""
SELECT floor(time_sec / 3600)::BIGINT AS hour_no,
    count(*) FILTER (class_label = 0) AS non_frauds, count(*) FILTER (class_label = 1) AS frauds,
    100 * frauds / count(*) AS fraud_pct, non_frauds // greatest(frauds, 1) AS ratio_floor,
    non_frauds - frauds AS target_count
FROM {LABELLED} WHERE time_sec >= 0 AND time_sec < 1e12 GROUP BY hour_no
"""

STREAM_FEATURE_STATS = f"""
SELECT class_label, feature, count(*) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    min(x) AS min_value, max(x) AS max_value
FROM {melt_finite_sql(LABELLED, "class_label", FEATURES)} GROUP BY ALL
"""

STREAM_MODEL_METRICS = f"""
SELECT *, {THRESHOLD_METRICS}
FROM (SELECT model_id, scored_at::DATE AS score_day, {CONFUSION_CELLS} FROM {SCORES} GROUP BY ALL)
"""

_BY_PRODUCER = stack_real_and_synthetic(FRAUD_DISPUTES, "synth_disputes", "producer")
STREAM_SAMPLE_QUALITY = f"""
SELECT grp AS producer, feature, n_synthetic, score
FROM {tv_scores(melt_sql(_BY_PRODUCER, "grp, is_real", DISPUTE_CATEGORICAL_COLUMNS, "VARCHAR"))} WHERE n_synthetic > 0
"""
