"""DuckDB reference queries for the profiling jobs."""

from counterweight.plans.common_sql import (
    CLEAN,
    LABELLED,
    correlations,
    repeat_template,
    with_iqr_fences,
    melt_finite_sql,
    melt_sql,
    quartiles,
)
from counterweight.sources.tables import (
    DISPUTE_NUMERIC_COLUMNS,
    PROFILE_FEATURES,
    TRANSACTIONS,
)

_AMOUNTS = (
    f"(SELECT txn_id, class_label, amount AS x FROM {LABELLED} WHERE isfinite(amount))"
)
_FINITE_AMOUNT = "if(isfinite(amount), amount, NULL)"


def _build_describe_query(relation: str, group_key: str) -> str:
    return f"""
    SELECT {group_key}, feature, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
        {quartiles("x")}, max(x) AS max_value
    FROM (SELECT * REPLACE (if(isfinite(x), x, NULL) AS x) FROM {relation}) GROUP BY ALL"""


def _build_histogram_query(relation: str, group_keys: str, bins: int) -> str:
    return f"""
    WITH ranges AS (
        SELECT {group_keys}, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi,
            (hi - lo) / {bins} AS width, count(*) AS total
        FROM {relation} GROUP BY {group_keys}),
    filled AS (
        SELECT {group_keys}, least(floor((x - lo) / (hi - lo) * {bins}), {bins - 1})::INT AS bin_no, count(*) AS members
        FROM {relation} JOIN ranges USING ({group_keys}) GROUP BY ALL)
    SELECT {group_keys}, bin_no, lo + bin_no * width AS bin_lo, lo + (bin_no + 1) * width AS bin_hi,
        coalesce(members, 0) AS n, n / (width * total) AS density
    FROM (SELECT *, unnest(range({bins}))::INT AS bin_no FROM ranges) LEFT JOIN filled USING ({group_keys}, bin_no)"""


DATASET_INFO = f"""
WITH cells AS (SELECT {repeat_template("if(isnan(@), NULL, @) AS @", TRANSACTIONS.data_columns)} FROM card_txns)
SELECT count(*) AS total_samples, 30 AS total_features,
    count(*) FILTER (class_label = 1) AS fraud_count, count(*) FILTER (class_label = 0) AS non_fraud_count,
    100 * fraud_count / nullif(total_samples, 0) AS fraud_percentage, 100 - fraud_percentage AS non_fraud_percentage,
    {repeat_template("count(*) - count(@)", TRANSACTIONS.data_columns, " + ")} AS missing_values,
    total_samples - (SELECT count(*) FROM (SELECT DISTINCT * FROM cells)) AS duplicate_rows
FROM cells
"""

CLASS_DISTRIBUTION = """
SELECT class_label, n, 100 * n / sum(n) OVER () AS pct,
    row_number() OVER (ORDER BY n DESC, class_label)::INT AS size_rank
FROM (SELECT class_label, count(*) AS n FROM card_txns WHERE class_label IS NOT NULL GROUP BY ALL)
"""

IMBALANCE_TARGET = f"""
SELECT count(*) FILTER (class_label = 0) AS majority_count, count(*) FILTER (class_label = 1) AS minority_count,
    majority_count / greatest(minority_count, 1) AS ratio, floor(ratio)::BIGINT AS ratio_floor,
    majority_count - minority_count AS target_count, greatest(target_count, 0) AS rows_to_generate
FROM {CLEAN}
"""

FINITE_VALUES = f"""
SELECT txn_id, feature, class_label, x AS feature_value
FROM {melt_finite_sql(LABELLED, "txn_id, class_label", PROFILE_FEATURES)}
"""

DESCRIBE_BY_CLASS = _build_describe_query(
    melt_sql(LABELLED, "class_label", TRANSACTIONS.data_columns), "class_label"
)

_DISPUTES_ONE_VS_REST = "(SELECT DISTINCT *, if(outcome = 'fraud', 'minority', 'rest') AS side FROM disputes)"
DESCRIBE_ONE_VS_REST = _build_describe_query(
    melt_sql(
        _DISPUTES_ONE_VS_REST, "side", ["prior_disputes", *DISPUTE_NUMERIC_COLUMNS]
    ),
    "side",
)

FEATURE_HISTOGRAMS = _build_histogram_query(
    melt_finite_sql(LABELLED, "class_label", PROFILE_FEATURES),
    "class_label, feature",
    50,
)

AMOUNT_HISTOGRAM = f"SELECT * EXCLUDE (density) FROM ({_build_histogram_query(_AMOUNTS, 'class_label', 100)})"

AMOUNT_BY_CLASS = f"""
SELECT class_label, count(*) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    min(x) AS min_value, max(x) AS max_value
FROM {_AMOUNTS} GROUP BY ALL
"""

AMOUNT_BOX_STATS = f"""
SELECT class_label, count(*) AS n, q1, q2, q3,
    min(x) FILTER (x >= low_fence) AS whisker_lo, max(x) FILTER (x <= high_fence) AS whisker_hi,
    count(*) FILTER (x < low_fence) AS low_outliers, count(*) FILTER (x > high_fence) AS high_outliers
FROM {with_iqr_fences(_AMOUNTS, "class_label")} GROUP BY ALL
"""

AMOUNT_OUTLIERS = f"""
SELECT txn_id, class_label, x AS amount, if(x < low_fence, 'low', 'high') AS side,
    if(x < low_fence, low_fence, high_fence) AS fence
FROM {with_iqr_fences(_AMOUNTS, "class_label")} WHERE x NOT BETWEEN low_fence AND high_fence
"""

CAP_MAJORITY = f"""
SELECT txn_id, class_label, x AS amount FROM {_AMOUNTS}
QUALIFY class_label = 1 OR row_number() OVER (PARTITION BY class_label ORDER BY txn_id) <= 5000
"""

CORRELATION_MATRIX = f"""
SELECT col_a, col_b, n, r AS pearson_r FROM {correlations("card_txns", TRANSACTIONS.data_columns)}
"""

MERCHANT_IMBALANCE_PROFILE = f"""
SELECT merchant_id, count(*) FILTER (class_label = 0) AS non_frauds, count(*) FILTER (class_label = 1) AS frauds,
    non_frauds // greatest(frauds, 1) AS ratio_floor, greatest(non_frauds - frauds, 0) AS rows_to_generate,
    {quartiles(_FINITE_AMOUNT)}, avg({_FINITE_AMOUNT}) FILTER (class_label = 1) AS mean_fraud_amount
FROM {CLEAN} WHERE class_label IN (0, 1) GROUP BY merchant_id
"""

DATASET_OVERVIEW = f"""
SELECT count(*) AS total_samples, 30 AS total_features,
    count(*) FILTER (class_label = 1) AS fraud_count, count(*) FILTER (class_label = 0) AS non_fraud_count,
    100 * fraud_count / nullif(total_samples, 0) AS fraud_percentage,
    avg(x) FILTER (class_label = 1) AS mean_fraud_amount, max(x) FILTER (class_label = 1) AS max_fraud_amount,
    avg(x) FILTER (class_label = 0) AS mean_non_fraud_amount, max(x) FILTER (class_label = 0) AS max_non_fraud_amount
FROM (SELECT class_label, {_FINITE_AMOUNT} AS x FROM {CLEAN})
"""
