"""DuckDB reference queries for the preparation jobs whose results do not depend on random sampling."""

from counterweight.plans.common_sql import (
    CLEAN,
    FEATURE_LIST,
    LABELLED,
    TRAINABLE,
    repeat_template,
)
from counterweight.sources.tables import FEATURES

_STDDEV_EXPRS = repeat_template(
    "if(min(@) = max(@), 1, stddev_pop(@)) AS @_deviation", FEATURES
)

SPLIT_SUMMARY = f"""
WITH labels AS (
    SELECT class_label, count(*) AS n, sum(n) OVER () AS total, (total + 4) // 5 AS places FROM {CLEAN} GROUP BY 1),
quotas AS (
    SELECT *, n * places // total + (row_number() OVER (ORDER BY n * places % total DESC, class_label)
        <= places - sum(n * places // total) OVER ())::INT AS quota
    FROM labels)
SELECT subset, coalesce(sum(size), 0)::BIGINT AS n_rows,
    coalesce(sum(size) FILTER (class_label = 1), 0)::BIGINT AS frauds,
    frauds / nullif(n_rows, 0) AS fraud_rate
FROM (SELECT *, if(subset = 'test', quota, n - quota) AS size
    FROM (VALUES ('train'), ('test')) AS subsets(subset) LEFT JOIN quotas ON true)
GROUP BY subset
"""

STANDARD_SCALE = f"""
WITH stacked AS (
    SELECT origin, row_id, {repeat_template("if(isfinite(@), @, NULL) AS @", FEATURES)} FROM (
        SELECT 'real' AS origin, txn_id AS row_id, {FEATURE_LIST} FROM card_txns
        UNION ALL SELECT 'synthetic', sample_id, {FEATURE_LIST} FROM synth_txns))
SELECT origin, row_id, {repeat_template("(@ - @_mean) / @_deviation AS @", FEATURES)}
FROM stacked, (SELECT {repeat_template("avg(@) AS @_mean", FEATURES)}, {_STDDEV_EXPRS} FROM stacked WHERE origin = 'real')
"""

CLASS_WEIGHTS = f"""
SELECT training_set, class_label, count(*) AS n, sum(n) OVER same_set / (count(*) OVER same_set * n) AS weight
FROM (SELECT unnest(['original', 'augmented']) AS training_set, class_label FROM {LABELLED}
    UNION ALL SELECT 'augmented', 1 FROM synth_txns)
GROUP BY 1, 2 WINDOW same_set AS (PARTITION BY training_set)
"""

CLASS_BALANCE_BEFORE_AFTER = f"""
SELECT stage, class_label, n,
    sum(if(class_label = 0, n, 0)) OVER same_stage / greatest(sum(if(class_label = 1, n, 0)) OVER same_stage,
        1) AS ratio
FROM (SELECT stage, class_label, count(*) AS n
    FROM (SELECT unnest(['before', 'after']) AS stage, class_label FROM {CLEAN} UNION ALL SELECT 'after', 1
        FROM synth_txns)
    GROUP BY ALL)
WINDOW same_stage AS (PARTITION BY stage)
"""

MINORITY_KNN = f"""
WITH usable AS {TRAINABLE}, frauds AS (SELECT * FROM usable WHERE class_label = 1)
SELECT txn_id, row_number() OVER (PARTITION BY txn_id ORDER BY distance, neighbor_id)::INT AS neighbor_rank,
    neighbor_id, distance
FROM (SELECT a.txn_id, b.txn_id AS neighbor_id,
        sqrt({repeat_template("pow((a.@ - b.@) / @_deviation, 2)", FEATURES, " + ")}) AS distance
    FROM frauds a, frauds b, (SELECT {_STDDEV_EXPRS} FROM usable) WHERE a.txn_id <> b.txn_id)
QUALIFY neighbor_rank <= 5
"""
