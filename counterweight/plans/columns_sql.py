"""DuckDB reference queries for the column profiling jobs."""

from counterweight.plans.common_sql import (
    FRAUD_DISPUTES,
    FRAUDS,
    repeat_template,
    melt_sql,
)
from counterweight.sources.tables import DISPUTE_CATEGORICAL_COLUMNS, FEATURES

_DISPUTE_KINDS = {
    "integer": ("dispute_id", "prior_disputes", "account_days"),
    "double": ("claimed_amount", "credit_limit"),
    "text": ("case_ref", "channel", "card_tier", "reason_code", "note_text", "outcome"),
    "boolean": ("is_abroad",),
    "datetime": ("filed_at",),
}
_NUMBER_FACTS = """count(DISTINCT @) FILTER (NOT isnan(@)),
    bool_and(isfinite(@) AND @ >= 0 AND @ = floor(@)) FILTER (NOT isnan(@))"""
_COLUMN_FACTS = " UNION ALL ".join(
    repeat_template(
        f"SELECT '@', '{kind}', count(*), "
        f"{_NUMBER_FACTS if kind in ('integer', 'double') else 'count(DISTINCT @), false'} FROM fraud_disputes",
        columns,
        " UNION ALL ",
    )
    for kind, columns in _DISPUTE_KINDS.items()
)

DETECT_METADATA = f"""
WITH fraud_disputes AS {FRAUD_DISPUTES}
SELECT column_name,
    CASE WHEN kind IN ('boolean', 'datetime') THEN kind
        WHEN n > 5 AND whole AND distinct_values BETWEEN 1 AND least(10, round_even(n / 10, 0)) THEN 'categorical'
        WHEN n > 5 AND kind IN ('integer', 'text') AND distinct_values = n THEN 'id'
        WHEN kind = 'text' THEN 'categorical' ELSE 'numerical' END AS semantic_type,
    distinct_values
FROM ({_COLUMN_FACTS}) AS facts(column_name, kind, n, distinct_values, whole)
"""

CATEGORY_FREQUENCIES = f"""
SELECT feature, x AS category, count(*) AS n, n / sum(n) OVER same_feature AS share,
    ln(1 + n) / sum(ln(1 + n)) OVER same_feature AS sampling_weight
FROM {melt_sql(FRAUD_DISPUTES, "dispute_id", DISPUTE_CATEGORICAL_COLUMNS, "VARCHAR")}
GROUP BY 1, 2 WINDOW same_feature AS (PARTITION BY feature)
"""

COLUMN_CONSTRAINTS = rf"""
SELECT feature, min(finite) AS min_value, max(finite) AS max_value,
    if(max(places) <= 14, greatest(max(places), 0), NULL)::INT AS decimal_places,
    avg((x IS NULL OR isnan(x))::INT) AS missing_rate
FROM (SELECT *, if(isfinite(x), x, NULL) AS finite,
        length(rtrim(regexp_extract(finite::VARCHAR, '\.([0-9]+)', 1), '0'))
            - coalesce(try_cast(regexp_extract(finite::VARCHAR, 'e(.+)', 1) AS INT), 0) AS places
    FROM {melt_sql(FRAUDS, "txn_id", FEATURES)})
GROUP BY feature
"""

ENFORCE_CONSTRAINTS = f"""
WITH clipped AS (
    SELECT sample_id, feature, decimal_places, NOT isnan(x) AND (x < min_value OR x > max_value) AS is_outside,
        CASE WHEN isnan(x) THEN NULL WHEN x < min_value THEN min_value WHEN x > max_value THEN max_value ELSE x END AS y
    FROM {melt_sql("synth_txns", "sample_id", FEATURES)} LEFT JOIN ({COLUMN_CONSTRAINTS}) USING (feature)),
digits AS (
    SELECT *, replace(try_cast(abs(y)::VARCHAR AS DECIMAL(38, 24))::VARCHAR, '.', '')::HUGEINT AS scaled,
        ('1' || repeat('0', 24 - decimal_places))::HUGEINT AS unit, scaled // unit AS whole,
        whole + (2 * (scaled % unit) + whole % 2 > unit)::INT AS nearest,
        coalesce(sign(y) * (nearest || 'e-' || decimal_places)::DOUBLE, y) AS rounded
    FROM clipped)
SELECT sample_id, {repeat_template("max(rounded) FILTER (feature = '@') AS @", FEATURES)},
    1 AS class_label, (count(*) FILTER (is_outside))::INT AS clipped_cells
FROM digits GROUP BY sample_id
"""
