"""DuckDB reference queries for the exact comparisons of real and synthetic data."""

from collections.abc import Sequence

from counterweight.plans.common_sql import (
    CLEAN,
    FRAUD_DISPUTES,
    FRAUDS,
    TRAINABLE,
    correlations,
    density_curves,
    repeat_template,
    with_iqr_fences,
    melt_finite_sql,
    melt_sql,
)
from counterweight.sources.tables import (
    COMPARISON_FEATURES,
    DISPUTE_CATEGORICAL_COLUMNS,
    DISPUTE_NUMERIC_COLUMNS,
    FEATURES,
)

_STACKED = f"""(SELECT 'real' AS origin, txn_id AS row_id, * FROM {FRAUDS}
    UNION ALL BY NAME SELECT 'synthetic' AS origin, sample_id AS row_id, * FROM synth_txns)"""
_VALUES = melt_finite_sql(_STACKED, "origin", COMPARISON_FEATURES)
_OVERALL = "list_avg([column_shapes, column_pair_trends]) AS overall_score"
_MEETS_TARGET = "coalesce(overall_score > 0.75, false) AS meets_target"


def stack_real_and_synthetic(real: str, synthetic: str, group_expr: str = "0") -> str:
    """Build a subquery that unions each group ``grp`` of synthetic rows with its own copy of all real rows."""
    return f"""(SELECT *, true AS is_real FROM {real}, (SELECT DISTINCT {group_expr} AS grp FROM {synthetic})
        UNION ALL BY NAME SELECT *, {group_expr} AS grp, false AS is_real FROM {synthetic})"""


def _value_counts(melted_source: str, predicate: str) -> str:
    return f"""(SELECT grp, feature, x,
            count(*) FILTER (is_real AND {predicate}) AS r, count(*) FILTER (NOT is_real AND {predicate}) AS s,
            (sum(r) OVER (PARTITION BY grp, feature))::BIGINT AS n_real,
            (sum(s) OVER (PARTITION BY grp, feature))::BIGINT AS n_synthetic
        FROM {melted_source} GROUP BY 1, 2, 3)"""


def _ks_scores(stacked_source: str, features: Sequence[str]) -> str:
    return f"""(SELECT grp, feature, n_real, n_synthetic, 1 - max(gap) AS score FROM (
            SELECT *, abs(sum(r) OVER up_to / nullif(n_real, 0) - sum(s) OVER up_to / nullif(n_synthetic, 0)) AS gap
            FROM {_value_counts(melt_sql(stacked_source, "grp, is_real", features), "isfinite(x)")}
            WINDOW up_to AS (PARTITION BY grp, feature ORDER BY x))
        GROUP BY ALL)"""


def tv_scores(melted_source: str) -> str:
    """Build a subquery that computes the total variation complement per ``grp`` and ``feature``.

    ``melted_source`` holds both real and synthetic rows in long format.
    """
    return f"""(SELECT grp, feature, n_real, n_synthetic,
            1 - sum(abs(r / nullif(n_real, 0) - s / nullif(n_synthetic, 0))) / 2 AS score
        FROM {_value_counts(melted_source, "x IS NOT NULL")} GROUP BY ALL)"""


def _pair_scores(
    real: str, synthetic: str, features: Sequence[str], group_expr: str = "0"
) -> str:
    return f"""(SELECT b.grp, col_a, col_b, a.r AS corr_real, b.r AS corr_synthetic, 1 - abs(a.r - b.r) / 2 AS score
        FROM {correlations(real, features)} a JOIN {correlations(synthetic, features, group_expr)} b USING (col_a, col_b))"""


def _numeric_quality(real: str, group_expr: str) -> str:
    return f"""(SELECT *, {_OVERALL}, {_MEETS_TARGET}
        FROM (SELECT {group_expr} AS grp, count(*) AS synthetic_rows FROM synth_txns GROUP BY grp)
        JOIN (SELECT grp, avg(score) AS column_shapes
            FROM {_ks_scores(stack_real_and_synthetic(real, "synth_txns", group_expr), FEATURES)} GROUP BY grp) USING (grp)
        LEFT JOIN (SELECT grp, avg(score) AS column_pair_trends
            FROM {_pair_scores(real, "synth_txns", FEATURES, group_expr)} GROUP BY grp) USING (grp))"""


STACK_REAL_SYNTHETIC = f"""
SELECT origin, row_id, feature, x AS feature_value
FROM {melt_sql(_STACKED, "origin, row_id", COMPARISON_FEATURES)} WHERE NOT isnan(x)
"""

KS_COMPLEMENT = f"SELECT * EXCLUDE (grp) FROM {_ks_scores(stack_real_and_synthetic(FRAUDS, 'synth_txns'), FEATURES)}"

CORRELATION_COMPARISON = f"""
SELECT col_a, col_b, corr_real, corr_synthetic, score AS similarity FROM {_pair_scores(FRAUDS, "synth_txns", FEATURES)}
"""

KDE_COMPARISON = (
    f"SELECT * FROM {density_curves(_VALUES, 'origin, feature', 1000, 0.5)}"
)

VIOLIN_STATS = f"""
SELECT * FROM {density_curves(_VALUES, "origin, feature", 100, 0)}
JOIN (SELECT origin, feature, q1, q2, q3,
        min(x) FILTER (x >= low_fence) AS whisker_lo, max(x) FILTER (x <= high_fence) AS whisker_hi
    FROM {with_iqr_fences(_VALUES, "origin, feature")} GROUP BY ALL) USING (origin, feature)
"""

_DISPUTES = stack_real_and_synthetic(FRAUD_DISPUTES, "synth_disputes")
_DISPUTE_COLUMNS = [*DISPUTE_CATEGORICAL_COLUMNS, *DISPUTE_NUMERIC_COLUMNS]
_MIN_MAX_TEMPLATE = (
    "min(@) FILTER (isfinite(@)) AS @_lo, max(@) FILTER (isfinite(@)) AS @_hi"
)
_BIN_TEMPLATE = """CASE WHEN isfinite(@) THEN
    if(@_lo < @_hi, least(greatest(floor((@::DOUBLE - @_lo) / (@_hi - @_lo) * 10), 0), 9), 0)::INT::VARCHAR END"""

TV_COMPLEMENT = f"""
SELECT * EXCLUDE (grp) FROM {tv_scores(melt_sql(_DISPUTES, "grp, is_real", DISPUTE_CATEGORICAL_COLUMNS, "VARCHAR"))}
"""

CONTINGENCY_SIMILARITY = f"""
WITH binned AS (
    SELECT is_real, [{repeat_template("@::VARCHAR", DISPUTE_CATEGORICAL_COLUMNS)}, {repeat_template(_BIN_TEMPLATE, DISPUTE_NUMERIC_COLUMNS)}] AS cells
    FROM {_DISPUTES}, (SELECT {repeat_template(_MIN_MAX_TEMPLATE, DISPUTE_NUMERIC_COLUMNS)} FROM {FRAUD_DISPUTES})),
combinations AS (
    SELECT is_real, a AS grp, b AS feature, [cells[a], cells[b]] AS x
    FROM binned, range(1, 9) AS i(a), range(1, 6) AS j(b) WHERE b < a)
SELECT {_DISPUTE_COLUMNS}[grp] AS col_a, {_DISPUTE_COLUMNS}[feature] AS col_b, score FROM {tv_scores("combinations")}
"""

QUALITY_REPORT_MIXED = f"""
SELECT *, {_OVERALL} FROM
    (SELECT avg(score) AS column_shapes FROM (
        SELECT score FROM ({TV_COMPLEMENT}) UNION ALL SELECT score FROM {_ks_scores(_DISPUTES, DISPUTE_NUMERIC_COLUMNS)})),
    (SELECT avg(score) AS column_pair_trends FROM (
        SELECT score FROM ({CONTINGENCY_SIMILARITY})
        UNION ALL SELECT score FROM {_pair_scores(FRAUD_DISPUTES, "synth_disputes", DISPUTE_NUMERIC_COLUMNS)}))
"""

QUALITY_EVALUATION = f"""
WITH real_frauds AS (SELECT * FROM {CLEAN} WHERE class_label = 1)
SELECT (SELECT count(*) FROM real_frauds) AS real_rows, * EXCLUDE (grp) FROM {_numeric_quality("real_frauds", "0")}
"""

PRODUCER_QUALITY_RANKING = f"""
WITH real_frauds AS (SELECT * FROM {TRAINABLE} WHERE class_label = 1)
SELECT grp AS producer, * EXCLUDE (grp),
    row_number() OVER (ORDER BY round(overall_score, 10) DESC NULLS LAST, grp)::INT AS quality_rank
FROM {_numeric_quality("real_frauds", "producer")}
"""
