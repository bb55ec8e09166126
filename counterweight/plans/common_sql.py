"""SQL fragments shared by the DuckDB reference queries."""

from collections.abc import Iterable

from counterweight.sources.tables import FEATURES, TRANSACTIONS

FEATURE_LIST = ", ".join(FEATURES)
DATA_LIST = ", ".join(TRANSACTIONS.data_columns)


def repeat_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


IS_COMPLETE = (
    repeat_template("NOT isnan(@)", FEATURES, " AND ") + " AND class_label IS NOT NULL"
)
IS_FINITE = repeat_template("isfinite(@)", FEATURES, " AND ")
_DEDUP_CLAUSE = (
    f"QUALIFY row_number() OVER (PARTITION BY {DATA_LIST} ORDER BY txn_id) = 1"
)

LABELLED = "(SELECT * FROM card_txns WHERE class_label IN (0, 1))"
FRAUDS = "(SELECT * FROM card_txns WHERE class_label = 1)"
CLEAN = f"(SELECT * FROM card_txns WHERE {IS_COMPLETE} {_DEDUP_CLAUSE})"
TRAINABLE = f"(SELECT * FROM {LABELLED} WHERE {IS_FINITE} {_DEDUP_CLAUSE})"
FRAUD_DISPUTES = "(SELECT DISTINCT * FROM disputes WHERE outcome = 'fraud')"
SCORES = """(SELECT DISTINCT *, (score > 0.5)::INT AS prediction FROM score_log
    WHERE class_label IN (0, 1) AND score BETWEEN 0 AND 1)"""

NULL_MARKERS = "['', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None']"
IS_MISSING = f"(@ IS NULL OR @ IN {NULL_MARKERS})"
IS_NUMBER = r"regexp_full_match(@, ' *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity)) *')"
PARSE_NUMBER = f"CASE WHEN {IS_NUMBER} THEN trim(@)::DOUBLE END"
NUMBER_OR_ZERO = f"coalesce({PARSE_NUMBER}, 0)"
PARSE_LABEL = f"coalesce(try_cast(trunc({PARSE_NUMBER}) AS INT), 0)"


def melt_sql(
    source: str, id_cols: str, columns: Iterable[str], value_type: str = "DOUBLE"
) -> str:
    """Build a subquery that unpivots ``columns`` into rows of ``id_cols``, ``feature`` and the value ``x``."""
    struct_exprs = repeat_template(f"{{feature: '@', x: @::{value_type}}}", columns)
    return (
        f"(SELECT {id_cols}, unnest([{struct_exprs}], recursive := true) FROM {source})"
    )


def melt_finite_sql(source: str, id_cols: str, columns: Iterable[str]) -> str:
    return f"(SELECT * FROM {melt_sql(source, id_cols, columns)} WHERE isfinite(x))"


def quartiles(value_expr: str) -> str:
    """Build the aggregate expressions for the quartiles ``q1``, ``q2`` and ``q3``."""
    return ", ".join(
        f"quantile_cont({value_expr}, {quartile / 4}) AS q{quartile}"
        for quartile in (1, 2, 3)
    )


def with_iqr_fences(source: str, keys: str) -> str:
    """Build a subquery that adds the per-group quartiles and 1.5 * IQR fences of ``x``."""
    return f"""(SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
        FROM {source} JOIN (SELECT {keys}, {quartiles("x")} FROM {source} GROUP BY ALL) USING ({keys}))"""


def density_curves(source: str, keys: str, num_points: int, margin: float) -> str:
    """Build a subquery that computes a Gaussian KDE per group by evaluating every kernel at every grid point."""
    return f"""(SELECT {keys}, point_no::INT AS point_no, place AS x,
            CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density
        FROM (SELECT {keys}, point_no, place, avg(exp(-pow((place - x) / h, 2) / 2) / h) / sqrt(2 * pi()) AS height
            FROM (SELECT *, lo - r * {margin} + point_no * r * {1 + 2 * margin} / {num_points - 1} AS place
                FROM (SELECT {keys}, min(x) AS lo, max(x) - min(x) AS r, stddev_samp(x) * pow(count(*), -0.2) AS h
                    FROM {source} GROUP BY ALL HAVING r > 0), range({num_points}) AS grid(point_no))
            JOIN {source} USING ({keys}) GROUP BY ALL))"""


def correlations(source: str, columns: Iterable[str], group_expr: str = "0") -> str:
    """Build a subquery of pairwise Pearson correlations with ``grp``, ``col_a``, ``col_b``, ``n`` and ``r``."""
    names = list(columns)
    finite_filter = "FILTER (isfinite(x) AND isfinite(y))"
    return f"""(SELECT grp, {names}[a] AS col_a, {names}[b] AS col_b, count(*) {finite_filter} AS n,
            CASE WHEN min(x) {finite_filter} < max(x) {finite_filter} AND min(y) {finite_filter} < max(y) {finite_filter} THEN corr(x, y) {finite_filter} END AS r
        FROM (SELECT grp, a, b, cells[a] AS x, cells[b] AS y
            FROM (SELECT {group_expr} AS grp, [{repeat_template("@::DOUBLE", names)}] AS cells FROM {source}),
                (SELECT * FROM range(1, {len(names) + 1}) AS i(a), range(1, {len(names) + 1}) AS j(b) WHERE b < a))
        GROUP BY grp, a, b)"""
