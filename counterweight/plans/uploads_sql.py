"""DuckDB reference queries for the results of the upload jobs."""

from counterweight.plans.common_sql import (
    IS_MISSING,
    IS_NUMBER,
    PARSE_LABEL,
    NULL_MARKERS,
    NUMBER_OR_ZERO,
    repeat_template,
)

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_PARSE_CSV_LINE = f"""CASE WHEN @ <> '' AND regexp_full_match(@ || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)+')
    THEN [if(c[1] = '"', replace(c[2:-2], '""', '"'), c) FOR c IN regexp_extract_all(@ || ',', '({_CSV_FIELD_PATTERN}),', 1)]
    ELSE [] END"""
_PARSED_UPLOADS_CTE = f"""
WITH files AS (
    SELECT *, {repeat_template(_PARSE_CSV_LINE, ["header_line"])} AS names,
        [name FOR name IN ['Time', 'Amount', 'Class'] IF name NOT IN names][1] AS first_absent
    FROM uploads),
lines AS (
    SELECT *, {repeat_template(_PARSE_CSV_LINE, ["line_text"])} AS cells, len(cells) > 0 AND len(cells) = len(names) AS is_good
    FROM upload_lines JOIN files USING (upload_id)),
clean AS (
    SELECT * FROM lines WHERE is_good AND NOT list_has_any(cells, {NULL_MARKERS})
    QUALIFY row_number() OVER (PARTITION BY upload_id, cells ORDER BY line_id) = 1)
"""

VALIDATE_UPLOADS = f"""{_PARSED_UPLOADS_CTE}
SELECT upload_id, first_absent IS NULL AS is_valid, first_absent, names AS column_names,
    count(*) FILTER (is_good) AS good_lines, count(*) FILTER (NOT is_good) AS malformed_lines
FROM files LEFT JOIN (SELECT upload_id, is_good FROM lines) USING (upload_id) GROUP BY ALL
"""

INFER_UPLOAD_SCHEMAS = f"""{_PARSED_UPLOADS_CTE}
SELECT upload_id, column_pos::INT AS column_pos, column_name,
    CASE WHEN count(cell) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(cell, ' *[+-]?[0-9]{{1,18}} *')) THEN 'bigint'
        WHEN bool_and({repeat_template(f"{IS_MISSING} OR {IS_NUMBER}", ["cell"])}) THEN 'double' ELSE 'string' END AS column_type,
    count(cell) AS rows_read, count(cell) FILTER (cell IN {NULL_MARKERS}) AS missing_cells
FROM (SELECT upload_id, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_pos FROM files)
LEFT JOIN (SELECT upload_id, unnest(cells) AS cell, generate_subscripts(cells, 1) AS column_pos FROM lines
    WHERE is_good)
    USING (upload_id, column_pos)
GROUP BY ALL
"""

SELECT_UPLOAD_FEATURES = f"""{_PARSED_UPLOADS_CTE}
SELECT line_id, upload_id, feature_names, [cells[list_position(names, name)] FOR name IN feature_names] AS cell_texts
FROM (SELECT *, [name FOR name IN ['Amount', 'Time', 'V1', 'V2', 'V3', 'V4', 'V5'] IF name IN names] AS feature_names
    FROM lines WHERE is_good)
"""

LOAD_CLEAN_UPLOADS = f"""{_PARSED_UPLOADS_CTE}
SELECT line_id, upload_id,
    {repeat_template(NUMBER_OR_ZERO, ["cells[list_position(names, 'Time')]"])} AS time_sec,
    {repeat_template(NUMBER_OR_ZERO, ["cells[list_position(names, 'Amount')]"])} AS amount,
    {repeat_template(PARSE_LABEL, ["cells[list_position(names, 'Class')]"])} AS class_label,
    [{repeat_template(NUMBER_OR_ZERO, ["cell"])} FOR cell, place IN cells IF place <> list_position(names, 'Class')] AS features
FROM clean WHERE first_absent IS NULL
"""

UPLOAD_REBALANCE_PLAN = f"""{_PARSED_UPLOADS_CTE},
labels AS (
    SELECT upload_id, {repeat_template(PARSE_LABEL, ["cells[list_position(names, coalesce(target_column, 'Class'))]"])}
        = coalesce(minority_class, 1) AS is_minority
    FROM clean),
sizes AS (
    SELECT upload_id, coalesce(target_column, 'Class') IN names AS has_target, auto_balance, sample_count,
        count(*) FILTER (is_minority) AS minority, count(*) FILTER (NOT is_minority) AS others
    FROM files LEFT JOIN labels USING (upload_id) GROUP BY ALL)
SELECT upload_id, has_target, if(has_target, minority, NULL) AS minority_rows,
    if(has_target, others, NULL) AS other_rows,
    CASE WHEN NOT has_target THEN NULL WHEN minority = 0 THEN 0
        WHEN coalesce(auto_balance, true) THEN greatest(others - minority, 0)
        ELSE coalesce(sample_count, 10000) END AS rows_to_generate
FROM sizes
"""

PROFILE_UPLOADS = f"""{_PARSED_UPLOADS_CTE},
labelled AS (
    SELECT *, list_position(names, coalesce(target_column, 'Class')) AS target_at,
        {repeat_template(PARSE_LABEL, ["cells[target_at]"])} AS label
    FROM clean
    WHERE target_at > 0 AND NOT list_has_any(cells,
        ['n/a', '#N/A', '#NA', '#N/A N/A', '<NA>', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'])),
numbers AS (
    SELECT upload_id, if(label = coalesce(minority_class, 1), 'minority', 'rest') AS side, place::INT AS column_pos,
        names[place] AS column_name, if(place = target_at, label, {repeat_template(NUMBER_OR_ZERO, ["cell"])}) AS number,
        if(isfinite(number), number, NULL) AS x
    FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM labelled))
SELECT upload_id, side, column_pos, column_name, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value
FROM numbers GROUP BY ALL
"""
