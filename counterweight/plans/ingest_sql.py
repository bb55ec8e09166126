"""DuckDB reference queries for the ingest and cleaning jobs."""

from counterweight.plans.common_sql import (
    DATA_LIST,
    IS_COMPLETE,
    IS_MISSING,
    IS_NUMBER,
    PARSE_LABEL,
    LABELLED,
    PARSE_NUMBER,
    NUMBER_OR_ZERO,
    repeat_template,
)
from counterweight.sources.tables import FEATURES

_NUMERIC_COLUMNS = ("time_sec", "v1", "v2", "v3", "v4", "v5", "amount")
_RAW_COLUMNS = (*_NUMERIC_COLUMNS, "target_value")
_RAW = f"""(SELECT row_id, time_text AS time_sec, {repeat_template("@_text AS @", _NUMERIC_COLUMNS[1:])}, target_text AS target_value
    FROM raw_txns)"""
_NUMERIC_PROJECTION = f"""row_id, {repeat_template(NUMBER_OR_ZERO + " AS @", _NUMERIC_COLUMNS)},
    {repeat_template(PARSE_LABEL, ["target_value"])} AS class_label"""
_FEATURES_NAN_AS_NULL = repeat_template(
    "CASE WHEN NOT isnan(@) THEN @ END AS @", FEATURES
)

IMPORT_SOURCE_TABLE = f"SELECT {_NUMERIC_PROJECTION} FROM {_RAW}"

LOAD_CLEAN = f"""
SELECT {_NUMERIC_PROJECTION} FROM (
    SELECT min(row_id) AS row_id, {repeat_template("@", _RAW_COLUMNS)} FROM {_RAW}
    WHERE NOT ({repeat_template(IS_MISSING, _RAW_COLUMNS, " OR ")}) GROUP BY ALL)
"""

COERCE_NUMERIC = f"""
SELECT *, {repeat_template("(@ IS NULL)::INT", _RAW_COLUMNS, " + ")} AS unparsed_cells
FROM (SELECT row_id, {repeat_template(PARSE_NUMBER + " AS @", _RAW_COLUMNS)} FROM {_RAW})
"""

CLEANING_AUDIT = f"""
SELECT row_id,
    CASE WHEN missing_cells > 0 THEN 'missing' WHEN first_id < row_id THEN 'duplicate' ELSE 'kept' END AS fate,
    CASE WHEN fate = 'duplicate' THEN first_id END AS duplicate_of, missing_cells, junk_cells
FROM (
    SELECT row_id, min(row_id) OVER (PARTITION BY {repeat_template("@", _RAW_COLUMNS)}) AS first_id,
        {repeat_template(IS_MISSING + "::INT", _RAW_COLUMNS, " + ")} AS missing_cells,
        {repeat_template(f"(NOT {IS_MISSING} AND NOT {IS_NUMBER})::INT", _RAW_COLUMNS, " + ")} AS junk_cells
    FROM {_RAW})
"""

DROP_MISSING = f"SELECT txn_id, {DATA_LIST} FROM card_txns WHERE {IS_COMPLETE}"

DROP_DUPLICATES = f"""
SELECT min(txn_id) AS txn_id, {DATA_LIST}, count(*) AS copies
FROM (SELECT txn_id, {_FEATURES_NAN_AS_NULL}, class_label FROM card_txns) GROUP BY ALL
"""

SPLIT_BY_CLASS = f"SELECT txn_id, if(class_label = 1, 'minority', 'majority') AS subset, {DATA_LIST} FROM {LABELLED}"

EXPORT_SYNTHETIC_CSV = (
    f"SELECT sample_id, {_FEATURES_NAN_AS_NULL}, class_label FROM synth_txns"
)
