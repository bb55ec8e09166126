"""SQL expressions for strings: null markers, numeric parsing and CSV records."""

from collections.abc import Sequence

from counterweight.functions.sql import text_literal

# Strings treated as missing values.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")
# Also includes the markers written by spreadsheets and C libraries.
ALL_NULL_MARKERS = (
    *NULL_MARKERS,
    *(
        "n/a",
        "#N/A",
        "#NA",
        "#N/A N/A",
        "<NA>",
        "-NaN",
        "-nan",
        "1.#IND",
        "-1.#IND",
        "1.#QNAN",
        "-1.#QNAN",
    ),
)

# The quantifiers are possessive, so long strings match in linear time and cannot overflow the JVM stack.
_NUMBER_PATTERN = r"\A *+[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf(?:inity)?)) *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]{1,18} *+\z"
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_CSV_RECORD_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"


def is_missing(expr: str, null_markers: Sequence[str] = NULL_MARKERS) -> str:
    """Check whether a string is null, empty or one of ``null_markers``."""
    return f"({expr} IS NULL OR {expr} IN ({', '.join(map(text_literal, dict.fromkeys(('', *null_markers))))}))"


def is_number(expr: str) -> str:
    """Check whether a string is an ASCII decimal or infinity. A plain cast would also accept ``7d`` and ``0x1p3``."""
    return f"({expr} RLIKE {text_literal(_NUMBER_PATTERN)})"


def is_integer(expr: str) -> str:
    return f"({expr} RLIKE {text_literal(_INTEGER_PATTERN)})"


def parse_number(expr: str) -> str:
    """Parse a string as a double, or null if it is not numeric. Never evaluates to NaN."""
    return f"IF({is_number(expr)}, try_cast({expr} AS DOUBLE), NULL)"


def number_or_zero(expr: str) -> str:
    return f"coalesce({parse_number(expr)}, 0D)"


def split_csv_record(record: str) -> str:
    """Split a CSV record of any width into unquoted fields. Empty or incorrectly quoted records give an empty array."""
    raw_fields = f"regexp_extract_all(concat({record}, ','), {text_literal(f'({_CSV_FIELD_PATTERN}),')}, 1)"
    unquote = """IF(startswith(cell, '"'), replace(substring(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    return f"""CASE
        WHEN {record} = '' THEN array()
        WHEN NOT contains({record}, '"') THEN split({record}, ',', -1)
        WHEN {record} RLIKE {text_literal(_CSV_RECORD_PATTERN)} THEN transform({raw_fields}, cell -> {unquote})
        ELSE array() END"""
