"""Quote identifiers and build literals safely in Spark SQL."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def double_literal(value: float | None) -> str:
    """Format a float as a SQL literal that Spark parses to exactly the same double."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def text_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array_literal(values: Sequence[str] | Sequence[int], element_type: str) -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def double_array(columns: Iterable[str]) -> str:
    """Combine the given columns into an array of doubles."""
    return (
        "array("
        + ", ".join(f"CAST({name} AS DOUBLE)" for name in quote_identifiers(columns))
        + ")"
    )


def key_schema_prefix(df: DataFrame, keys: Iterable[str]) -> str:
    """Build a DDL schema prefix that declares the key columns with their input types."""
    dtypes = dict(df.dtypes)
    return "".join(f"{quote_identifier(key)} {dtypes[key]}, " for key in keys)
