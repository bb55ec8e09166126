"""Drop incomplete and duplicate rows, and parse string columns as numbers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterweight.functions import text
from counterweight.functions.numbers import all_finite, nan_to_null, to_label
from counterweight.functions.sql import quote_identifier, quote_identifiers
from counterweight.layout import MAJORITY_LABEL, MINORITY_LABEL, TableLayout
from counterweight.operators.lookups import join_summary

MISSING_COLUMN_MESSAGE = "Required column '%s' is absent; the columns are: %s"

_FLOAT_TYPES = ("double", "float")


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` naming the first missing required column and the available columns."""
    for name in required:
        if name not in df.columns:
            raise ValueError(MISSING_COLUMN_MESSAGE % (name, ", ".join(df.columns)))
    return df


def count_missing(
    df: DataFrame,
    columns: Sequence[str],
    null_markers: Sequence[str] = text.NULL_MARKERS,
) -> str:
    """Build a SQL expression that counts a row's missing values: null, NaN or a string in ``null_markers``."""
    dtypes = dict(df.dtypes)

    def is_missing(name: str) -> str:
        if dtypes[name] == "string":
            return text.is_missing(quote_identifier(name), null_markers)
        return f"{nan_to_null(quote_identifier(name)) if dtypes[name] in _FLOAT_TYPES else quote_identifier(name)} IS NULL"

    return (
        "(" + " + ".join(f"CAST({is_missing(name)} AS INT)" for name in columns) + ")"
    )


def drop_missing(
    df: DataFrame,
    columns: Sequence[str],
    null_markers: Sequence[str] = text.NULL_MARKERS,
) -> DataFrame:
    return df.where(f"{count_missing(df, columns, null_markers)} = 0")


def row_digest(df: DataFrame, columns: Sequence[str]) -> str:
    """Build a SQL expression for a fixed-size, 32-byte digest of ``columns``, treating 0 and -0 as equal.

    Floats are encoded by their 64-bit hash, which is one-to-one and, unlike their string form, stable across JVMs.
    """
    dtypes = dict(df.dtypes)
    value_exprs = (
        (
            f"hex(xxhash64({quote_identifier(name)} + 0D))"
            if dtypes[name] in _FLOAT_TYPES
            else quote_identifier(name)
        )
        for name in columns
    )
    return f"unhex(sha2(to_json(array({', '.join(f'string({expr})' for expr in value_exprs)})), 256))"


def normalize_missing(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that missing values have a single representation."""
    return df.withColumns(
        {
            name: F.expr(nan_to_null(quote_identifier(name)))
            for name, dtype in df.dtypes
            if dtype in _FLOAT_TYPES
        }
    )


def deduplicate(df: DataFrame, layout: TableLayout, *aggregates: Column) -> DataFrame:
    """Deduplicate on all data columns, keeping the lowest id and computing ``aggregates`` for each group.

    Partial aggregation collapses duplicates before the shuffle, so heavily duplicated rows do not cause skew.
    """
    min_id = F.min(quote_identifier(layout.id)).alias(layout.id)
    deduplicated_df = df.groupBy(*quote_identifiers(layout.data_columns)).agg(
        min_id, *aggregates
    )
    return deduplicated_df.selectExpr(
        *quote_identifiers(
            [*layout.columns, *deduplicated_df.columns[len(layout.columns) :]]
        )
    )


def clean_rows(df: DataFrame, layout: TableLayout, *aggregates: Column) -> DataFrame:
    """Drop rows with a missing data value, then deduplicate. Infinities and unexpected labels are kept."""
    return deduplicate(drop_missing(df, layout.data_columns), layout, *aggregates)


def filter_trainable_rows(df: DataFrame, layout: TableLayout) -> DataFrame:
    """Return the deduplicated rows that are labelled 0 or 1 and have only finite feature values."""
    labelled_df = df.where(
        f"{quote_identifier(layout.label)} IN ({MAJORITY_LABEL}, {MINORITY_LABEL})"
    )
    return deduplicate(labelled_df.where(all_finite(layout.features)), layout)


def one_vs_rest(
    df: DataFrame,
    label_col: str,
    minority: int | str,
    majority: int | str | None = None,
) -> DataFrame:
    """Relabel ``minority`` as 1 and the rest as 0. If ``majority`` is given, drop rows outside those two classes."""
    label = F.col(quote_identifier(label_col))
    filtered_df = df if majority is None else df.where(label.isin(minority, majority))
    return filtered_df.withColumn(
        label_col, F.when(label == minority, MINORITY_LABEL).otherwise(MAJORITY_LABEL)
    )


def parse_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert ``columns`` to double. Non-numeric values become null."""
    dtypes = dict(df.dtypes)

    def to_double(name: str) -> str:
        if dtypes[name] == "string":
            return text.parse_number(quote_identifier(name))
        return nan_to_null(f"CAST({quote_identifier(name)} AS DOUBLE)")

    return df.withColumns({name: F.expr(to_double(name)) for name in columns})


def make_numeric(df: DataFrame, layout: TableLayout) -> DataFrame:
    """Convert features to double and the label to integer, filling missing and non-numeric values with 0."""
    return parse_numbers(df, layout.data_columns).selectExpr(
        quote_identifier(layout.id),
        *(
            f"coalesce({name}, 0D) AS {name}"
            for name in quote_identifiers(layout.features)
        ),
        f"{to_label(quote_identifier(layout.label))} AS {quote_identifier(layout.label)}",
    )


def preprocess(
    df: DataFrame, layout: TableLayout, null_markers: Sequence[str] = text.NULL_MARKERS
) -> DataFrame:
    """Drop incomplete and duplicate rows from a table of strings, then convert it to numeric types.

    The order matters: rows with missing values are dropped while malformed values become 0, and rows that are equal
    only after parsing are all kept.
    """
    return make_numeric(
        deduplicate(drop_missing(df, layout.data_columns, null_markers), layout), layout
    )


def audit_preprocessing(df: DataFrame, layout: TableLayout) -> DataFrame:
    """Annotate each row of a table of strings with its ``preprocess`` outcome.

    ``fate`` is missing, duplicate or kept; ``duplicate_of`` is the id of the retained row. ``missing_cells`` counts
    missing values, which drop the row, and ``junk_cells`` counts malformed values, which would become 0.
    """
    columns = layout.data_columns
    malformed_count = " + ".join(
        f"CAST({_is_malformed(name)} AS INT)" for name in quote_identifiers(columns)
    )
    hashed_df = df.selectExpr("*", f"{row_digest(df, columns)} AS _digest")
    annotated_df = hashed_df.selectExpr(
        "*",
        f"{count_missing(df, columns)} AS missing_cells",
        f"{malformed_count} AS junk_cells",
    )
    digest_groups = drop_missing(hashed_df, columns).groupBy("_digest")
    digest_counts = digest_groups.agg(
        F.min(quote_identifier(layout.id)).alias("_original"),
        F.count("*").alias("_copies"),
    )
    is_duplicate = f"_original < {quote_identifier(layout.id)}"
    return join_summary(
        annotated_df, digest_counts.where("_copies > 1"), ["_digest"], "left"
    ).selectExpr(
        *quote_identifiers(df.columns),
        f"CASE WHEN missing_cells > 0 THEN 'missing' WHEN {is_duplicate} THEN 'duplicate' ELSE 'kept' END AS fate",
        f"IF({is_duplicate}, _original, NULL) AS duplicate_of",
        "missing_cells",
        "junk_cells",
    )


def count_invalid_cells(melted_df: DataFrame) -> DataFrame:
    """Count the missing and malformed values per ``feature`` in a melted table of strings."""
    return melted_df.groupBy(F.col("feature").alias("column_name")).agg(
        F.expr(f"count_if({text.is_missing('value')}) AS missing_cells"),
        F.expr(f"count_if({_is_malformed('value')}) AS junk_cells"),
    )


def _is_malformed(expr: str) -> str:
    return f"(NOT ({text.is_missing(expr)} OR {text.is_number(expr)}))"
