"""Profile columns: semantic types, cardinality and category frequencies."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from counterweight.functions.numbers import is_finite, nan_to_null
from counterweight.functions.sql import (
    array_literal,
    quote_identifier,
    quote_identifiers,
)
from counterweight.operators.lookups import join_summary, materialize_summary
from counterweight.operators.reshape import melt
from counterweight.session import get_parallelism

SEMANTIC_TYPES = ("boolean", "datetime", "categorical", "id", "numerical")
# Maximum cardinality of numeric category codes. Detecting codes or ids requires more than SMALL_TABLE_ROWS rows.
MAX_CATEGORY_CODES = 10
SMALL_TABLE_ROWS = 5


def detect_metadata(
    df: DataFrame, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per column with its ``semantic_type``, exact ``distinct_values`` and the table's ``row_count``.

    Booleans and datetimes are classified by data type. Low-cardinality, non-negative whole numbers are categorical,
    unique integer or text columns are ids, and other text is categorical. ``overrides`` sets types by column name.
    """
    overrides = dict(overrides or {})
    for name, semantic_type in overrides.items():
        if name not in df.columns or semantic_type not in SEMANTIC_TYPES:
            raise ValueError(f"Cannot treat column '{name}' as '{semantic_type}'.")
    fields = df.schema.fields
    melted_df = df.selectExpr(
        f"inline(array({', '.join(_encode_cell(*indexed_field) for indexed_field in enumerate(fields))}))"
    )
    value_counts = melted_df.groupBy("position", "text", "number").agg(
        F.count("*").alias("n")
    )
    zero_counts = df.sparkSession.range(len(fields), numPartitions=1).selectExpr(
        "id AS position", "0L AS n"
    )
    column_stats = (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(F.expr("CAST(position AS INT) AS position"))
        .agg(
            F.expr("sum(n) AS row_count"),
            F.expr(
                "count_if(text IS NOT NULL OR number IS NOT NULL) AS distinct_values"
            ),
            F.expr(
                f"bool_and({is_finite('number')} AND number >= 0 AND number = rint(number)) AS whole"
            ),
        )
    )

    def get_by_position(values: Sequence[str | None]):
        return F.get(array_literal(values, "string"), "position")

    metadata_df = column_stats.withColumns(
        {
            "column_name": get_by_position(df.columns),
            "kind": get_by_position(
                [_classify_data_type(field.dataType) for field in fields]
            ),
            "chosen": get_by_position([overrides.get(name) for name in df.columns]),
        }
    )
    semantic_type = f"""CASE
        WHEN chosen IS NOT NULL THEN chosen
        WHEN kind IN ('boolean', 'datetime') THEN kind
        WHEN row_count > {SMALL_TABLE_ROWS} AND whole AND distinct_values <= least({MAX_CATEGORY_CODES}, rint(row_count / 10))
            THEN 'categorical'
        WHEN row_count > {SMALL_TABLE_ROWS} AND kind IN ('integer', 'text') AND distinct_values = row_count THEN 'id'
        WHEN kind = 'text' THEN 'categorical'
        ELSE 'numerical' END"""
    return metadata_df.selectExpr(
        "column_name",
        f"{semantic_type} AS semantic_type",
        "distinct_values",
        "row_count",
    )


def _classify_data_type(data_type: DataType) -> str:
    match data_type:
        case BooleanType():
            return "boolean"
        case DateType() | TimestampType() | TimestampNTZType():
            return "datetime"
        case IntegralType():
            return "integer"
        case NumericType():
            return "fraction"
        case _:
            return "text"


def _encode_cell(position: int, field: StructField) -> str:
    """Build a SQL struct with the column position and its value encoded as a string, a double, or both."""
    name = quote_identifier(field.name)
    type_family = _classify_data_type(field.dataType)
    text_expr = "NULL" if isinstance(field.dataType, DoubleType | FloatType) else name
    number_expr = (
        nan_to_null(f"CAST({name} AS DOUBLE)")
        if type_family in ("integer", "fraction")
        else "NULL"
    )
    return f"struct({position} AS position, CAST({text_expr} AS STRING) AS text, CAST({number_expr} AS DOUBLE) AS number)"


def estimate_cardinality(
    df: DataFrame, columns: Sequence[str], sketch_bits: int = 14
) -> DataFrame:
    """Return each numeric column's non-missing count, HyperLogLog distinct count estimate and ``few_values`` flag.

    The estimate has about 1% error. ``few_values`` indicates 1 to ``MAX_CATEGORY_CODES`` distinct values and is
    exact: columns whose estimate is at most ten times that limit are recounted with an exact distinct count.
    """
    value_exprs = [
        nan_to_null(f"CAST({name} AS DOUBLE)") for name in quote_identifiers(columns)
    ]
    sketches = (
        f"hll_sketch_agg(IF({x} IS NULL, NULL, xxhash64({x} + 0D)), {sketch_bits})"
        for x in value_exprs
    )
    # Coalesce so that the number of sketches to merge depends on the parallelism, not on the file count.
    coalesced_df = df.coalesce(get_parallelism(df.sparkSession))
    non_null_counts, estimates = coalesced_df.selectExpr(
        f"array({', '.join(f'count({x})' for x in value_exprs)}) AS sizes",
        f"array({', '.join(f'hll_sketch_estimate({sketch})' for sketch in sketches)}) AS estimates",
    ).first()
    distinct_counts = dict(zip(columns, estimates, strict=True))
    if low_cardinality_columns := [
        name for name in columns if 0 < distinct_counts[name] <= 10 * MAX_CATEGORY_CODES
    ]:
        melted_df = melt(df, [], low_cardinality_columns).where(
            f"{nan_to_null('value')} IS NOT NULL"
        )
        distinct_counts |= dict(
            melted_df.groupBy("feature").agg(F.count_distinct("value")).collect()
        )
    column_stats = {
        "column_name": list(columns),
        "n": non_null_counts,
        "distinct_estimate": list(distinct_counts.values()),
        "few_values": [
            0 < count <= MAX_CATEGORY_CODES for count in distinct_counts.values()
        ],
    }
    return df.sparkSession.createDataFrame(pa.table(column_stats))


def category_counts(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the row count ``n`` per ``feature`` and ``category`` (as a string). Supports batch and streaming input."""
    melted_df = melt(df, keys, features, "string").withColumnRenamed(
        "value", "category"
    )
    return melted_df.groupBy(*keys, "feature", "category").agg(F.count("*").alias("n"))


def category_frequencies(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each category's relative frequency and a log-frequency sampling weight that upweights rare categories."""
    counts = materialize_summary(category_counts(df, features))
    totals = counts.groupBy("feature").agg(
        F.expr("sum(n) AS total"), F.expr("sum(log1p(n)) AS log_total")
    )
    return join_summary(counts, totals, ["feature"]).selectExpr(
        "feature",
        "category",
        "n",
        "n / total AS share",
        "log1p(n) / log_total AS sampling_weight",
    )
