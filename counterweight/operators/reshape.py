"""Unpivot DataFrames from wide to long format, so that one aggregation covers every column."""

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterweight.functions.numbers import is_finite
from counterweight.functions.sql import quote_identifiers, text_literal


def shared_columns(requested_cols: Sequence[str], *dfs: DataFrame) -> list[str]:
    """Return the requested columns that exist in every DataFrame, in the requested order."""
    column_sets = [set(df.columns) for df in dfs]
    return [
        name
        for name in requested_cols
        if all(name in columns for columns in column_sets)
    ]


def create_feature_df(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    """Create a DataFrame with one row per ``feature``, used to retain features that have no values in a result."""
    return spark.createDataFrame(pa.table({"feature": pa.array(features, pa.string())}))


def melt_by_position(
    df: DataFrame,
    id_cols: Sequence[str],
    features: Sequence[str],
    value_type: str = "double",
) -> DataFrame:
    """Unpivot ``features`` into rows of ``id_cols``, the ``feature`` index and its ``value``.

    Indices are cheaper to group by than names. A column may be in both ``id_cols`` and ``features``.
    """
    value_exprs = ", ".join(
        f"CAST({name} AS {value_type})" for name in quote_identifiers(features)
    )
    return df.selectExpr(
        *quote_identifiers(id_cols),
        f"posexplode(array({value_exprs})) AS (feature, value)",
    )


def restore_feature_names(indexed_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the indices in ``feature`` with feature names."""
    return indexed_df.withColumn(
        "feature", F.expr(f"array({', '.join(map(text_literal, features))})[feature]")
    )


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    features: Sequence[str],
    value_type: str = "double",
) -> DataFrame:
    """Unpivot ``features`` into rows of ``id_cols``, the ``feature`` name and its ``value``."""
    return restore_feature_names(
        melt_by_position(df, id_cols, features, value_type), features
    )


def melt_finite(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Like ``melt``, but drop null, NaN and infinite values. Other values from the same input row are kept."""
    return melt(df, id_cols, features).where(is_finite("value"))


def union_with_tag(
    dfs_by_tag: Mapping[str | int, DataFrame], tag_col: str
) -> DataFrame:
    """Union DataFrames by column name, with each one's mapping key in a leading ``tag_col`` column."""
    tagged_dfs = [
        df.select(F.lit(tag).alias(tag_col), "*") for tag, df in dfs_by_tag.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
