"""Compute class counts and class imbalance metrics.

Window functions in this module run after aggregation, over one row per class.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterweight.functions.sql import quote_identifier
from counterweight.layout import MAJORITY_LABEL, MINORITY_LABEL, TableLayout
from counterweight.operators.cleaning import (
    count_missing,
    deduplicate,
    normalize_missing,
)


def class_counts(df: DataFrame, label_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n`` per group and label, excluding null labels."""
    return (
        df.where(f"{quote_identifier(label_col)} IS NOT NULL")
        .groupBy(*keys, quote_identifier(label_col))
        .agg(F.count("*").alias("n"))
    )


def class_distribution(df: DataFrame, label_col: str) -> DataFrame:
    """Return each label's row count, percentage of labelled rows and rank by size."""
    return class_counts(df, label_col).selectExpr(
        "*",
        "100D * n / sum(n) OVER () AS pct",
        f"row_number() OVER (ORDER BY n DESC, {quote_identifier(label_col)}) AS size_rank",
    )


def class_weights(df: DataFrame, label_col: str, keys: Sequence[str]) -> DataFrame:
    """Compute the per-row ``weight`` that gives every class in a group the same total weight."""
    group_window = Window.partitionBy(*keys)
    weight = F.sum("n").over(group_window) / (
        F.count("*").over(group_window) * F.col("n")
    )
    return class_counts(df, label_col, keys).withColumn("weight", weight)


def class_ratios(counts: DataFrame, label_col: str, keys: Sequence[str]) -> DataFrame:
    """Add each group's majority-to-minority ``ratio`` to the output of ``class_counts``."""

    def count_class_rows(label_value: int):
        return F.expr(
            f"sum(IF({quote_identifier(label_col)} = {label_value}, n, 0))"
        ).over(Window.partitionBy(*keys))

    return counts.withColumn(
        "ratio",
        count_class_rows(MAJORITY_LABEL)
        / F.greatest(count_class_rows(MINORITY_LABEL), F.lit(1)),
    )


def balance_before_after(
    original_df: DataFrame, added_df: DataFrame, label_col: str
) -> DataFrame:
    """Return class counts and their ratio for each ``stage``: before and after adding rows."""
    original_counts = class_counts(original_df, label_col).selectExpr(
        "explode(array('before', 'after')) AS stage", "*"
    )
    added_counts = class_counts(added_df, label_col).selectExpr("'after' AS stage", "*")
    counts = (
        original_counts.unionByName(added_counts)
        .groupBy("stage", quote_identifier(label_col))
        .agg(F.sum("n").alias("n"))
    )
    return class_ratios(counts, label_col, ["stage"])


def class_imbalance(
    df: DataFrame, label_col: str, keys: Sequence[str] = (), *aggregates: Column
) -> DataFrame:
    """Return each group's two class counts, their ratio, and the number of minority rows needed to balance them.

    ``target_count`` is negative when the minority is the larger class; ``rows_to_generate`` is clamped at zero. Extra
    ``aggregates`` are computed in the same pass. Supports batch and streaming DataFrames.
    """
    counts = df.groupBy(*keys).agg(
        F.expr(
            f"count_if({quote_identifier(label_col)} = {MAJORITY_LABEL}) AS majority_count"
        ),
        F.expr(
            f"count_if({quote_identifier(label_col)} = {MINORITY_LABEL}) AS minority_count"
        ),
        *aggregates,
    )
    return counts.selectExpr(
        "*",
        "majority_count / greatest(minority_count, 1) AS ratio",
        "majority_count DIV greatest(minority_count, 1) AS ratio_floor",
        "majority_count - minority_count AS target_count",
        "greatest(majority_count - minority_count, 0) AS rows_to_generate",
    )


def class_sizes(
    df: DataFrame, label_col: str, added_to: Mapping | None = None
) -> dict[str, int | float | None]:
    """Return the row count, class counts, class proportions and imbalance ratio for a job report.

    If ``added_to`` is the ``class_sizes`` result of another table, return combined metrics without rescanning it.
    """
    count_exprs = {
        "rows": "count(*)",
        "majority_rows": f"count_if({quote_identifier(label_col)} = {MAJORITY_LABEL})",
        "minority_rows": f"count_if({quote_identifier(label_col)} = {MINORITY_LABEL})",
    }
    if added_to:
        count_exprs = {
            name: f"({expr} + {added_to[name]})" for name, expr in count_exprs.items()
        }
    total, majority, minority = count_exprs.values()
    metric_exprs = count_exprs | {
        "majority_share": f"try_divide({majority}, {total})",
        "minority_share": f"try_divide({minority}, {total})",
        "ratio": f"{majority} / greatest({minority}, 1)",
    }
    return (
        df.selectExpr(*(f"{expr} AS {name}" for name, expr in metric_exprs.items()))
        .first()
        .asDict()
    )


def dataset_info(df: DataFrame, layout: TableLayout) -> DataFrame:
    """Return a one-row summary of a table's size, class distribution, missing values and duplicate rows."""
    deduplicated_df = deduplicate(
        normalize_missing(df), layout, F.count("*").alias("_copies")
    )
    sum_exprs = {
        "total_samples": "_copies",
        "fraud_count": f"IF({quote_identifier(layout.label)} = {MINORITY_LABEL}, _copies, 0)",
        "non_fraud_count": f"IF({quote_identifier(layout.label)} = {MAJORITY_LABEL}, _copies, 0)",
        "missing_values": f"_copies * {count_missing(deduplicated_df, layout.data_columns)}",
        "duplicate_rows": "_copies - 1",
    }
    totals = deduplicated_df.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in sum_exprs.items())
    )
    return totals.selectExpr(
        "total_samples",
        f"{len(layout.features)} AS total_features",
        "fraud_count",
        "non_fraud_count",
        "try_divide(100D * fraud_count, total_samples) AS fraud_percentage",
        "100 - try_divide(100D * fraud_count, total_samples) AS non_fraud_percentage",
        "missing_values",
        "duplicate_rows",
    )
