"""Infer range and precision constraints from real data and enforce them on synthetic rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterweight.functions import numbers
from counterweight.functions.sql import double_literal, quote_identifier
from counterweight.operators.reshape import create_feature_df, melt


def column_constraints(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per feature with the range and ``decimal_places`` of its finite values, and its ``missing_rate``.

    ``decimal_places`` is null for a column that was never rounded.
    """
    melted_df = melt(df, [], features).selectExpr(
        "*", f"{numbers.finite_or_null('value')} AS finite"
    )
    feature_stats = melted_df.groupBy("feature").agg(
        F.expr("min(finite) AS min_value"),
        F.expr("max(finite) AS max_value"),
        F.expr(f"max({numbers.decimal_places('finite')}) AS places"),
        F.expr(
            f"count_if({numbers.nan_to_null('value')} IS NULL) / count(*) AS missing_rate"
        ),
    )
    return (
        create_feature_df(df.sparkSession, features)
        .join(F.broadcast(feature_stats), "feature", "left")
        .selectExpr(
            "feature",
            "min_value",
            "max_value",
            f"IF(places <= {numbers.MAX_DECIMAL_PLACES}, places, NULL) AS decimal_places",
            "missing_rate",
        )
    )


def enforce_constraints(df: DataFrame, constraints: DataFrame) -> DataFrame:
    """Clip and round each feature to its ``column_constraints``, and add a per-row ``clipped_cells`` count."""
    constrained_columns = {}
    out_of_range_exprs = ["false"]
    for constraint in constraints.collect():
        value = numbers.nan_to_null(quote_identifier(constraint.feature))
        if constraint.min_value is not None:
            low = double_literal(constraint.min_value)
            high = double_literal(constraint.max_value)
            rounded = (
                value
                if constraint.decimal_places is None
                else numbers.round_half_even(value, constraint.decimal_places)
            )
            out_of_range_exprs.append(f"{value} < {low} OR {value} > {high}")
            value = f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {rounded} END"
        constrained_columns[constraint.feature] = F.expr(value)
    # The lambda also makes Spark split this wide projection's generated code; as one method it is too large to JIT.
    clipped_cells = F.expr(
        f"size(filter(array({', '.join(out_of_range_exprs)}), is_outside -> is_outside))"
    )
    return df.withColumns({**constrained_columns, "clipped_cells": clipped_cells})
