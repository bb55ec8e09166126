"""Ordered histograms with adaptive bin refinement.

A bin covers one group's values from ``lo`` to ``hi`` and stores their count in ``n``. Bins are built by hash
aggregation, so each pass shuffles counts instead of values and large groups do not skew the shuffle. All
functions take a DataFrame of group keys and a finite double ``value``.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterweight.functions.numbers import round_to_bits
from counterweight.functions.sql import quote_identifiers
from counterweight.operators.lookups import join_summary, materialize_summary

# Sixteen bands per power of two. Doubles are evenly spaced within a band, so splitting converges quickly.
# Bands are keyed by a hash that is one-to-one on 64 bits and, unlike rounded values, distributes evenly in hash maps.
_BAND_EXPR = f"xxhash64({round_to_bits('value', bits=5)})"
_BIN_AGGREGATES = ("count(*) AS n", "min(value) AS lo", "max(value) AS hi")
MOMENTS = ("avg(value) AS mean", "var_pop(value) AS variance")


def build_coarse_bins(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[str] = ()
) -> DataFrame:
    """Build one bin per group and ``band``, with the group's ``total`` and the count of values ``below`` the bin."""
    group_window = Window.partitionBy(*quote_identifiers(keys))
    bins = df.groupBy(*quote_identifiers(keys), F.expr(f"{_BAND_EXPR} AS band")).agg(
        *map(F.expr, [*_BIN_AGGREGATES, *aggregates])
    )
    return bins.withColumns(
        {
            "total": F.sum("n").over(group_window),
            "below": F.sum("n").over(group_window.orderBy("lo")) - F.col("n"),
        }
    )


def split_bins(
    df: DataFrame,
    bins: DataFrame,
    keys: Sequence[str],
    condition: str,
    fanout: int,
    exact_threshold: int,
    aggregates: Sequence[str] = (),
) -> DataFrame:
    """Split the bins matching ``condition`` into ``fanout`` equal-width ranges and return the non-empty child bins.

    A bin with at most ``exact_threshold`` values is split into its distinct values instead.
    """
    binned_df = join_summary(
        df.selectExpr("*", f"{_BAND_EXPR} AS band"), bins, [*keys, "band"]
    )
    binned_df = binned_df.where(
        f"({condition}) AND lo < hi AND value BETWEEN lo AND hi"
    ).selectExpr(
        *quote_identifiers(df.columns),
        "band",
        "total",
        "below",
        f"IF(n <= {exact_threshold}, value, floor((value - lo) / (hi - lo) * {fanout})) AS part",
    )
    parent_keys = [*quote_identifiers(keys), "below"]
    inherited_exprs = ["max(band) AS band", "max(total) AS total"]
    child_bins = (
        binned_df.groupBy(*parent_keys, "part")
        .agg(*map(F.expr, [*_BIN_AGGREGATES, *inherited_exprs, *aggregates]))
        .drop("part")
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy(*parent_keys).orderBy("lo")
    ) - F.col("n")
    return child_bins.withColumn("below", F.col("below") + preceding_count)


def build_histogram_sketch(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[str] = MOMENTS,
    max_bin_fraction: float = 0.02,
) -> DataFrame:
    """Build per-group histograms whose bins hold one distinct value or at most ``max_bin_fraction`` of the group.

    The number of bins depends on the spread of the values, not on the row count.
    """
    fanout = math.ceil(0.5 / max_bin_fraction)
    exact_threshold = 4 * fanout
    is_oversized = f"lo < hi AND n > {max_bin_fraction} * total"
    bins = build_coarse_bins(df, keys, aggregates)
    final_bins = []
    needs_another_pass = True
    while needs_another_pass:
        bins = materialize_summary(bins)
        needs_another_pass = not bins.where(
            f"{is_oversized} AND n > {exact_threshold}"
        ).isEmpty()
        final_bins.append(bins.where(f"NOT ({is_oversized})"))
        bins = split_bins(
            df, bins, keys, is_oversized, fanout, exact_threshold, aggregates
        )
    return reduce(DataFrame.unionByName, [*final_bins, bins])
