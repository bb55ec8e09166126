"""Running totals and row numbers over groups that are too large for one task.

A window partitioned by group sends the whole group to one task. These operators split the rows into range
partitions (slices), compute results within each slice, and add an offset from the preceding slices.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterweight.functions.draws import random_unit
from counterweight.functions.sql import array_literal, quote_identifiers
from counterweight.layout import DEFAULT_SEED
from counterweight.operators.lookups import join_null_safe
from counterweight.session import get_parallelism


def with_range_slices(
    df: DataFrame, keys: Sequence[str], order_col: Column
) -> DataFrame:
    """Range-partition by ``keys`` and ``order_col`` and add the partition ID as ``slice``.

    Slices are similar in size, and their IDs follow the sort order within each group. Spark resamples the range
    boundaries on every execution, so materialize the result before reading it twice.
    """
    return df.repartitionByRange(*quote_identifiers(keys), order_col).withColumn(
        "slice", F.spark_partition_id()
    )


def running_totals(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_col: Column,
    count_cols: Sequence[str],
) -> DataFrame:
    """Add each group's inclusive cumulative sum ``running_<count>`` and ``total_<count>`` to range-partitioned rows."""
    group_window = Window.partitionBy(*quote_identifiers(keys))
    slice_totals_df = sliced_df.groupBy(*quote_identifiers(keys), "slice").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    offsets_df = slice_totals_df.select(
        *quote_identifiers(keys),
        "slice",
        *(
            (F.sum(name).over(group_window.orderBy("slice")) - F.col(name)).alias(
                f"running_{name}"
            )
            for name in count_cols
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in count_cols),
    )
    cumulative_window = (
        Window.partitionBy(*quote_identifiers(keys), "slice")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return join_null_safe(sliced_df, offsets_df, [*keys, "slice"]).withColumns(
        {
            f"running_{name}": F.col(f"running_{name}")
            + F.sum(name).over(cumulative_window)
            for name in count_cols
        }
    )


def shuffle(
    df: DataFrame,
    keys: Sequence[str],
    seed: int = DEFAULT_SEED,
    partitions: int | None = None,
) -> DataFrame:
    """Sort rows in a pseudorandom order determined only by their unique ``keys`` and the seed.

    The ordering is global across partitions, so files written from the result preserve it.
    """
    num_slices = partitions or get_parallelism(df.sparkSession)
    return _sort_by_random_key(
        _with_random_keys(df, keys, seed, num_slices), keys, num_slices
    ).drop("_draw", "_slice")


def with_shuffled_positions(
    df: DataFrame, keys: Sequence[str], output_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add consecutive zero-based row numbers in the order produced by ``shuffle``."""
    num_slices = get_parallelism(df.sparkSession)
    keyed_df = _with_random_keys(df, keys, seed, num_slices)
    slice_sizes = dict(keyed_df.groupBy("_slice").count().collect())
    offsets = array_literal(
        [
            0,
            *accumulate(slice_sizes.get(slice_id, 0) for slice_id in range(num_slices)),
        ],
        "bigint",
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy("_slice").orderBy("_draw", *quote_identifiers(keys))
    )
    numbered_df = _sort_by_random_key(keyed_df, keys, num_slices).withColumn(
        output_col, F.get(offsets, "_slice") + slice_row_number - 1
    )
    return numbered_df.drop("_draw", "_slice")


def _with_random_keys(
    df: DataFrame, keys: Sequence[str], seed: int, num_slices: int
) -> DataFrame:
    """Add a uniform random sort key and its slice ID. Equal-width ranges give balanced slices without sampling."""
    random_expr = random_unit(seed, "shuffle", *quote_identifiers(keys))
    return df.selectExpr(
        "*",
        f"{random_expr} AS _draw",
        f"CAST({random_expr} * {num_slices} AS INT) AS _slice",
    )


def _sort_by_random_key(
    keyed_df: DataFrame, keys: Sequence[str], num_slices: int
) -> DataFrame:
    return keyed_df.repartitionById(num_slices, "_slice").sortWithinPartitions(
        "_slice", "_draw", *quote_identifiers(keys)
    )
