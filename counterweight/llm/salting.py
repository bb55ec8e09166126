"""Join rows to per-key totals, salting hot keys so that their rows are spread across tasks.

Adaptive query execution cannot split a skewed join when the totals are aggregated in the same stage.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LANE_ROWS = 1024
MAX_HOT_KEYS = 100_000


def salted_join(
    rows: DataFrame,
    totals: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` on ``key`` to ``totals``, a materialized table with one row per key and its frequency in ``count``.

    The rows of a hot key are hashed into salt buckets by ``salt_columns``, and its total is replicated to each bucket.
    The bucket size is at least 1 / ``MAX_HOT_KEYS`` of the total count, so fewer than ``MAX_HOT_KEYS`` keys need
    multiple buckets, and only those keys are broadcast. ``how`` must be "inner" or a left join type.
    """
    rows_per_bucket = max(
        MIN_LANE_ROWS,
        math.ceil((totals.agg(F.sum("count")).first()[0] or 0) / MAX_HOT_KEYS),
    )
    hot_keys = totals.where(F.col("count") > rows_per_bucket).select(
        key, F.ceil(F.col("count") / rows_per_bucket).alias("lanes")
    )
    num_buckets = F.coalesce("lanes", F.lit(1)).cast("int")
    salted_rows = rows.join(F.broadcast(hot_keys), key, "left").withColumn(
        "lane", F.pmod(F.hash(*salt_columns), num_buckets)
    )
    replicated_totals = totals.join(F.broadcast(hot_keys), key, "left").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        salted_rows.drop("lanes")
        .join(replicated_totals.drop("lanes").hint("merge"), [key, "lane"], how)
        .drop("lane")
    )
