"""Tests that a salted join returns the same rows as an unsalted join, in balanced partitions."""

import pytest
from pyspark.sql import functions as F

from counterweight.llm import salting
from counterweight.llm.salting import salted_join


@pytest.fixture
def rows(spark):
    return spark.range(120_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN -1 WHEN id > 9 THEN id % 90000 END AS key"
    )


@pytest.mark.parametrize(
    ("how", "hot_keys"),
    [("inner", salting.MAX_HOT_KEYS), ("left_semi", 5), ("left", 1)],
)
def test_salted_join_matches_unsalted_join(rows, monkeypatch, how, hot_keys):
    monkeypatch.setattr(salting, "MAX_HOT_KEYS", hot_keys)
    key_counts_df = rows.groupBy("key").count().where("count > 1")
    salted_df = salted_join(rows, key_counts_df, "key", ["id"], how)
    unsalted_df = rows.join(key_counts_df, "key", how)
    assert (
        salted_df.toArrow().sort_by("id").to_pydict()
        == unsalted_df.toArrow().sort_by("id").to_pydict()
    )


def test_hot_key_is_spread_across_partitions(rows, many_slices):
    joined_df = salted_join(rows, rows.groupBy("key").count(), "key", ["id"])
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id().alias("task"))
        .agg(F.expr("count_if(key = -1) AS hot"))
        .collect()
    )
    assert (
        sum(row.hot for row in partition_counts) == 40_000
        and max(row.hot for row in partition_counts) < 12_000
    )


def test_handles_empty_inputs(rows):
    empty_df = rows.limit(0)
    assert (
        salted_join(empty_df, empty_df.groupBy("key").count(), "key", ["id"]).collect()
        == []
    )
