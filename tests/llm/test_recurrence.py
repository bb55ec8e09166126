"""Tests that filtering packed records by key recurrence matches a simple count per key."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from counterweight.llm import recurrence
from counterweight.llm.recurrence import filter_by_key_recurrence

RECORD_DTYPE = np.dtype([("key", "u8"), ("id", "i8")])


def run_record_filter(df, shared):
    def pack_records(batches):
        for batch in batches:
            records = np.empty(batch.num_rows, RECORD_DTYPE)
            records["key"], records["id"] = (
                batch["key"].to_numpy(),
                batch["id"].to_numpy(),
            )
            yield records

    return filter_by_key_recurrence(df, pack_records, RECORD_DTYPE, 0, shared)


@pytest.mark.parametrize("shared", [True, False])
def test_detects_duplicate_keys_within_and_across_chunks_and_partitions(
    spark, monkeypatch, shared
):
    monkeypatch.setattr(recurrence, "CHUNK_RECORDS", 100)
    df = spark.range(0, 50_000, 1, 2).selectExpr("id", "pmod(hash(id), 60000) AS key")
    pandas_df = df.toPandas()
    expected = pandas_df["id"][pandas_df["key"].duplicated(keep=False) == shared]
    assert sorted(run_record_filter(df, shared).toPandas()["id"]) == expected.tolist()


def test_single_hot_key_is_spread_across_partitions(spark, many_slices):
    result_df = run_record_filter(
        spark.range(0, 40_000, 1, 2).selectExpr("id", "7 AS key"), shared=True
    )
    partition_counts = [
        row["count"]
        for row in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 40_000 and max(partition_counts) <= 20_000
