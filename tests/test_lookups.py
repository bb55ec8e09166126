import pytest
from pyspark.sql import functions as F

from counterweight.operators import lookups
from tests.support import assert_same_rows, create_df


def test_summary_is_materialized_locally_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 10)
    small_df = lookups.materialize_summary(spark.range(10))
    large_df = lookups.materialize_summary(spark.range(11))
    assert small_df.isLocal() and small_df.count() == 10
    assert not large_df.isLocal() and large_df.count() == 11


@pytest.mark.parametrize(
    "cell",
    [
        "repeat('x', 1000)",
        "struct(array(array(repeat('x', 1000))))",
        "map(1, sequence(1, 99))",
    ],
)
def test_summary_over_byte_limit_is_not_collected_or_fully_broadcast(
    spark, monkeypatch, cell
):
    summary_df = spark.range(20).selectExpr("id", f"{cell} AS cell")
    original_broadcast = F.broadcast
    broadcast_sizes = []
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 3000)
    monkeypatch.setattr(lookups, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(type(summary_df), "toArrow", None)
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_sizes.append(lookups.measure(df)[1])
        or original_broadcast(df),
    )
    assert (
        lookups.join_summary(spark.range(30), summary_df, ["id"]).count() == 20
        and 1000 < max(broadcast_sizes) <= 3000
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = lookups.split_by_bloom_filter(
        spark.range(50_000), spark.range(0, 50_000, 10), ["id"]
    )
    assert (
        unmatched_df.where("id % 10 = 0").isEmpty()
        and 50_000 - unmatched_df.count() == candidates_df.count() < 5010
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_split_join_matches_broadcast_join(spark, monkeypatch, how):
    df = create_df(
        spark,
        key=[None] * 40 + [1] * 30 + [99] * 20 + list(range(30)),
        number=range(120),
    )
    summary_df = spark.range(25).selectExpr(
        "nullif(id, 0) AS key", "explode(array(id, -id)) AS fact"
    )
    broadcast_result = lookups.join_summary(df, summary_df, ["key"], how).toArrow()
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 5)
    monkeypatch.setattr(lookups, "MAX_HOT_KEYS", 3)
    monkeypatch.setattr(lookups, "HOT_KEY_SAMPLE", 0.5)
    assert broadcast_result.num_rows == 2 * (40 + 30 + 24) + (
        26 if how == "left" else 0
    )
    assert_same_rows(
        lookups.join_summary(df, summary_df, ["key"], how).toArrow(), broadcast_result
    )
