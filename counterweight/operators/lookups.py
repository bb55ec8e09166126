"""Join per-group summaries back to their source rows, handling high-cardinality and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from counterweight.functions.sql import quote_identifier, quote_identifiers
from counterweight.sources.scratch import cached, materialize

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 64 << 20
MAX_HOT_KEYS = 10_000
HOT_KEY_SAMPLE = 0.01
FILTER_WORDS = 1 << 22


def measure(table: DataFrame) -> tuple[int, int]:
    """Return a table's row count and estimated size in bytes, computed on the executors."""
    row_bytes = " + ".join(
        _estimate_bytes(quote_identifier(field.name), field.dataType)
        for field in table.schema
    )
    return tuple(table.selectExpr("count(*)", f"coalesce(sum({row_bytes}), 0)").first())


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize a summary for reuse: as a local relation if small enough to broadcast, else as a scratch table."""
    if summary.isLocal():
        return summary
    with cached(summary) as cached_df:
        row_count, size_in_bytes = measure(cached_df)
        if row_count <= MAX_BROADCAST_ROWS and size_in_bytes <= MAX_BROADCAST_BYTES:
            return summary.sparkSession.createDataFrame(
                cached_df.toArrow(), summary.schema
            )
        return materialize(cached_df)


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``summary`` with null-safe equality. The summary should have at most a few rows per key.

    A small summary is broadcast in full. For a large one, only the hot keys that fit the broadcast limit are
    broadcast, so skewed groups stay distributed across partitions and only the long tail is shuffled.
    """
    summary = materialize_summary(summary)
    if summary.isLocal():
        return join_null_safe(rows, F.broadcast(summary), keys, how)
    # Sampling only selects the join strategy for each key; it does not affect the result.
    key_hash = F.xxhash64(*quote_identifiers(keys)).alias("_route")
    sampled_counts = (
        rows.select(key_hash).sample(HOT_KEY_SAMPLE, seed=0).groupBy("_route").count()
    )
    hot_keys = sampled_counts.orderBy(F.desc("count"), "_route").limit(MAX_HOT_KEYS)
    hashed_rows = rows.select("*", key_hash)
    hashed_summary = summary.select("*", key_hash)
    while True:
        hot_keys = materialize(hot_keys)
        hot_summary = materialize(
            hashed_summary.join(F.broadcast(hot_keys), "_route", "left_semi").drop(
                "_route"
            )
        )
        if measure(hot_summary)[1] <= MAX_BROADCAST_BYTES:
            break
        hot_keys = hot_keys.orderBy(F.desc("count"), "_route").limit(
            hot_keys.count() // 10
        )
    hot_rows, other_rows = (
        hashed_rows.join(F.broadcast(hot_keys), "_route", join_type)
        for join_type in ("left_semi", "left_anti")
    )
    joined_df = join_null_safe(hot_rows, F.broadcast(hot_summary), keys, how)
    return joined_df.unionByName(join_null_safe(other_rows, summary, keys, how)).drop(
        "_route"
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible key matches in ``lookup_df`` and definite non-matches.

    The Bloom filter uses at most ``FILTER_WORDS`` 64-bit words. Its false positive rate is about 5% at 30 million
    keys and increases beyond that.
    """
    key_hash = f"xxhash64({', '.join(quote_identifiers(keys))})"
    word_index = f"shiftright({key_hash}, 18) & {FILTER_WORDS - 1} AS _word"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = lookup_df.groupBy(F.expr(word_index)).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    probed_df = rows.selectExpr("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_contain = F.expr(f"(({bitmask}) & ~coalesce(_bits, 0L)) = 0")
    return probed_df.where(might_contain).drop("_word", "_bits"), probed_df.where(
        ~might_contain
    ).drop("_word", "_bits")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's key columns."""
    key_aliases = {key: f"_key{position}" for position, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quote_identifier(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())


def broadcast_if_fits(table: DataFrame, size_in_bytes: int) -> DataFrame:
    """Hint a broadcast join if the table fits the broadcast limit, and a sort-merge join otherwise."""
    return (
        F.broadcast(table)
        if size_in_bytes <= MAX_BROADCAST_BYTES
        else table.hint("merge")
    )


def _estimate_bytes(value: str, kind: DataType) -> str:
    match kind:
        case StringType() | BinaryType():
            return f"(8L + coalesce(octet_length({value}), 0))"
        case ArrayType():
            element_bytes = _estimate_bytes("item", kind.elementType)
            return f"coalesce(aggregate({value}, 16L, (so_far, item) -> so_far + {element_bytes}), 8)"
        case MapType():
            entry_type = (
                StructType().add("key", kind.keyType).add("value", kind.valueType)
            )
            return _estimate_bytes(f"map_entries({value})", ArrayType(entry_type))
        case StructType():
            return " + ".join(
                [
                    "8L",
                    *(
                        _estimate_bytes(
                            f"{value}.{quote_identifier(field.name)}", field.dataType
                        )
                        for field in kind
                    ),
                ]
            )
        case _:
            return "8L"
