"""Streaming sinks that write to tables with exactly-once semantics."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from counterweight.session import get_parallelism, temporary_settings
from counterweight.sources import files
from counterweight.sources.batches import BatchTable
from counterweight.sources.outputs import OutputFolder

# RocksDB keeps unbounded state on disk, and changelog checkpointing uploads only each micro-batch's changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
INPUT_BYTES_PER_STATE_PARTITION = 4 << 30


def build_state_store_settings(
    spark: SparkSession, source_path: str, num_partitions: int | None
) -> dict[str, str]:
    """Build the Spark settings for a query that keeps state for every row in ``source_path``.

    The state partition count is fixed on the query's first run, so set ``num_partitions`` if the source will grow
    significantly. The default is based on the current source size, with at least one partition per core.
    """
    size_based_partitions = math.ceil(
        files.size_in_bytes(spark, source_path) / INPUT_BYTES_PER_STATE_PARTITION
    )
    return ROCKSDB_STATE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(
            num_partitions
            or max(size_based_partitions, _default_state_partitions(spark))
        )
    }


def append(
    streams: Mapping[str, DataFrame],
    out: OutputFolder,
    settings: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Append each stream to the Parquet table of the same name, and return those tables."""
    queries = []
    try:
        for name, stream_df in streams.items():
            writer = stream_df.writeStream.format("parquet").option(
                "path", out.path(name)
            )
            queries.append(_start_query(writer, out, name, settings))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return {
        name: out.spark.read.schema(stream_df.schema).parquet(out.path(name))
        for name, stream_df in streams.items()
    }


def upsert(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    out: OutputFolder,
    name: str,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert the updated groups of a streaming aggregate after each micro-batch, and return the table."""
    table = BatchTable(out.subfolder(name), aggregate_df.schema)
    write_batch = _make_batch_writer(table, lambda df: df, lambda: table.latest(keys))
    _run_query(
        aggregate_df.writeStream.outputMode("update").foreachBatch(write_batch),
        out,
        name,
        settings,
    )
    return table.latest(keys)


def publish_snapshot(
    aggregate_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    out: OutputFolder,
    name: str,
) -> DataFrame:
    """Transform and write the complete streaming aggregate after each micro-batch, and return the latest snapshot."""
    table = BatchTable(
        out.subfolder(name),
        transform(out.spark.createDataFrame([], aggregate_df.schema).limit(0)).schema,
    )
    write_batch = _make_batch_writer(table, transform, table.last_batch)
    _run_query(
        aggregate_df.writeStream.outputMode("complete").foreachBatch(write_batch),
        out,
        name,
        None,
    )
    return table.last_batch()


def _make_batch_writer(
    table: BatchTable,
    transform: Callable[[DataFrame], DataFrame],
    read_snapshot: Callable[[], DataFrame],
) -> Callable[[DataFrame, int], None]:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"{batch_id:012d}"
        if table.is_committed(batch_name):
            # Spark replays a batch missing from its commit log. It must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.write(batch_name, transform(batch_df))
            table.commit(batch_name)
        if table.is_due_for_compaction():
            table.compact(read_snapshot())

    return write_batch


def _run_query(
    writer: DataStreamWriter,
    out: OutputFolder,
    name: str,
    settings: Mapping[str, str] | None,
) -> None:
    query = _start_query(writer, out, name, settings)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _default_state_partitions(spark: SparkSession) -> int:
    """Use one partition per core unless dynamic allocation is on, as each batch opens and commits every state store."""
    dynamic_allocation_enabled = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return (
        get_parallelism(spark)
        if dynamic_allocation_enabled
        else spark.sparkContext.defaultParallelism
    )


def _start_query(
    writer: DataStreamWriter,
    out: OutputFolder,
    name: str,
    settings: Mapping[str, str] | None,
) -> StreamingQuery:
    """Start a query. It copies the session config on startup, so ``settings`` only need to be applied temporarily."""
    default_settings = {
        "spark.sql.shuffle.partitions": str(_default_state_partitions(out.spark))
    }
    with temporary_settings(out.spark, {**default_settings, **(settings or {})}):
        return (
            writer.option("checkpointLocation", out.path(f"checkpoints/{name}"))
            .trigger(availableNow=True)
            .start()
        )
