"""An append-only Parquet table with atomic batch commits."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from counterweight.functions.sql import quote_identifiers
from counterweight.sources import files
from counterweight.sources.outputs import OutputFolder

COMPACT_EVERY = 32


@dataclass(frozen=True)
class BatchTable:
    """A table with one partition per batch. A batch becomes visible once its commit record is written.

    Readers therefore never see a partial batch, and an interrupted write can safely be retried. Batch names must sort
    from oldest to newest, as later batches take precedence. A snapshot supersedes all batches before it.
    """

    folder: OutputFolder
    schema: StructType

    def write(self, batch: str, rows: DataFrame) -> DataFrame:
        """Write a batch without committing it and return a DataFrame that reads the written files."""
        return self.folder.write_table(
            f"rows/batch={batch}",
            rows.selectExpr(*quote_identifiers(self.schema.names)),
        )

    def commit(self, batch: str, **metadata: Any) -> None:
        self.folder.report(f"records/{batch}", {"batch": batch, **metadata})

    def is_committed(self, batch: str) -> bool:
        return self.folder.read_report(f"records/{batch}") is not None

    def records(self) -> list[dict[str, Any]]:
        """Return all commit records, sorted by batch name."""
        snapshot, recent_commits = self._state()
        return sorted(
            snapshot.get("records", []) + recent_commits,
            key=lambda record: record["batch"],
        )

    def is_due_for_compaction(self) -> bool:
        return len(self._state()[1]) >= COMPACT_EVERY

    def compact(self, current_df: DataFrame) -> None:
        """Write ``current_df``, the table's current state, as a snapshot that supersedes all committed batches.

        Like a batch, the snapshot is committed atomically. Superseded partitions are retained for in-flight readers
        and can be deleted once those have finished.
        """
        if records := self.records():
            snapshot_name = (
                f"{records[-1]['batch']}_{len(self._names('snapshots')):09d}"
            )
            self.write(snapshot_name, current_df)
            self.folder.report(
                f"snapshots/{snapshot_name}",
                {"batch": snapshot_name, "records": records},
            )

    def read(self) -> DataFrame:
        """Read the latest snapshot and all batches committed since, including the ``batch`` partition column."""
        spark = self.folder.spark
        schema = StructType(list(self.schema.toNullable().fields)).add(
            "batch", "string"
        )
        batches = self._live_batches()
        if not batches:
            return spark.createDataFrame([], schema).limit(0)
        reader = spark.read.schema(schema).option("basePath", self.folder.path("rows"))
        return reader.parquet(
            *(self.folder.path(f"rows/batch={batch}") for batch in batches)
        )

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest row for each key, treating batches as upserts."""
        latest_df = (
            self.read()
            .groupBy(*keys)
            .agg(F.max_by(F.struct(*self.schema.names), "batch").alias("row"))
        )
        return latest_df.select("row.*")

    def last_batch(self) -> DataFrame:
        """Return only the rows of the latest batch, treating each batch as a full refresh."""
        return (
            self.read()
            .where(F.col("batch").isin(self._live_batches()[-1:]))
            .drop("batch")
        )

    def _live_batches(self) -> list[str]:
        snapshot, recent_commits = self._state()
        return [record["batch"] for record in (snapshot, *recent_commits) if record]

    def _state(self) -> tuple[dict[str, Any], list[dict[str, Any]]]:
        """Return the latest committed snapshot's record (empty if none) and the commit records it does not cover."""
        snapshots = (
            self.folder.read_report(f"snapshots/{name}")
            for name in reversed(self._names("snapshots"))
        )
        snapshot = next(filter(None, snapshots), {})
        compacted = {record["batch"] for record in snapshot.get("records", [])}
        commits = (
            self.folder.read_report(f"records/{name}")
            for name in self._names("records")
            if name not in compacted
        )
        return snapshot, list(filter(None, commits))

    def _names(self, kind: str) -> list[str]:
        return [
            name.removesuffix(".json")
            for name in files.list_names(self.folder.spark, self.folder.path(kind))
        ]
