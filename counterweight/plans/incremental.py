"""Incrementally upsert daily batches into a cleaned, deduplicated table."""

import datetime
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from counterweight.functions.sql import quote_identifier, quote_identifiers
from counterweight.layout import TableLayout
from counterweight.operators.cleaning import drop_missing, row_digest
from counterweight.operators.lookups import materialize_summary, split_by_bloom_filter
from counterweight.sources import tables
from counterweight.sources.batches import BatchTable
from counterweight.sources.outputs import OutputFolder
from counterweight.sources.scratch import materialized
from counterweight.sources.tables import TRANSACTIONS


@dataclass(frozen=True)
class CleanTable:
    """A persisted table of deduplicated, complete rows, each with ``copies``, ``first_day`` and ``last_day``.

    A merge writes only inserted and updated rows; an updated row references its previous version in ``replaces``.
    Duplicates are matched on ``digest``, so a merge never reads the data columns of existing rows. The remaining
    columns are shuffled only for rows that pass a Bloom filter built from the batch.
    """

    layout: TableLayout
    versions: BatchTable

    @classmethod
    def open(
        cls, folder: OutputFolder, template_df: DataFrame, layout: TableLayout
    ) -> Self:
        """Open the table in ``folder`` for batches with the schema of ``template_df``. A new table starts empty."""
        schema_df = template_df.selectExpr(
            *quote_identifiers(layout.columns),
            "1L AS copies",
            "current_date() AS first_day",
            "current_date() AS last_day",
            "X'00' AS digest",
            f"struct({quote_identifier(layout.id)} AS id, 1L AS copies) AS replaces",
        )
        return cls(layout, BatchTable(folder, schema_df.schema))

    def with_digests(self, rows: DataFrame) -> DataFrame:
        """Add the ``_digest`` row hash if absent. A merge reads it twice, so materializing it avoids rehashing."""
        if "_digest" in rows.columns:
            return rows
        return rows.withColumn(
            "_digest", F.expr(row_digest(rows, self.layout.data_columns))
        )

    def merge(
        self, day: datetime.date, rows: DataFrame, input_count: int | None = None
    ) -> bool:
        """Upsert the rows whose ``day`` column equals ``day``. Skip it and return False if it is already committed.

        The commit record counts the rows inserted, updated, and dropped for missing values. If the day's row count
        is already known, pass it as ``input_count`` to avoid recounting.
        """
        batch = day.isoformat()
        if self.versions.is_committed(batch):
            return False
        batch_df = self.with_digests(rows.where(F.col("day") == day))
        incoming_df = drop_missing(batch_df, self.layout.data_columns).selectExpr(
            *quote_identifiers(self.layout.columns),
            "day AS first_day",
            "day AS last_day",
            "_digest AS digest",
        )
        metrics = self._write(
            batch,
            self._new_versions(incoming_df, batch_df.selectExpr("_digest AS digest")),
        )
        dropped_count = (
            batch_df.count() if input_count is None else input_count
        ) - metrics["merged"]
        self.versions.commit(
            batch,
            inserted=metrics["inserted"],
            updated=metrics["updated"],
            dropped=dropped_count,
        )
        if self.versions.is_due_for_compaction():
            self.compact()
        return True

    def _write(self, batch: str, changes_df: DataFrame) -> dict[str, int]:
        """Write new row versions and return the inserted, updated and merged counts.

        The counts are observed in the write stage, where a retried task is counted only once.
        """
        observation = Observation()
        observed_df = changes_df.observe(
            observation,
            F.expr("count_if(replaces IS NULL) AS inserted"),
            F.expr("count_if(replaces IS NOT NULL) AS updated"),
            F.expr("coalesce(sum(copies - coalesce(replaces.copies, 0)), 0) AS merged"),
        )
        self.versions.write(batch, observed_df)
        return observation.get

    def _new_versions(self, incoming_df: DataFrame, digests_df: DataFrame) -> DataFrame:
        """Build new row versions by aggregating incoming rows with all existing versions that share their digest.

        After the union, a null ``copies`` identifies an incoming row. ``digests_df`` must cover all incoming rows.
        It may also include digests of dropped rows, which avoids reading the data columns to filter them out.
        """
        id_col = quote_identifier(self.layout.id)
        existing_df = self.versions.read().select(
            "digest", id_col, "copies", "first_day", "last_day"
        )
        candidates_df, _ = split_by_bloom_filter(existing_df, digests_df, ["digest"])
        current_version = f"struct(min(IF(copies IS NULL, NULL, {id_col})) AS id, max(copies) AS copies)"
        return (
            incoming_df.unionByName(candidates_df, allowMissingColumns=True)
            .groupBy("digest")
            .agg(
                *(
                    F.max(quote_identifier(name)).alias(name)
                    for name in self.layout.data_columns
                ),
                F.expr(f"min({id_col}) AS {id_col}"),
                F.expr("count_if(copies IS NULL) + coalesce(max(copies), 0) AS copies"),
                F.expr("min(first_day) AS first_day"),
                F.expr("max(last_day) AS last_day"),
                F.expr(f"IF(max(copies) IS NULL, NULL, {current_version}) AS replaces"),
                F.expr("count_if(copies IS NULL) > 0 AS is_changed"),
            )
            .where("is_changed")
        )

    def read(self) -> DataFrame:
        """Return the current version of every row. Only rows that may have been superseded are shuffled."""
        return self._current().select(
            *quote_identifiers(self.layout.columns), "copies", "first_day", "last_day"
        )

    def compact(self) -> None:
        """Rewrite the table without superseded versions. ``merge`` also triggers this periodically."""
        null_version = F.lit(None).cast(self.versions.schema["replaces"].dataType)
        self.versions.compact(self._current().withColumn("replaces", null_version))

    def _current(self) -> DataFrame:
        versions_df = self.versions.read()
        join_keys = [self.layout.id, "copies"]
        superseded_df = materialize_summary(
            versions_df.where("replaces.copies IS NOT NULL")
            .select("replaces.*")
            .toDF(*join_keys)
        )
        if superseded_df.isLocal():
            return versions_df.join(F.broadcast(superseded_df), join_keys, "left_anti")
        candidates_df, unmatched_df = split_by_bloom_filter(
            versions_df, superseded_df, join_keys
        )
        return unmatched_df.unionByName(
            candidates_df.join(superseded_df, join_keys, "left_anti")
        )


def incremental_clean_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the transactions into a clean table in daily batches, oldest first, and return that table.

    Rerun with the same ``output_dir`` to resume an interrupted run or to merge newly arrived days.
    Each day is merged only once, so its data must be complete by then.
    """
    transactions_df = tables.read_transactions(spark, data_dir).select(
        *TRANSACTIONS.columns, F.to_date("loaded_at").alias("day")
    )
    table = CleanTable.open(
        OutputFolder.for_job(spark, "incremental_clean_merge", output_dir),
        transactions_df,
        TRANSACTIONS,
    )
    merged_days = [record["batch"] for record in table.versions.records()]
    # Stage the new rows partitioned by day, so the source is scanned once instead of once per day.
    # The partitioned write needs this sort anyway; sorting before hashing keeps the digests out of the sort.
    sorted_df = transactions_df.where(
        ~F.col("day").cast("string").isin(merged_days)
    ).sortWithinPartitions("day")
    with materialized(table.with_digests(sorted_df), partition_by="day") as pending_df:
        for day, input_count in sorted(pending_df.groupBy("day").count().collect()):
            table.merge(day, pending_df, input_count)
    return table.read()
