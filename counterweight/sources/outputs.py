"""Manage the output folder for a job's tables, CSV exports and reports."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from counterweight.session import run_concurrently
from counterweight.sources import csv_files, files
from counterweight.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputFolder:
    """A job's output folder. Each output has a fixed name and only overwrites a previous output of the same name."""

    spark: SparkSession
    root: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, output_dir: str | None
    ) -> Self:
        """Use ``output_dir`` if given, otherwise a new folder named after the job in the session's shared folder."""
        folder = cls(
            spark, str(output_dir) if output_dir else new_scratch_path(spark, job_name)
        )
        log.info("%s writes to %s", job_name, folder.root)
        return folder

    def path(self, name: str) -> str:
        return files.join_path(self.root, name)

    def subfolder(self, name: str) -> Self:
        return type(self)(self.spark, self.path(name))

    def write_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads the written files."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(
            files.claim_output_path(self.spark, self.path(name)),
            partitionBy=partition_by,
        )
        written_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        return written_df.select(*df.columns) if partition_by else written_df

    def write_tables(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""

        def write(name: str) -> DataFrame:
            return self.write_table(name, builders[name]())

        return dict(
            zip(
                builders,
                run_concurrently(
                    self.spark, [partial(write, name) for name in builders]
                ),
                strict=True,
            )
        )

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> str:
        path = csv_files.write_csv(df, self.path(name))
        log.info("CSV files written to %s", path)
        return path

    def report(self, name: str, content: Mapping[str, Any]) -> None:
        """Log a small report and write it to ``<name>.json``."""
        log.info("%s: %s", name, content)
        files.write_json(self.spark, self.path(f"{name}.json"), dict(content))

    def read_report(self, name: str) -> dict[str, Any] | None:
        return files.read_json(self.spark, self.path(f"{name}.json"))
