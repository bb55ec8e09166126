"""Ingest transactions from text sources, clean them, and export the results."""

import hashlib
import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterweight.functions.sql import quote_identifier
from counterweight.functions.text import NULL_MARKERS
from counterweight.layout import MAJORITY_LABEL, MINORITY_LABEL, TableLayout
from counterweight.operators import balance, cleaning, reshape
from counterweight.sources import csv_files, files, tables
from counterweight.sources.outputs import OutputFolder
from counterweight.sources.scratch import materialize, get_shared_folder
from counterweight.sources.tables import LABEL, REQUIRED_CSV_COLUMNS, TRANSACTIONS

log = logging.getLogger(__name__)

ROW_ID = "row_id"
CSV_LABEL = "Class"
# Column names of the external source in the raw table, in CSV files, and after numeric conversion.
_TEXT = TableLayout(
    ROW_ID,
    ("time_text", "v1_text", "v2_text", "v3_text", "v4_text", "v5_text", "amount_text"),
    "target_text",
)
_CSV = TableLayout(ROW_ID, ("Time", "V1", "V2", "V3", "V4", "V5", "Amount"), CSV_LABEL)
_NUMERIC = TableLayout(
    ROW_ID, ("time_sec", "v1", "v2", "v3", "v4", "v5", "amount"), LABEL
)


def _rename_columns(
    rows: DataFrame, old_names: tuple[str, ...], new_names: tuple[str, ...]
) -> DataFrame:
    return rows.withColumnsRenamed(dict(zip(old_names, new_names, strict=True)))


def _read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "raw_txns", spread=True)


def _rename_target_column(rows: DataFrame, target: str | None) -> DataFrame:
    if CSV_LABEL in rows.columns:
        return rows
    target = target or rows.columns[-1]
    return cleaning.require_columns(rows, [target]).withColumnRenamed(target, CSV_LABEL)


def import_source_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Convert the all-string source table to a numeric CSV copy, preserving every row, and return the copy.

    If the source has no ``Class`` column, ``target`` (default: the last column) is used as the label. ``target``
    accepts either the source or the CSV column name. A complete copy with the same target is reused if the source is
    unchanged or no longer exists. ``output_dir`` defaults to a deterministic path derived from the source path.
    """
    source_path = tables.table_path(data_dir, "raw_txns")
    default_dir = files.join_path(
        get_shared_folder(spark),
        f"imported-{hashlib.sha256(source_path.encode()).hexdigest()[:16]}",
    )
    out = OutputFolder.for_job(spark, "import_source_table", output_dir or default_dir)
    target = dict(zip(_CSV.features, _TEXT.features, strict=True)).get(target, target)
    cached_metadata = out.read_report("source") or {}
    expected_metadata = {
        "version": files.fingerprint(spark, source_path)
        or cached_metadata.get("version"),
        "target": target,
    }
    if (
        files.is_complete(spark, out.path("dataset"))
        and cached_metadata == expected_metadata
    ):
        log.info("Reusing the copy in %s", out.path("dataset"))
    else:
        try:
            df = _read_raw_transactions(spark, data_dir)
        except (PySparkException, Py4JJavaError) as error:
            raise FileNotFoundError(
                f"{source_path} cannot be read, and {out.root} has no complete copy of it."
            ) from error
        df = _rename_columns(
            _rename_target_column(
                _rename_columns(df, _CSV.features, _TEXT.features), target
            ),
            _TEXT.features,
            _CSV.features,
        )
        out.report("source", {})
        out.write_csv(
            "dataset",
            cleaning.make_numeric(df, TableLayout.of(df.columns, ROW_ID, CSV_LABEL)),
        )
        out.report("source", expected_metadata)
    header_df = cleaning.require_columns(
        csv_files.read_csv(spark, out.path("dataset")), REQUIRED_CSV_COLUMNS
    )
    column_types = dict.fromkeys(header_df.columns, "double") | {
        ROW_ID: "bigint",
        CSV_LABEL: "int",
    }
    schema = ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in column_types.items()
    )
    return _rename_columns(
        csv_files.read_csv(spark, out.path("dataset"), schema),
        _CSV.columns,
        _NUMERIC.columns,
    )


def load_clean_csv(
    spark: SparkSession,
    path: str,
    out: OutputFolder,
    multiline: bool = False,
    missing_marks: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Read a labelled CSV dataset, validate its required columns, clean it, and write the ``clean`` table.

    Rows with an empty value or a null marker from ``missing_marks`` are dropped. If there is no ``row_id`` column,
    IDs are generated that increase monotonically within each file.
    """
    raw_df = cleaning.require_columns(
        csv_files.read_csv(spark, path, multiline=multiline), REQUIRED_CSV_COLUMNS
    )
    row_id_col = (
        F.col(ROW_ID).cast("bigint")
        if ROW_ID in raw_df.columns
        else F.monotonically_increasing_id()
    )
    layout = TableLayout.of(raw_df.columns, ROW_ID, CSV_LABEL)
    clean_df = out.write_table(
        "clean",
        cleaning.preprocess(
            raw_df.withColumn(ROW_ID, row_id_col), layout, missing_marks
        ),
    )
    out.report(
        "row_counts", {"rows_read": raw_df.count(), "rows_kept": clean_df.count()}
    )
    return clean_df


def load_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    missing_marks: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Stage the raw source table as CSV files, then load and clean them with ``load_clean_csv``."""
    out = OutputFolder.for_job(spark, "load_clean", output_dir)
    raw_df = _rename_columns(
        _read_raw_transactions(spark, data_dir), _TEXT.columns, _CSV.columns
    )
    landing_path = csv_files.write_csv(raw_df, out.path("landed"), quote_all=True)
    clean_df = load_clean_csv(
        spark, landing_path, out, multiline=True, missing_marks=missing_marks
    )
    return _rename_columns(clean_df, _CSV.columns, _NUMERIC.columns)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse string columns as numbers, setting unparseable values to null and counting them per row."""
    numeric_columns = (*_NUMERIC.features, "target_value")
    parsed_df = cleaning.parse_numbers(
        _read_raw_transactions(spark, data_dir).select(*_TEXT.columns),
        _TEXT.data_columns,
    )
    numeric_df = _rename_columns(parsed_df, _TEXT.data_columns, numeric_columns)
    return numeric_df.withColumn(
        "unparsed_cells", F.expr(cleaning.count_missing(numeric_df, numeric_columns))
    )


def cleaning_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each raw row's cleaning outcome, quarantine dropped rows, and write invalid value counts per column."""
    out = OutputFolder.for_job(spark, "cleaning_audit", output_dir)
    audit_df = materialize(
        cleaning.audit_preprocessing(_read_raw_transactions(spark, data_dir), _TEXT)
    )
    out.write_tables(
        {
            "quarantine": lambda: audit_df.where("fate <> 'kept'").select(
                *_TEXT.columns, "fate"
            ),
            "bad_cells": lambda: cleaning.count_invalid_cells(
                reshape.melt(audit_df, [], _TEXT.data_columns, "string")
            ),
        }
    )
    return audit_df.select(
        ROW_ID, "fate", "duplicate_of", "missing_cells", "junk_cells"
    )


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop transactions with a null or NaN in any feature or the label."""
    df = tables.read_transactions(spark, data_dir).select(*TRANSACTIONS.columns)
    return cleaning.drop_missing(df, TRANSACTIONS.data_columns)


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions, keeping each group's first row and its size in ``copies``. NaN is treated as null."""
    df = cleaning.normalize_missing(tables.read_transactions(spark, data_dir))
    return cleaning.deduplicate(df, TRANSACTIONS, F.count("*").alias("copies"))


def split_by_class(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write non-fraud rows to ``majority`` and fraud rows to ``minority``; return the union of the written tables."""
    out = OutputFolder.for_job(spark, "split_by_class", output_dir)
    df = tables.read_transactions(spark, data_dir, spread=True).select(
        *TRANSACTIONS.columns
    )
    written_tables = out.write_tables(
        {
            "majority": lambda: df.where(F.col(LABEL) == MAJORITY_LABEL),
            "minority": lambda: df.where(F.col(LABEL) == MINORITY_LABEL),
        }
    )
    out.report(
        "class_sizes",
        balance.class_sizes(tables.read_transactions(spark, data_dir), LABEL),
    )
    return reshape.union_with_tag(written_tables, "subset").select(
        TRANSACTIONS.id, "subset", *TRANSACTIONS.data_columns
    )


def export_synthetic_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the supplied synthetic rows as CSV for downstream tools, and return the data read back from the files."""
    out = OutputFolder.for_job(spark, "export_synthetic_csv", output_dir)
    df = tables.read_table(spark, data_dir, "synth_txns", spread=True).select(
        "sample_id", *TRANSACTIONS.data_columns
    )
    path = out.write_csv("synthetic_samples", df)
    out.report("export", {"path": path})
    return csv_files.read_csv(spark, path, df.schema)
