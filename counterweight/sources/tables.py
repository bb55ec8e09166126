"""Readers for the card-fraud dataset's Parquet tables and for views shared across jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterweight.layout import MAJORITY_LABEL, MINORITY_LABEL, TableLayout
from counterweight.sources import files

LABEL = "class_label"
FEATURES = ("time_sec", *(f"v{number}" for number in range(1, 29)), "amount")
TRANSACTIONS = TableLayout(id="txn_id", features=FEATURES, label=LABEL)
REQUIRED_COLUMNS = ("time_sec", "amount", LABEL)
REQUIRED_CSV_COLUMNS = ("Time", "Amount", "Class")

# Default features for comparing classes, and for comparing real and synthetic rows.
PROFILE_FEATURES = ("amount", "time_sec", "v1", "v2", "v3", "v4", "v5")
COMPARISON_FEATURES = ("amount", "v1", "v2", "v3", "v4", "v5")

DISPUTE_CATEGORICAL_COLUMNS = (
    "channel",
    "card_tier",
    "reason_code",
    "is_abroad",
    "prior_disputes",
)
DISPUTE_NUMERIC_COLUMNS = ("account_days", "claimed_amount", "credit_limit")

_ROW_GROUP_BYTES = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    return files.join_path(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder.

    Set ``spread`` for jobs with expensive per-row processing. The table is then repartitioned across all cores, but
    only if it has too few row groups to keep them busy.
    """
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        spread
        and max(
            len(df.inputFiles()), files.size_in_bytes(spark, path) / _ROW_GROUP_BYTES
        )
        < num_cores / 2
    ):
        return df.repartition(num_cores, df.columns[0])
    return df


def read_transactions(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return read_table(spark, data_dir, "card_txns", spread)


def read_labelled_transactions(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the raw transactions labelled as fraud or non-fraud."""
    return read_transactions(spark, data_dir, spread).where(
        f"{LABEL} IN ({MAJORITY_LABEL}, {MINORITY_LABEL})"
    )


def read_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw transactions labelled as fraud."""
    return read_transactions(spark, data_dir).where(f"{LABEL} = {MINORITY_LABEL}")


def read_synthetic_frauds(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read synthetic transactions from external producers. All represent fraud, so their labels are overwritten."""
    return read_table(spark, data_dir, "synth_txns", spread).withColumn(
        LABEL, F.lit(MINORITY_LABEL)
    )


def read_fraud_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ID and feature columns of disputes resolved as fraud, deduplicating redelivered rows."""
    fraud_df = read_table(spark, data_dir, "disputes").where("outcome = 'fraud'")
    return fraud_df.select(
        "dispute_id", *DISPUTE_CATEGORICAL_COLUMNS, *DISPUTE_NUMERIC_COLUMNS
    ).distinct()


def filter_valid_scores(score_log: DataFrame, *extra_columns: str) -> DataFrame:
    """Return distinct rows with a binary ``label`` and a score in [0, 1]. Accepts a batch or streaming DataFrame."""
    valid_df = score_log.where(
        f"{LABEL} IN ({MAJORITY_LABEL}, {MINORITY_LABEL}) AND nanvl(score, -1D) BETWEEN 0 AND 1"
    )
    return valid_df.selectExpr(
        "model_id", "txn_id", f"{LABEL} AS label", "score", *extra_columns
    ).distinct()


def read_logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(read_table(spark, data_dir, "score_log"))
