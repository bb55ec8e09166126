"""Structured Streaming jobs for data cleaning, monitoring and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterweight.layout import DEFAULT_SEED, MAJORITY_LABEL, MINORITY_LABEL
from counterweight.operators import (
    balance,
    cleaning,
    metadata,
    metrics,
    profile,
    quality,
    reshape,
)
from counterweight.operators.classifiers import Classifier
from counterweight.operators.forest import (
    DEFAULT_BINS,
    DEFAULT_TREES,
    FULL_DEPTH,
    ForestSettings,
)
from counterweight.operators.lookups import materialize_summary
from counterweight.operators.splitting import DEFAULT_TEST_SHARE
from counterweight.plans.common import usable_transactions
from counterweight.plans.experiments import Holdout
from counterweight.sources import tables
from counterweight.sources.outputs import OutputFolder
from counterweight.sources.tables import (
    DISPUTE_CATEGORICAL_COLUMNS,
    FEATURES,
    LABEL,
    REQUIRED_COLUMNS,
    TRANSACTIONS,
)
from counterweight.streaming import sinks
from counterweight.streaming.arrivals import (
    DEFAULT_BATCH_COUNT,
    MAX_BATCH_BYTES,
    read_table_stream,
)


def _read_transaction_stream(
    data_dir: str, out: OutputFolder, batches: int, max_batch_bytes: int
) -> DataFrame:
    return read_table_stream(
        data_dir, "card_txns", out, batches, max_batch_bytes, REQUIRED_COLUMNS
    )


def stream_clean_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Append deduplicated complete transactions to ``clean``, and those with missing values to ``quarantine``."""
    out = OutputFolder.for_job(spark, "stream_clean_ingest", output_dir)
    transactions_df = _read_transaction_stream(data_dir, out, batches, max_batch_bytes)
    missing_count_sql = cleaning.count_missing(
        transactions_df, TRANSACTIONS.data_columns
    )
    # Adding zero normalizes -0 to 0, so the result does not depend on which duplicate arrives first.
    complete_df = transactions_df.where(f"{missing_count_sql} = 0").selectExpr(
        *(f"{name} + 0D AS {name}" for name in FEATURES), LABEL
    )
    hashed_df = complete_df.selectExpr(
        "*", f"{cleaning.row_digest(complete_df, complete_df.columns)} AS digest"
    )
    streams = {
        "clean": hashed_df.dropDuplicates(["digest"]).drop("digest"),
        "quarantine": transactions_df.where(f"{missing_count_sql} > 0"),
    }
    state_settings = sinks.build_state_store_settings(
        spark, tables.table_path(data_dir, "card_txns"), state_partitions
    )
    return sinks.append(streams, out, state_settings)["clean"]


def stream_class_balance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Compute the class balance per event-time hour. There is no watermark, so late transactions always count."""
    out = OutputFolder.for_job(spark, "stream_class_balance", output_dir)
    transactions_df = (
        _read_transaction_stream(data_dir, out, batches, max_batch_bytes)
        .where(
            f"{LABEL} IN ({MAJORITY_LABEL}, {MINORITY_LABEL}) AND time_sec >= 0 AND time_sec < 1e12"
        )
        .withColumn("hour_no", F.expr("floor(time_sec / 3600)"))
    )
    hourly_balance_df = balance.class_imbalance(
        transactions_df, LABEL, ["hour_no"]
    ).selectExpr(
        "hour_no",
        "majority_count AS non_frauds",
        "minority_count AS frauds",
        "100D * minority_count / (minority_count + majority_count) AS fraud_pct",
        "ratio_floor",
        "target_count",
    )
    return sinks.upsert(hourly_balance_df, ["hour_no"], out, "hourly_balance")


def stream_feature_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Upsert the running count, mean, standard deviation and range per class and feature after each micro-batch."""
    out = OutputFolder.for_job(spark, "stream_feature_stats", output_dir)
    labelled_df = _read_transaction_stream(
        data_dir, out, batches, max_batch_bytes
    ).where(f"{LABEL} IN ({MAJORITY_LABEL}, {MINORITY_LABEL})")
    keys = [LABEL, "feature"]
    return sinks.upsert(
        profile.moments(reshape.melt_finite(labelled_df, [LABEL], FEATURES), keys),
        keys,
        out,
        "feature_stats",
    )


def stream_model_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Compute daily confusion counts and metrics per model. Duplicate scores are dropped however late they arrive."""
    out = OutputFolder.for_job(spark, "stream_model_metrics", output_dir)
    score_log_df = read_table_stream(
        data_dir, "score_log", out, batches, max_batch_bytes
    )
    valid_scores_df = tables.filter_valid_scores(
        score_log_df, "to_date(scored_at) AS score_day"
    )
    keys = ["model_id", "score_day"]
    daily_metrics_df = metrics.with_threshold_metrics(
        metrics.confusion_counts(valid_scores_df, keys)
    )
    state_settings = sinks.build_state_store_settings(
        spark, tables.table_path(data_dir, "score_log"), state_partitions
    )
    return sinks.upsert(daily_metrics_df, keys, out, "daily_metrics", state_settings)


def stream_sample_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Score each producer's cumulative category distributions against real fraud disputes after each micro-batch."""
    out = OutputFolder.for_job(spark, "stream_sample_quality", output_dir)
    real_counts_df = materialize_summary(
        metadata.category_counts(
            tables.read_fraud_disputes(spark, data_dir), DISPUTE_CATEGORICAL_COLUMNS
        )
    )
    synthetic_df = read_table_stream(
        data_dir, "synth_disputes", out, batches, max_batch_bytes
    )

    def compute_quality_scores(synthetic_counts_df: DataFrame) -> DataFrame:
        return (
            quality.share_overlap(real_counts_df, synthetic_counts_df, ["producer"])
            .where("n_synthetic > 0")
            .drop("n_real")
        )

    return sinks.publish_snapshot(
        metadata.category_counts(
            synthetic_df, DISPUTE_CATEGORICAL_COLUMNS, ["producer"]
        ),
        compute_quality_scores,
        out,
        "quality",
    )


def stream_forest_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    trees: int = DEFAULT_TREES,
    seed: int = DEFAULT_SEED,
    max_depth: int = FULL_DEPTH,
    max_bins: int = DEFAULT_BINS,
    test_share: float = DEFAULT_TEST_SHARE,
) -> DataFrame:
    """Append a fraud probability for each incoming transaction to the ``scores`` table.

    The forest is trained and saved on the first run; later runs load it. ``is_test`` flags rows that were eligible
    for training but held out, so they can be used for unbiased evaluation.
    """
    out = OutputFolder.for_job(spark, "stream_forest_scoring", output_dir)
    try:
        forest = Classifier.load(spark, out.path("forest"))
    except FileNotFoundError:
        holdout = Holdout.draw(
            usable_transactions(spark, data_dir), TRANSACTIONS, test_share, seed
        )
        out.write_table(
            "test_rows", holdout.test.selectExpr("txn_id", "true AS is_test")
        )
        forest = holdout.fit(
            holdout.train,
            holdout.forest(ForestSettings(trees, seed, max_depth, max_bins)),
        )
        forest.save(spark, out.path("forest"))
    scored_stream_df = forest.score(
        _read_transaction_stream(data_dir, out, batches, max_batch_bytes), ["txn_id"]
    ).selectExpr("txn_id", "score IS NOT NULL AS is_scored", "score", "prediction")
    scores_df = sinks.append({"scores": scored_stream_df}, out)["scores"]
    return scores_df.join(out.read_table("test_rows"), "txn_id", "left").fillna(
        {"is_test": False}
    )
