"""Column profiling jobs for data synthesis: semantic types, constraints, categories and Gaussian modes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from counterweight.operators import constraints, metadata, reshape
from counterweight.sources import tables
from counterweight.sources.outputs import OutputFolder
from counterweight.sources.scratch import materialize
from counterweight.sources.tables import FEATURES, TRANSACTIONS
from counterweight.synthesis import modes


def detect_metadata(
    spark: SparkSession, data_dir: str, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Infer the semantic type of each fraud dispute column. Types in ``overrides`` take precedence."""
    disputes_df = (
        tables.read_table(spark, data_dir, "disputes")
        .where("outcome = 'fraud'")
        .distinct()
    )
    return metadata.detect_metadata(disputes_df, overrides).drop("row_count")


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative frequency and log-frequency sampling weight of each category in the fraud disputes."""
    return metadata.category_frequencies(
        tables.read_fraud_disputes(spark, data_dir), tables.DISPUTE_CATEGORICAL_COLUMNS
    )


def column_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, decimal places and missing rate of each feature in the fraud transactions."""
    return constraints.column_constraints(tables.read_frauds(spark, data_dir), FEATURES)


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip and round the supplied synthetic rows to the constraints of the real fraud data and label them as fraud."""
    synthetic_df = tables.read_synthetic_frauds(spark, data_dir).select(
        "sample_id", *TRANSACTIONS.data_columns
    )
    return constraints.enforce_constraints(
        synthetic_df, column_constraints(spark, data_dir)
    )


def _fraud_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finite feature values of fraud transactions in long format.

    The fraud rows are materialized first to avoid rescanning all transactions on every pass.
    """
    frauds_df = materialize(
        tables.read_frauds(spark, data_dir).select("txn_id", *FEATURES)
    )
    return reshape.melt_finite(frauds_df, ["txn_id"], FEATURES)


def fit_column_modes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_iterations: int = modes.MAX_ITERATIONS,
) -> DataFrame:
    """Fit Gaussian modes to each fraud feature and report whether each fit converged or hit the iteration limit."""
    output = OutputFolder.for_job(spark, "fit_column_modes", output_dir)
    modes_df = output.write_table(
        "modes", modes.fit_column_modes(_fraud_values(spark, data_dir), max_iterations)
    )
    convergence_by_feature = {
        row.feature: {
            "iterations": row.iterations,
            "stopped_by": "convergence" if row.converged else "iteration limit",
        }
        for row in modes_df.where("mode_no = 1").collect()
    }
    output.report("convergence", convergence_by_feature)
    return modes_df.drop("iterations", "converged")


def mode_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each finite fraud value as a mode of its feature and an offset within that mode, then decode it."""
    values_df = _fraud_values(spark, data_dir)
    return modes.decode_by_mode(
        modes.normalize_by_mode(values_df, modes.fit_column_modes(values_df))
    ).drop("value")
