"""Profile the transactions: class balance, distributions and correlations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterweight.functions.numbers import finite_or_null, is_finite
from counterweight.functions.sql import quote_identifier
from counterweight.layout import MAJORITY_LABEL, MINORITY_LABEL, TableLayout
from counterweight.operators import (
    balance,
    cleaning,
    density,
    metadata,
    profile,
    reshape,
)
from counterweight.operators.correlation import correlations
from counterweight.operators.lookups import join_null_safe
from counterweight.operators.quantiles import (
    QUARTILES,
    quartiles_of_many_groups,
    summarize_features,
)
from counterweight.session import get_parallelism
from counterweight.sources import tables
from counterweight.sources.outputs import OutputFolder
from counterweight.sources.scratch import materialize
from counterweight.sources.tables import (
    FEATURES,
    LABEL,
    PROFILE_FEATURES,
    REQUIRED_COLUMNS,
    TRANSACTIONS,
)

FEATURE_BINS = 50
AMOUNT_BINS = 100
PLOTTED_NON_FRAUDS = 5000


def dataset_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the uncleaned transactions: size, class percentages, missing values and duplicate rows."""
    return balance.dataset_info(tables.read_transactions(spark, data_dir), TRANSACTIONS)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per class and rank the classes by size."""
    return balance.class_distribution(tables.read_transactions(spark, data_dir), LABEL)


def imbalance_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned data's imbalance ratio and the number of synthetic fraud rows needed to balance it."""
    return balance.class_imbalance(
        cleaning.clean_rows(tables.read_transactions(spark, data_dir), TRANSACTIONS),
        LABEL,
    )


def finite_values(
    spark: SparkSession, data_dir: str, features: Sequence[str] = PROFILE_FEATURES
) -> DataFrame:
    """Unpivot the selected features to long format for plotting, keeping only finite values."""
    df = tables.read_labelled_transactions(spark, data_dir)
    values_df = reshape.melt_finite(
        df, ["txn_id", LABEL], reshape.shared_columns(features, df)
    )
    return values_df.selectExpr("txn_id", "feature", LABEL, "value AS feature_value")


def _read_values_by_class(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    df = tables.read_labelled_transactions(spark, data_dir, spread=True)
    return reshape.melt_finite(df, [LABEL], reshape.shared_columns(features, df))


def _read_finite_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = tables.read_labelled_transactions(spark, data_dir)
    return df.where(is_finite("amount")).selectExpr("txn_id", LABEL, "amount AS value")


def describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every data column, grouped by class."""
    return profile.describe(
        tables.read_labelled_transactions(spark, data_dir, spread=True),
        [LABEL],
        TRANSACTIONS.data_columns,
    )


def approx_describe_by_class(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0005
) -> DataFrame:
    """Approximate ``describe_by_class`` for the features, allowing quartiles a relative rank error of ``rank_error``.

    Only counts are shuffled, never raw values.
    """
    df = tables.read_labelled_transactions(spark, data_dir, spread=True)
    return summarize_features(df, [LABEL], FEATURES, rank_error).drop("std_value")


def describe_one_vs_rest(
    spark: SparkSession, data_dir: str, target: str = "outcome", minority: str = "fraud"
) -> DataFrame:
    """Compute exact summary statistics for disputes whose ``target`` column equals ``minority`` versus the rest."""
    features = ("prior_disputes", *tables.DISPUTE_NUMERIC_COLUMNS)
    disputes_df = cleaning.require_columns(
        tables.read_table(spark, data_dir, "disputes"), [target]
    )
    side_col = (
        F.when(F.col(quote_identifier(target)) == minority, "minority")
        .otherwise("rest")
        .alias("side")
    )
    return profile.describe(
        materialize(disputes_df.select("dispute_id", side_col, *features).distinct()),
        ["side"],
        features,
    )


def feature_histograms(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = PROFILE_FEATURES,
    bins: int = FEATURE_BINS,
) -> DataFrame:
    """Compute density histograms of the selected features, binning each class over its own range."""
    return profile.histogram(
        _read_values_by_class(spark, data_dir, features), [LABEL, "feature"], bins
    )


def approx_kde_by_class(
    spark: SparkSession, data_dir: str, features: Sequence[str] = PROFILE_FEATURES
) -> DataFrame:
    """Approximate per-class kernel density estimates of the selected features, within 0.5% at every point."""
    values_df = _read_values_by_class(spark, data_dir, features)
    return density.density_curves(
        values_df, [LABEL, "feature"], terms=density.SCREEN_PRECISION
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each data column's cardinality to distinguish categorical from continuous columns."""
    return metadata.estimate_cardinality(
        tables.read_transactions(spark, data_dir, spread=True),
        TRANSACTIONS.data_columns,
    )


def amount_histogram(
    spark: SparkSession, data_dir: str, bins: int = AMOUNT_BINS
) -> DataFrame:
    """Compute an equal-width histogram of amounts for each class."""
    return profile.histogram(_read_finite_amounts(spark, data_dir), [LABEL], bins).drop(
        "density"
    )


def amount_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of finite amounts for each class."""
    return profile.moments(_read_finite_amounts(spark, data_dir), [LABEL])


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics over all finite amounts for each class."""
    return profile.box_stats(_read_finite_amounts(spark, data_dir), [LABEL])


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose amount falls outside the IQR fences of their class."""
    return profile.outliers(
        _read_finite_amounts(spark, data_dir), [LABEL]
    ).withColumnRenamed("value", "amount")


def cap_majority(
    spark: SparkSession, data_dir: str, non_frauds: int = PLOTTED_NON_FRAUDS
) -> DataFrame:
    """Downsample amounts for plotting: keep all fraud rows and the first ``non_frauds`` non-fraud rows by ID."""
    amounts_df = _read_finite_amounts(spark, data_dir).withColumnRenamed(
        "value", "amount"
    )
    # Coalesce so the final merge handles one top-N list per coalesced partition instead of one per file.
    majority_df = amounts_df.where(F.col(LABEL) == MAJORITY_LABEL).coalesce(
        get_parallelism(spark)
    )
    return (
        majority_df.orderBy("txn_id")
        .limit(non_frauds)
        .unionByName(amounts_df.where(F.col(LABEL) == MINORITY_LABEL))
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations for all data columns, including the label."""
    return correlations(
        tables.read_transactions(spark, data_dir), TRANSACTIONS.data_columns
    )


def merchant_imbalance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class balance and amount quartiles per merchant from the cleaned transactions."""
    first_merchant = F.min_by("merchant_id", "txn_id").alias("merchant_id")
    clean_df = cleaning.clean_rows(
        tables.read_labelled_transactions(spark, data_dir), TRANSACTIONS, first_merchant
    )
    amounts_df = materialize(
        clean_df.selectExpr(
            "merchant_id", LABEL, f"{finite_or_null('amount')} AS value"
        )
    )
    mean_fraud_amount = F.expr(
        f"avg(IF({LABEL} = {MINORITY_LABEL}, value, NULL)) AS mean_fraud_amount"
    )
    imbalance_df = balance.class_imbalance(
        amounts_df, LABEL, ["merchant_id"], mean_fraud_amount
    )
    quartiles_df = quartiles_of_many_groups(
        amounts_df.where("value IS NOT NULL").drop(LABEL), ["merchant_id"]
    )
    return join_null_safe(
        imbalance_df, quartiles_df, ["merchant_id"], "left"
    ).selectExpr(
        "merchant_id",
        "majority_count AS non_frauds",
        "minority_count AS frauds",
        "ratio_floor",
        "rows_to_generate",
        *QUARTILES,
        "mean_fraud_amount",
    )


def write_profiles(
    rows: DataFrame,
    layout: TableLayout,
    out: OutputFolder,
    amount: str,
    plotted: Sequence[str],
) -> None:
    """Profile a materialized table and write the tables used by the exploratory charts.

    Class statistics are computed first so that histograms and box plots can reuse their ranges and quartiles.
    """
    label = layout.label
    plotted = reshape.shared_columns(plotted, rows)
    has_valid_label = (
        f"{quote_identifier(label)} IN ({MAJORITY_LABEL}, {MINORITY_LABEL})"
    )
    labelled_df = rows.where(has_valid_label)
    amounts_df = reshape.melt_finite(labelled_df, [label], [amount]).drop("feature")
    values_df = reshape.melt_finite(labelled_df, [label], plotted)

    class_counts_df = out.write_table(
        "class_distribution", balance.class_distribution(rows, label)
    )
    stats_df = out.write_tables(
        {
            "class_statistics": lambda: profile.describe(
                labelled_df,
                [label],
                layout.data_columns,
                class_counts_df.where(has_valid_label),
            ),
            "correlations": lambda: correlations(rows, layout.data_columns),
        }
    )["class_statistics"]

    # Charts of columns without precomputed statistics, such as the ID, compute their own.
    profiled_columns = set(layout.data_columns)
    amount_stats_df = (
        stats_df.where(F.col("feature") == amount).drop("feature")
        if amount in profiled_columns
        else None
    )
    feature_stats_df = stats_df if profiled_columns.issuperset(plotted) else None
    out.write_tables(
        {
            "amount_histogram": lambda: profile.histogram(
                amounts_df, [label], AMOUNT_BINS, amount_stats_df
            ).drop("density"),
            "amount_box_stats": lambda: profile.box_stats(
                amounts_df, [label], amount_stats_df
            ),
            "feature_histograms": lambda: profile.histogram(
                values_df, [label, "feature"], FEATURE_BINS, feature_stats_df
            ),
        }
    )


def dataset_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the transactions once, write the full profiling report, and return its summary metrics."""
    df = cleaning.require_columns(
        tables.read_transactions(spark, data_dir), REQUIRED_COLUMNS
    )
    layout = TRANSACTIONS.within(df.columns)
    clean_df = materialize(cleaning.clean_rows(df, layout))
    out = OutputFolder.for_job(spark, "dataset_overview", output_dir)
    write_profiles(clean_df, layout, out, "amount", PROFILE_FEATURES)
    amount_exprs = (
        f"{agg_func}(IF({LABEL} = {label}, {finite_or_null('amount')}, NULL)) AS {agg_func}_{class_name}_amount"
        for class_name, label in (
            ("fraud", MINORITY_LABEL),
            ("non_fraud", MAJORITY_LABEL),
        )
        for agg_func in ("mean", "max")
    )
    summary_df = clean_df.selectExpr(
        "count(*) AS total_samples",
        f"{len(layout.features)} AS total_features",
        f"count_if({LABEL} = {MINORITY_LABEL}) AS fraud_count",
        f"count_if({LABEL} = {MAJORITY_LABEL}) AS non_fraud_count",
        f"try_divide(100D * count_if({LABEL} = {MINORITY_LABEL}), count(*)) AS fraud_percentage",
        *amount_exprs,
    )
    return out.write_table("headline", summary_df)
