"""Prepare training data: splitting, scaling, class weighting, oversampling and shuffling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterweight.functions.numbers import all_finite
from counterweight.layout import DEFAULT_SEED, MINORITY_LABEL
from counterweight.operators import (
    balance,
    cleaning,
    neighbors,
    ordering,
    reshape,
    splitting,
)
from counterweight.operators.scaling import Scaler
from counterweight.operators.smote import smote
from counterweight.operators.splitting import DEFAULT_TEST_SHARE
from counterweight.plans.common import by_origin, usable_transactions
from counterweight.sources import tables
from counterweight.sources.outputs import OutputFolder
from counterweight.sources.scratch import materialize
from counterweight.sources.tables import FEATURES, LABEL, TRANSACTIONS


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the labelled transactions to stratified ``train`` and ``test`` tables, and return each row's ``subset``."""
    df = tables.read_transactions(spark, data_dir, spread=True).select(
        *TRANSACTIONS.columns
    )
    split_df = splitting.stratified_split(df, TRANSACTIONS, test_share, seed)
    written_tables = OutputFolder.for_job(
        spark, "stratified_split", output_dir
    ).write_tables(
        {
            "train": lambda: split_df.where("subset = 'train'").drop("subset"),
            "test": lambda: split_df.where("subset = 'test'").drop("subset"),
        }
    )
    return reshape.union_with_tag(written_tables, "subset").select(
        "txn_id", LABEL, "subset"
    )


def split_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the cleaned transactions, write the train/test assignments, and return each subset's fraud rate."""
    labels_df = materialize(
        cleaning.clean_rows(
            tables.read_transactions(spark, data_dir), TRANSACTIONS
        ).select("txn_id", LABEL)
    )
    out = OutputFolder.for_job(spark, "split_summary", output_dir)
    split_df = out.write_table(
        "subsets", splitting.stratified_split(labels_df, TRANSACTIONS, test_share, seed)
    )
    return splitting.split_summary(split_df, LABEL)


def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a scaler on real rows, save it to ``scaler.json`` for reuse, and standardise real and synthetic rows."""
    scaler = Scaler.fit(
        tables.read_transactions(spark, data_dir, spread=True), FEATURES
    )
    scaler.save(
        spark,
        OutputFolder.for_job(spark, "standard_scale", output_dir).path("scaler.json"),
    )
    combined_df = by_origin(
        {
            "real": tables.read_transactions(spark, data_dir),
            "synthetic": tables.read_synthetic_frauds(spark, data_dir),
        }
    )
    return scaler.transform(combined_df.select("origin", "row_id", *FEATURES))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights with and without the supplied synthetic fraud rows."""
    original_df = tables.read_labelled_transactions(spark, data_dir).select(LABEL)
    augmented_df = original_df.unionByName(
        tables.read_synthetic_frauds(spark, data_dir).select(LABEL)
    )
    combined_df = reshape.union_with_tag(
        {"original": original_df, "augmented": augmented_df}, "training_set"
    )
    return balance.class_weights(combined_df, LABEL, ["training_set"])


def class_balance_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned data's class counts and ratio before and after adding the supplied synthetic fraud rows."""
    clean_df = cleaning.clean_rows(
        tables.read_transactions(spark, data_dir), TRANSACTIONS
    )
    return balance.balance_before_after(
        clean_df, tables.read_synthetic_frauds(spark, data_dir), LABEL
    )


def _load_frauds_and_fit_scaler(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Scaler]:
    trainable_df = cleaning.filter_trainable_rows(
        tables.read_transactions(spark, data_dir), TRANSACTIONS
    )
    return trainable_df.where(F.col(LABEL) == MINORITY_LABEL), Scaler.fit(
        trainable_df, FEATURES
    )


def minority_knn(
    spark: SparkSession, data_dir: str, k: int = neighbors.NEIGHBORS
) -> DataFrame:
    """Find exact k-nearest neighbours among trainable fraud rows, standardising features over all trainable rows."""
    fraud_df, scaler = _load_frauds_and_fit_scaler(spark, data_dir)
    return neighbors.nearest_neighbors(fraud_df, TRANSACTIONS, scaler, k)


def approx_minority_knn(
    spark: SparkSession,
    data_dir: str,
    k: int = neighbors.NEIGHBORS,
    recall: float = 0.95,
) -> DataFrame:
    """Approximate ``minority_knn``, limiting the search to what is needed to reach the target ``recall``."""
    fraud_df, scaler = _load_frauds_and_fit_scaler(spark, data_dir)
    return neighbors.approximate_neighbors(fraud_df, TRANSACTIONS, scaler, k, recall)


def smote_oversample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    search: str = "exact",
) -> DataFrame:
    """Balance the trainable transactions by oversampling fraud with SMOTE, tagging each row with its origin."""
    trainable_df = usable_transactions(spark, data_dir)
    smote_df = smote(
        trainable_df,
        TRANSACTIONS,
        Scaler.fit(trainable_df, FEATURES),
        seed=seed,
        search=search,
    )
    balanced_df = by_origin({"smote": smote_df, "real": trainable_df})
    sizes_before = balance.class_sizes(trainable_df, LABEL)
    class_sizes = {
        "before": sizes_before,
        "after": balance.class_sizes(smote_df, LABEL, added_to=sizes_before),
    }
    OutputFolder.for_job(spark, "smote_oversample", output_dir).report(
        "class_sizes", class_sizes
    )
    return balanced_df


def merge_and_shuffle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Union real and supplied synthetic rows, shuffle them deterministically, and export them as CSV in that order."""
    key_columns = ["origin", "row_id"]
    combined_df = by_origin(
        {
            "real": tables.read_transactions(spark, data_dir),
            "synthetic": tables.read_synthetic_frauds(spark, data_dir),
        }
    )
    merged_df = combined_df.select(*key_columns, *TRANSACTIONS.data_columns)
    out = OutputFolder.for_job(spark, "merge_and_shuffle", output_dir)
    out.write_csv(
        "balanced_dataset",
        ordering.shuffle(merged_df, key_columns, seed).drop(*key_columns),
    )
    out.report("class_sizes", balance.class_sizes(merged_df, LABEL))
    indexed_df = ordering.with_shuffled_positions(
        merged_df, key_columns, "shuffle_pos", seed
    )
    return indexed_df.select(*key_columns, "shuffle_pos", *TRANSACTIONS.data_columns)


def augment_train(
    spark: SparkSession,
    data_dir: str,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build scaled model input without data leakage.

    Synthetic fraud rows are added only to the training set, and the scaler is fitted only on real training rows.
    """
    split_df = splitting.stratified_split(
        usable_transactions(spark, data_dir), TRANSACTIONS, test_share, seed
    )
    synthetic_df = (
        tables.read_synthetic_frauds(spark, data_dir)
        .where(all_finite(FEATURES))
        .withColumn("subset", F.lit("train"))
    )
    combined_df = by_origin({"real": split_df, "synthetic": synthetic_df}).select(
        "origin", "row_id", "subset", *TRANSACTIONS.data_columns
    )
    return Scaler.fit(split_df.where("subset = 'train'"), FEATURES).transform(
        combined_df, assume_finite=True
    )
