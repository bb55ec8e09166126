"""Evaluate binary classifiers from a DataFrame of group keys, ``label`` (0 or 1) and ``score``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterweight.functions.numbers import format_fraction, ratio_or_zero
from counterweight.functions.sql import quote_identifier, quote_identifiers
from counterweight.operators.ordering import with_range_slices

THRESHOLD = 0.5
PREDICTION = f"CAST(score > {THRESHOLD}D AS INT)"

# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_OUTCOMES = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
# Maps each threshold metric to its (numerator, denominator) SQL expressions over those cells.
METRIC_FRACTIONS = {
    "accuracy": ("tp + tn", "tn + fp + fn + tp"),
    "precision_score": ("tp", "tp + fp"),
    "recall_score": ("tp", "tp + fn"),
    "f1_score": ("2 * tp", "2 * tp + fp + fn"),
}
METRICS = (*METRIC_FRACTIONS, "roc_auc")
_AUC_FRACTION = ("pair_points", "2 * CAST(tp + fn AS DECIMAL(15, 0)) * (tn + fp)")
_LONG_FORMAT_NAMES = dict(
    zip(
        ("accuracy", "precision", "recall", "f1_score", "roc_auc"), METRICS, strict=True
    )
)


def confusion_counts(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group. Supports batch and streaming DataFrames."""
    return scores_df.groupBy(*quote_identifiers(keys)).agg(
        *(
            F.expr(
                f"count_if(label = {actual} AND {PREDICTION} = {predicted}) AS {outcome}"
            )
            for outcome, (actual, predicted) in CONFUSION_OUTCOMES.items()
        )
    )


def with_threshold_metrics(counts_df: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to confusion counts. A zero denominator gives 0."""
    return counts_df.selectExpr(
        "*",
        *(
            f"{ratio_or_zero(*fraction)} AS {name}"
            for name, fraction in METRIC_FRACTIONS.items()
        ),
    )


def count_labels_by_score(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and score, so that ties are aggregated before sorting."""
    return scores_df.groupBy(*quote_identifiers(keys), "score").agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    )


def evaluate(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group with ``n``, the confusion counts and the five ``METRICS``.

    ROC AUC is exact. Each positive-negative pair contributes 2 to ``pair_points`` if ranked correctly and 1 if
    tied. Contributions are summed within range partitions of the score and then across partitions, so that a
    large group is distributed over many tasks. AUC is null for a group with only one class.
    """
    group_cols = quote_identifiers(keys)
    cumulative_window = Window.partitionBy(*group_cols, "slice").orderBy("score")
    slice_totals_df = (
        with_range_slices(count_labels_by_score(scores_df, keys), keys, F.col("score"))
        .withColumn(
            "points_each",
            2 * F.sum("negatives").over(cumulative_window) - F.col("negatives"),
        )
        .groupBy(*group_cols, "slice")
        .agg(
            F.expr(
                "sum(CAST(positives AS DECIMAL(15, 0)) * points_each) AS pair_points"
            ),
            *(
                F.expr(
                    f"sum(IF({PREDICTION} = {predicted}, {'positives' if actual else 'negatives'}, 0)) AS {outcome}"
                )
                for outcome, (actual, predicted) in CONFUSION_OUTCOMES.items()
            ),
        )
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = (
        slice_totals_df.withColumn(
            "outranked",
            F.coalesce(F.expr("sum(tn + fp)").over(preceding_window), F.lit(0)),
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(tn + fp + fn + tp) AS n"),
            *(F.sum(outcome).alias(outcome) for outcome in CONFUSION_OUTCOMES),
            F.expr(
                "sum(pair_points + CAST(2 * (fn + tp) AS DECIMAL(15, 0)) * outranked) AS pair_points"
            ),
        )
    )
    numerator, denominator = (f"CAST({part} AS DOUBLE)" for part in _AUC_FRACTION)
    return with_threshold_metrics(totals_df).selectExpr(
        "*", f"try_divide({numerator}, {denominator}) AS roc_auc"
    )


def confusion_matrix(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into four rows per group with ``actual``, ``predicted`` and ``n``."""
    stack_args = ", ".join(
        f"{actual}, {predicted}, {outcome}"
        for outcome, (actual, predicted) in CONFUSION_OUTCOMES.items()
    )
    return counts_df.selectExpr(
        *quote_identifiers(keys), f"stack(4, {stack_args}) AS (actual, predicted, n)"
    )


def classification_report(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return precision, recall, F1 and support per observed class, plus macro and weighted averages and accuracy."""
    group_cols = quote_identifiers(keys)
    metric_cols = ("precision_score", "recall_score", "f1_score")
    # Treating class 0 as the positive class swaps tp with tn and fp with fn.
    class_counts_df = counts_df.selectExpr(
        *group_cols,
        "stack(2, '0', tp, fn, fp, tn, '1', tn, fp, fn, tp) AS (entry, tn, fp, fn, tp)",
    )
    class_metrics_df = with_threshold_metrics(class_counts_df.where("tp + fp + fn > 0"))
    weights_expr = "stack(4, entry, 1L, 'macro avg', 1L, 'weighted avg', tp + fn, 'accuracy', 0L) AS (entry, weight)"
    report_df = (
        class_metrics_df.selectExpr(
            *group_cols, "accuracy", *metric_cols, "tp + fn AS support", weights_expr
        )
        .groupBy(*group_cols, "entry")
        .agg(
            *(
                F.expr(f"try_divide(sum(weight * {name}), sum(weight)) AS {name}")
                for name in metric_cols
            ),
            F.sum("support").alias("support"),
            F.max("accuracy").alias("accuracy"),
        )
    )
    return report_df.withColumn(
        "f1_score", F.expr("IF(entry = 'accuracy', accuracy, f1_score)")
    ).drop("accuracy")


def comparison_table(metrics_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Format the five metrics from ``evaluate`` as strings with four decimals, rounded from their exact fractions."""
    fractions = {
        name: (numerator, f"greatest({denominator}, 1)")
        for name, (numerator, denominator) in METRIC_FRACTIONS.items()
    }
    fractions["roc_auc"] = _AUC_FRACTION
    return metrics_df.selectExpr(
        *quote_identifiers(keys),
        *(f"{format_fraction(*fractions[name])} AS {name}" for name in METRICS),
    )


def metrics_long(metrics_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the five metrics from ``evaluate`` into ``metric`` and ``metric_value`` columns."""
    stack_args = ", ".join(
        f"'{metric}', {column}" for metric, column in _LONG_FORMAT_NAMES.items()
    )
    return metrics_df.selectExpr(
        *quote_identifiers(keys),
        f"stack({len(METRICS)}, {stack_args}) AS (metric, metric_value)",
    )


def best_models(
    metrics_df: DataFrame, keys: Sequence[str], partition_keys: Sequence[str] = ()
) -> DataFrame:
    """Select the best group from ``evaluate`` for each of recall, F1 and ROC AUC.

    Groups are ranked separately for each value of ``partition_keys``. Ties are broken by the lowest ``keys[0]``.
    """
    metric_filter = (
        "metric IN ('recall', 'f1_score', 'roc_auc') AND metric_value IS NOT NULL"
    )
    candidates_df = metrics_long(metrics_df, [*partition_keys, *keys]).where(
        metric_filter
    )
    best_expr = f"min_by(struct({', '.join(quote_identifiers(keys))}, metric_value), struct(-metric_value, {quote_identifier(keys[0])}))"
    group_cols = [*quote_identifiers(partition_keys), "metric"]
    return (
        candidates_df.groupBy(group_cols)
        .agg(F.expr(f"{best_expr} AS winner"))
        .select(*group_cols, "winner.*")
    )


def compare_to_baselines(
    challengers_df: DataFrame, baselines_df: DataFrame, model_col: str, item_col: str
) -> DataFrame:
    """Compute recall and F1 for each challenger-baseline pair over the items that both have scored.

    Both inputs must be unique on ``model_col`` and ``item_col``, so the join yields one row per model pair and item.
    """
    outcome_exprs = ("label", f"{PREDICTION} AS prediction")
    challenger_outcomes_df = challengers_df.selectExpr(
        quote_identifier(item_col),
        quote_identifier(model_col),
        f"struct({', '.join(outcome_exprs)}) AS own",
    )
    baseline_outcomes_df = baselines_df.selectExpr(
        quote_identifier(item_col),
        f"{quote_identifier(model_col)} AS baseline_id",
        f"struct({', '.join(outcome_exprs)}) AS other",
    )

    def recall_sql(struct_col: str) -> str:
        return ratio_or_zero(
            f"sum({struct_col}.label * {struct_col}.prediction)",
            f"sum({struct_col}.label)",
        )

    def f1_sql(struct_col: str) -> str:
        return ratio_or_zero(
            f"2 * sum({struct_col}.label * {struct_col}.prediction)",
            f"sum({struct_col}.label + {struct_col}.prediction)",
        )

    return (
        challenger_outcomes_df.join(baseline_outcomes_df, item_col)
        .groupBy(quote_identifier(model_col), "baseline_id")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"{recall_sql('own')} AS recall_score"),
            F.expr(f"{recall_sql('other')} AS baseline_recall"),
            F.expr(f"{f1_sql('own')} AS f1_score"),
            F.expr(f"{f1_sql('other')} AS baseline_f1"),
        )
    )
