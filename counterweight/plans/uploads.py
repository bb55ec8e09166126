"""Validate, clean, profile and rebalance user-uploaded CSV files."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from counterweight.functions.numbers import is_finite
from counterweight.functions.sql import quote_identifier
from counterweight.functions.text import ALL_NULL_MARKERS
from counterweight.layout import DEFAULT_SEED
from counterweight.operators import balance, profile, uploads
from counterweight.operators.correlation import correlations
from counterweight.operators.lookups import join_summary, materialize_summary
from counterweight.operators.ordering import shuffle
from counterweight.operators.quantiles import STATISTICS, summarize
from counterweight.operators.reshape import union_with_tag
from counterweight.plans.profiles import AMOUNT_BINS, FEATURE_BINS
from counterweight.plans.upload_steps import (
    HAS_FINITE_FEATURES,
    UPLOADS_PER_WAVE,
    labelled_lines,
    synthesize,
    upload_headers,
    upload_lines,
)
from counterweight.session import run_concurrently
from counterweight.sources.outputs import OutputFolder
from counterweight.sources.scratch import materialize, materialized
from counterweight.sources.tables import REQUIRED_CSV_COLUMNS
from counterweight.synthesis.synthesizer import (
    DEFAULT_TRAINING_PASSES,
    MIN_TRAINING_ROWS,
)

PLOTTED_COLUMNS = ("Amount", "Time", "V1", "V2", "V3", "V4", "V5")
_ROWS_PER_FILE = 500_000


def validate_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each upload for the required columns and count its well-formed and malformed lines.

    Also writes a ``messages`` table with a user-facing error message for each invalid upload.
    """
    headers = upload_headers(spark, data_dir)
    out = OutputFolder.for_job(spark, "validate_uploads", output_dir)
    out.write_table(
        "messages",
        headers.where("NOT is_valid").select("upload_id", "file_name", "message"),
    )
    line_counts = (
        uploads.read_lines(upload_lines(spark, data_dir), headers)
        .groupBy("upload_id")
        .agg(
            F.expr("count_if(is_well_formed) AS good_lines"),
            F.expr("count_if(NOT is_well_formed) AS malformed_lines"),
        )
    )
    validation_results = headers.select(
        "upload_id", "is_valid", "first_absent", "column_names"
    )
    return validation_results.join(line_counts, "upload_id", "left").fillna(
        0, ["good_lines", "malformed_lines"]
    )


def infer_upload_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each upload from all of its values, without sampling."""
    return uploads.infer_schemas(
        upload_lines(spark, data_dir), upload_headers(spark, data_dir)
    )


def select_upload_features(
    spark: SparkSession, data_dir: str, features: Sequence[str] = PLOTTED_COLUMNS
) -> DataFrame:
    """Select ``features`` from each line in the requested order, skipping any that are missing from its upload."""
    return uploads.select_features(
        upload_lines(spark, data_dir), upload_headers(spark, data_dir), features
    )


def load_clean_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the uploads that have the required columns and write them as numeric rows, partitioned by upload.

    Rejected uploads, malformed lines and each upload's column names are written to separate tables.
    """
    headers = upload_headers(spark, data_dir)
    valid_headers = headers.where("is_valid")
    position_exprs = (
        f"{uploads.position_of(repr(name))} AS {name.lower()}_at"
        for name in REQUIRED_CSV_COLUMNS
    )
    lines = uploads.read_lines(
        upload_lines(spark, data_dir), valid_headers, *position_exprs
    )
    clean_df = uploads.clean_lines(
        lines, "time_at", "amount_at", "class_at"
    ).selectExpr(
        "line_id",
        "upload_id",
        f"{uploads.number_at('time_at')} AS time_sec",
        f"{uploads.number_at('amount_at')} AS amount",
        f"{uploads.label_at('class_at')} AS class_label",
        f"{uploads.numbers_except('class_at')} AS features",
    )
    out = OutputFolder.for_job(spark, "load_clean_uploads", output_dir)
    out.write_tables(
        {
            "rejected": lambda: headers.where("NOT is_valid").select(
                "upload_id", "file_name", "first_absent", "message"
            ),
            "malformed_lines": lambda: lines.where("NOT is_well_formed").select(
                "line_id", "upload_id", "line_text"
            ),
            "column_names": lambda: valid_headers.select("upload_id", "column_names"),
        }
    )
    return out.write_table("clean", clean_df, partition_by="upload_id")


def profile_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    missing_marks: Sequence[str] = ALL_NULL_MARKERS,
) -> DataFrame:
    """Compute exact column statistics for each upload, split into its minority class and all other rows.

    Also writes the source tables for the exploratory charts, each covering all uploads. The ``skipped`` table lists
    uploads whose target column is missing.
    """
    headers = upload_headers(spark, data_dir)
    usable_headers = materialize_summary(headers.where("target_at > 0"))
    labelled_df = labelled_lines(
        upload_lines(spark, data_dir), usable_headers, missing_marks
    )
    rows = materialize(
        join_summary(
            labelled_df, usable_headers.select("upload_id", "target_at"), ["upload_id"]
        ).selectExpr(
            *("upload_id", "label", "IF(is_minority, 'minority', 'rest') AS side"),
            "array_insert(features, target_at, double(label)) AS numbers",
        )
    )
    explode_sql = (
        "inline(transform({}, (item, at) -> struct(at + 1, item))) AS (column_pos, {})"
    )
    columns = usable_headers.selectExpr(
        "upload_id", explode_sql.format("column_names", "column_name")
    )
    values = rows.selectExpr(
        "upload_id", "side", explode_sql.format("numbers", "value")
    ).where(is_finite("value"))
    by_name = columns.where(F.col("column_name").isin(*PLOTTED_COLUMNS)).groupBy(
        "upload_id", "column_name"
    )
    plot_df = join_summary(
        values,
        by_name.agg(F.min("column_pos").alias("column_pos")),
        ["upload_id", "column_pos"],
    )
    amounts = plot_df.where("column_name = 'Amount'")
    keys = ["upload_id", "side"]
    label_counts = materialize_summary(
        balance.class_counts(rows, "label", ["upload_id"])
    )

    def build_statistics() -> DataFrame:
        all_columns = rows.select(keys).distinct().join(columns, "upload_id")
        stats_df = all_columns.join(
            summarize(values, [*keys, "column_pos"]), [*keys, "column_pos"], "left"
        )
        return stats_df.select(*keys, "column_pos", "column_name", *STATISTICS).fillna(
            {"n": 0}
        )

    def build_overview() -> DataFrame:
        groups = usable_headers.join(label_counts, "upload_id", "left").groupBy(
            "upload_id"
        )
        return groups.agg(
            F.expr("coalesce(sum(n), 0) AS clean_rows"),
            F.expr("max(size(column_names)) - 1 AS features"),
        )

    table_builders = {
        "statistics": build_statistics,
        "overview": build_overview,
        "skipped": lambda: headers.where("target_at = 0").selectExpr(
            "upload_id",
            "file_name",
            "format_string('The target column %s is absent.', target_column) AS reason",
        ),
        "class_distribution": lambda: label_counts.selectExpr(
            "*", "n / sum(n) OVER (PARTITION BY upload_id) AS share"
        ),
        "amount_histograms": lambda: profile.histogram(amounts, keys, AMOUNT_BINS).drop(
            "density"
        ),
        "amount_box_stats": lambda: profile.box_stats(
            amounts.select(*keys, "value"), keys
        ),
        "feature_histograms": lambda: profile.histogram(
            plot_df, [*keys, "column_name"], FEATURE_BINS
        ),
        "correlations": lambda: _column_correlations(rows, columns),
    }
    return OutputFolder.for_job(spark, "profile_uploads", output_dir).write_tables(
        table_builders
    )["statistics"]


def _column_correlations(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Compute pairwise correlations per upload. Uploads with similar column counts are null-padded and share a pass."""
    bucketed_df = rows.selectExpr(
        "*", "int(pow(2, ceil(log2(greatest(size(numbers), 8))))) AS width"
    )

    def compute_bucket_correlations(width: int) -> DataFrame:
        value_columns = (
            F.get("numbers", position).alias(str(position + 1))
            for position in range(width)
        )
        wide_df = bucketed_df.where(F.col("width") == width).select(
            "upload_id", *value_columns
        )
        return correlations(wide_df, wide_df.columns[1:], ["upload_id"])

    widths = [
        width for (width,) in bucketed_df.select("width").distinct().collect()
    ] or [2]
    pairs = reduce(DataFrame.unionByName, map(compute_bucket_correlations, widths))
    pairs = pairs.selectExpr(
        "upload_id", "int(col_a) AS pos_a", "int(col_b) AS pos_b", "n", "pearson_r"
    )
    for suffix in "ba":
        pairs = pairs.join(
            columns.toDF("upload_id", f"pos_{suffix}", f"col_{suffix}"),
            ["upload_id", f"pos_{suffix}"],
        )
    return pairs.select(
        "upload_id", "pos_a", "col_a", "pos_b", "col_b", "n", "pearson_r"
    )


def _add_rebalance_counts(labelled_df: DataFrame, headers: DataFrame) -> DataFrame:
    """Add each upload's class counts and ``rows_to_generate`` to its header row."""
    counts = labelled_df.groupBy("upload_id").agg(
        F.expr("count_if(is_minority) AS minority"), F.expr("count(*) AS n")
    )
    return headers.join(counts, "upload_id", "left").selectExpr(
        *headers.columns,
        "target_at > 0 AS has_target",
        "IF(has_target, coalesce(minority, 0), NULL) AS minority_rows",
        "IF(has_target, coalesce(n - minority, 0), NULL) AS other_rows",
        """CASE WHEN NOT has_target THEN NULL
            WHEN minority_rows = 0 THEN 0
            WHEN auto_balance THEN greatest(other_rows - minority_rows, 0)
            ELSE sample_count END AS rows_to_generate""",
    )


def upload_rebalance_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of rows to generate per upload from its target column, minority class and balancing mode."""
    headers = upload_headers(spark, data_dir)
    plan = _add_rebalance_counts(
        labelled_lines(upload_lines(spark, data_dir), headers), headers
    )
    return plan.select(
        "upload_id", "has_target", "minority_rows", "other_rows", "rows_to_generate"
    )


def rebalance_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    effort: int = DEFAULT_TRAINING_PASSES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Clean each upload, fit a synthesizer on its minority class, and export synthetic and balanced CSV files.

    The files keep the upload's columns and are written to ``upload_<id>/synthetic`` and ``upload_<id>/balanced``.
    Returns one row per upload, with ``status`` giving the reason if no rows were generated. Uploads are processed in
    batches that share their Spark passes.
    """
    out = OutputFolder.for_job(spark, "rebalance_uploads", output_dir)
    headers = upload_headers(spark, data_dir)
    labelled_df = materialize(labelled_lines(upload_lines(spark, data_dir), headers))
    training_df = labelled_df.where(f"is_minority AND {HAS_FINITE_FEATURES}")
    training_counts = training_df.groupBy("upload_id").agg(
        F.count("*").alias("training_rows")
    )
    plan = materialize_summary(
        _add_rebalance_counts(labelled_df, headers)
        .join(training_counts, "upload_id", "left")
        .selectExpr(
            "*",
            f"""CASE WHEN NOT has_target THEN 'no target column'
                WHEN minority_rows + other_rows = 0 THEN 'no clean rows'
                WHEN size(column_names) = 1 THEN 'no features'
                WHEN coalesce(training_rows, 0) < {MIN_TRAINING_ROWS} THEN 'too few minority rows'
                WHEN rows_to_generate <= 0 THEN 'no rows needed'
                ELSE 'rebalanced' END AS status""",
            "IF(status = 'rebalanced', rows_to_generate, 0) AS synthetic_rows",
            "minority_rows + other_rows + synthetic_rows AS balanced_rows",
        )
    )
    for batch in batched(plan.where("has_target").toLocalIterator(), UPLOADS_PER_WAVE):
        real_df = labelled_df.where(
            F.col("upload_id").isin([upload.upload_id for upload in batch])
        )
        samples = synthesize(
            training_df,
            [upload for upload in batch if upload.synthetic_rows],
            effort,
            seed,
        )
        synthetic_df = join_summary(
            samples,
            plan.selectExpr("upload_id", "minority_class AS label"),
            ["upload_id"],
        )
        with materialized(
            union_with_tag({"real": real_df, "synthetic": synthetic_df}, "origin"),
            partition_by="upload_id",
        ) as rows:
            run_concurrently(
                spark,
                [partial(_export_upload, rows, upload, out, seed) for upload in batch],
            )
    summary = plan.select(
        "upload_id",
        "status",
        "minority_rows",
        "other_rows",
        "synthetic_rows",
        "balanced_rows",
    )
    return out.write_table("summary", summary)


def _export_upload(rows: DataFrame, upload: Row, out: OutputFolder, seed: int) -> None:
    """Write one upload's synthetic rows and shuffled balanced rows as CSV with its original header."""
    exprs = [
        f"features[{position}]" for position in range(len(upload.column_names) - 1)
    ]
    exprs.insert(upload.target_at - 1, "label")
    columns = [
        f"{expr} AS {quote_identifier(name)}"
        for expr, name in zip(exprs, upload.column_names, strict=True)
    ]
    upload_df = rows.where(F.col("upload_id") == upload.upload_id)
    shuffled_df = shuffle(
        upload_df,
        ["origin", "line_id"],
        seed,
        partitions=upload.balanced_rows // _ROWS_PER_FILE + 1,
    )
    folder = out.subfolder(f"upload_{upload.upload_id}")
    folder.write_csv(
        "synthetic", upload_df.where("origin = 'synthetic'").selectExpr(*columns)
    )
    folder.write_csv("balanced", shuffled_df.selectExpr(*columns))
