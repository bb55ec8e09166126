"""Read the dataset's tables as streaming file sources."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from counterweight.operators.cleaning import require_columns
from counterweight.sources import files, tables
from counterweight.sources.outputs import OutputFolder

DEFAULT_BATCH_COUNT = 3
MAX_BATCH_BYTES = 64 << 30

SCHEMAS = {
    "card_txns": (
        "txn_id bigint, merchant_id bigint, loaded_at timestamp_ntz, "
        + "".join(f"{name} double, " for name in tables.FEATURES)
        + "class_label int"
    ),
    "score_log": "txn_id bigint, model_id bigint, scored_at timestamp_ntz, class_label int, score double",
    "synth_disputes": (
        "sample_id bigint, producer string, delivered_at timestamp_ntz, channel string, card_tier string, "
        "reason_code string, is_abroad boolean, prior_disputes int, account_days int, claimed_amount double, "
        "credit_limit double"
    ),
}
_ARRIVAL_TIME_COLUMNS = {
    "card_txns": "loaded_at",
    "score_log": "scored_at",
    "synth_disputes": "delivered_at",
}


def read_table_stream(
    data_dir: str,
    table: str,
    out: OutputFolder,
    num_batches: int = DEFAULT_BATCH_COUNT,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    required_columns: Sequence[str] = (),
) -> DataFrame:
    """Stream a table with its declared schema, in micro-batches of one file or of at most ``max_batch_bytes``.

    Within that limit, the existing files are split into roughly ``num_batches`` micro-batches.

    A table stored as a folder is read in place, and files added later are picked up on the next run. A single-file
    table is first range-partitioned by arrival time into multiple files, once per ``out``.
    """
    spark = out.spark
    source_path = tables.table_path(data_dir, table)
    # Validate the files' own schema, because the declared schema would fill a missing column with nulls.
    df = require_columns(spark.read.parquet(source_path), required_columns)
    if files.is_file(spark, source_path):
        source_path = out.path("arrivals")
        if out.read_report("arrivals") is None:
            num_partitions = num_batches * math.ceil(
                spark.sparkContext.defaultParallelism / 2
            )
            out.write_table(
                "arrivals",
                df.repartitionByRange(
                    num_partitions, _ARRIVAL_TIME_COLUMNS[table], df.columns[0]
                ),
            )
            out.report("arrivals", {"table": table})
        df = spark.read.schema(df.schema).parquet(source_path)
    file_count = max(len(df.inputFiles()), 1)
    # Add half a file of headroom so that small differences in file size do not cause an extra micro-batch.
    target_bytes = (
        files.size_in_bytes(spark, source_path)
        / file_count
        * (math.ceil(file_count / num_batches) + 0.5)
    )
    batch_bytes = max(min(int(target_bytes), max_batch_bytes), 1)
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(source_path)
    )
