"""Test that restarts and late-arriving files do not change the final output of streaming jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from counterweight.sources import batches
from counterweight.sources.batches import BatchTable
from counterweight.sources.tables import LABEL
from counterweight.streaming import jobs, jobs_sql, sinks
from tests.support import (
    FEATURE_NAMES,
    assert_same_rows,
    read_arrow,
    read_pandas,
    run_sql,
    write_tables,
)


def deliver_in_batches(source_dir, table, target_dir):
    """Write a table in two batches of two files each, yielding the data directory after each batch."""
    data_dir = write_tables(target_dir, disputes=read_arrow(source_dir, "disputes"))
    rows = read_arrow(source_dir, table)
    (target_dir / f"{table}.parquet").mkdir()
    for part in range(4):
        pq.write_table(
            rows.take(list(range(part, len(rows), 4))),
            target_dir / f"{table}.parquet" / f"{part}.parquet",
        )
        if part % 2:
            yield data_dir


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_clean_ingest", "card_txns"),
        ("stream_feature_stats", "card_txns"),
        ("stream_model_metrics", "score_log"),
        ("stream_sample_quality", "synth_disputes"),
    ],
)
def test_restart_processes_new_files_exactly_once(
    spark, awkward_data, tmp_path, out, monkeypatch, name, table
):
    monkeypatch.setattr(batches, "COMPACT_EVERY", 3)
    for data_dir in deliver_in_batches(awkward_data, table, tmp_path / "data"):
        result = getattr(jobs, name)(spark, data_dir, out.root).toArrow()
        assert_same_rows(result, run_sql(data_dir, getattr(jobs_sql, name.upper())))
    assert all(
        spark.conf.get(key, None) is None for key in sinks.ROCKSDB_STATE_SETTINGS
    )


@pytest.mark.parametrize(
    "is_committed", [False, True], ids=["before the commit", "after the commit"]
)
def test_recovers_from_batch_failure_without_loss_or_duplicates(
    spark, awkward_data, out, monkeypatch, is_committed
):
    original_commit = BatchTable.commit

    def fail_on_second_batch(table, batch_id):
        if int(batch_id) != 1 or is_committed:
            original_commit(table, batch_id)
        if int(batch_id) == 1:
            raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchTable, "commit", fail_on_second_batch)
        jobs.stream_class_balance(spark, awkward_data, out.root)
    resumed_df = jobs.stream_class_balance(spark, awkward_data, out.root, batches=1)
    assert_same_rows(
        resumed_df.toArrow(), run_sql(awkward_data, jobs_sql.STREAM_CLASS_BALANCE)
    )


def test_batches_respect_byte_limit_and_state_store_holds_only_digests(
    spark, awkward_data, tmp_path, out
):
    *_, data_dir = deliver_in_batches(awkward_data, "card_txns", tmp_path / "data")
    jobs.stream_clean_ingest(
        spark, data_dir, out.root, batches=1, max_batch_bytes=1000, state_partitions=2
    )
    checkpoint = Path(out.path("checkpoints/clean"))
    assert (
        len(list(checkpoint.glob("commits/[0-9]*"))) == 4
        and len(list(checkpoint.glob("state/0/[0-9]*"))) == 2
    )
    state_df = spark.read.format("statestore").load(str(checkpoint))
    assert state_df.select("key.*").dtypes == [("digest", "binary")]


def test_ingest_quarantines_incomplete_rows_and_raises_on_missing_columns(
    spark, awkward_data, tmp_path, out
):
    jobs.stream_clean_ingest(spark, awkward_data, out.root)
    pdf = read_pandas(awkward_data, "card_txns")
    incomplete_ids = pdf.loc[pdf[[*FEATURE_NAMES, LABEL]].isna().any(axis=1), "txn_id"]
    assert sorted(
        row.txn_id for row in out.read_table("quarantine").collect()
    ) == sorted(incomplete_ids)
    missing_column_dir = write_tables(
        tmp_path / "narrower",
        card_txns=read_arrow(awkward_data, "card_txns").drop_columns("amount"),
    )
    with pytest.raises(ValueError, match="'amount' is absent"):
        jobs.stream_clean_ingest(spark, missing_column_dir)
