"""Tests for output, output reuse and validation in the ingest, upload and incremental jobs."""

import datetime
import re
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from counterweight.layout import TableLayout
from counterweight.operators import cleaning, lookups
from counterweight.plans import ingest, uploads
from counterweight.plans.incremental import CleanTable
from counterweight.session import temporary_settings
from counterweight.sources import batches
from counterweight.sources.batches import BatchTable
from tests.support import (
    assert_same_rows,
    create_df,
    read_arrow,
    read_csv_folder,
    write_tables,
)


def list_part_files(folder):
    return sorted(Path(folder).glob("part-*"))


def test_csv_cleaning_steps_run_in_correct_order(spark, tmp_path, out):
    # The malformed values are synthetic test data.
    lines = [
        "0,1.5,10,0",
        "0,1.5,10,0",
        "1,,20,0",
        "2,abc,30,0",
        "2,xyz,30,0",
        "3,inf,40,1",
        "4,2.5,50,1.9",
        "6,NA,70,1",
    ]
    (tmp_path / "dirty.csv").write_text(
        "\n".join(["Time,risk.score,Amount,Class", *lines])
    )
    clean_df = (
        ingest.load_clean_csv(spark, tmp_path / "dirty.csv", out)
        .orderBy("row_id")
        .drop("row_id")
    )
    assert list(map(tuple, clean_df.collect())) == [
        (0, 1.5, 10, 0),
        (2, 0, 30, 0),
        (2, 0, 30, 0),
        (3, float("inf"), 40, 1),
        (4, 2.5, 50, 1),
    ]
    assert out.read_report("row_counts") == {"rows_read": 8, "rows_kept": 5}


def test_rejects_csv_missing_required_column(spark, tmp_path, out):
    (tmp_path / "short.csv").write_text("Time,amount\n1,2\n")
    with pytest.raises(
        ValueError, match="'Amount' is absent; the columns are: Time, amount"
    ):
        ingest.load_clean_csv(spark, tmp_path / "short.csv", out)


def test_import_is_reused_only_when_complete_and_up_to_date(
    spark, small_data, tmp_path, out
):
    with pytest.raises(FileNotFoundError, match="no complete copy"):
        ingest.import_source_table(spark, str(tmp_path / "nowhere"), out.root)
    initial_import = ingest.import_source_table(spark, small_data, out.root).toArrow()
    initial_part_files = list_part_files(out.path("dataset"))
    for source_dir in (small_data, str(tmp_path / "nowhere")):
        assert_same_rows(
            ingest.import_source_table(spark, source_dir, out.root).toArrow(),
            initial_import,
        )
    assert list_part_files(out.path("dataset")) == initial_part_files

    Path(out.path("dataset/_SUCCESS")).unlink()
    assert_same_rows(
        ingest.import_source_table(spark, small_data, out.root).toArrow(),
        initial_import,
    )
    assert list_part_files(out.path("dataset")) != initial_part_files

    subset_dir = write_tables(
        tmp_path / "shorter", raw_txns=read_arrow(small_data, "raw_txns").slice(0, 9)
    )
    assert ingest.import_source_table(spark, subset_dir, out.root).count() == 9


def test_import_resolves_target_column_by_name_or_alias(spark, tmp_path, out):
    columns = dict.fromkeys(("time_text", "amount_text"), ["1"]) | {
        "v4_text": ["4"],
        "v5_text": ["5"],
        "last": ["6"],
    }
    source_dir = write_tables(
        tmp_path / "source", raw_txns=pa.table({"row_id": [1]} | columns)
    )
    imported_dfs = (
        ingest.import_source_table(spark, source_dir, out.root, target)
        for target in (None, "v5_text", "V4")
    )
    assert [df.first().class_label for df in imported_dfs] == [6, 5, 4]


def test_audit_does_not_broadcast_text_of_large_duplicate_rows(spark, monkeypatch):
    original_measure, sizes = lookups.measure, []
    monkeypatch.setattr(
        lookups, "measure", lambda df: sizes.append(original_measure(df)) or sizes[-1]
    )
    raw_df = spark.range(3000).selectExpr(
        "id", "concat(repeat('long junk ', 500), id % 1000) AS x", "'0' AS label"
    )
    audit_df = cleaning.audit_preprocessing(raw_df, TableLayout("id", ("x",), "label"))
    original_ids = dict(audit_df.select("id", "duplicate_of").collect())
    assert original_ids == {n: n % 1000 if n > 999 else None for n in range(3000)}
    assert sizes == [(1000, 56_000)]


def test_audit_quarantines_dropped_rows_unchanged(spark, awkward_data, out):
    audit = ingest.cleaning_audit(spark, awkward_data, out.root).toPandas()
    raw = read_arrow(awkward_data, "raw_txns")
    dropped = raw.filter(
        raw["row_id"]
        .to_pandas()
        .isin(audit.loc[audit["fate"] != "kept", "row_id"])
        .to_numpy()
    )
    assert_same_rows(out.read_table("quarantine").drop("fate").toArrow(), dropped)
    count_columns = ["missing_cells", "junk_cells"]
    assert (
        out.read_table("bad_cells").toPandas()[count_columns].sum().tolist()
        == audit[count_columns].sum().tolist()
    )


def test_exports_overwrite_only_their_own_output(spark, small_data, out):
    out.report("bystander", {"kept": True})
    for _ in range(2):
        ingest.export_synthetic_csv(spark, small_data, out.root)
        ingest.split_by_class(spark, small_data, out.root)
    assert (
        len(read_csv_folder(out.read_report("export")["path"]))
        == read_arrow(small_data, "synth_txns").num_rows
    )
    class_sizes = out.read_report("class_sizes")
    assert [out.read_table(name).count() for name in ("majority", "minority")] == [
        class_sizes["majority_rows"],
        class_sizes["minority_rows"],
    ]
    assert out.read_report("bystander") == {"kept": True}


def test_exports_do_not_overwrite_unrelated_directories(spark, small_data, tmp_path):
    for name, job in (
        ("synthetic_samples", ingest.export_synthetic_csv),
        ("minority", ingest.split_by_class),
    ):
        (tmp_path / name).mkdir()
        (tmp_path / name / "notes.txt").write_text("keep")
        with pytest.raises(FileExistsError, match="not an earlier output"):
            job(spark, small_data, tmp_path)
        assert (tmp_path / name / "notes.txt").read_text() == "keep"


def test_merge_is_atomic_idempotent_and_reports_row_counts(spark, out, monkeypatch):
    days = [datetime.date(2025, 3, day_of_month) for day_of_month in (1, 2, 3)]
    df = create_df(
        spark,
        id=[5, 6, 7, 8, 2, 9, 1],
        x=[0.0, 0.0, None, 1.0, -0.0, 2.0, 0.0],
        label=[0] * 7,
        day=[days[i] for i in (0, 0, 0, 0, 1, 1, 2)],
    )
    table = CleanTable.open(out, df, TableLayout("id", ("x",), "label"))

    def read_snapshot():
        return sorted(
            map(
                tuple,
                table.read()
                .select("id", "copies", F.day("first_day"), F.day("last_day"))
                .collect(),
            )
        )

    assert read_snapshot() == []
    assert table.merge(days[0], df) and not table.merge(days[0], df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(BatchTable, "commit", lambda *_, **__: 1 / 0)
        table.merge(days[1], df)
    assert read_snapshot() == [(5, 2, 1, 1), (8, 1, 1, 1)]
    assert [table.merge(day, df) for day in days] == [False, True, True]
    assert read_snapshot() == [(1, 4, 1, 3), (8, 1, 1, 1), (9, 1, 2, 2)]
    merge_counts = [
        (record["inserted"], record["updated"], record["dropped"])
        for record in table.versions.records()
    ]
    assert merge_counts == [(2, 0, 1), (1, 1, 0), (0, 1, 0)]


def test_compaction_preserves_rows_and_history_is_not_shuffled(
    spark, out, monkeypatch, capsys
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(batches, "COMPACT_EVERY", 2)
    day_expr = "make_date(2025, 3, 1 + int(id / 10)) AS day"
    df = spark.range(30).selectExpr("id", "id % 12 * 1D AS x", "0 AS label", day_expr)
    table = CleanTable.open(out, df, TableLayout("id", ("x",), "label"))
    for day in (1, 3):
        table.merge(datetime.date(2025, 3, day), df)
    assert table.versions.read().groupBy("batch").count().collect() == [
        ("2025-03-03_000000000", 12)
    ]

    original_write = BatchTable.write
    monkeypatch.setattr(
        BatchTable,
        "write",
        lambda *args: args[2].explain("formatted") or original_write(*args),
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert table.merge(datetime.date(2025, 3, 2), df) and not table.merge(
            datetime.date(2025, 3, 1), df
        )
        [read_schema] = re.findall("ReadSchema: (.*)", capsys.readouterr().out)
        assert "digest:" in read_schema and "x:" not in read_schema
        unchanged_rows_plan = (
            table.read()
            ._jdf.queryExecution()
            .executedPlan()
            .initialPlan()
            .children()
            .head()
            .toString()
        )
        assert not re.search(
            r"SortMergeJoin|Exchange hashpartitioning\(id", unchanged_rows_plan
        )
    assert dict(table.read().select("id", "copies").collect()) == {
        n: 3 if n < 6 else 2 for n in range(12)
    }
    assert [record["inserted"] for record in table.versions.records()] == [10, 0, 2]


def test_upload_validation_reports_missing_columns_and_malformed_lines(
    spark, small_data, out
):
    validation_results = (
        uploads.validate_uploads(spark, small_data, out.root)
        .toPandas()
        .set_index("upload_id")
    )
    uploads.load_clean_uploads(spark, small_data, out.root)
    for table_name in ("messages", "rejected"):
        messages = dict(
            out.read_table(table_name).select("upload_id", "message").collect()
        )
        assert sorted(messages) == sorted(
            validation_results.index[~validation_results["is_valid"]]
        )
        for upload_id, message in messages.items():
            assert f"'{validation_results['first_absent'][upload_id]}'" in message
            assert ", ".join(validation_results["column_names"][upload_id]) in message
    assert (
        out.read_table("malformed_lines").count()
        == validation_results.loc[
            validation_results["is_valid"], "malformed_lines"
        ].sum()
    )


def test_rebalancing_uses_per_upload_headers_and_settings(spark, tmp_path, out):
    files = {
        1: (
            'kind,"a,b",a.c,a.c',
            "kind",
            2,
            True,
            [f"{2 * (n < 30)},{n / 4},{n % 2 * 5},{-n}" for n in range(100)],
        ),
        2: (
            "x,Class",
            None,
            None,
            False,
            [f"{n},{int(n < 5)}" for n in range(20)] + ["inf,1", "NA,1", "1,2,3"],
        ),
        3: ("x,Class", None, None, True, ["1,0", "2,0", "3,1"]),
        4: ("x,y", None, None, True, ["1,1"]),
    }
    setting_names = ("header_line", "target_column", "minority_class", "auto_balance")
    settings = [
        {
            "upload_id": upload_id,
            "file_name": "f.csv",
            "sample_count": 7,
            **dict(zip(setting_names, file[:4], strict=True)),
        }
        for upload_id, file in files.items()
    ]
    lines = pd.DataFrame(
        [(upload_id, line) for upload_id, file in files.items() for line in file[4]],
        columns=["upload_id", "line_text"],
    )
    data_dir = write_tables(
        tmp_path / "data",
        uploads=pa.Table.from_pylist(settings),
        upload_lines=pa.table(lines.reset_index(names="line_id")),
    )

    assert sorted(
        map(tuple, uploads.rebalance_uploads(spark, data_dir, out.root).collect())
    ) == [
        (1, "rebalanced", 30, 70, 40, 140),
        (2, "rebalanced", 6, 15, 7, 28),
        (3, "too few minority rows", 1, 2, 0, 3),
        (4, "no target column", None, None, 0, None),
    ]
    assert (
        list_part_files(out.path("upload_1/balanced"))[0].read_text().splitlines()[0]
        == files[1][0]
    )
    balanced = read_csv_folder(out.path("upload_1/balanced"))
    assert (
        balanced["kind"].value_counts().to_dict() == {0: 70, 2: 70}
        and balanced["kind"][:30].nunique() == 2
    )
    synthetic = read_csv_folder(out.path("upload_1/synthetic"))
    assert synthetic["a,b"].between(0, 7.25).all() and set(synthetic["a.c"]) == {0, 5}
    assert synthetic["a,b"].corr(synthetic.iloc[:, 3]) < -0.9
    assert read_csv_folder(out.path("upload_2/synthetic"))["x"].isin(range(5)).all()


def test_malformed_uploads_do_not_block_other_uploads(
    spark, awkward_data, out, monkeypatch
):
    monkeypatch.setattr(uploads, "UPLOADS_PER_WAVE", 9)
    for upload in (
        uploads.rebalance_uploads(spark, awkward_data, out.root)
        .where("balanced_rows > 0")
        .collect()
    ):
        assert (
            len(read_csv_folder(out.path(f"upload_{upload.upload_id}/balanced")))
            == upload.balanced_rows
        )
