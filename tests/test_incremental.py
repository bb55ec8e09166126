"""Tests for scan counts and edge-case handling in the incremental merge."""

import datetime
import math
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from counterweight.layout import TableLayout
from counterweight.operators import lookups
from counterweight.plans.incremental import CleanTable, incremental_clean_merge
from counterweight.sources.batches import BatchTable
from counterweight.sources.tables import FEATURES, LABEL
from tests.support import with_row_counter, write_tables

# Synthetic (id, day, amount) rows covering missing values, duplicate and null IDs, and a day with no complete row.
ARRIVALS = [
    (5, 1, 0.0),
    (5, 1, 0.0),
    (6, 1, None),
    (None, 1, 3.0),
    (7, 2, math.nan),
    (8, 2, None),
    (2, 3, -0.0),
    (9, 3, math.inf),
    (9, 3, 4.0),
]


@pytest.fixture
def arrivals(tmp_path) -> str:
    ids, days, amounts = zip(*ARRIVALS, strict=True)
    columns = dict.fromkeys(FEATURES, [1.0] * len(ids)) | {
        "txn_id": ids,
        "loaded_at": [datetime.datetime(2025, 3, day) for day in days],
        "amount": amounts,
        LABEL: [0] * len(ids),
    }
    return write_tables(tmp_path / "data", card_txns=pa.table(columns))


@pytest.mark.parametrize("broadcast_rows", [0, lookups.MAX_BROADCAST_ROWS])
def test_merge_handles_edge_cases_and_reports_row_counts(
    spark, arrivals, out, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", broadcast_rows)
    for _ in range(2):
        merged_df = incremental_clean_merge(spark, arrivals, out.root).orderBy("amount")
        actual = merged_df.select(
            "txn_id", "amount", "copies", F.day("first_day"), F.day("last_day")
        ).collect()
        assert actual == [
            (2, 0.0, 3, 1, 3),
            (None, 3.0, 1, 1, 1),
            (9, 4.0, 1, 3, 3),
            (9, math.inf, 1, 3, 3),
        ]
    records = [out.read_report(f"records/2025-03-0{day}") for day in (1, 2, 3)]
    merge_counts = [
        (record["inserted"], record["updated"], record["dropped"]) for record in records
    ]
    assert merge_counts == [(2, 0, 1), (0, 0, 2), (2, 1, 0)]


def test_merge_does_not_rehash_or_reread_batches(
    spark, arrivals, out, meter, monkeypatch, capsys
):
    original_write = BatchTable.write

    def spy_write(table, batch, df):
        df.explain("formatted")
        return with_row_counter(original_write(table, batch, df), meter)

    monkeypatch.setattr(BatchTable, "write", spy_write)
    incremental_clean_merge(spark, arrivals, out.root)
    plans = capsys.readouterr().out
    assert meter.value == 0
    assert "sha2" not in plans and len(re.findall("ReadSchema: .*time_sec", plans)) == 3


@pytest.mark.parametrize(
    ("broadcast_rows", "passes"), [(0, 3), (lookups.MAX_BROADCAST_ROWS, 2)]
)
def test_read_scans_for_superseded_versions_once(
    spark, out, meter, monkeypatch, broadcast_rows, passes
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", broadcast_rows)
    day_expr = "make_date(2025, 3, 1 + int(id / 10)) AS day"
    df = spark.range(20).selectExpr("id", "id % 12 * 1D AS x", "0 AS label", day_expr)
    table = CleanTable.open(out, df, TableLayout("id", ("x",), "label"))
    for day in (1, 2):
        table.merge(datetime.date(2025, 3, day), df)
    original_read = BatchTable.read
    monkeypatch.setattr(
        BatchTable,
        "read",
        lambda batch_table: with_row_counter(original_read(batch_table), meter),
    )
    assert sorted(row.id for row in table.read().collect()) == list(range(12))
    assert meter.value == 20 * passes
