"""Test jobs on small example datasets against hand-calculated expected values."""

import math

import numpy as np
import pyarrow as pa
import pytest

from counterweight.plans import columns, ingest, preparation, profiles, uploads
from counterweight.sources.tables import FEATURES
from tests.support import read_arrow, write_tables

NAN, INF = math.nan, math.inf


@pytest.fixture
def run(spark, small_data, tmp_path):
    """Provide a factory that writes input tables and returns a job runner. Columns omitted from a row are null."""

    def create_runner(**tables: list[dict]):
        for name, rows in tables.items():
            write_tables(
                tmp_path,
                **{
                    name: pa.Table.from_pylist(
                        rows, read_arrow(small_data, name).schema
                    )
                }
            )

        def run_job(job, *column_names: str, **job_kwargs) -> list[tuple]:
            rows = (
                job(spark, str(tmp_path), **job_kwargs)
                .select(*column_names or "*")
                .collect()
            )
            return [tuple(map(pytest.approx, row)) for row in sorted(rows, key=str)]

        return run_job

    return create_runner


def make_transaction(
    row_id: int, label: int | None, amount: float | None, **overrides
) -> dict:
    ids = {"txn_id": row_id, "sample_id": row_id}
    return (
        dict.fromkeys(FEATURES, 1.0)
        | ids
        | {"class_label": label, "amount": amount}
        | overrides
    )


def scores(model_id: int, *rows: tuple) -> list[dict]:
    return [
        {"model_id": model_id, "txn_id": txn_id, "class_label": label, "score": score}
        for txn_id, label, score in rows
    ]


def test_counts_on_uncleaned_data(run):
    run_job = run(
        card_txns=[
            *(
                make_transaction(1, 0, 0.0),
                make_transaction(2, 0, -0.0),
                make_transaction(3, 0, None),
                make_transaction(4, 0, NAN),
                make_transaction(5, 0, INF),
            ),
            *(
                make_transaction(6, 1, 5.0),
                make_transaction(7, 2, 5.0),
                make_transaction(8, None, 5.0),
            ),
        ],
        synth_txns=[
            make_transaction(1, 0, 1.0),
            make_transaction(2, None, NAN),
            make_transaction(3, 1, 1.0),
        ],
    )
    assert run_job(profiles.dataset_info) == [(8, 30, 1, 5, 12.5, 87.5, 3, 2)]
    assert run_job(profiles.class_distribution) == [
        (0, 5, 500 / 7, 1),
        (1, 1, 100 / 7, 2),
        (2, 1, 100 / 7, 3),
    ]
    assert run_job(ingest.drop_duplicates, "txn_id", "amount", "copies") == [
        *((1, 0.0, 2), (3, None, 2), (5, INF, 1), (6, 5.0, 1), (7, 5.0, 1), (8, 5.0, 1))
    ]
    assert run_job(profiles.cap_majority, non_frauds=1) == [(1, 0, 0.0), (6, 1, 5.0)]
    assert run_job(preparation.class_weights) == [
        *(
            ("augmented", 0, 5, 0.9),
            ("augmented", 1, 4, 1.125),
            ("original", 0, 5, 0.6),
            ("original", 1, 1, 3.0),
        )
    ]


def test_split_allocates_test_rows_by_largest_remainder(run):
    # Eleven clean rows give three test rows, with quotas 8 * 3 / 11 = 2.18 (label 0) and 3 * 3 / 11 = 0.82 (label 1).
    run_job = run(
        card_txns=[
            *(make_transaction(n, int(n < 3), float(n)) for n in range(11)),
            make_transaction(20, 1, 0.0),
            make_transaction(21, 1, None),
        ]
    )
    assert run_job(preparation.split_summary) == [
        ("test", 3, 1, 1 / 3),
        ("train", 8, 2, 0.25),
    ]


def test_dispute_summary_stats_and_category_frequencies(run):
    rows = [
        (1, "fraud", "web", 10.0),
        (1, "fraud", "web", 10.0),
        (2, "fraud", "web", 20.0),
        (3, "fraud", "Web", 60.0),
    ]
    rows += [(4, "fraud", None, NAN), (5, "Fraud", "web", 3.0), (6, None, "app", INF)]
    run_job = run(
        disputes=[
            dict(zip(("dispute_id", "outcome", "channel", "claimed_amount"), row))
            for row in rows
        ]
    )
    summary = run_job(profiles.describe_one_vs_rest)
    assert (
        "minority",
        "claimed_amount",
        3,
        30.0,
        math.sqrt(700),
        10.0,
        15.0,
        20.0,
        40.0,
        60.0,
    ) in summary
    assert ("rest", "claimed_amount", 1, 3.0, None, 3.0, 3.0, 3.0, 3.0, 3.0) in summary
    assert ("rest", "credit_limit", 0, *[None] * 7) in summary and len(summary) == 8
    channel_summary = run_job(
        profiles.describe_one_vs_rest, target="channel", minority="web"
    )
    assert (
        "minority",
        "claimed_amount",
        3,
        11.0,
        math.sqrt(73),
        3.0,
        6.5,
        10.0,
        15.0,
        20.0,
    ) in channel_summary
    frequencies = run_job(columns.category_frequencies)
    for category, n in (("web", 2), ("Web", 1), (None, 1)):
        assert (
            "channel",
            category,
            n,
            n / 4,
            math.log(1 + n) / math.log(3 * 2 * 2),
        ) in frequencies
    assert ("card_tier", None, 4, 1.0, 1.0) in frequencies and len(frequencies) == 7


def test_constraints_are_learned_from_frauds_and_enforced(run):
    run_job = run(
        card_txns=[
            make_transaction(n, 1, amount, v1=None)
            for n, amount in enumerate((1.5, 20.25, INF, NAN))
        ]
        + [make_transaction(9, 0, 99.125)],
        synth_txns=[
            make_transaction(1, 0, 2.345, v1=7.777),
            make_transaction(2, None, -INF, v2=3.0),
            make_transaction(3, 1, NAN),
            make_transaction(4, 1, 2.355),
        ],
    )
    constraints = run_job(columns.column_constraints)
    for row in (
        ("amount", 1.5, 20.25, 2, 0.25),
        ("v1", None, None, None, 1.0),
        ("v2", 1.0, 1.0, 0, 0.0),
    ):
        assert row in constraints
    assert run_job(
        columns.enforce_constraints,
        "sample_id",
        "amount",
        "v1",
        "v2",
        "class_label",
        "clipped_cells",
    ) == [
        *(
            (1, 2.34, 7.777, 1.0, 1, 0),
            (2, 1.5, 1.0, 1.0, 1, 2),
            (3, None, 1.0, 1.0, 1, 0),
            (4, 2.36, 1.0, 1.0, 1, 0),
        )
    ]


def test_upload_schema_inference_and_feature_selection(run):
    lines = [
        (1, '1, 2 ,"x,y",NA'),
        (1, "-3,2.5,7,4"),
        (1, "1,2"),
        (1, ""),
        (9, "1,2,3,4"),
    ]
    run_job = run(
        uploads=[
            {"upload_id": 1, "header_line": 'Time,V1,"a,b",Amount'},
            {"upload_id": 2, "header_line": "Time"},
        ],
        upload_lines=[
            {"line_id": n, "upload_id": upload_id, "line_text": text}
            for n, (upload_id, text) in enumerate(lines)
        ],
    )
    assert run_job(uploads.infer_upload_schemas) == [
        (1, 1, "Time", "bigint", 2, 0),
        (1, 2, "V1", "double", 2, 0),
        (1, 3, "a,b", "string", 2, 0),
        (1, 4, "Amount", "double", 2, 1),
        (2, 1, "Time", "string", 0, 0),
    ]
    assert run_job(uploads.select_upload_features) == [
        (0, 1, ["Amount", "Time", "V1"], ["NA", "1", " 2 "]),
        (1, 1, ["Amount", "Time", "V1"], ["4", "-3", "2.5"]),
    ]


def test_upload_profile_report(run, out):
    lines = ["1,2,10", "2,2,30", "3,0,50", "4,7.9,70", "#N/A,2,5"]
    headers = [
        {"header_line": "x,kind,Amount", "target_column": "kind", "minority_class": 2},
        {"header_line": "x"},
    ]
    run_job = run(
        uploads=[{"upload_id": n, **header} for n, header in enumerate(headers, 1)],
        upload_lines=[
            {"line_id": n, "upload_id": 1, "line_text": text}
            for n, text in enumerate(lines)
        ],
    )
    summary = run_job(uploads.profile_uploads, output_dir=out.root)
    assert summary[2] == (
        1,
        "minority",
        3,
        "Amount",
        2,
        20,
        math.sqrt(200),
        10,
        15,
        20,
        25,
        30,
    )
    assert (
        out.read_table("overview").collect() == [(1, 4, 2)]
        and out.read_table("skipped").first().upload_id == 2
    )
    assert sorted(out.read_table("class_distribution").collect()) == [
        (1, 0, 1, 0.25),
        (1, 2, 2, 0.5),
        (1, 7, 1, 0.25),
    ]
    correlations = {
        (row.col_a, row.col_b): row.pearson_r
        for row in out.read_table("correlations").collect()
    }
    assert len(correlations) == 3 and correlations["Amount", "x"] == pytest.approx(1)
    chart_tables = ("amount_histograms", "amount_box_stats", "feature_histograms")
    assert [out.read_table(name).count() for name in chart_tables] == [200, 2, 100]
