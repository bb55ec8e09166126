"""Build a copy of a dataset with injected edge cases. All corrupted values and records are synthetic test data."""

import math
import random
from pathlib import Path

import pyarrow as pa

from counterweight.sources.tables import FEATURES
from tests.support import read_arrow, write_tables

EDGE_CASE_CELLS = [
    *(
        ".5",
        "5.",
        "+.5e+3",
        "-0",
        " 7 ",
        "1e-400",
        "2147483647.9",
        "2147483648",
        "-2147483648.9",
        "-1.9",
    ),
    *(
        "iNf",
        "-Infinity",
        " +INF ",
        "infinit",
        "+nan",
        "NAN",
        " NA",
        "none",
        ".",
        "e5",
        "1e",
        "1 2",
        "0x1p3",
        "1d",
        "1f",
    ),
    *(
        "5\n",
        "\t5",
        "a\r\nb",
        "a\nb",
        "a\rb",
        'say "hi", twice',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        "#5",
        "٣",
        "\ufeff1",
    ),
]
EDGE_CASE_RECORDS = [
    *(
        '1,2,3,"1"',
        '"1",2,3,1',
        '1,2,"3,1',
        '1,2,3"4,1',
        '1,2,"3"4,1',
        '1, "2",3,1',
        '1,"a""b","",0',
        '1,"a\nb",3,1',
    ),
    *(
        ",,,",
        '"","","",""',
        " , , , ",
        "1,2,3,1,",
        "1,2,3",
        '"',
        '""',
        "1,2,3,1e12",
        "1,2,3,inf",
        "1,2,3,1\n",
    ),
    *('1,"' + 'x"",' * 20_000 + '",3,1', "+1234567890123456789,-0,007,1.9"),
]
EDGE_CASE_HEADERS = [
    "Time,Amount,Amount,Class",
    "Class,Time,Class,Amount",
    "",
    '"Time,Amount,Class',
    "Class",
    "a,A,,Class",
]


def write_edge_case_dataset(source_dir: str, output_dir: Path) -> str:
    rng = random.Random(7)
    mutators = {
        "card_txns": _corrupt_transactions,
        "synth_txns": _corrupt_synthetic_transactions,
        "raw_txns": _corrupt_raw_transactions,
        "uploads": _add_edge_case_uploads,
        "upload_lines": _add_edge_case_lines,
        "disputes": _corrupt_disputes,
        "synth_disputes": _corrupt_synthetic_disputes,
        "score_log": _corrupt_scores,
        "model_arms": lambda rows, _: [row for row in rows if row["model_id"] != 4],
    }
    tables = {}
    for name, mutate in mutators.items():
        source_table = read_arrow(source_dir, name)
        rows = mutate(source_table.to_pylist(), rng)
        rng.shuffle(rows)
        tables[name] = pa.Table.from_pylist(rows, source_table.schema)
    return write_tables(output_dir, **tables)


def _corrupt_features(rows: list[dict], rng: random.Random) -> None:
    for row in rows:
        row["v3"] = 0.1
        row["v4"] = rng.choice([0.0, -0.0, 1.0, 2.5])
        row["v8"] = rng.random()
        if rng.random() < 0.15:
            row[rng.choice(FEATURES)] = rng.choice(
                [None, math.nan, math.inf, -math.inf, -0.0, 1e7]
            )


def _corrupt_transactions(rows: list[dict], rng: random.Random) -> list[dict]:
    """Corrupt features, then add a hot key covering a third of the rows and duplicates differing by signed zero."""
    _corrupt_features(rows, rng)
    hot_key_row = {
        **rows[0],
        **dict.fromkeys(FEATURES, 0.0),
        "v3": 0.1,
        "class_label": 0,
    }
    rows_to_duplicate = [hot_key_row] * (len(rows) // 2) + rng.sample(rows, 60)
    duplicates = [
        {
            **row,
            "txn_id": -index,
            "merchant_id": rng.choice([None, 1, 2]),
            "loaded_at": rng.choice(rows)["loaded_at"],
        }
        | ({"v4": rng.choice([0.0, -0.0])} if row["v4"] == 0 else {})
        for index, row in enumerate(rows_to_duplicate)
    ]
    return rows + duplicates


def _corrupt_synthetic_transactions(rows: list[dict], rng: random.Random) -> list[dict]:
    _corrupt_features(rows, rng)
    for row in rows:
        row["v9"] = None
        row["v20"] = rng.choice(
            [0.0005, 0.0015, 0.0025, -0.1235, 0.10050000000000001, 0.2345, 0.2675]
        )
    rows[0]["producer"] = "Émile's one row"
    return rows


def _corrupt_raw_transactions(rows: list[dict], rng: random.Random) -> list[dict]:
    base_row = dict.fromkeys(rows[0], "1")
    edge_case_rows = [
        base_row | {column: cell}
        for cell in EDGE_CASE_CELLS
        for column in ("time_text", "target_text", "target_text")
    ]
    return rows + [
        row | {"row_id": -index}
        for index, row in enumerate(edge_case_rows + rng.sample(rows, 20))
    ]


def _add_edge_case_uploads(rows: list[dict], _: random.Random) -> list[dict]:
    edge_case_rows = [
        {"upload_id": 100 + index, "file_name": "odd.csv", "header_line": header}
        for index, header in enumerate(EDGE_CASE_HEADERS)
    ]
    return rows + edge_case_rows


def _add_edge_case_lines(rows: list[dict], _: random.Random) -> list[dict]:
    """Append edge-case CSV lines. The last upload ID deliberately has no matching upload."""
    lines = [
        (100 + upload_index, record)
        for upload_index in range(len(EDGE_CASE_HEADERS) + 1)
        for record in [*EDGE_CASE_RECORDS, "", "1", "0"]
    ]
    return rows + [
        {"line_id": -index, "upload_id": upload_id, "line_text": record}
        for index, (upload_id, record) in enumerate(lines)
    ]


def _corrupt_disputes(rows: list[dict], rng: random.Random) -> list[dict]:
    rows = list({row["dispute_id"]: row for row in rows}.values())
    for row in rng.sample(rows, 80):
        row["outcome"] = "fraud"
    rows = _corrupt_synthetic_disputes(rows, rng)
    return rows + [rows[0]] * 150 + rng.sample(rows, 30)


def _corrupt_synthetic_disputes(rows: list[dict], rng: random.Random) -> list[dict]:
    for row in rng.sample(rows, 60):
        row["channel"] = rng.choice(
            [None, "", "null", "web ", "Web", '"', "caf\u00e9", "cafe\u0301"]
        )
        row["claimed_amount"] = rng.choice([None, math.nan, math.inf, 0.0, -0.0])
    return rows


def _corrupt_scores(rows: list[dict], rng: random.Random) -> list[dict]:
    rows = list({(row["model_id"], row["txn_id"]): row for row in rows}.values())
    for row in rng.sample(rows, 80):
        row["score"] = rng.choice(
            [
                None,
                math.nan,
                math.inf,
                -0.0,
                0.0,
                0.5,
                0.5000000000000001,
                1.0,
                1.5,
                5e-324,
            ]
        )
    fraud_only_rows = [
        rows[0]
        | {"model_id": 99, "txn_id": 10**9 + index, "class_label": 1, "score": 0.9}
        for index in range(3)
    ]
    return rows + fraud_only_rows + [rows[1]] * 250
