"""Shared test helpers and independent reference implementations for checking results."""

import math
import re
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from counterweight.sources.tables import FEATURES, LABEL

FEATURE_NAMES = list(FEATURES)


def create_df(spark: SparkSession, **columns) -> DataFrame:
    """Create a DataFrame from lists or arrays, preserving the distinction between null and NaN."""
    return spark.createDataFrame(pa.table(columns))


def with_row_counter(df: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Pass rows through unchanged, adding the row count to ``accumulator`` on every evaluation."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``.

    Tables are loaded first because DuckDB wrongly infers from Parquet statistics that a file contains no NaN.
    """
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{path.stem}\b", statement):
                connection.from_arrow(pq.read_table(path)).create(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing doubles to nine significant digits."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            _equal(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_columns = sorted(
        table.column_names,
        key=lambda name: pa.types.is_floating(table.schema.field(name).type),
    )

    def sort_key(row: dict) -> list[str]:
        return [
            repr(row[name] + 0.0 if isinstance(row[name], float) else row[name])
            for name in sort_columns
        ]

    return sorted(table.to_pylist(), key=sort_key)


def _equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-13) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected


def read_pandas(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir) / f"{table_name}.parquet")


def read_arrow(data_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet")


def write_tables(folder: Path, **tables: pa.Table) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_csv_folder(folder: str | Path, **options) -> pd.DataFrame:
    """Concatenate the part files of a CSV export in filename order, parsing each with its own header."""
    parts = [
        pd.read_csv(path, float_precision="round_trip", **options)
        for path in sorted(Path(folder).glob("*.csv"))
    ]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def read_usable_transactions(data_dir: str) -> pd.DataFrame:
    transactions = read_pandas(data_dir, "card_txns").sort_values("txn_id")
    transactions = transactions[
        transactions[LABEL].isin([0, 1])
        & np.isfinite(transactions[FEATURE_NAMES]).all(axis=1)
    ]
    return transactions.drop_duplicates([*FEATURES, LABEL]).set_index("txn_id")


def read_usable_frauds(data_dir: str) -> pd.DataFrame:
    transactions = read_usable_transactions(data_dir)
    return transactions.loc[transactions[LABEL] == 1, FEATURE_NAMES]


def filter_finite(values) -> np.ndarray:
    values = np.asarray(values, dtype=float)
    return values[np.isfinite(values)]


def ks_distance(sample_a, sample_b) -> float:
    sample_a, sample_b = np.sort(filter_finite(sample_a)), np.sort(
        filter_finite(sample_b)
    )
    points = np.concatenate([sample_a, sample_b])
    ecdfs = [
        values.searchsorted(points, "right") / len(values)
        for values in (sample_a, sample_b)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def kernel_density(values: np.ndarray, points: np.ndarray) -> np.ndarray:
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-np.square((points[:, None] - values) / bandwidth) / 2)
    return kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))


def stratified_test_counts(labels, test_fraction_denominator: int = 5) -> dict:
    """Return test row counts per label using the largest remainder method, with ties going to the lower label."""
    class_counts = pd.Series(labels).value_counts().to_dict()
    total = sum(class_counts.values())
    test_size = -(-total // test_fraction_denominator)
    quotas = {
        label: count * test_size // total for label, count in class_counts.items()
    }
    labels_by_remainder = sorted(
        class_counts,
        key=lambda label: (-(class_counts[label] * test_size % total), label),
    )
    for label in labels_by_remainder[: test_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas
