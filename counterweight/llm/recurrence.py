"""Detect duplicate 64-bit keys among many small records without creating a Spark row per record.

Each task sorts a chunk of records by key and emits one packed row per key range. To avoid skew, a key duplicated within
the chunk is sent to its range only once, and its records are distributed evenly across all ranges.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from counterweight.llm.hashing import GOLDEN_RATIO_64
from counterweight.llm.ragged import mark_run_starts
from counterweight.session import get_parallelism

CHUNK_RECORDS = 1 << 18
RANGE_RECORDS = 1 << 18

_SQL_TYPES = {"int32": "int", "int64": "long"}

RecordExtractor = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]


def filter_by_key_recurrence(
    rows: DataFrame,
    extract_records: RecordExtractor,
    record_dtype: np.dtype,
    estimated_count: float,
    shared: bool,
) -> DataFrame:
    """Return records whose unsigned ``key`` is duplicated (``shared=True``) or unique, dropping the key field.

    ``extract_records`` converts batches of ``rows`` to arrays of ``record_dtype``. ``estimated_count`` is the
    approximate total number of records; it sizes the key ranges and does not affect the result.
    """
    num_ranges = max(
        math.ceil(estimated_count / RANGE_RECORDS), get_parallelism(rows.sparkSession)
    )
    fields = [name for name in record_dtype.names if name != "key"]

    def pack_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        boundaries = np.arange(1, num_ranges, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // num_ranges
        )
        for chunk in _iter_chunks(extract_records(batches)):
            # An odd multiplier keeps keys distinct and spreads them evenly, even if they are all small.
            chunk["key"] *= GOLDEN_RATIO_64
            chunk = chunk.take(np.argsort(chunk["key"]))
            is_duplicate = _mark_duplicate_keys(chunk["key"])
            singletons = chunk.compress(~is_duplicate)
            duplicate_keys = chunk["key"][is_duplicate & mark_run_starts(chunk["key"])]
            duplicate_splits = np.array_split(
                chunk.compress(is_duplicate & shared), num_ranges
            )
            rotation = int(chunk["key"].sum()) % num_ranges
            splits_by_column = {
                "singles": np.split(
                    singletons, np.searchsorted(singletons["key"], boundaries)
                ),
                "recurring_keys": np.split(
                    duplicate_keys, np.searchsorted(duplicate_keys, boundaries)
                ),
                "recurring": duplicate_splits[rotation:] + duplicate_splits[:rotation],
            }
            nonempty_ranges = [
                range_id
                for range_id in range(num_ranges)
                if any(len(splits[range_id]) for splits in splits_by_column.values())
            ]
            packed_columns = {
                name: [splits[range_id].tobytes() for range_id in nonempty_ranges]
                for name, splits in splits_by_column.items()
            }
            yield pa.record_batch({"range": nonempty_ranges} | packed_columns)

    def filter_range(packed_rows: pa.Table) -> pa.Table:
        def unpack(name: str, dtype: np.dtype) -> np.ndarray:
            return np.frombuffer(b"".join(packed_rows[name].to_pylist()), dtype)

        singletons = unpack("singles", record_dtype)
        keys = np.concatenate(
            [singletons["key"], unpack("recurring_keys", record_dtype["key"])]
        )
        order = np.argsort(keys)
        is_duplicate = np.empty(len(keys), bool)
        is_duplicate[order] = _mark_duplicate_keys(keys[order])
        matches = np.concatenate(
            [
                singletons.compress(is_duplicate[: len(singletons)] == shared),
                unpack("recurring", record_dtype),
            ]
        )
        return pa.table({name: matches[name].copy() for name in fields})

    packed_df = rows.mapInArrow(
        pack_records,
        "range long, singles binary, recurring_keys binary, recurring binary",
    )
    schema = ", ".join(
        f"{name} {_SQL_TYPES[record_dtype[name].name]}" for name in fields
    )
    return packed_df.groupBy("range").applyInArrow(filter_range, schema)


def _iter_chunks(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        size += len(array)
        if size >= CHUNK_RECORDS:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)


def _mark_duplicate_keys(sorted_keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that occur more than once in a sorted array."""
    equals_previous = np.zeros(len(sorted_keys) + 1, bool)
    equals_previous[1:-1] = sorted_keys[1:] == sorted_keys[:-1]
    return equals_previous[1:] | equals_previous[:-1]
