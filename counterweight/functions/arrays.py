"""Move between Arrow batches and NumPy arrays inside tasks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_GROUPS_IN_MEMORY = 128


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack a non-empty column of equally long arrays. Null elements become NaN."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """One array per matrix row. NaN becomes null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def finite_numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.to_numpy(zero_copy_only=False)
    return values[np.isfinite(values)]


def group_by_keys(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield every combination of key values in a batch, with the rows that have it."""
    if not keys:
        if batch.num_rows:
            yield (), batch
        return
    numbered = pa.table(
        {**{key: batch[key] for key in keys}, "_row": np.arange(batch.num_rows)}
    )
    groups = numbered.group_by(list(keys), use_threads=False).aggregate(
        [("_row", "list")]
    )
    for values, rows in zip(
        groups.select(list(keys)).to_pylist(), groups["_row_list"], strict=True
    ):
        yield tuple(values.values()), (
            batch if groups.num_rows == 1 else batch.take(rows.values)
        )


def reduce_by_keys(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    measure: Callable[[list[pa.Array]], np.ndarray],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
    to_columns: Callable[[np.ndarray], dict[str, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """The map side of an aggregate that NumPy computes, for ``mapInArrow``.

    The keys are a batch's first columns and ``measure`` gets the others. A group may be emitted more than once.
    """
    groups: dict[tuple, np.ndarray] = {}

    def flush(source: pa.Schema) -> Iterator[pa.RecordBatch]:
        while groups:
            values, state = groups.popitem()
            partial = pa.record_batch(to_columns(state))
            for position, (key, value) in enumerate(zip(keys, values, strict=True)):
                repeated = pa.repeat(
                    pa.scalar(value, source.field(key).type), partial.num_rows
                )
                partial = partial.add_column(position, key, repeated)
            yield partial

    for batch in batches:
        for values, members in group_by_keys(batch, keys):
            state = measure(members.columns[len(keys) :])
            groups[values] = merge(groups[values], state) if values in groups else state
            if len(groups) >= MAX_GROUPS_IN_MEMORY:
                yield from flush(batch.schema)
    if groups:
        yield from flush(batch.schema)
