"""How the corpus operators run on Spark: text in blocks, models of checked size, and scratch tables between steps."""

import pickle
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from counterweight.functions.sql import quote_identifier
from counterweight.llm.ragged import Ragged, mark_run_starts, iter_row_slices
from counterweight.operators.lookups import broadcast_if_fits
from counterweight.session import SHUFFLE_CLEANUP_SETTINGS, temporary_settings
from counterweight.sources.scratch import materialized

BLOCK_BYTES = 1 << 18
BLOCK_ROWS = 4096
MAX_MODEL_BYTES = 256 << 20

Materializer = Callable[[DataFrame], DataFrame]


def sanitize_text(text: Column | str) -> Column:
    """A text in which null is empty and bytes that are not UTF-8 are replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Slices of about ``max_bytes``, which bound a task's working memory and keep it in the processor's cache."""
    return iter_row_slices(Ragged.of_bytes(texts).bounds, max_bytes, BLOCK_ROWS)


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    text: Column | str,
    returns: str,
    max_bytes: int = BLOCK_BYTES,
) -> Column:
    """The column that ``function`` computes from one block of whole texts at a time."""

    def by_block(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in blocks(texts, max_bytes):
                yield function(texts[block])

    by_block.__name__ = function.__name__
    return F.arrow_udf(by_block, returns)(sanitize_text(text))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches anew so that none ends inside a group. The caller must keep groups bounded."""
    rest = []
    for batch in batches:
        if batch.num_rows:
            rows = pa.concat_batches([*rest, batch])
            last = np.flatnonzero(
                mark_run_starts(*(rows[key].to_numpy() for key in keys))
            )[-1]
            rest = [rows[last:]]
            if last:
                yield rows[:last]
    yield from rest


class _PickleWrapper:
    """Unpickles as the object that it wraps. Broadcasts use plain pickle, which would not ship that object's code."""

    def __init__(self, model: object):
        self.payload = cloudpickle.dumps(model)

    def __reduce__(self):
        return pickle.loads, (self.payload,)


def share(model: object) -> Broadcast:
    """Broadcast a model after checking its size. Each Python worker loads it once.

    Its class travels with it, so its methods must not refer to scratch tables or other state of the application.
    """
    pickled = _PickleWrapper(model)
    if len(pickled.payload) > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {len(pickled.payload)} bytes is too large to broadcast; lower its size settings."
        )
    return SparkSession.active().sparkContext.broadcast(pickled)


@contextmanager
def scratch_tables() -> Iterator[Materializer]:
    """Yield a function that writes rows to the shared folder and reads them back. The tables last for the block.

    A step that is stored survives lost executors, so its shuffle files are freed as soon as it is written.
    """
    with ExitStack() as tables:

        def store(rows: DataFrame) -> DataFrame:
            with temporary_settings(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
                return tables.enter_context(materialized(rows))

        yield store


def with_join_hint(stored: DataFrame, row_bytes: str = "64") -> DataFrame:
    """Measure a stored table, and have it broadcast if it is small and shuffled if not."""
    return broadcast_if_fits(
        stored, stored.selectExpr(f"sum({row_bytes})").first()[0] or 0
    )


def merge_columns(rows: DataFrame, added: Mapping[str, Column]) -> list[Column]:
    """The columns of ``rows``, for use after a join, with ``added`` ones in place of those of the same name."""
    kept = {name.lower(): rows[quote_identifier(name)] for name in rows.columns}
    return list(
        (kept | {name: column.alias(name) for name, column in added.items()}).values()
    )
