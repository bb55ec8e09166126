"""Compute each text's set of word shingles as 64-bit hashes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from counterweight.llm.hashing import hash_spans, hash_windows, mix64
from counterweight.llm.ragged import Ragged, lengths_to_bounds
from counterweight.llm.tasks import map_texts, to_struct_array


def shingle_set(text: Column | str, width: int, sample_fraction: float = 1.0) -> Column:
    """Return a text's distinct ``width``-word shingle hashes in the lowest ``sample_fraction`` of the hash space.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than ``width`` words yields
    a single shingle of all its words, and a text with no words yields none.
    """
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def compute_shingles(texts: pa.Array) -> pa.Array:
        hashes = _shingles(texts, width)
        sets = hashes.where(hashes.values <= max_hash).distinct()
        return sets.holding(sets.values.view(np.int64)).to_lists()

    return map_texts(compute_shingles, text, "array<long>")


def shingle_summary(text: Column | str, width: int) -> Column:
    """Return the ``size`` and 128-bit ``digest`` of a text's shingle set."""

    def summarize_shingles(texts: pa.Array) -> pa.Array:
        sets = _shingles(texts, width).distinct()
        digest_halves = np.column_stack(
            [sets.sums(), sets.holding(mix64(sets.values)).sums()]
        )
        return to_struct_array(
            size=sets.lengths,
            digest=Ragged(
                digest_halves.ravel(), 2 * np.arange(len(sets) + 1)
            ).to_binary(),
        )

    return map_texts(summarize_shingles, text, "size long, digest binary")


def _shingles(texts: pa.Array, width: int) -> Ragged:
    text = Ragged.of_bytes(texts)
    data = text.values
    starts, ends = text.holding(
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    ).runs()
    lowercased = data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(
        ord("a") - ord("A")
    )
    word_counts = starts.lengths
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    word_hashes = np.insert(
        hash_spans(lowercased, starts.values, ends),
        np.repeat(starts.bounds[1:], padding),
        0,
    )
    return hash_windows(
        Ragged(word_hashes, lengths_to_bounds(word_counts + padding)), width
    )
