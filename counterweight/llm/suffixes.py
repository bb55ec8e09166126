"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007) for the text within a single task."""

import numpy as np

from counterweight.llm.hashing import LOW_BYTE_MASKS, sliding_uint64
from counterweight.llm.ragged import Ragged, mark_run_starts, iter_row_slices

GRAM = 8
SLAB_SUFFIXES = 1 << 13


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of ``data``, sorted on at least the first ``depth`` bytes of each zero-padded suffix.

    Suffixes are first bucketed by their leading ``GRAM`` bytes, and each points to its bucket. A bucket with a common
    prefix of d bytes is sorted by the pointers of the suffixes d bytes later, and its sub-buckets are refined in turn.
    Buckets are processed in chunks and pointers are updated in place, so later chunks skip already sorted prefixes.
    """
    prefixes = sliding_uint64(data).byteswap()
    suffix_array = np.argsort(prefixes)
    is_bucket_start = mark_run_starts(prefixes[suffix_array])
    # A bucket's id is its first slot in the suffix array. Bucket -1 is the sentinel for positions past the end.
    pointers = np.full(len(data) + max(depth, GRAM), -1, np.int32)
    pointers[suffix_array] = _bucket_starts(is_bucket_start, np.arange(len(data)))
    prefix_lengths = np.full(len(data) + 1, GRAM, np.int32)
    prefix_lengths[-1] = depth

    unsorted_slots = np.flatnonzero(~_is_singleton_bucket(is_bucket_start))
    bucket_bounds = np.append(
        np.flatnonzero(is_bucket_start[unsorted_slots]), len(unsorted_slots)
    )
    for chunk in iter_row_slices(bucket_bounds, SLAB_SUFFIXES, SLAB_SUFFIXES):
        slots = unsorted_slots[bucket_bounds[chunk.start] : bucket_bounds[chunk.stop]]
        while len(slots):
            suffixes = suffix_array[slots]
            current_buckets = pointers[suffixes].astype(np.int64)
            offsets = prefix_lengths[current_buckets]
            successor_buckets = pointers[suffixes + offsets]
            keys = (current_buckets << 32) + successor_buckets
            order = np.argsort(keys)
            suffixes = suffixes[order]
            is_bucket_start = mark_run_starts(keys[order])
            sorted_depths = np.minimum(
                offsets + prefix_lengths.take(successor_buckets[order]), depth
            )
            sub_buckets = _bucket_starts(is_bucket_start, slots)
            suffix_array[slots], pointers[suffixes], prefix_lengths[sub_buckets] = (
                suffixes,
                sub_buckets,
                sorted_depths,
            )
            slots = slots[
                ~_is_singleton_bucket(is_bucket_start) & (sorted_depths < depth)
            ]
    return suffix_array


def mark_first_occurrences(texts: Ragged, length: int) -> np.ndarray:
    """Mark the start of the first occurrence of each ``length``-byte substring. Substrings never span rows."""
    suffix_array = build_suffix_array(texts.values, length)
    starts = suffix_array[texts.window_starts(length)[suffix_array]]
    packed_bytes = np.ascontiguousarray(sliding_uint64(texts.values))
    duplicate_indices = np.arange(1, len(starts))
    for offset in range(0, length, 8):
        difference = (
            packed_bytes[starts[duplicate_indices] + offset]
            ^ packed_bytes[starts[duplicate_indices - 1] + offset]
        )
        duplicate_indices = duplicate_indices[
            difference & LOW_BYTE_MASKS[min(8, length - offset)] == 0
        ]
    mask = np.zeros(len(texts.values), bool)
    mask[
        np.minimum.reduceat(
            starts, np.delete(np.arange(len(starts)), duplicate_indices)
        )
    ] = True
    return mask


def _bucket_starts(is_bucket_start: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(slots * is_bucket_start)


def _is_singleton_bucket(is_bucket_start: np.ndarray) -> np.ndarray:
    return is_bucket_start & np.append(is_bucket_start[1:], True)
