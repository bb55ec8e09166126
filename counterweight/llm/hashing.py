"""Vectorised 64-bit hashing of words and windows, plus lookup tables keyed by hash or character."""

import sys
import unicodedata
from collections.abc import Callable

import numpy as np

from counterweight.llm.ragged import Ragged, lengths_to_bounds, expand_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the content of each span, eight bytes at a time."""
    starts = starts * values.itemsize
    ends = ends * values.itemsize
    chunk_counts = (ends - starts + 7) >> 3
    offsets = expand_ranges(starts, chunk_counts, 8)
    remaining = np.repeat(ends, chunk_counts) - offsets
    chunks = sliding_uint64(values.view(np.uint8))[offsets] & LOW_BYTE_MASKS.take(
        remaining, mode="clip"
    )
    return Ragged(
        mix64(chunks + remaining.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_bounds(chunk_counts),
    ).sums()


def hash_windows(words: Ragged, width: int, stride: int = 1) -> Ragged:
    """Hash every sequence of ``width`` word hashes spaced ``stride`` apart within a row."""
    hashes = words.values.copy()
    for shift in range(stride, width * stride, stride):
        hashes *= GOLDEN_RATIO_64
        hashes[:-shift] += words.values[shift:]
    return words.holding(mix64(hashes)).where(
        words.window_starts((width - 1) * stride + 1)
    )


def hash_ranges(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash ranges of word hashes consistently with ``hash_windows``, at a cost independent of range length."""
    powers = np.cumprod(np.full(len(words), GOLDEN_RATIO_64))
    inverse_powers = np.cumprod(
        np.full(len(words), pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(words * inverse_powers))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * powers[ends - 1])


class SortedHashMap:
    """A read-only map with unique 64-bit keys, stored as a sorted array of collision-free hashes.

    A directory indexed by the leading hash bits points into the array, so a lookup takes about one probe.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        hashes = keys.view(np.uint64) * GOLDEN_RATIO_64
        order = np.argsort(hashes)
        prefix_bits = len(keys).bit_length() + 1
        self._shift = 64 - prefix_bits
        self._hashes = np.append(hashes[order], ~np.uint64(0))
        self._values = np.append(values[order], values.dtype.type(default))
        prefixes = np.arange(1 << prefix_bits, dtype=np.uint64) << self._shift
        self._directory = np.searchsorted(self._hashes, prefixes).astype(np.int32)

    @staticmethod
    def size_of(num_keys: int) -> int:
        """Return the size in bytes of a map with ``num_keys`` keys and 64-bit values, including its directory."""
        return 16 * (num_keys + 1) + (8 << num_keys.bit_length())

    def __len__(self) -> int:
        return len(self._hashes) - 1

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.view(np.uint64) * GOLDEN_RATIO_64
        indices = self._directory[(hashes >> self._shift).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self._hashes[indices] < hashes)
        while len(pending):
            indices[pending] += 1
            pending = pending[self._hashes[indices[pending]] < hashes[pending]]
        return np.where(
            self._hashes[indices] == hashes, self._values[indices], self._values[-1]
        )


class CharacterTable:
    """Apply a per-character function to arrays of code points, caching the result for each distinct character."""

    def __init__(self, function: Callable[[str], int], dtype: type = np.int8):
        self._function, self._dtype = function, dtype
        self._known: np.ndarray | None = None

    def __reduce__(self):
        return type(self), (self._function, self._dtype)

    def __getitem__(self, code_points: np.ndarray) -> np.ndarray:
        if self._known is None:
            self._known = np.full(sys.maxunicode + 1, -1, self._dtype)
        results = self._known.take(code_points)
        if results.min(initial=0) >= 0:
            return results
        for code_point in np.unique(code_points[results < 0]).tolist():
            self._known[code_point] = self._function(chr(code_point))
        return self._known.take(code_points)


def is_letter_or_mark(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


LOWER_CASE = CharacterTable(lambda character: ord(character.lower()[0]), np.int32)
