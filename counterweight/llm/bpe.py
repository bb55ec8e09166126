"""Byte-level BPE encoding and decoding, using speculative tokenization with verification.

A token sequence is the BPE encoding of a word if and only if every adjacent pair is *compatible*, meaning that the
pair's bytes encode to that same pair. Greedy longest-match tokenization generates candidates for all words at once, a
vectorized check validates all adjacent pairs, and only words with an incompatible pair fall back to standard merging.

Token ids match the ``tokenizers`` library with ``add_special_tokens=False``. Occurrences of an added token's string
are encoded as that token. Null or empty text produces no tokens.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from counterweight.llm.hashing import SortedHashMap
from counterweight.llm.pieces import distinct_words
from counterweight.llm.ragged import (
    Ragged,
    mark_run_starts,
    expand_ranges,
    iter_row_slices,
)
from counterweight.llm.tasks import BLOCK_ROWS, map_texts, share, to_struct_array
from counterweight.llm.vocabulary import NO_TOKEN, Vocabulary

# Each distinct word is encoded once per block, so large blocks reduce repeated work.
BLOCK_BYTES = 4 << 20
CHUNK_BYTES = 1 << 17
LONG_WORD_BYTES = 64

_NO_RANK = np.iinfo(np.int32).max


class BytePairCodec:
    """Column functions that convert between text and token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self._coder = share(BlockCoder(vocabulary))

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of integer token ids."""
        coder = self._coder

        def encode_texts(texts: pa.Array) -> pa.Array:
            return coder.value.encode(texts).to_lists()

        return map_texts(encode_texts, text, "array<int>", BLOCK_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Null and unknown ids are skipped; invalid UTF-8 becomes replacement characters."""
        coder = self._coder

        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for block in iter_row_slices(
                    batch.offsets.to_numpy(), CHUNK_BYTES, BLOCK_ROWS
                ):
                    yield coder.value.decode(Ragged.of_lists(batch[block]))

        return F.arrow_udf(decode_ids, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning ``packed`` little-endian 32-bit ids and the ``decoded`` text."""
        coder = self._coder

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = coder.value.encode(texts)
            return to_struct_array(
                packed=ids.holding(ids.values.astype("<u4")).to_binary(),
                decoded=coder.value.decode(ids),
            )

        return map_texts(
            encode_and_decode, text, "packed binary, decoded string", BLOCK_BYTES
        )


class BlockCoder:
    """Encode and decode a block of texts. Internally, each byte offset holds the token starting there, or ``NO_TOKEN``."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        left, right, merged = vocabulary.merges.T
        ranks = np.arange(len(merged))
        self._ranks = SortedHashMap(left << 32 | right, ranks, _NO_RANK)
        self._made_by = np.full(len(vocabulary.tokens), -1)
        self._made_by[merged] = ranks
        if np.any(
            (self._made_by[merged] != ranks)
            | (np.maximum(self._made_by[left], self._made_by[right]) >= ranks)
        ):
            raise ValueError(
                "Each token must come from one merge, which follows the merges of its two parts."
            )
        self._build_trie()

    def encode(self, texts: pa.Array) -> Ragged:
        words, word_indices = distinct_words(texts, self.vocabulary.added)
        chunks = iter_row_slices(
            Ragged.of_bytes(words).bounds, CHUNK_BYTES, CHUNK_BYTES
        )
        encoded = pa.chunked_array(
            [self._encode_words(words[chunk]) for chunk in chunks], pa.list_(pa.int32())
        )
        ids = Ragged.of_lists(encoded.combine_chunks().take(word_indices.values))
        return Ragged(ids.values, ids.bounds[word_indices.bounds])

    def decode(self, ids: Ragged) -> pa.Array:
        ids = ids.where((ids.values >= 0) & (ids.values < len(self.vocabulary.tokens)))
        tokens = Ragged.of_bytes(
            self.vocabulary.tokens.take(ids.values.astype(np.int32, copy=False))
        )
        texts = Ragged(tokens.values, tokens.bounds[ids.bounds]).to_binary().to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def propose(self, words: Ragged) -> np.ndarray:
        """Generate candidate tokens by greedy longest match. Long words are segmented to bound the iteration count."""
        segment_counts = -(-words.lengths // LONG_WORD_BYTES)
        starts = expand_ranges(words.bounds[:-1], segment_counts, LONG_WORD_BYTES)
        ends = np.minimum(
            starts + LONG_WORD_BYTES, np.repeat(words.bounds[1:], segment_counts)
        )
        tokens = np.full(len(words.values), NO_TOKEN)
        while len(starts):
            active_starts = starts
            active_ends = ends
            nodes = np.zeros(len(starts), np.int64)
            depth = 0
            while len(active_starts):
                nodes = self._children[nodes << 8 | words.values[active_starts + depth]]
                depth += 1
                node_tokens = self._token_at[nodes]
                matches = np.flatnonzero(node_tokens != NO_TOKEN)
                tokens[active_starts[matches]] = node_tokens[matches]
                extendable = np.flatnonzero(
                    (nodes > 0) & (active_starts + depth < active_ends)
                )
                active_starts = active_starts[extendable]
                active_ends = active_ends[extendable]
                nodes = nodes[extendable]
            starts = starts + self._token_lengths[tokens[starts]]
            starts, ends = starts[starts < ends], ends[starts < ends]
        return tokens

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_RANK,
    ) -> np.ndarray:
        """Return a mask of the pairs whose token boundary is not crossed by any merge ranked below ``rank_limit``.

        Merges adjacent to the boundary are undone in reverse order. At each step, the two symbols on either side of
        the boundary must not merge earlier than the merge just undone. Ties in rank go to the leftmost pair.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            crosses_boundary = self._ranks[left << 32 | right] < rank_limit
            is_compatible[pending[crosses_boundary]] = False
            left_rank = self._made_by[left]
            right_rank = self._made_by[right]
            undo_left = left_rank > right_rank
            unresolved = np.flatnonzero(
                ~crosses_boundary & (undo_left | (right_rank >= 0))
            )
            left = np.where(undo_left, self.vocabulary.merges[left_rank, 1], left)[
                unresolved
            ]
            right = np.where(undo_left, right, self.vocabulary.merges[right_rank, 0])[
                unresolved
            ]
            pending = pending[unresolved]
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[unresolved]
        return is_compatible

    def merge_exactly(self, words: Ragged) -> np.ndarray:
        """Merge each short word's lowest-rank pair per iteration. Long words use a heap to avoid excessive iterations."""
        tokens = self.vocabulary.byte_ids[words.values]
        for word_index in np.flatnonzero(words.lengths > LONG_WORD_BYTES):
            span = slice(words.bounds[word_index], words.bounds[word_index + 1])
            symbols = tokens[span].tolist()
            self.vocabulary.merge(symbols)
            tokens[span] = symbols
        word_indices = words.owners()
        positions = np.flatnonzero(words.lengths[word_indices] <= LONG_WORD_BYTES)
        while len(positions):
            symbols = tokens[positions]
            word_starts = np.flatnonzero(mark_run_starts(word_indices[positions]))
            ranks = self._ranks[symbols << 32 | np.roll(symbols, -1)]
            ranks[word_starts - 1] = _NO_RANK
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(positions)), word_starts
            )
            has_merge = best_pairs >> 32 != _NO_RANK
            selected = best_pairs[has_merge] & 0xFFFFFFFF
            tokens[positions[selected]], tokens[positions[selected + 1]] = (
                self.vocabulary.merges[ranks[selected], 2],
                NO_TOKEN,
            )
            is_active = np.repeat(
                has_merge, np.diff(word_starts, append=len(positions))
            )
            is_active[selected + 1] = False
            positions = positions[is_active]
        return tokens

    def _encode_words(self, unique_words: pa.Array) -> pa.Array:
        words = Ragged.of_bytes(unique_words)
        tokens = self.propose(words)
        candidates = words.holding(tokens).where(tokens != NO_TOKEN)
        pair_starts = np.flatnonzero(candidates.window_starts(2))
        failed_words = candidates.owners()[
            pair_starts[
                ~self.compatible(
                    candidates.values[pair_starts], candidates.values[pair_starts + 1]
                )
            ]
        ]
        failed_words = failed_words[mark_run_starts(failed_words)]
        tokens[
            expand_ranges(words.bounds[failed_words], words.lengths[failed_words])
        ] = self.merge_exactly(words.take(failed_words))
        added_word_indices = pc.index_in(
            pa.array(self.vocabulary.added.keys(), pa.binary()), unique_words
        ).to_pylist()
        for word_index, token in zip(
            added_word_indices, self.vocabulary.added.values(), strict=True
        ):
            if word_index is not None:
                tokens[words.bounds[word_index] : words.bounds[word_index + 1]] = (
                    NO_TOKEN
                )
                tokens[words.bounds[word_index]] = token
        return (
            words.holding(tokens.astype(np.int32)).where(tokens != NO_TOKEN).to_lists()
        )

    def _build_trie(self) -> None:
        """Build a trie of the tokens whose bytes encode back to the same token. No others can appear in an encoding."""
        left, right, merged = self.vocabulary.merges.T
        is_reachable = np.zeros(len(self.vocabulary.tokens), bool)
        is_reachable[self.vocabulary.byte_ids] = True
        is_valid_merge = self.compatible(left, right, np.arange(len(merged)))
        while (
            frontier := is_valid_merge
            & is_reachable[left]
            & is_reachable[right]
            & ~is_reachable[merged]
        ).any():
            is_reachable[merged[frontier]] = True

        token_bytes = Ragged.of_bytes(self.vocabulary.tokens)
        self._token_lengths = token_bytes.lengths
        tokens = np.flatnonzero(is_reachable)
        edges = np.empty(0, np.int64)
        nodes = np.zeros(len(tokens), np.int64)
        for depth in range(self._token_lengths[tokens].max()):
            is_active = self._token_lengths[tokens] > depth
            transitions = (
                nodes[is_active] << 8
                | token_bytes.values[token_bytes.bounds[tokens[is_active]] + depth]
            )
            level_edges, children = np.unique(transitions, return_inverse=True)
            nodes[is_active], edges = len(edges) + 1 + children, np.concatenate(
                [edges, level_edges]
            )
        self._children = SortedHashMap(edges, np.arange(1, len(edges) + 1), 0)
        self._token_at = np.full(len(edges) + 1, NO_TOKEN)
        self._token_at[nodes] = tokens
