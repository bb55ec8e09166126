"""Load the vocabulary and merge rules of a pretrained byte-level BPE tokenizer from a ``tokenizer.json`` file."""

import json
import os
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa

DEFAULT_FILE = "byte_bpe_50k.json"
NO_TOKEN = -1

# Bytes that map to themselves in the byte-to-Unicode encoding. The rest map, in order, to code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary. ``tokens`` maps ids to bytes; ``merges`` has one ``(left, right, merged)`` id row per rank."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    added: dict[str, int]

    @classmethod
    def load(cls, path: str | Path | None = None) -> Self:
        """Load a local tokenizer file, defaulting to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        config = json.loads(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
                "utf-8"
            )
        )
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        non_printable_bytes = [
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        ]
        byte_decoder = {
            0x100 + offset: byte for offset, byte in enumerate(non_printable_bytes)
        }
        tokens = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocab.items()
        }
        byte_to_id = {
            token[0]: token_id for token_id, token in tokens.items() if len(token) == 1
        }
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        tokens |= {
            token_id: content.encode() for content, token_id in added_tokens.items()
        }
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(
            pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
                pa.large_binary(),
            ),
            np.array([byte_to_id[byte] for byte in range(256)]),
            np.array(merges, np.int64).reshape(-1, 3),
            added_tokens,
        )

    def merge(self, symbols: list[int]) -> int:
        """Apply BPE merges to one word's symbols in place and return the number of merges.

        A heap yields the lowest-ranked adjacent pair (leftmost on ties) and a doubly linked list tracks its
        neighbours, so a word of n bytes takes O(n log n). A symbol merged into its left neighbour is set to
        ``NO_TOKEN``, and stale heap entries are skipped when popped.
        """
        get_rank = self._rank_of_pair.get
        rules = self._rules
        size = len(symbols)
        heap = [
            rank | pos
            for pos in range(size - 1)
            if (rank := get_rank(symbols[pos] << 32 | symbols[pos + 1])) is not None
        ]
        heapify(heap)
        next_links = list(range(1, size + 2))
        prev_links = list(range(-1, size))
        # One sentinel serves as the neighbour both past the end and, at index -1, before the start.
        symbols.append(NO_TOKEN)
        num_merges = 0
        while heap:
            entry = heappop(heap)
            left, right, merged_id = rules[entry >> 32]
            pos = entry & 0xFFFFFFFF
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            num_merges += 1
            symbols[pos], symbols[right_pos] = merged_id, NO_TOKEN
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := get_rank(symbols[prev_pos] << 32 | merged_id)) is not None:
                heappush(heap, rank | prev_pos)
            if (rank := get_rank(merged_id << 32 | symbols[next_pos])) is not None:
                heappush(heap, rank | pos)
        symbols.pop()
        return num_merges

    @cached_property
    def _rules(self) -> list[list[int]]:
        return self.merges.tolist()

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        """Map each packed id pair to its rank, shifted left to leave room for a position in a heap entry."""
        return {
            left << 32 | right: rank << 32
            for rank, (left, right, _) in enumerate(self._rules)
        }


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only byte-level BPE tokenizers without a normaliser, affixes or dropout are supported."
        )
