"""Count the byte-level BPE tokens of texts without producing their ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from counterweight.llm.pieces import distinct_words
from counterweight.llm.tasks import map_texts, share
from counterweight.llm.vocabulary import Vocabulary

BLOCK_BYTES = 4 << 20
MAX_CACHED_WORDS = 650_000
MAX_CACHED_WORD_BYTES = 32


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Count a text's tokens by summing each word's byte length minus its number of heap-based BPE merges.

    No special tokens are inserted, and each occurrence of an added token counts as one. Null and empty texts return 0.
    """
    broadcast_counter = share(TokenCounter(vocabulary))

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_counter.value.count_texts(texts))

    return map_texts(count_tokens, text, "long", BLOCK_BYTES)


class TokenCounter:
    """Counts tokens in one Python worker, caching the counts of up to ``capacity`` short words."""

    def __init__(self, vocabulary: Vocabulary, capacity: int = MAX_CACHED_WORDS):
        self._vocabulary = vocabulary
        self._capacity = capacity
        self._byte_ids = vocabulary.byte_ids.tolist()
        self._added = {content.encode() for content in vocabulary.added}
        self._known: dict[bytes, int] = {}

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        words, word_indices = distinct_words(texts, self._vocabulary.added)
        get_cached_count = self._known.get
        counts = np.array(
            [
                get_cached_count(word) or self._count_word(word)
                for word in words.to_numpy(False)
            ],
            np.int64,
        )
        return word_indices.holding(counts.take(word_indices.values)).sums()

    def _count_word(self, word: bytes) -> int:
        count = (
            1
            if word in self._added
            else len(word) - self._vocabulary.merge([self._byte_ids[b] for b in word])
        )
        if len(word) <= MAX_CACHED_WORD_BYTES:
            if len(self._known) >= self._capacity:
                self._known.clear()
            self._known[word] = count
        return count
