"""Pre-tokenize texts into words for byte-level BPE. Merges never cross word boundaries.

A word is an English contraction suffix; a run of letters, of numbers or of other symbols with an optional leading
space; or a run of whitespace, excluding its last character if more text follows. The rules are vectorised over
character arrays, which is many times faster than matching a regex word by word.
"""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from counterweight.llm.hashing import CharacterTable
from counterweight.llm.ragged import Ragged, lengths_to_bounds
from counterweight.llm.tasks import blocks

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# The characters with Unicode's White_Space property.
WHITE_SPACE = re.compile(
    "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
)

_SPACE, _LETTER, _NUMBER, _SIGN = range(4)


def _classify_character(character: str) -> int:
    """Classify a character using Arrow, which, like tokenizer libraries, has a newer Unicode version than Python."""
    if WHITE_SPACE.match(character):
        return _SPACE
    if pc.utf8_is_alpha(character).as_py():
        return _LETTER
    return _NUMBER if pc.utf8_is_numeric(character).as_py() else _SIGN


_CHARACTER_CLASSES = CharacterTable(_classify_character)


def distinct_words(
    texts: pa.Array, added_tokens: Iterable[str]
) -> tuple[pa.Array, Ragged]:
    """Return the distinct words and each text as indices into them. Each of ``added_tokens`` is a single word."""
    pattern = re.compile(
        "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or "(?!)"
    )
    words, counts = zip(
        *(_pretokenize(texts[block], pattern) for block in blocks(texts)), strict=True
    )
    encoded = pc.dictionary_encode(pa.concat_arrays(words))
    return encoded.dictionary, Ragged(
        encoded.indices.to_numpy(), lengths_to_bounds(np.concatenate(counts))
    )


def _pretokenize(
    texts: pa.Array, added_token_pattern: re.Pattern
) -> tuple[pa.Array, np.ndarray]:
    utf8_bytes = Ragged.of_bytes(texts).values
    chars = Ragged.of_code_points(texts)
    code_points = chars.values
    char_classes = _CHARACTER_CLASSES[chars.values]
    added_token_spans = [
        (text_start + match.start(), text_start + match.end())
        for text_start, text in zip(
            chars.bounds.tolist(), texts.to_pylist(), strict=False
        )
        for match in added_token_pattern.finditer(text)
    ]
    is_hard_boundary = np.zeros(len(code_points) + 1, bool)
    is_hard_boundary[chars.bounds] = is_hard_boundary[
        np.array(added_token_spans, np.int64)
    ] = True

    is_boundary = is_hard_boundary.copy()
    class_changed = char_classes[1:] != char_classes[:-1]
    is_boundary[1:-1] |= class_changed & (code_points[:-1] != ord(" "))
    is_boundary[:-2] |= (
        class_changed & (char_classes[:-1] == _SPACE) & ~is_hard_boundary[1:-1]
    )
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    for start, end in added_token_spans:
        is_boundary[start + 1 : end] = False

    starts = np.flatnonzero(is_boundary)
    byte_offsets = np.flatnonzero(np.append(utf8_bytes & 0xC0 != 0x80, True))
    return Ragged(utf8_bytes, byte_offsets[starts]).to_binary(), np.diff(
        np.searchsorted(starts, chars.bounds)
    )
