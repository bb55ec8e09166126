"""Tokenize batches of text in any script into hashed words."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from counterweight.llm.hashing import (
    LOWER_CASE,
    CharacterTable,
    hash_spans,
    is_letter_or_mark,
)
from counterweight.llm.ragged import Ragged

GAP, LETTERS, DIGITS, SIGNS = range(4)


def kind_of(character: str) -> int:
    if is_letter_or_mark(character):
        return LETTERS
    if character.isnumeric():
        return DIGITS
    return GAP if character.isspace() else SIGNS


CLASSES_WITH_SYMBOLS = CharacterTable(kind_of)
CLASSES_WITHOUT_SYMBOLS = CharacterTable(
    lambda character: LETTERS if kind_of(character) in (LETTERS, DIGITS) else GAP
)


@dataclass(frozen=True)
class Words:
    """Runs of a single character class, with their lower-case ``hashes``, classes and offsets into ``points``."""

    hashes: Ragged
    kinds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    points: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, class_table: CharacterTable) -> Self:
        code_points = Ragged.of_code_points(texts)
        return cls.of_kinds(code_points, class_table[code_points.values])

    @classmethod
    def of_kinds(cls, code_points: Ragged, char_classes: np.ndarray) -> Self:
        starts, ends = code_points.holding(char_classes).runs()
        hashes = starts.holding(
            hash_spans(LOWER_CASE[code_points.values], starts.values, ends)
        )
        return cls(
            hashes, char_classes[starts.values], starts.values, ends, code_points.values
        )

    def is_upper(self, offsets: np.ndarray) -> np.ndarray:
        code_points = self.points[offsets]
        return LOWER_CASE[code_points] != code_points
