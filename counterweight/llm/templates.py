"""Normalize texts to templates by replacing numbers, names and units with typed placeholders.

"Mia walks 3.5 km" and "Jon Ross walks twelve miles" both become ``NAME walks NUMBER UNIT``. Case, spacing and
punctuation are otherwise ignored. A name is a capitalised word other than a common function word. A unit is a currency
or percent sign, or a known unit word after a number. Adjacent words of the same placeholder type merge into one slot.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from counterweight.llm.hashing import CharacterTable, SortedHashMap, mix64
from counterweight.llm.ragged import Ragged, mark_run_starts
from counterweight.llm.words import DIGITS, GAP, SIGNS, Words, kind_of

WORD, NUMBER, NAME, UNIT = range(4)

# English number words, units of measure, and function words that often start a sentence.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
UNIT_WORDS = """mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches ft
    foot feet yd yard mi mile acre hectare mg g kg milligram gram kilogram ton tonne oz ounce lb pound ml l milliliter
    millilitre liter litre cup pint quart gallon sec second min minute h hr hour day week month year mph kph degree
    celsius fahrenheit kelvin joule watt volt newton calorie kb mb gb byte percent cent dollar euro yen
    rupee""".split()
FUNCTION_WORDS = """a after all an and are as at before but by calculate can do does each explain find for from give
    given he her his how i if in is it its of on she so solve suppose that the their then there these they this to was
    we what when where which while who why with you""".split()

_FUNCTION_WORD = 4
_PLACEHOLDERS = mix64(np.arange(4, dtype=np.uint64))


def _classify_character(character: str) -> int:
    kind = kind_of(character)
    return (
        kind
        if kind != SIGNS or character in "%°" or unicodedata.category(character) == "Sc"
        else GAP
    )


_CHARACTER_CLASSES = CharacterTable(_classify_character)


def _build_lexicon() -> SortedHashMap:
    types = {
        **dict.fromkeys(
            (unit + suffix for unit in UNIT_WORDS for suffix in ("", "s")), UNIT
        ),
        **dict.fromkeys(NUMBER_WORDS, NUMBER),
        **dict.fromkeys(FUNCTION_WORDS, _FUNCTION_WORD),
    }
    hashes = Words.of(pa.array(list(types)), _CHARACTER_CLASSES).hashes.values
    return SortedHashMap(hashes, np.array(list(types.values()), np.int8), WORD)


_LEXICON = _build_lexicon()


@dataclass(frozen=True)
class Tokenization:
    """Hashed ``tokens`` used to match texts, with each token's type and the hash of its original words."""

    tokens: Ragged
    types: np.ndarray
    values: np.ndarray


def build_tokenizations(texts: pa.Array) -> tuple[Tokenization, Tokenization]:
    """Return literal and template tokenizations. The literal one still matches if case changes break name detection."""
    words = _words(texts)
    hashes = words.hashes
    types = _classify_tokens(words)
    is_slot_boundary = np.append(mark_run_starts(types) | (types == WORD), True)
    is_slot_boundary[hashes.bounds] = True
    slot_bounds = np.flatnonzero(is_slot_boundary)
    values = Ragged(hashes.values, slot_bounds).sums()
    slot_types = types[slot_bounds[:-1]]
    tokens = np.where(slot_types == WORD, values, _PLACEHOLDERS.take(slot_types))
    template = Tokenization(
        Ragged(tokens, np.searchsorted(slot_bounds, hashes.bounds)), slot_types, values
    )
    return Tokenization(hashes, np.zeros_like(types), hashes.values), template


def _words(texts: pa.Array) -> Words:
    """Split texts into words, treating a period or comma between digits as part of the number."""
    text = Ragged.of_code_points(texts)
    kinds = _CHARACTER_CLASSES[text.values]
    is_digit = kinds == DIGITS
    between_digits = (
        np.flatnonzero(is_digit[:-2] & is_digit[2:] & text.window_starts(3)[:-2]) + 1
    )
    kinds[
        between_digits[np.isin(text.values[between_digits], (ord("."), ord(",")))]
    ] = DIGITS
    return Words.of_kinds(text, kinds)


def _classify_tokens(words: Words) -> np.ndarray:
    lexicon_types = _LEXICON[words.hashes.values]
    is_number = (words.kinds == DIGITS) | (lexicon_types == NUMBER)
    follows_number = np.roll(is_number & words.hashes.window_starts(2), 1)
    types = np.zeros_like(lexicon_types)
    types[words.is_upper(words.starts) & (lexicon_types != _FUNCTION_WORD)] = NAME
    types[(words.kinds == SIGNS) | (lexicon_types == UNIT) & follows_number] = UNIT
    types[is_number] = NUMBER
    return types
