"""Per-language interpolated Kneser-Ney character models (Chen and Goodman, 1998), with n-grams counted on Spark.

Texts are lowercased and padded with spaces, and each run of non-letters is collapsed to one space. An n-gram of up to
four characters is packed into a 64-bit integer, 16 bits per character, with the last character in the lowest bits.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterweight.functions.arrays import group_by_keys
from counterweight.llm.hashing import CharacterTable, SortedHashMap, is_letter_or_mark
from counterweight.llm.ragged import Ragged
from counterweight.llm.tasks import MAX_MODEL_BYTES, Materializer, blocks, sanitize_text

ORDER = 4
ALPHABET = 1 << 16
COUNT_BYTES = 4 << 20

# Broadcast overhead on top of the table data: the serialised class code and each language's array headers.
_CODE_BYTES, _LANGUAGE_BYTES = 64 << 10, 2 << 10
_SPACE = ord(" ")
_SURROGATES = range(0xD800, 0xE000)


def _encode_character(character: str) -> int:
    """Map a character to a 16-bit symbol. Letters above U+FFFF are hashed into the otherwise unused surrogate range."""
    code_point = ord(character.lower()[0]) if is_letter_or_mark(character) else _SPACE
    return (
        code_point
        if code_point < ALPHABET
        else _SURROGATES[code_point % len(_SURROGATES)]
    )


_SYMBOLS = CharacterTable(_encode_character, np.int32)


def character_ngrams(text: Ragged) -> Ragged:
    """Return the packed n-gram ending at each symbol of each normalised text."""
    symbols = text.holding(_SYMBOLS[text.values].astype(np.uint16))
    is_letter = symbols.values != _SPACE
    symbols = symbols.where(is_letter | np.roll(is_letter, 1))
    padded = np.insert(symbols.values, np.repeat(symbols.bounds, ORDER), _SPACE)
    # Reverse the buffer so that the four symbols ending at each position can be read as one little-endian integer.
    ngrams = np.ndarray(
        len(padded) - ORDER + 1, "<i8", padded[::-1].astype("<u2"), strides=(2,)
    )[::-1]
    is_letter = padded[ORDER - 2 :] != _SPACE
    return Ragged(ngrams, symbols.bounds + ORDER * np.arange(len(text) + 1)).where(
        is_letter[1:] | is_letter[:-1]
    )


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities (``shares``) and context backoff weights (``backoffs``) for each order."""

    shares: list[SortedHashMap]
    backoffs: list[SortedHashMap]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's last symbol given its context."""
        probability = np.full(len(ngrams), 1 / ALPHABET)
        for order, (discounted_probs, backoffs) in enumerate(
            zip(self.shares, self.backoffs, strict=True), 1
        ):
            suffix = ngrams.view(np.uint64) & np.uint64(ALPHABET**order - 1)
            probability = (
                discounted_probs[suffix] + backoffs[suffix >> 16] * probability
            )
        return probability


def fit_character_models(
    texts: DataFrame,
    languages: list[str],
    max_grams: int | None,
    materialize: Materializer,
) -> list[CharacterModel]:
    """Fit one model for each of ``languages``, using the ``lang`` and ``text`` columns of all rows.

    All n-grams are kept unless the combined models exceed the broadcast size limit or ``max_grams``. In that case, a
    warning is issued and the rarest n-grams are pruned from the largest tables. Their probability mass moves to the
    backoff weights, so every distribution still sums to one.
    """
    texts = texts.select("lang", sanitize_text("text").alias("text"))
    partial_counts = texts.mapInArrow(_count_ngrams, "lang string, gram long, n long")
    highest_order = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    counts = _continuation_counts(highest_order).unionByName(
        highest_order.withColumn("order", F.lit(ORDER))
    )
    # Window partitions are bounded: a context has at most one row per symbol of the alphabet.
    window = Window.partitionBy("lang", "order", F.shiftrightunsigned("gram", 16))
    is_most_frequent = F.row_number().over(window.orderBy(F.desc("n"), "gram")) == 1
    counts = materialize(
        counts.withColumns(
            {"total": F.sum("n").over(window), "is_commonest": is_most_frequent}
        )
    )
    max_bytes = MAX_MODEL_BYTES - _CODE_BYTES - _LANGUAGE_BYTES * len(languages)
    ngrams = counts.join(
        F.broadcast(_compute_discounts_and_cutoffs(counts, max_grams, max_bytes)),
        ["lang", "order"],
    )
    table = (
        ngrams.where("n >= floor")
        .selectExpr("lang", "order", "gram", "(n - discount) / total AS share")
        .toArrow()
    )
    return [
        _build_character_model(table.filter(pc.field("lang") == lang).sort_by("gram"))
        for lang in languages
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for (lang,), rows in group_by_keys(batch, ["lang"]):
            for chunk in blocks(rows["text"], COUNT_BYTES):
                texts = rows["text"][chunk]
                ngrams = [
                    character_ngrams(Ragged.of_code_points(texts[block])).values
                    for block in blocks(texts)
                ]
                unique_ngrams, counts = pc.value_counts(
                    pa.chunked_array(ngrams)
                ).flatten()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(counts)),
                        "gram": unique_ngrams,
                        "n": counts,
                    }
                )


def _continuation_counts(highest_order: DataFrame) -> DataFrame:
    """Count the distinct symbols that precede each lower-order n-gram, rather than its occurrences."""

    def suffix_expr(length_expr: str) -> str:
        return f"gram & shiftrightunsigned(-1L, 64 - 16 * ({length_expr})) AS gram"

    exploded = highest_order.selectExpr(
        "lang", "gram", f"explode(sequence(1, {ORDER - 1})) AS order"
    )
    left_extensions = exploded.selectExpr(
        "lang", "order", suffix_expr("order + 1")
    ).distinct()
    suffixes = left_extensions.selectExpr("lang", "order", suffix_expr("order"))
    return suffixes.groupBy("lang", "order", "gram").agg(F.count("*").alias("n"))


def _compute_discounts_and_cutoffs(
    counts: DataFrame, max_grams: int | None, max_bytes: int
) -> DataFrame:
    """Compute Ney's discount estimate and the lowest count cutoff that fits the budget, per language and order.

    All tables share one size budget. They grow greedily by one count bucket at a time, smallest resulting table first.
    """
    bins = counts.groupBy("lang", "order", F.expr("int(8 * log2(n))"))
    bins = bins.agg(
        F.min("n").alias("n"),
        F.count("*").alias("grams"),
        F.count_if("is_commonest").alias("contexts"),
    )
    window = Window.partitionBy("lang", "order")
    n1, n2 = (F.sum(F.expr(f"IF(n = {n}, grams, 0)")).over(window) + 1 for n in (1, 2))
    running_totals = (
        F.sum(name).over(window.orderBy(F.desc("n"))) for name in ("grams", "contexts")
    )
    candidates = sorted(
        bins.select(*running_totals, "order", "lang", "n", n1 / (n1 + 2 * n2)).collect()
    )
    budget = np.array([np.inf if max_grams is None else max_grams, max_bytes])
    sizes = {}
    cutoffs = {}
    totals = {}
    for ngrams, contexts, order, lang, min_count, discount in candidates:
        key = (lang, order)
        size = np.array(
            [ngrams, SortedHashMap.size_of(ngrams) + SortedHashMap.size_of(contexts)]
        )
        totals[key], size_delta = ngrams, size - sizes.get(key, 0)
        if (size_delta <= budget).all():
            budget, sizes[key], cutoffs[key] = (
                budget - size_delta,
                size,
                (*key, discount, min_count),
            )
    if n_pruned := sum(totals.values()) - sum(ngrams for ngrams, _ in sizes.values()):
        warnings.warn(
            f"The {n_pruned} rarest of {sum(totals.values())} grams do not fit the models.",
            stacklevel=2,
        )
    schema = "lang string, order int, discount double, floor long"
    return counts.sparkSession.createDataFrame(list(cutoffs.values()), schema)


def _build_character_model(table: pa.Table) -> CharacterModel:
    discounted_probs, backoffs = [], []
    for order in range(1, ORDER + 1):
        rows = table.filter(pc.field("order") == order)
        ngrams = rows["gram"].to_numpy().view(np.uint64)
        probs = rows["share"].to_numpy()
        contexts, context_ids = np.unique(ngrams >> 16, return_inverse=True)
        discounted_probs.append(SortedHashMap(ngrams, probs, 0.0))
        backoffs.append(
            SortedHashMap(
                contexts, np.maximum(1.0 - np.bincount(context_ids, probs), 1e-15), 1.0
            )
        )
    return CharacterModel(discounted_probs, backoffs)
