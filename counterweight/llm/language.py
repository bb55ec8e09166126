"""Identify a text's language by selecting the character model with the lowest per-symbol cross-entropy."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterweight.functions.arrays import to_matrix, to_vectors
from counterweight.functions.draws import random_unit
from counterweight.llm.hashing import CharacterTable
from counterweight.llm.kneser_ney import (
    CharacterModel,
    character_ngrams,
    fit_character_models,
)
from counterweight.llm.ragged import Ragged
from counterweight.llm.tasks import map_texts, scratch_tables, share, to_struct_array

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MIN_TEXTS_TO_CALIBRATE = 20
BLOCK_BYTES = 1 << 20
# Texts vary in style, so a cross-entropy estimate stops gaining precision beyond roughly this many symbols.
SATURATION_LENGTH = 500

_IS_LETTER = CharacterTable(str.isalpha)
_TEMPERATURES = np.geomspace(0.1, 20, 24)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and their calibration parameters.

    ``usual`` is each language's baseline cross-entropy on its own texts. ``tolerance`` controls how far a text may
    exceed that baseline before it is rejected.
    """

    languages: list[str]
    models: list[CharacterModel]
    usual: np.ndarray
    tolerance: float = np.inf
    temperature: float = 1.0

    def identify(self, text: Column | str) -> Column:
        """Return the most likely ``language``, its ``confidence`` and its ``cross_entropy`` in nats per symbol.

        ``rejected`` flags texts that are outliers even for the best model and are probably in an unknown language;
        their confidence decays towards 0. Ties are broken alphabetically by language. Null texts, texts without
        letters, and all texts if there was no training data, are labelled ``und`` and rejected with a confidence of 0.
        """
        broadcast_identifier = share(self)

        def identify_language(texts: pa.Array) -> pa.Array:
            return broadcast_identifier.value._identify(texts)

        schema = (
            "language string, confidence double, cross_entropy double, rejected boolean"
        )
        return map_texts(identify_language, text, schema, BLOCK_BYTES)

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a text-by-language cross-entropy matrix and each text's symbol count (0 if it has no letters)."""
        code_points = Ragged.of_code_points(texts)
        ngrams = character_ngrams(code_points)
        encoded = pc.dictionary_encode(ngrams.values)
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.int64)
        log_likelihoods = np.zeros((len(texts), len(self.models)))
        for column, model in enumerate(self.models):
            log_likelihoods[:, column] = ngrams.holding(
                np.log(model.probabilities(unique_ngrams)).take(indices)
            ).sums()
        has_letter = code_points.holding(
            _IS_LETTER[code_points.values].view(bool)
        ).sums(bool)
        return (
            -log_likelihoods / ngrams.lengths.clip(1)[:, None],
            ngrams.lengths * has_letter,
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        entropies, lengths = self.cross_entropies(texts)
        predictions = np.full(len(texts), UNDETERMINED, object)
        confidence = np.zeros(len(texts))
        min_entropy = np.full(len(texts), np.nan)
        rejected = np.ones(len(texts), bool)
        if self.languages:
            rows = np.flatnonzero(lengths)
            entropies = entropies[rows]
            certainty = _certainty(lengths[rows])
            best_lang, min_entropy[rows] = entropies.argmin(axis=1), entropies.min(
                axis=1
            )
            excess = (
                (min_entropy[rows] - self.usual[best_lang]) * certainty - self.tolerance
            ).clip(0)
            predictions[rows], rejected[rows] = (
                np.array(self.languages, object)[best_lang],
                excess > 0,
            )
            log_posteriors = _log_posteriors(entropies, certainty, self.temperature)
            confidence[rows] = np.exp(
                log_posteriors.max(axis=1) - excess / self.temperature
            )
        return to_struct_array(
            language=pa.array(predictions, pa.string()),
            confidence=confidence,
            cross_entropy=pa.array(min_entropy, from_pandas=True),
            rejected=rejected,
        )


def fit_language_identifier(
    docs: DataFrame,
    max_grams: int | None = None,
    calibration_size: int = 4000,
    false_rejection_rate: float = 0.01,
) -> LanguageIdentifier:
    """Fit a language identifier on all rows with non-null ``lang`` and ``text``.

    About ``calibration_size`` distinct texts, at most 10% of each language, are held out from training. They are used
    to calibrate the confidence and to set a threshold that rejects a fraction ``false_rejection_rate`` of them.

    By default the models keep all n-grams that fit the broadcast size limit. Set ``max_grams`` for smaller models.
    """
    texts = docs.where("lang IS NOT NULL AND text IS NOT NULL").selectExpr(
        "string(lang) AS lang", "text"
    )
    text_counts = (
        texts.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    if not text_counts:
        return LanguageIdentifier([], [], np.empty(0))
    fractions = {
        lang: (
            min(0.1, calibration_size / len(text_counts) / count)
            if count >= MIN_TEXTS_TO_CALIBRATE
            else 0.0
        )
        for lang, count in sorted(text_counts)
    }
    fraction_by_lang = F.map_from_arrays(
        F.lit(list(fractions)), F.lit(list(fractions.values()))
    )
    held_out = (
        F.expr(random_unit(0, "calibration", "text")) < fraction_by_lang[F.col("lang")]
    )
    with scratch_tables() as materialize:
        models = fit_character_models(
            texts.where(~held_out), list(fractions), max_grams, materialize
        )
    uncalibrated = LanguageIdentifier(
        list(fractions), models, np.full(len(models), np.inf)
    )
    return _calibrate(
        uncalibrated, texts.where(held_out).distinct(), false_rejection_rate
    )


def _calibrate(
    identifier: LanguageIdentifier, texts: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    broadcast_identifier = share(identifier)

    def compute_entropies(block: pa.Array) -> pa.Array:
        entropies, lengths = broadcast_identifier.value.cross_entropies(block)
        return to_struct_array(entropies=to_vectors(entropies), length=lengths)

    scores = map_texts(
        compute_entropies, "text", "entropies array<double>, length long", BLOCK_BYTES
    ).alias("fit")
    table = (
        texts.select("lang", scores)
        .select("lang", "fit.*")
        .toArrow()
        .filter(pc.field("length") > 0)
    )
    if not table.num_rows:
        return identifier
    entropies = to_matrix(table["entropies"])
    certainty = _certainty(table["length"].to_numpy())
    rows = np.arange(table.num_rows)
    labels = pc.index_in(table["lang"], pa.array(identifier.languages)).to_numpy()
    label_entropies = entropies[rows, labels]
    baselines = identifier.usual.copy()
    for label in np.unique(labels):
        baselines[label] = np.median(label_entropies[labels == label])
    tolerance = np.quantile(
        (label_entropies - baselines[labels]) * certainty,
        1 - false_rejection_rate,
        method="higher",
    )
    # Smooth the targets, as in Platt scaling, so that an optimum exists even if the sample is classified perfectly.
    targets = np.full(entropies.shape, 1 / (table.num_rows + len(baselines)))
    targets[rows, labels] *= table.num_rows + 1
    temperature = max(
        _TEMPERATURES,
        key=lambda value: (
            targets * _log_posteriors(entropies, certainty, value)
        ).sum(),
    )
    return replace(
        identifier, usual=baselines, tolerance=tolerance, temperature=temperature
    )


def _certainty(lengths: np.ndarray) -> np.ndarray:
    """Return weights proportional to the inverse standard error of each cross-entropy estimate."""
    return (1 / lengths + 1 / SATURATION_LENGTH) ** -0.5


def _log_posteriors(
    entropies: np.ndarray, certainty: np.ndarray, temperature: float
) -> np.ndarray:
    logits = -entropies * certainty[:, None] / temperature
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
