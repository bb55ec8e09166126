"""Score text quality with a k-nearest-neighbour vote over labelled examples in a latent semantic space.

Low-quality text differs from prose more in form than in topic, so three feature families are used: word and symbol
tokens, token shape bigrams, and the distance to each token trigram's previous occurrence. The hashed TF-IDF vector is
projected onto the top singular vectors of the labelled sample. The sample's vectors are broadcast, and documents are
scored against them in blocks using exact brute-force search.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterweight.llm.examples import sample_labelled_texts
from counterweight.llm.hashing import hash_windows, mix64
from counterweight.llm.ragged import Ragged, lengths_to_bounds
from counterweight.llm.tasks import map_texts, scratch_tables, share
from counterweight.llm.words import SIGNS, CLASSES_WITH_SYMBOLS, Words

# Number of hash buckets per feature family: words, shape bigrams and repeat distances.
FEATURE_FAMILY_SIZES = (1536, 480, 32)
MAX_EXAMPLES = 50_000
MATMUL_BLOCK_ROWS = 256
POWER_ITERATIONS = 3

_FAMILY_BOUNDS = lengths_to_bounds(np.array(FEATURE_FAMILY_SIZES))


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model over labelled unit ``vectors`` in a latent space defined by IDF ``weights`` and an SVD ``basis``."""

    weights: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbors: int

    def score(self, text: Column | str) -> Column:
        """Return the fraction of a text's neighbours labelled good, weighted by cosine similarity to the fourth power.

        A text with no similar examples, such as an empty or null one, falls back to the mean training label, or 0.5 if
        there were no examples. Ties between neighbours are broken by a hash of their texts.
        """
        model = share(self)

        def score_quality(texts: pa.Array) -> pa.Array:
            blocks = (
                texts[start : start + MATMUL_BLOCK_ROWS]
                for start in range(0, len(texts), MATMUL_BLOCK_ROWS)
            )
            return pa.array(
                np.concatenate(
                    [model.value.vote(model.value.embed(block)) for block in blocks]
                )
            )

        return map_texts(score_quality, text, "double")

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _l2_normalize(
            _apply_tfidf(_term_frequencies(texts), self.weights) @ self.basis
        )

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.vectors.T
        k = min(self.neighbors, len(self.labels))
        rows, cols = np.nonzero(
            similarities
            >= np.partition(similarities, -k, axis=1)[:, -k, None].clip(1e-6)
        )
        order = np.lexsort((-similarities[rows, cols], rows))
        order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        rows, cols = rows[order], cols[order]
        votes = similarities[rows, cols].astype(np.float64) ** 4
        positive, total = (
            np.bincount(rows, weights, len(vectors))
            for weights in (votes * self.labels[cols], votes)
        )
        return np.divide(
            positive,
            total,
            out=np.full(len(vectors), self.labels.mean()),
            where=total > 0,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    neighbors: int = 15,
    dimensions: int = 64,
    max_examples: int = 8192,
) -> QualityModel:
    """Fit a quality model on at most ``max_examples`` documents that ``labels`` marks as good (1) or bad (0).

    Each example is collected to the driver as a 4 KiB vector, regardless of text length.
    """
    if max_examples > MAX_EXAMPLES:
        raise ValueError(f"At most {MAX_EXAMPLES} examples can be broadcast.")
    with scratch_tables() as materialize:
        examples, _ = sample_labelled_texts(docs, labels, max_examples, materialize)
        packed_tf = map_texts(_packed_frequencies, "text", "binary").alias("terms")
        sample = examples.select(
            F.xxhash64("text", "label").alias("key"), "label", packed_tf
        ).toArrow()
    order = np.argsort(sample["key"].to_numpy())

    def iter_tf_blocks() -> Iterator[np.ndarray]:
        for rows in np.array_split(order, len(order) // MATMUL_BLOCK_ROWS + 1):
            packed_rows = b"".join(sample["terms"][row].as_buffer() for row in rows)
            yield np.frombuffer(packed_rows, np.float16).reshape(
                -1, sum(FEATURE_FAMILY_SIZES)
            )

    doc_freq = sum(np.count_nonzero(tf, axis=0) for tf in iter_tf_blocks())
    idf = (1 + np.log((1 + len(order)) / (1 + doc_freq))).astype(np.float32)
    basis = _top_singular_vectors(
        lambda: (_apply_tfidf(tf, idf) for tf in iter_tf_blocks()), dimensions
    )
    vectors = np.vstack(
        [_l2_normalize(_apply_tfidf(tf, idf) @ basis) for tf in iter_tf_blocks()]
    )
    return QualityModel(
        idf, basis, vectors, sample["label"].to_numpy()[order], neighbors
    )


def _term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return square-root-scaled hashed term counts, one row per text."""
    words = Words.of(texts, CLASSES_WITH_SYMBOLS)
    families = (
        words.hashes,
        hash_windows(_word_shapes(words), 2),
        _repeat_distances(hash_windows(words.hashes, 3)),
    )
    counts = [
        np.bincount(
            terms.owners() * size + (terms.values % size).view(np.int64),
            minlength=len(texts) * size,
        )
        for terms, size in zip(families, FEATURE_FAMILY_SIZES, strict=True)
    ]
    return np.sqrt(
        np.hstack([family.reshape(len(texts), -1) for family in counts]),
        dtype=np.float32,
    )


def _packed_frequencies(texts: pa.Array) -> pa.Array:
    tf = _term_frequencies(texts).astype(np.float16)
    return Ragged(tf.ravel(), np.arange(len(texts) + 1) * tf.shape[1]).to_binary()


def _word_shapes(words: Words) -> Ragged:
    """Hash each token's character class, first and last character case, and length bucket. Symbols keep their hash."""
    log_length = np.frexp(words.ends - words.starts)[1]
    shapes = (
        (log_length * 4 + words.kinds) * 2 + words.is_upper(words.starts)
    ) * 2 + words.is_upper(words.ends - 1)
    return words.hashes.holding(
        np.where(
            words.kinds == SIGNS, words.hashes.values, mix64(shapes.astype(np.uint64))
        )
    )


def _repeat_distances(ngrams: Ragged) -> Ragged:
    """Return the bit length of each n-gram's distance to its previous occurrence in the same text, or 0 if none."""
    index_bits = len(ngrams.values).bit_length()
    sorted_keys = np.sort(
        ngrams.values << index_bits | np.arange(len(ngrams.values), dtype=np.uint64)
    )
    positions = (sorted_keys & ((1 << index_bits) - 1)).view(np.int64)
    row_ids = ngrams.owners()
    repeats = np.flatnonzero(
        sorted_keys[1:] >> index_bits == sorted_keys[:-1] >> index_bits
    )
    previous = positions[repeats]
    current = positions[repeats + 1]
    distances = np.zeros(len(positions), np.int64)
    distances[current] = np.frexp(current - previous)[1] * (
        row_ids[previous] == row_ids[current]
    )
    return ngrams.holding(distances)


def _apply_tfidf(tf: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return TF-IDF vectors with each feature family L2-normalised separately."""
    tfidf = tf * idf
    for family in np.split(tfidf, _FAMILY_BOUNDS[1:-1], axis=1):
        _l2_normalize(family)
    return tfidf


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm in place. All-zero rows are left unchanged."""
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(1e-12)[:, None]
    return vectors


def _top_singular_vectors(
    iter_row_blocks: Callable[[], Iterator[np.ndarray]], n_components: int
) -> np.ndarray:
    """Compute a matrix's top right singular vectors by randomised subspace iteration (Halko et al., 2011)."""
    sketch = np.random.default_rng(0).standard_normal(
        (sum(FEATURE_FAMILY_SIZES), n_components + 16), np.float32
    )
    for _ in range(1 + POWER_ITERATIONS):
        basis = np.linalg.qr(sketch).Q
        sketch = sum(block.T @ (block @ basis) for block in iter_row_blocks())
    return basis @ np.linalg.eigh(basis.T @ sketch).eigenvectors[:, -n_components:]
