"""Score texts for toxicity with sparse logistic regression, trained by FTRL-proximal (McMahan et al., 2013).

Features are hashed unigrams, bigrams and skip-bigrams. Spark partitions the examples into roughly equal shards, whose
number depends on the data size rather than the cluster size. Each shard is trained with per-coordinate learning rates,
L1 regularisation leaves most weights at exactly zero, and Spark averages the rest over the shards that contain the
feature (after Mann et al., 2009). Document frequencies are computed across all shards beforehand, so a rare word is
learned however its examples are partitioned. Only features that occur in one example of the whole sample are dropped.

Toxicity often depends on a few words among hundreds. To avoid overfitting to the rest, each feature is scaled by its
log-count ratio during training (Wang and Manning, 2012). The scale is folded into the final weight.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterweight.llm.examples import sample_labelled_texts
from counterweight.llm.hashing import SortedHashMap, hash_windows
from counterweight.llm.ragged import (
    Ragged,
    lengths_to_bounds,
    mark_run_starts,
    expand_ranges,
)
from counterweight.llm.tasks import blocks, map_texts, scratch_tables, share
from counterweight.llm.words import CLASSES_WITHOUT_SYMBOLS, Words

# The n-gram width, stride and training scale of each feature family.
FEATURE_FAMILIES = ((1, 1, 1.0), (2, 1, 0.25), (2, 2, 0.25))
SHARD_BYTES = 12 << 20
# Pseudo-count for smoothing log-count ratios, split between the classes according to the base rate.
PRIOR_EXAMPLES = 6

_COUNTS_SCHEMA = "shard long, bucket long, features array<long>, holders array<int>, toxic array<double>"
_TOTALS_SCHEMA = "shard long, features array<long>, holders array<int>, toxic array<double>, shards array<int>"
_BIAS = 3
_FEATURE_SCALES = np.array([*(scale for _, _, scale in FEATURE_FAMILIES), 3.0])


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-proximal optimiser with per-coordinate learning rate ``alpha / (beta + sqrt(sum of squared gradients))``.

    ``dropout`` is the fraction of an example's features dropped at random. This keeps a predictive word from sharing
    its weight with frequently co-occurring words (Wager, Wang and Liang, 2013). Dropout is disabled in the last epoch
    to calibrate the probabilities for complete texts.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 4.0
    l2: float = 0.01
    epochs: int = 12
    batch_size: int = 8
    dropout: float = 0.3

    def train(
        self, examples: Ragged, feature_values: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Fit weights to examples given as lists of feature indices into ``feature_values``.

        A feature present in every example is treated as a bias term and is exempt from dropout.
        """
        z = np.zeros(len(feature_values))
        n = np.zeros(len(feature_values))
        rng = np.random.default_rng(0)
        drop_rates = np.where(
            np.bincount(examples.values, minlength=len(feature_values)) < len(examples),
            self.dropout,
            0.0,
        )
        batches = [
            self._batch(examples, start)
            for start in range(0, len(examples), self.batch_size)
        ]
        for epoch in range(1, self.epochs + 1):
            for example_ids, row_idx, feature_ids, col_idx in batches:
                retained = np.flatnonzero(
                    rng.random(len(col_idx))
                    >= drop_rates[feature_ids][col_idx] * (epoch < self.epochs)
                )
                row_idx = row_idx[retained]
                col_idx = col_idx[retained]
                old_z = z[feature_ids]
                old_n = n[feature_ids]
                x = feature_values[feature_ids]
                weights = self._weights(old_z, old_n)
                errors = (
                    _sigmoid(
                        np.bincount(row_idx, (weights * x)[col_idx], len(example_ids))
                    )
                    - labels[example_ids]
                )
                gradients = np.bincount(col_idx, errors[row_idx], len(feature_ids)) * x
                n[feature_ids] = new_n = old_n + gradients**2
                z[feature_ids] = (
                    old_z
                    + gradients
                    - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
                )
        return self._weights(z, n)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def _batch(self, examples: Ragged, start: int) -> tuple[np.ndarray, ...]:
        example_ids = np.arange(start, min(start + self.batch_size, len(examples)))
        batch = examples.take(example_ids)
        feature_ids, col_idx = np.unique(batch.values, return_inverse=True)
        return (
            example_ids,
            batch.owners().astype(np.int32),
            feature_ids,
            col_idx.astype(np.int32),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model that stores its non-zero weights by feature hash."""

    weights: SortedHashMap

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability. Null or empty text uses only the bias; an untrained model returns 0.5."""
        weights = share(self.weights)

        def score_toxicity(texts: pa.Array) -> pa.Array:
            hashes = text_features(texts)
            active = hashes.where(weights.value[hashes.values] != 0).distinct()
            return pa.array(
                _sigmoid(active.holding(weights.value[active.values]).sums())
            )

        return map_texts(score_toxicity, text, "double")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    max_examples: int = 50_000,
    max_weights: int = 1 << 18,
    shard_bytes: int = SHARD_BYTES,
) -> ToxicityModel:
    """Train on at most ``max_examples`` of the documents that ``labels`` marks toxic (1) or non-toxic (0).

    If more than ``max_weights`` weights are non-zero after regularisation, keep those with the largest magnitude.
    """

    def count_features(shard: pa.Table) -> pa.Table:
        return _count_shard_features(shard, 4 * num_shards)

    def fit_shard(shard: pa.Table, global_counts: pa.Table) -> pa.Table:
        shard = shard.sort_by([("key", "ascending"), ("label", "ascending")])
        return _train_shard(
            shard["text"].combine_chunks(),
            shard["label"].to_numpy(),
            global_counts,
            optimizer,
        )

    with scratch_tables() as materialize:
        texts, _ = sample_labelled_texts(docs, labels, max_examples, materialize)
        examples = materialize(texts.groupBy("text").agg(F.avg("label").alias("label")))
        num_shards = max(
            1,
            math.ceil(
                (examples.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
                / shard_bytes
            ),
        )
        shards = examples.withColumn("key", F.xxhash64("text")).withColumn(
            "shard", F.pmod("key", num_shards)
        )
        shards = shards.repartition(4 * num_shards, "shard").groupBy("shard")
        buckets = (
            shards.applyInArrow(count_features, _COUNTS_SCHEMA)
            .repartition(4 * num_shards, "bucket")
            .groupBy("bucket")
        )
        global_counts = (
            materialize(buckets.applyInArrow(_merge_feature_counts, _TOTALS_SCHEMA))
            .repartition(4 * num_shards, "shard")
            .groupBy("shard")
        )
        shard_weights = shards.cogroup(global_counts).applyInArrow(
            fit_shard, "feature long, weight double"
        )
        averaged_weights = shard_weights.groupBy("feature").agg(
            F.sum("weight").alias("weight")
        )
        top_weights = (
            averaged_weights.orderBy(F.abs("weight").desc(), "feature")
            .limit(max_weights)
            .toArrow()
        )
    return ToxicityModel(
        SortedHashMap(
            top_weights["feature"].to_numpy(), top_weights["weight"].to_numpy(), 0.0
        )
    )


def text_features(texts: pa.Array) -> Ragged:
    """Return each text's feature hashes, including duplicates. The two low bits identify the family or the bias."""
    word_hashes = Words.of(texts, CLASSES_WITHOUT_SYMBOLS).hashes
    families = [
        hash_windows(word_hashes, width, stride)
        for width, stride, _ in FEATURE_FAMILIES
    ]
    bounds = lengths_to_bounds(1 + sum(family.lengths for family in families))
    hashes = np.full(bounds[-1], _BIAS, np.uint64)
    starts = bounds[:-1]
    for family_id, family in enumerate(families):
        hashes[expand_ranges(starts, family.lengths)] = family.values << 2 | family_id
        starts = starts + family.lengths
    return Ragged(hashes.view(np.int64), bounds)


def _count_shard_features(shard: pa.Table, num_buckets: int) -> pa.Table:
    """Count the total and toxic examples that contain each feature, returning one row per feature bucket."""
    texts = shard["text"].combine_chunks()
    batches = [text_features(texts[block]).distinct() for block in blocks(texts)]
    encoded = pa.array(
        np.concatenate([batch.values for batch in batches])
    ).dictionary_encode()
    features = encoded.dictionary.to_numpy()
    feature_ids = encoded.indices.to_numpy()
    labels = np.repeat(
        shard["label"].to_numpy(), np.concatenate([batch.lengths for batch in batches])
    )
    doc_counts = np.bincount(feature_ids).astype(np.int32)
    toxic_counts = np.bincount(feature_ids, labels)
    packed = _pack_by_key(
        "bucket",
        (features >> 2) % num_buckets,
        features=features,
        holders=doc_counts,
        toxic=toxic_counts,
    )
    return packed.add_column(0, "shard", pa.repeat(shard["shard"][0], packed.num_rows))


def _merge_feature_counts(bucket: pa.Table) -> pa.Table:
    """Return the global counts of each shard's features, dropping single-example features other than the bias."""
    features, doc_counts, toxic_counts = _unpack_columns(
        bucket, "features", "holders", "toxic"
    )
    feature_ids = np.unique(features.values, return_inverse=True)[1]
    doc_counts, toxic_counts, shard_counts = (
        np.bincount(feature_ids, counts)
        for counts in (doc_counts.values, toxic_counts.values, None)
    )
    keep_mask = (doc_counts[feature_ids] > 1) | (features.values == _BIAS)
    shard_ids, feature_ids = (
        bucket["shard"].to_numpy()[features.owners()[keep_mask]],
        feature_ids[keep_mask],
    )
    doc_counts, toxic_counts, shard_counts = (
        doc_counts[feature_ids].astype(np.int32),
        toxic_counts[feature_ids],
        shard_counts[feature_ids].astype(np.int32),
    )
    return _pack_by_key(
        "shard",
        shard_ids,
        features=features.values[keep_mask],
        holders=doc_counts,
        toxic=toxic_counts,
        shards=shard_counts,
    )


def _train_shard(
    texts: pa.Array,
    labels: np.ndarray,
    global_counts: pa.Table,
    optimizer: FtrlOptimizer,
) -> pa.Table:
    """Train on one shard and return its non-zero contributions to the averaged weights."""
    columns = _unpack_columns(global_counts, "features", "holders", "toxic", "shards")
    order = np.argsort(columns[0].values)
    features, doc_counts, toxic_counts, shard_counts = (
        column.values[order] for column in columns
    )
    examples = _index_features(texts, features)
    base_rate = (labels @ examples.lengths + 1) / (len(examples.values) + 2)
    toxic_rates = (toxic_counts + PRIOR_EXAMPLES * base_rate) / (
        doc_counts + PRIOR_EXAMPLES
    )
    log_ratios = np.abs(
        np.log(toxic_rates / (1 - toxic_rates) * (1 - base_rate) / base_rate)
    )
    scales = _FEATURE_SCALES[features & 3] * np.where(features == _BIAS, 1, log_ratios)
    weights = optimizer.train(examples, scales, labels) * scales / shard_counts
    return pa.table(
        {"feature": features[weights != 0], "weight": weights[weights != 0]}
    )


def _index_features(texts: pa.Array, features: np.ndarray) -> Ragged:
    """Encode each text as distinct indices into ``features``, dropping unknown features."""
    index_by_hash = SortedHashMap(
        features, np.arange(len(features), dtype=np.int32), -1
    )
    batches = (text_features(texts[block]).distinct() for block in blocks(texts))
    indexed = (batch.holding(index_by_hash[batch.values]) for batch in batches)
    return Ragged.of_lists(
        pa.concat_arrays(batch.where(batch.values >= 0).to_lists() for batch in indexed)
    )


def _pack_by_key(key_col: str, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Pack columns into one row of lists per key, which is far cheaper to shuffle than one row per feature."""
    order = np.argsort(keys)
    bounds = np.flatnonzero(np.append(mark_run_starts(keys[order]), True))
    list_columns = {
        column: Ragged(values[order], bounds).to_lists()
        for column, values in columns.items()
    }
    return pa.table({key_col: keys[order[bounds[:-1]]], **list_columns})


def _unpack_columns(table: pa.Table, *names: str) -> list[Ragged]:
    return [Ragged.of_lists(table[name].combine_chunks()) for name in names]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margins))
