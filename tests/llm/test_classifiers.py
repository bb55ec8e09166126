"""Test the quality, toxicity and language models on held-out data and against reference implementations."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from counterweight.llm import jobs, kneser_ney
from counterweight.llm.language import fit_language_identifier
from counterweight.llm.quality import QualityModel, fit_quality_model
from counterweight.llm.ragged import Ragged
from counterweight.llm.toxicity import FtrlOptimizer, fit_toxicity_model
from tests.llm.corpus import (
    apply_column_function,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import pairwise_auc, read_arrow, read_pandas, write_tables

OTHER_SYLLABLES = "sch ung ei pf tz ach ö ber".split()


def create_labels_df(spark, labels: list):
    pairs = [
        label if isinstance(label, tuple) else (doc_id, label)
        for doc_id, label in enumerate(labels)
    ]
    return spark.createDataFrame(pairs, "doc_id long, label int")


@pytest.mark.parametrize(
    ("job", "label", "threshold"),
    [(jobs.quality_scores, "quality", 0.3), (jobs.toxicity_scores, "toxic", 0.5)],
)
def test_classifies_held_out_documents_accurately(
    spark, data_root, job, label, threshold
):
    data_dir = str(data_root / "sf0.1")
    scores_pdf = job(spark, data_dir).toPandas()
    assert sorted(scores_pdf["doc_id"]) == sorted(
        read_pandas(data_dir, "documents")["doc_id"]
    )
    assert scores_pdf["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores_pdf["doc_id"]
    ]
    assert (
        scores_pdf["score"].between(0, 1).all()
        and (scores_pdf["predicted"] == (scores_pdf["score"] >= threshold)).all()
    )
    held_out_pdf = scores_pdf[scores_pdf["held_out"]].merge(
        read_pandas(data_dir, "labels")
    )
    assert (
        pairwise_auc(held_out_pdf[label], held_out_pdf["score"]) > 0.97
        and (held_out_pdf[label] == held_out_pdf["predicted"]).mean() > 0.97
    )


def test_identifies_language_of_held_out_documents(spark, data):
    predictions_pdf = (
        jobs.document_languages(spark, data)
        .toPandas()
        .merge(read_pandas(data, "documents"))
    )
    held_out_pdf = predictions_pdf[predictions_pdf["held_out"]]
    assert (
        held_out_pdf["lang_pred"] == held_out_pdf["lang"]
    ).mean() > 0.97 and held_out_pdf["rejected"].mean() < 0.08
    assert (
        predictions_pdf["score"].between(0, 1).all()
        and held_out_pdf["score"].mean() > 0.9
    )


@pytest.mark.parametrize(
    "job", [jobs.quality_scores, jobs.toxicity_scores, jobs.document_languages]
)
def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path, job):
    docs, labels = (
        read_arrow(small_data, name).to_pylist() for name in ("documents", "labels")
    )
    for rows, held_out_fold, num_folds, overrides in (
        (docs, 2, 4, {"lang": "xx"}),
        (labels, 0, 5, {"quality": 0, "toxic": 1}),
    ):
        for row in rows:
            row.update(
                overrides
                if zlib.crc32(str(row["doc_id"]).encode()) % num_folds == held_out_fold
                else {}
            )
    modified_dir = write_tables(
        tmp_path,
        documents=pa.Table.from_pylist(docs),
        labels=pa.Table.from_pylist(labels),
    )
    original_scores, modified_scores = (
        dict(job(spark, data_dir).select("doc_id", "score").collect())
        for data_dir in (small_data, modified_dir)
    )
    assert original_scores == pytest.approx(modified_scores)


def test_knn_vote_matches_brute_force_cosine_ranking():
    rng = np.random.default_rng(0)
    vectors, queries = (
        rng.integers(-2, 3, (size, 4)).astype(np.float32) / 4 for size in (200, 50)
    )
    labels = rng.integers(0, 2, 200).astype(float)
    expected = []
    for similarities in queries @ vectors.T:
        neighbor_indices = np.argsort(-similarities, kind="stable")[:7]
        weights = similarities[neighbor_indices].clip(0) ** 4
        expected.append(
            np.average(labels[neighbor_indices], weights=weights)
            if weights.any()
            else labels.mean()
        )
    assert QualityModel(None, None, vectors, labels, 7).vote(queries) == pytest.approx(
        expected
    )


def test_quality_model_caps_sample_size_and_handles_edge_cases(spark):
    texts = [
        generate_text(n, 80) if n % 4 else f"{generate_text(n, 1).upper()}!!! " * 60
        for n in range(80)
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*texts, None, "", (1, texts[1]), (None, texts[2])])
    )
    labels_df = create_labels_df(
        spark,
        [
            *(int(n % 4 > 0) for n in range(80)),
            1,
            None,
            (1, 1),
            (3, 7),
            (None, 0),
            (999, 0),
        ],
    )
    model = fit_quality_model(docs_df, labels_df, neighbors=5, max_examples=50)
    unseen_texts = [
        generate_text(99, 70),
        generate_text(98, 99_000),
        "BUY!!! " * 40,
        None,
        "",
    ]
    good_score, long_text_score, spam_score, *blank_scores = apply_column_function(
        spark, model.score, unseen_texts
    )
    assert (
        len(model.labels) == 50
        and min(good_score, long_text_score) > 0.9
        and spam_score < 0.1
        and blank_scores == [model.labels.mean()] * 2
    )


def test_ftrl_matches_published_update_rule():
    rng = np.random.default_rng(1)
    rows = [sorted(rng.choice(12, 4, replace=False)) for _ in range(60)]
    labels = rng.integers(0, 2, 60)
    optimizer = FtrlOptimizer(
        alpha=0.5, beta=1.0, l1=0.8, l2=0.1, epochs=1, batch_size=1
    )
    z = [0.0] * 12
    n = [0.0] * 12

    def compute_weight(i: int) -> float:
        return (
            0.0
            if abs(z[i]) <= 0.8
            else (math.copysign(0.8, z[i]) - z[i]) / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)
        )

    for row, label in zip(rows, labels, strict=True):
        gradient = 1 / (1 + math.exp(-sum(map(compute_weight, row)))) - label
        for i in row:
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.5 * compute_weight(i)
            n[i] += gradient**2
    learned_weights = optimizer.train(
        Ragged.of_lists(pa.array(rows)), np.ones(12), labels
    )
    assert (
        learned_weights == pytest.approx(list(map(compute_weight, range(12))))
        and 0 < np.count_nonzero(learned_weights) < 12
    )


def test_toxicity_model_learns_skip_gram_across_shards(spark):
    # Synthetic insult: both words appear in every text, but only the skip-gram "you <any word> grub" is toxic.
    def make_text(seed: int, is_toxic: bool) -> str:
        return f"{generate_text(seed, 8)} you {generate_text(seed + 10**6, 1 if is_toxic else 3)} grub {generate_text(-seed - 10**7, 8)}"

    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                *(make_text(n, n % 3 == 0) for n in range(1500)),
                None,
                (1, make_text(1, False)),
            ],
        )
    )
    labels_df = create_labels_df(
        spark, [*(int(n % 3 == 0) for n in range(1500)), 0, (2, None)]
    )
    model = fit_toxicity_model(docs_df, labels_df, shard_bytes=60_000)
    unseen_texts = [
        make_text(5000, True),
        make_text(5001, False),
        "hi " * 10**6,
        None,
        "",
    ]
    toxic_score, non_toxic_score, long_text_score, *blank_scores = (
        apply_column_function(spark, model.score, unseen_texts)
    )
    assert (
        toxic_score > 0.9
        and non_toxic_score < 0.1
        and long_text_score == blank_scores[0] == blank_scores[1]
        and len(model.weights) < 200
    )


def test_toxicity_model_learns_rare_words_regardless_of_sharding(spark):
    # Synthetic insults, each appearing in three training examples.
    insults = [f"grub{first}{second}" for first in "abcde" for second in "abcdefgh"]
    toxic_texts = [
        f"{generate_text(n, 12)} {insult}" for n, insult in enumerate(insults * 3)
    ]
    docs_df = create_documents_df(
        spark, [*toxic_texts, *(generate_text(n, 13) for n in range(1000, 2000))]
    )
    model = fit_toxicity_model(
        docs_df,
        create_labels_df(spark, [1] * len(toxic_texts) + [0] * 1000),
        shard_bytes=9000,
    )
    blank_score, *insult_scores = apply_column_function(
        spark, model.score, ["", *insults]
    )
    assert min(insult_scores) > blank_score


def test_models_fitted_on_empty_tables_return_defaults(spark):
    docs_df = create_documents_df(spark, [])
    labels_df = create_labels_df(spark, [])
    for model in (
        fit_quality_model(docs_df, labels_df),
        fit_toxicity_model(docs_df, labels_df),
    ):
        assert apply_column_function(spark, model.score, ["some text", None]) == [
            0.5,
            0.5,
        ]
        assert apply_column_function(spark, model.score, []) == []
    identifier = fit_language_identifier(docs_df.withColumn("lang", F.lit("en")))
    assert apply_column_function(spark, identifier.identify, ["some text"]) == [
        ("und", 0.0, None, True)
    ]


def reference_kneser_ney(texts: list[str], ngram: str) -> float:
    counts = {
        4: Counter(
            f"   {text} "[start : start + 4]
            for text in texts
            for start in range(len(text) + 1)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(
            higher_order_ngram[1:] for higher_order_ngram in counts[order + 1]
        )
    probability = 1 / kneser_ney.ALPHABET
    for order in (1, 2, 3, 4):
        n1, n2 = (1 + list(counts[order].values()).count(n) for n in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        if context_counts := [
            n
            for candidate, n in counts[order].items()
            if candidate[:-1] == ngram[-order:-1]
        ]:
            discounted_count = max(counts[order][ngram[-order:]] - discount, 0)
            probability = (
                discounted_count + discount * len(context_counts) * probability
            ) / sum(context_counts)
    return probability


def test_character_models_match_interpolated_kneser_ney_and_stay_normalized_when_pruned(
    spark,
):
    texts = [generate_text(n, 12) for n in range(10)]
    unseen_text = "kalo zzyx mine"
    docs_df = create_documents_df(
        spark, [f"1. {text.upper()}!" for text in texts]
    ).withColumn("lang", F.lit("xx"))
    entropies, lengths = fit_language_identifier(docs_df).cross_entropies(
        pa.array(["Kalo,  zzyx -- mine"])
    )
    neg_log_probs = [
        -math.log(reference_kneser_ney(texts, f"   {unseen_text} "[start : start + 4]))
        for start in range(len(unseen_text) + 1)
    ]
    assert lengths.tolist() == [15] and entropies[0, 0] == pytest.approx(
        np.mean(neg_log_probs)
    )

    [pruned_model] = fit_language_identifier(docs_df, max_grams=200).models
    context = (
        kneser_ney.character_ngrams(Ragged.of_code_points(pa.array(["kalo"]))).values[2]
        << 16
    )
    assert 0 < sum(map(len, pruned_model.shares)) <= 200
    assert pruned_model.probabilities(
        context + np.arange(kneser_ney.ALPHABET)
    ).sum() == pytest.approx(1)


def test_rejects_unknown_languages_and_marks_non_alphabetic_text_undetermined(spark):
    rows = [(generate_text(n, 40), "aa") for n in range(300)] + [
        (generate_text(n, 40, OTHER_SYLLABLES), "bb") for n in range(300)
    ]
    docs_df = spark.createDataFrame(
        [*rows, rows[0], (None, "cc"), ("xyz", None), ("", "aa")],
        "text string, lang string",
    )
    texts = [
        generate_text(900, 90_000),
        generate_text(901, 9, OTHER_SYLLABLES),
        "Съешь же ещё булок " * 5,
    ]
    texts += [None, "", "12 + 3 \u0301"]
    predictions = apply_column_function(
        spark,
        fit_language_identifier(with_conflicting_columns(docs_df)).identify,
        texts,
    )
    assert [(row.language, row.confidence > 0.9) for row in predictions[:2]] == [
        ("aa", True),
        ("bb", True),
    ]
    assert (
        predictions[2].rejected
        and predictions[2].confidence < 0.01
        and predictions[2].language in ("aa", "bb")
    )
    assert predictions[3:] == [("und", 0.0, None, True)] * 3
