import math

import numpy as np
import pandas as pd
import pytest

from counterweight.operators import metrics
from tests.support import create_df


@pytest.fixture(scope="module")
def scores():
    rng = np.random.default_rng(9)
    labels = (rng.random(6000) < 0.1).astype("int32")
    probabilities = 1 / (1 + np.exp(2 - 3 * labels - rng.standard_normal(6000)))
    variants = {
        "fine": (labels, probabilities),
        "tied": (labels, probabilities.round(1)),
        "saturated": (labels, 1 - (1 - probabilities) * 1e-9),
        "constant": (labels, probabilities * 0),
        "mostly positive": (1 - labels, 1 - probabilities),
        "one class": (labels * 0, probabilities),
    }
    return pd.concat(
        pd.DataFrame({"model": name, "label": label, "score": score})
        for name, (label, score) in variants.items()
    )


def exact_roc_curve(predictions):
    counts_by_score = (
        predictions.assign(other=1 - predictions["label"])
        .groupby("score")[["other", "label"]]
        .sum()
        .sort_index(ascending=False)
    )
    return (
        counts_by_score,
        (counts_by_score.cumsum() / counts_by_score.sum()).to_numpy(),
    )


def test_metrics_match_hand_computed_values(spark):
    predictions_df = create_df(
        spark,
        model=[1] * 8,
        label=[0] * 5 + [1] * 3,
        score=[0.1, 0.2, 0.4, 0.5, 0.7, 0.5, 0.8, 0.9],
    )
    metrics_df = metrics.evaluate(predictions_df, ["model"])
    assert tuple(metrics_df.select(*metrics.CONFUSION_OUTCOMES).first()) == (4, 1, 1, 2)
    assert tuple(metrics.comparison_table(metrics_df, []).first()) == (
        "0.7500",
        "0.6667",
        "0.6667",
        "0.6667",
        "0.9000",
    )


def test_best_models_breaks_ties_by_lowest_key_and_ignores_nulls(spark):
    predictions_df = create_df(spark, model=[2, 1], label=[1, 1], score=[0.9, 0.8])
    best_models_df = metrics.best_models(
        metrics.evaluate(predictions_df, ["model"]), ["model"]
    )
    assert sorted(map(tuple, best_models_df.collect())) == [
        ("f1_score", 1, 1.0),
        ("recall", 1, 1.0),
    ]
