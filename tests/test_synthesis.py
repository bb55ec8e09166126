import datetime
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import SparkContext

from counterweight.operators import lookups
from counterweight.synthesis.synthesizer import METHODS, SynthesisSettings, Synthesizer
from tests.support import assert_same_rows, create_df, ks_distance


@pytest.fixture(scope="module")
def mixed(spark):
    """Generate mixed-type test accounts where the limit has one mode per tier and the claim correlates with it."""
    rng = np.random.default_rng(10)
    size = 1200
    tier = rng.choice(3, size, p=[0.6, 0.3, 0.1])
    limit = (np.array([1000, 5000, 20_000])[tier] * rng.lognormal(0, 0.15, size)).round(
        -1
    )
    columns = {
        "id": np.arange(size),
        "ref": [f"case {number}" for number in range(size)],
        "card.tier": np.array(["basic", "", "Gold "])[tier],
        "abroad": pa.array(rng.random(size) < 0.3, mask=rng.random(size) < 0.1),
        "steps": rng.choice([0, 5, 10], size).astype("int32"),
        "limit": np.where(
            rng.random(size) < 0.3, rng.choice([math.nan, math.inf], size), limit
        ),
        "claim": (limit * rng.lognormal(-2, 0.3, size)).round(2),
        "opened": [
            datetime.date(2025, 1, 1) + datetime.timedelta(int(days))
            for days in rng.integers(0, 300, size)
        ],
        "constant": np.full(size, 0.25),
        "empty": pa.nulls(size, pa.float64()),
    }
    return create_df(spark, **columns)


@pytest.fixture(scope="module", params=METHODS)
def synthesizer(request, mixed):
    return Synthesizer.fit(mixed, "id", SynthesisSettings(request.param))


def test_samples_preserve_types_categories_null_rates_and_correlations(
    spark, mixed, synthesizer
):
    samples_df = synthesizer.sample(spark, 5000)
    assert samples_df.dtypes[1:] == mixed.dtypes[1:]
    real = mixed.toPandas().replace(math.inf, math.nan)
    synthetic = samples_df.toPandas()
    assert (
        sorted(synthetic["sample_no"]) == list(range(1, 5001))
        and synthetic["ref"].is_unique
    )
    assert (synthetic.isna().mean() - real.isna().mean()).abs().max() < 0.05
    for name in ("card.tier", "abroad", "steps", "constant"):
        frequencies = [
            pdf[name].value_counts(normalize=True) for pdf in (real, synthetic)
        ]
        assert set(frequencies[1].index) <= set(frequencies[0].index)
        assert frequencies[0].sub(frequencies[1], fill_value=0).abs().sum() / 2 < 0.15
    for name, decimals in (("limit", 0), ("claim", 2)):
        values = synthetic[name].dropna()
        assert values.between(
            real[name].min(), real[name].max()
        ).all() and values.equals(values.round(decimals))
        assert ks_distance(real[name], values) < 0.25
    assert synthetic["opened"].between(real["opened"].min(), real["opened"].max()).all()
    assert synthetic["limit"].corr(synthetic["claim"]) > 0.7 * real["limit"].corr(
        real["claim"]
    )
    assert synthetic.groupby("card.tier")[
        "limit"
    ].median().sort_values().index.tolist() == ["basic", "", "Gold "]


def test_reloaded_synthesizer_generates_identical_samples(spark, out, synthesizer):
    synthesizer.save(spark, out.root)
    loaded = Synthesizer.load(spark, out.root)
    assert_same_rows(
        loaded.sample(spark, 3000).toArrow(), synthesizer.sample(spark, 3000).toArrow()
    )
    assert (
        loaded.sample(spark, 5, seed=1).collect()
        != loaded.sample(spark, 5, seed=2).collect()
    )


def test_fit_is_independent_of_partitioning(spark, mixed):
    input_df = mixed.select("id", "limit", "claim")
    first, second = (
        Synthesizer.fit(df, "id").sample(spark, 500).toArrow()
        for df in (input_df, input_df.repartition(3))
    )
    assert_same_rows(first, second)


def test_category_frequencies_are_preserved_above_broadcast_threshold(
    spark, out, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 30)
    shops = pd.Series(np.random.default_rng(11).zipf(1.5, 2000) % 40).astype(str)
    Synthesizer.fit(create_df(spark, id=np.arange(2000), shop=shops), "id").save(
        spark, out.root
    )
    synthetic = (
        Synthesizer.load(spark, out.root).sample(spark, 20_000).toPandas()["shop"]
    )
    assert len(synthetic) == 20_000 and set(synthetic) == set(shops)
    assert (
        synthetic.value_counts(normalize=True) - shops.value_counts(normalize=True)
    ).abs().sum() / 2 < 0.03


def test_high_cardinality_categories_preserve_correlations(spark, many_slices):
    df = spark.range(9000).selectExpr(
        "id", "format_string('shop %04d', id % 3000) AS shop", "id % 3000 + 0.5D AS x"
    )
    synthetic = (
        Synthesizer.fit(df, "id", SynthesisSettings(components=1))
        .sample(spark, 20_000)
        .toPandas()
    )
    shop_ids = synthetic["shop"].str[5:].astype(int)
    assert (
        shop_ids.nunique() > 2900
        and shop_ids.corr(synthetic["x"]) > 0.99
        and shop_ids[shop_ids >= 2000].corr(synthetic["x"]) > 0.95
    )


def test_mixture_component_count_is_configurable(spark, mixed):
    df = mixed.select("id", "limit", "claim").where("id < 15")
    synthesizers = (
        Synthesizer.fit(df, "id", SynthesisSettings(effort=3, components=count))
        for count in (None, 3)
    )
    assert [len(fitted.model.mixture.weights) for fitted in synthesizers] == [1, 3]


def test_adversarial_training_is_independent_of_parallelism(spark, mixed, monkeypatch):
    losses = []
    for parallelism in (2, 1000):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        fitted = Synthesizer.fit(
            mixed.select("id", "limit", "claim"),
            "id",
            SynthesisSettings("adversarial", effort=5),
        )
        losses.append(fitted.model.losses)
    np.testing.assert_allclose(*losses, rtol=1e-4)


@pytest.mark.parametrize("method", METHODS)
@pytest.mark.parametrize(("size", "expected"), [(1, 0), (2, 50)])
def test_sampling_requires_at_least_two_training_rows(spark, method, size, expected):
    df = spark.range(size).selectExpr("id", "id / 2 AS x", "-id / 4 AS y")
    synthetic = (
        Synthesizer.fit(df, "id", SynthesisSettings(method, effort=5))
        .sample(spark, 50)
        .toPandas()
    )
    assert len(synthetic) == expected and synthetic["x"].between(0, 0.5).all()


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="Unknown synthesis method"):
        SynthesisSettings("magic")
    with pytest.raises(ValueError, match="at least 1"):
        SynthesisSettings(effort=0)
