"""Test quantiles, sketches, histograms, densities and correlations against NumPy and pandas."""

import math

import numpy as np
import pandas as pd
import pytest

from counterweight.operators import cells
from tests.support import create_df


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(2)
    return {
        "normal": rng.standard_normal(5000),
        "far from zero": 1e9 + rng.standard_normal(3000),
        "a third equal": np.where(
            rng.random(4000) < 1 / 3, 9.99, rng.lognormal(2.3, 1, 4000)
        ),
        "one far outlier": np.append(rng.standard_normal(1500), 1e5),
        "many scales": rng.choice([-1, 1], 1000) * 10.0 ** rng.uniform(-100, 100, 1000),
        "constant": np.full(700, 0.1),
        "pair": np.array([-0.0, 3.0]),
        None: np.array([7.0]),
    }


def create_long_df(spark, groups):
    names = [name for name, values in groups.items() for _ in values]
    return create_df(
        spark, group=names, value=np.concatenate(list(groups.values()))
    ).repartition(5)


def test_histogram_sketch_covers_all_values_with_bounded_bin_counts(spark, groups):
    for name, sketch in (
        cells.build_histogram_sketch(create_long_df(spark, groups), ["group"])
        .toPandas()
        .groupby("group")
    ):
        values = np.sort(groups[name])
        sketch = sketch.sort_values("lo")
        assert sketch["n"].sum() == len(values)
        np.testing.assert_array_equal(sketch["lo"], values[sketch["below"]])
        np.testing.assert_array_equal(sketch["hi"], values[sketch["n"].cumsum() - 1])
        assert (
            (sketch["lo"] == sketch["hi"]) | (sketch["n"] <= 0.02 * len(values))
        ).all()
