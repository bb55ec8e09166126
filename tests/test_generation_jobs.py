"""Tests for the synthetic data generation jobs and their reports."""

from pathlib import Path

import numpy as np
import pytest
from counterweight.plans import profiles
from counterweight.sources.tables import (
    DISPUTE_CATEGORICAL_COLUMNS,
    DISPUTE_NUMERIC_COLUMNS,
    LABEL,
)
from tests.support import (
    ks_distance,
    write_tables,
)


def assert_synthetic_fidelity(real, synthetic):
    """Assert that synthetic data preserves value ranges, decimal places, distributions and strong correlations."""
    for name in real.columns:
        real_values, synthetic_values = real[name].dropna(), synthetic[name].dropna()
        decimals = next(
            (
                decimals
                for decimals in range(15)
                if real_values.equals(real_values.round(decimals))
            ),
            None,
        )
        assert synthetic_values.between(
            real_values.min(), real_values.max()
        ).all() and (
            decimals is None
            or synthetic_values.equals(synthetic_values.round(decimals))
        )
        assert ks_distance(real_values, synthetic_values) < 0.25
    real_corr = real.corr().to_numpy()
    synthetic_corr = synthetic[real.columns].corr().to_numpy()
    strong_mask = np.tril(np.abs(real_corr) > 0.5, -1)
    assert (synthetic_corr[strong_mask] / real_corr[strong_mask] > 0).all() and (
        synthetic_corr[strong_mask] / real_corr[strong_mask]
    ).mean() > 0.7


def test_dataset_overview_profiles_cleaned_rows(spark, awkward_data, out):
    summary = profiles.dataset_overview(spark, awkward_data, out.root).first()
    tables = {
        path.name: out.read_table(path.name).toPandas()
        for path in Path(out.root).glob("[!.]*")
    }
    assert tables["class_distribution"]["n"].sum() == summary.total_samples
    assert (
        tables["amount_histogram"]["n"].sum() == tables["amount_box_stats"]["n"].sum()
    )
    assert [
        len(tables[name])
        for name in ("feature_histograms", "correlations", "class_statistics")
    ] == [700, 465, 62]
    fraud_amount_stats = (
        tables["class_statistics"].set_index([LABEL, "feature"]).loc[1, "amount"]
    )
    assert fraud_amount_stats["mean_value"] == pytest.approx(summary.mean_fraud_amount)
