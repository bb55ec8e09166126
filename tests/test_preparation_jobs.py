"""Test the guarantees of jobs with random or approximate results."""

import numpy as np
import pandas as pd
import pytest

from counterweight.plans import columns, preparation, profiles
from counterweight.sources.tables import LABEL
from tests.support import (
    FEATURE_NAMES,
    filter_finite,
    stratified_test_counts,
    kernel_density,
    read_csv_folder,
    read_pandas,
    read_usable_transactions,
)


@pytest.fixture(params=["data", "awkward_data"])
def any_data(request):
    return request.getfixturevalue(request.param)


def sorted_class_values(pdf, label, feature):
    return np.sort(filter_finite(pdf.loc[pdf[LABEL] == label, feature]))


def test_stratified_split_has_exact_proportions(spark, awkward_data, out):
    split = preparation.stratified_split(spark, awkward_data, out.root).toPandas()
    labels = read_pandas(awkward_data, "card_txns")[LABEL].dropna()
    assert len(split) == len(labels) and split["txn_id"].is_unique
    assert (split["subset"] == "test").groupby(
        split[LABEL]
    ).sum().to_dict() == stratified_test_counts(labels)
    assert out.read_table("test").columns == ["txn_id", *FEATURE_NAMES, LABEL]


def test_scaler_is_fitted_on_real_training_rows_only(spark, awkward_data):
    pdf = preparation.augment_train(spark, awkward_data).toPandas()
    real = pdf[pdf["origin"] == "real"].set_index("row_id").sort_index()
    usable = read_usable_transactions(awkward_data)
    assert (real["subset"] == "test").groupby(
        real[LABEL]
    ).sum().to_dict() == stratified_test_counts(usable[LABEL])
    train = usable.loc[real["subset"] == "train", FEATURE_NAMES]
    expected = (usable[FEATURE_NAMES] - train.mean()) / train.std(ddof=0).where(
        train.nunique() > 1, 1
    )
    np.testing.assert_allclose(real[FEATURE_NAMES], expected, rtol=1e-9, atol=1e-12)


def test_synthetic_rows_are_added_to_training_set_only(spark, small_data):
    synthetic = (
        preparation.augment_train(spark, small_data)
        .where("origin = 'synthetic'")
        .toPandas()
    )
    assert (
        len(synthetic)
        == np.isfinite(read_pandas(small_data, "synth_txns")[FEATURE_NAMES])
        .all(axis=1)
        .sum()
    )
    assert (synthetic["subset"] == "train").all() and (synthetic[LABEL] == 1).all()


def test_smote_interpolates_between_neighbors_and_balances_classes(
    spark, any_data, out
):
    pdf = preparation.smote_oversample(spark, any_data, out.root).toPandas()
    synthetic = pdf[pdf["origin"] == "smote"]
    usable = read_usable_transactions(any_data)[FEATURE_NAMES]
    np.testing.assert_array_equal(
        pdf[pdf["origin"] == "real"].sort_values("row_id")[FEATURE_NAMES], usable
    )
    assert pdf[LABEL].mean() == 0.5 and out.read_report("class_sizes")["after"][
        "rows"
    ] == len(pdf)
    base, neighbor = (
        usable.loc[synthetic[name]].to_numpy() for name in ("base_id", "neighbor_id")
    )
    np.testing.assert_array_equal(
        synthetic[FEATURE_NAMES],
        base + synthetic[["gap"]].to_numpy() * (neighbor - base),
    )
    neighbor_pairs = (
        preparation.minority_knn(spark, any_data)
        .select("txn_id", "neighbor_id")
        .collect()
    )
    assert set(zip(synthetic["base_id"], synthetic["neighbor_id"], strict=True)) <= set(
        map(tuple, neighbor_pairs)
    )


def test_approx_knn_has_high_recall(spark, any_data):
    exact, approx = (
        job(spark, any_data).toPandas()
        for job in (preparation.minority_knn, preparation.approx_minority_knn)
    )
    assert len(approx) == len(exact) and len(
        approx.merge(exact, on=["txn_id", "neighbor_id"])
    ) >= 0.9 * len(exact)


def test_export_preserves_shuffled_order(spark, awkward_data, out):
    pdf = (
        preparation.merge_and_shuffle(spark, awkward_data, out.root)
        .toPandas()
        .sort_values("shuffle_pos")
    )
    assert pdf["shuffle_pos"].tolist() == list(
        range(out.read_report("class_sizes")["rows"])
    )
    is_synthetic = (pdf["origin"] == "synthetic").to_numpy()
    assert (
        is_synthetic.sum() == len(read_pandas(awkward_data, "synth_txns"))
        and (pdf[LABEL][is_synthetic] == 1).all()
    )
    assert all(
        abs(chunk.mean() - is_synthetic.mean()) < 0.06
        for chunk in np.array_split(is_synthetic, 4)
    )
    np.testing.assert_array_equal(
        read_csv_folder(out.path("balanced_dataset")), pdf[[*FEATURE_NAMES, LABEL]]
    )


def test_approx_quartiles_are_within_rank_error_bounds(spark, any_data):
    pdf = read_pandas(any_data, "card_txns")
    summary = profiles.approx_describe_by_class(spark, any_data).collect()
    assert len(summary) == 60
    for row in summary:
        values = sorted_class_values(pdf, row.class_label, row.feature)
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for prob, quartile in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            assert (
                values[int((prob - 0.001) * row.n) - 1]
                <= quartile
                <= values[int(np.ceil((prob + 0.001) * row.n))]
            )


def test_approx_cardinality_is_within_tolerance_and_low_cardinality_flag_is_exact(
    spark, any_data
):
    pdf = read_pandas(any_data, "card_txns")
    estimates = profiles.approx_column_cardinality(spark, any_data).collect()
    assert len(estimates) == 31
    for name, n, estimate, is_low_cardinality in estimates:
        distinct_count = pdf[name].nunique()
        assert (n, is_low_cardinality) == (pdf[name].count(), 1 <= distinct_count <= 10)
        assert abs(estimate - distinct_count) <= 0.03 * distinct_count


def test_approx_kde_is_within_one_percent(spark, any_data):
    pdf = read_pandas(any_data, "card_txns")
    curves = profiles.approx_kde_by_class(spark, any_data).toPandas()
    for (label, feature), curve in curves.groupby([LABEL, "feature"]):
        exact = kernel_density(
            sorted_class_values(pdf, label, feature), curve["x"].to_numpy()
        )
        assert len(curve) == 1000
        np.testing.assert_allclose(curve["density"], exact, rtol=0.01, atol=1e-12)


def test_fit_column_modes_reports_stop_reason(spark, awkward_data, out):
    for max_iterations, expected_reasons in (
        (1, {"iteration limit"}),
        (1000, {"convergence"}),
    ):
        modes = columns.fit_column_modes(
            spark, awkward_data, out.root, max_iterations
        ).toPandas()
        assert modes.groupby("feature")["weight"].sum().tolist() == pytest.approx(
            [1] * 30
        )
        report = out.read_report("convergence")
        assert {
            status["stopped_by"] for status in report.values() if status["iterations"]
        } == expected_reasons


def test_mode_normalize_round_trips_fraud_values_and_separates_clusters(spark, data):
    frauds = (
        read_pandas(data, "card_txns")
        .query(f"{LABEL} == 1")
        .melt("txn_id", FEATURE_NAMES, "feature")
    )
    encoded = columns.mode_normalize(spark, data).toPandas().merge(frauds)
    assert len(encoded) == len(filter_finite(frauds["value"]))
    np.testing.assert_allclose(encoded["decoded"], encoded["value"], atol=1e-9)
    v5 = encoded[encoded["feature"] == "v5"]
    assert set(v5.loc[v5["value"] < -4, "mode_no"]).isdisjoint(
        v5.loc[v5["value"] > 4, "mode_no"]
    )
