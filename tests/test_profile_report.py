"""Test that the profile report reuses shared statistics to limit input scans."""

import math

import pytest

from counterweight.layout import TableLayout
from counterweight.operators import reshape
from counterweight.plans.profiles import write_profiles
from tests.support import create_df, with_row_counter

LAYOUT = TableLayout("id", ("x", "amount"), "label")


@pytest.fixture
def rows(spark):
    # Test data: duplicate and null IDs, unexpected labels, and a class with a constant x and no finite amount.
    return create_df(
        spark,
        id=[1, 1, 2, 3, None, 5, 6, 7, 8, 9],
        x=[0.0, -0.0, math.nan, 2.5, -math.inf, 9.0, 4.0, 4.0, 50.0, 60.0],
        amount=[1.0, 2.0, 3.0, 3.01, 100.0, None, math.inf, math.nan, 500.0, 600.0],
        label=[0, 0, 0, 0, 0, 0, 1, 1, 2, None],
    ).coalesce(2)


def test_ranges_quartiles_and_classes_are_computed_once(rows, out, meter):
    write_profiles(
        with_row_counter(rows, meter), LAYOUT, out, "amount", ["amount", "x"]
    )
    # Two scans for the exact quartiles, and one for each of the other five tables.
    assert meter.value == 7 * 10
