import math

import numpy as np
import pyarrow as pa
import pytest

from counterweight.operators import metadata


def _generate_columns(rng, size, shift):
    return {
        "same": rng.standard_normal(size),
        "shifted": rng.standard_t(2, size) + shift,
        "tied": np.where(
            rng.random(size) < 1 / 3, 1.0, np.round(rng.lognormal(shift, 1, size), 1)
        ),
        "squeezed": rng.standard_normal(size) * (1e-6 if shift else 1),
        "dirty": np.where(
            rng.random(size) < 0.3,
            rng.choice([math.nan, math.inf, -math.inf, -0.0, 0.0], size),
            rng.random(size),
        ),
        "absent": np.full(size, math.nan if shift else 1.0),
    }


def test_detects_semantic_types(spark):
    columns = {
        "id": ("id", "id"),
        "name": ("concat('n', id)", "id"),
        "measure": ("CAST(id AS DOUBLE)", "numerical"),
        "code": ("id % 2 * 5D", "categorical"),
        "too_many_codes": ("id % 3", "numerical"),
        "negative": ("id % 2 - 1", "numerical"),
        "id_with_a_gap": ("nullif(id, 3)", "numerical"),
        "text": ("CAST(id % 20 AS STRING)", "categorical"),
        "empty": ("CAST('NaN' AS DOUBLE)", "numerical"),
        "flag": ("id > 3", "boolean"),
        "day": ("date_add(DATE '2025-01-01', CAST(id AS INT))", "datetime"),
    }
    df = spark.range(25).selectExpr(
        *(f"{expression} AS {name}" for name, (expression, _) in columns.items())
    )
    expected = {name: semantic_type for name, (_, semantic_type) in columns.items()}

    def detect_types(overrides):
        return {
            row.column_name: row.semantic_type
            for row in metadata.detect_metadata(df, overrides).collect()
        }

    assert detect_types(None) == expected
    assert detect_types({"id": "numerical"}) == expected | {"id": "numerical"}
    with pytest.raises(ValueError, match="Cannot treat"):
        detect_types({"id": "colour"})
