"""Tests for top-k search against a brute-force ranking by inner product."""

import math

import numpy as np
import pytest

from counterweight.llm.search import BlockIndex, quantize, top_k
from tests.llm.corpus import with_conflicting_columns

RNG = np.random.default_rng(0)
VECTORS = {
    "dense": RNG.integers(-50, 50, (150, 8)),
    "tied": RNG.integers(-1, 2, (150, 2)),
    "one third equal": np.where(
        RNG.random((150, 1)) < 0.33, 9, RNG.integers(-9, 9, (150, 5))
    ),
    "beyond doubles": 2**30 + RNG.integers(0, 3, (60, 3)),
    "fewer than k": RNG.integers(-9, 9, (3, 4)),
}


def brute_force_knn(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    hits = []
    for query_id in query_ids:
        scores = [
            (-sum(map(int.__mul__, vectors[query_id], vectors[n])), n)
            for n in vectors
            if n != query_id
        ]
        hits += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(hits)


@pytest.mark.parametrize("name", VECTORS)
def test_tiled_search_matches_brute_force(spark, name):
    vectors = dict(enumerate(VECTORS[name].tolist()))
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(list(vectors.items()), "n long, vector array<long>")
    )
    vectors_df = vectors_df.withColumn("id", vectors_df["n"])
    result_df = top_k(
        vectors_df.where("id % 2 = 0"), vectors_df, 5, block_size=4, tile_rows=40
    )
    assert sorted(result_df.collect()) == brute_force_knn(
        vectors, range(0, len(vectors), 2), 5
    )


def test_index_prunes_most_blocks_for_clustered_vectors():
    vectors = RNG.integers(-90, 90, (40, 16)).repeat(64, axis=0) + RNG.integers(
        -4, 5, (2560, 16)
    )
    ids = RNG.permutation(2560)
    index = BlockIndex(ids, vectors, 16)
    hits = index.search(ids[::40], vectors[::40], 5)
    expected = brute_force_knn(
        dict(zip(ids.tolist(), vectors.tolist(), strict=True)), ids[::40], 5
    )
    assert sorted(map(tuple, hits.T.tolist())) == sorted(
        (query_id, n, score) for query_id, _, n, score in expected
    )
    assert index.blocks_scored < 0.15 * 64 * 160


def test_handles_malformed_vectors_and_empty_inputs(spark):
    rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0, 7.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (8, [1e30, 1.0]),
        (9, [1e9]),
    ]
    vectors_df = spark.createDataFrame(rows, "id long, raw array<float>").withColumn(
        "vector", quantize("raw")
    )
    expected = brute_force_knn(
        {0: [256, -1], 1: [128], 2: [], 3: [0, 256, 1792]}, range(4), 5
    )
    assert sorted(top_k(vectors_df, vectors_df, 5).collect()) == expected
    assert (
        top_k(vectors_df.limit(0), vectors_df, 5).collect()
        == top_k(vectors_df, vectors_df.limit(0), 5).collect()
        == []
    )
