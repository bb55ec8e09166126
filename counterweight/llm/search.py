"""Exact top-k search by inner product of integer vectors, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Spark partitions the corpus into shards and the queries into batches, and each task searches one shard for one batch.
The shard's vectors are reordered so that similar ones are adjacent, then split into contiguous blocks. Summing each
term's maximum contribution gives an upper bound on a block's scores. A query scores blocks through their forward index
in descending order of upper bound, and stops when the bound falls below its k-th best score.

Most blocks are pruned for clustered or sparse vectors. Unstructured dense vectors allow little pruning, so the cost is
that of blocked matrix multiplication.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterweight.llm.ragged import Ragged, mark_run_starts, expand_ranges
from counterweight.sources.scratch import materialize

TILE_COMPONENTS = 1 << 20
MAX_TILE_ROWS = 1 << 15
QUERY_BATCH = 1024
MAX_PENDING_HITS = 1 << 20

_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component x to ``floor(scale * x)``, or null if it is null, non-finite or overflows 64 bits."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    block_size: int = 32,
    tile_rows: int | None = None,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product as ``(query_id, rank, id, score)``, excluding its own id.

    Both inputs have an ``id`` and an integer ``vector``. Ties go to the smaller id. Shorter vectors are zero-padded,
    and duplicate ids keep the greatest vector. Rows are dropped if the id, the vector or a component is null, or if
    the squared norm overflows 64 bits. ``tile_rows`` limits the size of shards and query batches; by default each
    holds about a million components. Neither ``tile_rows`` nor ``block_size`` affects the result.
    """
    queries, corpus = _prepare_vectors(queries), _prepare_vectors(corpus)
    (num_queries, query_dim), (num_vectors, dim) = (
        df.selectExpr("count(*)", "greatest(max(size(vector)), 1)").first()
        for df in (queries, corpus)
    )
    dim = max(dim, query_dim)
    tile_rows = tile_rows or max(1, min(MAX_TILE_ROWS, TILE_COMPONENTS // dim))
    tile_counts = {
        "batch": max(1, math.ceil(num_queries / tile_rows)),
        "shard": max(1, math.ceil(num_vectors / tile_rows)),
    }

    def group_by_tile(df: DataFrame, partition_axis: str, replication_axis: str):
        tiles = df.selectExpr(
            "*",
            f"int(pmod(xxhash64(id), {tile_counts[partition_axis]})) AS {partition_axis}",
            f"explode(sequence(0, {tile_counts[replication_axis] - 1})) AS {replication_axis}",
        )
        return tiles.groupBy(*tile_counts)

    def search_tile(tile_queries: pa.Table, shard: pa.Table) -> pa.Table:
        hits = [np.empty((3, 0), np.int64)]
        if tile_queries.num_rows and shard.num_rows:
            index = BlockIndex(*_as_arrays(shard, dim), block_size)
            batches = (
                tile_queries.slice(start, QUERY_BATCH)
                for start in range(0, tile_queries.num_rows, QUERY_BATCH)
            )
            hits += [index.search(*_as_arrays(batch, dim), k) for batch in batches]
        return pa.table(list(np.hstack(hits)), ["query_id", "id", "score"])

    tiles = group_by_tile(queries, "batch", "shard").cogroup(
        group_by_tile(corpus, "shard", "batch")
    )
    hits = tiles.applyInArrow(search_tile, "query_id long, id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").where(
        F.col("rank") <= k
    )


class BlockIndex:
    """Index of one shard's vectors, with each block's minimum and maximum per term. Counts the blocks it scores."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        order = np.concatenate(
            list(_cluster_into_blocks(vectors, np.argsort(ids), block_size))
        )
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._block_size = block_size
        starts = np.arange(0, len(ids), block_size)
        self._first_ids = np.minimum.reduceat(self._ids, starts)
        self._highs = np.maximum.reduceat(self._vectors, starts).astype(np.float64)
        self._lows = np.minimum.reduceat(self._vectors, starts).astype(np.float64)
        self.blocks_scored = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``k`` hits of each query as an array with three rows: query id, id and score."""
        upper_bounds = (
            queries.clip(0) @ self._highs.T + queries.clip(None, 0) @ self._lows.T
        )
        max_abs_score = (
            np.abs(queries)
            @ np.maximum(self._highs.max(axis=0), -self._lows.min(axis=0))
        ).max()
        # Doubles multiply much faster and are exact below 2^53. Beyond that, use integer scores and pad the bounds.
        score_dtype, tolerance = (
            (np.float64, 0.0)
            if max_abs_score < 2**52
            else (np.int64, max_abs_score * 1e-9)
        )
        upper_bounds += tolerance
        queries = queries.astype(score_dtype)
        forward_index = self._vectors.astype(score_dtype)
        block_order = np.argsort(-upper_bounds, axis=1, kind="stable")
        top_hits = _TopKHits(len(queries), min(k, len(self._ids)))
        active, num_visited = np.arange(len(queries)), 0
        while len(active) and num_visited < block_order.shape[1]:
            # Each round doubles the blocks visited per query. Queries that need the same block are scored together.
            next_blocks = block_order[active, num_visited : 2 * num_visited + 1]
            next_bounds, (kth_score, kth_id) = upper_bounds[
                active[:, None], next_blocks
            ], top_hits.last(active)
            rows, columns = np.nonzero(
                (next_bounds > kth_score)
                | (next_bounds == kth_score) & (self._first_ids[next_blocks] < kth_id)
            )
            for block, query_indices in _group_queries_by_block(
                next_blocks[rows, columns], active[rows]
            ):
                block_slice = slice(
                    block * self._block_size, (block + 1) * self._block_size
                )
                scores = (queries[query_indices] @ forward_index[block_slice].T).astype(
                    np.int64
                )
                top_hits.offer(
                    query_indices,
                    self._ids[block_slice],
                    scores,
                    self._ids[block_slice] != query_ids[query_indices, None],
                )
                self.blocks_scored += len(query_indices)
            top_hits.settle()
            active = active[next_bounds[:, -1] >= top_hits.scores[active, -1]]
            num_visited = 2 * num_visited + 1
        rows, ranks = np.nonzero(top_hits.scores > _LOWEST)
        return np.stack(
            [query_ids[rows], top_hits.ids[rows, ranks], top_hits.scores[rows, ranks]]
        )


class _TopKHits:
    """Running top-k hits for each query, sorted best first."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.full((num_queries, k), _LOWEST)
        self.ids = np.full((num_queries, k), _HIGHEST)
        self._pending, self._n_pending = [], 0

    def last(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.scores[rows, -1:], self.ids[rows, -1:]

    def offer(
        self,
        rows: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        is_eligible: np.ndarray,
    ) -> None:
        kth_score, kth_id = self.last(rows)
        row, column = np.nonzero(
            is_eligible
            & ((scores > kth_score) | (scores == kth_score) & (ids < kth_id))
        )
        self._pending.append((rows[row], ids[column], scores[row, column]))
        self._n_pending += len(row)
        if self._n_pending > MAX_PENDING_HITS:
            self.settle()

    def settle(self) -> None:
        num_queries, k = self.scores.shape
        current_hits = (
            np.repeat(np.arange(num_queries), k),
            self.ids.ravel(),
            self.scores.ravel(),
        )
        rows, ids, scores = map(
            np.concatenate, zip(current_hits, *self._pending, strict=True)
        )
        order = np.lexsort((ids, ~scores, rows))
        top_indices = order[
            np.flatnonzero(mark_run_starts(rows[order]))[:, None] + np.arange(k)
        ]
        self.scores, self.ids, self._pending, self._n_pending = (
            scores[top_indices],
            ids[top_indices],
            [],
            0,
        )


def _group_queries_by_block(
    blocks: np.ndarray, query_indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(blocks)
    group_starts = np.flatnonzero(mark_run_starts(blocks[order]))
    return zip(
        blocks[order[group_starts]].tolist(),
        np.split(query_indices[order], group_starts[1:]),
        strict=False,
    )


def _cluster_into_blocks(
    vectors: np.ndarray, rows: np.ndarray, block_size: int
) -> Iterator[np.ndarray]:
    """Recursively bisect the rows along the axis between two distant vectors to keep each block's bounds tight."""
    if len(rows) <= block_size:
        yield rows
        return
    centered = vectors[rows] - vectors[rows].mean(axis=0)
    squared_norms = np.einsum("ij,ij->i", centered, centered)
    first_pivot = centered[squared_norms.argmax()]
    second_pivot = centered[(squared_norms - 2 * centered @ first_pivot).argmax()]
    rows = rows[np.argsort(centered @ (first_pivot - second_pivot), kind="stable")]
    split_index = math.ceil(len(rows) / block_size / 2) * block_size
    yield from _cluster_into_blocks(vectors, rows[:split_index], block_size)
    yield from _cluster_into_blocks(vectors, rows[split_index:], block_size)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(id) AS id", "CAST(vector AS array<long>) AS vector"
    )
    valid_df = typed_df.where(
        "id IS NOT NULL AND aggregate(vector, 0D, (total, x) -> total + double(x) * x) < pow(2, 63)"
    )
    return materialize(valid_df.groupBy("id").agg(F.max("vector").alias("vector")))


def _as_arrays(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    vectors = Ragged.of_lists(table["vector"].combine_chunks())
    matrix = np.zeros(table.num_rows * dim, np.int64)
    matrix[expand_ranges(np.arange(table.num_rows) * dim, vectors.lengths)] = (
        vectors.values
    )
    return table["id"].to_numpy(), matrix.reshape(-1, dim)
