"""Compute connected components of a document id graph on Spark, using hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterweight.llm.tasks import Materializer


def connected_components(
    edges_df: DataFrame, materializer: Materializer, roots_df: DataFrame | None = None
) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the smallest id in its component.

    ``edges_df`` has columns ``a`` and ``b``. Pass an earlier result as ``roots_df`` to update it incrementally. Each
    iteration hooks every component to its smallest neighbour. This halves the component count at least every two
    iterations, even on a path graph, and never collects a component into a single partition.
    """
    while True:
        if roots_df is not None:
            edges_df = with_root(
                with_root(edges_df, roots_df, "a", "a"), roots_df, "b", "b"
            )
        edges_df = materializer(
            edges_df.where("a != b").selectExpr(
                "greatest(a, b) AS a", "least(a, b) AS b"
            )
        )
        if roots_df is not None and edges_df.isEmpty():
            return roots_df
        parents_df = edges_df.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("root")
        )
        roots_df = _compress_paths(
            parents_df if roots_df is None else roots_df.unionByName(parents_df),
            materializer,
        )


def with_root(
    df: DataFrame, roots_df: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the root of ``node_col``. A node missing from ``roots_df`` is its own root."""
    joined_df = df.join(
        roots_df.select(F.col("node").alias(node_col), F.col("root").alias("found")),
        node_col,
        "left",
    )
    return joined_df.withColumn(output_col, F.coalesce("found", node_col)).drop("found")


def _compress_paths(parents_df: DataFrame, materializer: Materializer) -> DataFrame:
    """Repeatedly halve the forest's depth by pointer jumping until every node points to its root."""
    while True:
        parents_df = materializer(
            with_root(parents_df, parents_df, "root", "root").select("node", "root")
        )
        if (
            parents_df.join(
                parents_df.selectExpr("node AS root"), "root", "left_semi"
            ).count()
            == 0
        ):
            return parents_df
