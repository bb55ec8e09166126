"""Tests for the Jaccard similarity join and connected components against a brute-force all-pairs reference."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from counterweight.llm.components import connected_components
from counterweight.llm.jaccard import JaccardJoin
from counterweight.llm.tasks import scratch_tables
from counterweight.session import temporary_settings
from tests.llm.corpus import (
    create_documents_df,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)


def build_shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(
    shingle_sets: list[frozenset], threshold_pct: int
) -> dict[tuple[int, int], float]:
    return {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and 100 * len(x & y) >= threshold_pct * len(x | y)
    }


def components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def build_mixed_corpus() -> list[str | None]:
    """Build a corpus of near-threshold clusters (two sharing a prefix), a chain, short texts and exact duplicates."""
    prefix = generate_text(1, 110)
    chain = generate_text(2, 300).split()
    tokens = [f"w{n}" for n in range(30)]
    texts = [
        mutate_text(f"{prefix} {generate_text(3 + n % 2, 14)}", n, n % 5)
        for n in range(70)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 8)]
    texts += [
        " ".join(tokens[:size]) for size in (1, 2, 4, 5, 6, 8, 9, 12, 14, 19, 24, 29)
    ]
    texts += [
        None,
        "",
        " \t\n",
        "W0\x0bW1",
        "Éa",
        "éa",
        "w0\xa0w1",
        "ha " * 50,
        "ha " * 7,
        *[generate_text(9, 40)] * 4,
    ]
    texts += [
        generate_text(8, 30_000),
        mutate_text(generate_text(8, 30_000), 0, 500),
        *(generate_text(20 + n, 60) for n in range(10)),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "join", [JaccardJoin(tile=7), JaccardJoin(words=2, percent=55, max_matches=9)]
)
def test_groups_match_brute_force(spark, join):
    texts = build_mixed_corpus()
    shingle_sets = [build_shingles(text, join.words) for text in texts]
    expected = zip(
        range(len(shingle_sets)),
        map(len, shingle_sets),
        components(
            len(shingle_sets), brute_force_similar_pairs(shingle_sets, join.percent)
        ),
        strict=True,
    )
    assert sorted(
        join.groups(
            with_conflicting_columns(create_documents_df(spark, texts))
        ).collect()
    ) == list(expected)


def test_pairs_include_all_edges_between_distinct_shingle_sets(spark):
    texts = build_mixed_corpus()
    shingle_sets = [build_shingles(text, 5) for text in texts]
    expected = {
        (a, b): similarity
        for (a, b), similarity in brute_force_similar_pairs(shingle_sets, 80).items()
        if shingle_sets.index(shingle_sets[a]) == a
        and shingle_sets.index(shingle_sets[b]) in (a, b)
    }
    actual = JaccardJoin(tile=16).pairs(create_documents_df(spark, texts)).collect()
    assert {(a, b): similarity for a, b, similarity in actual} == pytest.approx(
        expected
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_verify = JaccardJoin._verify
    candidate_counts = []
    monkeypatch.setattr(
        JaccardJoin,
        "_verify",
        lambda *args: candidate_counts.append(args[1].count())
        or original_verify(*args),
    )
    texts = [mutate_text(generate_text(1, 100), n, min(n, 2)) for n in range(2000)]
    assert {
        row.component_id
        for row in JaccardJoin().groups(create_documents_df(spark, texts)).collect()
    } == {0}
    assert sum(candidate_counts) < 25 * len(texts)


def test_hub_join_spreads_hot_shingle_across_partitions(spark):
    postings_df = spark.range(60_000).selectExpr(
        "7L AS shingle",
        "id AS doc_id",
        "double(id) AS typicality",
        "100L AS size",
        "1 AS matches",
        "100 AS rest",
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with temporary_settings(spark, settings), scratch_tables() as store:
        candidates_df = JaccardJoin()._around_hubs(postings_df.hint("merge"), store)
        partition_counts = (
            candidates_df.groupBy(F.spark_partition_id(), "y.doc_id").count().collect()
        )
    assert {row.doc_id for row in partition_counts} == {59_999} and sum(
        row["count"] for row in partition_counts
    ) == 60_000
    assert max(row["count"] for row in partition_counts) < 15_000


def test_prefix_is_extended_only_while_cost_is_low(spark):
    rows = [
        (0, 100, list(range(100)), [1] * 100),
        (1, 100, list(range(100)), [1] * 21 + [5000] * 79),
    ]
    shingle_sets_df = spark.createDataFrame(
        rows, "doc_id long, size long, shared array<long>, others array<long>"
    )
    prefixes_df = (
        JaccardJoin()
        ._with_prefixes(shingle_sets_df)
        .select("doc_id", "matches", "prefix")
    )
    assert sorted(prefixes_df.collect()) == [(0, 4, 24), (1, 1, 21)]


def test_handles_duplicate_rows_and_null_ids(spark):
    text = generate_text(1, 54)
    other_text = generate_text(2, 24)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (6, text + " end"),
        (6, other_text),
        (7, other_text),
        (8, generate_text(3, 14)),
    ]
    actual = JaccardJoin().groups(create_documents_df(spark, rows)).collect()
    expected = [
        (None, 50, None),
        (5, 50, 5),
        (5, 50, 5),
        (6, 51, 5),
        (6, 20, 5),
        (7, 20, 5),
        (8, 10, 8),
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_handles_empty_input(spark):
    assert JaccardJoin().groups(create_documents_df(spark, [])).collect() == []


def test_connected_components_on_randomly_ordered_chain(spark):
    nodes = random.Random(1).sample(range(60), 60)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:], strict=False), (101, 100), (102, 102)], "a long, b long"
    )
    with scratch_tables() as store:
        assert dict(connected_components(edges_df, store).collect()) == dict.fromkeys(
            range(1, 60), 0
        ) | {101: 100}
