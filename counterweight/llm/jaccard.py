"""Exact Jaccard similarity join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, 2012).

Shingles are sorted by ascending frequency. If two sets must share t shingles, then their prefixes that exclude the last
t - m shingles share m. Each document extends its prefix, and so raises its m, to minimise its estimated cost. Only
candidate pairs with enough prefix matches are verified against their full sets.

Identical sets are deduplicated. Null texts, texts without words and rows with a null id never match. Rows with the
same id form one node, which can be linked through any of its texts. Shingles are compared as 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterweight.llm.components import connected_components, with_root
from counterweight.llm.ragged import Ragged
from counterweight.llm.recurrence import filter_by_key_recurrence
from counterweight.llm.salting import salted_join
from counterweight.llm.shingles import shingle_set, shingle_summary
from counterweight.llm.tasks import Materializer, with_join_hint, scratch_tables
from counterweight.sources.scratch import materialize

# Verifying this many shingles of a candidate costs about as much as joining one prefix entry.
SHINGLES_PER_ENTRY = 16

_POSTING_DTYPE = np.dtype([("key", "u8"), ("doc_id", "i8")])


@dataclass(frozen=True)
class _Index:
    sizes: DataFrame
    copies: DataFrame
    sets: DataFrame
    entries: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent`` percent.

    ``max_matches`` caps the number of prefix matches that a document can require. ``tile`` is the approximate maximum
    number of documents per shingle on each side of a join tile. Neither affects the result.
    """

    words: int = 5
    percent: int = 80
    max_matches: int = 4
    tile: int = 1024

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.words, self.max_matches, self.tile) < 1
        ):
            raise ValueError(
                "percent must lie between 1 and 100, and the other settings must be positive."
            )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return similar pairs as ``(a, b, similarity)`` with a < b.

        Documents with identical sets are represented by their smallest id; the others are paired only with that id.
        """
        with scratch_tables() as store:
            index = self._index(docs, store)
            prefix_matches = self._across_groups(
                index.entries.withColumn("group", F.col("doc_id")), store
            )
            edges = self._verify(prefix_matches, index.sets).unionByName(
                index.copies.withColumn("similarity", F.lit(1.0))
            )
            by_pair = edges.groupBy(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            )
            return materialize(by_pair.agg(F.max("similarity").alias("similarity")))

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's smallest id).

        To avoid enumerating all pairs in a large near-duplicate cluster, documents are first compared only with the
        most typical document for each prefix shingle. A second pass checks the pairs that are not yet connected.
        """
        with scratch_tables() as store:
            index = self._index(docs, store)
            edges = self._verify(
                self._around_hubs(index.entries, store), index.sets
            ).select("a", "b")
            roots = connected_components(edges.unionByName(index.copies), store)
            prefix_matches = self._across_groups(
                with_root(index.entries, roots, "doc_id", "group"), store
            )
            roots = connected_components(
                self._verify(prefix_matches, index.sets), store, roots
            )
            components = with_root(index.sizes, roots, "doc_id", "component_id")
            return materialize(
                components.selectExpr("doc_id", "size AS n_shingles", "component_id")
            )

    def _index(self, docs: DataFrame, store: Materializer) -> _Index:
        texts = docs.select(F.col("doc_id").cast("long"), "text")
        summaries = texts.select(
            "doc_id", shingle_summary("text", self.words).alias("set")
        )
        sizes = store(summaries.select("doc_id", "set.*"))
        valid_sizes = sizes.where("size > 0 AND doc_id IS NOT NULL")
        digest_groups = store(
            valid_sizes.groupBy("digest").agg(
                F.min("doc_id").alias("b"), F.max("doc_id").alias("last")
            )
        )
        duplicates = (
            valid_sizes.join(digest_groups.where("b < last"), "digest")
            .where("doc_id != b")
            .selectExpr("doc_id AS a", "b")
        )
        candidate_ids = self._contenders(texts, valid_sizes).join(
            digest_groups.selectExpr("b AS doc_id"), "doc_id", "left_semi"
        )
        candidate_texts = texts.join(
            with_join_hint(store(candidate_ids)), "doc_id", "left_semi"
        )
        shingles = store(
            candidate_texts.select(
                "doc_id", shingle_set("text", self.words).alias("shingles")
            ).distinct()
        )
        sets = store(self._with_prefixes(self._by_rarity(shingles, store)))
        return _Index(sizes, duplicates, sets, self._entries(sets))

    def _contenders(self, texts: DataFrame, sizes: DataFrame) -> DataFrame:
        """Return candidate ids. Most documents are pruned because their whole prefix is unique to them.

        Proving this only requires counting a fraction of the hashes somewhat larger than a prefix. Documents that
        cannot be ruled out stay in the join.
        """
        sample_fraction = min(1.5 * (100 - self.percent) / 100, 1.0)
        sampled_shingles = shingle_set("text", self.words, sample_fraction).alias(
            "shingles"
        )
        doc_shingles = texts.where("doc_id IS NOT NULL").select(
            "doc_id", sampled_shingles
        )
        expected_count = sample_fraction * (sizes.agg(F.sum("size")).first()[0] or 0)
        unique_postings = filter_by_key_recurrence(
            doc_shingles, _iter_postings, _POSTING_DTYPE, expected_count, shared=False
        )
        counts = sizes.selectExpr("doc_id", "size", "size AS shared")
        counts = counts.unionByName(
            unique_postings.selectExpr("doc_id", "-1L AS shared"),
            allowMissingColumns=True,
        )
        totals = counts.groupBy("doc_id").agg(
            F.sum("shared").alias("shared"), F.min("size").alias("size")
        )
        return totals.where(f"100 * shared >= {self.percent} * size").select("doc_id")

    def _by_rarity(self, shingles: DataFrame, store: Materializer) -> DataFrame:
        """Sort each set's ``shared`` shingles rarest first. ``others`` counts the other sets containing each one."""
        keyed = shingles.selectExpr(
            "doc_id",
            "hash(shingles) AS variant",
            "bigint(size(shingles)) AS size",
            "shingles",
        )
        postings = keyed.selectExpr(
            "doc_id", "variant", "size", "explode(shingles) AS shingle"
        )
        counts = store(
            postings.groupBy("shingle")
            .agg((F.count("*") - 1).alias("others"))
            .where("others > 0")
        )
        by_set = postings.join(counts, "shingle").groupBy("doc_id", "variant", "size")
        sorted_sets = by_set.agg(
            F.sort_array(F.collect_list(F.struct("others", "shingle"))).alias("ordered")
        )
        candidates = sorted_sets.where(f"100L * size(ordered) >= {self.percent} * size")
        return candidates.selectExpr(
            "doc_id", "size", "ordered.shingle AS shared", "ordered.others AS others"
        )

    def _with_prefixes(self, sets: DataFrame) -> DataFrame:
        """Choose each set's required number of ``matches`` and the resulting ``prefix`` length in shared shingles.

        Each prefix shingle produces one join row per other set containing it, and at most one in m of those rows can
        become a candidate. The cost of a prefix is the join cost plus the cost of verifying the candidates.
        """
        join_size_sql = "aggregate(slice(others, 1, size(shared) - overlap + m), 0D, (total, n) -> total + n)"
        cost_sql = f"{join_size_sql} * (1 + size / {SHINGLES_PER_ENTRY} / m)"
        options_sql = f"transform(sequence(1, least({self.max_matches}, overlap)), m -> struct({cost_sql} AS cost, m AS m))"
        sets = sets.withColumn(
            "overlap", F.expr(f"int(({self.percent} * size + 99) DIV 100)")
        )
        return sets.withColumn(
            "matches", F.expr(f"array_min({options_sql}).m")
        ).selectExpr(
            *("doc_id", "size", "shared", "matches"),
            "size(shared) - overlap + matches AS prefix",
            "aggregate(others, 0D, (total, n) -> total + log1p(n)) / size AS typicality",
        )

    def _entries(self, sets: DataFrame) -> DataFrame:
        """Explode each prefix into one row per shingle. ``rest`` counts the shingles from there to the end of the set.

        The smaller set of a pair must match earlier than the larger one, within the ``leading`` part of its prefix.
        """
        entries = sets.selectExpr("*", "size(shared) AS n_shared").selectExpr(
            *("doc_id", "size", "matches", "typicality", "n_shared"),
            "posexplode(slice(shared, 1, prefix)) AS (position, shingle)",
        )
        leading_sql = self._reaches(
            "n_shared - greatest(position - matches + 1, 0)", "2 * size"
        )
        return entries.selectExpr(
            *("shingle", "doc_id", "size", "matches", "typicality"),
            "n_shared - position AS rest",
            f"{leading_sql} AS leading",
        )

    def _around_hubs(self, entries: DataFrame, store: Materializer) -> DataFrame:
        """Join each entry ``x`` to its shingle's entry ``y`` with the highest ``typicality``, salting to limit skew."""
        entries = entries.selectExpr(
            "shingle", "struct(typicality, doc_id, size, matches, rest) AS x"
        )
        hubs = entries.groupBy("shingle").agg(
            F.max("x").alias("y"), F.count("*").alias("count")
        )
        return salted_join(
            entries, store(hubs.where("count > 1")), "shingle", ["x.doc_id"]
        ).drop("count")

    def _across_groups(self, entries: DataFrame, store: Materializer) -> DataFrame:
        """Join each leading entry ``x`` to the entries ``y`` of larger sets in other groups.

        The join never generates pairs within a shingle's largest group, even as intermediate rows.
        """
        entries = store(entries.drop("typicality"))
        by_shingle = entries.groupBy("shingle", "group").count().groupBy("shingle")
        group_stats = by_shingle.agg(
            F.max(F.struct("count", "group"))["group"].alias("largest"),
            F.count("*").alias("n"),
        )
        entries = entries.join(store(group_stats.where("n > 1")), "shingle").selectExpr(
            "shingle",
            "leading",
            "group != largest AS outside",
            "struct(group, doc_id, size, matches, rest) AS x",
        )
        entries = store(entries)
        join_key_sql = (
            "explode(IF(outside, array(true, false), array(true))) AS outside"
        )
        right_entries = entries.selectExpr("shingle", join_key_sql, "x AS y")
        prefix_matches = _tiled_join(
            entries.where("leading"),
            right_entries,
            ["shingle", "outside"],
            self.tile,
            store,
        )
        return prefix_matches.where(
            "x.group != y.group AND (x.size, x.doc_id) < (y.size, y.doc_id)"
        )

    def _verify(self, prefix_matches: DataFrame, sets: DataFrame) -> DataFrame:
        """Apply length, position and count filters, then return the verified pairs as ``(a, b, similarity)``."""
        filtered = prefix_matches.withColumn(
            "needed", F.least("x.matches", "y.matches")
        ).where(
            f"x.doc_id != y.doc_id AND {self._reaches('least(x.size, y.size)', 'x.size + y.size')} AND "
            + self._reaches("least(x.rest, y.rest) + needed - 1", "x.size + y.size")
        )
        match_counts = filtered.groupBy(
            F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"), "needed"
        ).count()
        candidates = match_counts.where("count >= needed")
        for side in "ab":
            side_sets = sets.selectExpr(
                f"doc_id AS {side}", f"size AS size_{side}", f"shared AS shared_{side}"
            )
            candidates = candidates.join(side_sets, side)
        # Explode a single-element array so that the optimiser does not recompute the intersection for each reference.
        overlaps = candidates.selectExpr(
            "a",
            "b",
            "size_a + size_b AS total",
            "explode(array(size(array_intersect(shared_a, shared_b)))) AS common",
        )
        edges = overlaps.where(self._reaches("common", "total"))
        return edges.selectExpr("a", "b", "common / (total - common) AS similarity")

    def _reaches(self, overlap: str, total_size: str) -> str:
        """Build a SQL predicate for whether two sets with this overlap and total size meet the similarity threshold."""
        return (
            f"{100 + self.percent}L * ({overlap}) >= {self.percent}L * ({total_size})"
        )


def _iter_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        shingles = Ragged.of_lists(batch["shingles"])
        postings = np.empty(len(shingles.values), _POSTING_DTYPE)
        postings["key"] = shingles.values.view(np.uint64)
        postings["doc_id"] = np.repeat(batch["doc_id"].to_numpy(), shingles.lengths)
        yield postings


def _tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    tile_size: int,
    store: Materializer,
) -> DataFrame:
    """Equi-join entries ``x`` and ``y``, salting both sides to spread each hot key over a grid of bounded tiles."""
    sides = left.select(*keys, F.lit(True).alias("is_x")).unionByName(
        right.select(*keys, F.lit(False).alias("is_x"))
    )
    salt_counts = sides.groupBy(keys).agg(
        F.expr(f"ceil(count_if(is_x) / {tile_size}) AS x_lanes"),
        F.expr(f"ceil(count_if(NOT is_x) / {tile_size}) AS y_lanes"),
    )
    salt_counts = store(salt_counts.where("x_lanes > 0 AND y_lanes > 0"))

    def add_salts(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.join(salt_counts, keys).selectExpr(
            *(*keys, side),
            f"pmod(xxhash64({side}.doc_id), {side}_lanes) AS {side}_lane",
            f"explode(sequence(0L, {other_side}_lanes - 1)) AS {other_side}_lane",
        )

    return add_salts(left, "x", "y").join(
        add_salts(right, "y", "x").hint("merge"), [*keys, "x_lane", "y_lane"]
    )
