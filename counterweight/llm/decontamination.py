"""Detect benchmark contamination in documents, including items whose numbers, names or units were changed.

Items and documents are tokenized both as templates and verbatim, split into sliding windows, and joined on the window
hash. A size-bounded Bloom filter prunes document windows before the join to avoid shuffling the corpus. Aligned
matching windows form a passage. A passage is a leak if it covers enough of the item and fills the template slots
consistently, meaning that the item's names and numbers map one-to-one to the document's.

Null and empty texts never match, nor do items with a null id or fewer than ``MIN_FIXED_WORDS`` words. Each row is
evaluated on its own text, so a null or duplicate ``doc_id`` does not affect the result. An item with fewer than
``MIN_FIXED_WORDS`` words outside its slots is too generic to match as a template and only matches verbatim.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterweight.llm.hashing import hash_ranges, hash_windows
from counterweight.llm.ragged import (
    Ragged,
    lengths_to_bounds,
    mark_run_starts,
    expand_ranges,
)
from counterweight.llm.salting import salted_join
from counterweight.llm.tasks import (
    Materializer,
    blocks,
    merge_columns,
    with_join_hint,
    scratch_tables,
    share,
    rebatch_by_group,
    sanitize_text,
)
from counterweight.llm.templates import WORD, Tokenization, build_tokenizations
from counterweight.sources.scratch import materialize

# A window with fewer words between its placeholders would match any table of numbers or list of names.
MIN_FIXED_WORDS = 4
MAX_FILTER_WORDS = 1 << 22

_WINDOW_SCHEMA = "id long, variant long, hash long, position int, length int, types array<tinyint>, values array<long>"
_LEAK_SCHEMA = (
    "doc_id long, variant long, item_id long, coverage double, changed_slots long"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for classifying a passage as a leak.

    Matching windows must cover ``min_tokens`` tokens of an item, or the whole item if it is shorter. Windows have
    ``window`` tokens and are widened as needed to contain ``MIN_FIXED_WORDS`` non-slot words; a shorter item is a
    single window. At least a ``min_consistency`` fraction of the covered slots must follow a single one-to-one mapping
    of the item's values.

    By default all of an item's text counts. If items start with a common instruction, set ``stock_phrase_items``:
    text shared by at least that many items with distinct templates is ignored, unless an item has no other text.
    """

    window: int = 8
    min_tokens: int = 13
    min_consistency: float = 0.8
    stock_phrase_items: int | None = None


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document and leaked item. ``benchmark`` must have ``item_id`` and ``text`` columns.

    The output columns are ``doc_id``, ``variant`` (a hash of the document's text), ``item_id``, ``coverage`` (the
    fraction of the item matched) and ``changed_slots`` (the number of changed slots, 0 for a verbatim copy).
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matches in rebatch_by_group(batches, "pair", "variant"):
            yield _score_matches(matches, rule)

    with scratch_tables() as store:
        items = store(
            _extract_windows(
                _select_keyed_texts(
                    benchmark.where("item_id IS NOT NULL"), "item_id"
                ).distinct(),
                rule.window,
            )
        )
        if rule.stock_phrase_items:
            items = store(_drop_common_windows(items, rule.stock_phrase_items, store))
        doc_windows = _extract_windows(
            _select_keyed_texts(docs, "doc_id"),
            rule.window,
            share(_WindowBloomFilter(items, rule.window)),
        )
        # Deduplicate so that each pair is scored on a single copy of the text, even if the input row is repeated.
        doc_windows = doc_windows.selectExpr(
            "hash", "id AS doc_id", "variant", "position", "values"
        ).distinct()
        item_windows = items.selectExpr(
            *("hash", "id AS item_id", "variant AS item_variant"),
            *("position AS item_position", "length", "types", "values AS item_values"),
        )
        matches = doc_windows.join(
            with_join_hint(item_windows, "128 + 16 * size(types)"), "hash"
        )
        pairs = matches.withColumn(
            "pair", F.xxhash64("doc_id", "variant", "item_id", "item_variant")
        )
        by_pair = pairs.repartition("pair").sortWithinPartitions("pair", "variant")
        return materialize(by_pair.mapInArrow(score_partition, _LEAK_SCHEMA))


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add ``contaminated``, ``item_ids``, the maximum ``coverage`` and ``reparameterized`` (any slot changed)."""
    by_document = find_leaks(docs, benchmark, rule).groupBy("doc_id", "variant")
    summary = by_document.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        F.max("changed_slots").alias("changed_slots"),
    )
    leak_columns = {
        "contaminated": summary["item_ids"].isNotNull(),
        "item_ids": F.coalesce(summary["item_ids"], F.array().cast("array<long>")),
        "coverage": F.coalesce(summary["coverage"], F.lit(0.0)),
        "reparameterized": F.coalesce(summary["changed_slots"] > 0, F.lit(False)),
    }
    joined = docs.join(
        with_join_hint(summary, "96 + 8 * size(item_ids)"),
        _leak_join_condition(docs, summary),
        "left",
    )
    return joined.select(merge_columns(docs, leak_columns))


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows that contain no benchmark item."""
    leaks = find_leaks(docs, benchmark, rule).select("doc_id", "variant")
    return docs.join(
        with_join_hint(leaks), _leak_join_condition(docs, leaks), "left_anti"
    )


class _WindowBloomFilter:
    """A blocked Bloom filter over benchmark window hashes that sets three bits of one 64-bit word per hash.

    ``widths`` lists the benchmark's window widths before widening.
    """

    def __init__(self, windows: DataFrame, window_size: int):
        count, widths = windows.selectExpr(
            "count(*)", f"collect_set(least(size(types), {window_size}))"
        ).first()
        self.widths = sorted(widths)
        self._words = np.zeros(min(MAX_FILTER_WORDS, 2 << count.bit_length()), np.int64)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in (1, 7, 13)
        )
        by_word = windows.groupBy(
            F.expr(f"shiftright(hash, 19) & {len(self._words) - 1}").alias("word")
        )
        word_masks = by_word.agg(F.expr(f"bit_or({mask_sql})").alias("bits")).toArrow()
        self._words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may occur in the benchmark."""
        words = self._words.take((hashes >> 19) & (len(self._words) - 1))
        indices = np.flatnonzero(words)
        for shift in (1, 7, 13):
            indices = indices[
                (words[indices] >> ((hashes[indices] >> shift) & 63)) & 1 == 1
            ]
        return indices


def _extract_windows(
    texts: DataFrame, window_size: int, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Extract all item windows or, given a ``bloom_filter``, the document windows that pass it."""

    def extract_partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                yield from _extract_block_windows(
                    batch[block], window_size, bloom_filter and bloom_filter.value
                )

    return texts.mapInArrow(extract_partition_windows, _WINDOW_SCHEMA)


def _extract_block_windows(
    batch: pa.RecordBatch, window_size: int, bloom_filter: _WindowBloomFilter | None
) -> Iterator[pa.RecordBatch]:
    for tokenization_id, tokenization in enumerate(build_tokenizations(batch["text"])):
        tokens = tokenization.tokens
        for starts, ends, hashes in _iter_window_spans(
            tokenization, window_size, bloom_filter and bloom_filter.widths
        ):
            # The lowest bit distinguishes the two tokenizations.
            hashes = (hashes << 1 | tokenization_id).view(np.int64)
            selected = bloom_filter.passing(hashes) if bloom_filter else slice(None)
            starts, ends = starts[selected], ends[selected]
            row_indices = np.searchsorted(tokens.bounds, starts, "right") - 1
            columns = {
                "id": batch["id"].take(row_indices),
                "variant": batch["variant"].take(row_indices),
                "hash": hashes[selected],
                "position": (starts - tokens.bounds[row_indices]).astype(np.int32),
                "length": tokens.lengths[row_indices].astype(np.int32),
                "types": tokens.holding(tokenization.types)
                .spans(starts, ends)
                .to_lists(),
                "values": tokens.holding(tokenization.values.view(np.int64))
                .spans(starts, ends)
                .to_lists(),
            }
            yield pa.record_batch(columns)


def _iter_window_spans(
    tokenization: Tokenization, window_size: int, widths: list[int] | None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield window starts, ends and hashes for each of ``widths``.

    If ``widths`` is None, each text uses a single width: its length, capped at ``window_size``.
    """
    tokens = tokenization.tokens
    fixed_cumsum = lengths_to_bounds(tokenization.types == WORD)
    row_widths = np.minimum(tokens.lengths, window_size)
    for width in (
        np.unique(row_widths[row_widths > 0]).tolist() if widths is None else widths
    ):
        starts = np.flatnonzero(tokens.window_starts(width))
        hashes = hash_windows(tokens, width).values
        if widths is None:
            has_width = row_widths[tokens.owners()[starts]] == width
            starts = starts[has_width]
            hashes = hashes[has_width]
        ends = starts + width
        has_min_words = fixed_cumsum[ends] - fixed_cumsum[starts] >= MIN_FIXED_WORDS
        yield starts[has_min_words], ends[has_min_words], hashes[has_min_words]
        if width == window_size and not has_min_words.all():
            starts, ends = _widen_windows(
                starts[~has_min_words],
                ends[~has_min_words],
                fixed_cumsum,
                tokens.bounds,
            )
            yield starts, ends, hash_ranges(tokens.values, starts, ends)


def _widen_windows(
    starts: np.ndarray, ends: np.ndarray, fixed_cumsum: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the starts and ends of windows widened to ``MIN_FIXED_WORDS`` fixed words, once in each direction.

    A window's boundary depends only on the tokens inside it, so an item and its copy produce the same windows.
    """
    row_indices = np.searchsorted(bounds, starts, "right") - 1
    new_ends = np.searchsorted(fixed_cumsum, fixed_cumsum[starts] + MIN_FIXED_WORDS)
    new_starts = (
        np.searchsorted(fixed_cumsum, fixed_cumsum[ends] - MIN_FIXED_WORDS, "right") - 1
    )
    right_spans = np.stack([starts, new_ends])[:, new_ends <= bounds[row_indices + 1]]
    left_spans = np.stack([new_starts, ends])[:, new_starts >= bounds[row_indices]]
    spans = np.hstack([right_spans, left_spans])
    spans = spans[:, np.lexsort(spans)]
    return spans[:, mark_run_starts(*spans)]


def _drop_common_windows(
    windows: DataFrame, min_items: int, store: Materializer
) -> DataFrame:
    """Drop windows shared by at least ``min_items`` templates, unless an item's tokenization has no others.

    Each item's ``length`` is recomputed as the number of tokens that its remaining windows cover.
    """
    by_item = Window.partitionBy("id", "variant")
    by_tokenization = Window.partitionBy("id", "variant", F.expr("hash & 1"))
    template_hash = F.expr("bit_xor(xxhash64(hash, position) * (hash & 1))").over(
        by_item
    )
    by_hash = windows.withColumn("template", template_hash).groupBy("hash")
    counts = by_hash.agg(
        F.count("*").alias("count"), F.count_distinct("template").alias("templates")
    )
    joined = salted_join(
        windows,
        store(counts.where(F.col("templates") >= min_items)),
        "hash",
        ["id"],
        "left",
    )
    is_rare = F.col("templates").isNull()
    retained = joined.withColumn(
        "wanted", is_rare | ~F.bool_or(is_rare).over(by_tokenization)
    ).where("wanted")
    end = F.col("position") + F.size("types")
    prev_max_end = F.max(end).over(
        by_tokenization.orderBy("position", end).rowsBetween(
            Window.unboundedPreceding, -1
        )
    )
    coverage = retained.withColumn(
        "tokens", F.greatest(end - F.greatest("position", prev_max_end), F.lit(0))
    )
    return coverage.withColumn(
        "length", F.sum("tokens").over(by_tokenization).cast("int")
    ).select(windows.columns)


def _score_matches(matches: pa.RecordBatch, rule: LeakRule) -> pa.RecordBatch:
    """Return the scores of the best passage that qualifies as a leak, if any, for each document-item pair.

    A passage is a pair's windows with the same tokenization and roughly the same offset between document and item.
    The offset may drift to allow for a few inserted or deleted words.
    """
    item_positions = matches["item_position"].to_numpy()
    lengths = matches["length"].to_numpy()
    types, item_values, doc_values = (
        Ragged.of_lists(matches[name]) for name in ("types", "item_values", "values")
    )
    token_positions = expand_ranges(item_positions, types.lengths)
    pair_ids = np.cumsum(
        mark_run_starts(matches["pair"].to_numpy(), matches["variant"].to_numpy())
    )
    alignments = (
        ((2 * pair_ids + (matches["hash"].to_numpy() & 1)) << 34)
        + matches["position"].to_numpy()
        - item_positions
    )
    order = np.lexsort((item_positions, alignments))
    _, alignment_ids, alignment_counts = np.unique(
        alignments, return_inverse=True, return_counts=True
    )
    best_by_pair: dict[int, tuple[float, int, int]] = {}
    for passage in np.split(
        order, np.flatnonzero(np.diff(alignments[order]) > rule.window // 2) + 1
    ):
        # Windows in an enumeration also match the next entry, so prefer the offset with the most windows.
        passage = passage[
            np.argsort(-alignment_counts[alignment_ids[passage]], kind="stable")
        ]
        row = passage[0]
        tokens = expand_ranges(
            types.bounds[passage], types.bounds[passage + 1] - types.bounds[passage]
        )
        tokens = tokens[np.unique(token_positions[tokens], return_index=True)[1]]
        if len(tokens) >= min(rule.min_tokens, lengths[row]):
            slots = tokens[types.values[tokens] != WORD]
            if _count_consistent_slots(
                item_values.values[slots], doc_values.values[slots]
            ) >= rule.min_consistency * len(slots):
                candidate = (
                    len(tokens) / lengths[row],
                    -np.count_nonzero(
                        item_values.values[slots] != doc_values.values[slots]
                    ),
                    row,
                )
                best_by_pair[pair_ids[row]] = max(
                    candidate, best_by_pair.get(pair_ids[row], candidate)
                )
    coverage, neg_changed_slots, row_indices = (
        np.array(list(best_by_pair.values())).reshape(-1, 3).T
    )
    leaks = matches.select(["doc_id", "variant", "item_id"]).take(
        row_indices.astype(np.int64)
    )
    leaks = leaks.append_column("coverage", pa.array(coverage))
    return leaks.append_column(
        "changed_slots", pa.array(-neg_changed_slots.astype(np.int64))
    )


def _count_consistent_slots(item_values: np.ndarray, doc_values: np.ndarray) -> int:
    """Count the slots that follow a one-to-one value mapping, built greedily from the most frequent pairs."""
    mapped_sources = set()
    mapped_targets = set()
    num_consistent = 0
    for (source, target), count in Counter(
        zip(item_values.tolist(), doc_values.tolist(), strict=True)
    ).most_common():
        if source not in mapped_sources and target not in mapped_targets:
            mapped_sources.add(source)
            mapped_targets.add(target)
            num_consistent += count
    return num_consistent


def _select_keyed_texts(df: DataFrame, id_column: str) -> DataFrame:
    text_hash = F.xxhash64("text").alias("variant")
    return df.select(
        F.col(id_column).cast("long").alias("id"),
        text_hash,
        sanitize_text("text").alias("text"),
    )


def _leak_join_condition(docs: DataFrame, leaks: DataFrame) -> Column:
    return docs["doc_id"].eqNullSafe(leaks["doc_id"]) & (
        F.xxhash64(docs["text"]) == leaks["variant"]
    )
