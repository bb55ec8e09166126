"""Exact substring deduplication using a suffix array built in independent shards.

A *window* is a substring of ``length`` bytes, and its *anchor* (minimizer) is the smallest hash among its n-grams.
Identical windows have the same anchor, so suffixes can be sharded by anchor. Adjacent windows usually share an anchor
and are shuffled together as one *segment* of text.

1. Count anchors across the corpus. A window whose anchor occurs once is unique, so its text is not shuffled.
2. Extract the remaining segments and deduplicate them before the shuffle, keeping the earliest occurrence.
3. Split oversized shards, such as that of a common line, using longer anchors. The longest anchor covers the whole
   window, so no shard remains oversized.
4. Sort each shard's suffixes by bucket-pointer refinement to find the first occurrence of each window.
5. Treat all other windows from step 2 as duplicates and merge them into spans per document.

Text is processed as UTF-8 bytes, with null treated as empty. Rows with the same id and text count as one document and
get the same result. Different texts with the same id are ordered by hash. Rows with a null id are excluded from
deduplication and keep their text.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterweight.llm.hashing import GOLDEN_RATIO_64, LOW_BYTE_MASKS, sliding_uint64
from counterweight.llm.ragged import (
    Ragged,
    mark_run_starts,
    expand_ranges,
    iter_row_slices,
)
from counterweight.llm.recurrence import filter_by_key_recurrence
from counterweight.llm.suffixes import mark_first_occurrences
from counterweight.llm.tasks import (
    Materializer,
    blocks,
    merge_columns,
    with_join_hint,
    scratch_tables,
    to_struct_array,
    rebatch_by_group,
)
from counterweight.sources.scratch import materialize

MAX_SHARD_BYTES = 2 << 20
MAX_SEGMENT_WINDOWS = 1024
WORK_BYTES = 1 << 17

_DOCUMENT = ["doc_id", "variant"]
_SPANS = "array<struct<start: int, end: int>>"
_PLACE = np.dtype(
    [("key", "u8"), ("doc_id", "i8"), ("variant", "i4"), ("start", "i4"), ("end", "i4")]
)


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 100,
    whole_characters: bool = False,
    max_shard_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by offset. Adds the columns ``removed``, the maximal duplicate spans as
    ``(start, end)`` offsets, and ``kept``, the remaining bytes. With ``whole_characters``, partially covered characters
    are retained so that ``kept`` is valid UTF-8. ``max_shard_bytes`` limits how much text is sorted at once and does
    not affect the result.
    """
    if length < 1:
        raise ValueError("A repeat must be at least one byte long.")
    content = F.coalesce(docs["text"], F.lit("")).cast("binary")
    doc_id = docs["doc_id"].cast("long")
    variant = F.hash(docs["text"])
    texts = docs.select(
        doc_id.alias("doc_id"), variant.alias("variant"), content.alias("bytes")
    )
    texts = texts.where("doc_id IS NOT NULL").withColumn("start", F.lit(0))
    gram_sizes = sorted({max(1, length // 3), length - length // 6, length})
    with scratch_tables() as materializer:
        candidates = materializer(
            _merge_weighted_spans(
                _find_candidate_windows(texts, length, gram_sizes[0]).withColumn(
                    "weight", F.lit(1)
                )
            )
        )
        candidate_texts = texts.join(_hint_spans_join(candidates), _DOCUMENT)
        first_occurrences = _first_windows(
            _build_shards(
                candidate_texts, length, gram_sizes, max_shard_bytes, materializer
            ),
            length,
        )
        weighted_ranges = candidates.selectExpr(
            *_DOCUMENT, "inline(spans)", "1 AS weight"
        )
        duplicates = materialize(
            _merge_weighted_spans(
                weighted_ranges.unionByName(
                    first_occurrences.withColumn("weight", F.lit(-1))
                ),
                length - 1,
            )
        )
    joined = docs.join(
        _hint_spans_join(duplicates),
        (doc_id == duplicates["doc_id"]) & (variant == duplicates["variant"]),
        "left",
    )
    removed = F.coalesce(duplicates["spans"], F.array().cast(_SPANS))
    return joined.select(
        merge_columns(
            docs,
            {
                "removed": removed,
                "kept": _remove_spans(content, removed, whole_characters),
            },
        )
    )


def _find_candidate_windows(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Return the ranges of window start offsets whose anchor occurs more than once in the corpus."""
    width = length - gram + 1

    def locate_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for rows, text in _iter_text_blocks(batches):
            hashes, anchors = _compute_anchors(text, length, gram)
            starts, ends = text.holding(anchors).runs()
            # An n-gram is an anchor if its hash equals the largest anchor among the windows that contain it.
            max_anchors = _sliding_extreme(
                np.maximum,
                np.concatenate([np.zeros(width - 1, np.uint64), anchors]),
                width,
            )
            occurrences = np.sort(hashes[hashes == max_anchors])
            # In periodic text, one range covers several occurrences of its anchor. Add an empty range to count the rest.
            repeated_anchors = np.unique(
                occurrences[1:][occurrences[1:] == occurrences[:-1]]
            )
            locations = _to_document_offsets(rows, text, starts.values, ends)
            records = np.zeros(len(ends) + len(repeated_anchors), _PLACE)
            records["key"] = np.concatenate([anchors[starts.values], repeated_anchors])
            for name in locations.column_names:
                records[name][: len(ends)] = locations[name].to_numpy()
            yield records

    # The minimum of ``width`` random hashes changes about every (width + 1) / 2 positions.
    estimated_count = (
        2 * (texts.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0) / (width + 1)
    )
    return filter_by_key_recurrence(
        texts, locate_anchors, _PLACE, estimated_count, shared=True
    ).where("start < end")


def _build_shards(
    texts: DataFrame,
    length: int,
    gram_sizes: list[int],
    max_bytes: int,
    materializer: Materializer,
) -> DataFrame:
    """Return the distinct segments of the windows in ``spans``, with at most ``max_bytes`` per anchor."""
    completed_shards = []
    for gram in gram_sizes:
        segments = materializer(_distinct_segments(texts, length, gram))
        sizes = segments.groupBy("anchor").agg(
            F.sum(F.col("end") - F.col("start") + length - 1).alias("size")
        )
        oversized_anchors = materializer(
            sizes.where(F.col("size") > max_bytes).select("anchor")
        )
        if gram == length or oversized_anchors.isEmpty():
            break
        oversized_anchors = with_join_hint(oversized_anchors)
        completed_shards.append(segments.join(oversized_anchors, "anchor", "left_anti"))
        all_windows = F.expr("array(struct(0 AS start, end - start AS end))")
        texts = segments.join(oversized_anchors, "anchor", "left_semi").withColumn(
            "spans", all_windows
        )
    return reduce(DataFrame.unionByName, completed_shards, segments)


def _distinct_segments(texts: DataFrame, length: int, gram: int) -> DataFrame:
    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text in _iter_text_blocks(batches):
            _, anchors = _compute_anchors(text, length, gram)
            starts, ends = text.holding(
                anchors * _range_mask(text, *_to_block_ranges(text, rows["spans"]))
            ).runs()
            segment_counts = -((starts.values - ends) // MAX_SEGMENT_WINDOWS)
            starts = expand_ranges(starts.values, segment_counts, MAX_SEGMENT_WINDOWS)
            ends = np.minimum(
                starts + MAX_SEGMENT_WINDOWS, np.repeat(ends, segment_counts)
            )
            locations = _to_document_offsets(rows, text, starts, ends).append_column(
                "anchor", pa.array(anchors[starts].view(np.int64))
            )
            yield locations.append_column(
                "bytes", text.spans(starts, ends + length - 1).to_binary()
            )

    segments = texts.mapInArrow(
        extract_segments,
        "doc_id long, variant int, start int, end int, anchor long, bytes binary",
    )
    earliest = segments.groupBy("anchor", "bytes").agg(
        F.min(F.struct(*_DOCUMENT, "start", "end")).alias("place")
    )
    return earliest.select("anchor", "bytes", "place.*")


def _first_windows(segments: DataFrame, length: int) -> DataFrame:
    """Return the ranges of start offsets at which a window occurs for the first time."""

    def find_first_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "anchor"):
            shard_bounds = np.append(
                np.flatnonzero(mark_run_starts(batch["anchor"].to_numpy())),
                batch.num_rows,
            )
            for shard_slice in iter_row_slices(
                Ragged.of_bytes(batch["bytes"]).bounds[shard_bounds],
                WORK_BYTES,
                len(shard_bounds),
            ):
                rows = batch[
                    shard_bounds[shard_slice.start] : shard_bounds[shard_slice.stop]
                ]
                rows = rows.sort_by(
                    [(name, "ascending") for name in (*_DOCUMENT, "start")]
                )
                text = Ragged.of_bytes(rows["bytes"])
                starts, ends = text.holding(mark_first_occurrences(text, length)).runs()
                yield _to_document_offsets(rows, text, starts.values, ends)

    by_anchor = segments.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(
        find_first_occurrences, "doc_id long, variant int, start int, end int"
    )


def _merge_weighted_spans(ranges: DataFrame, end_padding: int = 0) -> DataFrame:
    """Return each document's merged ``spans`` of positive total weight, each extended by ``end_padding``."""

    def merge_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_group(batches, *_DOCUMENT):
            is_doc_start = mark_run_starts(
                *(rows[name].to_numpy() for name in _DOCUMENT)
            )
            # Give each document its own range of 2^32 positions so that a single sweep handles all documents.
            doc_offsets = (np.cumsum(is_doc_start) - 1) << 32
            starts = doc_offsets + rows["start"].to_numpy()
            ends = doc_offsets + rows["end"].to_numpy()
            starts, ends = _covered_ranges(starts, ends, rows["weight"].to_numpy())
            starts, ends = _covered_ranges(
                starts, ends + end_padding, np.ones(len(starts))
            )
            first_span_indices = np.flatnonzero(mark_run_starts(starts >> 32))
            spans = to_struct_array(
                start=starts.astype(np.int32), end=ends.astype(np.int32)
            )
            documents = (
                rows.select(_DOCUMENT)
                .filter(is_doc_start)
                .take(starts[first_span_indices] >> 32)
            )
            yield documents.append_column(
                "spans",
                pa.ListArray.from_arrays(
                    np.append(first_span_indices, len(starts)), spans
                ),
            )

    by_document = ranges.repartition(*_DOCUMENT).sortWithinPartitions(*_DOCUMENT)
    return by_document.mapInArrow(
        merge_ranges, f"doc_id long, variant int, spans {_SPANS}"
    )


def _remove_spans(content: Column, removed: Column, whole_characters: bool) -> Column:
    def remove_byte_ranges(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for block in blocks(texts):
                text = Ragged.of_bytes(texts[block])
                starts, ends = _to_block_ranges(text, spans[block])
                if whole_characters:
                    is_continuation = np.append(text.values & 0xC0 == 0x80, False)
                    for _ in range(3):
                        starts = starts + is_continuation[starts]
                        ends = ends - is_continuation[ends]
                yield text.where(
                    ~_range_mask(text, starts, np.maximum(starts, ends))
                ).to_binary()

    return F.arrow_udf(remove_byte_ranges, "binary")(content, removed)


def _hint_spans_join(spans: DataFrame) -> DataFrame:
    return with_join_hint(spans, "64 + 32 * size(spans)")


def _iter_text_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    for batch in batches:
        for block in blocks(batch["bytes"], WORK_BYTES // 2):
            yield batch[block], Ragged.of_bytes(batch["bytes"][block])


def _compute_anchors(
    text: Ragged, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's ``gram``-byte hash (always odd) and window anchor (0 if no window fits)."""
    hashes = (
        sliding_uint64(np.concatenate([text.values, np.zeros(length, np.uint8)]))
        & LOW_BYTE_MASKS[min(gram, 8)]
    )
    hashes *= GOLDEN_RATIO_64
    hashes ^= hashes >> 32
    for step in _doubling_steps(8, gram):
        hashes = hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]
    hashes |= 1
    size = len(text.values)
    return hashes[:size], _sliding_extreme(np.minimum, hashes, length - gram + 1)[
        :size
    ] * text.window_starts(length)


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    for step in _doubling_steps(1, width):
        values = reducer(values[:-step], values[step:])
    return values


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    while width < target_width:
        step = min(width, target_width - width)
        yield step
        width += step


def _to_document_offsets(
    rows: pa.RecordBatch, text: Ragged, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Convert block-relative byte ranges to document keys and document-relative offsets."""
    row_indices = np.searchsorted(text.bounds, starts, "right") - 1
    shift = (rows["start"].to_numpy() - text.bounds[:-1])[row_indices]
    offsets = {
        "start": (starts + shift).astype(np.int32),
        "end": (ends + shift).astype(np.int32),
    }
    return pa.record_batch(
        {name: rows[name].to_numpy()[row_indices] for name in _DOCUMENT} | offsets
    )


def _to_block_ranges(text: Ragged, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert each row's spans to block-relative byte ranges."""
    starts = Ragged.of_lists(spans, "start")
    ends = Ragged.of_lists(spans, "end")
    row_offsets = np.repeat(text.bounds[:-1], starts.lengths)
    return row_offsets + starts.values, row_offsets + ends.values


def _range_mask(text: Ragged, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(text.values), bool)
    mask[expand_ranges(starts, ends - starts)] = True
    return mask


def _covered_ranges(
    starts: np.ndarray, ends: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    endpoints, endpoint_indices = np.unique(
        np.concatenate([starts, ends]), return_inverse=True
    )
    is_covered = (
        np.cumsum(np.bincount(endpoint_indices, np.concatenate([weights, -weights])))
        > 0
    )
    boundaries = endpoints[np.diff(is_covered, prepend=False)]
    return boundaries[::2], boundaries[1::2]
