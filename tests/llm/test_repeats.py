"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from counterweight.llm import jobs, repeats, suffixes
from counterweight.llm.repeats import remove_duplicate_substrings
from counterweight.operators import lookups
from tests.llm.corpus import (
    create_documents_df,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_arrow

FRAGMENTS = [b"\0", b"a", b"ab", b"a" * 30, b"\0" * 9, b"abc" * 11]


def brute_force_remove_repeats(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple[list, bytes]]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results[doc_id] = [
            run.span() for run in re.finditer(b"\1+", removal_mask)
        ], retained_bytes
    return results


def collect_results(df) -> dict:
    return {
        row.doc_id: ([tuple(span) for span in row.removed], bytes(row.kept))
        for row in df.collect()
    }


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=1), st.integers(1, 70))
def test_suffix_array_is_sorted_to_requested_depth(parts, depth):
    data = b"".join(parts)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffixes, "SLAB_SUFFIXES", 5)
        suffix_array = suffixes.build_suffix_array(np.frombuffer(data, np.uint8), depth)
    prefixes = [
        data[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )


@pytest.mark.parametrize(
    ("length", "max_shard_bytes"), [(100, 1 << 20), (100, 400), (7, 100)]
)
def test_substring_deduplication_matches_brute_force(
    spark, many_slices, monkeypatch, length, max_shard_bytes
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", max_shard_bytes)
    passage = generate_text(1, 60)
    line = generate_text(2, 14)
    texts = [
        f"{generate_text(10 + n, 30)} {line} {generate_text(50 + n, 5)} {passage * (n % 3 == 0)} {generate_text(90 + n, 9)}"
        for n in range(36)
    ]
    texts += [
        None,
        "",
        "a" * 5000,
        "a" * 99,
        "a" * 100,
        "héé " * 900,
        passage,
        mutate_text(passage, 0, 2),
        "\0" * 300,
    ]
    texts += [
        generate_text(3, 40)[:150],
        generate_text(3, 40)[100:],
        generate_text(3, 40),
        "x" + generate_text(4, 30) * 2,
        generate_text(5, 40_000) + passage,
    ]
    rows = [(-7 * i, text) if i % 2 else (i, text) for i, text in enumerate(texts)]
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, rows), length, max_shard_bytes=max_shard_bytes
    )
    assert collect_results(result_df) == brute_force_remove_repeats(dict(rows), length)


def test_shard_size_is_bounded_when_all_documents_share_a_passage(spark, monkeypatch):
    original_first_windows = repeats._first_windows
    max_shard_sizes = []

    def spy_first_windows(segments_df, length):
        sizes_df = segments_df.groupBy("anchor").agg(
            F.sum(F.length("bytes")).alias("size")
        )
        max_shard_sizes.append(sizes_df.agg(F.max("size")).first()[0])
        return original_first_windows(segments_df, length)

    monkeypatch.setattr(repeats, "_first_windows", spy_first_windows)
    texts = {
        n: f"{generate_text(n, 20)} {generate_text(-1, 20)} {generate_text(n + 1000, 20)}"
        for n in range(2, 600)
    }
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, list(texts.items())), max_shard_bytes=2000
    )
    assert (
        collect_results(result_df) == brute_force_remove_repeats(texts, 100)
        and max_shard_sizes[0] <= 2000
    )


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                (None, text),
                (1, text),
                (1, text),
                (2, text),
                (2, other_text),
                (3, other_text),
            ],
        )
    )
    rows = remove_duplicate_substrings(docs_df).collect()
    actual = [(row.doc_id or 0, row.text, row.kept.decode()) for row in rows]
    expected = [
        (0, text, text),
        (1, text, text),
        (1, text, text),
        (2, text, ""),
        (2, other_text, other_text),
        (3, other_text, ""),
    ]
    assert sorted(actual) == sorted(expected)
    assert {(row.variant, row.spans, row["odd.name"]) for row in rows} == {
        ("mine",) * 3
    }


def test_whole_characters_preserves_partially_matched_multibyte_characters(spark):
    shared_text = "".join(map(str, range(70)))
    docs_df = create_documents_df(spark, [f"é{shared_text}é", f"©{shared_text}è"])
    assert collect_results(remove_duplicate_substrings(docs_df, whole_characters=True))[
        1
    ] == ([(1, 133)], "©è".encode())


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).collect() == []


def test_repeated_passages_job_reports_digests(spark, small_data):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_arrow(small_data, "documents").to_pylist()
    }
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (spans, retained_bytes) in brute_force_remove_repeats(
            texts, 100
        ).items()
    ]
    assert sorted(jobs.repeated_passages(spark, small_data).collect()) == expected
