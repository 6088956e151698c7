import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    to_multiset,
    prose,
    read_sample_rows,
)
from tests.support import get_sample_dataset_path
from tillflow.llm import induced_sort, queries, repeats
from tillflow.llm.external import BucketQueue, SpillWorkspace
from tillflow.llm.induced_sort import PADDING, iter_sorted_suffixes
from tillflow.llm.repeats import remove_duplicate_substrings, find_duplicate_positions

COLUMNS = "doc_id", "n_bytes", "n_removed", "removed", "kept_bytes"


def reference_repeats(rows: list[tuple], length: int) -> Counter:
    contents = [(text or "").encode() for _, text in rows]
    counts = Counter(
        content[pos : pos + length]
        for content in contents
        for pos in range(len(content) - length + 1)
    )
    expected = Counter()
    for (doc_id, _), content in zip(rows, contents):
        mask = bytearray(len(content))
        for pos in range(len(content) - length + 1):
            if counts[content[pos : pos + length]] > 1:
                mask[pos : pos + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(content, mask) if not is_duplicate
        )
        expected[
            doc_id,
            len(content),
            sum(mask),
            tuple(run.span() for run in re.finditer(b"\1+", mask)),
            kept_bytes,
        ] += 1
    return expected


def to_padded_array(content: bytes) -> np.ndarray:
    return np.frombuffer(content + bytes(PADDING), np.uint8)


BYTE_STRINGS = st.lists(st.sampled_from(b"ab\x00\xff"), max_size=30).map(bytes)
PERIODIC_BYTE_STRINGS = st.builds(bytes.__mul__, BYTE_STRINGS, st.integers(1, 8))


@settings(max_examples=150, deadline=None, database=None)
@given(
    content=st.lists(PERIODIC_BYTE_STRINGS, max_size=4).map(b"".join),
    depth=st.sampled_from([1, 5, 400]),
    memory_bytes=st.sampled_from([64, 1 << 20]),
    block=st.sampled_from([3, 16, 1 << 16]),
)
def test_suffix_array_and_lcp_match_naive_sort(content, depth, memory_bytes, block):
    with SpillWorkspace(memory_bytes, block) as workspace:
        actual = [
            pair
            for batch in iter_sorted_suffixes(
                to_padded_array(content), depth, workspace
            )
            for pair in zip(*batch)
        ]
    suffixes = sorted(range(len(content)), key=lambda pos: content[pos:], reverse=True)
    lcp = [
        len(os.path.commonprefix([content[i:], content[j:]]))
        for i, j in zip([len(content), *suffixes], suffixes)
    ]
    assert actual == [(pos, min(length, depth)) for pos, length in zip(suffixes, lcp)]


def test_finds_duplicates_in_text_exceeding_memory_budget():
    content = (prose(1, 20_000) + prose(2, 20_000) + prose(1, 5_000)).encode()
    with SpillWorkspace(memory_bytes=len(content) // 20, block=1_024) as workspace:
        duplicate_positions = np.flatnonzero(
            find_duplicate_positions(to_padded_array(content), 50, workspace)
        )
        assert workspace.spilled_bytes > 10 * len(content)
    counts = Counter(content[pos : pos + 50] for pos in range(len(content)))
    assert duplicate_positions.tolist() == [
        pos for pos in range(len(content)) if counts[content[pos : pos + 50]] > 1
    ]


def test_induced_sort_reads_text_by_region_with_few_seeks(monkeypatch):
    content = (prose(1, 10_000) + prose(1, 2_000)).encode()
    region_bytes = 8_000
    seek_counts = []

    def spy_tuples(level, positions, tags):
        regions = positions * level.text.itemsize // region_bytes
        seek_counts.append(np.count_nonzero(np.diff(regions)) + 1)
        return original_tuples(level, positions, tags)

    original_tuples = induced_sort._RecursionLevel._tuples
    monkeypatch.setattr(induced_sort._RecursionLevel, "_tuples", spy_tuples)
    with SpillWorkspace(region_bytes, block=1_024) as workspace:
        assert find_duplicate_positions(to_padded_array(content), 400, workspace).any()
    assert len(content) > 8 * region_bytes and sum(seek_counts) < len(content) / 20


@pytest.mark.parametrize("newest_first", [False, True])
def test_bucket_queue_preserves_order_after_spilling(newest_first):
    priorities = np.random.default_rng(0).integers(0, 5, 1_000)
    with SpillWorkspace(memory_bytes=400, block=16) as workspace:
        queue = BucketQueue(workspace)
        for batch in np.array_split(np.arange(1_000), 77):
            queue.push(priorities[batch], np.column_stack((batch, -batch)))
        drained = [
            np.concatenate(list(queue.drain(bucket, newest_first)))[:, 0].tolist()
            for bucket in range(5)
        ]
        assert workspace.spilled_bytes > 7_000
    assert drained == [
        np.flatnonzero(priorities == n)[:: -1 if newest_first else 1].tolist()
        for n in range(5)
    ]


def test_removal_matches_reference_on_edge_cases_overlaps_and_boundaries(spark):
    passage = prose(50, 200).encode()[:400].decode(errors="ignore").ljust(300, "-")
    passage += "+" * (400 - len(passage.encode()))
    other_passage = prose(51, 120)
    rows = EDGE_CASE_ROWS + [
        (20, f"<{passage}>"),
        (21, passage),
        (22, f"({passage[:-1]})"),
        (23, f"{other_passage} and again {other_passage}"),
        (24, "ab" * 201),
        (25, "cd" * 200 + "c"),
        (26, prose(52, 100)[:250]),
        (27, prose(52, 100)[250:]),
        (28, prose(52, 100)),
        (29, "é" + prose(5, 30_000)[56_000:62_000] + "è"),
        (None, "z" * 200_000),
    ]
    expected = reference_repeats(rows, 400)
    assert [
        {row[0]: row[2] for row in expected}[n] for n in (20, 21, 22, 24, 25, 26)
    ] == [400, 400, 0, 402, 0, 0]
    assert (
        to_multiset(remove_duplicate_substrings(corpus(spark, rows)), *COLUMNS)
        == expected
    )


@pytest.mark.parametrize(("length", "most_variants"), [(4, 4_096), (30, 2)])
def test_removes_passage_shared_by_most_documents(spark, length, most_variants):
    rng, passage = random.Random(length), prose(1, 12)
    variants = [
        passage[rng.randrange(9) :] + "ab" * rng.randrange(25) for _ in range(120)
    ]
    rows = [
        (n, prose(n, 6) + variant + prose(1_000 + n, 5))
        for n, variant in enumerate(variants)
    ]
    result_df = remove_duplicate_substrings(
        corpus(spark, rows), length, most_variants, memory_bytes=2_000
    )
    assert to_multiset(result_df, *COLUMNS) == reference_repeats(rows, length)


def test_removes_only_duplicates_found_by_suffix_arrays(spark, monkeypatch):
    original_sort_shards = repeats._sort_shards
    monkeypatch.setattr(
        repeats, "_sort_shards", lambda *args: original_sort_shards(*args).limit(0)
    )
    rows = [(n, prose(n % 3, 200)) for n in range(9)]
    assert to_multiset(
        remove_duplicate_substrings(corpus(spark, rows)), "n_removed"
    ) == {(0,): len(rows)}


def test_splits_skewed_anchor_without_emitting_one_row_per_window(spark, monkeypatch):
    def spy_stage(df, label):
        staged_df = original_stage(df, label)
        segment_counts.extend([staged_df.count()] * (label == "segments"))
        return staged_df

    original_stage = repeats.stage
    segment_counts = []
    passage = prose(0, 100)
    monkeypatch.setattr(repeats, "stage", spy_stage)
    rows = [
        (n, f"{prose(n, 60)} {passage} {prose(1_000 + n, 60)}") for n in range(1, 150)
    ]
    assert to_multiset(
        remove_duplicate_substrings(corpus(spark, rows), most_variants=100), *COLUMNS
    ) == reference_repeats(rows, 400)
    assert (
        len(segment_counts) > 1
        and sum(segment_counts) < sum(len(text.encode()) - 399 for _, text in rows) / 10
    )


def test_sample_corpus_matches_reference(spark):
    expected = Counter(
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, n_bytes, n_removed, spans, kept_bytes in reference_repeats(
            read_sample_rows(), 400
        )
    )
    assert any(0 < n_removed < n_bytes for _, n_bytes, n_removed, *_ in expected)
    assert (
        to_multiset(
            queries.repeated_passages(spark, get_sample_dataset_path("sf0.001"))
        )
        == expected
    )
