import hashlib
import pickle
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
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
from tests.plans import recorded
from tests.support import create_df, get_sample_dataset_path
from tillflow.llm import queries
from tillflow.llm.corpus import TABLE_SCHEMAS
from tillflow.llm.decontamination import find_contamination
from tillflow.llm.passages import PassageAutomaton
from tillflow.llm.words import TokenizedWords

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def reference_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWERCASE_MAP))
    word_positions = {}
    for position, word in enumerate(words):
        word_positions.setdefault(word, []).append(position)
    matched_positions, matched_ids = set(), set()
    for item_id, item_text in items:
        item_words = WORD_PATTERN.findall(
            (item_text or "").translate(ASCII_LOWERCASE_MAP)
        )
        for window in filter(
            None, (item_words[i : i + 10] for i in range(max(len(item_words) - 9, 1)))
        ):
            for start in word_positions.get(window[0], ()):
                if words[start : start + len(window)] == window:
                    matched_positions |= set(range(start, start + len(window)))
                    matched_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(matched_ids)),
        bool(matched_positions),
    )


QUESTION = (
    "Which river, of all that Ölberg knows, runs past the old mill and into the lake?"
)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, "the old mill and into the lake, where nobody has ever fished"),
    (2, "Blue heron"),
    (None, "日本語 😀"),
    (3, None),
    (4, "?!"),
    (5, prose(7, 150)[200:400]),
]
ROWS = EDGE_CASE_ROWS + [
    (
        20,
        f"😀 né {QUESTION.upper().replace('ÖLBERG', 'Ölberg')} where-nobody_has ever\nfished. BLUE--heron",
    ),
    (21, "blue herons and a darkblue heron"),
    (22, "of all that Ölberg knows, runs past the old"),
    (23, "which river, of all that ölberg knows, runs past the"),
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    items=st.lists(st.text("abc", max_size=9), max_size=6),
    text=st.lists(st.text("abcd", max_size=9), max_size=40).map("".join),
    window=st.integers(1, 5),
)
def test_automaton_reports_all_matches_with_item_ids(items, text, window):
    automaton = PassageAutomaton(
        pa.array(map(" ".join, items), pa.string()), np.arange(len(items)) // 2, window
    )
    word_ids, _ = TokenizedWords(pa.array([" ".join(text * 3)])).numbered(
        automaton.vocabulary
    )
    actual = {
        (*span, item)
        for *span, state in zip(*automaton.find(word_ids))
        for item in automaton.items_of(state)
    }
    windows = {
        (item_text[i : i + window], n // 2)
        for n, item_text in enumerate(items)
        for i in range(len(item_text[window:]) + 1)
    }
    regex_matches = (
        (re.finditer(f"(?=({passage}))", text * 3), item)
        for passage, item in windows
        if passage
    )
    assert actual == {
        (*match.span(1), item) for matches, item in regex_matches for match in matches
    }


def test_large_benchmark_uses_compact_automaton_and_single_scan(spark, tmp_path):
    items = [(item_id, prose(1_000 + item_id, 300)) for item_id in range(2_000)]
    benchmark_bytes = sum(len(text.encode()) for _, text in items)
    automaton = PassageAutomaton(
        pa.array(text for _, text in items), np.arange(len(items)), 10
    )
    assert (
        benchmark_bytes > 3 << 20 and len(pickle.dumps(automaton)) < 5 * benchmark_bytes
    )

    rows = [
        (doc_id, f"{prose(doc_id, 20)} {items[666 * doc_id][1][300:500]}")
        for doc_id in range(4)
    ]
    create_df(spark, rows, "doc_id long, text string").write.parquet(
        f"{tmp_path}/corpus"
    )
    docs = spark.read.parquet(f"{tmp_path}/corpus")
    benchmark = create_df(spark, items, TABLE_SCHEMAS["benchmark"])
    with recorded(spark) as recording:
        actual = to_multiset(
            find_contamination(docs, benchmark),
            "doc_id",
            "n_words",
            "n_hit",
            "item_ids",
            "contaminated",
        )
    assert actual == Counter(
        (doc_id, *reference_contamination(text, items)) for doc_id, text in rows
    ) and all(r[4] for r in actual)
    assert recording.scans_of("/corpus") == 1 and recording.nodes("WriteFiles") == []
    with pytest.raises(ValueError, match="max_benchmark_bytes"):
        find_contamination(docs, benchmark, max_benchmark_bytes=benchmark_bytes // 2)


def test_handles_edge_cases_and_conflicting_columns(spark):
    result = find_contamination(
        corpus(spark, ROWS),
        create_df(spark, BENCHMARK_ITEMS, TABLE_SCHEMAS["benchmark"]),
    )
    expected = Counter(
        (doc_id, *reference_contamination(text, BENCHMARK_ITEMS))
        for doc_id, text in ROWS
    )
    assert (
        to_multiset(result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )
    assert {doc_id for doc_id, *_, contaminated in expected if contaminated} == {
        -10,
        7,
        8,
        20,
    }

    [row] = result.filter("doc_id = 20").collect()
    assert row.item_ids == ["10", "2", "9"] and row.score == "extra"
    assert [row.text[start:end] for start, end in row.spans] == [
        row.text[len("😀 né ") :]
    ]


def test_spans_are_offsets_into_original_text(spark):
    docs = corpus(spark, [(1, "é😀 ... Blue, heron! né; blue\nHERON")])
    [row] = find_contamination(
        docs, create_df(spark, BENCHMARK_ITEMS, TABLE_SCHEMAS["benchmark"])
    ).collect()
    assert [row.text[start:end] for start, end in row.spans] == [
        "Blue, heron",
        "blue\nHERON",
    ]


def test_empty_benchmark_flags_no_documents(spark):
    result = find_contamination(
        corpus(spark, ROWS), create_df(spark, [], TABLE_SCHEMAS["benchmark"])
    )
    assert to_multiset(result, "contaminated") == {(False,): len(ROWS)}


def test_sample_corpus_matches_reference(spark):
    items = read_sample_rows("benchmark")
    expected = Counter()
    for doc_id, text in read_sample_rows():
        n_words, n_hit, item_ids, contaminated = reference_contamination(text, items)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected[doc_id, n_words, n_hit, len(item_ids), digest, contaminated] += 1
    assert any(row[-1] for row in expected)
    assert (
        to_multiset(
            queries.benchmark_overlap(spark, get_sample_dataset_path("sf0.001"))
        )
        == expected
    )
