import re
import string
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, to_multiset, prose
from tests.plans import recorded
from tests.support import create_df, low_thresholds, get_sample_dataset_path, settings
from tillflow.llm import queries
from tillflow.llm.divergence import smoothed_probability, source_divergence
from tillflow.llm.postings import IndexingConfig, build_term_index

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TERM_PATTERN = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL_INDEX_CONFIG = IndexingConfig(block_bytes=3_000, page_postings=3, fan_in=4)

ROWS = [
    *(
        (text, ["xx", None, ""][n % 3], ["a", None, "é", "a b"][n % 4])
        for n, (_, text) in enumerate(EDGE_CASE_ROWS)
    ),
    *((prose(n, 40), "xx", "hot" if n % 3 else f"s{n % 4}") for n in range(60)),
    *((prose(n, 30), None, None) for n in range(5)),
    # Tied terms that sort differently in UTF-8 and UTF-16, and a source whose only term is below the
    # minimum document frequency.
    *[("Tie tié ｔ 😀 It's 4x4", "y y", "one")] * 3,
    *[("other OTHER Öther", "y y", "two")] * 3,
    ("rare rare rare", "y y", "three"),
    (None, "y y", "four"),
    ("too few", "zz", "one"),
    ("123", "zz", "two"),
    *[("alone", "single", "one")] * 3,
]


def documents(spark, rows):
    docs = create_df(spark, rows, "text string, lang string, source string")
    conflicting_columns = [
        *CONFLICTING_COLUMNS,
        "term",
        "count",
        "item",
        "value",
        "rank",
        "part",
        "tokens",
    ]
    return docs.withColumns(
        {name: F.lit("extra") for name in conflicting_columns}
    ).repartition(3)


def count_terms(rows: list[tuple]) -> tuple[dict, dict]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM_PATTERN.findall((text or "").translate(ASCII_LOWERCASE_MAP))
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    return counts, doc_freqs


def reference_divergence(rows: list[tuple], top: int = 200) -> Counter:
    def compute_smoothed_probs(
        term_counts: Counter, vocabulary: list[str]
    ) -> dict[str, int]:
        total = sum(term_counts[term] + 1 for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 1) // total for term in vocabulary
        }

    def rank_by_value(values: dict[str, int]) -> list[tuple]:
        ordered = sorted(
            values.items(), key=lambda entry: (-entry[1], entry[0].encode())
        )
        return [(item, value, rank) for rank, (item, value) in enumerate(ordered, 1)]

    (counts, doc_freqs), expected = count_terms(rows), Counter()
    for lang, sources in counts.items():
        vocabulary = [
            term for term, doc_freq in doc_freqs[lang].items() if doc_freq >= 3
        ]
        lang_probs = compute_smoothed_probs(
            sum(sources.values(), Counter()), vocabulary
        )
        source_probs = {
            source: compute_smoothed_probs(term_counts, vocabulary)
            for source, term_counts in sources.items()
        }
        for source, p in source_probs.items():
            other_probs = {
                other: q for other, q in source_probs.items() if other != source
            }
            pair_scores = {
                other: sum((p[t] - q[t]) ** 2 // q[t] for t in vocabulary)
                for other, q in other_probs.items()
            }
            term_scores = {
                t: (p[t] - q) ** 2 // q
                for t, q in lang_probs.items()
                if sources[source][t] and p[t] > q
            }
            expected.update(
                (lang, source, "pair", *row) for row in rank_by_value(pair_scores)
            )
            expected.update(
                (lang, source, "term", *row) for row in rank_by_value(term_scores)[:top]
            )
    return expected


def test_handles_edge_cases_ties_and_sources_without_terms(spark):
    expected = reference_divergence(ROWS, top=6)
    assert ("zz", "two", "pair", "one", 0, 1) in expected and not any(
        row[0] == "single" for row in expected
    )
    assert [row[3] for row in expected if row[:3] == ("y y", "one", "term")] == [
        "it",
        "s",
        "tie",
        "tié",
        "x",
        "ｔ",
    ]
    assert (
        to_multiset(source_divergence(documents(spark, ROWS), top_terms=6)) == expected
    )


def test_result_unchanged_with_low_memory_and_broadcast_disabled(spark):
    with low_thresholds(), settings(
        spark, spark_sql_autoBroadcastJoinThreshold="-1"
    ), recorded(spark) as recording:
        assert to_multiset(
            source_divergence(documents(spark, ROWS), indexing=SMALL_INDEX_CONFIG)
        ) == reference_divergence(ROWS)
    assert recording.nodes("Broadcast") == []


def test_spills_full_blocks_and_merges_in_multiple_passes(spark):
    with recorded(spark) as recording:
        index_df = build_term_index(
            documents(spark, ROWS), 2, SMALL_INDEX_CONFIG
        ).withColumn("postings", F.sort_array("postings"))
        actual = to_multiset(index_df)
    assert (
        sum(
            "merge_into_runs" in node["simpleString"]
            for node in recording.nodes("MapInArrow")
        )
        >= 1
    )

    (counts, doc_freqs), expected = count_terms(ROWS), Counter()
    for lang, lang_doc_freqs in doc_freqs.items():
        for term in (
            term for term, doc_freq in lang_doc_freqs.items() if doc_freq >= 2
        ):
            postings = tuple(
                sorted(
                    (source, term_counts[term])
                    for source, term_counts in counts[lang].items()
                    if term_counts[term]
                )
            )
            expected[
                lang,
                term,
                sum(count for _, count in postings),
                lang_doc_freqs[term],
                postings,
            ] += 1
    assert actual == expected


def test_handles_corpus_without_terms(spark):
    rows = [(None, "xx", "a"), ("", "xx", "b"), ("1 2 3", "xx", "b")]
    assert to_multiset(
        source_divergence(documents(spark, rows))
    ) == reference_divergence(rows)


@pytest.mark.parametrize(
    "count", [0, 9_223_372_034, 9_223_372_035, 9_223_372_036, 7 * 10**12 + 1]
)
def test_smoothed_probability_is_exact_for_large_counts(spark, count):
    total = 21 * 10**12 + 7
    [(probability,)] = (
        spark.range(1)
        .select(smoothed_probability(F.lit(count), F.lit(total)))
        .collect()
    )
    assert probability == 1 + 10**9 * (count + 1) // total


def test_sample_corpus_result_and_query_plan(spark):
    table = pq.read_table(
        f"{get_sample_dataset_path('sf0.01')}/documents.parquet",
        columns=["text", "lang", "source"],
    )
    with recorded(spark) as recording:
        result = queries.source_audit(spark, get_sample_dataset_path("sf0.01"))
    assert to_multiset(result) == reference_divergence(
        list(zip(*table.to_pydict().values()))
    )
    assert [dtype for _, dtype in result.dtypes] == ["string"] * 4 + ["bigint", "int"]
    assert (
        sum(
            "text:" in node["metadata"]["ReadSchema"]
            for node in recording.nodes("Scan")
        )
        == 1
    )
    assert any(
        "Partial" in node["simpleString"]
        for node in recording.nodes("WindowGroupLimit")
    )
    assert (
        recording.nodes("Cartesian") == recording.nodes("BroadcastNestedLoopJoin") == []
    )
