import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    to_multiset,
    prose,
    read_sample_rows,
)
from tests.support import create_df, get_sample_dataset_path
from tillflow.llm import queries
from tillflow.llm.corpus import TABLE_SCHEMAS
from tillflow.llm.quality_rules import (
    RULES,
    SKETCH_ACCURACY,
    QualityRule,
    _compute_rule_bounds,
    evaluate_document_quality,
    filter_documents,
    build_quantile_sketches,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def reference_inlier_ids(docs: list[dict]) -> set[int]:
    """Return IDs within the IQR bounds of their most specific group of 50+ documents, using sketch-rounded quartiles."""

    def compute_quantile(values: list[float], probability: float) -> float:
        value = max(sorted(values)[math.ceil(probability * len(values)) - 1], 1e-4)
        gamma = 1.01 / 0.99
        return 2 * gamma ** math.ceil(math.log(value) / math.log(gamma)) / (gamma + 1)

    def is_within_bounds(rule: QualityRule, value: float, values: list[float]) -> bool:
        q1 = compute_quantile(values, 0.25)
        q3 = compute_quantile(values, 0.75)
        margin = rule.reach * max(q3 - q1, rule.least_spread)
        return not (
            (rule.lower and value < q1 - margin) or (rule.upper and value > q3 + margin)
        )

    groups, doc_metrics = defaultdict(list), []
    for doc in docs:
        _, n_words, word_chars, n_symbols, n_dup_lines, _, failed = (
            reference_quality_metrics(doc["doc_id"], doc["text"])
        )
        if not failed:
            n_lines = sum(
                bool(WORD_PATTERN.search(line)) for line in doc["text"].split("\n")
            )
            metrics = (
                word_chars / n_words,
                n_symbols / n_words,
                n_dup_lines / n_lines,
                math.log(n_words),
            )
            doc_groups = [
                groups[key]
                for key in ((doc["lang"], doc["source"]), (doc["lang"],), ())
            ]
            doc_metrics.append((doc["doc_id"], metrics, doc_groups))
            for group in doc_groups:
                group.append(metrics)
    candidates = (
        (doc_id, metrics, next(group for group in doc_groups if len(group) >= 50))
        for doc_id, metrics, doc_groups in doc_metrics
    )
    return {
        doc_id
        for doc_id, metrics, group in candidates
        if all(map(is_within_bounds, RULES, metrics, zip(*group)))
    }


def test_metrics_match_reference_on_edge_cases(spark):
    rows = EDGE_CASE_ROWS + [
        (20, "a " * 20_000),
        (21, "a b c d e x a b c d e\n\n \n \nline\nline\nline \nline\r\n#*$%&|<>@"),
        (22, f"a b c d e {prose(1, 40)} a b c d e"),
        (23, f"a b c d e {prose(1, 39)} a b c d e"),
        (24, "a a a a a"),
    ]
    quality_df = evaluate_document_quality(corpus(spark, rows))
    assert to_multiset(quality_df, *BASE_COLUMNS) == Counter(
        reference_quality_metrics(*row) for row in rows
    )
    assert to_multiset(
        quality_df.filter("doc_id IN (22, 23)"), "doc_id", "base_failed"
    ) == {(22, False): 1, (23, True): 1}
    assert quality_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_bounds_are_per_source_with_fallback_for_small_groups(spark):
    def make_long_word_text(seed: int) -> str:
        return prose(seed, 100).replace(" ", "ungsheitlich ")

    rows = [(n, prose(n, 100), "xx", None, None) for n in range(200)]
    rows += [
        (n, make_long_word_text(n), "xx", "compounds", None) for n in range(200, 260)
    ]
    rows += [
        (n, make_long_word_text(n), None, f"site {n}", None) for n in range(300, 360)
    ]
    outliers = [
        (900, make_long_word_text(900), "xx", None, None),
        (901, prose(901, 100), "xx", "compounds", None),
        (902, prose(902, 100), None, "new site", None),
        (903, prose(903, 100).replace(" ", " # ", 30), "xx", None, None),
    ]
    docs_df = create_df(
        spark, rows + rows[:1] + outliers, TABLE_SCHEMAS["documents"]
    ).withColumn("kept_row", F.lit(1))
    quality_df = evaluate_document_quality(docs_df)
    failed_rules = {
        row.doc_id: row.failed_rules for row in quality_df.filter("NOT kept").collect()
    }
    assert failed_rules == {
        900: ["word_length"],
        901: ["word_length"],
        902: ["word_length"],
        903: ["symbols"],
    }
    assert to_multiset(filter_documents(docs_df, quality_df)) == Counter(
        (*row, 1) for row in rows + rows[:1]
    )


def test_quantile_sketches_merge_without_losing_accuracy(spark):
    rule = QualityRule("value", "id", lower=True, upper=True, least_spread=0, reach=0)
    values_df = spark.range(1, 10_001).withColumns(
        {"lang": F.lit("xx"), "source": F.lit("one")}
    )
    sketches = [
        build_quantile_sketches(values_df.filter(predicate), [rule])
        for predicate in ("id % 7 = 0", "id % 7 != 0")
    ]
    merged = _compute_rule_bounds(
        sketches[0].union(sketches[1]), ["lang"], [rule]
    ).first()
    assert (
        merged
        == _compute_rule_bounds(
            build_quantile_sketches(values_df, [rule]), ["lang"], [rule]
        ).first()
    )
    assert (
        abs(merged.limits.value.low / 2_500 - 1)
        <= SKETCH_ACCURACY
        >= abs(merged.limits.value.high / 7_500 - 1)
    )


def test_sample_corpus_matches_reference(spark):
    quality_df = queries.quality_verdicts(spark, get_sample_dataset_path("sf0.01"))
    assert to_multiset(quality_df, *BASE_COLUMNS) == Counter(
        reference_quality_metrics(*row) for row in read_sample_rows(dataset="sf0.01")
    )
    docs = pq.read_table(
        f"{get_sample_dataset_path('sf0.01')}/documents.parquet"
    ).to_pylist()
    assert {
        row.doc_id for row in quality_df.filter("kept").collect()
    } == reference_inlier_ids(docs)
    labels = {
        doc_id: quality for doc_id, quality, _ in read_sample_rows("labels", "sf0.01")
    }
    labeled_rows = [
        row
        for row in quality_df.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(row.kept == labels[row.doc_id] for row in labeled_rows) > 0.98 * len(
        labeled_rows
    )
    assert {name for row in labeled_rows for name in row.failed_rules.split(",")} <= {
        "",
        *(rule.name for rule in RULES),
    }
