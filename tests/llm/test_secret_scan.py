"""Tests for secret detection and redaction. All credentials are fake and grant no access."""

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    to_multiset,
    read_sample_rows,
    write_corpus,
)
from tests.support import get_executed_plan, get_sample_dataset_path
from tillflow.llm import queries
from tillflow.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from tillflow.llm.trigrams import (
    MATCH_ALL,
    Query,
    find_matching_keys,
    build_trigram_index,
    trigram_query,
)

HEX = "0123456789abcdef" * 2
REFERENCE_RULES = (
    *BASE_RULES[:2],
    SecretRule("hex", "[0-9a-f]+", min_length=32),
    *RULES[3:],
)
ROWS = EDGE_CASE_ROWS + [
    (
        20,
        f"😀 é PassWord = 'abcdefgh' token:short api_key\": \"{HEX}\" APIKEY=AKIA{'A1' * 6}",
    ),
    (21, f"AKIA{'B' * 11} xAKIA{'B' * 12}y {HEX[:31]} {HEX}0g{HEX.upper()}"),
    (
        22,
        "token=a=token=abcdefgh secret=token:abcdefgh paſſword=abcdefgh toKen=abcdefgh",
    ),
    (23, f"ghp_{'x' * 36} xoxb-{'1' * 10} sk_test_{'x' * 16} AIza{'x' * 35}"),
    (27, f"Bearer {'x' * 20} ftp://me:pass@host.example"),
    (
        24,
        f"-----BEGIN RSA PRIVATE KEY-----\n{'x' * 40}\n-----END eyJ{'x' * 9}.eyJ{'x' * 9}.x",
    ),
    (25, "é passwd=12345678 " * 3_000),
    (25, "." * 65_533 + "token=12345678"),
    (None, HEX),
    (26, "tok oke ken = 12345678"),
]


def reference_secret_spans(
    text: str | None, rules=REFERENCE_RULES, whole_kinds=()
) -> tuple:
    spans = [
        (
            match.start(0 if rule.kind in whole_kinds else rule.group),
            rule_index,
            match.end(rule.group),
            rule.kind,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return tuple(sorted(spans))


def matches_query(query: Query, text: str) -> bool:
    term_matches = (
        term in text.lower() if isinstance(term, str) else matches_query(term, text)
        for term in query.terms
    )
    return all(term_matches) if query.needs_all else any(term_matches)


def test_secrets_match_reference_on_edge_cases(spark):
    expected = Counter((doc_id, reference_secret_spans(text)) for doc_id, text in ROWS)
    assert {span[-1] for _, spans in expected for span in spans} == {
        rule.kind for rule in RULES
    }
    assert (
        to_multiset(find_secrets(corpus(spark, ROWS)), "doc_id", "secrets") == expected
    )


def test_redaction_matches_reference(spark):
    def redact(text: str | None) -> str | None:
        secret_positions = {
            pos
            for start, _, end, _ in reference_secret_spans(text)
            for pos in range(start, end)
        }
        chars = (
            "#" * (pos - 1 not in secret_positions) if pos in secret_positions else char
            for pos, char in enumerate(text or "")
        )
        return "".join(chars) if secret_positions else text

    result_df = redact_secrets(find_secrets(corpus(spark, ROWS)), "#")
    assert to_multiset(result_df, "doc_id", "text") == Counter(
        (doc_id, redact(text)) for doc_id, text in ROWS
    )


def test_persisted_trigram_index_prunes_candidates(spark, tmp_path):
    docs_df = corpus(spark, ROWS)
    build_trigram_index(docs_df).sort("trigram").write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    candidates_df = find_matching_keys(
        index_df, {"access": trigram_query(BASE_RULES[1].pattern)}
    )
    assert candidates_df.count() == 2 and "In(trigram" in get_executed_plan(
        candidates_df
    )
    assert to_multiset(find_secrets(docs_df, index=index_df), "secrets") == to_multiset(
        find_secrets(docs_df), "secrets"
    )
    assert to_multiset(
        find_secrets(docs_df, BASE_RULES[:1], index_df.limit(0)), "secrets"
    ) == {((),): len(ROWS)}


@pytest.mark.parametrize("rules", [(), BASE_RULES[2:]])
def test_rules_without_trigrams_fall_back_to_full_scan(spark, rules):
    result_df = find_secrets(corpus(spark, ROWS), rules)
    assert to_multiset(result_df, "secrets") == Counter(
        (reference_secret_spans(text, rules),) for _, text in ROWS
    )


def test_derives_trigram_queries_from_patterns():
    assert trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert trigram_query("api_?key").trigrams() == {
        "api",
        "pi_",
        "i_k",
        "_ke",
        "key",
        "pik",
        "ike",
    }
    assert set(
        map(trigram_query, ("[0-9a-f]{32,}", "abc|x", "(abc)*", "ab.cd", "éèê"))
    ) == {MATCH_ALL}
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[a-d]", "[^a]", ".", "é", r"\d"]),
    lambda children: st.lists(children, min_size=2, max_size=5).map("".join)
    | st.lists(children, min_size=2, max_size=3).map(
        lambda parts: f"({'|'.join(parts)})"
    )
    | st.builds(
        "(?:{}){}".format,
        children,
        st.sampled_from(["?", "*", "+", "{2}", "{4}", "{2,3}"]),
    ),
    max_leaves=8,
)


@settings(max_examples=200, deadline=None, database=None)
@given(st.data())
def test_trigram_query_has_no_false_negatives(data):
    pattern = data.draw(PATTERNS)
    assert matches_query(
        trigram_query(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcdBé1")),
    )


def test_assignment_span_starts_at_key_and_min_length_applies_to_value(spark, tmp_path):
    content = f'😀 password=1234567 Token = "{HEX}"'
    corpus_dir = write_corpus(tmp_path, documents=[(1, content, None, None, None)])
    spans = "assign:19:60,hex:28:60"
    expected = (1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert to_multiset(queries.secret_spans(spark, corpus_dir)) == {expected: 1}


def test_sample_corpus_matches_reference(spark):
    def format_spans(spans) -> str:
        return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)

    expected = Counter()
    for doc_id, text in read_sample_rows(dataset="sf0.01"):
        spans = reference_secret_spans(text, whole_kinds=["assign"])
        digest = hashlib.sha256(
            format_spans(span for span in spans if span[1] < 3).encode()
        ).hexdigest()
        expected[
            doc_id,
            *(sum(span[1] == rule_index for span in spans) for rule_index in range(3)),
            digest,
            format_spans(spans),
        ] += 1
    assert any(row[-1] for row in expected)
    assert (
        to_multiset(queries.secret_spans(spark, get_sample_dataset_path("sf0.01")))
        == expected
    )
