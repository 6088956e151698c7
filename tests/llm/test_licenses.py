"""Tests for license detection. All copyright holder names are fictional."""

import re
import string
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    to_multiset,
    prose,
    read_sample_rows,
    write_corpus,
)
from tests.plans import recorded
from tests.support import get_sample_dataset_path
from tillflow.llm import queries
from tillflow.llm.license_templates import LicenseTemplate
from tillflow.llm.licenses import find_licenses
from tillflow.llm.markup import TokenAutomaton
from tillflow.llm.wordings import expand_pattern
from tillflow.llm.words import TokenizedWords

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
BASE_COLUMNS = "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"

ISC = """/* Copyright (c) 2031 Zoë Example
 *
 * Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby
 * granted, provided that the above copyright notice and this permission notice appear in all copies.
 *
 * The software is provided "as is" and Example & Sons disclaim all warranties with regard to this software including
 * all implied warranties of merchantability and fitness. In no event shall the author be liable for any special,
 * direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits,
 * whether in an action of contract, negligence or other tortious action, arising out of or in connection with the
 * use or performance of this software. */"""


def reference_mentions(doc_id: int | None, text: str | None) -> tuple:
    words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWERCASE_MAP))
    phrases = [(phrase.split(), label) for phrase, label in LICENSE_PHRASES.items()]
    mentions = [
        (i, label)
        for tokens, label in phrases
        for i in range(len(words))
        if words[i : i + len(tokens)] == tokens
    ]
    starts = [i for i, _ in mentions]
    labels = ",".join(sorted({label for _, label in mentions}))
    return (
        doc_id,
        len(words),
        len(mentions),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def joined(parts: list[tuple[str, str]]) -> tuple[str, str]:
    return " ".join(markup for markup, _ in parts), "".join(
        pattern for _, pattern in parts
    )


# Strategies for random templates over one-letter words, each paired with an equivalent character-level regex.
LETTERS = st.sampled_from("abc").map(lambda letter: (letter, letter))
FIELDS = st.sampled_from(
    [
        ('<<var;match=".+">>', ".{1,3}?"),
        ('<<var;original="x";match=".{0,20}">>', ".{0,3}?"),
        ('<<var;match="a|b c|">>', "(?:bc|a|)"),
        ('<<var;match="c|c-c">>', "(?:cc|c)"),
        ('<<var;match="(A,? +)?[bc]">>', "a?[bc]"),
        ('<<var;match=".{1,3}">>', ".{1,2}?"),
    ]
)
REGIONS = st.recursive(
    LETTERS | FIELDS,
    lambda children: st.lists(children, max_size=3)
    .map(joined)
    .map(
        lambda part: (f"<<beginOptional>>{part[0]}<<endOptional>>", f"(?:{part[1]}|)")
    ),
    max_leaves=5,
)


@settings(max_examples=400, deadline=None, database=None)
@given(
    first=LETTERS,
    rest=st.lists(REGIONS, max_size=4),
    texts=st.lists(st.text("abcd", max_size=25), max_size=3),
)
def test_automaton_matches_equivalent_regex(first, rest, texts):
    assume(texts)
    (markup, pattern), vocabulary = joined([first, *rest]), {}
    automaton = TokenAutomaton(markup, vocabulary, field_words=3)
    token_ids, offsets = TokenizedWords(
        pa.array([", ".join(text) for text in texts])
    ).numbered(pa.array(vocabulary))
    regex_matches = (
        (offset, match)
        for offset, text in zip(offsets, texts)
        for match in re.finditer(pattern, text)
    )
    expected = [
        (offset + match.start(), offset + match.end())
        for offset, match in regex_matches
    ]
    assert [
        (match.first, match.end) for match in automaton.find(token_ids, offsets)
    ] == expected


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<beginOptional>>a<<endOptional>>",
        '<<var;match=".+">>',
        "a <<beginOptional>>",
        "a <<endOptional>>",
        "<<a",
    ],
)
def test_rejects_malformed_template(markup):
    with pytest.raises(ValueError, match="template"):
        TokenAutomaton(markup, {}, 3)


def test_rejects_malformed_pattern():
    with pytest.raises(ValueError, match="malformed pattern"):
        TokenAutomaton('a <<var;match="b)">>', {}, 3)


PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "a?", " ", r"\s+", " *", "[a-b]", "[b ]?"]),
    lambda children: st.builds(
        str.format,
        st.sampled_from(["{}{}", "{}|{}", "({}|{})", "(?:{}{})?"]),
        children,
        children,
    ),
    max_leaves=5,
)


@settings(max_examples=300, deadline=None, database=None)
@given(pattern=PATTERNS)
def test_expand_pattern_enumerates_all_matching_token_sequences(pattern):
    texts = (
        "".join(letters)
        for length in range(6)
        for letters in product("ab ", repeat=length)
    )
    expected = {
        tuple(text.encode().split()) for text in texts if re.fullmatch(pattern, text)
    }
    assert sorted(expand_pattern(pattern)) == sorted(expected)


@pytest.mark.parametrize(
    "pattern",
    [".", "a+", "(a )*", "[^a]", "a{2}", "(?i)a", "(?=a)a", r"(a)\1", r"\d\d\d\d"],
)
def test_expand_pattern_returns_none_for_free_text_patterns(pattern):
    assert expand_pattern(pattern) is None


def test_variable_region_only_accepts_text_matching_its_pattern(spark):
    markup = r'Without <<var;name="kind";match="(any\s+)?EXPRESS(ED)?|garanti[eé]">> warranty'
    kinds = [
        "express",
        "Any\n * expressed",
        "garantié",
        "limiting the",
        "any",
        "expresses",
    ]
    docs_df = corpus(
        spark, [(n, f"without {kind} warranty") for n, kind in enumerate(kinds)]
    )
    results = (
        find_licenses(docs_df, [LicenseTemplate("own", markup)])
        .sort("doc_id")
        .collect()
    )
    assert [match.fields["kind"] for row in results for match in row.licenses] == kinds[
        :3
    ]


def test_template_allows_variable_regions_but_requires_mandatory_text(spark):
    rows = [
        (1, ISC),
        (2, f"😀 {prose(2, 40)}\n{ISC[ISC.index('Permission') :]}\n{prose(3, 40)}"),
        (3, ISC.replace("with or without fee", "without fee")),
        (4, ISC.replace("any purpose", "any peaceful purpose")),
        (5, ISC.replace("the author", prose(5, 31))),
        (6, ISC[: ISC.index("the author")]),
        (7, ISC[ISC.index("the author") :]),
    ]
    results = {
        row.doc_id: row
        for row in find_licenses(
            corpus(spark, rows, partitions=1).sort("doc_id")
        ).collect()
    }
    assert [[match.label for match in results[n].licenses] for n in range(1, 8)] == [
        ["isc"],
        ["isc"],
        [],
        [],
        [],
        [],
        [],
    ]
    [standalone], [embedded] = results[1].licenses, results[2].licenses
    assert standalone.fields == {
        "copyright": "2031 Zoë Example",
        "provider": "Example & Sons",
        "liable": "the author",
    }
    assert (
        results[2].text[embedded.start : embedded.end]
        == ISC[ISC.index("Permission") : -len(". */")]
    )
    assert (embedded.first_word, embedded.end_word) == (
        41,
        results[2].n_words - 40,
    ) and "copyright" not in embedded.fields
    assert [results[n].license_share for n in (1, 2, 3)] == pytest.approx(
        [1, 1 - 81 / results[2].n_words, 0]
    )


def test_notices_distinguish_versions_and_conditions(spark):
    expected = {
        "This work is licensed under the GNU General Public License, version 3.": [
            "gpl-3.0"
        ],
        "# This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser\n"
        "# General Public License as published by the Free Software Foundation; either version 2.1 of the License,\n"
        "# or (at your option) any later version.": ["lgpl-2.1"],
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "Licensed under CC BY-NC 4.0. All rights reserved": [
            "cc-by-nc",
            "all-rights-reserved",
        ],
        "available under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 license": [
            "cc-by-nc-sa"
        ],
        "Released under the MIT License.": ["mit"],
        "We compared the MIT License with the Apache License and the GNU General Public License.": [],
    }
    results = find_licenses(corpus(spark, list(enumerate(expected)))).collect()
    notices = {
        row.text: [match for match in row.licenses if match.kind == "notice"]
        for row in results
    }
    assert {
        text: [match.label for match in matches] for text, matches in notices.items()
    } == expected
    fields = {
        match.label: match.fields for matches in notices.values() for match in matches
    }
    assert (
        fields["lgpl-2.1"] == {"later": "or (at your option) any later version"}
        and fields["gpl-3.0"] == {}
    )
    assert fields["cc-by-nc-sa"] == {"version": "3.0"}


def test_custom_templates_tie_breaking_and_column_name_collisions(spark):
    markup = (
        '<<beginOptional>>Title<<endOptional>> <<var;name="owner";match=".*">> keep out'
    )
    templates = [LicenseTemplate("second", "keep"), LicenseTemplate("first", markup)]
    docs_df = corpus(
        spark, [(1, "so we keep out"), (2, "Title: mine, all mine. Keep out!")]
    )
    result_df = find_licenses(docs_df.withColumn("licenses", docs_df.doc_id), templates)
    untitled, titled = result_df.sort("doc_id").collect()
    assert [(match.label, match.first_word) for match in untitled.licenses] == [
        ("second", 2),
        ("first", 2),
    ]
    assert (
        titled.licenses[0].fields == {"owner": "mine, all mine"}
        and titled.license_share == 1
    )
    assert (untitled.n_words, untitled.score) == (
        4,
        "extra",
    ) and result_df.columns.count("licenses") == 1
    assert to_multiset(find_licenses(docs_df, []), "licenses", "license_share") == {
        ((), 0.0): 2
    }


def test_mentions_match_reference_on_edge_cases(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [
        *[
            (
                20,
                "cc cc-BY cc_by, ccby MIT\nLICENSE submit license mit licenseé apache license",
            )
        ]
        * 2,
        (21, "GNU general public"),
        (22, "license mit"),
        (23, "MIT license; " * 20_000),
    ]
    result_df = queries.license_labels(
        spark,
        write_corpus(tmp_path, documents=[(*row, None, None, None) for row in rows]),
    )
    assert to_multiset(result_df, *BASE_COLUMNS) == Counter(
        reference_mentions(*row) for row in rows
    )
    assert to_multiset(result_df.filter("n_base = 0"), "labels", "score") == {
        ("", 0.0): len(EDGE_CASE_ROWS) + 2
    }


def test_sample_corpus_matches_reference_with_one_scan_and_no_shuffle(spark):
    with recorded(spark) as recording:
        rows = queries.license_labels(
            spark, get_sample_dataset_path("sf0.01")
        ).collect()
    assert Counter(row[:6] for row in rows) == Counter(
        reference_mentions(*row) for row in read_sample_rows(dataset="sf0.01")
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert any(row.labels != row.base_labels for row in rows) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert recording.scans_of("documents") == 1 and recording.nodes("Exchange") == []
