"""Detect license texts, notices and mentions using templates with optional sections and variable fields."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.llm.corpus import text_bytes
from tillflow.llm.license_templates import TEMPLATES, LicenseTemplate
from tillflow.llm.markup import TokenAutomaton
from tillflow.llm.words import TokenizedWords
from tillflow.llm.workers import iter_chunks, merge_spans, with_arrow_columns

LICENSES_SCHEMA = (
    "n_words long, license_share double, licenses array<struct<label: string, kind: string, "
    "first_word: long, end_word: long, start: long, end: long, fields: map<string, string>>>"
)

_CHUNK_BYTES = 4 << 20


def find_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    field_words: int = 30,
) -> DataFrame:
    """Annotate each document with the spans that match all of a template's required text, word for word.

    Words are runs of ASCII letters, digits and non-ASCII characters; matching ignores case for A-Z only. A free-text
    field matches at most ``field_words`` words. Adds these columns, replacing any existing ones with the same name:

    - ``licenses``: each match's ``label`` and ``kind``, its word and code point offsets (end-exclusive), and the
      text captured by named variables, as ``fields``. Matches of the same template do not overlap. Matches are
      sorted by first word, with ties broken by the order of ``templates``.
    - ``n_words``: the document's word count.
    - ``license_share``: the fraction of words covered by any match, so 1 for a file containing only a license.

    Null or empty text has no matches and a share of 0. Long text is never truncated, duplicate rows are preserved,
    and empty input returns an empty DataFrame. The corpus is scanned once, without a shuffle.
    """
    if field_words < 1:
        raise ValueError("A replaceable region must be able to hold a word.")
    token_to_id: dict[bytes, int] = {}
    automata = [
        (template, TokenAutomaton(template.markup, token_to_id, field_words))
        for template in templates
    ]
    vocabulary = pa.array(token_to_id, pa.large_binary())

    def match_templates(texts: pa.Array) -> dict:
        n_words = np.zeros(len(texts), np.int64)
        shares = np.zeros(len(texts))
        licenses = [[]] * len(texts)
        for offset, chunk in iter_chunks(texts, _CHUNK_BYTES):
            words = TokenizedWords(chunk)
            n_words[offset : offset + len(chunk)] = words.counts
            for text_idx, matches in _find_matches_by_text(
                words, vocabulary, automata
            ).items():
                licenses[offset + text_idx], shares[offset + text_idx] = (
                    _locate_matches(matches, words, text_idx)
                )
        return {"n_words": n_words, "license_share": shares, "licenses": licenses}

    return with_arrow_columns(docs_df, match_templates, LICENSES_SCHEMA, text_bytes())


def _find_matches_by_text(
    words: TokenizedWords,
    vocabulary: pa.Array,
    automata: list[tuple[LicenseTemplate, TokenAutomaton]],
) -> dict[int, list[dict]]:
    token_ids, text_offsets = words.numbered(vocabulary)
    matches_by_text = defaultdict(list)
    for template, automaton in automata:
        for match_start, match_end, field_spans in automaton.find(
            token_ids, text_offsets
        ):
            text_idx = int(text_offsets.searchsorted(match_start, "right")) - 1
            offset = int(text_offsets[text_idx])
            fields = {
                name: words.spelling(text_idx, start - offset, stop - offset)
                for name, (start, stop) in field_spans.items()
            }
            span = {"first_word": match_start - offset, "end_word": match_end - offset}
            matches_by_text[text_idx].append(
                {"label": template.label, "kind": template.kind, "fields": fields}
                | span
            )
    return matches_by_text


def _locate_matches(
    matches: list[dict], words: TokenizedWords, text_idx: int
) -> tuple[list[dict], float]:
    """Return one text's sorted matches with code point offsets added, and the fraction of its words they cover."""
    matches = sorted(matches, key=lambda match: match["first_word"])
    starts, ends = np.array(
        [(match["first_word"], match["end_word"]) for match in matches]
    ).T
    char_spans = words.character_spans(text_idx, starts, ends)
    starts, ends = merge_spans(starts, ends)
    located_matches = [
        match | {"start": start, "end": end}
        for match, (start, end) in zip(matches, char_spans)
    ]
    return located_matches, (ends - starts).sum() / words.counts[text_idx]
