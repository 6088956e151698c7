"""Detect and redact credentials, using a trigram index to prefilter the documents each rule runs on.

Uses only built-in Spark expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import (
    join_lookup,
    document_key,
    index_range,
    bind_once,
    stage,
    text,
)
from tillflow.llm.trigrams import (
    MATCH_ALL,
    find_matching_keys,
    build_trigram_index,
    trigram_query,
)
from tillflow.operators.skew import broadcast_if_small

_SECRETS_SCHEMA = "array<struct<start: int, rule: int, end: int, kind: string>>"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule reporting ``group`` of each leftmost, non-overlapping match, if at least ``min_length`` characters.

    The group must end where the match ends, and the pattern must not match the empty string. With ``whole_match``,
    ``min_length`` still applies to the group, but the span also includes its prefix, such as ``password=``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Assignments to names such as "password", access key IDs, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Documented formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\r\n]+)",
        1,
        32,
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[sr]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+",
    ),
    SecretRule("bearer", r"\bBearer ([A-Za-z0-9._~+/=-]+)", 1, 20),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@]+)(?=@)", 1, 4),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add a ``secrets`` array with each match's ``start``, ``end`` and ``kind``, sorted by start, then rule order.

    Offsets are in code points and end-exclusive; ``rule`` is the index into ``rules``. Secrets of different kinds
    may overlap. The array is empty for null or empty text, and overwrites any existing ``secrets`` column.
    Texts of any length are scanned in full, and duplicate rows each get a result.

    Each pattern is compiled to a Boolean trigram query and runs only on documents whose postings satisfy it.
    Patterns with no required trigrams run on every document. ``index`` is a precomputed ``build_trigram_index``
    result for the same documents, useful when rescanning a corpus with new rules. Candidates are broadcast if
    their measured size allows it; texts are shuffled only otherwise.
    """
    queries = {
        str(rule_id): trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        name: query for name, query in queries.items() if query != MATCH_ALL
    }
    candidates = stage(
        find_matching_keys(
            build_trigram_index(docs) if index is None else index, indexed_queries
        ),
        "candidates",
    )
    # The output column temporarily holds each document's candidate rule IDs; it is overwritten below.
    with_candidates = join_lookup(
        docs,
        document_key(),
        broadcast_if_small(candidates).withColumnRenamed("names", "secrets"),
    )

    def apply_rule(rule_id: int, rule: SecretRule) -> Column:
        is_candidate = (
            F.array_contains("secrets", str(rule_id))
            if str(rule_id) in indexed_queries
            else F.lit(True)
        )
        return F.when(is_candidate, _find_rule_matches(rule_id, rule)).otherwise(
            F.array().cast(_SECRETS_SCHEMA)
        )

    matches = F.concat(
        F.array().cast(_SECRETS_SCHEMA),
        *(apply_rule(rule_id, rule) for rule_id, rule in enumerate(rules))
    )
    return with_candidates.withColumn("secrets", F.sort_array(matches))


def redact_secrets(scanned: DataFrame, placeholder: str = "<redacted>") -> DataFrame:
    """Replace each contiguous run of ``find_secrets`` matches with ``placeholder``, leaving other texts unchanged."""

    def build_redacted_text(max_ends: Column, characters: Column) -> Column:
        def redact_span(secret: Column, idx: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, idx - 1), F.lit(0))
            prefix = F.array_join(
                F.slice(characters, prev_end + 1, secret.start - prev_end), ""
            )
            return F.when(
                (idx == 0) | (secret.start > prev_end),
                F.concat(prefix, F.lit(placeholder)),
            )

        tail = F.substring(text(), F.element_at(max_ends, -1) + 1, F.length(text()))
        return F.concat(F.array_join(F.transform("secrets", redact_span), ""), tail)

    # A character array can be sliced cheaply at any offset, whereas substring scans from the start of the string.
    all_characters = F.regexp_extract_all(text(), F.lit("(?s)."), 0)
    running_max_ends = _prefix_scan(F.col("secrets.end"), F.greatest)
    redacted = bind_once(
        running_max_ends,
        lambda max_ends: bind_once(
            all_characters, lambda characters: build_redacted_text(max_ends, characters)
        ),
    )
    return scanned.withColumn(
        "text", F.when(F.size("secrets") > 0, redacted).otherwise(F.col("text"))
    )


def _find_rule_matches(rule_id: int, rule: SecretRule) -> Column:
    """Return a rule's secrets. Spark exposes no match offsets, so they are prefix sums of match and gap lengths."""

    def get_lengths(parts: Column) -> Column:
        return F.transform(parts, lambda part: F.length(part))

    def build_secret(end: Column, length: Column) -> Column:
        fields = {
            "start": end - length,
            "rule": F.lit(rule_id),
            "end": end,
            "kind": F.lit(rule.kind),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def locate_matches(match_lengths: Column) -> Column:
        gaps = F.slice(
            get_lengths(F.split(text(), rule.pattern)), 1, F.size(match_lengths)
        )
        ends = _prefix_scan(
            F.zip_with(gaps, match_lengths, lambda gap, match: gap + match),
            lambda left, right: left + right,
        )
        group_lengths = (
            get_lengths(F.regexp_extract_all(text(), F.lit(rule.pattern), rule.group))
            if rule.group
            else match_lengths
        )

        def filter_by_min_length(lengths: Column) -> Column:
            spans = F.zip_with(
                ends, match_lengths if rule.whole_match else lengths, build_secret
            )
            return F.filter(
                spans, lambda _, idx: F.get(lengths, idx) >= rule.min_length
            )

        return F.when(
            F.size(match_lengths) > 0, bind_once(group_lengths, filter_by_min_length)
        ).otherwise(F.array().cast(_SECRETS_SCHEMA))

    return bind_once(
        get_lengths(F.regexp_extract_all(text(), F.lit(rule.pattern), 0)),
        locate_matches,
    )


def _prefix_scan(values: Column, combine) -> Column:
    """Compute the running sum or maximum of a non-empty array of non-negative integers in O(log n) doubling steps."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        distance = F.pow(F.lit(2), exponent).cast("int")
        shifted = F.transform(
            acc, lambda _, idx: F.coalesce(F.get(acc, idx - distance), F.lit(0))
        )
        return F.zip_with(acc, shifted, lambda value, other: combine(value, other))

    return bind_once(
        values,
        lambda initial: F.aggregate(
            index_range(F.length(F.bin(F.size(initial)))), initial, scan_step
        ),
    )
