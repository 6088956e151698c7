"""Expand the regular expression of a template's replaceable region into the word sequences it matches."""

import re

from tillflow.llm.words import LETTERS_AND_DIGITS

Wording = tuple[bytes, ...]

_ATOM_QUANTIFIER_PATTERN = re.compile(
    r"(\((?:\?:)?|\[\^?\]?(?:\\.|[^\]\\])*\]|\\x..|\\u....|\\.|.)([?*+]?)", re.DOTALL
)
# Matches counted and lazy quantifiers, backreferences, and octal, \U and \N escapes.
_NON_ENUMERABLE_PATTERN = re.compile(r"[{?*+]|\\[0-9UN]")
_BOUNDED_WILDCARD_PATTERN = re.compile(r"\.\{\d*,(\d+)\}")
_ALPHABET = "".join(map(chr, range(0xD800)))
_MAX_EXPANSIONS = 1_024


def split_words(text: str) -> Wording:
    """Split a text into words, normalized for comparison."""
    return tuple(_normalize_text(text).split())


def expand_pattern(pattern: str) -> list[Wording] | None:
    """Return every word sequence that ``pattern`` matches, longest first, or ``None`` if it is a free-text wildcard.

    Alternations, groups, character classes and ``?`` are expanded, and separators may repeat. A pattern is treated
    as a wildcard if it uses any other quantifier or construct, or if its parts combine in more than 1,024 ways.
    """
    group_stack, completed, expansions = [], set(), {b""}
    for atom, quantifier in _ATOM_QUANTIFIER_PATTERN.findall(pattern):
        if _NON_ENUMERABLE_PATTERN.match(atom) or (atom == "(" and quantifier):
            return None
        if atom.startswith("("):
            group_stack.append((completed, expansions))
            completed, expansions = set(), {b""}
        elif atom == "|":
            completed, expansions = completed | expansions, {b""}
        else:
            if atom == ")":
                alternatives, (completed, expansions) = (
                    completed | expansions,
                    group_stack.pop(),
                )
            else:
                alternatives = _expand_atom(atom)
            if quantifier in ("?", "*"):
                alternatives.add(b"")
            is_unbounded = quantifier in ("*", "+") and any(
                map(bytes.strip, alternatives)
            )
            if is_unbounded or len(expansions) * len(alternatives) > _MAX_EXPANSIONS:
                return None
            expansions = {
                (prefix + suffix).replace(b"  ", b" ")
                for prefix in expansions
                for suffix in alternatives
            }
    phrases = {tuple(expansion.split()) for expansion in completed | expansions}
    return sorted(phrases, key=lambda phrase: (-len(phrase), phrase))


def wildcard_word_limits(pattern: str, max_field_words: int) -> tuple[int, int]:
    """Return a wildcard's min and max word count. ``.{0,20}`` is capped at the words that fit in 20 characters."""
    bounded_match = _BOUNDED_WILDCARD_PATTERN.fullmatch(pattern)
    max_words = (
        min(max_field_words, (int(bounded_match[1]) + 1) // 2)
        if bounded_match
        else max_field_words
    )
    return 0 if re.fullmatch(pattern, "") else 1, max_words


def _expand_atom(atom: str) -> set[bytes]:
    return set(
        map(
            _normalize_text,
            [atom] if atom.isalnum() else re.findall(atom, _ALPHABET + atom, re.ASCII),
        )
    )


def _normalize_text(text: str) -> bytes:
    return text.encode().translate(LETTERS_AND_DIGITS)
