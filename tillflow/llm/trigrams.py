"""Build an inverted trigram index and compile regular expressions into Boolean queries over it.

The method follows Russ Cox, "Regular Expression Matching with a Trigram Index" (2012). The index and queries are
case-insensitive, so they support patterns with or without ``(?i)``.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _constants as codes
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import document_key, text

_MAX_EXACT_STRINGS = 16
_POSITIONS_PER_CHUNK = 1 << 16
_REPEAT_OPCODES = codes.MAX_REPEAT, codes.MIN_REPEAT, codes.POSSESSIVE_REPEAT


@dataclass(frozen=True)
class Query:
    """An AND (if ``needs_all``) or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    terms: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def holds(self, trigrams: Column) -> Column:
        """Return a predicate that is true if the array column ``trigrams`` satisfies the query."""
        terms = sorted(self.terms, key=repr)
        exprs = [
            (
                F.array_contains(trigrams, term)
                if isinstance(term, str)
                else term.holds(trigrams)
            )
            for term in terms
        ]
        return reduce(and_ if self.needs_all else or_, exprs, F.lit(self.needs_all))


MATCH_ALL = Query(True, frozenset())


def trigram_query(pattern: str) -> Query:
    """Build a query that every text matching ``pattern`` satisfies, or ``MATCH_ALL`` if no trigrams are required.

    The pattern must use only regex syntax common to Java and Python.
    """
    return _to_query(_analyze_sequence(parser.parse(pattern)))


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build the postings: one (``trigram``, ``key``) row per distinct three-byte sequence in each lowercased text.

    If the index is written sorted by ``trigram``, a lookup reads only the posting lists it needs. If it is not
    materialized, Spark pushes the lookup's filter below the shuffle and builds only the requested lists.
    """
    texts_df = docs.select(
        document_key().alias("key"), F.lower(text()).cast("binary").alias("content")
    )
    last_position = F.length("content") - 2
    chunk_starts = F.when(
        last_position > 0,
        F.sequence(F.lit(1), last_position, F.lit(_POSITIONS_PER_CHUNK)),
    )
    chunks_df = texts_df.withColumn("first", F.explode(chunk_starts))
    positions = F.sequence(
        "first", F.least(F.col("first") + (_POSITIONS_PER_CHUNK - 1), last_position)
    )
    trigram = F.substring("content", F.col("position"), F.lit(3)).cast("string")
    return (
        chunks_df.withColumn("position", F.explode(positions))
        .select(trigram.alias("trigram"), "key")
        .distinct()
    )


def find_matching_keys(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Return the ``key`` of each document that satisfies any query, with the ``names`` of the queries it satisfies.

    Posting lists are intersected by grouping on the document key, so even a trigram in every text causes no skew.
    """
    terms = sorted(set().union(*(query.trigrams() for query in queries.values())))
    hits_df = (
        index.filter(F.col("trigram").isin(terms))
        .groupBy("key")
        .agg(F.collect_list("trigram").alias("present"))
    )
    names = F.array_compact(
        F.array(
            *(
                F.when(query.holds(F.col("present")), name)
                for name, query in queries.items()
            )
        )
    )
    return hits_df.select("key", names.cast("array<string>").alias("names")).filter(
        F.size("names") > 0
    )


# A subpattern is summarized as the small set of exact strings it can match, or as a query that all its matches satisfy.
_MatchInfo = frozenset[str] | Query


def _analyze_sequence(nodes: Iterable) -> _MatchInfo:
    required, strings = [], frozenset({""})
    for info in (_analyze_node(opcode, argument) for opcode, argument in nodes):
        if isinstance(info, Query):
            required += [_to_query(strings), info]
            strings = frozenset({""})
            continue
        if len(strings) * len(info) > _MAX_EXACT_STRINGS:
            required.append(_to_query(strings))
            suffixes = frozenset(string[-2:] for string in strings)
            strings = (
                suffixes
                if len(suffixes) * len(info) <= _MAX_EXACT_STRINGS
                else frozenset({""})
            )
        strings = frozenset(left + right for left in strings for right in info)
    return _and_queries([*required, _to_query(strings)]) if required else strings


def _analyze_node(opcode, argument) -> _MatchInfo:
    if opcode is codes.LITERAL:
        return _analyze_char_class([argument])
    if opcode is codes.IN and all(
        kind in (codes.LITERAL, codes.RANGE) for kind, _ in argument
    ):
        ranges = [
            (value, value) if kind is codes.LITERAL else value
            for kind, value in argument
        ]
        return _analyze_char_class(
            [
                point
                for low, high in ranges
                for point in range(low, min(high, low + 0x80) + 1)
            ]
        )
    if opcode is codes.SUBPATTERN:
        return _analyze_sequence(argument[-1])
    if opcode is codes.BRANCH:
        return _analyze_alternation(
            [_analyze_sequence(branch) for branch in argument[1]]
        )
    if opcode in _REPEAT_OPCODES:
        min_count, max_count, body = argument
        if min_count == 0:
            return (
                _analyze_alternation([frozenset({""}), _analyze_sequence(body)])
                if max_count == 1
                else MATCH_ALL
            )
        unrolled = _analyze_sequence(list(body) * min(min_count, 3))
        return unrolled if min_count == max_count <= 3 else _to_query(unrolled)
    if opcode in (codes.AT, codes.ASSERT, codes.ASSERT_NOT):
        return frozenset({""})
    return MATCH_ALL


def _analyze_char_class(code_points: list[int]) -> _MatchInfo:
    """Analyze a character class. Non-ASCII characters are multi-byte and case-fold differently, so act as wildcards."""
    characters = frozenset(chr(point).lower() for point in code_points)
    return (
        characters
        if max(code_points) < 0x80 and len(characters) <= _MAX_EXACT_STRINGS // 2
        else MATCH_ALL
    )


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if (
        all(isinstance(branch, frozenset) for branch in branches)
        and sum(map(len, branches)) <= _MAX_EXACT_STRINGS
    ):
        return frozenset().union(*branches)
    return _or_queries([_to_query(branch) for branch in branches])


def _to_query(info: _MatchInfo) -> Query:
    if isinstance(info, Query):
        return info
    return _or_queries(
        [
            Query(True, frozenset(string[i : i + 3] for i in range(len(string) - 2)))
            for string in info
        ]
    )


def _and_queries(queries: list[Query]) -> Query:
    return Query(
        True,
        frozenset().union(
            *(query.terms if query.needs_all else {query} for query in queries)
        ),
    )


def _or_queries(queries: list[Query]) -> Query:
    if MATCH_ALL in queries:
        return MATCH_ALL
    return queries[0] if len(set(queries)) == 1 else Query(False, frozenset(queries))
