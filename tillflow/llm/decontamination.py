"""Detect benchmark contamination in a corpus using a single Aho-Corasick automaton over all benchmark word n-grams."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import text_bytes
from tillflow.llm.passages import PassageAutomaton
from tillflow.llm.words import TokenizedWords
from tillflow.llm.workers import iter_chunks, merge_spans, with_arrow_columns

_SPANS_TYPE = "array<struct<start: long, end: long>>"
MATCHES_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, word_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}"

_CHUNK_BYTES = 4 << 20


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = 10,
    max_benchmark_bytes: int = 256 << 20,
) -> DataFrame:
    """Annotate each document with the benchmark items it matches and the matching spans.

    ``benchmark_df`` has ``item_id`` and ``text``; a question and its answers may be separate rows with the same id.
    Words are runs of ASCII letters, digits and non-ASCII characters, compared with A-Z lowercased. Items are matched
    on n-grams of ``ngram_size`` words, and shorter items must match in full. The following columns are added or
    overwritten:

    - ``n_words`` and ``n_hit``: the total and matched word counts; ``contaminated`` is true if any word matched.
    - ``item_ids``: the distinct ids of the matched items, as sorted strings. A null id becomes an empty string.
    - ``word_spans`` and ``spans``: the runs of matched words, as word indexes and as code point offsets in the original text.

    Texts and items without words never match, duplicate items count once, and duplicate documents are preserved.
    The corpus is scanned in full in a single pass, without being shuffled or copied.

    The automaton is broadcast to every worker and takes about five times the benchmark's size in memory. Benchmarks
    larger than ``max_benchmark_bytes`` are rejected up front; increase the limit if the workers have enough memory.
    """
    if ngram_size < 1:
        raise ValueError("A window has at least one word.")
    broadcast_benchmark = docs.sparkSession.sparkContext.broadcast(
        _compile_benchmark(benchmark_df, ngram_size, max_benchmark_bytes)
    )

    def find_matches(texts: pa.Array) -> dict:
        matches = [
            row
            for _, chunk in iter_chunks(texts, _CHUNK_BYTES)
            for row in _scan(TokenizedWords(chunk), *broadcast_benchmark.value)
        ]
        field_names = "n_words", "n_hit", "item_ids", "word_spans", "spans"
        return {
            field: [row[index] for row in matches]
            for index, field in enumerate(field_names)
        }

    return with_arrow_columns(
        docs, find_matches, MATCHES_SCHEMA, text_bytes()
    ).withColumn("contaminated", F.col("n_hit") > 0)


def _compile_benchmark(
    benchmark_df: DataFrame, ngram_size: int, max_bytes: int
) -> tuple[PassageAutomaton, pa.Array]:
    """Build the automaton and return it with the sorted item ids that its item indexes refer to."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items_df = benchmark_df.select(item_id, text_bytes().alias("text")).distinct()
    total_bytes = (
        items_df.agg(F.sum(F.octet_length("item_id") + F.octet_length("text"))).first()[
            0
        ]
        or 0
    )
    if total_bytes > max_bytes:
        raise ValueError(
            f"The benchmark has {total_bytes} bytes, and max_benchmark_bytes is {max_bytes}."
        )
    item_ids, texts = (column.combine_chunks() for column in items_df.toArrow().columns)
    unique_ids = item_ids.unique().sort()
    return (
        PassageAutomaton(
            texts, pc.index_in(item_ids, unique_ids).to_numpy(), ngram_size
        ),
        unique_ids,
    )


def _scan(
    words: TokenizedWords, automaton: PassageAutomaton, item_ids: pa.Array
) -> Iterator[tuple]:
    word_ids, bounds = words.numbered(automaton.vocabulary)
    match_starts, match_ends, states = automaton.find(word_ids)
    match_bounds = np.searchsorted(match_ends, bounds).tolist()
    for text_index, (n_words, match_slice) in enumerate(
        zip(words.counts.tolist(), map(slice, match_bounds, match_bounds[1:]))
    ):
        if match_slice.start == match_slice.stop:
            yield n_words, 0, [], [], []
            continue
        starts, ends = merge_spans(
            match_starts[match_slice] - bounds[text_index],
            match_ends[match_slice] - bounds[text_index],
        )
        matched_ids = item_ids.take(automaton.items_of(states[match_slice])).to_pylist()
        word_spans = list(zip(starts.tolist(), ends.tolist()))
        yield n_words, int(
            (ends - starts).sum()
        ), matched_ids, word_spans, words.character_spans(text_index, starts, ends)
