import hashlib
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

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
from tillflow.llm.alignment import (
    align_tokens,
    explode_groups,
    link_counts,
    with_link_support,
)
from tillflow.llm.diagonals import find_group_ends
from tillflow.llm.token_bytes import ByteTokenizer
from tillflow.llm.tokenization import tokenizer_path

TOKENIZER_PATHS = [tokenizer_path(name) for name in queries.ALIGNED_TOKENIZERS]
MISALIGNED_TEXT = "bn" * 10_000
ROWS = EDGE_CASE_ROWS + [
    (20, "a lower ▁ block reads back as a space"),
    (21, " <s> </s> <unk> <0x41>  two  spaces � ﷐ "),
    (22, MISALIGNED_TEXT),
    (23, "😀" * 3_000),
    (24, f"{'=' * 700} {'ha' * 300} {'ab' * 300} {' ' * 100}1234567890"),
]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer = Tokenizer.from_file(TOKENIZER_PATHS[0])
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_file=TOKENIZER_PATHS[1])


def reference_groups(text: str | None) -> list[tuple[int, tuple, tuple]]:
    """Return each group's end offset and token ids, splitting at the token boundaries shared by both tokenizers."""
    if not text:
        return []
    tokenizer, processor = libraries()
    encoding_a = tokenizer.encode(f" {text}", add_special_tokens=False)
    ids_b = processor.encode(text)
    pieces = [
        (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(processor.id_to_piece, ids_b)
    ]
    if (
        b"".join(pieces) != f" {text}".encode()
        or tokenizer.decode(encoding_a.ids) != f" {text}"
    ):
        return []
    offset_maps = [
        dict(zip(accumulate(map(len, tokens)), ids))
        for tokens, ids in ((encoding_a.tokens, encoding_a.ids), (pieces, ids_b))
    ]
    boundaries = sorted(offset_maps[0].keys() & offset_maps[1].keys())
    return [
        (
            end - 1,
            *(
                tuple(
                    id_by_end[offset]
                    for offset in range(start + 1, end + 1)
                    if offset in id_by_end
                )
                for id_by_end in offset_maps
            ),
        )
        for start, end in zip([0, *boundaries], boundaries)
    ]


def reference_links(groups: list[tuple]) -> Counter:
    links = Counter()
    for _, ids_a, ids_b in groups:
        for (id_a, count_a), (id_b, count_b) in product(
            Counter(ids_a).items(), Counter(ids_b).items()
        ):
            links[id_a, id_b] += count_a * count_b
    return links


def reference_alignment(rows: list[tuple]) -> Counter:
    aligned = [
        (doc_id, groups, reference_links(groups))
        for doc_id, groups in ((i, reference_groups(t)) for i, t in rows)
    ]
    counts = Counter(pair for *_, links in aligned for pair in links)
    max_counts = defaultdict(int)
    expected = Counter()
    for (id_a, _), count in counts.items():
        max_counts[id_a] = max(max_counts[id_a], count)
    for doc_id, groups, links in aligned:
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in id_lists)
            for _, *id_lists in groups
        )
        sizes = (
            sum(len(a) for _, a, _ in groups),
            sum(len(b) for *_, b in groups),
            len(groups),
            links.total(),
        )
        n_best = sum(
            occurrences
            for pair, occurrences in links.items()
            if counts[pair] == max_counts[pair[0]]
        )
        support = sum(occurrences * counts[pair] for pair, occurrences in links.items())
        expected[
            (
                doc_id,
                *sizes,
                n_best,
                support,
                serialized and hashlib.sha256(serialized.encode()).hexdigest(),
            )
        ] += 1
    return expected


@pytest.fixture(scope="module")
def tokenizers(spark) -> list[ByteTokenizer]:
    return [ByteTokenizer.load(spark, path) for path in TOKENIZER_PATHS]


# Each character marks which tokenizer ends a token after that byte: "a", "b", both ("=") or neither ("-").
# Patterns are repeated to produce both long diagonals and long irregular groups.
REPEATED_STRINGS = st.builds(
    str.__mul__,
    st.text("ab=-", min_size=1, max_size=5),
    st.sampled_from([1, 2, 40, 150]),
)


@settings(max_examples=300, deadline=None, database=None)
@given(markers=st.lists(REPEATED_STRINGS, max_size=6).map("".join))
def test_find_group_ends_returns_shared_token_boundaries(markers):
    ends_a, ends_b = (
        np.array(
            [
                offset
                for offset, marker in enumerate(f"{markers}=", 1)
                if marker in (side, "=")
            ]
        )
        for side in "ab"
    )
    shared_a, shared_b = find_group_ends(ends_a, ends_b)
    assert (
        ends_a[shared_a].tolist()
        == ends_b[shared_b].tolist()
        == sorted(set(ends_a) & set(ends_b))
    )


def test_handles_edge_cases_and_misaligned_tokenizations(spark, tmp_path):
    expected = reference_alignment(ROWS)
    by_id = {row[0]: row for row in expected}
    assert by_id[1][1:] == by_id[2][1:] == by_id[20][1:] == (0, 0, 0, 0, 0, 0, "")
    assert (
        max(len(a) * len(b) for _, a, b in reference_groups(MISALIGNED_TEXT))
        > 1_000_000
    )
    corpus_dir = write_corpus(
        tmp_path, documents=[(*row, None, None, None) for row in ROWS]
    )
    assert to_multiset(queries.token_alignment(spark, corpus_dir)) == expected


def test_handles_corpus_without_tokens(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "▁")]
    corpus_dir = write_corpus(
        tmp_path, documents=[(*row, None, None, None) for row in rows]
    )
    assert to_multiset(
        queries.token_alignment(spark, corpus_dir)
    ) == reference_alignment(rows)


@pytest.mark.parametrize("broadcast_pairs", [0, 300])
def test_pairs_over_broadcast_limit_fall_back_to_join(
    spark, tokenizers, broadcast_pairs
):
    extra_columns = {
        name: F.lit("extra")
        for name in ("row", "rest", "pair", "times", "documents", "n_best")
    }
    aligned_df = align_tokens(corpus(spark, ROWS), *tokenizers).withColumns(
        extra_columns
    )
    result = with_link_support(aligned_df, broadcast_pairs)
    expected = Counter(
        (row[0], *row[5:7], "extra", "extra")
        for row in reference_alignment(ROWS).elements()
    )
    assert (
        to_multiset(result, "doc_id", "n_best", "count_sum", "row", "rest") == expected
    )


def test_explode_groups_and_link_counts_match_reference(spark, tokenizers):
    rows = [
        (1, "Unbelievably, né 😀 1234!"),
        (2, prose(2, 60)),
        (3, prose(3, 60)),
        (4, None),
        (5, "7"),
    ]
    aligned_df = align_tokens(corpus(spark, rows), *tokenizers)
    expected = Counter()
    counts = Counter()
    for doc_id, groups in ((doc_id, reference_groups(text)) for doc_id, text in rows):
        starts = [0, *(end for end, *_ in groups)]
        expected.update(
            (doc_id, i, starts[i], *group) for i, group in enumerate(groups)
        )
        counts.update(reference_links(groups).keys())
    assert to_multiset(explode_groups(aligned_df)) == expected

    def is_best(token_id: int, count: int) -> bool:
        return count == max(
            pair_count for (id_a, _), pair_count in counts.items() if id_a == token_id
        )

    assert to_multiset(link_counts(aligned_df)) == Counter(
        (*pair, n, is_best(pair[0], n)) for pair, n in counts.items()
    )


def test_sample_corpus_matches_reference_with_single_scan(spark):
    with recorded(spark) as recording:
        actual = to_multiset(
            queries.token_alignment(spark, get_sample_dataset_path("sf0.001"))
        )
    assert (
        actual == reference_alignment(read_sample_rows())
        and recording.scans_of("documents") == 1
    )
