import random
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    to_multiset,
    prose,
    read_sample_rows,
)
from tests.plans import iter_descendants, recorded
from tests.support import create_df, get_sample_dataset_path, settings
from tillflow.llm import queries
from tillflow.llm.corpus import prepare_for_skew_join, stage
from tillflow.llm.linking import connected_components, link_groups
from tillflow.llm.minhash import MinHash
from tillflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tillflow.llm.prefix_filter import find_candidate_groups

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_components(edges) -> dict[int, int]:
    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(rows: list[tuple]) -> Counter:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, ngrams)
            for doc_id, ngrams in shingle_sets
            if ngrams and doc_id is not None
        ],
        2,
    )
    overlaps = (
        (i, j, len(a & b), len(a) + len(b))
        for (i, a), (j, b) in pairs
        if not a.isdisjoint(b)
    )
    roots = reference_components(
        (i, j)
        for i, j, common, total in overlaps
        if 100 * common >= 75 * (total - common)
    )
    return Counter(
        (i, len(ngrams), roots.get(i, i), roots.get(i, i) == i)
        for i, ngrams in shingle_sets
    )


def numbered(start: int, stop: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


ROWS = EDGE_CASE_ROWS + [
    (20, numbered(0, 104)),
    (21, numbered(0, 79)),
    (22, numbered(0, 104, "v")),
    (23, numbered(0, 78, "v")),
    (24, "Two  WORDS"),
    (25, "two\twords\n"),
    (26, "words two"),
    (27, "É"),
    (28, "é"),
    (29, prose(4, 120)),
    (30, prose(10, 40)),
    (-31, prose(9, 40)),
    *(
        (40 + step, numbered(100 - 10 * step, 204 - 10 * step, "chain"))
        for step in range(10)
    ),
]


def test_groups_match_reference_on_edge_cases_thresholds_and_transitive_chains(spark):
    expected = reference_duplicate_groups(ROWS)
    components = {row[0]: row[2] for row in expected}
    assert [components[n] for n in (21, 23, 25, 26, 28, 29, 30, 49)] == [
        20,
        23,
        24,
        26,
        28,
        29,
        -31,
        40,
    ]
    assert to_multiset(near_duplicate_groups(corpus(spark, ROWS))) == expected


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = corpus(spark, ROWS)
    kept_ids = {row[0] for row in reference_duplicate_groups(ROWS) if row[-1]}
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert to_multiset(result_df, "doc_id", "text") == Counter(
        {row for row in ROWS if row[0] in kept_ids}
    )


def test_sparse_cluster_spanning_many_blocks_matches_reference(spark):
    rng, rows = random.Random(3), []
    for doc_id in range(240):
        words = (rows[-1][1] if doc_id % 4 == 3 else numbered(0, 90)).split()
        for _ in range(rng.choice([0, 1, 1, 2, 3, 4])):
            words[rng.randrange(90)] = f"changed{rng.random()}"
        rows.append((1_000 - doc_id, " ".join(words)))
    expected = reference_duplicate_groups(rows)
    assert 10 < len({row[2] for row in expected}) < 120
    assert (
        to_multiset(near_duplicate_groups(corpus(spark, rows), block_documents=30))
        == expected
    )


def test_finds_near_duplicates_in_templated_pages_with_linear_shuffle_growth(spark):
    shuffle_metrics = []
    for num_pages in (500, 2_000):
        rows = [
            (n, f"{numbered(0, 150)} {numbered(0, 40, f'page{n}x')}")
            for n in range(num_pages)
        ]
        copied_ids = range(0, num_pages, 25)
        rows += [
            (
                num_pages + n,
                rows[n][1].replace(" w70 ", " edited ").replace(f"{n}x9 ", " "),
            )
            for n in copied_ids
        ]
        with recorded(spark) as recording:
            groups_df = near_duplicate_groups(corpus(spark, rows), block_documents=128)
        assert to_multiset(
            groups_df.filter("NOT kept"), "doc_id", "component_id"
        ) == Counter((num_pages + n, n) for n in copied_ids)
        shuffle_metrics.append((recording.rows_shuffled, recording.bytes_shuffled))
    assert all(large <= 5 * small for small, large in zip(*shuffle_metrics))


def test_bands_shingles_and_texts_are_not_broadcast_despite_small_files(spark):
    rows = [
        (n, f"{numbered(0, 150)} {numbered(0, 40, f'page{n}x')}") for n in range(60)
    ]
    with recorded(spark) as recording:
        near_duplicate_groups(corpus(spark, rows), block_documents=16)
    assert recording.scans_of("shingle-sets")
    broadcast_nodes = [
        node
        for broadcast in recording.nodes("BroadcastExchange")
        for node in iter_descendants(broadcast, "Exchange")
    ]
    read_schemas = " ".join(
        node["metadata"].get("ReadSchema", "") for node in broadcast_nodes
    )
    assert re.findall(r"\b(bands|shingles|payload):", read_schemas) == []


def test_prefix_filter_has_no_false_negatives(spark):
    rng = random.Random(4)
    lengths = [rng.randrange(5, 60) for _ in range(300)]
    rows = [
        (
            n,
            f"{numbered(rng.randrange(6), 100)} {numbered(0, lengths[n], f'p{n % 230}x')}",
        )
        for n in range(300)
    ]
    texts_df = create_df(
        spark, [(n, text.encode()) for n, text in rows], "id long, payload binary"
    )
    members_df = create_df(
        spark, [(1, n, n) for n, _ in rows], "group long, id long, root long"
    )
    groups_by_member = defaultdict(set)
    for group, member in find_candidate_groups(members_df, texts_df, 5, 75).collect():
        groups_by_member[member].add(group)
    shingle_sets = [shingles(text) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if 4 * len(a & b) >= 3 * len(a | b)
    ]
    assert len(groups_by_member) < 250 and any(lengths[i] > 40 for i, _ in edges)
    assert all(groups_by_member[i] & groups_by_member[j] for i, j in edges)


def test_link_groups_preserves_connectivity_without_emitting_all_pairs(spark):
    def build_matcher(payloads: list[bytes]):
        values = np.array([int(payload) for payload in payloads])
        return lambda member, candidates: abs(values[candidates] - values[member]) <= 1

    values = {n: 0 if n >= 60 else 10 + n + n // 3 * 5 for n in range(660)}
    members_df = create_df(
        spark, [(1, n, 1) for n in values], "group long, id long, weight long"
    )
    payloads_df = create_df(
        spark,
        [(n, str(value).encode()) for n, value in values.items()],
        "id long, payload binary",
    )
    edges = [
        tuple(row)
        for row in link_groups(members_df, payloads_df, build_matcher, 40).collect()
    ]
    assert reference_components(edges) == {
        n: 60 if n >= 60 else n - n % 3 for n in values
    }
    assert len(edges) < 6 * len(values)


def test_joining_aggregate_back_on_hot_key_uses_skew_join(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, id, 0) AS group"
    )
    aqe_conf = {
        "skewJoin_skewedPartitionThresholdInBytes": "1k",
        "advisoryPartitionSizeInBytes": "1k",
    }
    aqe_conf = {f"spark_sql_adaptive_{name}": size for name, size in aqe_conf.items()}
    with settings(
        spark, spark_sql_autoBroadcastJoinThreshold="-1", **aqe_conf
    ), recorded(spark) as recording:
        stage(
            skewed_df.join(
                prepare_for_skew_join(skewed_df.groupBy("group").count(), "group"),
                "group",
            ),
            "joined",
        )
    assert recording.nodes("SortMergeJoin(skew=true)")


def test_connected_components_on_long_path_and_random_graph(spark):
    rng = random.Random(1)
    path = rng.sample(range(1_000, 1_300), 300)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(-50, 400), rng.randrange(-50, 400)) for _ in range(250)),
    ]
    expected = {
        node: root for node, root in reference_components(edges).items() if node != root
    }
    assert to_multiset(
        connected_components(create_df(spark, edges, "id long, root long"))
    ) == Counter(expected.items())


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize(
    ("common", "union"), [(0, 200), (100, 200), (3, 4), (300, 400)]
)
def test_minhash_estimate_corrects_for_random_collisions(bits, common, union):
    minhash = MinHash(bits=bits)
    rng = np.random.default_rng(0)
    estimates = []
    for _ in range(200):
        values = rng.integers(0, 1 << 63, union).astype(np.uint64)
        split = (union + common) // 2
        minima = np.stack(
            [minhash.minima(values[:split]), minhash.minima(values[split - common :])]
        )
        signatures = minhash.signatures(minima)
        estimates.append(minhash.similarity(signatures[0], signatures[1:])[0])
    assert signatures.nbytes == 2 * 256 * bits // 8
    assert np.mean(estimates) == pytest.approx(common / union, abs=0.015)
    assert min(estimates) >= minhash.least_estimate(common / union)


def test_sample_corpus_matches_reference(spark):
    expected = reference_duplicate_groups(read_sample_rows(dataset="sf0.01"))
    assert (
        to_multiset(queries.near_duplicates(spark, get_sample_dataset_path("sf0.01")))
        == expected
    )
