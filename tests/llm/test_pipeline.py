"""Tests for each pipeline stage and for all queries on empty and edge-case corpora. The credential is fake."""

import inspect
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, corpus, to_multiset, prose, write_corpus
from tests.plans import recorded
from tests.support import create_df, get_sample_dataset_path, settings
from tillflow.llm import queries
from tillflow.llm.corpus import TABLE_SCHEMAS

QUERIES = [
    query for query in vars(queries).values() if inspect.getmodule(query) is queries
]
CLEAN_DOCS = [(n, prose(n, 120)) for n in range(100, 180)]
LOW_QUALITY_DOCS = [(n, prose(n, 120).replace(" ", "&&& ")) for n in range(200, 230)]
INJECTED_DOCS = [
    (300, CLEAN_DOCS[0][1]),
    (301, CLEAN_DOCS[1][1].replace(" ", " extra ", 1)),
    (302, f"{prose(302, 100)}\n{prose(1, 25)}"),
    (303, f"{prose(303, 110)} password=madeup12345 {prose(304, 10)}"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, "xx", None, len(text))
            for doc_id, text in CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS
        ],
        labels=[
            (doc_id, int(doc_id < 200), 0)
            for doc_id, _ in CLEAN_DOCS + LOW_QUALITY_DOCS
        ],
        benchmark=[(1, prose(1, 25))],
    )


def test_each_stage_changes_only_targeted_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    changed_ids = []
    for _, apply in corpus_pipeline.STAGES[:-1]:
        before, docs_df = set(to_multiset(docs_df)), apply(spark, docs_df, folder)
        assert docs_df.dtypes == create_df(spark, [], TABLE_SCHEMAS["documents"]).dtypes
        after = list(to_multiset(docs_df).elements())
        changed_ids.append({row[0] for row in before.symmetric_difference(after)})
        docs_df = create_df(spark, after, TABLE_SCHEMAS["documents"])
    assert changed_ids == [
        {doc_id for doc_id, _ in LOW_QUALITY_DOCS},
        {300, 301},
        {302},
        {303},
    ]
    [redacted] = docs_df.filter("doc_id = 303").collect()
    assert redacted.text == INJECTED_DOCS[3][1].replace("madeup12345", "<redacted>")
    assert redacted.n_chars == len(redacted.text)

    packed_df = corpus_pipeline.run(spark, folder)
    assert to_multiset(packed_df) == to_multiset(
        corpus_pipeline.pack(spark, docs_df, folder)
    )
    assert {row.doc_id for row in packed_df.collect()} == {
        303,
        *(doc_id for doc_id, _ in CLEAN_DOCS),
    }


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_column_name_collisions(
    spark, tmp_path, name, apply
):
    docs_df = corpus(spark, EDGE_CASE_ROWS)
    result_df = apply(spark, docs_df, write_corpus(tmp_path))
    if name == "packing":
        assert to_multiset(result_df.filter("start = 0"), "doc_id") == to_multiset(
            docs_df, "doc_id"
        )
    elif name == "near_duplicates":
        assert to_multiset(result_df) == Counter(
            set(to_multiset(docs_df.filter("doc_id IS DISTINCT FROM 8")))
        )
    else:
        assert result_df.dtypes == docs_df.dtypes and to_multiset(
            result_df
        ) == to_multiset(docs_df)


def test_contamination_and_quality_filters_handle_edge_cases(spark, tmp_path):
    labels = [
        (doc_id, int(doc_id < 200), 0) for doc_id, _ in CLEAN_DOCS + LOW_QUALITY_DOCS
    ] + [(None, 0, 0), (1, 0, 0), (5, None, None)]
    corpus_dir = write_corpus(
        tmp_path,
        labels=labels,
        benchmark=[(None, prose(7, 25)), (1, None), (2, prose(4, 25))],
    )
    docs_df = corpus(
        spark,
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + EDGE_CASE_ROWS
        + [(None, LOW_QUALITY_DOCS[0][1])] * 2,
    )

    def count_dropped_ids(apply) -> Counter:
        return Counter(
            row[0]
            for row in (
                to_multiset(docs_df) - to_multiset(apply(spark, docs_df, corpus_dir))
            ).elements()
        )

    assert count_dropped_ids(corpus_pipeline.drop_contaminated) == {None: 1, 7: 2, 8: 1}
    dropped = count_dropped_ids(corpus_pipeline.keep_good_quality)
    assert (
        dropped[None] == 3
        and {1, 2, 3, *dict(LOW_QUALITY_DOCS)} <= set(dropped)
        and {5, 7, 8, *dict(CLEAN_DOCS)}.isdisjoint(dropped)
    )


@pytest.mark.parametrize(
    "apply", [corpus_pipeline.keep_one_per_group, corpus_pipeline.redact]
)
def test_stage_applies_results_without_shuffling_documents(spark, folder, apply):
    with settings(spark, spark_sql_autoBroadcastJoinThreshold="-1"):
        result_df = apply(
            spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
        )
        with recorded(spark) as recording:
            result_df.collect()
    assert recording.scans_of("documents") == 1 and recording.nodes("Exchange") == []


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.secret_spans, queries.shard_slots]
)
def test_native_operators_use_no_python_udfs(spark, query):
    with recorded(spark) as recording:
        query(spark, get_sample_dataset_path("sf0.001")).collect()
    assert recording.scans_of("documents") and recording.unwanted_steps() == []
