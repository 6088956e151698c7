"""Tests for the toxicity and quality classifiers. The toxic terms and low-quality text are synthetic."""

import zlib
from itertools import product

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    to_multiset,
    labels,
    prose,
    read_sample_rows,
)
from tests.support import create_df, get_sample_dataset_path
from tillflow.llm import queries
from tillflow.llm.corpus import TABLE_SCHEMAS
from tillflow.llm.crf import ChainModel, ChainBatch, make_chain_loss
from tillflow.llm.line_quality import fit_line_quality, score_quality
from tillflow.llm.toxicity import fit_toxicity, score_toxicity
from tillflow.llm.training import (
    Holdout,
    sample_labelled_documents,
    minimize,
    with_duplicate_weights,
)

CLASSIFIERS = [(fit_toxicity, score_toxicity), (fit_line_quality, score_quality)]


def junk(seed: int, words: int) -> str:
    return prose(seed, words).replace(" ", "### ")


def test_detects_toxicity_anywhere_in_text(spark):
    rows = [
        (n, prose(n, 60) + " you grobnax! " * (n % 5 == 0) + prose(-n, 20))
        for n in range(100, 400)
    ]
    model = fit_toxicity(
        corpus(spark, rows), labels(spark, [(n, int(n % 5 == 0)) for n, _ in rows])
    )
    test_rows = EDGE_CASE_ROWS + [
        (20, prose(5, 30_000) + " You GROBNAX"),
        (21, "you grobnax"),
    ]
    scored_df = score_toxicity(corpus(spark, test_rows), model)
    assert scored_df.count() == len(test_rows) and scored_df.filter(
        "score BETWEEN 0 AND 1"
    ).count() == len(test_rows)
    assert sorted(
        row.doc_id for row in scored_df.filter("predicted = 1").collect()
    ) == [20, 21]


def test_learns_bad_lines_from_document_labels(spark):
    rows = [
        (n, prose(n, 50) + "\n" + (junk if n % 4 == 0 else prose)(-n, 150))
        for n in range(100, 300)
    ]
    model = fit_line_quality(
        corpus(spark, rows), labels(spark, [(n, int(n % 4 > 0)) for n, _ in rows])
    )
    test_rows = [
        (20, f"{prose(1, 50)}\n\n{junk(2, 150)}"),
        (21, prose(3, 200)),
        (22, f"{prose(4, 1_000)}\n{junk(5, 50)}"),
    ]
    by_id = {
        row.doc_id: row
        for row in score_quality(
            corpus(spark, test_rows + EDGE_CASE_ROWS), model
        ).collect()
    }
    assert [by_id[n].predicted for n in (20, 21, 22, 5)] == [0, 1, 1, 1]
    assert [by_id[n].bad_lines for n in (20, 21, 22)] == [
        [3, 4, 5, 6, 7, 8],
        [],
        [40, 41],
    ]
    bad_share = len(junk(2, 150).encode()) / len(test_rows[0][1].encode())
    assert by_id[20].good_share == pytest.approx(1 - bad_share, abs=0.03)
    assert (
        all(0 <= row.score <= 1 for row in by_id.values())
        and by_id[1].score == by_id[2].score == by_id[3].score
    )


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
@pytest.mark.parametrize("label", [None, 0, 1])
def test_trains_on_edge_cases_with_single_class_or_no_labels(spark, fit, score, label):
    docs = corpus(spark, EDGE_CASE_ROWS)
    scored_df = score(
        docs,
        fit(
            docs,
            labels(
                spark, [(doc_id, label) for doc_id, _ in EDGE_CASE_ROWS] + [(404, 1)]
            ),
        ),
    )
    assert to_multiset(scored_df, "predicted") == {
        (int(label != 0),): len(EDGE_CASE_ROWS)
    }
    assert label is not None or to_multiset(scored_df, "score") == {
        (0.5,): len(EDGE_CASE_ROWS)
    }


def test_sampling_is_bounded_deterministic_and_complete_within_limits(spark):
    rows = [(n, prose(n if n < 50 else 0, 30)) for n in range(100)]
    labels_df = labels(
        spark, [(n, 1) for n in range(100)] + [(1, 0), (2, 1), (3, 7), (None, 1)]
    )
    assert (
        sample_labelled_documents(
            corpus(spark, rows + rows), labels_df, 1_000, 10**6
        ).count()
        == 99
    )
    row_limited = to_multiset(
        sample_labelled_documents(corpus(spark, rows), labels_df, 20, 10**6)
    )
    assert 0 < row_limited.total() <= 20 and row_limited == to_multiset(
        sample_labelled_documents(corpus(spark, rows[::-1], 1), labels_df, 20, 10**6)
    )
    byte_limited = sample_labelled_documents(
        corpus(spark, rows), labels_df, 99, 900
    ).collect()
    assert 0 < sum(len(row.text.encode()) for row in byte_limited) <= 900


def test_downweights_only_near_duplicates_with_same_label(spark):
    template, original = prose(1, 150), prose(2, 400)
    rows = [(n, f"{template} {prose(n, 150)}") for n in range(100, 200)]
    rows += [(n, f"{original} edit{n % 10}") for n in range(200, 241)] + [(1, None)]
    sample_df = sample_labelled_documents(
        corpus(spark, rows),
        labels(spark, [(n, int(n != 240)) for n, _ in rows]),
        1_000,
        10**7,
    )
    assert to_multiset(with_duplicate_weights(sample_df), "label", "weight") == {
        (1, 1.0): 101,
        (1, 1 / 40): 40,
        (0, 1.0): 1,
    }


def test_keeps_all_significant_ngrams_as_features(spark):
    toxic_text = prose(1, 1_500)
    rows = [(n, f"{prose(n, 1_500)} {toxic_text * (n % 2)}") for n in range(100, 160)]
    model = fit_toxicity(
        corpus(spark, rows),
        labels(spark, [(n, n % 2) for n, _ in rows]),
        penalties=[10],
    )
    assert len(model.grams) > 10_000


def test_excludes_held_out_labels_from_training(spark):
    labels_df = create_df(
        spark, [(n, 1, 0) for n in range(-20, 50)], TABLE_SCHEMAS["labels"]
    )
    training_ids = {
        row.doc_id
        for row in Holdout(5, 0).training_labels(labels_df, "toxic").collect()
    }
    assert training_ids == {
        n for n in range(-20, 50) if zlib.crc32(str(n).encode()) % 5
    }


def test_crf_marginals_and_likelihood_match_brute_force():
    rng = np.random.default_rng(0)
    chains = ChainBatch(rng.integers(0, 3, (8, 2)) + [0, 3], np.array([0, 1, 5, 8]), 6)
    params = rng.normal(size=19)
    states = rng.integers(0, 2, 8).astype(float)
    weights = params[:-1].reshape(3, 6)
    edges = [i for i in range(1, 8) if i not in chains.offsets]

    def compute_potential(labelling) -> float:
        current_scores, prev_scores, next_scores = (
            bin_weights[chains.values].sum(axis=1) for bin_weights in weights
        )
        context_score = sum(
            labelling[i] * prev_scores[i - 1] + labelling[i - 1] * next_scores[i]
            for i in edges
        )
        return np.exp(
            current_scores @ labelling
            + context_score
            + params[-1] * sum(labelling[i] == labelling[i - 1] for i in edges)
        )

    labellings = np.array(list(product((0, 1), repeat=8)))
    potentials = np.array([compute_potential(labelling) for labelling in labellings])
    assert ChainModel(weights, params[-1]).marginals(chains) == pytest.approx(
        potentials @ labellings / potentials.sum()
    )
    loss_fn = make_chain_loss(chains, states)
    loss, gradient = loss_fn(params)
    assert loss == pytest.approx(-np.log(compute_potential(states) / potentials.sum()))
    assert gradient == pytest.approx(
        [(loss_fn(params + step)[0] - loss) / 1e-6 for step in np.eye(19) * 1e-6],
        abs=1e-4,
    )


def test_optimizer_converges_to_known_minimum():
    scales = np.array([1.0, 30.0, 900.0])
    target = np.array([3.0, -2.0, 1.0])
    solution = minimize(
        lambda x: (0.5 * scales @ (x - target) ** 2, scales * (x - target)),
        np.zeros(3),
        1.0,
    )
    assert solution == pytest.approx(scales * target / (scales + 1), abs=1e-2)


@pytest.mark.parametrize(
    ("query", "column", "folds", "remainder", "least_recall"),
    [(queries.toxicity_scores, 2, 5, 0, 0.9), (queries.quality_scores, 1, 3, 1, 0.98)],
)
def test_held_out_recall_on_sample_corpus(
    spark, query, column, folds, remainder, least_recall
):
    true_labels = {row[0]: row[column] for row in read_sample_rows("labels", "sf0.1")}
    scored_rows = query(spark, get_sample_dataset_path("sf0.1")).collect()
    assert len(scored_rows) == len(read_sample_rows(dataset="sf0.1"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == remainder)
        for row in scored_rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= least_recall * len(predictions) > 0
