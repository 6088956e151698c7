"""Check classifier features, training and scores against plain Python references. The toxic terms are synthetic."""

import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_ROWS, prose, read_sample_rows, write_corpus
from tillflow.llm import queries
from tillflow.llm.line_features import BIN_EDGES
from tillflow.llm.line_quality import QualityModel, fit_line_quality
from tillflow.llm.toxicity import fit_toxicity

CHAR_CLASS_PATTERNS = {
    "symbols": rb"[#$%&*+/<=>@\[\\\]^_`{|}~]",
    "punctuation": rb"""[!"'(),\-.:;?]""",
    "digits": rb"[0-9]",
    "capitals": rb"[A-Z]",
}


def extract_char_ngrams(text: str | None) -> set[str]:
    normalized = re.sub(
        r"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]", " ", f" {text or ''} "
    ).lower()
    return {
        normalized[start : start + size]
        for size in range(3, 9)
        for start in range(len(normalized) - size + 1)
    }


def fit_reference_toxicity(examples: list[tuple[str, int]], penalty: float):
    """Fit logistic regression on n-gram features with dense Newton's method and return the scoring function."""
    doc_ngrams = [extract_char_ngrams(text) for text, _ in examples]
    labels = np.array([label for _, label in examples])
    counts = [
        Counter(
            ngram
            for ngrams, label in zip(doc_ngrams, labels)
            if label == n
            for ngram in ngrams
        )
        for n in (0, 1)
    ]
    totals = [class_counts.total() for class_counts in counts]
    log_ratios = {}
    penalties = []
    for ngram, doc_freq in (counts[0] + counts[1]).items():
        class_stats = [
            (class_counts[ngram], total) for class_counts, total in zip(counts, totals)
        ]
        g_statistic = 2 * sum(
            count * math.log(count * sum(totals) / doc_freq / total)
            for count, total in class_stats
            if count
        )
        if g_statistic >= 10:
            clean_rate, toxic_rate = (
                (count + 1) / (total + 1) for count, total in class_stats
            )
            log_ratios[ngram] = math.log(toxic_rate / clean_rate)
            penalties.append(penalty * math.exp(max(24 - g_statistic, 0) / 2))

    def featurize(ngrams: set[str]) -> list[float]:
        return [
            log_ratio * (ngram in ngrams) for ngram, log_ratio in log_ratios.items()
        ] + [1.0]

    matrix = np.array([featurize(ngrams) for ngrams in doc_ngrams])
    ridge = np.diag([*penalties, 0.01])
    sample_weights, weights = len(labels) / 2 / np.bincount(labels)[labels], np.zeros(
        len(log_ratios) + 1
    )
    for _ in range(30):
        probs = 1 / (1 + np.exp(-matrix @ weights))
        hessian = (matrix.T * sample_weights * probs * (1 - probs)) @ matrix + ridge
        weights -= np.linalg.solve(
            hessian, matrix.T @ (sample_weights * (probs - labels)) + ridge @ weights
        )
    return lambda text: 1 / (
        1 + math.exp(-weights @ featurize(extract_char_ngrams(text)))
    )


def reference_line_features(text: str | None) -> tuple[list[list[int]], list[int]]:
    """Return the bin indices of each line's twelve features, and the line lengths in bytes."""
    lines = [
        (line, re.findall(rb"[^\x00-\x20]+", line))
        for line in (text or "").encode().split(b"\n")
    ]
    lines, line_counts, bin_indices = (
        [(line, words) for line, words in lines if words] or [(b" ", [])],
        Counter(),
        [],
    )
    document_words = sum(len(words) for _, words in lines)
    bin_offsets = [0, *accumulate(len(edges) + 1 for edges in BIN_EDGES.values())]
    for line, words in lines:
        num_bytes, word_divisor, line_key = (
            sum(map(len, words)),
            len(words) or 1,
            tuple(sorted(words)),
        )
        features = {
            "words": len(words),
            "word_length": num_bytes / word_divisor,
            "short_words": sum(len(word) <= 3 for word in words) / word_divisor,
            "words_after_themselves": sum(
                word == next_word for word, next_word in pairwise(words)
            )
            / word_divisor,
            "repeated_words": (len(words) - len(set(words))) / word_divisor,
            "ends_sentence": bool(words) and words[-1][-1] in b".!?\"'",
            "earlier_copies": line_counts[line_key],
            "document_words": document_words,
        } | {
            name: len(re.findall(pattern, line)) / (num_bytes or 1)
            for name, pattern in CHAR_CLASS_PATTERNS.items()
        }
        line_counts[line_key] += 1
        bin_indices.append(
            [
                offset + bisect_right(BIN_EDGES[name], features[name])
                for offset, name in zip(bin_offsets, BIN_EDGES)
            ]
        )
    return bin_indices, [len(line) for line, _ in lines]


def reference_quality_score(
    text: str | None, model: QualityModel
) -> tuple[float, float]:
    """Compute ``good_share`` and ``score`` with the standard forward-backward algorithm in probability space."""
    (bin_indices, lengths), (current_weights, prev_weights, next_weights) = (
        reference_line_features(text),
        model.lines.weights,
    )
    contexts = zip([[], *bin_indices], bin_indices, [*bin_indices[1:], []])
    emissions = [
        np.exp(
            [
                0,
                sum(prev_weights[left])
                + sum(current_weights[line])
                + sum(next_weights[right]),
            ]
        )
        for left, line, right in contexts
    ]
    transitions = np.exp(model.lines.stickiness * np.eye(2))

    def propagate(message: np.ndarray, emission: np.ndarray) -> np.ndarray:
        return transitions @ (message * emission) / (message @ emission)

    forward, backward = (
        list(accumulate(sequence[:-1], propagate, initial=np.ones(2)))
        for sequence in (emissions, emissions[::-1])
    )
    beliefs = np.array(forward) * emissions * backward[::-1]
    good_share = np.average(beliefs[:, 1] / beliefs.sum(axis=1), weights=lengths)
    return good_share, 1 / (
        1
        + math.exp(
            -model.slope * math.log((good_share + 0.01) / (1.01 - good_share))
            - model.intercept
        )
    )


def test_toxicity_scores_match_reference(spark, tmp_path, monkeypatch):
    toxic_terms = ["you GROBNAX", "Flür-bish!", "zzorp", "", "zzorp grobnax"]
    labelled = [
        (n, f"{prose(n, 25)} {toxic_terms[n % 5] * (n % 3 == 0)}", int(n % 3 == 0))
        for n in range(100, 400)
    ]
    rows = [row[:2] for row in labelled] + EDGE_CASE_ROWS
    documents = [(*row, None, None, None) for row in rows]
    corpus_dir = write_corpus(
        tmp_path,
        documents=documents,
        labels=[(n, 1, toxic) for n, _, toxic in labelled],
    )
    monkeypatch.setattr(
        queries, "fit_toxicity", lambda *args: fit_toxicity(*args, penalties=[50])
    )
    scored_rows = queries.toxicity_scores(spark, corpus_dir).collect()

    held_out_ids = {row.doc_id for row in scored_rows if row.held_out}
    score_fn = fit_reference_toxicity(
        [(text, toxic) for n, text, toxic in labelled if n not in held_out_ids],
        penalty=50,
    )
    assert [row.doc_id for row in scored_rows] == [doc_id for doc_id, _ in rows]
    assert [row.score for row in scored_rows] == pytest.approx(
        [score_fn(text) for _, text in rows], abs=2e-3
    )


def test_quality_scores_match_reference(spark, tmp_path, monkeypatch):
    def fit_and_capture(*args) -> QualityModel:
        models.append(fit_line_quality(*args))
        return models[-1]

    rows, models = (
        read_sample_rows() + EDGE_CASE_ROWS + [(-1, "A line.\n#\n" * 10_000)],
        [],
    )
    documents = [(*row, None, None, None) for row in rows]
    monkeypatch.setattr(queries, "fit_line_quality", fit_and_capture)
    scored_df = queries.quality_scores(
        spark,
        write_corpus(tmp_path, documents=documents, labels=read_sample_rows("labels")),
    )
    actual = np.array(scored_df.select("good_share", "score").collect())
    assert actual == pytest.approx(
        np.array([reference_quality_score(text, *models) for _, text in rows]), abs=1e-9
    )
