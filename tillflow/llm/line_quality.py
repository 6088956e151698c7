"""A quality classifier that labels each line as good or bad using a conditional random field (CRF).

A document's quality is the expected fraction of its length that falls in good lines.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import text_bytes
from tillflow.llm.crf import ChainModel, ChainBatch, fit_chain, fit_independent
from tillflow.llm.line_features import (
    BIN_EDGES,
    N_FEATURE_VALUES,
    LineFeatures,
    extract_line_features,
)
from tillflow.llm.training import (
    sample_labelled_documents,
    logistic_loss,
    minimize,
    sigmoid,
)
from tillflow.llm.workers import (
    binary_array,
    buffers,
    iter_chunks,
    map_batches,
    with_arrow_columns,
)
from tillflow.sources.scratch import scratch_scope

QUALITY_SCHEMA = "good_share double, score double, bad_lines array<int>"

_CHUNK_BYTES = 1 << 20
_CALIBRATION_PENALTY = 1e-2
_LOG_ODDS_SMOOTHING = 0.01


@dataclass(frozen=True)
class QualityModel:
    """A line-level CRF, with a linear calibration from the log odds of the good ratio to those of a good document."""

    lines: ChainModel
    slope: float
    intercept: float

    def scores(self, good_ratios: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * _log_odds(good_ratios) + self.intercept)


def fit_line_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6_000,
    max_bytes: int = 32 << 20,
    penalty: float = 1.0,
) -> QualityModel:
    """Train on a ``sample_labelled_documents`` sample capped at ``max_documents`` and ``max_bytes``.

    Labels are per document (1 means good), so line labels are inferred. Every line of a good document is labelled
    good. In a bad document, an independent per-line model selects the bad lines, always including the lowest-scoring
    one. The CRF is then fitted to these pseudo-labels. With no labels, every score is 0.5; with labels from a single
    class, every text is assigned that class.
    """
    with scratch_scope(docs.sparkSession):
        is_good, lines = _collect_training_features(
            sample_labelled_documents(docs, labels, max_documents, max_bytes)
        )
    chains = lines.chains
    weak_labels = np.repeat(is_good, np.diff(chains.offsets)).astype(float)
    base_model = fit_independent(chains, weak_labels, penalty)
    probs = base_model.marginals(chains)
    min_probs = np.repeat(
        np.minimum.reduceat(probs, chains.offsets[:-1]), np.diff(chains.offsets)
    )
    crf = fit_chain(
        chains,
        np.maximum(weak_labels, (probs >= 0.5) & (probs > min_probs)),
        base_model,
        penalty,
    )

    logits = _log_odds(_compute_good_ratios(lines, crf.marginals(chains)))

    def calibration_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = logistic_loss(params[0] * logits + params[1], is_good)
        return loss, np.array([residuals @ logits, residuals.sum()])

    return QualityModel(
        crf, *minimize(calibration_loss, np.zeros(2), _CALIBRATION_PENALTY).tolist()
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add quality prediction columns, computed from each document's full text alone.

    ``good_share`` is the length-weighted mean probability that a line is good, and ``bad_lines`` holds the zero-based
    indexes of lines more likely to be bad. ``score`` is the probability that the document is good, and ``predicted``
    is 1 when it is at least 0.5. Existing columns with these names are overwritten.

    A null or blank text is scored as one empty line, and duplicate rows get identical results. Long texts are not
    truncated; inference takes one step per line, or a few seconds for 100,000 lines.
    """

    def score_batch(texts: pa.Array) -> dict:
        if len(texts) == 0:
            return {"good_share": [], "score": [], "bad_lines": []}
        lines = _concat_line_features(
            [
                extract_line_features(chunk)
                for _, chunk in iter_chunks(texts, _CHUNK_BYTES)
            ]
        )
        marginals = model.lines.marginals(lines.chains)
        good_ratios = _compute_good_ratios(lines, marginals)
        bad_indexes = np.flatnonzero(marginals < 0.5)
        offsets = np.searchsorted(bad_indexes, lines.chains.offsets).astype(np.int32)
        bad_lines = pa.ListArray.from_arrays(
            offsets, lines.numbers[bad_indexes].astype(np.int32)
        )
        return {
            "good_share": good_ratios,
            "score": model.scores(good_ratios),
            "bad_lines": bad_lines,
        }

    scored = with_arrow_columns(docs, score_batch, QUALITY_SCHEMA, text_bytes())
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _collect_training_features(sample: DataFrame) -> tuple[np.ndarray, LineFeatures]:
    """Collect the sample's labels and line features. Extraction runs on the executors, so no text is collected."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start, chunk in iter_chunks(batch["text"], _CHUNK_BYTES):
                lines = extract_line_features(chunk)
                rows = batch.slice(start, len(chunk))
                values = lines.chains.values
                offsets = lines.chains.offsets
                yield {
                    "draw": rows["draw"],
                    "label": rows["label"],
                    "values": binary_array(
                        values.ravel(), offsets * len(BIN_EDGES)
                    ).cast(pa.binary()),
                    "lengths": binary_array(
                        lines.lengths.astype(np.int32), offsets
                    ).cast(pa.binary()),
                }

    texts = sample.select("draw", "label", text_bytes().alias("text"))
    features = map_batches(
        texts, extract_features, "draw long, label int, values binary, lengths binary"
    )
    table = features.toArrow().sort_by("draw")
    values, offsets = buffers(table["values"].combine_chunks())
    lengths = buffers(table["lengths"].combine_chunks())[0].view(np.int32)
    feature_matrix = np.asfortranarray(values.reshape(-1, len(BIN_EDGES)), np.intp)
    chains = ChainBatch(feature_matrix, offsets // len(BIN_EDGES), N_FEATURE_VALUES)
    return table["label"].to_numpy(), LineFeatures(
        chains, np.zeros_like(lengths), lengths
    )


def _concat_line_features(parts: list[LineFeatures]) -> LineFeatures:
    counts = np.concatenate([[0], *(np.diff(part.chains.offsets) for part in parts)])
    chains = ChainBatch(
        np.concatenate([part.chains.values for part in parts]),
        np.cumsum(counts),
        N_FEATURE_VALUES,
    )
    line_numbers, lengths = zip(*((part.numbers, part.lengths) for part in parts))
    return LineFeatures(chains, np.concatenate(line_numbers), np.concatenate(lengths))


def _compute_good_ratios(lines: LineFeatures, marginals: np.ndarray) -> np.ndarray:
    starts = lines.chains.offsets[:-1]
    return np.add.reduceat(marginals * lines.lengths, starts) / np.add.reduceat(
        lines.lengths, starts
    )


def _log_odds(ratios: np.ndarray) -> np.ndarray:
    return np.log((ratios + _LOG_ODDS_SMOOTHING) / (1 - ratios + _LOG_ODDS_SMOOTHING))
