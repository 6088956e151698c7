"""Shared classifier training utilities: bounded sampling of labelled texts, a holdout split and an optimizer."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.corpus import stage, text, text_bytes
from tillflow.llm.minhash import hash_shingles
from tillflow.llm.workers import with_arrow_columns

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_SHINGLE_WORDS = 5
_SKETCH_SHINGLES = 64
_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-12


@dataclass(frozen=True)
class Holdout:
    """Holds out documents where the CRC-32 of the id, cast to string, modulo ``folds`` equals ``remainder``."""

    folds: int
    remainder: int

    def is_held_out(self) -> Column:
        """Return the holdout predicate. It is false for null ids, which cannot be joined to a label."""
        return (
            F.crc32(F.col("doc_id").cast("string").cast("binary")) % self.folds
        ).eqNullSafe(self.remainder)

    def training_labels(self, labels: DataFrame, label_col: str) -> DataFrame:
        return labels.filter(~self.is_held_out()).select(
            "doc_id", F.col(label_col).alias("label")
        )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_documents`` labelled texts, at most ``max_bytes`` in total, as ``draw``, ``label``, ``text``.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Other labels, null ids and documents with conflicting labels
    are ignored. Sampling is deterministic because it orders by a hash, stored in ``draw``. Texts are never truncated,
    and duplicate rows count as one document. Only the ids of the full corpus are shuffled.
    """
    valid_df = labels.filter(F.col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    agg_df = valid_df.groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label"), F.max("label").alias("highest")
    )
    ids_df = (
        agg_df.filter("label = highest")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    texts_df = docs.select("doc_id", text().alias("text")).join(
        F.broadcast(ids_df.select("doc_id", "label")), "doc_id"
    )

    keyed_df = texts_df.select(
        F.xxhash64("doc_id", "text").alias("draw"), "label", "text"
    )
    sample_df = stage(keyed_df.distinct(), "training-sample")

    sizes_df = sample_df.select("draw", F.octet_length("text")).filter(
        F.octet_length("text") <= max_bytes
    )
    candidates = sizes_df.orderBy("draw").limit(max_documents).collect()
    cumulative_bytes = accumulate(size for _, size in candidates)
    sampled_keys = [
        key
        for (key, _), total in zip(candidates, cumulative_bytes)
        if total <= max_bytes
    ]
    is_sampled = F.col("draw") <= sampled_keys[-1] if sampled_keys else F.lit(False)
    return sample_df.filter(is_sampled & (F.octet_length("text") <= max_bytes))


def with_duplicate_weights(sample_df: DataFrame) -> DataFrame:
    """Add a ``weight`` to the output of ``sample_labelled_documents`` to downweight exact and near duplicates.

    The weight is 1 / n if 75% of a text's word shingles each occur in n texts with the same label, estimated from a
    bottom-k sketch of the shingle hashes. Texts that only share a passage, or have no words, keep a weight of 1.
    """

    def sketch_texts(texts: pa.Array) -> dict:
        shingle_sets = (
            hash_shingles(content.as_py(), _SHINGLE_WORDS) for content in texts
        )
        return {
            "sketch": [
                shingles[:_SKETCH_SHINGLES].view(np.int64).copy()
                for shingles in shingle_sets
            ]
        }

    sketches_df = with_arrow_columns(
        sample_df, sketch_texts, "sketch array<long>", text_bytes()
    )
    shingles_df = sketches_df.select(
        "draw", "label", F.explode("sketch").alias("shingle")
    )
    counts_df = shingles_df.withColumn(
        "texts", F.count("*").over(Window.partitionBy("label", "shingle"))
    )
    weight = 1 / F.expr("percentile_disc(0.25) WITHIN GROUP (ORDER BY texts)")
    weights_df = stage(
        counts_df.groupBy("draw").agg(weight.alias("weight")), "copy-weights"
    )
    return sample_df.join(F.broadcast(weights_df), "draw", "left").fillna(
        1.0, ["weight"]
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def logistic_loss(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood of the labels and its gradient with respect to the log odds."""
    return (
        float(np.sum(np.logaddexp(0, log_odds) - labels * log_odds)),
        sigmoid(log_odds) - labels,
    )


def minimize(
    loss: Objective, x0: np.ndarray, penalty: np.ndarray | float, iterations: int = 100
) -> np.ndarray:
    """Return the weights that minimize a convex ``loss`` plus the L2 term ``penalty / 2 * w**2``, using L-BFGS."""

    def regularized_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss(weights)
        return (
            value + 0.5 * float(np.sum(penalty * weights**2)),
            gradient + penalty * weights,
        )

    weights, history = x0, deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = regularized_loss(weights)
    for _ in range(iterations):
        direction = -_lbfgs_direction(gradient, history)
        slope, step = float(gradient @ direction), 1.0
        if slope > -1e-7 * max(value, 1.0):
            break
        while (trial := regularized_loss(weights + step * direction))[
            0
        ] > value + _SUFFICIENT_DECREASE * step * slope:
            step /= 2
            if step < _MIN_STEP_SIZE:
                return weights
        history.append((step * direction, trial[1] - gradient))
        weights, (value, gradient) = weights + step * direction, trial
    return weights


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(float(np.linalg.norm(gradient)), 1.0)
    direction, alphas = gradient.copy(), []
    for weight_delta, grad_delta in reversed(history):
        alphas.append(weight_delta @ direction / (weight_delta @ grad_delta))
        direction -= alphas[-1] * grad_delta
    weight_delta, grad_delta = history[-1]
    direction *= weight_delta @ grad_delta / (grad_delta @ grad_delta)
    for (weight_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - grad_delta @ direction / (weight_delta @ grad_delta)
        ) * weight_delta
    return direction
