"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The model follows Wang and Manning, "Baselines and Bigrams" (2012). A few words can make a long text toxic, and
noise from its other n-grams would mask that signal, so only n-grams with a significant ratio are used as features.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import text_bytes
from tillflow.llm.ratio_regression import Examples, fit_weights, g_statistic
from tillflow.llm.training import (
    sample_labelled_documents,
    sigmoid,
    with_duplicate_weights,
)
from tillflow.llm.workers import (
    iter_chunks,
    map_batches,
    run_bounds,
    runs,
    with_arrow_columns,
)
from tillflow.sources.scratch import scratch_scope

NGRAM_SIZES = range(3, 9)

_BUCKET_BITS = 22
_NUM_BLOCKS = 64
_COUNTING_TASKS = 8
_CHARS_PER_CHUNK = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BUCKET_SHIFT = np.uint64(64 - _BUCKET_BITS)
_CHUNK_BYTES = 1 << 20
# The high bits of a hash identify the n-gram, which leaves these low bits for the text index.
_TEXT_INDEX_MASK = np.uint64((1 << 24) - 1)

# Map non-alphanumeric ASCII characters to spaces so that they act as word boundaries.
_ASCII_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the selected n-grams, and the weight each adds to the log odds when present."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        bucket_mask = _build_bucket_mask(self.grams >> _BUCKET_SHIFT)
        log_odds = np.full(len(texts), self.bias)
        for start, chunk in iter_chunks(texts, _CHUNK_BYTES):
            text_indices, ngrams = _find_distinct_ngrams(chunk, bucket_mask)
            positions = np.searchsorted(self.grams[:-1], ngrams)
            weight_sums = np.bincount(
                text_indices,
                self.weights[positions] * (self.grams[positions] == ngrams),
            )
            log_odds[start : start + len(weight_sums)] += weight_sums
        return sigmoid(log_odds)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 96 << 20,
    significance: float = 10.0,
    penalties: Sequence[float] = (100.0, 10.0, 1.0),
) -> ToxicityModel:
    """Fit a model on a labelled sample capped at ``max_documents`` and ``max_bytes``. Label 1 means toxic.

    The executors compute the per-class document frequency of each hashed n-gram. N-grams with a G statistic of at
    least ``significance`` become features, and only their occurrences are passed to the optimizer. With millions of
    n-grams, many pass by chance, so a weight's penalty rises steeply the further its statistic falls below the level
    that rules out chance. The base penalty is selected from ``penalties`` by cross-validation on the sample.
    With no labels, every score is 0.5. With labels from only one class, every text is assigned that class.
    """
    with scratch_scope(docs.sparkSession):
        sample_df = with_duplicate_weights(
            sample_labelled_documents(docs, labels, max_documents, max_bytes)
        )
        ngrams, examples = _build_training_examples(
            sample_df.withColumn("text", text_bytes()), significance
        )
    weights, bias = fit_weights(examples, significance, penalties)
    return ToxicityModel(ngrams[weights != 0], weights[weights != 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text as a whole is toxic, and ``predicted``, 1 if ``score`` >= 0.5.

    The probability assumes balanced classes. Existing columns with these names are overwritten. The score depends
    only on the text, so duplicate rows get equal scores. A null or empty text scores the same as one with no
    feature n-grams. Very long texts are processed in chunks and are never truncated.
    """

    def toxicity_scores(texts: pa.Array) -> dict:
        return {"score": model.scores(texts)}

    scored_df = with_arrow_columns(docs, toxicity_scores, "score double", text_bytes())
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _normalize_to_code_points(content: bytes) -> np.ndarray:
    normalized = f" {content.translate(_ASCII_TRANSLATION_TABLE).decode(errors='replace').lower()} "
    return np.frombuffer(normalized.encode("utf-32-le"), np.uint32)


def _hash_ngrams(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield n-gram hashes in chunks, with the indices of the texts in which each n-gram starts and ends."""
    for offset, chunk in iter_chunks(texts, _CHARS_PER_CHUNK):
        parts = [_normalize_to_code_points(content) for content in chunk.to_pylist()]
        code_points = np.concatenate(parts)
        text_indices = np.repeat(
            np.arange(offset, offset + len(parts), dtype=np.int32),
            [len(part) for part in parts],
        )
        for start in range(0, len(code_points), _CHARS_PER_CHUNK):
            window = slice(start, start + _CHARS_PER_CHUNK + NGRAM_SIZES[-1] - 1)
            window_points = code_points[window].astype(np.uint64)
            window_text_indices = text_indices[window]
            hashes = (window_points + np.uint64(1)) * _HASH_MULTIPLIER
            for size in range(2, min(NGRAM_SIZES[-1], len(window_points)) + 1):
                hashes = (hashes[:-1] ^ window_points[size - 1 :]) * _HASH_MULTIPLIER
                if size in NGRAM_SIZES:
                    yield hashes, window_text_indices[
                        : len(hashes)
                    ], window_text_indices[size - 1 :]


def _build_bucket_mask(buckets: np.ndarray) -> np.ndarray:
    mask = np.zeros(1 << _BUCKET_BITS, bool)
    mask[buckets] = True
    return mask


def _find_distinct_ngrams(
    texts: pa.Array, bucket_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram hash) pairs for the buckets set in ``bucket_mask``, sorted by hash."""
    pair_chunks = [np.empty(0, np.uint64)]
    for hashes, start_text_indices, end_text_indices in _hash_ngrams(texts):
        hits = np.flatnonzero(
            bucket_mask.take((hashes >> _BUCKET_SHIFT).view(np.int64))
        )
        hits = hits[start_text_indices[hits] == end_text_indices[hits]]
        pair_chunks.append(
            hashes[hits] & ~_TEXT_INDEX_MASK
            | start_text_indices[hits].astype(np.uint64)
        )
    pairs = np.sort(np.concatenate(pair_chunks))
    pairs = pairs[run_bounds(pairs)[:-1]]
    return (pairs & _TEXT_INDEX_MASK).astype(np.int32), pairs & ~_TEXT_INDEX_MASK


def _build_training_examples(
    sample_df: DataFrame, significance: float
) -> tuple[np.ndarray, Examples]:
    """Return the sorted n-gram hashes in significant buckets, and the featurized sample ordered by ``draw``."""
    buckets, totals = _select_significant_buckets(sample_df, significance)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        bucket_mask = _build_bucket_mask(buckets)
        for batch in batches:
            for start, texts in iter_chunks(batch["text"], _CHUNK_BYTES):
                text_indices, ngrams = _find_distinct_ngrams(texts, bucket_mask)
                text_order = np.argsort(text_indices)
                offsets = np.searchsorted(
                    text_indices[text_order], np.arange(len(texts) + 1)
                ).astype(np.int32)
                columns = {
                    name: batch[name].slice(start, len(texts))
                    for name in ("draw", "label", "weight")
                }
                yield columns | {
                    "grams": pa.ListArray.from_arrays(
                        offsets, ngrams[text_order].view(np.int64)
                    )
                }

    table = map_batches(
        sample_df,
        extract_features,
        "draw long, label int, weight double, grams array<long>",
    ).toArrow()
    ngrams = np.sort(
        pc.unique(pc.list_flatten(table["grams"])).to_numpy().view(np.uint64)
    )
    sample_keys, labels, weights = (
        column.to_numpy()
        for column in table.drop_columns("grams").sort_by("draw").columns
    )
    blocks = []
    for batch in table.to_batches():
        text_indices = np.searchsorted(sample_keys, batch["draw"])[
            batch["grams"].value_parent_indices()
        ]
        feature_indices = np.searchsorted(
            ngrams, batch["grams"].flatten().to_numpy().view(np.uint64)
        )
        blocks.append((text_indices, feature_indices))
    return ngrams, Examples(labels, weights, totals, blocks, len(ngrams))


def _select_significant_buckets(
    sample_df: DataFrame, significance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets whose counts differ significantly between classes, and each class's total count.

    The 22-bit bucket space bounds the amount of data collected to the driver.
    """

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros((2, 1 << _BUCKET_BITS), np.float32)
        for batch in batches:
            for index, (label, weight) in enumerate(
                zip(batch["label"].to_pylist(), batch["weight"].to_pylist())
            ):
                hashes = [
                    chunk for chunk, _, _ in _hash_ngrams(batch["text"].slice(index, 1))
                ]
                if hashes:
                    # NumPy increments a repeated index only once, so this counts documents rather than occurrences.
                    counts[label][
                        (np.concatenate(hashes) >> _BUCKET_SHIFT).view(np.int64)
                    ] += weight
        blocks = [block.tobytes() for block in np.split(counts, _NUM_BLOCKS, axis=1)]
        yield {
            "block": range(_NUM_BLOCKS),
            "counts": blocks,
            "totals": [counts.sum(axis=1, dtype=float)] * _NUM_BLOCKS,
        }

    def filter_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in runs(batches, "block"):
            bounds = run_bounds(batch["block"].to_numpy())
            for group in (
                batch.slice(start, end - start).to_pydict()
                for start, end in zip(bounds, bounds[1:])
            ):
                counts = sum(
                    np.frombuffer(blob, np.float32).reshape(2, -1).astype(float)
                    for blob in group["counts"]
                )
                totals = np.sum(group["totals"], axis=0)
                significant_indices = np.flatnonzero(
                    g_statistic(counts, totals) >= significance
                )
                yield {
                    "buckets": [
                        group["block"][0] * counts.shape[1] + significant_indices
                    ],
                    "totals": [totals],
                }

    coalesced_df = sample_df.coalesce(_COUNTING_TASKS)
    partial_counts_df = map_batches(
        coalesced_df, count_buckets, "block int, counts binary, totals array<double>"
    )
    partitioned_df = partial_counts_df.repartition("block").sortWithinPartitions(
        "block"
    )
    result = map_batches(
        partitioned_df, filter_buckets, "buckets array<long>, totals array<double>"
    ).toArrow()
    return pc.list_flatten(result["buckets"]).to_numpy(), np.array(
        result["totals"][0].as_py() if result else (0, 0)
    )
