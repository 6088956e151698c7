"""Word shingling, b-bit MinHash signatures, and the estimated and exact Jaccard tests for near-duplicate detection.

The estimator follows Li and Koenig, "b-Bit Minwise Hashing" (2010), for sets that are small relative to their universe.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

from tillflow.llm.workers import spans_to_indexes

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's ``width``-word shingles. A shorter text is one shingle.

    The text is ASCII-lowercased and split on ASCII whitespace.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    shingles = hashes[: len(words) - width + 1]
    for offset in range(1, width):
        shingles = _mix_bits(shingles) + hashes[offset : offset + len(shingles)]
    shingles = np.sort(shingles)
    return np.concatenate((shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]))


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


@dataclass(frozen=True)
class MinHash:
    """A b-bit MinHash scheme with ``hashes`` minima per set, each truncated to ``bits`` bits in the signature.

    The leading minima form ``bands`` LSH bands of ``rows`` minima each.

    With the defaults, two sets with a similarity of 0.75 share no band with a probability of five in a million, and
    are even less likely to be underestimated by more than ``margin`` standard deviations. Both false negative rates
    fall quickly as similarity increases.
    """

    hashes: int = 256
    bits: int = 2
    bands: int = 32
    rows: int = 4
    margin: float = 5.0
    seed: int = 1

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8)
            or self.hashes * self.bits % 64
            or self.bands * self.rows > self.hashes
        ):
            raise ValueError(
                "Signatures must fill 64-bit words with 1, 2, 4 or 8 bits per hash, and cover the bands."
            )

    @cached_property
    def _permutations(self) -> np.ndarray:
        multipliers, increments = np.random.default_rng(self.seed).integers(
            0, 1 << 32, (2, self.hashes), np.uint32
        )
        return np.stack((multipliers | 1, increments))

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        multipliers, increments = self._permutations
        values = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)[:, None]
        min_hashes = np.full(self.hashes, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = values[start : start + _SHINGLE_BATCH_SIZE] * multipliers
            permuted += increments
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return one key per band for each row of ``minima``, using untruncated minima to avoid chance collisions."""
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in range(self.rows):
            keys = (
                _mix_bits(keys) + minima[:, row * self.bands : (row + 1) * self.bands]
            )
        return keys.view(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of each row of ``minima`` into 64-bit words."""
        # A product's low bits depend on only a few bits of its factors, so XOR in the middle bits to reduce bias.
        low_bits = ((minima ^ (minima >> 11)) & ((1 << self.bits) - 1)).astype(
            np.uint64
        )
        per_word = 64 // self.bits
        shifts = np.arange(per_word, dtype=np.uint64) * np.uint64(self.bits)
        return (
            low_bits.reshape(len(minima), self.hashes // per_word, per_word) << shifts
        ).sum(axis=2, dtype=np.uint64)

    def similarity(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of ``signature`` to each candidate, corrected for chance collisions."""
        diff_bits = candidates ^ signature
        for shift in (1, 2, 4)[: self.bits.bit_length() - 1]:
            diff_bits |= diff_bits >> np.uint64(shift)
        low_bit_mask = np.uint64(((1 << 64) - 1) // ((1 << self.bits) - 1))
        match_rate = (
            1 - np.bitwise_count(diff_bits & low_bit_mask).sum(axis=1) / self.hashes
        )
        p_collision = 0.5**self.bits
        return (match_rate - p_collision) / (1 - p_collision)

    def least_estimate(self, similarity: float) -> float:
        """Return the lower bound for estimates of this true similarity: ``margin`` standard deviations below it."""
        p_collision = 0.5**self.bits
        match_rate = p_collision + (1 - p_collision) * similarity
        return similarity - self.margin * math.sqrt(
            match_rate * (1 - match_rate) / self.hashes
        ) / (1 - p_collision)


class MinHashLinker:
    """Links packed signatures whose sets may have a Jaccard similarity of at least ``percent``."""

    def __init__(self, signatures: list[bytes], scheme: MinHash, percent: int):
        self._signatures = np.frombuffer(b"".join(signatures), np.uint64).reshape(
            len(signatures), -1
        )
        self._scheme = scheme
        self._least = scheme.least_estimate(percent / 100)

    def __call__(self, member: int, candidates: np.ndarray) -> np.ndarray:
        return (
            self._scheme.similarity(
                self._signatures[member], self._signatures[candidates]
            )
            >= self._least
        )


class ExactJaccardLinker:
    """Links texts whose full shingle sets have a Jaccard similarity of at least ``percent``."""

    def __init__(self, texts: list[bytes], width: int, percent: int):
        shingle_sets = [hash_shingles(text, width) for text in texts]
        self._percent = percent
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, codes, counts = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        # Skip shingles that occur in only one text, since they cannot be in any intersection.
        shared = np.flatnonzero(counts[codes] > 1)
        self._codes = codes[shared]
        self._marked = np.zeros(len(counts), bool)
        self._offsets = np.searchsorted(
            shared, np.concatenate(([0], np.cumsum(self._sizes)))
        )
        self._shared = np.diff(self._offsets)

    def __call__(self, member: int, candidates: np.ndarray) -> np.ndarray:
        is_linked = self._enough(
            member,
            candidates,
            np.minimum(self._shared[member], self._shared[candidates]),
        )
        to_verify = candidates[is_linked]
        if len(to_verify):
            codes = self._codes[self._offsets[member] : self._offsets[member + 1]]
            counts = self._shared[to_verify]
            self._marked[codes] = True
            in_intersection = self._marked[
                self._codes[spans_to_indexes(self._offsets[to_verify], counts)]
            ]
            self._marked[codes] = False
            overlap = np.add.reduceat(
                in_intersection, np.cumsum(counts) - counts, dtype=int
            )
            is_linked[is_linked] = self._enough(member, to_verify, overlap)
        return is_linked

    def _enough(
        self, member: int, others: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        return (overlap > 0) & (
            100 * overlap
            >= self._percent * (self._sizes[member] + self._sizes[others] - overlap)
        )
