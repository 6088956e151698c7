"""External-memory suffix sorting, with the longest common prefix (LCP) lengths of adjacent suffixes.

Implements induced sorting (SA-IS; Nong, Zhang and Chan, 2009) in the external-memory form of Bingmann, Fischer and
Osipov (2013): the two induction passes use disk-backed priority queues instead of an in-memory array. A suffix is
*S-type* (``rising``) if it is smaller than the next suffix and *L-type* otherwise. An S-type suffix that follows an
L-type suffix is a leftmost S-type, or *LMS*, suffix (``valley`` in method names). The sorted LMS suffixes induce the
order of all L-type suffixes, which in turn induce all S-type suffixes. To sort the LMS suffixes, each LMS substring
is assigned a lexicographic name and the reduced text of names is sorted recursively.

At every recursion level, a queued suffix is a *tuple* of its position, its first symbol, the seven preceding symbols
and a *tag*. The cached symbols determine what the suffix induces, so the text is only read when an LMS substring is
longer than the cache. In the final passes the tag is the LCP with the adjacent suffix (Fischer, 2011). In earlier
passes it is the rank of the inducing suffix, from which the names are derived. Between passes, all random access to
large arrays is first grouped on disk by target region, including the comparisons that compute the LCPs of the sorted
LMS suffixes. Every step is vectorized over a block of suffixes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillflow.llm.external import (
    ArrayBuilder,
    BucketQueue,
    SpillWorkspace,
    external_bucket_sort,
    external_scatter,
)

PADDING = 128
MAX_DEPTH = (1 << 15) - 2

# A tuple's first int64 packs its position (high bits) and the number of preceding symbols still cached (low bits).
_PLACE, _TAG, _SYMBOLS = range(3)
_CACHED_COUNT_BITS = 3
_MAX_CACHED_SYMBOLS = (1 << _CACHED_COUNT_BITS) - 1

SuffixBlock = tuple[np.ndarray, np.ndarray]


def iter_sorted_suffixes(
    text: np.ndarray, depth: int, workspace: SpillWorkspace
) -> Iterator[SuffixBlock]:
    """Yield ``(positions, lcps)`` blocks in descending suffix order, where each LCP is with the previous suffix.

    ``text`` is a byte array followed by ``PADDING`` extra bytes that are not sorted. LCPs are capped at ``depth``.
    """
    if not 0 < depth <= MAX_DEPTH:
        raise ValueError(f"The depth must lie between 1 and {MAX_DEPTH}.")
    if len(text) > PADDING:
        yield from _RecursionLevel(text, None, workspace).sort(depth)


class _SweepBatch(NamedTuple):
    """Tuples in scan order, with masks for those that seeded the pass and those that induce a suffix in it."""

    tuples: np.ndarray
    is_seed: np.ndarray
    induces: np.ndarray


class _RecursionLevel:
    """One level of the SA-IS recursion. Queue priorities are buckets (*bands*): symbol ranges from ``band_starts``.

    A bucket covers either a single symbol, whose suffixes are streamed, or several symbols with at most one block of
    suffixes in total. For the top-level byte text, ``band_starts`` is None and every symbol has its own bucket.
    """

    def __init__(
        self,
        text: np.ndarray,
        bucket_starts: np.ndarray | None,
        workspace: SpillWorkspace,
    ):
        self.text = text
        self.size = len(text) - PADDING
        self.space = workspace
        self.band_starts = bucket_starts
        self.width = _SYMBOLS + text.itemsize
        self.is_single = (
            [True] * 256
            if bucket_starts is None
            else [*(np.diff(bucket_starts) == 1).tolist(), False]
        )

    def sort(self, depth: int) -> Iterator[SuffixBlock]:
        """Yield positions and tags in descending suffix order. Tags are LCPs up to ``depth``, or ranks if it is 0."""
        for batch in self._induce(
            self._seeds(self._sorted_valleys(), depth), depth, every_suffix=True
        ):
            yield _get_positions(batch.tuples), batch.tuples[:, _TAG]

    def _valleys(self) -> np.ndarray:
        is_s_type = self.space.zeros(self.size, bool)
        lms_builder = ArrayBuilder(self.space, np.int64)
        for block in reversed(self.space.blocks(self.size - 1)):
            symbols = self.text[block]
            next_symbols = self.text[block.start + 1 : block.stop + 1]
            is_smaller = np.append(symbols < next_symbols, is_s_type[block.stop])
            mismatch_idx = np.where(
                symbols != next_symbols, np.arange(len(symbols)), len(symbols)
            )
            is_s_type[block] = is_smaller[
                np.minimum.accumulate(mismatch_idx[::-1])[::-1]
            ]
        for block in self.space.blocks(self.size - 1):
            lms_builder.append(
                block.start
                + 1
                + np.flatnonzero(
                    is_s_type[block.start + 1 : block.stop + 1] & ~is_s_type[block]
                )
            )
        return lms_builder.finish()

    def _sorted_valleys(self) -> np.ndarray:
        """Return the LMS positions in descending suffix order."""
        workspace = self.space
        lms_positions = self._valleys()
        names, bucket_starts, all_unique = self._name_stretches(lms_positions)
        if all_unique:
            records = (
                _stack_columns(
                    len(lms_positions) - 1 - names[block], lms_positions[block]
                )
                for block in workspace.blocks(len(lms_positions))
            )
        else:
            ranked = _enumerate_blocks(
                lms_idx
                for lms_idx, _ in _RecursionLevel(names, bucket_starts, workspace).sort(
                    0
                )
            )
            by_region = external_bucket_sort(
                workspace,
                (
                    (workspace.regions(lms_positions, rows[:, 1]), rows)
                    for rows in ranked
                ),
            )
            records = (
                _stack_columns(rows[:, 0], lms_positions[rows[:, 1]])
                for rows in by_region
            )
        return external_scatter(workspace, records, len(lms_positions), 1).ravel()

    def _name_stretches(
        self, lms_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, bool]:
        """Assign each LMS substring a lexicographic name: the highest rank among the substrings equal to it."""
        unsorted_lms, bucket_starts, n_distinct = BucketQueue(self.space), {0}, 0
        for block in self.space.blocks(len(lms_positions)):
            self._push(unsorted_lms, self._tuples(lms_positions[block], 0))

        def iter_name_records() -> Iterator[np.ndarray]:
            nonlocal n_distinct
            last_rank, last_tag, last_name = len(lms_positions), 0, len(lms_positions)
            for tuples, is_seed, induces in self._induce(
                unsorted_lms, 0, every_suffix=False
            ):
                lms_idx = np.flatnonzero(
                    ~is_seed & ~induces & (_get_positions(tuples) > 0)
                )
                if len(lms_idx):
                    tags, ranks = tuples[lms_idx, _TAG], last_rank - 1 - np.arange(
                        len(lms_idx)
                    )
                    is_new = np.diff(tags, prepend=last_tag) != 0
                    batch_names = np.minimum.accumulate(
                        np.where(is_new, ranks, last_name)
                    )
                    bucket_starts.update(
                        (batch_names[ranks % self.space.block == 0] + [[0], [1]])
                        .ravel()
                        .tolist()
                    )
                    last_rank, last_tag, last_name, n_distinct = (
                        ranks[-1],
                        tags[-1],
                        batch_names[-1],
                        n_distinct + is_new.sum(),
                    )
                    yield _stack_columns(
                        tuples[lms_idx, _PLACE] >> _CACHED_COUNT_BITS + 1, batch_names
                    )

        # LMS positions are never adjacent, so position // 2 is a unique key.
        names_by_half_position = external_scatter(
            self.space, iter_name_records(), self.size // 2 + 1, 1
        ).ravel()
        names = self.space.zeros(
            len(lms_positions) + PADDING,
            np.int32 if len(lms_positions) < 1 << 31 else np.int64,
        )
        for block in self.space.blocks(len(lms_positions)):
            names[block] = names_by_half_position[lms_positions[block] >> 1]
        return (
            names,
            np.array(sorted(bucket_starts), names.dtype),
            n_distinct == len(lms_positions),
        )

    def _seeds(self, sorted_lms: np.ndarray, depth: int) -> BucketQueue:
        """Queue the tuples of the sorted LMS suffixes, grouping lookups by the pair of text regions they read."""
        workspace = self.space
        seeds = BucketQueue(self.space)

        def build_lookups(block: slice) -> tuple[np.ndarray, np.ndarray]:
            positions = sorted_lms[block]
            prev_positions = (
                np.append(
                    sorted_lms[block.start - 1] if block.start else self.size,
                    positions[:-1],
                )
                if depth
                else positions
            )
            region_keys = workspace.regions(
                self.text, positions
            ) << 32 | workspace.regions(self.text, prev_positions)
            return region_keys, _stack_columns(
                np.arange(block.start, block.stop), positions, prev_positions
            )

        def resolve_lookups(
            ranks: np.ndarray, positions: np.ndarray, prev_positions: np.ndarray
        ) -> np.ndarray:
            return _stack_columns(
                ranks,
                self._tuples(
                    positions,
                    (
                        self._common_prefixes(positions, prev_positions, depth)
                        if depth
                        else ranks
                    ),
                ),
            )

        records = (
            resolve_lookups(*rows.T)
            for rows in external_bucket_sort(
                workspace, map(build_lookups, workspace.blocks(len(sorted_lms)))
            )
        )
        tuples = external_scatter(workspace, records, len(sorted_lms), self.width)
        for block in workspace.blocks(len(tuples)):
            self._push(seeds, tuples[block])
        return seeds

    def _common_prefixes(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        limits = np.minimum(limit, self.size - np.maximum(left, right))
        lcps = np.zeros(len(left), np.int64)
        active_idx = np.flatnonzero(limits > 0)
        window_size = 8
        while len(active_idx):
            windows = sliding_window_view(self.text, window_size)
            n_matched = lcps[active_idx]
            is_mismatch = (
                windows[left[active_idx] + n_matched]
                != windows[right[active_idx] + n_matched]
            )
            first_mismatch = is_mismatch.argmax(axis=1)
            all_equal = (first_mismatch == 0) & ~is_mismatch[:, 0]
            lcps[active_idx] = n_matched = n_matched + np.where(
                all_equal, window_size, first_mismatch
            )
            active_idx = active_idx[all_equal & (n_matched < limits[active_idx])]
            window_size = min(4 * window_size, PADDING)
        return np.minimum(lcps, limits)

    def _tuples(self, positions: np.ndarray, tags: np.ndarray | int) -> np.ndarray:
        tuples = np.empty((len(positions), self.width), np.int64)
        tuples[:, _PLACE], tuples[:, _TAG] = (
            positions << _CACHED_COUNT_BITS | _MAX_CACHED_SYMBOLS,
            tags,
        )
        # Negative indexes wrap around into the padding; those values are never used.
        for offset, symbols in enumerate(self._symbols(tuples)):
            symbols[:] = self.text[positions - offset]
        return tuples

    def _symbols(self, tuples: np.ndarray) -> np.ndarray:
        """Return a view of the cached symbols, where row ``i`` holds the symbol ``i`` positions before each suffix."""
        return tuples[:, _SYMBOLS:].view(self.text.dtype).T

    def _predecessors(self, tuples: np.ndarray, indexes: np.ndarray) -> np.ndarray:
        """Return tuples for the suffixes that start one symbol before those at ``indexes``. The caller sets tags."""
        predecessors = tuples.take(indexes, axis=0)
        packed_positions = predecessors[:, _PLACE] - (1 << _CACHED_COUNT_BITS) - 1
        flat_view = predecessors.ravel().view(self.text.dtype)
        # One flat shift is much faster than a per-row shift. Values it corrupts are rewritten or past the valid cache.
        flat_view[:-1] = flat_view[1:]
        predecessors[:, _PLACE] = packed_positions
        if len(
            refill_idx := np.flatnonzero(packed_positions & _MAX_CACHED_SYMBOLS == 0)
        ):
            predecessors[refill_idx] = self._tuples(
                packed_positions[refill_idx] >> _CACHED_COUNT_BITS, 0
            )
        return predecessors

    def _bands(self, symbols: np.ndarray) -> np.ndarray:
        if self.band_starts is None:
            return symbols
        buckets = np.searchsorted(self.band_starts, symbols, "right") - 1
        return buckets.astype(np.min_scalar_type(len(self.band_starts)))

    def _push(self, queue: BucketQueue, tuples: np.ndarray) -> None:
        queue.push(self._bands(self._symbols(tuples)[0]), tuples)

    def _induce(
        self, lms_queue: BucketQueue, depth: int, every_suffix: bool
    ) -> Iterator[_SweepBatch]:
        """Induce L-type and S-type suffixes in descending order from LMS suffixes queued in that same order."""
        l_type_queue = BucketQueue(self.space)
        for tuples, is_seed, induces in self._sweep(lms_queue, depth, rising=False):
            self._push(
                l_type_queue,
                tuples.compress(~is_seed & (every_suffix | ~induces), axis=0),
            )
        return self._sweep(l_type_queue, depth, rising=True)

    def _sweep(
        self, seeds: BucketQueue, depth: int, rising: bool
    ) -> Iterator[_SweepBatch]:
        """Scan the seeds and all suffixes of one type, in ascending order for L-type and descending for S-type.

        Scanning a suffix enqueues the suffix that starts one symbol earlier, which fixes its order within its bucket.
        """
        queue = BucketQueue(self.space)
        lcp_tracker = _LcpTracker(depth)
        rank_assigner = _RankAssigner()
        if not rising:
            self._push(queue, self._tuples(np.array([self.size - 1]), 0))
            lcp_tracker.start(self.text[self.size - 1])
        buckets = range(len(self.is_single))
        for bucket in reversed(buckets) if rising else buckets:
            if not (queue.has(bucket) or seeds.has(bucket)):
                continue
            is_single_symbol = self.is_single[bucket]
            blocks = (
                self._stream(bucket, queue, seeds, depth)
                if is_single_symbol
                else [self._settle(bucket, queue, seeds, rising)]
            )
            for tuples, is_seed in blocks:
                symbols, prev_symbols = self._symbols(tuples)[:2]
                induces = self._induces(tuples, is_seed, rising)
                inducer_idx = np.flatnonzero(
                    induces
                    if is_single_symbol
                    else induces & ~self._in_band(prev_symbols, bucket)
                )
                predecessors = self._predecessors(tuples, inducer_idx)
                tags = tuples[:, _TAG]
                if depth:
                    predecessors[:, _TAG] = lcp_tracker.next(
                        tags, inducer_idx, prev_symbols[inducer_idx]
                    )
                else:
                    tags[:] = rank_assigner.next(symbols, is_seed, tags)
                    predecessors[:, _TAG] = tags[inducer_idx]
                self._push(queue, predecessors)
                yield _SweepBatch(tuples, is_seed, induces)

    def _induces(
        self, tuples: np.ndarray, is_seed: np.ndarray, rising: bool
    ) -> np.ndarray:
        """Return a mask of the tuples that induce their predecessor in this pass.

        Seeds have the opposite type to the one being induced, so a seed's predecessor with an equal symbol does too.
        """
        symbols, prev_symbols = self._symbols(tuples)[:2].copy()
        has_target_type = (
            prev_symbols < symbols if rising else prev_symbols > symbols
        ) | ((prev_symbols == symbols) & ~is_seed)
        return has_target_type & (tuples[:, _PLACE] > _MAX_CACHED_SYMBOLS)

    def _in_band(self, symbols: np.ndarray, bucket: int) -> np.ndarray:
        start, *end = self.band_starts[bucket : bucket + 2]
        return (symbols >= start) & (symbols < end[0]) if end else symbols >= start

    def _stream(
        self, bucket: int, queue: BucketQueue, seeds: BucketQueue, depth: int
    ) -> Iterator[SuffixBlock]:
        """Stream a single-symbol bucket: first the induced tuples in queue order, then the seeds."""
        last_position = np.array([self.size])
        boundary_lcp = None
        for tuples in queue.drain(bucket):
            last_position = _get_positions(tuples[-1:])
            yield tuples, np.zeros(len(tuples), bool)
        for tuples in seeds.drain(bucket, newest_first=True):
            if depth:
                # Seeds were queued in reverse order, so each holds its LCP with the next seed; shift the tags by one.
                boundary_lcp = (
                    self._common_prefixes(
                        _get_positions(tuples[:1]), last_position, depth
                    )
                    if boundary_lcp is None
                    else boundary_lcp
                )
                shifted_lcps = np.append(boundary_lcp, tuples[:, _TAG])
                tuples[:, _TAG], boundary_lcp = shifted_lcps[:-1], shifted_lcps[-1]
            yield tuples, np.ones(len(tuples), bool)

    def _settle(
        self, bucket: int, queue: BucketQueue, seeds: BucketQueue, rising: bool
    ) -> SuffixBlock:
        """Sort a multi-symbol bucket in memory, including the tuples induced within the bucket itself.

        For each symbol, already queued suffixes come first and seeds last. Suffixes induced within the bucket go in
        between, in the order of their inducers, which is resolved by pointer doubling. Tuples that compare equal
        get equal tags.
        """
        queued_blocks = list(queue.drain(bucket))
        frontier = np.concatenate(
            queued_blocks + list(seeds.drain(bucket, newest_first=True))
        )
        n_queued = sum(map(len, queued_blocks))
        n_initial = len(frontier)
        is_seed = np.arange(n_initial) >= n_queued
        secondary_keys = np.cumsum(
            np.diff(frontier[:, _TAG], prepend=0) != 0
        ) + is_seed * (n_queued + 2)
        levels = [frontier]
        parents = [np.arange(n_initial)]
        offset = 0
        while len(
            inducer_idx := self._inducing_within(frontier, is_seed, bucket, rising)
        ):
            parents.append(offset + inducer_idx)
            offset += len(frontier)
            frontier = self._predecessors(frontier, inducer_idx)
            is_seed = np.False_
            levels.append(frontier)
        tuples = np.concatenate(levels)
        parents = np.concatenate(parents)

        symbols = self._symbols(tuples)[0].astype(np.int64)
        n_total = len(tuples)
        secondary_keys = np.append(
            secondary_keys, np.full(n_total - n_initial, n_queued + 1)
        )
        keys = (-symbols if rising else symbols) * (2 * n_total + 3) + secondary_keys
        order = np.arange(n_total)
        for _ in range((len(levels) - 1).bit_length() + 1):
            order = order[np.argsort(keys[order], kind="stable")]
            ranks = np.zeros(n_total, np.int64)
            ranks[order[1:]] = np.cumsum(np.diff(keys[order]) != 0)
            if ranks[order[-1]] == n_total - 1:
                break
            keys = ranks * n_total + ranks[parents]
            parents = parents[parents]
        tuples[:, _TAG] = ranks
        return tuples.take(order, axis=0), (order >= n_queued) & (order < n_initial)

    def _inducing_within(
        self, tuples: np.ndarray, is_seed: np.ndarray, bucket: int, rising: bool
    ) -> np.ndarray:
        return np.flatnonzero(
            self._induces(tuples, is_seed, rising)
            & self._in_band(self._symbols(tuples)[1], bucket)
        )


def _get_positions(tuples: np.ndarray) -> np.ndarray:
    return tuples[:, _PLACE] >> _CACHED_COUNT_BITS


def _stack_columns(*columns: np.ndarray) -> np.ndarray:
    return np.column_stack(columns)


def _enumerate_blocks(blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield blocks of ``(index, value)`` rows, with indexes running across all blocks."""
    offset = 0
    for values in blocks:
        yield _stack_columns(offset + np.arange(len(values)), values)
        offset += len(values)


class _RankAssigner:
    """Assign dense ranks from 1 in scan order. Adjacent suffixes tie if their symbol, type and inducer rank match."""

    def __init__(self):
        self._rank, self._last = 0, None

    def next(self, *key_columns: np.ndarray) -> np.ndarray:
        is_new = np.zeros(len(key_columns[0]), bool)
        is_new[0] = self._last != [values[0] for values in key_columns]
        for values in key_columns:
            is_new[1:] |= values[1:] != values[:-1]
        ranks = self._rank + np.cumsum(is_new)
        self._rank, self._last = ranks[-1], [values[-1] for values in key_columns]
        return ranks


class _LcpTracker:
    """Compute LCPs during an induction pass.

    The LCP of two suffixes induced consecutively into the same byte bucket is 1 plus the minimum LCP over the range
    between their inducers.
    """

    def __init__(self, depth: int):
        self._depth = depth
        self._least_since = np.full(256, -1, np.int16)

    def start(self, symbol: int) -> None:
        """Record that the empty suffix has induced the last suffix of the text."""
        if self._depth:
            self._least_since[symbol] = 0

    def next(
        self, lcps: np.ndarray, inducer_idx: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the LCPs of the suffixes that a block's rows at ``inducer_idx`` induce into buckets ``symbols``."""
        lcps = np.append(lcps, self._depth).astype(np.int16)
        prev_min_lcps = self._least_since.copy()
        np.minimum(prev_min_lcps, lcps.min(), out=self._least_since)
        min_lcps = np.empty(len(inducer_idx), np.int64)
        if len(inducer_idx):
            order = np.argsort(symbols, kind="stable")
            sorted_idx = inducer_idx[order]
            symbols = symbols[order]
            group_firsts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
            group_lasts = np.append(group_firsts[1:], len(sorted_idx)) - 1
            range_mins = np.roll(np.minimum.reduceat(lcps, sorted_idx + 1), 1)
            range_mins[group_firsts] = np.minimum(
                prev_min_lcps[symbols[group_firsts]],
                np.minimum.accumulate(lcps)[sorted_idx[group_firsts]],
            )
            self._least_since[symbols[group_lasts]] = np.minimum.accumulate(lcps[::-1])[
                ::-1
            ][sorted_idx[group_lasts] + 1]
            min_lcps[order] = range_mins
        return np.minimum(min_lcps + 1, self._depth)
