"""Find the token boundaries shared by two tokenizations of the same bytes, using diagonal skipping.

While tokens align one to one, their end offsets satisfy ``a[i] == b[i + shift]`` for a constant shift. Probes of
doubling width skip ahead to the first mismatch. The next common end offset closes the mismatched group and gives
the new shift. The text is split into segments, called *lanes*, that are processed together with vectorized operations.
"""

import numpy as np

from tillflow.llm.workers import spans_to_indexes

# Use a prime so that, on periodic text, the candidate lane starts do not all fall inside groups.
_TOKENS_PER_LANE = 61
_INITIAL_PROBE_SIZE = 2
_MAX_LINEAR_STEPS = 24


def find_group_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the shared end offsets for each array. Both must be increasing and have the same last value."""
    in_b = np.ones(len(a), bool)
    in_a = np.ones(len(b), bool)
    if len(a) == 0:
        return in_b, in_a
    (pos, shift, stop), mismatches = _split_into_lanes(a, b), []
    while len(pos):
        pos = _skip_diagonal(a, b, pos, shift, stop)
        is_active = pos < stop
        pos = pos[is_active]
        shift = shift[is_active]
        stop = stop[is_active]
        last_a, last_b = _find_next_common_end(a, b, pos, pos + shift)
        mismatches.append((pos, last_a, pos + shift, last_b))
        pos, shift = last_a + 1, last_b - last_a
    first_a, last_a, first_b, last_b = map(np.concatenate, zip(*mismatches))
    in_b[spans_to_indexes(first_a, last_a - first_a)] = False
    in_a[spans_to_indexes(first_b, last_b - first_b)] = False
    return in_b, in_a


def _split_into_lanes(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each lane's start index in ``a``, initial shift and exclusive stop index."""
    candidates = np.arange(_TOKENS_PER_LANE, len(a) - 1, _TOKENS_PER_LANE)
    b_indexes = np.searchsorted(b, a[candidates])
    is_common = b[b_indexes] == a[candidates]
    starts = np.append(0, candidates[is_common] + 1)
    return (
        starts,
        np.append(0, (b_indexes - candidates)[is_common]),
        np.append(starts[1:], len(a)),
    )


def _skip_diagonal(
    a: np.ndarray, b: np.ndarray, pos: np.ndarray, shift: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Return each lane's first mismatch at or after ``pos``, or an index at or past ``stop`` if it has none.

    A probe compares every offset in its range, because the last one could match again after two mismatched groups.
    """
    pos, active_lanes, width = pos.copy(), np.arange(len(pos)), _INITIAL_PROBE_SIZE
    while len(active_lanes):
        indexes = pos[active_lanes] + np.arange(width)[:, None]
        is_mismatch = a.take(indexes, mode="clip") != b.take(
            indexes + shift[active_lanes], mode="clip"
        )
        probe_end = indexes[-1] + 1
        pos[active_lanes] = next_pos = np.where(is_mismatch, indexes, probe_end).min(
            axis=0
        )
        active_lanes = active_lanes[
            (next_pos == probe_end) & (next_pos < stop[active_lanes])
        ]
        width = 2 * width
    return pos


def _find_next_common_end(
    a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the next common end with a two-pointer scan, falling back to exponential search for rare long groups."""
    i, j, unresolved = i.copy(), j.copy(), np.arange(len(i))
    for _ in range(_MAX_LINEAR_STEPS):
        delta = a[i[unresolved]] - b[j[unresolved]]
        unresolved = unresolved[delta != 0]
        delta = delta[delta != 0]
        if len(unresolved) == 0:
            break
        i[unresolved] += delta < 0
        j[unresolved] += delta > 0
    for lane in unresolved:
        width = _MAX_LINEAR_STEPS
        remaining_a = a[i[lane] :]
        remaining_b = b[j[lane] :]
        while not len(
            common_ends := np.intersect1d(
                remaining_a[:width], remaining_b[:width], assume_unique=True
            )
        ):
            width *= 2
        i[lane], j[lane] = a.searchsorted(common_ends[0]), b.searchsorted(
            common_ends[0]
        )
    return i, j
