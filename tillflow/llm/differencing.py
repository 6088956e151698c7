"""The Karmarkar-Karp largest differencing method, for partitioning items into windows of equal capacity."""

import heapq
from collections.abc import Sequence

Window = tuple[int, list[int]]


def balance_windows(sizes: Sequence[int], n_windows: int) -> list[Window]:
    """Partition items into at most ``n_windows`` windows of near-equal load, returned as ``(load, item indexes)``.

    Each item starts in its own partial partition. The two partitions with the largest spread between maximum and
    minimum load are merged, pairing the heaviest windows of one with the lightest of the other, until one remains.
    Each partition is a heap of its non-empty windows, so a merge only iterates over the smaller of the two.
    Ties in spread or load are broken by item index, so the result is deterministic.
    """
    partitions = [
        (-size, index, size, [(size, [index])]) for index, size in enumerate(sizes)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tiebreaker, max_load, target = heapq.heappop(partitions)
        _, _, other_max_load, source = heapq.heappop(partitions)
        if len(target) < len(source):
            target, source = source, target
        max_load = max(
            max_load, other_max_load, _merge_partitions(target, source, n_windows)
        )
        min_load = target[0][0] if len(target) == n_windows else 0
        heapq.heappush(partitions, (min_load - max_load, tiebreaker, max_load, target))
    return partitions[0][3] if partitions else []


def _merge_partitions(
    target: list[Window], source: list[Window], n_windows: int
) -> int:
    """Merge ``source`` into ``target`` in place, and return the maximum load among the merged windows."""
    source.sort(reverse=True)
    n_empty = n_windows - len(target)
    merged = source[:n_empty]
    for load, items in source[n_empty:]:
        target_load, target_items = heapq.heappop(target)
        target_items += items
        merged.append((load + target_load, target_items))
    for window in merged:
        heapq.heappush(target, window)
    return max(merged)[0]


def pack_windows(sizes: Sequence[int], capacity: int) -> list[Window]:
    """Pack items into balanced windows that do not exceed ``capacity``. Sizes must be between 1 and ``capacity``.

    An exponential search from the lower bound finds a window count that fits.
    A binary search then narrows it to a count that fits while the next smaller one does not.
    """

    def try_pack(n_windows: int) -> list[Window] | None:
        result = balance_windows(sizes, n_windows)
        return result if all(load <= capacity for load, _ in result) else None

    if any(not 0 < size <= capacity for size in sizes):
        raise ValueError(f"Every size must lie between 1 and {capacity}.")
    high = max(
        1, -(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes)
    )
    low, step = high - 1, 1
    while (best := try_pack(high)) is None:
        low, high, step = high, high + step, 2 * step
    while high - low > 1:
        mid = (low + high) // 2
        if (result := try_pack(mid)) is None:
            low = mid
        else:
            high, best = mid, result
    return best
