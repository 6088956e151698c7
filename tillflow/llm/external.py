"""Arrays and priority queues that spill to disk when they exceed a memory budget.

Like Spark's own spill files, they are scoped to a single task and rebuilt on retry. They are backed by anonymous
temporary files, so the operating system reclaims the space even if the worker is killed.
"""

import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from typing import BinaryIO, NamedTuple

import numpy as np


class SpillWorkspace(ExitStack):
    """Manage spill files, with a limit of ``memory_bytes`` per array or queue and a batch size of ``block`` items."""

    def __init__(self, memory_bytes: int, block: int = 1 << 16):
        super().__init__()
        self.memory_bytes = memory_bytes
        self.block = block
        self.spilled_bytes = 0

    def new_file(self) -> BinaryIO:
        spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        return self.enter_context(
            tempfile.TemporaryFile(dir=spill_dir if os.path.isdir(spill_dir) else None)
        )

    def zeros(self, count: int, dtype) -> np.ndarray:
        n_bytes = count * np.dtype(dtype).itemsize
        if n_bytes <= self.memory_bytes:
            return np.zeros(count, dtype)
        self.spilled_bytes += n_bytes
        # The file can be closed here: the memory map keeps it alive for the lifetime of the array.
        with self.new_file() as file:
            return np.memmap(file, dtype, "w+", shape=count).view(np.ndarray)

    def regions(self, array: np.ndarray, indexes: np.ndarray) -> np.ndarray:
        """Return the region ID of each index, where a region is a slice of ``array`` the size of the memory budget."""
        return indexes // max(self.memory_bytes // array.strides[0], 1)

    def blocks(self, count: int) -> list[slice]:
        return [
            slice(start, min(start + self.block, count))
            for start in range(0, count, self.block)
        ]


class ArrayBuilder:
    """Append-only builder for an array whose length is not known in advance."""

    def __init__(self, workspace: SpillWorkspace, dtype):
        self._space = workspace
        self._dtype = np.dtype(dtype)
        self._memory, self._file = bytearray(), None
        self.count = 0

    def append(self, values: np.ndarray) -> None:
        self._memory += np.asarray(values, self._dtype).tobytes()
        self.count += len(values)
        if len(self._memory) > self._space.memory_bytes:
            self._spill()

    def finish(self) -> np.ndarray:
        if self._file is None:
            return np.frombuffer(self._memory, self._dtype)
        self._spill()
        self._file.flush()
        return np.memmap(self._file, self._dtype, "r+", shape=self.count).view(
            np.ndarray
        )

    def _spill(self) -> None:
        self._file = self._file or self._space.new_file()
        self._space.spilled_bytes += self._file.write(self._memory)
        self._memory = bytearray()


class _Extent(NamedTuple):
    offset: int
    size: int
    rows: int


class BucketQueue:
    """Bucket priority queue for rows of int64 values, designed for scanning small integer priorities in order.

    Records with equal priority keep their insertion order. Each bucket is a sequence of runs, held either in memory
    or in the queue's spill file.
    """

    def __init__(self, workspace: SpillWorkspace):
        self._space, self._file = workspace, None
        self._runs: dict[int, deque[np.ndarray | _Extent]] = defaultdict(deque)
        self._in_memory = self._on_disk = 0

    def has(self, priority: int) -> bool:
        return bool(self._runs.get(priority))

    def drain_all(self) -> Iterator[np.ndarray]:
        """Pop all records in ascending priority order. Each yielded block has a single priority."""
        for priority in sorted(self._runs):
            yield from self.drain(priority)

    def push(self, priorities: np.ndarray, records: np.ndarray) -> None:
        if len(records) == 0:
            return
        order = np.argsort(priorities, kind="stable")
        priorities = priorities[order]
        starts = [0, *(np.flatnonzero(priorities[1:] != priorities[:-1]) + 1).tolist()]
        for priority, start, end in zip(
            priorities[starts].tolist(), starts, [*starts[1:], len(records)]
        ):
            self._runs[priority].append(records.take(order[start:end], axis=0))
        self._in_memory += records.nbytes
        if self._in_memory > self._space.memory_bytes:
            self._spill()

    def drain(self, priority: int, newest_first: bool = False) -> Iterator[np.ndarray]:
        """Pop one priority's records in roughly block-sized batches, including any pushed during iteration."""
        while bucket := self._runs.get(priority):
            runs, n_rows = [], 0
            while bucket and n_rows < self._space.block:
                run = self._load(bucket.pop() if newest_first else bucket.popleft())
                runs.append(run[::-1] if newest_first else run)
                n_rows += len(run)
            yield np.concatenate(runs)

    def _load(self, run: np.ndarray | _Extent) -> np.ndarray:
        if isinstance(run, np.ndarray):
            self._in_memory -= run.nbytes
            return run
        self._file.seek(run.offset)
        records = np.frombuffer(self._file.read(run.size), np.int64).reshape(
            run.rows, -1
        )
        self._on_disk -= run.size
        if self._on_disk == 0:
            self._file.truncate(0)
        return records

    def _spill(self) -> None:
        self._file = self._file or self._space.new_file()
        self._file.seek(0, os.SEEK_END)
        for bucket in self._runs.values():
            in_memory_runs = []
            while bucket and isinstance(bucket[-1], np.ndarray):
                in_memory_runs.append(bucket.pop())
            bucket.extend(self._write(in_memory_runs[::-1]))
        self._space.spilled_bytes += self._in_memory
        self._in_memory, self._on_disk = 0, self._on_disk + self._in_memory

    def _write(self, runs: list[np.ndarray]) -> Iterable[_Extent]:
        records = np.concatenate(runs) if runs else ()
        blocks = (
            records[block_slice] for block_slice in self._space.blocks(len(records))
        )
        return [
            _Extent(self._file.tell(), self._file.write(block.tobytes()), len(block))
            for block in blocks
        ]


def external_bucket_sort(
    workspace: SpillWorkspace, blocks: Iterable[tuple[np.ndarray, np.ndarray]]
) -> Iterator[np.ndarray]:
    """Sort ``(keys, records)`` blocks by ascending integer key, such as the ID of the region each record will read."""
    queue = BucketQueue(workspace)
    for keys, records in blocks:
        queue.push(keys, records)
    return queue.drain_all()


def external_scatter(
    workspace: SpillWorkspace, blocks: Iterable[np.ndarray], n_rows: int, width: int
) -> np.ndarray:
    """Scatter ``(row_index, *values)`` records into an ``n_rows`` by ``width`` array, writing one region at a time."""
    target = workspace.zeros(n_rows * width, np.int64).reshape(n_rows, width)
    for records in external_bucket_sort(
        workspace, ((workspace.regions(target, block[:, 0]), block) for block in blocks)
    ):
        target[records[:, 0]] = records[:, 1:]
    return target
