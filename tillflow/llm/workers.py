"""Run Python on the executors, in Arrow batches."""

import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.llm.corpus import unique_column_name

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_archive_cache: dict[str, tempfile.TemporaryDirectory] = {}


def ship_library(spark: SparkSession) -> None:
    """Send this library to the executors, once per application, so that it need not be installed there.

    A library that was itself imported from an archive came with ``--py-files``, and is there already.
    """
    context = spark.sparkContext
    if context.applicationId in _archive_cache or not _PACKAGE_DIR.is_dir():
        return
    folder = _archive_cache[context.applicationId] = tempfile.TemporaryDirectory(
        prefix="tillflow-"
    )
    path = Path(folder.name, f"{_PACKAGE_DIR.name}-sources.zip")
    with zipfile.ZipFile(path, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    context.addPyFile(str(path))


def with_arrow_columns(
    rows: DataFrame, compute: Callable[..., dict], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns of ``schema``. ``compute`` takes an Arrow array per input and returns their values by name.

    Only the inputs travel to Python, so the other columns may be of any type.
    """
    ship_library(rows.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def as_struct(*arrays):
        return pa.RecordBatch.from_pydict(
            compute(*arrays), arrow_schema
        ).to_struct_array()

    as_struct.__name__ = compute.__name__
    # Marked so that a later filter on one of the fields does not have them computed a second time.
    function = F.arrow_udf(as_struct, fields).asNondeterministic()
    result = unique_column_name(rows, "computed")
    computed = rows.withColumn(result, function(*inputs))
    return computed.withColumns(
        {name: F.col(result)[name] for name in fields.names}
    ).drop(result)


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
):
    """``mapInArrow`` for a function that yields the columns of ``schema`` by name."""
    ship_library(rows.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def as_batches(batches):
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in compute(batches)
        )

    as_batches.__name__ = compute.__name__
    return rows.mapInArrow(as_batches, fields)


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and the offsets at which its values start and end."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``buffers``: the parts of ``data`` between consecutive ``offsets``, counted in its items."""
    parts = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, parts)


def iter_chunks(values: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about ``chunk_bytes``, each with the index of its first value. No value is cut."""
    _, offsets = buffers(values)
    first = 0
    while first < len(values):
        last = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1,
        )
        yield first, values.slice(first, last - first)
        first = last


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by ``key`` so that no run of equal keys is divided between two of them."""
    waiting: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_run = int(np.searchsorted(keys, keys[-1]))
        if last_run or (waiting and waiting[-1][key][-1].as_py() != keys[-1]):
            yield pa.concat_batches([*waiting, batch.slice(0, last_run)])
            waiting = []
        waiting.append(batch.slice(last_run))
    if waiting:
        yield pa.concat_batches(waiting)


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """The offsets at which the runs of equal ``keys`` start, followed by their total length."""
    if len(keys) == 0:
        return np.zeros(1, np.int64)
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))


def spans_to_indexes(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indexes in the given spans, one span after another."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(
        starts - (ends - lengths), lengths
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open spans cover; spans that overlap or touch become one."""
    if len(starts) == 0:
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    gaps = np.flatnonzero(starts[1:] > reach[:-1])
    return starts[np.concatenate(([0], gaps + 1))], reach[np.concatenate((gaps, [-1]))]
