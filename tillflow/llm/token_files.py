"""Write a corpus as compressed token ids sorted by ``doc_id``, and read documents back with random access.

A token directory contains data files in the ``seekable`` format under ``files/`` and a Parquet ``manifest`` that
lists them. Each task attempt writes to unique file names, and Spark commits the manifest rows of only one attempt
per task. Orphan files from failed or speculative attempts are not in the manifest, so they are never read.
"""

import uuid
from collections.abc import Collection, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.corpus import text_bytes
from tillflow.llm.seekable import TokenFileReader, TokenFileWriter
from tillflow.llm.tokenization import TOKEN_DTYPE, SharedTokenizer
from tillflow.llm.workers import binary_array, iter_chunks, map_batches, run_bounds
from tillflow.sources.filesystem import qualified

MANIFEST = "part int, number int, name string, n_docs long, n_tokens long, min_doc_id long, max_doc_id long"
DOCUMENTS = "doc_id long, start long, n_tokens long, token_ids binary"

_TEXT_BYTES_AT_ONCE = 4 << 20
_TOKENS_AT_ONCE = 1 << 20
_WRITE_BUFFER_BYTES = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: SharedTokenizer,
    end_id: int,
    tokens_per_file: int = 1 << 28,
    level: int = 3,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new token directory at ``path``.

    Documents are sorted by ascending ``doc_id``, nulls first, with ties broken by a hash of the text. A null or
    empty text is encoded as just ``end_id``. Hot ids and duplicate rows are spread across tasks to avoid skew.
    The writer rolls over to a new file after reaching ``tokens_per_file`` tokens; a document never spans files.
    Token ids are stored in two bytes if the vocabulary fits. The write fails if a manifest already exists.

    ``path`` must be on a file system that both Spark and PyArrow can access from every executor. If PyArrow cannot
    open it, a ``ValueError`` is raised before any text is read.
    """
    folder = qualified(docs.sparkSession, path)
    try:
        _resolve_filesystem(folder)
    except (OSError, pa.ArrowException) as error:
        raise ValueError(
            f"Token files are written through PyArrow, which cannot open {folder}."
        ) from error

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = tokenizer.encoder()
        partition_id = TaskContext.get().partitionId()
        id_bytes = 2 if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else 4
        filesystem, root = _resolve_filesystem(folder)
        documents = _encode_documents(batches, tokenizer, end_id)
        for file_index, first_doc in zip(count(), documents):
            file_name = (
                f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.zst"
            )
            filesystem.create_dir(f"{root}/files")
            with filesystem.open_output_stream(
                f"{root}/files/{file_name}", None, _WRITE_BUFFER_BYTES
            ) as sink:
                writer = TokenFileWriter(sink, id_bytes, level)
                for doc_id, token_ids in chain([first_doc], documents):
                    writer.add(doc_id, token_ids)
                    if writer.n_tokens >= tokens_per_file:
                        break
                writer.finish()
            valid_ids = [doc_id for doc_id in writer.doc_ids if doc_id is not None] or [
                None
            ]
            row = (
                partition_id,
                file_index,
                file_name,
                len(writer.doc_ids),
                writer.n_tokens,
                valid_ids[0],
                valid_ids[-1],
            )
            yield {
                field.split()[0]: [value]
                for field, value in zip(MANIFEST.split(","), row, strict=True)
            }

    input_df = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    # The order of duplicate rows does not matter, so salt them with their source partition id.
    salted_df = input_df.withColumns(
        {"digest": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    partitioned_df = salted_df.repartitionByRange("doc_id", "digest", "origin")
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "digest").select(
        *input_df.columns
    )
    map_batches(sorted_df, write_files, MANIFEST).write.parquet(f"{path}/manifest")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read the documents in a token directory, optionally filtered to ``doc_ids``.

    ``start`` is the document's global token offset, and ``token_ids`` holds its tokens as little-endian unsigned
    32-bit integers. Only the frames of the requested documents are fetched and decompressed. Each frame is
    validated against the seek table, and a corrupt frame fails the job.
    """
    folder = qualified(spark, path)
    requested_ids = None if doc_ids is None else frozenset(doc_ids)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        filesystem, root = _resolve_filesystem(folder)
        sorted_ids = np.sort(np.fromiter(requested_ids or (), np.int64))
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            if requested_ids is None or _any_in_range(
                sorted_ids, file["min_doc_id"], file["max_doc_id"]
            ):
                with filesystem.open_input_file(
                    f"{root}/files/{file['name']}"
                ) as source:
                    yield from _read_documents(
                        TokenFileReader(source), file["first_token"], requested_ids
                    )

    # An unpartitioned window is safe here because the manifest has only one row per file.
    preceding_files = Window.orderBy("part", "number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest_df = spark.read.schema(MANIFEST).parquet(f"{path}/manifest")
    files_df = manifest_df.withColumn(
        "first_token", F.coalesce(F.sum("n_tokens").over(preceding_files), F.lit(0))
    )
    num_partitions = min(manifest_df.count(), 4 * spark.sparkContext.defaultParallelism)
    return map_batches(
        files_df.repartition(max(num_partitions, 1)), read_files, DOCUMENTS
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _encode_documents(
    batches, tokenizer: SharedTokenizer, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for start, texts in iter_chunks(batch["text"], _TEXT_BYTES_AT_ONCE):
            token_ids, offsets = tokenizer.encoder().encode(texts, end_id)
            yield from zip(
                batch["doc_id"].slice(start, len(texts)).to_pylist(),
                np.split(token_ids, offsets[1:-1]),
            )


def _any_in_range(ascending: np.ndarray, low: int | None, high: int | None) -> bool:
    return low is not None and np.searchsorted(ascending, low) < np.searchsorted(
        ascending, high, "right"
    )


def _read_documents(
    reader: TokenFileReader, base_offset: int, requested_ids: frozenset | None
) -> Iterator[dict]:
    doc_indices = np.flatnonzero(
        [requested_ids is None or doc_id in requested_ids for doc_id in reader.doc_ids]
    )
    bounds = run_bounds(reader.token_offsets[doc_indices] // _TOKENS_AT_ONCE)
    for start, end in zip(bounds, bounds[1:]):
        chunk_indices = doc_indices[start:end]
        lengths = (
            reader.token_offsets[chunk_indices + 1]
            - reader.token_offsets[chunk_indices]
        )
        token_ids = np.concatenate(reader.read(chunk_indices)).astype(TOKEN_DTYPE)
        yield {
            "doc_id": [reader.doc_ids[index] for index in chunk_indices],
            "start": base_offset + reader.token_offsets[chunk_indices],
            "n_tokens": lengths,
            "token_ids": binary_array(
                token_ids, np.concatenate(([0], np.cumsum(lengths)))
            ).cast(pa.binary()),
        }
