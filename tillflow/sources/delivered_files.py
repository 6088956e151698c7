"""Read and parse delivered CSV files whose headers may differ.

Spark's CSV reader applies one header to an entire directory. This module instead loads each file as a
``(file_id, file_name, content)`` row and resolves columns by name from that file's header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.csv_text import split_non_empty_lines, split_fields, unquote
from tillflow.functions.parsing import empty_to_null
from tillflow.schemas import TRANSACTION_COLUMNS
from tillflow.sources.dataset import stream_reader

LARGE_FILE_BYTES = 4 * 1024 * 1024
LINES_PER_BLOCK = 5_000


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory as one row per file. ``file_id`` is a hash of the file path."""
    return _to_file_records(spark.read.text(path, wholetext=True))


def watch_folder(spark: SparkSession, path: str) -> DataFrame:
    """Streaming version of ``read_folder`` that reads each file once."""
    return _to_file_records(stream_reader(spark).text(path, wholetext=True))


def _to_file_records(texts: DataFrame) -> DataFrame:
    return texts.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.regexp_replace("value", r"\A\x{feff}", "").alias("content"),
    )


def content_digest() -> Column:
    """Return the SHA-256 hash of the file content, used to detect duplicate files."""
    return F.sha2("content", 256)


def parse_file_lines(files_df: DataFrame) -> DataFrame:
    """Parse files into one row per non-empty line: ``file_id, header, line_no, fields``.

    The header is line 0. ``header`` holds the file's column names and ``fields`` holds the line's fields,
    still quoted. Large files are split into blocks of lines and repartitioned before parsing; all
    other files are parsed without a shuffle.
    """
    is_large = F.octet_length("content") > LARGE_FILE_BYTES
    small_files_df = _split_into_lines(files_df.filter(~is_large)).withColumn(
        "first_line", F.lit(0)
    )
    large_file_blocks_df = _explode_line_blocks(
        _split_into_lines(files_df.filter(is_large))
    ).repartition("file_id", "first_line")
    return (
        small_files_df.unionByName(large_file_blocks_df)
        # With a non-outer explode, the optimizer would infer a non-empty filter that splits every file twice.
        .select(
            "file_id",
            "header",
            "first_line",
            F.posexplode_outer("lines").alias("offset", "line"),
        )
        .filter(F.col("line").isNotNull())
        .select(
            "file_id",
            "header",
            (F.col("first_line") + F.col("offset")).cast("bigint").alias("line_no"),
            split_fields(F.col("line")).alias("fields"),
        )
    )


def _split_into_lines(files_df: DataFrame) -> DataFrame:
    lines_df = files_df.select(
        "file_id", split_non_empty_lines(F.col("content")).alias("lines")
    )
    return lines_df.withColumn(
        "header", F.transform(split_fields(F.get("lines", 0)), unquote)
    )


def _explode_line_blocks(lines_df: DataFrame) -> DataFrame:
    def build_block(offset: Column) -> Column:
        return F.struct(
            offset.alias("first_line"),
            F.slice("lines", offset + 1, LINES_PER_BLOCK).alias("lines"),
        )

    block_offsets = F.sequence(F.lit(0), F.size("lines"), F.lit(LINES_PER_BLOCK))
    return lines_df.select(
        "file_id", "header", F.inline(F.transform(block_offsets, build_block))
    )


def parse_transaction_lines(files_df: DataFrame) -> DataFrame:
    """Parse files into one row per data line: ``file_id, line_no`` and the seven transaction columns as strings.

    Columns missing from the header, fields missing from a line and empty fields become null. Unknown
    columns and extra fields are ignored.
    """

    def extract_field(name: str) -> Column:
        return F.get(
            "fields", (F.array_position("header", name) - 1).cast("int")
        ).alias(name)

    data_lines_df = parse_file_lines(files_df).filter(F.col("line_no") > 0)
    raw_fields_df = data_lines_df.select(
        "file_id", "line_no", *map(extract_field, TRANSACTION_COLUMNS)
    )
    return raw_fields_df.withColumns(
        {name: empty_to_null(unquote(F.col(name))) for name in TRANSACTION_COLUMNS}
    )
