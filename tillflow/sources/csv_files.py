"""Read and write CSV files that share the same header. Embedded quotes are escaped by doubling, per RFC 4180."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillflow.sources.filesystem import check_safe_to_overwrite
from tillflow.sources.parallelism import spread

# With the default charToEscapeQuoteEscaping, the reader drops NUL characters from quoted values.
_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

# By default, Spark trims whitespace and truncates timestamps to milliseconds.
_LOSSLESS_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable, so each file must be small enough for a single task.
_MAX_ROWS_PER_FILE = 1_000_000

# These Unicode noncharacters are reserved for internal use, so they cannot collide with real data.
_NULL_SENTINEL = "\ufdd0\ufdd1"


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    multiline: bool = False,
    infer_types: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, taking column names from the header. Empty fields are read as null.

    Columns are read as strings so that parsing a row never depends on other rows; ``infer_types`` enables
    schema inference at the cost of an extra pass. Set ``multiline`` if quoted values contain line breaks.
    Otherwise, large files are split across tasks at line boundaries, and a byte order mark at the start
    of a split is dropped. A mismatched header raises an error instead of silently misaligning columns;
    use ``tillflow.sources.delivered_files`` for files with differing headers.
    """
    df = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=multiline,
        inferSchema=infer_types,
        enforceSchema=False,
    ).csv(path)
    return spread(df) if multiline else df


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as CSV to ``path``, overwriting any previous export, and return the data read back from it."""
    check_safe_to_overwrite(rows.sparkSession, path)
    writer = rows.write.mode("overwrite").options(
        **_CSV_OPTIONS, **_LOSSLESS_WRITE_OPTIONS, maxRecordsPerFile=_MAX_ROWS_PER_FILE
    )
    writer.csv(path)
    return read_export(rows.sparkSession, path, rows.schema, keep_empty_text=True)


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read a ``write_csv`` export as strings or with ``schema``, failing on values that do not match the schema.

    Values round-trip unchanged, except that empty strings become null unless ``keep_empty_text`` is set.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, lineSep="\n", mode="FAILFAST"
    )
    return reader.csv(
        path, schema=schema, nullValue=_NULL_SENTINEL if keep_empty_text else None
    )
