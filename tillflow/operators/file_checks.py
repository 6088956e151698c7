"""Data quality checks on delivered CSV files, given as rows of ``(file_id, file_name, content)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.csv_text import unquote
from tillflow.functions.parsing import (
    SIGNED_INTEGER_PATTERN,
    SIGNED_NUMBER_PATTERN,
    empty_to_null,
    parse_utc_timestamp,
)
from tillflow.operators.skew import lookup_join
from tillflow.schemas import REQUIRED_COLUMNS
from tillflow.sources.delivered_files import content_digest, parse_file_lines
from tillflow.sources.scratch import materialize

_NON_FINITE_PATTERN = r"\A\s*(?:NaN|Infinity)\s*\z"


def infer_column_types(files: DataFrame) -> DataFrame:
    """Return the non-empty value count and the narrowest compatible type for each column of each file.

    The types are ``integer``, ``double``, ``timestamp`` and ``string``. A single incompatible value widens the type.
    """
    cells = parse_file_lines(files).select(
        "file_id",
        "line_no",
        "fields",
        F.posexplode("header").alias("index", "column_name"),
    )
    field = F.when(F.col("line_no") > 0, F.get("fields", F.col("index")))
    values = cells.withColumn("field", field).withColumn(
        "value", empty_to_null(unquote(F.col("field")))
    )

    value = F.col("value")
    value_type = (
        F.when(value.isNull(), None)
        .when(
            F.when(
                value.rlike(SIGNED_INTEGER_PATTERN), value.try_cast("bigint")
            ).isNotNull(),
            "integer",
        )
        .when(
            value.rlike(SIGNED_NUMBER_PATTERN) | value.rlike(_NON_FINITE_PATTERN),
            "double",
        )
        .when(parse_utc_timestamp(value).isNotNull(), "timestamp")
        .otherwise("string")
    )
    type_col = F.col("kind")
    value_count = F.count(type_col)
    inferred_type = (
        F.when(value_count == 0, "string")
        .when(F.count_if(type_col == "integer") == value_count, "integer")
        .when(F.count_if(type_col.isin("integer", "double")) == value_count, "double")
        .when(F.count_if(type_col == "timestamp") == value_count, "timestamp")
        .otherwise("string")
    )
    return (
        values.withColumn("kind", value_type)
        .groupBy("file_id", (F.col("index") + 1).alias("position"), "column_name")
        .agg(value_count.alias("value_count"), inferred_type.alias("inferred_type"))
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's validation status, its malformed line counts, and the file it duplicates, if any.

    ``status`` is ``empty``, ``missing_columns`` or ``ok``. ``copy_of`` is the smallest file id with the same
    content. Duplicates are detected by content digests, which are first materialized to a scratch table.
    """
    field_count_diff = F.size("fields") - F.size("header")
    is_header = F.col("line_no") == 0
    has_required = F.size(F.array_except(F.lit(list(REQUIRED_COLUMNS)), "header")) == 0
    file_stats = (
        parse_file_lines(files)
        .groupBy("file_id")
        .agg(
            F.max(F.when(is_header, has_required)).alias("has_required"),
            F.max(F.when(is_header, F.array_contains("header", "product_name"))).alias(
                "has_product_name"
            ),
            F.count_if(~is_header).alias("data_lines"),
            F.count_if(field_count_diff < 0).alias("short_lines"),
            F.count_if(field_count_diff > 0).alias("long_lines"),
        )
    )
    digests = materialize(
        files.select("file_id", content_digest().alias("digest")), "digests"
    )
    digest_counts = digests.groupBy("digest").agg(
        F.min("file_id").alias("original"), F.count("*").alias("files")
    )
    status = (
        F.when(F.col("has_required"), "ok")
        .when(~F.col("has_required"), "missing_columns")
        .otherwise("empty")
    )
    return (
        lookup_join(digests, digest_counts.filter(F.col("files") > 1), "digest", "left")
        .join(file_stats, "file_id", "left")
        .select(
            "file_id",
            status.alias("status"),
            F.coalesce("has_product_name", F.lit(False)).alias("has_product_name"),
            *(
                F.coalesce(name, F.lit(0)).alias(name)
                for name in ("data_lines", "short_lines", "long_lines")
            ),
            F.nullif("original", "file_id").alias("copy_of"),
        )
    )
