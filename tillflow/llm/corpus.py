"""Corpus table schemas, and the DataFrame helpers and column expressions shared by all operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    write_parquet,
)
from tillflow.sources.settings import defaults

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}

_STAGE_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate result with skew join optimization and shuffle file cleanup enabled."""
    with defaults(rows.sparkSession, _STAGE_SPARK_CONF):
        return materialize(rows, label)


def prepare_for_skew_join(aggregated_df: DataFrame, key: str) -> DataFrame:
    """Prepare an aggregate grouped by the long column ``key`` for a join back to skewed rows in the same ``stage``.

    AQE only splits a skewed join that reads directly from two shuffles, and Spark would not reshuffle an aggregate
    on its grouping key. A no-op XOR on the key hides the existing partitioning and forces that shuffle.
    """
    return aggregated_df.withColumn(key, F.col(key).bitwiseXOR(0))


def force_sort_merge_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame that is much larger in memory than on disk.

    Spark chooses broadcast joins based on file size. That ignores rows added by ``explode`` and the high compression
    ratio of similar texts, so the driver would collect many times the session's broadcast threshold.
    """
    return rows.hint("merge")


def materialize_final_stage(
    spark: SparkSession, build_fn: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_fn`` like ``stage``, then delete the intermediate stages it created."""
    path = f"{create_scratch_folder(spark, label)}/rows"
    with scratch_scope(spark), defaults(spark, _STAGE_SPARK_CONF):
        return write_parquet(build_fn(), path)


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text().cast("binary")


def document_key() -> Column:
    """Return a non-null hash of ``doc_id`` and ``text`` that distributes duplicate texts evenly."""
    return F.xxhash64(F.col("doc_id").isNull(), F.col("doc_id").cast("long"), text())


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def join_lookup(rows: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df`` by matching its ``key`` column to the ``key`` expression; unmatched rows get nulls.

    ``lookup_df`` must have one row per key. Its other columns overwrite columns of the same name in ``rows``.
    """
    value_cols = [name for name in lookup_df.columns if name != "key"]
    key_col = unique_column_name(rows, "lookup_key")
    struct_col = unique_column_name(rows, "lookup_row")
    packed_df = lookup_df.select(
        F.col("key").alias(key_col), F.struct(*value_cols).alias(struct_col)
    )
    joined_df = rows.withColumn(key_col, key).join(packed_df, key_col, "left")
    return joined_df.withColumns(
        {name: F.col(struct_col)[name] for name in value_cols}
    ).drop(key_col, struct_col)


def apply_document_transform(
    docs: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    changing: Sequence[str] = (),
) -> DataFrame:
    """Apply a transform that may filter rows and modify the ``changing`` columns, returning the columns of ``docs``.

    The transform receives ``doc_id``, ``text`` and the ``changing`` columns. All others are passed through in a
    struct so that columns added by an operator cannot overwrite them.
    """
    input_cols = dict.fromkeys(("doc_id", "text", *changing))
    input_exprs = [
        name if name in docs.columns else F.lit(None).alias(name) for name in input_cols
    ]
    passthrough_cols = [name for name in docs.columns if name not in input_cols]
    passthrough_struct = F.struct(
        F.lit(True),
        *(F.col("`{}`".format(name.replace("`", "``"))) for name in passthrough_cols),
    )
    result_df = transform(
        docs.select(*input_exprs, passthrough_struct.alias("other_columns"))
    )
    restored_exprs = {
        name: F.col("other_columns")[name].alias(name) for name in passthrough_cols
    }
    return result_df.select(*(restored_exprs.get(name, name) for name in docs.columns))


def bind_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once per row even if ``fn`` uses it for every array element."""
    return F.transform(F.array(value), lambda x: fn(x))[0]


def index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array unless ``count`` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )
