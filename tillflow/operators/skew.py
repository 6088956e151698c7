"""Mitigate data skew caused by hot keys.

Aggregations need no special handling because they are partially aggregated before the shuffle. Windows and
joins send all rows of a key to one task, so the few keys too large for a single task are processed separately.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillflow.sources.pruning import PRUNABLE_TYPES, null_safe_isin

SAMPLE_FRACTION = 0.01
MIN_HOT_ROWS = 50_000
BROADCAST_BYTES = 64 * 1024 * 1024

_SAMPLE_SEED = 1
_FIXED_FIELD_BYTES = 16


def hot_key_condition(rows: DataFrame, *key: str) -> Column | None:
    """Return a predicate matching the hot values of ``key`` (null can be one), or ``None`` if there are none.

    A key is hot if it has at least ``MIN_HOT_ROWS`` rows and exceeds a quarter of an average shuffle partition,
    so there are at most four per partition. A job estimates the counts from a sample of the key columns. The
    predicate only chooses between two exact code paths, so sampling error does not affect results. For a single
    column of a prunable type, it compares the values directly and can be pushed down to a Parquet scan.
    """
    is_prunable = len(key) == 1 and dict(rows.dtypes)[key[0]] in PRUNABLE_TYPES
    key_expr = F.col(key[0]) if is_prunable else F.xxhash64(*key)
    max_hot_keys = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts_df = (
        rows.sample(fraction=SAMPLE_FRACTION, seed=_SAMPLE_SEED)
        .groupBy(key_expr.alias("value"))
        .count()
    )
    sample_count = F.col("count")
    hot_key_counts = key_counts_df.filter(
        (sample_count >= MIN_HOT_ROWS * SAMPLE_FRACTION)
        & (
            sample_count * max_hot_keys
            > key_counts_df.agg(F.sum(sample_count)).scalar()
        )
    ).collect()
    if not hot_key_counts:
        return None
    hot_keys = [row.value for row in hot_key_counts]
    return null_safe_isin(key[0], hot_keys) if is_prunable else key_expr.isin(hot_keys)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated in-memory size is at most ``BROADCAST_BYTES``. Triggers a Spark job."""
    row_bytes = sum(
        _estimate_field_bytes(F.col(field.name), field.dataType)
        for field in rows.schema
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def _estimate_field_bytes(column: Column, kind: DataType) -> Column:
    payload_bytes = F.lit(0)
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = F.octet_length(column)
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            _estimate_field_bytes(column[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        payload_bytes = F.aggregate(
            column,
            payload_bytes.cast("long"),
            lambda acc, x: acc + _estimate_field_bytes(x, kind.elementType),
        )
    return F.coalesce(payload_bytes, F.lit(0)).cast("long") + _FIXED_FIELD_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits the broadcast size limit; otherwise return it unchanged."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup table of any size that is unique on ``key``.

    A small lookup table is broadcast in full. Otherwise only its hot-key rows are broadcast, and the
    remaining keys use a shuffle join. Adaptive query execution is no substitute: it detects skew from
    compressed partition sizes, and duplicate rows compress to almost nothing. ``lookup_df`` is scanned
    several times, so materialize it first if it is expensive to compute.
    """
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), key, how)
    is_hot = hot_key_condition(rows, *([key] if isinstance(key, str) else key))
    if is_hot is None:
        return rows.join(lookup_df, key, how)
    hot_joined_df = rows.filter(is_hot).join(
        F.broadcast(lookup_df.filter(is_hot)), key, how
    )
    return hot_joined_df.unionByName(rows.filter(~is_hot).join(lookup_df, key, how))
