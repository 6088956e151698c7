"""Turn the keys of a small load into a filter that Parquet can answer from its statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_IN_LIST_SIZE = 256

# Other types do not reach Python and come back unchanged in every time zone.
PRUNABLE_TYPES = ("string", "int", "bigint", "date")


def null_safe_isin(name: str, values: list) -> Column:
    """Like ``isin``, except that null is a value and the answer is never null."""
    listed = F.col(name).isNotNull() & F.col(name).isin(
        [value for value in values if value is not None]
    )
    return listed | F.col(name).isNull() if None in values else listed


def build_pruning_filter(keys: DataFrame, name: str) -> Column:
    """A condition that holds wherever column ``name`` has one of its values in ``keys``, and may hold elsewhere.

    It lists the values if there are at most ``LISTED_KEYS``, and else gives their range. In files that are sorted
    by the column, it rules out most row groups and pages. One small job measures the keys.
    """
    if dict(keys.dtypes)[name] not in PRUNABLE_TYPES:
        return F.lit(True)
    value = F.col(name)
    low, high, count, nulls = keys.agg(
        F.min(value), F.max(value), F.count("*"), F.count_if(value.isNull())
    ).first()
    if count <= MAX_IN_LIST_SIZE:
        return null_safe_isin(name, [row[0] for row in keys.select(value).collect()])
    return (
        value.between(low, high) | value.isNull() if nulls else value.between(low, high)
    )
