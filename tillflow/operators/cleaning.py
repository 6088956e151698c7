"""Cast raw string transactions to typed columns and separate valid rows from invalid ones.

There are two rule sets. Strict validation applies to the clean table: numbers must be plain digits, and
date, price, quantity and discount are required. Lenient validation applies to the reports: any parseable
number is accepted, a quantity of ``NaN`` counts as 0, and every column must be non-null. Neither
checks ranges, and both validate each row independently.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import net_amount
from tillflow.functions.parsing import (
    UNSIGNED_NUMBER_PATTERN,
    empty_to_null,
    parse_decimal_lenient,
    parse_integer_lenient,
    parse_decimal_strict,
    parse_integer_strict,
    to_utc_date,
    parse_utc_timestamp,
)
from tillflow.functions.text import normalize_product_name
from tillflow.schemas import DEFAULT_MONEY_TYPES, MoneyTypes

NUMERIC_FIELDS = ("price", "quantity", "discount")
CHECKED_FIELDS = ("order_date", *NUMERIC_FIELDS)


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown so expensive expressions are evaluated once.

    The optimizer pushes a filter below a projection by inlining its expressions, which would parse every
    field twice. Generators are not inlined, so the expressions are computed in a single-row generator.
    """
    exploded_df = rows.withColumn(
        "_once",
        F.explode(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))),
    )
    return exploded_df.withColumns(
        {name: F.col("_once")[name] for name in columns}
    ).drop("_once")


def parse_strict_fields(money: MoneyTypes = DEFAULT_MONEY_TYPES) -> dict[str, Column]:
    """Return strict parsing expressions for the validated fields; ``order_date`` is parsed as a timestamp."""
    return {
        "order_date": parse_utc_timestamp(F.col("order_date")),
        "price": parse_decimal_strict(F.col("price"), money.price),
        "quantity": parse_integer_strict(F.col("quantity")),
        "discount": parse_decimal_strict(F.col("discount"), money.discount),
    }


def parse_lenient_numbers(
    nan_quantity: int | None = 0, money: MoneyTypes = DEFAULT_MONEY_TYPES
) -> dict[str, Column]:
    """Return lenient parsing expressions for the numeric fields."""
    return {
        "price": parse_decimal_lenient(F.col("price"), money.price),
        "quantity": parse_integer_lenient(F.col("quantity"), nan_quantity),
        "discount": parse_decimal_lenient(F.col("discount"), money.discount),
    }


def lenient_amount(
    nan_quantity: int | None = 0, money: MoneyTypes = DEFAULT_MONEY_TYPES
) -> Column:
    """Return the net amount of a raw row using lenient parsing."""
    return net_amount(**parse_lenient_numbers(nan_quantity, money))


def cast_strict(
    raw_df: DataFrame, money: MoneyTypes = DEFAULT_MONEY_TYPES
) -> DataFrame:
    """Cast the validated fields using strict rules and add ``order_timestamp``. Invalid values become null."""
    order_timestamp = F.col("order_date")
    return with_columns_no_pushdown(raw_df, parse_strict_fields(money)).withColumns(
        {"order_date": to_utc_date(order_timestamp), "order_timestamp": order_timestamp}
    )


def cast_lenient(
    raw_df: DataFrame,
    *,
    nan_quantity: int | None = 0,
    money: MoneyTypes = DEFAULT_MONEY_TYPES,
    keep_time: bool = False,
) -> DataFrame:
    """Cast the validated fields using lenient rules and convert empty strings in other columns to null.

    ``order_date`` is truncated to a date unless ``keep_time`` is set.
    """
    numeric_cols = parse_lenient_numbers(nan_quantity, money)
    typed_df = with_columns_no_pushdown(
        raw_df, {"order_date": parse_utc_timestamp(F.col("order_date")), **numeric_cols}
    )
    string_cols = {
        name: empty_to_null(typed_df[f"`{name}`"])
        for name, dtype in typed_df.dtypes
        if dtype == "string"
    }
    return typed_df.withColumns(
        string_cols
        if keep_time
        else {**string_cols, "order_date": to_utc_date(F.col("order_date"))}
    )


def all_not_null(*col_names: str) -> Column:
    """Return a condition that is true when all the given columns are non-null."""
    return reduce(
        Column.__and__, (F.col(f"`{name}`").isNotNull() for name in col_names)
    )


def strict_valid(typed_df: DataFrame) -> DataFrame:
    """Return the strictly cast rows in which all four validated fields are non-null."""
    return typed_df.filter(all_not_null(*CHECKED_FIELDS))


def strict_rejects(typed_df: DataFrame) -> DataFrame:
    """Return the strictly cast rows that ``strict_valid`` filters out."""
    return typed_df.filter(~all_not_null(*CHECKED_FIELDS))


def lenient_rejects(typed_df: DataFrame) -> DataFrame:
    """Return the leniently cast rows with a null price or quantity."""
    return typed_df.filter(~all_not_null("price", "quantity"))


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Drop rows with null or NaN in any column. Unlike ``dropna``, the filter is pushed down to Parquet scans."""
    not_nan_checks = [
        ~F.isnan(f"`{name}`")
        for name, dtype in rows.dtypes
        if dtype in ("float", "double")
    ]
    return rows.filter(
        reduce(Column.__and__, not_nan_checks, all_not_null(*rows.columns))
    )


def with_total_amount(typed_df: DataFrame) -> DataFrame:
    """Add ``total_amount``, the net amount of each row."""
    return typed_df.withColumn("total_amount", net_amount())


def with_normalized_name(rows: DataFrame) -> DataFrame:
    """Add ``normalized_product_name`` if ``product_name`` exists; otherwise return the input unchanged."""
    if "product_name" not in rows.columns:
        return rows
    return rows.withColumn(
        "normalized_product_name", normalize_product_name("product_name")
    )


def build_clean_table(typed_df: DataFrame) -> DataFrame:
    """Filter strictly cast rows to the valid ones and add the net amount and normalized product name."""
    return with_normalized_name(with_total_amount(strict_valid(typed_df)))


def build_reportable_table(typed_df: DataFrame) -> DataFrame:
    """Build the input for reports by dropping incomplete rows and adding the net amount."""
    return with_total_amount(drop_incomplete(typed_df))


def with_lenient_outcome(typed_df: DataFrame) -> DataFrame:
    """Add ``total_amount`` and the validation outcome, ``fate``, to leniently cast rows.

    The reporting job either keeps a row (``kept``), quarantines it (``rejected``), or omits it from all
    outputs (``lost``) because it has a null in a column that the quarantine rule does not check.
    """
    return with_total_amount(typed_df).withColumn(
        "fate", _lenient_outcome(typed_df.columns)
    )


def _lenient_outcome(columns: list[str]) -> Column:
    return (
        F.when(~all_not_null("price", "quantity"), "rejected")
        .when(all_not_null(*columns), "kept")
        .otherwise("lost")
    )


def quarantine(raw_df: DataFrame) -> DataFrame:
    """The raw rows that fail the strict rules, unchanged, with ``reasons`` such as ``price:malformed``.

    A field is ``missing`` (null or empty), an ``overflow`` (well formed but too large) or ``malformed``.
    """
    parsed_cols = parse_strict_fields()
    flagged_df = with_columns_no_pushdown(
        raw_df,
        {f"_{name}_fails": parsed_cols[name].isNull() for name in CHECKED_FIELDS},
    )

    def get_failure_reason(name: str) -> Column:
        raw_value = F.col(name)
        reason = F.when(empty_to_null(raw_value).isNull(), f"{name}:missing")
        if name in NUMERIC_FIELDS:
            reason = reason.when(
                raw_value.rlike(UNSIGNED_NUMBER_PATTERN), f"{name}:overflow"
            )
        return F.when(F.col(f"_{name}_fails"), reason.otherwise(f"{name}:malformed"))

    invalid_df = flagged_df.filter(
        reduce(Column.__or__, (F.col(f"_{name}_fails") for name in CHECKED_FIELDS))
    )
    reasons = F.concat_ws(",", *map(get_failure_reason, CHECKED_FIELDS))
    return invalid_df.select(
        *(f"`{name}`" for name in raw_df.columns), reasons.alias("reasons")
    )


def compare_validation_rules(raw_df: DataFrame) -> DataFrame:
    """Return the row count and lenient net amount, grouped by ``strict_fate`` and ``lenient_fate``."""
    # Plain unsigned numbers parse to the same value under both rule sets, so a single cast is enough.
    has_plain_numbers = reduce(
        Column.__and__,
        (F.col(name).rlike(UNSIGNED_NUMBER_PATTERN) for name in NUMERIC_FIELDS),
    )
    typed_df = cast_lenient(raw_df.withColumn("_plain", has_plain_numbers))
    strict_outcome = F.when(
        F.col("_plain") & all_not_null(*CHECKED_FIELDS), "kept"
    ).otherwise("rejected")
    return typed_df.groupBy(
        strict_outcome.alias("strict_fate"),
        _lenient_outcome(raw_df.columns).alias("lenient_fate"),
    ).agg(F.count("*").alias("row_count"), F.sum(net_amount()).alias("total_amount"))
