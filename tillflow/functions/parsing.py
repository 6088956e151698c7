"""Parse raw strings into numbers and timestamps.

Unparseable values become null, whether or not the session runs in ANSI mode. A regex is
checked before every cast: it defines the accepted formats, and it avoids the cost of Spark throwing and
catching an exception for each malformed value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Accepted formats. In Java, \d and \s are ASCII only, and \z does not match before a trailing newline.
UNSIGNED_NUMBER_PATTERN = r"\A\d+(?:\.\d*)?\z"
SIGNED_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
SIGNED_NUMBER_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
NAN_PATTERN = r"\A\s*NaN\s*\z"
_NUMBER_PARTS_PATTERN = r"\A\s*[+-]?(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"

_SECONDS_PER_DAY = 86_400
_MAX_INTEGER_DIGITS = 10
_UNDERFLOW_THRESHOLD = 1e-38


def empty_to_null(text: Column) -> Column:
    """Convert empty strings, which represent missing values in CSV, to null."""
    return F.when(text != "", text)


def parse_decimal_strict(text: Column, data_type: DecimalType) -> Column:
    """Parse digits with an optional fraction, rounding half-up. Signs, whitespace and exponents return null."""
    return F.when(text.rlike(UNSIGNED_NUMBER_PATTERN), text.try_cast(data_type))


def parse_integer_strict(text: Column) -> Column:
    """Parse digits, truncating any fraction. Signs, whitespace and exponents return null."""
    return F.when(
        text.rlike(UNSIGNED_NUMBER_PATTERN),
        F.substring_index(text, ".", 1).try_cast("int"),
    )


def parse_decimal_lenient(text: Column, data_type: DecimalType) -> Column:
    """Parse any ASCII number, rounding half-up. Surrounding whitespace, a sign and an exponent are allowed."""
    # Treat underflow as zero: rounding a value such as 1e-999999999 digit by digit would stall the task.
    is_underflow = (text.contains("e") | text.contains("E")) & (
        F.abs(text.try_cast("double")) < _UNDERFLOW_THRESHOLD
    )
    return F.when(
        text.rlike(SIGNED_NUMBER_PATTERN),
        F.when(is_underflow, "0").otherwise(text).try_cast(data_type),
    )


def parse_integer_lenient(text: Column, nan_value: int | None = 0) -> Column:
    """Parse any ASCII number, truncating towards zero. The string ``NaN`` becomes ``nan_value``."""
    return (
        F.when(text.rlike(SIGNED_INTEGER_PATTERN), text.try_cast("int"))
        .when(text.rlike(NAN_PATTERN), F.lit(nan_value).cast("int"))
        .when(
            text.rlike(SIGNED_NUMBER_PATTERN),
            _extract_integer_part(text).try_cast("int"),
        )
    )


def _extract_integer_part(text: Column) -> Column:
    """Return the signed integer part after applying any exponent, or null if it has too many digits for an int."""
    integer_part, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    integer_length = (
        F.length(digits)
        - F.length(fraction)
        + F.when(exponent == "", 0).otherwise(exponent.try_cast("double"))
    )
    sign = F.when(F.regexp_like(text, F.lit(r"\A\s*-")), "-").otherwise("")
    integer_text = F.concat(sign, F.rpad(digits, integer_length.cast("int"), "0"))
    return F.when((digits == "") | (integer_length <= 0), "0").when(
        integer_length <= _MAX_INTEGER_DIGITS, integer_text
    )


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date with an optional time and UTC offset into a timestamp.

    The time defaults to midnight and the offset to UTC, regardless of the session time zone.
    """
    text_with_offset = (
        F.when(
            text.rlike(rf"\A\s*{_DATE_PATTERN}{_TIME_PATTERN}\s*\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(
            text.rlike(
                rf"\A\s*{_DATE_PATTERN}{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\s*\z"
            ),
            text,
        )
        .otherwise(
            F.concat(
                F.regexp_substr(text, F.lit(rf"\A\s*{_DATE_PATTERN}(?=\s*\z)")),
                F.lit(" 00:00:00Z"),
            )
        )
    )
    return F.try_to_timestamp(text_with_offset)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
