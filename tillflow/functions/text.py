"""Product name normalization for the DataFrame API and Spark SQL."""

import string
from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Whitespace is defined as Unicode's White_Space property plus the separators U+001C-U+001F.
_LATIN_1_WHITESPACE = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x20\x85\xa0"
_NON_LATIN_1_WHITESPACE = (
    r"\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)

# Java compiles a character class of individual Latin-1 characters into one table lookup, but a class with
# ranges into a chain of calls that is several times slower. Letters and digits are therefore enumerated,
# and non-Latin-1 whitespace is checked in a lookbehind, only for characters that would otherwise be removed.
_DISALLOWED_CHARS_PATTERN = rf"[^{string.ascii_letters}{string.digits}{_LATIN_1_WHITESPACE}](?<![{_NON_LATIN_1_WHITESPACE}])"
_TRIM_PATTERN = r"(?s)\w(?:.*\w)?"


def normalize_product_name(name: Column | str) -> Column:
    """Lowercase and trim a name, keeping only ASCII letters, digits and internal whitespace.

    Other characters are removed rather than transliterated, and internal whitespace is not collapsed.
    Returns an empty string if no characters remain, and null for null input.
    """
    return F.lower(
        F.regexp_extract(
            F.regexp_replace(name, _DISALLOWED_CHARS_PATTERN, ""), _TRIM_PATTERN, 0
        )
    )


def register_sql_functions(
    spark: SparkSession,
) -> dict[str, Callable[[Column | str], Column]]:
    """Register ``normalize_product_name`` as a temporary SQL function and return the column functions by name.

    The optimizer inlines the SQL function, so it performs the same as the column function.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION normalize_product_name(name STRING) RETURNS STRING
        RETURN lower(regexp_extract(regexp_replace(name, r'{_DISALLOWED_CHARS_PATTERN}', ''), r'{_TRIM_PATTERN}', 0))
        """)
    return {"normalize_product_name": normalize_product_name}
