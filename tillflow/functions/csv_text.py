"""Parse CSV text stored in a string column.

Lines end in LF or CRLF. A field may be double-quoted, with inner quotes escaped by doubling, and never spans
lines. Backslashes are treated as literal characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep Java's regex engine from recursing once per character of a long field.
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def split_non_empty_lines(content: Column) -> Column:
    """Split text into an array of lines, dropping line endings and empty lines."""
    return F.array_remove(
        F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. A misplaced quote is treated as a literal character."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape inner quotes. An empty field returns an empty string."""
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )
