"""String functions for pattern matching, concatenation and normalisation."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantloom.functions.names import ColumnOrName, column

# The null placeholder used in composite keys and lists, and the delimiter between list items.
MISSING_TEXT = "NA"
LIST_SEPARATOR = "; "


def contains_pattern(
    text: ColumnOrName, pattern: str, *, ignore_case: bool = False
) -> Column:
    """Return whether the regex matches anywhere in the text."""
    return column(text).rlike(f"(?iu){pattern}" if ignore_case else pattern)


def contains_column_pattern(text: ColumnOrName, pattern: ColumnOrName) -> Column:
    """Return whether a regex from another column matches anywhere in the text.

    Manually entered patterns are often malformed, and return null instead of failing the job:
    ``try_reflect`` returns the pattern string if it compiles and null on a syntax error.
    """
    validated_pattern = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), column(pattern)
    )
    return F.regexp_like(column(text), validated_pattern)


def remove_patterns(text: ColumnOrName, *patterns: str) -> Column:
    """Remove all matches of each regex, applying the patterns in order."""
    text = column(text)
    for pattern in patterns:
        text = F.regexp_replace(text, pattern, "")
    return text


def concat_text(*parts: ColumnOrName, separator: str = " ") -> Column:
    """Concatenate values as strings, replacing nulls with ``MISSING_TEXT`` so the result is never null."""
    placeholder = F.lit(MISSING_TEXT)
    return F.concat_ws(
        separator, *(F.coalesce(column(p).cast("string"), placeholder) for p in parts)
    )


def format_list(items: ColumnOrName) -> Column:
    """Join an array into a delimited string, replacing nulls with ``MISSING_TEXT``; an empty array returns null."""
    items = column(items)
    return F.when(F.size(items) > 0, F.array_join(items, LIST_SEPARATOR, MISSING_TEXT))


def last_characters(text: ColumnOrName, count: int) -> Column:
    """Return the last ``count`` characters, or the whole string if it is shorter."""
    return F.right(column(text), F.lit(count))


def file_stem(file_name: ColumnOrName) -> Column:
    """Return a file name without its final extension."""
    name = column(file_name)
    last_dot_pos = F.length(name) - F.length(F.substring_index(name, ".", -1))
    return F.when(last_dot_pos > 0, F.left(name, last_dot_pos - 1)).otherwise(name)


def ascii_upper(text: ColumnOrName) -> Column:
    """Convert only ASCII letters to uppercase, regardless of locale."""
    return F.translate(column(text), string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: ColumnOrName) -> Column:
    """Convert only ASCII letters to lowercase, regardless of locale."""
    return F.translate(column(text), string.ascii_uppercase, string.ascii_lowercase)
