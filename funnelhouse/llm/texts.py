"""Column expressions for text. Words are delimited by ASCII whitespace."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.functions.columns import ColumnOrName

_WHITESPACE_CHARS = "\t\n\v\f\r "
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def coalesce_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def encode_utf8(text: ColumnOrName) -> Column:
    """Encode the text as UTF-8 bytes, treating null as empty."""
    return coalesce_empty(text).cast("binary")


def has_words(text: ColumnOrName) -> Column:
    """Return whether the text contains at least one word, or false for null."""
    return coalesce_empty(text).rlike(_NON_WHITESPACE_PATTERN)


def word_count(text: ColumnOrName) -> Column:
    """Return the number of words, or 0 for null."""
    return F.regexp_count(
        coalesce_empty(text), F.lit(f"{_NON_WHITESPACE_PATTERN}+")
    ).cast("long")


def first_words(text: ColumnOrName, count: Column) -> Column:
    """Truncate the text after ``count`` words, preserving the original whitespace."""
    count = count.cast("int")
    parts = F.split(
        text,
        F.lit(f"(?<={_NON_WHITESPACE_PATTERN})(?={_WHITESPACE_PATTERN})"),
        count + 1,
    )
    return F.array_join(F.slice(parts, 1, count), "")


def remove_whitespace(text: ColumnOrName) -> Column:
    """Remove all whitespace from the text, treating null as empty."""
    # Literal replacement works directly on UTF-8 bytes, whereas a regex would decode every text.
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)),
        _WHITESPACE_CHARS,
        coalesce_empty(text),
    )
