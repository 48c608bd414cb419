"""CSV line splitting and strict field parsing.

Spark's CSV reader binds columns by position and accepts many number and timestamp formats.
Validating a delivery line by line requires the field count and the strict grammar defined here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

# Field values that are treated as null.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "NULL")

# Match a comma and capture the content of the following field. Possessive quantifiers prevent
# backtracking and stack overflows on long fields.
_QUOTED_PATTERN = r'(?<=")(?:[^"]++|"")*+(?="(?:,|\z))'
_UNQUOTED_PATTERN = r"(?<=,)[^,]*+"
_FIELD_PATTERN = rf',"?({_QUOTED_PATTERN}|{_UNQUOTED_PATTERN})'
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_AMOUNT_PATTERN = r"\A-?[0-9]+(?:\.[0-9]{1,2})?\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields without enclosing quotes. Inner quotes stay doubled."""
    quote_aware = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware).otherwise(F.split(line, ","))


def null_if_missing(field: Column) -> Column:
    """Replace any of the ``NULL_MARKERS`` with null."""
    return F.when(~field.isin(*NULL_MARKERS), field)


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if it is malformed."""
    match data_type:
        case StringType():
            return F.replace(field, F.lit('""'), F.lit('"'))
        case LongType():
            is_valid = field.rlike(_INTEGER_PATTERN)
        case DoubleType():
            whole_euros = F.substring_index(field, ".", 1).try_cast("long")
            is_valid = field.rlike(_AMOUNT_PATTERN) & whole_euros.isNotNull()
        case TimestampNTZType():
            is_valid = field.rlike(_TIMESTAMP_PATTERN)
        case _:
            raise TypeError(f"no CSV grammar for {data_type.simpleString()}")
    return F.when(is_valid, field.try_cast(data_type))
