"""Strict parsing of a single CSV line.

Spark's built-in CSV parser is lenient: it trims numbers, tolerates stray quotes and accepts
``1e3`` or ``NaN``. Quarantine checks need to see these lines unmodified.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from tallyrun.functions.numbers import is_finite

# A field is either fully quoted, with inner quotes doubled, or unquoted. Possessive quantifiers
# keep matching linear and prevent stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), raw_fields
    )


def unquote_field(raw: Column) -> Column:
    """Unquote a field without trimming whitespace. Return null if the field is empty."""
    unquoted = F.replace(
        raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(raw.isin("", '""'), None)
        .when(raw.startswith('"'), unquoted)
        .otherwise(raw)
    )


def is_integer(text: Column) -> Column:
    """Check whether the text is ASCII digits with an optional leading minus sign."""
    return text.rlike(_INTEGER_PATTERN)


def is_plain_number(text: Column) -> Column:
    """Check whether the text is an integer, optionally followed by a decimal point and digits."""
    return text.rlike(_NUMBER_PATTERN)


def parse_plain_number(text: Column, data_type: DataType) -> Column:
    """Parse plain decimal notation as ``data_type``. Return null if invalid or out of range."""
    number = text.try_cast(data_type)
    if isinstance(data_type, DoubleType):
        # Overflow needs more than 308 digits, so shorter strings can skip the second parse.
        in_range = (F.octet_length(text) <= 308) | is_finite(number)
        return F.when(is_plain_number(text) & in_range, number)
    return F.when(is_integer(text), number)
