"""Strict parsers from strings to typed values.

Each parser returns null for invalid input, regardless of ANSI mode. A plain cast is too permissive
for raw files: it accepts ``1e3`` as a price, ``2024`` as a date and ``Infinity`` as a rating.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_replace,
    replace,
    substring_index,
    trim,
    try_to_timestamp,
    unix_micros,
    when,
)

from millrace.functions import ColumnOrName, as_column
from millrace.functions.text import is_one_of
from millrace.functions.times import from_epoch

INTEGER = r"[+-]?[0-9]++"
DECIMAL = INTEGER + r"(?:\.[0-9]++)?"
DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP = DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Accepted boolean strings, in lowercase.
TRUE_WORDS = ("true", "yes", "1", "t", "y")
FALSE_WORDS = ("false", "no", "0", "f", "n")


def _cast_if_matches(
    text: ColumnOrName, regex: str, data_type: str, padded: bool
) -> Column:
    text = as_column(text)
    padding = " *+" if padded else ""
    return when(text.rlike(rf"^{padding}{regex}{padding}\z"), text.try_cast(data_type))


def parse_integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits that fit ``data_type``, allowing surrounding spaces."""
    return _cast_if_matches(text, INTEGER, data_type, padded=True)


def parse_decimal(
    text: ColumnOrName, data_type: str = "double", padded: bool = True
) -> Column:
    """Parse a number with an optional fractional part. Decimal types round half away from zero."""
    return _cast_if_matches(text, DECIMAL, data_type, padded)


def parse_integer_part(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse the integer part of a decimal, for counts that were exported as ``3.0``."""
    text = as_column(text)
    integer_part = substring_index(text, ".", 1).try_cast(data_type)
    return when(text.rlike(rf"^ *+{DECIMAL} *+\z"), integer_part)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, allowing surrounding spaces."""
    return _cast_if_matches(text, DATE, "date", padded=True)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``, with no time zone."""
    return _cast_if_matches(text, TIMESTAMP, "timestamp_ntz", padded=False)


def parse_time(text: ColumnOrName, pattern: str) -> Column:
    """Parse a valid timestamp using a fixed-width pattern such as ``dd-MMM-yyyy HH:mm``.

    The input is parsed as UTC, so DST transitions in the session time zone cannot shift it.
    """
    regex = (
        re.escape(pattern).replace("yyyy", "(?!0000)yyyy").replace("MMM", "[A-Za-z]{3}")
    )
    regex = re.sub("[yMdHms]", "[0-9]", regex)
    instant = try_to_timestamp(concat(text, lit("Z")), lit(pattern + "X"))
    timestamp = from_epoch(unix_micros(instant), "MICROSECOND")
    return when(as_column(text).rlike(rf"^{regex}\z"), timestamp)


def parse_bool(text: ColumnOrName) -> Column:
    """Parse one of ``TRUE_WORDS`` or ``FALSE_WORDS``, ignoring case and surrounding spaces."""
    token = trim(text)
    return when(is_one_of(token, TRUE_WORDS), True).when(
        is_one_of(token, FALSE_WORDS), False
    )


def parse_as(text: ColumnOrName, data_type: str) -> Column:
    """Apply the strict parser for the given DDL type name."""
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        return parse_integer(text, data_type)
    if data_type == "double" or data_type.startswith("decimal"):
        return parse_decimal(text, data_type)
    parsers = {
        "string": as_column,
        "boolean": parse_bool,
        "date": parse_date,
        "timestamp_ntz": parse_timestamp,
    }
    if data_type not in parsers:
        raise ValueError(f"There is no text parser for the type {data_type!r}")
    return parsers[data_type](text)


def parse_price(text: ColumnOrName) -> Column:
    """Parse a formatted price such as ``12 990 \u20bd`` into whole currency units.

    Everything except ASCII digits is removed, including signs and decimal separators.
    """
    return nullif(regexp_replace(text, "[^0-9]+", ""), lit("")).try_cast("int")


def parse_discount(text: ColumnOrName) -> Column:
    """Parse a formatted discount such as ``\u221235%`` into a positive integer percentage."""
    signed = replace(replace(text, lit("%")), lit("\u2212"), lit("-"))
    unsigned = replace(signed, lit("-")).try_cast("int")
    return when(signed.rlike(rf"^ *+{INTEGER} *+\z"), unsigned)


def parse_count(text: ColumnOrName, zero_token: str) -> Column:
    """Parse a formatted count, treating ``zero_token`` as 0."""
    return parse_integer(replace(text, lit(zero_token), lit("0")))
