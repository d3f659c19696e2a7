"""Strict parsing of strings into typed values. Malformed input returns null and never raises, even in ANSI mode.

Spark's casts accept values the source formats don't allow (`1d`, `NaN`, `2024-1-5`), so a regex validates them first.
"""

from __future__ import annotations

import re
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import split, when

_PADDING = r"[ \t\r\n]*+"
_BLANK = rf"\A{_PADDING}\z"
_INTEGER = rf"\A{_PADDING}[+-]?\d++{_PADDING}\z"
_DECIMAL = rf"\A{_PADDING}[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?{_PADDING}\z"
_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def split_parts(text: Column | str, separator: str) -> Column:
    """Split on a literal `separator`, keeping empty parts. Does not handle quotes or trim whitespace."""
    return split(text, re.escape(separator))


def is_blank(text: Column) -> Column:
    """Return true if `text` is null, empty, or contains only spaces, tabs and line breaks."""
    return text.isNull() | text.rlike(_BLANK)


def parse_integer(text: Column) -> Column:
    """Parse an optional sign followed by ASCII digits as a 64-bit integer."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse ASCII digits with an optional sign, decimal point and exponent as a finite double."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(number) <= sys.float_info.max), number)


def parse_timestamp(text: Column) -> Column:
    """Parse exactly `yyyy-MM-dd HH:mm:ss` as a timestamp_ntz, independent of the session time zone."""
    return when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))
