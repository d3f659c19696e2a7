"""Column helpers: name sanitization, coordinate parsing, and computed columns that are evaluated only once."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, btrim, get, inline, lit, struct, translate

from chubasco.functions.parsing import parse_decimal, split_parts

# Characters that data lake formats do not allow in a column name.
UNSAFE_NAME_CHARS = ";,=(){}\n\t"

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_UNDERSCORES = "_" * len(UNSAFE_NAME_CHARS)


def sanitize_name(name: str) -> str:
    """Replace each unsafe character in `name` with an underscore, then trim whitespace."""
    return name.translate(str.maketrans(UNSAFE_NAME_CHARS, _UNDERSCORES)).strip(
        WHITE_SPACE
    )


def sanitize_name_expr(name: Column | str) -> Column:
    """Return the Column equivalent of `sanitize_name`, for names stored as column values."""
    return btrim(translate(name, UNSAFE_NAME_CHARS, _UNDERSCORES), lit(WHITE_SPACE))


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Sanitize all column names. Raise `ValueError` if the sanitized names collide."""
    names = [sanitize_name(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(
            f"Several columns would be named {duplicates}; rename them at the source."
        )
    return df.toDF(*names)


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Drop `_id`, if present, and sanitize the remaining column names for the data lake."""
    return sanitize_columns(documents.drop("_id"))


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns while blocking predicate pushdown on them.

    With a plain `withColumns`, the optimizer inlines the expressions into downstream filters, so each string is
    split and parsed several times. Wrapping them in a generator acts as an optimization barrier.
    """
    computed = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), inline(array(computed))
    )


def with_coordinates(df: DataFrame, location_col: str) -> DataFrame:
    """Add `lat` and `lon` parsed from a `"latitude, longitude"` string. Non-numeric parts become null."""
    parts = split_parts(location_col, ",")
    return with_columns_no_pushdown(
        df, {"lat": parse_decimal(get(parts, 0)), "lon": parse_decimal(get(parts, 1))}
    )


def parse_coordinates(df: DataFrame, location_col: str) -> DataFrame:
    """Add `lat` and `lon`, dropping rows where either fails to parse. Values are not range-checked or corrected."""
    return with_coordinates(df, location_col).filter(
        "lat IS NOT NULL AND lon IS NOT NULL"
    )
