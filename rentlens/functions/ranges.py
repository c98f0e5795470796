"""Parsers for scraped price ranges such as ``900-1200``.

Scores use strict parsing: exactly two 32-bit integers, optionally followed by trailing hyphens.
Display-only prices use lenient parsing, which allows whitespace and decimals and ignores
anything after a second hyphen.
"""

from pyspark.sql import Column
from pyspark.sql.functions import struct, substring_index, when

# Sentinel the scraper uses for listings without a price.
NO_PRICE = "0-0"

_RANGE_PATTERN = r"\A[^-]*-[^-]+-*\z"
_INTEGER_RANGE_PATTERN = r"\A\+?[0-9]+-\+?[0-9]+-*\z"
_DECIMAL_PATTERN = r"\+?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE]\+?[0-9]+)?"
_DECIMAL_RANGE_PATTERN = rf"\A\s*{_DECIMAL_PATTERN}\s*-\s*{_DECIMAL_PATTERN}\s*(?:-|\z)"


def is_priced(text: Column) -> Column:
    """Return whether a listing has a price, even a malformed one; never null."""
    return text.isNotNull() & ~text.startswith(NO_PRICE)


def strict_range(text: Column) -> Column:
    """Parse a range into a struct of bigints `low` and `high` in input order; null if invalid."""
    low, high = (bound.try_cast("int").cast("long") for bound in _split_range(text))
    bounds = struct(low.alias("low"), high.alias("high"))
    return when(
        text.rlike(_INTEGER_RANGE_PATTERN),
        when(low.isNotNull() & high.isNotNull(), bounds),
    )


def range_defect(text: Column) -> Column:
    """Return why `strict_range` fails (missing, shape, number or overflow), or null if valid."""
    return (
        when(text.isNull(), "missing")
        .when(~text.rlike(_RANGE_PATTERN), "shape")
        .when(~text.rlike(_INTEGER_RANGE_PATTERN), "number")
        .when(strict_range(text).isNull(), "overflow")
    )


def known_rent(text: Column) -> Column:
    """Return the lower bound of a strictly parsed range if it is positive, otherwise null."""
    low = strict_range(text)["low"]
    return when(low > 0, low)


def loose_range(text: Column) -> Column:
    """Parse a range into a struct of doubles `low` and `high`; null if either is invalid."""
    low, high = (bound.try_cast("double") for bound in _split_range(text))
    return when(
        text.rlike(_DECIMAL_RANGE_PATTERN), struct(low.alias("low"), high.alias("high"))
    )


def _split_range(text: Column) -> tuple[Column, Column]:
    """Return the first two hyphen-delimited fields; `split_part` would compile a regex per row."""
    first_two_fields = substring_index(text, "-", 2)
    return substring_index(text, "-", 1), substring_index(first_two_fields, "-", -1)
