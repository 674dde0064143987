"""Parsing, rounding and formatting of coordinates."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from lauter.functions import ColumnLike, as_column

COORDINATE_DECIMALS = 6

# Spark's cast would also accept hexadecimal, type suffixes (1.5d), "inf" and control characters.
_NUMBER_PATTERN = (
    r"\A\s*+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|Infinity)\s*+\z"
)


def parse_number(text: ColumnLike) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid.

    Accepts exponents, surrounding whitespace, and the case-sensitive literals NaN and Infinity.
    """
    text = as_column(text)
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def round_coordinate(degrees: ColumnLike) -> Column:
    """Round to about 10 cm precision, with decimal ties rounded away from zero (HALF_UP)."""
    return F.round(degrees, COORDINATE_DECIMALS)


def number_text(number: ColumnLike) -> Column:
    """Format a double as its shortest round-trip string, e.g. 12.0 or 4.3E-4.

    Before Java 19, a plain cast can emit extra digits for magnitudes of 2**53 and above.
    Fingerprints are persisted, so they must be stable across JVM versions.
    """
    number = as_column(number)

    def round_trips(fmt: str) -> Column:
        return F.format_string(fmt, number).try_cast("double") == number

    fmt = (
        F.when(round_trips("%.14e"), "%.14e")
        .when(round_trips("%.15e"), "%.15e")
        .otherwise("%.16e")
    )
    shortest_repr = F.printf(fmt, number)
    return F.when(
        F.abs(number).between(2.0**53, sys.float_info.max),
        F.regexp_replace(shortest_repr, r"(\.\d+?)0*e\+", "$1E"),
    ).otherwise(number.cast("string"))
