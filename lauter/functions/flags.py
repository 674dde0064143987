"""Predicates used to compute data quality flags."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lauter.functions import ColumnLike, as_column

REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def all_of(conditions: Iterable[ColumnLike]) -> Column:
    """Combine one or more conditions with logical AND."""
    return reduce(operator.and_, map(as_column, conditions))


def all_not_null(*cols: ColumnLike) -> Column:
    """True if no column is null. The empty string counts as present."""
    return all_of(F.isnotnull(col) for col in cols)


def all_non_empty(*cols: ColumnLike) -> Column:
    """True if no column is null or an empty string."""
    return all_of(F.coalesce(as_column(col) != "", F.lit(False)) for col in cols)


def has_valid_encoding(*cols: ColumnLike) -> Column:
    """True if no column contains U+FFFD, which indicates a decoding error. Null counts as valid."""
    error_flags = (as_column(col).contains(REPLACEMENT_CHARACTER) for col in cols)
    return all_of(~flag.eqNullSafe(True) for flag in error_flags)
