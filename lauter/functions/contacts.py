"""Normalized match keys for phone numbers and URLs. Placeholder values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lauter.functions import ColumnLike, as_column
from lauter.functions.text import strip_spaces

MIN_PHONE_DIGITS = 7


def real_phone(phone: ColumnLike) -> Column:
    """Return an already cleaned phone number, or null if it is too short or all zeros."""
    digits = F.translate(phone, "+", "")
    is_valid = (F.length(digits) >= MIN_PHONE_DIGITS) & digits.rlike("[1-9]")
    return F.when(is_valid, as_column(phone))


def _strip_url_prefix(url: ColumnLike) -> Column:
    return F.regexp_replace(F.lower(strip_spaces(url)), r"\A(https?://)?(www\.)?", "")


def _null_unless_contains_dot(text: Column) -> Column:
    return F.when(text.contains("."), text)


def web_host(url: ColumnLike) -> Column:
    """Extract the lowercase host without scheme, www or port. Return null if it has no dot."""
    return _null_unless_contains_dot(
        F.regexp_extract(_strip_url_prefix(url), "[^/?#:]*", 0)
    )


def web_site(url: ColumnLike) -> Column:
    """Like `web_host`, but keep the path to distinguish tenants on a shared platform."""
    return _null_unless_contains_dot(F.rtrim(_strip_url_prefix(url), F.lit("/")))
