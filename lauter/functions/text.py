"""Text cleaning. Unless stated otherwise, nulls propagate and empty strings are valid values."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lauter.functions import ColumnLike, as_column


def strip_spaces(text: ColumnLike) -> Column:
    """Trim leading and trailing U+0020 spaces, but not tabs, newlines or non-breaking spaces."""
    return F.trim(text)


def title_case(text: ColumnLike) -> Column:
    """Trim, then capitalize each word. Only spaces delimit words; hyphens do not."""
    return F.initcap(strip_spaces(text))


def empty_to_null(text: ColumnLike) -> Column:
    """Convert empty strings to null."""
    return F.nullif(as_column(text), F.lit(""))


def join_lines(*lines: ColumnLike, empty_as_null: bool = False) -> Column:
    """Comma-join non-null lines, untrimmed. An empty result is '', or null if `empty_as_null`."""
    joined = F.concat_ws(", ", *lines)
    return empty_to_null(joined) if empty_as_null else joined


def dial_characters(phone: ColumnLike) -> Column:
    """Remove all characters except ASCII digits and plus signs."""
    return F.regexp_replace(phone, "[^0-9+]+", "")


def normalize_nfd(text: ColumnLike) -> Column:
    """Apply Unicode NFD normalization.

    Spark has no built-in for this, so it uses an Arrow UDF. ASCII strings are already normalized
    and never leave the JVM.
    """

    @F.arrow_udf("string")
    def normal_form_d(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFD")

    text = as_column(text)
    non_ascii_text = F.when(F.octet_length(text) != F.length(text), text)
    return F.coalesce(normal_form_d(non_ascii_text), text)


def fold(text: ColumnLike) -> Column:
    """Normalize text to a lowercase alphanumeric match key without accents or punctuation."""
    return F.regexp_replace(F.lower(normalize_nfd(text)), r"[^\p{L}\p{N}]+", "")


def trigrams(text: ColumnLike) -> Column:
    """Extract the distinct trigrams (three code points each) in a single pass over the text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(.{3}))."), 1))
