"""Change-detection hashes."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from lauter.functions.numbers import number_text

SEPARATOR = "||"


def field_text(field: StructField) -> Column:
    """Serialize a column to a string for hashing, preserving nulls."""
    if isinstance(field.dataType, DoubleType):
        return number_text(field.name)
    return F.col(field.name).cast("string")


def fingerprint(fields: Iterable[StructField]) -> Column:
    """Return the hex SHA-256 of the serialized fields, joined with `||`.

    The format must stay compatible with stored hashes, including its known limitations: null
    hashes the same as the empty string, and separators inside values are not escaped.
    """
    serialized_fields = F.array(*map(field_text, fields))
    return F.sha2(F.array_join(serialized_fields, SEPARATOR, null_replacement=""), 256)
