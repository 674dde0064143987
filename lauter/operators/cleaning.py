"""Cleaning rules that transform source records into dimension rows.

All steps are projections of built-in functions. Other columns pass through, and Spark prunes any
that a query does not use. `resolve_fields` is cheap and makes rows narrower, while later steps are
expensive, so queries that discard most records should filter right after it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.functions import built_once
from lauter.functions.dates import utc_midnight
from lauter.functions.fingerprint import fingerprint
from lauter.functions.flags import all_not_null, has_valid_encoding
from lauter.functions.numbers import parse_number, round_coordinate
from lauter.functions.text import (
    dial_characters,
    empty_to_null,
    join_lines,
    strip_spaces,
    title_case,
)
from lauter.schemas import CITY_KEYS, COORDINATES, DIMENSION, STATE_KEYS

# The fingerprint hashes VALUE_COLUMNS followed by FLAG_COLUMNS, in the order listed.
VALUE_COLUMNS = (
    "name",
    "brewery_type",
    "address",
    "postal_code",
    "city",
    "state",
    "country",
    "latitude",
    "longitude",
    "phone",
    "website_url",
)
FLAG_COLUMNS = ("has_proper_encoding", "has_geolocation", "has_address", "has_website")


@built_once
def _resolved_fields(strict_address: bool) -> dict[str, Column]:
    address_lines = (F.coalesce("address_1", "street"), "address_2", "address_3")
    return {
        "state": F.coalesce("state_province", "state"),
        "address": join_lines(*address_lines, empty_as_null=strict_address),
        **{axis: parse_number(axis) for axis in COORDINATES},
    }


@built_once
def _quality_flags() -> dict[str, Column]:
    return {
        "has_proper_encoding": has_valid_encoding("name", "address", *CITY_KEYS),
        "has_geolocation": all_not_null(*COORDINATES),
        "has_address": all_not_null("address"),
        "has_website": all_not_null("website_url"),
    }


@built_once
def _normalized_values() -> dict[str, Column]:
    return {
        "name": strip_spaces("name"),
        "phone": dial_characters("phone"),
        **{key: title_case(key) for key in CITY_KEYS},
        **{axis: round_coordinate(axis) for axis in COORDINATES},
    }


@built_once
def _stored_values() -> dict[str, Column]:
    return {
        **{key: empty_to_null(key) for key in STATE_KEYS},
        "ingestion_timestamp": utc_midnight("ingestion_date"),
        "hash_merge": fingerprint(
            DIMENSION[name] for name in VALUE_COLUMNS + FLAG_COLUMNS
        ),
    }


def resolve_fields(records: DataFrame, strict_address: bool = False) -> DataFrame:
    """Coalesce current and legacy source fields, parse the coordinates and add quality flags.

    No rows are dropped, corrupt values are not repaired and flags are never null. A missing address
    is '', so `has_address` is always true; with `strict_address` it is null and the flag is false.
    """
    return records.withColumns(_resolved_fields(strict_address)).withColumns(
        _quality_flags()
    )


def normalize(resolved_df: DataFrame) -> DataFrame:
    """Normalize formatting only: padding, case, phone format and coordinate precision.

    This does not affect the quality flags.
    """
    return resolved_df.withColumns(_normalized_values())


def prepare_for_storage(
    normalized_df: DataFrame, timestamp: Column | None = None
) -> DataFrame:
    """Add `hash_merge` and `ingestion_timestamp` (`timestamp`, or midnight UTC on the run date).

    Partition values cannot be empty strings, so an empty country or state becomes null.
    """
    overrides = {} if timestamp is None else {"ingestion_timestamp": timestamp}
    return normalized_df.withColumns(_stored_values() | overrides)


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Compute `hash_merge` for dimension rows, so upstream steps need not carry the column."""
    return df.withColumn("hash_merge", _stored_values()["hash_merge"])


def dimension_rows(
    records: DataFrame, timestamp: Column | None = None, strict_address: bool = False
) -> DataFrame:
    """Apply all cleaning steps to convert source records into dimension rows."""
    return prepare_for_storage(
        normalize(resolve_fields(records, strict_address)), timestamp
    )
