"""Schemas for source records and the tables that the jobs maintain."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def column(name: str, data_type: DataType, comment: str) -> StructField:
    """Create a nullable field with a catalog comment."""
    return StructField(name, data_type, metadata={"comment": comment})


# Fields returned by the directory API for each listing.
SOURCE_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)

# Read every field as a string because the source sends both quoted and unquoted numbers.
SOURCE_RECORD = StructType(
    [column(name, StringType(), "As sent") for name in SOURCE_FIELDS]
)

COORDINATES = ("latitude", "longitude")

TYPED_RECORD = StructType(
    [
        column(name, DoubleType() if name in COORDINATES else StringType(), "As sent")
        for name in SOURCE_FIELDS
    ]
)

INGESTION_DATE = column("ingestion_date", DateType(), "UTC day of the run")
RUN_ID = column("run_id", StringType(), "Start of the run, as yyyyMMdd_HHmmss")
PAGE = column("page", LongType(), "Page number, from 1")
BODY = column("body", BinaryType(), "The source's answer, byte for byte")
RECORD_NO = column("record_no", LongType(), "Number of the record in the archive")
BATCH_NO = column("batch_no", LongType(), "Micro-batch that wrote the row")

RAW_PAGES = StructType(
    [
        INGESTION_DATE,
        RUN_ID,
        PAGE,
        column("landed_at", TimestampType(), "Time of landing"),
        BODY,
    ]
)

RAW_MARKERS = StructType(
    [
        INGESTION_DATE,
        column(
            "run_id", StringType(), "The run marked; null for a marker of the whole day"
        ),
        column("marker", StringType(), "_SUCCESS or _LATEST"),
        column(
            "marker_text", StringType(), "Manifest of a success, or the run pointed at"
        ),
        column("written_at", TimestampType(), "Time of the commit"),
        column(
            "commit_no",
            LongType(),
            "Orders rewrites of a marker; 0 for imported markers",
        ),
    ]
)

ARCHIVE = StructType(
    [
        RECORD_NO,
        INGESTION_DATE,
        RUN_ID,
        PAGE,
        column("loaded_at", TimestampType(), "When the record's page was landed"),
        *SOURCE_RECORD,
    ]
)

DIMENSION = StructType(
    [
        column("id", StringType(), "Key of the listing in the directory"),
        column("name", StringType(), "Trading name, without outer spaces"),
        column("brewery_type", StringType(), "Kind of business, as sent"),
        column(
            "address",
            StringType(),
            "Address lines joined by commas; empty if there are none",
        ),
        column("postal_code", StringType(), "Postal code, as sent"),
        column("city", StringType(), "City, in title case"),
        column("state", StringType(), "First-level region, in title case"),
        column("country", StringType(), "Country, in title case"),
        column(
            "latitude", DoubleType(), "Degrees north, to 6 decimals; range not checked"
        ),
        column(
            "longitude", DoubleType(), "Degrees east, to 6 decimals; range not checked"
        ),
        column("phone", StringType(), "Digits and plus signs of the phone number"),
        column("website_url", StringType(), "Web address, as sent"),
        column(
            "has_proper_encoding", BooleanType(), "No U+FFFD in name, address or place"
        ),
        column("has_geolocation", BooleanType(), "Both coordinates are present"),
        column("has_address", BooleanType(), "The address is not null"),
        column("has_website", BooleanType(), "The web address is not null"),
        column(
            "ingestion_timestamp",
            TimestampType(),
            "When the row was inserted or replaced",
        ),
        column(
            "hash_merge",
            StringType(),
            "SHA-256 of the values and flags, to detect changes",
        ),
    ]
)

STATE_KEYS = ("country", "state")
CITY_KEYS = (*STATE_KEYS, "city")
SUMMARY_KEYS = (*CITY_KEYS, "brewery_type")

SUMMARY = StructType(
    [
        *(DIMENSION[key] for key in SUMMARY_KEYS),
        column(
            "brewery_count", LongType(), "Distinct well-encoded listings in the group"
        ),
        column("last_update", TimestampType(), "When the count was computed"),
    ]
)
