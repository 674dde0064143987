"""Test data builders. All listings, phone numbers and addresses are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lauter.operators.runs import Run
from lauter.sources.exports import EXPORT_SCHEMAS

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


def run(day: int, hour: int = 6) -> Run:
    """Build a run that starts at the given day and hour in March 2025."""
    return Run.starting_at(datetime(2025, 3, day, hour, tzinfo=UTC))


def listing(key: str | None, **changes) -> dict:
    """Build a source record with valid defaults, overridden by `changes`."""
    return {
        "id": key,
        "name": f"Brewery {key}",
        "brewery_type": "micro",
        "address_1": "1 Mill Lane",
        "city": "Alderport",
        "state_province": "North",
        "postal_code": "00100",
        "country": "Examplia",
        "latitude": "50.5",
        "longitude": "4.25",
        "phone": "555 0100",
        "website_url": "https://brewery.example",
        **changes,
    }


def body(*listings: dict) -> bytes:
    return json.dumps(listings).encode()


def make_archive_rows(*runs: tuple[Run, Iterable[dict]]) -> list[dict]:
    """Build archive rows from (run, records) pairs, numbered in input order."""
    run_records = [
        (ingestion_run, record) for ingestion_run, records in runs for record in records
    ]
    return [
        {
            "record_no": record_no,
            **ingestion_run._asdict(),
            "page": 1,
            "loaded_at": NOON,
            **record,
        }
        for record_no, (ingestion_run, record) in enumerate(run_records)
    ]


def page(of: Run, page_no: int, content: bytes, landed_at: datetime = NOON) -> dict:
    path = f"ingestion_date={of.ingestion_date}/run_id={of.run_id}/page_{page_no}.json"
    return dict(
        of._asdict(), file_path=path, page=page_no, landed_at=landed_at, body=content
    )


def response(
    of: Run, page_no: int, content: bytes | None, attempt: int = 1, **changes
) -> dict:
    defaults = {
        "http_status": 200,
        "elapsed_ms": 10,
        "requested_at": NOON,
        "body": content,
    }
    return {**of._asdict(), "page": page_no, "attempt": attempt, **defaults, **changes}


def marker(ingestion_date: date, run_id: str | None, name: str, text: str = "") -> dict:
    partition_path = f"ingestion_date={ingestion_date}" + (
        f"/run_id={run_id}" if run_id else ""
    )
    return {
        "file_path": f"{partition_path}/{name}",
        "ingestion_date": ingestion_date,
        "run_id": run_id,
        "marker": name,
        "marker_text": text,
        "written_at": NOON,
    }


def commit(of: Run) -> dict:
    return marker(*of, "_SUCCESS")


def day_done(of: Run) -> dict:
    return marker(of.ingestion_date, None, "_SUCCESS")


def pointer(of: Run, text: str | None = None) -> dict:
    return marker(
        of.ingestion_date, None, "_LATEST", of.run_id if text is None else text
    )


def _make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(EXPORT_SCHEMAS[table_name]))
    return pa.Table.from_pylist(list(rows), schema)


def make_export_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from `rows` using the export schema for `table_name`."""
    return spark.createDataFrame(_make_arrow_table(table_name, rows))


def archive(spark: SparkSession, *runs: tuple[Run, Iterable[dict]]) -> DataFrame:
    return make_export_df(spark, "listing_records", make_archive_rows(*runs))


def write_exports(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every export table to `folder` as Parquet. Omitted tables are written empty."""
    for table_name in EXPORT_SCHEMAS:
        pq.write_table(
            _make_arrow_table(table_name, tables.get(table_name, ())),
            folder / f"{table_name}.parquet",
        )
    return str(folder)
