from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from lauter.sources.exports import EXPORT_SCHEMAS
from tests.builders import make_archive_rows, listing, run, write_exports
from tests.volume.support import (
    N_LISTINGS,
    make_large_listings,
    require_small_splits,
    make_incompressible_text,
)


@pytest.fixture
def plain(spark):
    """Return a session that uses Spark's default split size for large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "128MB")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


@pytest.fixture(scope="session")
def bulky_dir(tmp_path_factory) -> str:
    """Write a 20 MB archive: a run of 5,000 listings and a run that repeats the first listing."""
    export_dir = tmp_path_factory.mktemp("bulky")
    records = make_archive_rows(
        (run(1), make_large_listings(5000)), (run(2), make_large_listings(1))
    )
    path = (
        f"{write_exports(export_dir, listing_records=records)}/listing_records.parquet"
    )
    pq.write_table(pq.read_table(path), path, row_group_size=500)
    return str(export_dir)


@pytest.fixture(scope="session")
def snapshots_dir(tmp_path_factory) -> str:
    """Write an archive of six runs of the same listings with long names, one row group per run."""
    export_dir = tmp_path_factory.mktemp("snapshots")
    listings = [
        listing(str(i), name=make_incompressible_text(i)) for i in range(N_LISTINGS)
    ]
    records = make_archive_rows(*((run(day), listings) for day in range(1, 7)))
    path = (
        f"{write_exports(export_dir, listing_records=records)}/listing_records.parquet"
    )
    pq.write_table(pq.read_table(path), path, row_group_size=N_LISTINGS)
    return str(export_dir)


@pytest.fixture
def bulky_inbox(plain, bulky_dir):
    """Return a stub inbox that streams the single `bulky_dir` archive file and requires small splits."""
    reader = plain.readStream.schema(EXPORT_SCHEMAS["listing_records"])
    stream_df = require_small_splits(reader.parquet(f"{bulky_dir}/listing_*"))
    return SimpleNamespace(
        spark=plain, files_per_part=[1], deliver=lambda parts: stream_df
    )
