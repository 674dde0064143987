"""Large-record builders and shuffle size assertions. The long URLs and IDs are synthetic."""

import random
import time
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import listing

N_LISTINGS = 500
URL_BYTES = 4000
BULK_BYTES = N_LISTINGS * URL_BYTES


def make_incompressible_text(seed: int, length: int = URL_BYTES) -> str:
    """Return seeded random hex text that shuffle compression cannot shrink."""
    return random.Random(seed).randbytes(length // 2).hex()


def make_large_listings(n: int = N_LISTINGS) -> list[dict]:
    return [listing(str(i), website_url=make_incompressible_text(i)) for i in range(n)]


def make_listings_with_one_renamed() -> list[dict]:
    return [listing("0", name="Renamed"), *make_large_listings()[1:]]


def require_small_splits(df: DataFrame) -> DataFrame:
    """Return `df` with a check that fails if an input split exceeds 16 MB."""
    return df.filter(F.assert_true(F.input_file_block_length() <= 16 * 2**20).isNull())


def require_unbuffered_write(df: DataFrame, output_dir: str) -> DataFrame:
    """Wrap a large `df` so it fails if a task buffers all rows before opening an output file."""
    root = Path(output_dir.removeprefix("file:"))

    def yield_then_wait_for_file(batches: Iterator) -> Iterator:
        for batch in batches:
            yield from (batch.slice(start, 50) for start in range(0, len(batch), 50))
        deadline = time.monotonic() + 10
        while not any(root.rglob("*.parquet")):
            assert time.monotonic() < deadline, "All rows were held back"
            time.sleep(0.05)

    return df.coalesce(1).mapInArrow(yield_then_wait_for_file, df.schema)


@contextmanager
def shuffling_under(spark: SparkSession, limit: float) -> Iterator[None]:
    """Assert that new shuffle files remaining after the block total less than `limit` bytes."""

    def list_shuffle_files() -> set[Path]:
        return set(
            Path(spark.conf.get("spark.local.dir")).glob("blockmgr-*/*/shuffle_*.data")
        )

    existing_files, n_bytes = list_shuffle_files(), 0
    yield
    for path in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            n_bytes += path.stat().st_size
    assert n_bytes < limit, f"{n_bytes} bytes were shuffled"
