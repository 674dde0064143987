"""The type model selects listings from input splits that a task can sort in memory."""

from lauter.models.listing_type import predict_types
from lauter.operators.snapshots import latest_listings
from lauter.plans.predictions.listings import predict_brewery_type
from lauter.sources.exports import read_archive
from tests.volume.support import (
    BULK_BYTES,
    N_LISTINGS,
    require_small_splits,
    shuffling_under,
)


def test_examples_are_read_in_small_splits(plain, bulky_dir):
    listings = latest_listings(require_small_splits(read_archive(plain, bulky_dir)))
    assert predict_types(listings).groupBy("predicted_type").count().collect() == [
        ("micro", 5000)
    ]


def test_outdated_records_are_not_shuffled_for_example_selection(spark, snapshots_dir):
    with shuffling_under(spark, 2 * BULK_BYTES):
        prediction_counts = (
            predict_brewery_type(spark, snapshots_dir).groupBy("predicted_type").count()
        )
        assert prediction_counts.collect() == [("micro", N_LISTINGS)]
