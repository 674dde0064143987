"""Model training and scoring on the current listings. Test accuracies are logged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.flags import all_of
from lauter.functions.geo import is_valid_point
from lauter.models.anomalies import score_anomalies
from lauter.models.holdout import report_accuracy
from lauter.models.listing_state import predict_states
from lauter.models.listing_type import predict_types
from lauter.models.pair_matching import score_pairs
from lauter.models.regions import assign_regions
from lauter.operators.cleaning import FLAG_COLUMNS
from lauter.plans.cleaning.records import current_listings
from lauter.schemas import CITY_KEYS, COORDINATES, STATE_KEYS
from lauter.scratch import materialize
from lauter.session import limit_shuffle_partition_size
from lauter.sources.exports import read_export, read_listings

N_REGIONS = 12


def predict_brewery_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a type for every listing, to impute the null types that the summary warns about."""
    with limit_shuffle_partition_size(spark):
        predictions = predict_types(read_listings(spark, data_dir))
    report_accuracy(
        predictions, F.col("predicted_type") == F.col("label"), "The type model"
    )
    return predictions


def predict_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict country and state from valid coordinates, to impute or validate the source values."""
    geolocated = current_listings(spark, data_dir).filter(is_valid_point())
    predictions = materialize(predict_states(geolocated))
    is_correct = all_of(F.col(f"predicted_{key}") == F.col(key) for key in STATE_KEYS)
    report_accuracy(predictions, is_correct, "The state model")
    return predictions


def match_listing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each listing pair, labelled or not, is to be the same business."""
    pairs = read_export(spark, data_dir, "match_labels")
    scores = score_pairs(pairs, current_listings(spark, data_dir))
    report_accuracy(
        scores, F.col("predicted_same") == F.col("same_place"), "The pair model"
    )
    return scores


def geo_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into 12 regions by coordinates only, so dirty names have no effect."""
    geolocated = current_listings(spark, data_dir).filter(is_valid_point())
    return assign_regions(geolocated.select("id", *COORDINATES), N_REGIONS)


def listing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the listings that pass all four quality flags by anomaly score."""
    valid_listings = current_listings(spark, data_dir).filter(all_of(FLAG_COLUMNS))
    return score_anomalies(valid_listings, shown=("name", *CITY_KEYS))
