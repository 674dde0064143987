"""Train a classifier on labelled pairs to predict whether two listings are the same business."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.functions.contacts import real_phone, web_site
from lauter.functions.geo import distance_km, is_valid_point
from lauter.functions.text import empty_to_null, fold, trigrams
from lauter.models.holdout import role, get_training_rows
from lauter.operators.joins import prefix_columns
from lauter.schemas import COORDINATES
from lauter.scratch import materialize

NEUTRAL_SCORE = 0.5
REGULARIZATION = 0.005

# With so few features, iteratively reweighted least squares converges faster than gradient descent.
# It stops when no weight changes by more than TOLERANCE. Reaching MAX_PASSES raises an error.
TOLERANCE = 1e-3
MAX_PASSES = 100

_FUZZY_MATCH_FIELDS = ("name", "address")
_EXACT_MATCH_FIELDS = (
    "name",
    "address",
    "phone",
    "site",
    "postal_area",
    "city",
    "brewery_type",
)


def _normalize_match_fields(listings: DataFrame) -> DataFrame:
    """Normalize fields for comparison. Placeholder values become null, so they never match."""
    return listings.select(
        "id",
        *(fold(name).alias(name) for name in ("name", "address", "city")),
        real_phone("phone").alias("phone"),
        web_site("website_url").alias("site"),
        F.substring_index("postal_code", "-", 1).alias("postal_area"),
        "brewery_type",
        *(F.when(is_valid_point(), F.col(axis)).alias(axis) for axis in COORDINATES),
    )


def _evidence() -> Column:
    """Build the feature array comparing the `a_` and `b_` columns. Missing features are zero."""

    def jaccard_similarity(field: str) -> Column:
        a = trigrams(f"a_{field}")
        b = trigrams(f"b_{field}")
        intersection = F.array_intersect(a, b)
        union = F.array_union(a, b)
        return F.try_divide(F.array_size(intersection), F.array_size(union))

    exact_matches = [
        empty_to_null(f"a_{c}") == empty_to_null(f"b_{c}") for c in _EXACT_MATCH_FIELDS
    ]
    pair_distance_km = distance_km(
        "a_latitude", "a_longitude", "b_latitude", "b_longitude"
    )
    features = [
        *map(jaccard_similarity, _FUZZY_MATCH_FIELDS),
        *exact_matches,
        *(~is_match for is_match in exact_matches),
        F.exp(-pair_distance_km),
        F.log1p(pair_distance_km),
    ]
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )


def score_pairs(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training pairs and return a `score` for every pair.

    The ids within each pair are sorted first, so scores are symmetric. Pairs with an unknown id
    are dropped. Unless the training set contains both classes, all scores are 0.5.
    """
    id_cols = ("left_id", "right_id")
    ordered_pairs = pairs.withColumns(
        {"a_id": F.least(*id_cols), "b_id": F.greatest(*id_cols)}
    )
    referenced_ids = pairs.select(F.explode(F.array(*id_cols)).alias("id")).distinct()
    normalized_listings = materialize(
        _normalize_match_fields(listings.join(referenced_ids, "id", "left_semi"))
    )
    for prefix in ("a_", "b_"):
        ordered_pairs = ordered_pairs.join(
            prefix_columns(normalized_listings, prefix), f"{prefix}id"
        )
    examples = materialize(
        ordered_pairs.select(
            "pair_no",
            role("a_id", F.col("same_place").isNotNull()).alias("role"),
            "same_place",
            array_to_vector(_evidence()).alias("features"),
        )
    )

    train_df = get_training_rows(examples).withColumn(
        "label", F.col("same_place").cast("double")
    )
    if train_df.agg(F.min("label") < F.max("label")).first()[0]:
        regression = GeneralizedLinearRegression(
            family="binomial",
            regParam=REGULARIZATION,
            tol=TOLERANCE,
            maxIter=MAX_PASSES,
        )
        model = regression.fit(train_df)
        if model.summary.numIterations >= MAX_PASSES:
            raise ArithmeticError(
                f"The pair model had not settled after {MAX_PASSES} passes"
            )
        scored_df = model.setPredictionCol("score").transform(examples)
    else:
        scored_df = examples.withColumn("score", F.lit(NEUTRAL_SCORE))
    prediction = (F.col("score") >= NEUTRAL_SCORE).alias("predicted_same")
    return scored_df.select("pair_no", "role", "same_place", "score", prediction)
