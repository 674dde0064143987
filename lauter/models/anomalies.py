"""Unsupervised anomaly scoring of listings based on the rarity of their feature values.

Each feature is a coarse attribute, such as the postal code pattern, evaluated within a context,
such as the country. A value's *surprisal* is the negative log of its relative frequency in that
context. Only surprisal above the context's average adds to a listing's score, so normal variation
within a context is not penalized.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lauter.functions.geo import invalid_point_reason
from lauter.operators.joins import look_up, with_group_totals
from lauter.schemas import COORDINATES, STATE_KEYS
from lauter.scratch import materialize

# Surprisal is in bits. A value must be over four times rarer than typical to affect the score.
FREE_BITS = 2.0
SCORE_DECIMALS = 2
AREA_DEGREES = 5


def _feature_definitions() -> dict[str, tuple[Column, tuple[str, ...]]]:
    """Map each feature name to its value expression and context columns."""

    def length_bucket(column: str) -> Column:
        return F.floor(F.log2(F.length(column) + 1))

    def extract_pattern(column: str) -> Column:
        return F.regexp_replace(F.regexp_replace(column, r"\p{L}", "A"), "[0-9]", "9")

    def extract_symbols(column: str) -> Column:
        matches = F.regexp_extract_all(column, F.lit(r"[^\p{L}\p{M}\p{N} '.&-]"), 0)
        return F.concat_ws("", F.sort_array(F.array_distinct(matches)))

    grid_cell = F.concat_ws(
        ",", *(F.floor(F.col(axis) / AREA_DEGREES) for axis in COORDINATES)
    )
    return {
        "position": (F.coalesce(invalid_point_reason(), grid_cell), STATE_KEYS),
        "state": (F.col("state"), ("country",)),
        "country": (F.col("country"), ()),
        "type": (F.col("brewery_type"), ()),
        "name_length": (length_bucket("name"), ()),
        "name_symbols": (extract_symbols("name"), ()),
        "city_length": (length_bucket("city"), ()),
        "address_length": (length_bucket("address"), ()),
        "website_length": (length_bucket("website_url"), ()),
        "postal_pattern": (extract_pattern("postal_code"), ("country",)),
        "phone_pattern": (extract_pattern("phone"), ("country",)),
    }


def score_anomalies(listings: DataFrame, shown: tuple[str, ...] = ()) -> DataFrame:
    """Return each listing's `id`, `shown` columns, `score`, `main_reason` and `anomaly_rank`.

    Rank 1 is the most anomalous, and ties share a rank. Listings with no rare values have a score
    of 0 and a null reason.
    """
    features = (
        F.struct(
            F.lit(name).alias("trait"),
            F.xxhash64(F.lit(name), *context).alias("context"),
            F.xxhash64(value).alias("value"),
        )
        for name, (value, context) in _feature_definitions().items()
    )
    featurized = materialize(
        listings.select("id", *shown, F.array(*features).alias("traits"))
    )
    feature_values = featurized.select("id", F.inline("traits"))
    anomalies = (
        look_up(
            feature_values,
            _find_rare_values(feature_values),
            ["context", "value"],
            "inner",
        )
        .groupBy("id")
        .agg(
            F.round(F.sum("excess"), SCORE_DECIMALS).alias("score"),
            F.max(F.struct("excess", "trait"))["trait"].alias("main_reason"),
        )
    )
    scored = materialize(
        featurized.drop("traits").join(anomalies, "id", "left").fillna({"score": 0})
    )

    # There are only a few thousand distinct rounded scores, so rank those to avoid a global sort.
    count = F.col("count")
    rank = F.sum(count).over(Window.orderBy(F.desc("score"))) - count + 1
    ranks = scored.groupBy("score").count().select("score", rank.alias("anomaly_rank"))
    return scored.join(F.broadcast(ranks), "score").select(
        *scored.columns, "anomaly_rank"
    )


def _find_rare_values(feature_values: DataFrame) -> DataFrame:
    """Return values that are unusually rare in their context, with `excess` surprisal in bits."""
    count = F.col("count")
    mean_log_count = (F.sum(count * F.log2(count)) / F.sum(count)).alias("typical_bits")
    counts = feature_values.groupBy("context", "value").count()
    return (
        with_group_totals(counts, ["context"], [mean_log_count], spread_by="value")
        .withColumn("excess", F.col("typical_bits") - F.log2(count) - FREE_BITS)
        .filter(F.col("excess") > 0)
        .select("context", "value", "excess")
    )
