"""Predict country and state from coordinates by majority vote over a hierarchical grid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.functions.flags import all_not_null
from lauter.functions.geo import canonical_longitude, grid_index
from lauter.models.holdout import role, get_training_rows
from lauter.operators.joins import look_up
from lauter.operators.ranking import first_per_group, most_frequent_per_group
from lauter.schemas import STATE_KEYS
from lauter.scratch import materialize

# The finest cells are about a kilometre wide. Each coarser grid drops this many bits of the cell
# index, and the last is a single cell for the whole globe.
CELLS_PER_DEGREE = 128
ZOOM_OUTS = (0, 3, 5, 6, 7, 8, 10, 16)

# Require more than one vote, since a single listing may have incorrect coordinates.
MIN_VOTES = 2

_CELL_KEYS = ("row", "col")
_AREA_KEYS = ("zoom_out", "area_row", "area_col")


def _enclosing_areas() -> Column:
    areas = (
        F.struct(
            F.lit(bits).alias("zoom_out"),
            *(F.shiftright(key, bits).alias(f"area_{key}") for key in _CELL_KEYS),
        )
        for bits in ZOOM_OUTS
    )
    return F.inline(F.array(*areas))


def predict_states(geocoded_listings: DataFrame) -> DataFrame:
    """Predict each valid point's state from the smallest enclosing cell with enough training votes.

    Like nearest neighbours, this follows borders closely where listings are dense and loosely
    where they are sparse, but it needs only grouped counts and equi-joins.
    """
    examples = materialize(
        geocoded_listings.select(
            "id",
            role("id", all_not_null(*STATE_KEYS)).alias("role"),
            *STATE_KEYS,
            grid_index(F.col("latitude") + 90, CELLS_PER_DEGREE).alias("row"),
            grid_index(canonical_longitude() + 180, CELLS_PER_DEGREE).alias("col"),
        )
    )
    prediction_cols = {f"predicted_{key}": F.col(key) for key in STATE_KEYS}
    votes = (
        get_training_rows(examples)
        .withColumns(prediction_cols)
        .select(*prediction_cols, _enclosing_areas())
    )
    is_eligible = (F.col("count") >= MIN_VOTES) | (F.col("zoom_out") == ZOOM_OUTS[-1])
    area_predictions = most_frequent_per_group(
        votes, _AREA_KEYS, list(prediction_cols)
    ).filter(is_eligible)

    cells = (
        examples.select(*_CELL_KEYS).distinct().select(*_CELL_KEYS, _enclosing_areas())
    )
    cell_predictions = first_per_group(
        look_up(cells, area_predictions, _AREA_KEYS, "inner"), _CELL_KEYS, ["zoom_out"]
    )
    return look_up(examples, cell_predictions, _CELL_KEYS).select(
        "id", "role", *STATE_KEYS, *prediction_cols
    )
