"""Nearest-neighbour search and hotspot detection by coordinates, ignoring place names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.geo import grid_index, is_valid_point
from lauter.operators.components import connected_components
from lauter.operators.joins import with_group_totals
from lauter.operators.neighbours import find_nearest_neighbours
from lauter.plans.cleaning.records import current_listings
from lauter.schemas import COORDINATES
from lauter.scratch import materialize

NEIGHBOUR_RADIUS_KM = 25.0

CELLS_PER_DEGREE = 10
MIN_LISTINGS_PER_CELL = 3

_N_GRID_COLUMNS = 360 * CELLS_PER_DEGREE

# Adjacency is symmetric, so four of the eight directions cover every adjacent pair.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def nearest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbour within 25 km of each listing with valid coordinates."""
    geolocated = current_listings(spark, data_dir).filter(is_valid_point())
    return find_nearest_neighbours(geolocated, NEIGHBOUR_RADIUS_KM)


def _cell_id(row: Column, column: Column) -> Column:
    """Return the row-major cell id. Columns wrap around at the antimeridian."""
    return row * _N_GRID_COLUMNS + F.pmod(
        column + _N_GRID_COLUMNS // 2, F.lit(_N_GRID_COLUMNS)
    )


def _cell_row(cell: str) -> Column:
    return F.floor(F.col(cell) / _N_GRID_COLUMNS)


def _cell_column(cell: str) -> Column:
    return F.pmod(cell, F.lit(_N_GRID_COLUMNS)) - _N_GRID_COLUMNS // 2


def geo_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent dense cells of a 0.1 degree grid into hotspots.

    A hotspot is identified by its southernmost cell, with ties going to the westernmost.
    """
    listing_cell = _cell_id(
        *(grid_index(axis, CELLS_PER_DEGREE) for axis in COORDINATES)
    )
    dense_cells = materialize(
        current_listings(spark, data_dir)
        .filter(is_valid_point())
        .groupBy(listing_cell.alias("node"))
        .agg(F.count("*").alias("n_listings"))
        .filter(F.col("n_listings") >= MIN_LISTINGS_PER_CELL)
    )
    neighbour_ids = (
        _cell_id(_cell_row("node") + dy, _cell_column("node") + dx)
        for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS
    )
    edges = dense_cells.select(
        F.col("node").alias("a"), F.explode(F.array(*neighbour_ids)).alias("b")
    ).join(dense_cells.select(F.col("node").alias("b")), "b", "left_semi")
    labelled_cells = dense_cells.join(
        connected_components(edges), "node", "left"
    ).withColumn("component", F.coalesce("component", "node"))
    aggregates = [
        F.min("node").alias("first_cell"),
        F.count("*").alias("hotspot_cells"),
        F.sum("n_listings").alias("hotspot_listings"),
    ]
    return with_group_totals(
        labelled_cells, ["component"], aggregates, spread_by="node"
    ).select(
        _cell_row("node").alias("cell_row"),
        _cell_column("node").alias("cell_col"),
        "n_listings",
        _cell_row("first_cell").alias("hotspot_row"),
        _cell_column("first_cell").alias("hotspot_col"),
        "hotspot_cells",
        "hotspot_listings",
    )
