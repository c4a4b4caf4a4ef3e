"""Single-linkage clustering of stations into regions by distance."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.geo import chord_km, grid_cell, cartesian_position
from stationflow.operators.components import connected_components
from stationflow.operators.lookup import Lookup
from stationflow.operators.neighbours import find_nearest_donor
from stationflow.schemas import COORDINATES
from stationflow.sources.storage import materialize

LINK_KM = 25.0


def find_regions(stations: DataFrame, link_km: float = LINK_KM) -> DataFrame:
    """Assign each station a ``region_code``, the lowest station code in its connected component.

    Stations within ``link_km`` are connected. Grid cells are small enough that all stations in a
    cell are connected, and each cell is identified by its lowest station code (``patch``). Only
    edges between cells remain to be found, and one edge per pair of cells is enough.
    """
    cell_size = 0.999 * chord_km(link_km) / math.sqrt(3)
    gridded_df = stations.withColumns(cartesian_position()).withColumn(
        "cell", grid_cell(cell_size)
    )
    labelled_df = gridded_df.join(
        gridded_df.groupBy("cell").agg(F.min("station").alias("patch")), "cell"
    )
    members = materialize(
        labelled_df.select("station", *COORDINATES, "cell", "patch"), "patches"
    )

    neighbours = find_nearest_donor(
        seekers=members.join(_find_candidate_cell_pairs(members), "patch"),
        donors=members.selectExpr("patch AS other", *COORDINATES, "station AS offer"),
        on=["other"],
        places=stations,
        radius_km=link_km,
    )
    edges = members.join(neighbours, list(COORDINATES)).selectExpr(
        "patch AS a", "other AS b"
    )
    roots = connected_components(edges).withColumnRenamed("node", "patch")
    return members.join(roots, "patch", "left").selectExpr(
        "station", "coalesce(root, patch) AS region_code"
    )


def with_region(readings: DataFrame, regions: Lookup) -> DataFrame:
    """Add ``region_code``, defaulting to the station code for stations without a region."""
    joined_df = regions.attach(readings, "left")
    return joined_df.withColumn("region_code", F.coalesce("region_code", "station"))


def _find_candidate_cell_pairs(members: DataFrame) -> DataFrame:
    """Pair each ``patch`` with every lower ``other`` within linking range (two cells per axis)."""
    cells = members.select("cell", "patch").distinct()
    nearby_cells = cells
    for axis in range(3):
        indices = F.expr(f"sequence(cell[{axis}] - 2, cell[{axis}] + 2)")
        nearby_cells = nearby_cells.withColumn(f"near_{axis}", F.explode(indices))
    return (
        nearby_cells.selectExpr("patch", "array(near_0, near_1, near_2) AS cell")
        .join(cells.withColumnRenamed("patch", "other"), "cell")
        .filter("other < patch")
        .select("patch", "other")
    )
