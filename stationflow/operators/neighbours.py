"""Exact nearest-neighbour search that avoids all-pairs comparisons in dense areas.

Query points (``seekers``) are joined to donors on spatial grid cells, with co-located stations
deduplicated. Sparse cells are searched directly. Dense cells are subdivided until sparse, and each
query point keeps only the subcells that could still contain its nearest donor.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.geo import (
    AXES,
    great_circle_km,
    grid_cell,
    cartesian_position,
)
from stationflow.operators.lookup import Lookup
from stationflow.operators.reshape import average_by_key, union_all
from stationflow.schemas import COORDINATES, KEY
from stationflow.sources.storage import materialize

MAX_SPOTS_PER_CELL = 32

_SUBDIVISION = 4
# Round distances to the micrometre so that floating-point error does not break ties.
_MICROMETRES_PER_KM = 1e9
_SLACK_KM = 1e-8


def impute_from_nearest(
    readings: DataFrame, stations: DataFrame, columns: Sequence[str], radius_km: float
) -> DataFrame:
    """Average each column by station and timestamp, imputing nulls from the nearest station.

    ``<column>_from`` identifies the station that measured the value. Ties go to the lowest station
    code. Stations missing from ``stations`` are neither imputed nor used as donors.
    """
    means = materialize(
        average_by_key(readings, columns).join(stations, "station", "left"), "means"
    )
    unpivoted_df = means.filter(F.isnotnull("latitude")).unpivot(
        [*KEY, *COORDINATES], list(columns), "sensor", "value"
    )
    nearest_donors = find_nearest_donor(
        seekers=unpivoted_df.filter(F.isnull("value")),
        donors=unpivoted_df.filter(F.isnotnull("value")).withColumn(
            "offer", F.struct("station", "value")
        ),
        on=["ts", "sensor"],
        places=stations,
        radius_km=radius_km,
    )
    donor_values = nearest_donors.groupBy("ts", *COORDINATES).agg(
        *(
            F.max(F.when(F.col("sensor") == c, F.col("offer"))).alias(f"{c}_offer")
            for c in columns
        )
    )
    imputed_columns = []
    for name in columns:
        source_station = F.when(F.isnotnull(name), F.col("station"))
        imputed_columns += [
            F.coalesce(name, f"{name}_offer.value").alias(name),
            F.coalesce(source_station, f"{name}_offer.station").alias(f"{name}_from"),
        ]
    return means.join(donor_values, ["ts", *COORDINATES], "left").select(
        *KEY, *imputed_columns
    )


def find_nearest_donor(
    seekers: DataFrame,
    donors: DataFrame,
    on: Sequence[str],
    places: DataFrame,
    radius_km: float,
    max_spots_per_cell: int = MAX_SPOTS_PER_CELL,
) -> DataFrame:
    """Return the nearest donor's ``offer`` per distinct ``on`` key and location in ``seekers``.

    Donors must match on the ``on`` columns and lie within ``radius_km``. Ties go to the lowest
    ``offer``. ``places`` is used to size the grid and must contain all donor coordinates.
    """
    query_keys = [*on, *COORDINATES]
    cell_size = 2.0 * radius_km
    locations = places.select(*COORDINATES).distinct().withColumns(cartesian_position())
    donors = (
        donors.groupBy(*query_keys)
        .agg(F.min("offer").alias("offer"))
        .withColumns(cartesian_position())
    )
    candidates = _explode_candidate_cells(
        seekers.select(*query_keys).distinct(), radius_km, cell_size
    )

    pair_dfs = []
    while True:
        locations, donors = (
            df.withColumn("cell", _cell_join_key(grid_cell(cell_size)))
            for df in (locations, donors)
        )
        is_dense = (F.count("*") > max_spots_per_cell) & F.lit(cell_size > _SLACK_KM)
        cell_lookup = Lookup(
            locations.groupBy("cell").agg(is_dense.alias("is_crowded")), ["cell"]
        )
        candidates = cell_lookup.attach(candidates)
        pair_dfs.append(_compare(candidates.filter("NOT is_crowded"), donors, on))
        if cell_lookup.table.filter("is_crowded").isEmpty():
            break
        locations, donors = (
            materialize(
                cell_lookup.attach(df).filter("is_crowded").drop("is_crowded"), "crowd"
            )
            for df in (locations, donors)
        )
        cell_size /= _SUBDIVISION
        subcells = _refine_candidate_cells(
            candidates.filter("is_crowded"), donors, on, cell_size, radius_km
        )
        candidates = materialize(subcells, "leads")

    return (
        union_all(pair_dfs)
        .filter(F.col("km") <= radius_km)
        .groupBy(*query_keys)
        .agg(F.min(F.struct("km", "offer"))["offer"].alias("offer"))
    )


def _explode_candidate_cells(
    seekers: DataFrame, radius_km: float, cell_size: float
) -> DataFrame:
    """Return one row per query point and cell that overlaps its search radius's bounding cube."""
    candidates = seekers.withColumns(cartesian_position())
    for axis in AXES:
        min_index, max_index = (
            F.floor((F.col(axis) + offset) / cell_size)
            for offset in (-radius_km, radius_km)
        )
        candidates = candidates.withColumn(
            f"cell_{axis}", F.explode(F.sequence(min_index, max_index))
        )
    cell = F.array(*(f"cell_{axis}" for axis in AXES))
    return candidates.select(*seekers.columns, _cell_join_key(cell).alias("cell"))


def _cell_join_key(cell: Column) -> Column:
    """Hash a cell into a compact join key. Collisions only add extra candidates to check."""
    return F.xxhash64(cell)


def _refine_candidate_cells(
    leads: DataFrame,
    donors: DataFrame,
    on: Sequence[str],
    cell_size: float,
    radius_km: float,
) -> DataFrame:
    """Subdivide candidate cells, pruning subcells that cannot contain the nearest donor."""
    bounding_boxes = donors.groupBy(
        *on, "cell", _cell_join_key(grid_cell(cell_size)).alias("part")
    ).agg(
        *(
            F.expr(f"{bound}({axis}) AS {bound}_{axis}")
            for axis in AXES
            for bound in ("min", "max")
        )
    )
    min_dist_sq = " + ".join(
        f"pow(greatest(min_{a} - {a}, {a} - max_{a}, 0), 2)" for a in AXES
    )
    max_dist_sq = " + ".join(
        f"pow(greatest({a} - min_{a}, max_{a} - {a}), 2)" for a in AXES
    )
    upper_bound_km = F.min(F.sqrt(F.expr(max_dist_sq))).over(
        Window.partitionBy(*on, *COORDINATES)
    )
    return (
        leads.join(bounding_boxes, [*on, "cell"])
        .withColumns(cartesian_position())
        .withColumn("limit_km", F.least(upper_bound_km, F.lit(radius_km)) + _SLACK_KM)
        .filter(F.sqrt(F.expr(min_dist_sq)) <= F.col("limit_km"))
        .select(*on, *COORDINATES, F.col("part").alias("cell"))
    )


def _compare(leads: DataFrame, donors: DataFrame, on: Sequence[str]) -> DataFrame:
    donor_values = donors.selectExpr(
        *on, "cell", "offer", "latitude AS at_lat", "longitude AS at_lon"
    )
    distance_km = great_circle_km(*map(F.col, (*COORDINATES, "at_lat", "at_lon")))
    rounded_km = F.rint(distance_km * _MICROMETRES_PER_KM) / _MICROMETRES_PER_KM
    return leads.join(donor_values, [*on, "cell"]).select(
        *on, *COORDINATES, rounded_km.alias("km"), "offer"
    )
