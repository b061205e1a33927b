"""Spatial joins between positions and the airport dimension.

The airport dimension is keyed by a three-letter code, so it holds at most
26^3 = 17,576 rows: a proven bound, which makes it the broadcast side of every
join here.  Candidates come from an equi-join on grid cells (see
``functions.geo``); the exact haversine distance then decides.

Nearest-airport searches run in rounds of growing radius.  If a round finds
any airport within its radius, the nearest one overall is among the airports
it compared, so the point is settled; only the rest go on to the next, wider
round.  Most points settle in the first, cheap round.
"""

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import DEFAULT_RADIUS_KM, EARTH_RADIUS_KM
from ..functions.geo import (
    cap_cells,
    cell_of,
    cell_size_for,
    haversine_km,
    iata_of_key,
    nearest_key,
)

# Radii of the search rounds before the final one, in km.
SEARCH_ROUNDS_KM = (10.0, 300.0)
# Rounds for k-nearest ranking, which needs several airports per point.
RANK_ROUNDS_KM = (50.0, 500.0)
HALF_CIRCUMFERENCE_KM = math.pi * EARTH_RADIUS_KM


def _airport_cells(airports: DataFrame, cell_deg: float, versioned: bool = False) -> DataFrame:
    cols = [
        F.col("iata"),
        F.col("lat").alias("_alat"),
        F.col("lon").alias("_alon"),
        cell_of(F.col("lat"), F.col("lon"), cell_deg).alias("_acell" if versioned else "_cell"),
    ]
    if versioned:
        cols += [F.col("valid_from").alias("_vfrom"), F.col("valid_to").alias("_vto")]
    return airports.select(*cols)


def _candidates(points: DataFrame, airports: DataFrame, radius_km: float, how: str,
                lat: str = "lat", lon: str = "lon", at: str = None) -> DataFrame:
    """Points expanded to their search cells and joined with airports there.

    With ``at``, airports are versions with ``valid_from``/``valid_to`` and a
    point only meets the versions valid at its ``at`` time.
    """
    cell_deg = cell_size_for(radius_km)
    expanded = points.withColumn(
        "_cell", F.explode(cap_cells(F.col(lat), F.col(lon), radius_km, cell_deg))
    )
    cells = _airport_cells(airports, cell_deg, versioned=at is not None)
    if at is None:
        joined = expanded.join(F.broadcast(cells), "_cell", how)
    else:
        valid = (F.col("_vfrom") <= F.col(at)) & (F.col("_vto").isNull() | (F.col(at) < F.col("_vto")))
        joined = expanded.join(F.broadcast(cells), (expanded["_cell"] == cells["_acell"]) & valid, how)
    return joined.withColumn(
        "_dist", haversine_km(F.col(lat), F.col(lon), F.col("_alat"), F.col("_alon"))
    )


def radius_join(points: DataFrame, airports: DataFrame, radius_km: float = DEFAULT_RADIUS_KM,
                lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Every (point row, airport) pair at most ``radius_km`` apart, inclusive.

    Keeps the point's columns and adds iata and distance_km.
    """
    pairs = _candidates(points, airports, radius_km, "inner", lat, lon)
    return pairs.where(F.col("_dist") <= radius_km).select(
        *points.columns, "iata", F.col("_dist").alias("distance_km")
    )


def _search_radii(radius_km: float, rounds=SEARCH_ROUNDS_KM) -> list:
    final = min(radius_km, HALF_CIRCUMFERENCE_KM + 1.0)
    return [r for r in rounds if r < final] + [final]


def nearest_within(points: DataFrame, airports: DataFrame,
                   radius_km: float = DEFAULT_RADIUS_KM, at: str = None) -> DataFrame:
    """Nearest airport within ``radius_km`` of each distinct (lat, lon).

    One row per distinct position of ``points``: lat, lon, iata, distance_km.
    Equal distances go to the smallest code; iata and distance_km are NULL
    when no airport is in range.  ``radius_km`` may be ``math.inf``.

    With ``at`` (a timestamp column of ``points``), ``airports`` holds
    versions with valid_from and valid_to, and each distinct (lat, lon, at)
    is searched among the versions valid at that time.
    """
    keys = ["lat", "lon"] + ([at] if at else [])
    pending = points.select(*keys).distinct()
    radii = _search_radii(radius_km)
    settled = []
    for i, r in enumerate(radii):
        pairs = _candidates(pending, airports, r, "left", at=at)
        in_range = F.col("_dist") <= r
        key = F.when(in_range, nearest_key(F.col("_dist"), F.col("iata")))
        best = pairs.groupBy(*keys).agg(
            F.min(key).alias("_key"),
            F.min_by(F.when(in_range, F.col("_dist")), key).alias("distance_km"),
        )
        best = best.select(
            *keys, iata_of_key(F.col("_key")).alias("iata"), "distance_km"
        )
        if i < len(radii) - 1:
            # One row per point; kept so that the settled rows and the next
            # round read one computed round instead of each repeating it.
            # Lost blocks are recomputed from lineage.
            best = best.persist(StorageLevel.MEMORY_AND_DISK)
        if i == len(radii) - 1:
            settled.append(best)
        else:
            settled.append(best.where(F.col("iata").isNotNull()))
            pending = best.where(F.col("iata").isNull()).select(*keys)
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out


def nearest_any_distance(points: DataFrame, airports: DataFrame) -> DataFrame:
    """Nearest airport at any distance for each distinct position."""
    return nearest_within(points, airports, math.inf)


def rank_by_distance(points: DataFrame, airports: DataFrame,
                     radius_km: float = DEFAULT_RADIUS_KM, k: int = 10) -> DataFrame:
    """The ``k`` nearest airports within the radius of each distinct position.

    Ranks are 1..k without gaps, ordered by distance then code.  Rounds of
    growing radius settle a point as soon as one finds ``k`` airports within
    its radius: the ``k`` nearest overall are then all among them.  Within a
    round the per-point limit runs as a window group limit.
    """
    pending = points.select("lat", "lon").distinct()
    radii = _search_radii(radius_km, RANK_ROUNDS_KM)
    w = Window.partitionBy("lat", "lon").orderBy("distance_km", "iata")
    settled = []
    for i, r in enumerate(radii):
        pairs = radius_join(pending, airports, r)
        top = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
            "lat", "lon", "rank", "iata", "distance_km"
        )
        if i == len(radii) - 1:
            settled.append(top)
            break
        top = top.persist(StorageLevel.MEMORY_AND_DISK)
        full = top.where(F.col("rank") == k).select("lat", "lon")
        settled.append(top.join(full, ["lat", "lon"], "left_semi"))
        pending = pending.join(full, ["lat", "lon"], "left_anti")
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out


def airport_counts_within(points: DataFrame, airports: DataFrame,
                          radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Number of airports within the radius of each distinct position (0 if none)."""
    pts = points.select("lat", "lon").distinct()
    pairs = _candidates(pts, airports, radius_km, "left")
    return pairs.groupBy("lat", "lon").agg(
        F.count(F.when(F.col("_dist") <= radius_km, 1)).alias("n_airports")
    )


def airport_pairs_within(airports: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """Unordered pairs of different airports at most ``radius_km`` apart."""
    left = airports.select(F.col("iata").alias("iata_a"), "lat", "lon")
    pairs = radius_join(left, airports, radius_km)
    return pairs.where(F.col("iata_a") < F.col("iata")).select(
        "iata_a", F.col("iata").alias("iata_b"), "distance_km"
    )


def approx_nearest(points: DataFrame, airports: DataFrame,
                   radius_km: float = DEFAULT_RADIUS_KM, snap_km: float = 0.45) -> DataFrame:
    """Nearest airport per position, searched once per snapped grid point.

    Positions are rounded to a grid whose points lie within ``snap_km`` of
    them, and the exact search runs once per grid point; the chosen airport is
    then at most ``2 * snap_km`` farther than the true nearest one.  Its
    distance is recomputed exactly from the position and must stay within the
    radius.
    """
    step_deg = math.degrees(snap_km / EARTH_RADIUS_KM)
    pts = points.select("lat", "lon").distinct()
    snapped = pts.select(
        "lat",
        "lon",
        (F.round(F.col("lat") / step_deg) * step_deg).alias("_slat"),
        (F.round(F.col("lon") / step_deg) * step_deg).alias("_slon"),
    )
    grid = snapped.select(F.col("_slat").alias("lat"), F.col("_slon").alias("lon"))
    best = nearest_within(grid, airports, radius_km + snap_km).select(
        F.col("lat").alias("_slat"), F.col("lon").alias("_slon"), F.col("iata").alias("_iata")
    )
    a = airports.select(F.col("iata").alias("_iata"), F.col("lat").alias("_alat"),
                        F.col("lon").alias("_alon"))
    joined = snapped.join(best, ["_slat", "_slon"]).join(F.broadcast(a), "_iata", "left")
    dist = haversine_km(F.col("lat"), F.col("lon"), F.col("_alat"), F.col("_alon"))
    ok = dist <= radius_km
    return joined.select(
        "lat", "lon", F.when(ok, F.col("_iata")).alias("iata"), F.when(ok, dist).alias("distance_km")
    )
