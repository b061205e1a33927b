"""Great-circle distance and a latitude/longitude cell grid.

Distances use the haversine formula on a sphere.  The grid turns "within r km
of a point" into an equi-join: every airport sits in one cell, and a point is
expanded to the cells of the bounding box of its search cap, so candidates
come from a hash join instead of a comparison with every airport.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import EARTH_RADIUS_KM

# Cell sizes in degrees that divide both 180 and 360, so rows and columns tile
# the globe exactly and longitude wraps with a modulo.
CELL_SIZES = (0.05, 0.1, 0.125, 0.2, 0.25, 0.5, 1, 2, 3, 4, 5, 6, 9, 10, 12, 15, 18, 20, 30, 36, 45, 60, 90, 180)

# Added to every search cap, in radians (about 6 m), so rounding never drops a
# cell; the exact distance filter after the join removes the excess.
_SLACK_RAD = 1e-6


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 earth_radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance; differences are taken in degrees, then converted."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlon / 2), 2
    )
    return F.lit(2 * earth_radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def cell_size_for(radius_km: float, earth_radius_km: float = EARTH_RADIUS_KM) -> float:
    """Grid size giving a search box of a few cells per side for ``radius_km``."""
    delta_deg = math.degrees(radius_km / earth_radius_km)
    for size in CELL_SIZES:
        if size >= delta_deg / 3:
            return size
    return CELL_SIZES[-1]


def grid_shape(cell_deg: float) -> tuple[int, int]:
    return int(round(180 / cell_deg)), int(round(360 / cell_deg))


def cell_of(lat: Column, lon: Column, cell_deg: float) -> Column:
    """Id of the grid cell holding a position (longitude 180 wraps to -180)."""
    n_rows, n_cols = grid_shape(cell_deg)
    row = F.least(F.floor((lat + 90) / cell_deg), F.lit(n_rows - 1))
    col = F.pmod(F.floor((lon + 180) / cell_deg), F.lit(n_cols))
    return row * n_cols + col


def cap_cells(lat: Column, lon: Column, radius_km: float, cell_deg: float,
              earth_radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Ids of all cells meeting the bounding box of the cap of ``radius_km``.

    The box spans latitude +-delta and longitude +-asin(sin delta / cos lat),
    delta being the angular radius; a cap reaching a pole spans every
    longitude.
    """
    n_rows, n_cols = grid_shape(cell_deg)
    delta = min(radius_km / earth_radius_km + _SLACK_RAD, math.pi)
    delta_deg = math.degrees(delta)
    lat_lo = lat - delta_deg
    lat_hi = lat + delta_deg
    row_lo = F.greatest(F.floor((lat_lo + 90) / cell_deg), F.lit(0))
    row_hi = F.least(F.floor((lat_hi + 90) / cell_deg), F.lit(n_rows - 1))
    ratio = F.lit(math.sin(delta)) / F.cos(F.radians(lat))
    all_lon = (lat_hi >= 90) | (lat_lo <= -90) | (ratio >= 1) | F.lit(delta >= math.pi / 2)
    dlon = F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) + math.degrees(_SLACK_RAD)
    col_lo = F.floor((lon - dlon + 180) / cell_deg)
    col_hi = F.floor((lon + dlon + 180) / cell_deg)
    wide = all_lon | (col_hi - col_lo + 1 >= n_cols)
    first = F.when(wide, F.lit(0)).otherwise(col_lo)
    last = F.when(wide, F.lit(n_cols - 1)).otherwise(col_hi)
    cols = F.transform(F.sequence(first, last), lambda c: F.pmod(c, F.lit(n_cols)))
    rows = F.sequence(row_lo, row_hi)
    return F.flatten(F.transform(rows, lambda r: F.transform(cols, lambda c: r * n_cols + c)))


def iata_rank_code(iata: Column) -> Column:
    """A validated three-letter code as an integer 0..17575 in code order."""
    return (
        (F.ascii(F.substring(iata, 1, 1)) - 65) * 676
        + (F.ascii(F.substring(iata, 2, 1)) - 65) * 26
        + (F.ascii(F.substring(iata, 3, 1)) - 65)
    )


def iata_from_rank_code(code: Column) -> Column:
    return F.concat(
        F.char(F.floor(code / 676) + 65),
        F.char(F.pmod(F.floor(code / 26), F.lit(26)) + 65),
        F.char(F.pmod(code, F.lit(26)) + 65),
    )


def nearest_key(distance_km: Column, iata: Column) -> Column:
    """BIGINT ordering by distance (to the millimetre), then by code.

    Folding both into one fixed-width value lets ``min`` pick the nearest
    airport inside a hash aggregate; distances closer than a millimetre are
    ordered by code.
    """
    return F.floor(distance_km * 1e6).cast("bigint") * 32768 + iata_rank_code(iata)


def iata_of_key(key: Column) -> Column:
    return iata_from_rank_code(F.pmod(key, F.lit(32768)))
