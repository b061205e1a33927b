"""Greedy choice of airports that together reach the most requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import haversine_km
from .spatial import radius_join

PICK = "pick int, iata string, n_new long, share_covered double"


def greedy_hubs(demand: DataFrame, airports: DataFrame, n_hubs: int = 20,
                radius_km: float = 500.0) -> DataFrame:
    """Up to ``n_hubs`` airports, each reaching the most demand that no earlier one reaches.

    ``demand`` has one row per position: lat, lon and n, the number of requests
    there.  Equal counts go to the smallest code; choosing ends when nothing
    more is in reach.  Counts per airport are kept on the driver (there are at
    most 17,576 codes).  A pick takes the positions that it newly covers off the
    counts of the airports around them, so each position is counted once and
    taken off once, however many hubs there are.
    """
    def reached(positions: DataFrame) -> dict[str, int]:
        counts = radius_join(positions, airports, radius_km).groupBy("iata").agg(F.sum("n").alias("n"))
        return {r.iata: r.n for r in counts.collect()}

    total = demand.agg(F.sum("n")).first()[0] or 0
    left, picks, covered = reached(demand), [], 0
    places = {r.iata: (r.lat, r.lon) for r in airports.select("iata", "lat", "lon").collect()}
    while len(picks) < n_hubs and any(left.values()):
        hub = min(left, key=lambda iata: (-left[iata], iata))
        covered += left[hub]
        picks.append((len(picks) + 1, hub, left[hub], covered / total))
        lat, lon = map(F.lit, places[hub])
        near = haversine_km(F.col("lat"), F.col("lon"), lat, lon) <= radius_km
        for iata, n in reached(demand.where(near)).items():
            left[iata] -= n
        demand = demand.where(~near)
    return demand.sparkSession.createDataFrame(picks, PICK)
