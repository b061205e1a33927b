"""Point-in-time lookups over the release history of both feeds.

Blocks and airports are kept as versions: a position with the release that
starts it (valid_from) and the release that ends it (valid_to, NULL while
current).  An address at time t is located among the containing blocks that
existed by t, at the version each one had at t; the airport search uses the
airport versions valid at t.  No snapshot is rebuilt per release.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import DEFAULT_RADIUS_KM
from .dimensions import AIRPORT_KEY, BLOCK_KEY, position_history
from .prefix import prefix_matches
from .spatial import nearest_within


def block_versions(parsed_blocks: DataFrame) -> DataFrame:
    return position_history(parsed_blocks, BLOCK_KEY)


def airport_versions(parsed_airports: DataFrame) -> DataFrame:
    return position_history(parsed_airports, AIRPORT_KEY)


def release_times(parsed: DataFrame) -> F.Column:
    """All release times of a feed as a literal array.

    The release calendar has one entry per release (weekly or monthly), so it
    is fetched once as a small aggregate and inlined into the plan.
    """
    row = parsed.select(F.collect_set(F.unix_micros("release_ts")).alias("r")).first()
    micros = sorted(row["r"] or [])
    return F.array(*[F.timestamp_micros(F.lit(m)) for m in micros]) if micros else F.array().cast(
        "array<timestamp>"
    )


def release_in_effect(releases: F.Column, ts: F.Column) -> F.Column:
    """The latest release at or before ``ts``, NULL before the first."""
    return F.array_max(F.filter(releases, lambda r: r <= ts))


def _valid_at(at: F.Column) -> F.Column:
    return (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))


def containing_versions(addresses: DataFrame, versions: DataFrame) -> DataFrame:
    """(ip_long, network, prefix_len, first_ts) for every block ever containing an address."""
    first = versions.groupBy(*BLOCK_KEY).agg(F.min("valid_from").alias("first_ts"))
    return prefix_matches(addresses, first, block_cols=("first_ts",)).select(
        "ip_long", "network", "prefix_len", "first_ts"
    )


def locate_at(address_times: DataFrame, versions: DataFrame, containing: DataFrame = None) -> DataFrame:
    """Each distinct (ip_long, at) located at its longest block existing at ``at``.

    Returns ip_long, at, network, prefix_len, lat, lon; pairs in no block at
    that time are absent.
    """
    pairs = address_times.select("ip_long", "at").distinct()
    if containing is None:
        containing = containing_versions(pairs, versions)
    live = pairs.join(containing, "ip_long").where(F.col("first_ts") <= F.col("at"))
    winner = live.groupBy("ip_long", "at").agg(
        F.max("prefix_len").alias("prefix_len"), F.max_by("network", "prefix_len").alias("network")
    )
    return winner.join(versions, list(BLOCK_KEY)).where(_valid_at(F.col("at"))).select(
        "ip_long", "at", "network", "prefix_len", "lat", "lon"
    )


def assign_at(address_times: DataFrame, versions: DataFrame, airport_vers: DataFrame,
              airport_at: str = "at", radius_km: float = DEFAULT_RADIUS_KM,
              containing: DataFrame = None) -> DataFrame:
    """Located (ip_long, at) pairs with the nearest airport valid at ``airport_at``.

    ``address_times`` has ip_long, at and, if different, the ``airport_at``
    column giving the time whose airports apply.
    """
    keep = ["ip_long", "at"] + ([airport_at] if airport_at != "at" else [])
    located = locate_at(address_times.select(*keep).distinct(), versions, containing)
    if airport_at != "at":
        located = located.join(address_times.select(*keep).distinct(), ["ip_long", "at"])
    else:
        located = located.withColumn("_aat", F.col("at"))
        airport_at = "_aat"
    points = located.select("lat", "lon", airport_at)
    nearest = nearest_within(points, airport_vers, radius_km, at=airport_at)
    out = located.join(nearest, ["lat", "lon", airport_at], "left")
    return out.drop("_aat") if airport_at == "_aat" else out
