"""Assignments as of past moments: per event time, between snapshots, per release."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import DEFAULT_RADIUS_KM
from ..functions.time import utc_timestamp
from ..operators.versions import (
    airport_versions,
    assign_at,
    block_versions,
    containing_versions,
    release_in_effect,
    release_times,
)
from ..session import materialize
from .assign import ParsedFeeds

DRIFT_T1 = "2026-07-31 00:00:00"
DRIFT_T2 = "2026-09-30 00:00:00"


class History:
    """Parsed feeds with block and airport versions, checkpointed once."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.feeds = ParsedFeeds.read(spark, base_dir)
        self.blocks = materialize(block_versions(self.feeds.blocks))
        self.airports = materialize(airport_versions(self.feeds.airports))

    def addresses(self) -> DataFrame:
        return self.feeds.valid_requests().select("ip_long").distinct()


def assign_airports_as_of_event(spark: SparkSession, base_dir: str,
                                radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Each valid request located and assigned with the feeds as released at its event time."""
    h = History(spark, base_dir)
    valid = h.feeds.valid_requests().select(
        "request_id", "uuid", "ip_long",
        release_in_effect(release_times(h.feeds.blocks), F.col("event_ts")).alias("at"),
        # Before the first airport release no airport is valid, and none is assigned.
        F.coalesce(release_in_effect(release_times(h.feeds.airports), F.col("event_ts")),
                   F.timestamp_micros(F.lit(0))).alias("aat"),
    )
    assigned = assign_at(valid.where(F.col("at").isNotNull()), h.blocks, h.airports,
                         airport_at="aat", radius_km=radius_km)
    return valid.join(assigned, ["ip_long", "at", "aat"]).select(
        "request_id", "uuid", "prefix_len", "lat", "lon", "iata"
    )


def _iata_at(h: History, moment: str, name: str, radius_km: float) -> DataFrame:
    pairs = h.addresses().withColumn("at", utc_timestamp(moment))
    return assign_at(pairs, h.blocks, h.airports, radius_km=radius_km).select(
        "ip_long", F.col("iata").alias(name)
    )


def assignment_drift(spark: SparkSession, base_dir: str, t1: str = DRIFT_T1, t2: str = DRIFT_T2,
                     radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Distinct valid addresses whose airport differs between the snapshots at t1 and t2."""
    h = History(spark, base_dir)
    addresses = h.addresses()
    both = addresses.join(_iata_at(h, t1, "iata_t1", radius_km), "ip_long", "left").join(
        _iata_at(h, t2, "iata_t2", radius_km), "ip_long", "left"
    )
    return both.where(~F.col("iata_t1").eqNullSafe(F.col("iata_t2")))


def release_reassignments(spark: SparkSession, base_dir: str,
                          radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Per block release after the first, the addresses whose airport it changes.

    An address's assignment can only change at a release that starts a new
    version of one of its containing blocks, so only those releases are
    evaluated; airports are the current dimension.
    """
    h = History(spark, base_dir)
    addresses = h.addresses()
    containing = materialize(containing_versions(addresses, h.blocks))
    events = containing.join(h.blocks.select("network", "prefix_len", "valid_from"),
                             ["network", "prefix_len"]).select(
        "ip_long", F.col("valid_from").alias("at")
    ).distinct()
    current = h.feeds.airport_dimension().select(
        "iata", "lat", "lon",
        F.lit(None).cast("timestamp").alias("_none"),
    )
    current = current.select(
        "iata", "lat", "lon",
        F.timestamp_micros(F.lit(-(2 ** 62))).alias("valid_from"), F.col("_none").alias("valid_to"),
    )
    assigned = assign_at(events, h.blocks, current, radius_km=radius_km, containing=containing)
    states = events.join(assigned.select("ip_long", "at", "iata"), ["ip_long", "at"], "left")
    w = Window.partitionBy("ip_long").orderBy("at")
    first_release = h.feeds.blocks.select(F.min("release_ts")).scalar()
    changes = states.select(
        F.col("at").alias("release_ts"), "ip_long",
        F.lag("iata").over(w).alias("iata_before"), F.col("iata").alias("iata_after"),
    )
    return changes.where(
        (F.col("release_ts") > first_release) & ~F.col("iata_before").eqNullSafe(F.col("iata_after"))
    )
