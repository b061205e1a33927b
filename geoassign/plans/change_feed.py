"""Published assignments that follow the feeds: each run emits only what it adds or changes.

A run knows the feed lines released and the requests received by its time.  The
state kept between runs has one row per distinct address, with its position and
airport, and one per block position.  A run locates again only addresses that are
new or lie in a block that was added or moved, and searches airports again only
for new positions, unless airports were released.

Each run writes new folders and then a log entry that names them.  The log entry
is the commit: a run that broke off before it is done anew, and a repeated run
changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_RADIUS_KM
from ..operators.dimensions import airport_dimension, network_dimension
from ..operators.prefix import longest_prefix_match, prefix_matches
from ..operators.spatial import nearest_within
from ..session import folder_exists, new_folder, written
from ..sources.feeds import received_between, split_by_day
from .assign import ParsedFeeds

ADDRESSES = "ip_long long, lat double, lon double, iata string"
POSITIONS = "lat double, lon double, iata string"
RUNS = "run_micros long, addresses string, positions string, changes string, blocks string"
LONG_AGO = -(2 ** 62)


class ChangeFeed:
    """Assignments published run by run under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, radius_km: float = DEFAULT_RADIUS_KM):
        self.spark, self.root, self.radius_km = spark, root.rstrip("/"), radius_km

    def _log(self):
        path = f"{self.root}/runs"
        return self.spark.read.schema(RUNS).parquet(path) if folder_exists(self.spark, path) else None

    def last_run(self):
        """Log entry of the latest run, or None: run_micros, addresses, positions, changes, blocks."""
        log = self._log()
        return None if log is None else log.orderBy(F.desc("run_micros")).first()

    def _write(self, rows: DataFrame, name: str, at: int) -> str:
        path = new_folder(self.spark, f"{name}-{at}")
        rows.write.parquet(path)
        return path

    def publish(self, at: int, blocks: DataFrame, airports: DataFrame, requests: DataFrame) -> bool:
        """Run at ``at`` (epoch microseconds); False if a run at or after it was published already.

        ``blocks`` and ``airports`` are parsed feeds with their release times,
        ``requests`` typed valid requests; rows after ``at`` are left out here.
        """
        last = self.last_run()
        if last is not None and at <= last.run_micros:
            return False
        read = self.spark.read
        now, before, long_ago = (
            F.timestamp_micros(F.lit(t)) for t in (at, last.run_micros if last else LONG_AGO, LONG_AGO))
        known = read.parquet(last.addresses) if last else self.spark.createDataFrame([], ADDRESSES)
        dimension = self._write(network_dimension(blocks, now), "published-blocks", at)
        network = read.parquet(dimension)

        positions = self._write(self._positions(last, network, airports, before, now),
                                "published-positions", at)

        arrived = received_between(requests, before, now)
        stale = arrived.select("ip_long").distinct().join(known, "ip_long", "left_anti")
        if last:
            # Logs written before runs kept their blocks name none.
            earlier_blocks = read.parquet(last.blocks) if last.blocks else network_dimension(blocks, before)
            touched = network.where(F.col("last_release_ts") > before).join(
                earlier_blocks, ["network", "prefix_len", "lat", "lon"], "left_anti")
            stale = stale.unionByName(
                prefix_matches(known, touched, block_cols=()).select("ip_long").distinct())
        stale = written(stale, "published-stale")
        located = stale.join(longest_prefix_match(stale, network), "ip_long", "left")
        settled = known.join(stale, "ip_long", "left_anti")
        addresses = self._write(
            settled.select("ip_long", "lat", "lon").unionByName(located.select("ip_long", "lat", "lon"))
            .join(read.parquet(positions), ["lat", "lon"], "left").select("ip_long", "lat", "lon", "iata"),
            "published-addresses", at)

        current = read.parquet(addresses).where("lat is not null").select("ip_long", "iata")
        changes = arrived.dropDuplicates(["request_id"]).join(current, "ip_long").select(
            "request_id", "uuid", F.lit("added").alias("change"),
            F.lit(None).cast("string").alias("iata_before"), "iata")
        if last:
            was_located = F.col("was_lat").isNotNull()
            moved = current.join(known.select("ip_long", F.col("lat").alias("was_lat"),
                                              F.col("iata").alias("iata_before")), "ip_long").where(
                ~was_located | ~F.col("iata").eqNullSafe(F.col("iata_before")))
            earlier = received_between(requests, long_ago, before).join(moved, "ip_long")
            changes = changes.unionByName(earlier.dropDuplicates(["request_id"]).select(
                "request_id", "uuid", F.when(was_located, "changed").otherwise("added").alias("change"),
                "iata_before", "iata"))
        entry = (at, addresses, positions,
                 self._write(changes.select(now.alias("run_ts"), "*"), "published-changes", at),
                 dimension)
        self.spark.createDataFrame([entry], RUNS).coalesce(1).write.mode("append").parquet(f"{self.root}/runs")
        return True

    def _positions(self, last, network: DataFrame, airports: DataFrame, before, now) -> DataFrame:
        """Each block position's airport; those of the last run stay unless airports were released."""
        released = airports.where((F.col("release_ts") > before) & (F.col("release_ts") <= now))
        if last and released.isEmpty():
            kept = self.spark.read.parquet(last.positions)
            network = network.join(kept, ["lat", "lon"], "left_anti")
        else:
            kept = self.spark.createDataFrame([], POSITIONS)
        found = nearest_within(network, airport_dimension(airports, now), self.radius_km)
        return kept.unionByName(found.select("lat", "lon", "iata"))

    def changes(self) -> DataFrame:
        """All published changes: run_ts, request_id, uuid, change, iata_before, iata."""
        return self.spark.read.parquet(*[r.changes for r in self._log().select("changes").collect()])


def assignment_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish at every block release and at the end of the feeds; return all changes."""
    feeds = ParsedFeeds.read(spark, base_dir)
    blocks = written(feeds.blocks.drop("line"), "blocks")
    airports = written(feeds.airports.drop("line"), "airports")
    releases = {r.t for r in blocks.select(F.unix_micros("release_ts").alias("t")).distinct().collect()}
    ends = [df.agg(F.max(F.unix_micros(c))).first()[0] for df, c in (
        (airports, "release_ts"), (feeds.requests, "received_ts"))]
    end = max([t for t in ends if t is not None] + list(releases), default=0)
    requests = split_by_day(feeds.valid_requests().select("request_id", "uuid", "ip_long", "received_ts"))
    feed = ChangeFeed(spark, new_folder(spark, "change-feed"))
    for at in sorted(releases | {end}):
        feed.publish(at, blocks, airports, requests)
    return feed.changes()
