"""The assignment and the reports computed from it.

``AssignmentRun`` types the feeds once, checkpoints both dimensions and keeps
the lazy per-request plans that the reports share.
"""


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import DEFAULT_RADIUS_KM
from ..functions.geo import haversine_km, iata_rank_code, iata_from_rank_code
from ..functions.time import utc_date, utc_hour
from ..operators.coverage import greedy_hubs
from ..operators.prefix import longest_prefix_match, prefix_matches as containing_blocks
from ..operators.spatial import nearest_any_distance, radius_join
from ..session import written
from .assign import ParsedFeeds, assign, geolocate


class AssignmentRun:
    """Parsed feeds, materialised dimensions and the per-request plans."""

    def __init__(self, spark: SparkSession, base_dir: str, radius_km: float = DEFAULT_RADIUS_KM,
                 as_of=None):
        self.feeds = ParsedFeeds.read(spark, base_dir)
        self.network_dim, self.airport_dim = self.feeds.dimensions(as_of)
        self.radius_km = radius_km

    @property
    def valid(self) -> DataFrame:
        return self.feeds.valid_requests()

    def assigned(self) -> DataFrame:
        """Located valid rows with network, prefix_len, lat, lon, iata, distance_km."""
        return assign(self.valid, self.network_dim, self.airport_dim, self.radius_km)

    def geolocated(self) -> DataFrame:
        return geolocate(self.valid, self.network_dim)

    def with_airport(self) -> DataFrame:
        return self.assigned().where(F.col("iata").isNotNull())


def assign_nearest_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each located valid request row with its nearest airport within 5000 km, or NULL."""
    return AssignmentRun(spark, base_dir).assigned().select("request_id", "uuid", "iata")


def geolocate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid request row at the most specific block containing its address."""
    return AssignmentRun(spark, base_dir).geolocated().select(
        "request_id", "uuid", "ip_long", "network", "prefix_len", "lat", "lon"
    )


def prefix_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every block containing each distinct valid request address."""
    run = AssignmentRun(spark, base_dir)
    return containing_blocks(run.valid, run.network_dim).select(
        "ip_long", "network", "prefix_len", "lat", "lon"
    )


def _located_flags(run: AssignmentRun) -> DataFrame:
    """Valid rows with ``_located``: whether the address lies in some block."""
    located = longest_prefix_match(run.valid, run.network_dim, block_cols=()).select(
        F.col("ip_long").alias("_addr"), F.lit(True).alias("_located")
    )
    valid = run.valid
    return valid.join(located, valid["ip_long"] == located["_addr"], "left").drop("_addr")


def unlocated_user_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid request rows whose address lies in no block."""
    flagged = _located_flags(AssignmentRun(spark, base_dir))
    return flagged.where(F.col("_located").isNull()).select("request_id", "uuid", "ip", "ip_long")


def feed_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and outcome, the number of rows: every row counted exactly once."""
    run = AssignmentRun(spark, base_dir)
    blocks = run.feeds.blocks.select(
        F.lit("block").alias("feed"), F.coalesce("reject_reason", F.lit("valid")).alias("outcome")
    )
    airports = run.feeds.airports.select(
        F.lit("airport").alias("feed"), F.coalesce("reject_reason", F.lit("valid")).alias("outcome")
    )
    rejected = run.feeds.requests.where(F.col("reject_reason").isNotNull()).select(
        F.lit("request").alias("feed"), F.col("reject_reason").alias("outcome")
    )
    # One pass over the valid rows: unlocated rows keep a NULL network.
    valid = assign(run.valid, run.network_dim, run.airport_dim, run.radius_km, how="left").select(
        F.lit("request").alias("feed"),
        F.when(F.col("network").isNull(), F.lit("unlocated"))
        .when(F.col("iata").isNull(), F.lit("no_airport"))
        .otherwise(F.lit("assigned"))
        .alias("outcome"),
    )
    everything = blocks.unionByName(airports).unionByName(rejected).unionByName(valid)
    return everything.groupBy("feed", "outcome").agg(F.count(F.lit(1)).alias("n_rows"))


def airport_catchment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per assigned airport: requests, distinct users, mean and greatest distance."""
    rows = AssignmentRun(spark, base_dir).with_airport()
    per_user = rows.groupBy("iata", "uuid").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("distance_km").alias("_sum"),
        F.max("distance_km").alias("_max"),
    )
    return per_user.groupBy("iata").agg(
        F.sum("_n").alias("n_requests"),
        F.count(F.lit(1)).alias("n_uuids"),
        (F.sum("_sum") / F.sum("_n")).alias("mean_distance_km"),
        F.max("_max").alias("max_distance_km"),
    )


def _daily(run: AssignmentRun) -> DataFrame:
    return run.with_airport().withColumn("day", utc_date(F.col("event_ts")))


def daily_requests_per_airport(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct assigned requests per airport and UTC day of the request."""
    return (
        _daily(AssignmentRun(spark, base_dir))
        .groupBy("day", "iata")
        .agg(F.count_distinct("request_id").alias("n_requests"))
    )


def daily_active_users_per_airport(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct user ids per airport and UTC day of the request."""
    return (
        _daily(AssignmentRun(spark, base_dir))
        .groupBy("day", "iata")
        .agg(F.count_distinct("uuid").alias("n_uuids"))
    )


def top_airports_per_day(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per day, the ``k`` airports with the most distinct assigned requests."""
    daily = daily_requests_per_airport(spark, base_dir)
    w = Window.partitionBy("day").orderBy(F.desc("n_requests"), F.asc("iata"))
    return (
        daily.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", "rank", "iata", "n_requests")
    )


def user_airport_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user id: distinct assigned requests, distinct airports, most frequent airport."""
    rows = AssignmentRun(spark, base_dir).with_airport()
    per_airport = rows.groupBy("uuid", "iata").agg(F.count_distinct("request_id").alias("_n"))
    # Most requests first, then the smallest code, folded into one number.
    order = -F.col("_n") * 32768 + iata_rank_code(F.col("iata"))
    return per_airport.groupBy("uuid").agg(
        F.sum("_n").alias("n_requests"),
        F.count(F.lit(1)).alias("n_airports"),
        iata_from_rank_code(F.pmod(F.min(order), F.lit(32768))).alias("top_iata"),
    )


DISTANCE_BANDS = ((0, 50, "0-50"), (50, 200, "50-200"), (200, 500, "200-500"),
                  (500, 1000, "500-1000"), (1000, 2000, "1000-2000"))


def distance_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Located requests by band of distance to their airport; 'none' when out of range."""
    rows = AssignmentRun(spark, base_dir).assigned()
    d = F.col("distance_km")
    band = F.when(F.col("iata").isNull(), F.lit("none"))
    for lo, hi, name in DISTANCE_BANDS:
        band = band.when((d >= lo) & (d < hi), F.lit(name))
    band = band.otherwise(F.lit("2000-5000"))
    return rows.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n_requests"))


def hourly_unlocated_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC hour of request time: valid rows, unlocated rows and their share."""
    flagged = _located_flags(AssignmentRun(spark, base_dir))
    return (
        flagged.groupBy(utc_hour(F.col("event_ts")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n_valid"),
            F.count(F.when(F.col("_located").isNull(), 1)).alias("n_unlocated"),
        )
        .withColumn("unlocated_share", F.col("n_unlocated") / F.col("n_valid"))
    )


def match_specificity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per winning prefix length: located rows, distinct addresses, and shadowing ones."""
    run = AssignmentRun(spark, base_dir)
    matches = containing_blocks(run.valid, run.network_dim, block_cols=())
    per_address = matches.groupBy("ip_long").agg(
        F.max("prefix_len").alias("prefix_len"), (F.count(F.lit(1)) > 1).alias("_shadow")
    )
    per_address_rows = run.valid.groupBy("ip_long").agg(F.count(F.lit(1)).alias("_rows"))
    joined = per_address.join(per_address_rows, "ip_long")
    return joined.groupBy("prefix_len").agg(
        F.sum("_rows").alias("n_requests"),
        F.count(F.lit(1)).alias("n_addresses"),
        F.count(F.when(F.col("_shadow"), 1)).alias("n_shadowing"),
    )


def requests_per_block(spark: SparkSession, base_dir: str) -> DataFrame:
    """Located rows and distinct user ids per winning block."""
    rows = AssignmentRun(spark, base_dir).geolocated()
    per_user = rows.groupBy("network", "prefix_len", "uuid").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("network", "prefix_len").agg(
        F.sum("_n").alias("n_requests"), F.count(F.lit(1)).alias("n_uuids")
    )


def approx_busiest_blocks(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` blocks with most located rows.

    Counting per block is a partial-then-final aggregate, cheap enough to be
    exact; the top-k is taken per partition and merged.
    """
    rows = AssignmentRun(spark, base_dir).geolocated()
    counts = rows.groupBy("network", "prefix_len").agg(F.count(F.lit(1)).alias("n_requests_est"))
    return counts.orderBy(F.desc("n_requests_est"), "network", "prefix_len").limit(k)


def approx_distinct_users_per_airport(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct user ids per assigned airport (1% error)."""
    rows = AssignmentRun(spark, base_dir).with_airport()
    return rows.groupBy("iata").agg(F.approx_count_distinct("uuid", 0.01).alias("n_uuids_est"))


def approx_distance_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per assigned airport: rows and approximate median and 90th percentile distance."""
    rows = AssignmentRun(spark, base_dir).with_airport()
    q = F.percentile_approx("distance_km", [0.5, 0.9], 10000)
    return rows.groupBy("iata").agg(F.count(F.lit(1)).alias("n_requests"), q.alias("_q")).select(
        "iata", "n_requests", F.col("_q")[0].alias("p50_km"), F.col("_q")[1].alias("p90_km")
    )


def assignment_audit_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                            seed: int = 20260701) -> DataFrame:
    """Each assignment row kept independently with probability ``fraction``."""
    rows = AssignmentRun(spark, base_dir).assigned()
    return rows.sample(withReplacement=False, fraction=fraction, seed=seed).select(
        "request_id", "uuid", "iata"
    )


def expanding_radius_assignment(spark: SparkSession, base_dir: str,
                                first_radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Every located row with the nearest airport, found by doubling the search radius.

    The radius reported is the smallest ``first_radius_km * 2^j`` holding an
    airport; the airport within it is the nearest overall.
    """
    run = AssignmentRun(spark, base_dir)
    nearest = nearest_any_distance(run.network_dim, run.airport_dim)
    d = F.col("distance_km")
    steps = F.greatest(F.lit(0.0), F.ceil(F.log2(d / first_radius_km)))
    found = F.when(d.isNotNull(), F.lit(first_radius_km) * F.pow(F.lit(2.0), steps))
    per_point = nearest.select("lat", "lon", "iata", "distance_km", found.alias("found_radius_km"))
    return run.geolocated().join(per_point, ["lat", "lon"]).select(
        "request_id", "uuid", "iata", "distance_km", "found_radius_km"
    )


def uncovered_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Block positions with no airport in range, with their blocks and located rows."""
    from .assign import block_airport_map

    run = AssignmentRun(spark, base_dir)
    mapped = block_airport_map(run.network_dim, run.airport_dim, run.radius_km)
    uncovered = mapped.where(F.col("iata").isNull()).groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("n_blocks")
    )
    per_point = run.geolocated().groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n_requests"))
    return uncovered.join(per_point, ["lat", "lon"], "left").select(
        "lat", "lon", "n_blocks", F.coalesce("n_requests", F.lit(0)).alias("n_requests")
    )


def airport_nearby_users(spark: SparkSession, base_dir: str, radius_km: float = 100.0) -> DataFrame:
    """Per airport: located rows and distinct user ids within ``radius_km``.

    Rows are first reduced to counts by user id and position.  Each position's
    airports travel as one array to the partition of the user id, so the many
    pairs of user id and airport are counted where they arise.
    """
    run = AssignmentRun(spark, base_dir)
    users = written(run.valid.groupBy("uuid", "ip_long").agg(F.count(F.lit(1)).alias("_n")), "address-users")
    visits = written(geolocate(users, run.network_dim).groupBy("uuid", "lat", "lon").agg(
        F.sum("_n").alias("_n")), "position-users")
    # Fixed numbers of partitions: small rows give many pairs here, so partitions must not be merged.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    positions = visits.repartition(parts, "lat", "lon").groupBy("lat", "lon").agg(F.sum("_n").alias("_n"))
    near = written(radius_join(positions, run.airport_dim, radius_km).groupBy("lat", "lon").agg(
        F.max("_n").alias("_n"), F.collect_list(iata_rank_code(F.col("iata")).cast("int")).alias("_codes")),
        "nearby-airports")
    requests = near.select(F.explode("_codes").alias("_code"), "_n").groupBy("_code").agg(
        F.sum("_n").alias("n_requests"))
    reached = visits.select("uuid", "lat", "lon").join(near, ["lat", "lon"]).select("uuid", "_codes").repartition(
        parts, "uuid").select("uuid", F.explode("_codes").alias("_code")).distinct()
    counts = reached.groupBy("_code").agg(F.count(F.lit(1)).alias("n_uuids")).join(requests, "_code").withColumn(
        "iata", iata_from_rank_code(F.col("_code")))
    return run.airport_dim.select("iata").join(counts, "iata", "left").select(
        "iata",
        F.coalesce("n_requests", F.lit(0)).cast("bigint").alias("n_requests"),
        F.coalesce("n_uuids", F.lit(0)).cast("bigint").alias("n_uuids"),
    )


def impossible_travel(spark: SparkSession, base_dir: str, min_km: float = 100.0,
                      max_speed_kmh: float = 1000.0, bucket_hours: int = 24) -> DataFrame:
    """Consecutive requests of one user id too far apart for the time between them.

    A user's requests are ordered by (event_ts, request_id).  Ordering a very
    active id in one window would put all its rows in one task, so the
    ordering runs per (uuid, time bucket); the first request of a bucket takes
    its predecessor from a table with one row per (uuid, bucket).
    """

    run = AssignmentRun(spark, base_dir)
    rows = run.geolocated().dropDuplicates(["request_id"]).select(
        "uuid", "request_id", "event_ts", "lat", "lon"
    )
    staged = rows.withColumn("_key", F.struct("event_ts", "request_id"))
    bucket = F.floor(F.unix_micros("event_ts") / (bucket_hours * 3_600_000_000))
    w = Window.partitionBy("uuid", "_b").orderBy("_key")
    staged = staged.withColumn("_b", bucket)
    prev = F.lag(F.struct("event_ts", "request_id", "lat", "lon")).over(w)
    staged = staged.withColumn("_prev", prev)
    last_per_bucket = staged.groupBy("uuid", "_b").agg(
        F.max(F.struct(F.col("_key").alias("k"), F.struct("event_ts", "request_id", "lat", "lon").alias("v"))).alias("_last")
    )
    wb = Window.partitionBy("uuid").orderBy("_b")
    carry = last_per_bucket.select("uuid", "_b", F.lag(F.col("_last.v")).over(wb).alias("_carry"))
    joined = staged.join(carry, ["uuid", "_b"], "left")
    previous = F.coalesce(F.col("_prev"), F.col("_carry"))
    pairs = joined.where(previous.isNotNull()).select(
        "uuid", "request_id", previous["request_id"].alias("prev_request_id"),
        haversine_km(previous["lat"], previous["lon"], F.col("lat"), F.col("lon")).alias("distance_km"),
        ((F.unix_micros("event_ts") - F.unix_micros(previous["event_ts"])) / 3.6e9).alias("hours"),
    )
    return pairs.where(
        (F.col("distance_km") >= min_km) & (F.col("distance_km") > max_speed_kmh * F.col("hours"))
    )


def impute_unlocated_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """A predicted position for each valid address in no block, from its address neighbours."""
    from ..operators.blocks import impute_positions

    run = AssignmentRun(spark, base_dir)
    return impute_positions(run.valid.select("ip_long"), run.network_dim)


def hub_airport_selection(spark: SparkSession, base_dir: str, n_hubs: int = 20,
                          radius_km: float = 500.0) -> DataFrame:
    """Hub airports, each bringing the most further requests within ``radius_km`` of a hub."""
    run = AssignmentRun(spark, base_dir)
    per_address = run.valid.groupBy("ip_long").agg(F.count_distinct("request_id").alias("n"))
    located = longest_prefix_match(per_address, run.network_dim)
    demand = written(per_address.join(located, "ip_long").groupBy("lat", "lon").agg(
        F.sum("n").alias("n")), "demand")
    return greedy_hubs(demand, run.airport_dim, n_hubs, radius_km)
