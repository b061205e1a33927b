"""Reports on the raw feeds: typing, validation, rejects and delivery.

Each function takes the Spark session and the folder holding the feed tables
and returns a lazy DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.fields import part_count, parts
from ..functions.ipv4 import bits32, ipv4_to_long, last_address, parse_cidr
from ..functions.time import utc_date
from ..functions.values import fold_user_id, iata_code, latitude, longitude
from ..operators.parse import (
    feed_line_split as split_feed_lines,
    parse_airport_lines as parse_airports,
    parse_block_lines as parse_blocks,
    parse_request_lines as parse_requests,
    reject_report,
)
from ..operators.prefix import expand_prefixes as expand
from ..sources.feeds import AIRPORTS, BLOCKS, REQUESTS, read_feeds, read_table


def parse_block_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every block line typed into network, prefix length and position, or rejected."""
    return parse_blocks(read_table(spark, base_dir, BLOCKS)).select(
        "block_line_id", "release_ts", "network", "prefix_len", "lat", "lon", "reject_reason"
    )


def parse_airport_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every airport line typed into code and position, or rejected."""
    return parse_airports(read_table(spark, base_dir, AIRPORTS)).select(
        "airport_line_id", "release_ts", "iata", "lat", "lon", "reject_reason"
    )


def parse_request_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request line typed into user id and address, or rejected."""
    return parse_requests(read_table(spark, base_dir, REQUESTS)).select(
        "request_id", "event_ts", "received_ts", "uuid", "ip", "ip_long", "reject_reason"
    )


def feed_line_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of the three feeds cut into its fields."""
    return split_feed_lines(*read_feeds(spark, base_dir))


def feed_reject_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rejected lines of the three feeds with the first rule each breaks."""
    return reject_report(*read_feeds(spark, base_dir))


def _second_fields(requests: DataFrame) -> DataFrame:
    line = F.col("line")
    return requests.where(part_count(line, ",") == 2).select(parts(line, 2)[1].alias("ip"))


def encode_ipv4(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct address text of two-field request lines: value and 32-bit form."""
    texts = _second_fields(read_table(spark, base_dir, REQUESTS)).distinct()
    value = ipv4_to_long(F.col("ip"))
    return texts.select("ip", value.alias("ip_long"), bits32(value).alias("ip_bits"))


def normalize_cidr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct CIDR text of three-field block lines in canonical form."""
    line = F.col("line")
    texts = (
        read_table(spark, base_dir, BLOCKS)
        .where(part_count(line, ",") == 3)
        .select(parts(line, 3)[0].alias("cidr"))
        .distinct()
    )
    c = parse_cidr(F.col("cidr"))
    staged = texts.select("cidr", c.alias("_c"))
    plen = F.col("_c.prefix_len")
    return staged.select(
        "cidr",
        F.col("_c.network").alias("network"),
        plen.alias("prefix_len"),
        F.substring(bits32(F.col("_c.address")), F.lit(1), plen).alias("prefix_bits"),
        F.col("_c.network").alias("first_address"),
        last_address(F.col("_c.network"), plen).alias("last_address"),
        (F.col("_c.address") != F.col("_c.network")).alias("host_bits_set"),
    )


def expand_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct valid request address fanned out to its 32 possible blocks."""
    valid = parse_requests(read_table(spark, base_dir, REQUESTS)).where("reject_reason IS NULL")
    return expand(valid.select("ip_long").distinct()).select("ip_long", "prefix_len", "network")


def validate_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latitude and longitude of every three-field block and airport line, checked."""
    blocks, airports, _ = read_feeds(spark, base_dir)

    def one(df, feed, id_col):
        line = F.col("line")
        _, lat_text, lon_text = parts(line, 3)
        return df.where(part_count(line, ",") == 3).select(
            F.lit(feed).alias("feed"),
            F.col(id_col).alias("line_id"),
            latitude(lat_text).alias("lat"),
            longitude(lon_text).alias("lon"),
        )

    both = one(blocks, "block", "block_line_id").unionByName(
        one(airports, "airport", "airport_line_id")
    )
    return both.withColumn("coord_valid", F.col("lat").isNotNull() & F.col("lon").isNotNull())


def validate_iata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct code text of three-field airport lines and the accepted code."""
    line = F.col("line")
    texts = (
        read_table(spark, base_dir, AIRPORTS)
        .where(part_count(line, ",") == 3)
        .select(parts(line, 3)[0].alias("raw"))
        .distinct()
    )
    return texts.select("raw", iata_code(F.col("raw")).alias("iata"))


def redelivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request ids delivered more than once, with their number of copies."""
    return (
        read_table(spark, base_dir, REQUESTS)
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def request_lateness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day of arrival: rows, late rows (over 10 minutes), early rows, worst lateness."""
    requests = read_table(spark, base_dir, REQUESTS)
    lateness = (F.unix_micros("received_ts") - F.unix_micros("event_ts")) / 1e6
    return (
        requests.select(utc_date(F.col("received_ts")).alias("day"), lateness.alias("_late"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("_late") > 600, 1)).alias("n_late"),
            F.count(F.when(F.col("_late") < 0, 1)).alias("n_early"),
            F.max("_late").alias("max_lateness_s"),
        )
    )


def _valid_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_requests(read_table(spark, base_dir, REQUESTS)).where("reject_reason IS NULL")


def uuid_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """User ids differing only by ASCII case or padding, which jobs keep apart.

    Distinct spellings are found with a map-side partial aggregate first, so a
    very active id costs one row per partition, not one per request.
    """
    valid = _valid_requests(spark, base_dir)
    per_spelling = valid.groupBy("uuid").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_spelling.groupBy(fold_user_id(F.col("uuid")).alias("folded_uuid"))
        .agg(F.count(F.lit(1)).alias("n_spellings"), F.sum("_n").alias("n_requests"))
        .where(F.col("n_spellings") >= 2)
    )


def shared_addresses(spark: SparkSession, base_dir: str, min_uuids: int = 20) -> DataFrame:
    """Addresses used by at least ``min_uuids`` distinct user ids."""
    valid = _valid_requests(spark, base_dir)
    per_pair = valid.groupBy("ip_long", "uuid").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_pair.groupBy("ip_long")
        .agg(F.count(F.lit(1)).alias("n_uuids"), F.sum("_n").alias("n_requests"))
        .where(F.col("n_uuids") >= min_uuids)
    )


def uuid_address_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (user id, address): first and last seen, and distinct requests."""
    valid = _valid_requests(spark, base_dir)
    return valid.groupBy("uuid", "ip_long").agg(
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        F.count_distinct("request_id").alias("n_requests"),
    )
