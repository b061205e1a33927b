"""Typing of the three raw feeds, with one reject reason per bad line.

Every input row is kept.  Typed columns are NULL when the line is rejected,
and ``reject_reason`` names the first rule the line breaks, in this order:
'field_count'; then 'bad_cidr', 'bad_iata' or 'bad_ip'; then 'bad_latitude';
then 'bad_longitude'.  Header lines are ordinary rejected lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.fields import part_count, parts, split_fields
from ..functions.ipv4 import ipv4_to_long, parse_cidr
from ..functions.values import iata_code, latitude, longitude

BLOCK_FIELDS = 3
AIRPORT_FIELDS = 3
REQUEST_FIELDS = 2


def _reason(*checks):
    expr = None
    for failed, name in checks:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def _finish(staged: DataFrame, original: list, reason, outputs: dict) -> DataFrame:
    """Emit the typed row through a one-row generator.

    A filter on the result (say ``reject_reason IS NULL``) cannot be pushed
    below a generator, so the parse is evaluated once per line instead of
    being copied into the pushed-down condition.
    """
    staged = staged.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    row = F.struct(
        *[F.col(c) for c in original],
        *[F.when(ok, value).alias(name) for name, value in outputs.items()],
        F.col("reject_reason"),
    )
    return staged.select(F.inline(F.array(row)))


def parse_block_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds network, prefix_len, lat, lon, host_bits_set and reject_reason."""
    line = F.col(line_col)
    cidr, lat, lon = parts(line, BLOCK_FIELDS)
    staged = df.select(
        *df.columns,
        part_count(line, ",").alias("_n"),
        parse_cidr(cidr).alias("_cidr"),
        latitude(lat).alias("_lat"),
        longitude(lon).alias("_lon"),
    )
    reason = _reason(
        (F.col("_n") != BLOCK_FIELDS, "field_count"),
        (F.col("_cidr").isNull(), "bad_cidr"),
        (F.col("_lat").isNull(), "bad_latitude"),
        (F.col("_lon").isNull(), "bad_longitude"),
    )
    return _finish(staged, df.columns, reason, {
        "network": F.col("_cidr.network"),
        "prefix_len": F.col("_cidr.prefix_len"),
        "lat": F.col("_lat"),
        "lon": F.col("_lon"),
        "host_bits_set": F.col("_cidr.address") != F.col("_cidr.network"),
    })


def parse_airport_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds iata (trimmed, never upper-cased), lat, lon and reject_reason."""
    line = F.col(line_col)
    code, lat, lon = parts(line, AIRPORT_FIELDS)
    staged = df.select(
        *df.columns,
        part_count(line, ",").alias("_n"),
        iata_code(code).alias("_iata"),
        latitude(lat).alias("_lat"),
        longitude(lon).alias("_lon"),
    )
    reason = _reason(
        (F.col("_n") != AIRPORT_FIELDS, "field_count"),
        (F.col("_iata").isNull(), "bad_iata"),
        (F.col("_lat").isNull(), "bad_latitude"),
        (F.col("_lon").isNull(), "bad_longitude"),
    )
    return _finish(staged, df.columns, reason, {
        "iata": F.col("_iata"), "lat": F.col("_lat"), "lon": F.col("_lon"),
    })


def parse_request_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds uuid and ip (both verbatim), ip_long and reject_reason."""
    line = F.col(line_col)
    uuid, ip = parts(line, REQUEST_FIELDS)
    staged = df.select(
        *df.columns,
        part_count(line, ",").alias("_n"),
        uuid.alias("_uuid"),
        ip.alias("_ip"),
    ).withColumn("_ip_long", ipv4_to_long(F.col("_ip")))
    reason = _reason(
        (F.col("_n") != REQUEST_FIELDS, "field_count"),
        (F.col("_ip_long").isNull(), "bad_ip"),
    )
    return _finish(staged, df.columns, reason, {
        "uuid": F.col("_uuid"), "ip": F.col("_ip"), "ip_long": F.col("_ip_long"),
    })


def feed_line_split(blocks: DataFrame, airports: DataFrame, requests: DataFrame) -> DataFrame:
    """Every line of the three feeds cut into fields, with its id and field count."""

    def one(df, feed, id_col):
        fields = split_fields(F.col("line"))
        return df.select(
            F.lit(feed).alias("feed"),
            F.col(id_col).alias("line_id"),
            fields.alias("fields"),
            F.size(fields).alias("n_fields"),
        )

    return one(blocks, "block", "block_line_id").unionByName(
        one(airports, "airport", "airport_line_id")
    ).unionByName(one(requests, "request", "request_id"))


def reject_report(blocks: DataFrame, airports: DataFrame, requests: DataFrame) -> DataFrame:
    """Rejected lines of all three feeds as (feed, line_id, line, reject_reason)."""

    def one(parsed, feed, id_col):
        return parsed.where(F.col("reject_reason").isNotNull()).select(
            F.lit(feed).alias("feed"),
            F.col(id_col).alias("line_id"),
            "line",
            "reject_reason",
        )

    return one(parse_block_lines(blocks), "block", "block_line_id").unionByName(
        one(parse_airport_lines(airports), "airport", "airport_line_id")
    ).unionByName(one(parse_request_lines(requests), "request", "request_id"))
