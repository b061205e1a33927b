"""Scheduled daily assignment that appends each received day once.

Each run takes the request rows received on one UTC day after the recorded
high-water mark, assigns them against a prepared lookup table and replaces
that day's output folder; then it records the day's high-water mark.  A
failed or repeated run of a day therefore leaves exactly one copy of it.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_DAY
from ..operators.parse import parse_request_lines
from ..operators.ranges import RangeTable
from ..session import folder_exists, new_folder
from ..sources.feeds import REQUESTS, split_by_day, table_path
from ..streaming.jobs import assign_rows, assignment_lookup
from .assign import ParsedFeeds

EPOCH = dt.date(1970, 1, 1)


def _runs(spark: SparkSession, state_dir: str):
    path = f"{state_dir}/runs"
    return spark.read.parquet(path) if folder_exists(spark, path) else None


def high_water_mark(spark: SparkSession, state_dir: str):
    """Largest received_ts (epoch micros) handled so far, or None."""
    runs = _runs(spark, state_dir)
    if runs is None:
        return None
    return runs.agg(F.max("hwm_micros")).first()[0]


def pending_days(spark: SparkSession, requests: DataFrame, state_dir: str) -> list:
    """UTC days with rows received after the high-water mark, oldest first."""
    hwm = high_water_mark(spark, state_dir)
    pending = requests if hwm is None else requests.where(
        F.col("received_ts") > F.timestamp_micros(F.lit(hwm)))
    days = pending.select(F.floor(F.unix_micros("received_ts") / MICROS_PER_DAY).alias("d")).distinct()
    return sorted(EPOCH + dt.timedelta(days=int(r.d)) for r in days.collect())


def run_day(spark: SparkSession, requests: DataFrame, lookup: RangeTable, out_dir: str,
            state_dir: str, day: dt.date) -> dt.date:
    """Assign the rows received on ``day`` and replace that day's output.

    The high-water mark recorded is the latest arrival among these rows.  Rows
    that arrive later on the same day make it pending again, and it is replaced whole.
    """
    start = (day - EPOCH).days * MICROS_PER_DAY
    rows = requests.where(
        (F.col("received_ts") >= F.timestamp_micros(F.lit(start)))
        & (F.col("received_ts") < F.timestamp_micros(F.lit(start + MICROS_PER_DAY)))
    )
    latest = rows.agg(F.coalesce(F.max(F.unix_micros("received_ts")), F.lit(start))).first()[0]
    valid = parse_request_lines(rows).where(F.col("reject_reason").isNull())
    out = assign_rows(valid, lookup).select("request_id", "uuid", "iata")
    out.write.mode("overwrite").parquet(f"{out_dir}/received_day={day.isoformat()}")
    mark = spark.createDataFrame([(latest, day.isoformat())], "hwm_micros long, day string")
    mark.write.mode("overwrite").parquet(f"{state_dir}/runs/day={day.isoformat()}")
    return day


def run_until_current(spark: SparkSession, requests: DataFrame, lookup: RangeTable, out_dir: str,
                      state_dir: str) -> list:
    """Run each pending day in order, as a daily schedule would.

    When several days are pending, their rows are split by day first, so that
    each run reads its own day instead of the whole table.
    """
    days = pending_days(spark, requests, state_dir)
    if len(days) > 1:
        start = F.timestamp_micros(F.lit((days[0] - EPOCH).days * MICROS_PER_DAY))
        requests = split_by_day(requests.where(F.col("received_ts") >= start))
    for day in days:
        rows = requests.where(F.col("received_day") == F.lit(day)) if len(days) > 1 else requests
        run_day(spark, rows, lookup, out_dir, state_dir, day)
    return days


def read_output(spark: SparkSession, out_dir: str) -> DataFrame:
    out = spark.read.parquet(out_dir)
    return out.select("request_id", "uuid", "iata", F.col("received_day").cast("date").alias("received_day"))


def incremental_assign_nearest_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the daily job over every received day into new folders; return its output."""
    feeds = ParsedFeeds.read(spark, base_dir)
    network_dim, airport_dim = feeds.dimensions()
    lookup = assignment_lookup(network_dim, airport_dim)
    requests = spark.read.parquet(table_path(base_dir, REQUESTS))
    out_dir = new_folder(spark, "incremental-out")
    state_dir = new_folder(spark, "incremental-state")
    run_until_current(spark, requests, lookup, out_dir, state_dir)
    return read_output(spark, out_dir)
