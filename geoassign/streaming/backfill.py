"""Runs the streaming jobs over a whole request table, in order of arrival.

The table is written to a landing folder in slices of arrival time.  After each
slice the job starts from its checkpoint, reads what is new and stops, as a
scheduled job does.  Spark writes and lists the files; nothing passes through
the driver.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.assign import ParsedFeeds
from ..session import new_folder
from ..sources.feeds import REQUESTS, read_table
from .jobs import (
    REQUEST_SCHEMA,
    assignment_lookup,
    start_assignment_stream,
    start_dedupe_stream,
    start_windowed_demand_stream,
)

MICROS_PER_DAY = 86_400_000_000


def replay(requests: DataFrame, start_job: Callable[[DataFrame], StreamingQuery], n_slices: int = 4,
           close_windows: bool = False) -> None:
    """Offer ``requests`` slice by slice to a job that ends when it has read what is there.

    A table has an end, which event time alone never tells a job.  With
    ``close_windows`` a last row without a line, dated a day later, moves event
    time past all open windows; such a row is rejected and counts nowhere.
    """
    spark = requests.sparkSession
    landing = new_folder(spark, "landing")
    requests = requests.select("request_id", "event_ts", "received_ts", "line")
    received = F.unix_micros("received_ts")
    first, last, event = requests.agg(F.min(received), F.max(received), F.max(F.unix_micros("event_ts"))).first()
    first, last, event = first or 0, last or 0, event or 0

    def offer(rows: DataFrame) -> None:
        rows.write.mode("append").parquet(landing)
        start_job(spark.readStream.schema(REQUEST_SCHEMA).parquet(landing)).awaitTermination()

    edges = [first + (last + 1 - first) * n // n_slices for n in range(n_slices + 1)]
    for start, stop in zip(edges, edges[1:]):
        offer(requests.where((received >= start) & (received < stop)))
    if close_windows:
        offer(spark.range(1).select(
            F.lit(-1).cast("long").alias("request_id"),
            F.timestamp_micros(F.lit(event + MICROS_PER_DAY)).alias("event_ts"),
            F.timestamp_micros(F.lit(last + MICROS_PER_DAY)).alias("received_ts"),
            F.lit(None).cast("string").alias("line")))


def _lookup(spark: SparkSession, base_dir: str):
    return assignment_lookup(*ParsedFeeds.read(spark, base_dir).dimensions())


def dedupe_redelivered_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per request id, from the de-duplicating stream."""
    out, checkpoint = new_folder(spark, "dedupe-out"), new_folder(spark, "dedupe-checkpoint")
    replay(read_table(spark, base_dir, REQUESTS), lambda rows: start_dedupe_stream(rows, out, checkpoint))
    return spark.read.schema(REQUEST_SCHEMA).parquet(out)


def stream_assign_nearest_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest-airport assignment of all request rows, from the assigning stream."""
    lookup = _lookup(spark, base_dir)
    out, quarantine, checkpoint = (new_folder(spark, f"stream-{n}") for n in ("out", "quarantine", "checkpoint"))
    replay(read_table(spark, base_dir, REQUESTS),
           lambda rows: start_assignment_stream(rows, lookup, out, quarantine, checkpoint))
    return spark.read.parquet(out).select("request_id", "uuid", "iata")


def windowed_airport_demand_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per airport and hour of event time, from the windowed stream."""
    lookup = _lookup(spark, base_dir)
    out, checkpoint = new_folder(spark, "demand-out"), new_folder(spark, "demand-checkpoint")
    replay(read_table(spark, base_dir, REQUESTS),
           lambda rows: start_windowed_demand_stream(rows, lookup, out, checkpoint), close_windows=True)
    return spark.read.parquet(out).select("window_start", "iata", "n_requests")
