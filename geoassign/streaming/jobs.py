"""Streaming jobs: de-duplication, continuous assignment, windowed demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import DEFAULT_RADIUS_KM
from ..operators.blocks import flatten_ranges
from ..operators.parse import parse_request_lines
from ..operators.ranges import RangeTable, locate_in_ranges, range_table
from ..operators.spatial import nearest_within
from ..session import materialize

REQUEST_SCHEMA = "request_id BIGINT, event_ts TIMESTAMP, received_ts TIMESTAMP, line STRING"


def assignment_lookup(network_dim: DataFrame, airport_dim: DataFrame,
                      radius_km: float = DEFAULT_RADIUS_KM) -> RangeTable:
    """Disjoint address ranges, each with the nearest airport of its position (or NULL).

    Built once and checkpointed; streams and daily runs look each address up in
    the few ranges of its cell.  Cutting the ranges into cells reads them several
    times, so they are computed before.  Every micro-batch and every daily run
    reads the whole table, so it holds nothing but the airport.
    """
    nearest = nearest_within(network_dim, airport_dim, radius_km)
    ranges = flatten_ranges(network_dim).join(nearest, ["lat", "lon"], "left")
    return range_table(materialize(ranges.select("first_address", "last_address", "iata")), ("iata",))


def assign_rows(valid: DataFrame, lookup: RangeTable) -> DataFrame:
    """Valid request rows with their position's airport; rows in no block are dropped."""
    return locate_in_ranges(valid, lookup, F.col("ip_long"))


def _batch_writer(out_dir: str, quarantine_dir: str, lookup: RangeTable):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_request_lines(batch).persist()
        valid = parsed.where(F.col("reject_reason").isNull())
        rejected = parsed.where(F.col("reject_reason").isNotNull()).select(
            "request_id", "line", "reject_reason"
        )
        assigned = assign_rows(valid, lookup).select("request_id", "uuid", "iata")
        # A replayed batch rewrites its own folder, so output is written once.
        assigned.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
        parsed.unpersist()

    return write


def start_assignment_stream(requests: DataFrame, lookup: RangeTable, out_dir: str,
                            quarantine_dir: str, checkpoint_dir: str,
                            available_now: bool = True) -> StreamingQuery:
    """Assign arriving request rows and quarantine rejected ones, exactly once.

    Each micro-batch is typed, looked up in ``lookup`` and written to a
    folder named by its batch id; the checkpoint records finished batches.
    """
    writer = requests.writeStream.foreachBatch(_batch_writer(out_dir, quarantine_dir, lookup))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_dedupe_stream(requests: DataFrame, out_dir: str, checkpoint_dir: str,
                        allowance: str = "1 day", available_now: bool = True) -> StreamingQuery:
    """Keep the first copy of each request id; redelivered copies are dropped.

    Copies of a message are identical, arrival time included, so state is
    keyed by (request_id, received_ts) and expires with a watermark on
    arrival time instead of growing for ever.
    """
    deduped = requests.withWatermark("received_ts", allowance).dropDuplicates(
        ["request_id", "received_ts"]
    )
    writer = (
        deduped.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def windowed_demand(requests: DataFrame, lookup: RangeTable, window_hours: int = 1,
                    allowance_hours: float = 6.0) -> DataFrame:
    """Distinct assigned requests per airport and event-time window.

    A row counts for its window only if it arrived at most ``allowance_hours``
    after the window's end.  With input in arrival order, the event-time
    watermark (window width, allowance and 10 minutes for clock skew) closes a window only
    after every row that may count for it has arrived, so each window is
    emitted once and final.  The watermark is taken on the raw rows, so any
    arriving row, even a rejected one, moves event time forward.
    """
    delay = f"{int((window_hours + allowance_hours) * 60) + 10} minutes"
    requests = requests.withWatermark("event_ts", delay)
    parsed = parse_request_lines(requests).where(F.col("reject_reason").isNull())
    assigned = assign_rows(parsed, lookup).where(F.col("iata").isNotNull())
    window = f"{window_hours} hours"
    width_us = window_hours * 3_600_000_000
    window_end_us = (F.floor(F.unix_micros("event_ts") / width_us) + 1) * width_us
    allowance_us = int(allowance_hours * 3_600_000_000)
    on_time = F.unix_micros("received_ts") <= window_end_us + allowance_us
    counted = assigned.select("request_id", "event_ts", "received_ts", "iata").where(on_time)
    deduped = counted.dropDuplicates(["request_id", "event_ts"])
    return deduped.groupBy(F.window("event_ts", window).alias("w"), "iata").agg(
        F.count(F.lit(1)).alias("n_requests")
    ).select(F.col("w.start").alias("window_start"), "iata", "n_requests")


def start_windowed_demand_stream(requests: DataFrame, lookup: RangeTable, out_dir: str,
                                 checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Run ``windowed_demand`` into a Parquet folder, appending closed windows."""
    writer = (
        windowed_demand(requests, lookup).writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
