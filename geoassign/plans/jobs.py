"""Jobs that write their results: the assignment run and the feed loads.

Each job writes into folders it is given and refuses to overwrite an existing
output.  Feeds are read either as tables (Parquet with id, time and line
columns) or as plain text files of lines, named in the order of their release.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_RADIUS_KM
from ..operators.dimensions import airport_dimension, network_dimension
from ..operators.parse import parse_airport_lines, parse_block_lines, parse_request_lines
from ..session import new_folder, scratch_tables
from ..sources.feeds import AIRPORTS, BLOCKS, REQUESTS, table_path, text_lines, text_releases
from ..sources.sinks import OutputExistsError, path_exists, write_assignments, write_table
from ..sources.typed import typed_requests
from .assign import assign

ID_COLUMNS = {BLOCKS: "block_line_id", AIRPORTS: "airport_line_id", REQUESTS: "request_id"}


def is_table(source: str | list[str]) -> bool:
    return isinstance(source, str) and source.rstrip("/").endswith(".parquet")


def read_feed(spark: SparkSession, source: str | list[str], feed: str) -> DataFrame:
    """A feed as a table: a Parquet path as is, any other path or list of paths as text lines.

    Text of blocks and airports is a release for each path in the list, the
    oldest first; a line in a later one corrects those before it.
    """
    if is_table(source):
        return spark.read.parquet(source)
    if feed == REQUESTS:
        no_time = F.lit(None).cast("timestamp")
        return text_lines(spark, source, ID_COLUMNS[feed]).withColumns(
            {"event_ts": no_time, "received_ts": no_time})
    return text_releases(spark, [source] if isinstance(source, str) else source, ID_COLUMNS[feed])


def _quarantine(parsed: DataFrame, id_col: str, feed: str) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        F.lit(feed).alias("feed"), F.col(id_col).alias("line_id"), "line", "reject_reason"
    )


@dataclass
class AssignmentOutputs:
    assignments: str
    assignment_table: str
    rejects: str
    unlocated: str
    network_dimension: str
    airport_dimension: str


def run_assignment_job(spark: SparkSession, block_path: str | list[str],
                       airport_path: str | list[str], request_path: str | list[str],
                       out_dir: str, radius_km: float = DEFAULT_RADIUS_KM) -> AssignmentOutputs:
    """Validate the three feeds and write the nearest-airport assignment.

    Each feed is a Parquet table, or text files in the order of their release
    (see ``read_feed``).

    Writes, under the new folder ``out_dir``: ``assignments`` (headerless text
    'uuid,iata', or 'uuid,' when no airport is within ``radius_km``),
    ``assignment_table`` (request_id, uuid, iata), ``rejects`` (feed, line
    id, line, reason), ``unlocated`` (valid requests in no block) and both
    dimensions.  The assignment is computed once, written as a table, and the
    text is written from that table.  Refuses an existing ``out_dir``.
    """
    blocks = parse_block_lines(read_feed(spark, block_path, BLOCKS))
    airports = parse_airport_lines(read_feed(spark, airport_path, AIRPORTS))
    probe = spark.range(1)
    if path_exists(probe, out_dir):
        raise OutputExistsError(out_dir)
    out = out_dir.rstrip("/")
    paths = AssignmentOutputs(
        assignments=f"{out}/assignments",
        assignment_table=f"{out}/assignment_table",
        rejects=f"{out}/rejects",
        unlocated=f"{out}/unlocated",
        network_dimension=f"{out}/network_dimension",
        airport_dimension=f"{out}/airport_dimension",
    )
    with scratch_tables(spark) as keep:
        requests = typed_requests(spark, request_path) if is_table(request_path) else keep(
            parse_request_lines(read_feed(spark, request_path, REQUESTS)), "requests")
        rejects = (
            _quarantine(blocks, "block_line_id", "block")
            .unionByName(_quarantine(airports, "airport_line_id", "airport"))
            .unionByName(_quarantine(requests, "request_id", "request"))
        )
        write_table(rejects, paths.rejects)
        write_table(network_dimension(blocks), paths.network_dimension)
        write_table(airport_dimension(airports), paths.airport_dimension)
        network_dim = spark.read.parquet(paths.network_dimension)
        airport_dim = spark.read.parquet(paths.airport_dimension)
        valid = requests.where("reject_reason is null").select("request_id", "uuid", "ip", "ip_long")
        # Addresses are matched once; rows in no block have no network.
        matched = keep(assign(valid, network_dim, airport_dim, radius_km, how="left").select(
            *valid.columns, "network", "iata"), "matched")
        write_table(matched.where("network is null").select(*valid.columns), paths.unlocated)
        write_table(matched.where("network is not null").select("request_id", "uuid", "iata"),
                    paths.assignment_table)
    write_assignments(spark.read.parquet(paths.assignment_table), paths.assignments)
    return paths


def _load(spark, parsed, id_col, feed, dimension, out_dir):
    out = out_dir.rstrip("/")
    write_table(_quarantine(parsed, id_col, feed), f"{out}/quarantine")
    write_table(dimension, f"{out}/dimension")
    return spark.read.parquet(f"{out}/dimension")


def load_network_feed(spark: SparkSession, block_path: str, out_dir: str) -> DataFrame:
    """Validate the block feed; write its quarantine and its dimension keyed by block."""
    parsed = parse_block_lines(read_feed(spark, block_path, BLOCKS))
    dim = network_dimension(parsed).repartition("network", "prefix_len")
    return _load(spark, parsed, "block_line_id", "block", dim, out_dir)


def load_airport_feed(spark: SparkSession, airport_path: str, out_dir: str) -> DataFrame:
    """Validate the airport feed; write its quarantine and its dimension keyed by code."""
    parsed = parse_airport_lines(read_feed(spark, airport_path, AIRPORTS))
    dim = airport_dimension(parsed).repartition("iata")
    return _load(spark, parsed, "airport_line_id", "airport", dim, out_dir)


def load_user_feed(spark: SparkSession, request_path: str, out_dir: str) -> DataFrame:
    """Validate the request feed; write its quarantine and the typed valid rows."""
    parsed = parse_request_lines(read_feed(spark, request_path, REQUESTS))
    valid = parsed.where(F.col("reject_reason").isNull()).select(
        "request_id", "event_ts", "received_ts", "uuid", "ip", "ip_long"
    )
    return _load(spark, parsed, "request_id", "request", valid, out_dir)


def network_feed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the block feed load into a new folder and return the written dimension."""
    return load_network_feed(spark, table_path(base_dir, BLOCKS), new_folder(spark, "network-load"))


def airport_feed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the airport feed load into a new folder and return the written dimension."""
    return load_airport_feed(spark, table_path(base_dir, AIRPORTS), new_folder(spark, "airport-load"))


def user_feed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the request feed load into a new folder and return the written valid rows."""
    return load_user_feed(spark, table_path(base_dir, REQUESTS), new_folder(spark, "user-load"))


def assign_nearest_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole assignment job on the feed tables into a new folder.

    Returns the written assignment table (request_id, uuid, iata); the text
    output, rejects, unlocated requests and dimensions sit beside it.
    """
    out = new_folder(spark, "assignment")
    paths = run_assignment_job(
        spark,
        table_path(base_dir, BLOCKS),
        table_path(base_dir, AIRPORTS),
        table_path(base_dir, REQUESTS),
        out,
    )
    return spark.read.parquet(paths.assignment_table)
