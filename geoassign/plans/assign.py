"""The nearest-airport assignment: three raw feeds in, (uuid, iata) out.

Plan, as one lazy DataFrame:

1. Type the three feeds; bad lines go to a reject table.
2. Build the block dimension (one position per canonical block) and the
   airport dimension (one position per code, at most 17,576 rows).
3. Search the nearest airport once per distinct block position and attach
   it to every block: the block-to-airport map.
4. Match each distinct valid address to its longest containing block, which
   already carries its airport, and join the result back to the request
   rows.  Rows are a bag: every accepted line gives one output row.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_RADIUS_KM
from ..session import materialize, written
from ..functions.geo import iata_from_rank_code, iata_rank_code
from ..operators.dimensions import airport_dimension, network_dimension
from ..operators.parse import parse_airport_lines, parse_block_lines, parse_request_lines
from ..operators.prefix import locate
from ..operators.spatial import nearest_within
from ..sources.feeds import AIRPORTS, BLOCKS, REQUESTS, read_table, table_path
from ..sources.typed import typed_requests


@dataclass
class ParsedFeeds:
    """The typed feeds.  Requests are typed when a plan first asks for them."""

    blocks: DataFrame
    airports: DataFrame
    type_requests: Callable[[], DataFrame]

    @classmethod
    def of(cls, blocks: DataFrame, airports: DataFrame, requests: DataFrame) -> "ParsedFeeds":
        """Feeds given as rows; their typed requests are written to a table of their own."""
        return cls(parse_block_lines(blocks), parse_airport_lines(airports),
                   lambda: written(parse_request_lines(requests).drop("line"), "requests"))

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> "ParsedFeeds":
        """Feeds read from their folder; typed requests are shared by all runs over the same files."""
        return cls(parse_block_lines(read_table(spark, base_dir, BLOCKS)),
                   parse_airport_lines(read_table(spark, base_dir, AIRPORTS)),
                   lambda: typed_requests(spark, table_path(base_dir, REQUESTS)))

    @cached_property
    def requests(self) -> DataFrame:
        """Typed requests without their lines, from a table that all plans read."""
        return self.type_requests().drop("line")

    def valid_requests(self) -> DataFrame:
        return self.requests.where(F.col("reject_reason").isNull())

    def network_dimension(self, as_of=None) -> DataFrame:
        return network_dimension(self.blocks, as_of)

    def airport_dimension(self, as_of=None) -> DataFrame:
        return airport_dimension(self.airports, as_of)

    def dimensions(self, as_of=None) -> tuple[DataFrame, DataFrame]:
        """(network, airport) dimensions, each computed once and checkpointed."""
        return (materialize(self.network_dimension(as_of)),
                materialize(self.airport_dimension(as_of)))


def block_airport_map(network_dim: DataFrame, airport_dim: DataFrame,
                      radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Every block with the nearest airport within the radius of its position.

    The search runs once per distinct position, then joins back to blocks.
    Columns: network, prefix_len, lat, lon, iata, distance_km.
    """
    nearest = nearest_within(network_dim, airport_dim, radius_km)
    return network_dim.select("network", "prefix_len", "lat", "lon").join(
        nearest, ["lat", "lon"], "left"
    ).select("network", "prefix_len", "lat", "lon", "iata", "distance_km")


def geolocate(valid_requests: DataFrame, network_dim: DataFrame) -> DataFrame:
    """Valid request rows located at their longest containing block."""
    return locate(valid_requests, network_dim.select("network", "prefix_len", "lat", "lon"))


def assign(valid_requests: DataFrame, network_dim: DataFrame, airport_dim: DataFrame,
           radius_km: float = DEFAULT_RADIUS_KM, how: str = "inner") -> DataFrame:
    """Located request rows with their block and nearest airport within the radius.

    Keeps the request columns and adds network, prefix_len, lat, lon, iata
    (NULL when no airport is in range) and distance_km.  With ``how='left'``
    unlocated rows stay, with a NULL network.
    """
    mapped = block_airport_map(network_dim, airport_dim, radius_km).withColumn(
        "_icode", iata_rank_code(F.col("iata"))
    )
    located = locate(
        valid_requests, mapped, block_cols=("lat", "lon", "_icode", "distance_km"), how=how
    )
    return located.withColumn("iata", iata_from_rank_code(F.col("_icode"))).drop("_icode")
