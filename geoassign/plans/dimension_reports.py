"""Queries over the block and airport dimensions and their release history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_timestamp
from ..operators import blocks as blocks_ops
from ..operators.dimensions import (
    AIRPORT_KEY,
    BLOCK_KEY,
    network_dimension,
    position_conflicts,
    position_history,
    release_changes,
)
from ..operators.parse import parse_airport_lines as parse_airports
from ..operators.parse import parse_block_lines as parse_blocks
from ..sources.feeds import AIRPORTS, BLOCKS, read_table

SNAPSHOT_AS_OF = "2026-08-15 00:00:00"


def _blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_blocks(read_table(spark, base_dir, BLOCKS))


def _airports(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_airports(read_table(spark, base_dir, AIRPORTS))


def block_snapshot_as_of(spark: SparkSession, base_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """The block dimension as it stood at ``as_of`` (UTC), from releases published by then."""
    return network_dimension(_blocks(spark, base_dir), utc_timestamp(as_of)).select(
        "network", "prefix_len", "lat", "lon", "last_release_ts"
    )


def block_position_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of each block's position across releases."""
    return position_history(_blocks(spark, base_dir), BLOCK_KEY)


def airport_position_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of each airport code's position across releases."""
    return position_history(_airports(spark, base_dir), AIRPORT_KEY)


def block_release_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocks each release adds or moves compared with the state before it."""
    return release_changes(_blocks(spark, base_dir))


def block_position_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocks stated at several positions within one release."""
    return position_conflicts(_blocks(spark, base_dir), BLOCK_KEY)


def airport_code_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airport codes stated at several positions within one release."""
    return position_conflicts(_airports(spark, base_dir), AIRPORT_KEY)


def block_prefix_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per prefix length: blocks, distinct positions and valid lines with host bits set."""
    blocks = _blocks(spark, base_dir)
    dim = network_dimension(blocks)
    per_len = dim.groupBy("prefix_len").agg(
        F.count(F.lit(1)).alias("n_blocks"), F.count_distinct("lat", "lon").alias("n_positions")
    )
    host_bits = (
        blocks.where(F.col("reject_reason").isNull())
        .groupBy("prefix_len")
        .agg(F.count(F.when(F.col("host_bits_set"), 1)).alias("n_host_bits_lines"))
    )
    return per_len.join(host_bits, "prefix_len", "left").select(
        "prefix_len", "n_blocks", "n_positions",
        F.coalesce("n_host_bits_lines", F.lit(0)).alias("n_host_bits_lines"),
    )


def _dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    from ..session import materialize

    return materialize(network_dimension(_blocks(spark, base_dir)))


def nested_block_parents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each block with the most specific other block enclosing it."""
    return blocks_ops.nested_parents(_dimension(spark, base_dir))


def block_parent_distance_outliers(spark: SparkSession, base_dir: str,
                                   min_km: float = 1000.0) -> DataFrame:
    """Blocks placed more than ``min_km`` from their parent block."""
    return blocks_ops.parent_distance_outliers(_dimension(spark, base_dir), min_km)


def block_coverage_by_octet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocks and covered addresses per first octet of the address space."""
    return blocks_ops.coverage_by_octet(_dimension(spark, base_dir))


def flatten_blocks_to_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Disjoint address ranges with the position their longest-prefix block gives."""
    return blocks_ops.flatten_ranges(_dimension(spark, base_dir))


def collapse_sibling_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """A smaller block table that locates every address as the dimension does."""
    return blocks_ops.collapse_siblings(_dimension(spark, base_dir))


def export_block_dimension(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the dimension as clean feed lines into the new folder ``out_dir``."""
    from ..sources.sinks import write_lines

    lines = blocks_ops.export_lines(_dimension(spark, base_dir))
    write_lines(lines, out_dir)
    return lines


def block_dimension_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the dimension as feed lines into a new folder under the work root."""
    from ..session import new_folder

    return export_block_dimension(spark, base_dir, new_folder(spark, "block-export"))
