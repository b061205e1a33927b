"""Spatial queries between block positions and the airport dimension."""

from pyspark.sql import DataFrame, SparkSession

from .. import DEFAULT_RADIUS_KM
from ..operators.blocks import disjoint_blocks
from ..operators.spatial import (
    airport_counts_within,
    airport_pairs_within,
    approx_nearest,
    nearest_any_distance as nearest_any,
    nearest_within,
    radius_join,
    rank_by_distance,
)
from ..session import written
from .assign import ParsedFeeds, block_airport_map as map_blocks


def _dimensions(spark: SparkSession, base_dir: str):
    return ParsedFeeds.read(spark, base_dir).dimensions()


def _points(network_dim: DataFrame) -> DataFrame:
    return network_dim.select("lat", "lon").distinct()


def airports_within_radius(spark: SparkSession, base_dir: str,
                           radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Every airport within the radius of each distinct block position."""
    network_dim, airport_dim = _dimensions(spark, base_dir)
    return radius_join(_points(network_dim), airport_dim, radius_km)


def nearest_airport_per_point(spark: SparkSession, base_dir: str,
                              radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Nearest airport within the radius of each distinct block position, or NULL."""
    network_dim, airport_dim = _dimensions(spark, base_dir)
    return nearest_within(network_dim, airport_dim, radius_km)


def rank_airports_by_distance(spark: SparkSession, base_dir: str, k: int = 10,
                              radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """The ``k`` nearest airports within the radius of each distinct block position."""
    network_dim, airport_dim = _dimensions(spark, base_dir)
    return rank_by_distance(network_dim, airport_dim, radius_km, k)


def nearest_airport_any_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest airport at any distance of each distinct block position."""
    network_dim, airport_dim = _dimensions(spark, base_dir)
    return nearest_any(network_dim, airport_dim)


def block_airport_map(spark: SparkSession, base_dir: str,
                      radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Write every block with its nearest airport within the radius (NULL if none); return the table."""
    network_dim, airport_dim = _dimensions(spark, base_dir)
    mapped = map_blocks(network_dim, airport_dim, radius_km).select(
        "network", "prefix_len", "iata", "distance_km")
    return written(mapped.repartition("network", "prefix_len"), "block-airport-map")


def disjoint_block_table(spark: SparkSession, base_dir: str,
                         radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Write non-overlapping blocks with their position and nearest airport; return the table.

    Every located address lies in exactly one of them, so a lookup needs no
    comparison of prefix lengths.
    """
    network_dim, airport_dim = _dimensions(spark, base_dir)
    nearest = nearest_within(network_dim, airport_dim, radius_km)
    table = disjoint_blocks(network_dim).join(nearest, ["lat", "lon"], "left").select(
        "network", "prefix_len", "lat", "lon", "iata")
    return written(table.repartition("network", "prefix_len"), "disjoint-blocks")


def airport_neighbours(spark: SparkSession, base_dir: str, radius_km: float = 100.0) -> DataFrame:
    """Pairs of different airports at most ``radius_km`` apart."""
    _, airport_dim = _dimensions(spark, base_dir)
    return airport_pairs_within(airport_dim, radius_km)


def airport_density_per_point(spark: SparkSession, base_dir: str,
                              radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Number of airports within the radius of each distinct block position."""
    network_dim, airport_dim = _dimensions(spark, base_dir)
    return airport_counts_within(network_dim, airport_dim, radius_km)


def approx_nearest_airport(spark: SparkSession, base_dir: str,
                           radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Nearest airport per distinct block position, searched once per snapped grid point."""
    network_dim, airport_dim = _dimensions(spark, base_dir)
    return approx_nearest(network_dim, airport_dim, radius_km)
