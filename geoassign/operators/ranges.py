"""Lookup of addresses in disjoint ranges, without copying a row per prefix length.

Ranges are cut at the borders of cells and gathered in one array per cell.  A
cell is a /16; a /16 with many ranges has /24 cells instead, so no array holds
more than 256 ranges.  Every row then meets exactly one cell.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

MOST_IN_16 = 64
FIRST_FINE_CELL = 1 << 16


@dataclass
class RangeTable:
    fine: DataFrame    # hi16 of each /16 that has /24 cells: at most 65,536 rows
    cells: DataFrame   # cell, ranges
    columns: tuple


def _cut(ranges: DataFrame, bits: int) -> DataFrame:
    """Ranges cut at every border of 2^bits addresses, with the number of their ``cell``."""
    first, last, size = F.col("first_address"), F.col("last_address"), 1 << bits
    cells = ranges.withColumn("cell", F.explode(F.sequence(F.shiftright(first, bits), F.shiftright(last, bits))))
    return cells.withColumns({
        "first_address": F.greatest(first, F.col("cell") * size),
        "last_address": F.least(last, F.col("cell") * size + (size - 1)),
    })


def range_table(ranges: DataFrame, columns: tuple) -> RangeTable:
    """A lookup table of disjoint ranges (first_address, last_address) with their ``columns``."""
    cut = _cut(ranges.select("first_address", "last_address", *columns), 16)
    fine = materialize(cut.groupBy(F.col("cell").alias("hi16")).count().where(
        F.col("count") > MOST_IN_16).select("hi16"))
    is_fine = F.col("cell") == F.col("hi16")
    slim = cut.join(F.broadcast(fine), is_fine, "left_anti")
    crowded = _cut(cut.join(F.broadcast(fine), is_fine, "left_semi").drop("cell"), 8).withColumn(
        "cell", F.col("cell") + FIRST_FINE_CELL)
    cells = slim.unionByName(crowded).groupBy("cell").agg(
        F.collect_list(F.struct("first_address", "last_address", *columns)).alias("ranges"))
    return RangeTable(fine, materialize(cells), columns)


def locate_in_ranges(rows: DataFrame, table: RangeTable, address: Column) -> DataFrame:
    """Rows whose address lies in a range, with that range's columns.  Works on streams."""
    hi16 = F.shiftright(address, 16)
    marked = rows.withColumn("_hi16", hi16).join(
        F.broadcast(table.fine.select(F.col("hi16").alias("_hi16"), F.lit(True).alias("_fine"))),
        "_hi16", "left")
    cell = F.when(F.col("_fine"), F.shiftright(address, 8) + FIRST_FINE_CELL).otherwise(F.col("_hi16"))
    met = marked.withColumn("cell", cell).join(table.cells, "cell")
    holding = F.filter("ranges", lambda r: (r["first_address"] <= address) & (address <= r["last_address"]))
    return met.select(*rows.columns, F.explode(holding).alias("_range")).select(
        *rows.columns, *[F.col("_range")[c].alias(c) for c in table.columns])
