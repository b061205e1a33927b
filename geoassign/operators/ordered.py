"""Neighbours in a global order without moving everything to one task.

A window with no partition key sorts the whole table in one task.  Here rows
are partitioned by a bucket of the ordering key instead; the neighbour of a
bucket's last (or first) row comes from the nearest non-empty bucket, found
in a table with one row per bucket.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, order_col: str, bucket: F.Column, cols: list,
              direction: str = "next") -> DataFrame:
    """Adds ``<direction>_<c>`` for each of ``cols``: the value on the following
    (``direction='next'``) or preceding (``'prev'``) row in ``order_col`` order.

    ``order_col`` must be unique; ``bucket`` must be monotone in it.
    """
    forward = direction == "next"
    staged = df.withColumn("_bucket", bucket)
    w = Window.partitionBy("_bucket").orderBy(order_col)
    shift = F.lead if forward else F.lag
    for c in cols:
        staged = staged.withColumn(f"{direction}_{c}", shift(c).over(w))
    staged = staged.withColumn("_edge", shift(F.lit(1)).over(w).isNull())

    # One row per bucket: its first and last row, and the neighbouring bucket's edge row.
    pick = F.min if forward else F.max
    fields = [order_col] + [c for c in cols if c != order_col]
    edge_rows = staged.groupBy("_bucket").agg(pick(F.struct(*fields)).alias("_row"))
    wb = Window.orderBy("_bucket")
    neighbour = edge_rows.select(
        "_bucket", (F.lead if forward else F.lag)("_row").over(wb).alias("_nrow")
    )
    joined = staged.join(F.broadcast(neighbour), "_bucket", "left")
    for c in cols:
        name = f"{direction}_{c}"
        joined = joined.withColumn(
            name, F.when(F.col("_edge"), F.col("_nrow")[c]).otherwise(F.col(name))
        )
    return joined.drop("_bucket", "_edge", "_nrow")


def fill_from_sources(df: DataFrame, order_col: str, bucket: F.Column, is_source: F.Column,
                      value: F.Column, name: str, direction: str = "prev") -> DataFrame:
    """Adds ``name``: ``value`` of the nearest source row before (``prev``) or
    after (``next``) each row in ``order_col`` order, NULL if none.

    Within a bucket a window finds it; a row with none in its own bucket takes
    the nearest one from a table with one row per bucket.
    """
    before = direction == "prev"
    staged = df.withColumn("_bucket", bucket).withColumn(
        "_v", F.when(is_source, F.struct(F.col(order_col).alias("_o"), value.alias("v")))
    )
    base = Window.partitionBy("_bucket").orderBy(order_col)
    if before:
        w = base.rowsBetween(Window.unboundedPreceding, -1)
        inside = F.last("_v", ignorenulls=True).over(w)
    else:
        w = base.rowsBetween(1, Window.unboundedFollowing)
        inside = F.first("_v", ignorenulls=True).over(w)
    staged = staged.withColumn("_inside", inside)

    pick = F.max if before else F.min
    per_bucket = staged.where(F.col("_v").isNotNull()).groupBy("_bucket").agg(pick("_v").alias("_edge"))
    buckets = staged.select("_bucket").distinct().join(per_bucket, "_bucket", "left")
    wb = Window.orderBy("_bucket")
    if before:
        carried = F.last("_edge", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1))
    else:
        carried = F.first("_edge", ignorenulls=True).over(wb.rowsBetween(1, Window.unboundedFollowing))
    carry = buckets.select("_bucket", carried.alias("_carry"))
    joined = staged.join(F.broadcast(carry), "_bucket", "left")
    return joined.withColumn(name, F.coalesce("_inside", "_carry")["v"]).drop(
        "_bucket", "_v", "_inside", "_carry"
    )
