"""Ranks within groups, without a task that holds a whole group."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..session import written


def ranked(rows: DataFrame, group: str, order: list[str], name: str,
           ties: tuple[str, ...] = ()) -> DataFrame:
    """The rows with ``name``: their place in their group, from 0, ascending by ``order``.

    Rows equal in ``order`` are sorted by ``ties``; only ``order`` deals rows out to
    tasks, and samples of it pass through the driver, so it should hold short values.

    Rows are dealt out by ranges of group and order, so a large group spreads
    over many tasks.  Each task counts from 0; the counts of a group's earlier
    ranges are then added.  Nulls come first and form a group of their own;
    equal rows get different places.  The result is a table in the
    shared work folder.
    """
    rows = rows.drop(name, "_range")
    schema = StructType([*rows.schema.fields, StructField(name, LongType()),
                         StructField("_range", LongType())])

    def number(batches):
        part, before, done = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = batch.column(group)
            codes = pc.dictionary_encode(groups, null_encoding="encode").indices.to_numpy()
            starts = np.flatnonzero(np.diff(codes, prepend=-1))
            sizes = np.diff(starts, append=len(codes))
            places = np.arange(len(codes)) - np.repeat(starts, sizes)
            if before is not None and groups[0].as_py() == before[0]:
                places[:sizes[0]] += done
            before, done = (groups[-1].as_py(),), int(places[-1]) + 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(places), pa.array(np.full(len(codes), part))],
                names=schema.names)

    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(
        group, *order, *ties)
    table = written(dealt.mapInArrow(number, schema), "ranked")
    runs = table.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_run")).count()
    earlier = Window.partitionBy("_group").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    # Only a range's first group can have begun in an earlier range: at most one row for each range.
    bases = runs.withColumn("_base", F.sum("count").over(earlier)).where("_base > 0").drop("count")
    joined = table.join(F.broadcast(bases), (F.col("_range") == F.col("_run"))
                        & F.col(group).eqNullSafe(F.col("_group")), "left")
    return joined.withColumn(name, F.col(name) + F.coalesce("_base", F.lit(0))).drop(
        "_range", "_run", "_group", "_base")
