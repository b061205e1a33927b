"""The typed request table that all reports over the same request feed share.

Typing the requests is the one pass over the largest feed.  Its result is kept
under the session's work folder, filed under a fingerprint of the feed's files
(path, size and time of change).  A report that finds such a table reads it; the
first one writes it.  A changed feed has another fingerprint.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.parse import parse_request_lines
from ..session import work_root

# Part of each table's name.  Raise it when the rules for request lines change.
RULES = 1


def fingerprint(spark: SparkSession, path: str) -> str:
    """Digest of the files at ``path``, from their listing alone; contents aren't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    one_way = F.xxhash64("path", "length", "modificationTime")
    other_way = F.xxhash64("modificationTime", "length", "path")
    total = files.agg(F.count("*").alias("n"), *[
        F.sum(h.cast("decimal(20,0)")).alias(name) for name, h in (("a", one_way), ("b", other_way))])
    return total.select(F.sha2(F.concat_ws(":", F.lit(path), "n", "a", "b"), 256)).first()[0][:32]


def finished_table(spark: SparkSession, folder: str) -> str | None:
    """A completely written table in ``folder``, whichever run wrote it."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    marks = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return min((mark.getPath().getParent().toString() for mark in marks or []), default=None)


def typed_requests(spark: SparkSession, path: str) -> DataFrame:
    """The request table at ``path`` with uuid, ip, ip_long and reject_reason.

    ``line`` is kept for rejected rows only.  Runs that start at the same time
    may each write a table; all later ones read the same.
    """
    folder = f"{work_root(spark).rstrip('/')}/typed-requests-{RULES}-{fingerprint(spark, path)}"
    table = finished_table(spark, folder)
    if table is None:
        table = f"{folder}/{uuid.uuid4().hex}"
        rejected = F.col("reject_reason").isNotNull()
        parse_request_lines(spark.read.parquet(path)).withColumn(
            "line", F.when(rejected, F.col("line"))).write.parquet(table)
    return spark.read.parquet(table)
