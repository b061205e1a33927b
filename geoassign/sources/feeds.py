"""Reading the feeds, as tables or as raw text files.

The tables carry one raw line per row beside its id and release or arrival
time.  Text files carry only lines; ids are then assigned per file position, and
the order of releases comes from the order in which the files are named.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_date
from ..session import new_folder

BLOCKS = "block_lines"
AIRPORTS = "airport_lines"
REQUESTS = "request_lines"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_feeds(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(block_lines, airport_lines, request_lines) tables under ``base_dir``."""
    return tuple(read_table(spark, base_dir, n) for n in (BLOCKS, AIRPORTS, REQUESTS))


def split_by_day(requests: DataFrame) -> DataFrame:
    """Request rows as a table with one folder per ``received_day`` (UTC).

    Jobs that go through the feed in order of arrival then read only the files of
    the days they ask for.  Rebalancing gathers a day's rows in few files, and
    splits a day with very many rows.
    """
    rows = requests.withColumn("received_day", utc_date(F.col("received_ts")))
    path = new_folder(requests.sparkSession, "requests-by-day")
    rows.hint("rebalance", "received_day").write.partitionBy("received_day").parquet(path)
    return requests.sparkSession.read.schema(rows.schema).parquet(path)


def received_between(requests: DataFrame, after: Column, until: Column) -> DataFrame:
    """Rows received after ``after`` and up to ``until``; of a table split by day, only those days are read."""
    rows = requests.where((F.col("received_ts") > after) & (F.col("received_ts") <= until))
    if "received_day" in requests.columns:
        rows = rows.where(F.col("received_day").between(utc_date(after), utc_date(until)))
    return rows


def text_lines(spark: SparkSession, path: str, id_col: str) -> DataFrame:
    """Text files of lines as a table of id and line."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias(id_col), F.col("value").alias("line"))


def text_releases(spark: SparkSession, paths: list[str], id_col: str) -> DataFrame:
    """Text feed files (or folders of them), given in the order of their release, as a table.

    ``release_no`` is the place in ``paths`` of the file that a line came from.
    All files are read in one scan, however many releases there are.
    """
    place = {file: n for n, path in enumerate(paths) for file in spark.read.text(path).inputFiles()}
    order = spark.createDataFrame(list(place.items()), "_file string, release_no int")
    lines = spark.read.text(list(dict.fromkeys(paths))).select(
        F.col("value").alias("line"), F.input_file_name().alias("_file"))
    return lines.join(order, "_file").select(
        F.monotonically_increasing_id().alias(id_col), "release_no", "line")
