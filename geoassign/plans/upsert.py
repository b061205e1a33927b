"""Repeatable release-by-release upserts into a persistent keyed table.

The table lives in a folder: each applied release writes a new full version
of the table, then a log entry naming the release and that version.  The log
entry is the commit: a release interrupted before it is simply applied again,
and a release already in the log is skipped.  Merging keeps, per key, the
greatest (last_release_ts, lat, lon), so the newest release wins and
applying the same rows twice cannot change the table either.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dimensions import AIRPORT_KEY, BLOCK_KEY
from ..operators.parse import parse_airport_lines, parse_block_lines
from ..session import folder_exists, new_folder
from ..sources.feeds import AIRPORTS, BLOCKS, read_table


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, key: tuple):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)

    def _log(self):
        path = f"{self.root}/applied"
        return self.spark.read.parquet(path) if folder_exists(self.spark, path) else None

    def applied_releases(self) -> set:
        log = self._log()
        return set() if log is None else {r.release_micros for r in log.select("release_micros").collect()}

    def current(self):
        log = self._log()
        if log is None:
            return None
        latest = log.orderBy(F.desc("version")).first()
        return self.spark.read.parquet(latest.state_path)

    def apply(self, release_micros: int, rows: DataFrame, rejects: DataFrame) -> bool:
        """Upsert one release's valid rows; False if the release was already applied."""
        if release_micros in self.applied_releases():
            return False
        log = self._log()
        version = 1 if log is None else log.agg(F.max("version")).first()[0] + 1
        incoming = rows.select(*self.key, "lat", "lon", F.col("release_ts").alias("last_release_ts"))
        old = self.current()
        merged = incoming if old is None else old.unionByName(incoming)
        table = merged.groupBy(*self.key).agg(
            F.max(F.struct("last_release_ts", "lat", "lon")).alias("_w")
        ).select(*self.key, "_w.lat", "_w.lon", "_w.last_release_ts")
        state_path = f"{self.root}/state/version={version}"
        table.repartition(*self.key).write.mode("overwrite").parquet(state_path)
        rejects.write.mode("overwrite").parquet(f"{self.root}/quarantine/release_micros={release_micros}")
        entry = self.spark.createDataFrame(
            [(release_micros, version, state_path)], "release_micros long, version long, state_path string"
        )
        entry.write.mode("overwrite").parquet(f"{self.root}/applied/release={release_micros}")
        return True


def _releases(parsed: DataFrame) -> list:
    return sorted(r.m for r in parsed.select(F.unix_micros("release_ts").alias("m")).distinct().collect())


def apply_releases(table: KeyedTable, parsed: DataFrame, id_col: str) -> KeyedTable:
    """Apply every release of a parsed feed in time order."""
    for micros in _releases(parsed):
        in_release = parsed.where(F.unix_micros("release_ts") == micros)
        valid = in_release.where(F.col("reject_reason").isNull())
        rejects = in_release.where(F.col("reject_reason").isNotNull()).select(
            F.col(id_col).alias("line_id"), "line", "reject_reason"
        )
        table.apply(micros, valid, rejects)
    return table


def block_dimension_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert every block release into a new persistent table and return the table."""
    parsed = parse_block_lines(read_table(spark, base_dir, BLOCKS))
    table = apply_releases(KeyedTable(spark, new_folder(spark, "block-table"), BLOCK_KEY), parsed,
                           "block_line_id")
    return table.current().select("network", "prefix_len", "lat", "lon", "last_release_ts")


def airport_dimension_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert every airport release into a new persistent table and return the table."""
    parsed = parse_airport_lines(read_table(spark, base_dir, AIRPORTS))
    table = apply_releases(KeyedTable(spark, new_folder(spark, "airport-table"), AIRPORT_KEY), parsed,
                           "airport_line_id")
    return table.current().select("iata", "lat", "lon", "last_release_ts")
