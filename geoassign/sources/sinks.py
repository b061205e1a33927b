"""Writing results: headerless assignment text and keyed tables."""

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class OutputExistsError(RuntimeError):
    """Raised instead of overwriting an existing output folder."""


def _exists(df: DataFrame, path: str) -> bool:
    jvm = df.sparkSession._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(df.sparkSession._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def assignment_lines(assigned: DataFrame) -> DataFrame:
    """'uuid,iata' per row, or 'uuid,' when no airport is in range; ids kept verbatim."""
    return assigned.select(
        F.concat(F.col("uuid"), F.lit(","), F.coalesce(F.col("iata"), F.lit(""))).alias("value")
    )


def write_assignments(assigned: DataFrame, path: str) -> str:
    """Write headerless text part files into a new folder; refuse an existing one.

    The text writer keeps ids exactly (the CSV writer would trim, quote and
    escape them).
    """
    if _exists(assigned, path):
        raise OutputExistsError(path)
    assignment_lines(assigned).write.text(path)
    return path


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).parquet(path)
    return path


def write_lines(df: DataFrame, path: str, line_col: str = "line") -> str:
    """Write one text line per row into a new folder."""
    if _exists(df, path):
        raise OutputExistsError(path)
    df.select(F.col(line_col).alias("value")).write.text(path)
    return path


def path_exists(df: DataFrame, path: str) -> bool:
    return _exists(df, path) if "://" in path else os.path.exists(path) or _exists(df, path)
