"""Session settings the jobs are designed for, and the shared work folder."""

import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the plans rely on.  Adaptive execution settles join strategies and
# partition counts at run time and splits skewed join partitions; letting a
# join reuse a partitioning on a subset of its keys keeps the address /16
# partitioning of the prefix match through its joins and aggregates.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8,
                  app_name: str = "geoassign") -> SparkSession:
    """A local session for tests and single-machine runs, without the web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Folder for checkpoints and job outputs, shared by the driver and all executors.

    It is the session's ``spark.checkpoint.dir``, or else the checkpoint folder
    set on its context.  Only a session that runs in one local process may name
    none; it gets a fresh temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that the driver and all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="geoassign-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the work root that does not exist yet; writers create it."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether the path exists in its store; a store that can't be read is an error."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def written(df, name: str):
    """``df`` as a table in a new folder under the work root.

    Unlike a checkpoint, later plans read only the columns and row groups they need.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession):
    """A function like ``written`` whose tables go when the block ends; plans on them must be done."""
    folder = new_folder(spark, "scratch")

    def keep(df, name: str):
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    try:
        yield keep
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df):
    """Checkpoint ``df`` into the shared checkpoint folder and continue from it.

    Used for the dimensions and other intermediate tables that several
    branches of a plan read: they are computed once and the lineage behind
    them is cut.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
