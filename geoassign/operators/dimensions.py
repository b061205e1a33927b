"""Dimensions built from the validated feeds, and their history over releases.

A block is keyed by its canonical (network, prefix_len) and an airport by its
code.  The latest release holding valid lines for a key gives its position;
within one release the greatest (lat, lon) wins, latitude compared first.
Releases are told apart by ``release_ts``, or by ``release_no`` where a feed has
no times but an order of its files.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_KEY = ("network", "prefix_len")
AIRPORT_KEY = ("iata",)


def _valid(parsed: DataFrame, as_of=None) -> DataFrame:
    """Valid lines, optionally only those released at or before ``as_of`` (a Column)."""
    valid = parsed.where(F.col("reject_reason").isNull())
    if as_of is not None:
        valid = valid.where(F.col("release_ts") <= as_of)
    return valid


def _latest_position(valid: DataFrame, key: tuple, with_first: bool) -> DataFrame:
    release = "release_no" if "release_no" in valid.columns else "release_ts"
    aggs = [F.max(F.struct(release, "lat", "lon")).alias("_w")]
    if with_first:
        aggs.append(F.min(release).alias(f"first_{release}"))
    out = valid.groupBy(*key).agg(*aggs)
    cols = [*key, F.col("_w.lat").alias("lat"), F.col("_w.lon").alias("lon")]
    if with_first:
        cols.append(f"first_{release}")
    cols.append(F.col(f"_w.{release}").alias(f"last_{release}"))
    return out.select(*cols)


def network_dimension(parsed_blocks: DataFrame, as_of=None) -> DataFrame:
    """One current position per canonical block, optionally as of a moment.

    Columns: network, prefix_len, lat, lon, first_release_ts, last_release_ts.
    """
    return _latest_position(_valid(parsed_blocks, as_of), BLOCK_KEY, with_first=True)


def airport_dimension(parsed_airports: DataFrame, as_of=None) -> DataFrame:
    """One current position per airport code, optionally as of a moment.

    Columns: iata, lat, lon, last_release_ts.  Codes are exactly three capital
    letters, so the table never exceeds 26^3 = 17,576 rows.
    """
    return _latest_position(_valid(parsed_airports, as_of), AIRPORT_KEY, with_first=False)


def release_positions(parsed: DataFrame, key: tuple) -> DataFrame:
    """Position of each key in each release that holds valid lines for it."""
    return (
        _valid(parsed)
        .groupBy(*key, "release_ts")
        .agg(F.max(F.struct("lat", "lon")).alias("_p"))
        .select(*key, "release_ts", F.col("_p.lat").alias("lat"), F.col("_p.lon").alias("lon"))
    )


def position_history(parsed: DataFrame, key: tuple) -> DataFrame:
    """Validity intervals of each key's position (slowly changing history).

    Consecutive releases stating the same position form one run; a release
    without the key does not break a run.  valid_to is the start of the next
    run, NULL for the current one.
    """
    per_release = release_positions(parsed, key)
    w = Window.partitionBy(*key).orderBy("release_ts")
    prev = F.lag(F.struct("lat", "lon")).over(w)
    starts = per_release.withColumn("_changed", prev.isNull() | (prev != F.struct("lat", "lon")))
    runs = starts.where("_changed")
    return runs.select(
        *key,
        F.col("release_ts").alias("valid_from"),
        F.lead("release_ts").over(w).alias("valid_to"),
        "lat",
        "lon",
    )


def position_conflicts(parsed: DataFrame, key: tuple) -> DataFrame:
    """Keys stated at two or more distinct positions within one release."""
    return (
        _valid(parsed)
        .groupBy("release_ts", *key)
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("lat", "lon").alias("n_positions"),
        )
        .where(F.col("n_positions") >= 2)
    )


def release_changes(parsed_blocks: DataFrame) -> DataFrame:
    """Per release after the first, blocks added or moved against the prior state.

    The state before release r is the latest position from earlier releases,
    so the comparison is a window over each block's own releases rather than
    a snapshot per release.
    """
    per_release = release_positions(parsed_blocks, BLOCK_KEY)
    w = Window.partitionBy(*BLOCK_KEY).orderBy("release_ts")
    with_prev = per_release.select(
        *BLOCK_KEY,
        "release_ts",
        F.lag("lat").over(w).alias("old_lat"),
        F.lag("lon").over(w).alias("old_lon"),
        F.lag("release_ts").over(w).alias("_prev_ts"),
        F.col("lat").alias("new_lat"),
        F.col("lon").alias("new_lon"),
    )
    first_release = parsed_blocks.select(F.min("release_ts")).scalar()
    changed = with_prev.where(
        F.col("_prev_ts").isNull()
        | (F.col("old_lat") != F.col("new_lat"))
        | (F.col("old_lon") != F.col("new_lon"))
    )
    return (
        changed.where(F.col("release_ts") > first_release)
        .select(
            "release_ts",
            *BLOCK_KEY,
            F.when(F.col("_prev_ts").isNull(), F.lit("added")).otherwise(F.lit("moved")).alias("change"),
            "old_lat",
            "old_lon",
            "new_lat",
            "new_lon",
        )
    )
