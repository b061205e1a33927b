"""Range lookup by brute force, and streams with restarts and late rows.  All rows are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from geoassign.operators.blocks import disjoint_blocks, flatten_ranges
from geoassign.operators.ranges import locate_in_ranges, range_table
from geoassign.session import new_folder
from geoassign.streaming import jobs as stream_jobs
from geoassign.streaming.backfill import replay
from geoassign.streaming.jobs import (
    REQUEST_SCHEMA,
    assignment_lookup,
    start_assignment_stream,
    start_dedupe_stream,
    start_windowed_demand_stream,
)

HOUR = 3_600_000_000


@pytest.fixture(scope="module")
def blocks(spark):
    """Nested blocks: some /16 hold hundreds, one is cut into single addresses, one block is a /1."""
    draw = random.Random(6)
    made = {(128 << 24, 1): (1.0, 1.0)}
    for _ in range(1500):
        length = draw.choice([8, 12, 16, 20, 24, 28, 32])
        address = draw.choice([10 << 24, (10 << 24) + (1 << 16), 200 << 24]) + draw.randrange(1 << 16)
        made[address >> (32 - length) << (32 - length), length] = (float(draw.randint(0, 3)), 2.0)
    made |= {((50 << 24) + n, 32): (float(n % 2), 3.0) for n in range(300)}
    dim = spark.createDataFrame([(*k, *v) for k, v in made.items()],
                                "network long, prefix_len int, lat double, lon double").cache()
    return made, dim


def longest(made, address):
    return next((made[key] for n in range(32, 0, -1) if (key := (address >> (32 - n) << (32 - n), n)) in made), None)


def probes(made):
    draw = random.Random(7)
    edges = [a + d for a, n in made for d in (-1, 0, 1, (1 << (32 - n)) - 1, 1 << (32 - n))]
    return sorted({a for a in edges if 0 <= a < 1 << 32} | {draw.randrange(1 << 32) for _ in range(500)})


def test_each_row_meets_its_range(spark, blocks):
    made, dim = blocks
    rows = spark.createDataFrame([(a,) for a in probes(made)] * 2, "ip_long long")
    table = range_table(flatten_ranges(dim), ("lat", "lon"))
    assert table.fine.count() >= 2
    assert table.cells.agg(F.max(F.size("ranges"))).first()[0] <= 256
    found = sorted(map(tuple, locate_in_ranges(rows, table, F.col("ip_long")).collect()))
    assert found == sorted((a, *at) for a in probes(made) * 2 if (at := longest(made, a)))


def test_disjoint_blocks_are_as_large_as_possible(blocks):
    made, dim = blocks
    cut = {(r.network, r.prefix_len): (r.lat, r.lon) for r in disjoint_blocks(dim).collect()}
    for address in probes(made):
        holding = [v for n in range(1, 33) if (v := cut.get((address >> (32 - n) << (32 - n), n)))]
        assert holding == ([at] if (at := longest(made, address)) else [])
    for (network, length), at in cut.items():
        sibling = network ^ (1 << (32 - length))
        assert length == 1 or cut.get((sibling, length)) != at


def test_ranges_of_odd_dimensions(spark):
    def flat(*rows):
        dim = spark.createDataFrame(rows, "network long, prefix_len int, lat double, lon double")
        return sorted(map(tuple, flatten_ranges(dim).collect()))

    end = 1 << 32
    assert flat() == []
    assert flat((0, 1, 1.0, 1.0), (end >> 1, 1, 1.0, 1.0)) == [(0, end - 1, 1.0, 1.0)]
    assert flat((end - 1, 32, 1.0, 1.0), (0, 32, 1.0, 1.0)) == [(0, 0, 1.0, 1.0), (end - 1, end - 1, 1.0, 1.0)]
    # A block repeats the position of the one around it, and another one cuts that in two.
    assert flat((10 << 24, 8, 0.0, 1.0), ((10 << 24) + 256, 24, 0.0, 1.0), ((10 << 24) + 512, 24, 0.0, 2.0)) == [
        (10 << 24, (10 << 24) + 511, 0.0, 1.0), ((10 << 24) + 512, (10 << 24) + 767, 0.0, 2.0),
        ((10 << 24) + 768, (11 << 24) - 1, 0.0, 1.0)]


def test_lookup_is_cut_from_ranges_computed_once(spark, monkeypatch):
    given = []
    monkeypatch.setattr(stream_jobs, "range_table", lambda ranges, columns: given.append((ranges, columns)))
    assignment_lookup(spark.createDataFrame([(10 << 24, 8, 48.0, 2.0)], "network long, prefix_len int, lat double, lon double"),
                      spark.createDataFrame([("PAA", 48.0, 3.0)], "iata string, lat double, lon double"))
    [(ranges, columns)] = given
    plan = ranges._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Window" not in plan
    assert ranges.columns == ["first_address", "last_address", *columns] and columns == ("iata",)


def requests(spark, rows):
    return spark.createDataFrame(rows, "request_id long, event long, received long, line string").select(
        "request_id", F.timestamp_micros("event").alias("event_ts"), F.timestamp_micros("received").alias("received_ts"),
        "line")


@pytest.fixture(scope="module")
def lookup(spark):
    network = spark.createDataFrame([(10 << 24, 8, 48.0, 2.0), (20 << 24, 8, -80.0, -100.0)],
                                    "network long, prefix_len int, lat double, lon double")
    return assignment_lookup(network, spark.createDataFrame([("PAA", 48.0, 3.0)], "iata string, lat double, lon double"))


def test_assignment_stream_writes_each_row_once(spark, lookup):
    rows = [(n, n * HOUR, n * HOUR, f"u{n},{(10, 20, 30)[n % 3]}.0.0.{n}") for n in range(40)]
    rows += [rows[5], (99, 5, 6, None), (98, 0, 39 * HOUR, "late,10.1.1.1")]
    out, bad, checkpoint = (new_folder(spark, n) for n in ("out", "bad", "checkpoint"))
    replay(requests(spark, rows), lambda r: start_assignment_stream(r, lookup, out, bad, checkpoint))
    found = sorted((r.request_id, r.iata) for r in spark.read.parquet(out).collect())
    assert found == sorted([(n, "PAA" if n % 3 == 0 else None) for n in [*range(40), 5] if n % 3 < 2] + [(98, "PAA")],
                           key=lambda r: (r[0], r[1] or ""))
    assert [r.request_id for r in spark.read.parquet(bad).collect()] == [99]


def test_dedupe_stream_keeps_one_copy_across_restarts(spark):
    rows = [(n, n * HOUR, n * HOUR, None if n % 7 == 0 else f"u{n},x") for n in range(1, 60)]
    out, checkpoint = new_folder(spark, "out"), new_folder(spark, "checkpoint")
    late = [(100, 0, 59 * HOUR, "sent long before")]
    replay(requests(spark, rows + rows[::3] + rows[:5] + late), lambda r: start_dedupe_stream(r, out, checkpoint))
    found = spark.read.schema(REQUEST_SCHEMA).parquet(out).select(
        "request_id", F.unix_micros("event_ts"), F.unix_micros("received_ts"), "line").collect()
    assert sorted(map(tuple, found)) == rows + late


def test_windowed_demand_counts_rows_within_the_allowance(spark, lookup):
    line = "u,10.0.0.1"
    rows = [(1, 10, 20, line), (1, 10, 20, line), (2, HOUR - 1, 7 * HOUR, line), (3, HOUR - 1, 7 * HOUR + 1, line),
            (4, 30 * HOUR, 30 * HOUR, line), (5, 29 * HOUR, 35 * HOUR, line), (6, 29 * HOUR, 29 * HOUR, "u,20.0.0.1"),
            (7, 60 * HOUR, 60 * HOUR, line)]
    out, checkpoint = new_folder(spark, "out"), new_folder(spark, "checkpoint")
    replay(requests(spark, rows), lambda r: start_windowed_demand_stream(r, lookup, out, checkpoint), close_windows=True)
    found = spark.read.parquet(out).select(F.unix_micros("window_start"), "iata", "n_requests").collect()
    assert sorted(map(tuple, found)) == [(0, "PAA", 2), (29 * HOUR, "PAA", 1), (30 * HOUR, "PAA", 1), (60 * HOUR, "PAA", 1)]
