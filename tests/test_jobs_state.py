"""Upserts, daily runs and imputation checked against rebuilt or brute-force results."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from geoassign.operators.blocks import flatten_ranges, impute_positions
from geoassign.operators.dimensions import BLOCK_KEY, network_dimension
from geoassign.operators.parse import parse_block_lines
from geoassign.plans.assign import ParsedFeeds
from geoassign.plans.assignment_reports import assign_nearest_airports, impossible_travel, AssignmentRun
from geoassign.plans import incremental
from geoassign.plans.incremental import pending_days, read_output, run_day, run_until_current
from geoassign.plans.upsert import KeyedTable, apply_releases
from geoassign.session import new_folder
from geoassign.sources.feeds import read_feeds, read_table
from geoassign.streaming.jobs import assignment_lookup


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_upsert_is_repeatable(spark, folder):
    parsed = parse_block_lines(read_table(spark, folder, "block_lines")).cache()
    root = tempfile.mkdtemp(prefix="geoassign-upsert-")
    table = KeyedTable(spark, root, BLOCK_KEY)
    apply_releases(table, parsed, "block_line_id")
    expected = network_dimension(parsed).select("network", "prefix_len", "lat", "lon", "last_release_ts")
    got = table.current()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0

    # Re-applying a release is skipped and changes nothing.
    first = parsed.agg(F.min(F.unix_micros("release_ts"))).first()[0]
    rows = parsed.where(F.unix_micros("release_ts") == first)
    assert table.apply(first, rows.where("reject_reason IS NULL"), rows.limit(0)) is False
    assert table.current().exceptAll(expected).count() == 0

    # A run interrupted before its log entry is applied again from the start.
    fresh = KeyedTable(spark, tempfile.mkdtemp(prefix="geoassign-upsert-"), BLOCK_KEY)
    apply_releases(fresh, parsed, "block_line_id")
    log_entry = sorted(os.listdir(os.path.join(fresh.root, "applied")))
    assert len(log_entry) == parsed.select("release_ts").distinct().count()


def test_daily_runs_cover_the_assignment_and_reruns_replace(spark, folder):
    feeds = ParsedFeeds.of(*read_feeds(spark, folder))
    lookup = assignment_lookup(*feeds.dimensions())
    requests = read_table(spark, folder, "request_lines")
    out = tempfile.mkdtemp(prefix="geoassign-daily-") + "/out"
    state = tempfile.mkdtemp(prefix="geoassign-daily-") + "/state"
    days = pending_days(spark, requests, state)
    for day in days[:3]:
        run_day(spark, requests, lookup, out, state, day)
    remaining = pending_days(spark, requests, state)
    assert remaining == days[3:]
    for day in remaining:
        run_day(spark, requests, lookup, out, state, day)
    run_day(spark, requests, lookup, out, state, days[1])  # a repeated run of one day
    got = read_output(spark, out)
    expected = assign_nearest_airports(spark, folder)
    plain = got.select("request_id", "uuid", "iata")
    assert plain.exceptAll(expected).count() == 0 and expected.exceptAll(plain).count() == 0
    wrong_day = got.join(requests.select("request_id", "received_ts").distinct(), "request_id").where(
        F.col("received_day") != F.to_date("received_ts")
    )
    assert wrong_day.count() == 0


def test_imputation_takes_the_nearest_range(spark, folder):
    run = AssignmentRun(spark, folder)
    ranges = sorted((r.first_address, r.last_address, r.lat, r.lon)
                    for r in flatten_ranges(run.network_dim).collect())
    got = {r.ip_long: (r.lat, r.lon, r.gap) for r in
           impute_positions(run.valid.select("ip_long"), run.network_dim).collect()}
    assert got
    for ip, (lat, lon, gap) in got.items():
        assert not any(a <= ip <= b for a, b, _, _ in ranges)
        before = [(ip - b, (la, lo)) for a, b, la, lo in ranges if b < ip]
        after = [(a - ip, (la, lo)) for a, b, la, lo in ranges if a > ip]
        best_before = min(before, default=None)
        best_after = min(after, default=None)
        options = [o for o in (best_before, best_after) if o is not None]
        assert gap == min(o[0] for o in options)


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, h)))


def test_impossible_travel_matches_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = AssignmentRun(spark, folder).geolocated().dropDuplicates(["request_id"]).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.uuid, []).append(r)
    expected = set()
    for uuid, items in by_user.items():
        items.sort(key=lambda r: (r.event_ts, r.request_id))
        for prev, cur in zip(items, items[1:]):
            d = _hav(prev.lat, prev.lon, cur.lat, cur.lon)
            hours = (cur.event_ts - prev.event_ts).total_seconds() / 3600
            if d >= 100 and d > 1000 * hours:
                expected.add((cur.request_id, prev.request_id))
    got = {(r.request_id, r.prev_request_id) for r in impossible_travel(spark, folder).collect()}
    assert got == expected


def test_rows_that_arrive_after_a_run_make_their_day_pending_again(spark, folder):
    # Requests are made up for the test.
    morning = [(1, "2026-07-01 09:00:00", "u,1.2.3.4")]
    evening = morning + [(2, "2026-07-01 18:00:00", "u,1.2.3.4")]
    as_feed = lambda rows: spark.createDataFrame(rows, "request_id long, at string, line string").selectExpr(
        "request_id", "timestamp(at) event_ts", "timestamp(at) received_ts", "line")
    lookup = assignment_lookup(*ParsedFeeds.of(*read_feeds(spark, folder)).dimensions())
    state, out = new_folder(spark, "state"), new_folder(spark, "out")
    day = dt.date(2026, 7, 1)
    run_day(spark, as_feed(morning), lookup, out, state, day)
    assert pending_days(spark, as_feed(morning), state) == []
    assert pending_days(spark, as_feed(evening), state) == [day]


def test_each_run_of_a_backlog_is_given_its_own_day(spark, monkeypatch):
    # Blocks, airports and requests are made up for the test.
    lookup = assignment_lookup(
        spark.createDataFrame([(10 << 24, 8, 48.0, 2.0)], "network long, prefix_len int, lat double, lon double"),
        spark.createDataFrame([("PAA", 48.0, 3.0)], "iata string, lat double, lon double"))
    rows = [(1, "2026-07-01 00:00:00", "u,10.0.0.1"), (1, "2026-07-01 00:00:00", "u,10.0.0.1"),
            (2, "2026-07-01 23:59:59.999999", "v,10.0.0.2"), (3, "2026-07-02 00:00:00", None),
            (4, "2026-07-04 12:00:00", "w,10.0.0.1"), (5, "2026-07-04 13:00:00", "w,99.0.0.1")]
    later = [(6, "2026-07-04 18:00:00", "x,10.0.0.1"), (7, "2026-07-05 01:00:00", "x,10.0.0.1")]
    as_feed = lambda rows: spark.createDataFrame(rows, "request_id long, at string, line string").selectExpr(
        "request_id", "timestamp(at) event_ts", "timestamp(at) received_ts", "line")
    given = {}

    def noted(spark, requests, lookup, out, state, day):
        given[day.day] = sorted(r.request_id for r in requests.select("request_id").collect())
        return run_day(spark, requests, lookup, out, state, day)

    monkeypatch.setattr(incremental, "run_day", noted)
    state, out = new_folder(spark, "state"), new_folder(spark, "out")
    run_until_current(spark, as_feed(rows), lookup, out, state)
    assert given == {1: [1, 1, 2], 2: [3], 4: [4, 5]}
    given.clear()
    run_until_current(spark, as_feed(rows + later), lookup, out, state)
    assert given == {4: [4, 5, 6], 5: [7]}
    assert run_until_current(spark, as_feed(rows + later), lookup, out, state) == []
    found = sorted((r.request_id, r.uuid, r.iata, r.received_day.day) for r in read_output(spark, out).collect())
    assert found == [(1, "u", "PAA", 1), (1, "u", "PAA", 1), (2, "v", "PAA", 1), (4, "w", "PAA", 4),
                     (6, "x", "PAA", 4), (7, "x", "PAA", 5)]
