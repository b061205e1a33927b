"""Published changes against assignments computed anew for every run, and hubs against plain greedy choice."""

import math
import os

import pytest
from pyspark.sql import functions as F

from geoassign.operators.coverage import greedy_hubs
from geoassign.plans.assign import ParsedFeeds, assign
from geoassign.plans.change_feed import ChangeFeed, assignment_change_feed
from geoassign.session import materialize, new_folder
from geoassign.sources.feeds import read_feeds, received_between, split_by_day


def applied(rows):
    """Assignments after all changes up to each run, by run."""
    state, by_run = {}, {}
    for r in sorted(rows, key=lambda r: r.run_ts):
        known = r.request_id in state
        assert r.change == ("changed" if known else "added")
        assert r.iata_before == (state[r.request_id][1] if known else None)
        assert not known or r.iata != r.iata_before
        state[r.request_id] = (r.uuid, r.iata)
        by_run[r.run_ts] = dict(state)
    return by_run


def test_changes_lead_to_the_assignment_of_every_run(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    by_run = applied(assignment_change_feed(spark, folder).collect())
    assert len(by_run) > 10
    feeds = ParsedFeeds.of(*read_feeds(spark, folder))
    runs = sorted(by_run)
    for at in (runs[0], runs[4], runs[-1]):
        dims = [materialize(d) for d in (feeds.network_dimension(F.lit(at)), feeds.airport_dimension(F.lit(at)))]
        rows = assign(feeds.valid_requests().where(F.col("received_ts") <= F.lit(at)), *dims)
        assert by_run[at] == {r.request_id: (r.uuid, r.iata) for r in rows.collect()}


def test_repeated_and_broken_runs_leave_one_copy(spark):
    # Blocks, airports and requests are made up for the test.
    day = 86_400_000_000
    feed = lambda rows, columns: spark.createDataFrame(rows, columns).withColumn(
        "release_ts", F.timestamp_micros("at")).withColumn("reject_reason", F.lit(None).cast("string"))
    blocks = feed([(1, 10 << 24, 8, 48.0, 2.0), (2, 10 << 24, 16, 0.0, 30.0), (3, 20 << 24, 8, 0.0, 30.0)],
                  "at long, network long, prefix_len int, lat double, lon double")
    airports = feed([(1, "PAA", 48.0, 3.0), (3, "TIA", 0.0, 31.0)], "at long, iata string, lat double, lon double")
    requests = spark.createDataFrame(
        [(1, "u1", 10 << 24, 0), (1, "u1", 10 << 24, 0), (2, "u2", (10 << 24) + (5 << 16), 0),
         (3, "u3", 20 << 24, 0), (4, "u4", 99 << 24, 0), (5, "u5", 10 << 24, day)],
        "request_id long, uuid string, ip_long long, at long").withColumn("received_ts", F.timestamp_micros("at"))

    class Interrupted(ChangeFeed):
        def _write(self, rows, name, at):
            if name == "published-changes":
                raise InterruptedError
            return super()._write(rows, name, at)

    root = new_folder(spark, "feed")
    published = ChangeFeed(spark, root)
    assert published.publish(1, blocks, airports, requests)
    with pytest.raises(InterruptedError):
        Interrupted(spark, root).publish(2, blocks, airports, requests)
    assert published.publish(2, blocks, airports, requests)
    assert not published.publish(2, blocks, airports, requests)
    assert not published.publish(1, blocks, airports, requests)
    assert published.publish(3, blocks, airports, requests)
    assert published.publish(day, blocks, airports, requests)
    micros = F.unix_micros("run_ts").alias("at")
    found = published.changes().select(micros, "request_id", "change", "iata_before", "iata").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (1, 1, "added", None, "PAA"), (1, 2, "added", None, "PAA"), (2, 1, "changed", "PAA", None),
        (3, 1, "changed", None, "TIA"), (3, 3, "added", None, "TIA"), (day, 5, "added", None, "TIA")], key=str)


def test_requests_split_by_day_are_read_by_day(spark):
    # Requests are made up for the test; one comes twice, one has no user id, one no time of arrival.
    rows = spark.createDataFrame(
        [(1, "u", "2026-07-01 23:59:59.999999"), (1, "u", "2026-07-01 23:59:59.999999"), (2, None, "2026-07-02 00:00:00"),
         (3, "v", "2026-07-03 12:00:00"), (4, "w", None)], "request_id long, uuid string, at string"
    ).selectExpr("request_id", "uuid", "timestamp(at) received_ts")
    split = split_by_day(rows)
    assert sorted(r.request_id for r in split.collect()) == [1, 1, 2, 3, 4]
    at = lambda text: F.lit(text).cast("timestamp")
    for after, until, ids in (("2026-07-01 12:00:00", "2026-07-02 00:00:00", [1, 1, 2]),
                              ("2026-07-01 23:59:59.999999", "2026-07-03 11:00:00", [2]),
                              ("2026-07-02 00:00:00", "2026-07-03 12:00:00", [3])):
        found = received_between(split, at(after), at(until))
        assert sorted(r.request_id for r in found.collect()) == ids
        assert sorted(r.request_id for r in received_between(rows, at(after), at(until)).collect()) == ids
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "received_day" in plan.split("PartitionFilters: [")[1].split("]")[0]


def _km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = (math.sin(math.radians(b[0] - a[0]) / 2) ** 2
         + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2)
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, h)))


@pytest.mark.parametrize("n_hubs", [6, 40])
def test_hubs_equal_plain_greedy_choice(spark, n_hubs):
    import random

    draw = random.Random(n_hubs)
    place = lambda: (draw.uniform(30, 60), draw.choice([draw.uniform(-180, 180), draw.uniform(170, 180)]))
    airports = {f"A{a}{b}": place() for a in "ABCDE" for b in "ABCDEF"}
    demand = {place(): draw.randint(1, 3) for _ in range(400)}
    left, expected, covered = dict(demand), [], 0
    while len(expected) < n_hubs:
        reach = {i: sum(n for p, n in left.items() if _km(p, at) <= 500) for i, at in airports.items()}
        hub = min(reach, key=lambda i: (-reach[i], i))
        if not reach[hub]:
            break
        covered += reach[hub]
        expected.append((len(expected) + 1, hub, reach[hub], covered / sum(demand.values())))
        left = {p: n for p, n in left.items() if _km(p, airports[hub]) > 500}
    found = greedy_hubs(
        spark.createDataFrame([(*p, n) for p, n in demand.items()], "lat double, lon double, n long"),
        spark.createDataFrame([(i, *at) for i, at in airports.items()], "iata string, lat double, lon double"), n_hubs)
    assert [tuple(r) for r in found.orderBy("pick").collect()] == expected
    assert greedy_hubs(spark.createDataFrame([], "lat double, lon double, n long"),
                       spark.createDataFrame([], "iata string, lat double, lon double")).count() == 0
