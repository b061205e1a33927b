"""Grid and prefix joins compared with brute force on generated rows."""

import ipaddress
import math
import random

from pyspark.sql import functions as F

from geoassign.operators.prefix import longest_prefix_match, prefix_matches
from geoassign.operators.spatial import (
    airport_counts_within,
    nearest_any_distance,
    nearest_within,
    radius_join,
    rank_by_distance,
)

R = 6371.0088


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        math.radians(lon2 - lon1) / 2
    ) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, h)))


def _codes(n, rnd):
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    seen = set()
    while len(seen) < n:
        seen.add("".join(rnd.choice(letters) for _ in range(3)))
    return sorted(seen)


def _world(spark, seed=7):
    rnd = random.Random(seed)
    codes = _codes(300, rnd)
    airports = [(c, rnd.uniform(-35, 85.05), rnd.uniform(-180, 180)) for c in codes]
    # Odd rows: two codes at one position, the antimeridian and the edges.
    airports[0] = (airports[0][0], 10.0, 179.9)
    airports[1] = (airports[1][0], 10.0, -179.9)
    airports[2] = (airports[2][0], 85.05, 180.0)
    airports[3] = (airports[3][0], airports[4][1], airports[4][2])
    points = [(rnd.uniform(-85.05, 85.05), rnd.uniform(-180, 180)) for _ in range(400)]
    points += [(10.0, 180.0), (10.0, -180.0), (85.0, 0.0), (-84.0, 10.0), (airports[4][1], airports[4][2])]
    a_df = spark.createDataFrame(airports, "iata string, lat double, lon double")
    p_df = spark.createDataFrame(points, "lat double, lon double")
    return airports, points, a_df, p_df


def _brute_nearest(point, airports, radius):
    best = None
    for code, lat, lon in airports:
        d = _hav(point[0], point[1], lat, lon)
        if d <= radius and (best is None or (d, code) < best):
            best = (d, code)
    return best


def test_radius_join_equals_brute_force(spark):
    airports, points, a_df, p_df = _world(spark)
    for radius in (300.0, 1500.0, 5000.0):
        got = {(r.lat, r.lon, r.iata) for r in radius_join(p_df, a_df, radius).collect()}
        expected = {
            (p[0], p[1], c) for p in points for c, lat, lon in airports
            if _hav(p[0], p[1], lat, lon) <= radius
        }
        assert got == expected


def test_nearest_equals_brute_force(spark):
    airports, points, a_df, p_df = _world(spark)
    for radius in (500.0, 5000.0, math.inf):
        rows = {(r.lat, r.lon): (r.iata, r.distance_km) for r in nearest_within(p_df, a_df, radius).collect()}
        assert len(rows) == len(set(points))
        for p in set(points):
            best = _brute_nearest(p, airports, radius)
            iata, dist = rows[p]
            if best is None:
                assert iata is None and dist is None
            else:
                # Distances closer than a millimetre count as a tie, ordered by code.
                true_dist = {c: _hav(p[0], p[1], la, lo) for c, la, lo in airports}[iata]
                assert abs(dist - true_dist) < 1e-9
                assert iata == best[1] or abs(true_dist - best[0]) < 1e-6


def test_any_distance_never_empty(spark):
    _, points, a_df, p_df = _world(spark)
    rows = nearest_any_distance(p_df, a_df).collect()
    assert len(rows) == len(set(points)) and all(r.iata is not None for r in rows)


def test_rank_and_counts_agree_with_pairs(spark):
    airports, points, a_df, p_df = _world(spark)
    ranked = rank_by_distance(p_df, a_df, 5000.0, k=3).collect()
    firsts = {(r.lat, r.lon): r.iata for r in ranked if r.rank == 1}
    for p in set(points):
        best = _brute_nearest(p, airports, 5000.0)
        got = firsts.get(p)
        if best is None:
            assert got is None
        else:
            true_dist = {c: _hav(p[0], p[1], la, lo) for c, la, lo in airports}[got]
            assert got == best[1] or abs(true_dist - best[0]) < 1e-6
    counts = {(r.lat, r.lon): r.n_airports for r in airport_counts_within(p_df, a_df, 5000.0).collect()}
    for p in set(points):
        expected = sum(1 for _, lat, lon in airports if _hav(p[0], p[1], lat, lon) <= 5000.0)
        assert counts[p] == expected


def test_longest_prefix_match_equals_ipaddress(spark):
    rnd = random.Random(11)
    blocks = {}
    for _ in range(400):
        plen = rnd.choice([1, 4, 8, 12, 16, 17, 20, 24, 28, 31, 32])
        base = rnd.choice([10, 11, 172, 192]) << 24 | rnd.getrandbits(24)
        net = ipaddress.ip_network((base, plen), strict=False)
        blocks[(int(net.network_address), plen)] = (rnd.uniform(-80, 80), rnd.uniform(-170, 170))
    addresses = [rnd.choice([10, 11, 172, 192, 8]) << 24 | rnd.getrandbits(24) for _ in range(2000)]
    addresses += [int(ipaddress.ip_address("10.0.0.0")), 0, 2**32 - 1]
    b_df = spark.createDataFrame(
        [(n, l, lat, lon) for (n, l), (lat, lon) in blocks.items()],
        "network long, prefix_len int, lat double, lon double",
    )
    a_df = spark.createDataFrame([(a,) for a in addresses], "ip_long long")
    got = {r.ip_long: (r.network, r.prefix_len) for r in longest_prefix_match(a_df, b_df).collect()}
    all_hits = prefix_matches(a_df, b_df).groupBy("ip_long").agg(F.count("*").alias("n")).collect()
    n_hits = {r.ip_long: r.n for r in all_hits}
    for a in set(addresses):
        containing = [
            (n, l) for (n, l) in blocks
            if ipaddress.ip_address(a) in ipaddress.ip_network((n, l))
        ]
        if containing:
            assert got[a] == max(containing, key=lambda k: k[1])
            assert n_hits[a] == len(containing)
        else:
            assert a not in got
