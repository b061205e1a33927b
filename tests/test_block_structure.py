"""Parents, coverage, flattened ranges, compaction and export checked by brute force."""

import os

import pytest
from pyspark.sql import functions as F

from geoassign.operators import blocks as B
from geoassign.operators.dimensions import network_dimension
from geoassign.operators.parse import parse_block_lines
from geoassign.sources.feeds import read_table


@pytest.fixture(scope="module")
def dim(spark, data_dir):
    blocks = read_table(spark, os.path.join(data_dir, "sf0.01"), "block_lines")
    return network_dimension(parse_block_lines(blocks)).cache()


@pytest.fixture(scope="module")
def blocks(dim):
    return {(r.network, r.prefix_len): (r.lat, r.lon) for r in dim.collect()}


def _locate(blocks, address):
    best = None
    for plen in range(32, 0, -1):
        net = address & ((0xFFFFFFFF << (32 - plen)) & 0xFFFFFFFF)
        if (net, plen) in blocks:
            return (net, plen)
    return best


def _pieces(blocks):
    edges = set()
    for net, plen in blocks:
        edges.add(net)
        end = net + (1 << (32 - plen))
        if end <= 0xFFFFFFFF:
            edges.add(end)
    edges = sorted(edges)
    out = []
    for i, start in enumerate(edges):
        last = edges[i + 1] - 1 if i + 1 < len(edges) else 0xFFFFFFFF
        hit = _locate(blocks, start)
        out.append((start, last, blocks[hit] if hit else None))
    return out


def _ranges(blocks):
    merged = []
    for start, last, pos in _pieces(blocks):
        if pos is None:
            continue
        if merged and merged[-1][2] == pos and merged[-1][1] + 1 == start:
            merged[-1] = (merged[-1][0], last, pos)
        else:
            merged.append((start, last, pos))
    return merged


def test_parents(dim, blocks):
    got = {(r.network, r.prefix_len): (r.parent_network, r.parent_prefix_len)
           for r in B.nested_parents(dim).collect()}
    assert set(got) == set(blocks)
    for (net, plen), parent in got.items():
        expected = (None, None)
        for p in range(plen - 1, 0, -1):
            pnet = net & ((0xFFFFFFFF << (32 - p)) & 0xFFFFFFFF)
            if (pnet, p) in blocks:
                expected = (pnet, p)
                break
        assert parent == expected


def test_flattened_ranges(dim, blocks):
    got = sorted((r.first_address, r.last_address, (r.lat, r.lon)) for r in B.flatten_ranges(dim).collect())
    assert got == _ranges(blocks)


def test_coverage_by_octet(dim, blocks):
    covered = {}
    for start, last, pos in _ranges(blocks):
        a = start
        while a <= last:
            octet = a >> 24
            end = min(last, ((octet + 1) << 24) - 1)
            covered[octet] = covered.get(octet, 0) + end - a + 1
            a = end + 1
    got = {r.first_octet: (r.n_blocks, r.n_covered) for r in B.coverage_by_octet(dim).collect()}
    starts = {}
    for net, _ in blocks:
        starts[net >> 24] = starts.get(net >> 24, 0) + 1
    assert got == {o: (starts.get(o, 0), n) for o, n in covered.items()}


def test_collapse_keeps_every_location(dim, blocks):
    compact = B.collapse_siblings(dim).cache()
    rows = compact.collect()
    assert len(rows) == compact.select("network", "prefix_len").distinct().count()
    collapsed = {(r.network, r.prefix_len): (r.lat, r.lon) for r in rows}
    assert _ranges(collapsed) == _ranges(blocks)
    assert len(collapsed) <= len(blocks)


def test_export_round_trip(spark, dim):
    lines = B.export_lines(dim).select(F.monotonically_increasing_id().alias("block_line_id"),
                                       F.lit(None).cast("timestamp").alias("release_ts"), "line")
    parsed = parse_block_lines(lines)
    assert parsed.where("reject_reason IS NOT NULL").count() == 0
    reloaded = network_dimension(parsed).select("network", "prefix_len", "lat", "lon")
    original = dim.select("network", "prefix_len", "lat", "lon")
    assert reloaded.exceptAll(original).count() == 0 and original.exceptAll(reloaded).count() == 0
    text = [r.line for r in B.export_lines(dim).collect()]
    assert not any("E" in t or " " in t for t in text)


def test_aligned_ranges_stay_one_block(spark):
    from geoassign.operators.blocks import _cidr_cover

    rows = [(n, 1 << (32 - n), 2 * (1 << (32 - n)) - 1) for n in range(1, 33)]
    rows.append((0, 0, (1 << 32) - 1))
    table = spark.createDataFrame(rows, "n int, first long, last long")
    found = {r.n: [tuple(b) for b in r.c] for r in table.select(
        "n", _cidr_cover(F.col("first"), F.col("last")).alias("c")).collect()}
    assert found.pop(0) == [(0, 1), (1 << 31, 1)]
    assert found == {n: [(1 << (32 - n), n)] for n in range(1, 33)}
