"""Table-driven checks of the line, address, block, coordinate and code rules."""

import pytest
from pyspark.sql import functions as F

from geoassign.functions.fields import part_count, parts, split_fields
from geoassign.functions.ipv4 import bits32, ipv4_to_long, parse_cidr
from geoassign.functions.values import fold_user_id, iata_code, latitude, longitude
from geoassign.operators.parse import parse_airport_lines, parse_block_lines, parse_request_lines


def _eval(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", expr(F.col("s")).alias("out")).orderBy("i").collect()
    return [r.out for r in rows]


def test_split_fields_follow_java_split(spark):
    lines = ["u,1.2.3.4,,", ",x", ",,", "", "a", "a,,b", None, "a\n,,"]
    got = _eval(spark, lines, split_fields)
    assert got == [["u", "1.2.3.4"], ["", "x"], [], [""], ["a"], ["a", "", "b"], [], ["a\n"]]
    counts = _eval(spark, lines, lambda c: part_count(c, ","))
    assert counts == [2, 2, 0, 1, 1, 3, 0, 1]


def test_parts_capture_fields(spark):
    got = _eval(spark, ["u,1.2.3.4,,", ",x"], lambda c: F.array(*parts(c, 2)))
    assert got == [["u", "1.2.3.4"], ["", "x"]]


VALID_IPS = {
    "0.0.0.0": 0,
    "255.255.255.255": 4294967295,
    "10.1.2.3": 167838211,
    "010.001.2.3": 167838211,
    "10.1.2.3.": 167838211,
    "0000010.1.2.3": 167838211,
}
INVALID_IPS = ["10.1.2", "10.1.2.3.4", "10..2.3", "10.1.2.256", "10.1.2.-1", "10.1.2.+3",
               "10.1.2.3x", " 10.1.2.3", "10.1.2.3 ", "10.1.2.99999999999", "::1", "", "1e2.1.1.1",
               "١.2.3.4", "10.1.2.3\n"]


def test_ipv4_values(spark):
    got = _eval(spark, list(VALID_IPS) + INVALID_IPS, ipv4_to_long)
    assert got[: len(VALID_IPS)] == list(VALID_IPS.values())
    assert got[len(VALID_IPS):] == [None] * len(INVALID_IPS)


def test_ipv4_bits(spark):
    got = _eval(spark, ["10.1.2.3", "0.0.0.1"], lambda c: bits32(ipv4_to_long(c)))
    assert got == ["00001010000000010000001000000011", "0" * 31 + "1"]


VALID_CIDRS = {
    "10.0.0.0/8": (167772160, 8),
    "10.9.9.9/8": (167772160, 8),
    "10.0.0.0/08": (167772160, 8),
    "10.0.0.0/8/": (167772160, 8),
    "10.128.0.0/9": (176160768, 9),
    "128.0.0.0/1": (2147483648, 1),
    "10.1.2.3/32": (167838211, 32),
}
INVALID_CIDRS = ["10.0.0.0", "10.0.0.0/0", "10.0.0.0/33", "10.0.0.0/024", "10.0.0.0/ 8",
                 "10.0.0.0//8", "10.x.0.0/8", "300.0.0.0/8", "10.0.0.0.0/8", '"10.0.0.0/8"', "/8"]


def test_cidr_normalisation(spark):
    got = _eval(spark, list(VALID_CIDRS) + INVALID_CIDRS, parse_cidr)
    valid = [(r["network"], r["prefix_len"]) for r in got[: len(VALID_CIDRS)]]
    assert valid == list(VALID_CIDRS.values())
    assert got[len(VALID_CIDRS):] == [None] * len(INVALID_CIDRS)


def test_latitude_rules(spark):
    valid = ["85.05", "-85.05", "0", " 1.5 ", "1e1", ".5", "1.5d", "0x1p3", "\t2\x01"]
    invalid = ["85.051", "-90", "12north", "1e2.5", "1_0", "Infinity", "NaN", "", None]
    got = _eval(spark, valid + invalid, latitude)
    assert got[: len(valid)] == [85.05, -85.05, 0.0, 1.5, 10.0, 0.5, 1.5, 8.0, 2.0]
    assert got[len(valid):] == [None] * len(invalid)


def test_longitude_rules(spark):
    got = _eval(spark, ["180", "-180", "90", "180.001", "-180.001", "7east"], longitude)
    assert got == [180.0, -180.0, 90.0, None, None, None]


def test_iata_rules(spark):
    values = ["QRS", " QRS", "\tQRS ", "QR", "QRST", "Q7S", "qrs", "Q RS", '"QRS"']
    assert _eval(spark, values, iata_code) == ["QRS", "QRS", "QRS"] + [None] * 6


def test_user_id_folding(spark):
    got = _eval(spark, [" abc\t", "ABC", "äbc"], fold_user_id)
    assert got == ["ABC", "ABC", "äBC"]


def test_reject_reasons_in_order(spark):
    lines = [
        ("10.0.0.0/8,48,2", None),
        ("cidr,lat,lon", "bad_cidr"),
        ("10.0.0.0/8,48", "field_count"),
        ("10.0.0.0/8,99,x", "bad_latitude"),
        ("10.0.0.0/8,0,x", "bad_longitude"),
        ("10.0.0.0/0,99,0", "bad_cidr"),
        ("10.0.0.0/8,48,2,,", None),
    ]
    df = spark.createDataFrame([(i, l) for i, (l, _) in enumerate(lines)], "block_line_id int, line string")
    got = [r.reject_reason for r in parse_block_lines(df).orderBy("block_line_id").collect()]
    assert got == [reason for _, reason in lines]

    airports = spark.createDataFrame(
        [(1, "QRS,1,2"), (2, "qrs,1,2"), (3, "QRS,99,2"), (4, "QRS,1"), (5, None)],
        "airport_line_id int, line string",
    )
    got = [r.reject_reason for r in parse_airport_lines(airports).orderBy("airport_line_id").collect()]
    assert got == [None, "bad_iata", "bad_latitude", "field_count", "field_count"]

    requests = spark.createDataFrame(
        [(1, "u,1.2.3.4"), (2, "u, 1.2.3.4"), (3, "u,"), (4, "uuid,ip"), (5, None), (6, ",1.2.3.4,,")],
        "request_id int, line string",
    )
    rows = parse_request_lines(requests).orderBy("request_id").collect()
    assert [r.reject_reason for r in rows] == [None, "bad_ip", "field_count", "bad_ip", "field_count", None]
    assert rows[5].uuid == "" and rows[5].ip_long == 16909060


@pytest.mark.parametrize("line", ["u,1.2.3.4", "U,1.2.3.4", " u ,1.2.3.4"])
def test_user_ids_are_verbatim(spark, line):
    df = spark.createDataFrame([(1, line)], "request_id int, line string")
    assert parse_request_lines(df).first().uuid == line.split(",")[0]
