"""File-to-file run of the assignment job on a small hand-made scenario.

The blocks, airport codes and user ids below are invented for the test.
"""

import os
import tempfile

import pytest

from geoassign.plans.jobs import run_assignment_job
from geoassign.sources.sinks import OutputExistsError

NETWORKS = """cidr,lat,lon
10.0.0.0/8,48,2
10.1.0.0/16,40,-74
10.1.2.3/32,10,179.5
20.0.0.77/24,0,30
30.0.0.0/8,-80,-100
40.0.0.0/8,85,0
200.0.0.0/8,40,-74
200.5.5.5/8,48,2
0.0.0.0/0,48,2
50.0.0.0/8,86,0
"""

AIRPORTS = """PAA,-60,-100
PAA,48,3
NYA,41,-73
DLW,10,-179.5
DLE,10,177
TIB,0,29
TIA,0,31
POL,85,180
POS,73,0
bad,48,2
TWO,48
"""

USERS = """u1,10.9.9.9
u1,10.9.9.9
u1,10.1.9.9
u2,10.1.2.3
u3,20.0.0.1
u4,30.0.0.1
u5,40.0.0.1
u6,200.1.1.1
u7,10.9.9.9,,
,10.9.9.9
u8,99.0.0.1
u9,50.0.0.1
u10, 10.9.9.9
u11,
uuid,ip
"""

EXPECTED = sorted([
    "u1,PAA", "u1,PAA", "u1,NYA", "u2,DLW", "u3,TIA", "u4,", "u5,POL", "u6,PAA", "u7,PAA", ",PAA",
])


@pytest.fixture(scope="module")
def scenario_dir():
    folder = tempfile.mkdtemp(prefix="geoassign-scenario-")
    for name, text in (("networks.csv", NETWORKS), ("airports.csv", AIRPORTS), ("users.csv", USERS)):
        with open(os.path.join(folder, name), "w") as handle:
            handle.write(text)
    return folder


def test_scenario_end_to_end(spark, scenario_dir):
    out = os.path.join(scenario_dir, "out")
    paths = run_assignment_job(
        spark,
        os.path.join(scenario_dir, "networks.csv"),
        os.path.join(scenario_dir, "airports.csv"),
        os.path.join(scenario_dir, "users.csv"),
        out,
    )
    lines = sorted(r.value for r in spark.read.text(paths.assignments).collect())
    assert lines == EXPECTED

    rejects = spark.read.parquet(paths.rejects)
    by_feed = {(r.feed, r.reject_reason): r["count"] for r in rejects.groupBy("feed", "reject_reason").count().collect()}
    assert by_feed == {
        ("block", "bad_cidr"): 2,
        ("block", "bad_latitude"): 1,
        ("airport", "bad_iata"): 1,
        ("airport", "field_count"): 1,
        ("request", "bad_ip"): 2,
        ("request", "field_count"): 1,
    }
    unlocated = sorted(r.uuid for r in spark.read.parquet(paths.unlocated).collect())
    assert unlocated == ["u8", "u9"]
    assert spark.read.parquet(paths.network_dimension).count() == 7
    assert spark.read.parquet(paths.airport_dimension).count() == 8

    with pytest.raises(OutputExistsError):
        run_assignment_job(
            spark,
            os.path.join(scenario_dir, "networks.csv"),
            os.path.join(scenario_dir, "airports.csv"),
            os.path.join(scenario_dir, "users.csv"),
            out,
        )


def test_later_text_files_correct_earlier_ones(spark):
    """Releases count in the order given, not by name, size or position; one has a blank in its path."""
    folder = tempfile.mkdtemp(prefix="geoassign-releases-")

    def file(name, text):
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as handle:
            handle.write(text)
        return path

    blocks = [file("z first.csv", "10.0.0.0/8,48,2\r\n20.0.0.0/8,48,2\r30.0.0.0/8,48,2\n"),
              os.path.dirname(file("b/1.csv", "10.0.0.0/8,40,-74\n20.0.0.0/8,40,-74\n")),
              file("a last.csv", "10.0.0.0/8,0,30\n20.0.0.0/8,99,30\n")]
    airports = [file("y.csv", "PAA,48,3\nNYA,41,-73\nTIA,89,0\n"), file("x.csv", "TIA,0,31\n")]
    requests = file("users.csv", "u1,10.0.0.1\nu2,20.0.0.1\nu3,30.0.0.1\nu4,40.0.0.1\n")
    paths = run_assignment_job(spark, blocks, airports, requests, os.path.join(folder, "out"))
    lines = sorted(r.value for r in spark.read.text(paths.assignments).collect())
    assert lines == ["u1,TIA", "u2,NYA", "u3,PAA"]

    paths = run_assignment_job(spark, blocks[::-1], airports, requests, os.path.join(folder, "out-reversed"))
    lines = sorted(r.value for r in spark.read.text(paths.assignments).collect())
    assert lines == ["u1,PAA", "u2,PAA", "u3,PAA"]
