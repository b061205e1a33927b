"""Users near airports, counted over feeds made up for the test."""

import datetime as dt
import re

from geoassign.plans.assignment_reports import airport_nearby_users


def test_nearby_users_are_counted_without_sending_their_airports(spark, tmp_path):
    at = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)

    def feed(name, lines):
        rows = [(n, at, line) for n, line in enumerate(lines)]
        spark.createDataFrame(rows, f"{name}_line_id long, release_ts timestamp, line string").write.parquet(
            f"{tmp_path}/{name}_lines.parquet")

    feed("block", ["10.0.0.0/8,48,2", "10.1.0.0/16,48.1,2", "20.0.0.0/8,0,30"])
    feed("airport", ["PAA,48,2.5", "PAB,48.5,2", "TIA,0,30", "FAR,-50,-100"])
    requests = ["u1,10.2.0.1", "u1,10.2.0.1", "u1,10.1.0.1", "u2,10.1.0.1", "u2,20.0.0.1", "U2,20.0.0.1",
                "u3,99.0.0.1", ",20.0.0.1"]
    spark.createDataFrame([(n, at, at, line) for n, line in enumerate(requests)],
                          "request_id long, event_ts timestamp, received_ts timestamp, line string").write.parquet(
        f"{tmp_path}/request_lines.parquet")
    found = airport_nearby_users(spark, str(tmp_path))
    rows = {r.iata: (r.n_requests, r.n_uuids) for r in found.collect()}
    assert rows == {"PAA": (4, 2), "PAB": (4, 2), "TIA": (3, 3), "FAR": (0, 0)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert keys and not any("uuid" in k and re.search("iata|code", k) for k in keys)
