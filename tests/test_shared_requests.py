"""Reports share one typed request table and leave no copies of their own."""

import os

from pyspark.sql import functions as F

from geoassign.plans.assignment_reports import geolocate_requests, unlocated_user_report
from geoassign.plans.jobs import run_assignment_job
from geoassign.session import new_folder, work_root
from geoassign.sources.typed import fingerprint, typed_requests


def tables(spark):
    root = work_root(spark).removeprefix("file:")
    names = os.listdir(root) if os.path.isdir(root) else []
    return {f"{n}/{t}" for n in names if n.startswith(("typed-requests", "requests", "scratch", "matched"))
            for t in os.listdir(f"{root}/{n}")}


def test_reports_and_job_read_one_table(spark, small_dir):
    requests = f"{small_dir}/request_lines.parquet"
    typed_requests(spark, requests)
    before = tables(spark)
    assert geolocate_requests(spark, small_dir).count() + unlocated_user_report(spark, small_dir).count() \
        == typed_requests(spark, requests).where("reject_reason is null").count()
    run_assignment_job(spark, f"{small_dir}/block_lines.parquet", f"{small_dir}/airport_lines.parquet",
                       requests, new_folder(spark, "job"))
    assert tables(spark) == before


def test_changed_feed_is_typed_anew(spark):
    # Users and addresses are made up for the test.
    path = new_folder(spark, "feed") + ".parquet"
    rows = spark.createDataFrame([(1, "a,1.2.3.4"), (2, "b,1.2.3.400"), (3, None)], "request_id long, line string")
    rows.write.parquet(path)
    first = fingerprint(spark, path)
    found = {r.request_id: (r.uuid, r.line, r.reject_reason) for r in typed_requests(spark, path).collect()}
    assert found[1] == ("a", None, None) and found[2][1:] == ("b,1.2.3.400", "bad_ip")
    assert fingerprint(spark, path) == first
    rows.withColumn("request_id", F.col("request_id") + 10).write.mode("append").parquet(path)
    assert fingerprint(spark, path) != first
    assert typed_requests(spark, path).count() == 6
