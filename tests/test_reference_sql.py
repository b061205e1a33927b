"""Queries compared with plain DuckDB SQL over the same tables."""

import os
from collections import Counter

import duckdb
import pytest

from geoassign.plans import assignment_reports as ar
from geoassign.plans import dimension_reports as dr
from geoassign.plans import feed_reports as fr
from geoassign.plans import history_reports as hr
from geoassign.plans import jobs
from geoassign.plans import reference_sql as sql
from geoassign.plans import spatial_reports as sr

CASES = {
    "assign_nearest_airports": (ar.assign_nearest_airports, sql.ASSIGN_NEAREST_AIRPORTS),
    "parse_block_lines": (fr.parse_block_lines, sql.PARSE_BLOCK_LINES),
    "parse_airport_lines": (fr.parse_airport_lines, sql.PARSE_AIRPORT_LINES),
    "parse_request_lines": (fr.parse_request_lines, sql.PARSE_REQUEST_LINES),
    "feed_reject_report": (fr.feed_reject_report, sql.FEED_REJECT_REPORT),
    "geolocate_requests": (ar.geolocate_requests, sql.GEOLOCATE_REQUESTS),
    "unlocated_user_report": (ar.unlocated_user_report, sql.UNLOCATED_REQUESTS),
    "nearest_airport_per_point": (sr.nearest_airport_per_point, sql.NEAREST_AIRPORT_PER_POINT),
    "feed_reconciliation": (ar.feed_reconciliation, sql.FEED_RECONCILIATION),
    "network_feed_load": (jobs.network_feed_load, sql.NETWORK_DIMENSION),
    "airport_feed_load": (jobs.airport_feed_load, sql.AIRPORT_DIMENSION),
    "assign_airports_as_of_event": (hr.assign_airports_as_of_event, sql.ASSIGN_AIRPORTS_AS_OF_EVENT),
    "assignment_drift": (hr.assignment_drift, sql.ASSIGNMENT_DRIFT),
    "release_reassignments": (hr.release_reassignments, sql.RELEASE_REASSIGNMENTS),
    "airport_catchment": (ar.airport_catchment, sql.AIRPORT_CATCHMENT),
    "daily_requests_per_airport": (ar.daily_requests_per_airport, sql.DAILY_REQUESTS_PER_AIRPORT),
    "daily_active_users_per_airport": (ar.daily_active_users_per_airport, sql.DAILY_ACTIVE_USERS_PER_AIRPORT),
    "top_airports_per_day": (ar.top_airports_per_day, sql.TOP_AIRPORTS_PER_DAY),
    "user_airport_profile": (ar.user_airport_profile, sql.USER_AIRPORT_PROFILE),
    "distance_histogram": (ar.distance_histogram, sql.DISTANCE_HISTOGRAM),
    "hourly_unlocated_rate": (ar.hourly_unlocated_rate, sql.HOURLY_UNLOCATED_RATE),
    "requests_per_block": (ar.requests_per_block, sql.REQUESTS_PER_BLOCK),
    "shared_addresses": (fr.shared_addresses, sql.SHARED_ADDRESSES),
    "uuid_address_history": (fr.uuid_address_history, sql.UUID_ADDRESS_HISTORY),
    "redelivery_report": (fr.redelivery_report, sql.REDELIVERY_REPORT),
    "request_lateness_profile": (fr.request_lateness_profile, sql.REQUEST_LATENESS_PROFILE),
    "block_position_conflicts": (dr.block_position_conflicts, sql.BLOCK_POSITION_CONFLICTS),
    "airport_code_conflicts": (dr.airport_code_conflicts, sql.AIRPORT_CODE_CONFLICTS),
    "block_snapshot_as_of": (dr.block_snapshot_as_of, sql.BLOCK_SNAPSHOT_AS_OF),
    "airport_density_per_point": (sr.airport_density_per_point, sql.AIRPORT_DENSITY_PER_POINT),
    "nearest_airport_any_distance": (sr.nearest_airport_any_distance, sql.NEAREST_AIRPORT_ANY_DISTANCE),
    "rank_airports_by_distance": (sr.rank_airports_by_distance, sql.RANK_AIRPORTS_BY_DISTANCE),
    "block_airport_map": (sr.block_airport_map, sql.BLOCK_AIRPORT_MAP),
    "encode_ipv4": (fr.encode_ipv4, sql.ENCODE_IPV4),
    "validate_iata": (fr.validate_iata, sql.VALIDATE_IATA),
    "user_feed_load": (jobs.user_feed_load, sql.USER_FEED_LOAD),
}


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _duckdb(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("block_lines", "airport_lines", "request_lines"):
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, folder_name, name):
    folder = os.path.join(data_dir, folder_name)
    query, text = CASES[name]
    df = query(spark, folder)
    got = Counter(tuple(_norm(v) for v in row) for row in df.collect())
    cols = ", ".join(df.columns)
    con = _duckdb(folder)
    expected = Counter(
        tuple(_norm(v) for v in row) for row in con.sql(f"SELECT {cols} FROM ({text})").fetchall()
    )
    assert got == expected
