"""Plain DuckDB SQL stating what several jobs return, for testing them.

Each constant is one self-contained query over the feed tables registered as
views named block_lines, airport_lines and request_lines.  The SQL is
deliberately naive (list splitting, BETWEEN joins, full distance scans) so
that it shares no algorithm with the Spark jobs it checks.
"""

EARTH_RADIUS_KM = 6371.0088


def _fields(line: str) -> str:
    stripped = f"regexp_replace({line}, ',+$', '')"
    return (
        f"(CASE WHEN {line} IS NULL THEN []::VARCHAR[] "
        f"WHEN {stripped} = '' AND strpos({line}, ',') > 0 THEN []::VARCHAR[] "
        f"ELSE string_split({stripped}, ',') END)"
    )


def _ipv4(text: str) -> str:
    groups = f"string_split(regexp_replace({text}, '\\.+$', ''), '.')"
    octet = "coalesce(TRY_CAST(nullif(ltrim(x, '0'), '') AS BIGINT), 0)"
    good = (
        "regexp_full_match(x, '[0-9]+') AND length(ltrim(x, '0')) <= 3 "
        f"AND {octet} <= 255"
    )
    return (
        f"(CASE WHEN len({groups}) = 4 "
        f"AND list_bool_and(list_transform({groups}, lambda x: {good})) "
        f"THEN list_reduce(list_transform({groups}, lambda x: {octet}), "
        "lambda a, b: a * 256 + b) END)"
    )


def _number(text: str, limit: float) -> str:
    trimmed = f"regexp_replace({text}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    value = f"(CASE WHEN NOT contains({text}, '_') THEN TRY_CAST({trimmed} AS DOUBLE) END)"
    return f"(CASE WHEN isfinite({value}) AND {value} BETWEEN -{limit} AND {limit} THEN {value} END)"


def _distance(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    h = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return f"(2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1.0, {h}))))"


_CIDR_PARTS = "string_split(regexp_replace(f[1], '/+$', ''), '/')"

PARSED_FEEDS = f"""
block_fields AS (
  SELECT block_line_id, release_ts, line, {_fields('line')} AS f FROM block_lines),
block_typed AS (
  SELECT *, {_CIDR_PARTS} AS cp,
         {_number('f[2]', 85.05)} AS t_lat, {_number('f[3]', 180)} AS t_lon
  FROM block_fields),
block_cidr AS (
  SELECT *, CASE WHEN len(cp) = 2 AND regexp_full_match(cp[2], '[0-9]{{1,2}}')
                  AND TRY_CAST(cp[2] AS INTEGER) BETWEEN 1 AND 32 THEN {_ipv4('cp[1]')} END AS addr,
         CASE WHEN len(cp) = 2 AND regexp_full_match(cp[2], '[0-9]{{1,2}}')
              THEN TRY_CAST(cp[2] AS INTEGER) END AS plen
  FROM block_typed),
parsed_blocks AS (
  SELECT block_line_id, release_ts, line,
         CASE WHEN len(f) <> 3 THEN 'field_count' WHEN addr IS NULL THEN 'bad_cidr'
              WHEN t_lat IS NULL THEN 'bad_latitude' WHEN t_lon IS NULL THEN 'bad_longitude'
         END AS reject_reason,
         addr, plen, t_lat, t_lon
  FROM block_cidr),
valid_blocks AS (
  SELECT block_line_id, release_ts, line,
         (addr // (1::BIGINT << (32 - plen))) * (1::BIGINT << (32 - plen)) AS network,
         plen AS prefix_len, t_lat AS lat, t_lon AS lon, addr <> network AS host_bits_set
  FROM parsed_blocks WHERE reject_reason IS NULL),
airport_fields AS (
  SELECT airport_line_id, release_ts, line, {_fields('line')} AS f FROM airport_lines),
parsed_airports AS (
  SELECT airport_line_id, release_ts, line,
         CASE WHEN len(f) <> 3 THEN 'field_count'
              WHEN NOT regexp_full_match(f[1], '[\\x00-\\x20]*[A-Z]{{3}}[\\x00-\\x20]*') THEN 'bad_iata'
              WHEN {_number('f[2]', 85.05)} IS NULL THEN 'bad_latitude'
              WHEN {_number('f[3]', 180)} IS NULL THEN 'bad_longitude' END AS reject_reason,
         regexp_extract(f[1], '[A-Z]{{3}}') AS code, {_number('f[2]', 85.05)} AS t_lat,
         {_number('f[3]', 180)} AS t_lon
  FROM airport_fields),
valid_airports AS (
  SELECT airport_line_id, release_ts, line, code AS iata, t_lat AS lat, t_lon AS lon
  FROM parsed_airports WHERE reject_reason IS NULL),
request_fields AS (
  SELECT request_id, event_ts, received_ts, line, {_fields('line')} AS f FROM request_lines),
parsed_requests AS (
  SELECT request_id, event_ts, received_ts, line,
         CASE WHEN len(f) <> 2 THEN 'field_count' WHEN {_ipv4('f[2]')} IS NULL THEN 'bad_ip'
         END AS reject_reason,
         f[1] AS t_uuid, f[2] AS t_ip, {_ipv4('f[2]')} AS t_ip_long
  FROM request_fields),
valid_requests AS (
  SELECT request_id, event_ts, received_ts, t_uuid AS uuid, t_ip AS ip, t_ip_long AS ip_long
  FROM parsed_requests WHERE reject_reason IS NULL),
network_dim AS (
  SELECT network, prefix_len, lat, lon, first_release_ts, release_ts AS last_release_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY network, prefix_len
                                 ORDER BY release_ts DESC, lat DESC, lon DESC) AS rn,
           min(release_ts) OVER (PARTITION BY network, prefix_len) AS first_release_ts
    FROM valid_blocks) WHERE rn = 1),
airport_dim AS (
  SELECT iata, lat, lon, release_ts AS last_release_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY iata ORDER BY release_ts DESC, lat DESC, lon DESC) AS rn
    FROM valid_airports) WHERE rn = 1),
address_block AS (
  SELECT ip_long, arg_max(n.network, n.prefix_len) AS network, max(n.prefix_len) AS prefix_len
  FROM (SELECT DISTINCT ip_long FROM valid_requests) a
  JOIN network_dim n
    ON a.ip_long BETWEEN n.network AND n.network + (1::BIGINT << (32 - n.prefix_len)) - 1
  GROUP BY ip_long),
geolocated AS (
  SELECT r.request_id, r.event_ts, r.received_ts, r.uuid, r.ip_long, b.network, b.prefix_len,
         n.lat, n.lon
  FROM valid_requests r JOIN address_block b USING (ip_long)
  JOIN network_dim n USING (network, prefix_len)),
point_airports AS (
  SELECT p.lat, p.lon, a.iata, {_distance('p.lat', 'p.lon', 'a.lat', 'a.lon')} AS distance_km
  FROM (SELECT DISTINCT lat, lon FROM network_dim) p CROSS JOIN airport_dim a),
point_nearest AS (
  SELECT lat, lon, arg_min(iata, (distance_km, iata)) AS iata, min(distance_km) AS distance_km
  FROM point_airports WHERE distance_km <= 5000 GROUP BY lat, lon),
assigned AS (
  SELECT g.*, p.iata, p.distance_km
  FROM geolocated g LEFT JOIN point_nearest p USING (lat, lon)),
block_releases AS (SELECT DISTINCT release_ts AS r FROM block_lines),
airport_releases AS (SELECT DISTINCT release_ts AS r FROM airport_lines)
"""


def _query(body: str) -> str:
    """The shared CTEs followed by ``body``: more CTEs and a SELECT, or a SELECT."""
    body = body.strip()
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return "WITH " + PARSED_FEEDS.strip() + joiner + body + "\n"


ASSIGN_NEAREST_AIRPORTS = _query("SELECT request_id, uuid, iata FROM assigned")

PARSE_BLOCK_LINES = _query("""
SELECT p.block_line_id, p.release_ts, v.network, v.prefix_len, v.lat, v.lon, p.reject_reason
FROM parsed_blocks p LEFT JOIN valid_blocks v USING (block_line_id)""")

PARSE_AIRPORT_LINES = _query("""
SELECT airport_line_id, release_ts, CASE WHEN reject_reason IS NULL THEN code END AS iata,
       CASE WHEN reject_reason IS NULL THEN t_lat END AS lat,
       CASE WHEN reject_reason IS NULL THEN t_lon END AS lon, reject_reason
FROM parsed_airports""")

PARSE_REQUEST_LINES = _query("""
SELECT request_id, event_ts, received_ts,
       CASE WHEN reject_reason IS NULL THEN t_uuid END AS uuid,
       CASE WHEN reject_reason IS NULL THEN t_ip END AS ip,
       CASE WHEN reject_reason IS NULL THEN t_ip_long END AS ip_long, reject_reason
FROM parsed_requests""")

FEED_REJECT_REPORT = _query("""
SELECT 'block' AS feed, block_line_id AS line_id, line, reject_reason
FROM parsed_blocks WHERE reject_reason IS NOT NULL
UNION ALL
SELECT 'airport', airport_line_id, line, reject_reason FROM parsed_airports
WHERE reject_reason IS NOT NULL
UNION ALL
SELECT 'request', request_id, line, reject_reason FROM parsed_requests
WHERE reject_reason IS NOT NULL""")

NETWORK_DIMENSION = _query("SELECT * FROM network_dim")

AIRPORT_DIMENSION = _query("SELECT * FROM airport_dim")

GEOLOCATE_REQUESTS = _query("""
SELECT request_id, uuid, ip_long, network, prefix_len, lat, lon FROM geolocated""")

UNLOCATED_REQUESTS = _query("""
SELECT request_id, uuid, ip, ip_long FROM valid_requests
WHERE ip_long NOT IN (SELECT ip_long FROM address_block)""")

NEAREST_AIRPORT_PER_POINT = _query("""
SELECT p.lat, p.lon, n.iata, n.distance_km
FROM (SELECT DISTINCT lat, lon FROM network_dim) p LEFT JOIN point_nearest n USING (lat, lon)""")

AIRPORTS_WITHIN_RADIUS = _query("""
SELECT lat, lon, iata, distance_km FROM point_airports WHERE distance_km <= 5000""")

FEED_RECONCILIATION = _query("""
SELECT 'block' AS feed, coalesce(reject_reason, 'valid') AS outcome, count(*) AS n_rows
FROM parsed_blocks GROUP BY ALL
UNION ALL
SELECT 'airport', coalesce(reject_reason, 'valid'), count(*) FROM parsed_airports GROUP BY ALL
UNION ALL
SELECT 'request', outcome, count(*) FROM (
  SELECT coalesce(p.reject_reason,
                  CASE WHEN a.request_id IS NULL THEN 'unlocated'
                       WHEN a.iata IS NULL THEN 'no_airport' ELSE 'assigned' END) AS outcome
  FROM parsed_requests p
  LEFT JOIN (SELECT DISTINCT request_id, iata FROM assigned) a
    ON p.reject_reason IS NULL AND p.request_id = a.request_id) GROUP BY ALL""")

_SNAPSHOTS = f"""
block_snap AS (
  SELECT r, network, prefix_len, lat, lon FROM (
    SELECT s.r, v.network, v.prefix_len, v.lat, v.lon,
           row_number() OVER (PARTITION BY s.r, v.network, v.prefix_len
                              ORDER BY v.release_ts DESC, v.lat DESC, v.lon DESC) AS rn
    FROM snapshot_times s JOIN valid_blocks v ON v.release_ts <= s.r) WHERE rn = 1),
airport_snap AS (
  SELECT r, iata, lat, lon FROM (
    SELECT s.r, v.iata, v.lat, v.lon,
           row_number() OVER (PARTITION BY s.r, v.iata
                              ORDER BY v.release_ts DESC, v.lat DESC, v.lon DESC) AS rn
    FROM airport_times s JOIN valid_airports v ON v.release_ts <= s.r) WHERE rn = 1),
address_at AS (
  SELECT a.ip_long, a.b, arg_max(s.network, s.prefix_len) AS network, max(s.prefix_len) AS prefix_len
  FROM address_times a JOIN block_snap s
    ON s.r = a.b AND a.ip_long BETWEEN s.network AND s.network + (1::BIGINT << (32 - s.prefix_len)) - 1
  GROUP BY a.ip_long, a.b),
address_pos AS (
  SELECT x.ip_long, x.b, x.network, x.prefix_len, s.lat, s.lon
  FROM address_at x JOIN block_snap s
    ON s.r = x.b AND s.network = x.network AND s.prefix_len = x.prefix_len),
point_times AS (
  SELECT DISTINCT p.lat, p.lon, t.q FROM address_pos p JOIN address_times t USING (ip_long, b)),
nearest_at AS (
  SELECT lat, lon, q, arg_min(iata, (d, iata)) AS iata FROM (
    SELECT p.lat, p.lon, p.q, a.iata, {_distance('p.lat', 'p.lon', 'a.lat', 'a.lon')} AS d
    FROM point_times p JOIN airport_snap a ON a.r = p.q) WHERE d <= 5000 GROUP BY lat, lon, q),
assigned_at AS (
  SELECT t.ip_long, t.b, t.q, p.prefix_len, p.lat, p.lon, n.iata
  FROM address_times t JOIN address_pos p USING (ip_long, b)
  LEFT JOIN nearest_at n ON n.lat = p.lat AND n.lon = p.lon AND n.q = t.q)
"""

ASSIGN_AIRPORTS_AS_OF_EVENT = _query(f"""
request_times AS (
  SELECT v.*, (SELECT max(r) FROM block_releases WHERE r <= v.event_ts) AS b,
         (SELECT max(r) FROM airport_releases WHERE r <= v.event_ts) AS q
  FROM valid_requests v),
snapshot_times AS (SELECT DISTINCT b AS r FROM request_times WHERE b IS NOT NULL),
airport_times AS (SELECT DISTINCT q AS r FROM request_times WHERE q IS NOT NULL),
address_times AS (SELECT DISTINCT ip_long, b, q FROM request_times WHERE b IS NOT NULL),
{_SNAPSHOTS.strip()}
SELECT r.request_id, r.uuid, a.prefix_len, a.lat, a.lon, a.iata
FROM request_times r JOIN assigned_at a USING (ip_long, b, q)""")

ASSIGNMENT_DRIFT = _query(f"""
moments AS (SELECT TIMESTAMPTZ '2026-07-31 00:00:00+00' AS r
            UNION ALL SELECT TIMESTAMPTZ '2026-09-30 00:00:00+00'),
snapshot_times AS (SELECT r FROM moments),
airport_times AS (SELECT r FROM moments),
address_times AS (
  SELECT DISTINCT v.ip_long, m.r AS b, m.r AS q FROM valid_requests v, moments m),
{_SNAPSHOTS.strip()},
per_address AS (
  SELECT DISTINCT v.ip_long,
    (SELECT iata FROM assigned_at a WHERE a.ip_long = v.ip_long
       AND a.b = TIMESTAMPTZ '2026-07-31 00:00:00+00') AS iata_t1,
    (SELECT iata FROM assigned_at a WHERE a.ip_long = v.ip_long
       AND a.b = TIMESTAMPTZ '2026-09-30 00:00:00+00') AS iata_t2
  FROM valid_requests v)
SELECT ip_long, iata_t1, iata_t2 FROM per_address WHERE iata_t1 IS DISTINCT FROM iata_t2""")

RELEASE_REASSIGNMENTS = _query(f"""
snapshot_times AS (SELECT DISTINCT release_ts AS r FROM block_lines),
airport_times AS (SELECT TIMESTAMPTZ '9999-12-31 00:00:00+00' AS r),
address_times AS (
  SELECT DISTINCT v.ip_long, s.r AS b, TIMESTAMPTZ '9999-12-31 00:00:00+00' AS q
  FROM valid_requests v, snapshot_times s),
{_SNAPSHOTS.strip()},
states AS (
  SELECT t.ip_long, t.b AS release_ts, a.iata,
         lag(a.iata) OVER (PARTITION BY t.ip_long ORDER BY t.b) AS iata_before,
         row_number() OVER (PARTITION BY t.ip_long ORDER BY t.b) AS k
  FROM address_times t LEFT JOIN assigned_at a USING (ip_long, b))
SELECT release_ts, ip_long, iata_before, iata AS iata_after FROM states
WHERE k > 1 AND iata_before IS DISTINCT FROM iata""")

WINDOWED_AIRPORT_DEMAND = _query("""
SELECT window_start, iata, count(DISTINCT request_id) AS n_requests FROM (
  SELECT a.request_id, a.iata, time_bucket(INTERVAL 1 HOUR, a.event_ts) AS window_start
  FROM assigned a
  WHERE a.iata IS NOT NULL
    AND a.received_ts <= time_bucket(INTERVAL 1 HOUR, a.event_ts) + INTERVAL 7 HOUR)
GROUP BY window_start, iata""")

DEDUPE_REDELIVERED_REQUESTS = """
SELECT DISTINCT request_id, event_ts, received_ts, line FROM request_lines
"""

BLOCK_DIMENSION_UPSERT = _query(
    "SELECT network, prefix_len, lat, lon, last_release_ts FROM network_dim")

AIRPORT_CATCHMENT = _query("""
SELECT iata, count(*) AS n_requests, count(DISTINCT uuid) AS n_uuids,
       avg(distance_km) AS mean_distance_km, max(distance_km) AS max_distance_km
FROM assigned WHERE iata IS NOT NULL GROUP BY iata""")

DAILY_REQUESTS_PER_AIRPORT = _query("""
SELECT CAST(event_ts AS DATE) AS day, iata, count(DISTINCT request_id) AS n_requests
FROM assigned WHERE iata IS NOT NULL GROUP BY ALL""")

DAILY_ACTIVE_USERS_PER_AIRPORT = _query("""
SELECT CAST(event_ts AS DATE) AS day, iata, count(DISTINCT uuid) AS n_uuids
FROM assigned WHERE iata IS NOT NULL GROUP BY ALL""")

TOP_AIRPORTS_PER_DAY = _query("""
SELECT day, rank, iata, n_requests FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_requests DESC, iata) AS rank FROM (
    SELECT CAST(event_ts AS DATE) AS day, iata, count(DISTINCT request_id) AS n_requests
    FROM assigned WHERE iata IS NOT NULL GROUP BY ALL))
WHERE rank <= 10""")

USER_AIRPORT_PROFILE = _query("""
SELECT uuid, sum(n) AS n_requests, count(*) AS n_airports, arg_min(iata, (-n, iata)) AS top_iata
FROM (SELECT uuid, iata, count(DISTINCT request_id) AS n FROM assigned
      WHERE iata IS NOT NULL GROUP BY ALL)
GROUP BY uuid""")

DISTANCE_HISTOGRAM = _query("""
SELECT band, count(*) AS n_requests FROM (
  SELECT CASE WHEN iata IS NULL THEN 'none' WHEN distance_km < 50 THEN '0-50'
              WHEN distance_km < 200 THEN '50-200' WHEN distance_km < 500 THEN '200-500'
              WHEN distance_km < 1000 THEN '500-1000' WHEN distance_km < 2000 THEN '1000-2000'
              ELSE '2000-5000' END AS band FROM assigned)
GROUP BY band""")

HOURLY_UNLOCATED_RATE = _query("""
SELECT date_trunc('hour', v.event_ts) AS hour, count(*) AS n_valid,
       count(*) FILTER (WHERE b.ip_long IS NULL) AS n_unlocated,
       count(*) FILTER (WHERE b.ip_long IS NULL) / count(*) AS unlocated_share
FROM valid_requests v LEFT JOIN address_block b USING (ip_long) GROUP BY ALL""")

REQUESTS_PER_BLOCK = _query("""
SELECT network, prefix_len, count(*) AS n_requests, count(DISTINCT uuid) AS n_uuids
FROM geolocated GROUP BY ALL""")

SHARED_ADDRESSES = _query("""
SELECT ip_long, count(DISTINCT uuid) AS n_uuids, count(*) AS n_requests
FROM valid_requests GROUP BY ip_long HAVING count(DISTINCT uuid) >= 20""")

UUID_ADDRESS_HISTORY = _query("""
SELECT uuid, ip_long, min(event_ts) AS first_seen, max(event_ts) AS last_seen,
       count(DISTINCT request_id) AS n_requests
FROM valid_requests GROUP BY ALL""")

REDELIVERY_REPORT = """
SELECT request_id, count(*) AS n_copies FROM request_lines GROUP BY request_id HAVING count(*) >= 2
"""

REQUEST_LATENESS_PROFILE = """
SELECT CAST(received_ts AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(event_ts) > 600000000) AS n_late,
       count(*) FILTER (WHERE received_ts < event_ts) AS n_early,
       max((epoch_us(received_ts) - epoch_us(event_ts)) / 1e6) AS max_lateness_s
FROM request_lines GROUP BY ALL
"""

BLOCK_POSITION_CONFLICTS = _query("""
SELECT release_ts, network, prefix_len, count(*) AS n_lines,
       count(DISTINCT (lat, lon)) AS n_positions
FROM valid_blocks GROUP BY ALL HAVING count(DISTINCT (lat, lon)) >= 2""")

AIRPORT_CODE_CONFLICTS = _query("""
SELECT release_ts, iata, count(*) AS n_lines, count(DISTINCT (lat, lon)) AS n_positions
FROM valid_airports GROUP BY ALL HAVING count(DISTINCT (lat, lon)) >= 2""")

BLOCK_SNAPSHOT_AS_OF = _query("""
SELECT network, prefix_len, lat, lon, release_ts AS last_release_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY network, prefix_len
                               ORDER BY release_ts DESC, lat DESC, lon DESC) AS rn
  FROM valid_blocks WHERE release_ts <= TIMESTAMPTZ '2026-08-15 00:00:00+00') WHERE rn = 1""")

AIRPORT_DENSITY_PER_POINT = _query("""
SELECT lat, lon, count(*) FILTER (WHERE distance_km <= 5000) AS n_airports
FROM point_airports GROUP BY lat, lon""")

NEAREST_AIRPORT_ANY_DISTANCE = _query("""
SELECT lat, lon, arg_min(iata, (distance_km, iata)) AS iata, min(distance_km) AS distance_km
FROM point_airports GROUP BY lat, lon""")

RANK_AIRPORTS_BY_DISTANCE = _query("""
SELECT lat, lon, rank, iata, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY lat, lon ORDER BY distance_km, iata) AS rank
  FROM point_airports WHERE distance_km <= 5000) WHERE rank <= 10""")

BLOCK_AIRPORT_MAP = _query("""
SELECT n.network, n.prefix_len, p.iata, p.distance_km
FROM network_dim n LEFT JOIN point_nearest p USING (lat, lon)""")

ENCODE_IPV4 = _query(f"""
SELECT DISTINCT f[2] AS ip, {_ipv4('f[2]')} AS ip_long,
       CASE WHEN {_ipv4('f[2]')} IS NOT NULL THEN lpad(bin({_ipv4('f[2]')}), 32, '0') END AS ip_bits
FROM request_fields WHERE len(f) = 2""")

VALIDATE_IATA = _query("""
SELECT DISTINCT f[1] AS raw,
       CASE WHEN regexp_full_match(f[1], '[\\x00-\\x20]*[A-Z]{3}[\\x00-\\x20]*')
            THEN regexp_extract(f[1], '[A-Z]{3}') END AS iata
FROM airport_fields WHERE len(f) = 3""")

USER_FEED_LOAD = _query("""
SELECT request_id, event_ts, received_ts, uuid, ip, ip_long FROM valid_requests""")
