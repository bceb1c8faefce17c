"""Reference SQL (DuckDB dialect) for the arrival chain, used to test the Spark plans.

The raw tables are views under their own names.  Each constant is a complete
query; the CTE blocks are shared so every query states the same chain.  The
SQL formulates the feed choice as a range lookup and the stop pairing as a
plain join over all stops of a trip, independently of the Spark plans.
"""

from __future__ import annotations


def local_time_sql(s: str) -> str:
    """Local Central European wall clock of an ISO string (offset strings are instants)."""
    return (
        f"CASE WHEN regexp_matches({s}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') "
        f"THEN timezone('Europe/Budapest', TRY_CAST({s} AS TIMESTAMPTZ)) "
        f"ELSE TRY_CAST({s} AS TIMESTAMP) END"
    )


def yyyymmdd_sql(s: str) -> str:
    return f"CASE WHEN length({s}) = 8 THEN CAST(try_strptime({s}, '%Y%m%d') AS DATE) END"


def round_hour_sql(ts: str) -> str:
    """Nearest hour, exact halves to the even hour count since 1970."""
    us = f"epoch_us({ts})"
    h = f"({us} // 3600000000)"
    r = f"({us} - {h} * 3600000000)"
    return (
        f"(TIMESTAMP '1970-01-01' + to_hours(CAST({h} + CASE WHEN {r} > 1800000000 "
        f"OR ({r} = 1800000000 AND {h} % 2 = 1) THEN 1 ELSE 0 END AS BIGINT)))"
    )


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"(6367.0 * (2.0 * asin(sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2.0), 2) "
        f"+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2.0), 2)))) * 1000.0)"
    )


CLOCK_RE = "^([0-9]{1,2}):([0-9]{2}):([0-9]{2})$"

STAGED_VEHICLES_CTE = f"""
staged AS (
  SELECT p.poll_id, p.vehicle_id, p.trip_id, p.route_id,
         p.location.lat AS lat, p.location.lon AS lon,
         CAST(round_even(p.bearing, 0) AS INTEGER) AS bearing, p.speed, p.license_plate, p.label, p.model,
         p.status, {local_time_sql('q.polled_at')} AS timestamp,
         {yyyymmdd_sql('p.service_date')} AS service_date
  FROM vehicle_positions p JOIN vehicle_polls q ON p.poll_id = q.poll_id
  WHERE q.payload <> 'missing'
)"""

CLEAN_CTE = """
clean AS (
  SELECT poll_id, vehicle_id,
         substr(trip_id, instr(trip_id, '_') + 1) AS trip_id,
         substr(route_id, instr(route_id, '_') + 1) AS route_id,
         lat, lon, status, timestamp,
         coalesce(service_date, CAST(timestamp AS DATE)) AS service_date
  FROM staged
  WHERE lat <> 0 AND lon <> 0 AND trip_id IS NOT NULL AND trip_id <> '' AND route_id IS NOT NULL
)"""

REGISTRY_CTE = f"""
manifests AS (
  SELECT feed_dir,
         CASE WHEN trim(feed_version) IS NULL OR trim(feed_version) = '' THEN feed_dir
              ELSE trim(feed_version) END AS feed_version,
         {yyyymmdd_sql('feed_start_date')} AS feed_start_date,
         {yyyymmdd_sql('feed_end_date')} AS feed_end_date
  FROM gtfs_feeds
),
versions AS (
  SELECT *, min(feed_dir) OVER (PARTITION BY feed_version) AS first_dir,
         row_number() OVER (PARTITION BY feed_version ORDER BY feed_dir DESC) AS newest
  FROM manifests
),
registry AS (
  SELECT CAST(row_number() OVER (ORDER BY first_dir) AS INTEGER) AS feed_id, feed_version, feed_dir,
         feed_start_date, feed_end_date, row_number() OVER (ORDER BY feed_dir) AS prec
  FROM versions WHERE newest = 1
)"""

SCHEDULE_CTE = """
stg_stop_times AS (
  SELECT r.feed_id, st.trip_id, st.arrival_time, st.departure_time, st.stop_id, st.stop_sequence,
         st.pickup_type, st.drop_off_type, st.shape_dist_traveled
  FROM gtfs_stop_times st JOIN registry r ON st.feed_dir = r.feed_dir
),
stg_stops AS (
  SELECT r.feed_id, s.stop_id, s.stop_name, s.stop_lat, s.stop_lon, s.location_type, s.parent_station,
         s.wheelchair_boarding
  FROM gtfs_stops s JOIN registry r ON s.feed_dir = r.feed_dir
)"""

ASSIGNED_CTE = """
assigned_all AS (
  SELECT c.*, (SELECT r.feed_id FROM registry r
               WHERE c.service_date BETWEEN r.feed_start_date AND r.feed_end_date
               ORDER BY r.prec DESC LIMIT 1) AS feed_id
  FROM clean c
),
assigned AS (SELECT * FROM assigned_all WHERE feed_id IS NOT NULL)"""

CANDIDATES_CTE = f"""
candidates AS (
  SELECT a.poll_id, a.vehicle_id, a.trip_id, a.route_id, a.timestamp, a.service_date, a.lat, a.lon,
         a.feed_id, st.stop_id, st.stop_sequence, st.arrival_time, s.stop_lat, s.stop_lon, a.status
  FROM assigned a
  JOIN stg_stop_times st ON st.feed_id = a.feed_id AND st.trip_id = a.trip_id
  JOIN stg_stops s ON s.feed_id = a.feed_id AND s.stop_id = st.stop_id
),
nearby AS (
  SELECT * FROM (
    SELECT *, {haversine_sql('lat', 'lon', 'stop_lat', 'stop_lon')} AS distance_m
    FROM candidates WHERE abs(lat - stop_lat) < 0.002 AND abs(lon - stop_lon) < 0.003
  ) WHERE distance_m < 50
),
timed AS (
  SELECT *, CAST(round(date_diff('microsecond', scheduled_time, timestamp) / 1000000.0) AS INTEGER) AS delay_seconds
  FROM (
    SELECT *, CAST(service_date AS TIMESTAMP)
              + to_seconds(CAST(split_part(arrival_time, ':', 1) AS BIGINT) * 3600
                           + CAST(split_part(arrival_time, ':', 2) AS BIGINT) * 60
                           + CAST(split_part(arrival_time, ':', 3) AS BIGINT)) AS scheduled_time
    FROM nearby WHERE regexp_matches(arrival_time, '{CLOCK_RE}')
  )
),
closest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trip_id, stop_id, scheduled_time
      ORDER BY distance_m, timestamp ASC NULLS LAST, vehicle_id ASC NULLS LAST, route_id ASC NULLS FIRST,
               delay_seconds ASC NULLS FIRST, lat ASC NULLS FIRST, lon ASC NULLS FIRST, status ASC NULLS FIRST) AS rn
    FROM timed
  ) WHERE rn = 1
)"""

STAGED_WEATHER_CTE = f"""
staged_weather AS (
  SELECT {local_time_sql('metadata.timestamp')} AS timestamp,
         data.main.temp AS temp, data.main.pressure AS pressure, data.main.humidity AS humidity,
         data.wind.speed AS wind_speed, data.wind.deg AS wind_deg,
         coalesce(data.rain."1h", 0.0) AS rain, data.clouds."all" AS cloudiness,
         data.weather[1].main AS weather_main, data.weather[1].description AS weather_description
  FROM weather_snapshots
),
dim_weather AS (
  SELECT hour_ts AS timestamp, temp, rain, wind_speed, weather_main AS condition, humidity, cloudiness FROM (
    SELECT *, row_number() OVER (
      PARTITION BY hour_ts ORDER BY timestamp, temp ASC NULLS LAST, rain NULLS FIRST, wind_speed NULLS FIRST,
               weather_main NULLS FIRST, humidity NULLS FIRST, cloudiness NULLS FIRST) AS rn
    FROM (SELECT *, {round_hour_sql('timestamp')} AS hour_ts FROM staged_weather WHERE timestamp IS NOT NULL)
  ) WHERE rn = 1
)"""

FACTS_CTE = f"""
facts AS (
  SELECT trip_id, stop_id, scheduled_time, route_id, vehicle_id, delay_seconds, timestamp AS actual_time,
         lat, lon, status, date_trunc('minute', timestamp) AS time_minute, weather_hour
  FROM (SELECT *, {round_hour_sql('timestamp')} AS weather_hour FROM closest)
  WHERE weather_hour IN (SELECT timestamp FROM dim_weather)
)"""


def with_ctes(*blocks: str) -> str:
    return "WITH " + ",".join(blocks) + "\n"


CHAIN = with_ctes(
    STAGED_VEHICLES_CTE, CLEAN_CTE, REGISTRY_CTE, SCHEDULE_CTE, ASSIGNED_CTE, CANDIDATES_CTE,
    STAGED_WEATHER_CTE, FACTS_CTE,
)

CLEAN_OBSERVATIONS_SQL = with_ctes(STAGED_VEHICLES_CTE, CLEAN_CTE) + "SELECT * FROM clean"

ASSIGN_FEED_SQL = with_ctes(STAGED_VEHICLES_CTE, CLEAN_CTE, REGISTRY_CTE, ASSIGNED_CTE) + "SELECT * FROM assigned"

UNCOVERED_OBSERVATIONS_SQL = with_ctes(STAGED_VEHICLES_CTE, CLEAN_CTE, REGISTRY_CTE, ASSIGNED_CTE) + (
    "SELECT service_date, count(*) AS observations FROM assigned_all WHERE feed_id IS NULL GROUP BY service_date"
)

FEED_COVERAGE_REPORT_SQL = with_ctes(STAGED_VEHICLES_CTE, CLEAN_CTE, REGISTRY_CTE) + """
SELECT d.service_date,
       (SELECT r.feed_version FROM registry r WHERE d.service_date BETWEEN r.feed_start_date AND r.feed_end_date
        ORDER BY r.prec DESC LIMIT 1) AS feed_version,
       CAST((SELECT count(*) FROM registry r WHERE d.service_date BETWEEN r.feed_start_date AND r.feed_end_date)
            AS INTEGER) AS covering_feeds,
       d.observations
FROM (SELECT service_date, count(*) AS observations FROM clean GROUP BY service_date) d"""

SCHEDULE_CANDIDATES_SQL = CHAIN + """
SELECT poll_id, vehicle_id, trip_id, route_id, timestamp, service_date, lat, lon, feed_id, stop_id,
       stop_sequence, arrival_time, stop_lat, stop_lon FROM candidates"""

MATCH_NEARBY_STOPS_SQL = CHAIN + """
SELECT poll_id, vehicle_id, trip_id, stop_id, stop_sequence, arrival_time, timestamp, service_date, distance_m
FROM nearby"""

MATCH_DELAYS_SQL = CHAIN + """
SELECT poll_id, vehicle_id, trip_id, stop_id, timestamp, scheduled_time, delay_seconds, distance_m FROM timed"""

CLOSEST_ARRIVALS_SQL = CHAIN + """
SELECT trip_id, stop_id, scheduled_time, vehicle_id, timestamp, delay_seconds, distance_m FROM closest"""

WEATHERLESS_ARRIVALS_SQL = CHAIN + f"""
SELECT weather_hour, count(*) AS arrivals
FROM (SELECT {round_hour_sql('timestamp')} AS weather_hour FROM closest) c
WHERE NOT EXISTS (SELECT 1 FROM dim_weather w WHERE w.timestamp = c.weather_hour)
GROUP BY weather_hour"""

ARRIVAL_FACTS_SQL = CHAIN + "SELECT * FROM facts"

ARRIVAL_FUNNEL_SQL = CHAIN + f"""
SELECT 'observations' AS stage, count(*) AS rows FROM staged
UNION ALL SELECT 'cleaned', count(*) FROM clean
UNION ALL SELECT 'uncovered', count(*) FROM assigned_all WHERE feed_id IS NULL
UNION ALL SELECT 'covered', count(*) FROM assigned
UNION ALL SELECT 'candidates', count(*) FROM candidates
UNION ALL SELECT 'within_radius', count(*) FROM nearby
UNION ALL SELECT 'blank_times', count(*) FROM nearby WHERE NOT coalesce(regexp_matches(arrival_time, '{CLOCK_RE}'), false)
UNION ALL SELECT 'arrivals', count(*) FROM closest
UNION ALL SELECT 'weatherless', count(*) FROM closest c
          WHERE NOT EXISTS (SELECT 1 FROM dim_weather w WHERE w.timestamp = {round_hour_sql('c.timestamp')})
UNION ALL SELECT 'facts', count(*) FROM facts"""
