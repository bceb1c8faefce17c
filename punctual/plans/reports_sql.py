"""Reference SQL (DuckDB dialect) for dimensions, the mart reports, landing and weather queries.

Built on the CTE blocks of ``arrivals_sql``; used by the tests to check the
Spark plans.  Hash-based ids cannot be reproduced here, so the mart block
leaves ``event_id`` out and the reports never read it.
"""

from __future__ import annotations

from punctual.plans.arrivals_sql import (
    ASSIGNED_CTE,
    CLOCK_RE,
    CANDIDATES_CTE,
    CLEAN_CTE,
    FACTS_CTE,
    REGISTRY_CTE,
    SCHEDULE_CTE,
    STAGED_VEHICLES_CTE,
    STAGED_WEATHER_CTE,
    local_time_sql,
    with_ctes,
)

LOCALIZE_TIMESTAMPS_SQL = f"SELECT poll_id, polled_at, {local_time_sql('polled_at')} AS local_time FROM vehicle_polls"

TAG_CADENCE_SQL = f"""
SELECT poll_id, local_time, CAST(hour(local_time) AS INTEGER) AS hour,
       CASE WHEN isodow(local_time) IN (5, 6, 7) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CASE WHEN isodow(local_time) IN (1, 2, 3, 4) AND hour(local_time) >= 9 AND hour(local_time) < 17
            THEN 15 ELSE 5 END AS collection_interval_minutes
FROM (SELECT poll_id, {local_time_sql('polled_at')} AS local_time FROM vehicle_polls)
WHERE local_time IS NOT NULL"""

SCAN_FEED_MANIFESTS_SQL = with_ctes(REGISTRY_CTE) + "SELECT feed_dir, feed_version, feed_start_date, feed_end_date FROM manifests"

DIM_ROUTE_SQL = with_ctes(REGISTRY_CTE) + """
SELECT route_id, route_short_name AS short_name,
       CASE route_type WHEN 0 THEN 'Tram' WHEN 1 THEN 'Metro' WHEN 2 THEN 'Rail' WHEN 3 THEN 'Bus'
            WHEN 4 THEN 'Ferry' WHEN 11 THEN 'Trolleybus' WHEN 109 THEN 'Suburban Railway' ELSE 'Other' END AS type
FROM (
  SELECT ro.*, row_number() OVER (PARTITION BY ro.route_id ORDER BY r.prec DESC, ro.route_short_name, ro.route_type) AS rn
  FROM gtfs_routes ro JOIN registry r ON ro.feed_dir = r.feed_dir
) WHERE rn = 1"""

DIM_STOP_SQL = with_ctes(REGISTRY_CTE) + """
SELECT stop_id, stop_name AS name, stop_lat AS lat, stop_lon AS lon,
       CASE coalesce(location_type, 0) WHEN 0 THEN 'Stop' WHEN 1 THEN 'Station' WHEN 2 THEN 'Entrance/Exit'
            WHEN 3 THEN 'Generic Node' WHEN 4 THEN 'Boarding Area' ELSE 'Unknown' END AS location_type
FROM (
  SELECT s.*, row_number() OVER (PARTITION BY s.stop_id ORDER BY r.prec DESC, s.stop_name) AS rn
  FROM gtfs_stops s JOIN registry r ON s.feed_dir = r.feed_dir
) WHERE rn = 1"""

DIM_VEHICLE_CTE = """
dim_vehicle AS (
  SELECT vehicle_id, model, label, license_plate FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id
                                 ORDER BY timestamp DESC NULLS FIRST, poll_id DESC,
                                          model DESC NULLS LAST, label DESC NULLS LAST,
                                          license_plate DESC NULLS LAST) AS rn
    FROM staged WHERE vehicle_id IS NOT NULL
  ) WHERE rn = 1
)"""

DIM_VEHICLE_SQL = with_ctes(STAGED_VEHICLES_CTE, DIM_VEHICLE_CTE) + "SELECT * FROM dim_vehicle"

DIM_WEATHER_SQL = with_ctes(STAGED_WEATHER_CTE) + "SELECT * FROM dim_weather"

MART_CTE = """
dim_route AS (
  SELECT route_id, route_short_name AS short_name,
         CASE route_type WHEN 0 THEN 'Tram' WHEN 1 THEN 'Metro' WHEN 2 THEN 'Rail' WHEN 3 THEN 'Bus'
              WHEN 4 THEN 'Ferry' WHEN 11 THEN 'Trolleybus' WHEN 109 THEN 'Suburban Railway' ELSE 'Other' END AS type
  FROM (SELECT ro.*, row_number() OVER (PARTITION BY ro.route_id ORDER BY r.prec DESC, ro.route_short_name, ro.route_type) AS rn
        FROM gtfs_routes ro JOIN registry r ON ro.feed_dir = r.feed_dir) WHERE rn = 1
),
dim_stop AS (
  SELECT stop_id, stop_name AS name,
         CASE coalesce(location_type, 0) WHEN 0 THEN 'Stop' WHEN 1 THEN 'Station' WHEN 2 THEN 'Entrance/Exit'
              WHEN 3 THEN 'Generic Node' WHEN 4 THEN 'Boarding Area' ELSE 'Unknown' END AS location_type
  FROM (SELECT s.*, row_number() OVER (PARTITION BY s.stop_id ORDER BY r.prec DESC, s.stop_name) AS rn
        FROM gtfs_stops s JOIN registry r ON s.feed_dir = r.feed_dir) WHERE rn = 1
),
mart AS (
  SELECT f.delay_seconds, f.status, f.lat, f.lon, f.scheduled_time, f.actual_time,
         CAST(f.time_minute AS DATE) AS date_iso, CAST(year(f.time_minute) AS INTEGER) AS year,
         CAST(month(f.time_minute) AS INTEGER) AS month, CAST(day(f.time_minute) AS INTEGER) AS day,
         CAST(hour(f.time_minute) AS INTEGER) AS hour, CAST(minute(f.time_minute) AS INTEGER) AS minute,
         CAST(isodow(f.time_minute) - 1 AS INTEGER) AS weekday, isodow(f.time_minute) >= 6 AS is_weekend,
         CASE WHEN hour(f.time_minute) >= 5 AND hour(f.time_minute) < 12 THEN 'Morning'
              WHEN hour(f.time_minute) >= 12 AND hour(f.time_minute) < 17 THEN 'Afternoon'
              WHEN hour(f.time_minute) >= 17 AND hour(f.time_minute) < 21 THEN 'Evening' ELSE 'Night' END AS part_of_day,
         w.temp, w.rain, w.wind_speed, w.condition, w.cloudiness, w.humidity,
         CASE WHEN coalesce(w.rain > 0, false) OR coalesce(lower(w.condition) LIKE '%rain%', false)
                   OR coalesce(lower(w.condition) LIKE '%drizzle%', false)
                   OR coalesce(lower(w.condition) LIKE '%thunderstorm%', false) THEN 'Rainy'
              WHEN coalesce(w.cloudiness < 20, false) THEN 'Sunny' ELSE 'Cloudy' END AS weather_category,
         f.route_id, r.short_name AS route_name, r.type AS route_type, f.stop_id, s.name AS stop_name,
         s.location_type AS stop_type, v.vehicle_id AS vehicle_natural_id, v.model AS vehicle_model,
         v.label AS vehicle_label, v.license_plate, f.trip_id
  FROM facts f
  JOIN dim_weather w ON w.timestamp = f.weather_hour
  JOIN dim_route r ON r.route_id = f.route_id
  LEFT JOIN dim_stop s ON s.stop_id = f.stop_id
  LEFT JOIN dim_vehicle v ON v.vehicle_id = f.vehicle_id
  WHERE year(f.time_minute) BETWEEN 2025 AND 2026
)"""

MART = with_ctes(
    STAGED_VEHICLES_CTE, CLEAN_CTE, REGISTRY_CTE, SCHEDULE_CTE, ASSIGNED_CTE, CANDIDATES_CTE,
    STAGED_WEATHER_CTE, FACTS_CTE, DIM_VEHICLE_CTE, MART_CTE,
)

MART_OVERVIEW_SQL = MART + """
SELECT count(*) AS rows, min(date_iso) AS first_date, max(date_iso) AS last_date,
       count(DISTINCT route_id) AS routes, count(DISTINCT stop_id) AS stops,
       count(DISTINCT vehicle_natural_id) AS vehicles FROM mart"""

DELAY_SUMMARY_SQL = MART + """
SELECT count(*) AS events, avg(delay_seconds) AS mean_delay, median(delay_seconds::DOUBLE) AS median_delay,
       stddev_samp(delay_seconds) AS std_delay, min(delay_seconds) AS min_delay, max(delay_seconds) AS max_delay
FROM mart WHERE delay_seconds IS NOT NULL"""

DELAY_BOX_STATS_SQL = MART + """
, q AS (SELECT quantile_cont(delay_seconds, 0.25) AS q1, quantile_cont(delay_seconds, 0.5) AS median,
               quantile_cont(delay_seconds, 0.75) AS q3 FROM mart WHERE delay_seconds IS NOT NULL),
w AS (SELECT q.*, q3 - q1 AS iqr,
             (SELECT min(delay_seconds) FROM mart WHERE delay_seconds >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             (SELECT max(delay_seconds) FROM mart WHERE delay_seconds <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM q)
SELECT q1::DOUBLE AS q1, median::DOUBLE AS median, q3::DOUBLE AS q3, iqr::DOUBLE AS iqr,
       lower_whisker::INTEGER AS lower_whisker, upper_whisker::INTEGER AS upper_whisker,
       (SELECT count(*) FROM mart WHERE delay_seconds < lower_whisker OR delay_seconds > upper_whisker) AS outliers
FROM w WHERE q1 IS NOT NULL"""

DELAY_HISTOGRAM_SQL = MART + """
, v AS (SELECT greatest(-1800, least(1800, delay_seconds))::DOUBLE AS v FROM mart WHERE delay_seconds IS NOT NULL),
e AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
b AS (SELECT least(floor((v - lo) / ((hi - lo) / 80.0)), 79)::INTEGER AS bin FROM v, e)
SELECT g.bin::INTEGER AS bin, lo + g.bin * (hi - lo) / 80.0 AS lower,
       CASE WHEN g.bin = 79 THEN hi ELSE lo + (g.bin + 1) * (hi - lo) / 80.0 END AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS count
FROM range(80) g(bin), e WHERE lo IS NOT NULL"""

DELAY_BY_HOUR_SQL = MART + """
SELECT hour, count(delay_seconds) AS events, avg(delay_seconds) AS mean_delay
FROM mart WHERE hour IS NOT NULL GROUP BY hour"""

DELAY_BY_WEEKDAY_SQL = MART + """
SELECT weekday, ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][weekday + 1] AS label, avg(delay_seconds) AS mean_delay
FROM mart WHERE weekday IS NOT NULL GROUP BY weekday"""

DELAY_BY_PART_OF_DAY_SQL = MART + """
SELECT p.position::INTEGER AS position, p.part_of_day, (SELECT avg(delay_seconds) FROM mart m WHERE m.part_of_day = p.part_of_day) AS mean_delay
FROM (VALUES (1, 'Morning'), (2, 'Afternoon'), (3, 'Evening'), (4, 'Night')) p(position, part_of_day)"""

DELAY_HEATMAP_SQL = MART + """
SELECT hour,
       avg(delay_seconds) FILTER (WHERE weekday = 0) AS mon, avg(delay_seconds) FILTER (WHERE weekday = 1) AS tue,
       avg(delay_seconds) FILTER (WHERE weekday = 2) AS wed, avg(delay_seconds) FILTER (WHERE weekday = 3) AS thu,
       avg(delay_seconds) FILTER (WHERE weekday = 4) AS fri, avg(delay_seconds) FILTER (WHERE weekday = 5) AS sat,
       avg(delay_seconds) FILTER (WHERE weekday = 6) AS sun
FROM mart WHERE hour IS NOT NULL GROUP BY hour"""

DELAY_BY_WEATHER_SQL = MART + """
SELECT weather_category, mean_delay,
       CAST(row_number() OVER (ORDER BY mean_delay ASC NULLS LAST, weather_category) AS INTEGER) AS rank
FROM (SELECT weather_category, avg(delay_seconds) AS mean_delay FROM mart
      WHERE weather_category IS NOT NULL GROUP BY weather_category)"""

DELAY_BY_ROUTE_TYPE_SQL = MART + """
SELECT route_type, mean_delay,
       CAST(row_number() OVER (ORDER BY mean_delay DESC NULLS LAST, route_type) AS INTEGER) AS rank
FROM (SELECT route_type, avg(delay_seconds) AS mean_delay FROM mart WHERE route_type IS NOT NULL GROUP BY route_type)"""

EVENTS_BY_ROUTE_TYPE_SQL = MART + """
SELECT route_type, events, CAST(row_number() OVER (ORDER BY events DESC, route_type) AS INTEGER) AS rank
FROM (SELECT route_type, count(*) AS events FROM mart WHERE route_type IS NOT NULL GROUP BY route_type)"""

MOST_DELAYED_ROUTES_SQL = MART + """
SELECT CAST(row_number() OVER (ORDER BY mean_delay DESC, route_id, route_name) AS INTEGER) AS rank,
       route_id, route_name, route_name || ' (' || route_id || ')' AS label, mean_delay, events
FROM (SELECT route_id, route_name, avg(delay_seconds) AS mean_delay, count(*) AS events FROM mart
      WHERE route_id IS NOT NULL AND route_name IS NOT NULL GROUP BY route_id, route_name
      HAVING avg(delay_seconds) IS NOT NULL)
ORDER BY mean_delay DESC, route_id, route_name LIMIT 10"""

CORRELATION_COLUMNS = ["delay_seconds", "temp", "rain", "wind_speed", "humidity", "cloudiness", "hour", "weekday"]


def _corr_sql() -> str:
    parts = []
    for a in CORRELATION_COLUMNS:
        for b in CORRELATION_COLUMNS:
            x, y = f"{a}::DOUBLE", f"{b}::DOUBLE"
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 "
                f"AND regr_syy({y}, {x}) > 0 THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS corr FROM mart"
            )
    return MART + "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()

NULL_COLUMNS = [
    "delay_seconds", "scheduled_time", "actual_time", "date_iso", "year", "month", "day", "hour", "minute",
    "weekday", "is_weekend", "part_of_day", "temp", "rain", "wind_speed", "humidity", "cloudiness",
    "weather_category", "route_id", "route_name", "route_type", "stop_id", "vehicle_natural_id",
]

NULL_PROFILE_SQL = MART + "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM mart" for c in NULL_COLUMNS
) + ") WHERE nulls > 0"

DESCRIBE_NUMERIC = ["delay_seconds", "year", "month", "day", "hour", "minute", "weekday", "temp", "rain",
                    "wind_speed", "humidity", "cloudiness"]
DESCRIBE_TIMES = ["scheduled_time", "actual_time", "date_iso"]


def _describe_sql() -> str:
    parts = []
    for c in DESCRIBE_NUMERIC + DESCRIBE_TIMES:
        v = f"epoch_us(CAST({c} AS TIMESTAMP))::DOUBLE" if c in DESCRIBE_TIMES else f"{c}::DOUBLE"
        std = "NULL::DOUBLE" if c in DESCRIBE_TIMES else f"stddev_samp({v})"
        mean = f"avg(epoch_us(CAST({c} AS TIMESTAMP))::HUGEINT)::DOUBLE" if c in DESCRIBE_TIMES else f"avg({v})"
        parts.append(
            f"SELECT '{c}' AS column_name, count({v}) AS count, {mean} AS mean, {std} AS std, min({v}) AS min, "
            f"quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, quantile_cont({v}, 0.75) AS q75, "
            f"max({v}) AS max FROM mart"
        )
    return MART + "\nUNION ALL\n".join(parts)


DESCRIBE_COLUMNS_SQL = _describe_sql()

TEMPORAL_SPLIT_SQL = MART + """
, top AS (SELECT route_id FROM mart WHERE route_id IS NOT NULL GROUP BY route_id ORDER BY count(*) DESC, route_id LIMIT 50),
kept AS (SELECT * FROM mart WHERE route_id IN (SELECT route_id FROM top) AND delay_seconds IS NOT NULL),
dates AS (SELECT date_iso, row_number() OVER (ORDER BY date_iso) - 1 AS i, count(*) OVER () AS n
          FROM (SELECT DISTINCT date_iso FROM kept WHERE date_iso IS NOT NULL))
SELECT k.trip_id, k.stop_id, k.scheduled_time, k.date_iso,
       CASE WHEN i <= floor(n * 0.8) THEN 'train' WHEN i <= floor(n * 0.9) THEN 'validation' ELSE 'test' END AS split
FROM kept k JOIN dates d ON k.date_iso = d.date_iso"""

_READABLE = "('nested', 'flat', 'missing')"
_FOLDER = "try_strptime(regexp_extract(path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '%Y-%m-%d')::DATE"

SNAPSHOT_INDEX_SQL = f"""
SELECT path, timestamp FROM (SELECT path, {local_time_sql('polled_at')} AS timestamp FROM vehicle_polls
                             WHERE payload IN {_READABLE}) WHERE timestamp IS NOT NULL"""

LANDING_STATS_SQL = f"""
SELECT count(*) AS files, round(sum(n_bytes) / 1048576.0, 2) AS size_mib, count(DISTINCT {_FOLDER}) AS days,
       avg(CASE WHEN payload <> 'missing' THEN coalesce(n, 0) END) AS mean_vehicles
FROM vehicle_polls q LEFT JOIN (SELECT poll_id, count(*) AS n FROM vehicle_positions GROUP BY poll_id) c
  ON q.poll_id = c.poll_id"""

SNAPSHOT_REJECTS_SQL = f"""
WITH counts AS (SELECT poll_id, count(*) AS n FROM vehicle_positions GROUP BY poll_id),
flags AS (
  SELECT path, 'no_vehicle_list' AS reason, poll_id, payload FROM vehicle_polls WHERE payload = 'missing'
  UNION ALL SELECT path, 'truncated', poll_id, payload FROM vehicle_polls WHERE payload = 'truncated'
  UNION ALL SELECT path, 'no_timestamp', poll_id, payload FROM vehicle_polls WHERE {local_time_sql('polled_at')} IS NULL
)
SELECT path, reason, CASE WHEN payload = 'missing' THEN 0 ELSE coalesce(n, 0) END AS rows_staged
FROM flags f LEFT JOIN counts c ON f.poll_id = c.poll_id"""

WEATHER_BACKFILL_PLAN_SQL = SNAPSHOT_INDEX_SQL.replace("SELECT path, timestamp FROM", "WITH idx AS (SELECT path, timestamp FROM", 1) + f""")
SELECT {_FOLDER} AS date, count(*) AS snapshots FROM idx
WHERE regexp_replace(regexp_replace(path, '^vehicles/', 'weather/'), '/vehicles_', '/weather_')
      NOT IN (SELECT path FROM weather_snapshots)
GROUP BY 1"""

NEAREST_WEATHER_SQL = f"""
WITH snaps AS (
  SELECT path, CASE WHEN regexp_matches(polled_at, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')
                    THEN floor(epoch_us(TRY_CAST(polled_at AS TIMESTAMPTZ)) / 1000000)
                    ELSE floor(epoch_us(timezone('Europe/Budapest', TRY_CAST(polled_at AS TIMESTAMP))) / 1000000) END::BIGINT AS instant
  FROM vehicle_polls WHERE {local_time_sql('polled_at')} IS NOT NULL
),
readings AS (
  SELECT * FROM (
    SELECT dt, main.temp AS temp, main.pressure AS pressure, main.humidity AS humidity, wind.speed AS wind_speed,
           wind.deg AS wind_deg, clouds."all" AS cloudiness, coalesce(rain."1h", 0.0) AS rain,
           weather[1].main AS condition,
           row_number() OVER (PARTITION BY dt ORDER BY fetched_date NULLS LAST, main.temp NULLS FIRST) AS rn
    FROM weather_history WHERE dt IS NOT NULL) WHERE rn = 1
)
SELECT path, dt, gap_seconds, temp, pressure, humidity, wind_speed, wind_deg, cloudiness, rain, condition FROM (
  SELECT s.path, r.*, abs(r.dt - s.instant)::BIGINT AS gap_seconds,
         row_number() OVER (PARTITION BY s.path ORDER BY abs(r.dt - s.instant), r.dt) AS pick
  FROM snaps s JOIN readings r ON abs(r.dt - s.instant) <= 3600 WHERE s.instant IS NOT NULL
) WHERE pick = 1"""

STOP_DELAY_PROFILE_SQL = MART + """
SELECT stop_id, max(stop_name) AS stop_name, hour, count(*) AS events, avg(delay_seconds) AS mean_delay,
       median(delay_seconds::DOUBLE) AS median_delay, count(*) FILTER (WHERE delay_seconds > 180) / count(*) AS late_share
FROM mart WHERE stop_id IS NOT NULL AND hour IS NOT NULL AND delay_seconds IS NOT NULL
GROUP BY stop_id, hour"""

HEADWAY_REGULARITY_SQL = MART + """
, g AS (
  SELECT route_id, stop_id, CAST(hour(scheduled_time) AS INTEGER) AS hour,
         date_diff('second', lag(scheduled_time) OVER w, scheduled_time) AS scheduled_gap,
         date_diff('microsecond', lag(actual_time) OVER w, actual_time) / 1e6 AS observed_gap
  FROM mart WHERE route_id IS NOT NULL AND stop_id IS NOT NULL AND actual_time IS NOT NULL
  WINDOW w AS (PARTITION BY route_id, stop_id, CAST(scheduled_time AS DATE) ORDER BY scheduled_time, trip_id)
)
SELECT route_id, stop_id, hour, count(*) AS pairs, avg(scheduled_gap) AS mean_scheduled_gap,
       avg(observed_gap) AS mean_observed_gap, avg(abs(observed_gap - scheduled_gap)) AS mean_abs_deviation
FROM g WHERE scheduled_gap IS NOT NULL GROUP BY route_id, stop_id, hour"""

FEED_CHANGE_IMPACT_SQL = with_ctes(REGISTRY_CTE) + f"""
, pairs AS (
  SELECT lag(feed_id) OVER (ORDER BY prec) AS from_id, lag(feed_version) OVER (ORDER BY prec) AS from_version,
         feed_id AS to_id, feed_version AS to_version FROM registry
),
timed AS (
  SELECT r.feed_id, st.trip_id, st.stop_id,
         row_number() OVER (PARTITION BY r.feed_id, st.trip_id, st.stop_id ORDER BY st.stop_sequence, st.arrival_time) AS occurrence,
         CASE WHEN regexp_matches(st.arrival_time, '{CLOCK_RE}')
              THEN CAST(split_part(st.arrival_time, ':', 1) AS BIGINT) * 3600
                   + CAST(split_part(st.arrival_time, ':', 2) AS BIGINT) * 60
                   + CAST(split_part(st.arrival_time, ':', 3) AS BIGINT) END AS clock_s
  FROM (SELECT DISTINCT feed_dir, trip_id, stop_id, stop_sequence, arrival_time FROM gtfs_stop_times) st
  JOIN registry r ON st.feed_dir = r.feed_dir
),
routes AS (
  SELECT DISTINCT ON (r.feed_id, t.trip_id) r.feed_id, t.trip_id, t.route_id
  FROM gtfs_trips t JOIN registry r ON t.feed_dir = r.feed_dir
)
SELECT p.from_version, p.to_version, ro.route_id, count(*) AS matched_stops,
       count(*) FILTER (WHERE n.clock_s <> o.clock_s) AS shifted_stops,
       avg((n.clock_s - o.clock_s)::DOUBLE) AS mean_shift_seconds, max(abs(n.clock_s - o.clock_s)) AS max_abs_shift_seconds
FROM pairs p
JOIN timed n ON n.feed_id = p.to_id AND n.clock_s IS NOT NULL
JOIN timed o ON o.feed_id = p.from_id AND o.trip_id = n.trip_id AND o.stop_id = n.stop_id
            AND o.occurrence = n.occurrence AND o.clock_s IS NOT NULL
JOIN routes ro ON ro.feed_id = p.to_id AND ro.trip_id = n.trip_id
WHERE p.from_id IS NOT NULL
GROUP BY p.from_version, p.to_version, ro.route_id"""
