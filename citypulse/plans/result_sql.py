"""SQL statements of what the jobs in :mod:`citypulse.plans.queries` return, in DuckDB's dialect.

Each constant is one self-contained statement over the four feeds registered as
views ``sensors``, ``weather_readings``, ``traffic_events`` and ``city_zones``.
It states plainly what the matching Spark job returns, row by row, so the tests
can compare the distributed plan against a single-process brute force.  The
statements build every intermediate naively (the same-day join's fan-out, the
zone window) on purpose: they are specifications, not the way to run at scale.
"""

from __future__ import annotations

# Stamp rules.  A stamp parses when it is exactly 14 ASCII digits forming a real
# date and time; the lenient feature rule reads only its first ten characters.
_TS = "CASE WHEN regexp_full_match({c}, '[0-9]{{14}}') THEN try_strptime({c}, '%Y%m%d%H%M%S') END"
_INST = "CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END"

_RAW = f"""
s_raw AS (
  SELECT *, {_INST.format(c='installation_date')} AS installation_dt FROM sensors
),
w_ts AS (SELECT *, {_TS.format(c='timestamp')} AS event_ts FROM weather_readings),
w_raw AS (SELECT *, strftime(event_ts, '%Y-%m-%d') AS date FROM w_ts),
t_ts AS (SELECT *, {_TS.format(c='timestamp')} AS event_ts FROM traffic_events),
t_raw AS (SELECT *, strftime(event_ts, '%Y-%m-%d') AS date FROM t_ts),
sv AS (
  SELECT * FROM s_raw
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND status IN ('ACTIVE', 'MAINTENANCE', 'OFFLINE')
),
wv AS (
  SELECT * FROM w_raw
  WHERE temperature BETWEEN -50 AND 60 AND humidity BETWEEN 0 AND 100 AND pressure > 800
),
tv AS (SELECT * FROM t_raw WHERE vehicle_count >= 0 AND avg_speed BETWEEN 0 AND 200),
zv AS (SELECT * FROM city_zones WHERE population >= 0 AND area_km2 > 0)
"""

# Lenient stamp features over a relation with timestamp, temperature, wind_speed.
_PARTS = """
  CASE WHEN regexp_matches({ts}, '^[0-9]{{10}}')
        AND TRY_CAST(substr({ts}, 1, 4) AS INT) >= 1
        AND TRY_CAST(substr({ts}, 5, 2) AS INT) BETWEEN 1 AND 12
        AND TRY_CAST(substr({ts}, 7, 2) AS INT) BETWEEN 1 AND 31
       THEN TRY_CAST(substr({ts}, 9, 2) AS INT) END AS m_hour,
  CASE WHEN regexp_matches({ts}, '^[0-9]{{10}}')
        AND TRY_CAST(substr({ts}, 1, 4) AS INT) >= 1
        AND TRY_CAST(substr({ts}, 5, 2) AS INT) BETWEEN 1 AND 12
        AND TRY_CAST(substr({ts}, 7, 2) AS INT) BETWEEN 1 AND 31
       THEN least(
         make_date(TRY_CAST(substr({ts}, 1, 4) AS INT), TRY_CAST(substr({ts}, 5, 2) AS INT), 1)
           + (TRY_CAST(substr({ts}, 7, 2) AS INT) - 1),
         last_day(make_date(TRY_CAST(substr({ts}, 1, 4) AS INT), TRY_CAST(substr({ts}, 5, 2) AS INT), 1)))
       END AS m_day
"""

_ALERT_FLAG = """CASE WHEN (NOT isnan({t}) AND ({t} < 0 OR {t} > 35))
            OR (NOT isnan({w}) AND {w} > 50) THEN 1 ELSE 0 END"""

_METRICS = f"""
  CASE WHEN m_hour IS NULL THEN 'Unknown'
       WHEN m_hour BETWEEN 0 AND 5 THEN 'Night'
       WHEN m_hour BETWEEN 6 AND 11 THEN 'Morning'
       WHEN m_hour BETWEEN 12 AND 17 THEN 'Afternoon'
       ELSE 'Evening' END AS time_slot,
  CASE WHEN m_hour BETWEEN 7 AND 9 OR m_hour BETWEEN 17 AND 19 THEN 1 ELSE 0 END AS is_peak_hour,
  CASE WHEN m_hour IS NULL THEN 0
       ELSE {_ALERT_FLAG.format(t='temperature', w='wind_speed')} END AS weather_alert,
  CASE WHEN m_hour IS NULL THEN 'Unknown' ELSE upper(dayname(m_day)) END AS day_of_week
"""

_SZ = """
sz AS (
  SELECT sv.zone_id, sensor_id, sensor_type, installation_date, latitude, longitude, status,
         installation_dt, zone_name, zone_type, population, area_km2, district
  FROM sv LEFT JOIN zv ON sv.zone_id = zv.zone_id
)
"""

_SW = """
sw AS (
  SELECT sz.*, wv.reading_id, wv.timestamp, wv.temperature, wv.humidity, wv.pressure,
         wv.wind_speed, wv.rainfall, wv.event_ts, wv.date
  FROM sz LEFT JOIN wv ON sz.sensor_id = wv.sensor_id
)
"""

_SDT = """
sdt AS (
  SELECT sw.*, tv.event_id, tv.timestamp AS traffic_timestamp, tv.vehicle_count, tv.avg_speed,
         tv.traffic_density, tv.incident_type, tv.event_ts AS traffic_event_ts
  FROM sw LEFT JOIN tv ON sw.sensor_id = tv.sensor_id AND sw.date = tv.date
)
"""

_ENRICHED = f"""
sdt_p AS (SELECT *, {_PARTS.format(ts='timestamp')} FROM sdt),
enriched AS (
  SELECT sensor_id, date, zone_id, sensor_type, installation_date, latitude, longitude, status,
         installation_dt, zone_name, zone_type, population, area_km2, district, reading_id,
         timestamp, temperature, humidity, pressure, wind_speed, rainfall, event_ts, event_id,
         traffic_timestamp, vehicle_count, avg_speed, traffic_density, incident_type,
         traffic_event_ts, {_METRICS},
         CAST(count(*) FILTER (WHERE status = 'ACTIVE') OVER (PARTITION BY zone_id) AS BIGINT)
           AS active_sensor_count_by_zone
  FROM sdt_p
)
"""

_ACTIVE_DISTINCT = """
active_distinct AS (
  SELECT zone_id,
         CAST(count(DISTINCT CASE WHEN status = 'ACTIVE' THEN sensor_id END) AS BIGINT)
           AS active_sensor_count_by_zone
  FROM sv GROUP BY zone_id
)
"""

_EVENTS = f"""
facts AS (
  SELECT sensor_id, reading_id, timestamp, temperature, humidity, pressure, wind_speed, rainfall,
         event_ts, date, NULL::VARCHAR AS event_id, NULL::INT AS vehicle_count,
         NULL::DOUBLE AS avg_speed, NULL::VARCHAR AS traffic_density, NULL::VARCHAR AS incident_type
  FROM wv
  UNION ALL
  SELECT sensor_id, NULL, timestamp, NULL, NULL, NULL, NULL, NULL, event_ts, date, event_id,
         vehicle_count, avg_speed, traffic_density, incident_type
  FROM tv
),
ef AS (
  SELECT sz.*, f.reading_id, f.timestamp, f.temperature, f.humidity, f.pressure, f.wind_speed,
         f.rainfall, f.event_ts, f.date, f.event_id, f.vehicle_count, f.avg_speed,
         f.traffic_density, f.incident_type
  FROM sz LEFT JOIN facts f ON sz.sensor_id = f.sensor_id
),
ef_p AS (SELECT *, {_PARTS.format(ts='timestamp')} FROM ef),
{_ACTIVE_DISTINCT.strip()},
events AS (
  SELECT e.sensor_id, e.date, e.zone_id, sensor_type, installation_date, latitude, longitude,
         status, installation_dt, zone_name, zone_type, population, area_km2, district,
         reading_id, timestamp, temperature, humidity, pressure, wind_speed, rainfall, event_ts,
         event_id, vehicle_count, avg_speed, traffic_density, incident_type, {_METRICS},
         a.active_sensor_count_by_zone
  FROM ef_p e LEFT JOIN active_distinct a ON e.zone_id IS NOT DISTINCT FROM a.zone_id
)
"""

_ALERT_TYPE = """
  CASE WHEN status = 'OFFLINE' THEN 'SENSOR_OFFLINE'
       WHEN status = 'MAINTENANCE' THEN 'SENSOR_MAINTENANCE'
       WHEN weather_alert = 1 THEN 'WEATHER_EXTREME'
       WHEN traffic_density = 'CRITICAL' THEN 'TRAFFIC_CRITICAL'
       WHEN incident_type IN ('ACCIDENT', 'ROADWORK', 'JAM') THEN incident_type
  END AS alert_type
"""

_DAILY = """
  SELECT zone_id, zone_name, date, avg(temperature) AS avg_temp, avg(humidity) AS avg_humidity,
         avg(avg_speed) AS avg_speed, CAST(sum(coalesce(vehicle_count, 0)) AS BIGINT) AS vehicles_total,
         max(active_sensor_count_by_zone) AS active_sensors_in_zone
  FROM {src} GROUP BY zone_id, zone_name, date
"""

_ENRICH_WITH = f"WITH {_RAW.strip()},\n{_SZ.strip()},\n{_SW.strip()},\n{_SDT.strip()},\n{_ENRICHED.strip()}\n"
_EVENTS_WITH = f"WITH {_RAW.strip()},\n{_SZ.strip()},\n{_EVENTS.strip()}\n"
_ALERTS_EXACT_WITH = _EVENTS_WITH.rstrip() + f""",
ax AS (SELECT * FROM (SELECT *, {_ALERT_TYPE} FROM events) WHERE alert_type IS NOT NULL)
"""
_BOTH_FEEDS = """
  SELECT 'weather' AS source, reading_id AS record_id, {cols} FROM w_raw
  UNION ALL
  SELECT 'traffic' AS source, event_id AS record_id, {cols} FROM t_raw
"""
_HOUR = "CASE WHEN regexp_matches(timestamp, '^[0-9]{10}') THEN TRY_CAST(substr(timestamp, 9, 2) AS INT) END"

# --- validation ------------------------------------------------------------

VALID_SENSORS = f"WITH {_RAW} SELECT sensor_id, sensor_type, zone_id, installation_date, latitude, longitude, status FROM sv"
VALID_WEATHER = f"WITH {_RAW} SELECT reading_id, sensor_id, timestamp, temperature, humidity, pressure, wind_speed, rainfall FROM wv"
VALID_TRAFFIC = f"WITH {_RAW} SELECT event_id, sensor_id, timestamp, vehicle_count, avg_speed, traffic_density, incident_type FROM tv"
VALID_ZONES = f"WITH {_RAW} SELECT * FROM zv"
ROWS_KEPT_BY_VALIDATION = f"""WITH {_RAW}
SELECT 'sensors' AS table_name, (SELECT count(*) FROM sensors) AS input_rows, (SELECT count(*) FROM sv) AS kept_rows,
       (SELECT count(*) FROM sensors) - (SELECT count(*) FROM sv) AS dropped_rows
UNION ALL SELECT 'weather_readings', (SELECT count(*) FROM weather_readings), (SELECT count(*) FROM wv),
       (SELECT count(*) FROM weather_readings) - (SELECT count(*) FROM wv)
UNION ALL SELECT 'traffic_events', (SELECT count(*) FROM traffic_events), (SELECT count(*) FROM tv),
       (SELECT count(*) FROM traffic_events) - (SELECT count(*) FROM tv)
UNION ALL SELECT 'city_zones', (SELECT count(*) FROM city_zones), (SELECT count(*) FROM zv),
       (SELECT count(*) FROM city_zones) - (SELECT count(*) FROM zv)
"""

# --- scalar features -------------------------------------------------------

INSTALLATION_DATES = f"WITH {_RAW} SELECT sensor_id, installation_date, installation_dt FROM s_raw"
EVENT_TIMESTAMPS = f"WITH {_RAW} {_BOTH_FEEDS.format(cols='timestamp, event_ts')}"
EVENT_DATES = f"WITH {_RAW} {_BOTH_FEEDS.format(cols='date')}"
TIME_SLOTS = f"""WITH {_RAW}, h AS ({_BOTH_FEEDS.format(cols=_HOUR + ' AS hour')})
SELECT source, record_id, hour,
  CASE WHEN hour IS NULL THEN NULL WHEN hour BETWEEN 0 AND 5 THEN 'Night'
       WHEN hour BETWEEN 6 AND 11 THEN 'Morning' WHEN hour BETWEEN 12 AND 17 THEN 'Afternoon'
       ELSE 'Evening' END AS time_slot
FROM h"""
PEAK_HOUR_FLAGS = f"""WITH {_RAW}, h AS ({_BOTH_FEEDS.format(cols=_HOUR + ' AS hour')})
SELECT source, record_id, hour,
  CASE WHEN hour BETWEEN 7 AND 9 OR hour BETWEEN 17 AND 19 THEN 1 ELSE 0 END AS is_peak_hour
FROM h"""
WEATHER_ALERT_FLAGS = f"""SELECT reading_id, {_ALERT_FLAG.format(t='temperature', w='wind_speed')} AS weather_alert
FROM weather_readings"""
WEEKDAYS = f"""WITH {_RAW}, d AS ({_BOTH_FEEDS.format(cols='date')})
SELECT source, record_id, upper(dayname(CAST(date AS DATE))) AS day_of_week FROM d"""
READING_METRICS = f"""WITH p AS (SELECT *, {_PARTS.format(ts='timestamp')} FROM weather_readings)
SELECT reading_id, {_METRICS} FROM p"""

# --- joins and enrichments -------------------------------------------------

SENSOR_ZONES = f"WITH {_RAW}, {_SZ} SELECT * FROM sz"
SENSOR_WEATHER = f"WITH {_RAW}, {_SZ}, {_SW} SELECT * FROM sw"
SENSOR_DAY_TRAFFIC = f"WITH {_RAW}, {_SZ}, {_SW}, {_SDT} SELECT * FROM sdt"
ENRICHED_AS_WRITTEN = _ENRICH_WITH + " SELECT * FROM enriched"
ACTIVE_ROWS_BY_ZONE = _ENRICH_WITH + """
SELECT zone_id, CAST(count(*) FILTER (WHERE status = 'ACTIVE') AS BIGINT) AS active_sensor_count_by_zone
FROM enriched GROUP BY zone_id"""
ACTIVE_SENSORS_BY_ZONE = f"WITH {_RAW}, {_ACTIVE_DISTINCT} SELECT * FROM active_distinct"
ACTIVE_ROWS_VS_SENSORS = _ENRICH_WITH + f""",
rows_by_zone AS (
  SELECT zone_id, CAST(count(*) FILTER (WHERE status = 'ACTIVE') AS BIGINT) AS n
  FROM enriched GROUP BY zone_id
),
{_ACTIVE_DISTINCT.strip()}
SELECT coalesce(r.zone_id, a.zone_id) AS zone_id, r.n AS active_rows,
       a.active_sensor_count_by_zone AS active_sensors
FROM rows_by_zone r FULL OUTER JOIN active_distinct a ON r.zone_id IS NOT DISTINCT FROM a.zone_id"""
ENRICHED_PER_EVENT = _EVENTS_WITH + " SELECT * FROM events"

# --- alerts ----------------------------------------------------------------

CLASSIFIED_AS_WRITTEN = _ENRICH_WITH + f" SELECT *, {_ALERT_TYPE} FROM enriched"
ALERTS_AS_WRITTEN = _ENRICH_WITH + f""" SELECT * FROM (SELECT *, {_ALERT_TYPE} FROM enriched)
WHERE alert_type IS NOT NULL"""
ALERTS_PER_EVENT = _ALERTS_EXACT_WITH + " SELECT * FROM ax"
ALERT_COUNTS_BY_ZONE_DAY = _ALERTS_EXACT_WITH + """
SELECT zone_id, date, alert_type, count(*) AS alerts, count(DISTINCT sensor_id) AS sensors
FROM ax GROUP BY zone_id, date, alert_type"""
LATEST_ALERT_PER_SENSOR = _ALERTS_EXACT_WITH + """,
keyed AS (
  SELECT sensor_id, event_ts, coalesce(reading_id, event_id) AS record_id, alert_type
  FROM ax WHERE event_ts IS NOT NULL
)
SELECT sensor_id, event_ts, record_id, alert_type FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_ts DESC, record_id, alert_type) AS rn
  FROM keyed) WHERE rn = 1"""

# --- daily indicators and profiles -----------------------------------------

DAILY_ZONE_AS_WRITTEN = _ENRICH_WITH + _DAILY.format(src="enriched")
DAILY_ZONE_PER_EVENT = _EVENTS_WITH + _DAILY.format(src="events")
DAILY_ZONE_RECONCILED = (
    "WITH "
    + _RAW.strip()
    + ",\n"
    + _SZ.strip()
    + ",\n"
    + _SW.strip()
    + ",\n"
    + _SDT.strip()
    + ",\n"
    + _ENRICHED.strip()
    + ",\n"
    + _EVENTS.strip()
    + f""",
da AS ({_DAILY.format(src='enriched')}),
de AS ({_DAILY.format(src='events')})
SELECT CASE WHEN da.vehicles_total IS NOT NULL THEN da.zone_id ELSE de.zone_id END AS zone_id,
       CASE WHEN da.vehicles_total IS NOT NULL THEN da.zone_name ELSE de.zone_name END AS zone_name,
       CASE WHEN da.vehicles_total IS NOT NULL THEN da.date ELSE de.date END AS date,
       da.vehicles_total AS vehicles_as_written, de.vehicles_total AS vehicles_exact,
       da.avg_temp AS avg_temp_as_written, de.avg_temp AS avg_temp_exact
FROM da FULL OUTER JOIN de
  ON da.zone_id IS NOT DISTINCT FROM de.zone_id AND da.zone_name IS NOT DISTINCT FROM de.zone_name
 AND da.date IS NOT DISTINCT FROM de.date"""
)
HOURLY_ZONE_TRAFFIC = _EVENTS_WITH + """
SELECT zone_id, date, TRY_CAST(substr(timestamp, 9, 2) AS INT) AS hour, count(*) AS events,
       CAST(sum(vehicle_count) AS BIGINT) AS vehicles_total, avg(avg_speed) AS avg_speed
FROM events WHERE event_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL"""
PEAK_HOUR_TRAFFIC_BY_ZONE = _EVENTS_WITH + """
SELECT zone_id, date, is_peak_hour, count(*) AS events,
       CAST(sum(vehicle_count) AS BIGINT) AS vehicles_total, avg(avg_speed) AS avg_speed
FROM events WHERE event_id IS NOT NULL GROUP BY ALL"""
TIME_SLOT_WEATHER_PROFILE = _EVENTS_WITH + """
SELECT zone_id, time_slot, count(*) AS readings, avg(temperature) AS avg_temp,
       avg(humidity) AS avg_humidity, CAST(sum(weather_alert) AS BIGINT) AS weather_alerts
FROM events WHERE reading_id IS NOT NULL GROUP BY ALL"""
DAY_OF_WEEK_TRAFFIC_PROFILE = _EVENTS_WITH + """
SELECT zone_id, day_of_week, count(*) AS events, CAST(sum(vehicle_count) AS BIGINT) AS vehicles_total,
       count(DISTINCT date) AS days
FROM events WHERE event_id IS NOT NULL GROUP BY ALL"""
TOP_ZONES_BY_DAILY_VEHICLES = _EVENTS_WITH + f""",
d AS ({_DAILY.format(src='events')})
SELECT date, CAST(rank AS INT) AS rank, zone_id, zone_name, vehicles_total FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY vehicles_total DESC, zone_id ASC,
                               zone_name ASC NULLS FIRST) AS rank
  FROM d WHERE date IS NOT NULL AND zone_id IS NOT NULL) WHERE rank <= 5"""
SENSOR_DAILY_SUMMARY = f"""WITH {_RAW},
f AS (
  SELECT sensor_id, date, 1 AS is_reading, temperature, NULL::INT AS vehicle_count FROM wv
  UNION ALL SELECT sensor_id, date, 0, NULL, vehicle_count FROM tv
)
SELECT sensor_id, date, CAST(sum(is_reading) AS BIGINT) AS readings,
       CAST(sum(1 - is_reading) AS BIGINT) AS events, avg(temperature) AS avg_temp,
       CAST(coalesce(sum(vehicle_count), 0) AS BIGINT) AS vehicles_total
FROM f WHERE date IS NOT NULL AND sensor_id IN (SELECT sensor_id FROM sv)
GROUP BY sensor_id, date"""

# --- data-quality reports --------------------------------------------------

FANOUT_SENSOR_DAYS = f"""WITH {_RAW},
w AS (SELECT sensor_id, date, count(*) AS readings FROM wv WHERE date IS NOT NULL GROUP BY ALL),
t AS (SELECT sensor_id, date, count(*) AS events FROM tv WHERE date IS NOT NULL GROUP BY ALL)
SELECT sensor_id, date, readings, events, readings * events AS joined_rows
FROM w JOIN t USING (sensor_id, date) WHERE sensor_id IN (SELECT sensor_id FROM sv)"""
LOST_TRAFFIC_EVENTS = f"""WITH {_RAW}
SELECT event_id, sensor_id, date, vehicle_count FROM tv
WHERE sensor_id IN (SELECT sensor_id FROM sv)
  AND (date IS NULL OR NOT EXISTS (
    SELECT 1 FROM wv WHERE wv.sensor_id = tv.sensor_id AND wv.date = tv.date))"""
EXTREME_WEATHER_SENSOR_DAYS = f"""WITH {_RAW},
p AS (SELECT *, {_PARTS.format(ts='timestamp')} FROM wv
      WHERE date IS NOT NULL AND sensor_id IN (SELECT sensor_id FROM sv)),
m AS (SELECT sensor_id, date, {_METRICS} FROM p)
SELECT sensor_id, date, CAST(sum(weather_alert) AS BIGINT) AS alert_readings, count(*) AS readings
FROM m GROUP BY ALL HAVING sum(weather_alert) > 0"""
ORPHAN_FACTS = f"""WITH {_RAW},
f AS (SELECT 'weather' AS source, reading_id AS record_id, sensor_id FROM wv
      UNION ALL SELECT 'traffic', event_id, sensor_id FROM tv)
SELECT source, record_id, sensor_id,
       CASE WHEN sensor_id IN (SELECT sensor_id FROM sensors) THEN 'invalid_sensor'
            ELSE 'unregistered' END AS reason
FROM f WHERE sensor_id NOT IN (SELECT sensor_id FROM sv)"""
SILENT_SENSORS = f"""WITH {_RAW}
SELECT DISTINCT sensor_id FROM sv
WHERE sensor_id NOT IN (SELECT sensor_id FROM wv) AND sensor_id NOT IN (SELECT sensor_id FROM tv)"""
SENSORS_WITHOUT_ZONE = f"""WITH {_RAW}
SELECT sensor_id, zone_id,
       CASE WHEN zone_id IS NULL THEN 'no_zone'
            WHEN zone_id IN (SELECT zone_id FROM city_zones) THEN 'invalid_zone'
            ELSE 'unknown_zone' END AS reason
FROM sv WHERE zone_id IS NULL OR zone_id NOT IN (SELECT zone_id FROM zv)"""
REPEATED_FACT_IDS = """
SELECT 'weather' AS source, reading_id AS record_id, count(*) AS copies
FROM weather_readings GROUP BY reading_id HAVING count(*) > 1
UNION ALL
SELECT 'traffic', event_id, count(*) FROM traffic_events GROUP BY event_id HAVING count(*) > 1"""
UNPARSABLE_STAMPS = f"""WITH {_RAW},
f AS (SELECT 'weather' AS source, timestamp, event_ts FROM wv
      UNION ALL SELECT 'traffic', timestamp, event_ts FROM tv),
p AS (SELECT *, {_PARTS.format(ts='timestamp')} FROM f)
SELECT source, count(*) FILTER (WHERE event_ts IS NULL) AS unparsed,
       count(*) FILTER (WHERE event_ts IS NULL AND m_hour IS NOT NULL) AS still_usable
FROM p GROUP BY source"""
ZONE_SENSOR_INVENTORY = f"""WITH {_RAW}
SELECT zone_id,
  count(DISTINCT CASE WHEN status = 'ACTIVE' THEN sensor_id END) AS active_sensors,
  count(DISTINCT CASE WHEN status = 'MAINTENANCE' THEN sensor_id END) AS maintenance_sensors,
  count(DISTINCT CASE WHEN status = 'OFFLINE' THEN sensor_id END) AS offline_sensors,
  count(*) AS sensor_rows
FROM sv GROUP BY zone_id"""

ZONE_INCIDENT_HOTSPOTS = _EVENTS_WITH + """
SELECT zone_id, TRY_CAST(substr(timestamp, 9, 2) AS INT) AS hour, incident_type,
       count(*) AS incidents, count(DISTINCT sensor_id) AS sensors, count(DISTINCT date) AS days
FROM events
WHERE event_id IS NOT NULL AND event_ts IS NOT NULL AND incident_type IN ('ACCIDENT', 'ROADWORK', 'JAM')
GROUP BY ALL"""
ZONE_WEATHER_EXTREMES = _EVENTS_WITH + """
SELECT zone_id, date, min(temperature) AS min_temp, max(temperature) AS max_temp,
       max(CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END) AS max_wind,
       CAST(sum(weather_alert) AS BIGINT) AS extreme_readings, count(*) AS readings
FROM events WHERE reading_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL"""

SENSOR_UPTIME_DAILY = f"""WITH {_RAW}
SELECT sensor_id, date, count(DISTINCT substr(timestamp, 9, 4)) AS minutes_reported,
       count(DISTINCT substr(timestamp, 9, 4)) / 1440.0 AS uptime
FROM wv WHERE event_ts IS NOT NULL AND sensor_id IN (SELECT sensor_id FROM sv)
GROUP BY sensor_id, date"""

# --- cleaning, episodes, weather and size ------------------------------------

_KNOWN = "sensor_id IN (SELECT sensor_id FROM sv)"
CLEANED_FACTS = f"""WITH {_RAW},
wd AS (SELECT *, count(*) OVER (PARTITION BY reading_id) AS copies FROM w_raw
       QUALIFY row_number() OVER (PARTITION BY reading_id) = 1),
td AS (SELECT *, count(*) OVER (PARTITION BY event_id) AS copies FROM t_raw
       QUALIFY row_number() OVER (PARTITION BY event_id) = 1)
SELECT 'weather' AS source, reading_id AS record_id, date, copies,
  nullif(concat_ws(',', CASE WHEN NOT {_KNOWN} THEN 'sensor_id' END,
    CASE WHEN (temperature BETWEEN -50 AND 60) IS NOT TRUE THEN 'temperature' END,
    CASE WHEN (humidity BETWEEN 0 AND 100) IS NOT TRUE THEN 'humidity' END,
    CASE WHEN (pressure > 800) IS NOT TRUE THEN 'pressure' END), '') AS failed_columns
FROM wd
UNION ALL
SELECT 'traffic', event_id, date, copies,
  nullif(concat_ws(',', CASE WHEN NOT {_KNOWN} THEN 'sensor_id' END,
    CASE WHEN (vehicle_count >= 0) IS NOT TRUE THEN 'vehicle_count' END,
    CASE WHEN (avg_speed BETWEEN 0 AND 200) IS NOT TRUE THEN 'avg_speed' END), '')
FROM td"""

ALERT_EPISODES = _ALERTS_EXACT_WITH + """,
timed AS (SELECT *, CASE WHEN event_ts > lag(event_ts) OVER o + INTERVAL 60 MINUTE THEN 1 ELSE 0 END AS starts
          FROM ax WHERE event_ts IS NOT NULL WINDOW o AS (PARTITION BY sensor_id, alert_type ORDER BY event_ts)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY sensor_id, alert_type ORDER BY event_ts) AS n FROM timed)
SELECT sensor_id, alert_type, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
       count(DISTINCT reading_id) + count(DISTINCT event_id) AS facts
FROM numbered GROUP BY sensor_id, alert_type, n"""

_PLACES = "places AS (SELECT DISTINCT sensor_id, zone_id FROM sv WHERE zone_id IS NOT NULL)"
RAIN_IMPACT_ON_TRAFFIC = f"""WITH {_RAW}, {_PLACES},
r AS (SELECT zone_id, event_ts, arg_min(struct_pack(v := rainfall), reading_id).v AS rainfall
      FROM wv JOIN places USING (sensor_id) WHERE event_ts IS NOT NULL GROUP BY ALL),
e AS (SELECT t.*, zone_id FROM tv t JOIN places USING (sensor_id) WHERE event_ts IS NOT NULL)
SELECT e.zone_id, CASE WHEN hour(e.event_ts) BETWEEN 7 AND 9 OR hour(e.event_ts) BETWEEN 17 AND 19 THEN 1 ELSE 0 END AS is_peak_hour,
  CASE WHEN rainfall IS NULL OR isnan(rainfall) OR r.event_ts < e.event_ts - INTERVAL 60 MINUTE THEN 'UNKNOWN'
       WHEN rainfall > 0 THEN 'RAIN' ELSE 'DRY' END AS weather,
  count(*) AS events, CAST(sum(vehicle_count) AS BIGINT) AS vehicles_total, avg(avg_speed) AS avg_speed
FROM e ASOF LEFT JOIN r ON e.zone_id = r.zone_id AND e.event_ts >= r.event_ts GROUP BY 1, 2, 3"""

ZONE_DENSITY_PER_KM2 = f"""WITH {_RAW}, {_PLACES},
areas AS (SELECT zone_id, max(area_km2) AS area_km2 FROM zv WHERE NOT isnan(area_km2) GROUP BY zone_id),
f AS (SELECT sensor_id, date, 1 AS reading, 0 AS vehicles FROM wv UNION ALL SELECT sensor_id, date, 0, vehicle_count FROM tv),
d AS (SELECT zone_id, date, CAST(sum(reading) AS BIGINT) AS readings, CAST(sum(vehicles) AS BIGINT) AS vehicles_total
      FROM f JOIN places USING (sensor_id) WHERE date IS NOT NULL GROUP BY ALL)
SELECT zone_id, date, area_km2, readings, vehicles_total, readings / area_km2 AS readings_per_km2,
       vehicles_total / area_km2 AS vehicles_per_km2
FROM d JOIN areas USING (zone_id)"""

INCIDENT_AFTERMATH = f"""WITH {_RAW}, {_PLACES},
e AS (SELECT DISTINCT event_id, zone_id, event_ts, incident_type, avg_speed FROM tv JOIN places USING (sensor_id) WHERE event_ts IS NOT NULL),
u AS (SELECT *, avg(avg_speed) OVER (PARTITION BY zone_id, hour(event_ts)) AS usual FROM e),
p AS (SELECT i.zone_id, i.incident_type, epoch(u.event_ts) - epoch(i.event_ts) AS later, u.avg_speed, u.usual
      FROM e i JOIN u ON u.zone_id = i.zone_id AND u.event_id <> i.event_id
       AND u.event_ts >= i.event_ts - INTERVAL 60 MINUTE AND u.event_ts < i.event_ts + INTERVAL 120 MINUTE
      WHERE i.incident_type IN ('ACCIDENT', 'ROADWORK', 'JAM'))
SELECT zone_id, incident_type, CAST(floor(later / 900) * 15 AS INT) AS minutes_from, count(*) AS pairs,
       avg(avg_speed) AS avg_speed, avg(usual) AS usual_speed
FROM p GROUP BY ALL"""

WEEKLY_CITY_REPORT = f"""WITH {_RAW},
areas AS (
  SELECT sensor_id, 'CITY' AS level, 'CITY' AS area FROM sv
  UNION SELECT sensor_id, 'ZONE', zone_id FROM sv WHERE zone_id IS NOT NULL
  UNION SELECT sensor_id, 'DISTRICT', trim(district, ' ') FROM sv JOIN zv USING (zone_id) WHERE district IS NOT NULL),
f AS (
  SELECT DISTINCT event_id AS id, sensor_id, date, vehicle_count, incident_type, avg_speed, NULL AS temperature FROM tv
  UNION ALL SELECT DISTINCT reading_id, sensor_id, date, NULL, NULL, NULL, temperature FROM wv),
weeks AS (
  SELECT level, area, CAST(date_trunc('week', CAST(date AS DATE)) AS DATE) AS week,
         CAST(coalesce(sum(vehicle_count), 0) AS BIGINT) AS vehicles_total,
         count(*) FILTER (incident_type IN ('ACCIDENT', 'ROADWORK', 'JAM')) AS incidents,
         avg(avg_speed) AS avg_speed, avg(temperature) AS avg_temp
  FROM f JOIN areas USING (sensor_id) WHERE date IS NOT NULL GROUP BY ALL)
SELECT n.level, n.area, strftime(n.week, '%Y-%m-%d') AS week_start, n.vehicles_total,
       n.vehicles_total - b.vehicles_total AS vehicles_change, n.incidents, n.avg_speed, n.avg_temp
FROM weeks n LEFT JOIN weeks b ON b.level = n.level AND b.area = n.area AND b.week = n.week - 7"""

WEATHER_SENSOR_CALIBRATION = f"""WITH {_RAW}, {_PLACES},
r AS (SELECT DISTINCT reading_id, sensor_id, event_ts, temperature, humidity FROM wv WHERE event_ts IS NOT NULL),
h AS (SELECT sensor_id, zone_id, date_trunc('hour', event_ts) AS hour, avg(temperature) AS t, avg(humidity) AS h
      FROM r JOIN places USING (sensor_id) GROUP BY ALL),
c AS (SELECT a.sensor_id, a.zone_id, a.hour, any_value(a.t) AS t, any_value(a.h) AS h, median(b.t) AS others_t, median(b.h) AS others_h
      FROM h a JOIN h b ON a.zone_id = b.zone_id AND a.hour = b.hour AND a.sensor_id <> b.sensor_id
      GROUP BY ALL HAVING count(*) >= 2)
SELECT sensor_id, zone_id, count(*) AS hours, avg(t) AS own_temperature, avg(others_t) AS others_temperature,
       avg(h) AS own_humidity, avg(others_h) AS others_humidity
FROM c GROUP BY ALL"""

_CODE = "translate(trim({c}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
_REGISTRY_COLUMNS = ("sensor_type", "zone_id", "installation_date", "latitude", "longitude", "status")
REPAIRED_REGISTRY = f"""WITH
m AS (SELECT sensor_id, sensor_type, {_CODE.format(c='zone_id')} AS zone_id, {_CODE.format(c='status')} AS status,
             regexp_replace(installation_date, '^([0-9]{{4}})-([0-9]{{2}})-([0-9]{{2}})$', '\\1\\2\\3') AS installation_date,
             latitude, longitude FROM sensors),
u AS (SELECT sensor_id, sensor_type,
             CASE WHEN zone_id IN (SELECT {_CODE.format(c='zone_id')} FROM city_zones WHERE zone_id IS NOT NULL) THEN zone_id END AS zone_id,
             CASE WHEN {_INST.format(c='installation_date')} IS NOT NULL THEN installation_date END AS installation_date,
             CASE WHEN latitude BETWEEN -90 AND 90 THEN latitude END AS latitude,
             CASE WHEN longitude BETWEEN -180 AND 180 THEN longitude END AS longitude,
             CASE WHEN status IN ('ACTIVE', 'MAINTENANCE', 'OFFLINE') THEN status END AS status FROM m)
SELECT sensor_id, {", ".join(f"CASE WHEN count(DISTINCT {c}) = 1 THEN min({c}) END AS {c}" for c in _REGISTRY_COLUMNS)},
       nullif(concat_ws(',', {", ".join(f"CASE WHEN count(DISTINCT {c}) <> 1 THEN '{c}' END" for c in _REGISTRY_COLUMNS)}), '') AS failed_columns
FROM u GROUP BY sensor_id"""

_TIMED = """
fact_times AS (SELECT DISTINCT sensor_id, event_ts FROM (SELECT sensor_id, event_ts FROM wv UNION ALL SELECT sensor_id, event_ts FROM tv)
               WHERE event_ts IS NOT NULL AND sensor_id IN (SELECT sensor_id FROM sv))"""
SENSOR_OUTAGES = f"""WITH {_RAW}, {_TIMED.strip()},
n AS (SELECT *, lead(event_ts) OVER (PARTITION BY sensor_id ORDER BY event_ts) AS following FROM fact_times)
SELECT sensor_id, event_ts AS silent_from, following AS silent_until FROM n
WHERE coalesce(following, (SELECT max(event_ts) FROM fact_times)) > event_ts + INTERVAL 24 HOUR"""

LAST_KNOWN_VALUES = f"""WITH {_RAW}, {_TIMED.strip()},
w AS (SELECT * FROM wv WHERE event_ts IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_ts DESC, reading_id) = 1),
t AS (SELECT * FROM tv WHERE event_ts IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_ts DESC, event_id) = 1)
SELECT s.sensor_id, reading_id, w.event_ts, temperature, humidity, pressure, wind_speed, rainfall, event_id,
       t.event_ts AS traffic_event_ts, vehicle_count, avg_speed, traffic_density, incident_type
FROM (SELECT DISTINCT sensor_id FROM fact_times) s LEFT JOIN w USING (sensor_id) LEFT JOIN t USING (sensor_id)"""

# --- sources ---------------------------------------------------------------

TRAFFIC_WITH_STAMPS = f"WITH {_RAW} SELECT * FROM t_raw"

# --- sinks -----------------------------------------------------------------


def partition_counts(source: str, name: str) -> str:
    """Rows per (date, zone_id) of a dataset, once per written format."""
    return f"""SELECT '{name}' AS dataset, f.format, date, zone_id, count(*) AS row_count
FROM ({source}) CROSS JOIN (VALUES ('parquet'), ('json')) f(format)
GROUP BY ALL"""


_ENRICHED_FILLED = ENRICHED_AS_WRITTEN.replace(
    " SELECT * FROM enriched",
    " SELECT * REPLACE (coalesce(date, strftime(event_ts, '%Y-%m-%d')) AS date) FROM enriched",
)
WRITTEN_PARTITIONS_AS_WRITTEN = " UNION ALL ".join(
    [
        partition_counts(_ENRICHED_FILLED, "enriched"),
        partition_counts(ALERTS_AS_WRITTEN, "alerts"),
        partition_counts(DAILY_ZONE_AS_WRITTEN, "daily_agg"),
    ]
)

# Query name -> the statement that states its result.
BY_QUERY = {
    "validate_sensors": VALID_SENSORS,
    "validate_weather": VALID_WEATHER,
    "validate_traffic": VALID_TRAFFIC,
    "validate_zones": VALID_ZONES,
    "validation_summary": ROWS_KEPT_BY_VALIDATION,
    "parse_installation_date": INSTALLATION_DATES,
    "parse_event_timestamp": EVENT_TIMESTAMPS,
    "event_date": EVENT_DATES,
    "time_slot": TIME_SLOTS,
    "is_peak_hour": PEAK_HOUR_FLAGS,
    "weather_alert_flag": WEATHER_ALERT_FLAGS,
    "day_of_week": WEEKDAYS,
    "sensor_metrics": READING_METRICS,
    "join_sensor_zones": SENSOR_ZONES,
    "join_sensor_weather": SENSOR_WEATHER,
    "join_sensor_day_traffic": SENSOR_DAY_TRAFFIC,
    "enrich_sensor_data": ENRICHED_AS_WRITTEN,
    "active_count_by_zone": ACTIVE_ROWS_BY_ZONE,
    "active_sensors_distinct": ACTIVE_SENSORS_BY_ZONE,
    "compare_active_counts": ACTIVE_ROWS_VS_SENSORS,
    "enrich_events": ENRICHED_PER_EVENT,
    "daily_zone_aggregates": DAILY_ZONE_AS_WRITTEN,
    "daily_zone_aggregates_exact": DAILY_ZONE_PER_EVENT,
    "reconcile_daily_aggregates": DAILY_ZONE_RECONCILED,
    "hourly_zone_traffic": HOURLY_ZONE_TRAFFIC,
    "peak_hour_traffic_by_zone": PEAK_HOUR_TRAFFIC_BY_ZONE,
    "time_slot_weather_profile": TIME_SLOT_WEATHER_PROFILE,
    "day_of_week_traffic_profile": DAY_OF_WEEK_TRAFFIC_PROFILE,
    "top_zones_by_daily_vehicles": TOP_ZONES_BY_DAILY_VEHICLES,
    "sensor_daily_summary": SENSOR_DAILY_SUMMARY,
    "fanout_sensor_days": FANOUT_SENSOR_DAYS,
    "lost_traffic_events": LOST_TRAFFIC_EVENTS,
    "extreme_weather_sensor_days": EXTREME_WEATHER_SENSOR_DAYS,
    "orphan_facts": ORPHAN_FACTS,
    "silent_sensors": SILENT_SENSORS,
    "sensors_without_zone": SENSORS_WITHOUT_ZONE,
    "repeated_fact_ids": REPEATED_FACT_IDS,
    "unparsable_stamps": UNPARSABLE_STAMPS,
    "zone_sensor_inventory": ZONE_SENSOR_INVENTORY,
    "zone_incident_hotspots": ZONE_INCIDENT_HOTSPOTS,
    "zone_weather_extremes": ZONE_WEATHER_EXTREMES,
    "sensor_uptime_daily": SENSOR_UPTIME_DAILY,
    "clean_fact_feeds": CLEANED_FACTS,
    "rain_impact_on_traffic": RAIN_IMPACT_ON_TRAFFIC,
    "zone_density_per_km2": ZONE_DENSITY_PER_KM2,
    "incident_aftermath": INCIDENT_AFTERMATH,
    "weekly_city_report": WEEKLY_CITY_REPORT,
    "weather_sensor_calibration": WEATHER_SENSOR_CALIBRATION,
    "repair_sensor_registry": REPAIRED_REGISTRY,
    "stream_sensor_outages": SENSOR_OUTAGES,
    "stream_sensor_state": LAST_KNOWN_VALUES,
    "read_traffic_parquet": TRAFFIC_WITH_STAMPS,
}
