"""Reference SQL (DuckDB dialect) for payload parsing, flattening and the delta.

Used by the tests as an independent check of the DataFrame code.  The
statements read the tables ``airport_code_payloads`` and ``weather_fetches``.
"""

from __future__ import annotations

# Accepted airport-code elements: page_id, position, code, name, country_code.
AIRPORT_ELEMENTS_SQL = """
WITH pages AS (
  SELECT page_id,
         from_json(json_extract(body, '$.response'),
                   '[{"code":"VARCHAR","name":"VARCHAR","country_code":"VARCHAR"}]') AS response
  FROM airport_code_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
idx AS (SELECT page_id, response, unnest(range(len(response))) AS position FROM pages)
SELECT page_id, CAST(position AS INTEGER) AS position,
       response[position + 1].code AS code,
       response[position + 1].name AS name,
       response[position + 1].country_code AS country_code
FROM idx
"""

AIRPORT_PAYLOAD_PARSE_SQL = """
SELECT page_id,
       from_json(json_extract(body, '$.response'),
                 '[{"code":"VARCHAR","name":"VARCHAR","country_code":"VARCHAR"}]') AS response
FROM airport_code_payloads
WHERE json_valid(body) AND json_type(body) = 'OBJECT'
"""

# One row per response object of each accepted fetch, repeated fetch rows once.
RESPONSES_SQL = """
WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM weather_fetches ORDER BY fetch_id),
ok AS (
  SELECT * FROM f
  WHERE status = 200 AND json_valid(body)
    AND (json_type(body) = 'OBJECT'
         OR (json_type(body) = 'ARRAY'
             AND len(list_filter(json_extract(body, '$[*]'), lambda x: json_type(x) <> 'OBJECT')) = 0))
),
elems AS (
  SELECT fetch_id, run_ts, fetched_at, landed_at, city_id, 0 AS element, CAST(body AS JSON) AS r
  FROM ok WHERE json_type(body) = 'OBJECT'
  UNION ALL
  SELECT fetch_id, run_ts, fetched_at, landed_at, city_id, element, json_extract(body, '$[' || element || ']') AS r
  FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS element FROM ok WHERE json_type(body) = 'ARRAY')
)
SELECT fetch_id, CAST(element AS INTEGER) AS element, run_ts, fetched_at, landed_at, city_id,
  CASE WHEN TRY_CAST(json_extract_string(r, '$.id') AS DOUBLE)
            = floor(TRY_CAST(json_extract_string(r, '$.id') AS DOUBLE))
       THEN TRY_CAST(TRY_CAST(json_extract_string(r, '$.id') AS DOUBLE) AS BIGINT) END AS id,
  json_extract_string(r, '$.name') AS name,
  TRY_CAST(json_extract_string(r, '$.dt') AS BIGINT) AS dt,
  TRY_CAST(json_extract_string(r, '$.coord.lat') AS DOUBLE) AS lat,
  TRY_CAST(json_extract_string(r, '$.coord.lon') AS DOUBLE) AS lon,
  from_json(json_extract(r, '$.weather'), '[{"main":"VARCHAR","description":"VARCHAR"}]') AS weather,
  TRY_CAST(json_extract_string(r, '$.main.temp') AS DOUBLE) AS temp,
  TRY_CAST(json_extract_string(r, '$.main.temp_min') AS DOUBLE) AS temp_min,
  TRY_CAST(json_extract_string(r, '$.main.temp_max') AS DOUBLE) AS temp_max,
  TRY_CAST(json_extract_string(r, '$.main.pressure') AS DOUBLE) AS pressure,
  TRY_CAST(json_extract_string(r, '$.main.humidity') AS BIGINT) AS humidity,
  TRY_CAST(json_extract_string(r, '$.wind.speed') AS DOUBLE) AS wind_speed,
  TRY_CAST(json_extract_string(r, '$.wind.deg') AS DOUBLE) AS wind_deg
FROM elems
"""

WEATHER_PAYLOAD_PARSE_SQL = f"""
SELECT fetch_id, element, run_ts, id, name, dt, lat, lon, weather, temp, temp_min, temp_max,
       pressure, humidity, wind_speed, wind_deg
FROM ({RESPONSES_SQL})
"""

# One row per weather condition of each response.
CONDITIONS_SQL = f"""
SELECT *, CAST(position AS INTEGER) AS pos FROM (
  SELECT *, unnest(range(len(weather))) AS position FROM ({RESPONSES_SQL}) WHERE len(weather) > 0
)
"""

CONDITIONS_EXPLODE_SQL = f"""
SELECT fetch_id, element, pos AS position, weather[position + 1].main AS main,
       weather[position + 1].description AS description
FROM ({CONDITIONS_SQL})
"""


def _celsius(c: str) -> str:
    return f"CAST(round_even(CAST({c} AS DECIMAL(30,12)) - 273.15, 2) AS DOUBLE)"


def _coordinates(lat: str, lon: str) -> str:
    return f"concat_ws(',', CAST({lat} AS VARCHAR), CAST({lon} AS VARCHAR))"


_FLAT_COLUMNS = f"""
  id AS City_Id,
  {_coordinates('lat', 'lon')} AS Coordinates,
  name AS City,
  weather[position + 1].main AS Conditions,
  weather[position + 1].description AS Conditions_Description,
  {_celsius('temp')} AS Temperature,
  {_celsius('temp_min')} AS Min_Temperature,
  {_celsius('temp_max')} AS Max_Temperature,
  pressure AS Pressure,
  humidity AS Humidity,
  wind_speed AS Wind_Speed,
  CAST(round_even(CAST(wind_deg AS DECIMAL(30,12)), 2) AS DOUBLE) AS Wind_Degrees,
  dt AS Source_Date_Time
"""

WEATHER_FLATTEN_SQL = f"""
SELECT fetch_id, element, pos AS position, {_FLAT_COLUMNS}
FROM ({CONDITIONS_SQL})
"""

AUDIT_STAMP_SQL = f"""
SELECT fetch_id, element, pos AS position, {_FLAT_COLUMNS},
  run_ts AS Create_Timestamp,
  TIMESTAMPTZ '1900-01-01 00:00:00+00' AS Update_Timestamp,
  0 AS Record_Delete_Flag
FROM ({CONDITIONS_SQL})
"""

_AU_CODES = f"SELECT code, name FROM ({AIRPORT_ELEMENTS_SQL}) WHERE country_code = 'AU'"

STATION_ENRICH_SQL = f"""
SELECT w.fetch_id, w.element, w.position, w.City_Id, w.City, a.code AS Station
FROM ({WEATHER_FLATTEN_SQL}) w JOIN ({_AU_CODES}) a ON w.City = a.name
"""

DELTA_BUILD_SQL = f"""
SELECT a.code AS Station, w.Coordinates, w.Create_Timestamp, w.City, w.Conditions,
  w.Conditions_Description, w.Temperature, w.Min_Temperature, w.Max_Temperature, w.Pressure,
  w.Humidity, w.Wind_Speed, w.Wind_Degrees, w.Source_Date_Time, w.City_Id, w.Update_Timestamp,
  w.Record_Delete_Flag
FROM ({AUDIT_STAMP_SQL}) w JOIN ({_AU_CODES}) a ON w.City = a.name
"""

KELVIN_TO_CELSIUS_SQL = f"""
SELECT fetch_id, element, {_celsius('temp')} AS temp_c, {_celsius('temp_min')} AS temp_min_c,
       {_celsius('temp_max')} AS temp_max_c
FROM ({RESPONSES_SQL})
"""

WIND_DEGREES_ROUND_SQL = f"""
SELECT fetch_id, element, wind_deg,
       CAST(round_even(CAST(wind_deg AS DECIMAL(30,12)), 2) AS DOUBLE) AS wind_degrees
FROM ({RESPONSES_SQL})
"""

FETCH_DEDUP_SQL = "SELECT DISTINCT * FROM weather_fetches"

FETCH_REJECTS_SQL = f"""
WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM weather_fetches ORDER BY fetch_id),
usable AS (SELECT DISTINCT fetch_id FROM ({RESPONSES_SQL}) WHERE len(weather) > 0),
parsed AS (SELECT DISTINCT fetch_id FROM ({RESPONSES_SQL})),
valid AS (
  SELECT fetch_id FROM f
  WHERE status = 200 AND json_valid(body)
    AND (json_type(body) = 'OBJECT'
         OR (json_type(body) = 'ARRAY'
             AND len(list_filter(json_extract(body, '$[*]'), lambda x: json_type(x) <> 'OBJECT')) = 0))
)
SELECT fetch_id, run_ts, city_id,
  CASE WHEN status IS NULL THEN 'timeout'
       WHEN status <> 200 THEN 'http_error'
       WHEN fetch_id NOT IN (SELECT fetch_id FROM valid) THEN 'bad_json'
       ELSE 'no_conditions' END AS reason
FROM f WHERE fetch_id NOT IN (SELECT fetch_id FROM usable)
"""

READING_AGE_BY_RUN_SQL = f"""
SELECT run_ts, count(*) AS responses,
  min(CAST(floor(epoch(run_ts)) AS BIGINT) - dt) AS min_age_s,
  max(CAST(floor(epoch(run_ts)) AS BIGINT) - dt) AS max_age_s,
  avg(CAST(floor(epoch(run_ts)) AS BIGINT) - dt) AS avg_age_s
FROM ({RESPONSES_SQL}) WHERE dt IS NOT NULL GROUP BY run_ts
"""

RUN_ID_FORMAT_SQL = """
SELECT DISTINCT run_ts, strftime(timezone('UTC', run_ts), '%Y%m%dT%H%M%SZ') AS run_id FROM weather_fetches
"""

STATION_COVERAGE_PER_RUN_SQL = f"""
WITH req AS (SELECT run_ts, count(DISTINCT city_id) AS requested FROM weather_fetches GROUP BY run_ts),
ans AS (SELECT run_ts, count(DISTINCT city_id) AS answered FROM ({RESPONSES_SQL})
        WHERE len(weather) > 0 GROUP BY run_ts),
del AS (SELECT Create_Timestamp AS run_ts, count(*) AS delta_rows FROM ({DELTA_BUILD_SQL}) GROUP BY 1)
SELECT req.run_ts, req.requested, coalesce(ans.answered, 0) AS answered,
       coalesce(del.delta_rows, 0) AS delta_rows
FROM req LEFT JOIN ans USING (run_ts) LEFT JOIN del USING (run_ts)
"""

WEATHER_REJECTS_PER_RUN_SQL = f"""
SELECT run_ts, reason AS reject, count(*) AS rejects FROM ({FETCH_REJECTS_SQL})
WHERE reason <> 'no_conditions' GROUP BY run_ts, reason
"""

STALE_READING_SHARE_SQL = f"""
WITH runs AS (
  SELECT run_ts, lag(run_ts) OVER (ORDER BY run_ts NULLS FIRST) AS previous
  FROM (SELECT DISTINCT run_ts FROM weather_fetches)
),
n AS (
  SELECT runs.run_ts, previous, count(dt) AS responses,
    count(*) FILTER (WHERE dt < epoch_us(previous) / 1e6) AS stale
  FROM runs LEFT JOIN ({WEATHER_PAYLOAD_PARSE_SQL}) r ON r.run_ts IS NOT DISTINCT FROM runs.run_ts
  GROUP BY runs.run_ts, previous
)
SELECT run_ts, responses, CASE WHEN previous IS NOT NULL THEN stale END AS stale,
  CASE WHEN previous IS NOT NULL AND responses > 0 THEN stale / responses END AS stale_share
FROM n
"""

REQUEST_FAILURE_STREAKS_SQL = f"""
WITH f AS (SELECT DISTINCT fetch_id, city_id, run_ts FROM weather_fetches),
failed AS (SELECT fetch_id, reason FROM ({FETCH_REJECTS_SQL}) WHERE reason <> 'no_conditions'),
runs AS (
  SELECT city_id, run_ts, count(*) = count(reason) AS all_failed, list(DISTINCT reason) AS reasons,
    row_number() OVER (PARTITION BY city_id ORDER BY run_ts) AS n
  FROM f LEFT JOIN failed USING (fetch_id) GROUP BY city_id, run_ts
),
stretches AS (
  SELECT city_id, reason, run_ts, n - row_number() OVER (PARTITION BY city_id, reason ORDER BY n) AS stretch
  FROM (SELECT city_id, run_ts, n, unnest(reasons) AS reason FROM runs WHERE all_failed) WHERE reason IS NOT NULL
)
SELECT city_id, reason, count(*) AS failed_runs, min(run_ts) AS failed_from, max(run_ts) AS failed_to
FROM stretches GROUP BY city_id, reason, stretch
QUALIFY row_number() OVER (PARTITION BY city_id, reason ORDER BY count(*) DESC, min(run_ts)) = 1
"""

# Exact counts of the readings up to each run, over an hour, a day and all time.
DISTINCT_READINGS_SQL = f"""
WITH runs AS (SELECT DISTINCT run_ts FROM weather_fetches),
r AS (SELECT DISTINCT run_ts, id, dt FROM ({WEATHER_PAYLOAD_PARSE_SQL}) WHERE id IS NOT NULL AND dt IS NOT NULL)
SELECT runs.run_ts,
  count(DISTINCT (id, dt)) FILTER (WHERE r.run_ts > runs.run_ts - INTERVAL 1 HOUR) AS hour_n,
  count(DISTINCT (id, dt)) FILTER (WHERE r.run_ts > runs.run_ts - INTERVAL 24 HOUR) AS day_n,
  count(DISTINCT (id, dt)) FILTER (WHERE id IS NOT NULL) AS total_n
FROM runs LEFT JOIN r ON r.run_ts <= runs.run_ts GROUP BY runs.run_ts
"""
