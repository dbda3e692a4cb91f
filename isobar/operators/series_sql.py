"""Reference SQL (DuckDB) of the hourly series and of the stations' silences, written the plain way."""

HOURLY_CITY_SERIES_SQL = """
WITH readings AS (
  SELECT City_Id, Source_Date_Time AS t, arg_max(Temperature, (Create_Timestamp, Temperature)) AS Temperature
  FROM observation_history
  WHERE Record_Delete_Flag = 0 AND City_Id IS NOT NULL AND Source_Date_Time IS NOT NULL AND Temperature IS NOT NULL
  GROUP BY ALL
),
hours AS (SELECT unnest(range(1708646400, 1709251201, 3600)) AS h),
grid AS (SELECT City_Id, h FROM (SELECT DISTINCT City_Id FROM readings) CROSS JOIN hours)
SELECT grid.City_Id, to_timestamp(h) AS hour, Temperature, h - t AS age_s
FROM grid ASOF JOIN readings ON grid.City_Id = readings.City_Id AND grid.h >= readings.t
"""

# {requests} is the SQL of the request table, {flat} that of the flattened weather rows.
STATION_SILENCE_SQL = """
WITH requests AS ({requests}), flat AS ({flat}),
runs AS (SELECT run_ts, row_number() OVER (ORDER BY run_ts) AS n FROM (SELECT DISTINCT run_ts FROM weather_fetches)),
heard AS (SELECT DISTINCT CAST(city_id AS VARCHAR) AS id, run_ts FROM weather_fetches WHERE fetch_id IN (SELECT fetch_id FROM flat)),
silent AS (
  SELECT id, run_ts, n, n - row_number() OVER (PARTITION BY id ORDER BY n) AS stretch
  FROM requests CROSS JOIN runs ANTI JOIN heard USING (id, run_ts)
),
stretches AS (SELECT id, count(*) AS silent_runs, min(run_ts) AS silent_from, max(run_ts) AS silent_to FROM silent GROUP BY id, stretch),
longest AS (SELECT * FROM stretches QUALIFY row_number() OVER (PARTITION BY id ORDER BY silent_runs DESC, silent_from) = 1)
SELECT id, coalesce(silent_runs, 0) AS silent_runs, silent_from, silent_to FROM requests LEFT JOIN longest USING (id)
"""
