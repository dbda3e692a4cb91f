"""Reference SQL (DuckDB dialect) for the history views and checks, used by the tests."""

from __future__ import annotations

from isobar.operators.merge_sql import COLUMNS, TYPED_DELTA_SQL

_KEY_OK = "City_Id IS NOT NULL AND Source_Date_Time IS NOT NULL"
_TRACKED = (
    "Station, Coordinates, City, Conditions, Conditions_Description, Temperature, Min_Temperature, "
    "Max_Temperature, Pressure, Humidity, Wind_Speed, Wind_Degrees"
)

HISTORY_CURRENT_VIEW_SQL = f"SELECT {COLUMNS} FROM observation_history WHERE Record_Delete_Flag = 0"

HISTORY_AS_OF_SQL = f"""
SELECT {COLUMNS} FROM observation_history
WHERE Create_Timestamp <= TIMESTAMPTZ '2024-02-27 12:00:00+00'
  AND (Record_Delete_Flag = 0 OR Update_Timestamp > TIMESTAMPTZ '2024-02-27 12:00:00+00')
"""

CORRECTION_CHAIN_SQL = f"""
SELECT City_Id, Source_Date_Time, Create_Timestamp,
  CAST(dense_rank() OVER (PARTITION BY City_Id, Source_Date_Time ORDER BY Create_Timestamp) AS INTEGER) AS version,
  rows, live_rows,
  Create_Timestamp = max(Create_Timestamp) OVER (PARTITION BY City_Id, Source_Date_Time) AS is_latest
FROM (
  SELECT City_Id, Source_Date_Time, Create_Timestamp, count(*) AS rows,
         count(*) FILTER (WHERE Record_Delete_Flag = 0) AS live_rows
  FROM observation_history WHERE {_KEY_OK}
  GROUP BY ALL
)
"""

HISTORY_KEY_CONFLICTS_SQL = f"""
SELECT City_Id, Source_Date_Time, count(*) AS live_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {_TRACKED} FROM observation_history x
          WHERE x.Record_Delete_Flag = 0 AND x.City_Id = h.City_Id
            AND x.Source_Date_Time = h.Source_Date_Time)) AS distinct_values
FROM observation_history h
WHERE Record_Delete_Flag = 0 AND {_KEY_OK}
GROUP BY City_Id, Source_Date_Time
HAVING count(*) > 1
"""

HISTORY_DEDUP_SQL = f"SELECT DISTINCT {COLUMNS} FROM observation_history"

LATEST_READING_PER_STATION_SQL = f"""
SELECT {COLUMNS} FROM observation_history h
WHERE Record_Delete_Flag = 0 AND {_KEY_OK}
  AND Source_Date_Time = (SELECT max(Source_Date_Time) FROM observation_history x
                          WHERE x.Record_Delete_Flag = 0 AND x.City_Id = h.City_Id
                            AND x.Source_Date_Time IS NOT NULL)
"""

DAILY_STATION_SUMMARY_SQL = """
SELECT Station, CAST(to_timestamp(Source_Date_Time) AT TIME ZONE 'UTC' AS DATE) AS day,
  count(DISTINCT (coalesce(CAST(City_Id AS VARCHAR), '<null>'), Source_Date_Time)) AS readings,
  min(Temperature) AS min_temp, max(Temperature) AS max_temp
FROM observation_history
WHERE Record_Delete_Flag = 0 AND Station IS NOT NULL AND Source_Date_Time IS NOT NULL
GROUP BY ALL
"""

CONDITION_FREQUENCY_SQL = f"""
SELECT Conditions, count(DISTINCT (City_Id, Source_Date_Time)) AS readings, count(*) AS rows
FROM observation_history WHERE Record_Delete_Flag = 0 AND {_KEY_OK}
GROUP BY Conditions
"""

UPDATE_SENTINEL_SQL = f"""
WITH s AS (SELECT TIMESTAMPTZ '1900-01-01 00:00:00+00' AS t)
SELECT {COLUMNS}, 'live_updated' AS problem FROM observation_history, s
  WHERE Record_Delete_Flag = 0 AND Update_Timestamp IS DISTINCT FROM s.t
UNION ALL
SELECT {COLUMNS}, 'expired_unstamped' FROM observation_history, s
  WHERE Record_Delete_Flag = 1 AND Update_Timestamp IS NOT DISTINCT FROM s.t
UNION ALL
SELECT {COLUMNS}, 'expired_before_create' FROM observation_history
  WHERE Record_Delete_Flag = 1 AND Update_Timestamp < Create_Timestamp
UNION ALL
SELECT {COLUMNS}, 'bad_flag' FROM observation_history
  WHERE Record_Delete_Flag IS NULL OR Record_Delete_Flag NOT IN (0, 1)
"""

TIMESTAMP_ISO_SQL = """
SELECT Create_Timestamp, Update_Timestamp,
  strftime(timezone('UTC', Create_Timestamp), '%Y-%m-%dT%H:%M:%SZ') AS create_text,
  strftime(timezone('UTC', Update_Timestamp), '%Y-%m-%dT%H:%M:%SZ') AS update_text
FROM observation_history
"""


def _signed(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} = 0 THEN '0.0' "
        f"WHEN {c} > 0 THEN '+' || CAST({c} AS VARCHAR) ELSE CAST({c} AS VARCHAR) END"
    )


TEMPERATURE_SIGNED_SQL = f"""
SELECT Temperature, Min_Temperature, Max_Temperature,
  {_signed('Temperature')} AS t_text, {_signed('Min_Temperature')} AS t_min_text,
  {_signed('Max_Temperature')} AS t_max_text
FROM observation_history
"""

DELTA_FILE_STATUS_SQL = f"""
WITH d AS ({TYPED_DELTA_SQL}),
hl AS (SELECT * FROM observation_history WHERE Record_Delete_Flag = 0 AND {_KEY_OK}),
c AS (
  SELECT d.delta_name,
    CASE WHEN d.City_Id IS NULL OR d.Source_Date_Time IS NULL THEN 'null_key'
         WHEN EXISTS (SELECT 1 FROM hl WHERE hl.City_Id = d.City_Id AND hl.Source_Date_Time = d.Source_Date_Time
                      AND (hl.Station, hl.Coordinates, hl.City, hl.Conditions, hl.Conditions_Description,
                           hl.Temperature, hl.Min_Temperature, hl.Max_Temperature, hl.Pressure, hl.Humidity,
                           hl.Wind_Speed, hl.Wind_Degrees) IS NOT DISTINCT FROM
                          (d.Station, d.Coordinates, d.City, d.Conditions, d.Conditions_Description,
                           d.Temperature, d.Min_Temperature, d.Max_Temperature, d.Pressure, d.Humidity,
                           d.Wind_Speed, d.Wind_Degrees)) THEN 'merged'
         WHEN EXISTS (SELECT 1 FROM hl WHERE hl.City_Id = d.City_Id AND hl.Source_Date_Time = d.Source_Date_Time)
              THEN 'corrections'
         ELSE 'new_keys' END AS status
  FROM d
)
SELECT delta_name, count(*) AS lines,
  count(*) FILTER (WHERE status = 'merged') AS merged,
  count(*) FILTER (WHERE status = 'corrections') AS corrections,
  count(*) FILTER (WHERE status = 'new_keys') AS new_keys,
  count(*) FILTER (WHERE status = 'null_key') AS null_key
FROM c GROUP BY delta_name
"""

_NUMERIC = [
    ("Create_Timestamp", "time"),
    ("Temperature", "signed"),
    ("Min_Temperature", "signed"),
    ("Max_Temperature", "signed"),
    ("Pressure", "DOUBLE"),
    ("Humidity", "BIGINT"),
    ("Wind_Speed", "DOUBLE"),
    ("Wind_Degrees", "DOUBLE"),
    ("Source_Date_Time", "BIGINT"),
    ("City_Id", "BIGINT"),
    ("Update_Timestamp", "time"),
    ("Record_Delete_Flag", "INTEGER"),
]


def _fails(c: str, kind: str) -> str:
    text = f"CASE WHEN {c} = '' OR {c} = 'null' THEN NULL ELSE {c} END"
    if kind == "time":
        parsed = f"try_strptime({text}, '%Y-%m-%dT%H:%M:%SZ')"
    elif kind == "signed":
        parsed = f"TRY_CAST(regexp_replace(regexp_replace({text}, '^\\+', ''), '^--', '-') AS DOUBLE)"
    else:
        parsed = f"TRY_CAST({text} AS {kind})"
    return f"SELECT delta_name, line_no, 'bad_number' AS reason, '{c}' AS \"column\" FROM delta_files " \
           f"WHERE ({text}) IS NOT NULL AND ({parsed}) IS NULL"


DELTA_VALIDATION_SQL = (
    f"""
WITH d AS ({TYPED_DELTA_SQL})
SELECT delta_name, line_no, 'null_key' AS reason, 'City_Id' AS "column" FROM d WHERE City_Id IS NULL
UNION ALL
SELECT delta_name, line_no, 'null_key', 'Source_Date_Time' FROM d WHERE Source_Date_Time IS NULL
"""
    + "".join(f"UNION ALL\n{_fails(c, k)}\n" for c, k in _NUMERIC if k != "time")
)

DELTA_PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT delta_name, line_no, \"column\" FROM ({_fails(c, k)})" for c, k in _NUMERIC
)
