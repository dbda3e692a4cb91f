"""Reference SQL (DuckDB dialect) for the merge, used by the tests as an independent check.

The statements read the tables ``observation_history`` and ``delta_files`` as
views.  They are written in a different shape from the DataFrame code: the
``current`` merge with EXISTS sub-queries, the pairwise merge as five separate
branches over explicit pairs.
"""

from __future__ import annotations

_KEY_OK = "City_Id IS NOT NULL AND Source_Date_Time IS NOT NULL"

_TRACKED = [
    "Station",
    "Coordinates",
    "City",
    "Conditions",
    "Conditions_Description",
    "Temperature",
    "Min_Temperature",
    "Max_Temperature",
    "Pressure",
    "Humidity",
    "Wind_Speed",
    "Wind_Degrees",
]

COLUMNS = (
    "Station, Coordinates, Create_Timestamp, City, Conditions, Conditions_Description, Temperature, "
    "Min_Temperature, Max_Temperature, Pressure, Humidity, Wind_Speed, Wind_Degrees, Source_Date_Time, "
    "City_Id, Update_Timestamp, Record_Delete_Flag"
)


def _same(a: str, b: str, columns=_TRACKED, op: str = "IS NOT DISTINCT FROM") -> str:
    return " AND ".join(f"{a}.{c} {op} {b}.{c}" for c in columns)


def _text(c: str) -> str:
    return f"CASE WHEN {c} = '' OR {c} = 'null' THEN NULL ELSE {c} END"


def _signed(c: str) -> str:
    return f"TRY_CAST(regexp_replace(regexp_replace({_text(c)}, '^\\+', ''), '^--', '-') AS DOUBLE)"


def _time(c: str) -> str:
    return f"timezone('UTC', try_strptime({_text(c)}, '%Y-%m-%dT%H:%M:%SZ'))"


# Typed delta lines: delta_name, line_no and the 17 history columns.
TYPED_DELTA_SQL = f"""
SELECT delta_name, line_no,
  {_text('Station')} AS Station,
  {_text('Coordinates')} AS Coordinates,
  {_time('Create_Timestamp')} AS Create_Timestamp,
  {_text('City')} AS City,
  {_text('Conditions')} AS Conditions,
  {_text('Conditions_Description')} AS Conditions_Description,
  {_signed('Temperature')} AS Temperature,
  {_signed('Min_Temperature')} AS Min_Temperature,
  {_signed('Max_Temperature')} AS Max_Temperature,
  TRY_CAST({_text('Pressure')} AS DOUBLE) AS Pressure,
  TRY_CAST({_text('Humidity')} AS BIGINT) AS Humidity,
  TRY_CAST({_text('Wind_Speed')} AS DOUBLE) AS Wind_Speed,
  TRY_CAST({_text('Wind_Degrees')} AS DOUBLE) AS Wind_Degrees,
  TRY_CAST({_text('Source_Date_Time')} AS BIGINT) AS Source_Date_Time,
  TRY_CAST({_text('City_Id')} AS BIGINT) AS City_Id,
  {_time('Update_Timestamp')} AS Update_Timestamp,
  TRY_CAST({_text('Record_Delete_Flag')} AS INTEGER) AS Record_Delete_Flag
FROM delta_files
"""

_RUN_TS = "TIMESTAMPTZ '2024-03-02 00:00:00+00'"

_DISTINCT_ON = ", ".join(["City_Id", "Source_Date_Time", *_TRACKED])

# The current-mode merge with each row labelled by its action.
MERGE_ACTIONS_SQL = f"""
WITH d AS ({TYPED_DELTA_SQL}),
h AS (SELECT {COLUMNS} FROM observation_history),
hl AS (SELECT * FROM h WHERE Record_Delete_Flag = 0 AND {_KEY_OK}),
dc AS (
  SELECT DISTINCT ON ({_DISTINCT_ON}) {COLUMNS} FROM d WHERE {_KEY_OK}
  ORDER BY {_DISTINCT_ON}, Create_Timestamp NULLS LAST, Update_Timestamp NULLS LAST,
    Record_Delete_Flag NULLS LAST
)
SELECT {COLUMNS}, 'retained' AS action FROM h
  WHERE NOT (Record_Delete_Flag = 0 AND {_KEY_OK})
UNION ALL
SELECT {COLUMNS}, 'retained' FROM hl
  WHERE NOT EXISTS (SELECT 1 FROM dc WHERE dc.City_Id = hl.City_Id AND dc.Source_Date_Time = hl.Source_Date_Time)
UNION ALL
SELECT {COLUMNS}, 'unchanged' FROM hl
  WHERE EXISTS (SELECT 1 FROM dc WHERE dc.City_Id = hl.City_Id AND dc.Source_Date_Time = hl.Source_Date_Time
                AND {_same('dc', 'hl')})
UNION ALL
SELECT Station, Coordinates, Create_Timestamp, City, Conditions, Conditions_Description, Temperature,
  Min_Temperature, Max_Temperature, Pressure, Humidity, Wind_Speed, Wind_Degrees, Source_Date_Time,
  City_Id, {_RUN_TS}, 1, 'expired' FROM hl
  WHERE EXISTS (SELECT 1 FROM dc WHERE dc.City_Id = hl.City_Id AND dc.Source_Date_Time = hl.Source_Date_Time)
    AND NOT EXISTS (SELECT 1 FROM dc WHERE dc.City_Id = hl.City_Id AND dc.Source_Date_Time = hl.Source_Date_Time
                    AND {_same('dc', 'hl')})
UNION ALL
SELECT {COLUMNS}, 'inserted' FROM d WHERE NOT ({_KEY_OK})
UNION ALL
SELECT {COLUMNS}, CASE WHEN EXISTS (SELECT 1 FROM hl WHERE hl.City_Id = dc.City_Id
                                    AND hl.Source_Date_Time = dc.Source_Date_Time)
                       THEN 'new_version' ELSE 'inserted' END FROM dc
  WHERE NOT EXISTS (SELECT 1 FROM hl WHERE hl.City_Id = dc.City_Id AND hl.Source_Date_Time = dc.Source_Date_Time
                    AND {_same('dc', 'hl')})
"""

# The merged history (current mode).
HISTORY_MERGE_SQL = f"SELECT {COLUMNS} FROM ({MERGE_ACTIONS_SQL})"


def change_feed_sql(action: str) -> str:
    """Reference SQL for the rows of one merge action."""
    return f"SELECT {COLUMNS} FROM ({MERGE_ACTIONS_SQL}) WHERE action = '{action}'"


MERGE_STATS_SQL = f"""
SELECT a.action, count(m.action)::BIGINT AS row_count
FROM (VALUES ('retained'), ('inserted'), ('unchanged'), ('expired'), ('new_version')) a(action)
LEFT JOIN ({MERGE_ACTIONS_SQL}) m ON m.action = a.action
GROUP BY a.action
"""

RUN_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM delta_files)::BIGINT AS delta_rows,
       (SELECT count(*) FROM observation_history)::BIGINT AS rows_before,
       (SELECT count(*) FROM ({HISTORY_MERGE_SQL}))::BIGINT AS rows_after
"""

# Pairwise merge: unpaired rows once, then per pair the rows its comparison emits.
_PAIR_EQUAL = " AND ".join(f"h.{c} = d.{c}" for c in _TRACKED)
_PAIR_DIFF = " OR ".join(f"h.{c} <> d.{c}" for c in _TRACKED)
_H_COLS = ", ".join(f"h.{c}" for c in COLUMNS.split(", "))
_D_COLS = ", ".join(f"d.{c}" for c in COLUMNS.split(", "))
_H_EXPIRED = _H_COLS.replace("h.Update_Timestamp", _RUN_TS).replace("h.Record_Delete_Flag", "1")

HISTORY_MERGE_PAIRWISE_SQL = f"""
WITH d AS ({TYPED_DELTA_SQL}),
h AS (SELECT {COLUMNS} FROM observation_history)
SELECT {_H_COLS} FROM h
  WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.City_Id = h.City_Id AND d.Source_Date_Time = h.Source_Date_Time)
UNION ALL
SELECT {_D_COLS} FROM d
  WHERE NOT EXISTS (SELECT 1 FROM h WHERE d.City_Id = h.City_Id AND d.Source_Date_Time = h.Source_Date_Time)
UNION ALL
SELECT {_H_COLS} FROM h JOIN d ON d.City_Id = h.City_Id AND d.Source_Date_Time = h.Source_Date_Time
  WHERE {_PAIR_EQUAL}
UNION ALL
SELECT {_H_EXPIRED} FROM h JOIN d ON d.City_Id = h.City_Id AND d.Source_Date_Time = h.Source_Date_Time
  WHERE {_PAIR_DIFF}
UNION ALL
SELECT {_D_COLS} FROM h JOIN d ON d.City_Id = h.City_Id AND d.Source_Date_Time = h.Source_Date_Time
  WHERE {_PAIR_DIFF}
"""

_PAIR_COLS = """d.delta_name, d.line_no, d.City_Id, d.Source_Date_Time,
  h.Create_Timestamp AS h_Create_Timestamp, h.Record_Delete_Flag AS h_Record_Delete_Flag,
  h.Station AS h_Station, h.Conditions AS h_Conditions"""

TRACKED_EQUAL_SQL = f"""
WITH d AS ({TYPED_DELTA_SQL})
SELECT {_PAIR_COLS},
  ({_same('h', 'd')}) AS equal_null_safe,
  ({_PAIR_EQUAL}) AS equal_strict
FROM observation_history h JOIN d ON d.City_Id = h.City_Id AND d.Source_Date_Time = h.Source_Date_Time
"""

TRACKED_CHANGED_SQL = f"""
WITH d AS ({TYPED_DELTA_SQL})
SELECT {_PAIR_COLS},
  NOT ({_same('h', 'd')}) AS changed_null_safe,
  ({_PAIR_DIFF}) AS changed_strict
FROM observation_history h JOIN d ON d.City_Id = h.City_Id AND d.Source_Date_Time = h.Source_Date_Time
"""

MERGE_CHANGE_FEED_SQL = MERGE_ACTIONS_SQL

HISTORY_BOOTSTRAP_SQL = f"""
WITH d AS ({TYPED_DELTA_SQL})
SELECT {COLUMNS} FROM d WHERE NOT ({_KEY_OK})
UNION ALL
SELECT * FROM (
  SELECT DISTINCT ON ({_DISTINCT_ON}) {COLUMNS} FROM d WHERE {_KEY_OK}
  ORDER BY {_DISTINCT_ON}, Create_Timestamp NULLS LAST, Update_Timestamp NULLS LAST,
    Record_Delete_Flag NULLS LAST
)
"""
