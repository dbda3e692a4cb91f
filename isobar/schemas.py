"""Column roles and declared schemas shared by every reader and operator.

An observation row has 17 columns with three roles:

* key (2): ``City_Id`` and ``Source_Date_Time`` name one reading of one city;
* tracked (12): the reported values; a change in any of them is a correction;
* audit (3): creation time, expiry time and the soft-delete flag.

Every reader declares its schema; nothing is inferred, so types never drift
from batch to batch.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY_COLUMNS: tuple[str, ...] = ("City_Id", "Source_Date_Time")

TRACKED_COLUMNS: tuple[str, ...] = (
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
)

AUDIT_COLUMNS: tuple[str, ...] = ("Create_Timestamp", "Update_Timestamp", "Record_Delete_Flag")

# The public column order of the delta and of the history (files and tables).
OBSERVATION_COLUMNS: tuple[str, ...] = (
    "Station",
    "Coordinates",
    "Create_Timestamp",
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
    "Source_Date_Time",
    "City_Id",
    "Update_Timestamp",
    "Record_Delete_Flag",
)

_TYPES = {
    "Station": T.StringType(),
    "Coordinates": T.StringType(),
    "Create_Timestamp": T.TimestampType(),
    "City": T.StringType(),
    "Conditions": T.StringType(),
    "Conditions_Description": T.StringType(),
    "Temperature": T.DoubleType(),
    "Min_Temperature": T.DoubleType(),
    "Max_Temperature": T.DoubleType(),
    "Pressure": T.DoubleType(),
    "Humidity": T.LongType(),
    "Wind_Speed": T.DoubleType(),
    "Wind_Degrees": T.DoubleType(),
    "Source_Date_Time": T.LongType(),
    "City_Id": T.LongType(),
    "Update_Timestamp": T.TimestampType(),
    "Record_Delete_Flag": T.IntegerType(),
}

OBSERVATION_SCHEMA = T.StructType([T.StructField(c, _TYPES[c], True) for c in OBSERVATION_COLUMNS])


def observation_type(column: str) -> T.DataType:
    """Spark type of one of the 17 observation columns."""
    return _TYPES[column]


# Columns written as signed text in exported files.
TEMPERATURE_COLUMNS: tuple[str, ...] = ("Temperature", "Min_Temperature", "Max_Temperature")

# The 13 columns lifted out of one weather response (before station and audit).
FLAT_WEATHER_COLUMNS: tuple[str, ...] = (
    "City_Id",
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
    "Source_Date_Time",
)

# World city catalogue as exported: one JSON object per city.
CITY_CATALOGUE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.DoubleType()),
        T.StructField("name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField(
            "coord",
            T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]),
        ),
    ]
)

AIRPORT_ELEMENT_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("country_code", T.StringType()),
    ]
)

# Only ``response`` is read from an airport-code page; ``request`` and ``terms`` are pruned.
AIRPORT_PAGE_SCHEMA = T.StructType([T.StructField("response", T.ArrayType(AIRPORT_ELEMENT_SCHEMA))])

CONDITION_SCHEMA = T.StructType(
    [T.StructField("main", T.StringType()), T.StructField("description", T.StringType())]
)

# The fields of a current-weather response that the collector uses.  ``base``,
# ``clouds``, ``sys``, ``cod``, ``alerts`` and the rest are pruned at parse time.
# ``id`` is read as a double so that ``123`` and ``123.0`` both parse.
WEATHER_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField(
            "coord",
            T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]),
        ),
        T.StructField("weather", T.ArrayType(CONDITION_SCHEMA)),
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField("temp", T.DoubleType()),
                    T.StructField("temp_min", T.DoubleType()),
                    T.StructField("temp_max", T.DoubleType()),
                    T.StructField("pressure", T.DoubleType()),
                    T.StructField("humidity", T.LongType()),
                ]
            ),
        ),
        T.StructField(
            "wind",
            T.StructType([T.StructField("speed", T.DoubleType()), T.StructField("deg", T.DoubleType())]),
        ),
        T.StructField("dt", T.LongType()),
        T.StructField("id", T.DoubleType()),
        T.StructField("name", T.StringType()),
    ]
)

# A fetch body is one response object or an array of them; an array schema
# accepts both forms.
WEATHER_BODY_SCHEMA = T.ArrayType(WEATHER_RESPONSE_SCHEMA)

FETCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("run_ts", T.TimestampType()),
        T.StructField("city_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("started", T.TimestampType()),
        T.StructField("ended", T.TimestampType()),
        T.StructField("delta_rows", T.LongType()),
        T.StructField("rows_before", T.LongType()),
        T.StructField("rows_after", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)
