"""Small observation rows built by the tests themselves (invented readings)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from isobar.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA

UTC = dt.timezone.utc
NEVER = dt.datetime(1900, 1, 1, tzinfo=UTC)
T_OLD = dt.datetime(2024, 2, 1, tzinfo=UTC)
T_EARLIER_EXPIRY = dt.datetime(2024, 2, 5, tzinfo=UTC)
T_RUN = dt.datetime(2024, 3, 2, tzinfo=UTC)

# Tracked values of invented readings: A, B and C differ in temperature; An and
# Bn lack a wind bearing.
VALUES = {
    "A": {"Temperature": 10.0, "Wind_Degrees": 90.0},
    "B": {"Temperature": 11.0, "Wind_Degrees": 90.0},
    "C": {"Temperature": 12.0, "Wind_Degrees": 90.0},
    "An": {"Temperature": 10.0, "Wind_Degrees": None},
    "Bn": {"Temperature": 11.0, "Wind_Degrees": None},
}


def row(label: str, city=100, when=1_700_000_000, created=T_OLD, flag=0, updated=NEVER) -> dict:
    base = {
        "Station": "XYZ",
        "Coordinates": "-33.87,151.21",
        "Create_Timestamp": created,
        "City": "Testville",
        "Conditions": "Clear",
        "Conditions_Description": "clear sky",
        "Temperature": None,
        "Min_Temperature": 5.5,
        "Max_Temperature": 14.25,
        "Pressure": 1013.0,
        "Humidity": 40,
        "Wind_Speed": 3.5,
        "Wind_Degrees": None,
        "Source_Date_Time": when,
        "City_Id": city,
        "Update_Timestamp": updated,
        "Record_Delete_Flag": flag,
    }
    base.update(VALUES[label])
    return base


def frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in OBSERVATION_COLUMNS) for r in rows], OBSERVATION_SCHEMA)


def label_of(r) -> str:
    for name, v in VALUES.items():
        if r["Temperature"] == v["Temperature"] and r["Wind_Degrees"] == v["Wind_Degrees"]:
            return name
    return "?"
