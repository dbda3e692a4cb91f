"""Readings over time: one temperature per city and time, hourly series, and gaps between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.operators.joins import join_small
from isobar.operators.merge import as_timestamp
from isobar.sources.payloads import weather_responses
from isobar.storage import work_root

HOUR = 3_600


def _live_temperatures(history: DataFrame) -> DataFrame:
    return history.where("Record_Delete_Flag = 0 and City_Id is not null and Source_Date_Time is not null and Temperature is not null")


def live_readings(history: DataFrame) -> DataFrame:
    """One row per live reading: ``City_Id, Source_Date_Time, Temperature``.

    Of several rows of a reading, the one created last counts, then the warmest.
    """
    newest = F.max(F.struct("Create_Timestamp", "Temperature"))
    return _live_temperatures(history).groupBy("City_Id", "Source_Date_Time").agg(newest.alias("_r")).select(
        "City_Id", "Source_Date_Time", "_r.Temperature"
    )


def hourly_series(history: DataFrame, first, last) -> DataFrame:
    """Each city's temperature at every full hour from ``first`` to ``last``, both included.

    An hour has the city's last reading at or before it, however old: ``City_Id, hour,
    Temperature`` and ``age_s``, the seconds since that reading.  Hours before a city's
    first reading have no row.

    Of the readings between two hours only the last is ever seen, so partial aggregation
    leaves at most one row per city and hour.  Each of these fills the hours up to the
    next one; readings and hours are never joined.
    """
    first_hour, last_hour = (F.unix_seconds(as_timestamp(t)) for t in (first, last))
    seen_from = F.greatest(F.ceil(F.col("Source_Date_Time") / HOUR) * HOUR, first_hour)
    readings = _live_temperatures(history).where(F.col("Source_Date_Time") <= last_hour)
    last_reading = F.max(F.struct("Source_Date_Time", "Create_Timestamp", "Temperature"))
    kept = readings.groupBy("City_Id", seen_from.alias("_from")).agg(last_reading.alias("_r"))
    following = F.lead("_from").over(Window.partitionBy("City_Id").orderBy("_from"))
    kept = kept.withColumn("_until", F.coalesce(following - HOUR, last_hour))
    hours = F.sequence("_from", "_until", F.lit(HOUR).cast("long"))
    return kept.select("City_Id", "_r", F.explode(hours).alias("_hour")).select(
        "City_Id",
        F.timestamp_seconds("_hour").alias("hour"),
        "_r.Temperature",
        (F.col("_hour") - F.col("_r.Source_Date_Time")).alias("age_s"),
    )


def longest_silence(requests: DataFrame, fetches: DataFrame) -> DataFrame:
    """Each station's longest stretch of consecutive poll runs without a usable reading.

    ``requests`` lists the stations (``id``) and ``fetches`` is the fetch log, whose run
    times are the poll runs.  A reading is usable if its response has a weather condition.
    Returns ``id, silent_runs, silent_from, silent_to``, the first of equally long
    stretches; a station that was never silent has 0 and NULL times.

    Runs are numbered, and a station's silence is what lies between the numbers of its
    successful runs, so that no table of all stations and runs is built.
    """
    runs = fetches.select("run_ts").distinct().withColumn("_n", F.row_number().over(Window.orderBy("run_ts")))
    work_root(fetches.sparkSession)
    runs = runs.checkpoint()
    after_last = runs.count() + 1
    usable = weather_responses(fetches, dedup=False).where(F.size("weather") > 0)
    heard = usable.select(F.col("city_id").cast("string").alias("id"), "run_ts").distinct()
    heard = join_small(heard.join(requests.select("id"), "id", "left_semi"), runs, "run_ts").select("id", "_n")
    # Run 0, in which every station was heard, begins the first silence.
    heard = heard.unionByName(requests.select("id", F.lit(0).alias("_n")))
    until = F.lead("_n", 1, after_last).over(Window.partitionBy("id").orderBy("_n"))
    gaps = heard.select("id", F.struct((until - F.col("_n") - 1).alias("runs"), (-F.col("_n")).alias("after")).alias("_gap"))
    longest = gaps.groupBy("id").agg(F.max("_gap").alias("_gap")).select(
        "id",
        F.col("_gap.runs").cast("long").alias("silent_runs"),
        F.when(F.col("_gap.runs") > 0, 1 - F.col("_gap.after")).alias("_first"),
        F.when(F.col("_gap.runs") > 0, F.col("_gap.runs") - F.col("_gap.after")).alias("_last"),
    )
    for number, time in (("_first", "silent_from"), ("_last", "silent_to")):
        longest = join_small(longest, runs.select(F.col("_n").alias(number), F.col("run_ts").alias(time)), number, "left")
    return longest.select("id", "silent_runs", "silent_from", "silent_to")
