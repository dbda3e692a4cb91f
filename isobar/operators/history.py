"""Views and repairs of the versioned history.

All are single-pass aggregations or filters over the history table.  Where a
grouping key could be hot (one busy city), the aggregation is partial
(map-side) before the shuffle, and windows only run over pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions import never_updated, utc_date
from isobar.operators.merge import as_timestamp
from isobar.schemas import KEY_COLUMNS, OBSERVATION_COLUMNS, TRACKED_COLUMNS

FLAG = "Record_Delete_Flag"


def _key_present():
    return F.col("City_Id").isNotNull() & F.col("Source_Date_Time").isNotNull()


def current_view(history: DataFrame) -> DataFrame:
    """Live rows only (flag 0), all 17 columns, repeats kept."""
    return history.where(F.col(FLAG) == 0).select(*OBSERVATION_COLUMNS)


def as_of(history: DataFrame, at) -> DataFrame:
    """Rows live at time ``at``: created by then and not yet expired at that time."""
    t = as_timestamp(at)
    created = F.col("Create_Timestamp") <= t
    still_live = (F.col(FLAG) == 0) | (F.col("Update_Timestamp") > t)
    return history.where(created & still_live).select(*OBSERVATION_COLUMNS)


def correction_chain(history: DataFrame) -> DataFrame:
    """Versions of each reading in creation order.

    One row per (key, Create_Timestamp) with ``version`` (dense rank of the
    creation time within the key), ``rows``, ``live_rows`` and ``is_latest``.
    Rows are first aggregated per version, so the window holds one row per
    version of a key rather than every row.
    """
    versions = (
        history.where(_key_present())
        .groupBy("City_Id", "Source_Date_Time", "Create_Timestamp")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col(FLAG) == 0, 1)).alias("live_rows"),
        )
    )
    by_key = Window.partitionBy("City_Id", "Source_Date_Time")
    ordered = by_key.orderBy("Create_Timestamp")
    return versions.select(
        "City_Id",
        "Source_Date_Time",
        "Create_Timestamp",
        F.dense_rank().over(ordered).cast("int").alias("version"),
        "rows",
        "live_rows",
        (F.col("Create_Timestamp") == F.max("Create_Timestamp").over(by_key)).alias("is_latest"),
    )


def key_conflicts(history: DataFrame) -> DataFrame:
    """Readings with more than one live row: live_rows and distinct tracked tuples among them."""
    live = history.where((F.col(FLAG) == 0) & _key_present())
    per_tuple = live.groupBy(*KEY_COLUMNS, F.struct(*TRACKED_COLUMNS).alias("_t")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        per_tuple.groupBy(*KEY_COLUMNS)
        .agg(F.sum("_n").alias("live_rows"), F.count(F.lit(1)).alias("distinct_values"))
        .where(F.col("live_rows") > 1)
        .select("City_Id", "Source_Date_Time", "live_rows", "distinct_values")
    )


def deduplicate(history: DataFrame) -> DataFrame:
    """One row per distinct 17-column tuple (NULL equal to NULL)."""
    return history.select(*OBSERVATION_COLUMNS).distinct()


def latest_per_city(history: DataFrame) -> DataFrame:
    """Live rows at each city's greatest reading time; all rows of that reading appear.

    The greatest time per city is a partial aggregate joined back on (city,
    time), so a busy city never has to sit in one window partition.
    """
    live = history.where((F.col(FLAG) == 0) & _key_present()).select(*OBSERVATION_COLUMNS)
    newest = live.groupBy("City_Id").agg(F.max("Source_Date_Time").alias("Source_Date_Time"))
    return live.join(newest, ["City_Id", "Source_Date_Time"], "left_semi").select(*OBSERVATION_COLUMNS)


def daily_station_summary(history: DataFrame) -> DataFrame:
    """Per station and UTC day of the reading: readings taken and temperature range (live rows)."""
    live = history.where(
        (F.col(FLAG) == 0) & F.col("Station").isNotNull() & F.col("Source_Date_Time").isNotNull()
    ).withColumn("day", utc_date("Source_Date_Time"))
    # Distinct readings are counted after a partial distinct on (station, day, key).
    per_reading = live.groupBy("Station", "day", "City_Id", "Source_Date_Time").agg(
        F.min("Temperature").alias("_lo"), F.max("Temperature").alias("_hi")
    )
    return per_reading.groupBy("Station", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("_lo").alias("min_temp"),
        F.max("_hi").alias("max_temp"),
    )


def condition_frequency(history: DataFrame) -> DataFrame:
    """Per condition: distinct readings with a live row of it, and live rows of it."""
    live = history.where((F.col(FLAG) == 0) & _key_present())
    per_reading = live.groupBy("Conditions", *KEY_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return per_reading.groupBy("Conditions").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("_n").cast("long").alias("rows")
    )


def sentinel_violations(history: DataFrame) -> DataFrame:
    """Rows that break the audit convention, one row per broken rule, with ``problem``.

    Live rows carry the never-updated time; expired rows carry a real expiry time
    that is not before their creation; the flag is 0 or 1.
    """
    sentinel = never_updated()
    flag = F.col(FLAG)
    updated = F.col("Update_Timestamp")
    rules = [
        ("live_updated", (flag == 0) & ~updated.eqNullSafe(sentinel)),
        ("expired_unstamped", (flag == 1) & updated.eqNullSafe(sentinel)),
        ("expired_before_create", (flag == 1) & (updated < F.col("Create_Timestamp"))),
        ("bad_flag", ~flag.isin(0, 1) | flag.isNull()),
    ]
    problems = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return history.select(*OBSERVATION_COLUMNS, F.explode(problems).alias("problem")).where(
        F.col("problem").isNotNull()
    )


def temperature_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile temperature per station (live rows).

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries, so a busy station costs no more memory than a quiet one; the
    rank error is at most n / ``accuracy``.
    """
    live = history.where(
        (F.col(FLAG) == 0) & F.col("Station").isNotNull() & F.col("Temperature").isNotNull()
    )
    q = F.percentile_approx("Temperature", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return live.groupBy("Station").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "Station", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )
