"""Reports over the fetch log and the run log.

Approximate aggregates (HyperLogLog++ distinct counts, quantile summaries) keep
bounded state per group and merge partial states across tasks, so their cost
does not depend on how many rows a busy group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions import run_id
from isobar.operators.joins import join_small
from isobar.operators.observations import build_delta
from isobar.operators.quality import dedup_fetches, usable_fetch_ids
from isobar.sources.payloads import store_parsed, weather_responses


def distinct_readings(fetches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per poll run, an estimate of the distinct readings (id, dt) returned.

    HyperLogLog++ with relative standard deviation ``rsd``; small counts are
    exact in practice because the sketch falls back to linear counting.
    """
    r = weather_responses(fetches).where(F.col("id").isNotNull() & F.col("dt").isNotNull())
    return r.groupBy("run_ts").agg(
        F.approx_count_distinct(F.struct("id", "dt"), rsd).cast("long").alias("readings_est")
    )


def heavy_hitters(fetches: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Cities taking at least ``min_share`` of all distinct fetches, with their counts.

    Counts per city are partial aggregates, so a city holding a large share of
    the log is combined map-side before the shuffle; the total comes from the
    same per-city table through a scalar subquery, not a join.
    """
    per_city = dedup_fetches(fetches).groupBy("city_id").agg(F.count(F.lit(1)).alias("fetches_est"))
    total = per_city.agg(F.sum("fetches_est")).scalar()
    return per_city.where(F.col("fetches_est") >= total * F.lit(min_share)).select("city_id", "fetches_est")


def landing_delay_quantiles(fetches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per poll run: fetches and approximate median and 99th percentile landing delay (s)."""
    delay = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")).cast("double") / 1_000_000
    rows = dedup_fetches(fetches).select("run_ts", F.floor(delay).cast("long").alias("delay_s"))
    q = F.percentile_approx("delay_s", F.array(F.lit(0.5), F.lit(0.99)), accuracy)
    return rows.groupBy("run_ts").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "run_ts", "n", F.col("_q")[0].cast("long").alias("p50_s"), F.col("_q")[1].cast("long").alias("p99_s")
    )


def run_ids(fetches: DataFrame) -> DataFrame:
    """Each distinct poll run time with its compact run id."""
    return fetches.select("run_ts").distinct().select("run_ts", run_id("run_ts").alias("run_id"))


def reading_age(fetches: DataFrame) -> DataFrame:
    """Per poll run: responses and the min, max and mean age (run time minus reading time, s)."""
    r = weather_responses(fetches).where(F.col("dt").isNotNull())
    age = F.unix_seconds("run_ts") - F.col("dt")
    return r.groupBy("run_ts").agg(
        F.count(F.lit(1)).alias("responses"),
        F.min(age).alias("min_age_s"),
        F.max(age).alias("max_age_s"),
        F.avg(age).alias("avg_age_s"),
    )


def station_coverage(fetches: DataFrame, airport_pages: DataFrame, country: str = "AU") -> DataFrame:
    """Per poll run: cities requested, cities answered usably, and delta rows built.

    Bodies are parsed once; the parsed log, without them, is kept as a scratch table.
    """
    fetches = store_parsed(fetches)
    requested = fetches.groupBy("run_ts").agg(F.countDistinct("city_id").alias("requested"))
    answered = usable_fetch_ids(fetches).groupBy("run_ts").agg(F.countDistinct("city_id").alias("answered"))
    delta = (
        build_delta(fetches, airport_pages, country)
        .groupBy(F.col("Create_Timestamp").alias("run_ts"))
        .agg(F.count(F.lit(1)).alias("delta_rows"))
    )
    return (
        requested.join(answered, "run_ts", "left")
        .join(delta, "run_ts", "left")
        .select(
            "run_ts",
            "requested",
            F.coalesce("answered", F.lit(0)).cast("long").alias("answered"),
            F.coalesce("delta_rows", F.lit(0)).cast("long").alias("delta_rows"),
        )
    )


def stale_readings(fetches: DataFrame) -> DataFrame:
    """Per poll run: responses, and how many (and what share) read before the previous run.

    Every run has a row.  The window over all runs holds one row per run, so it grows
    with time, not with the number of fetches.
    """
    runs = fetches.select("run_ts").distinct()
    earlier = runs.select(F.col("run_ts").alias("_run"), F.lag("run_ts").over(Window.orderBy("run_ts")).alias("_previous"))
    # A row without a reading keeps runs that got no response.
    readings = weather_responses(fetches).select("run_ts", "dt").unionByName(runs.select("run_ts", F.lit(None).cast("long").alias("dt")))
    before = F.col("dt") < F.unix_micros("_previous") / 1_000_000
    counts = join_small(readings, earlier, F.col("run_ts").eqNullSafe(F.col("_run"))).groupBy("run_ts", "_previous").agg(
        F.count("dt").alias("responses"), F.count(F.when(before, 1)).alias("_stale")
    )
    stale = F.when(F.col("_previous").isNotNull(), F.col("_stale"))
    share = F.when(F.col("responses") > 0, stale / F.col("responses"))
    return counts.select("run_ts", "responses", stale.alias("stale"), share.alias("stale_share"))


def run_log_gaps(runs: DataFrame) -> DataFrame:
    """Every distinct run with ``gap``: rows its history gained since the run before it, or lost if negative.

    Anything but 0 points to a merge that was lost or not logged.  Runs whose delta
    names are equal after the run id belong to one history; its first run has no gap.
    """
    order = ["started", "ended", "delta_name", "delta_rows", "rows_before", "rows_after", "status"]
    one_history = Window.partitionBy(F.expr("substring(delta_name, 17)")).orderBy(*order)
    return runs.distinct().withColumn("gap", F.col("rows_before") - F.lag("rows_after").over(one_history))


def run_log_summary(runs: DataFrame) -> DataFrame:
    """Per status: runs, rows moved, history growth, longest run (s) and zero-length runs."""
    duration = F.unix_seconds("ended") - F.unix_seconds("started")
    return runs.groupBy("status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("delta_rows").cast("long").alias("delta_rows"),
        F.sum(F.col("rows_after") - F.col("rows_before")).cast("long").alias("growth"),
        F.max(duration).cast("long").alias("max_duration_s"),
        F.count(F.when(F.col("ended") == F.col("started"), 1)).alias("zero_duration"),
    )
