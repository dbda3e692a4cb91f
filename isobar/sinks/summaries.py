"""Summaries of poll runs, stored once per run, that answer questions about any span of runs.

A summary is a sketch of the distinct readings that the run returned, at most a few
kilobytes whatever the number of fetches.  Sketches of several runs merge into that of
all their readings, so the fetches are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.functions import run_id
from isobar.sources.payloads import weather_responses

# Logarithm of a sketch's number of registers; the standard error is 0.8%.
SKETCH_SIZE = 14
SUMMARIES = "run_ts timestamp, readings binary, run_id string"
HOUR_US, DAY_US = 3_600_000_000, 86_400_000_000


def store_summaries(fetches: DataFrame, root: str) -> None:
    """Store the summary of every run in ``fetches`` below ``root``; those of other runs stay as they are."""
    reading = F.when(F.col("id").isNotNull() & F.col("dt").isNotNull(), F.xxhash64("id", "dt"))
    found = weather_responses(fetches, dedup=False).select("run_ts", reading.alias("reading"))
    # Runs that returned nothing have a summary, too.
    found = found.unionByName(fetches.select("run_ts", F.lit(None).cast("long").alias("reading")))
    summaries = found.groupBy("run_ts").agg(F.hll_sketch_agg("reading", SKETCH_SIZE).alias("readings"))
    (
        summaries.withColumn("run_id", run_id("run_ts"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(root)
    )


def distinct_by_span(spark: SparkSession, root: str) -> DataFrame:
    """Distinct readings up to each run, over three spans: ``run_ts, hour_est, day_est, total_est``.

    The spans hold the runs less than an hour before the run, those less than 24 hours
    before it, and all before it, each with the run itself.  A day's runs are worked on
    together with those of the day before; for all earlier days, one merged sketch per
    day is enough.
    """
    summaries = spark.read.schema(SUMMARIES).parquet(root).select("readings", "run_ts", F.unix_micros("run_ts").alias("at"))
    day = F.floor(F.col("at") / DAY_US)
    merged = F.hll_union_agg("readings")

    days = summaries.groupBy(day.alias("day")).agg(merged.alias("readings"))
    in_order = Window.orderBy("day")
    so_far = merged.over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    days = days.withColumn("so_far", so_far).select("day", F.lag("so_far").over(in_order).alias("earlier"))

    both = summaries.select("*", day.alias("own"), F.explode(F.array(day, day + 1)).alias("day"))
    runs = Window.partitionBy("day").orderBy("at")
    same_day = F.hll_union_agg(F.when(F.col("own") == F.col("day"), F.col("readings")))
    spans = both.select(
        "day",
        "own",
        "run_ts",
        merged.over(runs.rangeBetween(1 - HOUR_US, 0)).alias("hour"),
        merged.over(runs.rangeBetween(1 - DAY_US, 0)).alias("last_day"),
        same_day.over(runs.rangeBetween(Window.unboundedPreceding, 0)).alias("today"),
    ).where("own = day")
    total = F.coalesce(F.hll_union("today", "earlier"), "today")
    return spans.join(days, "day").select(
        "run_ts",
        F.hll_sketch_estimate("hour").alias("hour_est"),
        F.hll_sketch_estimate("last_day").alias("day_est"),
        F.hll_sketch_estimate(total).alias("total_est"),
    )
