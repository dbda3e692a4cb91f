"""Approximate reports against exact brute-force counts on the same tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from isobar import jobs
from isobar.sources.payloads import weather_responses


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_readings_within_tolerance(spark, root):
    got = {r["run_ts"]: r["readings_est"] for r in jobs.distinct_readings_approx(spark, root).collect()}
    exact = (
        weather_responses(jobs.table(spark, root, "weather_fetches"))
        .where(F.col("id").isNotNull() & F.col("dt").isNotNull())
        .groupBy("run_ts")
        .agg(F.countDistinct("id", "dt").alias("n"))
        .collect()
    )
    assert set(got) == {r["run_ts"] for r in exact}
    for r in exact:
        n, est = r["n"], got[r["run_ts"]]
        assert abs(est - n) <= (1 if n < 20 else 0.05 * n)


def _rank_ok(values, q, got, n):
    tol = max(1, 0.01 * n)
    below = sum(v < got for v in values)
    upto = sum(v <= got for v in values)
    # Some rank r with got at that rank lies within tol of q * n.
    return got in values and below - tol <= q * n <= upto + tol


def test_temperature_quantiles_ranks(spark, root):
    live = (
        jobs.table(spark, root, "observation_history")
        .where((F.col("Record_Delete_Flag") == 0) & F.col("Station").isNotNull() & F.col("Temperature").isNotNull())
        .groupBy("Station")
        .agg(F.collect_list("Temperature").alias("t"))
        .collect()
    )
    temps = {r["Station"]: sorted(r["t"]) for r in live}
    for r in jobs.temperature_quantiles_approx(spark, root).collect():
        values = temps[r["Station"]]
        assert r["n"] == len(values)
        assert _rank_ok(values, 0.5, r["p50"], len(values))
        assert _rank_ok(values, 0.9, r["p90"], len(values))


def test_landing_delay_ranks(spark, root):
    fetches = jobs.table(spark, root, "weather_fetches").dropDuplicates(["fetch_id"])
    delay = F.floor((F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / 1_000_000).cast("long")
    rows = fetches.groupBy("run_ts").agg(F.collect_list(delay).alias("d")).collect()
    delays = {r["run_ts"]: sorted(r["d"]) for r in rows}
    for r in jobs.landing_delay_quantiles(spark, root).collect():
        values = delays[r["run_ts"]]
        assert r["n"] == len(values)
        assert _rank_ok(values, 0.5, r["p50_s"], len(values))
        assert _rank_ok(values, 0.99, r["p99_s"], len(values))


def test_heavy_hitters_bounds(spark, root):
    counts = jobs.table(spark, root, "weather_fetches").dropDuplicates(["fetch_id"]).groupBy("city_id").count().collect()
    exact = {r["city_id"]: r["count"] for r in counts}
    total = sum(exact.values())
    got = {r["city_id"]: r["fetches_est"] for r in jobs.hot_city_heavy_hitters(spark, root).collect()}
    for city, n in exact.items():
        if n >= 0.01 * total:
            assert city in got
        if n < 0.005 * total:
            assert city not in got
    for city, est in got.items():
        assert abs(est - exact[city]) <= 0.001 * total
