"""Every job runs on the smallest tables and returns the columns it documents."""

from __future__ import annotations

from collections import Counter

import pytest

from isobar import jobs
from isobar.functions import run_id
from isobar.schemas import OBSERVATION_COLUMNS, RUN_LOG_SCHEMA
from isobar.sources.payloads_sql import WEATHER_REJECTS_PER_RUN_SQL
from tests.oracle import bag_diff

OBS = list(OBSERVATION_COLUMNS)

# Jobs without reference SQL in the SQL test, with the columns they return.
EXPECTED = {
    "distinct_readings_approx": ["run_ts", "readings_est"],
    "temperature_quantiles_approx": ["Station", "n", "p50", "p90"],
    "hot_city_heavy_hitters": ["city_id", "fetches_est"],
    "landing_delay_quantiles": ["run_ts", "n", "p50_s", "p99_s"],
    "history_replay_all": OBS,
    "weather_poll_run": OBS,
    "poll_runs_sequential": OBS,
    "run_log_append": RUN_LOG_SCHEMA.fieldNames(),
    "observations_csv_write": OBS,
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_job_columns(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    assert df.columns == EXPECTED[name]
    assert df.count() >= 0


def test_run_log_append_chains_counts(spark, sf_small):
    log = jobs.run_log_append(spark, sf_small).orderBy("run_id").collect()
    assert len(log) == jobs.table(spark, sf_small, "weather_fetches").select("run_ts").distinct().count()
    assert log[0]["rows_before"] == jobs.table(spark, sf_small, "observation_history").count()
    assert all(a["rows_after"] == b["rows_before"] for a, b in zip(log, log[1:]))
    assert all(r["status"] == "FIN" and r["ended"] >= r["started"] for r in log)
    assert all(r["rows_after"] - r["rows_before"] <= r["delta_rows"] for r in log)


def test_csv_export_text_formats(spark, sf_small):
    rows = jobs.observations_csv_write(spark, sf_small).collect()
    assert len(rows) == jobs.table(spark, sf_small, "observation_history").count()
    for r in rows[:200]:
        if r["Temperature"] is not None:
            assert r["Temperature"] == "0.0" or r["Temperature"][0] in "+-"
        assert r["Create_Timestamp"].endswith("Z") and "T" in r["Create_Timestamp"]


def test_archived_deltas_equal_the_built_delta(spark, sf_small):
    rows = jobs.delta_archive(spark, sf_small).collect()
    built = jobs.delta_build(spark, sf_small).withColumn("run_id", run_id("Create_Timestamp")).collect()
    assert built and Counter(rows) == Counter(built)


def test_rejects_are_counted_while_parsing(spark, sf_small, tmp_path):
    path = str(tmp_path / "rejects")
    assert jobs.weather_payload_parse(spark, sf_small, path).count() > 0
    diff = bag_diff(spark.read.parquet(path), sf_small, WEATHER_REJECTS_PER_RUN_SQL)
    assert not diff, diff
