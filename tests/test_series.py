"""Series, silences, neighbours and forecasts against SQL, brute force and held-out readings."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from isobar import jobs
from isobar.operators import nearby, series_sql, stations_sql
from isobar.operators.forecast import forecast_temperatures
from isobar.operators.series import live_readings
from isobar.sinks.summaries import distinct_by_span, store_summaries
from isobar.sources import payloads_sql
from tests.builders import frame, row
from tests.oracle import bag_diff, duck, duck_rows, spark_rows

SILENCE_SQL = series_sql.STATION_SILENCE_SQL.format(requests=stations_sql.REQUEST_URLS_SQL, flat=payloads_sql.WEATHER_FLATTEN_SQL)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_series_and_silences_match_sql(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    for job, sql in ((jobs.hourly_city_series, series_sql.HOURLY_CITY_SERIES_SQL), (jobs.station_silence, SILENCE_SQL)):
        diff = bag_diff(job(spark, root), root, sql)
        assert not diff, diff


def kilometres(a, b) -> np.ndarray:
    """Great-circle distances of all pairs by the haversine formula."""
    (lat1, lon1), (lat2, lon2) = (np.radians(np.array(p, float)).T for p in (a, b))
    h = np.sin((lat1[:, None] - lat2) / 2) ** 2 + np.cos(lat1)[:, None] * np.cos(lat2) * np.sin((lon1[:, None] - lon2) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(h.clip(0, 1)))


@pytest.mark.parametrize(("spread", "per_cube"), [("globe", 8), ("globe", 0.05), ("far", 0.01)])
def test_nearest_equals_brute_force(spark, monkeypatch, spread, per_cube):
    monkeypatch.setattr(nearby, "SOURCES_PER_CUBE", per_cube)
    rng = np.random.default_rng(2)
    special = [(90, 0), (89.99, 120), (-90, 10), (-89.9, -60), (0, 180), (0.1, -179.99), (10, 179.98), (0, 0)]
    points = special + list(zip(rng.uniform(-90, 90, 60), rng.uniform(-180, 180, 60)))
    # Sources all over the globe, or all in one small region far from most points; some share a place.
    sources = list(zip(rng.uniform(-90, 90, 300), rng.uniform(-180, 180, 300))) if spread == "globe" else list(zip(rng.uniform(50, 51, 300), rng.uniform(5, 6, 300)))
    sources += sources[:20] + (special if spread == "globe" else [])
    exact = kilometres(points, sources)
    tables = [
        spark.createDataFrame([(i, float(lat), float(lon)) for i, (lat, lon) in enumerate(places)], f"{name} long, lat double, lon double")
        for name, places in (("point", points), ("source", sources))
    ]
    for k in (1, 6):
        found = nearby.nearest(*tables, k=k, slack_km=0.001).collect()
        limits = np.sort(exact, axis=1)[:, k - 1] + 0.001
        assert {(r.point, r.source) for r in found} == set(zip(*map(np.ndarray.tolist, np.nonzero(exact <= limits[:, None]))))
        assert all(abs(r.distance_km - exact[r.point, r.source]) < 1e-3 for r in found)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_town_weather(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    towns = jobs.table(spark, root, "city_catalogue").where("country = 'AU' and coord.lat is not null and coord.lon is not null")
    towns = {(None if r.id is None else str(int(r.id)), r.name, r.lat, r.lon) for r in towns.select("id", "name", "coord.*").collect()}
    readings = {}
    for r in jobs.latest_reading_per_station(spark, root).collect():
        try:
            lat, lon = map(float, (r.Coordinates or "").split(","))
        except ValueError:
            continue
        readings[r.City_Id, r.Source_Date_Time, r.Temperature, lat, lon] = (lat, lon)
    rows = jobs.town_weather(spark, root).collect()
    assert len(rows) == len(towns) and {(r.id, r.name, r.lat, r.lon) for r in rows} == towns
    exact = kilometres([(r.lat, r.lon) for r in rows], list(readings.values()))
    for r, distances in zip(rows, exact):
        assert abs(r.distance_km - distances.min()) < 1e-3
        near = {key[:3] for key, d in zip(readings, distances) if d <= distances.min() + 0.001}
        assert (r.City_Id, r.Source_Date_Time, r.Temperature) in near


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_sensor_neighbour_check(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    series = {(r.City_Id, r.hour): r.Temperature for r in jobs.hourly_city_series(spark, root).where("age_s < 3600").collect()}
    texts: dict = {}
    for r in jobs.latest_reading_per_station(spark, root).where("Coordinates rlike '^[-0-9.]+,[-0-9.]+$'").collect():
        texts[r.City_Id] = min(r.Coordinates, texts.get(r.City_Id, r.Coordinates))
    cities = sorted(c for c in texts if any(key[0] == c for key in series))
    places = [tuple(map(float, texts[c].split(","))) for c in cities]
    differences: dict = {}
    for city, distances in zip(cities, kilometres(places, places)):
        others = [(d, c) for d, c in zip(distances, cities) if c != city]
        limit = sorted(others)[min(4, len(others) - 1)][0] + 0.001
        near = [c for d, c in others if d <= limit]
        for (c, hour), temperature in series.items():
            around = [series[n, hour] for n in near if (n, hour) in series]
            if c == city and around:
                differences.setdefault(city, []).append(temperature - np.median(around))
    rows = {r.City_Id: r for r in jobs.sensor_neighbour_check(spark, root).collect()}
    assert rows.keys() == differences.keys()
    for city, found in differences.items():
        assert rows[city].hours == len(found)
        assert rows[city].bias == pytest.approx(np.mean(found), abs=1e-9) and rows[city].worst == pytest.approx(np.abs(found).max())


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_distinct_readings_by_span(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    exact = {r[0]: r[1:] for r in duck_rows(duck(root), payloads_sql.DISTINCT_READINGS_SQL)[1]}
    rows = spark_rows(jobs.distinct_readings_by_span(spark, root))
    assert len(rows) == len(exact)
    for run, *estimates in rows:
        for n, estimate in zip(exact[run], estimates):
            assert abs(estimate - n) <= (1 if n < 20 else 0.05 * n)


def test_a_new_run_adds_its_summary(spark, sf_small, tmp_path):
    fetches, root = jobs.table(spark, sf_small, "weather_fetches"), str(tmp_path / "runs")
    last = fetches.agg(F.max("run_ts")).first()[0]
    store_summaries(fetches.where(F.col("run_ts") < last), root)
    before = {d: os.listdir(os.path.join(root, d)) for d in os.listdir(root) if d.startswith("run_id=")}
    store_summaries(fetches.where(F.col("run_ts") == last), root)
    after = {d: os.listdir(os.path.join(root, d)) for d in os.listdir(root) if d.startswith("run_id=")}
    assert len(after) == len(before) + 1 and all(after[d] == files for d, files in before.items())
    assert {tuple(r) for r in distinct_by_span(spark, root).collect()} == {tuple(r) for r in jobs.distinct_readings_by_span(spark, sf_small).collect()}


def test_towns_without_any_reading(spark, sf_small):
    none = jobs.table(spark, sf_small, "observation_history").limit(0)
    rows = nearby.town_weather(jobs.table(spark, sf_small, "city_catalogue"), none).collect()
    assert rows and all(r.distance_km is None and r.City_Id is None for r in rows)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_city_mean(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    readings = {(r.City_Id, r.Source_Date_Time): r.Temperature for r in live_readings(jobs.table(spark, root, "observation_history")).collect()}
    start = 1_709_164_800
    past: dict = {}
    for (city, when), temperature in readings.items():
        if when < start:
            past.setdefault(city, []).append(temperature)
    wanted = {key for key in readings if start <= key[1] < start + 86_400 and key[0] in past}
    rows = jobs.temperature_forecast(spark, root).collect()
    assert len(rows) == len(wanted) and {(r.City_Id, r.Source_Date_Time) for r in rows} == wanted
    assert all(readings[r.City_Id, r.Source_Date_Time] == r.Temperature for r in rows)
    error = np.mean([abs(r.forecast - r.Temperature) for r in rows])
    by_mean = np.mean([abs(np.mean(past[r.City_Id]) - r.Temperature) for r in rows])
    assert error <= 0.75 * by_mean


def test_forecast_of_new_and_quiet_cities(spark):
    start = 1_709_164_800
    rows = [row("A") | {"City_Id": city, "Source_Date_Time": start - 3600 * h, "Temperature": 10 + city + 5 * math.sin(h * math.pi / 12)}
            for city in (1, 2) for h in range(1, 100)]
    # City 3 has one reading, from which the common curve goes on; city 4 has none before the day.
    rows += [row("A") | {"City_Id": 3, "Source_Date_Time": start - 18 * 3600, "Temperature": 20.0}]
    rows += [row("A") | {"City_Id": city, "Source_Date_Time": start + 18 * 3600, "Temperature": 99.0} for city in (1, 3, 4)]
    found = {r.City_Id: r.forecast for r in forecast_temperatures(frame(spark, rows), "2024-02-29T00:00:00Z", "2024-03-01T00:00:00Z").collect()}
    assert found.keys() == {1, 3}
    assert found[1] == pytest.approx(11 + 5, abs=0.01) and found[3] == pytest.approx(20 + 10, abs=0.01)
    nothing = frame(spark, rows).where(F.lit(False))
    assert forecast_temperatures(nothing, "2024-02-29T00:00:00Z", "2024-03-01T00:00:00Z").count() == 0
