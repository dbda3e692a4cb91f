"""Temperature forecasts from each city's daily curve.

A city's temperature is its mean plus a daily curve of two waves.  Each curve is a least
squares fit, drawn towards the curve that all cities have in common: a city with few readings
follows the others, one with many its own.  Fitting needs only sums over a city's
readings, which Spark adds up; readings never meet in one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.operators.joins import join_small
from isobar.operators.merge import as_timestamp
from isobar.operators.series import live_readings
from isobar.storage import work_root

DAY = 86_400
WAVES = 2
TERMS = 1 + 2 * WAVES
# The common curve counts as much as this many readings of the city itself.
COMMON_WEIGHT = 30.0


def _terms() -> list[Column]:
    """1, and the waves' sines and cosines at the time of day."""
    angle = F.pmod(F.col("Source_Date_Time"), F.lit(DAY)) * (2 * math.pi / DAY)
    return [F.lit(1.0)] + [wave(angle * n) for n in range(1, WAVES + 1) for wave in (F.sin, F.cos)]


def _sums(readings: DataFrame) -> DataFrame:
    """Per city, the sums of all products of two terms (``xx``) and of terms and temperature (``xy``)."""
    terms = _terms()
    xx = F.array(*[F.sum(a * b) for a in terms for b in terms])
    return readings.groupBy("City_Id").agg(xx.alias("xx"), F.array(*[F.sum(a * F.col("Temperature")) for a in terms]).alias("xy"))


def _common_curve(sums: DataFrame) -> np.ndarray:
    """The curve that fits all cities best once each has its own mean."""
    n = F.col("xx")[0]
    around_mean = [F.sum(F.col("xx")[i * TERMS + j] - F.col("xx")[i] * F.col("xx")[j] / n) for i in range(1, TERMS) for j in range(1, TERMS)]
    with_heat = [F.sum(F.col("xy")[i] - F.col("xx")[i] * F.col("xy")[0] / n) for i in range(1, TERMS)]
    totals = np.array(sums.agg(*around_mean, *with_heat).first(), dtype=float)
    totals = np.nan_to_num(totals)
    xx, xy = totals[: (TERMS - 1) ** 2].reshape(TERMS - 1, TERMS - 1), totals[(TERMS - 1) ** 2 :]
    return np.append(0.0, np.linalg.lstsq(xx, xy, rcond=1e-9)[0])


def daily_curves(readings: DataFrame) -> DataFrame:
    """Each city's ``curve``: its factors for the terms of :func:`_terms`."""
    work_root(readings.sparkSession)
    sums = _sums(readings).checkpoint()
    common = _common_curve(sums)
    pull = np.diag([0.0] + [COMMON_WEIGHT] * (TERMS - 1))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cities in batches:
            if len(cities):
                xx, xy = np.stack(cities["xx"]).reshape(-1, TERMS, TERMS), np.stack(cities["xy"])
                own = np.linalg.solve(xx + pull, (xy - xx @ common)[:, :, None])[:, :, 0]
                yield pd.DataFrame({"City_Id": cities["City_Id"], "curve": list(own + common)})

    return sums.mapInPandas(fit, "City_Id long, curve array<double>")


def forecast_temperatures(history: DataFrame, start, end) -> DataFrame:
    """Forecast every reading from ``start`` until before ``end`` from the readings before ``start``.

    Returns ``City_Id, Source_Date_Time, Temperature`` as recorded and ``forecast``, both in
    Celsius.  A forecast depends on nothing later than ``start`` but the reading's own
    city and time.  Cities without an earlier reading have no row.
    """
    start_s, end_s = (F.unix_seconds(as_timestamp(t)) for t in (start, end))
    readings, when = live_readings(history), F.col("Source_Date_Time")
    curves = daily_curves(readings.where(when < start_s))
    asked = join_small(readings.where((when >= start_s) & (when < end_s)), curves, "City_Id")
    terms = _terms()
    forecast = sum((F.col("curve")[i] * terms[i] for i in range(1, TERMS)), F.col("curve")[0])
    return asked.select("City_Id", "Source_Date_Time", "Temperature", forecast.alias("forecast"))
