"""Text, ids and records that must survive export, repeated polls and damaged input."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from isobar.functions import decimal_text, parse_run_id
from isobar.sinks.csv_export import write_observations_csv
from isobar.sources.fetch import fetch_payloads
from isobar.sources.observation_text import read_observations_csv
from isobar.sources.payloads import complete_json
from tests.builders import frame, row

UTC = dt.timezone.utc


@pytest.mark.parametrize("value", [0.00012345678901234567, 1e-19, -2.5e-7, 1e7, 1.5e22, -123456789.125, 0.0, 1006.92])
def test_decimal_text_reads_back(spark, value):
    text = spark.range(1).select(decimal_text(F.lit(value))).first()[0]
    assert float(text) == value and "E" not in text and "." in text


def test_padded_and_multi_line_text_survives_csv(spark):
    # Made-up names with blanks, quotes, delimiters and a line break.
    names = [" Perth ", 'Say "hi"|there', "Two\nlines", "\tTab"]
    path = os.path.join(tempfile.mkdtemp(), "csv")
    write_observations_csv(frame(spark, [row("A") | {"City": n} for n in names]), path)
    assert sorted(r.City for r in read_observations_csv(spark, path).collect()) == sorted(names)


def test_local_times_are_put_right(spark):
    path = os.path.join(tempfile.mkdtemp(), "csv")
    rows = frame(spark, [row("A")])
    write_observations_csv(rows, path)
    local = read_observations_csv(spark, path, source_tz="Australia/Sydney")
    moved = local.crossJoin(rows.select(F.col("Create_Timestamp").alias("was"), F.col("Update_Timestamp").alias("never"))).first()
    assert moved.was - moved.Create_Timestamp in (dt.timedelta(hours=10), dt.timedelta(hours=11))
    assert moved.Update_Timestamp == moved.never


def test_text_behind_a_json_body_is_rejected(spark):
    # Made-up bodies, some of them damaged.
    bodies = {'{"id":1}': True, ' [{"id":1}] ': True, '{"id":1} x': False, '{"id":1}{"id":2}': False, '{"id":1': False, "7": False, "": False}
    bodies |= {'{"id":1}] x': False, '{"id":1}]': False, '{"id":1}],[': False, '{"id":1}}': False, '{"id":1},"b":{}': False, "[]": True, None: False}
    rows = spark.createDataFrame([(b,) for b in bodies], "b string").select("b", complete_json(F.col("b")).alias("ok")).collect()
    assert {r.b: r.ok for r in rows} == bodies


def test_run_ids_end_in_z(spark):
    got = spark.createDataFrame([("20240301T000000Z",), ("20240301T000000+01",)], "t string").select(parse_run_id("t").isNotNull()).collect()
    assert [r[0] for r in got] == [True, False]


def test_fetch_ids_differ_between_runs(spark):
    requests = spark.createDataFrame([(str(i), f"https://example.invalid/{i}") for i in range(5)], "id string, url string")
    answer = lambda request: (200, "{}", None)
    ids = [
        {r.fetch_id for r in fetch_payloads(requests, answer, dt.datetime(2024, 3, day, tzinfo=UTC)).select("fetch_id").collect()}
        for day in (1, 2, 1)
    ]
    assert len(ids[0] | ids[1]) == 10 and ids[0] == ids[2]
