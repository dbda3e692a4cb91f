"""Readers and parsers on small invented inputs, odd rows included."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from isobar.operators.quality import delta_line_problems, fetch_rejects
from isobar.operators.stations import flatten_airports, match_stations, request_table, station_list
from isobar.schemas import FETCH_LOG_SCHEMA, OBSERVATION_COLUMNS
from isobar.sinks.csv_export import write_observations_csv
from isobar.sources import (
    fail_on_corrupt,
    parse_airport_payloads,
    parse_run_log,
    read_city_catalogue,
    read_delta_csv,
    read_observations_csv,
    type_delta_lines,
    unparsed_fields,
    weather_responses,
)
from tests.builders import frame, row

UTC = dt.timezone.utc
RUN = dt.datetime(2024, 3, 1, tzinfo=UTC)


def _response(city_id=7, name="Testville", weather=(("Clear", "clear sky"),), **extra):
    body = {
        "coord": {"lon": 151.21, "lat": -33.87},
        "main": {"temp": 294.96, "temp_min": 273.15, "temp_max": 268.15, "pressure": 1012, "humidity": 40},
        "wind": {"speed": 3.5, "deg": 152.003},
        "dt": 1709251200,
        "id": city_id,
        "name": name,
        "base": "stations",
    }
    if weather is not None:
        body["weather"] = [{"id": 800, "main": m, "description": d, "icon": "01d"} for m, d in weather]
    body.update(extra)
    return body


def _fetch(fetch_id, status=200, body=None, city_id=7):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (fetch_id, RUN, city_id, f"https://example.invalid/{city_id}", RUN, RUN, status, text, None)


@pytest.fixture()
def fetches(spark):
    rows = [
        _fetch(1, body=_response()),
        _fetch(1, body=_response()),  # the same fetch landed twice
        _fetch(2, body=[_response(8, "Otherton"), _response(9, "Testville")]),
        _fetch(3, status=None),
        _fetch(4, status=429, body='{"cod": 429}'),
        _fetch(5, body='{"coord": {"lon": 1'),  # a truncated body, made up for the test
        _fetch(6, body=_response(weather=())),
        _fetch(7, body=_response(weather=None)),
        _fetch(8, body=_response(weather=(("Rain", "light rain"), ("Mist", "mist")), id=11.0)),
        _fetch(9, body=_response(id=12.5, wind={"speed": 1.0})),
        # Bodies cut off after some complete members, made up for the test: the
        # fields read so far must not pass for a response.
        _fetch(10, body=json.dumps(_response())[:-40]),
        _fetch(11, body=json.dumps([_response(), _response()])[:-3]),
    ]
    return spark.createDataFrame(rows, FETCH_LOG_SCHEMA)


def test_weather_responses(fetches):
    rows = {(r["fetch_id"], r["element"]): r for r in weather_responses(fetches).collect()}
    assert sorted(rows) == [(1, 0), (2, 0), (2, 1), (6, 0), (7, 0), (8, 0), (9, 0)]
    assert rows[(8, 0)]["id"] == 11
    assert rows[(9, 0)]["id"] is None
    assert rows[(9, 0)]["wind_deg"] is None
    assert rows[(7, 0)]["weather"] is None
    assert rows[(2, 1)]["name"] == "Testville"


def test_rejects_give_the_first_reason(fetches):
    got = {r["fetch_id"]: r["reason"] for r in fetch_rejects(fetches).collect()}
    assert got == {
        3: "timeout", 4: "http_error", 5: "bad_json", 6: "no_conditions", 7: "no_conditions",
        10: "bad_json", 11: "bad_json",
    }


def _pages(spark):
    ok = {
        "request": {"id": "r1"},
        "response": [
            {"code": "TST", "name": "Testville", "country_code": "AU"},
            {"code": "TSX", "name": "Testville", "country_code": "AU"},
            {"code": "OTH", "name": "Otherton", "country_code": "NZ"},
            {"code": "LOW", "name": "testville", "country_code": "AU"},
            {"code": "NUL", "name": None, "country_code": "AU"},
        ],
        "terms": "made-up page for a test",
    }
    # Page 3 is a truncated download, made up for the test.
    rows = [(1, RUN, json.dumps(ok)), (2, RUN, '{"response": []}'), (3, RUN, '{"response": [{"code": "TR')]
    return spark.createDataFrame(rows, "page_id long, fetched_at timestamp, body string")


def test_airport_pages(spark):
    parsed = {r["page_id"]: r for r in parse_airport_payloads(_pages(spark)).collect()}
    assert parsed[1]["accepted"] and parsed[2]["accepted"] and not parsed[3]["accepted"]
    assert parsed[2]["response"] == []
    flat = flatten_airports(_pages(spark)).collect()
    assert [(r["page_id"], r["position"]) for r in flat] == [(1, i) for i in range(5)]


def test_stations_and_requests(spark):
    cities = spark.createDataFrame(
        [(7.0, "Testville", "AU"), (7.0, "Testville", "AU"), (8.5, "Testville", "AU"), (9.0, "Testville", " AU"),
         (10.0, "testville", "AU"), (None, "Testville", "AU")],
        "id double, name string, country string",
    )
    joined = match_stations(cities, _pages(spark)).collect()
    # Four AU "Testville" rows times two codes, and "testville" with its own code.
    assert len(joined) == 9
    stations = station_list(cities, _pages(spark)).collect()
    assert sorted((r["id"] or "", r["code"]) for r in stations) == [
        ("", "TST"), ("", "TSX"), ("10", "LOW"), ("7", "TST"), ("7", "TSX"), ("8", "TST"), ("8", "TSX")
    ]
    urls = {r["id"]: r["url"] for r in request_table(station_list(cities, _pages(spark)), "https://x.invalid/w?id={id}&u=m").collect()}
    assert urls == {
        "7": "https://x.invalid/w?id=7&u=m",
        "8": "https://x.invalid/w?id=8&u=m",
        "10": "https://x.invalid/w?id=10&u=m",
    }


def test_csv_round_trip_keeps_values(spark):
    rows = [row("A"), row("An", city=None), {**row("B"), "City": 'Pipe|and "quote"', "Temperature": -5.0}]
    path = tempfile.mkdtemp(prefix="csv-")
    out = os.path.join(path, "export")
    write_observations_csv(frame(spark, rows), out)
    back = read_observations_csv(spark, out)
    want = frame(spark, rows)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    text = read_observations_csv(spark, out, typed=False).collect()
    assert {r["Temperature"] for r in text} == {"+10.0", "-5.0"}
    assert {r["Update_Timestamp"] for r in text} == {"1900-01-01T00:00:00Z"}
    files = [f for f in os.listdir(out) if f.endswith(".csv.gz")]
    with gzip.open(os.path.join(out, files[0]), "rt") as fh:
        assert fh.readline().strip() == "|".join(OBSERVATION_COLUMNS)


def test_delta_lines_typing_and_failures(spark):
    # A clean line and a line with garbage fields, both made up for the test.
    cols = ["delta_name", "line_no", *OBSERVATION_COLUMNS]
    good = ["d1", 1, "TST", "-1.0,2.0", "2024-02-28T04:10:00Z", "Testville", "Clear", "clear sky", "+21.81",
            "--5.0", "0.0", "1012.0", "40", "3.5", "152.0", "1709093400", "7", "1900-01-01T00:00:00Z", "0"]
    bad = ["d1", 2, "", "null", "2024-02-28 04:10", " x ", "Clear", "clear sky", "n/a",
           "-5.0", "", "n/a", "4x", "3.5", "152.0", "", "7", "1900-01-01T00:00:00Z", "0"]
    lines = spark.createDataFrame([good, bad], ", ".join(f"{c} {'long' if c == 'line_no' else 'string'}" for c in cols))
    typed = {r["line_no"]: r for r in type_delta_lines(lines).collect()}
    assert typed[1]["Min_Temperature"] == -5.0 and typed[1]["Temperature"] == 21.81
    assert typed[1]["Create_Timestamp"].timestamp() == 1709093400
    assert typed[2]["Station"] is None and typed[2]["Coordinates"] is None and typed[2]["City"] == " x "
    failed = sorted(r["column"] for r in unparsed_fields(lines).collect())
    assert failed == ["Create_Timestamp", "Humidity", "Pressure", "Temperature"]
    problems = sorted((r["reason"], r["column"]) for r in delta_line_problems(lines).collect())
    assert problems == [
        ("bad_number", "Humidity"), ("bad_number", "Pressure"), ("bad_number", "Temperature"),
        ("null_key", "Source_Date_Time"),
    ]


def test_run_log_lines(spark):
    # Valid, blank, truncated and damaged lines, all made up for the test.
    lines = spark.createDataFrame(
        [("20240223T150001Z|20240223T150001Z|x_delta.csv.gz|11|5|13|FIN",),
         ("20240223T150001Z|20240223T150501Z|x_delta.csv.gz|11|5|13|FAILED",),
         ("",), ("20240223T150001Z|20240223T1505",), ("a|b|c|1|2|3|FIN",),
         ("20240223T150001Z|20240223T150001Z|x|1|-2|3|FIN",), ("20240223T150001Z|20240223T150001Z|x|1|2|3|DONE",)],
        "line string",
    )
    parsed = parse_run_log(lines).collect()
    assert [r["valid"] for r in parsed] == [True, True, False, False, False, False, False]


def test_catalogue_json_and_corrupt_files(spark):
    folder = tempfile.mkdtemp(prefix="catalogue-")
    cities = [{"id": 7, "name": "Testville", "country": "AU", "coord": {"lon": 1.5, "lat": -2.5}},
              {"id": 8.0, "name": " Padded ", "country": "au"}]
    with gzip.open(os.path.join(folder, "a.json.gz"), "wt") as fh:
        json.dump(cities, fh, indent=2)
    got = read_city_catalogue(spark, folder).drop("_corrupt_record").collect()
    assert [(r["id"], r["name"], r["coord"]) for r in got] == [(7.0, "Testville", (1.5, -2.5)), (8.0, " Padded ", None)]
    with gzip.open(os.path.join(folder, "b.json.gz"), "wt") as fh:
        fh.write('[{"id": 9, "name": "Broken"')  # a deliberately truncated file, made up for the test
    with pytest.raises(Exception, match="corrupt catalogue record"):
        fail_on_corrupt(read_city_catalogue(spark, folder)).count()


def test_saved_delta_files_read_back(spark, tmp_path):
    rows = [row("A"), row("B", city=2), {**row("C", city=3), "Temperature": -7.25}]
    plain = str(tmp_path / "plain")
    write_observations_csv(frame(spark, rows), plain, single_file=True, double_minus=True)
    back = read_delta_csv(spark, plain).collect()
    assert sorted(r["line_no"] for r in back) == [1, 2, 3]
    assert {r["delta_name"] for r in back} == {f for f in os.listdir(plain) if f.endswith(".csv.gz")}
    assert sorted(r["Temperature"] for r in back) == [-7.25, 10.0, 11.0]
    foldered = str(tmp_path / "foldered")
    frame(spark, rows).withColumn("delta_name", F.lit("20240301T000000Z_r000_delta.csv.gz")).write.partitionBy(
        "delta_name"
    ).option("header", "true").option("sep", "|").csv(foldered)
    names = {r["delta_name"] for r in read_delta_csv(spark, foldered).collect()}
    assert names == {"20240301T000000Z_r000_delta.csv.gz"}
