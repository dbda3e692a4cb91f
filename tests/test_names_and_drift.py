"""Code proposals and payload profiles against plain Python."""

from __future__ import annotations

import json
import os
import unicodedata

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from isobar import jobs
from isobar.operators.drift import _shapes, members, payload_members
from isobar.operators.names import plain_name, similar_names


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def plain(name: str | None) -> str:
    letters = unicodedata.normalize("NFD", (name or "").lower())
    return " ".join("".join(c for c in letters if not unicodedata.category(c).startswith("M")).split())


def test_similar_names_equal_brute_force(spark):
    left = ["a", "ab", "abc", "abcd", "port lincoln", "x" * 400, "perth", "pertj", "newman", "aab", "ba"]
    right = ["b", "cab", "abcde", "port lincon", "prt lincln", "x" * 398 + "y", "eprth", "perthxx", "nweman", "bc", "zzzz", "abab"]
    tables = [spark.createDataFrame([(n,) for n in side], f"{name} string") for side, name in ((left, "left"), (right, "right"))]
    found = {(r.left, r.right): r.distance for r in similar_names(*tables).collect()}
    assert found == {(a, b): edits(a, b) for a in left for b in right if edits(a, b) <= 2}


def test_plain_names(spark):
    names = ["  São  Tomé ", "ÉCLAIR", " a\tb ", " ", None]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select("n", plain_name("n").alias("plain")).collect()
    assert {r.n: r.plain for r in rows} == {n: plain(n) or None for n in names}


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_code_proposals(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    coded = {r.id for r in jobs.station_list(spark, root).collect()}
    cities = {(r.id, r.name) for r in jobs.country_filter(spark, root).collect() if r.id is not None and r.id not in coded}
    codes = {(r.code, r.name) for r in jobs.airport_code_table(spark, root).collect() if r.country_code == "AU" and r.code is not None}
    want = set()
    for city, name in cities:
        distances = {(code, other): edits(plain(name), plain(other)) for code, other in codes if plain(name) and plain(other)}
        best = min(distances.values(), default=9)
        want |= {(city, name, *pair, d) for pair, d in distances.items() if d == best} if best <= 2 else {(city, name, None, None, None)}
    rows = jobs.station_code_proposals(spark, root).collect()
    assert cities and len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_members():
    # A made-up answer with nested, repeated and empty members.
    body = '[{"a": 1, "a": 1.0, "A": [], "b": {"c": [{"d": null}, {"d": -2}, [true]]}, "e": 1e3}, {"e": "x"}]'
    assert members(body) == sorted([
        ("A", "array"), ("a", "decimal"), ("b", "object"), ("b.c", "array"), ("b.c[]", "array"), ("b.c[]", "object"),
        ("b.c[][]", "boolean"), ("b.c[].d", "integer"), ("b.c[].d", "null"), ("e", "decimal"), ("e", "string"),
    ])


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_payload_format_drift(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    parsed = jobs.weather_payload_parse(spark, root).select("fetch_id").distinct()
    bodies = jobs.table(spark, root, "weather_fetches").join(parsed, "fetch_id").select("fetch_id", "run_ts", "body").distinct().collect()
    want: dict = {}
    for r in bodies:
        for member in members(r.body):
            want.setdefault(member, []).append(r.run_ts)
    got = {(r.path, r.type): (r.answers, r.first_run, r.last_run) for r in jobs.payload_format_drift(spark, root).collect()}
    assert got == {member: (len(runs), min(runs), max(runs)) for member, runs in want.items()}


def test_bodies_that_only_spark_accepts(spark):
    # Single quotes are made up for this test; the service does not write them.
    log = spark.createDataFrame([(1, 200, "{'id': 7.0}"), (2, 200, json.dumps({"id": 7}))], "fetch_id long, status int, body string")
    log = log.withColumn("run_ts", F.timestamp_seconds(F.lit(0)))
    assert {(r.path, r.type, r.answers) for r in payload_members(log).collect()} == {("id", "decimal", 1), ("id", "integer", 1)}


def test_a_shape_is_told_once():
    bodies = ['{"a": 1}', '{"a": 2}', '{"a": "x"}']
    [found] = _shapes(iter([pa.record_batch({"fetch_id": [1, 2, 3], "run_ts": [0, 0, 0], "body": bodies})]))
    first, again, other = found.column("shape").to_pylist()
    assert first == again != other
    assert found.column("members").to_pylist() == [[{"path": "a", "type": "integer"}], None, [{"path": "a", "type": "string"}]]
