"""Fetching on executors with an injected fetcher (no network)."""

from __future__ import annotations

import datetime as dt
import json
import time
from collections import Counter
from types import SimpleNamespace

from isobar.operators.quality import fetch_rejects
from isobar.sources.fetch import Patience, fetch_payloads
from isobar.sources.views import register_views


def fake_fetcher(request) -> tuple:
    """Made-up answers for a test: one city times out, one fails, the rest answer."""
    city = int(request.url.rsplit("=", 1)[1])
    if city == 2:
        return None, None, "timed out"
    if city == 3:
        return 500, '{"cod": 500}', "server error"
    body = {"id": city, "name": f"City{city}", "dt": 1709251200, "weather": [{"main": "Clear", "description": "clear sky"}]}
    return 200, json.dumps(body), None


def test_fetch_gives_one_row_per_request(spark):
    requests = spark.createDataFrame([(str(i), f"https://example.invalid/w?id={i}") for i in range(1, 6)], "id string, url string")
    run = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    log = fetch_payloads(requests, fake_fetcher, run, partitions=3, patience=Patience(backoff_s=0)).cache()
    rows = {r["city_id"]: r for r in log.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[1]["status"] == 200 and rows[2]["status"] is None and rows[3]["status"] == 500
    assert log.select("fetch_id").distinct().count() == 5
    reasons = {r["city_id"]: r["reason"] for r in fetch_rejects(log).collect()}
    assert reasons == {2: "timeout", 3: "http_error"}
    register_views(fetch_log=log)
    assert spark.sql("SELECT count(*) AS n FROM fetch_log WHERE status = 200").first()["n"] == 3
    log.unpersist()


def test_patience_with_failing_and_slow_requests():
    sent = Counter()

    def service(request) -> tuple:
        """A made-up service: some requests fail at first, one is always late, one is refused, one breaks."""
        sent[request.url] += 1
        if request.url == "late":
            time.sleep(5)
        if request.url == "broken":
            raise ConnectionError("reset")
        if request.url == "refused":
            return 404, "no such city", "not found"
        if request.url in ("busy", "shaky") and sent[request.url] < 3:
            return (429 if request.url == "busy" else 502), None, "try later"
        return 200, "{}", None

    patience = Patience(timeout_s=0.2, retries=2, backoff_s=0.01)
    begun = time.monotonic()
    answers = {url: patience.fetch(service, SimpleNamespace(url=url)) for url in ("fine", "late", "broken", "refused", "busy", "shaky")}
    assert time.monotonic() - begun < 3
    assert answers["fine"] == answers["busy"] == answers["shaky"] == (200, "{}", None)
    assert answers["late"] == (None, None, "no answer within 0.2 s") and answers["broken"] == (None, None, "ConnectionError: reset")
    assert answers["refused"] == (404, "no such city", "not found")
    assert sent == {"fine": 1, "late": 3, "broken": 3, "refused": 1, "busy": 3, "shaky": 3}


def test_requests_are_sent_side_by_side(spark):
    requests = spark.createDataFrame([(str(i), f"u{i}", i % 3) for i in range(60)], "id string, url string, wait int")

    def slow(request) -> tuple:
        time.sleep(0.1 * int(request.wait))
        return 200, str(request.wait), None

    begun = time.monotonic()
    log = fetch_payloads(requests, slow, dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), partitions=2, at_once=30).collect()
    assert {(r["url"], r["body"]) for r in log} == {(f"u{i}", str(i % 3)) for i in range(60)}
    assert time.monotonic() - begun < 4
