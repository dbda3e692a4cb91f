"""Fetching payloads for a table of requests, on the executors.

The request table (one row per URL) is spread over tasks, and each task sends several
requests at a time, through ``mapInPandas``: the driver never sees a payload, a slow
city delays nobody else, and every request gets a row (status, body, error) instead of
one failure ending the run.  Credentials are added by the fetcher and never enter a column.

Spark may run a task again, so write the fetched table out (it is the fetch
log) before anything reads it twice.
"""

from __future__ import annotations

import queue
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.schemas import FETCH_LOG_SCHEMA

# A fetcher sends one request, a row of the request table with its ``url``, and returns
# the HTTP status (None without an answer), the body and the error text.
Fetcher = Callable[[Any], tuple]

# Answers that may be better at the next attempt: too many requests, and faults of the server.
TOO_MANY_REQUESTS = 429
SERVER_ERROR = 500
# Requests whose answers a task holds at once.
ANSWERS_PER_BATCH = 256


def http_fetcher(timeout_s: float = 10.0, headers: dict | None = None) -> Fetcher:
    """A fetcher over HTTP(S); ``timeout_s`` limits each wait for the network."""

    def fetch(request) -> tuple:
        try:
            with urllib.request.urlopen(urllib.request.Request(request.url, headers=headers or {}), timeout=timeout_s) as answer:
                return answer.status, answer.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace"), str(e)

    return fetch


@dataclass(frozen=True)
class Patience:
    """How long a request is waited for, and how often it is sent.

    An attempt ends after ``timeout_s``, whatever the fetcher does.  Requests without an
    answer, and those answered with status 429 or 500 and above, are sent up to
    ``retries`` more times, after ``backoff_s``, twice that, and so on.
    """

    timeout_s: float = 15.0
    retries: int = 2
    backoff_s: float = 1.0

    def attempt(self, fetcher: Fetcher, request) -> tuple:
        """One attempt; an exception and a late answer count as no answer."""
        answers: queue.SimpleQueue = queue.SimpleQueue()

        def send() -> None:
            try:
                answers.put(fetcher(request))
            except Exception as e:
                answers.put((None, None, f"{type(e).__name__}: {e}"))

        threading.Thread(target=send, daemon=True).start()
        try:
            return answers.get(timeout=self.timeout_s)
        except queue.Empty:
            return None, None, f"no answer within {self.timeout_s:g} s"

    def fetch(self, fetcher: Fetcher, request) -> tuple:
        """The answer of the last attempt."""
        for turn in range(self.retries + 1):
            if turn:
                time.sleep(self.backoff_s * 2 ** (turn - 1))
            status, body, error = self.attempt(fetcher, request)
            if status is not None and status != TOO_MANY_REQUESTS and status < SERVER_ERROR:
                break
        return status, body, error


def fetch_payloads(
    requests: DataFrame,
    fetcher: Fetcher,
    run_ts,
    partitions: int = 8,
    id_column: str = "id",
    url_column: str = "url",
    patience: Patience = Patience(),
    at_once: int = 8,
) -> DataFrame:
    """Fetch every request and return rows in the fetch-log schema.

    ``requests`` has a city id and a URL; its other columns reach the fetcher with them.
    ``partitions`` tasks send ``at_once`` requests each, so their product is what the
    service has to bear.  ``fetch_id`` is a hash of the run time, city and URL: it differs
    between runs and stays the same when a task is run again.  ``run_ts`` is the poll run
    and ``fetched_at`` / ``landed_at`` are the task's clock.
    """
    columns = FETCH_LOG_SCHEMA.fieldNames()
    spread = requests.select(
        F.xxhash64(F.unix_micros(F.lit(run_ts).cast("timestamp")), F.col(id_column).cast("long"), url_column).alias("fetch_id"),
        F.lit(run_ts).cast("timestamp").alias("run_ts"),
        F.col(id_column).cast("long").alias("city_id"),
        F.col(url_column).alias("url"),
        *[c for c in requests.columns if c not in (id_column, url_column)],
    ).repartition(partitions)

    def answered(request) -> tuple:
        sent = pd.Timestamp.now(tz="UTC")
        answer = patience.fetch(fetcher, request)
        return (request.fetch_id, request.run_ts, request.city_id, request.url, sent, pd.Timestamp.now(tz="UTC"), *answer)

    def fetch_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(at_once) as senders:
            for batch in batches:
                for start in range(0, len(batch), ANSWERS_PER_BATCH):
                    some = batch.iloc[start : start + ANSWERS_PER_BATCH]
                    frame = pd.DataFrame(list(senders.map(answered, some.itertuples(index=False))), columns=columns)
                    frame["status"] = frame["status"].astype("Int32")
                    yield frame

    return spread.mapInPandas(fetch_all, FETCH_LOG_SCHEMA)
