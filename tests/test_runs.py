"""Whole runs: versions, archive, run log, first run, replays and folds of many runs."""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from isobar import jobs
from isobar.plans import runs
from isobar.schemas import OBSERVATION_COLUMNS
from isobar.sources.fetch import Patience, fetch_payloads
from isobar.sources.observation_text import type_delta_lines
from tests.builders import frame, row
from tests.plain_merge import as_bag, fold

UTC = dt.timezone.utc


def _paths(label: str) -> runs.RunPaths:
    base = tempfile.mkdtemp(prefix=f"{label}-")
    return runs.RunPaths(
        archive=os.path.join(base, "archive"),
        history=os.path.join(base, "history"),
        log=os.path.join(base, "log"),
        quarantine=os.path.join(base, "quarantine"),
        requests=os.path.join(base, "requests"),
        withdrawn=os.path.join(base, "withdrawn"),
    )


def _service(answer: tuple) -> runs.Fetch:
    """A made-up service that gives every request the same answer."""
    return lambda requests, run_ts: fetch_payloads(requests, lambda request: answer, run_ts, patience=Patience(backoff_s=0))


def test_growth_and_withdrawal_equal_one_run_at_a_time(spark, sf_small):
    history, raw = jobs.table(spark, sf_small, "observation_history"), jobs.table(spark, sf_small, "delta_files")
    by_run: dict = {}
    for r in type_delta_lines(raw).collect():
        by_run.setdefault(r["delta_name"][:16], []).append({c: r[c] for c in OBSERVATION_COLUMNS})
    state, growth = [r.asDict() for r in history.collect()], {}
    start = state
    for run, rows in sorted(by_run.items()):
        live = {(r["City_Id"], r["Source_Date_Time"]) for r in state if r["Record_Delete_Flag"] == 0}
        after = fold(state, [(_run_time(run), rows)])
        added = as_bag(after) - as_bag([*state, *({**r, "Record_Delete_Flag": 1, "Update_Timestamp": _run_time(run)} for r in state)])
        names = [dict(zip(OBSERVATION_COLUMNS, r)) for r in added.elements()]
        new = sum(None not in (r["City_Id"], r["Source_Date_Time"]) and (r["City_Id"], r["Source_Date_Time"]) in live for r in names)
        growth[run], state = (len(after) - len(state) - new, new, len(after) - len(state)), after
    assert {r.run_id: tuple(r)[1:] for r in jobs.history_growth_by_run(spark, sf_small).collect()} == growth
    assert any(new for _, new, _ in growth.values())

    faulty = min(by_run, key=lambda run: (-len(by_run[run]), run))
    want = fold(start, [(_run_time(run), rows) for run, rows in sorted(by_run.items()) if run != faulty])
    assert as_bag([r.asDict() for r in jobs.history_run_withdrawal(spark, sf_small).collect()]) == as_bag(want)


def _run_time(run: str) -> dt.datetime:
    return dt.datetime.strptime(run, "%Y%m%dT%H%M%SZ").replace(tzinfo=UTC)


@pytest.mark.parametrize("faulty", ["20240301T000000Z", "20240302T000000Z", "20240303T000000Z"])
def test_a_withdrawn_run_has_never_happened(spark, faulty):
    # Made-up runs: corrections back and forth, rows without a key in two runs, and a row with another flag.
    nowhere = row("A", city=None)
    history = [row("A"), row("A", city=101), row("B", city=102, flag=1), nowhere]
    deltas = {
        "20240301T000000Z": [row("B"), row("A", city=101), row("A", city=103), nowhere],
        "20240302T000000Z": [row("A"), row("B", city=101), row("A", city=103, flag=1), nowhere, nowhere],
        "20240303T000000Z": [row("B"), row("B", city=101), row("C", city=103), row("An", city=104)],
    }
    lines = frame(spark, []).withColumn("delta_name", F.lit(""))
    for run, rows in deltas.items():
        lines = lines.unionByName(frame(spark, rows).withColumn("delta_name", F.lit(f"{run}_AU_delta.csv.gz")))
    paths, base = _paths("withdrawal"), frame(spark, history)
    replayed = runs.replay_saved_runs(spark, base, lines, paths)
    out = runs.withdraw_run(spark, base, lines, replayed, faulty, paths)
    want = as_bag(fold(history, [(_run_time(run), rows) for run, rows in deltas.items() if run != faulty]))
    assert as_bag([r.asDict() for r in out.collect()]) == want
    again = dataclasses.replace(_paths("replayed"), withdrawn=paths.withdrawn)
    assert as_bag([r.asDict() for r in runs.replay_saved_runs(spark, base, lines, again).collect()]) == want
