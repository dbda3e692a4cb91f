"""The merge: edge cases in both modes, change feeds, idempotence and the multi-delta fold."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from isobar.operators.merge import (
    ACTIONS,
    change_feed,
    merge_actions,
    merge_history,
    merge_sequence,
    merge_stats,
    rows_added_per_delta,
    tracked_comparison,
)
from isobar.schemas import OBSERVATION_COLUMNS
from tests.builders import NEVER, T_EARLIER_EXPIRY, T_OLD, T_RUN, UTC, frame, label_of, row
from tests.plain_merge import as_bag, fold, merge_current

T_DELTA = dt.datetime(2024, 3, 1, 23, 50, tzinfo=UTC)


def _h(label, **kw):
    return row(label, created=T_OLD, **kw)


def _expired_earlier(label):
    return row(label, created=T_OLD, flag=1, updated=T_EARLIER_EXPIRY)


def _d(label, **kw):
    return row(label, created=T_DELTA, **kw)


def _same_time(a, b) -> bool:
    return a is not None and b is not None and a.timestamp() == b.timestamp()


def _describe(r) -> str:
    """Label, then '-' for an earlier expiry, '*' for this run's expiry."""
    name = label_of(r)
    if r["Record_Delete_Flag"] == 1:
        return name + ("*" if _same_time(r["Update_Timestamp"], T_RUN) else "-")
    return name


# (case, history, delta, expected pairwise, expected current); see the module docstring of merge.
CASES = [
    ("key not polled", [_h("A")], [], "A", "A"),
    ("new key", [], [_d("A")], "A", "A"),
    ("unchanged", [_h("A")], [_d("A")], "A", "A"),
    ("correction", [_h("A")], [_d("B")], "A* B", "A* B"),
    ("correction replayed", [_expired_earlier("A"), _h("B")], [_d("B")], "A* B B", "A- B"),
    ("second correction", [_expired_earlier("A"), _h("B")], [_d("C")], "A* B* C C", "A- B* C"),
    ("correction undone", [_expired_earlier("A"), _h("B")], [_d("A")], "A- B* A", "A- B* A"),
    ("only an expired match", [_expired_earlier("A")], [_d("A")], "A-", "A- A"),
    ("null on both sides", [_h("An")], [_d("An")], "", "An"),
    ("null filled in", [_h("An")], [_d("A")], "", "An* A"),
    ("null beside a real change", [_h("An")], [_d("Bn")], "An* Bn", "An* Bn"),
    ("two conditions replayed", [_h("A"), _h("B")], [_d("A"), _d("B")], "A B A* B* A B", "A B"),
    ("one condition withdrawn", [_h("A"), _h("B")], [_d("A")], "A B* A", "A B*"),
    ("repeated delta row, known key", [_h("A")], [_d("A"), _d("A")], "A A", "A"),
    ("repeated delta row, new key", [], [_d("A"), _d("A")], "A A", "A"),
    ("null key", [_h("A", city=None)], [_d("A", city=None)], "A A", "A A"),
]


def _result(spark, history, delta, mode):
    out = merge_history(frame(spark, history), frame(spark, delta), T_RUN, mode=mode)
    return out.collect()


@pytest.mark.parametrize("case,history,delta,pairwise,current", CASES, ids=[c[0] for c in CASES])
def test_merge_cases(spark, case, history, delta, pairwise, current):
    for mode, expected in (("pairwise", pairwise), ("current", current)):
        got = Counter(_describe(r.asDict()) for r in _result(spark, history, delta, mode))
        assert got == Counter(expected.split()), f"{case} ({mode})"


def test_unchanged_and_expired_rows_keep_history_creation_time(spark):
    history = [_h("A"), _h("B", when=1_700_000_600)]
    delta = [_d("A"), _d("C", when=1_700_000_600)]
    rows = {(_describe(r.asDict()), r["Source_Date_Time"]): r for r in _result(spark, history, delta, "current")}
    assert _same_time(rows[("A", 1_700_000_000)]["Create_Timestamp"], T_OLD)
    assert _same_time(rows[("B*", 1_700_000_600)]["Create_Timestamp"], T_OLD)
    assert _same_time(rows[("C", 1_700_000_600)]["Create_Timestamp"], T_DELTA)


def test_collapse_keeps_earliest_creation(spark):
    later = dt.datetime(2024, 3, 1, 23, 55, tzinfo=UTC)
    delta = [row("A", created=later), row("A", created=T_DELTA), row("A", created=None)]
    out = merge_history(frame(spark, []), frame(spark, delta), T_RUN).collect()
    assert [r["Create_Timestamp"].timestamp() for r in out] == [T_DELTA.timestamp()]


def _all_rows(cases):
    history, delta = [], []
    for i, (_, h, d, _, _) in enumerate(cases):
        history += [{**r, "City_Id": None if r["City_Id"] is None else 1000 + i} for r in h]
        delta += [{**r, "City_Id": None if r["City_Id"] is None else 1000 + i} for r in d]
    return history, delta


def test_change_feeds_partition_the_merge(spark):
    history, delta = _all_rows(CASES)
    actions = merge_actions(frame(spark, history), frame(spark, delta), T_RUN).cache()
    merged = Counter(map(tuple, actions.drop("action").collect()))
    feeds = Counter()
    for a in ACTIONS:
        feeds += Counter(map(tuple, change_feed(actions, a).collect()))
    assert feeds == merged
    stats = {r["action"]: r["row_count"] for r in merge_stats(actions).collect()}
    assert list(stats) == list(ACTIONS)
    assert sum(stats.values()) == sum(merged.values())
    actions.unpersist()


def test_current_mode_matches_plain_python(spark):
    history, delta = _all_rows(CASES)
    got = [r.asDict() for r in merge_history(frame(spark, history), frame(spark, delta), T_RUN).collect()]
    assert as_bag(got) == as_bag(merge_current(history, delta, T_RUN))


def test_current_mode_is_idempotent_and_never_loses_history(spark):
    # Delta rows with a NULL key part are added by every merge, so idempotence is
    # stated for the other rows.
    history, delta = _all_rows([c for c in CASES if c[0] != "null key"])
    once = merge_history(frame(spark, history), frame(spark, delta), T_RUN)
    once_rows = [r.asDict() for r in once.collect()]
    twice = merge_history(frame(spark, once_rows), frame(spark, delta), T_RUN).collect()
    assert as_bag([r.asDict() for r in twice]) == as_bag(once_rows)
    assert len(once_rows) >= len(history)


def test_modes_agree_on_clean_input(spark):
    history = [_h("A", city=1), _h("A", city=2), _h("B", city=3)]
    delta = [_d("A", city=1), _d("B", city=2), _d("C", city=4)]
    a = merge_history(frame(spark, history), frame(spark, delta), T_RUN, "current")
    b = merge_history(frame(spark, history), frame(spark, delta), T_RUN, "pairwise")
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def _runs():
    """Invented deltas of four runs touching a few keys, with gaps, returns and NULL keys."""
    ts = [dt.datetime(2024, 3, 1, h, tzinfo=UTC) for h in (1, 2, 3, 4)]
    runs = [
        (ts[0], [row("A", created=ts[0]), row("B", city=2, created=ts[0]), row("A", city=None, created=ts[0])]),
        (ts[1], [row("B", created=ts[1]), row("B", city=2, created=ts[1]), row("C", city=3, created=ts[1])]),
        (ts[2], [row("A", created=ts[2]), row("An", city=3, created=ts[2]), row("C", city=3, created=ts[2])]),
        (ts[3], [row("A", created=ts[3]), row("B", created=ts[3]), row("A", created=ts[3])]),
    ]
    history = [
        _h("A"),
        _h("A"),
        _expired_earlier("B"),
        _h("A", city=2),
        _h("C", city=3),
        _h("B", city=9),
        _h("A", city=None),
    ]
    return history, runs


def test_merge_sequence_equals_one_merge_at_a_time(spark):
    history, runs = _runs()
    rows = [{**r, "run_ts": t} for t, rs in runs for r in rs]
    deltas = spark.createDataFrame(
        [tuple(r[c] for c in OBSERVATION_COLUMNS) + (r["run_ts"],) for r in rows],
        frame(spark, []).schema.add("run_ts", "timestamp"),
    )
    got = merge_sequence(frame(spark, history), deltas, "run_ts", "run_ts").collect()
    assert as_bag([r.asDict() for r in got]) == as_bag(fold(history, runs))


def test_rows_added_per_delta_follow_the_fold(spark):
    history, runs = _runs()
    rows = [{**r, "run_ts": t} for t, rs in runs for r in rs]
    deltas = spark.createDataFrame(
        [tuple(r[c] for c in OBSERVATION_COLUMNS) + (r["run_ts"],) for r in rows],
        frame(spark, []).schema.add("run_ts", "timestamp"),
    )
    added = rows_added_per_delta(frame(spark, history), deltas, "run_ts").collect()
    added = {r["run_ts"].timestamp(): r["rows_added"] for r in added}
    state = list(history)
    for t, rs in runs:
        after = merge_current(state, rs, t)
        assert added[t.timestamp()] == len(after) - len(state)
        state = after


def test_single_delta_sequence_equals_merge(spark):
    history, delta = _all_rows(CASES)
    deltas = frame(spark, delta).withColumn("run_ts", F.lit(T_RUN).cast("timestamp"))
    got = merge_sequence(frame(spark, history), deltas, "run_ts", "run_ts").collect()
    assert as_bag([r.asDict() for r in got]) == as_bag(merge_current(history, delta, T_RUN))


def test_tracked_comparison_three_valued(spark):
    history = [_h("A"), _h("An"), _h("A", city=None)]
    lines = frame(spark, [_d("A"), _d("An")]).withColumn("delta_name", F.lit("x")).withColumn(
        "line_no", F.monotonically_increasing_id()
    )
    rows = tracked_comparison(frame(spark, history), lines).collect()
    assert len(rows) == 4
    for r in rows:
        assert r["equal_null_safe"] == (not r["changed_null_safe"])
        if r["equal_strict"] is None:
            assert r["changed_strict"] is None


def test_expired_rows_are_stamped_with_the_run_time(spark):
    out = merge_history(frame(spark, [_h("A")]), frame(spark, [_d("B")]), T_RUN).collect()
    expired = [r for r in out if r["Record_Delete_Flag"] == 1]
    assert [r["Update_Timestamp"].timestamp() for r in expired] == [T_RUN.timestamp()]
    live = [r for r in out if r["Record_Delete_Flag"] == 0]
    assert [r["Update_Timestamp"].timestamp() for r in live] == [NEVER.timestamp()]


def test_fold_re_adds_a_tuple_whose_row_was_not_live(spark):
    ts = [dt.datetime(2024, 3, 1, h, tzinfo=UTC) for h in (1, 2, 3, 4)]
    # A saved line with a flag of 1 (or none) is added as it is but is not live,
    # so the next run holding the same values adds them again.
    runs = [
        (ts[0], [row("A", created=ts[0], flag=1)]),
        (ts[1], [row("A", created=ts[1], flag=None)]),
        (ts[2], [row("A", created=ts[2])]),
        (ts[3], [row("B", created=ts[3])]),
    ]
    history = [_h("C")]
    rows = [{**r, "run_ts": t} for t, rs in runs for r in rs]
    deltas = spark.createDataFrame(
        [tuple(r[c] for c in OBSERVATION_COLUMNS) + (r["run_ts"],) for r in rows],
        frame(spark, []).schema.add("run_ts", "timestamp"),
    )
    got = merge_sequence(frame(spark, history), deltas, "run_ts", "run_ts").collect()
    want = fold(history, runs)
    assert len(want) == 5
    assert as_bag([r.asDict() for r in got]) == as_bag(want)
