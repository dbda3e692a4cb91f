"""Random small histories and deltas: the DataFrame merges equal plain-Python merges."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from isobar.operators.merge import fold_deltas, merge_history
from isobar.schemas import OBSERVATION_COLUMNS
from tests.builders import NEVER, T_EARLIER_EXPIRY, T_OLD, UTC, frame, row
from tests.plain_merge import as_bag, fold, merge_current, merge_pairwise

RUN_TIMES = [dt.datetime(2024, 3, 1, h, tzinfo=UTC) for h in range(1, 5)]

# Invented rows over a small domain so that keys and values collide often.
history_rows = st.builds(
    lambda label, city, when, expired: row(
        label,
        city=city,
        when=when,
        created=T_OLD,
        flag=1 if expired else 0,
        updated=T_EARLIER_EXPIRY if expired else NEVER,
    ),
    st.sampled_from(["A", "B", "C", "An"]),
    st.sampled_from([1, 2, None]),
    st.sampled_from([100, 200]),
    st.booleans(),
)


def delta_rows(created):
    # Saved delta lines may carry a flag other than 0 (or none at all).
    return st.builds(
        lambda label, city, when, flag: row(label, city=city, when=when, created=created, flag=flag),
        st.sampled_from(["A", "B", "C", "An"]),
        st.sampled_from([1, 2, None]),
        st.sampled_from([100, 200]),
        st.sampled_from([0, 0, 0, 1, None]),
    )


runs = st.lists(st.integers(min_value=0, max_value=3), min_size=1, max_size=3, unique=True).flatmap(
    lambda idx: st.tuples(*[st.lists(delta_rows(RUN_TIMES[i]), max_size=4) for i in sorted(idx)]).map(
        lambda lists: [(RUN_TIMES[i], rows) for i, rows in zip(sorted(idx), lists)]
    )
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(history=st.lists(history_rows, max_size=5), delta=st.lists(delta_rows(RUN_TIMES[0]), max_size=5))
def test_single_merges_match(spark, history, delta):
    t = RUN_TIMES[0]
    h, d = frame(spark, history), frame(spark, delta)
    cur = merge_history(h, d, t).collect()
    assert as_bag([r.asDict() for r in cur]) == as_bag(merge_current(history, delta, t))
    pw = merge_history(h, d, t, mode="pairwise").collect()
    assert as_bag([r.asDict() for r in pw]) == as_bag(merge_pairwise(history, delta, t))


@SETTINGS
@given(history=st.lists(history_rows, max_size=5), deltas=runs)
def test_fold_matches_one_merge_at_a_time(spark, history, deltas):
    rows = [{**r, "run_ts": t} for t, rs in deltas for r in rs]
    schema = frame(spark, []).schema.add("run_ts", "timestamp")
    df = spark.createDataFrame([tuple(r[c] for c in OBSERVATION_COLUMNS) + (r["run_ts"],) for r in rows], schema)
    result = fold_deltas(frame(spark, history), df, "run_ts", "run_ts")
    got = result.history.collect()
    assert as_bag([r.asDict() for r in got]) == as_bag(fold(history, deltas))
    added = {r["run_ts"].timestamp(): r["rows_added"] for r in result.added.collect()}
    state = list(history)
    for t, rs in deltas:
        after = merge_current(state, rs, t)
        assert added.get(t.timestamp(), 0) == len(after) - len(state)
        state = after
