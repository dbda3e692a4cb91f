"""A plain-Python merge, written for clarity rather than speed, used as a brute-force check.

Rows are dicts with the 17 observation columns.  ``merge_current`` applies the
null-safe merge rules to one delta; ``fold`` applies it delta by delta.
"""

from __future__ import annotations

import datetime
from collections import Counter

from isobar.schemas import OBSERVATION_COLUMNS, TRACKED_COLUMNS


def _key(r):
    return (r["City_Id"], r["Source_Date_Time"])


def _ok(r):
    return r["City_Id"] is not None and r["Source_Date_Time"] is not None


def _tup(r):
    return tuple(r[c] for c in TRACKED_COLUMNS)


def _audit_order(r):
    out = []
    for c in ("Create_Timestamp", "Update_Timestamp", "Record_Delete_Flag"):
        out += [r[c] is None, r[c] if r[c] is not None else 0]
    return tuple(out)


def merge_current(history: list[dict], delta: list[dict], run_ts) -> list[dict]:
    out = [r for r in history if not (r["Record_Delete_Flag"] == 0 and _ok(r))]
    out += [r for r in delta if not _ok(r)]
    collapsed: dict = {}
    for r in delta:
        if _ok(r):
            k = (_key(r), _tup(r))
            if k not in collapsed or _audit_order(r) < _audit_order(collapsed[k]):
                collapsed[k] = r
    live = [r for r in history if r["Record_Delete_Flag"] == 0 and _ok(r)]
    live_tuples = {(_key(r), _tup(r)) for r in live}
    delta_keys = {k for k, _ in collapsed}
    for r in live:
        if _key(r) not in delta_keys or (_key(r), _tup(r)) in collapsed:
            out.append(r)
        else:
            out.append({**r, "Record_Delete_Flag": 1, "Update_Timestamp": run_ts})
    out += [r for k, r in collapsed.items() if k not in live_tuples]
    return out


def fold(history: list[dict], deltas: list[tuple[object, list[dict]]]) -> list[dict]:
    """Merge ``deltas`` (pairs of run time and rows, in order) one at a time."""
    state = list(history)
    for run_ts, rows in deltas:
        state = merge_current(state, rows, run_ts)
    return state


def as_bag(rows) -> Counter:
    def norm(v):
        if isinstance(v, float) and v == 0:
            return 0.0
        if isinstance(v, datetime.datetime):
            # Collected timestamps are naive local times; input ones are aware.
            return v.timestamp()
        return v

    return Counter(tuple(norm(r[c]) for c in OBSERVATION_COLUMNS) for r in rows)


def merge_pairwise(history: list[dict], delta: list[dict], run_ts) -> list[dict]:
    """The pairwise merge, pair by pair, with SQL three-valued comparisons."""
    from isobar.schemas import TRACKED_COLUMNS as tracked

    def paired(a, b):
        return _ok(a) and _ok(b) and _key(a) == _key(b)

    out = [h for h in history if not any(paired(h, d) for d in delta)]
    out += [d for d in delta if not any(paired(h, d) for h in history)]
    for h in history:
        for d in delta:
            if not paired(h, d):
                continue
            values = [(h[c], d[c]) for c in tracked]
            if any(a is not None and b is not None and a != b for a, b in values):
                out.append({**h, "Record_Delete_Flag": 1, "Update_Timestamp": run_ts})
                out.append(d)
            elif all(a is not None and b is not None for a, b in values):
                out.append(h)
    return out
