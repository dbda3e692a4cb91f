"""Hard negatives, clusters and source mixes of small invented tables against plain Python."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from isobar.llm import hard_negatives, source_mix
from isobar.llm.hard_negatives import mine_negatives
from isobar.llm.source_mix import BLOCK_WORDS, mix_sources
from isobar.llm.vector_clusters import cluster_vectors
from tests.llm.texts import words

SCHEMA = "vec_id long, embedding array<double>, label int, score long, cluster string"


def vectors(width: int, n: int = 300) -> dict[int, tuple]:
    """Made-up vectors around a few centres, with equal ones, and odd ones with ids from 10,000."""
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, width))
    rows = {i: ((centres[i % 6] + rng.normal(size=width) * 0.4).tolist(), i % 4) for i in range(n)}
    rows |= {n + i: (rows[i % 3][0], i % 4) for i in range(40)}
    some = rows[0][0]
    odd = [None, [], [0.0] * width, [math.nan] + some[1:], [math.inf] + some[1:], [None] + some[1:], some[1:], [3e5] + some[1:]]
    return rows | {10_000 + i: (v, 0) for i, v in enumerate(odd)} | {10_100: (some, None), 10_200: (some, 2)}


def usable(rows: dict) -> dict[int, np.ndarray]:
    fine = {i: v for i, (v, _) in rows.items() if v is not None and all(x is not None and abs(x) < 262_144 for x in v)}
    return {i: np.array([math.floor(256 * x) for x in v], object) for i, v in fine.items()}


def frame(spark, rows: dict):
    return spark.createDataFrame([(i, v, label, 1, "x") for i, (v, label) in rows.items()], SCHEMA)


def plain_negatives(rows: dict) -> set:
    whole, found = usable(rows), set()
    whole = {i: v for i, v in whole.items() if rows[i][1] is not None}
    for a in (i for i in whole if i % 20 == 0):
        near = sorted((-int(whole[a] @ v), i) for i, v in whole.items() if i != a and len(v) == len(whole[a]))
        for p, positive in [(-s, i) for s, i in near if rows[i][1] == rows[a][1]][:5]:
            hard = [(-s, i) for s, i in near if rows[i][1] != rows[a][1] and 80 * p <= -100 * s <= 100 * p]
            found |= {(a, positive, rank + 1, i, p, s) for rank, (s, i) in enumerate(hard[:5])}
    return found


@pytest.mark.parametrize("width", [5, 40])
def test_hard_negatives(spark, monkeypatch, width):
    monkeypatch.setattr(hard_negatives, "BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "ROW_BATCH", 32)
    rows = vectors(width)
    table = frame(spark, rows)
    found = mine_negatives(table.unionByName(table.limit(20)), F.col("vec_id") % 20 == 0).collect()
    assert len(found) > 50 and len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_negatives(rows)


def test_rows_out_of_reach_are_ruled_out_by_their_segments():
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.integers(90, 110, (5, 40)), rng.integers(-110, -90, (50, 40))])
    rows = hard_negatives._Vectors(np.arange(55), np.zeros(55), values, hard_negatives._summaries(values.astype(float)))
    one = rows.take([0])
    exact = values @ values[0]
    left = hard_negatives.within_bounds(one, rows, np.array([exact[:5].min()]), np.array([np.inf]))
    assert left.tolist() == [0, 1, 2, 3, 4]


def test_no_vectors(spark):
    nothing = frame(spark, vectors(5)).limit(0)
    assert mine_negatives(nothing, F.lit(True)).count() == 0
    assert mine_negatives(frame(spark, vectors(5)), F.lit(False)).count() == 0
    assert cluster_vectors(nothing, width=5).count() == 0


def plain_clusters(whole: dict, k: int, rounds: int) -> tuple[dict, list]:
    order = sorted(whole, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [whole[i] for i in order[:k]]
    for turn in range(rounds + 1):
        own = {i: min((int(((v - c) ** 2).sum()), j) for j, c in enumerate(centroids)) for i, v in whole.items()}
        members = defaultdict(list)
        for i, (_, j) in own.items():
            members[j].append(whole[i])
        if turn < rounds:
            centroids = [sum(members[j]) // len(members[j]) if members[j] else c for j, c in enumerate(centroids)]
    return own, centroids


@pytest.mark.parametrize(("width", "k", "n"), [(5, 12, 300), (40, 9, 300), (40, 400, 20)])
def test_clusters(spark, width, k, n):
    rows = vectors(width, n)
    whole = {i: v for i, v in usable(rows).items() if len(v) == width}
    own, centroids = plain_clusters(whole, k, 3)
    found = {r.vec_id: r for r in cluster_vectors(frame(spark, rows), k=k, rounds=3, width=width).collect()}
    assert {i: (r.distance, r.cluster) for i, r in found.items()} == own
    for r in found.values():
        assert r.cluster_inertia == sum(d for d, j in own.values() if j == r.cluster)
        assert r.inertia == sum(d for d, _ in own.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def plain_targets(sizes: dict) -> dict:
    """Shares by weight; what is above a source's limit is dealt again, until nothing is."""
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, targets = 1.5 * sum(sizes.values()), {}
    while True:
        level = left / max(1, sum(w for s, w in weights.items() if s not in targets))
        full = [s for s in sizes if s not in targets and weights[s] * level > 2 * sizes[s]]
        if not full:
            return targets | {s: weights[s] * level for s in sizes if s not in targets}
        targets |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)


def test_source_mix(spark):
    rng = np.random.default_rng(4)
    rows = [(i, ("big", "b", None, "é", "z", "Z")[min(5, int(rng.exponential(1.2)))], "Word " * int(rng.integers(0, 900))) for i in range(400)]
    rows += [(900, "big", None), (901, "empty", " \n\t"), (902, "b", "one\u000btwo x three"), (903, "b", "w " * 30_000), (3, rows[3][1], rows[3][2])]
    table = spark.createDataFrame([(*r, 5, 6) for r in rows], "doc_id long, source string, text string, size int, number int")
    runs = mix_sources(table).collect()
    sizes, taken, by_row, slots = defaultdict(int), defaultdict(int), defaultdict(list), defaultdict(int)
    for _, source, text in rows:
        sizes[source] += len(words(text))
    targets = plain_targets(sizes)
    for r in runs:
        assert r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source]
        taken[r.source] += r.words
        slots[r.slot, r.source] += r.words
        by_row[r.row].append(r)
    assert {s: round(t) for s, t in targets.items()} == taken
    assert sorted((r[0].doc_id, r[0].size) for r in by_row.values()) == sorted((i, len(words(text))) for i, _, text in rows)
    for parts in by_row.values():
        times = np.zeros(parts[0].size, int)
        for r in parts:
            if r.words:
                times[r.start : r.start + r.words] += 1
        assert times.max(initial=0) <= 2 and times.sum() == sum(r.words for r in parts)
    # A slot serves one source, and every stretch of the mix is close to the targets.
    assert max(n for (slot, _), n in slots.items() if slot is not None) == BLOCK_WORDS and len({slot for slot, _ in slots if slot is not None}) >= len(slots) - 2 * len(sizes)
    total, end = sum(taken.values()), max(slot for slot, _ in slots if slot is not None)
    for source, words_taken in taken.items():
        early = sum(n for (slot, s), n in slots.items() if s == source and slot is not None and slot < end / 2)
        assert abs(early - words_taken / 2) <= 6 * BLOCK_WORDS, source
    assert total == sum(round(t) for t in targets.values())
    key = lambda r: (r.doc_id, r.slot or -1, r.line_start or -1, r.words)
    assert [key(r) for r in sorted(mix_sources(table.repartition(7)).collect(), key=key)] == [key(r) for r in sorted(runs, key=key)]


def test_mix_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mix_sources(empty).count() == 0
    blank = spark.createDataFrame([(1, "a", None), (2, None, "")], empty.schema)
    assert {(r.doc_id, r.words, r.target) for r in mix_sources(blank).collect()} == {(1, 0, 0.0), (2, 0, 0.0)}
