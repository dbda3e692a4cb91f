"""Near duplicates of texts and vectors against comparing every pair."""

from __future__ import annotations

import numpy as np
from pyspark.sql import GroupedData

from isobar.llm import jaccard_join, vector_dedup
from isobar.llm.jaccard_join import similar_texts
from isobar.llm.vector_dedup import link_vectors
from tests.llm.texts import documents, shingles, table


def groups(nodes: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    group = {n: n for n in nodes}
    for _ in nodes:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    return group


def test_similar_texts(spark):
    texts = documents()
    sets = {i: set(shingles(t)) for i, t in texts.items()}
    links = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    rows = similar_texts(table(spark, texts)).collect()
    assert len(links) > 20 and len(rows) == len(texts)
    assert {r.doc_id: r.component_id for r in rows} == groups(list(texts), links)
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}


def test_no_texts(spark):
    assert similar_texts(table(spark, {1: "a b"}).limit(0)).count() == 0
    assert similar_texts(table(spark, {1: None, 2: None})).where("doc_id = component_id").count() == 2


def test_texts_unlike_a_large_group_leave_no_pairs_with_it(spark, monkeypatch):
    # Made up: 600 copies of 150 words with one word changed, and 200 with 5 words changed, which link to nothing.
    rng = np.random.default_rng(6)
    texts = {}
    for i in range(800):
        words = [f"w{n}" for n in range(150)]
        for n in [5 + 20 * int(k) for k in rng.permutation(7)[: 1 if i < 600 else 5]]:
            words[n + int(rng.integers(10))] = f"x{i}-{n}"
        texts[i] = " ".join(words)
    rows_out, run_in_arrow = spark.sparkContext.accumulator(0), GroupedData.applyInArrow

    def counted(self, run, schema):
        def count(table):
            result = run(table)
            rows_out.add(result.num_rows)
            return result

        return run_in_arrow(self, count, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", counted)
    # As in a large corpus, the list of common shingles is too short for those of the group.
    monkeypatch.setattr(jaccard_join, "COMMON_SHINGLES", 1)
    found = {r.doc_id: r.component_id for r in similar_texts(table(spark, texts)).collect()}
    assert found == {i: 0 if i < 600 else i for i in texts}
    assert rows_out.value < 600 * 200 / 2


def test_linked_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 16))
    close = np.concatenate([centres + rng.normal(size=centres.shape) * s for s in (0, 0, 0.05, 0.1, 0.2)])
    vectors = {i: (v.tolist(), i % 2) for i, v in enumerate(close)}
    odd = [(None, 1), ([], 1), ([0.0] * 16, 1), ([float("nan")] * 16, 1), ([None] * 16, 1), (close[0].tolist(), None), ((close[0] * 3).tolist(), 0)]
    vectors |= {1000 + i: v for i, v in enumerate(odd)}
    usable = {i: np.array(v) / np.linalg.norm(v) for i, (v, label) in vectors.items() if label is not None and i not in range(1000, 1005)}
    links = [(a, b) for a in usable for b in usable if a < b and vectors[a][1] == vectors[b][1] and usable[a] @ usable[b] >= 0.98]
    rows = link_vectors(spark.createDataFrame([(i, v, label) for i, (v, label) in vectors.items()], "vec_id long, embedding array<double>, label int"))
    found = {r.vec_id: r for r in rows.collect()}
    want = groups(list(vectors), links)
    assert len(links) > 30 and {i: r.component_id for i, r in found.items()} == want
    assert all(r.n_links == sum(i in link for link in links) and r.kept == (want[i] == i) for i, r in found.items())


def test_links_of_vectors_in_few_directions(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 3)) @ rng.normal(size=(3, 256)) + rng.normal(size=(3000, 256)) * 0.01
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    rows = link_vectors(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int"))
    found = {r.vec_id: r.n_links for r in rows.collect()}
    assert want.sum() > 3000 and [found[i] for i in range(3000)] == want.tolist()


def test_a_dense_cluster_is_compared_in_parts(spark, monkeypatch):
    search = vector_dedup._search

    def small_groups_only(quantiser):
        run = search(quantiser)

        def checked(table):
            assert table.num_rows <= 4 * 64
            return run(table)

        return checked

    monkeypatch.setattr(vector_dedup, "PART_MEMBERS", 64)
    monkeypatch.setattr(vector_dedup, "_search", small_groups_only)
    vectors = 1 + np.random.default_rng(4).normal(size=(600, 16)) * 0.02
    rows = link_vectors(spark.createDataFrame([(8 * i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int"))
    assert {(r.n_links, r.component_id) for r in rows.collect()} == {(599, 0)}


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert link_vectors(empty).count() == 0
