"""Near-duplicate embeddings by product quantisation.

Vectors lie in inverted lists around coarse centres; what is left after taking the
centre off is coded subspace by subspace.  A query looks into every list that can
hold a neighbour, adds up table distances to the codes there, and the close ones are
checked by exact cosine.  Of two lists, only one sends its vectors to the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.components import connected_components
from isobar.llm.scratch import Scratch, limit_batches
from isobar.llm.words import mix

MIN_COSINE = 0.98
# Vectors that the centres and codes are fitted on, at most.
FIT_SAMPLE = 8_192
SUBSPACES, CODES = 8, 32
MEMBERS_PER_LIST = 256
MAX_LISTS = 4_096
# Members, and queries, that are compared at once; where a list has more, every part of its members meets every part of its queries.
PART_MEMBERS = 2_048
# Numbers of one batch of vectors on their way to the lists.
BATCH_NUMBERS = 1 << 20


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)


def _k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    rng = np.random.default_rng(11)
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(rounds):
        own = _nearest(points, centres)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass
class Quantiser:
    """Coarse centres, and per subspace the codes of what a centre leaves over."""

    centres: np.ndarray
    codes: list[np.ndarray]
    reach: float

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantiser:
        centres = _k_means(sample, lists)
        rest = sample - centres[_nearest(sample, centres)]
        codes = [_k_means(part, CODES) for part in np.array_split(rest, min(SUBSPACES, sample.shape[1]), axis=1)]
        return cls(centres, codes, float(np.sqrt(2 - 2 * MIN_COSINE)) + 1e-6)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, subspace codes and coding error (a distance) of each vector."""
        lists = _nearest(vectors, self.centres)
        parts = np.array_split(vectors - self.centres[lists], len(self.codes), axis=1)
        codes = np.stack([_nearest(part, book) for part, book in zip(parts, self.codes)], axis=1)
        errors = sum(((part - book[code]) ** 2).sum(axis=1) for part, book, code in zip(parts, self.codes, codes.T))
        return lists, codes.astype(np.uint8), np.sqrt(errors)

    def probes(self, vectors: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The (vector, list) pairs to search, given each vector's own list.

        A neighbour is at most ``reach`` away, so the border between its own centre and
        the query's is at most that far from the query; all other lists hold none.  Two
        neighbours in different lists meet once: the sum of the list numbers says which
        of the two lists is searched.
        """
        squares = (self.centres**2).sum(axis=1)
        apart = np.sqrt((squares[:, None] - 2 * self.centres @ self.centres.T + squares).clip(0))[own]
        away = squares - 2 * vectors @ self.centres.T
        beyond = away - away[np.arange(len(own)), own][:, None]
        own, other = own[:, None], np.arange(len(self.centres))
        turn = (own == other) | ((own < other) == ((own + other) % 2 == 0))
        return np.nonzero(turn & (beyond <= 2 * apart * self.reach + 1e-9))

    def distances(self, queries: np.ndarray, which: int, codes: np.ndarray) -> np.ndarray:
        """Distances of queries to the coded members of one list, added up from tables."""
        parts = np.array_split(queries - self.centres[which], len(self.codes), axis=1)
        total = np.zeros((len(queries), len(codes)))
        for part, book, code in zip(parts, self.codes, codes.T):
            table = ((part[:, None, :] - book[None, :, :]) ** 2).sum(axis=2)
            total += table[:, code]
        return np.sqrt(total)


def _unit_vectors(column: pa.Array) -> np.ndarray:
    vectors = np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


ENTRIES = (
    "label int, list int, part int, asking int, member boolean, home boolean, vec_id long, copies long, embedding array<double>,"
    " codes binary, error double"
)


def _loads(quantiser):
    """Members and queries of every list of a label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                chunk = batch.slice(start, 512)
                vectors, labels = _unit_vectors(chunk.column("embedding")), chunk.column("label").to_numpy()
                lists = quantiser.value.encode(vectors)[0]
                query, visited = quantiser.value.probes(vectors, lists)
                keys = np.concatenate([np.stack([labels, lists], axis=1), np.stack([labels[query], visited], axis=1)])
                found, place = np.unique(keys, axis=0, return_inverse=True)
                place = place.ravel()
                columns = [*found.T.astype(np.int32), *(np.bincount(some, minlength=len(found)) for some in (place[: len(lists)], place[len(lists) :]))]
                yield pa.record_batch([pa.array(column) for column in columns], ["label", "list", "members", "queries"])

    return run


def _visits(quantiser, parts):
    """Each vector as a member of its own list's part and as a query to every list to search."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in ENTRIES.split(", ")]
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                chunk = batch.slice(start, 512)
                vectors = _unit_vectors(chunk.column("embedding"))
                ids, labels = chunk.column("vec_id").to_numpy(), chunk.column("label").to_numpy()
                copies = chunk.column("copies").to_numpy()
                lists, codes, errors = quantiser.value.encode(vectors)
                query, visited = quantiser.value.probes(vectors, lists)
                rows, to = np.concatenate([np.arange(len(ids)), query]), np.concatenate([lists, visited])
                members = np.arange(len(rows)) < len(ids)
                sizes = np.array([parts.value.get(key, (1, 1)) for key in zip(labels[rows].tolist(), to.tolist())])
                fixed = (mix(ids[rows].astype(np.uint64)) % np.where(members, sizes[:, 0], sizes[:, 1]).astype(np.uint64)).astype(np.int64)
                count = np.where(members, sizes[:, 1], sizes[:, 0])
                each = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                rows, to, members, fixed = (np.repeat(column, count) for column in (rows, to, members, fixed))
                part, asking = np.where(members, fixed, each), np.where(members, each, fixed)
                coded = np.array([code.tobytes() for code in codes], object)
                size = max(1, BATCH_NUMBERS // vectors.shape[1])
                for some in (slice(at, at + size) for at in range(0, len(rows), size)):
                    row, member = rows[some], members[some]
                    ends = np.arange(len(row) + 1, dtype=np.int32) * vectors.shape[1]
                    columns = [
                        pa.array(labels[row], pa.int32()),
                        pa.array(to[some], pa.int32()),
                        pa.array(part[some], pa.int32()),
                        pa.array(asking[some], pa.int32()),
                        pa.array(member),
                        pa.array(to[some] == lists[row]),
                        pa.array(ids[row], pa.int64()),
                        pa.array(copies[row], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(vectors[row].ravel())),
                        pa.array(coded[row], pa.binary(), mask=~member),
                        pa.array(np.where(member, errors[row], 0.0)),
                    ]
                    yield pa.record_batch(columns, names)

    return run


def _search(quantiser):
    """Links between one part of a list's queries and one part of its members."""

    def run(table: pa.Table) -> pa.Table:
        ids, copies = table.column("vec_id").to_numpy(), table.column("copies").to_numpy()
        member, home = (table.column(name).to_numpy().astype(bool) for name in ("member", "home"))
        embeddings = table.column("embedding").combine_chunks()
        vectors = embeddings.flatten().to_numpy().reshape(len(ids), -1)
        own, queries = np.flatnonzero(member), np.flatnonzero(~member)
        codes = np.frombuffer(b"".join(table.column("codes").drop_null().to_pylist()), np.uint8).reshape(len(own), len(quantiser.value.codes))
        which, errors = table.column("list")[0].as_py(), table.column("error").to_numpy()[own]
        links, joining, root = np.zeros(len(ids), np.int64), [], np.arange(len(ids))
        for start in range(0, len(queries) if len(own) else 0, 256):
            some = queries[start : start + 256]
            near = quantiser.value.distances(vectors[some], which, codes) <= quantiser.value.reach + errors
            # Vectors of one list meet twice; the one with the smaller id asks.
            near &= ~home[some][:, None] | (ids[some][:, None] < ids[own])
            there = np.flatnonzero(near.any(axis=0))
            q, m = np.nonzero(near[:, there] & (vectors[some] @ vectors[own[there]].T >= MIN_COSINE))
            q, m = some[q], own[there[m]]
            links += np.bincount(q, copies[m], len(ids)).astype(np.int64) + np.bincount(m, copies[q], len(ids)).astype(np.int64)
            joining.append(_joining(q, m, root))
        linked, tree = np.flatnonzero(links), np.concatenate([np.zeros((0, 2), np.int64), *joining])
        return pa.table(
            {
                "vec_id": np.concatenate([ids[linked], ids[tree[:, 0]]]),
                "other": pa.concat_arrays([pa.nulls(len(linked), pa.int64()), pa.array(ids[tree[:, 1]])]),
                "links": np.concatenate([links[linked], np.zeros(len(tree), np.int64)]),
            }
        )

    return run


def _joining(a: np.ndarray, b: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Just enough of the pairs to keep the linked rows together; ``root`` holds each row's group so far."""
    chosen = []
    while True:
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
        if not len(a):
            return np.array(chosen, np.int64).reshape(-1, 2)
        # One pair per group is enough for a turn, as each joins its group to another.
        first = np.unique(root[a], return_index=True)[1]
        parent = {}

        def top(x: int) -> int:
            while x in parent:
                above = parent[x]
                parent[x] = parent.get(above, above)
                x = above
            return x

        for x, y in zip(a[first].tolist(), b[first].tolist()):
            low, high = sorted((top(int(root[x])), top(int(root[y]))))
            if low != high:
                parent[high] = low
                chosen.append((x, y))
        moved = np.arange(len(root))
        for x in parent:
            moved[x] = top(x)
        root[:] = moved[root]


def link_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors of one label whose cosine is at least 0.98.

    ``vectors`` has ``vec_id`` (unique long), ``embedding`` (array of numbers, one
    length for all) and ``label`` (int).  Returns one row per vector: ``vec_id``,
    ``n_links``, ``component_id`` (the smallest id reachable over links) and ``kept``
    (true for that id itself).  A null label, and a vector that is null, empty or zero
    or holds null or non-finite components, links with nothing.  Equal vectors are
    searched once and counted as many times as they occur.  The centres and codes are
    fitted on at most :data:`FIT_SAMPLE` vectors; all vectors are indexed and searched.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "vector-links")
    limit_batches(spark)
    values = F.col("embedding").cast("array<double>")
    usable = F.expr(
        "label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
        " and exists(embedding, x -> x <> 0)"
    )
    rows = vectors.select("vec_id", "label", values.alias("embedding"))
    rows = scratch.write(
        rows.withColumn("key", F.when(F.coalesce(usable, F.lit(False)), F.sha2(F.to_json(F.struct("label", "embedding")), 256))), "rows"
    )
    distinct = scratch.write(
        rows.where("key is not null")
        .groupBy("key")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding")),
        "distinct",
    )
    sample = distinct.orderBy(F.xxhash64("vec_id")).limit(FIT_SAMPLE).select("embedding").toArrow()
    if sample.num_rows == 0:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    # Only vectors of one label meet, so the largest label says how many lists there are to be.
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
    lists = min(MAX_LISTS, sample.num_rows, largest // MEMBERS_PER_LIST + 1)
    quantiser = spark.sparkContext.broadcast(Quantiser.fit(_unit_vectors(sample.column("embedding").combine_chunks()), lists))

    loads = distinct.select("label", "embedding").mapInArrow(_loads(quantiser), "label int, list int, members long, queries long")
    loads = loads.groupBy("label", "list").agg(F.sum("members").alias("members"), F.sum("queries").alias("queries"))
    large = loads.where(F.greatest("members", "queries") > PART_MEMBERS)
    parts = {(r.label, r.list): (-(-r.members // PART_MEMBERS), -(-r.queries // PART_MEMBERS)) for r in large.toLocalIterator()}
    visits = distinct.select("vec_id", "label", "copies", "embedding").mapInArrow(
        _visits(quantiser, spark.sparkContext.broadcast(parts)), ENTRIES
    )
    found = scratch.write(
        visits.groupBy("label", "list", "part", "asking").applyInArrow(_search(quantiser), "vec_id long, other long, links long"), "found"
    )
    links = found.where("other is not null").select(F.col("vec_id").alias("a"), F.col("other").alias("b"))
    groups = connected_components(links, Scratch(spark, "vector-groups"))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = (
        distinct.select("key", "copies", "vec_id")
        .join(counts, "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
    result = rows.select("vec_id", "key").join(classes, "key", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
