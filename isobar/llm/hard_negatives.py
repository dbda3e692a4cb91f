"""Hard negatives for training embeddings: rows of another label that score nearly as high as a positive.

Anchors meet all rows block by block.  Of each vector's segments, the mean and the
deviation (the length of what the mean leaves) are kept.  The inner product of two
segments is their means' product, give or take the product of their deviations, so
few numbers bound a whole score.  Rows that no anchor of a batch can want are left out;
the others are bounded again over finer segments, and scored exactly at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.scratch import Scratch
from isobar.llm.whole_vectors import inner_products, matrix, whole_numbers

# Positives per anchor, and negatives per positive.
LISTED = 5
# Rows, and anchors, that meet in one task.
BLOCK = 4_096
# Anchors and rows that are compared at once within a task.
ANCHOR_BATCH, ROW_BATCH = 128, 2_048
# Segments per vector at each step of refinement.
SEGMENTS = (2, 8, 32)

FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


@dataclass
class _Vectors:
    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    summaries: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def read(cls, table: pa.Table) -> _Vectors:
        values = matrix(table.column("vector"))
        return cls(table.column("vec_id").to_numpy(), table.column("label").to_numpy(), values, _summaries(values.astype(float)))

    def take(self, rows) -> _Vectors:
        return _Vectors(self.ids[rows], self.labels[rows], self.values[rows], [(m[rows], d[rows]) for m, d in self.summaries])


def _summaries(values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Means and deviations of all segments, coarse to fine; means are scaled by the root of the segment's length."""
    levels = []
    for segments in (n for n in SEGMENTS if n < values.shape[1]):
        starts = np.arange(segments) * values.shape[1] // segments
        lengths = np.diff(np.append(starts, values.shape[1]))
        means = np.add.reduceat(values, starts, axis=1) / lengths
        rest = values - np.repeat(means, lengths, axis=1)
        levels.append((means * np.sqrt(lengths), np.sqrt(np.add.reduceat(rest**2, starts, axis=1))))
    return levels


def within_bounds(anchors: _Vectors, rows: _Vectors, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Numbers of the rows whose score may lie between ``low`` and ``high`` of some anchor."""
    left = np.arange(len(rows.ids))
    lengths = [np.sqrt((v.values.astype(float) ** 2).sum(axis=1)) for v in (anchors, rows)]
    rounding = 1e-9 * (1 + lengths[0] * lengths[1].max(initial=0))[:, None]
    for (means, deviations), (row_means, row_deviations) in zip(anchors.summaries, rows.summaries):
        middle = means @ row_means[left].T
        spread = deviations @ row_deviations[left].T + rounding
        left = left[((middle + spread >= low[:, None]) & (middle - spread <= high[:, None])).any(axis=0)]
    return left


def _first_rows(anchors: _Vectors, rows: _Vectors, of: np.ndarray, low: np.ndarray, high: np.ndarray, other_label: bool):
    """For each query, its first rows by score and id between ``low`` and ``high``: queries, rows and scores.

    ``of`` is each query's anchor.  Once a query has all its rows, the last one's score is
    its new ``low``, so that ever more of the later rows are ruled out by their bounds.
    """
    query, row, score = (np.zeros(0, np.int64) for _ in range(3))
    low, n = low.copy(), len(anchors.ids)
    for start in range(0, len(rows.ids), ROW_BATCH):
        lowest, highest = np.full(n, np.inf), np.full(n, -np.inf)
        np.minimum.at(lowest, of, low)
        np.maximum.at(highest, of, high)
        some = rows.take(slice(start, start + ROW_BATCH))
        left = within_bounds(anchors, some, lowest, highest)
        some = some.take(left)
        allowed = anchors.ids[:, None] != some.ids
        if other_label:
            allowed &= anchors.labels[:, None] != some.labels
        scores = inner_products(anchors.values, some.values)[of]
        allowed = allowed[of] & (scores >= low[:, None]) & (scores <= high[:, None])
        if len(left) > LISTED:
            known = np.where(allowed, scores, np.iinfo(np.int64).min)
            allowed &= scores >= np.partition(known, -LISTED, axis=1)[:, -LISTED, None]
        q, r = np.nonzero(allowed)
        query, row, score = np.append(query, q), np.append(row, start + left[r]), np.append(score, scores[q, r])
        order = np.lexsort((rows.ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == LISTED - 1
        low[query[last]] = score[last]
        query, row, score = (column[rank < LISTED] for column in (query, row, score))
    return query, row, score


def _found(anchor_ids, positive_ids, positive_scores, ids, scores) -> pa.Table:
    names = [column.split()[0] for column in FOUND.split(", ")]
    return pa.table([pa.array(c, pa.int64()) for c in (anchor_ids, positive_ids, positive_scores, ids, scores)], names)


def _positives(asking: pa.Table, members: pa.Table) -> pa.Table:
    """Each anchor's first rows of its own label within one block."""
    found = [_found(*[[]] * 5)]
    if asking.num_rows and members.num_rows:
        anchors, rows = _Vectors.read(asking), _Vectors.read(members)
        for label in np.intersect1d(anchors.labels, rows.labels):
            own, same = anchors.take(anchors.labels == label), rows.take(rows.labels == label)
            for start in range(0, len(own.ids), ANCHOR_BATCH):
                some = own.take(slice(start, start + ANCHOR_BATCH))
                any_score = np.full(len(some.ids), np.iinfo(np.int64).max)
                query, row, score = _first_rows(some, same, np.arange(len(some.ids)), -any_score, any_score, False)
                nothing = pa.nulls(len(query), pa.int64())
                found.append(_found(some.ids[query], nothing, nothing, same.ids[row], score))
    return pa.concat_tables(found)


def _negatives(asking: pa.Table, members: pa.Table) -> pa.Table:
    """For each anchor and positive, the first rows of other labels within one block."""
    found = [_found(*[[]] * 5)]
    if asking.num_rows and members.num_rows:
        rows = _Vectors.read(members)
        for start in range(0, asking.num_rows, ANCHOR_BATCH):
            batch = asking.slice(start, ANCHOR_BATCH).combine_chunks()
            anchors, positives = _Vectors.read(batch), batch.column("positives").combine_chunks()
            of = positives.value_parent_indices().to_numpy()
            ids, high = (positives.flatten().field(name).to_numpy() for name in ("vec_id", "score"))
            # A negative has at least 80% of the positive's score.
            query, row, score = _first_rows(anchors, rows, of, -(-4 * high // 5), high, True)
            found.append(_found(anchors.ids[of[query]], ids[query], high[query], rows.ids[row], score))
    return pa.concat_tables(found)


def _ranked(found: DataFrame, *query: str) -> DataFrame:
    order = Window.partitionBy(*query).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= LISTED)


def mine_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """For every anchor and each of its first positives, the first hard negatives.

    ``vectors`` has ``vec_id`` (long), ``label`` (int) and ``embedding`` (array of
    numbers); ``is_anchor`` says which rows are anchors.  Scores are inner products of the
    embeddings in whole numbers (:func:`whole_numbers`); higher ones come first, then
    smaller ids.  The positives are an anchor's first 5 other rows of its label.  A hard
    negative has another label and 80 to 100% of the positive's score, so a positive with
    a score below 0 has none.  Returns ``anchor_id, positive_id, rank`` (from 1),
    ``negative_id, positive_score, negative_score``.

    Rows with a null label or an unusable vector take no part; vectors of different
    lengths do not meet.  Rows with one ``vec_id`` count as one, the first by label and
    vector.  Without rows or anchors the result is empty.  Anchors and rows meet in blocks of
    bounded size, whatever the labels, and only the first rows of each block leave it.
    """
    scratch = Scratch(vectors.sparkSession, "hard-negatives")
    rows = vectors.select("vec_id", F.struct("label", whole_numbers("embedding").alias("vector"), is_anchor.alias("anchor")).alias("row"))
    rows = rows.where("row.label is not null and row.vector is not null").groupBy("vec_id").agg(F.min("row").alias("row"))
    rows = scratch.write(rows.select("vec_id", "row.*"), "rows")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    blocks, askings = (-(-max(n, 1) // BLOCK) for n in (n_rows, n_anchors))
    width, place = F.size("vector").alias("width"), F.xxhash64("vec_id")

    def all_parts(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    members = rows.select("vec_id", "label", "vector", width, F.pmod(place, F.lit(blocks)).cast("int").alias("block"), all_parts(askings).alias("asking"))

    def meet(anchors: DataFrame, search) -> DataFrame:
        # Both sides come from one table, and a cogroup needs columns of its own on each.
        own = [F.col(name).alias(name) for name in anchors.columns]
        asking = anchors.select(*own, width, F.pmod(place, F.lit(askings)).cast("int").alias("asking"), all_parts(blocks).alias("block"))
        keys = ["width", "block", "asking"]
        return asking.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInArrow(search, FOUND)

    anchors = rows.where("anchor").select("vec_id", "label", "vector")
    positives = _ranked(meet(anchors, _positives), "anchor_id").groupBy(F.col("anchor_id").alias("vec_id"))
    positives = scratch.write(positives.agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")), "positives")
    return _ranked(meet(anchors.join(positives, "vec_id"), _negatives), "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
