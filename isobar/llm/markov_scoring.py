"""Scoring of texts by a hidden Markov language model trained on the corpus.

A latent state emits one of a fixed number of word classes, and a class emits its
words by their counts.  Texts are coded once, in blocks with a dictionary each;
word counts meet the dictionaries through a shuffle by word class, so no table that
grows with the vocabulary is ever broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.llm.scratch import Scratch, limit_batches
from isobar.llm.words import text_chunks, word_hashes

STATES = 8
# Word classes: the first bits of a word's hash.  A text's end is the last "word".
CLASS_BITS = 14
CLASSES = 1 << CLASS_BITS
END_HASH = np.uint64(0xFFFFFFFFFFFFFFFF)
# Dictionary entries that meet in one bucket, on average.
ENTRIES_PER_BUCKET = 1_000_000
BLOCK_BYTES = 4 << 20
# Expectation steps over one block to start from, and over the whole corpus.
FIRST_STEPS, FULL_STEPS = 20, 3
# Training cuts texts into sequences of so many words.
SEQUENCE = 96
SEQUENCES_AT_ONCE = 2048

BLOCKS = "block long, ids binary, held_out binary, sizes binary, words binary, hashes binary, counts binary"


def _classes(hashes: bytes | np.ndarray) -> np.ndarray:
    return (np.frombuffer(hashes, np.uint64) >> np.uint64(64 - CLASS_BITS)).astype(np.int64)


def _code_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of about :data:`BLOCK_BYTES` as places in a dictionary of their distinct words."""
    first = TaskContext.get().partitionId() << 40
    for block, chunk in enumerate(text_chunks(batches, size=BLOCK_BYTES), first):
        words, offsets = word_hashes(chunk.column("text"))
        words = np.insert(words, offsets[1:], END_HASH)
        sizes = np.diff(offsets) + 1
        by = np.argsort(words)
        new = np.append(True, words[by][1:] != words[by][:-1])
        hashes, places = words[by][new], np.empty(len(words), np.uint32)
        places[by] = np.cumsum(new) - 1
        held_out = chunk.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
        counts = np.bincount(places[~np.repeat(held_out, sizes)], minlength=len(hashes)).astype(np.uint32)
        ids = chunk.column("doc_id").to_numpy().astype(np.int64)
        columns = (ids, held_out, sizes.astype(np.uint32), places, hashes, counts)
        names = [part.split()[0] for part in BLOCKS.split(", ")]
        yield pa.record_batch([pa.array([block]), *(pa.array([x.tobytes()], pa.binary()) for x in columns)], names)


def _scatter(buckets: int):
    """Deal each dictionary into buckets of neighbouring word classes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, hashes, counts in zip(*(batch.column(c).to_pylist() for c in ("block", "hashes", "counts"))):
                hashes, counts = np.frombuffer(hashes, np.uint64), np.frombuffer(counts, np.uint32)
                bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
                ends = np.append(cuts[1:], len(bucket))
                pieces = lambda x: pa.array([x[i:j].tobytes() for i, j in zip(cuts, ends)], pa.binary())
                yield pa.record_batch(
                    {"bucket": bucket[cuts], "block": np.full(len(cuts), block), "hashes": pieces(hashes), "counts": pieces(counts)}
                )

    return run


def _total(table: pa.Table) -> pa.Table:
    """Corpus counts of each dictionary's words in one bucket, and a last row with the sums per class."""
    hashes = [np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()]
    counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table.column("counts").to_pylist()])
    words = np.concatenate(hashes)
    by = np.argsort(words)
    new = np.append(True, words[by][1:] != words[by][:-1])
    sums = np.add.reduceat(counts[by].astype(np.int64), np.flatnonzero(new))
    totals = np.empty(len(words), np.int64)
    totals[by] = sums[np.cumsum(new) - 1]
    known = sums > 0
    classes = _classes(words[by][new][known])
    used, inverse = np.unique(classes, return_inverse=True)
    per_class = np.stack([used, np.bincount(inverse, sums[known], len(used)).astype(np.int64), np.bincount(inverse, minlength=len(used))])
    pieces = np.split(totals, np.cumsum([len(h) for h in hashes])[:-1])
    return pa.table(
        {
            "block": pa.concat_arrays([table.column("block").combine_chunks(), pa.nulls(1, pa.int64())]),
            "bucket": pa.array([table.column("bucket")[0].as_py()] * (len(pieces) + 1)),
            "totals": pa.array([p.tobytes() for p in pieces] + [per_class.tobytes()], pa.binary()),
        }
    )


@dataclass
class Model:
    """Start, move and emission probabilities; emissions have one row per word class."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def of(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray, unigram: np.ndarray) -> Model:
        """The model that fits expected counts, smoothed by the corpus shares of the classes."""
        emit = emit + unigram[:, None] * (1 + 0.001 * emit.sum(axis=0))
        move, start = move + 0.1, start + 0.1
        return cls(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))

    def log_likelihood(self, classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """log10 probability of each whole class sequence, by the scaled forward recursion."""
        by = np.argsort(-sizes, kind="stable")
        begins, sizes = (np.cumsum(sizes) - sizes)[by], sizes[by]
        total, state = np.zeros(len(sizes)), np.repeat(self.start[None, :], len(sizes), axis=0)
        for step in range(int(sizes[0]) if len(sizes) else 0):
            n = int(np.searchsorted(-sizes, -step, "left"))
            state = (state[:n] @ self.move if step else state) * self.emit[classes[begins[:n] + step]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(total))
        out[by] = total
        return out

    def expected_counts(self, classes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions over all sequences (one Baum-Welch step)."""
        pieces = -(-sizes // SEQUENCE)
        place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        lengths = np.minimum(np.repeat(sizes, pieces) - place * SEQUENCE, SEQUENCE)
        begins = np.repeat(np.cumsum(sizes) - sizes, pieces) + place * SEQUENCE
        by = np.argsort(-lengths, kind="stable")
        start, move, emit = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((CLASSES, STATES))
        for i in range(0, len(by), SEQUENCES_AT_ONCE):
            own = by[i : i + SEQUENCES_AT_ONCE]
            self._count(classes, begins[own], lengths[own], start, move, emit)
        return start, move, emit

    def _count(self, classes, begins, lengths, start, move, emit) -> None:
        steps = int(lengths[0])
        alive = [int(np.searchsorted(-lengths, -step, "left")) for step in range(steps)]
        seen, forward, likely = [], [], []
        state = np.repeat(self.start[None, :], alive[0], axis=0)
        for step, n in enumerate(alive):
            seen.append(classes[begins[:n] + step])
            likely.append(self.emit[seen[-1]])
            state = (state[:n] @ self.move if step else state) * likely[-1]
            likely[-1] = likely[-1] / state.sum(axis=1, keepdims=True)
            state = state / state.sum(axis=1, keepdims=True)
            forward.append(state)
        weights = [forward[-1]]
        back = np.ones_like(forward[-1])
        for step in range(steps - 1, 0, -1):
            ahead = likely[step] * back
            n = alive[step]
            move += self.move * (forward[step - 1][:n].T @ ahead)
            back = np.ones_like(forward[step - 1])
            back[:n] = ahead @ self.move.T
            weights.append(forward[step - 1] * back)
        start += weights[-1].sum(axis=0)
        seen, weights = np.concatenate(seen[::-1]), np.concatenate(weights)
        for k in range(STATES):
            emit[:, k] += np.bincount(seen, weights[:, k], CLASSES)


def _training_part(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Classes and lengths of the texts of one block that are not held out."""
    sizes, held_out = np.frombuffer(row["sizes"], np.uint32).astype(np.int64), np.frombuffer(row["held_out"], bool)
    classes = _classes(row["hashes"])[np.frombuffer(row["words"], np.uint32)]
    return classes[~np.repeat(held_out, sizes)], sizes[~held_out]


SUMS = [f"s{k}" for k in range(STATES)]


def _expect(model: Model):
    """Expected counts of one task's blocks, as one row per class, move and start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, move, emit = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((CLASSES, STATES))
        for batch in batches:
            for i in range(batch.num_rows):
                for total, part in zip((start, move, emit), model.expected_counts(*_training_part(batch.slice(i, 1).to_pylist()[0]))):
                    total += part
        rows = np.concatenate([emit, move, start[None, :]])
        some = np.flatnonzero(rows.any(axis=1))
        yield pa.record_batch([pa.array(some), *(pa.array(rows[some, k]) for k in range(STATES))], ["part", *SUMS])

    return run


def train(blocks: DataFrame, class_counts: np.ndarray) -> Model:
    """Fit the model: first on one block, then on all training texts.

    Each full step adds up expected counts over all partitions; only sums of fixed
    size (classes times states) reach the driver.
    """
    unigram = (class_counts + 0.5) / (class_counts + 0.5).sum()
    rng = np.random.default_rng(7)
    noise = rng.gamma(1.0, size=(CLASSES, STATES))
    model = Model.of(np.ones(STATES), np.eye(STATES) * 20 + 1, unigram[:, None] * noise * CLASSES, unigram)
    first = blocks.select("block", "held_out", "sizes", "words", "hashes").orderBy(F.xxhash64("block"), "block").limit(1).collect()
    for row in first:
        classes, sizes = _training_part(row.asDict())
        for _ in range(FIRST_STEPS if len(sizes) else 0):
            model = Model.of(*model.expected_counts(classes, sizes), unigram)
    for _ in range(FULL_STEPS):
        parts = blocks.select("held_out", "sizes", "words", "hashes").mapInArrow(
            _expect(model), "part long, " + ", ".join(f"{s} double" for s in SUMS)
        )
        found = parts.groupBy("part").agg(*(F.sum(s).alias(s) for s in SUMS)).toPandas()
        sums = np.zeros((CLASSES + STATES + 1, STATES))
        sums[found["part"].to_numpy(int)] = found[SUMS].to_numpy(float)
        model = Model.of(sums[-1], sums[CLASSES:-1], sums[:CLASSES], unigram)
    return model


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _score(model: Model, class_counts: np.ndarray, class_words: np.ndarray):
    """Score the texts of blocks whose dictionaries have got their corpus counts."""
    n, v = int(class_counts.sum()), int(class_words.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                sizes = np.frombuffer(row["sizes"], np.uint32).astype(np.int64)
                begins = np.cumsum(sizes) - sizes
                words = np.frombuffer(row["words"], np.uint32)
                classes = _classes(row["hashes"])
                counts = np.concatenate([np.frombuffer(t["totals"], np.int64) for t in row["found"]])
                base = np.log10((counts + 0.5) / (n + 0.5 * (v + 1)))
                inside = np.log10((counts + 0.5) / (class_counts[classes] + 0.5 * (class_words[classes] + 1)))
                names = [part.split()[0] for part in SCORES.split(", ")]
                yield pa.record_batch(
                    [
                        pa.array(np.frombuffer(row["ids"], np.int64)),
                        pa.array(np.frombuffer(row["held_out"], bool)),
                        pa.array(sizes),
                        pa.array(np.add.reduceat((counts > 0)[words].astype(np.int64), begins)),
                        pa.array(np.full(len(sizes), n)),
                        pa.array(np.add.reduceat(base[words], begins)),
                        pa.array(np.add.reduceat(inside[words], begins) + model.log_likelihood(classes[words], sizes)),
                    ],
                    names,
                )

    return run


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """log10 probabilities of whole texts, learned from those that are not held out.

    Words are runs of characters other than ASCII white space, A-Z lower-cased, and
    every text ends with one more token.  Returns ``doc_id, held_out, n_tokens,
    n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (words drawn
    independently, counts smoothed by a half) and ``score`` (the Markov model).  A
    null or empty text is its end token alone; an empty table gives no rows.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "markov-scoring")
    limit_batches(spark)
    texts = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = scratch.write(texts.mapInArrow(_code_blocks, BLOCKS), "blocks")
    entries = blocks.agg(F.sum(F.octet_length("hashes")) / 8).first()[0] or 0
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), int(entries / ENTRIES_PER_BUCKET))
    dealt = blocks.select("block", "hashes", "counts").mapInArrow(_scatter(buckets), "bucket long, block long, hashes binary, counts binary")
    totals = scratch.write(dealt.groupBy("bucket").applyInArrow(_total, "block long, bucket long, totals binary"), "totals")

    class_counts, class_words = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for row in totals.where("block is null").toLocalIterator():
        classes, counts, words = np.frombuffer(row.totals, np.int64).reshape(3, -1)
        class_counts[classes] += counts
        class_words[classes] += words
    model = train(blocks, class_counts)

    found = totals.where("block is not null").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("bucket", "totals"))).alias("found"))
    coded = blocks.select("block", "ids", "held_out", "sizes", "words", "hashes")
    return coded.join(found, "block").drop("block").mapInArrow(_score(model, class_counts, class_words), SCORES)
