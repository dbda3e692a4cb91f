"""Join of near-duplicate texts by the Jaccard similarity of their word shingles.

Two texts of at least 75% similarity must share a token within the first quarter
of their sorted shingles, whatever order the shingles are sorted in, as long as
it is one order for all texts.  Pairs are found through the first order and must
also pass two further orders before their whole sets are compared.  Where very many
texts share a token, sketches of their sets first rule out the pairs that differ too much.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from isobar.llm.components import connected_components
from isobar.llm.scratch import Scratch, limit_batches
from isobar.llm.words import mix, shingle_sets, text_chunks
from isobar.operators.joins import join_small

# Similarity of linked texts, in hundredths.
SIMILARITY_PERCENT = 75
# A shingle found in so many texts of one chunk counts as common.
COMMON_IN_CHUNK = 2
# Most common shingles that are sorted last; the rest only cost more comparisons.
COMMON_SHINGLES = 1 << 18
COUNT_CHUNK_BYTES = 8 << 20
# Prefix tokens of one bucket, on average, and pairs that one step looks at.
TOKENS_PER_BUCKET = 250_000
BUSY_TOKENS_PER_BUCKET = 25_000
PAIRS_AT_ONCE = 1 << 21
# A token that pairs its texts with more others than this, on average, is a busy one.
PARTNERS = 8
# Bits of a set's sketch, and pairs of sketches that one step looks at.
SKETCH_BITS = 1 << 10
SKETCHES_AT_ONCE = 1 << 17
# Pairs of texts that are tried at a time to link two groups.
TRIES = 8
# These are tried again while at least one in so many is a link.
WORTHWHILE = 10
ENTRY = np.dtype([("token", "<u4"), ("n", "<u4"), ("rest", "<u4"), ("id", "<i8"), ("group", "<i8")])
ORDER_SEEDS = (np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F))


def shared_tokens(n: np.ndarray | int) -> np.ndarray:
    """How many prefix tokens two similar texts share at least, by the smaller set's size."""
    return np.searchsorted([40, 80], n, "right") + 1


class CommonLast:
    """A global order of shingles: rare ones by hash, then common ones by frequency."""

    def __init__(self, shingles: np.ndarray, counts: np.ndarray):
        order = np.argsort(shingles)
        self.shingles, self.counts = shingles[order], counts[order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.shingles & np.uint64(len(self.maybe) - 1)] = True

    def prefix(self, shingles: np.ndarray, seed: np.uint64 | None = None) -> np.ndarray:
        """The first shingles of a sorted set, of which a similar text shares ``shared_tokens``."""
        n = len(shingles)
        size = n - -(-SIMILARITY_PERCENT * n // 100) + int(shared_tokens(n)) if n else 0
        common = self.maybe[shingles & np.uint64(len(self.maybe) - 1)]
        found = np.flatnonzero(common)
        counts = np.zeros(0, np.int64)
        if len(found):
            at = np.minimum(np.searchsorted(self.shingles, shingles[found]), len(self.shingles) - 1)
            hit = self.shingles[at] == shingles[found]
            common[found[~hit]] = False
            counts = self.counts[at[hit]]
        rare, frequent = shingles[~common], shingles[common]
        if seed is not None:
            rare = rare[np.argsort(mix(rare ^ seed))]
            frequent, counts = (x[np.argsort(mix(frequent ^ seed), kind="stable")] for x in (frequent, counts))
        if len(rare) >= size:
            return rare[:size]
        return np.concatenate([rare, frequent[np.argsort(counts, kind="stable")][: size - len(rare)]])


def _common_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, size=COUNT_CHUNK_BYTES):
        shingles = np.sort(np.concatenate(list(shingle_sets(chunk.column("text")))))
        starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1])[: len(shingles)])
        counts = np.diff(np.append(starts, len(shingles)))
        often = counts >= COMMON_IN_CHUNK
        yield pa.record_batch({"shingle": shingles[starts[often]].view(np.int64), "texts": counts[often]})


def common_shingles(texts: DataFrame) -> CommonLast:
    """The shingles that most texts share, counted over all texts.

    The list is bounded and only decides how shingles are sorted, never which
    texts are compared.
    """
    rows = (
        texts.select("text")
        .mapInArrow(_common_in_chunks, "shingle long, texts long")
        .groupBy("shingle")
        .agg(F.sum("texts").alias("texts"))
        .orderBy(F.desc("texts"), "shingle")
        .limit(COMMON_SHINGLES)
        .toPandas()
    )
    return CommonLast(rows["shingle"].to_numpy(np.int64).view(np.uint64), rows["texts"].to_numpy(np.int64))


def sketch(shingles: np.ndarray) -> bytes:
    """For each value of a shingle's last bits, whether an odd number of the set's shingles ends so.

    Two sets differ in at least as many shingles as their sketches differ in bits.
    """
    ends = (shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64)
    return np.packbits(np.bincount(ends, minlength=SKETCH_BITS) & 1).tobytes()


def _summaries(order):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            sets = list(shingle_sets(chunk.column("text")))
            yield pa.record_batch(
                {
                    "doc_id": chunk.column("doc_id"),
                    "n_shingles": np.array([len(s) for s in sets], np.int64),
                    "key_a": np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                    "key_b": np.array([mix(s ^ ORDER_SEEDS[0]).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                    "prefix": pa.array([order.value.prefix(s).tobytes() for s in sets], pa.binary()),
                    "sketch": pa.array([sketch(s) for s in sets], pa.binary()),
                }
            )

    return run


def _scatter(buckets: int, one_in: int):
    """Deal the prefix tokens of texts, or one in ``one_in`` of them, into buckets by token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                prefixes = part.column("prefix").to_pylist()
                tokens = np.frombuffer(b"".join(prefixes), np.uint64)
                sizes = np.array([len(p) // 8 for p in prefixes])
                place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                n = part.column("n_shingles").to_numpy()
                rows = np.zeros(len(tokens), ENTRY)
                rows["token"] = tokens
                rows["n"], rows["rest"] = np.repeat(n, sizes), np.repeat(n, sizes) - place - 1
                rows["id"] = np.repeat(part.column("doc_id").to_numpy(), sizes)
                rows["group"] = np.repeat(part.column("component").to_numpy(), sizes)
                bucket = (tokens >> np.uint64(32)) // np.uint64(one_in) % np.uint64(buckets)
                bucket[(tokens >> np.uint64(32)) % np.uint64(one_in) != 0] = buckets
                by = np.argsort(bucket, kind="stable")[: np.count_nonzero(bucket < buckets)]
                rows, bucket = rows[by], bucket[by].astype(np.int64)
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
                pieces = [rows[i:j].tobytes() for i, j in zip(cuts, np.append(cuts[1:], len(rows)))]
                yield pa.record_batch({"bucket": bucket[cuts], "entries": pa.array(pieces, pa.binary())})

    return run


def _least_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many shingles similar texts have in common at least, by the sizes of their sets."""
    return -(-SIMILARITY_PERCENT * (a + b) // (100 + SIMILARITY_PERCENT))


def _may_link(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Pairs of entries that, by their sizes and places of a shared token, can be similar."""
    a, b = x["n"].astype(np.int64), y["n"].astype(np.int64)
    least = _least_common(a, b)
    return (
        (100 * np.minimum(a, b) >= SIMILARITY_PERCENT * np.maximum(a, b))
        & (np.minimum(x["rest"], y["rest"]) + shared_tokens(np.minimum(a, b)) >= least)
        & (x["group"] != y["group"])
    )


def _runs(rows: np.ndarray, *fields: str) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the start and the end of the run of rows equal in some fields."""
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for field in fields:
        new[1:] |= rows[field][1:] != rows[field][:-1]
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(rows)))
    return np.repeat(starts, sizes), np.repeat(starts + sizes, sizes)


def _linkable(rows: np.ndarray, left: np.ndarray, right: np.ndarray, sketches: np.ndarray | None = None) -> np.ndarray:
    keep = _may_link(rows[left], rows[right])
    left, right = left[keep], right[keep]
    if sketches is not None:
        a, b = rows["n"][left].astype(np.int64), rows["n"][right].astype(np.int64)
        differ = np.bitwise_count(sketches[left] ^ sketches[right]).sum(axis=1, dtype=np.int64)
        keep = differ <= a + b - 2 * _least_common(a, b)
        left, right = left[keep], right[keep]
    left, right = rows[left], rows[right]
    ends = np.sort(np.stack([left["id"], right["id"]], axis=1), axis=1)
    return np.column_stack([ends, shared_tokens(np.minimum(left["n"], right["n"]))])


def _all_linkable(rows: np.ndarray, at_once: int, sketches: np.ndarray | None = None) -> list[np.ndarray]:
    """The pairs of sorted entries with the same token and different groups that can be similar."""
    other, end = _runs(rows, "token", "group")[1], _runs(rows, "token")[1]
    found, partners = [], end - other
    upto = np.cumsum(partners)
    i = 0
    while i < len(rows):
        j = max(i + 1, int(np.searchsorted(upto, upto[i] - partners[i] + at_once, "right")))
        left = np.repeat(np.arange(i, j), partners[i:j])
        place = np.arange(len(left)) - np.repeat(upto[i:j] - partners[i:j] - (upto[i] - partners[i]), partners[i:j])
        found.append(_linkable(rows, left, other[left] + place, sketches))
        i = j
    return found


def _counted(found: list[np.ndarray]) -> dict[str, np.ndarray]:
    """Every pair once, with the number of times it was found."""
    pairs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    starts = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]).any(axis=1))[: len(pairs)])
    shared = np.diff(np.append(starts, len(pairs)))
    return {"a": pairs[starts, 0], "b": pairs[starts, 1], "shared": shared, "needed": pairs[starts, 2]}


def _entries(table: pa.Table) -> np.ndarray:
    rows = np.frombuffer(b"".join(table.column("entries").to_pylist()), ENTRY)
    return rows[np.lexsort((rows["id"], rows["group"], rows["token"]))]


def _share_with_first(table: pa.Table) -> pa.Table:
    """Pairs of the texts that share a token of one bucket with the first of them."""
    rows = _entries(table)
    start = _runs(rows, "token")[0]
    right = np.flatnonzero(np.arange(len(rows)) > start)
    return pa.table(_counted([_linkable(rows, start[right], right)])).select(["a", "b"])


def _share_tokens(table: pa.Table) -> pa.Table:
    """Pairs of texts from different groups that share tokens of one bucket, with the number shared.

    The texts with a busy token are returned one by one instead, as ``a`` without ``b``.
    """
    rows = _entries(table)
    start, end = _runs(rows, "token")
    upto = np.append(0, np.cumsum(end - _runs(rows, "token", "group")[1]))
    busy = upto[end] - upto[start] > PARTNERS * (end - start)
    pairs = pa.table(_counted(_all_linkable(rows[~busy], PAIRS_AT_ONCE)))
    waiting = pa.table({"a": rows["id"][busy], "token": rows["token"][busy].astype(np.int64), "rest": rows["rest"][busy].astype(np.int64)})
    return pa.concat_tables([pairs, waiting], promote_options="default").select(["a", "b", "shared", "needed", "token", "rest"])


def _share_busy_tokens(table: pa.Table) -> pa.Table:
    """Pairs of texts from different groups that share busy tokens and have sketches close enough."""
    rows = np.zeros(table.num_rows, ENTRY)
    for field, column in {"token": "token", "n": "n_shingles", "rest": "rest", "id": "doc_id", "group": "component"}.items():
        rows[field] = table.column(column).to_numpy()
    sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(rows), -1)
    by = np.lexsort((rows["id"], rows["group"], rows["token"]))
    return pa.table(_counted(_all_linkable(rows[by], SKETCHES_AT_ONCE, sketches[by])))


def _between_groups(turn: int):
    """Pairs of texts that stand for their groups among the texts with a token.

    Every group meets the first one and the next one that have the token, so a token costs
    no more than two pairs per group.  For each token and in each turn, chance says which text
    stands for a group, so that large groups try many different pairs.
    """

    def run(table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table.column("entries").to_pylist()), ENTRY)
        chance = mix(rows["id"].astype(np.uint64) ^ mix(rows["token"].astype(np.uint64) << np.uint64(8) | np.uint64(turn % 256)))
        rows = rows[np.lexsort((chance, rows["group"], rows["token"]))]
        heads = rows[np.unique(_runs(rows, "token", "group")[0])]
        first, place = _runs(heads, "token")[0], np.arange(len(heads))
        left = np.concatenate([first[place > first], place[place > first + 1] - 1])
        right = np.concatenate([place[place > first], place[place > first + 1]])
        keep = _may_link(heads[left], heads[right])
        left, right = heads[left[keep]], heads[right[keep]]
        # The smaller group comes first, as in the order of the rows.
        columns = {"low": left["group"], "high": right["group"], "a": np.minimum(left["id"], right["id"]), "b": np.maximum(left["id"], right["id"])}
        return pa.table(columns)

    return run


def _compare(order):
    """Keep the pairs that pass the other orders' prefixes and then the similarity itself."""

    def in_both(x: np.ndarray, y: np.ndarray) -> int:
        together = np.sort(np.concatenate([x, y]))
        return np.count_nonzero(together[1:] == together[:-1])

    def similar(x: np.ndarray, y: np.ndarray) -> bool:
        for seed in ORDER_SEEDS:
            if not in_both(order.value.prefix(x, seed), order.value.prefix(y, seed)):
                return False
        both = in_both(x, y)
        return 100 * both >= SIMILARITY_PERCENT * (len(x) + len(y) - both)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text_b"):
            pairs = zip(shingle_sets(chunk.column("text_a")), shingle_sets(chunk.column("text_b")))
            keep = pa.array([similar(x, y) for x, y in pairs], pa.bool_())
            yield chunk.select(["a", "b"]).filter(keep)

    return run


def _linked(texts: DataFrame, pairs: DataFrame, order) -> DataFrame:
    """Those of the candidate pairs whose texts are similar."""
    left = join_small(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), pairs, "a")
    right = join_small(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), pairs.select("b").distinct(), "b")
    # A merge join can spill, however many pairs there are and however long their texts.
    return left.hint("merge").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(_compare(order), "a long, b long")


def _by_bucket(sets: DataFrame, one_in: int = 1) -> GroupedData:
    """The prefix tokens of all sets, or one token in ``one_in``, dealt into buckets."""
    spark = sets.sparkSession
    tokens = sets.agg(F.sum(F.octet_length("prefix")) / 8).first()[0] or 0
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), int(tokens / TOKENS_PER_BUCKET / one_in))
    dealt = sets.select("doc_id", "component", "n_shingles", "prefix").mapInArrow(
        _scatter(buckets, one_in), "bucket long, entries binary"
    )
    return dealt.groupBy("bucket")


def _some_candidates(sets: DataFrame, one_in: int) -> DataFrame:
    """Pairs ``a < b`` of texts with one of the others that share a prefix token, for one token in ``one_in``."""
    return _by_bucket(sets, one_in).applyInArrow(_share_with_first, "a long, b long").distinct()


def _candidates(sets: DataFrame, scratch: Scratch) -> DataFrame:
    """All pairs ``a < b`` of texts from different groups that share enough prefix tokens."""
    counted = "a long, b long, shared long, needed long"
    found = scratch.write(_by_bucket(sets).applyInArrow(_share_tokens, f"{counted}, token long, rest long"), "shared")
    waiting = found.where("b is null").select(F.col("a").alias("doc_id"), "token", "rest")
    buckets = 1 + waiting.count() // BUSY_TOKENS_PER_BUCKET
    busy = (
        waiting.join(sets.select("doc_id", "component", "n_shingles", "sketch"), "doc_id")
        .groupBy((F.col("token") % buckets).alias("bucket"))
        .applyInArrow(_share_busy_tokens, counted)
    )
    pairs = found.where("b is not null").select("a", "b", "shared", "needed").union(busy)
    pairs = pairs.groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.max("needed").alias("needed"))
    return pairs.where("shared >= needed").select("a", "b")


def _few_per_groups(sets: DataFrame, turn: int) -> DataFrame:
    """A few pairs ``a < b`` of texts, picked by chance, for any two groups with common tokens."""
    pairs = _by_bucket(sets).applyInArrow(_between_groups(turn), "low long, high long, a long, b long")
    chance = Window.partitionBy("low", "high").orderBy(F.xxhash64("a", "b"), "a", "b")
    return pairs.distinct().withColumn("place", F.row_number().over(chance)).where(F.col("place") <= TRIES).select("a", "b")


def similar_texts(docs: DataFrame) -> DataFrame:
    """Group texts that are linked by a shingle similarity of at least 75%.

    ``docs`` has a unique, non-null long ``doc_id`` and a string ``text``; other
    columns are ignored.  Words are runs of characters other than ASCII white
    space, A-Z lower-cased; a text's set holds its distinct runs of five words, or
    its whole sequence if shorter.  Returns one row per document: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id reachable over links.  A
    null, empty or blank text has no shingles and stands alone; an empty table
    gives an empty result.

    Equal sets are merged before the join.  Texts that share a token are first
    compared with one of them only; then, as long as that finds links, a few pairs of
    texts stand for their two groups.  At last all pairs that are still in different groups
    are compared, so that a large group of copies costs few comparisons while no link
    between groups is missed.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "similar-texts")
    limit_batches(spark)
    texts = docs.select("doc_id", "text")
    order = spark.sparkContext.broadcast(common_shingles(texts))
    summary = "doc_id long, n_shingles long, key_a long, key_b long, prefix binary, sketch binary"
    sets = scratch.write(texts.mapInArrow(_summaries(order), summary), "sets")

    equal = ["n_shingles", "key_a", "key_b"]
    one = [F.min(column).alias(column) for column in ("doc_id", "prefix", "sketch")]
    merged = scratch.write(sets.where("n_shingles > 0").groupBy(*equal).agg(*one), "merged")
    near = scratch.write(_some_candidates(merged.withColumn("component", F.col("doc_id")), one_in=4), "near")
    links, tried = scratch.write(_linked(texts, near, order), "near-links"), near

    def grouped(label: str) -> DataFrame:
        groups = connected_components(links, Scratch(spark, f"similar-texts-{label}")).withColumnRenamed("node", "doc_id")
        return merged.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))

    # A link joins two groups, however large, and spares all other pairs between them.
    for turn in itertools.count():
        few = scratch.write(_few_per_groups(grouped(f"few-{turn}"), turn).join(tried, ["a", "b"], "left_anti"), f"few-{turn}")
        found = scratch.write(_linked(texts, few, order), f"few-links-{turn}")
        links, tried = links.union(found), tried.union(few)
        if found.count() * WORTHWHILE <= few.count():
            break
    rest = scratch.write(_candidates(grouped("rest"), scratch).join(tried, ["a", "b"], "left_anti"), "rest")
    links = links.union(scratch.write(_linked(texts, rest, order), "rest-links"))
    groups = connected_components(links, Scratch(spark, "similar-texts-all"))

    classes = (
        merged.select(*equal, F.col("doc_id").alias("node"))
        .join(groups, "node", "left")
        .select(*equal, F.coalesce("component", "node").alias("component_id"))
    )
    result = (
        sets.join(classes, equal, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
    result = scratch.write(result, "result")
    scratch.drop("sets", "merged")
    return result
