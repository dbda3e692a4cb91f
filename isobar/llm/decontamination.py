"""Finding passages of benchmark items inside documents.

A passage as long as an item that resembles it to 75% holds a run of the item's
five-word shingles, long enough for one of them to start at a sampled place.  Such
seeds place windows of the item's size.  A window's SimHash must then lie near the
item's, found through blocks of bits, and the two sets of shingles are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.scratch import Scratch
from isobar.operators.joins import join_small

SIMILARITY_PERCENT = 75
SEED_STEP = 4
BITS = 64
# Fingerprints of texts with 75% similarity differ in 11 bits on average, with a deviation of 3.
RADIUS = 25
WHITE = r"' \t\n\u000b\f\r'"
# A text's words, and the shingle that starts at word i.
WORDS = rf"split(btrim(lower(coalesce(text, '')), {WHITE}), '[ \\t-\\r]+')"
SHINGLE = "xxhash64(words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])"


def _shingles(first: str, last: str, step: int = 1) -> str:
    """Places and hashes of the shingles that start at words ``first`` to ``last``."""
    return f"if({last} >= {first}, transform(sequence({first}, {last}, {step}), i -> struct(i as place, {SHINGLE} as shingle)), array())"


def _fingerprints(features: DataFrame, *keys: str) -> DataFrame:
    """SimHash of each group's shingles, weighted by how often they occur.

    Bit k is set if shingles with that bit outweigh those without.
    """
    sums = [F.sum(F.expr(f"n * (2 * (shiftright(shingle, {k}) & 1) - 1)")).alias(f"b{k}") for k in range(BITS)]
    bits = " | ".join(f"if(b{k} > 0, shiftleft(1L, {k}), 0L)" for k in range(BITS))
    return features.groupBy(*keys).agg(*sums).select(*keys, F.expr(bits).alias("print"))


def _blocks(prints: DataFrame) -> DataFrame:
    """One row per block of bits: fingerprints within the radius agree in one block at least."""
    edges = [k * BITS // (RADIUS + 1) for k in range(RADIUS + 2)]
    values = [f"shiftrightunsigned(print, {a}) & {(1 << (b - a)) - 1}L" for a, b in zip(edges, edges[1:])]
    return prints.select("*", F.posexplode(F.array(*map(F.expr, values))).alias("block", "bits"))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item, or a passage of its size that is 75% similar.

    ``docs`` has a unique long ``doc_id`` and ``text``; ``benchmark`` has ``item_id``
    and ``text``.  Words are parted by ASCII white space and compared in lower case.
    Similarity is the Jaccard similarity of five-word shingles, each counted as often
    as it occurs.  Returns one row per document and item found: ``doc_id, item_id,
    start_word, similarity`` of the most similar window, the first among equals.
    Items and documents of under five words, null texts included, match nothing;
    items with equal texts are all reported.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "passages")
    items = benchmark.where("item_id is not null").select("item_id", F.expr(WORDS).alias("words")).where("size(words) >= 5")
    items = items.select("item_id", F.size("words").alias("item_words"), F.explode(F.expr(_shingles("0", "size(words) - 5"))).alias("s"))
    items = scratch.write(items.select("item_id", "item_words", "s.place", "s.shingle").distinct(), "items")
    # The shortest run of shingles that a similar passage shares with an item bounds the step between seeds.
    shortest = items.agg(F.min(F.expr("item_words - 4 - floor((item_words - 4) / 4)"))).first()[0]
    step = max(1, min(SEED_STEP, shortest or SEED_STEP))

    texts = docs.select("doc_id", "text")
    words = texts.select("doc_id", F.expr(WORDS).alias("words"))
    seeds = words.select("doc_id", F.size("words").alias("n_words"), F.explode(F.expr(_shingles("0", "size(words) - 5", step))).alias("s"))
    seeds = seeds.select("doc_id", "n_words", F.col("s.place").alias("found_at"), F.col("s.shingle").alias("shingle"))
    start = "greatest(0, least(found_at - place, n_words - item_words))"
    windows = join_small(seeds, items, "shingle").select("doc_id", "item_id", "item_words", F.expr(start).alias("start_word")).distinct()
    windows = scratch.write(windows, "windows")

    per_doc = windows.groupBy("doc_id").agg(F.collect_set(F.struct("start_word", "item_words")).alias("spans"))
    inside = join_small(texts, per_doc, "doc_id").select("doc_id", "spans", F.expr(WORDS).alias("words"))
    inside = inside.select("doc_id", "words", F.explode("spans").alias("span"))
    last = "least(span.start_word + span.item_words, size(words)) - 5"
    inside = inside.select("doc_id", "span.*", F.explode(F.expr(_shingles("span.start_word", last))).alias("s"))
    span = ["doc_id", "start_word", "item_words"]
    features = scratch.write(inside.groupBy(*span, F.col("s.shingle").alias("shingle")).agg(F.count("*").alias("n")), "features")
    item_features = items.groupBy("item_id", "item_words", "shingle").agg(F.count("*").alias("n"))

    prints = windows.join(_fingerprints(features, *span), span)
    item_prints = _fingerprints(item_features, "item_id", "item_words").select("item_id", F.col("print"))
    near = (
        _blocks(prints)
        .join(_blocks(item_prints).withColumnRenamed("print", "item_print"), ["item_id", "block", "bits"])
        .where(f"bit_count(print ^ item_print) <= {RADIUS}")
        .select("item_id", *span)
        .distinct()
    )
    shared = (
        near.join(features, span)
        .join(item_features.select("item_id", "shingle", F.col("n").alias("n_item")), ["item_id", "shingle"], "left")
        .groupBy("item_id", *span)
        .agg(F.sum("n").alias("n"), F.sum(F.expr("least(n, coalesce(n_item, 0))")).alias("both"))
        .withColumn("similarity", F.expr("both / (n + item_words - 4 - both)"))
        .where(f"100 * both >= {SIMILARITY_PERCENT} * (n + item_words - 4 - both)")
    )
    best = F.max(F.struct("similarity", (-F.col("start_word")).alias("before"))).alias("best")
    return shared.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.before")).alias("start_word"), F.col("best.similarity").alias("similarity")
    )
