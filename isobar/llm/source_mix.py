"""A training mix of sources in target proportions, from a low-discrepancy schedule.

Slots of the mix are numbered 0, 1, ...  A slot's van der Corput point, its number's
binary digits mirrored at the point, falls into the share of one source, so that every
stretch of the mix has nearly the target proportions.  Each source's documents, shuffled, form one
long line of words that is cut into equal blocks.  The source's first slot gets its
first block, and so on, starting again where the line ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.scratch import Scratch
from isobar.operators.joins import join_small

WEIGHTS = (5, 2, 1)
# Words of the mix, as a share of the words of all documents.
SHARE = 1.5
# How often a source may be used at most.
REPEATS = 2
BLOCK_WORDS = 512
WORD = r"[^\x20\x09-\x0D]+"
# Parts that a source's documents and slots are cut into, to number them in parallel.
PARTS = 4_096
# Binary digits of a slot's number.
DIGITS = 48


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that the mix takes of each source; ``sizes`` has ``source`` and ``size``.

    Sources in order of code points, null last, weigh 5, 2, 1, 5, ...  What a source's
    limit leaves over goes to the others by weight.  Returns ``source, number`` (in
    that order), ``source_size, target``, and ``words``, the target as a whole number.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    sources = sources.withColumn("number", F.row_number().over(in_order) - 1).select(
        "*", weights[F.col("number") % len(WEIGHTS)].alias("weight"), (F.col("source_size") * REPEATS).alias("limit")
    )
    # Sources in the order in which a rising level, the words per unit of weight, takes them to their limits.
    # The level that fits the sources from here on, with those before at their limits, is greatest where it is right.
    everything, fills = Window.partitionBy(), Window.orderBy(F.col("limit") / F.col("weight"), "number")
    full = F.sum("limit").over(fills.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("limit")
    open_weight = F.sum("weight").over(fills.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    sources = sources.withColumn("level", (F.sum("source_size").over(everything) * SHARE - full) / open_weight)
    target = F.least(F.col("limit").cast("double"), F.col("weight") * F.max("level").over(everything))
    return sources.withColumn("target", target).select("source", "number", "source_size", "target", F.round("target").cast("long").alias("words"))


def _with_start(rows: DataFrame, part: Column, order: list, amount: str) -> DataFrame:
    """Add ``start``: the sum of ``amount`` over the source's rows before this one.

    ``part`` cuts a source into parts, by which ``order`` sorts first.  Parts are added up
    before rows are, so that no task gets all rows of one source.
    """
    rows = rows.withColumn("part", part)
    before = Window.unboundedPreceding, -1
    parts = rows.groupBy("number", "part").agg(F.sum(amount).alias("total"))
    earlier = F.sum("total").over(Window.partitionBy("number").orderBy("part").rowsBetween(*before))
    parts = parts.select("number", "part", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    within = F.sum(amount).over(Window.partitionBy("number", "part").orderBy(*order).rowsBetween(*before))
    return rows.withColumn("start", F.coalesce(within, F.lit(0))).join(parts, ["number", "part"]).withColumn(
        "start", F.col("start") + F.col("earlier")
    ).drop("part", "earlier")


def schedule(sources: DataFrame) -> DataFrame:
    """The slots of the mix: ``slot``, the source's ``number``, and ``block``, counted from 0 within the source."""
    spark = sources.sparkSession
    slots = sources.agg(F.sum(F.ceil(F.col("words") / BLOCK_WORDS))).first()[0] or 0
    running = F.sum("words").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("words").over(Window.partitionBy())
    shares = sources.where("words > 0").select("number", ((running - F.col("words")) / total).alias("low"), (running / total).alias("high"))
    # Points and shares meet cell by cell; points fill all cells evenly, however large a share is.
    shares = shares.select("*", F.explode(F.sequence(F.floor(F.col("low") * PARTS), F.ceil(F.col("high") * PARTS) - 1)).alias("cell"))
    mirrored = F.conv(F.reverse(F.lpad(F.bin("slot"), DIGITS, "0")), 2, 10).cast("double") / float(1 << DIGITS)
    points = spark.range(slots).select(F.col("id").alias("slot"), mirrored.alias("point"), F.lit(1).alias("one"))
    taken = points.withColumn("cell", F.floor(F.col("point") * PARTS)).join(shares, "cell").where("low <= point and point < high")
    stretch = F.floor(F.col("slot") / F.lit(-(-max(slots, 1) // PARTS)))
    return _with_start(taken.select("slot", "number", "one"), stretch, ["slot"], "one").select("slot", "number", F.col("start").alias("block"))


def mix_sources(documents: DataFrame, seed: int = 13) -> DataFrame:
    """The mix, one row per run of words that a slot takes from a document.

    ``documents`` has ``doc_id``, ``source`` and ``text``.  Returns ``row`` (a number for
    each row of ``documents``), ``doc_id, size`` (words), ``source, source_size, target``,
    ``slot``, ``start`` (the run's first word) and ``words``.  Slots in order, and within a slot the runs by
    ``line_start``, make up the mix.  A source takes exactly its target, rounded, and a
    document is taken at most twice in whole.  Where a source has a slot too many, it stays
    empty; its blocks beyond its last slot have a null ``slot`` and come last.

    A document without words, or of which nothing is taken, has one row with 0 ``words``.
    Null texts have no words; documents with a null source form a source.  Repeated rows
    are documents of their own.  The shuffle depends on ids and ``seed`` only, so reruns agree.
    """
    scratch = Scratch(documents.sparkSession, "source-mix")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    docs = scratch.write(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", size.alias("size")), "sizes")
    sources = scratch.write(source_targets(docs), "sources")
    named = sources.withColumnRenamed("source", "name")
    docs = join_small(docs, named, docs["source"].eqNullSafe(named["name"])).drop("name")
    chance = F.xxhash64("doc_id", F.lit(seed))
    placed = _with_start(docs.withColumn("chance", chance), F.pmod("chance", F.lit(PARTS)), ["chance", "doc_id", "size"], "size")

    # Where the line is used again, a document's words have a second place on it.
    again = F.sequence(F.lit(0), F.lit(REPEATS - 1))
    places = F.transform(again, lambda turn: F.col("start") + turn * F.col("source_size"))
    runs = placed.select("*", F.explode(F.filter(places, lambda place: (F.col("size") > 0) & (place < F.col("words")))).alias("place"))
    end = F.least(F.col("place") + F.col("size"), F.col("words"))
    blocks = F.sequence(F.floor(F.col("place") / BLOCK_WORDS), F.floor((F.col("end") - 1) / BLOCK_WORDS))
    runs = runs.withColumn("end", end).select("row", "number", "place", "end", F.explode(blocks).alias("block"))
    first = F.greatest("place", F.col("block") * BLOCK_WORDS)
    runs = runs.join(schedule(sources), ["number", "block"], "left").select(
        "row", "slot", first.alias("line_start"), (first - F.col("place")).alias("start"), (F.least("end", (F.col("block") + 1) * BLOCK_WORDS) - first).alias("words")
    )
    return docs.drop("number", "words").join(runs, "row", "left").withColumn("words", F.coalesce("words", F.lit(0)))
