"""URL filtering by rules, and by the words in host names and paths elsewhere."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.llm.scratch import Scratch, limit_batches
from isobar.llm.words import text_chunks
from isobar.operators.joins import join_small

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Greatest length of the words that host names are split into.
WORD_LETTERS = 20
MARKUP = re.compile(r"<(script|style)\b.*?</\1\s*>|<[^>]*>|&#?\w+;", re.S | re.I)
LETTERS = re.compile("[a-z]+")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, "text"):
        words = Counter()
        for text in chunk.column("text").to_pylist():
            words.update(LETTERS.findall(MARKUP.sub(" ", text or "").lower()))
        rows = [(word, n) for word, n in words.items() if len(word) <= WORD_LETTERS]
        yield pa.record_batch({"word": pa.array([w for w, _ in rows], pa.string()), "n": pa.array([n for _, n in rows], pa.int64())})


def word_frequencies(pages: DataFrame) -> DataFrame:
    """All words of all pages' text with their counts: rows ``word, n``."""
    limit_batches(pages.sparkSession)
    words = pages.select(F.col("html").alias("text")).mapInArrow(_count_words, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n"))


class Segmenter:
    """Splits names into their likeliest words; ``total`` counts all words where ``counts`` holds only some."""

    def __init__(self, counts: dict[str, int], total: int | None = None):
        total = (sum(counts.values()) if total is None else total) + 1
        self.cost = {word: -math.log(n / total) for word, n in counts.items()}
        self.unknown = math.log(total) + 5

    def split(self, name: str) -> list[str]:
        """The cheapest split (Viterbi); a stretch of unknown letters costs more per letter than any word."""
        best, back = [0.0], [0]
        for end in range(1, len(name) + 1):
            found = [(best[end - 1] + self.unknown, end - 1)]
            for start in range(max(0, end - WORD_LETTERS), end):
                cost = self.cost.get(name[start:end])
                if cost is not None:
                    found.append((best[start] + cost, start))
            cost, start = min(found)
            best.append(cost)
            back.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[back[end] : end])
            end = back[end]
        return words[::-1]


def _names(host: str) -> list[str]:
    """The stretches of letters of a host name, without the top-level domain."""
    return [part for name in host.split(":")[0].split(".")[:-1] for part in LETTERS.findall(name)]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All that could be a word of a host name."""
    for batch in batches:
        hosts = batch.column("host").to_pylist()
        found = [{n[i:j] for n in _names(host) for i in range(len(n)) for j in range(i + 1, min(len(n), i + WORD_LETTERS) + 1)} for host in hosts]
        yield pa.record_batch({"host": batch.column("host"), "pieces": pa.array([sorted(some) for some in found], pa.list_(pa.string()))})


def host_words(hosts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The words that each host name splits into: rows ``host, host_words``.

    ``hosts`` has distinct names, and ``dictionary`` words with their counts ``n``.
    Each name is split by the words that it can hold, so the dictionary may be of any size.
    """
    total = dictionary.agg(F.sum("n")).first()[0] or 0

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = []
            for host, known in zip(batch.column("host").to_pylist(), batch.column("known").to_pylist()):
                segmenter = Segmenter({word["word"]: word["n"] for word in known or []}, total)
                words.append([word for name in _names(host) for word in segmenter.split(name)])
            yield pa.record_batch({"host": batch.column("host"), "host_words": pa.array(words, pa.list_(pa.string()))})

    pieces = hosts.mapInArrow(_pieces, "host string, pieces array<string>").select("host", F.explode("pieces").alias("word"))
    known = pieces.join(dictionary, "word").groupBy("host").agg(F.collect_list(F.struct("word", "n")).alias("known"))
    return hosts.join(known, "host", "left").select("host", "known").mapInArrow(split, "host string, host_words array<string>")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A URL's host, A-Z lower-cased, and its path; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), UPPER, LOWER), F.regexp_extract(text, parts, 2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as its place in ``rules`` (else null).

    A rule ``(verdict, "host/path")`` fits its host and all subdomains if the path starts with the rule's.
    """
    fits = []
    for i in sorted(range(len(rules)), key=lambda i: -len(rules[i][1])):
        rule_host, slash, rest = rules[i][1].partition("/")
        same = (host == rule_host) | host.endswith("." + rule_host)
        fits.append(F.when(same & path.startswith(slash + rest), F.lit(i)))
    return F.coalesce(*fits, F.lit(None).cast("int"))


def filter_urls(
    pages: DataFrame, rules: list[tuple[str, str]], frequencies: DataFrame | dict[str, int], unwanted: tuple[str, ...] = ()
) -> DataFrame:
    """Judge every URL: rows ``page_id, host, path, rule, verdict, block_odds``.

    Rules decide first.  Any other URL is judged by naive Bayes over its words: those
    that its host name splits into, and those of its path.  The classifier learns from
    all URLs, where those with one of the ``unwanted`` words speak for blocking and
    the others for allowing, so it also blocks for words that often stand beside
    unwanted ones.  Rules teach it nothing: a rule for one section of a site would
    speak against that section's name everywhere.  With no unwanted word, it allows.
    ``block_odds`` is its log odds.  Every word counts, however rare.  A null URL or one without ``://`` has an empty host
    and path.
    """
    spark = pages.sparkSession
    scratch = Scratch(spark, "url-filter")
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("rule_no", matching_rule(F.col("host"), F.col("path"), rules))
    parsed = scratch.write(parsed.withColumn("row", F.monotonically_increasing_id()), "parsed")
    if isinstance(frequencies, dict):
        frequencies = spark.createDataFrame(list(frequencies.items()), "word string, n long")
    frequencies = scratch.write(frequencies, "frequencies")
    most = frequencies.agg(F.max("n")).first()[0] or 1
    added = spark.createDataFrame([(word, most) for word in set(unwanted)], "word string, n long")
    dictionary = frequencies.union(added.join(frequencies, "word", "left_anti"))
    hosts = scratch.write(host_words(parsed.select("host").distinct(), dictionary), "hosts")
    path_words = F.regexp_extract_all(F.lower("path"), F.lit("([a-z]+)"), F.lit(1))
    words = join_small(parsed, hosts, "host").select("row", F.concat("host_words", path_words).alias("words"))
    split = scratch.write(words, "words")

    verdicts = F.array(*(F.lit(verdict) for verdict, _ in rules))
    blocked = F.arrays_overlap("words", F.array(*map(F.lit, unwanted)).cast("array<string>"))
    seen = split.select(blocked.cast("int").alias("blocked"), "words")
    texts = seen.agg(F.sum("blocked"), F.sum(1 - F.col("blocked"))).first()
    counted = seen.select("blocked", F.explode("words").alias("word")).groupBy("word")
    counts = scratch.write(counted.agg(F.sum("blocked").alias("block"), F.sum(1 - F.col("blocked")).alias("allow")), "counts")
    block, allow, known = (n or 0 for n in counts.agg(F.sum("block"), F.sum("allow"), F.count("*")).first())
    rest = math.log(allow + known + 1) - math.log(block + known + 1)
    weights = counts.select("word", (F.log(F.col("block") + 1) - F.log(F.col("allow") + 1) + rest).alias("weight"))
    prior = math.log(((texts[0] or 0) + 1) / ((texts[1] or 0) + 1))
    odds = join_small(split.select("row", F.explode("words").alias("word")), weights, "word").groupBy("row").agg(F.sum("weight").alias("odds"))
    judged = parsed.join(odds, "row", "left").withColumn("block_odds", F.coalesce("odds", F.lit(0.0)) + prior)
    own = F.when(F.col("block_odds") > 0, "block").otherwise("allow")
    names = F.array(*(F.lit(rule) for _, rule in rules))
    return judged.select(
        "page_id", "host", "path", F.get(names, "rule_no").alias("rule"), F.coalesce(F.get(verdicts, "rule_no"), own).alias("verdict"), "block_odds"
    )
