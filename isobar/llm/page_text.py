"""Main text of web pages, with the boilerplate that pages of a host share removed."""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.scratch import Scratch, limit_batches
from isobar.llm.url_filter import host_and_path
from isobar.llm.words import mix, text_chunks, word_hashes
from isobar.operators.joins import join_small

# Words of one run (a power of two); a repeated block is made of repeated runs.
RUN_WORDS = 8
# Different texts of a host that must share a run for it to count as repeated inside articles, and their least share.
ARTICLES, ARTICLE_SHARE = 3, 0.5

# What a block of text is: page furniture, text of no stated kind, or the article.
FURNITURE, PLAIN, ARTICLE = 0, 1, 2

TAGS = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|template|noscript|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?/][^>]*(?:>|$)|<[a-z][^>]*$",
    re.S | re.I,
)
INLINE = set(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
NOT_TEXT = set("nav footer aside form menu dialog button select head".split())
# Names on these speak of what else the page has.
HOLDS_ARTICLE = set("html body main article".split())
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement sponsored promo banner cookie cookies consent notice notices popup modal sidebar menu nav navbar navigation"
    " breadcrumb breadcrumbs footer comment comments disqus newsletter subscribe related share social complementary contentinfo"
    " comments-area comment-list comment-respond site-header site-footer site-navigation cookie-banner cookie-notice share-buttons social-share"
    " related-posts widget-area".split()
)


def _is_furniture(tag: str, attributes: str, inside_article: bool) -> bool:
    """Whether an element is no part of the text, by its tag or by one of its whole class names, its id or its role."""
    if tag in NOT_TEXT or (tag == "header" and not inside_article):
        return True
    if tag in HOLDS_ARTICLE or not attributes:
        return False
    return any(name in FURNITURE_NAMES for found in NAMES.findall(attributes) for name in "".join(found).lower().split())


def text_blocks(page: str) -> list[tuple[int, str]]:
    """The blocks of text of a page in order, each with its kind.

    Tags that are not closed end where their parent does, and a new paragraph ends the
    one before.  White space and line breaks inside a block become one space.
    """
    blocks, parts, open_tags, at = [], [], [], 0
    kind = PLAIN

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((kind, text))
        parts.clear()

    for found in TAGS.finditer(page):
        parts.append(page[at : found.start()])
        at = found.end()
        closing, tag = found[2], (found[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        if not tag or tag in INLINE or tag == "br":
            continue
        end_block()
        if tag in VOID:
            continue
        if closing or (tag == "p" and open_tags and open_tags[-1][0] == "p"):
            names = [name for name, _ in open_tags]
            if tag in names:
                del open_tags[len(names) - 1 - names[::-1].index(tag) :]
        if not closing:
            outer = open_tags[-1][1] if open_tags else PLAIN
            if outer != FURNITURE and _is_furniture(tag, found[4], outer == ARTICLE):
                outer = FURNITURE
            elif outer == PLAIN and tag in ("article", "main"):
                outer = ARTICLE
            open_tags.append((tag, outer))
        kind = open_tags[-1][1] if open_tags else PLAIN
    parts.append(page[at:])
    end_block()
    return blocks


def run_keys(tokens: np.ndarray) -> np.ndarray:
    """A key of the first :data:`RUN_WORDS` words of every suffix that has so many.

    Keys of 1, 2, 4, ... words follow from pairs of the keys before, as the ranks of a
    suffix array do, but are the same for all pages wherever they are read.
    """
    keys, length = tokens, 1
    while length < RUN_WORDS:
        keys = mix(keys[:-length] * np.uint64(0x9E3779B97F4A7C15) + keys[length:])
        length *= 2
    return keys


def covering_runs(sizes: np.ndarray, pages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs that cover every block: their blocks and where they start in the stream of words.

    ``sizes`` holds the words of each block, ``pages`` the ascending page numbers.  A block shorter
    than a run is covered by one that goes on into its neighbours; a page shorter than a run has none.
    """
    ends = np.cumsum(sizes)
    runs = np.where(sizes > 0, np.maximum(-(-sizes // RUN_WORDS), 1), 0)
    block = np.repeat(np.arange(len(sizes)), runs)
    place = (np.arange(len(block)) - np.repeat(np.cumsum(runs) - runs, runs)) * RUN_WORDS
    start = (ends - sizes)[block] + np.minimum(place, np.maximum(sizes[block] - RUN_WORDS, 0))
    first, last = (np.searchsorted(pages, pages, side) for side in ("left", "right"))
    start = np.minimum(start, ends[last - 1][block] - RUN_WORDS)
    inside = start >= (ends - sizes)[first][block]
    return block[inside], start[inside]


READ = "row long, page_id long, url string, host long, article boolean, content long, other_blocks long, text string"


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each page apart from its furniture: its article, if it has one."""
    for chunk in text_chunks(batches, "html"):
        pages = [text_blocks(page or "") for page in chunk.column("html").to_pylist()]
        article = [any(kind == ARTICLE for kind, _ in page) for page in pages]
        own = [[text for kind, text in page if kind == (ARTICLE if a else PLAIN)] for page, a in zip(pages, article)]
        texts = ["\n".join(blocks) for blocks in own]
        digests = (hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest() for text in texts)
        columns = [
            pa.array(article, pa.bool_()),
            pa.array([int.from_bytes(digest, "little", signed=True) for digest in digests], pa.int64()),
            pa.array([len(page) - len(blocks) for page, blocks in zip(pages, own)], pa.int64()),
            pa.array(texts, pa.string()),
        ]
        yield pa.record_batch([*(chunk.column(name) for name in ("row", "page_id", "url", "host")), *columns], [part.split()[0] for part in READ.split(", ")])


RUNS = "row long, host long, article boolean, content long, block int, runs int, run long"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs that cover the blocks of all pages; pages with and without an article have different ones."""
    for chunk in text_chunks(batches):
        blocks = [text.split("\n") for text in chunk.column("text").to_pylist()]
        counts = np.array([len(found) for found in blocks])
        page = np.repeat(np.arange(len(blocks)), counts)
        tokens, offsets = word_hashes(pa.array([text for found in blocks for text in found], pa.string()))
        block, start = covering_runs(np.diff(offsets), page)
        sites = mix(chunk.column("host").to_numpy().view(np.uint64) + chunk.column("article").to_numpy(zero_copy_only=False))
        keys = mix(run_keys(tokens)[start] ^ sites[page[block]]) if len(start) else np.zeros(0, np.uint64)
        columns = {name: chunk.column(name).take(pa.array(page[block])) for name in ("row", "host", "article", "content")}
        place = block - (np.cumsum(counts) - counts)[page[block]]
        runs = np.bincount(block, minlength=len(page))[block]
        yield pa.record_batch(columns | {"block": place.astype(np.int32), "runs": runs.astype(np.int32), "run": keys.view(np.int64)})


def _repeated_blocks(read: DataFrame, scratch: Scratch) -> DataFrame:
    """Blocks made of runs that texts of their host repeat: rows ``row, repeated``, a list of block numbers."""
    runs = read.select("row", "host", "article", "content", "text").mapInArrow(_runs, RUNS)
    # Most runs stand in one text only, which two extremes tell; the texts of the others are counted.
    repeated = runs.groupBy("run").agg(F.min("content").alias("least"), F.max("content").alias("most")).where("least < most")
    texts = join_small(runs.select("run", "content"), scratch.write(repeated.select("run"), "repeated-runs"), "run")
    texts = texts.distinct().groupBy("run").agg(F.count("*").alias("texts"))
    of_host = read.where("article").select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("articles"))
    found = join_small(runs.drop("content"), scratch.write(texts, "runs"), "run")
    found = join_small(found, scratch.write(of_host.where(F.col("articles") >= ARTICLES), "hosts"), "host", "left")
    enough = (F.col("texts") >= ARTICLES) & (F.col("texts") >= ARTICLE_SHARE * F.col("articles"))
    blocks = found.where(~F.col("article") | enough).groupBy("row", "block", "runs").agg(F.count("*").alias("found"))
    return blocks.where("found = runs").groupBy("row").agg(F.collect_list("block").alias("repeated"))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: rows ``page_id, url, text, n_chars, n_removed_blocks``.

    A page's text is its ``article`` (or ``main``) element, where it has one, and else
    all but menus, forms, adverts, comments and the like.  Whole blocks that other texts of
    the host repeat are removed from it, never words out of a block.  Inside articles, only
    those go that stand in at least half of the host's different articles, and in three or
    more; an article that would lose more than half of its text is a copy and stays whole.
    Copies of one text do not count as repeating each other.  Blocks are joined by a line
    feed.  A null or empty page gives an empty text, an empty table no rows; a null URL
    shares one host with all others; repeated rows are extracted each.
    """
    limit_batches(pages.sparkSession)
    scratch = Scratch(pages.sparkSession, "page-texts")
    host = F.xxhash64(host_and_path(F.col("url"))[0])
    rows = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", host.alias("host"), "html")
    read = scratch.write(rows.mapInArrow(_read_pages, READ), "read")
    repeated = scratch.write(_repeated_blocks(read, scratch), "repeated")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("repeated", i)), "\n")
    copied = F.col("repeated").isNull() | (F.col("article") & (2 * F.length(kept) < F.length("text")))
    removed = F.col("other_blocks") + F.when(copied, 0).otherwise(F.size("repeated"))
    return (
        join_small(read, repeated, "row", "left")
        .select("page_id", "url", F.when(copied, F.col("text")).otherwise(kept).alias("text"), removed.alias("n_removed_blocks"))
        .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_removed_blocks")
    )
