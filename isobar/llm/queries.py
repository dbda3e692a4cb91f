"""Corpus jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds ``documents``, ``embeddings``, ``pages``, ``benchmark`` and
``conversations`` as Parquet.  The folder of tokeniser files is read from the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.decontamination import find_passages
from isobar.llm.hard_negatives import mine_negatives
from isobar.llm.jaccard_join import similar_texts
from isobar.llm.language_id import identify_languages
from isobar.llm.markov_scoring import score_texts
from isobar.llm.packing import pack_texts
from isobar.llm.page_text import extract_text
from isobar.llm.perspectives import rotate_perspectives
from isobar.llm.source_mix import mix_sources
from isobar.llm.token_counts import count_tokens
from isobar.llm.url_filter import filter_urls, word_frequencies
from isobar.llm.vector_clusters import cluster_vectors
from isobar.llm.vector_dedup import link_vectors

URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
# Words of host names and paths that speak for spam, gambling, adult or advertising sites.
UNWANTED_WORDS = tuple("ads adult bet bets betting casino pills poker porn spam tracker track viagra xxx".split())
# Tokens beyond which a text is reported as too long.
TOKEN_LIMIT = 512


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """The document's fold, from 0 to ``parts - 1``, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of embeddings."""
    return link_vectors(table(spark, root, "embeddings"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which page URLs to allow or block."""
    pages = table(spark, root, "pages")
    return filter_urls(pages, URL_RULES, word_frequencies(pages), UNWANTED_WORDS)


def text_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of documents."""
    return similar_texts(table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(table(spark, root, "pages"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of the labels is held out to measure it."""
    docs = table(spark, root, "documents")
    found = identify_languages(docs, docs.where(fold(3) != 1))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens per document."""
    return count_tokens(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), TOKEN_LIMIT)


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of documents; a fifth of them is held out of training."""
    return score_texts(table(spark, root, "documents"), fold(5) == 1)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences from all documents."""
    return pack_texts(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Chat training turns from every participant's point of view."""
    return rotate_perspectives(table(spark, root, "conversations"))


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh label is moved on, so that near rows differ in label."""
    vectors = table(spark, root, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings in 40 clusters."""
    return cluster_vectors(table(spark, root, "embeddings"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    runs = mix_sources(table(spark, root, "documents"))
    taken = runs.groupBy("row", "doc_id", "size", "source_size", "target").agg(F.sum("words").alias("taken"))
    return taken.select("doc_id", "size", "source_size", "target", "taken")
