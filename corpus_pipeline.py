"""A training corpus from raw documents: language, near duplicates, benchmark leaks, packing.

Every stage takes ``(spark, docs, root)`` and gets what the stage before kept, written
and read back.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.decontamination import find_passages
from isobar.llm.jaccard_join import similar_texts
from isobar.llm.language_id import UNDETERMINED, identify_languages
from isobar.llm.packing import pack_texts
from isobar.llm.queries import table, tokenizer_file
from isobar.llm.scratch import Scratch
from isobar.operators.joins import join_small


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ids are not rejected; the ids are written once, as they cost a pass over the texts."""
    rejected = Scratch(docs.sparkSession, "rejected").write(rejected.select("doc_id").distinct(), "ids")
    return join_small(docs, rejected, "doc_id", "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are in no language: null texts and those without letters.

    Without a single labelled text there is no language to learn, and letters alone decide.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if docs.where(F.col("lang").isNotNull() & letters).isEmpty():
        return _without(docs, docs.where(~letters))
    return _without(docs, identify_languages(docs, docs).where(F.col("lang_pred") == UNDETERMINED))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, similar_texts(docs).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return _without(docs, find_passages(docs, table(spark, root, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_texts(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` below ``root``."""
    scratch = Scratch(spark, "corpus")
    docs = table(spark, root, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.write(stage(spark, docs, root), f"stage-{i}")
    return docs
