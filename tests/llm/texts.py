"""Invented documents for tests, and plain-Python versions of words and shingles."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

WORDS = re.compile("[^\x20\x09-\x0d]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
SYLLABLES = "ba ko ri tu men sol ven dar pi lo".split()


def words(text: str | None) -> list[str]:
    return WORDS.findall((text or "").translate(LOWER))


def shingles(text: str | None) -> list[tuple]:
    found = words(text)
    return [tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))] if found else []


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def documents(seed: int = 1) -> dict[int, str | None]:
    """Made-up texts with copies of several strengths, a shared passage, and odd ones."""
    rng = random.Random(seed)
    base, passage = sentence(rng, 120), sentence(rng, 60)
    texts: list[str | None] = [None, "", "  \n\t", "one", "one two three", "ONE two\u000bthree", "a b c d e", sentence(rng, 6000)]
    texts += [sentence(rng, rng.randint(5, 90)) + " " + passage for _ in range(15)]
    for edits in range(12):
        for _ in range(3):
            copy = base.split(" ")
            for place in rng.sample(range(len(copy)), edits):
                copy[place] = sentence(rng, 1)
            texts.append(" ".join(copy))
    return {10 * i + 3: text for i, text in enumerate(texts + texts[7:9])}


def table(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """The texts with columns that an operator could mistake for its own."""
    rows = [(key, text, "x", 5) for key, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, component string, n_shingles int")
