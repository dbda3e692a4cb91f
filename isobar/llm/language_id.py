"""Language identification by how few phrases of a language's sample rebuild a text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.scratch import limit_batches
from isobar.llm.words import text_chunks
from isobar.operators.joins import join_small

UNDETERMINED = "und"
# Bounds of the labelled sample: texts per language, and letters kept of them.
SAMPLE_TEXTS = 64
SAMPLE_LETTERS = 16_000
# Symbols: 0 ends a line of letters, 1 parts words, letters share the rest by code point.
SYMBOLS = 64
# Texts are parsed in stretches of this many symbols, all at the same time.
STRETCH = 256
# Difference in phrases per symbol at which one language is e times as likely.
SPREAD = 0.01


@lru_cache(maxsize=1)
def _symbol_table() -> np.ndarray:
    """Symbol of each code point up to 65,535: 1 unless a letter, else by the lower-case letter."""
    table = np.ones(65_536, np.uint8)
    for code in range(65_536):
        letter = chr(code)
        if letter.isalpha():
            table[code] = 2 + ord(letter.lower()[0]) % (SYMBOLS - 2)
    return table


def text_symbols(text: str) -> np.ndarray:
    """A text as symbols, with one separator between words and none around them."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _symbol_table()[np.minimum(codes, 65_535)]
    for code in np.unique(codes[codes > 65_535]):
        symbols[codes == code] = 2 + code % (SYMBOLS - 2) if chr(code).isalpha() else 1
    keep = symbols > 1
    keep[1:] |= symbols[:-1] > 1
    symbols = symbols[keep]
    return symbols[:-1] if len(symbols) and symbols[-1] == 1 else symbols


def suffix_automaton(symbols: np.ndarray) -> np.ndarray:
    """Transitions of the automaton that accepts every substring; -1 where none leads on."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols.tolist():
        state = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] != length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
                link[target] = copy
                target = copy
            link[state] = target
        last = state
    table = np.full((len(moves), SYMBOLS), -1, np.int32)
    for state, out in enumerate(moves):
        table[state, list(out)] = list(out.values())
    return table


class Parser:
    """Parses texts into the longest phrases found in each language's sample."""

    def __init__(self, samples: dict[str, np.ndarray]):
        self.languages = sorted(samples)
        tables = [suffix_automaton(samples[lang]) for lang in self.languages]
        self.roots = np.cumsum([0] + [len(t) for t in tables[:-1]]).astype(np.int32)
        self.moves = np.concatenate([np.where(t < 0, -1, t + r) for t, r in zip(tables, self.roots)]).astype(np.int32)
        restart = self.moves[self.roots]
        self.restart = np.where(restart < 0, self.roots[:, None], restart).T.copy()

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases per symbol, one row per text and one column per language.

        A phrase goes on as long as the sample holds it; the symbol that ends it
        starts the next.  Stretches of long texts are parsed side by side, which
        adds at most one phrase per stretch for every language alike.
        """
        sizes = np.array([len(t) for t in texts])
        pieces = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(texts)), pieces)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        lengths = np.minimum(sizes[owner] - place * STRETCH, STRETCH)
        begins = (np.cumsum(sizes) - sizes)[owner] + place * STRETCH
        by = np.argsort(-lengths, kind="stable")
        owner, lengths, begins = owner[by], lengths[by], begins[by]
        stream = np.concatenate([*texts, np.zeros(0, np.uint8)])
        state = np.repeat(self.roots[None, :], len(owner), axis=0)
        count = np.ones((len(owner), len(self.languages)), np.int32)
        flat = self.moves.ravel()
        for step in range(lengths[0] if len(lengths) else 0):
            n = int(np.searchsorted(-lengths, -step, "left"))
            symbol = stream[begins[:n] + step]
            following = flat[state[:n] * SYMBOLS + symbol[:, None]]
            ended = following < 0
            count[:n] += ended
            state[:n] = np.where(ended, self.restart[symbol], following)
        total = np.zeros((len(texts), len(self.languages)))
        np.add.at(total, owner, count)
        return total / np.maximum(sizes, 1)[:, None]


_latest: list = [None, None]


def _parser(samples: dict[str, np.ndarray]) -> Parser:
    """The parser of a sample, built once per Python process."""
    if _latest[0] is not samples:
        _latest[:] = samples, Parser(samples)
    return _latest[1]


def language_samples(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A bounded sample of symbols per language, from texts chosen by a hash of their id."""
    usable = labelled.where("lang is not null and text is not null")
    by = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang").withColumn("turn", F.row_number().over(by)).where(F.col("turn") <= SAMPLE_TEXTS)
    rows = join_small(usable.select("doc_id", F.substring("text", 1, SAMPLE_LETTERS).alias("text")), chosen, "doc_id")
    texts: dict[str, list[str]] = {}
    for row in sorted(rows.collect(), key=lambda r: (r.lang, r.turn)):
        texts.setdefault(row.lang, []).append(row.text)
    share = {lang: max(SAMPLE_LETTERS // len(found), 200) for lang, found in texts.items()}
    samples = {
        lang: text_symbols(" ".join(text[: share[lang]] for text in found))[:SAMPLE_LETTERS] for lang, found in texts.items()
    }
    return {lang: sample for lang, sample in samples.items() if len(sample)}


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict each whole text's language: rows ``doc_id, lang_pred, score``.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; at most :data:`SAMPLE_LETTERS`
    letters per language are learned.  The language whose sample rebuilds the text
    from the fewest phrases wins, the first by name among equals; ``score`` from 0
    to 1 weighs it against the others.  A null text or one without letters is
    ``und`` with score 0, and so is every text if no label is given.
    """
    limit_batches(docs.sparkSession)
    samples = docs.sparkSession.sparkContext.broadcast(language_samples(labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(samples.value) if samples.value else None
        for chunk in text_chunks(batches):
            texts = [text_symbols(text or "") for text in chunk.column("text").to_pylist()]
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if parser:
                rates = parser.phrases(texts)
                best = rates.argmin(axis=1)
                names = [parser.languages[i] if len(t) else UNDETERMINED for i, t in zip(best, texts)]
                sure = 1 / np.exp((rates.min(axis=1, keepdims=True) - rates) / SPREAD).sum(axis=1)
                scores = np.where([len(t) > 0 for t in texts], sure, 0.0)
            yield pa.record_batch({"doc_id": chunk.column("doc_id"), "lang_pred": pa.array(names, pa.string()), "score": scores})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
