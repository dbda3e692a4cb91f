"""Token counts of texts by byte-pair merging, without producing token ids."""

from __future__ import annotations

import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from isobar.llm.scratch import limit_batches
from isobar.llm.words import text_chunks

WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# How byte-level vocabularies split a text into words before merging.
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)
# The same for texts in Latin letters below U+0250, which Python's own matcher splits faster.
LATIN, DIGITS = "a-zA-Z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f", "0-9\xb2\xb3\xb9\xbc-\xbe"
LATIN_WHITE = r"\t-\r \x85\xa0"
LATIN_SPLIT = re.compile(
    rf" ?[{LATIN}]+|'(?:[stmd]|re|ve|ll)| ?[{DIGITS}]+| ?[^{LATIN_WHITE}{LATIN}{DIGITS}]+|[{LATIN_WHITE}]+(?![^{LATIN_WHITE}])|[{LATIN_WHITE}]+"
)
OTHER_LETTERS = re.compile(r"[^\x00-\u024f]")
# Text whose new words are merged together, and words kept for later texts.
MERGED_BYTES = 48 << 20
REMEMBERED_WORDS = 600_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, other bytes for the letters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Merges:
    """Byte-pair merging of many words at once.

    ``merges`` lists the pairs of symbols that merge, the first with the lowest rank.
    Every symbol must come from one merge, which follows those of its parts.
    """

    def __init__(self, merges: list[tuple[str, str]]):
        symbols = {letter: i for i, letter in enumerate(byte_letters())}
        keys = []
        for left, right in merges:
            keys.append(symbols[left] << 32 | symbols[right])
            symbols[left + right] = len(symbols)
        if len(symbols) != 256 + len(merges):
            raise ValueError("two merges of the vocabulary make the same symbol")
        self.ranks = np.argsort(keys)
        self.keys = np.append(np.array(keys, np.int64)[self.ranks], np.iinfo(np.int64).max)
        self.ranks = np.append(self.ranks, -1)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of symbols, -1 for those that never merge."""
        pairs = left << 32 | right
        at = self.keys.searchsorted(pairs)
        return np.where(self.keys[at] == pairs, self.ranks[at], -1)

    def count(self, words: list[str]) -> np.ndarray:
        """Symbols left of each word after merging, lowest rank first, leftmost first among equals.

        The symbols of all words form one linked list with a border after each word.  A
        heap holds the ranks of adjacent pairs; the lowest is popped and merged wherever
        it still stands.
        """
        if not words:
            return np.zeros(0, np.int64)
        data = [word.encode() for word in words]
        starts = np.cumsum([0] + [len(word) + 1 for word in data])
        symbols = np.frombuffer(b"\0".join([*data, b""]), np.uint8).astype(np.int64)
        border = len(self.keys) + 256
        symbols[starts[1:] - 1] = border
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        pair = np.append(self.rank(symbols[:-1], symbols[1:]), -1)
        order = np.argsort(pair, kind="stable")[np.count_nonzero(pair < 0) :]
        heap, cuts = np.unique(pair[order], return_index=True)
        heap = heap.tolist()
        places = {rank: part.tolist() for rank, part in zip(heap, np.split(order, cuts[1:]))}
        while heap:
            rank = heappop(heap)
            at = np.array(places.pop(rank))
            at = at[pair[at] == rank]
            if not len(at):
                continue
            if symbols[at[0]] == symbols[after[at[0]]]:
                at = _every_other(np.sort(at), after)
            merged, gone = 256 + rank, after[at]
            symbols[at], symbols[gone] = merged, -1
            pair[gone] = -1
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            changed = np.concatenate([at, left[(left >= 0) & (symbols[left] != merged)]])
            pair[changed] = ranks = self.rank(symbols[changed], symbols[after[changed]])
            found = ranks >= 0
            for new, place in zip(ranks[found].tolist(), changed[found].tolist()):
                if new in places:
                    places[new].append(place)
                else:
                    places[new] = [place]
                    heappush(heap, new)
        return np.add.reduceat(symbols >= 0, starts[:-1]) - 1


def _every_other(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs that overlap the next one, the first, third and so on."""
    place = np.arange(len(at))
    first = np.append(True, at[1:] != after[at[:-1]])
    return at[(place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0]


class TokenCounter:
    """Counts tokens of texts under a byte-level vocabulary file.

    Special strings of the vocabulary inside a text count as one token each.
    """

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as file:
            parts = json.load(file)
        self.merges = Merges(parts["model"]["merges"])
        special = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.tokens = np.zeros(0, np.int64)

    def words(self, text: str) -> tuple[int, array]:
        """The number of special strings in a text, and the numbers of its words."""
        split = SPLIT if OTHER_LETTERS.search(text) else LATIN_SPLIT
        pieces, found = self.special.split(text), array("I")
        for piece in pieces:
            found.extend(map(self.numbers.__getitem__, split.findall(piece)))
        return len(pieces) - 1, found

    def count(self, texts: list[tuple[int, array]]) -> list[int]:
        """Tokens of texts given as :meth:`words`; merges the words that are new."""
        new = list(islice(self.numbers, len(self.tokens), None))
        self.tokens = np.append(self.tokens, self.merges.count(new))
        totals = [special + int(self.tokens[np.frombuffer(found, np.uint32)].sum()) if found else special for special, found in texts]
        if len(self.numbers) > REMEMBERED_WORDS:
            self.numbers, self.tokens = defaultdict(count().__next__), np.zeros(0, np.int64)
        return totals


@lru_cache(maxsize=1)
def token_counter(vocabulary: str) -> TokenCounter:
    """The counter of one vocabulary file, kept between tasks."""
    return TokenCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int) -> DataFrame:
    """Tokens of every whole text: rows ``doc_id, n_bytes, n_tokens, over_limit``.

    ``vocabulary`` is a ``.json`` file of a byte-level byte-pair vocabulary that every
    executor can open.  A null or empty text has 0 bytes and 0 tokens; repeated rows
    are counted each; columns other than ``doc_id`` and ``text`` are ignored.
    """
    limit_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(vocabulary)
        ids, sizes, waiting = [], [], []

        def rows() -> pa.RecordBatch:
            tokens = np.array(counter.count(waiting), np.int64)
            return pa.record_batch(
                {"doc_id": pa.array(ids, pa.int64()), "n_bytes": np.array(sizes, np.int64), "n_tokens": tokens, "over_limit": tokens > limit}
            )

        held = 0
        for chunk in text_chunks(batches):
            texts = chunk.column("text").fill_null("")
            ids += chunk.column("doc_id").to_pylist()
            sizes += pc.binary_length(texts).to_pylist()
            waiting += [counter.words(text.as_py()) for text in texts]
            held += texts.nbytes
            if held > MERGED_BYTES:
                yield rows()
                ids, sizes, waiting, held = [], [], [], 0
        yield rows()

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
