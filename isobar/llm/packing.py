"""Packing of tokenised texts into training sequences of one length."""

from __future__ import annotations

import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from isobar.llm.token_counts import DIGITS, LATIN, LATIN_WHITE, OTHER_LETTERS, byte_letters
from isobar.llm.scratch import limit_batches
from isobar.llm.words import text_chunks

END_OF_TEXT = 1
# Texts that wait at once for a place in a sequence.
WAITING = 256
# Strings whose ids are kept between texts.
REMEMBERED_STRINGS = 600_000
# The words of a lower-cased string in the Latin letters below U+0250.
LATIN_WORDS = re.compile(rf"[{LATIN}]+|'(?:[stmd]|re|ve|ll)|[{DIGITS}]|[^{LATIN_WHITE}{LATIN}{DIGITS}]+")
# Kinds of ASCII characters: letters, digits, others; 0 for white space, apostrophes and parts of longer characters.
KINDS = np.array([0 if c in b"\t\n\v\f\r '" or c > 127 else 1 if chr(c).isalpha() else 2 if chr(c).isdigit() else 3 for c in range(256)], np.uint8)


def strings_of(text: str) -> list[bytes]:
    """The lower-cased text cut at white space and wherever ASCII characters of two kinds meet.

    No word spans such a place.  Most strings are one word; those with apostrophes may hold more.
    """
    data = np.frombuffer(text.lower().encode(), np.uint8)
    kinds = KINDS[data]
    meet = (kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0)
    return np.insert(data, np.flatnonzero(meet) + 1, ord(" ")).tobytes().split()


class WordIds:
    """Token ids of texts, put together from the ids of their strings.

    Strings are numbered as they come.  The ids of all of them lie in one array, in that order.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model, self.letters = self.tokenizer.model, dict(enumerate(byte_letters()))
        self.forget()

    def forget(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.ids, self.borders = array("I"), array("q", [0])

    def learn(self) -> None:
        """Add the ids of strings that are new."""
        for string in islice(self.numbers, len(self.borders) - 1, None):
            for word in LATIN_WORDS.findall(string.decode()):
                letters = word if word.isalpha() and word.isascii() else word.encode().decode("latin-1").translate(self.letters)
                self.ids.extend([token.id for token in self.model.tokenize(letters)])
            self.borders.append(len(self.ids))

    def texts(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of texts, each followed by :data:`END_OF_TEXT`; only the tokeniser can tell those in other letters."""
        if len(self.numbers) > REMEMBERED_STRINGS:
            self.forget()
        plain = [not ("<|" in text or (not text.isascii() and OTHER_LETTERS.search(text))) for text in texts]
        strings = [strings_of(text) if easy else [] for text, easy in zip(texts, plain)]
        sizes = np.array([len(found) for found in strings], np.int64)
        found = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(strings)), np.int64, sizes.sum())
        self.learn()
        known, borders = np.array(self.ids, "<u4"), np.array(self.borders)
        lengths = borders[found + 1] - borders[found]
        upto = np.append(0, np.cumsum(lengths))
        ids = known[np.repeat(borders[found] - upto[:-1], lengths) + np.arange(upto[-1])]
        cuts = upto[np.append(0, np.cumsum(sizes))]
        ids = np.insert(ids, cuts[1:], END_OF_TEXT)
        cuts += np.arange(len(cuts))
        # Copies, as texts that wait for a place would otherwise keep the ids of all others.
        return [ids[cuts[i] : cuts[i + 1]].copy() if easy else self.whole(texts[i]) for i, easy in enumerate(plain)]

    def whole(self, text: str) -> np.ndarray:
        return np.array([*self.tokenizer.encode(text, add_special_tokens=False).ids, END_OF_TEXT], "<u4")


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The word ids of one vocabulary file, kept between tasks."""
    return WordIds(path)


@dataclass
class Limits:
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 2048
    loss_tokens: int = 2048


@dataclass
class Packer:
    """Places texts into sequences under three limits at once.

    The next text of a sequence is the one whose needs, as a vector of tokens,
    segments and loss-bearing tokens relative to the limits, has the largest dot
    product with what the sequence has left.  If no waiting text fits whole, the
    best one is cut.  The last texts fill sequences of falling powers of two.
    """

    limits: Limits = field(default_factory=Limits)
    keys: list = field(default_factory=list)
    # A column per waiting text: its tokens, segments and loss-bearing tokens that are left.
    needs: np.ndarray = field(default_factory=lambda: np.zeros((3, 0)))
    placed: list = field(default_factory=list)
    sequences: int = 0

    def add(self, keys: list, tokens: np.ndarray, loss_from: np.ndarray) -> Iterator[tuple]:
        """Take texts in; yield ``(key, start, length, sequence, offset)`` of each finished piece."""
        for i in range(0, len(keys), WAITING):
            some = slice(i, i + WAITING)
            needs = np.stack([tokens[some], np.ones(len(keys[some])), (tokens[some] - loss_from[some]).clip(0)])
            self.needs = np.append(self.needs[:, : len(self.keys)], needs, axis=1)
            self.keys += keys[some]
            self.placed += [0] * len(keys[some])
            while len(self.keys) > WAITING and self.waiting_tokens() >= self.limits.tokens:
                yield from self.fill(self.limits.tokens)

    def waiting_tokens(self) -> int:
        return int(self.needs[0, : len(self.keys)].sum())

    def finish(self) -> Iterator[tuple]:
        while left := self.waiting_tokens():
            yield from self.fill(min(self.limits.tokens, 1 << (left.bit_length() - 1)))

    def fill(self, size: int) -> Iterator[tuple]:
        """Fill one sequence of ``size`` tokens."""
        scale = [self.limits.tokens**-2, self.limits.segments**-2, self.limits.loss_tokens**-2]
        room, segments, loss_room, offset = size, self.limits.segments, self.limits.loss_tokens, 0
        while room and segments and self.keys:
            needs = self.needs[:, : len(self.keys)]
            worth = np.array([room * scale[0], segments * scale[1], loss_room * scale[2]]) @ needs
            i = int((worth * ((needs[0] <= room) & (needs[2] <= loss_room))).argmax())
            if needs[0, i] > room or needs[2, i] > loss_room:
                i = int(worth.argmax())
                if not loss_room:
                    # Only tokens without loss have a place left.
                    i = int((needs[0] - needs[2]).argmax())
            tokens, loss = int(needs[0, i]), int(needs[2, i])
            length = min(tokens, room, tokens - loss + loss_room)
            if length == 0:
                break
            yield self.keys[i], self.placed[i], length, self.sequences, offset
            with_loss = max(0, length - (tokens - loss))
            room, segments, loss_room, offset = room - length, segments - 1, loss_room - with_loss, offset + length
            if length < tokens:
                self.placed[i] += length
                needs[0, i] -= length
                needs[2, i] -= with_loss
            else:
                needs[:, i] = needs[:, -1]
                for values in (self.keys, self.placed):
                    values[i] = values[-1]
                    values.pop()
        self.sequences += 1


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_texts(docs: DataFrame, vocabulary: str, limits: Limits = Limits()) -> DataFrame:
    """Tokenise every whole text and place its tokens, one row per piece.

    Each text's ids are followed by :data:`END_OF_TEXT`, so a null or empty text has
    that one id.  ``start`` counts the text's ids before the piece, ``offset`` the
    sequence's ids before it, and ``ids_crc32`` checks the ids as little-endian
    32-bit integers.  All tokens bear loss unless ``docs`` has a long column
    ``loss_from``, the first id of a text that does (null: 0).  Every partition fills its own
    sequences, so no text moves; at most its last few are shorter than the rest.
    An empty table gives no rows; repeated rows are packed each.
    """

    limit_batches(docs.sparkSession)
    columns = ["doc_id", "text"] + ["loss_from"] * ("loss_from" in docs.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker that ran other operators before still holds their free memory.
        pa.default_memory_pool().release_unused()
        ids, packer = word_ids(vocabulary), Packer(limits)
        first = TaskContext.get().partitionId() << 40
        names = [part.split()[0] for part in PIECES.split(", ")]

        def rows(pieces: Iterator[tuple]) -> pa.RecordBatch:
            out = [
                (key[0], start, n, zlib.crc32(key[1][start : start + n]), len(key[1]), first + s, offset)
                for key, start, n, s, offset in pieces
            ]
            return pa.record_batch([pa.array(x, pa.int64()) for x in (zip(*out) if out else [[]] * len(names))], names)

        for chunk in text_chunks(batches):
            texts = ids.texts(chunk.column("text").fill_null("").to_pylist())
            keys = list(zip(chunk.column("doc_id").to_pylist(), texts))
            loss = chunk.column("loss_from").fill_null(0).to_numpy() if len(columns) == 3 else np.zeros(len(keys), np.int64)
            yield rows(packer.add(keys, np.array([len(text) for text in texts]), loss))
        yield rows(packer.finish())

    return docs.select(*columns).mapInArrow(run, PIECES)
