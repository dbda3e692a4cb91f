"""Passages, languages, tokens, scores and packing of invented documents."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_known_languages
from isobar.llm.decontamination import find_passages
from isobar.llm.language_id import identify_languages
from isobar.llm.markov_scoring import CLASSES, STATES, Model, score_texts
from isobar.llm.packing import Limits, Packer, WordIds, pack_texts
from isobar.llm.token_counts import count_tokens
from tests.llm.texts import documents, sentence, table, words

# Made-up texts with characters that tokenisers treat in special ways.
ODD = ["Don't  stop \n\n x's <|endoftext|> it", "ΣΑΣ ñ é 日本語 123 ²½ '' '''s", "a" * 3000, "\x1c\x1d a\x85b c", "!" * 700 + " 12345 😀"]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> dict:
    return documents(2) | {-1 - i: t for i, t in enumerate(ODD)}


def test_token_counts_equal_the_tokeniser(spark, texts):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for r in count_tokens(table(spark, texts), path, 100).collect():
        text = texts[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len(text.encode()), n > 100)


def test_packing_is_a_round_trip(spark, texts):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    ids = {i: np.array(library.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t in texts.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_texts(table(spark, texts), path).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
    for parts, place in ((pieces, "start"), (sequences, "offset")):
        for rows in parts.values():
            rows.sort(key=lambda r: r[place])
            assert [r[place] for r in rows] == [sum(r.length for r in rows[:i]) for i in range(len(rows))]
    assert pieces.keys() == texts.keys()
    assert all(sum(r.length for r in pieces[i]) == len(t) for i, t in ids.items())
    sizes = [sum(r.length for r in rows) for rows in sequences.values()]
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sizes)


def test_ids_of_any_latin_text():
    ids = WordIds(tokenizer("word_bpe_49k.json"))
    rng = random.Random(7)
    # Random strings of characters at which words begin and end.
    letters = "aSsTre'''+ .,!-_09 \t\n\x0b\x1c\x7f\x85\xa0²½ªéÉßİŉ×÷ǅ"
    texts = ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(3000)]
    assert [found.tolist() for found in ids.texts(texts)] == [ids.whole(text).tolist() for text in texts]


def test_many_tiny_texts_fill_sequences():
    pieces = [*Packer().add(list(range(5000)), np.ones(5000), np.zeros(5000))]
    assert set(Counter(sequence for *_, sequence, _ in pieces).values()) == {2048}


def test_packer_keeps_all_limits():
    rng = np.random.default_rng(3)
    tokens = rng.integers(1, 90, 400)
    loss_from = (tokens * rng.random(400)).astype(int)
    packer = Packer(Limits(tokens=64, segments=3, loss_tokens=40))
    pieces = [*packer.add(list(range(400)), tokens, loss_from), *packer.finish()]
    used = defaultdict(lambda: [0, 0, 0])
    for key, start, n, sequence, _ in pieces:
        for i, need in enumerate((n, 1, max(0, start + n - max(start, loss_from[key])))):
            used[sequence][i] += need
    assert all(u[0] <= 64 and u[1] <= 3 and u[2] <= 40 for u in used.values())
    assert Counter({k: int(n) for k, n in enumerate(tokens)}) == sum((Counter({k: n}) for k, _, n, _, _ in pieces), Counter())


def test_passages_against_every_window(spark):
    rng = random.Random(4)
    items = {i: sentence(rng, n) for i, n in enumerate([5, 9, 16, 30, 60])} | {90: None, 91: "", 92: "too short to tell"}
    texts = documents(5)
    for key, (i, edits) in enumerate((i, e) for i in range(5) for e in (0, 1, 2, 4)):
        found = items[i].upper().split(" ")
        for place in rng.sample(range(len(found)), min(edits, len(found))):
            found[place] = "edited"
        texts[-1 - key] = f"{sentence(rng, key)} {' '.join(found)}\n{sentence(rng, 20 - key)}"

    def bag(tokens: list[str]) -> Counter:
        return Counter(tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4))

    want = set()
    for doc, text in texts.items():
        tokens = words(text) if doc < 0 else []
        for item in range(5):
            own = words(items[item])
            for start in range(len(tokens) - 4):
                a, b = bag(tokens[start : start + len(own)]), bag(own)
                if 100 * (a & b).total() >= 75 * (a | b).total():
                    want.add((doc, item))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_passages(table(spark, texts), benchmark).collect()}
    assert len(want) >= 6 and got == want
    assert find_passages(table(spark, texts), benchmark.limit(0)).count() == 0


def test_languages(spark):
    rng = random.Random(6)
    # Two made-up languages with words of their own.
    spoken = {"aa": "mo rin tal ge sho".split(), "bb": "kwe zid pur lon ax".split()}
    rows = [
        (i, " ".join("".join(rng.choices(spoken[lang], k=3)) for _ in range(rng.randint(5, 400))), lang)
        for i, lang in enumerate(["aa", "bb"] * 60)
    ]
    docs = spark.createDataFrame([*rows, (500, None, "aa"), (501, "12 ?!", "bb"), (502, "", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, docs.where("doc_id % 3 <> 1")).collect()}
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found.values())
    assert all(found[i].lang_pred == lang for i, _, lang in rows if i % 3 == 1)
    assert {found[i].lang_pred for i in (500, 501, 502)} == {"und"}
    assert {r.lang_pred for r in identify_languages(docs, docs.limit(0)).collect()} == {"und"}


def test_scores(spark, texts):
    held_out = F.col("doc_id") % 5 == 3
    rows = {r.doc_id: r for r in score_texts(table(spark, texts), held_out).collect()}
    tokens = {i: [*words(t), None] for i, t in texts.items()}
    counts = Counter(w for i, t in tokens.items() if not rows[i].held_out for w in t)
    total = counts.total() + 0.5 * (len(counts) + 1)
    assert rows.keys() == texts.keys()
    for i, r in rows.items():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[i]), sum(w in counts for w in tokens[i]), counts.total())
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / total) for w in tokens[i]), rel_tol=1e-9)
        assert r.score < 0


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(8)
    model = Model(rng.dirichlet(np.ones(STATES)), rng.dirichlet(np.ones(STATES), STATES), rng.dirichlet(np.ones(CLASSES), STATES).T)
    sequence = np.array([5, 9, 5])
    paths = np.einsum("i,i,ij,j,jk,k->", model.start, model.emit[5], model.move, model.emit[9], model.move, model.emit[5])
    assert np.isclose(model.log_likelihood(sequence, np.array([3]))[0], np.log10(paths))
    starts, moves, emits = model.expected_counts(sequence, np.array([3]))
    assert np.isclose([starts.sum(), moves.sum(), emits.sum(), emits[5].sum()], [1, 2, 3, 2]).all()


def test_unlabelled_documents_with_letters_are_kept(spark):
    texts = ["some words", None, "12 - 34", "", "Ж"]
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in keep_known_languages(spark, docs, "").collect()) == [0, 4]
