"""Web pages, URLs and dialogues, all of them made up for the tests."""

from __future__ import annotations

import math

import pytest

from isobar.llm.page_text import extract_text, text_blocks
from isobar.llm.perspectives import rotate_perspectives
from isobar.llm.url_filter import Segmenter, filter_urls

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li>Home</li></ul></nav>
<div class="ad">Buy</div><article><h1>Caf&eacute;</h1><p>One<br>two  <b>three</b></p><p>Four &amp; five<aside>more</aside>
<div class="comments"><p>First!</p></div></article><footer>&copy; us</footer>"""


def test_blocks_of_an_article():
    assert [text for kind, text in text_blocks(PAGE) if kind == 2] == ["Café", "One two three", "Four & five"]


@pytest.mark.parametrize(
    "page",
    [
        '<html class="js no-cookies"><body class="post right-sidebar"><p>The text.</p></body></html>',
        '<body class="sidebar"><article class="post comments-open"><p>The text.</p></article></body>',
        '<main id="comments"><p>The text.</p></main><div class="wide sidebar">Links</div>',
        '<article><p class="share-price">The text.</p><p class="share">Tell your friends</p></article>',
        '<article><section class="related-work">The text.</section></article><nav>Home</nav>',
    ],
)
def test_names_of_elements_around_the_text(page):
    # Made-up pages whose class names only look like those of menus and adverts.
    blocks = text_blocks(page)
    kind = max(kind for kind, _ in blocks)
    assert kind > 0 and [text for k, text in blocks if k == kind] == ["The text."]


def test_page_texts(spark):
    shared = "<div>all pages of this site say the same long words here</div>"
    plain = [f"<html><body>{shared}<div>page{i} has a text of its own</div></body></html>" for i in range(3)]
    rows = [(1, "http://a.b/", PAGE), (2, None, None), (3, "x", ""), *((10 + i, "http://s.org/x", p) for i, p in enumerate(plain))]
    found = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].text == "Café\nOne two three\nFour & five" and found[1].n_chars == 30
    assert found[2].text == found[3].text == ""
    assert [found[10 + i].text for i in range(3)] == [f"page{i} has a text of its own" for i in range(3)]


def texts_of(spark, pages):
    rows = [(i, "http://s.org/x", page) for i, page in enumerate(pages)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_a_notice_on_few_pages_of_a_large_host(spark):
    notice = "<div>this short notice stands on just two pages of the site</div>"
    pages = [f"<div>this is page{i}</div>{notice if i in (7, 2900) else ''}" for i in range(3000)]
    assert texts_of(spark, pages) == [f"this is page{i}" for i in range(3000)]


def test_a_notice_inside_articles(spark):
    notice = "<p>subscribe now to read all of our stories every day</p>"
    own = [" ".join(f"word{i}x{j}" for j in range(20)) for i in range(3)]
    assert texts_of(spark, [f"<article><p>{text}</p>{notice}</article>" for text in own]) == own


def test_articles_keep_what_few_others_say(spark):
    # Made-up articles of one site: two quote the same words, one of them inside a block.
    quote = "to be or not to be that is the question asked here"
    own = [" ".join(f"word{i}x{j}" for j in range(30)) for i in range(9)]
    ends = {0: f"<p>{quote}</p>", 1: f"<p>Author wrote: {quote}, and then left.</p>", 2: f"<p>{quote}</p>"}
    texts = texts_of(spark, [f"<article><p>{text}</p>{ends.get(i, '')}</article>" for i, text in enumerate(own)])
    assert texts[:3] == [f"{own[0]}\n{quote}", f"{own[1]}\nAuthor wrote: {quote}, and then left.", f"{own[2]}\n{quote}"]
    assert texts[3:] == own[3:]


def test_no_pages_and_clashing_columns(spark):
    schema = "page_id long, url string, html string, row string, text string, host int"
    assert extract_text(spark.createDataFrame([], schema)).count() == 0
    twice = [(1, None, "<p>Hi</p>", "r", "t", 3)] * 2
    assert [r.text for r in extract_text(spark.createDataFrame(twice, schema)).collect()] == ["Hi", "Hi"]


def test_copies_keep_their_text(spark):
    text = "one and the same text stands at two addresses of this site"
    article = " ".join(f"word{j}" for j in range(40))
    pages = [f"<div>{text}</div>"] * 2 + [f"<article><p>{article} {end}</p></article>" for end in ("a", "b")]
    assert texts_of(spark, pages) == [text, text, f"{article} a", f"{article} b"]


def test_url_verdicts(spark):
    rules = [("allow", "com/"), ("block", "bad.com/en/"), ("block", "net/")]
    urls = [None, "no scheme", "http://X.Bad.com/en/1?q", "https://bad.com/de", "http://notbad.com/en/", "http://a.net", "http://casinowin.org/x#y"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in filter_urls(pages, rules, {"win": 5}, ("casino",)).collect()}
    assert [found[i].rule for i in range(7)] == [None, None, "bad.com/en/", "com/", "com/", None, None]
    assert (found[2].host, found[2].path, found[2].verdict) == ("x.bad.com", "/en/1", "block")
    assert (found[0].host, found[1].path, found[6].verdict) == ("", "", "block")


def test_a_rare_word_speaks_among_very_many(spark):
    letters = "translate(cast(1000000 + id % 1100 * 100 + x as string), '0123456789', 'abcdefghij')"
    pages = spark.range(2200).selectExpr("id as page_id", f"concat('http://a.org/', concat_ws('/', transform(sequence(0, 99), x -> {letters}))) as url")
    pages = pages.union(spark.createDataFrame([(5000, "http://b.org/zzz/casino")], "page_id long, url string"))
    found = filter_urls(pages, [], {"a": 5}, ("casino",)).where("page_id = 5000").first()
    known = 110_000 + 4
    weight = math.log(2) + math.log(2200 * 101 + known + 1) - math.log(3 + known + 1)
    assert math.isclose(found.block_odds, math.log(2 / 2201) + 3 * weight)


def test_names_split_into_likely_words():
    split = Segmenter({"news": 50, "paper": 40, "newspaper": 1, "s": 5}).split
    assert split("newspapers") == ["news", "paper", "s"] and "".join(split("qqnews")) == "qqnews"


def test_every_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "rules"), (1, 1, "ann", "hi"), (1, 2, "bob", None), (1, 3, "ann", "bye"), (2, 0, None, "?"), (None, 0, "cy", "!")]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    ann = sorted((r for r in rows if r.perspective == "ann"), key=lambda r: r.turn)
    assert [(r.chat_role, r.in_loss) for r in ann] == [("system", False), ("assistant", True), ("user", False), ("assistant", True)]
    assert ann[2].rendered == "<|im_start|>user name=bob\n<|im_end|>\n"
    assert len(rows) == 4 + 4 + 1 + 1
