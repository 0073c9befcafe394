"""Block splitting, gradients and held-out accuracy of main-text extraction.

All pages are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest

from pursefit.llm.html_blocks import page_blocks
from pursefit.llm.made_pages import PageMaker
from pursefit.llm.page_text import (
    BlockLabeller, Pages, main_text, page_texts, sigmoid, trained_labeller,
)


@pytest.mark.parametrize(("page", "texts"), [
    (None, []), ("", []), (" \n ", []), ("plain &amp; simple", ["plain & simple"]),
    ("<p>a <b>b</b>\n c<br>d<p>e&nbsp;&eacute;</p>f", ["a b c d", "e é", "f"]),
    ("<script>var t='</p>';</script><style>p{}</style>x<!-- <p>no</p> -->y", ["xy"]),
    ("<P TITLE='a > b'>one</P><script>never ended <p>no", ["one"]),
    ("1 < 2 <p>3 > 2</p></div></section>end<", ["1 < 2", "3 > 2", "end<"])])
def test_blocks(page, texts):
    assert [b.text for b in page_blocks(page)] == texts


def test_paths_follow_implied_ends():
    blocks = page_blocks('<div class="side-Bar x" id=top><ul><li>a<li>b<ul><li>c</ul></ul></div>'
                         "<article><p><b>d<p>e</article>f")
    assert [b.path for b in blocks] == [
        ("div", ".side", ".bar", ".x", ".top", "ul", "li"),
        ("div", ".side", ".bar", ".x", ".top", "ul", "li"),
        ("div", ".side", ".bar", ".x", ".top", "ul", "li", "ul", "li"),
        ("article", "p"), ("article", "p"), ()]


def test_learning_follows_the_gradient():
    """The step of each weight has the sign of the loss's measured slope."""
    maker = PageMaker(5)
    pages = Pages([page_blocks(maker.page()[0]) for _ in range(3)])
    main = np.arange(pages.sizes.sum()) % 2 == 0
    labeller = BlockLabeller(3)

    def loss():
        p = sigmoid(labeller.scores(pages).astype("f8"))
        return -np.log(np.where(main, p, 1 - p)).sum()

    checked = 0
    before = {k: w.copy() for k, w in labeller.weights.items()}
    labeller.learn(pages, main, 1e-3)
    stepped = {k: w - before[k] for k, w in labeller.weights.items()}
    labeller.weights = before
    for name, step in stepped.items():
        for at in np.argsort(-np.abs(labeller.moments[name][0]), axis=None)[:4]:
            w = before[name].reshape(-1)
            kept = w[at]
            w[at] = kept + 0.01
            above = loss()
            w[at] = kept - 0.01
            slope = above - loss()
            w[at] = kept
            assert slope * step.reshape(-1)[at] < 0, name
            checked += 1
    assert checked == 4 * len(before)


def test_borders_and_heading():
    blocks = page_blocks("<div><nav>a</nav></div><div><h1>b</h1><p>c<div><p>d</div></div><p>e")
    assert [(b.text, b.left, b.entered, b.headed) for b in blocks] == [
        ("a", 0, 2, False), ("b", 2, 2, True), ("c", 1, 1, True), ("d", 1, 2, True),
        ("e", 3, 1, False)]


@pytest.mark.parametrize(("invented", "allowed"), [(0.0, 6), (1.0, 16)])
def test_held_out_pages(invented, allowed):
    """Also right where no container has a name that training could have shown."""
    maker = PageMaker(1234, invented)
    made = [maker.page() for _ in range(200)]
    pages = [page_blocks(page) for page, _ in made]
    wrong = 0
    for blocks, found, (_, main) in zip(
            pages, trained_labeller().main_blocks(pages), made, strict=True):
        wanted = {" ".join(m.split()) for m in main}
        wrong += [b for b in blocks if b.text in wanted] != found
    assert wrong <= allowed


def test_structure_decides_where_names_are_unknown():
    page = ('<div class="zork"><a href="/">Home</a> <a href="/b">News</a></div><div id="quux">'
            "<h1>A title</h1><p>First words of the piece.</p><p>Second part of it.</p></div>"
            '<div id="wibble"><h3>2 comments</h3><div class="dsq"><p>I liked this a lot.</p></div>'
            '<div class="dsq"><p>Me too.</p></div></div><div class="flurb"><p>We use cookies to make'
            ' this site better.</p></div><div class="pie"><p>© 2020 Somebody.</p></div>')
    found, = trained_labeller().main_blocks([page_blocks(page)])
    assert [b.text for b in found] == [
        "A title", "First words of the piece.", "Second part of it."]


def test_pages_of_a_table(spark, tmp_path):
    page = ('<html><head><title>T</title></head><body><nav><ul><li><a href="/">Home</a></li></ul>'
            '</nav><div class="ad">Buy this now.</div><article><h1>Head &amp; tail</h1><p>First'
            " paragraph of\n some length.<p>All rights reserved.</article><footer>© us</footer>")
    rows = [(1, "u", page), (2, None, None), (None, "v", ""), (1, "u", page),
            (3, "w", f"<article>{'<p>word</p>' * 30_000}</article>")]
    df = spark.createDataFrame([(*r, "x") for r in rows],
                               "page_id long, url string, html string, text string")
    df.write.parquet(f"{tmp_path}/pages.parquet")
    got = page_texts(spark, str(tmp_path)).collect()
    want = "Head & tail\nFirst paragraph of some length.\nAll rights reserved."
    texts = {r["page_id"]: r["text"] for r in got}
    assert len(got) == 5 and texts[1] == want and texts[2] == texts[None] == ""
    assert len(texts[3]) == 5 * 30_000 - 1
    assert all(r["n_chars"] == len(r["text"]) for r in got)
    none = df.limit(0).select(main_text(df["html"], trained_labeller()))
    assert none.count() == 0
