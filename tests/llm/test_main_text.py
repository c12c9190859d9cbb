"""Main text of invented pages, and the minimum cut against all labellings."""

from __future__ import annotations

import random
from itertools import product

import pytest

from panelrates.llm.main_text import LOOKS, extract, learn_looks, main_text, minimum_cut

LONG = "A paragraph of the article that goes on for a while, as such paragraphs do, before it ends."


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<nav><ul><li><a href=/a>Home</a></li></ul></nav><article><h1>Title</h1><p>{LONG}</article><footer>&copy; me</footer>", f"Title\n{LONG}"),
        (f"<body><div class='ad banner'>Buy this</div><article><p>a&nbsp;&amp;  b<br>c\n d<p>{LONG}<p>", f"a & b c d\n{LONG}"),
        (f"<main><p>{LONG}</p><script>var t = '<p>no</p>';</script><style>p{{}}</style><p>{LONG}</main><aside>{LONG}</aside>", f"{LONG}\n{LONG}"),
        (f"<article><p>{LONG}</p><p>Yes.</p><p>{LONG}</p></article><div id=comments><p>{LONG}</p></div>", f"{LONG}\nYes.\n{LONG}"),
        (f"<div class=post><p>{LONG}</p><form><p>{LONG}</p><input></form></div><div class='cookie notice'>{LONG}</div>", LONG),
        (f"<html><head><title>T</title><meta charset=utf-8><body><article><p>{LONG}</article>", LONG),
        (f"<head><script>var a;</script><link rel=x><p>{LONG}<p>{LONG}", f"{LONG}\n{LONG}"),
        (f"<head><title>T</title>\n{LONG}", LONG),
        (
            f"<body><form id=page><input type=hidden><div><h1>Title</h1><p>{LONG}</p><label>Your name</label><select><option>A</select>"
            f"<p>{LONG}</p></div></form><footer>end</footer>",
            f"Title\n{LONG}\n{LONG}",
        ),
        (f"<form><main><p>{LONG}</p><form><p>Find it</p><input></form></main></form><p>{LONG}</p><p>{LONG}</p>", "\n".join([LONG] * 3)),
        (f"<div class='content with-sidebar'><h1>Title</h1><p>{LONG}</p></div><div class=sidebar>{LONG}</div>", f"Title\n{LONG}"),
        (f"<div id='page' class='site has-header no_footer'><div class=site-header>Us</div><p>{LONG}</p></div>", LONG),
        (f"<article><header class='entry-header'><h1>Title</h1></header><p>{LONG}</p><div class='entry-footer'>Share</div></article>", f"Title\n{LONG}"),
        (f"<div class=post><div class='post-header'><h2>Title</h2></div><p>{LONG}</p></div><div class='comment-body'>{LONG}</div>", f"Title\n{LONG}"),
        ("", ""),
        (None, ""),
        ("<!-- never closed", ""),
        ("<nav>Home</nav><footer>end</footer>", ""),
        (f"<p title='a > b'>{LONG} 1 < 2</p>", f"{LONG} 1 < 2"),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


def test_page_of_very_many_blocks():
    page = f"<article><p>{LONG}</p></article><aside><p>Read more</p></aside>" * 10_000
    assert main_text(page) == "\n".join([LONG] * 10_000)


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(6)
    for _ in range(60):
        n = rng.randint(1, 8)
        leanings = [rng.choice([-3, -1, -0.5, 0.5, 1, 2]) * rng.random() for _ in range(n)]
        edges = [(a, b, rng.random()) for a in range(n) for b in range(a) if rng.random() < 0.4]

        def cost(kept):
            apart = sum(w for a, b, w in edges if kept[a] != kept[b])
            return apart + sum(abs(x) for x, k in zip(leanings, kept) if (x > 0) != k)

        assert cost(minimum_cut(leanings, edges)) == pytest.approx(min(map(cost, product([False, True], repeat=n))))


def test_rows_keep_their_columns(spark):
    rows = [(1, f"<article><p>{LONG}</article>", "u", "old"), (2, None, None, None), (2, "<p>" * 20_000, "v", "x")]
    df = spark.createDataFrame(rows, "page_id int, html string, url string, text string")
    out = extract(df)
    assert out.columns == ["page_id", "url", "text"]
    assert sorted(map(str, out.collect())) == sorted(map(str, [r for r in out.collect()])) and out.count() == 3
    assert {r["text"] for r in out.collect()} == {LONG, ""}
    assert extract(df.limit(0)).collect() == []


def made_pages(rng: random.Random, pages: int, mark: bool) -> list[tuple]:
    """Invented pages of short verses and long adverts, with or without elements that tell them apart."""
    rows = []
    for k in range(pages):
        verses = ["v" * rng.randint(30, 90) for _ in range(4)]
        adverts = ["w" * rng.randint(450, 600) for _ in range(3)]
        inner, outer = ("article", "aside") if mark else ("div", "section")
        page = f"<{inner}>" + "".join(f"<p>{v}</p>" for v in verses) + f"</{inner}><{outer}>" + "".join(f"<p>{a}</p>" for a in adverts) + f"</{outer}>"
        rows.append((k, page, "\n".join(verses)))
    return rows


def test_looks_are_learnt_from_clearly_marked_pages(spark):
    rng = random.Random(3)
    columns = "page_id int, html string, expected string"
    marked = spark.createDataFrame(made_pages(rng, 300, True) + [(None, None, None), (1, "", "")], columns)
    looks = learn_looks(marked)
    assert looks == pytest.approx(learn_looks(marked.repartition(3)))
    assert all(main_text(page) != verses for _, page, verses in made_pages(rng, 5, False))
    plain = extract(spark.createDataFrame(made_pages(rng, 100, False), columns), looks=looks).collect()
    assert sum(r["text"] == r["expected"] for r in plain) >= 95
    assert learn_looks(marked.limit(0)) == LOOKS and learn_looks(marked.where("html = ''")) == LOOKS
