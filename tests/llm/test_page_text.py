"""Main text of pages: markup, line alignment and comparison with neighbours. Pages without a source are made up for the test."""

from __future__ import annotations

import html
import random
import re

import pytest

from ballotbox.llm import page_text
from ballotbox.llm.queries import page_main_texts


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("plain &lt;text&gt;\n &amp;amp;", "plain <text> &amp;"), ("a < b <i>c</i>d &nbsp; e", "a < b cd e"),
    ("<nav>menu<article><h1>T</h1><p class='x'>one<p>two<b>three</p></article><footer>f", "T one twothree"),
    ("<div class='with-sidebar'><main>m<aside>no</aside> n</main></div>", "m n"),
    ("<article>a<div class=\"share-buttons\">no</div><header>by me</header><footer>no</footer>b</article>", "a by me b"),
    ("<section id=comments><article>no</article></section><article>yes</article>", "yes"),
    ("<script>var a='</p>';</script><style>p{}</style><p>x</p><!-- <p>no</p> --><form>no<input></form><!-- open", "x"),
    ("<article><ul><li>a<li class=promo>no<li>b</ul><table><tr><td>c<td>d</table></article>", "a b c d"),
    ("<article>a<script>never closed", "a"), ("<article><p>x<a href='/?a>b'>y</a><img alt=\"<\">z", "xyz"), ("<p hidden>no</p><p>yes", "yes"),
])
def test_markup(page, text):
    lines = page_text.text_lines(page)
    kept = page_text.undecided(lines) or [i for i, (_, kind) in enumerate(lines) if kind == page_text.ARTICLE]
    assert " ".join(lines[i][0] for i in kept) == text


def test_common_lines_are_a_longest_common_subsequence():
    draw = random.Random(5)
    for _ in range(300):
        one, other = (draw.choices(range(6), k=draw.randint(0, 12)) for _ in range(2))
        a, b = list(page_text.numbered(one)), list(page_text.numbered(other))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = [a[i] for i in sorted(page_text.common_lines(one, other))]
        assert len(found) == best[-1][-1]
        rest = iter(b)
        assert all(x in rest for x in found)


def test_lines_shared_with_neighbours_go(spark):
    frame = lambda i, body: f"<div>Home</div><div>News</div><p>story {i}</p>{body}<div>Imprint</div>"
    rows = [(i, f"http://a.org/{i:03}", frame(i, "<p>said twice</p>" if i in (4, 5) else "")) for i in range(20)]
    rows += [(50, "http://a.org/003", frame(3, "")), (50, "http://a.org/003", frame(3, ""))]  # copies are no neighbours
    rows += [(60, "http://b.org/", "<p>Home</p>"), (61, None, "<p>Home</p>"), (62, None, None), (None, "http://c.org", "<article>Home</article>")]
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, host string, at int").repartition(4)
    got = sorted(map(tuple, page_text.main_text(pages, pages_per_block=3).collect()), key=str)
    text = {i: f"story {i}" + (" said twice" if i in (4, 5) else "") for i in range(20)} | {50: "story 3", 60: "Home", 61: "Home", 62: "", None: "Home"}
    assert got == sorted(((i, url, text[i], len(text[i])) for i, url, _ in rows), key=str)
    assert page_text.main_text(pages.limit(0)).count() == 0


def test_pages_of_the_test_data(spark, data_root):
    """Their articles hold nothing but headings and paragraphs."""
    path = f"{data_root}/sf0.001"
    got = {r.page_id: r.text for r in page_main_texts(spark, path).collect()}
    pages = spark.read.parquet(f"{path}/pages.parquet").collect()
    assert len(got) == len(pages)
    for r in pages:
        article = re.search(r"(?s)<article>(.*)</article>", r.html)[1]
        assert got[r.page_id] == " ".join(html.unescape(re.sub(r"</?(?:p|h1|br)>", " ", article).replace("<b>", "").replace("</b>", "")).split())
