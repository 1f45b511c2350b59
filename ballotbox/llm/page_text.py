"""Main text of web pages: what markup leaves open is settled by comparing pages of one host.

Pages of a host are put in the order of their URL paths. Each page is aligned
with its neighbours by the longest common subsequence of their text lines, and
lines that it shares with them are page furniture and go. Markup has the last
word: lines inside an article stay although other pages repeat them, and menus,
adverts or comments go although no other page has them.

Only line digests are shuffled and compared; the pages are read once more for
their text.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox.llm.common import slices, written
from ballotbox.llm.url_filter import host_of, path_of
from ballotbox.operators.ordering import rank_all

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[/!?a-zA-Z][^>]*(?:>|\Z)""", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)""", re.I)
#: Elements whose content is no running text.
SKIPPED = frozenset("script style noscript template textarea title svg iframe object select button".split())
FURNITURE_TAGS = frozenset("nav aside footer form dialog menu".split())
ARTICLE_TAGS = frozenset(["article", "main"])
#: Words in class, id or role names that mark page furniture.
FURNITURE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies discussion disqus footer form gdpr masthead menu modal nav navbar navigation newsletter notice "
    "notices pagination popup promo promotion recommended related replies reply search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split())
COMMENT_WORDS = frozenset("comment comments discussion disqus replies reply".split())
#: Names with one of these words describe a page that has, or lacks, such a part.
ABOUT_WORDS = frozenset("has no not with without".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split())
#: Elements that end an open one of the same kind, as their end tags may be left out.
SELF_CLOSING = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
CONTAINERS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}
#: Pages that one task compares at a time.
PAGES_PER_BLOCK = 1_000
#: What markup says about a line.
OPEN, ARTICLE, FURNITURE, COMMENTS = range(4)


@lru_cache(maxsize=100_000)
def kind_of(tag: str, attributes: str) -> int:
    """What an element's own tag and names say about its text."""
    words = set()
    if tag not in ("html", "body"):
        for found in NAMES.finditer(attributes):
            for name in (found[1] or found[2] or found[3] or "").lower().split():
                parts = set(re.split(r"[^a-z]+", name))
                words |= parts if not parts & ABOUT_WORDS else set()
    if words & COMMENT_WORDS:
        return COMMENTS
    if tag in ARTICLE_TAGS:
        return ARTICLE
    if tag in FURNITURE_TAGS or words & FURNITURE_WORDS or HIDDEN.search(attributes):
        return FURNITURE
    return OPEN


def within(tag: str, own: int, outer: int) -> int:
    """What holds inside an element, given what holds around it. An article isn't part of a menu left open, but may be a comment."""
    if outer == COMMENTS:
        return COMMENTS
    if own == OPEN:
        return FURNITURE if tag == "header" and outer == OPEN else outer
    return own


def text_lines(page: str | None) -> list[tuple[str, int]]:
    """The text blocks of a page in order, each with what markup says about it.

    Character references are decoded and white space inside a block becomes one
    space. Broken markup is read as far as it goes.
    """
    page = page or ""
    lines: list[tuple[str, int]] = []
    words: list[str] = []
    elements: list[tuple[str, int]] = []
    now, at = OPEN, 0

    def end_block():
        line = " ".join("".join(words).split())
        if line:
            lines.append((line, now))
        words.clear()

    def close(tags: tuple[str, ...], inside: tuple[str, ...] = ()) -> None:
        """Close the innermost open element of ``tags``, unless one of ``inside`` is nearer."""
        nonlocal now
        for i in range(len(elements) - 1, -1, -1):
            if elements[i][0] in tags:
                del elements[i:]
                now = elements[-1][1] if elements else OPEN
                return
            if elements[i][0] in inside:
                return

    while at < len(page):
        start = page.find("<", at)
        tag = TAG.match(page, start) if start >= 0 else None
        if start < 0 or not tag:
            stop = len(page) if start < 0 else start + 1
            words.append(html.unescape(page[at:stop]))
            at = stop
            continue
        if start > at:
            words.append(html.unescape(page[at:start]))
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in INLINE_TAGS:
            end_block()
        if tag[1]:
            close((name,))
        elif name in SKIPPED:
            stop = re.compile(rf"</{re.escape(name)}[\s/>]", re.I).search(page, at)
            end = page.find(">", stop.start()) if stop else -1
            at = end + 1 if end >= 0 else len(page)
        elif name not in VOID_TAGS:
            if name in SELF_CLOSING:
                close(SELF_CLOSING[name], CONTAINERS[name])
            elif name not in INLINE_TAGS:
                close(("p",), ("td", "th", "table", "button", "object"))
            own = kind_of(name, tag[3])
            inner = within(name, own, now)
            if inner != now:
                end_block()
            elements.append((name, inner))
            now = inner
    end_block()
    return lines


def common_lines(one: list[int], other: list[int]) -> set[int]:
    """The places in ``one`` of a longest common subsequence with ``other``.

    The n-th occurrence of a line matches the n-th in the other page only. So
    every line is unique, and the longest common subsequence is the longest
    rising run of places, found in n log n steps.
    """
    place = {line: i for i, line in enumerate(numbered(other))}
    ends: list[int] = []  # smallest last place of a run of each length
    at, previous = [], {}
    for i, line in enumerate(numbered(one)):
        j = place.get(line)
        if j is None:
            continue
        k = bisect_left(ends, j)
        previous[i] = at[k - 1] if k else None
        ends[k:k + 1], at[k:k + 1] = [j], [i]
    found, i = set(), at[-1] if at else None
    while i is not None:
        found.add(i)
        i = previous[i]
    return found


def numbered(lines: list[int]) -> Iterator[tuple[int, int]]:
    """Each line with how often it came before."""
    seen: Counter[int] = Counter()
    for line in lines:
        yield line, seen[line]
        seen[line] += 1


def undecided(lines: list[tuple[str, int]]) -> list[int]:
    """The lines that stay unless other pages share them: those that markup leaves open, in a page without article."""
    return [] if any(kind == ARTICLE for _, kind in lines) else [i for i, (_, kind) in enumerate(lines) if kind == OPEN]


def digests(lines: list[tuple[str, int]]) -> tuple[bytes, list[int]]:
    """A digest of the whole page's lines, and one of each line."""
    each = [xxhash.xxh3_64_intdigest(text.encode("utf-8")) - (1 << 63) for text, _ in lines]
    return xxhash.xxh3_128_digest(repr((each, undecided(lines))).encode()), each


def line_digests(pages: DataFrame) -> DataFrame:
    """Per page ``host``, ``path``, ``print`` of all its lines, the digests of its ``lines`` and which are ``undecided``."""

    def run(batches):
        for whole in batches:
            for b in slices(whole, "html"):
                found = [(text, *digests(text)) for text in map(text_lines, b.column(2).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [*b.columns[:2], pa.array([x[1] for x in found], pa.binary()), pa.array([x[2] for x in found], pa.list_(pa.int64())),
                     pa.array([undecided(x[0]) for x in found], pa.list_(pa.int32()))],
                    ["host", "path", "print", "lines", "undecided"])

    return pages.select("host", "path", "html").mapInArrow(
        run, "host string, path string, print binary, lines array<long>, undecided array<int>")


def shared_with_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Undecided lines that a page shares with the pages beside it, by a window over three pages (see ``shared_lines``)."""

    def judged(before, page, after):
        block, own, host, print_, lines, open_lines = page
        if not own or not open_lines:
            return []  # here as a neighbour only, or nothing to decide
        beside = [x for x in (before, after) if x and x[0] == block and x[2] == host]
        found = set(open_lines).intersection(*(common_lines(lines, x[4]) for x in beside)) if beside else ()
        return [(host, print_, sorted(found))] if found else []

    def output(rows):
        kinds = {"host": pa.string(), "print": pa.binary(), "shared": pa.list_(pa.int32())}
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], list(kinds))

    before = page = None
    for b in batches:
        out = []
        for after in zip(*(c.to_pylist() for c in b.columns)):
            out += judged(before, page, after) if page else []
            before, page = page, after
        yield output(out)
    yield output(judged(before, page, None) if page else [])


def shared_lines(pages: DataFrame, pages_per_block: int = PAGES_PER_BLOCK) -> DataFrame:
    """Lines that count as furniture because neighbours in URL order share them: ``host``, ``print`` and ``shared``.

    Pages of a host with equal lines count as one, as comparing them would tell
    nothing. A page between two others must share a line with both.
    """
    page = F.min(F.struct("path", "lines", "undecided")).alias("page")
    different = line_digests(pages).groupBy("host", "print").agg(page).select("host", "print", "page.*")
    ordered = rank_all(different, [F.col("host"), F.col("path"), F.col("print")], "at", "long")
    # Pages at the ends of a block are neighbours in the next one, too.
    block_of = lambda at: F.floor(at / pages_per_block)
    blocks = F.array_distinct(F.transform(F.sequence(F.col("at") - 1, F.col("at") + 1), block_of))
    dealt = ordered.withColumn("block", F.explode(blocks)).repartition("block").sortWithinPartitions("block", "at")
    own = (F.col("block") == block_of(F.col("at"))).alias("own")
    return dealt.select("block", own, "host", "print", "lines", "undecided").mapInArrow(
        shared_with_neighbours, "host string, print binary, shared array<int>")


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
              pages_per_block: int = PAGES_PER_BLOCK) -> DataFrame:
    """The article of every page, without what surrounds it.

    Returns one row per input row: ``id_col``, ``url_col``, ``text`` (blocks in
    page order, joined by one space; empty if there are none) and ``n_chars``.
    Null pages read as empty, null urls as a host of their own. Pages without an
    article or main element keep the lines that neither markup nor the comparison
    with neighbouring pages shows to be furniture. Other columns are ignored.
    """
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
        host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    shared = written(shared_lines(rows, pages_per_block), "shared-lines")

    def run(batches):
        for whole in batches:
            for b in slices(whole, "html"):
                prints, texts, places = [], [], []
                for lines in map(text_lines, b.column(3).to_pylist()):
                    prints.append(digests(lines)[0])
                    places.append(undecided(lines) or [i for i, (_, kind) in enumerate(lines) if kind == ARTICLE])
                    texts.append([lines[i][0] for i in places[-1]])
                yield pa.RecordBatch.from_arrays(
                    [*b.columns[:3], pa.array(prints, pa.binary()), pa.array(texts, pa.list_(pa.string())), pa.array(places, pa.list_(pa.int32()))],
                    ["id", "url", "host", "print", "texts", "places"])

    kind = rows.schema["id"].dataType.simpleString()
    read = rows.select("id", "url", "host", "html").mapInArrow(
        run, f"id {kind}, url string, host string, print binary, texts array<string>, places array<int>")
    gone = F.coalesce("shared", F.array().cast("array<int>"))
    kept = F.filter("texts", lambda text, i: ~F.array_contains(gone, F.get("places", i)))
    text = F.array_join(F.when(F.size(gone) > 0, kept).otherwise(F.col("texts")), " ")
    return read.join(shared, ["host", "print"], "left").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
