"""Fill-in-the-middle outputs against plain string slicing. All texts are made up for the test."""

from __future__ import annotations

import hashlib
from collections import Counter

from ballotbox.llm import fill_in_middle as fim

LONG = "0123456789 é漢👩 " * 4_000


def by_hand(doc_id, text):
    text = text or ""
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[8 * i:8 * i + 8], 16) for i in range(4))
    n = len(text)
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if h4 % 100 < 20:
        return n, "spm", a, b - a, "<S>" + text[b:] + "<P>" + text[:a] + "<M>" + text[a:b]
    return n, "psm", a, b - a, "<P>" + text[:a] + "<S>" + text[b:] + "<M>" + text[a:b]


def documents():
    odd = [None, "", "a", "<", "<<P", "S>M>", "a<M>b", "<P>", "<P><S><M>", "\x00 ", LONG, LONG[:-1] + "<S>", "x" * fim.PIECE_CHARS * 2]
    rows = [(i, t) for i, t in enumerate(odd)] + [(i, f"text {i} " * (i % 40)) for i in range(100, 300)]
    return rows + [(5, "S>M>"), (5, "S>M>"), (5, "another text"), (None, "no id"), (None, None), (10, LONG)]


def test_texts_equal_slicing_and_are_restored(spark):
    rows = documents()
    docs = spark.createDataFrame([(*r, "part of the input", 3) for r in rows], "doc_id long, text string, part string, place int").repartition(5)
    want = Counter((i, *by_hand(i, t), t or "") for i, t in rows)
    assert {form for _, _, form, *_ in want} == {"plain", "psm", "spm"}
    assert Counter(map(tuple, fim.rearranged(docs).collect())) == want
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert Counter(map(tuple, fim.rearranged(docs, digests=True).collect())) == Counter(
        {(*r[:5], digest(r[5]), digest(r[6])): n for r, n in want.items()})


def test_empty_table(spark):
    assert fim.rearranged(spark.createDataFrame([], "doc_id long, text string")).collect() == []
