"""Licence phrases against a brute-force version. All texts are made up for the test."""

from __future__ import annotations

import random
import re

from ballotbox.llm.license_scan import ACCEPTED, PHRASES, SHIFT, scan


def brute_force(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_equal_brute_force(spark):
    draw = random.Random(1)
    pool = ["CC", "by", "cc-by", "General", "public", "license", "all", "RIGHTS", "reserved", "x", "é", "K", "\n", "general public license"]
    texts = [" ".join(draw.choices(pool, k=draw.choice([0, 1, 2, 12, 60]))) for _ in range(80)]
    texts += [None, "", " .", "cc", "cc by", "cc cc by by", "all rights", "ALL RIGHTS reserved", *texts[:5]]
    docs = spark.createDataFrame([(i, t, "l", 3) for i, t in enumerate(texts)], "doc_id long, text string, label string, pos int")
    got = {r.doc_id: tuple(r)[1:6] for r in scan(docs).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(texts)}
    assert scan(docs.limit(0)).count() == 0


def test_notices_may_differ_in_a_word(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0.",
        "licensed under the well known apache license version 2.0",
        "Permission is hereby granted, free of charge, to any one person obtaining a copy of this software",
        "permission to enter is free of charge",
        "(Released under the MIT License) All rights reserved",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: (r.labels, r.score) for r in scan(docs).collect()}
    assert got[0] == ("apache-2.0", 1.0)
    assert got[1][0] == "apache-2.0" and 0.75 <= got[1][1] < 1
    assert got[2][0] == "mit" and got[3] == ("", 0.0) and got[4] == ("mit,reserved", 1.0)


def best_share(text, notice):
    """The largest share of the notice's word pairs that stand in order within its length and ``SHIFT`` more words."""
    words, wanted = text.split(), notice.split()
    hits = [(p, i) for p, pair in enumerate(zip(wanted, wanted[1:])) for i, found in enumerate(zip(words, words[1:])) if pair == found]
    best = 0
    for start in {i - p for p, i in hits}:
        near = sorted((p, i) for p, i in hits if 0 <= i - p - start <= SHIFT)
        chain = []
        for k, (p, i) in enumerate(near):
            chain.append(1 + max((chain[j] for j in range(k) if near[j][0] < p and near[j][1] < i), default=0))
        best = max([best, *chain])
    return best / (len(wanted) - 1)


def test_notices_equal_a_brute_force_alignment(spark):
    draw, notice = random.Random(8), "a b c a d e b c"
    texts = ["licensed under the apache " + "the apache " * 300 + "license version 2 0", "e b c a d a b c", notice, "b c d " + notice]
    for _ in range(300):
        words = notice.split()
        for _ in range(draw.randint(0, 5)):
            at = draw.randrange(len(words))
            words[at:at + draw.randint(0, 1)] = draw.choices("abcdex", k=draw.randint(0, 2))
            words = words or ["x"]
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.score for r in scan(docs, phrases={}, notices=[("own", notice)]).collect()}
    want = {i: best_share(t, notice) for i, t in enumerate(texts)}
    assert got == {i: share if share >= ACCEPTED else 0.0 for i, share in want.items()}
    assert 50 < sum(x > 0 for x in got.values()) < 300
    assert [r.labels for r in scan(docs.where("doc_id = 0")).collect()] == [""]
