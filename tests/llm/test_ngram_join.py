"""Near copies against a brute-force version. All texts are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ballotbox.llm import ngram_join
from ballotbox.llm.components import components


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text, n=5):
    w = words_of(text)
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set()


def groups_of(links, nodes):
    root = {x: x for x in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in nodes}


def brute_force(texts):
    sets = {i: shingles(t) for i, t in texts}
    ids = list(sets)
    links = [(a, b) for k, a in enumerate(ids) for b in ids[:k]
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), root) for i, root in groups_of(links, ids).items()}


def corpus(seed):
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["Été", "x y"]
    passage = draw.choices(vocabulary, k=30)
    texts = [None, "", " \n", "One two", "one\tTWO", "one two three", "a b c d e", "A b c d E"]
    for _ in range(25):
        base = draw.choices(vocabulary, k=draw.choice([6, 30, 120]))
        if draw.random() < 0.5:
            base = passage + base
        for _ in range(draw.choice([1, 2, 8])):
            copy = base.copy()
            for _ in range(draw.randint(0, 1 + len(base) // 40)):
                copy[draw.randrange(len(copy))] = "edit" + str(draw.randrange(50))
            texts.append(draw.choice([" ", "\n"]).join(copy))
    draw.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("seed", "block", "least"), [(1, 1 << 21, 100), (2, 300, 3)])
def test_groups_equal_brute_force(spark, monkeypatch, seed, block, least):
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", block)
    monkeypatch.setattr(ngram_join, "COMMON_LEAST", least)
    texts = corpus(seed)
    docs = spark.createDataFrame([(i, t, 5, "n") for i, t in texts], "doc_id long, text string, node int, hub string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_copies(docs).collect()}
    assert got == brute_force(texts)


def test_search_equals_brute_force():
    draw = random.Random(8)
    for _ in range(60):
        base = draw.sample(range(10_000), 60)
        sets = [np.array(sorted({*draw.sample(base, draw.randint(45, 60)), *draw.sample(range(10_000), draw.randint(0, 6))}), np.uint64)
                for _ in range(draw.randint(2, 25))]
        side = np.array([draw.randint(0, 1) for _ in sets])
        for s in (side, side * 0):
            across = s.min() != s.max()
            real = [(a, b) for a in range(len(sets)) for b in range(a)
                    if 100 * len({*sets[a]} & {*sets[b]}) >= 80 * len({*sets[a]} | {*sets[b]}) and (s[a] != s[b] or not across)]
            possible = ngram_join.may_link([ngram_join.parity_bits(x * np.uint64(0x9E3779B97F4A7C15)) for x in sets], np.array([len(x) for x in sets]), s)
            assert possible[[x for pair in real for x in pair]].all()
            assert groups_of(ngram_join.overlap_search(sets, s), range(len(sets))) == groups_of(real, range(len(sets)))


def test_components_of_chains_and_stars(spark):
    draw = random.Random(2)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    draw.shuffle(edges)
    got = {r.a: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = groups_of(edges, {x for e in edges for x in e})
    assert got == {x: r for x, r in expected.items() if x != r}


def test_empty_table_and_kept_rows(spark):
    text = "a b c d e f g h i j k l m n o p q r s t u v w x y z"
    docs = spark.createDataFrame([(1, text, "k"), (2, text.upper(), "k"), (2, text, "k"), (3, None, "k"), (4, "", None)],
                                 "doc_id long, text string, component_id string")
    kept = {r.doc_id: tuple(r) for r in ngram_join.one_of_each(docs).collect()}
    assert kept == {1: (1, text, "k"), 3: (3, None, "k"), 4: (4, "", None)}
    assert ngram_join.near_copies(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    text, other = "a b c d e f g h i j k l m n o p", "q r s t u v w x y z"
    docs = spark.createDataFrame([(1, text), (1, text), (2, other), (2, text), (3, other)], "doc_id long, text string")
    assert sorted(tuple(r) for r in ngram_join.one_of_each(docs).collect()) == [(1, text), (2, other)]
