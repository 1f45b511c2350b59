"""Gradients against finite differences, and accuracy on documents not learned from. All texts are made up for the test."""

from __future__ import annotations

import random
import zlib

import numpy as np

from ballotbox.llm import toxicity


def test_gradients_equal_finite_differences():
    draw = np.random.default_rng(0)
    p = {k: v.astype(np.float64) for k, v in toxicity.fresh(2).items()}
    x, idx = draw.normal(size=(20, toxicity.INPUT)), draw.integers(0, 20, (6, toxicity.WINDOW))
    idx[0, 5:] = -1
    label = np.array([0, 1, 0, 1, 1, 0.0])

    def loss():
        logit = toxicity.read(p, {w: x @ p[f"in_{w}"] + p[f"bias_{w}"] for w in "fb"}, idx)
        return np.mean(np.logaddexp(0, logit) - label * logit)

    grads, d_x = toxicity.gradients(p, x, idx, label)
    for values, grad in [(x, d_x), *((p[k], g) for k, g in grads.items())]:
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        old, step = values[at], 1e-3
        values[at] = old + step
        more = loss()
        values[at] = old - step
        less = loss()
        values[at] = old
        assert np.isclose((more - less) / (2 * step), grad[at], rtol=1e-3, atol=1e-5)


def test_every_word_lies_in_a_window():
    lengths = np.array([0, 1, 31, 32, 33, 48, 49, 500])
    place, owner = toxicity.windows(lengths)
    for i, (n, start) in enumerate(zip(lengths, np.cumsum(lengths) - lengths)):
        seen = np.unique(place[owner == i])
        assert seen[seen >= 0].tolist() == list(range(start, start + n))


def test_held_out_accuracy(spark):
    draw = random.Random(7)
    pool = ["river", "stone", "lamp", "green", "walk", "paper", "seven", "cloud", "bread", "quiet"]
    rows, labels = [], []
    for i in range(500):
        words = draw.choices(pool, k=draw.choice([5, 40, 200]))
        toxic = draw.random() < 0.4
        if toxic:  # an invented insult with changing endings
            words[draw.randrange(len(words))] = "zarg" + draw.choice(["", "en", "ish", "o", "ling"])
        rows.append((i, " ".join(words), 0.1))
        labels.append((i, int(toxic), "x"))
    rows += [(1000, None, 0.0), (1001, "", 0.0), (1001, " \n", 0.0), (1002, "zargen " * 50_000, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    known = spark.createDataFrame([*labels, (1000, 1, None), (1001, None, "")], "doc_id long, toxic int, text string")
    got = toxicity.score_texts(docs, toxicity.fit(docs, known)).collect()
    assert len(got) == len(rows)
    truth = dict((i, y) for i, y, _ in labels)
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.9 * len(held)
    assert {r.score for r in got if r.doc_id in (1000, 1001)} == {0.0}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in toxicity.score_texts(docs, toxicity.fit(docs, none)).collect()] == [0]
    assert toxicity.score_texts(docs.limit(0), toxicity.fit(docs.limit(0), none)).count() == 0
