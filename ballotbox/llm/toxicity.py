"""Toxicity scores from a bidirectional GRU with attention pooling, trained in numpy.

Each word enters as the sum of two vectors: one for the word itself and the mean
of those for its character n-grams, so inflected and unseen forms are recognised
by their parts. The network reads windows of words that overlap by half; a
document's score is that of its worst window.

Documents, not windows, are labelled. Training therefore alternates: score all
windows of the sample, then learn from the worst window of each document.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotbox.llm.common import slices

WINDOW = 32
STEP = 16
HIDDEN = 8
INPUT = 12
#: Rows of each of the two hashed input tables.
TABLE = 1 << 15
GRAMS = (3, 5)
#: Labelled documents used for training: at most so many of each label, each of at most so many characters.
SAMPLE_DOCUMENTS = 1500
SAMPLE_CHARACTERS = 20_000
#: Different words whose inputs a worker keeps (about 50 MB).
KNOWN_WORDS = 150_000
WINDOWS_AT_ONCE = 4096
WORDS_AT_ONCE = 20_000

Params = dict[str, np.ndarray]


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def fresh(seed: int = 1) -> Params:
    draw = np.random.default_rng(seed)

    def some(*shape: int, scale: float) -> np.ndarray:
        return (draw.normal(size=shape) * scale).astype(np.float32)

    p = {"word": some(TABLE, INPUT, scale=0.05), "gram": some(TABLE, INPUT, scale=0.3)}
    for way in "fb":  # forwards and backwards; columns: update gate, reset gate, new state
        p[f"in_{way}"] = some(INPUT, 3 * HIDDEN, scale=INPUT ** -0.5)
        p[f"state_{way}"] = some(HIDDEN, 3 * HIDDEN, scale=HIDDEN ** -0.5)
        p[f"bias_{way}"] = np.zeros(3 * HIDDEN, np.float32)
    p |= {"look": some(2 * HIDDEN, HIDDEN, scale=0.3), "weigh": some(HIDDEN, scale=0.3)}
    return p | {"out": some(2 * HIDDEN, scale=0.3), "out_bias": np.array([-1.0], np.float32)}


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For distinct ``words``: the row of each in the word table, and its n-grams' rows and owners."""
    word = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) % TABLE for w in words), np.int64, len(words))
    codes = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])  # of the space before each word
    rows, owners = [], []
    for n in GRAMS:
        h = np.full(max(0, len(codes) - n + 1), n, np.uint64)
        for k in range(n):
            h = (h ^ codes[k:k + len(h)]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
        count = np.maximum(lengths + 3 - n, 0)  # with the spaces on both sides
        owner = np.repeat(np.arange(len(words)), count)
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + starts[owner]
        rows.append((h[at] % np.uint64(TABLE)).astype(np.int64))
        owners.append(owner)
    return word, np.concatenate(rows), np.concatenate(owners)


def inputs(p: Params, f: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    word, grams, owner = f
    count = np.maximum(np.bincount(owner, minlength=len(word)), 1)
    values = p["gram"][grams]
    summed = np.stack([np.bincount(owner, values[:, k], len(word)) for k in range(INPUT)], axis=1)
    return (p["word"][word] + summed / count[:, None]).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def read(p: Params, gates: dict[str, np.ndarray], idx: np.ndarray, keep: bool = False):
    """Logits of windows. ``gates``: each known word's input to the gates; ``idx``: words of each window, -1 past its end."""
    n, length = idx.shape
    there = idx >= 0
    states = np.empty((n, length, 2 * HIDDEN), np.float32)
    steps: dict[str, list] = {"f": [], "b": []}
    for way, order in (("f", range(length)), ("b", range(length - 1, -1, -1))):
        h = np.zeros((n, HIDDEN), np.float32)
        for t in order:
            x, u = gates[way][idx[:, t]], h @ p[f"state_{way}"]
            zr = sigmoid(x[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN:] + r * u[:, 2 * HIDDEN:])
            after = np.where(there[:, t, None], new + z * (h - new), h)
            if keep:
                steps[way].append((t, h, z, r, new, u[:, 2 * HIDDEN:]))
            h = after
            states[:, t, slice(0, HIDDEN) if way == "f" else slice(HIDDEN, None)] = h
    seen = np.tanh(states @ p["look"])
    weight = np.where(there, seen @ p["weigh"], -1e9)
    weight = np.exp(weight - weight.max(axis=1, keepdims=True))
    weight /= weight.sum(axis=1, keepdims=True)
    pooled = np.einsum("nt,nth->nh", weight, states)
    logit = pooled @ p["out"] + p["out_bias"][0]
    return (logit, (there, states, steps, seen, weight, pooled)) if keep else logit


def gradients(p: Params, x: np.ndarray, idx: np.ndarray, label: np.ndarray) -> tuple[Params, np.ndarray]:
    """Gradients of the mean log loss for all weights, and for the inputs ``x``."""
    gates = {way: x @ p[f"in_{way}"] + p[f"bias_{way}"] for way in "fb"}
    logit, (there, states, steps, seen, weight, pooled) = read(p, gates, idx, keep=True)
    g: Params = {}
    d_logit = (sigmoid(logit) - label) / len(label)
    g["out"], g["out_bias"] = pooled.T @ d_logit, np.array([d_logit.sum()])
    d_pooled = d_logit[:, None] * p["out"]
    d_states = weight[:, :, None] * d_pooled[:, None]
    d_weight = np.einsum("nth,nh->nt", states, d_pooled)
    d_weight = weight * (d_weight - (weight * d_weight).sum(axis=1, keepdims=True))
    g["weigh"] = np.einsum("nth,nt->h", seen, d_weight)
    d_seen = d_weight[:, :, None] * p["weigh"] * (1 - seen ** 2)
    g["look"] = np.einsum("nti,nth->ih", states, d_seen)
    d_states += d_seen @ p["look"].T
    d_x = np.zeros_like(x)
    for way, part in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
        d_h, d_gate = np.zeros((len(idx), HIDDEN)), np.zeros((len(x), 3 * HIDDEN))
        g[f"state_{way}"] = np.zeros_like(p[f"state_{way}"])
        for t, h, z, r, new, u_new in reversed(steps[way]):
            d_h = d_h + d_states[:, t, part]
            on = there[:, t, None]
            d_after = np.where(on, d_h, 0)
            d_new = d_after * (1 - z) * (1 - new ** 2)
            d_in = np.concatenate([d_after * (h - new) * z * (1 - z), d_new * u_new * r * (1 - r), d_new], axis=1)
            d_u = np.concatenate([d_in[:, :2 * HIDDEN], d_new * r], axis=1)
            g[f"state_{way}"] += h.T @ d_u
            d_h = np.where(on, d_after * z, d_h) + d_u @ p[f"state_{way}"].T
            np.add.at(d_gate, idx[:, t][there[:, t]], d_in[there[:, t]])
        g[f"in_{way}"], g[f"bias_{way}"] = x.T @ d_gate, d_gate.sum(axis=0)
        d_x += d_gate @ p[f"in_{way}"].T
    return g, d_x


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and owner of every overlapping window over texts laid end to end; a text of no words has none."""
    count = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - WINDOW) // STEP)), 0)
    owner = np.repeat(np.arange(len(lengths)), count)
    number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    place = (np.cumsum(lengths) - lengths)[owner] + number * STEP
    end = np.cumsum(lengths)[owner]
    idx = place[:, None] + np.arange(WINDOW)
    return np.where(idx < end[:, None], idx, -1), owner


def train(texts: list[str], labels: list[int], rounds: int = 10, seed: int = 1) -> bytes:
    """Fit the network to labelled documents; the bytes go to ``score_texts``."""
    p, draw = fresh(seed), np.random.default_rng(seed)
    known: dict[str, int] = {}
    parts = [np.array([known.setdefault(w, len(known)) for w in words_of(t)], np.int32) for t in texts]
    label = np.array([y for y, part in zip(labels, parts) if len(part)], np.float32)
    if not len(label):
        return pickle.dumps(p)
    lengths, text = np.array([len(x) for x in parts if len(x)]), np.concatenate(parts)
    names = list(known)
    parts = [features(names[at:at + WORDS_AT_ONCE]) for at in range(0, len(names), WORDS_AT_ONCE)]
    word = np.concatenate([w for w, _, _ in parts])
    order = [np.argsort(o, kind="stable") for _, _, o in parts]
    grams = np.concatenate([g[i].astype(np.int32) for (_, g, _), i in zip(parts, order)])
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.bincount(o, minlength=len(w)) for w, _, o in parts]))])
    del names, parts, order

    def rows_of(used: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``features`` of the known words ``used``, and nothing for others, so that memory stays small."""
        count = first[used + 1] - first[used]
        own = np.repeat(np.arange(len(used)), count)
        return word[used], grams[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[used][own]], own

    def scored() -> np.ndarray:
        gates: dict[str, list] = {"f": [], "b": []}
        for at in range(0, len(known), WORDS_AT_ONCE):
            x = inputs(p, rows_of(np.arange(at, min(at + WORDS_AT_ONCE, len(known)))))
            for way in "fb":
                gates[way].append(x @ p[f"in_{way}"] + p[f"bias_{way}"])
        whole = {way: np.concatenate(g) for way, g in gates.items()}
        return np.concatenate([read(p, whole, idx[i:i + WINDOWS_AT_ONCE]) for i in range(0, len(idx), WINDOWS_AT_ONCE)])

    place, doc = windows(lengths)
    idx = np.where(place >= 0, text[place], -1).astype(np.int32)
    del place, text
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
    starts = np.searchsorted(doc, np.arange(len(label)))
    toxic, clean = np.flatnonzero(label == 1), np.flatnonzero(label == 0)
    step = 0
    for turn in range(rounds):
        if turn < 2:  # nothing learned yet: any window may be the one
            score = draw.random(len(idx))
        elif turn % 2 == 0:
            score = scored()
        worst = np.lexsort((-score, doc))[starts]
        other = starts + (draw.random(len(starts)) * np.diff([*starts, len(doc)])).astype(int)
        chosen = np.concatenate([np.repeat(worst[toxic], max(1, min(4, len(clean) // max(1, len(toxic))))), worst[clean], other[clean]])
        for batch in np.array_split(draw.permutation(chosen), 1 + len(chosen) // 128):
            used, local = np.unique(idx[batch], return_inverse=True)
            local = local.reshape(-1, WINDOW) - (used[0] < 0)
            used = used[used >= 0]
            _, g_rows, own = rows_of(used)
            count = np.bincount(own, minlength=len(used))
            x = inputs(p, (word[used], g_rows, own))
            g, d_x = gradients(p, x, local, label[doc[batch]])
            step += 1
            rate = 0.01 * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            d_gram = d_x[own] / np.maximum(count, 1)[own][:, None]
            for k, rows, d in [("word", word[used], d_x), ("gram", g_rows, d_gram), *((k, None, d) for k, d in g.items())]:
                m, v = moments[k]
                if rows is not None:  # only the rows that occur
                    rows, at = np.unique(rows, return_inverse=True)
                    d = np.stack([np.bincount(at, d[:, c], len(rows)) for c in range(INPUT)], axis=1)
                rows = slice(None) if rows is None else rows
                m[rows] = 0.9 * m[rows] + 0.1 * d
                v[rows] = 0.999 * v[rows] + 0.001 * d * d
                p[k][rows] -= rate * m[rows] / (np.sqrt(v[rows]) + 1e-8)
    score = np.maximum.reduceat(scored(), starts)
    if len(toxic) and len(clean):  # put 0.5 halfway between the two kinds
        low, high = np.quantile(score[clean], 0.998), np.quantile(score[toxic], 0.02)
        p["out_bias"] -= np.float32(max(0.0, (low + high) / 2))
    return pickle.dumps(p)


class Scorer:
    """Scores texts with a trained network; made once per worker process."""

    def __init__(self, model: bytes):
        self.p: Params = pickle.loads(model)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.gates = {way: np.empty((0, 3 * HIDDEN), np.float32) for way in "fb"}

    def learn(self, new: list[str]) -> None:
        more: dict[str, list] = {"f": [], "b": []}
        for at in range(0, len(new), WORDS_AT_ONCE):
            x = inputs(self.p, features(new[at:at + WORDS_AT_ONCE]))
            for way in "fb":
                more[way].append(x @ self.p[f"in_{way}"] + self.p[f"bias_{way}"])
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.gates = {way: np.concatenate([self.gates[way], *more[way]]) for way in "fb"}

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        split = [words_of(t) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        new = list(set(chain.from_iterable(split)) - self.known.keys())
        if new:
            self.learn(new)
        lengths = np.array([len(w) for w in split])
        text = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, lengths.sum())
        worst = np.full(len(texts), -np.inf)
        for part, owner in window_parts(lengths):
            logit = read(self.p, self.gates, np.where(part >= 0, text[part], -1))
            np.maximum.at(worst, owner, logit)
        return np.where(lengths > 0, sigmoid(np.maximum(worst, -700)), 0.0)


def window_parts(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if lengths.sum():
        place, owner = windows(lengths)
        for i in range(0, len(place), WINDOWS_AT_ONCE):
            yield place[i:i + WINDOWS_AT_ONCE], owner[i:i + WINDOWS_AT_ONCE]


@lru_cache(maxsize=1)
def scorer(model: bytes) -> Scorer:
    return Scorer(model)


def is_held_out(id_col: str) -> Column:
    """A fifth of all ids, by checksum: their labels are never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        sample: int = SAMPLE_DOCUMENTS) -> bytes:
    """Train on a sample of labelled documents outside the held-out fifth.

    At most ``sample`` documents of each label are used, chosen by a hash of
    their ids; texts over SAMPLE_CHARACTERS characters and rows with nulls are
    left out. With labels of one kind only, or none, the network stays close to
    its start and scores below 0.5.
    """
    usable = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where(
        f"label IN (0, 1) AND id IS NOT NULL AND NOT crc32(cast(cast(id AS string) AS binary)) % 5 = 0")
    # twice as many as needed, since not every label has a usable document
    chosen = [usable.where(F.col("label") == y).orderBy(F.xxhash64("id"), "id").limit(2 * sample) for y in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") <= SAMPLE_CHARACTERS)
    found = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id")
    rows = []
    for y in (0, 1):
        rows += found.where(F.col("label") == y).orderBy(F.xxhash64("id"), "id").limit(sample).select("text", "label").collect()
    return train([r["text"] for r in rows], [r["label"] for r in rows])


def keep_clean(docs: DataFrame, model: bytes, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns, in one pass without a shuffle."""
    column = docs.columns.index(text_col)

    def run(batches):
        own = scorer(model)
        for whole in batches:
            for b in slices(whole, text_col, 4 << 20):
                yield b.filter(pa.array(own(b.column(column).to_pylist()) < threshold))

    return docs.mapInArrow(run, docs.schema)


def score_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every overlapping window of every whole text.

    Returns one row per input row: ``id_col``, ``held_out``, ``score`` (0 to 1)
    and ``predicted`` (1 from a score of 0.5). Null and empty texts score 0.
    """

    def run(batches):
        own = scorer(model)
        for whole in batches:
            for b in slices(whole, "text", 4 << 20):
                yield pa.RecordBatch.from_arrays(
                    [b.column(0), pa.array(own(b.column(1).to_pylist()), pa.float64())], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double")
    return scored.select(
        F.col("id").alias(id_col), F.coalesce(is_held_out("id"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
