"""Packing: every token placed once, no overlap, few sequences. All texts are made up for the test."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ballotbox.llm import bin_packing
from ballotbox.llm.byte_bpe import codec, ids_of, read_ranks


def test_fullest_equals_brute_force():
    draw = random.Random(3)
    for _ in range(200):
        items = draw.choices(range(1, 30), k=draw.randint(0, 8))
        room = draw.randint(0, 60)
        best = max((sum(c) for n in range(len(items) + 1) for c in itertools.combinations(items, n) if sum(c) <= room))
        chosen = bin_packing.fullest(room, {x: items.count(x) for x in items})
        assert sum(chosen) == best and all(chosen.count(x) <= items.count(x) for x in chosen)


def best_fit_decreasing(counts, capacity):
    rooms = [0] * (capacity + 1)
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            room = next((r for r in range(length, capacity) if rooms[r]), capacity)
            rooms[room] -= room < capacity
            rooms[room - length] += 1
    return sum(rooms)


def test_plan_places_every_piece_in_no_more_sequences_than_best_fit():
    draw = random.Random(4)
    counts = {n: draw.randint(0, 400) for n in range(1, 100)}
    places = bin_packing.plan(counts, 100)
    filled = defaultdict(int)
    for p in places:
        for i in range(p.copies):
            assert filled[p.sequence + i] == p.offset
            filled[p.sequence + i] += p.length
    assert max(filled.values()) <= 100
    assert len(filled) <= best_fit_decreasing(counts, 100)
    for length, n in counts.items():
        assert sorted(x for p in places if p.length == length for x in range(p.first, p.first + p.copies)) == list(range(n))


def test_pack(spark):
    vocabulary = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    draw = random.Random(6)
    texts = [None, "", "a", "<|endoftext|> 漢字 \n\n x", "word " * 100, *(" ".join(draw.choices(["to", "be", "or"], k=draw.randint(0, 50))) for _ in range(80))]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    got = bin_packing.pack(docs, ranks, capacity=32).collect()
    ids = {i: [*ids_of(x), 0] for i, x in enumerate(codec(vocabulary).encode_all(texts))}
    filled, covered = defaultdict(list), defaultdict(int)
    for r in sorted(got, key=lambda r: (r.doc_id, r.piece)):
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert len(part) == r.length and r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        assert r.start == covered[r.doc_id]
        assert r.length == 32 or r.piece == 0
        covered[r.doc_id] += r.length
        filled[r.sequence_id].append((r.offset, r.length))
    assert covered == {i: len(x) for i, x in ids.items()}
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 32
    assert len(filled) <= sum(map(len, ids.values())) / 32 * 1.05 + 1
    assert bin_packing.pack(docs.limit(0), ranks).count() == 0


def test_pack_takes_millions_of_white_space_characters(spark):
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [" " * 2_000_000 + "word", "a" + "\n" * 2_000_000, "\t \n" * 700_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    pieces = bin_packing.pack(docs, read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))).collect()
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in pieces if r.doc_id == i), key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
