"""The tree of conversation beginnings against a plain dictionary of prefixes. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from ballotbox.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, ids string"


def plain_tree(conversations):
    """conversations: conv_id -> list of (role, text)."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below = defaultdict(list)
    for path in members:
        for d in range(len(path) + 1):
            below[path[:d]].append(path)
    inner = {path[:-1] for path in members if path}
    out = []
    for path, own in members.items():
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below[path] if p)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(path))
        out.append((min(own), len(path), min(members[path[:-1]]) if path else None, len(own), sum(p[:-1] == path and len(p) > len(path) for p in below[path]),
                    sum(p not in inner for p in below[path]), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def by_turn(rows):
    found = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        role, text = role or "", text or ""
        key = hashlib.sha256(f"{len(role)}:{role}{text}".encode()).hexdigest()
        found[c].append((turn is not None, turn or 0, key, role, text))
    return {c: [x[3:] for x in sorted(turns)] for c, turns in found.items()}


def rebuilt(conversations):
    out = {}
    for c, own in conversations.items():
        h = zlib.crc32(str(c).encode()) % 6
        out[c] = conversations.get(c - c % 100, [])[:h] + own[h:]
    return out


def made_up(seed):
    draw, rows = random.Random(seed), []
    for c in draw.sample(range(700), 260):
        common = [("user", "hello"), ("assistant", "hé 👩"), ("user", "and?")][:draw.choice([0, 1, 3, 3, 3])]
        own = [(draw.choice(["user", None, ""]), draw.choice(["a", "bb", None, "", "long " * 20])) for _ in range(draw.choice([0, 1, 2, 5]))]
        turns = (common + own) or [("user", "alone")]
        rows += [(c, draw.choice([i, i, i, i, None, 0]) if seed else i, role, text, 0, "") for i, (role, text) in enumerate(turns)]
    return rows + rows[:20]


@pytest.mark.parametrize(("seed", "container_rows"), [(0, 5_000), (0, 3), (1, 1), (2, 20)])
def test_tree_equals_prefix_dictionary(spark, seed, container_rows):
    rows = made_up(seed)
    turns = trie.turn_sequences(spark.createDataFrame(rows, SCHEMA).repartition(7))
    for sequences, want in ((turns, by_turn(rows)), (trie.with_shared_beginnings(turns), rebuilt(by_turn(rows)))):
        got = trie.prefix_tree(sequences, container_rows)
        assert sorted(map(tuple, got.collect()), key=str) == plain_tree(want)


def test_many_copies_and_a_long_shared_beginning(spark):
    rows = [(c, i, "user", f"turn {i}" if i < 60 or c % 5 else f"own {c}", 0, "") for c in range(600) for i in range(61)]
    turns = trie.turn_sequences(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, trie.prefix_tree(turns, 10).collect()), key=str) == plain_tree(by_turn(rows))


def test_empty_table(spark):
    turns = trie.turn_sequences(spark.createDataFrame([], SCHEMA))
    assert trie.prefix_tree(trie.with_shared_beginnings(turns)).collect() == []
