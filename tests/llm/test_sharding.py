"""Shards: exact balance, gapless slots, few cut links. All texts are made up for the test."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ballotbox.llm import sharding


@pytest.mark.parametrize("per_bucket", [2000, 5])
def test_balance_and_slots(spark, monkeypatch, per_bucket):
    monkeypatch.setattr(sharding, "ROWS_PER_BUCKET", per_bucket)
    draw = random.Random(4)
    texts = [None, "", "é"] + ["hot"] * 120 + [f"g{draw.randrange(40)}" for _ in range(120)] + [f"own {i}" for i in range(160)]
    docs = spark.createDataFrame([(i, t, 1, "r") for i, t in enumerate(texts)], "doc_id long, text string, shard int, link string")
    got = sharding.shard_documents(docs).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    slots = defaultdict(list)
    for r in got:
        x = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(x) + 1, zlib.crc32(x), "rows", None)
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    groups = defaultdict(Counter)
    for r in got:
        groups[texts[r.doc_id] or ""][r.shard] += 1
    small = [c for t, c in groups.items() if t.startswith("g") and sum(c.values()) > 1]
    cut = sum(sum(c.values()) - max(c.values()) for c in small)
    assert cut <= 0.35 * sum(sum(c.values()) for c in small)  # placed by chance it would be about 0.6
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_few_rows_and_cut_links(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "doc_id long, text string")
    placed = sharding.shard_documents(docs)
    assert Counter(r.slot for r in placed.collect()) == {0: 3}
    row = sharding.cut_links(placed.withColumn("link", F.col("text_crc32"))).first()
    assert (row.linked, row.cut) == (2, 1)


def spread(placed):
    """By text: how many of its rows each shard holds."""
    held = defaultdict(Counter)
    for r in placed.collect():
        held[r.text_crc32][r.shard] += 1
    return held.values()


def test_pairs_are_never_cut(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "concat('pair ', id % 2000) AS text")
    held = spread(sharding.shard_documents(docs))
    assert sum(len(c) > 1 for c in held) == 0
    assert sum(held, Counter()) == {s: 500 for s in range(8)}


@pytest.mark.parametrize("copies, shards", [(400, [400]), (1300, [500, 500, 300])])
def test_large_group_takes_as_few_shards_as_possible(spark, copies, shards):
    docs = spark.range(4000).selectExpr("id AS doc_id", f"if(id < {copies}, 'hot', concat('own ', id)) AS text")
    held = spread(sharding.shard_documents(docs))
    assert sorted(max(held, key=lambda c: sum(c.values())).values(), reverse=True) == shards
    assert sum(held, Counter()) == {s: 500 for s in range(8)}


def test_mixed_sizes_fit_without_unlinked_rows():
    wishes = {(0, 3): 1, (1, 3): 1, (0, 2): 2, (1, 2): 1}
    assert sum(end - start for _, _, start, end, _ in sharding.quotas(wishes, [6, 6], own=False)) == 5


def test_linked_documents_move_together(spark):
    """600 families of five near copies, linked in a ring, with some equal texts, and as many unlinked documents."""
    docs = spark.range(6000).selectExpr("id AS doc_id", "if(id < 3000 AND id % 5 < 2, concat('equal ', id div 5), concat('text ', id)) AS text", "id % 3 AS shard")
    ring = spark.range(3000).selectExpr("id AS a", "id div 5 * 5 + (id + 1) % 5 AS b")
    odd = spark.createDataFrame([(0, 0), (1, 99_999), (None, 3), (4, 3)], "a long, b long")
    placed = sharding.shard_documents(docs, links=ring.unionByName(odd))
    held = spread(placed)
    assert sum(held, Counter()) == {s: 750 for s in range(8)} and sum(len(c) > 1 for c in held) == 0
    by_chance = sharding.cut_between(docs.selectExpr("doc_id", "pmod(hash(doc_id), 8) AS shard"), ring).first()
    own = sharding.cut_between(placed, ring).first()
    assert own.links == 3000 and by_chance.cut > 2500 and own.cut < 0.2 * by_chance.cut
