"""Groups of identical texts against a brute-force version. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from ballotbox.llm.exact_dedup import drop_copies, same_text
from ballotbox.llm.ngram_join import one_of_each

SCHEMA = "doc_id long, text string, name string, pos int"


def brute_force(rows):
    norm = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t, *_ in rows}
    groups = {}
    for i, t in norm.items():
        groups.setdefault(t, []).append(i)
    return {(i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
            for i, t in norm.items()}


@pytest.mark.parametrize("fingerprint", [F.xxhash64, lambda block: F.length(block) % 2])
def test_groups_equal_brute_force(spark, fingerprint):
    draw = random.Random(5)
    texts = ["".join(draw.choices("ab \t\n\u00a0é", k=draw.choice([0, 1, 3, 8, 9, 40]))) for _ in range(60)]
    texts += [None, "", " ", "\n\n", "x" * 100, "x" * 99 + "y", "y" + "x" * 99, "a\x0bb", "a\x1cb", *texts[:30]]
    rows = [(i, t, "n", 7) for i, t in enumerate(texts)]
    got = same_text(spark.createDataFrame(rows, SCHEMA), block_bytes=8, fingerprint=fingerprint)
    assert {tuple(r) for r in got.collect()} == brute_force(rows)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "", 0), (1, "a", "", 0), (2, "a ", "", 0), (None, "b", "", 0)], SCHEMA)
    assert sorted(r.kept for r in same_text(docs).where("keep_id = 1").collect()) == [False, True]
    assert same_text(docs.limit(0)).collect() == []
    assert same_text(docs.limit(0)).columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def test_drop_copies_keeps_all_columns(spark):
    docs = spark.createDataFrame([(1, "a  b", "n", 0), (2, "a b", "m", 1), (3, "c", None, 2)], SCHEMA)
    assert sorted(tuple(r) for r in drop_copies(docs).collect()) == [(1, "a  b", "n", 0), (3, "c", None, 2)]


def test_drop_copies_keeps_one_row_of_each_text(spark):
    rows = [(1, "a", "n", 0), (1, "a", "n", 0), (2, "b", "n", 0), (3, "c", "n", 0), (3, "b", "n", 0), (None, "d", "n", 0), (None, "d", "n", 0)]
    kept = drop_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [("a", 1), ("b", 2), ("c", 3), ("d", None)]


def test_copy_removers_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a b", 7, 8), (2, "a  b", 9, 9)], "doc_id long, text string, _key long, kept_row long")
    for remove in (drop_copies, one_of_each):
        kept = remove(docs)
        assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(1, "a b", 7, 8)]
