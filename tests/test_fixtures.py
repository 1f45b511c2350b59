"""Worked examples of both stages, with exact single-precision values and message text."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import functions as F

from ballotbox.operators import ranking
from ballotbox.sources.ratings import read_ratings
from ballotbox.sources.votes import read_votes, vote_quarantine


def f32(x):
    return float(np.float32(x))


def _scores(spark, pairs):
    return spark.createDataFrame(
        [(t, float(s), 1.0, 1000, 1, 1) for t, s in pairs],
        "title_id string, score float, rating_average float, vote_count long, total_votes long, title_count long",
    )


def test_top_k_keeps_best_ten_of_twelve(spark):
    scored = _scores(spark, [(str(i), i) for i in range(1, 13)])
    got = [r.title_id for r in ranking.top_k(scored, 10).orderBy("rank").collect()]
    assert got == ["12", "11", "10", "9", "8", "7", "6", "5", "4", "3"]


def test_top_k_ties_ordered_by_title_text(spark):
    scored = _scores(spark, [("1", 1.0), ("2", 2.0)] + [(str(i), 12.0) for i in range(3, 13)])
    got = [r.title_id for r in ranking.top_k(scored, 10).orderBy("rank").collect()]
    assert got == ["10", "11", "12", "3", "4", "5", "6", "7", "8", "9"]


def test_top_k_exact_order_for_small_gaps(spark):
    scored = _scores(spark, [("a", 1.0), ("b", 1.6), ("c", 2.2)])
    assert [r.title_id for r in ranking.top_k(scored, 10).orderBy("rank").collect()] == ["c", "b", "a"]


def test_full_ranking_numbers_every_title(spark):
    scored = _scores(spark, [(f"t{i:03d}", i % 17) for i in range(200)])
    ranked = ranking.full_ranking(scored).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, 201))
    keys = [(-r.score, r.title_id) for r in ranked]
    assert keys == sorted(keys)


def test_zero_popularity_baseline_fails(spark):
    from pyspark.errors import ArithmeticException

    from ballotbox.functions.single import score

    row = spark.createDataFrame([(5.0, 600, 0, 3)], "ra float, vc long, tv long, tc long")
    try:
        row.select(score(F.col("ra"), F.col("vc"), F.col("tv"), F.col("tc"))).collect()
    except ArithmeticException:
        return
    raise AssertionError("a zero baseline must fail instead of scoring Infinity")
