"""Approximate queries over the vote archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotbox import DEFAULT_K, DEFAULT_MIN_VOTES
from ballotbox.operators import sketches
from ballotbox.plans.common import load_votes
from ballotbox.sources.votes import VOTE_COLUMNS


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_titles(load_votes(spark, data_dir, "approx-titles").rows.select(*VOTE_COLUMNS))


def approx_heavy_titles(spark: SparkSession, data_dir: str, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    votes = load_votes(spark, data_dir, "heavy-titles").rows.select(*VOTE_COLUMNS)
    return sketches.approx_heavy_titles(votes, phi, eps)


def approx_top_rated(
    spark: SparkSession, data_dir: str, min_votes: int = DEFAULT_MIN_VOTES, k: int = DEFAULT_K
) -> DataFrame:
    votes = load_votes(spark, data_dir, "approx-top-rated").rows.select(*VOTE_COLUMNS)
    return sketches.approx_top_rated(votes, min_votes, k)
