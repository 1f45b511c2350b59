"""Queries over the rating-update archive: stage B step by step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox import DEFAULT_K, DEFAULT_MIN_VOTES
from ballotbox.operators import audit, ranking
from ballotbox.plans.common import Decoded, load_ratings
from ballotbox.sources.ratings import UPDATE_COLUMNS


def _stamped(d: Decoded) -> DataFrame:
    return ranking.running_title_count(d.rows.select(*UPDATE_COLUMNS), d.width)


def _scored(spark: SparkSession, data_dir: str, purpose: str) -> DataFrame:
    d = load_ratings(spark, data_dir, purpose)
    return ranking.weighted_score(ranking.ranking_inputs(ranking.latest_ratings(_stamped(d))))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating updates; the quarantine is written beside them."""
    return load_ratings(spark, data_dir, "read-ratings").rows.select(*UPDATE_COLUMNS)


def rating_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_ratings(spark, data_dir, "rating-quarantine").quarantine


def running_title_count(spark: SparkSession, data_dir: str) -> DataFrame:
    d = load_ratings(spark, data_dir, "running-title-count")
    return _stamped(d).select("seq", "title_id", "title_count")


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    d = load_ratings(spark, data_dir, "latest-ratings")
    return ranking.latest_ratings(_stamped(d)).select(
        "title_id", "seq", "rating_average", "vote_count", "total_votes", "title_count"
    )


def ranking_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    d = load_ratings(spark, data_dir, "ranking-inputs")
    return ranking.ranking_inputs(ranking.latest_ratings(_stamped(d)))


def avg_votes_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    d = load_ratings(spark, data_dir, "avg-votes")
    return ranking.avg_votes_per_title(_stamped(d))


def weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir, "weighted-score")


def min_votes_filter(spark: SparkSession, data_dir: str, min_votes: int = DEFAULT_MIN_VOTES) -> DataFrame:
    scored = _scored(spark, data_dir, "min-votes")
    return ranking.min_votes_filter(scored, min_votes).select("title_id", "score", "vote_count")


def top_k(spark: SparkSession, data_dir: str, min_votes: int = DEFAULT_MIN_VOTES, k: int = DEFAULT_K) -> DataFrame:
    scored = _scored(spark, data_dir, "top-k")
    return ranking.top_k(ranking.min_votes_filter(scored, min_votes), k)


def collect_leaderboard(
    spark: SparkSession, data_dir: str, min_votes: int = DEFAULT_MIN_VOTES, k: int = DEFAULT_K
) -> DataFrame:
    return ranking.collect_leaderboard(top_k(spark, data_dir, min_votes, k))


def threshold_crossings(spark: SparkSession, data_dir: str, min_votes: int = DEFAULT_MIN_VOTES) -> DataFrame:
    d = load_ratings(spark, data_dir, "threshold-crossings")
    return audit.threshold_crossings(d.rows.select(*UPDATE_COLUMNS), d.width, min_votes)


def rating_stream_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    d = load_ratings(spark, data_dir, "rating-audit")
    return audit.rating_stream_audit(d.rows, d.width)


def top_rated_across_partitions(
    spark: SparkSession, data_dir: str, min_votes: int = DEFAULT_MIN_VOTES, k: int = DEFAULT_K
) -> DataFrame:
    """One board from partitions whose senders each counted only their own partition's votes.

    All titles are scored with the same totals: the partitions' last vote
    totals added up, and the number of distinct titles over all partitions.
    """
    d = load_ratings(spark, data_dir, "across-partitions")
    latest = ranking.latest_ratings(d.rows.select(*UPDATE_COLUMNS))
    per_partition = d.rows.groupBy("kafka_partition").agg(F.max("total_votes").alias("n"))
    entries = latest.select(
        "title_id", "rating_average", "vote_count",
        per_partition.agg(F.sum("n")).scalar().alias("total_votes"),
        latest.agg(F.count(F.lit(1))).scalar().alias("title_count"),
    )
    return ranking.top_k(ranking.with_score(ranking.min_votes_filter(entries, min_votes)), k)
