"""Queries over the per-title snapshot: save points and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox import DEFAULT_K, DEFAULT_MIN_VOTES
from ballotbox.functions import single
from ballotbox.operators import ranking, state
from ballotbox.plans.common import load_ratings, load_votes, write_table
from ballotbox.plans.votes import board_from_totals, scored_from_totals
from ballotbox.sources.archive import read_table
from ballotbox.sources.ratings import UPDATE_COLUMNS
from ballotbox.streaming.versions import write_version


def state_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.state_ratings(read_table(spark, data_dir, "title_state"))


def title_vote_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-title snapshot of the whole vote archive as a table."""
    d = load_votes(spark, data_dir, "title-snapshot")
    return write_table(state.title_vote_snapshot(d.rows, d.width), f"{d.work_dir}/title_state")


def _merged(spark: SparkSession, data_dir: str, purpose: str):
    d = load_votes(spark, data_dir, purpose)
    snapshot = read_table(spark, data_dir, "title_state")
    base = state.snapshot_vote_total(snapshot)
    merged = state.merge_title_state(snapshot, d.rows, d.width, base)
    # The given snapshot is version 0; the merge commits version 1 beside the run.
    return d, snapshot, base, write_version(merged, f"{d.work_dir}/title_state", 1)


def merge_title_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new votes into the snapshot and commit it as a new version."""
    return _merged(spark, data_dir, "merge-state")[3]


def resume_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating updates after a restart from the snapshot; the merged snapshot is written too."""
    d, snapshot, base, _ = _merged(spark, data_dir, "resume-ratings")
    return state.resume_ratings(snapshot, d.rows, d.width, base)


def top_rated_resumed(
    spark: SparkSession, data_dir: str, min_votes: int = DEFAULT_MIN_VOTES, k: int = DEFAULT_K
) -> DataFrame:
    """Current-totals board over the snapshot plus the new votes."""
    merged = _merged(spark, data_dir, "top-rated-resumed")[3]
    return board_from_totals(merged.select("title_id", "rating_sum", "vote_count"), min_votes, k)


def take_over_deployment(
    spark: SparkSession, data_dir: str, min_votes: int = DEFAULT_MIN_VOTES, k: int = DEFAULT_K
) -> DataFrame:
    """Continue a deployment whose old votes are gone: totals from its rating topic, plus the new votes, ranked.

    The merged totals are written as a ``title_state`` snapshot, from which
    later runs go on, and the best k titles as a board. All titles are scored
    with the same totals; those without enough votes have neither score nor rank.
    """
    old = load_ratings(spark, data_dir, "take-over")
    latest = ranking.latest_ratings(old.rows.select(*UPDATE_COLUMNS, "ts"))
    snapshot = write_table(state.snapshot_from_updates(latest), f"{old.work_dir}/taken_over")
    new = load_votes(spark, data_dir, "take-over-votes")
    merged = state.merge_title_state(snapshot, new.rows, new.width, state.snapshot_vote_total(snapshot))
    merged = write_table(merged, f"{old.work_dir}/title_state.parquet")
    ranked = ranking.full_ranking(scored_from_totals(merged, min_votes))
    write_table(ranked.filter(F.col("rank") <= k), f"{old.work_dir}/board")
    average = single.mean_rating(F.col("rating_sum"), F.nullif(F.col("vote_count"), F.lit(0)))
    return merged.join(ranked.select("title_id", "score", "rank"), "title_id", "left").select(
        "title_id", "rating_sum", "vote_count", average.alias("rating_average"), "score", "rank")
