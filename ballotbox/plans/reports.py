"""Reports for the people who run the leaderboard: data faults, vote campaigns, lag and the choice of its threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox import DEFAULT_K, DEFAULT_MIN_VOTES
from ballotbox.functions.jsontext import vote_message
from ballotbox.operators import board_lag, history, reports
from ballotbox.plans.common import add_missing, load_votes, write_table
from ballotbox.plans.history import positioned_entries
from ballotbox.plans.votes import scored_titles
from ballotbox.sources.archive import read_table, table_path
from ballotbox.sources.votes import VOTE_COLUMNS


def repaired_archive(votes: DataFrame) -> DataFrame:
    """The votes as an archive of vote messages whose title ids are repaired."""
    title = reports.repaired_title(F.col("title_id"))
    return votes.select(
        "seq", "kafka_partition", "kafka_offset", "ts", title.alias("msg_key"),
        vote_message(F.col("rating"), title).alias("msg_value"),
    )


def title_id_repair(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Every misspelt title id with its repaired form and the votes under both.

    All votes are written with repaired ids as ``vote_messages`` in the folder
    ``location`` (by default one of this run), which every vote query takes as
    its folder of tables. A rerun with the same location adds only what it lacks.
    """
    d = load_votes(spark, data_dir, "title-id-repair")
    add_missing(repaired_archive(d.rows), table_path(location or f"{d.work_dir}/repaired", "vote_messages"))
    return reports.misspelt_titles(d.rows.select("title_id"))


def vote_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title and UTC day with a vote: its votes against its usual share, its ratings against those of other days."""
    d = load_votes(spark, data_dir, "vote-surges")
    return reports.vote_surges(write_table(reports.title_days(d.rows), f"{d.work_dir}/title_days"))


def board_by_threshold(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The vote thresholds with which each title would be on the board of ``top_rated``."""
    d = load_votes(spark, data_dir, "board-by-threshold")
    scored = scored_titles(d.rows.select(*VOTE_COLUMNS), d.width).select(*history.FIELDS)
    return reports.board_by_threshold(write_table(scored, f"{d.work_dir}/scored"), k)


def board_vote_lift(
    spark: SparkSession, data_dir: str, min_votes: int = DEFAULT_MIN_VOTES, k: int = DEFAULT_K
) -> DataFrame:
    """Whether the board brings votes: each listed title's share of all votes while on it and while not."""
    d = load_votes(spark, data_dir, "board-vote-lift")
    entries = positioned_entries(d.rows, d.width, min_votes)
    return reports.board_vote_lift(write_table(entries, f"{d.work_dir}/entries"), k)


def board_missing_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archived board with a known position: the votes cast before it was published that it had not counted."""
    d = load_votes(spark, data_dir, "board-missing-votes")
    positions = read_table(spark, data_dir, "board_positions").select("board_seq", F.col("vote_seq").alias("seq"))
    messages = read_table(spark, data_dir, "board_messages").select(F.col("seq").alias("board_seq"), "ts")
    boards = messages.dropDuplicates(["board_seq"]).join(positions, "board_seq").select(
        "board_seq", "seq", F.unix_micros("ts").alias("published"))
    line = board_lag.along_arrival(d.rows.select("seq", F.unix_micros("ts").alias("cast_at")), boards)
    missing = board_lag.missing_votes(write_table(line, f"{d.work_dir}/line"))
    return missing.select(
        "board_seq", F.timestamp_micros("published").alias("published"), "missing_votes",
        F.timestamp_micros("oldest_missing").alias("oldest_missing"))
