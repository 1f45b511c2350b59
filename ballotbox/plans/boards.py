"""Queries over the leaderboard archive and archive maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotbox.plans.common import write_table
from ballotbox.session import new_work_dir
from ballotbox.sources import boards
from ballotbox.sources.archive import ARCHIVE_COLUMNS, compact, offset_gaps, read_table


def _boards(spark: SparkSession, data_dir: str) -> DataFrame:
    return boards.readable_boards(read_table(spark, data_dir, "board_messages"))


def read_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived boards as ranked rows, re-sorted and re-capped to ten entries."""
    return boards.ranked_board_rows(_boards(spark, data_dir))


def latest_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently archived readable board as ranked rows."""
    return boards.latest_board(_boards(spark, data_dir))


def board_archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of every readable archived board, as stored."""
    return boards.board_shape(_boards(spark, data_dir))


def board_score_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored board entry with its recomputed score."""
    return boards.board_score_check(_boards(spark, data_dir))


def compact_vote_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vote archive without archive copies, written as a table."""
    archive = read_table(spark, data_dir, "vote_messages").select(*ARCHIVE_COLUMNS)
    return write_table(compact(archive), f"{new_work_dir(spark, 'compact-votes')}/vote_messages")


def archive_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets present and missing per topic partition of the vote archive."""
    return offset_gaps(read_table(spark, data_dir, "vote_messages"))
