"""Archived leaderboards held against the boards that the votes give."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox import DEFAULT_K, DEFAULT_MIN_VOTES
from ballotbox.operators import history
from ballotbox.operators.ordering import counts_up_to
from ballotbox.plans.common import load_votes, write_table
from ballotbox.plans.history import placed_entries
from ballotbox.sources import boards
from ballotbox.sources.archive import read_table

VALUES = ["score", "rating_average", "vote_count", "total_votes", "title_count"]


def boards_by_position(
    spark: SparkSession, data_dir: str, positions: DataFrame, min_votes: int, k: int
) -> DataFrame:
    """The job's board rows as of each ``vote_seq`` of ``positions`` (board_seq, vote_seq).

    A position's board is the one that the votes up to it lead to. Boards are
    numbered by votes, so counting these up to the position finds it, and only
    boards that some position asks for are worked out.
    """
    d = load_votes(spark, data_dir, "boards-by-position")
    asked = counts_up_to(
        d.rows.select("seq", F.lit(1).alias("one")),
        positions.select(F.col("vote_seq").alias("seq"), "board_seq"),
        ["seq"],
        d.width,
        {"start": "one"},
    )
    asked = write_table(asked.select("board_seq", "start", F.col("start").alias("pos")), f"{d.work_dir}/asked")
    boards = history.board_lists(placed_entries(d, min_votes), asked, k, few=True)
    return history.board_rows(boards).select(*history.HISTORY_COLUMNS)


def compare_boards(archived: DataFrame, job: DataFrame) -> DataFrame:
    """Entry by entry, two sets of ranked board rows: what differs per board and rank.

    ``result`` is ``archive_only`` or ``job_only`` for a rank that one board
    lacks, ``title_differs``, ``values_differ`` or ``equal``; a null equals nothing.
    """
    key = ["board_seq", "rank"]
    a = archived.select(*key, F.struct("title_id", *VALUES).alias("a"))
    j = job.select(*key, F.struct("title_id", *VALUES).alias("j"))
    ranks = job.select("board_seq", F.col("title_id").alias("archived_title_id"), F.col("rank").alias("archived_title_job_rank"))
    same = lambda *fields: F.coalesce(F.forall(F.array(*[F.col(f"a.{f}") == F.col(f"j.{f}") for f in fields]), lambda x: x), F.lit(False))
    result = (
        F.when(F.col("j").isNull(), "archive_only")
        .when(F.col("a").isNull(), "job_only")
        .when(~same("title_id"), "title_differs")
        .when(~same(*VALUES), "values_differ")
        .otherwise("equal")
    )
    both = a.join(j, key, "full_outer").select(
        *key,
        F.col("a.title_id").alias("archived_title_id"),
        F.col("a.score").alias("archived_score"),
        F.col("j.title_id").alias("job_title_id"),
        F.col("j.score").alias("job_score"),
        result.alias("result"),
    )
    return both.join(ranks, ["board_seq", "archived_title_id"], "left").select(
        *key, "archived_title_id", "archived_score", "job_title_id", "job_score", "archived_title_job_rank", "result")


def board_messages_vs_history(
    spark: SparkSession, data_dir: str, min_votes: int = DEFAULT_MIN_VOTES, k: int = DEFAULT_K
) -> DataFrame:
    """Every readable archived board with a known position, compared with the job's board at that position."""
    readable = boards.readable_boards(read_table(spark, data_dir, "board_messages"))
    positions = read_table(spark, data_dir, "board_positions").select("board_seq", "vote_seq")
    positions = positions.join(readable.select("board_seq"), "board_seq", "left_semi")
    archived = boards.ranked_board_rows(readable.join(positions, "board_seq", "left_semi"), k)
    return compare_boards(archived, boards_by_position(spark, data_dir, positions, min_votes, k))
