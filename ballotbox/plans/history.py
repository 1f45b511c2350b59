"""Leaderboard history queries: every published board and what follows from it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox import BOARD_KEY, DEFAULT_K, DEFAULT_MIN_VOTES
from ballotbox.functions import single
from ballotbox.functions.jsontext import board_message, rating_message
from ballotbox.operators import history, ranking, totals
from ballotbox.operators.history import HISTORY_COLUMNS
from ballotbox.operators.ordering import Buckets
from ballotbox.plans.common import Decoded, add_missing, load_ratings, load_votes, write_table
from ballotbox.plans.shared import EVENTS_MIN_VOTES, event_votes
from ballotbox.sources.ratings import UPDATE_COLUMNS
from ballotbox.sources.votes import VOTE_COLUMNS


@dataclass
class History:
    """Every board that the votes lead to, as lists of entries (see ``operators.history.board_lists``)."""

    boards: DataFrame
    work_dir: str

    @property
    def rows(self) -> DataFrame:
        return history.board_rows(self.boards)


def entries_from_votes(votes: DataFrame, width: Buckets, min_votes: int, order=("seq",), taps=None) -> DataFrame:
    """Per vote: the voted title's new entry, scored, with ``qualifies``."""
    e = totals.vote_entries(votes, width, order, taps)
    e = e.withColumn("rating_average", single.mean_rating(F.col("rating_sum"), F.col("vote_count")))
    return ranking.with_score(e).withColumn("qualifies", F.col("vote_count") > F.lit(min_votes))


def positioned_entries(votes: DataFrame, width: Buckets, min_votes: int, taps=None) -> DataFrame:
    """The votes' entries as ``operators.history`` takes them, each with its title's next; ``total_votes`` numbers them 1..N."""
    entries = entries_from_votes(votes.select(*VOTE_COLUMNS), width, min_votes, taps=taps)
    return entries.select(
        F.col("total_votes").alias("pos"), F.col("next_total_votes").alias("next_pos"),
        F.col("seq").alias("board_seq"), *history.FIELDS, "qualifies",
    )


def placed_entries(d: Decoded, min_votes: int) -> DataFrame:
    """The qualifying entries on the line of boards, written in the run's folder, as boards are read off them in several ways."""
    entries = positioned_entries(d.rows, d.width, min_votes)
    return write_table(history.numbered_boards(entries, counts_rise=True), f"{d.work_dir}/entries")


def vote_history(
    spark: SparkSession, data_dir: str, purpose: str, min_votes: int, k: int, previous: bool = False
) -> History:
    d = load_votes(spark, data_dir, purpose)
    placed = placed_entries(d, min_votes)
    return History(history.board_lists(placed, placed.filter("emits"), k, previous=previous), d.work_dir)


def top_rated_history(
    spark: SparkSession, data_dir: str, min_votes: int = DEFAULT_MIN_VOTES, k: int = DEFAULT_K
) -> DataFrame:
    """Every board the whole job publishes: one after each vote on a qualifying title."""
    return vote_history(spark, data_dir, "top-rated-history", min_votes, k).rows.select(*HISTORY_COLUMNS)


def leaderboard_history(
    spark: SparkSession, data_dir: str, min_votes: int = DEFAULT_MIN_VOTES, k: int = DEFAULT_K
) -> DataFrame:
    """Every board of the ranking stage over the rating-update stream (retractions included)."""
    d = load_ratings(spark, data_dir, "leaderboard-history")
    stamped = ranking.running_title_count(d.rows.select(*UPDATE_COLUMNS), d.width, with_position=True)
    entries = ranking.with_score(stamped).select(
        "pos",
        F.col("seq").alias("board_seq"),
        *history.FIELDS,
        (F.col("vote_count") > F.lit(min_votes)).alias("qualifies"),
    )
    return history.boards_at(entries, k)[0].select(*HISTORY_COLUMNS)


def leaderboard_history_events(
    spark: SparkSession, data_dir: str, min_votes: int = EVENTS_MIN_VOTES, k: int = DEFAULT_K
) -> DataFrame:
    """Every board while the events table streams in as votes.

    Events sharing an event id get consecutive positions in their tie order
    (see ``event_votes``); of boards sharing a board_seq only the last stands.
    """
    votes, width = event_votes(spark, data_dir)
    positioned = votes.select("pos", F.col("seq").alias("board_seq"), "title_id", "rating")
    entries = entries_from_votes(positioned, width, min_votes, order=("pos",))
    entries = entries.select("pos", "board_seq", *history.FIELDS, "qualifies")
    rows, emitted = history.boards_at(entries, k, counts_rise=True)
    last = emitted.groupBy("board_seq").agg(F.max("pos").alias("pos"))
    return rows.join(last, ["board_seq", "pos"], "left_semi").select(*HISTORY_COLUMNS)


def default_cutoff(spark: SparkSession, data_dir: str) -> int:
    """The middle of the vote log's seq range (one small aggregate)."""
    from ballotbox.sources.archive import read_table

    row = read_table(spark, data_dir, "vote_messages").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    return (int(row["lo"]) + int(row["hi"])) // 2 if row["lo"] is not None else 0


def leaderboard_as_of(
    spark: SparkSession,
    data_dir: str,
    cutoff: int | None = None,
    min_votes: int = DEFAULT_MIN_VOTES,
    k: int = DEFAULT_K,
) -> DataFrame:
    """The board as it stood at ``cutoff`` (a seq): the job over the votes up to it."""
    from ballotbox.plans.votes import scored_titles

    if cutoff is None:
        cutoff = default_cutoff(spark, data_dir)
    d = load_votes(spark, data_dir, "leaderboard-as-of", up_to=cutoff)
    scored = scored_titles(d.rows.select(*VOTE_COLUMNS), d.width)
    return ranking.top_k(ranking.min_votes_filter(scored, min_votes), k)


def board_changes(
    spark: SparkSession, data_dir: str, min_votes: int = DEFAULT_MIN_VOTES, k: int = DEFAULT_K
) -> DataFrame:
    """Titles entering or leaving between consecutive published boards."""
    return history.board_changes(vote_history(spark, data_dir, "board-changes", min_votes, k, previous=True).boards)


def title_rank_changes(
    spark: SparkSession, data_dir: str, min_votes: int = DEFAULT_MIN_VOTES, k: int = DEFAULT_K
) -> DataFrame:
    """How each title's rank moved from one published board to the next, unmoved titles included."""
    return history.title_rank_changes(vote_history(spark, data_dir, "rank-changes", min_votes, k, previous=True).boards)


def title_board_tenure(
    spark: SparkSession, data_dir: str, min_votes: int = DEFAULT_MIN_VOTES, k: int = DEFAULT_K
) -> DataFrame:
    """Per title: boards listing it, best rank, first and last appearance."""
    return history.title_board_tenure(vote_history(spark, data_dir, "board-tenure", min_votes, k).rows)


def board_list_messages(boards: DataFrame) -> DataFrame:
    """One message per board, given as a list of entries: seq, msg_key and the board as JSON text."""
    return boards.select(
        F.col("board_seq").alias("seq"), F.lit(BOARD_KEY).alias("msg_key"), board_message(F.col("entries")).alias("msg_value"))


def leaderboard_messages(rows: DataFrame, emitted: DataFrame) -> DataFrame:
    """The messages of boards given as rows; an emitted board without rows is an empty one."""
    entry = F.struct(*[F.col(c) for c in history.FIELDS])
    per_board = rows.groupBy("pos").agg(
        F.sort_array(F.collect_list(F.struct(F.col("rank"), entry.alias("e")))).alias("_l")
    )
    boards = emitted.join(per_board, "pos", "left")
    return board_list_messages(boards.select("board_seq", F.transform("_l", lambda x: x["e"]).alias("entries")))


def write_leaderboard(
    spark: SparkSession,
    data_dir: str,
    min_votes: int = DEFAULT_MIN_VOTES,
    k: int = DEFAULT_K,
    location: str | None = None,
) -> DataFrame:
    """Publish every board as a leaderboard-topic message to the folder ``location`` (by default one of this run).

    A rerun with the same location leaves one set of messages.
    """
    h = vote_history(spark, data_dir, "write-leaderboard", min_votes, k)
    return add_missing(board_list_messages(h.boards), location or f"{h.work_dir}/leaderboard_messages")


def rating_updates(votes: DataFrame, width: Buckets) -> DataFrame:
    """One rating update per vote: seq, title_id, rating_average, vote_count, total_votes."""
    c = totals.rating_changelog(votes.select(*VOTE_COLUMNS), width)
    return c.select(
        "seq",
        "title_id",
        single.mean_rating(F.col("rating_sum"), F.col("vote_count")).alias("rating_average"),
        "vote_count",
        "total_votes",
    )


def rating_update_messages(updates: DataFrame) -> DataFrame:
    return updates.select(
        "seq",
        F.col("title_id").alias("msg_key"),
        rating_message(F.col("rating_average"), F.col("vote_count"), F.col("title_id"), F.col("total_votes")).alias(
            "msg_value"
        ),
    )


def write_ratings(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Publish every rating update as a message keyed by title to the folder ``location`` (by default one of this run).

    A rerun with the same location leaves one set of messages.
    """
    d = load_votes(spark, data_dir, "write-ratings")
    messages = rating_update_messages(rating_updates(d.rows, d.width))
    return add_missing(messages, location or f"{d.work_dir}/rating_messages")


