"""Queries over the vote archive: decoding, stage A and the whole job in batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotbox import DEFAULT_K, DEFAULT_MIN_VOTES
from ballotbox.functions import single
from ballotbox.operators import ranking, totals
from ballotbox.operators.ordering import Buckets
from ballotbox.plans.common import load_votes, write_table
from ballotbox.sources.votes import VOTE_COLUMNS


def read_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed votes in arrival order; the quarantine is written beside them."""
    return load_votes(spark, data_dir, "read-votes").rows.select(*VOTE_COLUMNS)


def vote_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vote message that is not a vote, with the reason."""
    return load_votes(spark, data_dir, "vote-quarantine").quarantine


def key_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.key_by_title(load_votes(spark, data_dir, "key-by-title").rows)


def running_vote_total(spark: SparkSession, data_dir: str) -> DataFrame:
    d = load_votes(spark, data_dir, "running-vote-total")
    return totals.running_vote_total(d.rows.select("seq", "title_id"), d.width)


def rating_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    d = load_votes(spark, data_dir, "rating-changelog")
    out = totals.rating_changelog(d.rows.select(*VOTE_COLUMNS), d.width)
    return out.select("seq", "title_id", "rating_sum", "vote_count", "total_votes")


def title_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    d = load_votes(spark, data_dir, "title-totals")
    return totals.title_totals(d.rows.select(*VOTE_COLUMNS), d.width)


def rating_average(spark: SparkSession, data_dir: str) -> DataFrame:
    d = load_votes(spark, data_dir, "rating-average")
    return totals.rating_average(totals.title_totals(d.rows.select(*VOTE_COLUMNS), d.width))


def scored_titles(votes: DataFrame, width: Buckets) -> DataFrame:
    """Each title's entry and score as of its own last vote."""
    entries = totals.entries_at_last_vote(votes, width)
    entries = entries.withColumn("rating_average", single.mean_rating(F.col("rating_sum"), F.col("vote_count")))
    return ranking.with_score(entries)


def top_rated(
    spark: SparkSession, data_dir: str, min_votes: int = DEFAULT_MIN_VOTES, k: int = DEFAULT_K
) -> DataFrame:
    """The whole job in one batch: the k best titles with more than ``min_votes`` votes.

    Each title is scored as of its own last vote. The board is written as a
    table in the run's folder.
    """
    d = load_votes(spark, data_dir, "top-rated")
    scored = scored_titles(d.rows.select(*VOTE_COLUMNS), d.width)
    board = ranking.top_k(ranking.min_votes_filter(scored, min_votes), k)
    return write_table(board, f"{d.work_dir}/board")


def full_ranking(spark: SparkSession, data_dir: str, min_votes: int = DEFAULT_MIN_VOTES) -> DataFrame:
    """Every qualifying title ranked, as in ``top_rated`` but without the cap."""
    d = load_votes(spark, data_dir, "full-ranking")
    scored = scored_titles(d.rows.select(*VOTE_COLUMNS), d.width)
    return ranking.full_ranking(ranking.min_votes_filter(scored, min_votes))


def score_changelog(spark: SparkSession, data_dir: str, min_votes: int = DEFAULT_MIN_VOTES) -> DataFrame:
    """Each title's entry and score after each of its votes, with whether it qualifies."""
    d = load_votes(spark, data_dir, "score-changelog")
    entries = totals.vote_entries(d.rows.select(*VOTE_COLUMNS), d.width)
    entries = entries.withColumn("rating_average", single.mean_rating(F.col("rating_sum"), F.col("vote_count")))
    scored = ranking.with_score(entries)
    return scored.select(
        "seq",
        "title_id",
        "rating_average",
        "vote_count",
        "total_votes",
        "title_count",
        "score",
        (F.col("vote_count") > F.lit(min_votes)).alias("qualifies"),
    )


def current_totals_board(votes: DataFrame, min_votes: int, k: int) -> DataFrame:
    """Top k with every title scored against the same, current totals.

    The two totals are a scalar subquery over the per-title table, so both
    share one aggregation of the votes.
    """
    per_title = votes.groupBy("title_id").agg(
        F.sum(F.col("rating").cast("long")).alias("rating_sum"), F.count(F.lit(1)).alias("vote_count")
    )
    return board_from_totals(per_title, min_votes, k)


def scored_from_totals(per_title: DataFrame, min_votes: int) -> DataFrame:
    """The entries of titles with more than ``min_votes`` votes, all scored with the totals over all titles.

    ``per_title`` has title_id, rating_sum and vote_count.
    """
    votes, titles = F.sum("vote_count").alias("votes"), F.count(F.lit(1)).alias("titles")
    totals = per_title.agg(F.struct(votes, titles).alias("totals")).scalar()
    entries = ranking.min_votes_filter(per_title, min_votes).select(
        "title_id",
        single.mean_rating(F.col("rating_sum"), F.col("vote_count")).alias("rating_average"),
        "vote_count",
        totals["votes"].alias("total_votes"),
        totals["titles"].alias("title_count"),
    )
    return ranking.with_score(entries)


def board_from_totals(per_title: DataFrame, min_votes: int, k: int) -> DataFrame:
    """Score per-title (rating_sum, vote_count) rows with all-title totals and keep the top k."""
    return ranking.top_k(scored_from_totals(per_title, min_votes), k)


def top_rated_current_totals(
    spark: SparkSession, data_dir: str, min_votes: int = DEFAULT_MIN_VOTES, k: int = DEFAULT_K
) -> DataFrame:
    """Top k scored with today's totals for every title (the plain reading of the formula)."""
    d = load_votes(spark, data_dir, "top-rated-current")
    return current_totals_board(d.rows.select(*VOTE_COLUMNS), min_votes, k)


def week_of(ts: Column) -> Column:
    """The Monday (UTC) of the week that holds ``ts``, whatever the session's time zone."""
    week, monday = 7 * 86_400_000_000, 4 * 86_400_000_000  # 1970-01-05 was a Monday
    since = F.unix_micros(ts) - monday
    weeks = ((since - F.pmod(since, F.lit(week))) / week).cast("int")
    return F.date_add(F.to_date(F.lit("1970-01-05")), weeks * 7)


def weekly_top_rated(
    spark: SparkSession, data_dir: str, min_votes: int = DEFAULT_MIN_VOTES, k: int = DEFAULT_K
) -> DataFrame:
    """``top_rated`` for each calendar week, from the votes cast in that week alone."""
    d = load_votes(spark, data_dir, "weekly-top-rated")
    votes = d.rows.select(*VOTE_COLUMNS, week_of(F.col("ts")).alias("week_start"))
    entries = totals.entries_at_last_vote(votes, d.width, within=["week_start"])
    entries = ranking.min_votes_filter(entries, min_votes).withColumn(
        "rating_average", single.mean_rating(F.col("rating_sum"), F.col("vote_count")))
    per_week = Window.partitionBy("week_start").orderBy(*ranking.board_order())
    ranked = ranking.with_score(entries).withColumn("rank", F.row_number().over(per_week).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("week_start", *ranking.RANKED_COLUMNS)
