"""Reports on the votes themselves: misspelt titles, unusual days, the choice of a threshold, the pull of the board."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotbox import DEFAULT_K
from ballotbox.functions.single import mean_rating
from ballotbox.operators import history
from ballotbox.operators.ranking import board_order

DAY = 86_400_000_000  # microseconds
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FULL_WIDTH_DIGITS, DIGITS = "０１２３４５６７８９", "0123456789"


def repaired_title(title_id: Column) -> Column:
    """The id without spaces at its ends, with ASCII digits for full-width ones and small letters for A to Z."""
    return F.translate(F.trim(title_id), CAPITALS + FULL_WIDTH_DIGITS, SMALL + DIGITS)


def misspelt_titles(votes: DataFrame) -> DataFrame:
    """Every id that differs from its repaired form, with the votes sent under either.

    Votes are counted per id first. An id then offers its count to its repaired
    form, where a well-spelt id finds itself, so one join of the small table is enough.
    """
    counted = votes.groupBy("title_id").agg(F.count(F.lit(1)).alias("votes"))
    counted = counted.withColumn("repaired_title_id", repaired_title(F.col("title_id")))
    wrong = F.col("title_id") != F.col("repaired_title_id")
    right = counted.filter(~wrong).select("repaired_title_id", F.col("votes").alias("repaired_title_votes"))
    return counted.filter(wrong).join(right, "repaired_title_id", "left").select(
        "title_id", "repaired_title_id", "votes",
        F.coalesce("repaired_title_votes", F.lit(0).cast("long")).alias("repaired_title_votes"),
    )


def day_of(ts: Column) -> Column:
    """The UTC day that holds ``ts``, whatever the session's time zone."""
    since = F.unix_micros(ts)
    return F.date_from_unix_date(((since - F.pmod(since, F.lit(DAY))) / DAY).cast("int"))


def title_days(votes: DataFrame) -> DataFrame:
    """Votes and their rating sum per title and UTC day."""
    return votes.groupBy("title_id", day_of(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("votes"), F.sum("rating").alias("rating_sum"))


def vote_surges(per_day: DataFrame) -> DataFrame:
    """Each title's days against its share of all votes, and their ratings against those of its other days.

    ``per_day`` comes from ``title_days``; it is read three times, so give it as a written table.
    """
    days = per_day.groupBy("day").agg(F.sum("votes").alias("day_votes"))
    everything = per_day.agg(F.sum("votes")).scalar()
    title = Window.partitionBy("title_id")  # one row per day
    rows = per_day.select(
        "*", F.sum("votes").over(title).alias("title_votes"), F.sum("rating_sum").over(title).alias("title_sum"))
    expected = F.col("title_votes").cast("double") * F.col("day_votes").cast("double") / everything.cast("double")
    others = F.nullif(F.col("title_votes") - F.col("votes"), F.lit(0))
    return (
        rows.join(F.broadcast(days), "day")  # one row per calendar day
        .withColumn("expected_votes", expected)
        .select(
            "title_id", "day", "votes", "expected_votes",
            (F.col("votes") / F.col("expected_votes")).alias("surge"),
            mean_rating(F.col("rating_sum"), F.col("votes")).alias("rating_average"),
            mean_rating(F.col("title_sum") - F.col("rating_sum"), others).alias("other_rating_average"),
        )
    )


def board_by_threshold(scored: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """For each title, the least and greatest vote threshold with which it is among the best k.

    A board only changes where the threshold passes some title's vote count.
    Going down from the highest count, each count opens one board and adds its
    titles to those on offer, as updates do in the history of boards, so the
    same operator works the boards out. There are few of them: n different
    counts take at least n * n / 2 votes.

    ``scored``: title entries with ``score``; it is read twice, so give it as a written table.
    """
    counts = scored.select("vote_count").distinct()
    down = Window.orderBy(F.col("vote_count").desc())  # about the square root of the votes, at most
    thresholds = counts.select(
        "vote_count",
        (F.row_number().over(down) - 1).cast("long").alias("start"),
        F.coalesce(F.lead("vote_count").over(down), F.lit(0).cast("long")).alias("lowest"),
    )
    same_count = Window.partitionBy("vote_count").orderBy(*board_order())
    best = scored.withColumn("_r", F.row_number().over(same_count)).filter(F.col("_r") <= k)
    placed = best.join(thresholds, "vote_count").select(
        "start", F.lit(None).cast("long").alias("next_start"), *history.FIELDS,
        F.lit(True).alias("qualifies"), (F.col("_r") == 1).alias("emits"),
        F.col("start").alias("pos"), F.col("lowest").alias("board_seq"),
    )
    boards = history.boards_of(placed, placed.filter("emits"), k)
    return boards.groupBy("title_id", "score", "vote_count").agg(F.min("board_seq").alias("lowest_min_votes")).select(
        "title_id", "score", "vote_count", "lowest_min_votes", (F.col("vote_count") - 1).alias("highest_min_votes"))


def board_vote_lift(entries: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Each listed title's share of the votes while it is on the board against its share while it is not.

    ``entries``: every vote's entry, with ``pos`` numbering the votes from 1 and
    ``next_pos`` (see ``history.numbered_boards``); it is read several times, so
    give it as a written table. A vote arrives while the board that the votes
    before it led to is up, and counts for each title on it.
    """
    total = entries.agg(F.count(F.lit(1))).scalar()
    arrivals = entries.select((F.col("pos") - 1).alias("start"), F.col("title_id").alias("voted"))
    up = history.board_lists(history.numbered_boards(entries, counts_rise=True), arrivals, k)
    listed = up.select("voted", F.explode("entries.title_id").alias("title_id")).groupBy("title_id").agg(
        F.count_if(F.col("voted") == F.col("title_id")).alias("listed_votes"), F.count(F.lit(1)).alias("listed_total"))
    per_title = entries.groupBy("title_id").agg(F.count(F.lit(1)).alias("n"))
    out = listed.join(per_title, "title_id").select(
        "title_id", "listed_votes", "listed_total",
        (F.col("n") - F.col("listed_votes")).alias("unlisted_votes"),
        (total - F.col("listed_total")).alias("unlisted_total"),
    )
    share = lambda when: F.col(f"{when}_votes") / F.col(f"{when}_total")
    return out.withColumn("lift", share("listed") / share("unlisted"))
