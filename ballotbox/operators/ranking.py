"""Stage B: rating updates to scored titles and the top-k board."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotbox import DEFAULT_K, DEFAULT_MIN_VOTES
from ballotbox.functions import single
from ballotbox.operators.ordering import Buckets, counts_up_to, min_key, order_value, rank_all

SEQ = ("seq",)
ENTRY_COLUMNS = ["title_id", "score", "rating_average", "vote_count", "total_votes", "title_count"]
RANKED_COLUMNS = ["rank", *ENTRY_COLUMNS]


def board_order() -> list[Column]:
    """Score descending, then title ascending by code point (UTF-8 byte order)."""
    return [F.col("score").desc(), F.col("title_id").asc()]


def running_title_count(
    updates: DataFrame, width: Buckets, order: Sequence[str] = SEQ, with_position: bool = False
) -> DataFrame:
    """Stamp each update with the number of distinct titles seen so far, its own included.

    Each title's first update is found with a per-title minimum (a partial
    aggregate, so a hot title costs nothing extra); the count at an update is
    the number of first updates at or before it. ``with_position`` also adds
    ``pos``, the update's dense arrival number 1..n, from the same scan.
    """
    order = list(order)
    firsts = updates.groupBy("title_id").agg(min_key(order).alias("_f"))
    events = firsts.select("_f.*", F.lit(1).alias("w_first"), F.lit(0).alias("w_pos"))
    weights = {"title_count": "w_first"}
    if with_position:
        weights["pos"] = "w_pos"
    return counts_up_to(events, updates, order, width, weights, query_weights={"w_pos": 1})


def latest_ratings(stamped: DataFrame, order: Sequence[str] = SEQ) -> DataFrame:
    """Each title's update with the greatest order key (the last arrival wins)."""
    others = [c for c in stamped.columns if c != "title_id"]
    return (
        stamped.groupBy("title_id")
        .agg(F.max_by(F.struct(*others), order_value(order)).alias("_latest"))
        .select("title_id", "_latest.*")
    )


def ranking_inputs(latest: DataFrame) -> DataFrame:
    """The five inputs of each title's score, exactly as of its latest update."""
    return latest.select("title_id", "rating_average", "vote_count", "total_votes", "title_count")


def avg_votes_per_title(stamped: DataFrame) -> DataFrame:
    """Each update's popularity baseline from its own counters."""
    return stamped.select(
        "seq", "title_id", single.avg_votes(F.col("total_votes"), F.col("title_count")).alias("avg_votes")
    )


def with_score(entries: DataFrame) -> DataFrame:
    """Add ``score`` computed from rating_average, vote_count, total_votes and title_count."""
    return entries.withColumn(
        "score",
        single.score(F.col("rating_average"), F.col("vote_count"), F.col("total_votes"), F.col("title_count")),
    )


def weighted_score(inputs: DataFrame) -> DataFrame:
    """Score each title by its mean rating weighted by its relative popularity."""
    return with_score(inputs).select(*ENTRY_COLUMNS)


def min_votes_filter(scored: DataFrame, min_votes: int = DEFAULT_MIN_VOTES) -> DataFrame:
    """Titles with strictly more than ``min_votes`` votes."""
    return scored.filter(F.col("vote_count") > F.lit(min_votes))


def top_k(scored: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The best k titles with their rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of k rows per partition; the rank is numbered on those k rows only.
    """
    best = scored.orderBy(*board_order()).limit(k)
    rank = F.row_number().over(Window.orderBy(*board_order())).cast("int")
    return best.select(rank.alias("rank"), *ENTRY_COLUMNS)


def full_ranking(scored: DataFrame) -> DataFrame:
    """Every row ranked 1..n in board order, computed without a single-task window."""
    return rank_all(scored.select(*ENTRY_COLUMNS), board_order()).select(*RANKED_COLUMNS)


def collect_leaderboard(ranked: DataFrame) -> DataFrame:
    """One row holding the ranked entries as an ordered list, or no row when empty."""
    entry = F.struct(*[F.col(c) for c in ENTRY_COLUMNS])
    gathered = ranked.agg(F.sort_array(F.collect_list(F.struct(F.col("rank"), entry.alias("e")))).alias("_l"))
    return gathered.select(
        F.transform("_l", lambda x: x["e"]).alias("entries"), F.size("_l").alias("size")
    ).filter(F.col("size") > 0)
