"""Stage A: votes to per-title totals and rating updates.

Votes are rows (order columns..., title_id, rating). The order columns give
arrival order; for a vote archive it is just ``seq``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox.functions.single import mean_rating
from ballotbox.operators.metrics import Taps, maybe_tap
from ballotbox.operators.ordering import Buckets, counts_up_to, max_key, min_key, order_value, ordered_scan

SEQ = ("seq",)


def key_by_title(votes: DataFrame) -> DataFrame:
    """Votes keyed by their title; votes naming no title are dropped.

    The shuffle that co-locates a title's votes is left to the next
    aggregation, which plans it (with a map-side partial aggregate).
    """
    return votes.filter(F.col("title_id").isNotNull()).select("title_id", "seq", "rating")


def running_vote_total(votes: DataFrame, width: Buckets, order: Sequence[str] = SEQ) -> DataFrame:
    """Stamp each vote with the number of votes so far (1..N) across all titles."""
    return ordered_scan(votes, order, width, sums={"total_votes": F.lit(1).cast("long")})


def rating_changelog(votes: DataFrame, width: Buckets, order: Sequence[str] = SEQ, leads: Sequence[str] = ()) -> DataFrame:
    """After each vote: the title's cumulative rating sum and vote count, and the vote total.

    ``leads`` names columns whose value at the title's next vote is added as ``next_...``.
    """
    stamped = running_vote_total(votes, width, order)
    return ordered_scan(
        stamped,
        order,
        width,
        keys=["title_id"],
        sums={"rating_sum": F.col("rating").cast("long"), "vote_count": F.lit(1).cast("long")},
        leads=leads,
    )


def title_aggregates(
    votes: DataFrame, order: Sequence[str] = SEQ, last_of: Sequence[str] = (), within: Sequence[str] = ()
) -> DataFrame:
    """Per title: rating_sum, vote_count, the first and last order keys (structs ``_first``, ``_last``).

    ``last_of`` columns are taken from the title's last vote. With ``within``
    columns, each of their values has its own totals.
    """
    key = order_value(order)
    aggs = [
        F.sum(F.col("rating").cast("long")).alias("rating_sum"),
        F.count(F.lit(1)).alias("vote_count"),
        min_key(order).alias("_first"),
        max_key(order).alias("_last"),
    ]
    aggs += [F.max_by(F.col(c), key).alias(c) for c in last_of]
    return votes.groupBy(*within, "title_id").agg(*aggs)


def entries_at_last_vote(
    votes: DataFrame,
    width: Buckets,
    order: Sequence[str] = SEQ,
    with_title_count: bool = True,
    last_of: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Per title, its entry as of its own last vote.

    Columns: title_id, rating_sum, vote_count, total_votes (votes up to and
    including the title's last vote), title_count (titles whose first vote is
    at or before it, when ``with_title_count``), ``_last`` (the last order
    key) and ``last_of`` columns. With ``within`` columns (a period, say), all
    counters start anew for each of their values.

    Only the per-title table and the order columns of the votes take part in
    the ordered scan: the last vote of each title is a query point and every
    vote (and every title's first vote) an event counted before it.
    """
    order = list(order)
    per_title = title_aggregates(votes, order, last_of, within)
    events = votes.select(*within, *order, F.lit(1).alias("w_vote"), F.lit(0).alias("w_title"))
    weights = {"total_votes": "w_vote"}
    if with_title_count:
        firsts = per_title.select(*within, "_first.*", F.lit(0).alias("w_vote"), F.lit(1).alias("w_title"))
        events = events.unionByName(firsts)
        weights["title_count"] = "w_title"
    queries = per_title.select(*within, "_last.*", "title_id")
    counted = counts_up_to(events, queries, order, width, weights, keys=within).select(*within, "title_id", *weights)
    return per_title.drop("_first").join(counted, [*within, "title_id"])


def title_totals(votes: DataFrame, width: Buckets, order: Sequence[str] = SEQ) -> DataFrame:
    """Per title: rating_sum, vote_count and the vote total at its latest vote."""
    return entries_at_last_vote(votes, width, order, with_title_count=False).select(
        "title_id", "rating_sum", "vote_count", "total_votes"
    )


def rating_average(totals: DataFrame) -> DataFrame:
    """Mean rating in single precision; the rating sum is dropped."""
    return totals.select(
        "title_id",
        mean_rating(F.col("rating_sum"), F.col("vote_count")).alias("rating_average"),
        "vote_count",
        "total_votes",
    )


def vote_entries(votes: DataFrame, width: Buckets, order: Sequence[str] = SEQ, taps: Taps | None = None) -> DataFrame:
    """Every vote with its title's entry right after it.

    Adds rating_sum and vote_count (the title's votes so far), total_votes
    (all votes so far), title_count (titles with a vote so far) and
    next_total_votes (total_votes at the title's next vote, if any). Two ordered
    scans: a global one for both counters (first votes are marked through the
    per-title minimum, not a per-title window) and a per-title one for the sums.
    """
    order = list(order)
    payload = [c for c in votes.columns if c not in order]
    firsts = votes.groupBy("title_id").agg(min_key(order).alias("_first"))
    firsts = maybe_tap(taps, "titles", firsts)
    stamped = counts_up_to(
        firsts.select("_first.*", F.lit(0).alias("w_vote"), F.lit(1).alias("w_title")),
        votes.select(*order, *payload),
        order,
        width,
        {"total_votes": "w_vote", "title_count": "w_title"},
        query_weights={"w_vote": 1},
    )
    entries = ordered_scan(
        stamped,
        order,
        width,
        keys=["title_id"],
        sums={"rating_sum": F.col("rating").cast("long"), "vote_count": F.lit(1).cast("long")},
        leads=["total_votes", "title_count"],
    )
    # The scan reads the stamped votes twice. With both counters in use each time, Spark shuffles them only once.
    following = F.when(F.col("next_title_count").isNotNull(), F.col("next_total_votes"))
    return entries.withColumn("next_total_votes", following).drop("next_title_count")
