"""Small-memory estimates for very large vote streams.

* distinct titles: HyperLogLog++ (``approx_count_distinct``), a fixed-size
  register array per partition merged in a partial aggregate;
* heavy titles: a frequent-items summary (``DataFrame.stat.freqItems``, which
  keeps at most 1/support counters per partition) proposes candidates, whose
  exact counts are then taken with a semi-join against that bounded list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox.functions import single
from ballotbox.operators import ranking


def approx_distinct_titles(votes: DataFrame, relative_error: float = 0.005) -> DataFrame:
    """One row: ``titles``, the estimated number of distinct title ids."""
    return votes.agg(F.approx_count_distinct("title_id", rsd=relative_error).cast("double").alias("titles"))


def frequent_titles(votes: DataFrame, support: float) -> DataFrame:
    """Candidate titles that may hold at least ``support`` of the votes (about 1 / support at most).

    The frequent-items summary takes no support under 1e-4; below that, titles are counted.
    """
    if support < 1e-4:
        least = support * votes.count()
        return votes.groupBy("title_id").count().where(F.col("title_id").isNotNull() & (F.col("count") >= least)).select("title_id")
    items = votes.select("title_id").stat.freqItems(["title_id"], support)
    return items.select(F.explode("title_id_freqItems").alias("title_id")).filter(F.col("title_id").isNotNull())


def approx_heavy_titles(votes: DataFrame, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Titles with at least ``phi`` of all votes, with their vote counts.

    Candidates come from a frequent-items summary at support ``phi - eps``;
    every title at or above ``phi`` is among them. Their counts are exact, so
    each reported count is within ``eps * N`` and nothing under ``phi - eps``
    appears.
    """
    n = votes.count()
    candidates = frequent_titles(votes, phi - eps)
    counted = votes.join(candidates, "title_id", "left_semi").groupBy("title_id").agg(
        F.count(F.lit(1)).alias("votes")
    )
    return counted.filter(F.col("votes") >= F.lit(phi * n))


def approx_top_rated(
    votes: DataFrame, min_votes: int = 500, k: int = 10, support: float | None = None, relative_error: float = 0.005
) -> DataFrame:
    """Leaderboard scored with current totals, keeping per-title counters only for frequent titles.

    The title count is a HyperLogLog estimate and per-title sums are kept for
    the candidates of a frequent-items summary only (at most 1/support
    titles), instead of for every title. By default ``support`` is the share of
    the votes that a title needs to pass ``min_votes``, so none that can reach
    the board is left out.
    """
    totals = votes.agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct("title_id", rsd=relative_error).alias("t")
    ).first()
    n, t = int(totals["n"]), max(1, int(totals["t"]))
    candidates = frequent_titles(votes, support or min(0.5, max(min_votes, 1) / max(n, 1)))
    per_title = votes.join(candidates, "title_id", "left_semi").groupBy("title_id").agg(
        F.sum(F.col("rating").cast("long")).alias("rating_sum"), F.count(F.lit(1)).alias("vote_count")
    )
    entries = per_title.select(
        "title_id",
        single.mean_rating(F.col("rating_sum"), F.col("vote_count")).alias("rating_average"),
        "vote_count",
        F.lit(n).cast("long").alias("total_votes"),
        F.lit(t).cast("long").alias("title_count"),
    )
    return ranking.top_k(ranking.min_votes_filter(ranking.with_score(entries), min_votes), k)
