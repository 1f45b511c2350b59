"""The whole job over the shared ``events`` and ``lineitem`` tables read as votes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox.functions import single
from ballotbox.operators import ranking, totals
from ballotbox.operators.ordering import Buckets, rank_all, suggest_bucket_width
from ballotbox.plans.votes import current_totals_board
from ballotbox.sources.archive import read_table
from ballotbox.sources.shared import EVENT_ORDER, events_as_votes, lineitem_as_votes

EVENTS_MIN_VOTES = 60


def event_votes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Buckets]:
    """Events as votes numbered ``pos`` = 1..n in arrival order.

    Rows sharing an event id are ordered by ts, then user, then value. The
    numbering is a range-partitioned sort over that whole key, so even an event
    id shared by a large share of the rows is spread over many tasks; all later
    steps order by the dense ``pos`` alone.
    """
    votes = events_as_votes(read_table(spark, data_dir, "events"))
    positioned = rank_all(votes, [F.col(c).asc() for c in EVENT_ORDER], "pos", "long")
    return positioned, suggest_bucket_width(positioned, "pos")


def top_rated_events(
    spark: SparkSession, data_dir: str, min_votes: int = EVENTS_MIN_VOTES, k: int = 10
) -> DataFrame:
    """``top_rated`` over events read as votes; rows sharing an event id are ordered by ts, user, value."""
    votes, width = event_votes(spark, data_dir)
    entries = totals.entries_at_last_vote(votes.select("pos", "title_id", "rating"), width, ["pos"])
    entries = entries.withColumn("rating_average", single.mean_rating(F.col("rating_sum"), F.col("vote_count")))
    return ranking.top_k(ranking.min_votes_filter(ranking.with_score(entries), min_votes), k)


def top_rated_lineitem(spark: SparkSession, data_dir: str, min_votes: int = 500, k: int = 10) -> DataFrame:
    """Current-totals leaderboard over line items read as votes."""
    votes = lineitem_as_votes(read_table(spark, data_dir, "lineitem"))
    return current_totals_board(votes, min_votes, k)
