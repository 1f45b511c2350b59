"""Checks over the rating-update stream that need each row's predecessor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox import DEFAULT_MIN_VOTES
from ballotbox.operators.ordering import Buckets, ordered_scan


def threshold_crossings(updates: DataFrame, width: Buckets, min_votes: int = DEFAULT_MIN_VOTES) -> DataFrame:
    """Updates that change their title's qualifying status: 'qualify' or 'retract'."""
    scanned = ordered_scan(updates.select("seq", "title_id", "vote_count"), ["seq"], width, keys=["title_id"], lags=["vote_count"])
    now = F.col("vote_count") > F.lit(min_votes)
    before = F.coalesce(F.col("prev_vote_count") > F.lit(min_votes), F.lit(False))
    event = F.when(now & ~before, F.lit("qualify")).when(~now & before, F.lit("retract"))
    return scanned.select("seq", "title_id", event.alias("event"), "vote_count").filter(F.col("event").isNotNull())


def rating_stream_audit(updates: DataFrame, width: Buckets) -> DataFrame:
    """One row per update and rule it breaks.

    Rules: the message key is present (null_key) and equals the title
    (key_mismatch); a title's vote count rises by one per update
    (count_step); the sender's counter rises within a topic partition
    (counter_backwards). Per-title and per-partition predecessors come from
    bucketed scans, so neither a hot title nor a whole partition lands in one task.
    """
    base = updates.select("seq", "title_id", "msg_key", "kafka_partition", "vote_count", "total_votes")
    by_title = ordered_scan(base, ["seq"], width, keys=["title_id"], lags=["vote_count"])
    both = ordered_scan(by_title, ["seq"], width, keys=["kafka_partition"], lags=["total_votes"])
    issues = F.array(
        F.when(F.col("msg_key").isNull(), F.lit("null_key")),
        F.when(F.col("msg_key").isNotNull() & (F.col("msg_key") != F.col("title_id")), F.lit("key_mismatch")),
        F.when(
            F.col("prev_vote_count").isNotNull() & (F.col("vote_count") != F.col("prev_vote_count") + 1),
            F.lit("count_step"),
        ),
        F.when(
            F.col("prev_total_votes").isNotNull() & (F.col("total_votes") <= F.col("prev_total_votes")),
            F.lit("counter_backwards"),
        ),
    )
    return both.select("seq", "title_id", F.explode(issues).alias("issue")).filter(F.col("issue").isNotNull())
