"""Counters kept per processing partition, for parity checks with older deployments.

A deployment that keeps its "global" vote and title counters in per-task
state, with several topic partitions, has each counter see only the titles
of its own partition. This query reproduces that: both counters run per
partition. A title's partition is the one in which the archive of rating
updates has it; titles without an update there are dealt out by a hash of
their id. Title sums are unaffected, since a title lives in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox import DEFAULT_MIN_VOTES
from ballotbox.functions import single
from ballotbox.operators import ranking
from ballotbox.operators.ordering import Buckets, counts_up_to, ordered_scan
from ballotbox.plans.common import load_ratings, load_votes, write_table
from ballotbox.sources.votes import VOTE_COLUMNS


def partition_local_entries(votes: DataFrame, width: Buckets, partitions: int, known: DataFrame | None = None) -> DataFrame:
    """Per vote: its processing partition and the entry with partition-local counters.

    ``known``, a plain table so that Spark can split a hot title, gives the ``processing_partition`` of a ``title_id``, one row for
    each; other titles go to one of ``partitions`` by hash.
    """
    hashed = F.pmod(F.hash("title_id"), F.lit(partitions))
    if known is None:
        v = votes.withColumn("processing_partition", hashed)
    else:
        v = votes.join(known.select("title_id", "processing_partition"), "title_id", "left").withColumn(
            "processing_partition", F.coalesce("processing_partition", hashed))
    firsts = v.groupBy("processing_partition", "title_id").agg(F.min("seq").alias("seq"))
    stamped = counts_up_to(
        firsts.select("processing_partition", "seq", F.lit(0).alias("w_vote"), F.lit(1).alias("w_title")),
        v,
        ["seq"],
        width,
        {"total_votes": "w_vote", "title_count": "w_title"},
        keys=["processing_partition"],
        query_weights={"w_vote": 1},
    )
    return ordered_scan(
        stamped,
        ["seq"],
        width,
        keys=["title_id"],
        sums={"rating_sum": F.col("rating").cast("long"), "vote_count": F.lit(1).cast("long")},
    )


def partition_local_ratings(
    spark: SparkSession, data_dir: str, partitions: int | None = None, min_votes: int = DEFAULT_MIN_VOTES
) -> DataFrame:
    """One row per vote, scored with counters local to its processing partition.

    With ``partitions``, titles are dealt out to so many by hash instead of as
    in the archive of rating updates.
    """
    d = load_votes(spark, data_dir, "partition-local")
    known = None
    if partitions is None:
        updates = load_ratings(spark, data_dir, "partition-local-titles").rows
        known = updates.groupBy("title_id").agg(F.min_by("kafka_partition", "seq").alias("processing_partition"))
        known = write_table(known, f"{d.work_dir}/title_partitions")
        partitions = (known.agg(F.max("processing_partition")).first()[0] or 0) + 1
    e = partition_local_entries(d.rows.select(*VOTE_COLUMNS), d.width, partitions, known)
    e = e.withColumn("rating_average", single.mean_rating(F.col("rating_sum"), F.col("vote_count")))
    scored = ranking.with_score(e)
    return scored.select(
        "seq", "title_id", F.col("processing_partition").cast("int").alias("processing_partition"),
        "rating_average", "vote_count", "total_votes", "title_count", "score",
        (F.col("vote_count") > F.lit(min_votes)).alias("qualifies"),
    )
