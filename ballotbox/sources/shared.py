"""Shared tables read as votes, for smoke runs and larger batch workloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox.functions.single import title_code

# Rows of the events table that share an event_id are ordered by these columns.
EVENT_ORDER = ["seq", "ts", "user_id", "value"]


def events_as_votes(events: DataFrame) -> DataFrame:
    """One vote per event with a user: title 'tt' + zero-padded user_id, rating floor(value).

    ``seq`` is ``event_id``; ``ts``, ``user_id`` and ``value`` are kept to order
    rows that share an event id. A null value rates 0.
    """
    return events.filter(F.col("user_id").isNotNull()).select(
        F.col("event_id").alias("seq"),
        title_code(F.col("user_id")).alias("title_id"),
        F.coalesce(F.floor("value").cast("long"), F.lit(0)).alias("rating"),
        "ts",
        "user_id",
        "value",
    )


def lineitem_as_votes(lineitem: DataFrame) -> DataFrame:
    """One vote per line item with a supplier: title from l_suppkey, rating floor(l_quantity)."""
    return lineitem.filter(F.col("l_suppkey").isNotNull()).select(
        title_code(F.col("l_suppkey")).alias("title_id"),
        F.coalesce(F.floor("l_quantity").cast("long"), F.lit(0)).alias("rating"),
    )
