"""How many votes a published board had not yet counted, although they were cast.

A board counts the votes up to some point of the vote log. It misses those that
arrived later but were cast before it was published. Comparing every board with
every vote is quadratic; instead

    missing = cast before publishing - counted + counted but cast after publishing

The first two are running counts, by time and by arrival. The third is nothing
where clocks agree. Only the votes and boards that clocks set apart take part in
it. Votes between the same boards, both by arrival and by time, are counted first
and go on as one row. A board's counted votes are a run from the first one on,
which is cut at 1, 2, 4, ... boards, and each block is counted by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotbox.operators.ordering import BUCKET, bucket_of, counts_up_to, suggest_bucket_width


def along_arrival(votes: DataFrame, boards: DataFrame) -> DataFrame:
    """Votes and boards on the line of arrival, each with what lies before and after it.

    ``votes``: seq, cast_at. ``boards``: board_seq, seq (the last that it counts),
    published. Times are whole numbers. Boards get ``counted`` (votes up to here),
    ``newest_counted`` (their latest time) and ``oldest_after`` (the earliest time
    of later votes). Boards, and votes cast after some board from here on was
    published, get ``place`` (boards up to here). Of all other votes only the time
    is needed, so that the table stays small.
    """
    none = F.lit(None).cast("long")
    line = votes.select("seq", "cast_at", none.alias("board_seq"), none.alias("published")).unionByName(
        boards.select("seq", none.alias("cast_at"), "board_seq", "published"))
    line = line.withColumn(BUCKET, bucket_of("seq", suggest_bucket_width(votes, "seq")))
    per_bucket = line.groupBy(BUCKET).agg(
        F.count("cast_at").alias("n"), F.count("board_seq").alias("boards"), F.max("cast_at").alias("newest"),
        F.min("cast_at").alias("oldest"), F.min("published").alias("first"))
    # What follows is read backwards: Spark works a frame that ends at the last row out anew for every row.
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(F.col(BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1)
    around = per_bucket.select(
        BUCKET, F.sum("n").over(before).alias("n"), F.sum("boards").over(before).alias("boards"), F.max("newest").over(before).alias("newest"),
        F.min("oldest").over(after).alias("oldest"), F.min("first").over(after).alias("first"))
    inside = Window.partitionBy(BUCKET).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    up_to = inside.orderBy("seq", F.col("board_seq").asc_nulls_first())
    onward = inside.orderBy(F.col("seq").desc(), F.col("board_seq").desc_nulls_last())
    placed = line.join(F.broadcast(around), BUCKET).select(  # one row per bucket
        "cast_at", "board_seq", "published",
        (F.coalesce("n", F.lit(0)) + F.count("cast_at").over(up_to)).alias("counted"),
        (F.coalesce("boards", F.lit(0)) + F.count("board_seq").over(up_to)).alias("place"),
        F.greatest("newest", F.max("cast_at").over(up_to)).alias("newest_counted"),
        F.least("oldest", F.min("cast_at").over(onward)).alias("oldest_after"),
        F.least("first", F.min("published").over(onward)).alias("next_published"),
    )
    board = F.col("board_seq").isNotNull()
    for_boards = [F.when(board, F.col(c)).alias(c) for c in ("counted", "newest_counted", "oldest_after")]
    place = F.when(board | (F.col("cast_at") > F.col("next_published")), F.col("place"))
    return placed.select("cast_at", "board_seq", "published", *for_boards, place.alias("place"))


def published_before(votes: DataFrame, boards: DataFrame) -> DataFrame:
    """How many ``votes`` (place, cast_at) share their place and the last publishing before they were cast: place, published, votes.

    To every board, a vote was cast after its publishing just if that last one is
    not earlier. Votes without a publishing before them are left out.
    """
    none = F.lit(None).cast("long")
    line = votes.select("place", F.col("cast_at").alias("at"), none.alias("published")).unionByName(
        boards.select(none.alias("place"), F.col("published").alias("at"), "published"))
    line = line.withColumn(BUCKET, bucket_of("at", suggest_bucket_width(line, "at")))
    earlier = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = line.groupBy(BUCKET).agg(F.max("published").alias("last")).select(BUCKET, F.max("last").over(earlier).alias("last"))
    inside = Window.partitionBy(BUCKET).orderBy("at", F.col("published").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    last = F.greatest("last", F.max("published").over(inside))
    found = line.join(F.broadcast(before), BUCKET).select("place", last.alias("published"))  # one row per bucket
    return found.filter("place IS NOT NULL AND published IS NOT NULL").groupBy("place", "published").agg(
        F.count(F.lit(1)).alias("votes"))


def counted_ahead(placed: DataFrame) -> DataFrame:
    """Per board (board_seq, ahead): the votes it counts that were cast after it was published; boards with none may lack.

    A vote's place is the number of boards before it, and the n-th board counts
    the votes of places 0 to n - 1. These are one block of size 2^l for each bit l
    set in n, and that block has an even number at its level.
    """
    boards = placed.filter("board_seq IS NOT NULL AND newest_counted > published").select("board_seq", "place", "published")
    votes = published_before(placed.filter("board_seq IS NULL AND place IS NOT NULL").select("place", "cast_at"), boards)
    most = boards.agg(F.max("place")).first()[0]
    levels = F.explode(F.sequence(F.lit(0), F.lit(int(most or 0).bit_length()))).alias("level")
    at_level = lambda df: df.select("*", levels, (-F.col("published")).alias("back")).withColumn("block", F.expr("shiftright(place, level)"))
    blocks = at_level(votes).filter("block % 2 = 0").groupBy("level", "block", "back").agg(F.sum("votes").alias("votes"))
    runs = at_level(boards).filter("block % 2 = 1").select("level", (F.col("block") - 1).alias("block"), "back", "board_seq")
    counted = counts_up_to(
        blocks, runs, ["back"], suggest_bucket_width(boards.select((-F.col("published")).alias("back")), "back"),
        {"ahead": "votes"}, keys=["level", "block"])
    return counted.groupBy("board_seq").agg(F.sum("ahead").alias("ahead"))


def missing_votes(placed: DataFrame) -> DataFrame:
    """Per board: board_seq, published, missing_votes and the time of the oldest of them.

    ``placed`` comes from ``along_arrival``; it is read several times, so give it as a written table.
    """
    votes = placed.filter("board_seq IS NULL").select(F.col("cast_at").alias("at"), F.lit(1).alias("one"))
    boards = placed.filter("board_seq IS NOT NULL").select(
        F.col("published").alias("at"), "board_seq", "counted", "oldest_after")
    cast = counts_up_to(votes, boards, ["at"], suggest_bucket_width(votes, "at"), {"cast": "one"})
    missing = F.col("cast") - F.col("counted") + F.coalesce("ahead", F.lit(0))
    return cast.join(counted_ahead(placed), "board_seq", "left").select(
        "board_seq", F.col("at").alias("published"), missing.alias("missing_votes"),
        F.when(F.col("oldest_after") <= F.col("at"), F.col("oldest_after")).alias("oldest_missing"),
    )
