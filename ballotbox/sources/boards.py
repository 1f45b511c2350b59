"""Archived leaderboard messages to ranked rows and shape audits.

A board message is ``{"top10RatedMoviesSorted": S}`` where S is a JSON
*string* holding an array of entry objects ``{"ratingAveragePerTitle",
"voteCountPerTitle", "voteCountTotal", "titleId", "ranking", "titleIdCount"}``;
``ranking`` is the entry's score. Each board is a handful of entries, so
per-board array work is bounded; boards themselves are spread across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotbox import DEFAULT_K
from ballotbox.functions import single
from ballotbox.sources.archive import STRICT_JSON, JSON_OPTIONS, is_malformed, is_one_json_value, to_long

BOARD_PAYLOAD = T.StructType(
    [T.StructField("top10RatedMoviesSorted", T.StringType()), T.StructField("_corrupt", T.StringType())]
)
ENTRY_TEXT = T.StructType(
    [
        T.StructField("ratingAveragePerTitle", T.StringType()),
        T.StructField("voteCountPerTitle", T.StringType()),
        T.StructField("voteCountTotal", T.StringType()),
        T.StructField("titleId", T.StringType()),
        T.StructField("ranking", T.StringType()),
        T.StructField("titleIdCount", T.StringType()),
    ]
)
BOARD_ROW_COLUMNS = [
    "board_seq", "rank", "title_id", "score", "rating_average", "vote_count", "total_votes", "title_count",
]


def readable_boards(messages: DataFrame) -> DataFrame:
    """One row per readable board: board_seq and ``entries``, the typed array as stored.

    Readable means: a JSON object whose ``top10RatedMoviesSorted`` is a JSON
    string (not an inline array) that itself parses as an array of objects.
    """
    outer = F.from_json("msg_value", BOARD_PAYLOAD, JSON_OPTIONS)
    m = messages.dropDuplicates(["seq"]).select("seq", "msg_value", outer.alias("_p"))
    text = F.col("_p.top10RatedMoviesSorted")
    inner = F.from_json(text, T.ArrayType(ENTRY_TEXT), STRICT_JSON)
    m = m.select("seq", "msg_value", "_p", text.alias("_text"), inner.alias("_arr"))
    readable = (
        F.col("msg_value").isNotNull()
        & ~is_malformed(F.col("msg_value"), F.col("_p"))
        & F.col("msg_value").rlike(r'"top10RatedMoviesSorted"\s*:\s*"')
        & F.col("_text").rlike(r"^\s*\[[\s\S]*\]\s*$")
        & is_one_json_value(F.col("_text"))
        & F.col("_arr").isNotNull()
        & ~F.exists("_arr", lambda e: e.isNull())
    )
    typed = F.transform(
        "_arr",
        lambda e: F.struct(
            e["titleId"].alias("title_id"),
            e["ranking"].try_cast("float").alias("score"),
            e["ratingAveragePerTitle"].try_cast("float").alias("rating_average"),
            to_long(e["voteCountPerTitle"]).alias("vote_count"),
            to_long(e["voteCountTotal"]).alias("total_votes"),
            to_long(e["titleIdCount"]).alias("title_count"),
        ),
    )
    return m.filter(readable).select(F.col("seq").alias("board_seq"), typed.alias("entries"))


def board_entries(boards: DataFrame) -> DataFrame:
    """Entries of each board as stored, one row each, with their 1-based ``position``."""
    return boards.select("board_seq", F.posexplode("entries").alias("_pos", "e")).select(
        "board_seq", (F.col("_pos") + 1).cast("int").alias("position"), "e.*"
    )


def ranked_board_rows(boards: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Re-sort and re-cap each board: duplicates of (title, score) count once, best k kept."""
    entries = board_entries(boards)
    same = Window.partitionBy("board_seq", "title_id", "score").orderBy("position")
    entries = entries.withColumn("_n", F.row_number().over(same)).filter(F.col("_n") == 1)
    order = Window.partitionBy("board_seq").orderBy(F.col("score").desc(), F.col("title_id").asc())
    ranked = entries.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
    return ranked.select(*BOARD_ROW_COLUMNS)


def board_shape(boards: DataFrame, cap: int = DEFAULT_K) -> DataFrame:
    """Per board: size, and whether it is out of order, over the cap, repeats a title, or is empty."""
    keys = F.transform("entries", lambda e: F.struct((-e["score"]).alias("s"), e["title_id"].alias("t")))
    titles = F.transform("entries", lambda e: e["title_id"])
    n = F.size("entries")
    return boards.select(
        "board_seq",
        n.cast("int").alias("entries"),
        (keys != F.sort_array(keys)).alias("out_of_order"),
        (n > cap).alias("over_cap"),
        (F.size(F.array_distinct(titles)) < n).alias("repeated_title"),
        (n == 0).alias("empty"),
    )


def board_score_check(boards: DataFrame) -> DataFrame:
    """Recompute each stored entry's score from its own fields; flag disagreement.

    Division by a zero title count (or a zero baseline) gives a null expected
    score instead of failing the audit.
    """
    e = board_entries(boards)
    avg = single.f32(F.try_divide(single.f32(F.col("total_votes")), single.f32(F.col("title_count"))))
    expected = single.f32(single.f32(F.try_divide(single.f32(F.col("vote_count")), avg)) * F.col("rating_average"))
    return e.select(
        "board_seq",
        "position",
        "title_id",
        "score",
        expected.alias("expected"),
        F.coalesce(F.col("score") == expected, F.lit(False)).alias("matches"),
    )


def latest_board(boards: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Rows of the readable board with the greatest seq (none when it is empty)."""
    last = boards.agg(F.max("board_seq").alias("board_seq"))
    return ranked_board_rows(boards.join(last, "board_seq"), k)
