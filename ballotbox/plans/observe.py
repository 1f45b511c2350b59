"""Per-stage data metrics of the votes-to-leaderboard run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox import DEFAULT_K, DEFAULT_MIN_VOTES
from ballotbox.operators import history
from ballotbox.operators.metrics import Taps
from ballotbox.operators.ordering import suggest_bucket_width
from ballotbox.plans.common import write_table
from ballotbox.plans.history import board_list_messages, positioned_entries
from ballotbox.session import new_work_dir
from ballotbox.sources import votes as vote_source
from ballotbox.sources.archive import read_table

REASONS = ["null_value", "malformed", "bad_rating", "no_title"]


def observe_stage(
    spark: SparkSession, data_dir: str, min_votes: int = DEFAULT_MIN_VOTES, k: int = DEFAULT_K
) -> DataFrame:
    """Run the job (decode, score, publish every board) and report its stage counts.

    Metrics: rows, messages, archive_copies, the four rejection reasons,
    votes, titles, qualifying_updates and boards. All but the last two are observed
    on the plans that produce the outputs, during the writes the run does anyway.
    """
    work = new_work_dir(spark, "observe-stage")
    taps = Taps()
    raw = taps.tap("archive", read_table(spark, data_dir, "vote_messages"))
    decoded = vote_source.decoded_messages(raw)
    decoded = taps.tap(
        "decoded",
        decoded,
        votes=F.count(F.when(F.col("reason").isNull(), 1)),
        **{r: F.count(F.when(F.col("reason") == r, 1)) for r in REASONS},
    )
    decoded.withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("vote")).otherwise(F.lit("rejected"))
    ).write.partitionBy("outcome").parquet(f"{work}/decoded")

    written = spark.read.parquet(f"{work}/decoded")
    votes = vote_source.votes_of(written.filter(F.col("outcome") == "vote")).select(*vote_source.VOTE_COLUMNS)
    entries = positioned_entries(votes, suggest_bucket_width(votes, "seq"), min_votes, taps)
    placed = write_table(history.numbered_boards(entries, counts_rise=True), f"{work}/entries")
    boards = history.board_lists(placed, placed.filter("emits"), k)
    board_list_messages(boards).write.parquet(f"{work}/leaderboard_messages")
    boards = spark.read.parquet(f"{work}/leaderboard_messages").count()  # from file footers; a tap is lost with an empty branch

    m = taps.values()
    rows_n = m["archive"]["rows"]
    messages = m["decoded"]["rows"]
    metrics = [
        ("rows", rows_n),
        ("messages", messages),
        ("archive_copies", rows_n - messages),
        *[(r, m["decoded"][r]) for r in REASONS],
        ("votes", m["decoded"]["votes"]),
        ("titles", m["titles"]["rows"]),
        # Vote counts only rise, so every board follows exactly one qualifying vote.
        ("qualifying_updates", boards),
        ("boards", boards),
    ]
    return spark.createDataFrame([(n, int(v)) for n, v in metrics], "metric string, value bigint")
