"""Vote messages to typed votes, with a quarantine of messages that are not votes.

A vote payload is ``{"rating": long, "titleId": string, ...}``. Both fields are
read as text with an explicit schema, so a rating sent as ``7``, ``7.9`` or
``"7"`` is recognised, and anything else (``true``, ``"abc"``, an object) is
rejected as a bad rating rather than silently becoming null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotbox.sources.archive import JSON_OPTIONS, is_malformed, to_long

VOTE_PAYLOAD = T.StructType(
    [
        T.StructField("rating", T.StringType()),
        T.StructField("titleId", T.StringType()),
        T.StructField("_corrupt", T.StringType()),
    ]
)

VOTE_COLUMNS = ["seq", "title_id", "rating"]
QUARANTINE_COLUMNS = ["seq", "kafka_partition", "kafka_offset", "msg_value", "reason"]


def classify_votes(messages: DataFrame) -> DataFrame:
    """Parse every archived message and attach the reason it is not a vote.

    ``reason`` is the first that applies of null_value, malformed, bad_rating
    and no_title, or null for a vote. ``msg_value`` is kept only for rejected
    messages, so the 4 kB free-text notes of good votes are not carried on.
    """
    parsed = F.from_json("msg_value", VOTE_PAYLOAD, JSON_OPTIONS)
    m = messages.select("seq", "kafka_partition", "kafka_offset", "ts", "msg_value", parsed.alias("_p"))
    rating_text = F.col("_p.rating")
    m = m.withColumn("_rating", to_long(rating_text))
    reason = (
        F.when(F.col("msg_value").isNull(), F.lit("null_value"))
        .when(is_malformed(F.col("msg_value"), F.col("_p")), F.lit("malformed"))
        .when(rating_text.isNotNull() & F.col("_rating").isNull(), F.lit("bad_rating"))
        .when(F.col("_p.titleId").isNull(), F.lit("no_title"))
    )
    return m.withColumn("reason", reason).select(
        "seq",
        "kafka_partition",
        "kafka_offset",
        "ts",
        F.col("_p.titleId").alias("title_id"),
        F.when(F.col("reason").isNull(), F.coalesce("_rating", F.lit(0))).alias("rating"),
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("msg_value")).alias("msg_value"),
    )


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Classified messages, one row per distinct ``seq``.

    Copies are removed after parsing, on the narrow decoded rows, so the
    de-duplicating shuffle moves a few columns instead of whole messages.
    """
    return classify_votes(messages).distinct()


def votes_of(decoded: DataFrame) -> DataFrame:
    """Typed votes (seq, title_id, rating, ts, kafka_partition, kafka_offset)."""
    return decoded.filter(F.col("reason").isNull()).select(
        "seq", "title_id", "rating", "ts", "kafka_partition", "kafka_offset"
    )


def quarantine_of(decoded: DataFrame) -> DataFrame:
    """Rejected messages with their reason."""
    return decoded.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def read_votes(messages: DataFrame) -> DataFrame:
    """Decode an archive into votes: seq, title_id, rating."""
    return votes_of(decoded_messages(messages)).select(*VOTE_COLUMNS)


def vote_quarantine(messages: DataFrame) -> DataFrame:
    """Every message that does not become a vote, with its reason."""
    return quarantine_of(decoded_messages(messages))


def ingest_votes(messages: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Decode once and write the vote table and the quarantine side by side.

    One pass over the archive writes ``out_dir`` partitioned by outcome; the
    two results are read back from the written files, which also cuts the
    lineage for everything downstream.
    """
    decoded = decoded_messages(messages).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("vote")).otherwise(F.lit("rejected"))
    )
    decoded.write.mode("overwrite").partitionBy("outcome").parquet(out_dir)
    spark = messages.sparkSession
    written = spark.read.schema(decoded.schema).parquet(out_dir)
    return votes_of(written.filter(F.col("outcome") == "vote")), quarantine_of(
        written.filter(F.col("outcome") == "rejected")
    )
