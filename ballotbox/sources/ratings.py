"""Rating-update messages to typed updates, with a quarantine.

A rating payload is ``{"ratingAverage": float, "voteCount": long,
"titleId": string, "titleIdCount": long, "currentTotalVotesCounter": long}``.
The title is the payload's ``titleId``; the message key is ignored.
``titleIdCount`` carries no meaning on input and is not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotbox.sources.archive import JSON_OPTIONS, is_malformed, to_long

RATING_PAYLOAD = T.StructType(
    [
        T.StructField("ratingAverage", T.StringType()),
        T.StructField("voteCount", T.StringType()),
        T.StructField("titleId", T.StringType()),
        T.StructField("currentTotalVotesCounter", T.StringType()),
        T.StructField("_corrupt", T.StringType()),
    ]
)

UPDATE_COLUMNS = ["seq", "title_id", "rating_average", "vote_count", "total_votes"]
QUARANTINE_COLUMNS = ["seq", "kafka_partition", "kafka_offset", "msg_value", "reason"]


def classify_ratings(messages: DataFrame) -> DataFrame:
    """Parse every message; ``reason`` is null_value, malformed, no_title or null."""
    parsed = F.from_json("msg_value", RATING_PAYLOAD, JSON_OPTIONS)
    m = messages.select("seq", "kafka_partition", "kafka_offset", "ts", "msg_key", "msg_value", parsed.alias("_p"))
    reason = (
        F.when(F.col("msg_value").isNull(), F.lit("null_value"))
        .when(is_malformed(F.col("msg_value"), F.col("_p")), F.lit("malformed"))
        .when(F.col("_p.titleId").isNull(), F.lit("no_title"))
    )
    ok = reason.isNull()
    return m.select(
        "seq",
        "kafka_partition",
        "kafka_offset",
        "ts",
        "msg_key",
        F.col("_p.titleId").alias("title_id"),
        F.when(ok, F.coalesce(F.col("_p.ratingAverage").try_cast("float"), F.lit(0.0).cast("float"))).alias(
            "rating_average"
        ),
        F.when(ok, F.coalesce(to_long(F.col("_p.voteCount")), F.lit(0))).alias("vote_count"),
        F.when(ok, F.coalesce(to_long(F.col("_p.currentTotalVotesCounter")), F.lit(0))).alias("total_votes"),
        reason.alias("reason"),
        F.when(~ok, F.col("msg_value")).alias("msg_value"),
    )


def decoded_ratings(messages: DataFrame) -> DataFrame:
    """Classified rating messages, one row per distinct ``seq``."""
    return classify_ratings(messages).distinct()


def updates_of(decoded: DataFrame) -> DataFrame:
    """Readable updates, with message key and partition kept for audits."""
    return decoded.filter(F.col("reason").isNull()).select(
        *UPDATE_COLUMNS, "msg_key", "kafka_partition", "kafka_offset", "ts"
    )


def quarantine_of(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def read_ratings(messages: DataFrame) -> DataFrame:
    """Typed rating updates: seq, title_id, rating_average, vote_count, total_votes."""
    return updates_of(decoded_ratings(messages)).select(*UPDATE_COLUMNS)


def rating_quarantine(messages: DataFrame) -> DataFrame:
    return quarantine_of(decoded_ratings(messages))


def ingest_ratings(messages: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Decode once; write updates and quarantine partitioned by outcome; read both back."""
    decoded = decoded_ratings(messages).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("update")).otherwise(F.lit("rejected"))
    )
    decoded.write.mode("overwrite").partitionBy("outcome").parquet(out_dir)
    written = messages.sparkSession.read.schema(decoded.schema).parquet(out_dir)
    return updates_of(written.filter(F.col("outcome") == "update")), quarantine_of(
        written.filter(F.col("outcome") == "rejected")
    )
