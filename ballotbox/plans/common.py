"""Loading helpers shared by the query plans."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox.operators.ordering import Buckets, suggest_bucket_width
from ballotbox.session import new_work_dir
from ballotbox.sources.archive import read_table
from ballotbox.sources.ratings import ingest_ratings
from ballotbox.sources.votes import ingest_votes


@dataclass
class Decoded:
    """Rows decoded from an archive, the quarantine, and the run's folder."""

    rows: DataFrame
    quarantine: DataFrame
    work_dir: str

    @cached_property
    def width(self) -> Buckets:
        """Buckets for ``seq``, planned when a query first needs them."""
        return suggest_bucket_width(self.rows, "seq")


def load_votes(spark: SparkSession, data_dir: str, purpose: str, up_to: int | None = None) -> Decoded:
    """Decode ``vote_messages`` once, writing votes and quarantine under a new work folder.

    With ``up_to``, only messages of that ``seq`` or a smaller one are read.
    """
    work = new_work_dir(spark, purpose)
    messages = read_table(spark, data_dir, "vote_messages")
    if up_to is not None:
        messages = messages.filter(F.col("seq") <= F.lit(up_to))
    votes, quarantine = ingest_votes(messages, f"{work}/decoded")
    return Decoded(votes, quarantine, work)


def load_ratings(spark: SparkSession, data_dir: str, purpose: str) -> Decoded:
    """Decode ``rating_messages`` once, writing updates and quarantine under a new work folder."""
    work = new_work_dir(spark, purpose)
    updates, quarantine = ingest_ratings(read_table(spark, data_dir, "rating_messages"), f"{work}/decoded")
    return Decoded(updates, quarantine, work)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_missing(messages: DataFrame, location: str) -> DataFrame:
    """Add to the message folder ``location`` what it lacks, by ``seq``, and return the whole folder.

    A rerun adds nothing, and one after a failure adds only the rest. Nothing
    is replaced or removed.
    """
    spark = messages.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        there = spark.read.schema(messages.schema).parquet(location).select("seq")
        messages = messages.join(there, "seq", "left_anti").select(*messages.columns)
    messages.write.mode("append").parquet(location)
    return spark.read.schema(messages.schema).parquet(location)
