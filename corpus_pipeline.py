"""Clean a corpus and pack it for training: each stage works on what the one before it kept.

A stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes it
as Parquet and gives the next stage the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotbox.llm import bin_packing, exact_dedup, ngram_join, toxicity
from ballotbox.llm.common import written
from ballotbox.llm.queries import table, tokenizer_file


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    model = toxicity.fit(docs, table(spark, data_dir, "labels"))
    return toxicity.keep_clean(docs, model)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of identical texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.one_of_each(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The remaining documents' tokens in sequences of at most 2048."""
    return bin_packing.pack(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_copies", without_copies),
    ("near_copies", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
