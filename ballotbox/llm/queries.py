"""The text operators over whole tables, with production parameters.

Every function takes ``(spark, data_dir)`` and returns the full result. The
tokenizer files are read from the folder in TOKENIZER_DIR unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ballotbox.llm import (
    bin_packing, byte_bpe, conversation_trie, exact_dedup, fill_in_middle, license_scan, ngram_join, page_text, sharding, toxicity, url_filter, vector_join, web_archive,
)
from ballotbox.session import new_work_dir

#: Hosts and paths that are allowed or blocked whatever their names say.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    return byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of ids and bytes show that nothing is lost."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    return byte_bpe.round_trip_digests(table(spark, data_dir, "documents"), ranks)


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one of its identical copies that stays."""
    return exact_dedup.same_text(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens placed in sequences of at most 2048."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    return bin_packing.pack(table(spark, data_dir, "documents"), ranks)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    rules = spark.createDataFrame(list(URL_RULES.items()), "rule string, verdict string")
    return url_filter.judge(table(spark, data_dir, "pages"), rules)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archive back and list its records."""
    archive = web_archive.write_archive(table(spark, data_dir, "pages"), new_work_dir(spark, "web-archive"))
    return web_archive.read_records(spark, archive)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a network trained on labelled ones outside the held-out fifth."""
    docs = table(spark, data_dir, "documents")
    return toxicity.score_texts(docs, toxicity.fit(docs, table(spark, data_dir, "labels")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents out to 8 shards of equal row counts, equal texts together."""
    return sharding.shard_documents(table(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its group of near copies by 5-word shingles and a similarity of 0.8."""
    return ngram_join.near_copies(table(spark, data_dir, "documents"))


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan(table(spark, data_dir, "documents"))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vector, its links at a cosine of 0.9 or more and its group."""
    return vector_join.near_vectors(table(spark, data_dir, "embeddings"))


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training and restored, as digests."""
    return fill_in_middle.rearranged(table(spark, data_dir, "documents"), digests=True).withColumnsRenamed(
        {"output": "output_sha256", "restored": "restored_sha256"})


def shared_conversation_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree of beginnings that conversations share, after giving each the start of its hundred's first."""
    turns = conversation_trie.turn_sequences(table(spark, data_dir, "conversations"))
    return conversation_trie.prefix_tree(conversation_trie.with_shared_beginnings(turns))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, as plain text."""
    return page_text.main_text(table(spark, data_dir, "pages"))
