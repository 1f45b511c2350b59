"""Exact duplicates by deterministic block naming.

A text is cut into blocks of fixed size. Sorting the distinct blocks gives each
an integer name; then neighbouring names are paired, the distinct pairs are
sorted into names again, and so on until every document has one name. Names
never collide, so two documents of equal block count are equal exactly when
their names are.

Only DataFrame functions are used. The texts themselves are shuffled once (the
distinct blocks); after that only integers move. The number of rounds is the
logarithm of the longest document's block count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotbox.llm.common import only_rows, with_row_key, written

BLOCK_BYTES = 4096


def one_space(text: Column) -> Column:
    """``text`` with every run of ASCII white space replaced by one space; null reads as empty.

    Single plain spaces already are what they should be and aren't matched.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def integer_names(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct key with its ``name``, an integer that rises in sort order."""
    return written(
        rows.select(*keys).distinct().orderBy(*keys).withColumn("name", F.monotonically_increasing_id()), "block-names"
    )


def same_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES,
              fingerprint: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Group documents whose texts are identical after ``one_space``.

    Returns one row per input row: ``id_col``, ``keep_id`` (smallest id of the
    group), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.
    A null text equals an empty one. Of repeated rows with the group's smallest
    id, one is kept. Other columns of ``docs`` are ignored; an empty table gives
    an empty result.

    Blocks are sorted by ``fingerprint`` and then by content. Content is
    compared only among blocks of equal fingerprint, so names stay free of
    collisions however weak the fingerprint is.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.encode(one_space(F.col(text_col)), "UTF-8").alias("bytes"))
    n_blocks = F.greatest(F.ceil(F.length("bytes") / block_bytes), F.lit(1)).cast("int")
    places = F.sequence(F.lit(0), n_blocks - 1)

    def block(i: Column) -> Column:
        return F.substring(F.col("bytes"), i * block_bytes + 1, F.lit(block_bytes))

    # Fingerprints shared by different blocks: expected to be none, and named by content if there are.
    contents = texts.select(F.explode(F.transform(places, block)).alias("block"))
    distinct = contents.select(fingerprint(F.col("block")).alias("print"), "block").distinct()
    shared = written(distinct.groupBy("print").count().where("count > 1").select("print"), "shared-prints")
    clash = not shared.isEmpty()

    parts = F.transform(places, lambda i: F.struct(
        fingerprint(block(i)).alias("print"), *([block(i).alias("block")] if clash else [])))
    blocks = texts.withColumn("row", F.monotonically_increasing_id()).select(
        "id", "row", F.sha2("bytes", 256).alias("text_sha256"), n_blocks.alias("n_blocks"),
        F.posexplode(parts).alias("pos", "part"),
    ).select("id", "row", F.when(F.col("pos") == 0, F.col("text_sha256")).alias("text_sha256"), "n_blocks", "pos", "part.*")
    blocks = written(blocks, "blocks")
    if clash:
        ties = blocks.join(shared, "print").select("print", "block").distinct().withColumn(
            "tie", F.row_number().over(Window.partitionBy("print").orderBy("block")))
        blocks = blocks.join(written(ties, "block-ties"), ["print", "block"], "left").drop("block")
        blocks = blocks.withColumn("tie", F.coalesce("tie", F.lit(0)))
    else:
        blocks = blocks.withColumn("tie", F.lit(0))

    named = blocks.join(integer_names(blocks, ["print", "tie"]), ["print", "tie"])
    level = written(named.select("row", "n_blocks", "pos", "name"), "names")
    done = level.where("n_blocks = 1").select("row", "n_blocks", "name")
    left, width = level.where("n_blocks > 1"), 1
    while not left.isEmpty():
        width *= 2
        second = F.col("pos") % 2 == 1
        pairs = left.groupBy("row", "n_blocks", F.floor(F.col("pos") / 2).cast("int").alias("pos")).agg(
            F.max(F.when(~second, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(second, F.col("name"))), F.lit(-1)).alias("second"),
        )
        pairs = written(pairs, "pairs")
        names = integer_names(pairs, ["first", "second"])
        level = written(pairs.join(names, ["first", "second"]).select("row", "n_blocks", "pos", "name"), "names")
        done = done.unionByName(level.where(F.col("n_blocks") <= width).select("row", "n_blocks", "name"))
        left = level.where(F.col("n_blocks") > width)

    rows = written(
        blocks.where("pos = 0").select("id", "row", "text_sha256").join(done, "row"), "named-documents")
    groups = rows.groupBy("n_blocks", "name").agg(
        F.min(F.struct("id", "row")).alias("first"), F.count("*").alias("group_size"))
    return rows.join(written(groups, "text-groups"), ["n_blocks", "name"]).select(
        F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each text, that with the smallest id, with all its columns.

    Rows are told apart by number, so repeated rows and ids leave no copies.
    """
    rows, key = with_row_key(docs, id_col)
    return only_rows(rows, key, same_text(rows, key, text_col).where("kept"))
