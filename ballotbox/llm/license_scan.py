"""Licence notices by diagonal voting.

Every two neighbouring words of a text are looked up among the word pairs of
known notices. A match votes for the place where the notice would have to start
(text position minus notice position: its diagonal). Words that were put in
shift the diagonal, so neighbouring diagonals are merged. A span is accepted if
enough of the notice stands there in its order.

Only DataFrame functions are used.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotbox.llm.common import written

#: Phrases that count wherever their words stand together, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Notices that may be found with small changes, as (label, words).
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]
#: Share of a notice's word pairs that must be found.
ACCEPTED = 0.75
#: Words that may be put in, over the whole length of a notice.
SHIFT = 6


def words(text: Column) -> Column:
    """Runs of digits, letters and all characters beyond ASCII, with A-Z lower-cased; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def word_pairs(found: Column) -> Column:
    """Each word with the next one; the last has null."""
    return F.transform(found, lambda w, i: F.struct(w.alias("word"), F.get(found, i + 1).alias("next")))


def template_pairs(spark: SparkSession, phrases: dict[str, str], notices: list[tuple[str, str]]) -> DataFrame:
    """The word pairs of all phrases and notices with their positions: a few hundred rows."""
    entries = [(True, label, text) for text, label in phrases.items()] + [(False, label, text) for label, text in notices]
    rows = F.array(*[
        F.struct(F.lit(i).alias("template"), F.lit(base).alias("base"), F.lit(label).alias("label"), words(F.lit(text)).alias("words"))
        for i, (base, label, text) in enumerate(entries)
    ])
    one = spark.range(1).select(F.inline(rows))
    return one.select(
        "template", "base", "label", (F.size("words") - 1).alias("pairs"), F.posexplode(word_pairs(F.col("words"))).alias("place", "pair"),
    ).where("pair.next IS NOT NULL").select(
        "template", "base", "label", "pairs", "place", F.xxhash64("pair.word", "pair.next").alias("gram"),
        F.col("pair.word").alias("t_word"), F.col("pair.next").alias("t_next"))


def in_order(pairs: Column) -> Column:
    """How many of ``pairs`` (place, pos) can be kept so that both rise from one to the next.

    For every number kept, the smallest position at which they can end is
    updated pair by pair. Of pairs with one place the last comes first, so each
    place counts once.
    """

    def add(ends: Column, pair: Column) -> Column:
        pos = -pair["back"]
        kept = F.size(F.filter(ends, lambda x: x < pos))
        return F.concat(F.slice(ends, F.lit(1), kept), F.array(pos), F.slice(ends, kept + 2, F.size(ends)))

    ordered = F.sort_array(F.transform(pairs, lambda p: F.struct(p["place"].alias("place"), (-p["pos"]).alias("back"))))
    return F.size(F.aggregate(ordered, F.array().cast("array<int>"), add))


def notice_spans(votes: DataFrame) -> DataFrame:
    """``row``, ``label`` and ``share`` of the places where enough of a notice stands in its order.

    Each diagonal is merged with the next ones, up to ``SHIFT`` words on. So a
    span is no longer than its notice and the words put in, and holds few pairs
    however often a text repeats them. The order is verified where the votes suffice.
    """
    keys = ["row", "template", "label", "pairs"]
    diagonals = votes.groupBy(*keys, "diagonal").agg(F.collect_list(F.struct("place", "pos")).alias("found"))
    near = Window.partitionBy(*keys).orderBy("diagonal").rangeBetween(0, SHIFT)
    merged = diagonals.select(*keys, F.sum(F.size("found")).over(near).alias("votes"), F.collect_list("found").over(near).alias("found"))
    enough = merged.where(F.col("votes") >= F.col("pairs") * ACCEPTED)
    return enough.select("row", "label", (in_order(F.flatten("found")) / F.col("pairs")).alias("share")).where(F.col("share") >= ACCEPTED)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES,
         notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Find licence phrases and notices in every whole text.

    Returns one row per input row: ``id_col``, ``n_words``, ``n_base`` (places of
    ``phrases``), ``first_word`` and ``last_word`` (their smallest and largest
    start, null without any), ``base_labels`` and ``labels`` (of phrases alone,
    and with those of notices; distinct, sorted, joined by commas, empty without
    any) and ``score``, the largest share of a phrase or notice that was found
    and accepted. Null and empty texts have no words. Repeated rows give repeated
    results; an empty table gives none.
    """
    found = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words")).withColumn(
        "row", F.monotonically_increasing_id())
    pairs = found.select("id", "row", F.size("words").alias("n_words"), F.posexplode_outer(word_pairs(F.col("words"))).alias("pos", "pair"))
    pairs = pairs.select("id", "row", "n_words", "pos", "pair.word", "pair.next", F.xxhash64("pair.word", "pair.next").alias("gram"))
    templates = F.broadcast(template_pairs(docs.sparkSession, phrases, notices))
    same = (pairs["gram"] == templates["gram"]) & (pairs["word"] == F.col("t_word")) & (pairs["next"] == F.col("t_next"))
    hits = written(
        pairs.join(templates, same, "left").where("template IS NOT NULL OR pos = 0 OR pos IS NULL").select(
            "id", "row", "n_words", "pos", "template", "base", "label", "pairs", "place"),
        "licence-hits",
    )

    votes = hits.where("template IS NOT NULL").withColumn("diagonal", F.col("pos") - F.col("place"))
    places = votes.where("base").groupBy("row", "template", "label", "diagonal", "pairs").count().where("count = pairs")
    base = places.groupBy("row").agg(
        F.count("*").alias("n_base"), F.min("diagonal").alias("first_word"), F.max("diagonal").alias("last_word"),
        F.collect_set("label").alias("base_set"))

    spans = notice_spans(votes.where("NOT base"))
    more = spans.groupBy("row").agg(F.max("share").alias("share"), F.collect_set("label").alias("more_set"))

    none = F.array().cast("array<string>")
    every = hits.select("id", "row", "n_words").distinct()
    return every.join(base, "row", "left").join(more, "row", "left").select(
        F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.coalesce("base_set", none)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(F.coalesce("base_set", none), F.coalesce("more_set", none))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
