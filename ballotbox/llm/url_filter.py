"""URL filtering: listed rules first, then naive Bayes over segmented names.

Names in a URL are written without spaces. A unigram model, counted over the
words of all pages, splits them into the most likely words (Viterbi); naive
Bayes then scores the words of host and path. It learns from the pages that a
rule has judged, so it carries the rules' taste over to hosts that no rule names.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotbox.llm.common import written

#: Longest word that a name is split into.
LONGEST = 24


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(part_of(url, 1), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return part_of(url, 2)


def part_of(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)([^?#]*)", group)


def rule_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``row``, ``rule`` and ``verdict`` for each url that a rule fits.

    ``urls`` has ``row``, ``host`` and ``path``; ``rules`` has ``rule`` (host and
    start of the path, such as ``example.com/en/``) and ``verdict``. A rule fits
    its host and all its subdomains; the longest one wins. Each host meets the
    rules through its own endings, so long rule lists are joined, not searched.
    """
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    known = rules.select(
        "rule", "verdict", F.substring_index("rule", "/", 1).alias("ending"),
        F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)").alias("start"))
    fits = urls.select("row", "path", F.explode(endings).alias("ending")).join(known, "ending").where(F.col("path").startswith(F.col("start")))
    best = fits.groupBy("row").agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best"))
    return best.select("row", "best.rule", "best.verdict")


def word_counts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``word`` and ``n`` over the visible text of all pages."""
    text = F.regexp_replace(F.lower(F.coalesce(F.col(html_col), F.lit(""))), r"(?s)<script.*?</script>|<style.*?</style>|<[^>]*>", " ")
    words = pages.select(F.explode(F.split(text, r"[^\p{L}]+")).alias("word"))
    return words.where(F.length("word").between(1, LONGEST)).groupBy("word").agg(F.count("*").alias("n"))


def best_split(name: str, counts: dict[tuple[int, int], int], total: int) -> list[str]:
    """The most likely words that make up ``name`` (Viterbi over a unigram model).

    ``counts`` has the count of each known part by start and length. An unknown
    part of n characters is taken to be 10^n times rarer than a word seen once.
    """
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST), end):
            n = counts.get((start, end - start), 0)
            cost = math.log(total / n) if n else math.log(total) + (end - start) * math.log(10)
            options.append((best[start][0] + cost, start))
        best.append(min(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def segmented(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``name`` and its ``words``. Only parts of names that really are words leave the join with the counts."""
    names = names.select("name").where("name <> ''").distinct()
    total = counts.agg(F.sum("n")).first()[0] or 1
    at = names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start"))
    parts = at.select("name", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST), F.length("name") - F.col("start") + 1))).alias("size"))
    parts = parts.withColumn("word", F.substring(F.col("name"), F.col("start"), F.col("size")))
    found = parts.join(counts, "word").groupBy("name").agg(
        F.collect_list(F.struct((F.col("start") - 1).alias("start"), "size", "n")).alias("parts"))

    def run(batches):
        for b in batches:
            words = [
                best_split(name, {(p["start"], p["size"]): p["n"] for p in parts or []}, total)
                for name, parts in zip(b.column(0).to_pylist(), b.column(1).to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(words, pa.list_(pa.string()))], ["name", "words"])

    return names.join(found, "name", "left").select("name", "parts").mapInArrow(run, "name string, words array<string>")


def judge(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
          block_share: float = 0.5) -> DataFrame:
    """Allow or block every page by its url.

    Returns one row per input row: ``id_col``, ``host``, ``path``, ``rule`` (the
    longest that fits, else null), ``verdict`` (``allow`` or ``block``: the
    rule's, else that of naive Bayes) and ``block_odds`` (log odds of naive
    Bayes; a tie at 0 allows). A null url, or one without ``://``, has an empty
    host and path and no words. ``block_share`` is the share of bad pages to expect
    where no rule fits: how many pages the rules hit says nothing about it.
    Without any judged page the words have no say.
    """
    urls = written(pages.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
        host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path")), "urls")
    ruled = written(rule_verdicts(urls, rules), "url-rules")

    names = lambda part, text: urls.select("row", F.lit(part).alias("part"), F.explode(F.split(text, r"[^\p{L}]+")).alias("name"))
    named = names("host:", F.col("host")).unionByName(names("path:", F.lower("path"))).where("name <> ''")
    split = written(segmented(named, written(word_counts(pages, html_col), "word-counts")), "url-names")
    tokens = named.join(split, "name").select("row", "part", F.explode("words").alias("word"))
    tokens = written(tokens.select("row", F.concat("part", "word").alias("token")), "url-tokens")

    seen = tokens.join(ruled, "row").groupBy("token").agg(
        F.count_if(F.col("verdict") == "block").alias("block"), F.count_if(F.col("verdict") == "allow").alias("allow"))
    seen = written(seen, "url-token-counts")
    size, block, allow = (x or 0 for x in seen.agg(F.count("*"), F.sum("block"), F.sum("allow")).first())
    prior = math.log(block_share / (1 - block_share))
    weight = F.log((F.col("block") + 1) / F.lit(block + size + 1)) - F.log((F.col("allow") + 1) / F.lit(allow + size + 1))
    odds = tokens.join(seen.select("token", weight.alias("weight")), "token").groupBy("row").agg(F.sum("weight").alias("weight"))

    odds_of = F.coalesce("weight", F.lit(0.0)) + F.lit(prior)
    return urls.join(ruled, "row", "left").join(odds, "row", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule",
        F.coalesce("verdict", F.when(odds_of > 0, "block").otherwise("allow")).alias("verdict"), odds_of.alias("block_odds"))
