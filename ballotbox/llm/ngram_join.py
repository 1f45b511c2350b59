"""Jaccard self-join on word n-grams by T-occurrence search.

Two documents with a Jaccard similarity of at least t share at least t times the
size of either set. Looked at the other way round: a document appears in at
least T of the other's inverted lists. Three steps find all such pairs:

1. Each set names its rarest n-grams, just so many that two linked sets must
   have one of them in common. n-grams that many documents share come last in
   this order, so common passages route nothing.
2. Sets that share such an n-gram meet in one group, named after the group's
   smallest set. There they first compare parity bitmaps, which take one bit per
   n-gram and tell surely that two sets differ too much. Whole sets are sent
   only where a link is still possible.
3. Within a group, DivideSkip searches the inverted lists: a heap merges a set's
   short lists, which counts every other set in turn, and only sets that could
   still reach T are looked up in its long lists by binary search. The merge ends
   early once the set is connected to all that it could link to.

Groups are cut into blocks by volume, and a task reports links only between sets
it has not connected yet, so thousands of near copies give thousands of links,
not millions.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import merge
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox.llm.common import by_task, only_rows, pair_tasks, runs_of, slices, with_row_key, written
from ballotbox.llm.components import components

WORDS = 5
PERCENT = 80
#: n-grams in one block of a group (16 MB of hashes).
BLOCK_NGRAMS = 1 << 21
#: An n-gram is common if it has more than this share of all n-grams, so there are fewer than 2^20 common ones.
COMMON_SHARE = 2.0 ** -20
COMMON_LEAST = 100
#: Bits of the filter that spares building sets which no other set can match.
FILTER_BITS = 1 << 25
#: How much dearer a step in a long list is than a binary search's step; sets the number of long lists.
LONG_LIST_COST = 0.01


def ngram_sets(texts: list[bytes | None], words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's word n-grams.

    A-Z are lower-cased; words are what ASCII white space separates. A text with
    fewer words has its whole sequence as its one n-gram; without words, none.
    """
    split = [(t or b"").lower().split() for t in texts]
    total = sum(map(len, split))
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(split)), np.uint64, total)
    grams = h[:max(0, total - words + 1)].copy()
    for k in range(1, words):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + h[k:k + len(grams)]
    grams ^= grams >> np.uint64(31)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(29)
    at = 0
    for w in split:
        if len(w) >= words:
            yield np.unique(grams[at:at + len(w) - words + 1])
        elif w:
            yield np.array([xxhash.xxh3_64_intdigest(b" ".join(w), seed=1)], np.uint64)
        else:
            yield np.empty(0, np.uint64)
        at += len(w)


def set_id(grams: np.ndarray) -> int:
    """A signed 64-bit name of the set; 0 for the empty set."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(grams.tobytes())))) if len(grams) else 0


def needed(size: int, percent: int) -> int:
    """The least overlap of a set of ``size`` with any set that it links to."""
    return -(-percent * size // 100)


def parity_bits(grams: np.ndarray) -> bytes:
    """For each remainder of the hashes, whether an odd number of them has it.

    There are about as many bits as n-grams, a power of two from 64 to 65,536.
    Two sets differ in at least as many n-grams as their bitmaps do in bits.
    """
    size = 1 << min(16, max(6, len(grams).bit_length()))
    return np.packbits(np.bincount((grams & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1).tobytes()


def may_link(bits: list[bytes], sizes: np.ndarray, side: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Which sets have a partner whose bitmap allows a link; no real link is ever ruled out."""
    own = np.array([len(b) for b in bits])
    across, found = side.min() != side.max(), np.zeros(len(bits), bool)
    for width in np.unique(own):  # linked sets have bitmaps of equal size or one twice the other, which is then folded
        rows = np.flatnonzero((own == width) | (own == 2 * width))
        maps = np.stack([np.bitwise_xor.reduce(np.frombuffer(bits[i], np.uint64).reshape(-1, width // 8)) for i in rows])
        n = sizes[rows]
        for part in np.array_split(np.arange(len(rows)), 1 + maps.size * len(rows) // 4_000_000):
            differ = np.bitwise_count(maps[part, None] ^ maps[None]).sum(axis=2, dtype=np.int64)
            near = differ * (100 + percent) <= (100 - percent) * (n[part, None] + n)
            near &= part[:, None] != np.arange(len(rows))
            if across:
                near &= side[rows[part], None] != side[rows]
            found[rows[part]] |= near.any(axis=1)
            found[rows] |= near.any(axis=0)
    return found


def overlap_search(sets: list[np.ndarray], side: np.ndarray, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links among ``sets`` that connect all that are linked, at most one per set joined.

    With two different values in ``side``, only sets of different sides are compared.
    """
    sizes = np.array([len(s) for s in sets])
    across = side.min() != side.max()
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if 100 * common >= percent * (sizes.sum() - common) else []
    order = np.argsort(sizes, kind="stable")
    sizes, side = sizes[order], side[order]
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, gram = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    n = np.int64(len(sets))
    entries = np.sort(gram * n + owner)  # all inverted lists, one after the other, each in order of set
    owners = memoryview(entries % n)
    length = np.bincount(gram)
    start = np.concatenate([[0], np.cumsum(sizes)])
    smallest = np.searchsorted(sizes * 100, sizes * percent)  # smaller sets can't link
    joined, found = np.arange(len(sets)), []
    for x in range(1, len(sets)):
        partners = np.arange(smallest[x], x)
        if across:
            partners = partners[side[partners] != side[x]]
        if not len(partners):
            continue
        own = gram[start[x]:start[x + 1]]
        own = own[np.argsort(length[own], kind="stable")]
        least = needed(int(sizes[x]), percent)
        n_long = min(least - 1, int(least / (LONG_LIST_COST * np.log2(length[own[-1]] + 1) + 1)))
        short, long = own[:len(own) - n_long] * n, own[len(own) - n_long:] * n
        first, end = np.searchsorted(entries, short + partners[0]), np.searchsorted(entries, short + x)
        some = first < end
        for y, places in groupby(merge(*(owners[i:j] for i, j in zip(first[some], end[some])))):
            if joined[y] == joined[x] or across and side[y] == side[x]:
                continue
            common = sum(1 for _ in places)
            if common + n_long < least:
                continue
            at = np.minimum(np.searchsorted(entries, long + y), len(entries) - 1)
            common += np.count_nonzero(entries[at] == long + y)
            if 100 * common >= percent * (sizes[x] + sizes[y] - common):
                found.append((int(order[x]), int(order[y])))
                joined[joined == joined[y]] = joined[x]
                if (joined[partners] == joined[x]).all():
                    break
    return found


def survey(docs: DataFrame, words: int) -> DataFrame:
    """One row per document (``id``, ``n``, ``node``, ``bits``) and rows of n-grams seen repeatedly (``gram``, ``seen``)."""
    columns = ["id", "n", "node", "bits", "gram", "seen"]

    def run(batches):
        for whole in batches:
            for b in slices(whole, "text"):
                sets = list(ngram_sets(b.column(1).to_pylist(), words))
                grams, seen = np.unique(np.concatenate(sets), return_counts=True)
                grams, seen = grams[seen > 1].view(np.int64), seen[seen > 1]
                own = [pa.array(x, t) for x, t in (
                    ([len(s) for s in sets], pa.int64()), ([set_id(s) for s in sets], pa.int64()), ([parity_bits(s) for s in sets], pa.binary()))]
                yield pa.RecordBatch.from_arrays([b.column(0), *own, *[pa.nulls(b.num_rows, pa.int64())] * 2], columns)
                none = [pa.nulls(len(grams), t) for t in (b.schema.field(0).type, *(x.type for x in own))]
                yield pa.RecordBatch.from_arrays([*none, pa.array(grams), pa.array(seen)], columns)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n long, node long, bits binary, gram long, seen long")


def rare_grams(docs: DataFrame, common: np.ndarray, words: int, percent: int) -> DataFrame:
    """Per set the n-grams (``gram``) of which two linked sets must share one, common ones last."""

    def run(batches):
        for whole in batches:
            for b in slices(whole, "text"):
                grams, nodes = [], []
                for s in ngram_sets(b.column(0).to_pylist(), words):
                    if len(s):
                        often = common[np.minimum(np.searchsorted(common, s), len(common) - 1)] == s if len(common) else s < 0
                        chosen = np.concatenate([s[~often], s[often]])[:len(s) - needed(len(s), percent) + 1]
                        grams.append(chosen)
                        nodes.append(np.full(len(chosen), set_id(s)))
                if grams:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(grams).view(np.int64)), pa.array(np.concatenate(nodes))], ["gram", "node"])

    return docs.select("text").mapInArrow(run, "gram long, node long")


def set_table(docs: DataFrame, wanted: np.ndarray, words: int) -> DataFrame:
    """``node`` and ``grams`` (the set's hashes) of the sets that pass the filter ``wanted``."""

    def run(batches):
        for whole in batches:
            for b in slices(whole, "text"):
                nodes, grams = [], []
                for s in ngram_sets(b.column(0).to_pylist(), words):
                    node = set_id(s)
                    bit = node % FILTER_BITS
                    if len(s) and wanted[bit >> 6] >> np.uint64(bit & 63) & np.uint64(1):
                        nodes.append(node)
                        grams.append(s.tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(grams, pa.binary())], ["node", "grams"])

    return docs.select("text").mapInArrow(run, "node long, grams binary")


def filter_of(nodes: DataFrame) -> np.ndarray:
    """One bit for each node's remainder: a table of fixed size (4 MB), whatever the number of nodes."""
    bit = F.pmod(F.col("node"), F.lit(FILTER_BITS))
    rows = nodes.groupBy(F.shiftright(bit, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(node, {FILTER_BITS}) % 64 as int))")).alias("bits")).toArrow()
    wanted = np.zeros(FILTER_BITS >> 6, np.uint64)
    wanted[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return wanted


def possible_links(tasks: DataFrame, percent: int) -> DataFrame:
    """The members of each task that may link to another one there, by their bitmaps."""
    keys = ["hub", "first", "second"]

    def run(batches):
        for t in runs_of(batches, 3):
            found = may_link(t.column("bits").to_pylist(), t.column("size").to_numpy(), t.column("block").to_numpy(), percent)
            yield from t.filter(pa.array(found)).select([*keys, "block", "node"]).to_batches()

    return by_task(tasks.select(*keys, "block", "node", "bits", "size"), keys).mapInArrow(
        run, "hub long, first int, second int, block int, node long")


def search_groups(tasks: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) found in each task of (``hub``, ``first``, ``second``)."""

    def run(batches):
        for t in runs_of(batches, 3):
            grams = [np.frombuffer(x, np.uint64) for x in t.column("grams").to_pylist()]
            links = overlap_search(grams, t.column("block").to_numpy(), percent) if len(grams) > 1 else []
            if links:
                a, b = np.array(links).T
                node = t.column("node").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    keys = ["hub", "first", "second"]
    return by_task(tasks.select(*keys, "block", "node", "grams"), keys).mapInArrow(run, "a long, b long")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                percent: int = PERCENT) -> DataFrame:
    """Groups of documents connected by word n-gram Jaccard similarity of at least ``percent`` per cent.

    Returns one row per input row: ``id_col``, ``n_shingles`` (size of its set)
    and ``component_id``, the smallest id reachable by links, itself included.
    Null and empty texts, and those of white space only, have no n-grams and
    link with nothing. Equal sets always link. Repeated rows with one id give
    repeated results. An empty table gives an empty result.

    Sets and n-grams are compared by 64-bit hashes.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    found = written(survey(texts, words), "ngram-survey")
    own = found.where("node IS NOT NULL").select("id", "n", "node", "bits")
    total = own.agg(F.sum("n")).first()[0] or 0
    most = max(COMMON_LEAST, total * COMMON_SHARE)
    common = found.where("gram IS NOT NULL").groupBy("gram").agg(F.sum("seen").alias("seen")).where(F.col("seen") > most)
    common = np.sort(common.select("gram").toArrow()["gram"].to_numpy().view(np.uint64))  # fewer than 1 / COMMON_SHARE

    rare = rare_grams(texts, common, words, percent)
    groups = rare.groupBy("gram").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    members = rare.join(written(groups.select("gram", "hub"), "shared-ngrams"), "gram").select("hub", "node").distinct()
    members = written(members.join(own.groupBy("node").agg(F.first("n").alias("size")), "node"), "ngram-groups")
    tasks = pair_tasks(members, "hub", "node", "size", BLOCK_NGRAMS).join(own.select("node", "bits").dropDuplicates(["node"]), "node")
    tasks = written(possible_links(tasks, percent), "possible-links")
    sets = set_table(texts, filter_of(tasks), words).dropDuplicates(["node"])
    roots = components(search_groups(tasks.join(sets, "node"), percent)).select(F.col("a").alias("node"), "root")

    named = written(own.drop("bits").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "ngram-roots")
    least = named.where("n > 0").groupBy("root").agg(F.min("id").alias("least"))
    return named.join(written(least, "least-ids"), "root", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id"),
    )


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near copies, that with the smallest id, with all its columns.

    Rows are told apart by number, so repeated rows and ids leave no copies.
    """
    rows, key = with_row_key(docs, id_col)
    return only_rows(rows, key, near_copies(rows, key, text_col).where(f"{key}.row = component_id.row"))
