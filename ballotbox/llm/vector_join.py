"""Near-duplicate vectors by p-stable hashing for Euclidean distance.

Vectors of length 1 with cosine c lie sqrt(2 - 2c) apart. Projections on random
Gaussian directions, cut into steps of a fixed width, give near vectors equal
numbers more often than far ones. Several projections make a bucket, several
tables make up for missed pairs, and every pair found is checked exactly.

The more vectors, the more projections: chance then puts about as many strangers
into a bucket at any size. Equal vectors are hashed and compared as one.
"""

from __future__ import annotations

import hashlib
import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox.llm.common import by_task, pair_tasks, whole_runs, written
from ballotbox.llm.components import components

COSINE = 0.9
#: The fewest tables and projections; more vectors need more of both.
TABLES = 28
PROJECTIONS = 12
WIDTH = 2.0
#: Unrelated vectors that may share a bucket by chance.
STRANGERS = 2
#: Least chance of finding a pair that lies exactly on the threshold.
RECALL = 0.93
#: Vectors in one block of a bucket.
BLOCK_VECTORS = 2048


def same_step(distance: float, width: float) -> float:
    """The chance that two vectors this far apart fall into the same step of a random projection."""
    steps = width / distance
    return math.erf(steps / math.sqrt(2)) - math.sqrt(2 / math.pi) / steps * (1 - math.exp(-steps * steps / 2))


def plan(vectors: int, cosine: float = COSINE, width: float = WIDTH) -> tuple[int, int]:
    """Tables and projections for so many different vectors.

    At a cosine of 0.9, ten times the vectors take three more projections and not quite twice the tables.
    """
    far, near = same_step(math.sqrt(2), width), same_step(math.sqrt(max(2 - 2 * cosine, 1e-12)), width)
    projections = max(PROJECTIONS, round(math.log(max(vectors, 1) / STRANGERS) / -math.log(far)))
    tables = math.log(1 - RECALL) / math.log1p(-min(near ** projections, 1 - 1e-12))
    return max(TABLES, math.ceil(tables)), projections


@lru_cache(maxsize=8)
def directions(size: int, tables: int, projections: int, width: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng([seed, size])
    return draw.normal(size=(size, tables * projections)), draw.uniform(0, width, tables * projections)


def bucket_numbers(unit: np.ndarray, tables: int, projections: int, width: float, seed: int) -> np.ndarray:
    """For each row of ``unit`` one 32-bit bucket number per table."""
    axes, shift = directions(unit.shape[1], tables, projections, width, seed)
    steps = np.floor((unit @ axes + shift) / width).astype(np.int64).reshape(len(unit), tables, projections)
    number = np.full(steps.shape[:2], unit.shape[1], np.uint64)
    for k in range(projections):
        number = (number ^ steps[:, :, k].view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        number ^= number >> np.uint64(32)
    return (number & np.uint64(0x7FFFFFFF)).astype(np.int32)


def unit_rows(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By vector size: the positions and unit vectors of all usable rows.

    Null and zero vectors and those with null or non-finite parts are left out.
    """
    out: dict[int, list] = {}
    for i, v in enumerate(vectors):
        if v.is_valid and len(v.values) and not v.values.null_count:
            x = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(x).all() and x.any():
                x = x / np.abs(x).max()  # so that squares neither overflow nor vanish
                out.setdefault(len(x), []).append((i, x / np.sqrt(x @ x)))
    return {n: (np.array([i for i, _ in rows]), np.array([x for _, x in rows])) for n, rows in out.items()}


def units(rows: DataFrame) -> DataFrame:
    """``row``, ``unit`` (the unit vector) and ``digest`` (the same for equal ones) of usable vectors."""

    def run(batches):
        for b in batches:
            for at, unit in unit_rows(b.column(1)).values():
                unit = [x.tobytes() for x in unit + 0.0]  # -0.0 becomes 0.0
                yield pa.RecordBatch.from_arrays([
                    b.column(0).take(pa.array(at)), pa.array(unit, pa.binary()),
                    pa.array([hashlib.sha256(x).digest() for x in unit], pa.binary()),
                ], ["row", "unit", "digest"])

    return rows.mapInArrow(run, "row long, unit binary, digest binary")


def hashed(distinct: DataFrame, tables: int, projections: int, width: float, seed: int) -> DataFrame:
    """Add ``numbers`` and ``buckets``, the bucket in each table as bytes and as an array, to ``row``, ``copies`` and ``unit``."""
    most = max(1, (1 << 22) // (tables * projections))  # rows projected at a time

    def run(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, most):
                b = whole.slice(start, most)
                vectors = [np.frombuffer(x) for x in b.column(2).to_pylist()]
                sizes = np.array([len(x) for x in vectors])
                numbers = np.empty((len(vectors), tables), np.int32)
                for size in np.unique(sizes):
                    at = np.flatnonzero(sizes == size)
                    numbers[at] = bucket_numbers(np.array([vectors[i] for i in at]), tables, projections, width, seed)
                yield pa.RecordBatch.from_arrays(
                    [*b.columns, pa.array([x.tobytes() for x in numbers], pa.binary()), pa.array(list(numbers), pa.list_(pa.int32()))],
                    ["row", "copies", "unit", "numbers", "buckets"])

    return distinct.select("row", "copies", "unit").mapInArrow(
        run, "row long, copies long, unit binary, numbers binary, buckets array<int>")


def compare(tasks: DataFrame, cosine: float) -> DataFrame:
    """Per task and vector: ``links`` (copies of others, in pairs that no earlier table has) and ``other``, a vector it is connected to."""

    def run(batches):
        for t, starts in whole_runs(batches, 3):
            n = t.num_rows
            end = np.repeat([*starts[1:], n], np.diff([*starts, n]))
            table = t.column("bucket").to_numpy() >> 32
            block, row = t.column("block").to_numpy(), t.column("row").to_numpy()
            across = t.column("first").to_numpy() != t.column("second").to_numpy()
            copies = t.column("copies").to_numpy()
            unit = [np.frombuffer(x) for x in t.column("unit").to_pylist()]
            numbers = np.frombuffer(b"".join(t.column("numbers").to_pylist()), np.int32).reshape(n, -1)
            sizes = np.array([len(x) for x in unit])
            wide = np.zeros((n, sizes.max()))
            for i, x in enumerate(unit):
                wide[i, :len(x)] = x
            links, root, pairs = np.zeros(n, np.int64), np.arange(n), []
            left = np.flatnonzero(np.arange(n) + 1 < end)
            lag = 1
            while len(left):  # every two rows of a run stand some lag apart
                for i in np.array_split(left, 1 + len(left) // 20_000):
                    j = i + lag
                    ok = (~across[i] | (block[i] != block[j])) & (sizes[i] == sizes[j])
                    i, j = i[ok], j[ok]
                    ok = (numbers[i] == numbers[j]).argmax(axis=1) == table[i]
                    i, j = i[ok], j[ok]
                    ok = np.einsum("ij,ij->i", wide[i], wide[j]) >= cosine
                    i, j = i[ok], j[ok]
                    np.add.at(links, i, copies[j])
                    np.add.at(links, j, copies[i])
                    new = root[i] != root[j]
                    pairs.append((i[new], j[new]))
                    np.minimum.at(root, j[new], root[i[new]])
                lag += 1
                left = left[left + lag < end[left]]
            if pairs:
                i, j = map(np.concatenate, zip(*pairs))
                while (root[i] != root[j]).any():  # all pairs count until the end, as a root may still change
                    a, b = root[i], root[j]
                    least = np.minimum(a, b)
                    np.minimum.at(root, a, least)
                    np.minimum.at(root, b, least)
                    root = root[root]
            some = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[some]), pa.array(row[root[some]]), pa.array(links[some])], ["row", "other", "links"])

    keys = ["bucket", "first", "second"]
    return by_task(tasks.select(*keys, "block", "row", "copies", "unit", "numbers"), keys).mapInArrow(run, "row long, other long, links long")


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE,
                 width: float = WIDTH, seed: int = 1) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    Returns one row per input row: ``id_col``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links, itself included)
    and ``kept`` (whether that is its own). Vectors that are null, zero, or hold
    null or non-finite parts link with nothing; so do vectors of different
    sizes. Repeated rows count as vectors of their own, and equal vectors always
    link. No other link lies below the threshold; a pair exactly on it is found
    with a probability of at least 0.93, and nearer pairs with more.

    A pair is counted only in the first table in which it shares a bucket, so
    counts are exact without a list of all pairs.
    """
    rows = written(vectors.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(vector_col).alias("vector")), "vectors")
    found = written(units(rows.select("row", "vector")), "unit-vectors")
    classes = written(found.groupBy("digest").agg(F.min("row").alias("first"), F.count("*").alias("copies")), "distinct-vectors")
    tables, projections = plan(classes.count(), cosine, width)
    distinct = found.join(classes.select(F.col("first").alias("row"), "copies"), "row")
    distinct = written(hashed(distinct, tables, projections, width, seed), "hashed-vectors")
    members = distinct.select("row", F.posexplode("buckets").alias("table", "number")).select(
        "row", F.lit(1).alias("one"), (F.shiftleft(F.col("table").cast("long"), 32) + F.col("number")).alias("bucket"))
    tasks = pair_tasks(members, "bucket", "row", "one", BLOCK_VECTORS).join(distinct.select("row", "copies", "unit", "numbers"), "row")
    links = written(compare(tasks, cosine), "vector-links")
    roots = components(links.select(F.col("row").alias("a"), F.col("other").alias("b"))).withColumnRenamed("a", "first")
    counts = links.groupBy(F.col("row").alias("first")).agg(F.sum("links").alias("links"))
    linked = written(classes.join(counts, "first", "left").join(roots, "first", "left").select(
        "digest", F.coalesce("root", "first").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "linked-vectors")
    named = found.select("row", "digest").join(linked, "digest").select("row", "n_links", "root")
    named = rows.select("id", "row").join(named, "row", "left")
    named = written(named.withColumn("root", F.coalesce("root", "row")), "vector-roots")
    least = named.groupBy("root").agg(F.min("id").alias("component_id"))
    return named.join(written(least, "least-ids"), "root").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
