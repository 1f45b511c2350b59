"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotbox.session import new_work_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and values that depend on task order (row numbers) are fixed from here on.
    Totals per key that are joined back to their rows are written first as well:
    Spark splits a hot key in a join only if both sides are plain shuffles.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(docs: DataFrame, id_col: str) -> tuple[DataFrame, str]:
    """``docs`` written with a key, and the key's name: id and row number, which tell repeated rows apart and sort by id first."""
    key = "_key"
    while key in map(str.lower, docs.columns):
        key = f"_{key}"
    return written(docs.withColumn(key, F.struct(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"))), "keyed-rows"), key


def only_rows(keyed: DataFrame, key: str, kept: DataFrame) -> DataFrame:
    """The rows of ``with_row_key`` whose ``key`` is in ``kept``, without that column."""
    numbers = kept.select(F.col(f"{key}.row").alias("kept_row"))
    return keyed.join(numbers, keyed[key]["row"] == numbers["kept_row"], "left_semi").drop(key)


def count_by_bucket(df: DataFrame, keys: list[str], bucket: str) -> DataFrame:
    """Per key and bucket, how many rows of the key lie in earlier buckets (``before``).

    With ``row_number`` inside (key, bucket) this numbers the rows of each key
    from 0 without sorting a whole key in one task. The counts table has one row
    per key and bucket, so the running sum over it is small.
    """
    counts = df.groupBy(*keys, bucket).agg(F.count("*").alias("_n"))
    order = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(*keys, bucket, F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("before"))


def numbered_within(df: DataFrame, keys: list[str], order: list[str], bucket: str, name: str) -> DataFrame:
    """Add ``name``: the row's number within its key, gapless from 0, by (bucket, order)."""
    before = count_by_bucket(df, keys, bucket)
    inside = Window.partitionBy(*keys, bucket).orderBy(*order)
    return (
        df.withColumn("_inside", F.row_number().over(inside) - 1)
        .join(before, [*keys, bucket])
        .withColumn(name, (F.col("_inside") + F.col("before")).cast("long"))
        .drop("_inside", "before")
    )


def slices(batch: pa.RecordBatch, column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts hold about ``most`` bytes, so that memory stays bounded for long texts."""
    start = size = 0
    for i, x in enumerate(batch.column(batch.schema.get_field_index(column))):
        size += x.as_buffer().size if x.is_valid else 0
        if size > most:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def pair_tasks(members: DataFrame, group: str, node: str, size: str, most: int) -> DataFrame:
    """Deal the members of each group out to tasks in which every two of them meet.

    A group whose sizes add up to no more than ``most`` is one task. A larger one
    is cut into blocks, and each two blocks make a task, so no task holds more
    than about two blocks however large the group is. Groups of one member go.
    Adds ``first`` and ``second`` (the task's blocks) and ``block`` (the member's).
    """
    totals = members.groupBy(group).agg(F.count("*").alias("_n"), F.ceil(F.sum(size) / most).cast("int").alias("_blocks"))
    dealt = members.join(written(totals.where("_n > 1").drop("_n"), "group-sizes"), group)
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(node), F.greatest("_blocks", F.lit(1))).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.greatest("_blocks", F.lit(1)) - 1)))
    return dealt.withColumns(
        {"first": F.least("block", "_other"), "second": F.greatest("block", "_other")}).drop("_blocks", "_other")


def by_task(dealt: DataFrame, keys: list[str]) -> DataFrame:
    """Bring the rows of each task together, one task after the other, for ``runs_of``."""
    return dealt.repartition(*keys).sortWithinPartitions(*keys)


def whole_runs(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[pa.Table, list[int]]]:
    """Tables of whole runs of rows that agree in the first ``n_keys`` integer columns, and where each run starts."""
    kept: list[pa.RecordBatch] = []  # rows of the last run, which may go on in the next batch
    last = None
    for b in batches:
        if not b.num_rows:
            continue
        keys = np.column_stack([b.column(i).to_numpy() for i in range(n_keys)])
        starts = (np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist()
        held = sum(x.num_rows for x in kept)
        fresh = [] if kept and (keys[0] == last).all() else [held]
        cut = starts[-1] if starts else 0
        if kept and (starts or fresh):
            yield pa.Table.from_batches([*kept, b.slice(0, cut)]), [0, *(x for x in fresh if cut), *(held + x for x in starts[:-1])]
            kept = []
        elif starts:
            yield pa.Table.from_batches([b.slice(0, cut)]), [0, *starts[:-1]]
        kept.append(b.slice(cut))
        last = keys[-1]
    if kept:
        yield pa.Table.from_batches(kept), [0]


def runs_of(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.Table]:
    """The runs of ``whole_runs`` one by one."""
    for table, starts in whole_runs(batches, n_keys):
        for start, stop in zip(starts, [*starts[1:], table.num_rows]):
            yield table.slice(start, stop - start)
