"""Order-dependent computations that never funnel a whole table into one task.

Running counters over arrival order ("votes so far", "titles so far") and
per-title cumulative sums are the heart of the job. A plain
``Window.orderBy("seq")`` moves every row into a single task, and
``Window.partitionBy("title_id")`` moves every vote of a popular title into
one task. Both are avoided the same way:

1. Cut the order key into buckets of fixed width (a pure function of the row,
   so every branch of a plan agrees on it).
2. Total each (key, bucket) group with a partial/final aggregate. This table
   has at most one row per non-empty group.
3. Prefix-sum the totals over buckets per key. For a global counter this is a
   table of one row per bucket, bounded by the chosen width, and is broadcast.
4. Join the offsets back and finish with a window partitioned by
   (key, bucket), so a hot title is spread over all of its buckets.

Values carried from the previous or next row of the same key (``lags`` and
``leads``) cross bucket borders through the same small table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
DEFAULT_ROWS_PER_BUCKET = 1 << 20
MAX_BUCKETS = 1 << 20


@dataclass(frozen=True)
class Buckets:
    """How an integral order column is cut into buckets.

    The column is cut into equal ranges of ``width`` from ``origin``. A range
    holding far more rows than its share (a burst of dense values) is cut
    again, between the least and greatest value it actually holds, into
    sub-ranges sized to hold about a share each; one more level does the same
    inside overfull sub-ranges. ``levels[d]`` lists (range start, sub-range
    origin, sub-range width) for depth d. The bucket is the path (range,
    sub-range, ...), which orders like the column itself and depends on the
    row's value only, so every branch of a plan agrees on it.

    ``tasks`` is the least number of tasks for which no task has to hold too many
    rows, or 0 where one for each core is enough.
    """

    origin: int
    width: int
    levels: tuple[tuple[tuple[int, int, int], ...], ...] = ()
    tasks: int = 0

    def _path(self, column: str) -> tuple[list[Column], Column, Column]:
        value = F.col(column)
        top = F.expr(f"(`{column}` - {int(self.origin)}) div {int(self.width)}")
        parts = [top]
        start = top * F.lit(int(self.width)) + F.lit(int(self.origin))
        depth = F.lit(0)
        refined = F.lit(True)
        for level in self.levels:
            origins = F.create_map(*[F.lit(x).cast("long") for s, o, _ in level for x in (s, o)])
            widths = F.create_map(*[F.lit(x).cast("long") for s, _, w in level for x in (s, w)])
            o = F.when(refined, F.element_at(origins, start))
            w = F.when(refined, F.element_at(widths, start))
            index = ((value - o) / w).cast("long")
            parts.append(F.coalesce(index, F.lit(0).cast("long")))
            start = F.when(w.isNotNull(), o + index * w).otherwise(start)
            depth = F.when(w.isNotNull(), depth + 1).otherwise(depth)
            refined = w.isNotNull()
        return parts, start, depth

    def of(self, column: str) -> Column:
        parts = self._path(column)[0]
        if len(parts) == 1:
            return parts[0]
        return F.struct(*[p.alias(f"b{i}") for i, p in enumerate(parts)])

    def leaves(self, column: str) -> tuple[Column, Column]:
        """(start, depth) of the deepest range holding the row."""
        _, start, depth = self._path(column)
        return start, depth


MAX_LEVELS = 2
MAX_REFINED = 4096


def as_buckets(width: int | Buckets) -> Buckets:
    return width if isinstance(width, Buckets) else Buckets(0, int(width))


def suggest_bucket_width(
    df: DataFrame,
    column: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    min_buckets: int | None = None,
) -> Buckets:
    """Plan buckets for ``column`` from its range, row count and histogram.

    Reads only that column. Results never depend on the buckets, only how the
    work is spread: about ``rows_per_bucket`` rows per bucket, at least
    ``min_buckets`` buckets (default: four per core) and at most
    ``MAX_BUCKETS`` top-level ranges so the global offset table stays small
    enough to broadcast. Ranges holding more than four times their share are
    cut again (see ``Buckets``).
    """
    stats = df.agg(
        F.min(column).alias("lo"), F.max(column).alias("hi"), F.count(F.lit(1)).alias("n")
    ).first()
    if stats is None or stats["n"] == 0 or stats["lo"] is None:
        return Buckets(0, 1)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if min_buckets is None:
        min_buckets = 4 * cores
    n, lo, hi = int(stats["n"]), int(stats["lo"]), int(stats["hi"])
    buckets = min(max(min_buckets, -(-n // rows_per_bucket)), MAX_BUCKETS)
    width = max(1, -(-(hi - lo + 1) // buckets))
    share = max(1, -(-n // buckets))
    tasks = -(-n // rows_per_bucket)
    tasks = tasks if tasks > cores else 0
    plan = Buckets(lo, width, tasks=tasks)
    values = df.select(column)
    for _ in range(MAX_LEVELS):
        start, depth = plan.leaves(column)
        hot = (
            values.select(start.alias("s"), depth.alias("d"), F.col(column).alias("v"))
            .groupBy("s", "d")
            .agg(F.count(F.lit(1)).alias("c"), F.min("v").alias("lo"), F.max("v").alias("hi"))
            .filter((F.col("c") > 4 * share) & (F.col("hi") > F.col("lo")))
            .orderBy(F.col("c").desc())
            .limit(MAX_REFINED)
            .collect()
        )
        if not hot:
            break
        levels = [list(level) for level in plan.levels]
        for r in hot:
            d = int(r["d"])
            if d >= MAX_LEVELS:
                continue
            while len(levels) <= d:
                levels.append([])
            extent = int(r["hi"]) - int(r["lo"]) + 1
            parts = min(-(-int(r["c"]) // share), extent)
            levels[d].append((int(r["s"]), int(r["lo"]), max(1, -(-extent // parts))))
        plan = Buckets(lo, width, tuple(tuple(sorted(level)) for level in levels), tasks)
    return plan


def order_value(order: Sequence[str]) -> Column:
    """The order key as one comparable value: the column itself, or a struct of several."""
    return F.col(order[0]) if len(order) == 1 else F.struct(*order)


def min_key(order: Sequence[str]) -> Column:
    """Smallest order key as a struct of the order columns.

    A single column is aggregated as itself, which keeps the aggregate
    hash-based; only composite keys need the struct comparison.
    """
    if len(order) == 1:
        return F.struct(F.min(order[0]).alias(order[0]))
    return F.min(F.struct(*order))


def max_key(order: Sequence[str]) -> Column:
    """Greatest order key as a struct of the order columns (see ``min_key``)."""
    if len(order) == 1:
        return F.struct(F.max(order[0]).alias(order[0]))
    return F.max(F.struct(*order))


def bucket_of(column: str, width: int | Buckets) -> Column:
    """Monotone bucket of an integral, non-negative order column."""
    return as_buckets(width).of(column)


def spread(df: DataFrame, tasks: int, *columns: str) -> DataFrame:
    """Deal ``df`` out by ``columns`` to at least so many tasks; with 0, Spark decides.

    Spark joins small partitions by their compressed size. Counters and ids in
    order compress so well that a task would get millions of rows, and spill them.
    """
    if not tasks:
        return df
    return df.repartition(max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *columns)


def ordered_scan(
    df: DataFrame,
    order: Sequence[str],
    width: int | Buckets,
    keys: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    lags: Sequence[str] = (),
    leads: Sequence[str] = (),
) -> DataFrame:
    """Add running sums and neighbour values over rows ordered by ``order``.

    * ``sums``: name -> value; adds the cumulative sum of the value over the
      rows of the same ``keys`` up to and including this row.
    * ``lags``: for each column c adds ``prev_c``, c of the previous row of
      the same keys (null for the first row).
    * ``leads``: for each column c adds ``next_c``, c of the next row of the
      same keys (null for the last row).

    ``order[0]`` must be integral; it is bucketed by ``width``. Rows equal in
    every order column are numbered in an arbitrary but consistent order.
    """
    sums = dict(sums or {})
    keys = list(keys)
    order = list(order)
    names = list(sums)
    grp = [*keys, BUCKET]
    d = df.select(
        "*",
        bucket_of(order[0], width).alias(BUCKET),
        *[sums[n].alias(f"_v{i}") for i, n in enumerate(names)],
    )
    order_key = order_value(order)
    aggs = [F.sum(f"_v{i}").alias(f"_t{i}") for i in range(len(names))]
    if lags:
        aggs += [F.max_by(c, order_key).alias(f"_last{i}") for i, c in enumerate(lags)]
    if leads:
        aggs += [F.min_by(c, order_key).alias(f"_first{i}") for i, c in enumerate(leads)]
    if not aggs:
        aggs.append(F.count(F.lit(1)).alias("_n"))
    per_group = d.groupBy(*grp).agg(*aggs)

    over_buckets = Window.partitionBy(*keys).orderBy(BUCKET)
    before = over_buckets.rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [F.coalesce(F.sum(f"_t{i}").over(before), F.lit(0)).alias(f"_o{i}") for i in range(len(names))]
    offset_cols += [F.lag(f"_last{i}").over(over_buckets).alias(f"_prev{i}") for i in range(len(lags))]
    offset_cols += [F.lead(f"_first{i}").over(over_buckets).alias(f"_next{i}") for i in range(len(leads))]
    offsets = per_group.select(*grp, *offset_cols)
    if not keys:
        # One row per bucket, capped by MAX_BUCKETS through the width choice.
        offsets = F.broadcast(offsets)
    # Whole buckets are dealt out unevenly unless there are more tasks than buckets.
    joined = spread(d, as_buckets(width).tasks * (1 if keys else 4), *grp).join(offsets, grp)

    within = Window.partitionBy(*grp).orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = [F.col(c) for c in df.columns]
    out += [(F.col(f"_o{i}") + F.sum(f"_v{i}").over(running)).alias(n) for i, n in enumerate(names)]
    if lags:
        first_in_group = F.lag(F.lit(1)).over(within).isNull()
        out += [F.when(first_in_group, F.col(f"_prev{i}")).otherwise(F.lag(c).over(within)).alias(f"prev_{c}") for i, c in enumerate(lags)]
    if leads:
        last_in_group = F.lead(F.lit(1)).over(within).isNull()
        out += [F.when(last_in_group, F.col(f"_next{i}")).otherwise(F.lead(c).over(within)).alias(f"next_{c}") for i, c in enumerate(leads)]
    return joined.select(*out)


def counts_up_to(
    events: DataFrame,
    queries: DataFrame,
    order: Sequence[str],
    width: int | Buckets,
    weights: Mapping[str, str],
    keys: Sequence[str] = (),
    query_weights: Mapping[str, int] | None = None,
) -> DataFrame:
    """For each query row, sum event weights over events ordered at or before it.

    ``events`` has the ``order`` columns and one column per weight;
    ``queries`` has the ``order`` columns plus any payload columns. Events
    that tie with a query in every order column count as before it.
    ``query_weights`` gives query rows a constant weight of their own (a query
    then counts itself and the queries before it). With
    ``keys``, only events of the same key count. Only the keys, order
    columns, weights and query payload are shuffled.
    """
    order = list(order)
    keys = list(keys)
    payload = [c for c in queries.columns if c not in order and c not in keys]
    wcols = list(weights.values())
    ev = events.select(
        *keys,
        *order,
        F.lit(0).alias("_kind"),
        *[F.col(c).cast("long").alias(c) for c in wcols],
        *[F.lit(None).cast(queries.schema[c].dataType).alias(c) for c in payload],
    )
    query_weights = dict(query_weights or {})
    qs = queries.select(
        *keys,
        *order,
        F.lit(1).alias("_kind"),
        *[F.lit(query_weights.get(c, 0)).cast("long").alias(c) for c in wcols],
        *payload,
    )
    scanned = ordered_scan(
        ev.unionByName(qs),
        [*order, "_kind"],
        width,
        keys=keys,
        sums={name: F.col(c) for name, c in weights.items()},
    )
    return scanned.filter(F.col("_kind") == 1).select(*keys, *order, *payload, *weights.keys())


def rank_all(
    df: DataFrame, order: Sequence[Column], rank_col: str = "rank", rank_type: str = "int"
) -> DataFrame:
    """Number all rows 1..n in the given order without a single-task window.

    The rows are range-partitioned and sorted, then checkpointed so partition
    boundaries are stable. Each partition's row count gives its offset (one
    small row per partition), and a row's rank is its partition offset plus
    its position inside the partition. The range partitioner samples the whole
    sort key, so a value shared by many rows of the first column is still
    split on the others.
    """
    from ballotbox.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = df.orderBy(*order).checkpoint(eager=True)
    tagged = sorted_rows.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_base"))
    offsets = per_part.select(
        "_part",
        "_base",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    ranked = tagged.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, (F.col("_off") + F.col("_mid") - F.col("_base") + 1).cast(rank_type)
    )
    return ranked.drop("_part", "_mid", "_base", "_off")
