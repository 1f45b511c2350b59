"""Leaderboard history: the whole board after every update that touches it.

Every update u of title t gives t a new entry, valid from u's position until
t's next update. A board is emitted at u when t's new entry qualifies or its
previous entry did; it lists the best k qualifying entries valid at u.

Joining every emission with every entry is quadratic. Instead the boards are
numbered 0, 1, 2, ... and cut into blocks of a few boards each. An entry is on
offer for a range of boards:

* a block that the range covers in part has the entry as *local*; each board
  starts and ends at most one entry, so a block has few of them;
* over a block that the range covers whole, the entry *spans* it; only the best
  k spanning entries can ever reach a board of that block.

The numbers have no gaps, or few, so blocks hold about equally many boards
however the updates that cause them are spread.

The best k spanning entries per block come from a dyadic cover: an entry
spanning blocks [lo, hi] is assigned to the O(log n) aligned power-of-two
ranges that tile [lo, hi], each range keeps its best k (a window limit that
Spark applies partially before the shuffle), and a block merges the lists of
its O(log n) enclosing ranges. A block's local entries and those k are put in
order once, and each of its boards takes its entries from that list. So only
entries are shuffled, never boards, and the work is proportional to the output.

Most entries are never among the best k. They are left out before all that:
the boards are cut into a few hundred stretches, and where k titles stay at or
above some score for a whole stretch, no entry below it is on a board there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotbox import DEFAULT_K
from ballotbox.operators.ordering import ordered_scan, suggest_bucket_width
from ballotbox.operators.ranking import board_order
from ballotbox.session import ensure_checkpoint_dir

FIELDS = ["title_id", "score", "rating_average", "vote_count", "total_votes", "title_count"]
HISTORY_COLUMNS = ["board_seq", "rank", *FIELDS]
BLOCK_BOARDS = 128
STRETCHES = 256
#: Boards of a block that are read off at a time, and blocks whose boards are handed on together.
READ_BOARDS, READ_BLOCKS = 1024, 32


def numbered_boards(entries: DataFrame, counts_rise: bool = False) -> DataFrame:
    """The updates that open a board or have an entry on offer, placed on the line of boards.

    ``entries``: one row per update with ``pos`` (unique per title, integral,
    non-negative, arrival order), ``board_seq``, the entry ``FIELDS``,
    ``qualifies`` and optionally ``can_emit``: rows with ``can_emit`` false
    (entries carried over from earlier state) are candidates and predecessors
    but open no board.

    Adds ``emits``, ``start`` (the first board that can list the entry, which is
    the row's own board if it opens one) and ``next_start`` (the first board
    after the title's next update, null if there is none). An update that takes
    a title below the threshold still ends its earlier entry.

    With ``counts_rise``, as for votes, no title ever falls below it, so entries
    that don't qualify are left out from the start, and a board's number is its
    ``pos``, which should have few gaps. If ``next_pos`` gives the ``pos`` of the
    title's next update, nothing is left to compute. Otherwise the result is
    checkpointed, as several branches of the plan read it.
    """
    emits = F.col("can_emit") if "can_emit" in entries.columns else F.lit(True)
    kept = ["pos", "board_seq", *FIELDS, "qualifies"]
    if counts_rise and "next_pos" in entries.columns:
        return entries.filter("qualifies").select(
            *kept, emits.alias("emits"), F.col("pos").alias("start"), F.col("next_pos").alias("next_start"))
    ensure_checkpoint_dir(entries.sparkSession)
    entries = (entries.filter("qualifies") if counts_rise else entries).checkpoint(eager=True)
    width = suggest_bucket_width(entries, "pos")
    if counts_rise:
        placed = entries.select(*kept, emits.alias("emits"), F.col("pos").alias("start"))
    else:
        updates = ordered_scan(entries, ["pos"], width, keys=["title_id"], lags=["qualifies"])
        emits = emits & (F.col("qualifies") | F.coalesce(F.col("prev_qualifies"), F.lit(False)))
        live = updates.withColumn("emits", emits).filter(F.col("emits") | F.col("qualifies")).select(*kept, "emits")
        counted = ordered_scan(live, ["pos"], width, sums={"start": F.col("emits").cast("long")})
        placed = counted.withColumn("start", F.col("start") - F.col("emits").cast("long"))
    return ordered_scan(placed, ["pos"], width, keys=["title_id"], leads=["start"]).checkpoint(eager=True)


def floors(entries: DataFrame, last: int, stretch: int, k: int) -> list[float]:
    """For each stretch of so many boards up to board ``last``, a score that the best k entries never fall below in it.

    It is the k-th best of the titles' lowest scores, over the titles that have an entry on offer all through the
    stretch, and minus infinity where fewer than k have one.
    """
    end = F.least(F.coalesce("next_start", F.lit(last + 1)), F.lit(last + 1))
    pieces = entries.filter(F.col("score").isNotNull()).select("title_id", "score", "start", end.alias("end")).select(
        "*", F.explode(F.sequence(F.expr(f"start div {stretch}"), F.expr(f"(end - 1) div {stretch}"))).alias("part"))
    first, behind = F.col("part") * stretch, F.least((F.col("part") + 1) * stretch, F.lit(last + 1))
    lowest = (
        pieces.groupBy("part", "title_id")
        .agg(F.min("score").alias("score"), F.sum(F.least("end", behind) - F.greatest("start", first)).alias("boards"))
        .filter(F.col("boards") == behind - first)
    )
    best = Window.partitionBy("part").orderBy(F.col("score").desc())
    kth = lowest.withColumn("_r", F.row_number().over(best)).filter(F.col("_r") <= k).filter(F.col("_r") == k)
    found = {r["part"]: r["score"] for r in kth.select("part", "score").collect()}  # at most STRETCHES rows
    return [found.get(part, float("-inf")) for part in range(last // stretch + 1)]


def contenders(entries: DataFrame, last: int, k: int, block_boards: int = BLOCK_BOARDS) -> DataFrame:
    """The ``entries`` without most of those that are not among the best k on any board up to ``last``."""
    entries = entries.filter(F.col("start") <= last)
    stretch = max(block_boards, -(-(last + 1) // STRETCHES))
    if last < stretch:
        return entries
    least = F.array(*[F.lit(x).cast("float") for x in floors(entries, last, stretch, k)])
    head = F.expr(f"start div {stretch}").cast("int")
    tail = F.coalesce(F.least(F.expr(f"(next_start - 1) div {stretch}"), F.lit(last // stretch)), F.lit(last // stretch)).cast("int")
    reaches = F.exists(F.slice(least, head + 1, tail - head + 1), lambda floor: F.col("score") >= floor)
    return entries.filter(F.coalesce(reaches, F.lit(True)))


def dyadic_cover(spanning: DataFrame, levels: int) -> DataFrame:
    """Assign each row spanning blocks [lo, hi] to the aligned ranges (l, j) tiling it.

    At level l the fully covered range indexes run from a = ceil(lo / 2^l) to
    c = floor((hi + 1) / 2^l) - 1. A range belongs to the cover when its
    sibling is not covered, which can only be the case for a or c, so each
    row yields at most two ranges per level.
    """
    per_level = spanning.select("*", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("l"))
    per_level = per_level.withColumn("_a", F.expr("shiftright(lo + shiftleft(1L, l) - 1, l)")).withColumn(
        "_c", F.expr("shiftright(hi + 1, l) - 1")
    )
    a, c = F.col("_a"), F.col("_c")
    ok = a <= c
    picks = F.array(
        F.when(ok & ((a % 2 == 1) | (a == c)), a),
        F.when(ok & (c != a) & (c % 2 == 0), c),
    )
    out = per_level.select("*", F.explode(F.filter(picks, lambda x: x.isNotNull())).alias("j"))
    return out.drop("_a", "_c", "lo", "hi")


def boards_at(
    entries: DataFrame, k: int = DEFAULT_K, block_boards: int = BLOCK_BOARDS, counts_rise: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Board rows for every emitting update, and the emissions themselves.

    ``entries`` and ``counts_rise`` as for ``numbered_boards``. Returns the board rows (``pos``,
    ``board_seq``, ``rank`` and the entry fields) and the emissions (``pos``,
    ``board_seq``); an emission whose board is empty has no rows.
    """
    placed = numbered_boards(entries, counts_rise)
    emitted = placed.filter("emits")
    return boards_of(placed, emitted, k, block_boards), emitted.select("pos", "board_seq")


def board_lists(
    placed: DataFrame, emitted: DataFrame, k: int = DEFAULT_K, block_boards: int = BLOCK_BOARDS, previous: bool = False, few: bool = False,
    keep: Callable[[DataFrame], DataFrame] = lambda offers: offers,
) -> DataFrame:
    """The boards numbered by ``start`` in the rows ``emitted``, one row each, from the entries in ``placed`` (see ``numbered_boards``).

    Adds ``entries``, the board's entries as a list in board order, to the columns of ``emitted``.
    With ``few``, only a small part of all boards is asked for, and entries are looked up for those.
    If the lists are read more than once, ``keep`` may save the blocks' offers, from which they are quickly made.
    With ``previous``, a block also covers the board before its first one, and
    ``previous`` lists the entries of the board before.

    A block's offers are put in order once. What lies behind k entries that span
    the block is on none of its boards. Each board then takes its entries from the
    short list that is left, so boards are neither shuffled nor sorted. That is done
    in numpy, for all boards of a block at once.
    """
    last = emitted.agg(F.max("start")).first()[0] or 0
    last_block = last // block_boards
    levels = max(1, last_block.bit_length())
    back = int(previous)

    on_offer = placed.filter("qualifies AND (next_start IS NULL OR start < next_start)")
    ranges = contenders(on_offer, last, k, block_boards).select(
        "start", "next_start", *FIELDS,
        F.expr(f"(start + {back + block_boards - 1}) div {block_boards}").alias("lo"),
        F.least(F.expr(f"next_start div {block_boards} - 1"), F.lit(last_block)).alias("hi"),
        F.expr(f"start div {block_boards}").alias("_head"),
        F.coalesce(F.expr(f"(next_start - {1 - back}) div {block_boards}"), F.lit(last_block)).alias("_tail"),
    )
    in_part = F.array_distinct(F.array_compact(F.array(
        F.when(F.col("_head") < F.col("lo"), F.col("_head")), F.when(F.col("_tail") > F.col("hi"), F.col("_tail")))))
    local = ranges.select("start", "next_start", *FIELDS, F.explode(in_part).alias("blk"), F.lit(0).alias("spans"))

    spanning = ranges.drop("_head", "_tail").filter(F.col("lo") <= F.col("hi"))
    node_top = (
        dyadic_cover(spanning, levels)
        .withColumn("_r", F.row_number().over(Window.partitionBy("l", "j").orderBy(*board_order())))
        .filter(F.col("_r") <= k)
        .drop("_r")
    )
    opened = emitted.withColumn("blk", F.expr(f"start div {block_boards}")).withColumnRenamed("start", "board")
    opened = opened.select("blk", *[c for c in opened.columns if c not in ("blk", "next_start", "emits", "qualifies", *FIELDS)])
    blocks = opened.select("blk").distinct()
    if few:
        local = local.join(blocks, "blk", "left_semi")
    ancestors = (
        blocks
        .select("blk", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("l"))
        .select("blk", "l", F.expr("shiftright(blk, l)").alias("j"))
    )
    span_top = ancestors.join(node_top, ["l", "j"]).select("start", "next_start", *FIELDS, "blk", F.lit(1).alias("spans"))

    in_order = Window.partitionBy("blk").orderBy(*board_order())
    end = F.coalesce("next_start", F.lit(last + 1))
    better = F.coalesce(F.sum("spans").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offers = (
        local.unionByName(span_top)
        .select("*", F.row_number().over(in_order).alias("_place"), better.alias("_better"))
        .filter(F.col("_better") < k)
        .groupBy("blk")
        .agg(F.sort_array(F.collect_list(F.struct("_place", "start", end.alias("end"), *FIELDS))).alias("_offers"))
    )

    columns = [c for c in opened.columns if c != "blk"]
    asked = opened.groupBy("blk").agg(F.collect_list(F.struct(*columns)).alias("_boards"))
    blocks = asked.join(keep(offers), "blk", "left").select("_boards", F.coalesce("_offers", F.array()).alias("_offers"))
    entries = T.ArrayType(T.StructType([placed.schema[c] for c in FIELDS]))
    lists = {"entries": 0, "previous": 1} if previous else {"entries": 0}
    schema = T.StructType([*[opened.schema[c] for c in columns], *[T.StructField(name, entries) for name in lists]])
    return blocks.mapInArrow(board_reader(columns, lists, k), schema)


def board_reader(columns: list[str], lists: dict[str, int], k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that turns blocks into their boards, one row each, with their lists of entries.

    ``lists`` names the lists and says how many boards back each looks. The
    functions are defined in here so that Spark sends them along with the tasks,
    and workers need no copy of this library.
    """

    def on_board(board: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many entries each board has, and the places of its entries: the first k of those on offer for it."""
        valid = (start <= board[:, None]) & (board[:, None] < end)
        valid &= np.cumsum(valid, axis=1, dtype=np.int32) <= k
        return valid.sum(axis=1), np.nonzero(valid)[1]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked, on_offer = batch.column("_boards"), batch.column("_offers")
            boards, offers = asked.flatten(), on_offer.flatten()
            number = boards.field("board").to_numpy()
            start, end = offers.field("start").to_numpy(), offers.field("end").to_numpy()
            entries = pa.StructArray.from_arrays([offers.field(c) for c in FIELDS], FIELDS)
            parts, b, o = [], 0, 0
            for n, m in zip(asked.value_lengths().to_pylist(), on_offer.value_lengths().to_pylist()):
                parts += [(slice(i, min(i + READ_BOARDS, b + n)), slice(o, o + m)) for i in range(b, b + n, READ_BOARDS)]
                b, o = b + n, o + m
            for first in range(0, len(parts), READ_BLOCKS):
                some = parts[first:first + READ_BLOCKS]
                rows = boards.slice(some[0][0].start, some[-1][0].stop - some[0][0].start)
                out = [rows.field(c) for c in columns]
                for back in lists.values():
                    found = [on_board(number[x] - back, start[y], end[y]) for x, y in some]
                    borders = np.concatenate([[0], *[n for n, _ in found]]).cumsum().astype(np.int32)
                    places = np.concatenate([place + y.start for (_, place), (_, y) in zip(found, some)])
                    out.append(pa.ListArray.from_arrays(pa.array(borders), entries.take(pa.array(places))))
                yield pa.RecordBatch.from_arrays(out, [*columns, *lists])

    return read


def board_rows(boards: DataFrame) -> DataFrame:
    """One row per board entry (``pos``, ``board_seq``, ``rank`` and the entry fields) of ``board_lists``."""
    return boards.select("pos", "board_seq", F.posexplode("entries").alias("_i", "_e")).select(
        "pos", "board_seq", (F.col("_i") + 1).alias("rank"), "_e.*")


def boards_of(placed: DataFrame, emitted: DataFrame, k: int = DEFAULT_K, block_boards: int = BLOCK_BOARDS) -> DataFrame:
    """The rows of the boards that the rows ``emitted`` of ``placed`` (see ``numbered_boards``) open, and of no others."""
    return board_rows(board_lists(placed, emitted, k, block_boards))


def title_rank_changes(boards: DataFrame) -> DataFrame:
    """Per board and title on it or on the board before: both ranks and the climb between them.

    ``boards`` comes from ``board_lists`` with ``previous``. The first board
    follows an empty one. ``rank`` is null for a title that has left,
    ``previous_rank`` for one that is new.
    """
    titles = F.array_distinct(F.concat("_now", "_before"))
    rank_in = lambda c: F.nullif(F.array_position(c, F.col("title_id")), F.lit(0)).cast("int")
    both = boards.select("board_seq", F.col("entries.title_id").alias("_now"), F.col("previous.title_id").alias("_before"))
    ranks = both.select("*", F.explode(titles).alias("title_id")).select(
        "board_seq", "title_id", rank_in("_now").alias("rank"), rank_in("_before").alias("previous_rank"))
    return ranks.withColumn("rank_change", F.col("previous_rank") - F.col("rank"))


def board_changes(boards: DataFrame) -> DataFrame:
    """Titles entering or leaving from one board to the next; ``boards`` as for ``title_rank_changes``."""
    now, before = F.col("entries.title_id"), F.col("previous.title_id")
    change = lambda titles, name: F.transform(titles, lambda t: F.struct(t.alias("title_id"), F.lit(name).alias("change")))
    changes = F.concat(change(F.array_except(now, before), "enter"), change(F.array_except(before, now), "exit"))
    return boards.select("board_seq", F.explode(changes).alias("_c")).select("board_seq", "_c.*")


def title_board_tenure(board_rows: DataFrame) -> DataFrame:
    """Per title: boards listing it, best rank, first and last board_seq."""
    return board_rows.groupBy("title_id").agg(
        F.count(F.lit(1)).alias("boards"),
        F.min("rank").cast("int").alias("best_rank"),
        F.min("board_seq").alias("first_board_seq"),
        F.max("board_seq").alias("last_board_seq"),
    )
