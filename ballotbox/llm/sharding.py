"""Balanced shards by label propagation.

Documents with equal texts form a group, which stays whole if any shard can hold
it. Groups may be linked to others, as near copies are. In each round, every
group looks at the shards of its neighbours and wants to move to the one that
holds most of them; of the moves between two shards as many are granted as come
the other way, and as fit into the room that is left. Then quotas by group size
say how many groups each shard takes, and unlinked documents fill the places
left, so shards are exactly even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox.llm.common import numbered_within, written

SHARDS = 8
#: Rounds in which linked groups may move.
ROUNDS = 12
#: Rows that one task numbers at a time.
ROWS_PER_BUCKET = 2_000


def quotas(wishes: dict[tuple[int, int], int], share: list[int], own: bool = True) -> list[tuple[int, int, int, int, int]]:
    """Which links stay whole, and where: (``wish``, ``size``, ``start``, ``end``, ``home``).

    ``wishes`` counts the links by the shard they wish for and their size; those
    numbered from ``start`` to before ``end`` go to ``home``. Larger links choose
    first. They get their wish if there is room (and ``own`` is set), otherwise
    the fullest shard that can hold them. Room for links larger than any shard is
    set aside from the last shard on.
    """
    room = list(share)
    huge = sum(size * n for (_, size), n in wishes.items() if size > max(share))
    for s in reversed(range(len(room))):
        aside = min(huge, room[s])
        room[s], huge = room[s] - aside, huge - aside
    granted = []
    for (wish, size), n in sorted(wishes.items(), key=lambda x: (-x[0][1], x[0][0])):
        start = 0
        for s in sorted(range(len(room)), key=lambda s: (not own or s != wish, room[s])):
            if (taken := min(n - start, room[s] // size)) > 0:
                granted.append((wish, size, start, start + taken, s))
                start, room[s] = start + taken, room[s] - taken * size
    return granted


def allowed_moves(flows: dict[tuple[int, int], int], load: dict[int, int], share: list[int]) -> dict[tuple[int, int], float]:
    """The part of the rows wanting to move between each two shards that may: what comes the other way, and the room left."""
    wanted = {to: sum(n for (_, b), n in flows.items() if b == to) for _, to in flows}
    room = {to: max(0, share[to] - load.get(to, 0)) / n for to, n in wanted.items()}
    return {(a, b): min(1.0, flows.get((b, a), 0) / n + room[b]) for (a, b), n in flows.items()}


def moved_to_neighbours(groups: DataFrame, near: DataFrame, share: list[int], rounds: int) -> DataFrame:
    """``groups`` (``link``, ``size``, ``wish``) after up to ``rounds`` rounds of moving to their neighbours' shards.

    ``near`` has ``link``, ``other`` and ``n``, how many links join the two, in both
    directions. About half of the groups may move in a round, or neighbours would
    change places for ever.
    """
    shards = len(share)
    for turn in range(rounds):
        there = groups.select(F.col("link").alias("other"), F.col("wish").alias("to"))
        pull = near.join(there, "other").groupBy("link", "to").agg(F.sum("n").alias("n"))
        best = pull.groupBy("link").agg(F.max(F.struct("n", F.xxhash64("to", F.lit(turn)).alias("tie"), "to")).alias("best"))
        stay = pull.select("link", F.col("to").alias("wish"), F.col("n").alias("stay"))
        wants = groups.join(written(best, "neighbour-shards"), "link", "left").join(stay, ["link", "wish"], "left")
        better = F.coalesce(F.col("best.n") > F.coalesce("stay", F.lit(0)), F.lit(False))
        wants = written(wants.select("link", "size", "wish", F.when(better, F.col("best.to")).otherwise(F.col("wish")).alias("to")), "shard-moves")
        flows = {(r["wish"], r["to"]): r["n"] for r in wants.groupBy("wish", "to").agg(F.sum("size").alias("n")).collect()}  # shards squared at most
        load = {s: sum(n for (a, _), n in flows.items() if a == s) for s in range(shards)}
        moves = {k: n for k, n in flows.items() if k[0] != k[1]}
        if not moves:
            return groups
        granted = F.create_map(*[F.lit(x) for (a, b), part in allowed_moves(moves, load, share).items() for x in (a * shards + b, part)])
        draw = F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(1 << 30)) / float(1 << 29)  # up to 2
        goes = (F.col("wish") != F.col("to")) & (draw < F.element_at(granted, F.col("wish") * shards + F.col("to")))
        groups = wants.select("link", "size", F.when(goes, F.col("to")).otherwise(F.col("wish")).alias("wish"))
    return written(groups, "moved-groups")


def propagate(rows: DataFrame, share: list[int], buckets: int, near: DataFrame | None = None, rounds: int = ROUNDS) -> DataFrame:
    """``link``, ``size_of_link`` and ``home`` of every group; ``home`` is null if no shard can hold all its rows.

    ``rows`` has ``link`` and ``shard`` (where a row starts). Members are counted
    per link and shard, so a group of any size costs one row per shard, never a
    pair. Rows alone in their group count only if ``near`` links them to others.
    """
    held = rows.where("link IS NOT NULL").groupBy("link", "shard").count()
    most = F.max(F.struct("count", F.xxhash64("link", "shard").alias("tie"), "shard"))
    links = held.groupBy("link").agg(F.sum("count").alias("size"), most.alias("most")).select("link", "size", F.col("most.shard").alias("wish"))
    if near is None:
        links = written(links.where("size > 1"), "link-wishes")
    else:
        linked = near.select("link", F.lit(True).alias("near")).distinct()
        links = links.join(linked, "link", "left").where("size > 1 OR near").drop("near")
        links = moved_to_neighbours(written(links, "link-wishes"), near, share, rounds)
    wishes = {(r["wish"], r["size"]): r["count"] for r in links.groupBy("wish", "size").count().collect()}  # few sizes are large
    plans = [quotas(wishes, share, own) for own in (True, False)]
    granted = max(plans, key=lambda plan: sum(size * (end - start) for _, size, start, end, _ in plan))
    table = rows.sparkSession.createDataFrame(granted, "wish int, size long, start long, end long, home int")
    bucket = F.pmod(F.xxhash64("link"), F.lit(buckets))
    numbered = numbered_within(links.withColumn("bucket", bucket), ["wish", "size"], ["link"], "bucket", "number").alias("l")
    here = F.expr("l.wish = q.wish AND l.size = q.size AND l.number >= q.start AND l.number < q.end")
    return written(numbered.join(F.broadcast(table.alias("q")), here, "left").select("link", F.col("l.size").alias("size_of_link"), "home"), "link-shards")


def balanced(rows: DataFrame, shards: int = SHARDS, near: DataFrame | None = None) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``rows``, which have a unique ``row`` and a ``link`` (null: linked to nothing).

    ``near`` links values of ``link`` with others (see ``moved_to_neighbours``). Shard sizes differ by one row at most; slots are gapless from 0. An empty
    table gives an empty result.
    """
    total = rows.count()
    share = [total // shards + (s < total % shards) for s in range(shards)]
    buckets = 1 + total // (shards * ROWS_PER_BUCKET)
    start = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")
    homes = propagate(rows.select("link", start.alias("shard")), share, buckets, near)

    # Rows are numbered in lots: those at home in each shard, those of links that fit nowhere, and the unlinked in as many lots as shards.
    cut = F.col("size_of_link").isNotNull() & F.col("home").isNull()
    lot = F.when(cut, shards).otherwise(F.coalesce("home", start + shards + 1))
    parts = 1 + F.floor(F.coalesce("size_of_link", F.lit(0)) * shards / ROWS_PER_BUCKET)  # a large link is numbered in parts
    bucket = F.struct(
        F.when(cut, -F.col("size_of_link")).otherwise(F.pmod(F.xxhash64(F.coalesce("link", "row"), F.lit(1)), F.lit(buckets))).alias("at"),
        F.when(cut, F.col("link")).otherwise(0).alias("of"), F.pmod(F.xxhash64("row", F.lit(1)), parts).alias("part"))
    placed = written(rows.join(homes, "link", "left").select(*rows.columns, lot.alias("lot"), bucket.alias("bucket")), "shard-lots")
    load = {r["lot"]: r["count"] for r in placed.groupBy("lot").count().collect()}  # two rows per shard
    numbered = numbered_within(placed, ["lot"], ["row"], "bucket", "number")

    first, before = {}, 0  # rows without a home are numbered over all their lots; free places likewise, from the last shard on
    for x in range(shards, 2 * shards + 1):
        first[x] = before
        before += load.get(x, 0)
    offset = F.create_map(*[F.lit(x) for pair in first.items() for x in pair])
    place = F.col("number") + F.element_at(offset, F.col("lot"))
    to, slot, filled = F.lit(None).cast("int"), F.lit(None).cast("long"), 0
    for s in reversed(range(shards)):
        taken = load.get(s, 0)
        inside = (place >= filled) & (place < filled + share[s] - taken)
        to, slot = F.when(inside, s).otherwise(to), F.when(inside, place - filled + taken).otherwise(slot)
        filled += share[s] - taken
    home = F.col("lot") < shards
    return numbered.select(
        *rows.columns, F.when(home, F.col("lot")).otherwise(to).cast("int").alias("shard"),
        F.when(home, F.col("number")).otherwise(slot).cast("long").alias("slot"))


def shard_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS,
                    links: DataFrame | None = None) -> DataFrame:
    """Deal documents out to ``shards`` shards of equal row counts, equal texts together and linked documents mostly so.

    ``links`` has columns ``a`` and ``b`` with ids of documents that belong
    together, in either direction; unknown ids and repeats are fine.

    Returns one row per input row: ``id_col``, ``size`` (UTF-8 bytes of the text
    plus 1), ``text_crc32``, ``law`` (``rows``: counts are at most one apart),
    ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard`` (null:
    rows are not placed by their key). A null text has no bytes. Repeated rows
    are placed one by one.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = written(docs.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), (F.length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("link")), "shard-rows")
    near = None
    if links is not None:
        group = rows.select("id", "link").distinct()
        ends = links.select("a", "b").join(group.toDF("a", "link"), "a").join(group.toDF("b", "other"), "b").where("link <> other")
        near = ends.select("link", "other").unionByName(ends.select(F.col("other").alias("link"), F.col("link").alias("other")))
        near = written(near.groupBy("link", "other").agg(F.count("*").alias("n")), "group-links")
    return balanced(rows, shards, near).select(
        F.col("id").alias(id_col), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def cut_links(placed: DataFrame) -> DataFrame:
    """One row: ``linked`` rows that share their link, and ``cut``, those outside the shard that holds most of it."""
    held = placed.where("link IS NOT NULL").groupBy("link", "shard").count()
    links = held.groupBy("link").agg(F.sum("count").alias("size"), F.max("count").alias("most")).where("size > 1")
    return links.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("linked"), F.coalesce(F.sum(F.expr("size - most")), F.lit(0)).alias("cut"))


def cut_between(placed: DataFrame, links: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row: how many ``links`` (``a``, ``b``) there are between documents of ``placed``, and how many of them are ``cut``."""
    shard = placed.select(id_col, "shard")
    ends = links.join(shard.toDF("a", "_from"), "a").join(shard.toDF("b", "_to"), "b")
    return ends.agg(F.count("*").alias("links"), F.count_if(F.col("_from") != F.col("_to")).alias("cut"))
