"""The tree of shared conversation beginnings, built as a burst trie.

Conversations are sequences of turns. All of them start in one container under
the root. A container that is too large bursts: the turns that its conversations
share become nodes of the trie head, and the rest is dealt out to containers by
the next turn's id. Containers that fit are sorted and swept into nodes, one
task for many containers and never one container for many tasks.

Equal conversations are one row with a count from the start, so copies never
make a container large.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotbox.llm.common import written

#: Different conversations that one container may hold.
CONTAINER_ROWS = 2_000
#: Conversation ids that are joined to one piece of text before hashing.
IDS_PER_PIECE = 256
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``ids`` and ``sizes``: each conversation's turns in order, as digests and text lengths.

    A turn's id is a digest of role and text, null being empty. Turns are ordered
    by ``turn``, null first; turns with equal numbers by their id.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn_id = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    turn = F.struct("turn", turn_id.alias("id"), F.length(text).alias("size"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.col("turns.id").alias("ids"), F.col("turns.size").alias("sizes"))


def with_shared_beginnings(sequences: DataFrame, every: int = 100, most: int = 6) -> DataFrame:
    """Let conversations start as others do: the first h turns come from conversation c - c % ``every``.

    h is the CRC-32 of the decimal id modulo ``most``; the conversation's own
    first h turns go. A missing conversation gives no turns.
    """
    first = F.col("conv_id") - F.col("conv_id") % every
    heads = sequences.where(F.col("conv_id") % every == 0).select(
        F.col("conv_id").alias("_first"), F.slice("ids", 1, most).alias("_ids"), F.slice("sizes", 1, most).alias("_sizes"))
    rows = sequences.withColumns({"_first": first, "_h": (F.crc32(F.col("conv_id").cast("string")) % most).cast("int")})

    def rebuilt(name: str):
        head = F.slice(F.coalesce(F.col(f"_{name}"), F.slice(name, 1, F.lit(0))), F.lit(1), F.col("_h"))
        return F.concat(head, F.slice(name, F.col("_h") + 1, F.size(name)))

    return rows.join(heads, "_first", "left").select("conv_id", rebuilt("ids").alias("ids"), rebuilt("sizes").alias("sizes"))


def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run of equal conversations: ``conv``, ``n`` and the digest of all their ids in order."""
    open_row, digest = None, None
    for b in batches:
        rows = []
        for ids, sizes, _, conv, n, text in zip(*(c.to_pylist() for c in b.columns)):
            if open_row and open_row[0] == ids:
                open_row[3] += n
                digest.update(b"," + text.encode())
                continue
            if open_row:
                rows.append((*open_row, digest.hexdigest()))
            open_row, digest = [ids, sizes, conv, n], hashlib.sha256(text.encode())
        yield conversation_rows(rows)
    if open_row:
        yield conversation_rows([(*open_row, digest.hexdigest())])


def conversation_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"ids": pa.list_(pa.string()), "sizes": pa.list_(pa.int32()), "conv": pa.int64(), "n": pa.int64(), "ends": pa.string()}
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))


def distinct_conversations(sequences: DataFrame) -> DataFrame:
    """Equal conversations as one row: ``ids``, ``sizes``, smallest ``conv``, count ``n`` and digest ``ends``.

    Ids are joined in pieces first, so that a conversation with very many copies
    comes to its task as few rows, which stream into the digest in order.
    """
    piece = F.floor(F.col("conv_id") / IDS_PER_PIECE)
    pieces = sequences.groupBy("ids", "sizes", piece.alias("piece")).agg(F.sort_array(F.collect_list("conv_id")).alias("members"))
    pieces = pieces.select("ids", "sizes", "piece", F.col("members")[0].alias("conv"), F.size("members").cast("long").alias("n"),
                           F.array_join(F.col("members").cast("array<string>"), ",").alias("text"))
    return pieces.repartition("ids").sortWithinPartitions("ids", "piece").mapInArrow(
        merged, "ids array<string>, sizes array<int>, conv long, n long, ends string")


def shared_turns(one: list[str], other: list[str]) -> int:
    """How many turns both begin with."""
    for i, (a, b) in enumerate(zip(one, other)):
        if a != b:
            return i
    return min(len(one), len(other))


def sweep(rows: list[tuple], top: int, parent: int | None) -> list[tuple]:
    """The nodes of one container from depth ``top`` on, in the order of ``NODE``.

    ``rows`` (ids, sizes, conv, n, ends) are sorted by ids and share the first
    ``top`` turns. Each row opens the nodes that the row before it didn't have.
    """
    conv, depth, above, n, children, leaves, saved, ends, size = range(9)
    nodes, path, before = [], [], []
    for ids, sizes, smallest, count, digest in rows:
        del path[(shared_turns(before, ids) - top + 1 if path else 0):]
        for d in range(top + len(path), len(ids) + 1):
            nodes.append([smallest, d, path[-1] if path else None, 0, 0, 0, 0, NO_ENDS, sizes[d - 1] if d else 0])
            path.append(len(nodes) - 1)
        last, before = nodes[path[-1]], ids
        last[conv], last[n], last[ends] = min(last[conv], smallest), count, digest
    for node in reversed(nodes):  # what lies below a node was opened after it
        node[leaves] = node[leaves] or 1
        node[saved] += (node[n] - 1) * node[size]
        if node[above] is not None:
            up = nodes[node[above]]
            up[conv] = min(up[conv], node[conv])
            up[children] += 1
            for total in (n, leaves, saved):
                up[total] += node[total]
    return [(x[conv], x[depth], parent if x[above] is None else nodes[x[above]][conv], *x[n:ends + 1]) for x in nodes]


def swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each container in turn; a container's top node takes the list of bursts above it along."""
    above = pa.list_(pa.struct([("conv", pa.int64()), ("depth", pa.int32())]))
    kinds = [*[pa.int64()] * 7, pa.string(), above]
    names = [*(x.split()[0] for x in NODE.split(", ")), "up"]
    rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
    for _, own in groupby(rows, key=lambda r: r[0]):
        (_, top, up, *first), *others = own
        nodes = sweep([first, *(r[3:] for r in others)], top, up[-1]["conv"] if up else None)
        columns = zip(*((*x, up if x[1] == top else None) for x in nodes))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def burst(conversations: DataFrame, most: int) -> tuple[DataFrame, list[DataFrame]]:
    """Containers of at most ``most`` rows, and the trie heads above them, one table per round.

    Rows of a container agree in ``head`` and share ``top`` turns; ``up`` lists
    the bursts above them. A burst covers the nodes from ``top`` to ``depth``, the
    longest beginning that all its conversations share, so that each round
    reaches turns that tell conversations apart.
    """
    up = "array<struct<conv:bigint,depth:int>>"
    now = written(conversations.withColumns({"head": F.lit(""), "top": F.lit(0), "up": F.array().cast(up)}), "conversations")
    ready, heads = [], []
    row = F.struct("ids", "sizes", "ends")
    while True:
        found = now.groupBy("head", "top", "up").agg(
            F.count("*").alias("rows"), F.min("conv").alias("burst_conv"), F.sum("n").alias("burst_n"),
            F.min(row).alias("first"), F.max("ids").alias("last")).where(F.col("rows") > most)
        differ = F.array_position(F.zip_with("first.ids", "last", lambda a, b: F.coalesce(a == b, F.lit(False))), False)
        shared = F.when(differ > 0, differ - 1).otherwise(F.size("first.ids")).cast("int")
        large = written(found.withColumn("depth", shared), "trie-heads")
        if large.isEmpty():
            return reduce(DataFrame.unionByName, [*ready, now]), heads
        heads.append(large)
        ready.append(now.join(large.select("head"), "head", "left_anti"))
        below = now.join(large.select("head", "burst_conv", "depth"), "head").where(F.size("ids") > F.col("depth"))
        now = written(below.select(
            *conversations.columns,
            F.sha2(F.array_join(F.slice("ids", F.lit(1), F.col("depth") + 1), ""), 256).alias("head"),
            (F.col("depth") + 1).alias("top"),
            F.concat("up", F.array(F.struct(F.col("burst_conv").alias("conv"), "depth"))).alias("up"),
        ), "containers")


def saved_from(depth: str) -> Column:
    """Characters saved at a burst's own nodes from ``depth`` on. The last text of a node at depth d is turn d; the root has none."""
    first = F.greatest(F.col(depth), F.lit(1))
    sizes = F.slice("first.sizes", first, F.col("depth") - first + 1)
    return (F.col("burst_n") - 1) * F.aggregate(sizes, F.lit(0).cast("long"), lambda a, x: a + x)


def head_nodes(large: DataFrame, tops: DataFrame) -> DataFrame:
    """The nodes of all bursts, with what lies below them summed up from the containers' top nodes."""
    below = tops.select("up", "n_leaves", "saved_tokens", F.size("up").alias("level"), F.posexplode("up").alias("at", "burst")).groupBy("burst").agg(
        F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("below"),
        F.sum((F.col("at") == F.col("level") - 1).cast("long")).alias("children"))
    own = F.struct(F.col("burst_conv").alias("conv"), "depth")
    rows = large.withColumn("burst", own).join(below, "burst").withColumn("d", F.explode(F.sequence("top", "depth")))
    is_last = F.col("d") == F.col("depth")
    ends = F.when(is_last & (F.size("first.ids") == F.col("d")), F.col("first.ends")).otherwise(F.lit(NO_ENDS))
    parent = F.when(F.col("d") > F.col("top"), F.col("burst_conv")).when(F.size("up") > 0, F.element_at("up", -1)["conv"])
    return rows.select(
        F.col("burst_conv").alias("conv_id"), F.col("d").cast("long").alias("depth"), parent.alias("parent_conv_id"), F.col("burst_n").alias("n_convs"),
        F.when(is_last, F.col("children")).otherwise(F.lit(1)).alias("n_children"), F.col("leaves").alias("n_leaves"),
        (F.col("below") + saved_from("d")).alias("saved_tokens"), ends.alias("ends_sha256"))


def prefix_tree(sequences: DataFrame, container_rows: int = CONTAINER_ROWS) -> DataFrame:
    """Every node of the tree of beginnings of ``sequences`` (see ``turn_sequences``).

    A node is a sequence of turns with which at least one conversation starts,
    from the root without turns on. Returns ``conv_id`` (smallest member),
    ``depth``, ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children below it, or itself), ``saved_tokens``
    (characters that need no second reading, summed over the subtree) and
    ``ends_sha256`` (of the ids, joined by commas, of the conversations that end
    there). Without conversations there is no node. A conversation's turn ids
    are held in one row; its texts aren't.
    """
    containers, heads = burst(distinct_conversations(sequences), container_rows)
    up = containers.schema["up"].dataType.simpleString()
    dealt = containers.select("head", "top", "up", "ids", "sizes", "conv", "n", "ends").repartition("head")
    nodes = dealt.sortWithinPartitions("head", "ids").mapInArrow(swept, f"{NODE}, up {up}")
    if not heads:
        return nodes.drop("up")
    nodes = written(nodes, "trie-nodes")
    large = reduce(DataFrame.unionByName, heads)
    tops = nodes.where("up IS NOT NULL").select("up", "n_leaves", "saved_tokens").unionByName(
        large.select("up", F.lit(0).cast("long").alias("n_leaves"), saved_from("top").alias("saved_tokens")))
    return nodes.drop("up").unionByName(head_nodes(large, tops))
