"""Packing token pieces into training sequences by minimum bin slack.

Which pieces share a sequence depends on lengths only, and there are at most
``capacity`` different lengths. So Spark counts the pieces of each length, the
packing is planned on those counts (a table of bounded size), and Spark then
hands the planned places out to the pieces by their number within their length.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox.llm.byte_bpe import encode_plain
from ballotbox.llm.common import numbered_within, slices, written

CAPACITY = 2048
#: Pieces that one task numbers at a time.
PIECES_PER_BUCKET = 2_000


class Places(NamedTuple):
    """``copies`` pieces of ``length``, numbered from ``first``, go to ``offset`` in sequences from ``sequence`` on."""

    length: int
    first: int
    copies: int
    sequence: int
    offset: int


def fullest(room: int, counts: dict[int, int]) -> list[int]:
    """The lengths whose sum comes closest to ``room`` without passing it.

    Subset sums are the bits of one integer: adding a piece of length n shifts
    the reachable sums by n. Long pieces are tried first, so that short ones
    remain for closing later gaps.
    """
    goal, sums, steps = 1 << room, 1, []
    mask = (goal << 1) - 1
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length], room // length)):
            more = (sums | sums << length) & mask
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
            if sums & goal:
                break
        if sums & goal:
            break
    total, chosen = sums.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[Places]:
    """Minimum bin slack over piece counts by length.

    Each sequence starts with the longest piece left and takes the fullest
    combination that fits beside it. The same combination is used for as many
    sequences as the counts allow, so the work depends on the number of
    different lengths, not on the number of pieces.
    """
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    places, sequence = [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = [longest, *fullest(capacity - longest, {k: n for k, n in left.items() if n and k <= capacity - longest})]
        left[longest] += 1
        need = {length: chosen.count(length) for length in chosen}
        copies = min(left[length] // n for length, n in need.items())
        offset = 0
        for length in chosen:
            places.append(Places(length, used[length], copies, sequence, offset))
            used[length] += copies
            offset += length
        for length, n in need.items():
            left[length] -= n * copies
            if not left[length]:
                del left[length]
        sequence += copies
    return places


def token_pieces(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Tokenise every whole text, add ``end_id``, and cut only what is longer than ``capacity``.

    Returns ``id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` per piece.
    Pieces of a longer document are full, but for the first.
    """

    def run(batches):
        end = np.array([end_id], "<u4").tobytes()
        for whole in batches:
            for b in slices(whole, "text"):
                rows = []
                for at, text in enumerate(b.column(1).to_pylist()):
                    encoded = encode_plain(text, ranks) + end
                    n = len(encoded) // 4
                    start, stop, piece = 0, n % capacity or capacity, 0
                    while start < n:
                        rows.append((at, piece, start, stop - start, zlib.crc32(encoded[4 * start:4 * stop])))
                        start, stop, piece = stop, stop + capacity, piece + 1
                at, piece, start, length, crc = (np.array(x, np.int64) for x in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(at)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
                    ["id", "piece", "start", "length", "ids_crc32"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens, as few as the method finds.

    Returns per piece: ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` (gapless from 0 in each sequence). A null or
    empty text is one piece holding ``end_id`` alone. Repeated rows are packed as
    often as they occur; an empty table gives no sequence.
    """
    pieces = written(token_pieces(docs, ranks, id_col, text_col, capacity, end_id), "pieces")
    lengths = written(pieces.groupBy("length").count(), "piece-lengths")  # capacity rows at most
    counts = {r["length"]: r["count"] for r in lengths.collect()}
    parts = 1 + F.floor(F.col("count") / PIECES_PER_BUCKET)
    numbered = numbered_within(
        pieces.join(F.broadcast(lengths), "length").withColumn("bucket", F.pmod(F.xxhash64("id", "piece"), parts)),
        ["length"], ["id", "piece", "ids_crc32"], "bucket", "number",
    )
    table = np.array(plan(counts, capacity) or [(0,) * 5], np.int64)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    span = np.int64(1 << 48)  # more pieces than any length can have
    starts = table[:, 0] * span + table[:, 1]

    def run(batches):
        for b in batches:
            number = b.column(5).to_numpy()
            row = table[np.searchsorted(starts, b.column(3).to_numpy() * span + number, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:5], pa.array(row[:, 3] + number - row[:, 1]), pa.array(row[:, 4])],
                [*b.schema.names[:5], "sequence_id", "offset"],
            )

    columns = ["id", "piece", "start", "length", "ids_crc32"]
    kind = pieces.schema["id"].dataType.simpleString()
    return numbered.select(*columns, "number").mapInArrow(
        run, f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    ).withColumnRenamed("id", id_col)
