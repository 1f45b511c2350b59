"""Fill-in-the-middle texts: prefix, suffix and middle of a text change places behind markers.

Texts are cut into pieces of a few thousand characters, each keyed by its
document and its place in the output. Repartitioning by document and sorting
inside each partition brings the pieces to one task in output order, where they
stream into the result without being held together. The same partitions, sorted
again, give the original order for restoring.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox.llm.common import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = (PREFIX, SUFFIX, MIDDLE)
#: Order of the original text's parts in each form.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: Place of each marked part in the original text.
SECTIONS = {PREFIX.encode(): 1, MIDDLE.encode(): 2, SUFFIX.encode(): 3}
PIECE_CHARS = 4_096
PLAIN_PERCENT, SPM_PERCENT = 10, 20
#: Place of a document's last row, which carries its results.
END = 1 << 60
KEYS = ["id", "version"]


class Text:
    """Collects a text's parts, with the interface of a ``hashlib`` object."""

    def __init__(self):
        self.parts: list[bytes] = []

    def update(self, part: bytes) -> None:
        self.parts.append(part)

    def hexdigest(self) -> str:
        return b"".join(self.parts).decode("utf-8")


def draws(doc_id: object, seed: int = 1) -> list[int]:
    """Four numbers that depend on the id alone, from 0 to 2^32 - 1. A null id reads as empty."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def layout(doc_id: object, text: str) -> tuple[str, int, int]:
    """The form of a text's output, and where its middle starts and ends."""
    one, two, plain, order = draws(doc_id)
    if not text or plain % 100 >= 100 - PLAIN_PERCENT or any(m in text for m in MARKERS):
        return "plain", 0, 0
    start, stop = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    return ("spm" if order % 100 < SPM_PERCENT else "psm"), start, stop


def output_parts(text: str, form: str, start: int, stop: int) -> Iterator[str]:
    """The output piece by piece; every marker is a piece of its own."""
    spans = {PREFIX: (0, start), MIDDLE: (start, stop), SUFFIX: (stop, len(text))}
    for marker in FORMS.get(form, ("",)):
        if marker:
            yield marker
        first, last = spans.get(marker, (0, len(text)))
        for at in range(first, last, PIECE_CHARS):
            yield text[at:min(at + PIECE_CHARS, last)]


def pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Output pieces of every text: ``id``, ``version``, ``place`` and ``part``.

    ``version`` is a digest of the text, so rows with one id and different texts
    stay apart. Each document ends with a row at place ``END``: its form, length
    and the lengths of prefix and middle.
    """
    fields = [("version", pa.binary()), ("place", pa.int64()), ("part", pa.binary()), ("form", pa.string()),
              ("n", pa.int64()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]

    def run(batches):
        for whole in batches:
            for b in slices(whole, "text"):
                at, rows = [], []
                for i, (doc_id, text) in enumerate(zip(b.column(0).to_pylist(), b.column(1).to_pylist())):
                    text = text or ""
                    form, start, stop = layout(doc_id, text)
                    version = hashlib.blake2b(text.encode("utf-8"), digest_size=16).digest()
                    own = [(version, place, part.encode("utf-8"), form, None, None, None)
                           for place, part in enumerate(output_parts(text, form, start, stop))]
                    lengths = (None, None) if form == "plain" else (start, stop - start)
                    own.append((version, END, None, form, len(text), *lengths))
                    rows += own
                    at += [i] * len(own)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(at, pa.int32())), *(pa.array(x, t) for x, (_, t) in zip(zip(*rows), fields))],
                    ["id", *(n for n, _ in fields)])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"id {kind}, version binary, place long, part binary, form string, n long, prefix_chars long, middle_chars long")


def streamed(batches: Iterator[pa.RecordBatch], make: Callable, result: str) -> Iterator[pa.RecordBatch]:
    """Feed each document's pieces to ``make()`` as they arrive; its ``END`` row takes the ``result`` along.

    Going through the output, pieces pass on with the ``section`` of the original
    text that the markers before them name. Repeated rows arrive side by side:
    their pieces count once, their ``END`` rows once each.
    """
    key, before, section, into = None, None, 0, make()
    for whole in batches:
        for b in slices(whole, "part"):
            names = b.schema.names
            column = {n: b.column(i).to_pylist() for i, n in enumerate(names) if n in ("id", "version", "section", "place", "part", "form")}
            kept, sections, results = [], [], []
            for i, (doc_id, version, at, place, part, form) in enumerate(zip(*(column[n] for n in ("id", "version", "section", "place", "part", "form")))):
                if (doc_id, version) != key:
                    key, before, section, into = (doc_id, version), None, 0, make()
                if place != END:
                    if (at, place) == before:
                        continue
                    before = (at, place)
                    into.update(part)
                    if result == "restored":
                        continue
                    if form != "plain" and part in SECTIONS:
                        section = SECTIONS[part]
                        continue
                kept.append(i)
                sections.append(section if place != END else END)
                results.append(into.hexdigest() if place == END else None)
            passed = b.take(pa.array(kept, pa.int32()))
            changed = {"section": pa.array(sections, pa.int64()), result: pa.array(results, pa.string())}
            yield pa.RecordBatch.from_arrays([changed.get(n, passed.column(i)) for i, n in enumerate(names)], names)


def rearranged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digests: bool = False) -> DataFrame:
    """Every text's fill-in-the-middle output, and the text restored from that output.

    Returns one row per input row: ``id_col``, ``n`` (characters), ``form``
    (``plain``, ``psm`` or ``spm``), ``prefix_chars``, ``middle_chars`` (null if
    plain), ``output`` and ``restored``, as texts or as their SHA-256. Null
    counts as empty. Texts that are empty or hold a marker stay plain. With
    ``digests`` no task holds a whole output. Other columns of ``docs`` are ignored.
    """
    make = hashlib.sha256 if digests else Text
    cut = pieces(docs, id_col, text_col).withColumns(
        {"section": F.lit(0).cast("long"), "output": F.lit(None).cast("string"), "restored": F.lit(None).cast("string")})
    by_output = cut.repartition(*KEYS).sortWithinPartitions(*KEYS, "place")
    sent = by_output.mapInArrow(lambda b: streamed(b, make, "output"), cut.schema)
    by_origin = sent.sortWithinPartitions(*KEYS, "section", "place")  # the partitions stay as they are
    return by_origin.mapInArrow(lambda b: streamed(b, make, "restored"), cut.schema).select(
        F.col("id").alias(id_col), "n", "form", "prefix_chars", "middle_chars", "output", "restored")
