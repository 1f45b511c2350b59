"""Byte-level BPE encoding and decoding of whole texts over Arrow batches.

Texts are cut where one space stands between two other characters. No match of
the split pattern crosses such a cut, so every piece can be encoded on its own
and repeated pieces (most of them) are encoded once per worker process.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox.llm.common import slices

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_CUT = re.compile(r" (?=\S)(?<=\S )")
#: White space that only the tokenizers library can split: tiktoken's pattern engine stops at a million characters.
LONG_SPACE_CHARS = 100_000
LONG_SPACE = re.compile(rf"\s{{{LONG_SPACE_CHARS}}}")
#: Encoded pieces that a worker keeps (about 100 MB); it starts afresh when they are full.
CACHED_PIECES = 400_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, get the characters from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


def read_ranks(path: str) -> bytes:
    """The content of a rank file or a vocabulary file, read once by the caller (a few MB)."""
    with open(path, "rb") as f:
        return f.read()


def tokenizer_from_ranks(content: bytes):
    """A ``tokenizers`` model that merges by the ranks of a ``.tiktoken`` file.

    A rank file names tokens, not merges: any two neighbours whose bytes together
    are a token may merge, the lowest rank first. So each token yields a merge for
    every way to cut it into two tokens.
    """
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    char = byte_characters()
    ranks = {}
    for line in content.splitlines():
        if line:
            token, rank = line.split()
            ranks["".join(char[b] for b in base64.b64decode(token))] = int(rank)
    merges = [
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    model = Tokenizer(models.BPE(vocab=ranks, merges=merges))
    model.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), behavior="isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ])
    return model


class Codec:
    """Encodes texts to ids and back; made once per worker process and vocabulary."""

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        if content.lstrip()[:1] == b"{":
            self.model = Tokenizer.from_str(content.decode("utf-8"))
            self.model.encode_special_tokens = True
        else:
            self.model = tokenizer_from_ranks(content)
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        vocab = self.model.get_vocab(with_added_tokens=False)
        self.bytes_of = [b""] * (max(vocab.values(), default=-1) + 1)
        for token, i in vocab.items():
            if all(c in byte_of for c in token):
                self.bytes_of[i] = bytes(byte_of[c] for c in token)
        self.text_of = [str(i) for i in range(len(self.bytes_of))]
        self.known: dict[str, bytes] = {}

    def encode_all(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null is encoded as empty."""
        cut = [pieces(t) for t in texts]
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        new = list(set(chain.from_iterable(cut)) - self.known.keys())
        for at in range(0, len(new), 50_000):
            part = new[at:at + 50_000]
            for piece, found in zip(part, self.model.encode_batch(part, add_special_tokens=False)):
                self.known[piece] = little_endian(found.ids)
        for p in cut:
            yield b"".join(map(self.known.__getitem__, p))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes behind ``ids``. A character may be split over several tokens, so bytes are joined first."""
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def decode_text(self, ids: list[int]) -> str:
        """The text behind ``ids``; bytes that are no UTF-8 (a cut character) become U+FFFD."""
        return self.decode(ids).decode("utf-8", errors="replace")

    def stream_text(self, ids: Iterator[int]) -> Iterator[str]:
        """Text as far as it is complete after each id: a split character appears with its last token."""
        reader = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for i in ids:
            yield reader.decode(self.bytes_of[i])
        yield reader.decode(b"", final=True)

    def offsets(self, text: str, ids: list[int]) -> list[tuple[int, int]]:
        """For each id, the [start, end) characters of ``text`` that its bytes belong to.

        Tokens that share a character all name it.
        """
        owner = [i for i, c in enumerate(text) for _ in range(len(c.encode("utf-8", "surrogatepass")))]
        spans, at = [], 0
        for i in ids:
            end = at + len(self.bytes_of[i])
            spans.append((owner[at], owner[end - 1] + 1))
            at = end
        return spans


def pieces(text: str | None) -> list[str]:
    """``text`` cut before each space that stands between two other characters."""
    if not text:
        return []
    first, *rest = WORD_CUT.split(text)
    return [first, *[" " + x for x in rest]]


def little_endian(ids: list[int]) -> bytes:
    import numpy as np

    return np.array(ids, dtype="<u4").tobytes()


def ids_of(encoded: bytes) -> list[int]:
    import numpy as np

    return np.frombuffer(encoded, dtype="<u4").tolist()


@lru_cache(maxsize=2)
def codec(content: bytes) -> Codec:
    return Codec(content)


def encode_plain(text: str | None, ranks: bytes) -> bytes:
    """The ids that ``Codec`` gives, in the same form, by the faster ``tiktoken`` wherever that can take the text."""
    if not text:
        return b""
    if len(text) >= LONG_SPACE_CHARS and LONG_SPACE.search(text):
        return next(codec(ranks).encode_all([text]))
    return rank_encoder(ranks).encode_to_numpy(text).astype("<u4").tobytes()


@lru_cache(maxsize=2)
def rank_encoder(ranks: bytes):
    """The ``tiktoken`` encoder of a rank file."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in ranks.splitlines() if x)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def encode_texts(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
                 with_offsets: bool = False) -> DataFrame:
    """Token ids of every whole text: ``id_col``, ``ids`` (array of int) and, if asked for, ``offsets``.

    One row per input row, repeated rows included. A null or empty text has no
    ids. ``offsets`` holds a (start, end) pair of character positions per id.
    """
    fields = [pa.field("ids", pa.list_(pa.int32()))]
    kind = "ids array<int>"
    if with_offsets:
        fields.append(pa.field("offsets", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))))
        kind += ", offsets array<struct<start:int,end:int>>"

    def run(batches):
        own = codec(ranks)
        for whole in batches:
            for b in slices(whole, "text"):
                texts = b.column(1).to_pylist()
                ids = [ids_of(x) for x in own.encode_all(texts)]
                columns = [b.column(0), pa.array(ids, fields[0].type)]
                if with_offsets:
                    spans = [[{"start": s, "end": e} for s, e in own.offsets(t or "", i)] for t, i in zip(texts, ids)]
                    columns.append(pa.array(spans, fields[1].type))
                yield pa.RecordBatch.from_arrays(columns, ["id", *[f.name for f in fields]])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {kind}").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, ranks: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The text behind each row's ids (``text``); null ids count as none."""

    def run(batches):
        own = codec(ranks)
        for b in batches:
            texts = [own.decode_text(x or []) for x in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(texts, pa.string())], ["id", "text"])

    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_col)


def round_trip_digests(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids again, and keep digests of both.

    Returns ``id_col``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    spaces) and ``decoded_sha256``. Ids and texts stay inside the task, so no
    shuffle and no wide rows. Null and empty texts have 0 tokens.
    """

    def run(batches):
        own = codec(ranks)
        for whole in batches:
            for b in slices(whole, "text"):
                counts, of_ids, of_text = array("q"), [], []
                for encoded in own.encode_all(b.column(1).to_pylist()):
                    ids = ids_of(encoded)
                    counts.append(len(ids))
                    of_ids.append(hashlib.sha256(" ".join(map(own.text_of.__getitem__, ids)).encode()).hexdigest())
                    of_text.append(hashlib.sha256(own.decode(ids)).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [b.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                    ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    ).withColumnRenamed("id", id_col)
