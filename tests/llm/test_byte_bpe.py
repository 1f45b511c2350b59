"""Encoding against the tiktoken library, and exact round trips. All texts are made up for the test."""

from __future__ import annotations

import base64
import hashlib
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ballotbox.llm import byte_bpe

ODD = [
    "", " ", "  ", "a  b", " a", "a ", "a \n b", "x\u00a0 y", "it's 'tis we'll", "<|endoftext|> x", "1 234  5", "\t\tif x:\r\n",
    "é 漢字 👩‍👩‍👧 ok", "a" * 5000, "\u0085 x\u2028 y\u3000z", "\x1c a\x1fb \x00", "!!! ... '' 's 's",
]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def expected(ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def test_ids_equal_tiktoken_and_decode_to_the_text(ranks, expected):
    own = byte_bpe.codec(ranks)

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.text(st.characters(exclude_categories=["Cs", "Cn"]) | st.sampled_from(" \n'stre1é")), max_size=4))
    def check(texts):
        for text, encoded in zip(texts, own.encode_all(texts)):
            ids = byte_bpe.ids_of(encoded)
            assert ids == expected.encode_ordinary(text)
            assert own.decode(ids) == text.encode()
            assert "".join(own.stream_text(ids)) == text

    check()
    for text, encoded in zip(ODD, own.encode_all(ODD)):
        assert byte_bpe.ids_of(encoded) == expected.encode_ordinary(text)


def test_json_vocabulary_gives_the_same_ids(ranks):
    other = byte_bpe.codec(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    assert list(other.encode_all(ODD)) == list(byte_bpe.codec(ranks).encode_all(ODD))


def test_offsets_name_the_characters_of_split_tokens(spark, ranks):
    docs = spark.createDataFrame([(1, "ab 👩"), (2, None), (2, "x")], "doc_id long, text string")
    rows = byte_bpe.encode_texts(docs, ranks, with_offsets=True).orderBy("doc_id").collect()
    spans = [tuple(x) for x in rows[0].offsets]
    assert spans[0][0] == 0 and spans[-1] == (3, 4) and len(spans) == len(rows[0].ids)
    back = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks)
    assert sorted((r.doc_id, r.text) for r in back.collect()) == [(1, "ab 👩"), (2, ""), (2, "x")]


def test_digests(spark, ranks, expected):
    rows = [(i, t, "other") for i, t in enumerate([*ODD, None, "same", "same"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in byte_bpe.round_trip_digests(docs, ranks).collect()}
    assert len(got) == len(rows)
    for i, t, _ in rows:
        ids = expected.encode_ordinary(t or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest()
    assert byte_bpe.round_trip_digests(docs.limit(0), ranks).count() == 0
