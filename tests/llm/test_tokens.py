"""Packing and token files against the tokenizer itself."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from factorylens.llm import tokens
from factorylens.llm.packing import pack
from factorylens.llm.tokenfile import decode_ids, encode_ids, read_token_files, write_token_files
from factorylens.session import scratch_path
from tests.llm.conftest import ODD_TEXTS

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def path_of(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_of(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", FILES)
def test_pieces_hold_every_id_once(spark, odd_docs, name):
    tokenizer = Tokenizer.from_file(path_of(name))
    rows = pack(odd_docs, path_of(name), window=16).collect()
    stream = {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and zlib.crc32(r.ids) == r.ids_crc32 and 0 <= r.offset and r.offset + r.length <= 16
        stream[r.sequence_id * 16 + r.offset] = (r.doc_id, r.start, r.doc_tokens, ids)
    at, docs = 0, []
    while at in stream:
        doc_id, start, total, ids = stream[at]
        if start == 0:
            docs.append((doc_id, []))
        assert docs[-1][0] == doc_id and len(docs[-1][1]) == start
        docs[-1][1].extend(ids)
        at += len(ids)
    assert sum(r.length for r in rows) == at
    key = lambda d: (str(d[0]), d[1])
    assert sorted(docs, key=key) == sorted([(i, ids_of(tokenizer, t)) for i, t, _ in ODD_TEXTS], key=key)


def test_no_pieces_without_documents(spark, odd_docs):
    assert pack(odd_docs.limit(0), path_of(FILES[0])).count() == 0


@pytest.mark.parametrize("block", [8, 1 << 20])
def test_token_files_round_trip(spark, odd_docs, block):
    tokenizer = Tokenizer.from_file(path_of(FILES[0]))
    path = scratch_path(spark, "test-tokens")
    write_token_files(odd_docs, path, path_of(FILES[0]), block_ids=block)
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    docs = sorted(ODD_TEXTS, key=lambda d: (d[0] is not None, d[0] or 0, (d[1] is not None, (d[1] or "").encode())))
    start = 0
    for r, (doc_id, text, _) in zip(got, docs, strict=True):
        ids = np.array(ids_of(tokenizer, text), "<u4")
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        assert r.ids == ids.tobytes()
        start += len(ids)
    empty = scratch_path(spark, "test-tokens")
    write_token_files(odd_docs.limit(0), empty, path_of(FILES[0]))
    assert read_token_files(spark, empty).count() == 0


@pytest.mark.parametrize("distinct", [1, 300, 70_000])
def test_codes_of_every_width(distinct):
    ids = np.random.default_rng(1).integers(0, distinct, 100_003).astype(np.uint32) * 7
    assert (decode_ids(*encode_ids(ids), len(ids)) == ids).all()


def test_few_texts_are_encoded_at_once(monkeypatch):
    taken = []

    class Counting:
        def encode(self, texts):
            taken.append(sum(len(t) for t in texts.to_pylist()))
            return np.zeros(len(texts), np.uint32), np.arange(len(texts) + 1)

    monkeypatch.setitem(tokens._encoders, "counting", Counting())
    batch = pa.RecordBatch.from_pydict({"doc_id": range(120), "text": ["word " * 20_000] * 120})
    assert [i for i, _ in tokens.encoded([batch], "counting", 1)] == [*range(120)]
    assert sum(taken) == 12_000_000 and max(taken) <= 4 << 20
