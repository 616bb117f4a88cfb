"""Token shards: exact round trips and searches against plain arrays."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rockledger.llm import token_shards
from rockledger.llm.tokenizing import tokenizer_file
from rockledger.session import new_work_dir

FILE = "byte_bpe_50k.json"


@pytest.mark.parametrize("ids", [[5], [7] * 1000, list(range(3000)), [0, 70_000, 0], None])
def test_matrix_answers_like_the_array(ids):
    rng = np.random.default_rng(3)
    ids = np.array(ids if ids else rng.zipf(1.3, 70_000) % 50_000)
    matrix = token_shards.WaveletMatrix.build(ids)
    assert (matrix.values() == ids).all()
    places = rng.integers(0, len(ids), 200)
    assert (matrix.access(places) == ids[places]).all()
    for token in {int(ids[0]), int(ids[-1]), 3, 99_999}:
        assert matrix.count(token) == (ids == token).sum()
        assert (matrix.find(token) == np.flatnonzero(ids == token)).all()
        assert all(matrix.count(token, int(p)) == (ids[:p] == token).sum() for p in (*places[:9], len(ids)))


def test_documents_come_back_in_order(spark, documents, odd_rows, monkeypatch):
    monkeypatch.setattr(token_shards, "LEAST_SHARD_BYTES", 100_000)
    folder = new_work_dir(spark, "token-shards")
    table = documents(odd_rows)
    token_shards.write_tokens(table.withColumnRenamed("lang", "tie"), tokenizer_file(FILE), folder)
    plain = Tokenizer.from_file(tokenizer_file(FILE))
    ids = {(r[0], r[1] or ""): [*plain.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in odd_rows}
    got = token_shards.token_offsets(spark, folder).orderBy("start").collect()
    assert len(got) == len(odd_rows)
    assert [r.doc_id for r in got] == sorted((r[0] for r in odd_rows), key=lambda i: -1 if i is None else i)
    assert all(b.start == a.start + a.n_tokens for a, b in zip(got, got[1:])) and got[0].start == 0
    digests = sorted((len(t), zlib.crc32(np.array(t, "<u4").tobytes())) for t in (ids[r[0], r[1] or ""] for r in odd_rows))
    assert sorted((r.n_tokens, r.ids_crc32) for r in got) == digests
    token = ids[1, odd_rows[0][1]][3]
    found = token_shards.find_tokens(spark, folder, [token]).collect()
    expected = [(r[0], i) for r in odd_rows for i, t in enumerate(ids[r[0], r[1] or ""]) if t == token]
    assert sorted((r.doc_id or -1, r.position) for r in found) == sorted((d or -1, i) for d, i in expected)


def test_documents_longer_than_a_block(monkeypatch):
    monkeypatch.setattr(token_shards, "BLOCK_TOKENS", 7)
    monkeypatch.setattr(token_shards.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 4})())

    texts = ["one", " two three four five six seven eight nine ten eleven twelve ten", "", "end"]
    part = pa.RecordBatch.from_pydict({"doc_id": ["a", "b", "c", None], "text": texts})
    blocks = list(token_shards._blocks(token_shards.tokenised([part], tokenizer_file(FILE)), 0))
    content = b"".join(b.to_bytes() + b"\n" for b in blocks)
    back = list(token_shards.Block.read_all(content))
    assert [b.continued for b in back] == [False, True, True]
    assert [n for b in back for n in b.lengths] == [2, 5, 7, 1, 1, 2]
    assert back[0].shard == 4 and back[2].doc_ids.to_pylist() == ["b", "c", None]


def test_word_by_word_ids_equal_those_of_whole_texts(monkeypatch):
    monkeypatch.setattr(token_shards, "REMEMBERED_WORDS", 300)
    rng = np.random.default_rng(5)
    signs = ["a", "bc", "don't", " ", "  ", "\n", "\u0120", "<|endoftext|>", "\u00e9", "12", ".", "\u3000", "\U0001f600", "\x1c", " x", " y"]
    texts = ["".join(rng.choice(signs, rng.integers(0, 12))) for _ in range(3000)] + ["", " ", "a " * 50]
    plain = Tokenizer.from_file(tokenizer_file(FILE))
    words = token_shards.WordIds(tokenizer_file(FILE))
    for start in range(0, len(texts), 200):
        part = texts[start : start + 200]
        got = words.batch(pa.array(part))
        assert [g.tolist() for g in got] == [e.ids for e in plain.encode_batch(part, add_special_tokens=False)]


def test_no_documents(spark, documents):
    folder = new_work_dir(spark, "token-shards")
    token_shards.write_tokens(documents([]), tokenizer_file(FILE), folder)
    assert token_shards.token_offsets(spark, folder).count() == 0
