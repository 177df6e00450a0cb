"""Token files: exact round trips, order, and damage that is noticed."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rigroll.llm import id_coder, token_files


@pytest.fixture(scope="module")
def tokenizer():
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as f:
        return f.read()


@pytest.mark.parametrize("blocks,length,symbols", [(1, 1, 1), (3, 700, 9), (5, 300, 70_000), (40, 90, 2000), (2, 4096, 2)])
def test_coder_round_trip(blocks, length, symbols):
    rng = np.random.default_rng(blocks)
    ranks = (rng.random((blocks, length)) ** 4 * symbols).astype(np.uint32)
    ranks[0] = np.resize([symbols - 1, 0, symbols // 2], length)  # repeats that the contexts learn
    codes = id_coder.encode(ranks, symbols)
    assert (id_coder.decode(codes, length, symbols) == ranks).all()
    assert (id_coder.decode(codes[-1:], length, symbols) == ranks[-1:]).all()  # each block alone
    if length > 500:
        assert len(codes[0]) < length / 4


def test_classes_hold_every_rank_once():
    for symbols in (1, 7, 8, 9, 1000, 70_000):
        of, first, bits = id_coder.classes(symbols)
        ranks = np.arange(symbols)
        assert len(of) == symbols and (first[of] <= ranks).all() and (ranks < first[of] + (1 << bits[of])).all()


def test_words_give_the_ids_of_the_whole_text(tokenizer):
    whole = Tokenizer.from_str(tokenizer)
    texts = [
        "It's Anna's 3rd  try, isn't it?\x1fyes no", "Straße İstanbul été ΣΣ", "<|endoftext|> a<|startoftext|>b",
        "日本語 \U0001f600‍\U0001f525 ẍ", "z" * 3000, "", " \n",
    ]
    words = token_files.WordTokens(tokenizer)
    expected = [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(b, "<u4").tolist() for b in words([t.encode() for t in texts])] == expected
    long = " ".join(texts) * 400
    assert np.frombuffer(words.long(long.encode()), "<u4").tolist() == whole.encode(long, add_special_tokens=False).ids


def test_files_return_every_id_in_order(spark, odd_docs, odd_rows, no_docs, tokenizer, scratch):
    whole, folder = Tokenizer.from_str(tokenizer), f"file://{scratch}/ids"
    shards = token_files.write_ids(odd_docs, folder, tokenizer, shard_ids=5000)
    assert shards.count() > 3
    got = sorted(token_files.read_ids(shards, folder).collect(), key=lambda r: r.start)
    ids = {(r[0], tuple(whole.encode(r[1] or "", add_special_tokens=False).ids + [1])) for r in odd_rows}
    assert {(r.doc_id, tuple(r.ids)) for r in got} == ids and len(got) == len(odd_rows)
    assert [r.doc_id for r in got] == sorted((r[0] for r in odd_rows), key=lambda d: (d is None, d))
    at = 0
    for r in got:
        assert (r.start, r.n_tokens) == (at, len(r.ids))
        at += r.n_tokens
    sums = {r.start: r.ids_crc32 for r in token_files.digests(shards, folder).collect()}
    assert sums == {r.start: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in got}
    none = token_files.write_ids(no_docs, f"{folder}-none", tokenizer)
    assert token_files.read_ids(none, f"{folder}-none").count() == 0


def test_damage_is_noticed():
    texts = [np.arange(n, dtype="<u4").tobytes() for n in (3, 0, 9000)]
    shard = token_files.pack([5, None, 7], texts)
    documents, lengths, ids = token_files.unpack(shard)
    assert documents == [5, None, 7] and lengths.tolist() == [3, 0, 9000] and ids.tobytes() == b"".join(texts)
    for at in (1, 40, len(shard) - 9):
        bad = bytearray(shard)
        bad[at] ^= 1
        with pytest.raises(ValueError):
            token_files.unpack(bytes(bad))
    with pytest.raises(ValueError):
        token_files.unpack(shard[:-1])
