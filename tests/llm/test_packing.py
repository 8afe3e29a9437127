"""Packed sequences: every id is found again in its place, and few sequences are used."""

import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wattlake.llm import packing, token_ids, token_matrices

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    None, "", " \n", "The cat's  hat isn't\there", "été ÀÉ 中文 🙂", "éá x́", "a <|endoftext|> b<|startoftext|>",
    "word " * 700, "x" * 900, "a b c\x1cd", "ΣΑΣ ΟΔΟΣ", "The cat's  hat isn't\there",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)


def expected():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS)}


def test_pieces_are_whole_and_gapless(docs):
    rows = packing.pack(docs, TOKENIZER, tokens=64).collect()
    for doc_id, ids in expected().items():
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        assert [(r["piece"], r["start"]) for r in own] == [(k, 64 * k) for k in range(-(-len(ids) // 64))]
        for r in own:
            part = np.array(ids[r["start"] : r["start"] + 64], dtype="<u4")
            assert (r["length"], r["ids_crc32"]) == (len(part), zlib.crc32(part.tobytes()))
    for sequence in {r["sequence_id"] for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 64


def test_fill_uses_every_piece_and_little_room():
    rng = np.random.default_rng(3)
    for n in (0, 1, 50, 20_000):
        lengths = np.minimum(rng.lognormal(5, 1, n).astype(int) + 1, 4096)
        counts = np.bincount(lengths, minlength=4097)
        patterns, used = packing.fill(counts), np.zeros(4097, dtype=int)
        for pattern, times in patterns:
            assert sum(pattern) <= 4096
            np.add.at(used, pattern, times)
        assert (used == counts).all()
        assert sum(times for _, times in patterns) <= 1.01 * lengths.sum() / 4096 + 1


def test_a_pair_replaces_the_smallest_piece():
    counts = np.bincount([6, 3, 2, 2], minlength=11)
    assert packing.fill(counts)[0] == ([6, 2, 2], 1)


def test_matrices_round_trip(docs, monkeypatch):
    rows = token_matrices.token_matrices(docs, TOKENIZER, tokens=64).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    found = {}
    for r in rows:
        ids, positions = np.frombuffer(r["input_ids"], "<u4"), np.frombuffer(r["position_ids"], "<u4")
        assert len(ids) == len(positions) == 64
        assert r["cu_seqlens"][0] == 0
        assert (ids[r["cu_seqlens"][-1] :] == 0).all()
        for doc_id, start, i, j in zip(r["doc_ids"], r["starts"], r["cu_seqlens"], r["cu_seqlens"][1:], strict=False):
            assert positions[i:j].tolist() == list(range(j - i))
            found[doc_id, start] = ids[i:j].tolist()
    for doc_id, ids in expected().items():
        assert sum((found[k] for k in sorted(found) if k[0] == doc_id), []) == ids


def test_best_fit_takes_the_least_sufficient_room():
    row, offset = token_matrices.best_fit(np.array([7, 6, 4, 3, 5]), 10)
    assert row.tolist() == [0, 1, 1, 0, 2]
    assert offset.tolist() == [0, 0, 6, 7, 0]


@pytest.mark.parametrize("texts", [["a <|ENDOFTEXT|> b", "a <|endoftext|> b"], ["a <|endoftext|> b", "a <|ENDOFTEXT|> b"]])
def test_special_tokens_have_one_spelling(texts):
    """Only the lower-case form is a token of its own, in whichever order the two are read."""
    token_ids._encoder.cache_clear()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    block = next(token_ids.encoded(pa.array(texts), TOKENIZER, 1))
    found = [block.ids[i:j].tolist() for i, j in zip(block.offsets, block.offsets[1:], strict=False)]
    assert found == [[*tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in texts]


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(none, TOKENIZER).count() == 0
    assert token_matrices.token_matrices(none, TOKENIZER).count() == 0


def test_memory_of_encoding_does_not_grow_with_the_batch():
    texts = pa.array(["some words of a text " * 50] * 8000)
    list(map(len, token_ids.encoded(texts[:1], TOKENIZER, 1)))
    tracemalloc.start()
    try:
        for _ in token_ids.encoded(texts, TOKENIZER, 1):
            pass
        assert tracemalloc.get_traced_memory()[1] < 100 << 20
    finally:
        tracemalloc.stop()
