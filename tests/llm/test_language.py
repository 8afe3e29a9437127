"""Language guesses: the forward sum against listing every segmentation, and held-out accuracy."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattlake.llm import language
from wattlake.llm.words import LOWER, Strings

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.mark.parametrize("places", [1, 5, 1 << 17])
def test_forward_sum_equals_all_segmentations(monkeypatch, places):
    vocabulary = language.read_vocabulary(VOCABULARY)
    numbers = vocabulary.numbers
    chances = np.random.default_rng(1).random((len(numbers) + 1, 2))
    chances[-1] = 0
    monkeypatch.setattr(language, "_PLACES", places)
    pieces = language.Pieces(vocabulary, ["a", "b"], np.log(chances[:-1]))
    data = np.frombuffer("thé nation international".encode(), dtype=np.uint8)
    strings = Strings(data, LOWER)
    got = language._word_chances(strings, np.array([0, 5, 12]), np.array([4, 11, 25]), pieces)
    for row, (start, end) in zip(got, [(0, 4), (5, 11), (12, 25)], strict=True):
        total = np.zeros(2)
        for cuts in itertools.product([0, 1], repeat=end - start - 1):
            edges = [start, *[start + i + 1 for i, c in enumerate(cuts) if c], end]
            at = language._find(numbers, strings.numbers(np.array(edges[:-1]), np.array(edges[1:])))
            total += chances[at].prod(axis=0)
        assert np.allclose(row, np.log(total))


def test_held_out_accuracy_and_odd_texts(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    pieces = language.fit(docs.where(~held_out), VOCABULARY)
    rows = docs.where(held_out).select("lang", language.identify(F.col("text"), pieces).alias("guess")).collect()
    assert np.mean([r["lang"] == r["guess"]["lang"] for r in rows]) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 &&& 34",), ("x" * 5000,), ("the " * 9000,)], "text string")
    found = [tuple(r[0]) for r in odd.select(language.identify(F.col("text"), pieces)).collect()]
    assert found[:3] == [("und", 0.0)] * 3
    assert all(lang in pieces.languages and 0 <= score <= 1 for lang, score in found[3:])


@pytest.mark.parametrize("rows", [[], [(1, None, "en")], [(1, "the", None)]])
def test_nothing_to_learn_from(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    pieces = language.fit(docs, VOCABULARY)
    assert [tuple(r[0]) for r in docs.select(language.identify(F.col("text"), pieces)).collect()] == [("und", 0.0)] * len(rows)


def test_long_words_count_whole():
    vocabulary = language.read_vocabulary(VOCABULARY)
    assert vocabulary.sizes[-1] > 10
    pieces = language.Pieces(vocabulary, ["a"], np.full((len(vocabulary.numbers), 1), -np.log(len(vocabulary.numbers))))
    data = np.frombuffer(b"ab" * 20_000, dtype=np.uint8)
    ends = np.array([10_000, 20_000, 40_000])
    short, middle, long = language._word_chances(Strings(data, LOWER), np.zeros(3, np.int64), ends, pieces)[:, 0]
    assert np.isfinite(long) and np.isclose(long - middle, 2 * (middle - short))


def test_rare_language_keeps_its_documents(spark):
    rows = [(i, "the house and the garden", "en") for i in range(400)] + [(1000 + i, "das haus und der garten", "de") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    pieces = language.fit(docs, VOCABULARY, rows=20)
    text = spark.createDataFrame([("der garten und das haus",), ("the garden",)], "text string")
    assert [r[0]["lang"] for r in text.select(language.identify(F.col("text"), pieces)).collect()] == ["de", "en"]
