"""Language-model scores: a plain recalculation from counted words and word triples, and held-out texts."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattlake.lake import SHUFFLE_CLEANUP_KEY, checkpoint_root, glob
from wattlake.llm import language_model as lm


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "\n"]


def plain_model(train):
    """Word counts, the root's probability of a word, and the one after given words."""
    counts = Counter(w for t in train for w in words(t))
    total, kinds = sum(counts.values()), len(counts)
    root = lambda w: (counts[w] + lm.SMOOTHING) / (total + lm.SMOOTHING * (kinds + 1))
    after = defaultdict(Counter)
    for text in train:
        w = words(text)
        for i in range(1, len(w)):
            after[w[i - 1],][w[i]] += 1
            if i > 1:
                after[w[i - 2], w[i - 1]][w[i]] += 1

    def chance(before, word):
        if not before:
            return root(word)
        found = after.get(before, {})
        shorter = lambda w: chance(before[1:], w)
        arcs = {w: (n + lm.PRIOR * shorter(w)) / (sum(found.values()) + lm.PRIOR) for w, n in found.items() if n >= 2}
        if not arcs:
            return shorter(word)
        return arcs[word] if word in arcs else shorter(word) * (1 - sum(arcs.values())) / (1 - sum(map(shorter, arcs)))

    return counts, root, chance


TEXTS = [
    "The cat sat  on\tthe mat", None, "", "été à la mer", "THE END", "the the the " * 90, "zzz 中文", "  ", "a",
    "The cat sat  on\tthe mat", "a cat sat on the red mat and the cat sat on the mat",
]


@pytest.mark.parametrize("share", [2.0**-17, 0.03, 1.0])
def test_scores_equal_plain_calculation(spark, monkeypatch, share):
    monkeypatch.setattr(lm, "FREQUENT_SHARE", share)
    train = [*TEXTS[:6], *TEXTS[-2:]]
    counts, root, chance = plain_model(train)
    model = lm.fit(spark.createDataFrame([(t,) for t in train], "text string"))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in lm.score(docs, model).collect()}
    for k, text in enumerate(TEXTS):
        w = words(text)
        assert (found[k]["n_tokens"], found[k]["n_known"]) == (len(w), sum(counts[t] > 0 for t in w))
        assert found[k]["base_score"] == pytest.approx(sum(math.log10(root(t)) for t in w))
        plain = [chance(tuple(w[max(0, i - 2) : i]), t) for i, t in enumerate(w)]
        assert found[k]["score"] == pytest.approx(sum(map(math.log10, plain)))


def test_only_the_model_stays_on_scratch_storage(spark):
    stored = lambda: {path.rsplit("/", 1)[1] for path in glob(spark, f"{checkpoint_root(spark)}/wattlake/*")}
    before, cleanup = stored(), spark.conf.get(SHUFFLE_CLEANUP_KEY, None)
    model = lm.fit(spark.createDataFrame([(t,) for t in TEXTS], "text string"))
    assert [name.rsplit("-", 1)[0] for name in stored() - before] == ["language-model"]
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY, None) == cleanup
    assert model.grams.count() > 0


def test_without_training_texts(spark):
    model = lm.fit(spark.createDataFrame([], "text string"))
    row = lm.score(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (row["n_tokens"], row["n_known"], row["score"]) == (3, 0, 0.0)


def test_better_than_word_counts_on_held_out_texts(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = lm.score(docs.where(held_out), lm.fit(docs.where(~held_out))).toPandas()
    assert scores["score"].sum() > scores["base_score"].sum()
    assert np.isfinite(scores["score"]).all()
