"""Text counts against a plain recount, and the fitted rules against labels they never saw."""

import os
import random
import re

import numpy as np

from wattlake.llm.quality import estimate, judged_texts
from wattlake.llm.queries import text_quality

WORD = r"[^\x20\x09-\x0D]+"


def recount(text):
    text = text or ""
    words = re.findall(WORD, text)
    places = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_lines": len(lines),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_exclamations": text.count("!"),
        "n_different": len(set(words)),
    }


def test_counts_equal_a_plain_recount(spark):
    rng = random.Random(12)
    texts = [None, "", " \n ", "\n", "a\nb\na", "a\n\na\n", "x y z x y z", "x x x x", "A! é ß|<>", "one\r\ntwo\r\none\r"]
    pieces = ["a", "b", "é", "Ab", "\n", " ", "\n", "a b c", "|", "!", " ", "漢字", "\t"]
    texts += ["".join(rng.choice(pieces) + rng.choice(["", " ", " "]) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    texts.append("long text " * 200_000)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = {r.doc_id: r.asDict() for r in judged_texts(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        want = recount(text)
        assert {k: found[i][k] for k in want} == want, repr(text)[:80]


def test_no_documents(spark):
    assert judged_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_recovers_how_reliable_rules_are():
    rng = np.random.default_rng(12)
    good = rng.random(200_000) < 0.8
    on_good, on_bad = np.array([0.95, 0.9, 0.85, 0.97]), np.array([0.2, 0.3, 0.4, 0.5])
    votes = np.where(rng.random((len(good), 4)) < np.where(good[:, None], on_good, on_bad), 2, 0)
    votes[rng.random(votes.shape) < 0.2] = 1
    patterns, n = np.unique(votes, axis=0, return_counts=True)
    found = estimate(patterns, n)
    assert abs(found.good - 0.8) < 0.02
    assert np.abs(found.on_good - on_good).max() < 0.02 and np.abs(found.on_bad - on_bad).max() < 0.05


def test_agrees_with_labels(spark):
    """Labels are not used for fitting, so all of them are held out."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = text_quality(spark, folder).join(labels, "doc_id").where("not base_failed").select("quality", "kept").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.98
    assert sum(bad) / len(bad) < 0.1
