"""Repeated bytes against a brute-force count of every 100-byte window."""

import hashlib
import random

import numpy as np

from wattlake.llm import repeats


def brute_force(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            window = data[i : i + 100]
            if window in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def random_texts(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(rng.randint(5, 60))) for _ in range(12)]
    texts = []
    for _ in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(word() for _ in range(rng.randint(1, 40))) for _ in range(4)]
        texts.append(" ".join(parts))
    texts += [None, "", "a" * 99, "a" * 100, "a" * 450, "ab" * 200, "abc" * 100 + "x", texts[3], texts[3], texts[4][:150], "é" * 130]
    return list(enumerate(texts))


def check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeats.without_repeats(docs).drop("kept").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == brute_force(rows)


def test_equals_brute_force(spark):
    check(spark, random_texts(1))


def test_frequent_strings_are_matched_by_window(spark, monkeypatch):
    monkeypatch.setattr(repeats, "FOLD", 2)
    check(spark, random_texts(2))


def test_lone_periodic_texts(spark):
    # Made-up texts: each has one stretch that no other text shares.
    check(spark, [(1, "x" * 150), (2, "abcde" * 23), (3, "0123456789" * 12 + "!"), (4, "The end of the first long line. " * 5)])
    check(spark, [(1, "abcde" * 23), (2, "abcde" * 23)])


def test_documents_keep_their_columns(spark):
    rows = random_texts(6)
    docs = spark.createDataFrame([(t, i, i % 3, "x") for i, t in rows], "text string, doc_id long, parts int, kept string")
    left = {r["doc_id"]: r["kept"] for r in repeats.without_repeats(docs).collect()}
    found = repeats.with_texts_cut(docs)
    assert found.dtypes == docs.dtypes
    want = {(None if t is None else left[i], i, i % 3, "x") for i, t in rows}
    assert {tuple(r) for r in found.collect()} == want


def test_no_documents(spark):
    check(spark, [])
    check(spark, [(1, None), (2, "")])


def test_intervals_hold_equal_windows():
    data = np.frombuffer(b"banana bandana " * 3 + b"ananas", dtype=np.uint8)
    for length in (8, 11, 20):
        order, interval = repeats.repeated_windows(data, length)
        twice = data.tobytes() * 2
        windows = {}
        for at, number in zip(order.tolist(), interval.tolist(), strict=True):
            windows.setdefault(number, set()).add(twice[at : at + length])
        assert all(len(w) == 1 for w in windows.values())
        assert len(windows) == len({twice[i : i + length] for i in range(len(data))})
