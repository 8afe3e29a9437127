"""Benchmark passages planted in made-up documents."""

import random
import time

import numpy as np
import pytest

from wattlake.llm.decontaminate import contaminated, tile

RNG = random.Random(4)
WORDS = ["".join(RNG.choices("abcdefghij", k=6)) for _ in range(5000)]
ITEMS = [" ".join(RNG.sample(WORDS, 40)) for _ in range(6)]


def test_tiles_are_longest_first():
    item = np.arange(1, 31, dtype=np.uint64)
    text = np.concatenate([item[20:30], [99], item[0:12], [98], item[3:9], [97], item[12:16]]).astype(np.uint64)
    assert tile(text, item) == [(11, 0, 12), (0, 20, 10)]


def plain_tiles(text, item, least):
    """The longest match of unmarked words, found by trying every pair of places, until none is long enough."""
    text, item, tiles = list(text), list(item), []
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while i + n < len(text) and j + n < len(item) and text[i + n] is not None and text[i + n] == item[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return tiles
        tiles.append((i, j, n))
        text[i : i + n] = item[j : j + n] = [None] * n


@pytest.mark.parametrize("kinds", [1, 2, 3, 12])
def test_tiles_equal_plain_greedy_tiling(kinds):
    numbers = np.random.default_rng(kinds)
    words = numbers.integers(1, 1 << 62, kinds).astype(np.uint64)
    for _ in range(25):
        text, item = (numbers.choice(words, numbers.integers(0, 40)) for _ in range(2))
        assert tile(text, item, 3) == plain_tiles(text.tolist(), item.tolist(), 3)


def test_long_texts_take_seconds():
    start = time.monotonic()
    item = np.random.default_rng(5).integers(1, 1 << 60, 20_000).astype(np.uint64)
    text = np.concatenate([item[k : k + 400] for k in range(19_600, -1, -400)])
    assert sum(n for _, _, n in tile(text, item)) == 20_000
    same = np.full(20_000, 7, np.uint64)
    assert tile(same, same[:5_000]) == [(0, 0, 5_000)]
    lengths = np.arange(5, 180)
    broken = np.insert(same[: lengths.sum()], np.cumsum(lengths), np.arange(100, 100 + len(lengths)).astype(np.uint64))
    assert sum(n for _, _, n in tile(broken, same)) == lengths.sum()
    assert time.monotonic() - start < 60


def test_planted_passages(spark):
    noise = lambda n: " ".join(RNG.sample(WORDS, n))
    words = ITEMS[2].split()
    docs = [
        f"{noise(50)} {ITEMS[0].upper()} {noise(2000)}",
        f"{noise(50)}\n{ITEMS[1]}",
        " ".join(words[20:] + [noise(10)] + words[:20]),
        " ".join(words[:15]) + noise(30),
        noise(3000),
        None,
        "",
        f"{ITEMS[3]} {ITEMS[4]}",
    ]
    benchmark = [*enumerate(ITEMS), (6, None), (7, "a b"), (8, ""), (9, ITEMS[1]), (None, ITEMS[5])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(docs)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["coverage"] for r in contaminated(docs, benchmark).collect()}
    assert found == {(0, 0): 1.0, (1, 1): 1.0, (1, 9): 1.0, (2, 2): 1.0, (7, 3): 1.0, (7, 4): 1.0}
    assert contaminated(docs, benchmark.limit(0)).count() == 0
    assert contaminated(docs.limit(0), benchmark).count() == 0
