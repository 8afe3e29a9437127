"""Shards against the published jump loop, and gapless slots."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from wattlake.llm import shards


def jump(key: int, n: int) -> int:
    last, after = -1, 0
    while after < n:
        last = after
        key = (key * 2862933555777941757 + 1) % 2**64
        after = int((last + 1) * (2**31 / ((key >> 33) + 1)))
    return last


def test_jump_equals_loop(spark):
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 500).tolist() + [0, -1, 2**63 - 1, -(2**63)]
    rows = spark.createDataFrame([(k,) for k in keys], "key long")
    rows = rows.select("key", *[shards.jump(F.col("key"), n).alias(f"n{n}") for n in (1, 8, 9, 100)]).collect()
    for row in rows:
        assert [row[f"n{n}"] for n in (1, 8, 9, 100)] == [jump(row["key"] % 2**64, n) for n in (1, 8, 9, 100)]


def test_slots_and_growth(spark, monkeypatch):
    monkeypatch.setattr(shards, "_CHUNK_BITS", 5)
    texts = [None, "", "é", "same", "same"] * 200
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(3, "twice", 1), (None, "x", 1)], "doc_id long, text string, shard int")
    found = shards.sharded(rows.repartition(5), 8).collect()
    assert len(found) == len(texts) + 2
    for shard in range(8):
        own = [r for r in found if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert {r["grown_shard"] for r in own} <= {shard, 8}
    for r in found:
        if r["doc_id"] not in (3, None):
            data = (texts[r["doc_id"]] or "").encode()
            assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))


def test_no_documents(spark):
    assert shards.sharded(spark.createDataFrame([], "doc_id long, text string"), 8).count() == 0
