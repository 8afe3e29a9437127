"""Deal documents into shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone, without a table of shards.  When
one is appended, the only keys that move are those that now belong to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.lake import materialize

_MULTIPLIER = 2862933555777941757
_LIMB = (1 << 22) - 1
_CHUNK_BITS = 16


def jump(key: Column, shards: int) -> Column:
    """The shard, 0 to `shards` - 1, of a 64-bit key.

    The generator's 64-bit state is held in limbs of 22, 22 and 20 bits, so no product overflows.
    A key makes at most one jump for each shard; once it leaps past the last, it stays.
    """
    m0, m1, m2 = _MULTIPLIER & _LIMB, _MULTIPLIER >> 22 & _LIMB, _MULTIPLIER >> 44
    start = F.struct(
        key.bitwiseAND(_LIMB).alias("s0"),
        F.shiftright(key, 22).bitwiseAND(_LIMB).alias("s1"),
        F.shiftrightunsigned(key, 44).alias("s2"),
        F.lit(0).cast("long").alias("shard"),
        F.lit(0).cast("long").alias("next"),
    )

    def step(now: Column, _: Column) -> Column:
        low = now["s0"] * m0 + 1
        middle = now["s0"] * m1 + now["s1"] * m0 + F.shiftright(low, 22)
        high = (now["s0"] * m2 + now["s1"] * m1 + now["s2"] * m0 + F.shiftright(middle, 22)).bitwiseAND((1 << 20) - 1)
        top = F.shiftleft(high, 11).bitwiseOR(F.shiftright(middle.bitwiseAND(_LIMB), 11))
        leap = F.floor((now["next"] + 1) * (F.lit(float(1 << 31)) / (top + 1)))
        moved = F.struct(
            low.bitwiseAND(_LIMB).alias("s0"),
            middle.bitwiseAND(_LIMB).alias("s1"),
            high.alias("s2"),
            now["next"].alias("shard"),
            leap.alias("next"),
        )
        return F.when(now["next"] < shards, moved).otherwise(now)

    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step, lambda end: end["shard"].cast("int"))


def sharded(docs: DataFrame, shards: int) -> DataFrame:
    """The shard of every document (`doc_id`, `text`) and its place there.

    Returns `doc_id`, `size` (UTF-8 bytes of the text and 1), `text_crc32`, `shard`, `slot` (0 and up in each shard,
    without gaps) and `grown_shard` (its shard if there were one more).  A null text counts as
    empty.  Equal ids share a shard, and a null id has one like any other.  Other columns are ignored.

    Slots are numbered in chunks of the rows as read, and each chunk starts where the earlier ones
    of its shard end, so no shard is gathered in one task.
    """
    text, key = F.coalesce("text", F.lit("")), F.xxhash64("doc_id")
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        jump(key, shards).alias("shard"),
        jump(key, shards + 1).alias("grown_shard"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = materialize(rows, "shards").withColumn("chunk", F.shiftright("row", _CHUNK_BITS))
    counts = rows.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("row")) - 1
    numbered = rows.withColumn("within", within).join(counts, ["shard", "chunk"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within")).alias("slot"), "grown_shard")
