"""Dense ids: consecutive, in sort order, whatever the partitioning or skew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wattlake.operators.ids import sort_columns, with_dense_index, with_position, with_read_position


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_dense_ids_follow_sort_order(spark, partitions):
    # One key holds a third of the rows, some keys are null and rows repeat.
    rows = [("hot", i % 7) for i in range(300)] + [(f"k{i:03d}", i) for i in range(500)] + [(None, 1)] * 50 + [("k001", None)] * 50
    df = spark.createDataFrame(rows, "key string, n int").repartition(5)
    out = with_dense_index(df, ["key", "n"], name="id", start=101, num_partitions=partitions).collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(101, 101 + len(rows)))

    def sort_key(r):
        return (r.key is not None, r.key or "", r.n is not None, r.n or 0)

    by_id = sorted(out, key=lambda r: r.id)
    assert [sort_key(r) for r in by_id] == sorted(sort_key(r) for r in by_id)


def test_positions_on_empty_input(spark):
    empty = spark.createDataFrame([], "key string")
    assert with_position(empty, ["key"]).count() == 0


def test_positions_are_ints_from_one(spark):
    df = spark.range(10).select(F.col("id").cast("string").alias("key"))
    out = with_position(df, ["key"])
    assert dict(out.dtypes)["position"] == "int"
    assert sorted(r.position for r in out.collect()) == list(range(1, 11))


def test_tied_rows_spread_over_partitions(spark):
    # A third of the rows tie on the sort key; the record id spreads them.
    rows = [("same", f"r{i:04d}") for i in range(300)] + [(f"k{i:03d}", f"s{i:04d}") for i in range(600)]
    df = spark.createDataFrame(rows, "key string, record string")
    spread = df.repartitionByRange(6, *sort_columns(["key"], ["record"]))
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert max(sizes) < 300
    out = with_dense_index(df, ["key"], name="id", start=1, num_partitions=6, tie_breakers=["record"])
    assert sorted(r.id for r in out.collect()) == list(range(1, 901))
    same = sorted(r.id for r in out.collect() if r.key == "same")
    assert same == list(range(600 + 1, 901))


def test_read_positions_follow_file_order_across_splits(spark, scratch_dir):
    import os

    folder = os.path.join(scratch_dir, "read-position")
    os.makedirs(folder, exist_ok=True)
    for name, n in (("big.txt", 20000), ("small.txt", 7)):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(f"{name}:{i + 1:06d}" for i in range(n)) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(32 * 1024))
    try:
        lines = spark.read.text(folder).select(F.col("_metadata.file_name").alias("file"), "value")
        assert lines.rdd.getNumPartitions() > 2
        out = with_read_position(lines, "file").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(out) == 20007
    assert all(int(r.value.split(":")[1]) == r.position for r in out)
