"""Dense, increasing ids and positions without funnelling rows through one task.

A global `row_number()` moves every row into a single partition.  Instead
the rows are range-partitioned and sorted, tagged with
`monotonically_increasing_id` (partition index in the high bits, position in
the partition in the low bits), written once to shared storage so that the
tags are stable, and shifted by the row count of all earlier partitions.
Only one count per partition reaches the window and the broadcast, so both
stay bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.lake import materialize

_LOW_BITS = (1 << 33) - 1


def _sort_expr(c: Column | str, nulls_first: bool = True) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_first() if nulls_first else col.asc_nulls_last()


def sort_columns(order: list[Column | str], tie_breakers: list[str] | None = None) -> list[Column]:
    """Sort expressions of a dense index: `order` (names ascending, nulls first), then tie-breakers."""
    cols = [_sort_expr(c) if isinstance(c, str) else c for c in order]
    return cols + [_sort_expr(c) for c in tie_breakers or []]


def with_dense_index(
    df: DataFrame,
    order: list[Column | str],
    name: str = "id",
    start: int = 1,
    num_partitions: int | None = None,
    tie_breakers: list[str] | None = None,
) -> DataFrame:
    """Add `name` = start, start+1, ... following `order` (ascending, nulls first).

    `order` may hold column names (sorted ascending, nulls first) or sort
    expressions.  Rows that tie on every order column take their numbers in
    any order among themselves.  `tie_breakers` (for example a record id)
    extend the sort key only to spread a large group of tied rows over
    several range partitions instead of one task.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = sort_columns(order, tie_breakers)
    tagged = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_tag", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged, "dense-index")
    part = F.shiftright(F.col("_tag"), 33)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    start_col = F.lit(int(start))
    return (
        tagged.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, (start_col + F.col("_offset") + F.col("_tag").bitwiseAND(_LOW_BITS)).cast("long"))
        .drop("_tag", "_part", "_offset")
    )


def with_position(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """1-based place of each row in ascending `order`, nulls first, as an int."""
    return with_dense_index(df, order, name=name, start=1).withColumn(name, F.col(name).cast("int"))


def with_read_position(df: DataFrame, group: str, name: str = "position") -> DataFrame:
    """1-based position of each row within its `group`, in the order the rows were read.

    Meant for rows read from files, where a group is a file: a task reads its
    file splits one after the other, so a file's rows are contiguous within a
    partition and partitions follow the file's byte order.  Each row is
    tagged with its partition and local index, one count per (group,
    partition) gives the offsets, and no group ever needs to fit in one task.
    """
    tagged = materialize(df.withColumn("_tag", F.monotonically_increasing_id()), "read-position")
    part = F.shiftright(F.col("_tag"), 33)
    counts = tagged.groupBy(group, part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_tag").alias("_first")
    )
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(group).alias("_group"), "_part", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    joined = tagged.join(offsets, (F.col(group).eqNullSafe(F.col("_group"))) & (part == F.col("_part")))
    position = (F.col("_offset") + F.col("_tag") - F.col("_first") + 1).cast("int")
    return joined.withColumn(name, position).drop("_tag", "_group", "_part", "_first", "_offset")
