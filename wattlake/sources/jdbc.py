"""Relational tables over JDBC: parallel range reads and appends by column name.

A JDBC table read without bounds arrives as one partition.  `read_table`
first asks the database for the id range (one small query), then splits it
into `num_partitions` ranges read by separate tasks.  Writes append by column
name, so the target's column order does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def range_read_options(
    table: str,
    lower: int | None,
    upper: int | None,
    num_partitions: int,
    column: str = "id",
) -> dict[str, str]:
    """Options of a partitioned read of `table` over `column` in [lower, upper]."""
    options = {"dbtable": table}
    if lower is None or upper is None:
        return options
    parts = max(1, min(num_partitions, upper - lower + 1))
    options.update(
        {
            "partitionColumn": column,
            "lowerBound": str(lower),
            "upperBound": str(upper + 1),
            "numPartitions": str(parts),
        }
    )
    return options


def id_range(spark: SparkSession, url: str, table: str, properties: dict[str, str], column: str = "id") -> tuple:
    """(min, max) of `column` in `table`, computed by the database."""
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}", **properties)
        .load()
        .first()
    )
    return (None, None) if bounds is None else (bounds[0], bounds[1])


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    column: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Read `table` in parallel ranges of `column` (a whole read when the table has no such column)."""
    n = num_partitions or spark.sparkContext.defaultParallelism
    lower, upper = id_range(spark, url, table, properties, column) if column else (None, None)
    options = range_read_options(table, lower, upper, n, column)
    return spark.read.format("jdbc").options(url=url, **properties, **options).load()


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10_000) -> None:
    """Append rows to an existing table; columns are matched by name."""
    (
        df.write.format("jdbc")
        .options(url=url, dbtable=table, batchsize=str(batch_size), **properties)
        .mode("append")
        .save()
    )


def truncate_reload(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Empty an existing table and load `df`, keeping the table's definition and grants."""
    (
        df.write.format("jdbc")
        .options(url=url, dbtable=table, truncate="true", **properties)
        .mode("overwrite")
        .save()
    )


SILVER_TABLES = ["silver.countrycodes", "silver.commodity", "silver.transaction", "silver.electricity"]


def read_silver(spark: SparkSession, url: str, properties: dict[str, str], num_partitions: int | None = None) -> dict:
    """The four silver tables for a gold build; the observation table in id ranges."""
    return {
        "countrycodes": read_table(spark, url, "silver.countrycodes", properties, column=None),
        "commodity": read_table(spark, url, "silver.commodity", properties, column=None),
        "transaction": read_table(spark, url, "silver.transaction", properties, column=None),
        "electricity": read_table(spark, url, "silver.electricity", properties, "id", num_partitions),
    }
