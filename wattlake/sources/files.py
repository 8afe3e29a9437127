"""CSV bronze tables, file lineage and feeds made of several files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.sinks.files import CSV_READ_OPTIONS


def scan_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with every column read as text (codes such as '013' and 'NA' stay as written)."""
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k != "mode"}
    return spark.read.options(**options).option("header", "true").csv(path)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with column types inferred from the text (an extra pass over the data).

    Inference turns '013' into 13 and may read a code column as numbers; the
    lake's own loads use `scan_csv_strings` and an explicit contract instead.
    """
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k != "mode"}
    return spark.read.options(**options).option("header", "true").option("inferSchema", "true").csv(path)


def add_file_lineage(df: DataFrame) -> DataFrame:
    """Source file name and modification time of each row, from the file source's metadata."""
    return df.select(
        "*",
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("source_modified_at"),
    )


def union_feed_files(frames: list[DataFrame]) -> DataFrame:
    """One feed from several files or extracts, by column name; copies kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
