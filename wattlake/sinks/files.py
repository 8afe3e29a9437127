"""File sinks: CSV export, previews and guarded writes.

CSV options are set explicitly so that text survives a round trip: doubled
quotes inside quoted fields, no trimming of leading or trailing spaces, and
null written as an empty field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CSV_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

# An unquoted empty field is null and a quoted one ("") is the empty string.
# The reader only tells them apart when its null marker is not "", so it gets
# a control character that never occurs in the data as its marker.
CSV_READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def sink_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite") -> None:
    """Write `df` as CSV; `mode` 'overwrite' replaces, 'errorifexists' refuses an existing folder."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).option("header", str(header).lower()).csv(path)


def export_table_csv(df: DataFrame, path: str) -> None:
    """Header-less CSV export that fails when the target folder already exists."""
    sink_csv(df, path, header=False, mode="errorifexists")


def read_csv_typed(spark, path: str, schema, header: bool = False) -> DataFrame:
    """Read CSV written by `sink_csv` back with an explicit schema."""
    return spark.read.options(**CSV_READ_OPTIONS).option("header", str(header).lower()).schema(schema).csv(path)


def csv_lines(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The records of a header-less export as CSV text, one row each; a line break inside a text ends no record."""
    records = read_csv_typed(spark, path, ", ".join(f"`{c}` string" for c in columns))
    return records.select(F.to_csv(F.struct(*columns), CSV_WRITE_OPTIONS).alias("line"))


def preview(df: DataFrame, order_by: str = "id", n: int = 20) -> DataFrame:
    """The first `n` rows by `order_by` with their 1-based position; prints the schema.

    `orderBy(...).limit(n)` plans as a top-k per partition, so no full sort
    runs; the window numbers only the `n` rows that survive.
    """
    print(df.schema.treeString())
    top = df.orderBy(F.col(order_by).asc_nulls_first()).limit(n)
    position = F.row_number().over(Window.orderBy(F.col(order_by).asc_nulls_first())).cast("int")
    return top.select(position.alias("position"), *df.columns)


def show_preview(df: DataFrame, order_by: str = "id", n: int = 20) -> None:
    """Print the schema and the first `n` rows untruncated."""
    df.printSchema()
    df.orderBy(order_by).show(n, truncate=False)
