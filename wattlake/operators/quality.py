"""Data-quality operators: deduplication, sparse-row removal and key/length checks.

Each check returns a DataFrame of violations instead of raising, so a job can
write the report, decide, and fail the load only when it must.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.codes import nan_safe_null_count


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row duplicates (partial aggregation before the shuffle)."""
    return df.dropDuplicates()


def drop_sparse_rows(df: DataFrame, min_non_null: int, columns: list[str] | None = None) -> DataFrame:
    """Keep rows with at least `min_non_null` non-null values among `columns`.

    A floating NaN counts as missing; an empty string does not.
    """
    cols = columns or df.columns
    return df.filter((F.lit(len(cols)) - nan_safe_null_count(df, cols)) >= min_non_null)


def check_primary_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Null and repeated keys: one row per violating key with its row count.

    Columns: the key columns, `violation` ('null' when any key part is null,
    else 'duplicate') and `row_count`.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.withColumn("violation", F.when(any_null, "null").otherwise("duplicate")).filter(
        any_null | (F.col("row_count") > 1)
    )


def check_max_length(df: DataFrame, limits: dict[str, int], table_name: str) -> DataFrame:
    """Distinct text values longer than their limit (counted in code points).

    One pass over the table: each row contributes only its over-limit values,
    as (column, value) pairs, before a single aggregation.
    Columns: table_name, column_name, value, char_length, row_count.
    """
    if not limits:
        raise ValueError("no columns to check")
    pairs = F.array(
        *[
            F.when(
                F.char_length(F.col(c).cast("string")) > limit,
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")),
            )
            for c, limit in limits.items()
        ]
    )
    long_values = df.select(F.explode(pairs).alias("_v")).filter(F.col("_v").isNotNull()).select("_v.*")
    return long_values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "value",
        F.char_length("value").cast("int").alias("char_length"),
        "row_count",
    )


def duplicate_keys(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Keys held by two or more rows, with how their values differ.

    Nulls in the key are equal to nulls.  Columns: the keys, row_count,
    distinct_values (non-null), min_value, max_value, conflicting.
    """
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct(value).alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
        .filter(F.col("row_count") >= 2)
        .withColumn("distinct_values", F.col("distinct_values").cast("long"))
        .withColumn("conflicting", F.col("distinct_values") > 1)
    )


def unit_mix(history: DataFrame, series_key: list[str]) -> DataFrame:
    """Series stored under more than one unit of measure, with the units and row counts.

    Marts add values as they are, so a series whose unit changes over the
    years mixes units in every total it enters.
    """
    units = history.filter(F.col("unit_measure").isNotNull())
    for c in series_key:
        units = units.filter(F.col(c).isNotNull())
    per_unit = units.groupBy(*series_key, "unit_measure").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_unit.groupBy(*series_key)
        .agg(
            F.count(F.lit(1)).cast("long").alias("units"),
            F.array_sort(F.collect_list("unit_measure")).alias("unit_list"),
            F.sum("_rows").cast("long").alias("row_count"),
        )
        .filter(F.col("units") > 1)
    )


def distinct_rows_missing(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct rows of `left` on `columns` that `right` lacks, nulls equal to nulls.

    Both sides are grouped together, so that each is shuffled once, without its copies, and none is sorted.
    """
    both = left.select(*columns, F.lit(False).alias("_known")).union(right.select(*columns, F.lit(True)))
    return both.groupBy(*columns).agg(F.max("_known").alias("_known")).filter(~F.col("_known")).drop("_known")


def null_safe_anti_join(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of `left` equal to no row of `right` on `columns`, nulls equal to nulls.

    Spark plans null-safe equality as an ordinary equi-join key, so this is a
    hash or sort-merge anti join, never a nested loop.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in columns])
    cond = None
    for c in columns:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, "left_anti")
