"""Checks on code lists and on the codes the observations use.

Code lists are small and fixed in size; the observation side is aggregated to
one row per distinct code before it meets a list, so the joins here are
between two small tables whatever the size of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.codes import DECIMAL_NUMBER, DIGITS_ONLY


def missing_codes(
    observations: DataFrame,
    countries: DataFrame,
    commodities: DataFrame,
    flows: DataFrame,
) -> DataFrame:
    """Codes used by observations that no clean code list defines, with their row counts.

    Area codes are compared as integers and reported as decimal text;
    commodity and transaction codes are compared as exact text.  The
    observations are read once: each row yields its three (list, code) pairs,
    which are counted in one aggregation and checked with one anti join
    against the three lists together.
    """
    pairs = F.array(
        F.struct(F.lit("country").alias("code_list"), F.col("ref_area").cast("string").alias("code")),
        F.struct(F.lit("commodity").alias("code_list"), F.col("commodity").alias("code")),
        F.struct(F.lit("transaction").alias("code_list"), F.col("transaction").alias("code")),
    )
    used = (
        observations.select(F.explode(pairs).alias("_p"))
        .select("_p.*")
        .filter(F.col("code").isNotNull())
        .groupBy("code_list", "code")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    listed = (
        countries.select(F.lit("country").alias("code_list"), F.col("m49code").cast("string").alias("code"))
        .unionByName(commodities.select(F.lit("commodity").alias("code_list"), "code"))
        .unionByName(flows.select(F.lit("transaction").alias("code_list"), "code"))
        .distinct()
    )
    return used.join(listed, ["code_list", "code"], "left_anti").select("code_list", "code", "row_count")


def code_collisions(flow_list: DataFrame) -> DataFrame:
    """Digit-only transaction codes that differ as text but are equal as integers."""
    codes = (
        flow_list.select("code")
        .filter(F.col("code").isNotNull() & F.col("code").rlike(DIGITS_ONLY))
        .distinct()
        .withColumn("int_value", F.col("code").try_cast("decimal(38,0)"))
    )
    shared = codes.groupBy("int_value").agg(F.count(F.lit(1)).alias("codes_sharing")).filter("codes_sharing > 1")
    return codes.join(shared, "int_value").select(
        F.col("int_value").cast("long").alias("int_value"),
        "code",
        F.col("codes_sharing").cast("int").alias("codes_sharing"),
    )


def label_case_conflicts(commodity_list: DataFrame, flow_list: DataFrame) -> DataFrame:
    """Labels of the same list that differ only by letter case (Unicode lower case)."""
    labels = (
        commodity_list.select(F.lit("commodity").alias("list_name"), F.col("commodity").alias("label"))
        .unionByName(flow_list.select(F.lit("transaction").alias("list_name"), F.col("transaction").alias("label")))
        .filter(F.col("label").isNotNull())
        .distinct()
        .withColumn("folded", F.lower("label"))
    )
    shared = labels.groupBy("list_name", "folded").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return labels.join(shared, ["list_name", "folded"]).select("list_name", "folded", "label")


def infer_text_types(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Type a header-CSV reader with inference would give each text column.

    'int' when every non-null value is an optional minus sign and digits within
    the 32-bit range; else 'double' when every non-null value is a decimal
    number; else 'string' (also for a column without values).  One aggregation
    pass over the table.
    """
    aggs = []
    for c in columns:
        v = F.col(c)
        as_long = F.when(v.rlike(r"^-?[0-9]+\z"), v.try_cast("decimal(38,0)"))
        is_int = as_long.isNotNull() & as_long.between(-(2**31), 2**31 - 1)
        is_double = v.rlike(DECIMAL_NUMBER)
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.sum(F.when(v.isNotNull() & ~is_int, 1).otherwise(0)).alias(f"{c}__not_int"),
            F.sum(F.when(v.isNotNull() & ~is_double, 1).otherwise(0)).alias(f"{c}__not_double"),
        ]
    stats = df.agg(*aggs)
    rows = []
    for c in columns:
        inferred = (
            F.when(F.col(f"{c}__n") == 0, "string")
            .when(F.col(f"{c}__not_int") == 0, "int")
            .when(F.col(f"{c}__not_double") == 0, "double")
            .otherwise("string")
        )
        rows.append(F.struct(F.lit(c).alias("column_name"), inferred.alias("inferred_type")))
    return stats.select(F.explode(F.array(*rows)).alias("_r")).select(
        F.lit(table_name).alias("table_name"), "_r.column_name", "_r.inferred_type"
    )
