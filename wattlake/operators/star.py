"""Code lists, the labelling star join and the gold wide table.

Code lists are dimension tables: a few hundred rows that do not grow with the
observations.  Spark's planner broadcasts a join side only when its estimated
size is below `spark.sql.autoBroadcastJoinThreshold` (estimated from the
Parquet file sizes, and checked again at run time by adaptive execution);
above it the join falls back to a sort-merge join, which adaptive execution
splits when one code is hot.  Sources without size statistics (JDBC tables)
get an explicit row-count check instead (`check_sizes=True`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.contracts import OBSERVATION_COLUMNS, WIDE_COLUMNS
from wattlake.functions.codes import whole_number_int
from wattlake.operators.quality import distinct_rows, drop_sparse_rows

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 200_000


def type_country_list(area_list: DataFrame) -> DataFrame:
    """Raw country list to (m49code int, countryorarea, isoalpha3code), plus `code_ok`.

    m49code is the integer of the trimmed code text when it is a whole number;
    `code_ok` tells rows whose code is usable from rows to set aside.
    """
    return area_list.select(
        whole_number_int("m49_code").alias("m49code"),
        F.col("country_or_area").alias("countryorarea"),
        F.col("iso_alpha3_code").alias("isoalpha3code"),
        F.col("m49_code").alias("raw_code"),
    ).withColumn("code_ok", F.col("m49code").isNotNull())


def clean_countries(area_list: DataFrame) -> DataFrame:
    """Gold country list: distinct typed rows with all three fields present."""
    typed = type_country_list(area_list).select("m49code", "countryorarea", "isoalpha3code")
    return drop_sparse_rows(distinct_rows(typed), 3)


def clean_typed_countries(countries: DataFrame) -> DataFrame:
    """Gold country list from typed silver rows: distinct, all three fields present."""
    typed = countries.select("m49code", "countryorarea", "isoalpha3code")
    return drop_sparse_rows(distinct_rows(typed), 3)


def clean_code_list(code_list: DataFrame, label: str) -> DataFrame:
    """Gold code list: distinct (code, label) pairs with both present, text unchanged."""
    return drop_sparse_rows(distinct_rows(code_list.select("code", label)), 2)


def gold_fact(observations: DataFrame) -> DataFrame:
    """Silver observations kept by gold: at most one missing among id and the ten columns."""
    cols = ["id", *OBSERVATION_COLUMNS]
    return drop_sparse_rows(observations.select(*cols), len(cols) - 1)


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark `dim` for broadcast when it holds at most `max_rows` rows.

    The count runs on the dimension only (a small scan).  Larger dimensions
    are returned unmarked and joined by shuffle.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def bounded_broadcasts(dims: list[DataFrame], max_rows: int = BROADCAST_MAX_ROWS) -> list[DataFrame]:
    """`bounded_broadcast` for several dimensions with a single counting job."""
    probes = [d.limit(max_rows + 1).select(F.lit(i).alias("_dim")) for i, d in enumerate(dims)]
    union = probes[0]
    for p in probes[1:]:
        union = union.unionByName(p)
    counts = {r["_dim"]: r["count"] for r in union.groupBy("_dim").count().collect()}
    return [F.broadcast(d) if counts.get(i, 0) <= max_rows else d for i, d in enumerate(dims)]


def lookup_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, checked: bool = False) -> DataFrame:
    """Left outer equi-join adding the dimension's other columns to every fact row.

    Unmatched or null keys keep the fact row with null labels; a key present on
    several dimension rows yields one row per dimension row.  With `checked`,
    `dim` has already been through the size check.
    """
    renamed = dim.withColumnRenamed(dim_key, "_dim_key")
    side = renamed if checked else bounded_broadcast(renamed)
    return fact.join(side, fact[fact_key] == F.col("_dim_key"), "left").drop("_dim_key")


def label_observations(
    fact: DataFrame,
    countries: DataFrame,
    commodities: DataFrame,
    flows: DataFrame,
    check_sizes: bool = False,
) -> DataFrame:
    """The gold wide table: each fact row labelled with country, commodity and flow names.

    With `check_sizes`, the code lists are counted (one job) and marked for
    broadcast when within the bound; otherwise the planner's size estimate
    decides.
    """
    if check_sizes:
        countries, commodities, flows = bounded_broadcasts([countries, commodities, flows])
    joined = lookup_join(fact, countries, "ref_area", "m49code", checked=True)
    joined = lookup_join(
        joined, commodities.withColumnRenamed("commodity", "commodity_name"), "commodity", "code", checked=True
    )
    joined = lookup_join(
        joined, flows.withColumnRenamed("transaction", "transaction_name"), "transaction", "code", checked=True
    )
    return project_wide(joined)


def project_wide(joined: DataFrame) -> DataFrame:
    """Rename the joined columns to the twelve published wide-table columns."""
    return joined.select(
        F.col("id").cast("long").alias("id"),
        "freq",
        F.col("countryorarea").alias("country_name"),
        F.col("isoalpha3code").alias("country_codes"),
        F.col("commodity").alias("commodity_code"),
        "commodity_name",
        F.col("transaction").alias("transaction_code"),
        "transaction_name",
        "unit_measure",
        "time_period",
        "value",
        "obs_status",
    ).select(*WIDE_COLUMNS)


# The same star join written as one SQL statement over four temporary views.
STAR_JOIN_SQL = """
SELECT f.id, f.freq,
       c.countryorarea AS country_name, c.isoalpha3code AS country_codes,
       f.commodity AS commodity_code, m.commodity AS commodity_name,
       f.transaction AS transaction_code, t.transaction AS transaction_name,
       f.unit_measure, f.time_period, f.value, f.obs_status
FROM {fact} f
LEFT JOIN {countries} c ON c.m49code = f.ref_area
LEFT JOIN {commodities} m ON m.code = f.commodity
LEFT JOIN {flows} t ON t.code = f.transaction
"""


def star_join_sql(fact: DataFrame, countries: DataFrame, commodities: DataFrame, flows: DataFrame) -> DataFrame:
    """The wide table through Spark SQL over temporary views; equal to `label_observations`."""
    spark = fact.sparkSession
    names = {}
    for role, df in (("fact", fact), ("countries", countries), ("commodities", commodities), ("flows", flows)):
        view = f"wattlake_{role}_{id(df)}"
        df.createOrReplaceTempView(view)
        names[role] = view
    return spark.sql(STAR_JOIN_SQL.format(**names))
