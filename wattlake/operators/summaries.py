"""Summary marts over the gold wide table.

All marts share one summary function: sum, max, min and unweighted mean of
the non-null values per key, with a null key kept as its own group.  Spark
computes them with partial aggregation before the shuffle, so a hot key
(one country holding a large share of rows) costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def summarize(
    wide: DataFrame,
    key: str,
    names: tuple[str, str, str, str],
    value: str = "value",
) -> DataFrame:
    """One row per distinct `key`: (total, max, min, avg) of `value` under `names`."""
    total, largest, smallest, mean = names
    return wide.groupBy(key).agg(
        F.sum(value).cast("double").alias(total),
        F.max(value).cast("double").alias(largest),
        F.min(value).cast("double").alias(smallest),
        F.avg(value).cast("double").alias(mean),
    )


def sort_by_key(mart: DataFrame, key: str) -> DataFrame:
    """Number the mart rows by ascending key, nulls first, as `position`.

    Tables do not keep row order, so the order is stored as a column.  A mart
    has one row per year or per code-list entry, a size fixed by the code
    lists rather than by the observations, so one ordered window is cheap
    here; unbounded inputs use `operators.ids.with_dense_index` instead.
    """
    position = F.row_number().over(Window.orderBy(F.col(key).asc_nulls_first())).cast("int")
    return mart.select(position.alias("position"), *mart.columns)


def mart(wide: DataFrame, key: str, names: tuple[str, str, str, str]) -> DataFrame:
    """Summary plus position: the published shape of a gold mart."""
    return sort_by_key(summarize(wide, key, names), key)


PER_YEAR = ("time_period", ("total_energy_per_year", "max_energy_per_year", "min_energy_per_year", "avg_energy_per_year"))
PER_COUNTRY = (
    "country_codes",
    ("total_energy_per_country", "max_energy_per_country", "min_energy_per_country", "avg_energy_per_country"),
)
PER_COMMODITY = (
    "commodity_name",
    ("energy_per_commodity", "max_energy_per_commodity", "min_energy_per_commodity", "avg_energy_per_commodity"),
)


def energy_cube_rollup(wide: DataFrame) -> DataFrame:
    """Totals rolled up year > country > commodity, with the rollup level.

    level 0 groups by (time_period, country_codes, commodity_name), 1 by
    (time_period, country_codes), 2 by time_period, 3 is the grand total.
    `grouping_id` tells a rolled-up column from a real null group.
    """
    gid = F.grouping_id("time_period", "country_codes", "commodity_name")
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return (
        wide.rollup("time_period", "country_codes", "commodity_name")
        .agg(
            F.sum("value").cast("double").alias("total"),
            F.count("value").alias("obs_count"),
            gid.alias("_gid"),
        )
        .select(level.cast("int").alias("level"), "time_period", "country_codes", "commodity_name", "total", "obs_count")
    )
