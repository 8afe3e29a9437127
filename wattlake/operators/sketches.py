"""Approximate aggregates and sampling with stated error bounds.

HyperLogLog (`hll_sketch_agg`) and the Greenwald-Khanna quantile
summary (`percentile_approx`) are mergeable sketches: each task keeps a
fixed-size summary per group and only summaries cross the shuffle, so a hot
group costs no more than any other.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.codes import whole_number_int
from wattlake.operators.feed import area_texts

# 2**14 registers: a relative standard deviation under 1%, and close to exact for small counts.
DISTINCT_BITS = 14
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# From this many values on, the rank that a quantile rounds up to lies within 1% of it.
ROUNDED_UP_FROM = 100


def approx_distinct_series(history: DataFrame, bits: int = DISTINCT_BITS) -> DataFrame:
    """Per area: estimated number of distinct (commodity, transaction) series and exact row count."""
    return (
        history.filter(F.col("ref_area").isNotNull())
        .groupBy("ref_area")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.to_json(F.struct("commodity", "transaction")), bits)).cast("double").alias("est_series"),
            F.count(F.lit(1)).alias("exact_rows"),
        )
    )


def approx_percentiles(current: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per year: exact count and approximate median and 90th percentile of the values.

    The quantile summary takes constant ranks only and rounds them up.  A small year needs the nearest
    rank, which depends on its count, so the summary is asked for every small count and the year picks its own.
    """
    small = F.least("n", F.lit(ROUNDED_UP_FROM)).cast("int")
    return (
        current.groupBy("time_period")
        .agg(
            F.count("value").alias("n"),
            F.percentile_approx("value", _ranks_by_count(0.5), accuracy).alias("_p50"),
            F.percentile_approx("value", _ranks_by_count(0.9), accuracy).alias("_p90"),
        )
        .select("time_period", "n", F.element_at("_p50", small).alias("p50"), F.element_at("_p90", small).alias("p90"))
    )


def _ranks_by_count(share: float) -> list[float]:
    """For 1, 2, ... values the share that leads to the nearest rank, at last `share` itself."""
    nearest = [(max(1, math.floor(share * n + 0.5)) - 0.5) / n for n in range(1, ROUNDED_UP_FROM)]
    return [*nearest, share]


def heavy_areas(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Areas holding at least `share` of distinct parsable feed records, with their counts.

    The area is the number of a whole-number code text, else the raw text.
    Counts are exact after per-record deduplication, so they satisfy any
    error bound; the per-area count uses partial aggregation, so an area
    holding a third of all records costs one partial row per task.
    """
    area = F.coalesce(whole_number_int("raw_text").cast("string"), F.col("raw_text"))
    counts = area_texts(feed).groupBy(area.alias("area")).agg(F.count(F.lit(1)).alias("est_records"))
    total = counts.agg(F.sum("est_records")).scalar()
    return counts.filter(F.col("est_records") >= F.lit(share) * total).select("area", F.col("est_records").cast("double").alias("est_records"))


def stratified_sample(current: DataFrame, group: str = "commodity", per_group: int = 100, seed: int = 42) -> DataFrame:
    """Up to `per_group` rows per group, uniformly at random without replacement.

    Each row gets a seeded 64-bit hash of its id as a random key; the rows with
    the smallest keys form the sample.  A row-number filter lets Spark keep
    only the best `per_group` keys per group in each task before the shuffle,
    so a group holding a third of the rows never reaches one task whole.
    """
    key = F.xxhash64(F.col("id"), F.lit(seed))
    w = Window.partitionBy(group).orderBy(key, F.col("id"))
    return (
        current.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= per_group)
        .select(group, "id", "value")
    )
