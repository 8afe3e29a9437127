"""Approximate summaries and sampling over stored observations and landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.lake import read_table
from wattlake.operators import series, sketches
from wattlake.queries.feed import landed_lines


def approx_distinct_series_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct series per country (1% relative standard deviation)."""
    return sketches.approx_distinct_series(read_table(spark, data_dir, "obs_history"))


def approx_value_percentiles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of current values per year."""
    current = series.current_observations(read_table(spark, data_dir, "obs_history"))
    return sketches.approx_percentiles(current)


def approx_top_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas holding at least 1% of landed feed records, with their record counts."""
    return sketches.heavy_areas(landed_lines(spark, data_dir), 0.01)


def stratified_sample_by_commodity(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of up to 100 current observations per commodity."""
    current = series.current_observations(read_table(spark, data_dir, "obs_history"))
    return sketches.stratified_sample(current, "commodity", 100, seed)
