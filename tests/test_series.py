"""Series analytics against the same results stated in SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest
from oracle import compare_with_sql

from wattlake.queries import series

NAMES = [
    "yearly_growth",
    "production_trend",
    "top_countries_per_commodity",
    "commodity_rank_per_country",
    "cumulative_by_series",
    "moving_average_3y",
    "country_profile_latest",
    "commodity_year_pivot",
    "transaction_hierarchy_rollup",
    "world_energy_totals",
    "flow_ancestor_closure",
    "interpolate_series_gaps",
    "impute_missing_values",
    "forecast_series_values",
    "backtest_forecasts",
    "value_outlier_flags",
    "series_year_gaps",
    "country_year_coverage",
    "obs_status_breakdown",
    "energy_balance_by_country_year",
    "renewable_share",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf_dir, name):
    job = getattr(series, name)
    sql = getattr(series, f"{name.upper()}_SQL")
    compare_with_sql(job(spark, sf_dir), sql, sf_dir, rel=1e-7, abs_tol=1e-6)
