"""Approximate queries checked against exact answers within their stated bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from wattlake.lake import read_table
from wattlake.operators import series
from wattlake.queries import approx


def test_distinct_series_within_five_percent(spark, sf_dir):
    history = read_table(spark, sf_dir, "obs_history").filter(F.col("ref_area").isNotNull())
    exact = {
        r.ref_area: (r.series, r.rows)
        for r in history.groupBy("ref_area")
        .agg(F.countDistinct(F.struct("commodity", "transaction")).alias("series"), F.count(F.lit(1)).alias("rows"))
        .collect()
    }
    got = approx.approx_distinct_series_per_country(spark, sf_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        series_n, rows = exact[r.ref_area]
        assert abs(r.est_series - series_n) <= 0.05 * series_n
        assert r.exact_rows == rows


def test_percentiles_rank_within_one_percent(spark, sf_dir):
    current = series.current_observations(read_table(spark, sf_dir, "obs_history"))
    values = {}
    for r in current.select("time_period", "value").collect():
        values.setdefault(r.time_period, []).append(r.value)
    for r in approx.approx_value_percentiles_per_year(spark, sf_dir).collect():
        v = sorted(values[r.time_period])
        n = len(v)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks, (r.time_period, est)
            # Where no whole rank lies within 1%, the nearest one counts.
            nearest = min(abs(k - q * n) for k in range(1, n + 1))
            assert min(abs(k - q * n) for k in ranks) <= max(0.01 * n, nearest) + 1e-9


def test_top_areas_meet_the_share_bounds(spark, sf_dir):
    feed = read_table(spark, sf_dir, "energy_feed")
    from wattlake.functions.codes import whole_number_int
    from wattlake.operators.feed import one_per_record, payload_texts

    texts = payload_texts(one_per_record(feed), literal_keys=("ref_area",)).filter(
        F.col("ok") & F.col("t_ref_area").isNotNull()
    )
    exact = {
        r.area: r.n
        for r in texts.select(F.coalesce(whole_number_int("t_ref_area").cast("string"), F.col("t_ref_area")).alias("area"))
        .groupBy("area")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    total = sum(exact.values())
    got = {r.area: r.est_records for r in approx.approx_top_areas(spark, sf_dir).collect()}
    for area, n in exact.items():
        if n >= 0.01 * total:
            assert area in got
        if n < 0.005 * total:
            assert area not in got
    for area, est in got.items():
        assert abs(est - exact[area]) <= 0.005 * total


def test_stratified_sample_laws(spark, sf_dir):
    current = series.current_observations(read_table(spark, sf_dir, "obs_history"))
    sizes = {r.commodity: r.n for r in current.groupBy("commodity").agg(F.count(F.lit(1)).alias("n")).collect()}
    ids = {r.id: r.commodity for r in current.select("id", "commodity").collect()}
    sample = approx.stratified_sample_by_commodity(spark, sf_dir, seed=7).collect()
    got = {}
    for r in sample:
        assert ids[r.id] == r.commodity
        got.setdefault(r.commodity, []).append(r.id)
    for commodity, n in sizes.items():
        assert len(got.get(commodity, [])) == min(100, n)
        assert len(set(got.get(commodity, []))) == len(got.get(commodity, []))
    again = approx.stratified_sample_by_commodity(spark, sf_dir, seed=7).collect()
    assert sorted(r.id for r in again) == sorted(r.id for r in sample)
    other = approx.stratified_sample_by_commodity(spark, sf_dir, seed=8).collect()
    assert sorted(r.id for r in other) != sorted(r.id for r in sample)
