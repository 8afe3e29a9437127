"""Gold layer: each job against the same result stated in SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest
from oracle import compare_with_sql

from wattlake.queries import gold

CASES = [
    (gold.gold_country_codes, gold.GOLD_COUNTRY_CODES_SQL),
    (gold.gold_commodities, gold.GOLD_COMMODITIES_SQL),
    (gold.gold_flows, gold.GOLD_FLOWS_SQL),
    (gold.electricity_complete, gold.ELECTRICITY_COMPLETE_SQL),
    (gold.electricity_complete_sql, gold.ELECTRICITY_COMPLETE_SQL),
    (gold.energy_per_year, gold.ENERGY_PER_YEAR_SQL),
    (gold.energy_per_country, gold.ENERGY_PER_COUNTRY_SQL),
    (gold.energy_per_commodity, gold.ENERGY_PER_COMMODITY_SQL),
    (gold.build_gold, gold.BUILD_GOLD_SQL),
    (gold.mart_consistency_check, gold.MART_CONSISTENCY_CHECK_SQL),
    (gold.energy_cube_rollup, gold.ENERGY_CUBE_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    compare_with_sql(job(spark, sf_dir), sql, sf_dir, rel=1e-9, abs_tol=1e-4)


def test_a_replaced_table_leaves_earlier_frames_readable(spark, small_dir):
    before = gold.electricity_complete(spark, small_dir)
    rows = before.count()
    gold.electricity_complete(spark, small_dir)
    assert before.count() == rows


def test_refresh_from_landing_brings_new_observations_to_gold(spark, small_dir):
    rows = {r.table_name: r for r in gold.refresh_gold_from_landing(spark, small_dir).collect()}
    before = {r.table_name: r.row_count for r in gold.build_gold(spark, small_dir).collect()}
    assert set(rows) == set(before)
    for code_list in ["transaction", "commodity", "countrycodes"]:
        assert (rows[code_list].row_count, rows[code_list].value_total) == (before[code_list], None)
    assert rows["electricity_complete"].row_count > before["electricity_complete"]
    total = rows["electricity_complete"].value_total
    for mart in ["electricity_per_year", "electricity_per_country", "electricity_per_commodity"]:
        assert rows[mart].value_total == pytest.approx(total)
