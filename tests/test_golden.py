"""A hand-worked gold build on eight made-up observations."""

from __future__ import annotations

import os

import pytest

from wattlake.lake import Lake
from wattlake.operators import star
from wattlake.plans.gold import GoldBuild

AREAS = [("4.0", "Arden", "ARD"), ("8", "Borovia", "BOR"), ("008", "Borovia", "BOR"), ("12", "Calder", None), (None, None, None)]
COMMODITIES = [("7000", "Total"), ("7000H", "Hydro"), ("7000W", "Wind"), ("7000S", None)]
FLOWS = [("01", "Output"), ("12", "Use"), ("013", "Output, refined"), ("13", "Capacity"), ("NA", "Use – all")]
# id, ref_area, commodity, transaction, time_period, value, obs_status
FACT = [
    (1, 4, "7000H", "01", 2000, 10.0, "A"),
    (2, 4, "7000H", "01", 2000, 10.0, "A"),
    (3, 4, "7000", "12", 2000, 100.0, "A"),
    (4, 8, "7000W", "013", 2001, 2.5, "A"),
    (5, 8, "7000W", "01", 2001, None, "A"),
    (6, 8, "7000W", "01", 2002, None, None),
    (7, 999, "7000H", "01", 2001, 7.5, "A"),
    (8, 12, "7000S", "NA", 2001, 20.0, "A"),
]


@pytest.fixture()
def build(spark, scratch_dir):
    areas = spark.createDataFrame(
        [(None, "areas.csv", name, code, iso) for code, name, iso in AREAS],
        "file_modified_at timestamp, source_file string, country_or_area string, m49_code string, iso_alpha3_code string",
    )
    commodities = spark.createDataFrame(COMMODITIES, "code string, commodity string")
    flows = spark.createDataFrame(FLOWS, "code string, transaction string")
    fact = spark.createDataFrame(
        [(i, None, "A", a, c, t, "GWHR", y, v, 0, s, 3.6) for i, a, c, t, y, v, s in FACT],
        "id long, loaded_at timestamp, freq string, ref_area int, commodity string, transaction string, "
        "unit_measure string, time_period int, value double, unit_mult int, obs_status string, conversion_factor double",
    )
    return GoldBuild(fact, areas, commodities, flows, Lake(spark, os.path.join(scratch_dir, "lake-golden")))


def test_wide_table(build):
    wide = {r.id: r for r in build.wide().collect()}
    assert sorted(wide) == [1, 2, 3, 4, 5, 7, 8]
    assert wide[4].transaction_name == "Output, refined"
    assert wide[7].country_codes is None and wide[7].commodity_name == "Hydro"
    assert wide[8].country_name is None and wide[8].commodity_name is None
    assert wide[5].value is None and wide[5].country_codes == "BOR"


def test_marts(build):
    year = [tuple(r) for r in build.per_year().orderBy("position").collect()]
    assert year == [(1, 2000, 120.0, 100.0, 10.0, 40.0), (2, 2001, 30.0, 20.0, 2.5, 10.0)]
    country = [tuple(r) for r in build.per_country().orderBy("position").collect()]
    assert country == [
        (1, None, 27.5, 20.0, 7.5, 13.75),
        (2, "ARD", 120.0, 100.0, 10.0, 40.0),
        (3, "BOR", 2.5, 2.5, 2.5, 2.5),
    ]
    commodity = [tuple(r) for r in build.per_commodity().orderBy("position").collect()]
    assert commodity[0] == (1, None, 20.0, 20.0, 20.0, 20.0)
    assert commodity[1][:5] == (2, "Hydro", 27.5, 10.0, 7.5)
    assert commodity[1][5] == pytest.approx(27.5 / 3)
    assert commodity[2:] == [(3, "Total", 100.0, 100.0, 100.0, 100.0), (4, "Wind", 2.5, 2.5, 2.5, 2.5)]


def test_build_reports_every_table_and_rerun_is_stable(build, spark, scratch_dir):
    counts = dict((r.table_name, r.row_count) for r in build.run().collect())
    assert counts == {
        "transaction": 5,
        "commodity": 3,
        "countrycodes": 2,
        "electricity_complete": 7,
        "electricity_per_year": 2,
        "electricity_per_country": 3,
        "electricity_per_commodity": 4,
    }
    first = sorted(tuple(r) for r in build.lake.read("gold", "electricity_per_commodity").collect())
    rebuilt = GoldBuild(build.observations, build.area_list, build.commodity_list, build.flow_list, build.lake)
    rebuilt.run()
    assert sorted(tuple(r) for r in build.lake.read("gold", "electricity_per_commodity").collect()) == first


def test_sql_star_join_equals_dataframe_join(build):
    fact = star.gold_fact(build.observations)
    args = (fact, build.country_frame(), build.commodity_frame(), build.flow_frame())
    assert sorted(star.label_observations(*args).collect()) == sorted(star.star_join_sql(*args).collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_code_lists_broadcast_by_size_estimate(spark, sf_dir):
    from wattlake.queries import gold

    assert _plan(gold.gold_build(spark, sf_dir).wide_frame()).count("BroadcastHashJoin") == 3


def test_code_lists_without_statistics_are_counted_then_broadcast(build):
    fact = star.gold_fact(build.observations)
    wide = star.label_observations(
        fact, build.country_frame(), build.commodity_frame(), build.flow_frame(), check_sizes=True
    )
    assert _plan(wide).count("BroadcastHashJoin") == 3


def test_build_from_typed_silver_tables_matches(build, spark, scratch_dir):
    from wattlake.plans import silver

    silver_tables = {
        "countrycodes": silver.silver_countries(build.area_list),
        "commodity": build.commodity_list,
        "transaction": build.flow_list,
        "electricity": build.observations.drop("loaded_at"),
    }
    other = GoldBuild.from_silver(silver_tables, Lake(spark, os.path.join(scratch_dir, "lake-golden-silver")))
    assert _plan(other.wide_frame()).count("BroadcastHashJoin") == 3
    assert sorted(other.wide().collect()) == sorted(build.wide().collect())
    assert sorted(tuple(r) for r in other.per_country().collect()) == sorted(tuple(r) for r in build.per_country().collect())
