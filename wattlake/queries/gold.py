"""Gold-layer jobs over a folder of lake tables.

Each function takes a session and the folder holding the input tables
(`obs_history`, `area_list`, `commodity_list`, `flow_list`, ...), runs the job
and returns its result.  Outputs are written under the session's lake root.
The SQL constants state the same results in plain SQL over views named after
the input tables; the tests compare both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wattlake.lake import Lake, read_table, table_for
from wattlake.operators import star, summaries
from wattlake.plans import silver
from wattlake.plans.gold import GOLD_TABLES, GoldBuild, mart_totals, refresh_from_feeds
from wattlake.sinks import tables


def gold_build(spark: SparkSession, data_dir: str, publish: bool = True) -> GoldBuild:
    """A gold build over the silver observations and raw code lists in `data_dir`; reports don't publish its tables."""
    return GoldBuild(
        read_table(spark, data_dir, "obs_history"),
        read_table(spark, data_dir, "area_list"),
        read_table(spark, data_dir, "commodity_list"),
        read_table(spark, data_dir, "flow_list"),
        Lake(spark) if publish else None,
    )


def gold_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean country list: typed, distinct, no missing field; repeated codes reported."""
    return gold_build(spark, data_dir).countries()


def gold_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean commodity list: distinct (code, label) pairs with both present."""
    return gold_build(spark, data_dir).commodities()


def gold_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transaction list: distinct (code, label) pairs with both present."""
    return gold_build(spark, data_dir).flows()


def electricity_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold wide table: kept observations labelled with country, commodity and flow."""
    return gold_build(spark, data_dir).wide()


def refresh_gold_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed lines and code lists taken through bronze and silver to gold; rows and value total per table.

    Observations are appended once, so running it again gives the same rows.
    """
    names = ["energy_feed", "feed_manifest", "obs_history", "area_list", "commodity_list", "flow_list"]
    tables = [read_table(spark, data_dir, name) for name in names]
    return refresh_from_feeds(*tables, Lake(spark), table_for(data_dir, "electricity_landed"))


def load_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the silver and gold tables in the catalog where missing and reload them; returns their columns."""
    lake, build = Lake(spark), gold_build(spark, data_dir)
    silver_tables = {
        "silver.countrycodes": silver.silver_countries(build.area_list),
        "silver.commodity": build.commodity_list.select("code", "commodity"),
        "silver.transaction": build.flow_list.select("code", "transaction"),
        "silver.electricity": build.observations,
    }
    names = tables.create_layer_tables(spark, lake)
    build.tables()
    frames = silver_tables | {f"gold.{name}": lake.read("gold", name) for name in GOLD_TABLES}
    for name in names:
        tables.reload_table(frames[name], name, lake)
    return reduce(DataFrame.unionByName, [tables.table_columns(spark, name) for name in names])


def electricity_complete_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold wide table built by one Spark SQL statement over temporary views (not stored)."""
    build = gold_build(spark, data_dir)
    return star.star_join_sql(
        star.gold_fact(build.observations), build.country_frame(), build.commodity_frame(), build.flow_frame()
    )


def energy_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, largest, smallest and mean value per year over the wide table."""
    return gold_build(spark, data_dir).per_year()


def energy_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, largest, smallest and mean value per country ISO code."""
    return gold_build(spark, data_dir).per_country()


def energy_per_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, largest, smallest and mean value per commodity name."""
    return gold_build(spark, data_dir).per_commodity()


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all seven gold tables; one row per table with its row count."""
    return gold_build(spark, data_dir).run()


def mart_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand totals of the three marts and of the wide table, which must agree."""
    return mart_totals(gold_build(spark, data_dir, publish=False))


def energy_cube_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the wide table rolled up year > country > commodity."""
    return summaries.energy_cube_rollup(gold_build(spark, data_dir, publish=False).wide())


# Integer of a whole-number code text ('4', '004', '4.0'), else null.
WHOLE_NUMBER_SQL = (
    "CASE WHEN regexp_matches(trim({c}), '^[+-]?[0-9]+(\\.0*)?$') "
    "THEN TRY_CAST(regexp_extract(trim({c}), '^([+-]?[0-9]+)', 1) AS INTEGER) END"
)

GOLD_COUNTRY_CODES_SQL = f"""
SELECT DISTINCT m49code, countryorarea, isoalpha3code FROM (
  SELECT {WHOLE_NUMBER_SQL.format(c="m49_code")} AS m49code,
         country_or_area AS countryorarea, iso_alpha3_code AS isoalpha3code
  FROM area_list)
WHERE m49code IS NOT NULL AND countryorarea IS NOT NULL AND isoalpha3code IS NOT NULL
"""

GOLD_COMMODITIES_SQL = """
SELECT DISTINCT code, commodity FROM commodity_list WHERE code IS NOT NULL AND commodity IS NOT NULL
"""

GOLD_FLOWS_SQL = """
SELECT DISTINCT code, "transaction" FROM flow_list WHERE code IS NOT NULL AND "transaction" IS NOT NULL
"""

ELECTRICITY_COMPLETE_SQL = f"""
WITH countries AS ({GOLD_COUNTRY_CODES_SQL}),
commodities AS ({GOLD_COMMODITIES_SQL}),
flows AS ({GOLD_FLOWS_SQL}),
fact AS (
  SELECT * FROM obs_history
  WHERE (CASE WHEN id IS NULL THEN 1 ELSE 0 END + CASE WHEN freq IS NULL THEN 1 ELSE 0 END
       + CASE WHEN ref_area IS NULL THEN 1 ELSE 0 END + CASE WHEN commodity IS NULL THEN 1 ELSE 0 END
       + CASE WHEN "transaction" IS NULL THEN 1 ELSE 0 END + CASE WHEN unit_measure IS NULL THEN 1 ELSE 0 END
       + CASE WHEN time_period IS NULL THEN 1 ELSE 0 END + CASE WHEN value IS NULL OR isnan(value) THEN 1 ELSE 0 END
       + CASE WHEN unit_mult IS NULL THEN 1 ELSE 0 END + CASE WHEN obs_status IS NULL THEN 1 ELSE 0 END
       + CASE WHEN conversion_factor IS NULL OR isnan(conversion_factor) THEN 1 ELSE 0 END) <= 1)
SELECT f.id, f.freq, c.countryorarea AS country_name, c.isoalpha3code AS country_codes,
       f.commodity AS commodity_code, m.commodity AS commodity_name,
       f."transaction" AS transaction_code, t."transaction" AS transaction_name,
       f.unit_measure, f.time_period, f.value, f.obs_status
FROM fact f
LEFT JOIN countries c ON c.m49code = f.ref_area
LEFT JOIN commodities m ON m.code = f.commodity
LEFT JOIN flows t ON t.code = f."transaction"
"""


def _mart_sql(key: str, names: tuple[str, str, str, str]) -> str:
    total, largest, smallest, mean = names
    return f"""
WITH wide AS ({ELECTRICITY_COMPLETE_SQL}),
m AS (SELECT {key}, CAST(SUM(value) AS DOUBLE) AS {total}, MAX(value) AS {largest},
             MIN(value) AS {smallest}, AVG(value) AS {mean} FROM wide GROUP BY {key})
SELECT CAST(row_number() OVER (ORDER BY {key} ASC NULLS FIRST) AS INTEGER) AS position, * FROM m
"""


ENERGY_PER_YEAR_SQL = _mart_sql(*summaries.PER_YEAR)
ENERGY_PER_COUNTRY_SQL = _mart_sql(*summaries.PER_COUNTRY)
ENERGY_PER_COMMODITY_SQL = _mart_sql(*summaries.PER_COMMODITY)

BUILD_GOLD_SQL = f"""
SELECT 'transaction' AS table_name, (SELECT COUNT(*) FROM ({GOLD_FLOWS_SQL})) AS row_count
UNION ALL SELECT 'commodity', (SELECT COUNT(*) FROM ({GOLD_COMMODITIES_SQL}))
UNION ALL SELECT 'countrycodes', (SELECT COUNT(*) FROM ({GOLD_COUNTRY_CODES_SQL}))
UNION ALL SELECT 'electricity_complete', (SELECT COUNT(*) FROM ({ELECTRICITY_COMPLETE_SQL}))
UNION ALL SELECT 'electricity_per_year', (SELECT COUNT(*) FROM ({ENERGY_PER_YEAR_SQL}))
UNION ALL SELECT 'electricity_per_country', (SELECT COUNT(*) FROM ({ENERGY_PER_COUNTRY_SQL}))
UNION ALL SELECT 'electricity_per_commodity', (SELECT COUNT(*) FROM ({ENERGY_PER_COMMODITY_SQL}))
"""

MART_CONSISTENCY_CHECK_SQL = f"""
WITH wide AS ({ELECTRICITY_COMPLETE_SQL})
SELECT 'year' AS mart, CAST(SUM(value) AS DOUBLE) AS grand_total, COUNT(DISTINCT time_period) + MAX(CASE WHEN time_period IS NULL THEN 1 ELSE 0 END) AS groups FROM wide
UNION ALL SELECT 'country', CAST(SUM(value) AS DOUBLE), COUNT(DISTINCT country_codes) + MAX(CASE WHEN country_codes IS NULL THEN 1 ELSE 0 END) FROM wide
UNION ALL SELECT 'commodity', CAST(SUM(value) AS DOUBLE), COUNT(DISTINCT commodity_name) + MAX(CASE WHEN commodity_name IS NULL THEN 1 ELSE 0 END) FROM wide
UNION ALL SELECT 'wide', CAST(SUM(value) AS DOUBLE), COUNT(*) FROM wide
"""

ENERGY_CUBE_ROLLUP_SQL = f"""
WITH wide AS ({ELECTRICITY_COMPLETE_SQL})
SELECT CAST(CASE grouping(time_period, country_codes, commodity_name)
              WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       time_period, country_codes, commodity_name,
       CAST(SUM(value) AS DOUBLE) AS total, COUNT(value) AS obs_count
FROM wide GROUP BY ROLLUP (time_period, country_codes, commodity_name)
"""
