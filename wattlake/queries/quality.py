"""Quality checks, reports and exports over stored observations and code lists."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.contracts import ISO_CODE_LIMIT, OBSERVATION_COLUMNS, OBSERVATION_KEY, TEXT_LIMIT
from wattlake.lake import Lake, read_table
from wattlake.operators import codelists, quality, star
from wattlake.sinks import files
from wattlake.queries.gold import (
    GOLD_COMMODITIES_SQL,
    GOLD_COUNTRY_CODES_SQL,
    GOLD_FLOWS_SQL,
    WHOLE_NUMBER_SQL,
)

SILVER_COLUMNS = ["id", *OBSERVATION_COLUMNS]


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "obs_history")


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and repeated keys of the country, commodity, transaction and observation tables."""
    typed = star.type_country_list(read_table(spark, data_dir, "area_list"))
    countries = typed.filter("code_ok").select("m49code", "countryorarea", "isoalpha3code").distinct().select(
        "m49code"
    )
    countries = countries.unionByName(typed.filter(~F.col("code_ok")).select("m49code"))
    commodities = read_table(spark, data_dir, "commodity_list").select("code", "commodity").distinct()
    flows = read_table(spark, data_dir, "flow_list").select("code", "transaction").distinct()
    checks = [
        ("countrycodes", countries, "m49code"),
        ("commodity", commodities, "code"),
        ("transaction", flows, "code"),
        ("electricity", _history(spark, data_dir), "id"),
    ]
    parts = [
        quality.check_primary_key(df.select(key), [key]).select(
            F.lit(name).alias("table_name"),
            F.col(key).cast("string").alias("key_value"),
            "violation",
            F.col("row_count").cast("long").alias("row_count"),
        )
        for name, df, key in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_max_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values over their table limit: 255 characters, 3 for the ISO country code."""
    checks = [
        ("area_list", {"country_or_area": TEXT_LIMIT, "iso_alpha3_code": ISO_CODE_LIMIT}),
        ("commodity_list", {"code": TEXT_LIMIT, "commodity": TEXT_LIMIT}),
        ("flow_list", {"code": TEXT_LIMIT, "transaction": TEXT_LIMIT}),
        ("obs_history", {c: TEXT_LIMIT for c in ["freq", "commodity", "transaction", "unit_measure", "obs_status"]}),
    ]
    parts = [quality.check_max_length(read_table(spark, data_dir, t), limits, t) for t, limits in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations repeated under different ids collapsed to one row with the earliest id."""
    return (
        _history(spark, data_dir)
        .groupBy(*OBSERVATION_COLUMNS)
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .select("id", *OBSERVATION_COLUMNS, "copies")
    )


def drop_sparse_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored observations with at most one missing field among id and the ten columns."""
    return quality.drop_sparse_rows(_history(spark, data_dir).select(*SILVER_COLUMNS), len(SILVER_COLUMNS) - 1)


def missing_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes the observations use that no clean code list defines."""
    return codelists.missing_codes(
        _history(spark, data_dir),
        star.clean_countries(read_table(spark, data_dir, "area_list")),
        star.clean_code_list(read_table(spark, data_dir, "commodity_list"), "commodity"),
        star.clean_code_list(read_table(spark, data_dir, "flow_list"), "transaction"),
    )


def code_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction codes equal as integers but different as text ('013' and '13')."""
    return codelists.code_collisions(read_table(spark, data_dir, "flow_list"))


def label_case_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodity and transaction labels that differ only by letter case."""
    return codelists.label_case_conflicts(
        read_table(spark, data_dir, "commodity_list"), read_table(spark, data_dir, "flow_list")
    )


def duplicate_observation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation keys stored more than once, and whether their values conflict."""
    return quality.duplicate_keys(_history(spark, data_dir), OBSERVATION_KEY)


def unit_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series stored under more than one unit of measure, which the marts add up as they are."""
    return quality.unit_mix(_history(spark, data_dir), ["ref_area", "commodity", "transaction"])


def normalize_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values scaled by their unit multiplier (value x 10^unit_mult)."""
    return _history(spark, data_dir).select(
        "id",
        "unit_measure",
        "value",
        "unit_mult",
        (F.col("value") * F.pow(F.lit(10.0), F.col("unit_mult"))).alias("value_scaled"),
    )


def infer_bronze_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types a header CSV read with inference would give the raw code lists."""
    checks = [
        ("area_list", ["country_or_area", "m49_code", "iso_alpha3_code"]),
        ("commodity_list", ["code", "commodity"]),
        ("flow_list", ["code", "transaction"]),
    ]
    parts = [codelists.infer_text_types(read_table(spark, data_dir, t), t, cols) for t, cols in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 stored observations with the smallest id, untruncated; prints the schema."""
    return files.preview(_history(spark, data_dir), "id", 20)


def export_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the silver observations to a new header-less CSV folder; returns its lines.

    Every run exports to a fresh folder under the lake's export area, because
    the export refuses to overwrite an existing folder.
    """
    target = Lake(spark).path("exports", f"electricity-{uuid.uuid4().hex}")
    files.export_table_csv(_history(spark, data_dir).select(*SILVER_COLUMNS), target)
    return files.csv_lines(spark, target, SILVER_COLUMNS)


# ---------------------------------------------------------------------------
# The same results stated in SQL over views named after the input tables.


def _pk_sql(table: str, source: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value,
       CASE WHEN {key} IS NULL THEN 'null' ELSE 'duplicate' END AS violation, COUNT(*) AS row_count
FROM ({source}) GROUP BY {key} HAVING {key} IS NULL OR COUNT(*) > 1
"""


_TYPED_AREAS = f"SELECT {WHOLE_NUMBER_SQL.format(c='m49_code')} AS m49code, country_or_area, iso_alpha3_code FROM area_list"

CHECK_PRIMARY_KEYS_SQL = (
    _pk_sql(
        "countrycodes",
        f"SELECT m49code FROM (SELECT DISTINCT * FROM ({_TYPED_AREAS}) WHERE m49code IS NOT NULL) "
        f"UNION ALL SELECT m49code FROM ({_TYPED_AREAS}) WHERE m49code IS NULL",
        "m49code",
    )
    + " UNION ALL "
    + _pk_sql("commodity", "SELECT DISTINCT code, commodity FROM commodity_list", "code")
    + " UNION ALL "
    + _pk_sql("transaction", 'SELECT DISTINCT code, "transaction" FROM flow_list', "code")
    + " UNION ALL "
    + _pk_sql("electricity", "SELECT id FROM obs_history", "id")
)


def _len_sql(table: str, column: str, limit: int) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, "{column}" AS value,
       CAST(length("{column}") AS INTEGER) AS char_length, COUNT(*) AS row_count
FROM {table} WHERE length("{column}") > {limit} GROUP BY "{column}"
"""


CHECK_MAX_LENGTHS_SQL = " UNION ALL ".join(
    [
        _len_sql("area_list", "country_or_area", 255),
        _len_sql("area_list", "iso_alpha3_code", 3),
        _len_sql("commodity_list", "code", 255),
        _len_sql("commodity_list", "commodity", 255),
        _len_sql("flow_list", "code", 255),
        _len_sql("flow_list", "transaction", 255),
        *[_len_sql("obs_history", c, 255) for c in ["freq", "commodity", "transaction", "unit_measure", "obs_status"]],
    ]
)

_COLS = 'freq, ref_area, commodity, "transaction", unit_measure, time_period, value, unit_mult, obs_status, conversion_factor'

DISTINCT_OBSERVATIONS_SQL = f"""
SELECT MIN(id) AS id, {_COLS}, COUNT(*) AS copies FROM obs_history GROUP BY {_COLS}
"""

DROP_SPARSE_OBSERVATIONS_SQL = f"""
SELECT id, {_COLS} FROM obs_history
WHERE (CASE WHEN id IS NULL THEN 1 ELSE 0 END + CASE WHEN freq IS NULL THEN 1 ELSE 0 END
     + CASE WHEN ref_area IS NULL THEN 1 ELSE 0 END + CASE WHEN commodity IS NULL THEN 1 ELSE 0 END
     + CASE WHEN "transaction" IS NULL THEN 1 ELSE 0 END + CASE WHEN unit_measure IS NULL THEN 1 ELSE 0 END
     + CASE WHEN time_period IS NULL THEN 1 ELSE 0 END + CASE WHEN value IS NULL OR isnan(value) THEN 1 ELSE 0 END
     + CASE WHEN unit_mult IS NULL THEN 1 ELSE 0 END + CASE WHEN obs_status IS NULL THEN 1 ELSE 0 END
     + CASE WHEN conversion_factor IS NULL OR isnan(conversion_factor) THEN 1 ELSE 0 END) <= 1
"""

MISSING_CODE_REPORT_SQL = f"""
SELECT 'country' AS code_list, CAST(ref_area AS VARCHAR) AS code, COUNT(*) AS row_count FROM obs_history
WHERE ref_area IS NOT NULL AND ref_area NOT IN (SELECT m49code FROM ({GOLD_COUNTRY_CODES_SQL})) GROUP BY ref_area
UNION ALL
SELECT 'commodity', commodity, COUNT(*) FROM obs_history
WHERE commodity IS NOT NULL AND commodity NOT IN (SELECT code FROM ({GOLD_COMMODITIES_SQL})) GROUP BY commodity
UNION ALL
SELECT 'transaction', "transaction", COUNT(*) FROM obs_history
WHERE "transaction" IS NOT NULL AND "transaction" NOT IN (SELECT code FROM ({GOLD_FLOWS_SQL})) GROUP BY "transaction"
"""

CODE_COLLISION_REPORT_SQL = """
WITH c AS (SELECT DISTINCT code, CAST(code AS DECIMAL(38,0)) AS v FROM flow_list
           WHERE code IS NOT NULL AND regexp_matches(code, '^[0-9]+$'))
SELECT CAST(v AS BIGINT) AS int_value, code, CAST(COUNT(*) OVER (PARTITION BY v) AS INTEGER) AS codes_sharing
FROM c QUALIFY COUNT(*) OVER (PARTITION BY v) > 1
"""

LABEL_CASE_CONFLICTS_SQL = """
WITH l AS (SELECT DISTINCT 'commodity' AS list_name, commodity AS label FROM commodity_list WHERE commodity IS NOT NULL
           UNION SELECT DISTINCT 'transaction', "transaction" FROM flow_list WHERE "transaction" IS NOT NULL)
SELECT list_name, lower(label) AS folded, label FROM l
QUALIFY COUNT(*) OVER (PARTITION BY list_name, lower(label)) > 1
"""

DUPLICATE_OBSERVATION_REPORT_SQL = """
SELECT freq, ref_area, commodity, "transaction", time_period, COUNT(*) AS row_count,
       COUNT(DISTINCT value) AS distinct_values, MIN(value) AS min_value, MAX(value) AS max_value,
       COUNT(DISTINCT value) > 1 AS conflicting
FROM obs_history GROUP BY freq, ref_area, commodity, "transaction", time_period HAVING COUNT(*) >= 2
"""

UNIT_MIX_REPORT_SQL = """
WITH u AS (SELECT ref_area, commodity, "transaction", unit_measure, COUNT(*) AS n FROM obs_history
           WHERE unit_measure IS NOT NULL AND ref_area IS NOT NULL AND commodity IS NOT NULL AND "transaction" IS NOT NULL
           GROUP BY ref_area, commodity, "transaction", unit_measure)
SELECT ref_area, commodity, "transaction", COUNT(*) AS units, list_sort(list(unit_measure)) AS unit_list,
       SUM(n) AS row_count
FROM u GROUP BY ref_area, commodity, "transaction" HAVING COUNT(*) > 1
"""

NORMALIZE_UNITS_SQL = """
SELECT id, unit_measure, value, unit_mult, value * pow(10, unit_mult) AS value_scaled FROM obs_history
"""


def _infer_sql(table: str, column: str) -> str:
    c = f'"{column}"'
    is_int = f"(regexp_matches({c}, '^-?[0-9]+$') AND TRY_CAST({c} AS DECIMAL(38,0)) BETWEEN -2147483648 AND 2147483647)"
    is_dbl = f"regexp_matches({c}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name,
  CASE WHEN COUNT({c}) = 0 THEN 'string'
       WHEN bool_and(COALESCE({is_int}, false)) FILTER (WHERE {c} IS NOT NULL) THEN 'int'
       WHEN bool_and(COALESCE({is_dbl}, false)) FILTER (WHERE {c} IS NOT NULL) THEN 'double'
       ELSE 'string' END AS inferred_type
FROM {table}
"""


INFER_BRONZE_TYPES_SQL = " UNION ALL ".join(
    [
        _infer_sql("area_list", "country_or_area"),
        _infer_sql("area_list", "m49_code"),
        _infer_sql("area_list", "iso_alpha3_code"),
        _infer_sql("commodity_list", "code"),
        _infer_sql("commodity_list", "commodity"),
        _infer_sql("flow_list", "code"),
        _infer_sql("flow_list", "transaction"),
    ]
)

PREVIEW_TABLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position, * FROM obs_history ORDER BY id LIMIT 20
"""
