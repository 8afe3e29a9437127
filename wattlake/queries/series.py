"""Analytics jobs over stored observations: growth, trends, rankings, gaps and indicators.

Most start from the current observations: per series and year, the stored
row with the largest id among rows with a full key and a value.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.contracts import SERIES_KEY
from wattlake.lake import Lake, materialize, read_table
from wattlake.operators import hierarchy, prediction, series, star
from wattlake.queries.gold import GOLD_COUNTRY_CODES_SQL

log = logging.getLogger(__name__)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.current_observations(read_table(spark, data_dir, "obs_history"))


def _flows_in_use(history: DataFrame) -> DataFrame:
    """Flow codes of stored observations, kept as a small table so that the history is searched for them once."""
    complete = history.dropna(subset=[*SERIES_KEY, "time_period"]).filter(F.col("value").isNotNull())
    return materialize(complete.select(F.col("transaction").alias("code")).distinct(), "flows-in-use")


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year change of every current observation."""
    return series.yearly_growth(_current(spark, data_dir))


def production_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares production trend per country and commodity."""
    return series.production_trend(_current(spark, data_dir))


def top_countries_per_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest producers for each commodity and year."""
    return series.top_producers(_current(spark, data_dir), 5)


def commodity_rank_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's commodities ranked by total stored value."""
    return series.commodity_rank(_current(spark, data_dir))


def cumulative_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each series over the years."""
    return series.cumulative(_current(spark, data_dir))


def moving_average_3y(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-year trailing average of each series."""
    return series.moving_average(_current(spark, data_dir), 3)


def country_profile_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's latest production year, its total and number of commodities."""
    countries = star.clean_countries(read_table(spark, data_dir, "area_list"))
    return series.latest_profile(_current(spark, data_dir), countries)


def commodity_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per commodity with one total column per year 1990 to 2022."""
    return series.commodity_year_pivot(_current(spark, data_dir))


def transaction_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values rolled up the transaction code hierarchy to any depth."""
    history = read_table(spark, data_dir, "obs_history")
    return hierarchy.rollup_values(
        series.current_observations(history), read_table(spark, data_dir, "flow_list"), _flows_in_use(history)
    )


def world_energy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """World energy per commodity, main flow and year in terajoules, each observation counted once."""
    history = read_table(spark, data_dir, "obs_history")
    current = series.current_observations(history, carry=("unit_measure", "unit_mult"))
    return hierarchy.world_totals(current, read_table(spark, data_dir, "flow_list"), _flows_in_use(history))


def flow_ancestor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ancestor link of the transaction code hierarchy with its depth."""
    return hierarchy.ancestor_closure(read_table(spark, data_dir, "flow_list").select("code"))


def interpolate_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line values for years missing inside each series."""
    return series.interpolate_gaps(_current(spark, data_dir))


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates for stored observations with a null value, from neighbouring years."""
    history = read_table(spark, data_dir, "obs_history")
    return series.impute_missing(history, series.current_observations(history))


def forecast_series_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's value of each series from its linear trend; coefficients are saved."""
    fitted = Lake(spark).replace(series.forecast_next_year(_current(spark, data_dir), 5), "analytics", "series_trend")
    return fitted.select(*SERIES_KEY, "n", "last_year", "forecast_year", "forecast")


def predict_production(spark: SparkSession, data_dir: str, first_year: int = 2018) -> DataFrame:
    """Production from `first_year` on, predicted by a model learned from the years before.

    The model is saved under `models/production` in the lake.  Its error and that of repeating the latest
    known value are logged and stored as `reports/production_error`.
    """
    lake = Lake(spark)
    observations = materialize(prediction.production(_current(spark, data_dir)), "production")
    model = prediction.fit(observations, first_year)
    saved_to = None
    if model is not None:
        saved_to = lake.new_version("models", "production")
        model.save(saved_to)
    predicted = materialize(prediction.predict(observations, first_year, model), "production-predicted")
    errors = predicted.agg(
        F.count(F.lit(1)).alias("observations"),
        prediction.log_error(F.col("predicted")).alias("model_error"),
        prediction.log_error(F.col("plain_value")).alias("plain_error"),
        F.lit(saved_to).cast("string").alias("model_path"),
    )
    log.info("production prediction: %s", lake.replace(errors, "reports", "production_error").first())
    return predicted.select("id", "ref_area", "commodity", "time_period", "value", "predicted")


def value_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations far from other countries' values for the same commodity, flow and year."""
    return series.outlier_flags(_current(spark, data_dir))


def series_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years missing inside each stored series."""
    return series.year_gaps(read_table(spark, data_dir, "obs_history"))


def country_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and year 1990 to 2022, the number of series with a value."""
    return series.country_year_coverage(read_table(spark, data_dir, "obs_history"))


def obs_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each observation status per country."""
    return series.status_breakdown(read_table(spark, data_dir, "obs_history"))


def energy_balance_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production plus imports minus exports minus consumption, in GWHR."""
    return series.energy_balance(read_table(spark, data_dir, "obs_history"))


def renewable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renewable production as a share of electricity consumption per country and year."""
    return series.renewable_share(read_table(spark, data_dir, "obs_history"), read_table(spark, data_dir, "extract_requests"))


def backtest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the trend forecast on past years, per commodity and years ahead, beside that of repeating the last value."""
    history = read_table(spark, data_dir, "obs_history")
    return series.backtest(series.current_observations(history, carry=("unit_measure",)))


# ---------------------------------------------------------------------------
# The same results stated in SQL over views named after the input tables.

_SERIES = 'ref_area, commodity, "transaction"'

CURRENT_OBSERVATIONS_SQL = f"""
SELECT * FROM obs_history
WHERE ref_area IS NOT NULL AND commodity IS NOT NULL AND "transaction" IS NOT NULL
  AND time_period IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {_SERIES}, time_period ORDER BY id DESC) = 1
"""

_SAME_SERIES = 'p.ref_area = c.ref_area AND p.commodity = c.commodity AND p."transaction" = c."transaction"'

YEARLY_GROWTH_SQL = f"""
WITH c AS ({CURRENT_OBSERVATIONS_SQL})
SELECT c.ref_area, c.commodity, c."transaction", c.time_period, c.value, p.value AS prev_value,
       CASE WHEN p.value IS NOT NULL AND p.value <> 0 THEN (c.value - p.value) / p.value END AS growth
FROM c LEFT JOIN c p ON {_SAME_SERIES} AND p.time_period = c.time_period - 1
"""


def _fit_sql(where: str, group: str) -> str:
    return f"""
SELECT {group}, COUNT(value) AS n, covar_pop(value, time_period) AS cov, var_pop(time_period) AS vx,
       var_pop(value) AS vy, AVG(time_period) AS mx, AVG(value) AS my, MAX(time_period) AS last_year
FROM ({CURRENT_OBSERVATIONS_SQL}) WHERE {where} GROUP BY {group}
"""


PRODUCTION_TREND_SQL = f"""
SELECT ref_area, commodity, n, cov / vx AS slope, my - cov / vx * mx AS intercept,
       CASE WHEN vy > 0 THEN cov * cov / (vx * vy) END AS r2
FROM ({_fit_sql('"transaction" = \'01\'', "ref_area, commodity")}) WHERE vx > 0
"""

FORECAST_SERIES_VALUES_SQL = f"""
SELECT ref_area, commodity, "transaction", n, CAST(last_year AS INTEGER) AS last_year,
       CAST(last_year + 1 AS INTEGER) AS forecast_year,
       (my - cov / vx * mx) + cov / vx * (last_year + 1) AS forecast
FROM ({_fit_sql("true", _SERIES)}) WHERE vx > 0 AND n >= 5
"""

TOP_COUNTRIES_PER_COMMODITY_SQL = f"""
WITH t AS (SELECT commodity, time_period, ref_area, SUM(value) AS total FROM ({CURRENT_OBSERVATIONS_SQL})
           WHERE "transaction" = '01' GROUP BY commodity, time_period, ref_area)
SELECT commodity, time_period, CAST(rk AS INTEGER) AS rank, ref_area, total FROM (
  SELECT *, row_number() OVER (PARTITION BY commodity, time_period ORDER BY total DESC, ref_area ASC) AS rk FROM t)
WHERE rk <= 5
"""

COMMODITY_RANK_PER_COUNTRY_SQL = f"""
WITH t AS (SELECT ref_area, commodity, SUM(value) AS total FROM ({CURRENT_OBSERVATIONS_SQL}) GROUP BY ref_area, commodity)
SELECT ref_area, commodity, total, CAST(rank() OVER (PARTITION BY ref_area ORDER BY total DESC) AS INTEGER) AS rank FROM t
"""

CUMULATIVE_BY_SERIES_SQL = f"""
SELECT {_SERIES}, time_period, value,
       SUM(value) OVER (PARTITION BY {_SERIES} ORDER BY time_period ROWS UNBOUNDED PRECEDING) AS cumulative
FROM ({CURRENT_OBSERVATIONS_SQL})
"""

MOVING_AVERAGE_3Y_SQL = f"""
SELECT {_SERIES}, time_period,
  CAST(COUNT(value) OVER (PARTITION BY {_SERIES} ORDER BY time_period RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS INTEGER) AS n_values,
  AVG(value) OVER (PARTITION BY {_SERIES} ORDER BY time_period RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_3y
FROM ({CURRENT_OBSERVATIONS_SQL})
"""

COUNTRY_PROFILE_LATEST_SQL = f"""
WITH y AS (SELECT ref_area, time_period, SUM(value) AS total, COUNT(DISTINCT commodity) AS commodities
           FROM ({CURRENT_OBSERVATIONS_SQL}) WHERE "transaction" = '01' GROUP BY ref_area, time_period),
l AS (SELECT * FROM y QUALIFY row_number() OVER (PARTITION BY ref_area ORDER BY time_period DESC) = 1),
n AS (SELECT m49code, MIN(countryorarea) AS country_name FROM ({GOLD_COUNTRY_CODES_SQL}) GROUP BY m49code)
SELECT l.ref_area, n.country_name, l.time_period AS latest_year, l.total, l.commodities
FROM l LEFT JOIN n ON n.m49code = l.ref_area
"""

COMMODITY_YEAR_PIVOT_SQL = f"""
SELECT commodity, {", ".join(f"SUM(CASE WHEN time_period = {y} THEN value END) AS y{y}" for y in range(1990, 2023))}
FROM ({CURRENT_OBSERVATIONS_SQL}) WHERE time_period BETWEEN 1990 AND 2022 GROUP BY commodity
"""

_CLOSURE_SQL = """
SELECT a.code, p.code AS ancestor FROM codes a JOIN codes p
  ON length(p.code) < length(a.code) AND starts_with(a.code, p.code)
"""

FLOW_ANCESTOR_CLOSURE_SQL = f"""
WITH codes AS (SELECT DISTINCT code FROM flow_list WHERE code IS NOT NULL),
anc AS ({_CLOSURE_SQL})
SELECT code, ancestor, CAST(row_number() OVER (PARTITION BY code ORDER BY length(ancestor) DESC) AS INTEGER) AS depth
FROM anc
"""

TRANSACTION_HIERARCHY_ROLLUP_SQL = f"""
WITH c AS ({CURRENT_OBSERVATIONS_SQL}),
codes AS (SELECT DISTINCT code FROM (SELECT code FROM flow_list WHERE code IS NOT NULL
                                     UNION ALL SELECT "transaction" FROM c)),
anc AS ({_CLOSURE_SQL}),
contrib AS (SELECT ref_area, commodity, time_period, "transaction" AS code, value, true AS own FROM c
            UNION ALL
            SELECT c.ref_area, c.commodity, c.time_period, anc.ancestor, c.value, false
            FROM c JOIN anc ON anc.code = c."transaction")
SELECT ref_area, commodity, time_period, code, SUM(CASE WHEN own THEN value END) AS own, SUM(value) AS rolled
FROM contrib GROUP BY ref_area, commodity, time_period, code
"""

INTERPOLATE_SERIES_GAPS_SQL = f"""
WITH s AS (SELECT {_SERIES}, time_period AS a, value AS va,
             lead(time_period) OVER (PARTITION BY {_SERIES} ORDER BY time_period) AS b,
             lead(value) OVER (PARTITION BY {_SERIES} ORDER BY time_period) AS vb
           FROM ({CURRENT_OBSERVATIONS_SQL})),
g AS (SELECT *, CAST(unnest(range(a + 1, b)) AS INTEGER) AS y FROM s WHERE b > a + 1)
SELECT {_SERIES}, y AS time_period, va + (vb - va) * (y - a) / (b - a) AS filled FROM g
"""

SERIES_YEAR_GAPS_SQL = f"""
WITH y AS (SELECT DISTINCT {_SERIES}, time_period FROM obs_history
           WHERE ref_area IS NOT NULL AND commodity IS NOT NULL AND "transaction" IS NOT NULL AND time_period IS NOT NULL),
s AS (SELECT *, lead(time_period) OVER (PARTITION BY {_SERIES} ORDER BY time_period) AS nxt FROM y)
SELECT {_SERIES}, CAST(unnest(range(time_period + 1, nxt)) AS INTEGER) AS missing_year FROM s WHERE nxt > time_period + 1
"""

IMPUTE_MISSING_VALUES_SQL = f"""
WITH c AS ({CURRENT_OBSERVATIONS_SQL}),
t AS (SELECT id, {_SERIES}, time_period FROM obs_history
      WHERE value IS NULL AND ref_area IS NOT NULL AND commodity IS NOT NULL AND "transaction" IS NOT NULL
        AND time_period IS NOT NULL),
j AS (SELECT t.*,
        (SELECT MAX(p.time_period) FROM c p WHERE p.ref_area = t.ref_area AND p.commodity = t.commodity
           AND p."transaction" = t."transaction" AND p.time_period < t.time_period) AS a,
        (SELECT MIN(p.time_period) FROM c p WHERE p.ref_area = t.ref_area AND p.commodity = t.commodity
           AND p."transaction" = t."transaction" AND p.time_period > t.time_period) AS b,
        (SELECT COUNT(*) FROM c p WHERE p.ref_area = t.ref_area AND p.commodity = t.commodity
           AND p."transaction" = t."transaction" AND p.time_period = t.time_period) AS same_n
      FROM t),
k AS (SELECT j.*, ca.value AS va, cb.value AS vb, cs.value AS vs FROM j
      LEFT JOIN c ca ON ca.ref_area = j.ref_area AND ca.commodity = j.commodity AND ca."transaction" = j."transaction" AND ca.time_period = j.a
      LEFT JOIN c cb ON cb.ref_area = j.ref_area AND cb.commodity = j.commodity AND cb."transaction" = j."transaction" AND cb.time_period = j.b
      LEFT JOIN c cs ON cs.ref_area = j.ref_area AND cs.commodity = j.commodity AND cs."transaction" = j."transaction" AND cs.time_period = j.time_period)
SELECT id,
  CASE WHEN same_n > 0 THEN vs WHEN a IS NOT NULL AND b IS NOT NULL THEN va + (vb - va) * (time_period - a) / (b - a)
       WHEN a IS NOT NULL THEN va WHEN b IS NOT NULL THEN vb END AS imputed,
  CASE WHEN same_n > 0 THEN 'existing' WHEN a IS NOT NULL AND b IS NOT NULL THEN 'interpolated'
       WHEN a IS NOT NULL OR b IS NOT NULL THEN 'carried' ELSE 'none' END AS method
FROM k
"""

VALUE_OUTLIER_FLAGS_SQL = f"""
WITH m AS (SELECT *, median(value) OVER (PARTITION BY commodity, "transaction", time_period) AS med
           FROM ({CURRENT_OBSERVATIONS_SQL})),
d AS (SELECT *, median(abs(value - med)) OVER (PARTITION BY commodity, "transaction", time_period) AS mad FROM m)
SELECT id, med AS median, mad, COALESCE(mad > 0 AND abs(value - med) > 5 * mad, false) AS flagged FROM d
"""

COUNTRY_YEAR_COVERAGE_SQL = """
WITH countries AS (SELECT DISTINCT ref_area FROM obs_history WHERE ref_area IS NOT NULL),
grid AS (SELECT ref_area, CAST(y AS INTEGER) AS time_period FROM countries, range(1990, 2023) AS t(y)),
s AS (SELECT DISTINCT ref_area, time_period, commodity, "transaction" FROM obs_history
      WHERE ref_area IS NOT NULL AND commodity IS NOT NULL AND "transaction" IS NOT NULL AND value IS NOT NULL
        AND time_period BETWEEN 1990 AND 2022),
cnt AS (SELECT ref_area, time_period, COUNT(*) AS n FROM s GROUP BY ref_area, time_period)
SELECT g.ref_area, g.time_period, COALESCE(cnt.n, 0) AS series_with_value
FROM grid g LEFT JOIN cnt ON cnt.ref_area = g.ref_area AND cnt.time_period = g.time_period
"""

OBS_STATUS_BREAKDOWN_SQL = """
SELECT ref_area, obs_status, COUNT(*) AS row_count,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY ref_area) AS share
FROM obs_history GROUP BY ref_area, obs_status
"""

_GWHR_LATEST = """
SELECT * FROM obs_history
WHERE unit_measure = 'GWHR' AND ref_area IS NOT NULL AND time_period IS NOT NULL AND value IS NOT NULL {extra}
QUALIFY row_number() OVER (PARTITION BY ref_area, commodity, "transaction", time_period ORDER BY id DESC) = 1
"""

ENERGY_BALANCE_BY_COUNTRY_YEAR_SQL = f"""
WITH f AS (SELECT * FROM ({_GWHR_LATEST.format(extra="AND commodity IS NOT NULL")})
           WHERE "transaction" IN ('01', '02', '03', '05')),
p AS (SELECT ref_area, commodity, time_period,
        MAX(CASE WHEN "transaction" = '01' THEN value END) AS production,
        MAX(CASE WHEN "transaction" = '02' THEN value END) AS imports,
        MAX(CASE WHEN "transaction" = '03' THEN value END) AS exports,
        MAX(CASE WHEN "transaction" = '05' THEN value END) AS consumption
      FROM f GROUP BY ref_area, commodity, time_period)
SELECT *, COALESCE(production, 0) + COALESCE(imports, 0) - COALESCE(exports, 0) - COALESCE(consumption, 0) AS balance
FROM p
"""

RENEWABLE_SHARE_SQL = f"""
WITH r AS ({_GWHR_LATEST.format(extra="")}),
rg AS (SELECT commodities FROM extract_requests WHERE request_name = 'renewable_generation'),
ec AS (SELECT commodities, transactions FROM extract_requests WHERE request_name = 'electricity_consumption'),
ren AS (SELECT ref_area, time_period, SUM(value) AS renewables FROM r, rg
        WHERE (len(rg.commodities) = 0 OR COALESCE(list_contains(rg.commodities, r.commodity), false))
          AND r."transaction" = '01' GROUP BY ref_area, time_period),
con AS (SELECT ref_area, time_period, SUM(value) AS consumption FROM r, ec
        WHERE (len(ec.commodities) = 0 OR COALESCE(list_contains(ec.commodities, r.commodity), false))
          AND (len(ec.transactions) = 0 OR COALESCE(list_contains(ec.transactions, r."transaction"), false))
        GROUP BY ref_area, time_period)
SELECT COALESCE(ren.ref_area, con.ref_area) AS ref_area, COALESCE(ren.time_period, con.time_period) AS time_period,
       renewables, consumption, CASE WHEN consumption <> 0 THEN renewables / consumption END AS share
FROM ren FULL JOIN con ON ren.ref_area = con.ref_area AND ren.time_period = con.time_period
"""

WORLD_ENERGY_TOTALS_SQL = f"""
WITH c AS ({CURRENT_OBSERVATIONS_SQL}),
codes AS (SELECT code FROM flow_list WHERE code <> '' UNION SELECT "transaction" FROM c WHERE "transaction" <> ''),
tops AS (SELECT a.code AS "transaction", arg_min(b.code, length(b.code)) AS main_flow
         FROM codes a JOIN codes b ON starts_with(a.code, b.code) GROUP BY a.code),
e AS (SELECT *, value * power(10, COALESCE(unit_mult, 0)) * CASE unit_measure WHEN 'GWHR' THEN 3.6 ELSE 1 END AS tj
      FROM c WHERE unit_measure IN ('GWHR', 'TJ')),
k AS (SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM e p WHERE p.ref_area = e.ref_area AND p.commodity = e.commodity
        AND p.time_period = e.time_period AND p."transaction" <> e."transaction"
        AND starts_with(e."transaction", p."transaction")))
SELECT commodity, main_flow, time_period, SUM(tj) AS total_tj, COUNT(DISTINCT ref_area) AS countries
FROM k JOIN tops USING ("transaction") GROUP BY commodity, main_flow, time_period
"""

BACKTEST_FORECASTS_SQL = """
WITH c AS (SELECT * FROM obs_history WHERE ref_area IS NOT NULL AND commodity IS NOT NULL AND "transaction" IS NOT NULL
             AND time_period IS NOT NULL AND value IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY ref_area, commodity, "transaction", time_period ORDER BY id DESC) = 1),
f AS (SELECT *, COUNT(*) OVER w AS n, regr_slope(value, time_period - 2000) OVER w AS slope,
        regr_intercept(value, time_period - 2000) OVER w AS start
      FROM c WINDOW w AS (PARTITION BY ref_area, commodity, "transaction" ORDER BY time_period))
SELECT t.commodity, t.unit_measure, CAST(t.time_period - o.time_period AS INTEGER) AS years_ahead, COUNT(*) AS forecasts,
       AVG(ABS(o.start + o.slope * (t.time_period - 2000) - t.value)) AS trend_error, AVG(ABS(o.value - t.value)) AS plain_error
FROM c t JOIN f o ON t.ref_area = o.ref_area AND t.commodity = o.commodity AND t."transaction" = o."transaction"
  AND t.time_period - o.time_period BETWEEN 1 AND 5
WHERE o.n >= 5 GROUP BY ALL
"""
