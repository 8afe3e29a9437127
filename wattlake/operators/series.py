"""Time-series analytics over stored observations.

A series is (ref_area, commodity, transaction); its observations are yearly.
Window functions partition by the full series key, so a partition holds one
series (a few dozen years) even when one area holds a large share of all
rows.  Aggregations use partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.contracts import SERIES_KEY

PRODUCTION = "01"
FIRST_YEAR, LAST_YEAR = 1990, 2022


def current_observations(history: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Stored observations with a full series key, year and value; per series-year the largest id.

    Returns the series key, time_period, id, value and the `carry` columns of
    the winning row; carrying only what a caller needs keeps the scan pruned.
    Each task first reduces its rows to one per series and year, so a series
    stored many times never gathers in one task.
    """
    kept = history
    for c in [*SERIES_KEY, "time_period", "value"]:
        kept = kept.filter(F.col(c).isNotNull())
    # max_by keeps fixed-width aggregation buffers for numeric columns, so the
    # aggregation runs hash-based; text carried along falls back to sorting.
    picks = [F.max_by(c, "id").alias(c) for c in ["value", *carry]]
    return (
        kept.groupBy(*SERIES_KEY, "time_period")
        .agg(F.max("id").alias("id"), *picks)
        .select(*SERIES_KEY, "time_period", "id", "value", *carry)
    )


def _series_window() -> Window:
    return Window.partitionBy(*SERIES_KEY).orderBy("time_period")


def yearly_growth(current: DataFrame) -> DataFrame:
    """Each observation with the series' value the year before (no skipping) and the growth rate."""
    w = _series_window()
    prev = F.when(F.lag("time_period").over(w) == F.col("time_period") - 1, F.lag("value").over(w))
    out = current.select(*SERIES_KEY, "time_period", "value", prev.alias("prev_value"))
    growth = F.when(F.col("prev_value").isNotNull() & (F.col("prev_value") != 0), (F.col("value") - F.col("prev_value")) / F.col("prev_value"))
    return out.withColumn("growth", growth)


def cumulative(current: DataFrame) -> DataFrame:
    """Running total of each series over the years."""
    w = _series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return current.select(*SERIES_KEY, "time_period", "value", F.sum("value").over(w).alias("cumulative"))


def moving_average(current: DataFrame, years: int = 3) -> DataFrame:
    """Trailing average over the last `years` calendar years (by year, not by row)."""
    w = _series_window().rangeBetween(-(years - 1), 0)
    return current.select(
        *SERIES_KEY,
        "time_period",
        F.count("value").over(w).cast("int").alias("n_values"),
        F.avg("value").over(w).alias("avg_3y"),
    )


def linear_fit(df: DataFrame, group: list[str], x: str = "time_period", y: str = "value") -> DataFrame:
    """Ordinary least squares y = intercept + slope * x per group, with n, r2 and x range.

    Uses population covariance and variances (one pass, partial aggregation).
    Groups with a single distinct x get no slope.
    """
    stats = df.groupBy(*group).agg(
        F.count(y).alias("n"),
        F.covar_pop(y, x).alias("_cov"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.max(x).alias("last_x"),
    )
    slope = F.col("_cov") / F.col("_vx")
    return stats.filter(F.col("_vx") > 0).select(
        *group,
        F.col("n").cast("long").alias("n"),
        slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(F.col("_vy") > 0, F.col("_cov") * F.col("_cov") / (F.col("_vx") * F.col("_vy"))).alias("r2"),
        F.col("last_x"),
    )


def production_trend(current: DataFrame) -> DataFrame:
    """Least-squares trend of production (flow '01') per country and commodity."""
    fit = linear_fit(current.filter(F.col("transaction") == PRODUCTION), ["ref_area", "commodity"])
    return fit.select("ref_area", "commodity", "n", "slope", "intercept", "r2")


def forecast_next_year(current: DataFrame, min_obs: int = 5) -> DataFrame:
    """Next year's value of each series with at least `min_obs` observations, from its linear trend.

    Returns the fitted coefficients alongside the forecast.
    """
    fit = linear_fit(current, SERIES_KEY).filter(F.col("n") >= min_obs)
    next_year = (F.col("last_x") + 1).cast("int")
    return fit.select(
        *SERIES_KEY,
        "n",
        F.col("last_x").cast("int").alias("last_year"),
        next_year.alias("forecast_year"),
        (F.col("intercept") + F.col("slope") * next_year).alias("forecast"),
        "slope",
        "intercept",
        "r2",
    )


def backtest(current: DataFrame, min_obs: int = 5, most_ahead: int = 5) -> DataFrame:
    """Errors of the trend forecast on past years, beside those of repeating the last value.

    `current` carries `unit_measure`.  From each year with an observation and at least `min_obs` up to it, the observations up to
    `most_ahead` years later are forecast by the line fitted to those up to that year.  One row per commodity, unit and years ahead.
    """
    # Years count from 2000, which keeps the sums of squares small and exact.
    x, so_far = F.col("time_period") - 2000, _series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {"n": F.count("*"), "x": F.sum(x), "y": F.sum("value"), "xx": F.sum(x * x), "xy": F.sum(x * F.col("value"))}
    fitted = current.select("*", *[total.over(so_far).alias(f"_{name}") for name, total in sums.items()])
    slope = (F.col("_n") * F.col("_xy") - F.col("_x") * F.col("_y")) / F.nullif(F.col("_n") * F.col("_xx") - F.col("_x") * F.col("_x"), F.lit(0))
    fitted = fitted.withColumn("_slope", slope).withColumn("_start", (F.col("_y") - F.col("_slope") * F.col("_x")) / F.col("_n"))
    origin = F.when(F.col("_n") >= min_obs, F.struct("time_period", "value", "_slope", "_start"))
    before = _series_window().rangeBetween(-most_ahead, -1)
    targets = fitted.withColumn("_origins", F.collect_list(origin).over(before)).withColumn("_from", F.explode("_origins"))
    error = lambda forecast: F.avg(F.abs(forecast - F.col("value")))
    ahead = (F.col("time_period") - F.col("_from.time_period")).cast("int")
    return targets.groupBy("commodity", "unit_measure", ahead.alias("years_ahead")).agg(
        F.count("*").alias("forecasts"),
        error(F.col("_from._start") + F.col("_from._slope") * x).alias("trend_error"),
        error(F.col("_from.value")).alias("plain_error"),
    )


def top_producers(current: DataFrame, k: int = 5) -> DataFrame:
    """The `k` countries with the largest production per commodity and year.

    A row-number filter over the window lets Spark keep only the top `k` per
    group in each task before the shuffle.
    """
    totals = (
        current.filter(F.col("transaction") == PRODUCTION)
        .groupBy("commodity", "time_period", "ref_area")
        .agg(F.sum("value").alias("total"))
    )
    w = Window.partitionBy("commodity", "time_period").orderBy(F.col("total").desc(), F.col("ref_area").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("commodity", "time_period", "rank", "ref_area", "total")
    )


def commodity_rank(current: DataFrame) -> DataFrame:
    """Each country's commodities ranked by total value over all years (ties share a rank)."""
    totals = current.groupBy("ref_area", "commodity").agg(F.sum("value").alias("total"))
    w = Window.partitionBy("ref_area").orderBy(F.col("total").desc())
    return totals.select("ref_area", "commodity", "total", F.rank().over(w).cast("int").alias("rank"))


def latest_profile(current: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country: latest production year, its total and number of commodities, and the name."""
    per_year = (
        current.filter(F.col("transaction") == PRODUCTION)
        .groupBy("ref_area", "time_period")
        .agg(F.sum("value").alias("total"), F.countDistinct("commodity").alias("commodities"))
    )
    latest = per_year.groupBy("ref_area").agg(F.max(F.struct("time_period", "total", "commodities")).alias("_l"))
    names = countries.groupBy("m49code").agg(F.min("countryorarea").alias("country_name"))
    return latest.join(names, F.col("ref_area") == F.col("m49code"), "left").select(
        "ref_area",
        "country_name",
        F.col("_l.time_period").alias("latest_year"),
        F.col("_l.total").alias("total"),
        F.col("_l.commodities").cast("long").alias("commodities"),
    )


def commodity_year_pivot(current: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """One row per commodity, one column yYYYY per year holding the total value.

    The year list is given to `pivot`, so Spark needs no extra pass to find it.
    """
    years = list(range(first, last + 1))
    pivoted = (
        current.filter(F.col("time_period").between(first, last))
        .groupBy("commodity")
        .pivot("time_period", years)
        .agg(F.sum("value"))
    )
    return pivoted.select("commodity", *[F.col(str(y)).cast("double").alias(f"y{y}") for y in years])


def year_gaps(history: DataFrame) -> DataFrame:
    """Years missing inside each series, between its first and last stored year (value may be null)."""
    rows = history
    for c in [*SERIES_KEY, "time_period"]:
        rows = rows.filter(F.col(c).isNotNull())
    years = rows.select(*SERIES_KEY, "time_period").distinct()
    nxt = F.lead("time_period").over(_series_window())
    spans = years.withColumn("_next", nxt).filter(F.col("_next") > F.col("time_period") + 1)
    return spans.select(
        *SERIES_KEY, F.explode(F.sequence(F.col("time_period") + 1, F.col("_next") - 1)).alias("missing_year")
    )


def interpolate_gaps(current: DataFrame) -> DataFrame:
    """Straight-line values for the years missing between two observed years of a series."""
    w = _series_window()
    spans = (
        current.select(
            *SERIES_KEY,
            F.col("time_period").alias("_a"),
            F.col("value").alias("_va"),
            F.lead("time_period").over(w).alias("_b"),
            F.lead("value").over(w).alias("_vb"),
        )
        .filter(F.col("_b") > F.col("_a") + 1)
    )
    filled = spans.select(*SERIES_KEY, "_a", "_va", "_b", "_vb", F.explode(F.sequence(F.col("_a") + 1, F.col("_b") - 1)).alias("time_period"))
    value = F.col("_va") + (F.col("_vb") - F.col("_va")) * (F.col("time_period") - F.col("_a")) / (F.col("_b") - F.col("_a"))
    return filled.select(*SERIES_KEY, "time_period", value.alias("filled"))


def impute_missing(history: DataFrame, current: DataFrame) -> DataFrame:
    """Estimates for stored observations whose value is null, from the same series.

    The years to fill (one row per series and year, however many stored rows
    share them) and the current observations are laid out in one frame per
    series; range windows find the nearest observed year before and after
    each, and any observation of the same year.  The estimates are then
    joined back to the ids of the rows to fill.
    """
    targets = history.filter(F.col("value").isNull())
    for c in [*SERIES_KEY, "time_period"]:
        targets = targets.filter(F.col(c).isNotNull())
    years = targets.select(*SERIES_KEY, "time_period").distinct()
    frame = years.select(*SERIES_KEY, "time_period", F.lit(True).alias("_fill"), F.lit(None).cast("double").alias("_obs")).unionByName(
        current.select(*SERIES_KEY, "time_period", F.lit(False).alias("_fill"), F.col("value").alias("_obs"))
    )
    w = Window.partitionBy(*SERIES_KEY).orderBy("time_period")
    point = F.when(~F.col("_fill"), F.struct(F.col("time_period").alias("y"), F.col("_obs").alias("v")))
    prev = F.last(point, ignorenulls=True).over(w.rangeBetween(Window.unboundedPreceding, -1))
    nxt = F.first(point, ignorenulls=True).over(w.rangeBetween(1, Window.unboundedFollowing))
    same = F.max(F.when(~F.col("_fill"), F.col("_obs"))).over(w.rangeBetween(0, 0))
    has_same = F.max((~F.col("_fill")).cast("int")).over(w.rangeBetween(0, 0)) == 1
    looked = frame.select(
        *SERIES_KEY, "time_period", "_fill", prev.alias("_p"), nxt.alias("_n"), same.alias("_s"), has_same.alias("_hs")
    ).filter(F.col("_fill"))
    y = F.col("time_period")
    interp = F.col("_p.v") + (F.col("_n.v") - F.col("_p.v")) * (y - F.col("_p.y")) / (F.col("_n.y") - F.col("_p.y"))
    both = F.col("_p").isNotNull() & F.col("_n").isNotNull()
    method = (
        F.when(F.col("_hs"), "existing")
        .when(both, "interpolated")
        .when(F.col("_p").isNotNull() | F.col("_n").isNotNull(), "carried")
        .otherwise("none")
    )
    imputed = (
        F.when(F.col("_hs"), F.col("_s"))
        .when(both, interp)
        .when(F.col("_p").isNotNull(), F.col("_p.v"))
        .when(F.col("_n").isNotNull(), F.col("_n.v"))
    )
    estimates = looked.select(*SERIES_KEY, "time_period", imputed.alias("imputed"), method.alias("method"))
    return targets.select("id", *SERIES_KEY, "time_period").join(estimates, [*SERIES_KEY, "time_period"]).select(
        "id", "imputed", "method"
    )


def outlier_flags(current: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Flag values far from other countries' values: |value - median| > threshold * MAD.

    Groups are (commodity, transaction, year), bounded by the number of
    countries; the median and the MAD are exact, computed over one window
    partitioning shared by both steps.
    """
    w = Window.partitionBy("commodity", "transaction", "time_period")
    with_median = current.select("id", "commodity", "transaction", "time_period", "value", F.median("value").over(w).alias("median"))
    with_mad = with_median.withColumn("mad", F.median(F.abs(F.col("value") - F.col("median"))).over(w))
    flagged = (F.col("mad") > 0) & (F.abs(F.col("value") - F.col("median")) > F.lit(threshold) * F.col("mad"))
    return with_mad.select("id", "median", "mad", F.coalesce(flagged, F.lit(False)).alias("flagged"))


def country_year_coverage(history: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Per country and year in range: number of series (commodity, flow) with a value."""
    countries = history.filter(F.col("ref_area").isNotNull()).select("ref_area").distinct()
    grid = countries.select("ref_area", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("time_period"))
    counted = (
        history.filter(
            F.col("ref_area").isNotNull()
            & F.col("commodity").isNotNull()
            & F.col("transaction").isNotNull()
            & F.col("value").isNotNull()
            & F.col("time_period").between(first, last)
        )
        .groupBy("ref_area", "time_period")
        .agg(F.countDistinct("commodity", "transaction").alias("series_with_value"))
    )
    return grid.join(counted, ["ref_area", "time_period"], "left").select(
        "ref_area", "time_period", F.coalesce(F.col("series_with_value"), F.lit(0)).cast("long").alias("series_with_value")
    )


def status_breakdown(history: DataFrame) -> DataFrame:
    """Share of each observation status within each area (nulls are groups of their own)."""
    counts = history.groupBy("ref_area", "obs_status").agg(F.count(F.lit(1)).alias("row_count"))
    share = F.col("row_count") / F.sum("row_count").over(Window.partitionBy("ref_area"))
    return counts.select("ref_area", "obs_status", "row_count", share.alias("share"))


FLOWS = {"production": "01", "imports": "02", "exports": "03", "consumption": "05"}


def energy_balance(history: DataFrame, unit: str = "GWHR") -> DataFrame:
    """Production + imports - exports - consumption per country, commodity and year."""
    rows = history.filter(F.col("unit_measure") == unit)
    for c in ["ref_area", "commodity", "time_period", "value"]:
        rows = rows.filter(F.col(c).isNotNull())
    latest = rows.groupBy("ref_area", "commodity", "transaction", "time_period").agg(
        F.max_by("value", "id").alias("value")
    )
    flows = latest.filter(F.col("transaction").isin(*FLOWS.values()))
    pivoted = (
        flows.groupBy("ref_area", "commodity", "time_period")
        .pivot("transaction", list(FLOWS.values()))
        .agg(F.first("value"))
    )
    named = pivoted.select(
        "ref_area", "commodity", "time_period", *[F.col(code).alias(name) for name, code in FLOWS.items()]
    )

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    return named.withColumn("balance", z("production") + z("imports") - z("exports") - z("consumption"))


def renewable_share(history: DataFrame, requests: DataFrame, unit: str = "GWHR") -> DataFrame:
    """Renewable production over electricity consumption per country and year.

    Which commodities and flows count is read from the extract definitions
    ('renewable_generation' and 'electricity_consumption'); the matching is an
    equi-join on the request name, so each observation meets one request row.
    """
    rows = history.filter(F.col("unit_measure") == unit)
    for c in ["ref_area", "time_period", "value"]:
        rows = rows.filter(F.col(c).isNotNull())
    current = rows.groupBy("ref_area", "commodity", "transaction", "time_period").agg(
        F.max_by("value", "id").alias("value")
    )

    def matched(name: str, transaction_rule) -> DataFrame:
        req = requests.filter(F.col("request_name") == name).select(
            F.col("request_name").alias("_req"), F.col("commodities").alias("_c"), F.col("transactions").alias("_t")
        )
        tagged = current.withColumn("_req", F.lit(name)).join(F.broadcast(req), "_req")
        in_list = (F.size("_c") == 0) | F.coalesce(F.array_contains("_c", F.col("commodity")), F.lit(False))
        return tagged.filter(in_list & transaction_rule)

    renew = matched("renewable_generation", F.col("transaction") == PRODUCTION)
    consumption_rule = (F.size("_t") == 0) | F.coalesce(F.array_contains("_t", F.col("transaction")), F.lit(False))
    cons = matched("electricity_consumption", consumption_rule)
    r = renew.groupBy("ref_area", "time_period").agg(F.sum("value").alias("renewables"))
    c = cons.groupBy("ref_area", "time_period").agg(F.sum("value").alias("consumption"))
    both = r.join(c, ["ref_area", "time_period"], "full")
    share = F.when(F.col("consumption") != 0, F.col("renewables") / F.col("consumption"))
    return both.select("ref_area", "time_period", "renewables", "consumption", share.alias("share"))
