"""Statistical-message (SDMX generic data) series: key lookup, request matching, flattening.

A parsed series carries its key and attributes as lists of (id, value) pairs
and its observations as a list of (period, value, attributes).  Lookups use
higher-order functions (`filter`, `exists`), so they run inside whole-stage
code generation; only the final flattening explodes rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.contracts import OBSERVATION_COLUMNS
from wattlake.functions.codes import FOUR_DIGITS
from wattlake.functions.payload import typed_fields

KEY_IDS = ["FREQ", "REF_AREA", "COMMODITY", "TRANSACTION"]
SERIES_ATTRIBUTE_IDS = ["UNIT_MEASURE"]
OBS_ATTRIBUTE_IDS = ["UNIT_MULT", "OBS_STATUS", "CONVERSION_FACTOR"]


def first_value(bag: Column | str, ident: str) -> Column:
    """Value of the first (id, value) entry of `bag` whose id is `ident`, else null.

    Ids may repeat, which makes a map conversion fail; `filter` keeps order.
    """
    col = F.col(bag) if isinstance(bag, str) else bag
    return F.get(F.filter(col, lambda e: e["id"] == F.lit(ident)), 0)["value"]


def series_fields(series: DataFrame) -> DataFrame:
    """Series with its key fields and unit as text columns next to the raw lists."""
    return series.select(
        "*",
        first_value("series_key", "FREQ").alias("freq"),
        first_value("series_key", "REF_AREA").alias("ref_area"),
        first_value("series_key", "COMMODITY").alias("commodity"),
        first_value("series_key", "TRANSACTION").alias("transaction"),
        first_value("attributes", "UNIT_MEASURE").alias("unit_measure"),
    )


def in_list_or_all(values: Column, field: Column) -> Column:
    """True when `values` is empty or contains `field`; a null field matches only an empty list."""
    return (F.size(values) == 0) | F.coalesce(F.array_contains(values, field), F.lit(False))


def matches_request() -> Column:
    """Series-key filter of a request: OR within a dimension, AND across dimensions."""
    return (
        in_list_or_all(F.col("areas"), F.col("ref_area"))
        & in_list_or_all(F.col("commodities"), F.col("commodity"))
        & in_list_or_all(F.col("transactions"), F.col("transaction"))
    )


def flatten_for_requests(series: DataFrame, requests: DataFrame) -> DataFrame:
    """One text row per (request, matching series, observation in the request's years).

    The request table is small and joined on FREQ, so each series meets only
    the requests of its frequency; the planner broadcasts it by its size.
    """
    fields = series_fields(series)
    req = requests.select(
        "request_name", F.col("freq").alias("_req_freq"), "areas", "commodities", "transactions", "start_period", "end_period"
    )
    matched = fields.join(req, F.col("freq") == F.col("_req_freq")).filter(matches_request())
    obs = matched.select(
        "request_name",
        "source_file",
        "series_pos",
        "freq",
        "ref_area",
        "commodity",
        "transaction",
        "unit_measure",
        "start_period",
        "end_period",
        F.posexplode("obs").alias("_pos", "_o"),
    )
    period = F.col("_o.period")
    year = F.when(period.rlike(FOUR_DIGITS), period.cast("int"))
    in_range = F.coalesce(year.between(F.col("start_period"), F.col("end_period")), F.lit(False))
    return obs.filter(in_range).select(
        "request_name",
        "source_file",
        "series_pos",
        (F.col("_pos") + 1).cast("int").alias("obs_pos"),
        "freq",
        "ref_area",
        "commodity",
        "transaction",
        "unit_measure",
        period.alias("time_period"),
        F.col("_o.value").alias("value"),
        first_value(F.col("_o.attributes"), "UNIT_MULT").alias("unit_mult"),
        first_value(F.col("_o.attributes"), "OBS_STATUS").alias("obs_status"),
        first_value(F.col("_o.attributes"), "CONVERSION_FACTOR").alias("conversion_factor"),
    )


def key_anomalies(series: DataFrame) -> DataFrame:
    """(source_file, series_pos, issue) for incomplete, ambiguous or empty series.

    Issues: missing:ID and repeated:ID for the series key, missing:UNIT_MEASURE,
    no_observations, and obs_missing:ID when some observation lacks an
    attribute.  All checks are per row, with no shuffle.
    """
    key_ids = F.transform(F.col("series_key"), lambda e: e["id"])

    def prefixed(prefix: str, ids: Column) -> Column:
        return F.transform(ids, lambda i: F.concat(F.lit(prefix), i))

    missing_key = prefixed(
        "missing:",
        F.filter(
            F.array(*[F.lit(i) for i in KEY_IDS]),
            lambda i: ~F.coalesce(F.array_contains(key_ids, i), F.lit(False)),
        ),
    )
    repeated = prefixed(
        "repeated:",
        F.array_distinct(
            F.filter(key_ids, lambda i: i.isNotNull() & (F.size(F.filter(key_ids, lambda j: j == i)) > 1))
        ),
    )
    attr_ids = F.transform(F.col("attributes"), lambda e: e["id"])
    has_unit = F.coalesce(F.array_contains(attr_ids, "UNIT_MEASURE"), F.lit(False))
    missing_unit = F.when(~has_unit, F.array(F.lit("missing:UNIT_MEASURE"))).otherwise(
        F.array().cast("array<string>")
    )
    empty = F.when(F.size("obs") == 0, F.array(F.lit("no_observations"))).otherwise(F.array().cast("array<string>"))
    obs_missing = prefixed(
        "obs_missing:",
        F.filter(
            F.array(*[F.lit(i) for i in OBS_ATTRIBUTE_IDS]),
            lambda i: F.exists(
                F.col("obs"),
                lambda o: ~F.coalesce(F.exists(o["attributes"], lambda a: a["id"] == i), F.lit(False)),
            ),
        ),
    )
    issues = F.concat(missing_key, repeated, missing_unit, empty, obs_missing)
    return (
        series.select("source_file", "series_pos", F.explode(F.array_distinct(issues)).alias("issue"))
        .filter(F.col("issue").isNotNull())
        .dropDuplicates(["source_file", "series_pos", "issue"])
    )


def slice_observations(history: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_name, id) for stored observations a request covers by key and year range.

    The area is compared as three-digit text with leading zeros.
    """
    area = F.when(F.col("ref_area").isNotNull(), F.format_string("%03d", F.col("ref_area")))
    obs = history.select("id", "freq", area.alias("_area"), "commodity", "transaction", "time_period")
    req = requests.select(
        "request_name", F.col("freq").alias("_req_freq"), "areas", "commodities", "transactions", "start_period", "end_period"
    )
    matched = obs.join(req, F.col("freq") == F.col("_req_freq"))
    keep = (
        in_list_or_all(F.col("areas"), F.col("_area"))
        & in_list_or_all(F.col("commodities"), F.col("commodity"))
        & in_list_or_all(F.col("transactions"), F.col("transaction"))
        & F.coalesce(F.col("time_period").between(F.col("start_period"), F.col("end_period")), F.lit(False))
    )
    return matched.filter(keep).select("request_name", "id")


def filter_series_key(
    df: DataFrame,
    freq: str | None = None,
    areas: list[str] | None = None,
    commodities: list[str] | None = None,
    transactions: list[str] | None = None,
) -> DataFrame:
    """Keep rows whose key matches: OR within a dimension, AND across dimensions.

    An empty or missing list means all values; comparisons are exact text,
    so pass area codes as they are written in `df`.
    """
    cond = F.lit(True)
    if freq is not None:
        cond = cond & (F.col("freq") == freq)
    for column, values in (("ref_area", areas), ("commodity", commodities), ("transaction", transactions)):
        if values:
            cond = cond & F.col(column).isin(list(values))
    return df.filter(cond)


def filter_period(df: DataFrame, start: int, end: int, column: str = "time_period") -> DataFrame:
    """Keep rows whose year lies in [start, end]; a literal range the Parquet scan can push down."""
    return df.filter(F.col(column).between(start, end))


def split_requests(requests: DataFrame, group_size: int = 25) -> DataFrame:
    """One web request per extract and group of at most `group_size` areas, to fetch in parallel and retry alone.

    Null and repeated list entries are skipped.  A request without areas gives one group for all of them.
    Returns `request_name`, `group_no` from 1, `areas` and `url`.
    """

    def entries(name: str) -> Column:
        return F.coalesce(F.array_distinct(F.array_compact(name)), F.array().cast("array<string>"))

    codes = lambda column: F.array_join(column, "+")
    groups = F.sequence(F.lit(1), F.greatest(F.lit(1), F.ceil(F.size("_areas") / group_size).cast("int")))
    cut = requests.withColumn("_areas", entries("areas")).withColumn("group_no", F.explode(groups))
    cut = cut.withColumn("areas", F.slice("_areas", (F.col("group_no") - 1) * group_size + 1, F.lit(group_size)))
    key = F.concat_ws(
        ".", F.coalesce("freq", F.lit("")), codes("areas"), codes(entries("commodities")), codes(entries("transactions"))
    )
    url = F.concat(
        F.regexp_extract("url", r"(?s)^(.*/)", 1),
        key,
        F.lit("/ALL/?detail=full&startPeriod="),
        F.col("start_period").cast("string"),
        F.lit("-01-01&endPeriod="),
        F.col("end_period").cast("string"),
        F.lit("-12-31&dimensionAtObservation=TIME_PERIOD"),
    )
    return cut.select("request_name", "group_no", "areas", url.alias("url"))


def type_extracts(flat: DataFrame) -> DataFrame:
    """Extract rows with their ten columns typed, and `reason`: the first key field or value that is missing or no number."""
    typed = typed_fields({c: F.col(c) for c in OBSERVATION_COLUMNS})
    needed = ["ref_area", "commodity", "transaction", "time_period", "value"]
    reason = F.coalesce(*[F.when(typed[c].isNull(), F.lit(c)) for c in needed])
    lineage = ["request_name", "source_file", "series_pos", "obs_pos"]
    return flat.select(*lineage, *[typed[c].alias(c) for c in OBSERVATION_COLUMNS], reason.alias("reason"))
