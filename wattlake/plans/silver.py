"""Bronze to silver: typed code lists and the observation history.

Rejected rows never disappear silently: they go to a rejects or quarantine
table with a reason.  Appends skip observations already stored, so a rerun
over the same landing appends nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.contracts import (
    ISO_CODE_LIMIT,
    OBSERVATION_COLUMNS,
    OBSERVATION_KEY,
    OBSERVATION_TEXT_COLUMNS,
    SILVER_OBSERVATION_SCHEMA,
    TEXT_LIMIT,
)
from wattlake.functions.payload import is_json_object, parse_payload
from wattlake.lake import Lake, materialize
from wattlake.operators import feed as feed_ops
from wattlake.operators import revisions, sdmx, star
from wattlake.operators.ids import with_dense_index
from wattlake.operators.quality import check_max_length, check_primary_key
from wattlake.sinks.observations import ObservationTable
from wattlake.sources import landing

SILVER = "silver"
QUARANTINE = "quarantine"
REPORTS = "reports"


class LoadCheckFailed(RuntimeError):
    """A check that must pass before writing found violations."""


def silver_countries(area_list: DataFrame, lake: Lake | None = None) -> DataFrame:
    """Typed country table: distinct accepted rows; rows without a usable code set aside."""
    typed = star.type_country_list(area_list)
    accepted = typed.filter("code_ok").select("m49code", "countryorarea", "isoalpha3code").dropDuplicates()
    if lake is None:
        return accepted
    lake.replace(
        typed.filter(~F.col("code_ok")).select(
            F.col("raw_code").alias("m49_code"), "countryorarea", "isoalpha3code"
        ),
        QUARANTINE,
        "countrycodes_rejects",
    )
    stored = lake.replace(accepted, SILVER, "countrycodes")
    lake.replace(check_primary_key(stored, ["m49code"]), REPORTS, "silver_countrycodes_key_violations")
    lake.replace(
        check_max_length(stored, {"isoalpha3code": ISO_CODE_LIMIT}, "countrycodes"),
        REPORTS,
        "silver_countrycodes_long_iso_codes",
    )
    return stored


def silver_code_lists(commodity_list: DataFrame, flow_list: DataFrame, lake: Lake | None = None) -> DataFrame:
    """Both code lists projected to (list_name, code, label); text unchanged, copies kept."""
    commodities = commodity_list.select(F.lit("commodity").alias("list_name"), "code", F.col("commodity").alias("label"))
    flows = flow_list.select(F.lit("transaction").alias("list_name"), "code", F.col("transaction").alias("label"))
    if lake is None:
        return commodities.unionByName(flows)
    stored_c = lake.replace(commodities.select("code", F.col("label").alias("commodity")), SILVER, "commodity")
    stored_t = lake.replace(flows.select("code", F.col("label").alias("transaction")), SILVER, "transaction")
    lake.replace(
        check_max_length(stored_c, {"commodity": TEXT_LIMIT}, "commodity").unionByName(
            check_max_length(stored_t, {"transaction": TEXT_LIMIT}, "transaction")
        ),
        REPORTS,
        "silver_code_list_long_labels",
    )
    return stored_c.select(F.lit("commodity").alias("list_name"), "code", F.col("commodity").alias("label")).unionByName(
        stored_t.select(F.lit("transaction").alias("list_name"), "code", F.col("transaction").alias("label"))
    )


def _require_empty(violations: DataFrame, what: str) -> None:
    if violations.limit(1).count() > 0:
        raise LoadCheckFailed(what)


def observation_table(lake: Lake, table: str) -> ObservationTable:
    """A silver observation table of the lake."""
    return ObservationTable(lake.spark, lake.path(SILVER, table))


def _append_numbered(new: DataFrame, history: DataFrame, target: ObservationTable) -> DataFrame:
    """Number new observations after the largest id of history and table, check them, and append them as one load."""
    largest = max(target.largest_id(), history.agg(F.max("id")).first()[0] or 0)
    # Numbering stores the rows, so the checks and the load see the same ones.
    new = with_dense_index(new, OBSERVATION_COLUMNS, name="id", start=largest + 1)
    if new.isEmpty():
        return new
    limits = {c: TEXT_LIMIT for c in OBSERVATION_TEXT_COLUMNS}
    violations = check_primary_key(new.select("id"), ["id"]).select(F.lit("id").alias("check")).unionByName(
        check_max_length(new, limits, "electricity").select(F.lit("length").alias("check"))
    )
    _require_empty(violations, "observation ids are not unique or text exceeds its limit")
    target.append(new, uuid.uuid4().hex)
    return new


def append_observations(
    feed: DataFrame,
    manifest: DataFrame,
    history: DataFrame,
    lake: Lake,
    table: str = "electricity_appended",
) -> DataFrame:
    """Type the landed payloads and append observations not yet stored.

    Stored are those in `history` and in the target table.  New ones are
    numbered after the largest id of both, so ids stay unique over appends and
    a rerun adds nothing.  Returns the appended rows; malformed lines and
    rejected payloads go to quarantine with a reason.
    """
    typed = feed_ops.type_feed(feed_ops.listed_lines(feed, manifest)).drop("emitted_at", "file_modified_at")
    typed = feed_ops.raw_text_for_rejects(typed, ("data", "ab_id", "feed_file", "line_no"))
    return append_typed(materialize(typed, "typed-feed"), history, lake, table)


def append_typed(typed: DataFrame, history: DataFrame, lake: Lake, table: str) -> DataFrame:
    """`append_observations` for a stored feed that is typed already."""
    target = observation_table(lake, table)
    lake.replace(
        typed.filter(~F.col("accepted")).select("ab_id", "feed_file", "line_no", "reason", "data"),
        QUARANTINE,
        "electricity_rejects",
    )
    new = target.missing(typed.filter("accepted"), history)
    return _append_numbered(new, history, target).select("id", *OBSERVATION_COLUMNS)


def load_extracts(flat: DataFrame, history: DataFrame, lake: Lake, table: str = "electricity_extracted") -> DataFrame:
    """Append the extracted observations that silver lacks or holds with another value.

    `flat` holds the text rows of the extracts.  Stored are the rows of `history` and of the target table, so a
    rerun appends nothing.  Rows without a usable key or value go to quarantine with a reason.  Returns one row
    per observation key with its value, that in `history`, and how they compare: 'new', 'same' or 'revised'.
    """
    target, columns = observation_table(lake, table), ["id", *OBSERVATION_COLUMNS]
    typed = materialize(sdmx.type_extracts(flat), "typed-extracts")
    lake.replace(typed.filter("reason IS NOT NULL"), QUARANTINE, "extract_rejects")
    newest = materialize(revisions.newest_extracted(typed.filter("reason IS NULL")), "newest-extracts")
    stored = history.select(*columns).unionByName(target.read().select(*columns))
    changed = revisions.compare_with_stored(newest, stored).filter("status <> 'same'").select(*OBSERVATION_COLUMNS)
    _append_numbered(changed, history, target)
    return revisions.compare_with_stored(newest, history).select(*OBSERVATION_KEY, "value", "stored_value", "status")


# Declared payload keys of the code-list feeds, read as text.
COMMODITY_PAYLOAD = "code string, commodity string"
TRANSACTION_PAYLOAD = "code string, transaction string"
ISO_PAYLOAD = "`Country or Area` string, `M49 code` string, `ISO-alpha3 code` string"


def _usable_lines(lines: DataFrame, manifest: DataFrame, feed: str) -> DataFrame:
    feed_lines = landing.unwrap_envelopes(landing.feed_files(lines, feed))
    return feed_ops.listed_lines(feed_lines, manifest, feed).filter(is_json_object("data", parse_payload("data")))


def build_silver(spark, landing_dir: str, lake: Lake, table: str = "electricity") -> dict[str, DataFrame]:
    """Landing folder to silver: feed status, typed code lists and new observations.

    Reads every landed file (hidden names included), records each file's
    status, leaves out empty files and malformed lines, types the code lists and
    appends observations not yet in the silver observation table.  A rerun
    over the same landing appends nothing.
    """
    lines = landing.landed_lines(spark, landing_dir).persist()
    manifest = landing.landing_manifest(spark, landing_dir)
    electricity = landing.unwrap_envelopes(landing.feed_files(lines, "electricity"))
    status = lake.replace(feed_ops.validate_feeds(manifest, electricity), REPORTS, "feed_status")

    commodities = landing.payload_rows(_usable_lines(lines, manifest, "commodity"), COMMODITY_PAYLOAD)
    flows = landing.payload_rows(_usable_lines(lines, manifest, "transaction"), TRANSACTION_PAYLOAD)
    areas = landing.payload_rows(_usable_lines(lines, manifest, "iso"), ISO_PAYLOAD).select(
        F.col("Country or Area").alias("country_or_area"),
        F.col("M49 code").alias("m49_code"),
        F.col("ISO-alpha3 code").alias("iso_alpha3_code"),
    )
    code_lists = silver_code_lists(commodities, flows, lake)
    countries = silver_countries(areas, lake)

    history = spark.createDataFrame([], SILVER_OBSERVATION_SCHEMA)
    appended = append_observations(electricity, manifest, history, lake, table=table)
    lines.unpersist()
    return {
        "feed_status": status,
        "code_lists": code_lists,
        "commodity": lake.read(SILVER, "commodity"),
        "transaction": lake.read(SILVER, "transaction"),
        "countrycodes": countries,
        "appended": appended,
        "electricity": observation_table(lake, table).read(),
    }


def silver_from_bronze_csv(
    spark,
    commodity_csv: str,
    transaction_csv: str,
    iso_csv: str,
    lake: Lake,
) -> dict[str, DataFrame]:
    """Silver code lists from bronze header CSV files.

    Every column is read as text and selected by name, so column order
    (lineage first in one file, last in another) and codes such as '013',
    'NA' or '4.0' survive; typing then follows the silver contracts.
    """
    from wattlake.sources.files import scan_csv_strings

    commodities = scan_csv_strings(spark, commodity_csv).select("code", "commodity")
    flows = scan_csv_strings(spark, transaction_csv).select("code", "transaction")
    areas = scan_csv_strings(spark, iso_csv).select(
        F.col("`Country or Area`").alias("country_or_area"),
        F.col("`M49 code`").alias("m49_code"),
        F.col("`ISO-alpha3 code`").alias("iso_alpha3_code"),
    )
    return {
        "code_lists": silver_code_lists(commodities, flows, lake),
        "countrycodes": silver_countries(areas, lake),
    }
