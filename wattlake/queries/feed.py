"""Feed, bronze and silver jobs over a folder of lake tables.

Inputs: `energy_feed` (landed feed lines), `feed_manifest`, `obs_history`
(stored silver observations) and the raw code lists.  Each function returns
the job's result; side tables (bronze, silver appends, quarantine, reports)
are written under the session's lake root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.contracts import OBSERVATION_COLUMNS
from wattlake.lake import Lake, read_table, table_for
from wattlake.operators import feed as feed_ops
from wattlake.operators import revisions, star, tracing
from wattlake.plans import bronze, silver
from wattlake.queries.gold import GOLD_COUNTRY_CODES_SQL, WHOLE_NUMBER_SQL

QUARANTINE = "quarantine"


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed lines, in enough partitions to parse them on all cores; a large table has them already."""
    feed, cores = read_table(spark, data_dir, "energy_feed"), spark.sparkContext.defaultParallelism
    return feed if feed.rdd.getNumPartitions() >= cores else feed.repartition(cores)


def apply_feed_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed payload typed to the declared types, accepted or rejected with a reason."""
    typed = feed_ops.raw_text_for_rejects(feed_ops.type_feed(landed_lines(spark, data_dir)))
    lake = Lake(spark)
    stored = lake.replace(typed, "silver", "electricity_typed")
    lake.replace(stored.filter(~F.col("accepted")), QUARANTINE, "electricity_contract_rejects")
    return stored.select("feed_file", "line_no", "ab_id", "accepted", "reason", *OBSERVATION_COLUMNS)


def land_bronze_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze text rows with lineage from the well-formed lines of the landed electricity files."""
    return bronze.land_electricity(landed_lines(spark, data_dir), read_table(spark, data_dir, "feed_manifest"), Lake(spark))


def validate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and line counts of every landed file; missing code-list feeds per day."""
    return feed_ops.validate_feeds(read_table(spark, data_dir, "feed_manifest"), landed_lines(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records whose line is not one JSON object, once per record."""
    return Lake(spark).replace(feed_ops.quarantine_lines(landed_lines(spark, data_dir)), QUARANTINE, "electricity_bad_lines")


def file_lineage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows, records, copies, late records, emission time range."""
    return feed_ops.file_lineage(landed_lines(spark, data_dir))


def feed_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: records, mean and max lag from emission to landing, late records."""
    return feed_ops.feed_lag(landed_lines(spark, data_dir))


def area_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings of the area code, their number and whether the country list knows it."""
    countries = star.clean_countries(read_table(spark, data_dir, "area_list"))
    return feed_ops.area_spellings(landed_lines(spark, data_dir), countries)


def latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recently emitted accepted version of each observation key."""
    return revisions.latest_revision(feed_ops.type_feed(landed_lines(spark, data_dir)))


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose latest landed value differs from the stored value."""
    latest = revisions.latest_revision(feed_ops.type_feed(landed_lines(spark, data_dir)))
    return revisions.revision_diff(latest, read_table(spark, data_dir, "obs_history"))


def observation_validity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value an observation has had, stored or landed, with its period of validity."""
    typed = feed_ops.type_feed(landed_lines(spark, data_dir))
    return revisions.validity_history(typed, read_table(spark, data_dir, "obs_history"))


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """History merged with the latest landed revisions: matched keys updated, new keys inserted."""
    latest = revisions.latest_revision(feed_ops.type_feed(landed_lines(spark, data_dir)), carry_all=True)
    merged = revisions.upsert(latest, read_table(spark, data_dir, "obs_history"))
    return Lake(spark).replace(merged, "silver", "electricity_merged")


def build_silver_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted typed payloads appended to silver when not yet stored, with new ids.

    Returns all that were ever appended to `obs_history` in this way, so running it again gives the same rows.
    """
    lake, table = Lake(spark), table_for(data_dir, "electricity_appended")
    silver.append_observations(
        landed_lines(spark, data_dir), read_table(spark, data_dir, "feed_manifest"), read_table(spark, data_dir, "obs_history"), lake, table
    )
    return silver.observation_table(lake, table).read()


def assign_observation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids after the largest stored id for every accepted record, in column order."""
    records = revisions.accepted_records(feed_ops.type_feed(landed_lines(spark, data_dir)))
    numbered = revisions.number_after(records, read_table(spark, data_dir, "obs_history"), tie_breakers=["ab_id"])
    return numbered.drop("ab_id")


def silver_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed silver country table; rows without a usable code go to rejects."""
    return silver.silver_countries(read_table(spark, data_dir, "area_list"), Lake(spark))


def silver_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodity and transaction lists projected to (list_name, code, label)."""
    return silver.silver_code_lists(
        read_table(spark, data_dir, "commodity_list"), read_table(spark, data_dir, "flow_list"), Lake(spark)
    )


def merge_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed lines merged into one table whatever columns their file had; returns what each file added or lost."""
    feed, lake = landed_lines(spark, data_dir), Lake(spark)
    changes = lake.replace(tracing.column_changes(feed), "reports", "electricity_columns")
    keys = sorted(row.column_name for row in changes.select("column_name").distinct().collect())
    lake.replace(tracing.merged_lines(feed, keys), "bronze", "electricity_merged")
    return changes


def trace_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, how many lines were dropped at which step and how many arrived in silver and gold."""
    return tracing.line_outcomes(
        landed_lines(spark, data_dir), read_table(spark, data_dir, "feed_manifest"), read_table(spark, data_dir, "obs_history")
    )


# ---------------------------------------------------------------------------
# The same results stated in SQL over views named after the input tables.

DECIMAL_SQL = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_WHOLE_NOTRIM = (
    "CASE WHEN regexp_matches({c}, '^[+-]?[0-9]+(\\.0*)?$') "
    "THEN TRY_CAST(regexp_extract({c}, '^([+-]?[0-9]+)', 1) AS INTEGER) END"
)
_OK = "COALESCE(CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' ELSE false END, false)"


def _text(key: str) -> str:
    return f"CASE WHEN ok THEN json_extract_string(data, '$.{key}') END AS t_{key}"


def _literal(key: str) -> str:
    lit = f"regexp_extract(data, '\"{key}\"\\s*:\\s*(-?[0-9][0-9.eE+\\-]*)', 1)"
    plain = f"json_extract_string(data, '$.{key}')"
    return f"CASE WHEN NOT ok OR {plain} IS NULL THEN NULL WHEN {lit} <> '' THEN {lit} ELSE {plain} END AS t_{key}"


PARSED_FEED_SQL = f"SELECT *, {_OK} AS ok FROM energy_feed"

TYPED_FEED_SQL = f"""
SELECT *, CASE WHEN NOT ok THEN 'malformed'
  WHEN t_ref_area IS NOT NULL AND ref_area IS NULL THEN 'ref_area'
  WHEN t_time_period IS NOT NULL AND time_period IS NULL THEN 'time_period'
  WHEN t_value IS NOT NULL AND value IS NULL THEN 'value'
  WHEN t_unit_mult IS NOT NULL AND unit_mult IS NULL THEN 'unit_mult'
  WHEN t_conversion_factor IS NOT NULL AND conversion_factor IS NULL THEN 'conversion_factor'
  WHEN COALESCE(length(t_freq) > 255, false) OR COALESCE(length(t_commodity) > 255, false)
    OR COALESCE(length(t_transaction) > 255, false) OR COALESCE(length(t_unit_measure) > 255, false)
    OR COALESCE(length(t_obs_status) > 255, false) THEN 'too_long' END AS reason
FROM (
  SELECT *, t_freq AS freq, {WHOLE_NUMBER_SQL.format(c="t_ref_area")} AS ref_area, t_commodity AS commodity,
    t_transaction AS "transaction", t_unit_measure AS unit_measure,
    CASE WHEN regexp_matches(t_time_period, '^[0-9]{{4}}$') THEN CAST(t_time_period AS INTEGER) END AS time_period,
    CASE WHEN regexp_matches(t_value, {DECIMAL_SQL}) THEN TRY_CAST(t_value AS DOUBLE) END AS value,
    {_WHOLE_NOTRIM.format(c="t_unit_mult")} AS unit_mult, t_obs_status AS obs_status,
    CASE WHEN regexp_matches(t_conversion_factor, {DECIMAL_SQL}) THEN TRY_CAST(t_conversion_factor AS DOUBLE) END
      AS conversion_factor
  FROM (SELECT *, {", ".join(_text(k) for k in OBSERVATION_COLUMNS)} FROM ({PARSED_FEED_SQL})))
"""

_COLS = 'freq, ref_area, commodity, "transaction", unit_measure, time_period, value, unit_mult, obs_status, conversion_factor'
_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in _COLS.split(", "))
_KEY = 'freq, ref_area, commodity, "transaction", time_period'

APPLY_FEED_CONTRACT_SQL = f"""
SELECT feed_file, line_no, ab_id, reason IS NULL AS accepted, reason, {_COLS} FROM ({TYPED_FEED_SQL})
"""

_LISTED_FILES_SQL = "SELECT file_name FROM feed_manifest WHERE feed = 'electricity' AND size_bytes > 0"

LAND_BRONZE_FEEDS_SQL = f"""
SELECT {", ".join(f"t_{k} AS {k if k != 'transaction' else chr(34) + k + chr(34)}" for k in OBSERVATION_COLUMNS)},
       feed_file AS source_file, file_modified_at AS source_modified_at, line_no
FROM (SELECT *, {", ".join(_literal(k) for k in OBSERVATION_COLUMNS)} FROM ({PARSED_FEED_SQL}))
WHERE ok AND feed_file IN ({_LISTED_FILES_SQL})
"""

VALIDATE_FEEDS_SQL = f"""
WITH counts AS (
  SELECT feed_file, COUNT(*) AS lines, SUM(CASE WHEN ok THEN 0 ELSE 1 END) AS bad
  FROM ({PARSED_FEED_SQL}) GROUP BY feed_file),
files AS (
  SELECT CAST(m.modified_at AS DATE) AS landing_day, m.feed, m.file_name, m.size_bytes, c.lines, c.bad
  FROM feed_manifest m LEFT JOIN counts c ON c.feed_file = m.file_name),
cl AS (SELECT DISTINCT CAST(modified_at AS DATE) AS d, feed FROM feed_manifest
       WHERE feed IN ('commodity', 'transaction', 'iso')),
days AS (SELECT DISTINCT d FROM cl)
SELECT landing_day, feed, file_name,
  CAST(CASE WHEN feed = 'electricity' THEN COALESCE(lines, 0) END AS BIGINT) AS lines,
  CAST(CASE WHEN feed = 'electricity' THEN COALESCE(bad, 0) END AS BIGINT) AS bad_lines,
  CASE WHEN size_bytes = 0 THEN 'empty'
       WHEN feed = 'electricity' AND COALESCE(bad, 0) > 0 THEN 'malformed'
       WHEN feed = 'electricity' THEN 'ok' ELSE 'unchecked' END AS status
FROM files
UNION ALL
SELECT days.d, f.feed, NULL, NULL, NULL, 'missing'
FROM days, (VALUES ('commodity'), ('transaction'), ('iso')) AS f(feed)
WHERE NOT EXISTS (SELECT 1 FROM cl WHERE cl.d = days.d AND cl.feed = f.feed)
"""

QUARANTINE_BAD_LINES_SQL = f"""
SELECT ab_id, MIN(feed_file) AS feed_file, MIN(line_no) AS line_no, MIN(data) AS data
FROM ({PARSED_FEED_SQL}) WHERE NOT ok GROUP BY ab_id
"""

FILE_LINEAGE_SUMMARY_SQL = """
SELECT feed_file, MAX(file_modified_at) AS file_modified_at, COUNT(*) AS rows,
  COUNT(DISTINCT ab_id) AS records, COUNT(*) - COUNT(DISTINCT ab_id) AS copies,
  COUNT(DISTINCT CASE WHEN emitted_at < file_modified_at - INTERVAL 24 HOUR THEN ab_id END) AS late_records,
  MIN(emitted_at) AS first_emitted, MAX(emitted_at) AS last_emitted
FROM energy_feed GROUP BY feed_file
"""

FEED_LAG_REPORT_SQL = """
WITH r AS (SELECT ab_id, MIN(emitted_at) AS emitted_at, MIN(file_modified_at) AS file_modified_at
           FROM energy_feed GROUP BY ab_id),
l AS (SELECT CAST(file_modified_at AS DATE) AS landing_day,
             (epoch_us(file_modified_at) - epoch_us(emitted_at)) / 1e6 AS lag FROM r)
SELECT landing_day, COUNT(*) AS records, AVG(lag) AS mean_lag_seconds,
       CAST(trunc(MAX(lag)) AS BIGINT) AS max_lag_seconds,
       CAST(SUM(CASE WHEN lag > 86400 THEN 1 ELSE 0 END) AS BIGINT) AS late_records
FROM l GROUP BY landing_day
"""

AREA_SPELLING_REPORT_SQL = f"""
WITH r AS (SELECT ab_id, MIN(data) AS data FROM energy_feed GROUP BY ab_id),
p AS (SELECT *, {_OK} AS ok FROM r),
t AS (SELECT {_literal("ref_area")} FROM p WHERE ok),
c AS ({GOLD_COUNTRY_CODES_SQL})
SELECT t_ref_area AS raw_text, {WHOLE_NUMBER_SQL.format(c="t_ref_area")} AS m49code,
  COALESCE({WHOLE_NUMBER_SQL.format(c="t_ref_area")} IN (SELECT m49code FROM c), false) AS listed,
  COUNT(*) AS record_count
FROM t WHERE t_ref_area IS NOT NULL GROUP BY t_ref_area
"""

_ACCEPTED_SQL = f"SELECT * FROM ({TYPED_FEED_SQL}) WHERE reason IS NULL"

LATEST_REVISION_SQL = f"""
WITH a AS ({_ACCEPTED_SQL}),
v AS (SELECT {_KEY}, COUNT(DISTINCT ab_id) AS versions FROM a GROUP BY ALL),
w AS (SELECT *, row_number() OVER (PARTITION BY {_KEY}
        ORDER BY emitted_at DESC, feed_file DESC, line_no DESC, ab_id DESC) AS rn FROM a)
SELECT w.freq, w.ref_area, w.commodity, w."transaction", w.time_period, w.unit_measure, w.value, w.obs_status,
       w.emitted_at, w.ab_id, v.versions
FROM w JOIN v ON w.freq IS NOT DISTINCT FROM v.freq AND w.ref_area IS NOT DISTINCT FROM v.ref_area
  AND w.commodity IS NOT DISTINCT FROM v.commodity AND w."transaction" IS NOT DISTINCT FROM v."transaction"
  AND w.time_period IS NOT DISTINCT FROM v.time_period
WHERE w.rn = 1
"""

_LATEST_FULL_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY {_KEY}
        ORDER BY emitted_at DESC, feed_file DESC, line_no DESC, ab_id DESC) AS rn FROM ({_ACCEPTED_SQL}))
WHERE rn = 1
"""

REVISION_DIFF_SQL = f"""
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY id DESC) AS rn
           FROM obs_history WHERE freq IS NOT NULL AND ref_area IS NOT NULL AND commodity IS NOT NULL
             AND "transaction" IS NOT NULL AND time_period IS NOT NULL) WHERE rn = 1),
n AS ({_LATEST_FULL_SQL})
SELECT s.freq, s.ref_area, s.commodity, s."transaction", s.time_period, s.id AS old_id, s.value AS old_value,
       n.ab_id AS new_ab_id, n.value AS new_value
FROM s JOIN n ON s.freq = n.freq AND s.ref_area = n.ref_area AND s.commodity = n.commodity
  AND s."transaction" = n."transaction" AND s.time_period = n.time_period
WHERE s.value IS DISTINCT FROM n.value
"""

OBSERVATION_VALIDITY_HISTORY_SQL = f"""
WITH r AS (SELECT {_KEY}, loaded_at AS valid_from, value, 0 AS landed, '' AS feed_file, 0 AS line_no, '' AS ab_id, id
           FROM obs_history
           UNION ALL SELECT {_KEY}, emitted_at, value, 1, feed_file, line_no, ab_id, 0 FROM ({_ACCEPTED_SQL})),
i AS (SELECT * FROM r WHERE freq IS NOT NULL AND ref_area IS NOT NULL AND commodity IS NOT NULL
        AND "transaction" IS NOT NULL AND time_period IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY {_KEY}, valid_from
        ORDER BY landed DESC, feed_file DESC, line_no DESC, ab_id DESC, id DESC) = 1),
c AS (SELECT * FROM i WINDOW w AS (PARTITION BY {_KEY} ORDER BY valid_from)
      QUALIFY row_number() OVER w = 1 OR lag(value) OVER w IS DISTINCT FROM value)
SELECT {_KEY}, valid_from, lead(valid_from) OVER (PARTITION BY {_KEY} ORDER BY valid_from) AS valid_to, value FROM c
"""

UPSERT_OBSERVATIONS_SQL = f"""
WITH src AS (SELECT * FROM ({_LATEST_FULL_SQL}) WHERE freq IS NOT NULL AND ref_area IS NOT NULL
             AND commodity IS NOT NULL AND "transaction" IS NOT NULL AND time_period IS NOT NULL),
ids AS (SELECT {_KEY}, MIN(id) AS id FROM obs_history GROUP BY ALL),
m AS (SELECT src.*, ids.id AS old_id FROM src LEFT JOIN ids USING (freq, ref_area, commodity, "transaction", time_period)),
mx AS (SELECT COALESCE(MAX(id), 0) AS m FROM obs_history)
SELECT h.id, 'history' AS source, h.freq, h.ref_area, h.commodity, h."transaction", h.unit_measure, h.time_period,
       h.value, h.unit_mult, h.obs_status, h.conversion_factor
FROM obs_history h
WHERE NOT EXISTS (SELECT 1 FROM src WHERE src.freq = h.freq AND src.ref_area = h.ref_area
  AND src.commodity = h.commodity AND src."transaction" = h."transaction" AND src.time_period = h.time_period)
UNION ALL
SELECT COALESCE(old_id, (SELECT m FROM mx) + row_number() OVER (PARTITION BY old_id IS NULL
         ORDER BY freq, ref_area, commodity, "transaction", time_period)), 'feed',
       freq, ref_area, commodity, "transaction", unit_measure, time_period, value, unit_mult, obs_status,
       conversion_factor
FROM m
"""

BUILD_SILVER_OBSERVATIONS_SQL = f"""
WITH a AS (SELECT DISTINCT {_COLS} FROM ({TYPED_FEED_SQL})
           WHERE reason IS NULL AND feed_file IN ({_LISTED_FILES_SQL})),
n AS (SELECT * FROM a WHERE NOT EXISTS (SELECT 1 FROM obs_history h WHERE
  h.freq IS NOT DISTINCT FROM a.freq AND h.ref_area IS NOT DISTINCT FROM a.ref_area
  AND h.commodity IS NOT DISTINCT FROM a.commodity AND h."transaction" IS NOT DISTINCT FROM a."transaction"
  AND h.unit_measure IS NOT DISTINCT FROM a.unit_measure AND h.time_period IS NOT DISTINCT FROM a.time_period
  AND h.value IS NOT DISTINCT FROM a.value AND h.unit_mult IS NOT DISTINCT FROM a.unit_mult
  AND h.obs_status IS NOT DISTINCT FROM a.obs_status
  AND h.conversion_factor IS NOT DISTINCT FROM a.conversion_factor))
SELECT CAST((SELECT COALESCE(MAX(id), 0) FROM obs_history) + row_number() OVER (ORDER BY {_ORDER}) AS BIGINT) AS id,
       {_COLS}
FROM n
"""

ASSIGN_OBSERVATION_IDS_SQL = f"""
WITH a AS (SELECT DISTINCT ON (ab_id) * FROM ({_ACCEPTED_SQL}))
SELECT CAST((SELECT COALESCE(MAX(id), 0) FROM obs_history) + row_number() OVER (ORDER BY {_ORDER}) AS BIGINT) AS id,
       {_COLS}
FROM a
"""

SILVER_COUNTRY_CODES_SQL = f"""
SELECT DISTINCT {WHOLE_NUMBER_SQL.format(c="m49_code")} AS m49code, country_or_area AS countryorarea,
       iso_alpha3_code AS isoalpha3code
FROM area_list WHERE {WHOLE_NUMBER_SQL.format(c="m49_code")} IS NOT NULL
"""

SILVER_CODE_LISTS_SQL = """
SELECT 'commodity' AS list_name, code, commodity AS label FROM commodity_list
UNION ALL SELECT 'transaction', code, "transaction" FROM flow_list
"""

MERGE_FEED_FILES_SQL = f"""
WITH k AS (SELECT feed_file, column_name, COUNT(*) AS lines FROM (
             SELECT feed_file, unnest(list_distinct(json_keys(data))) AS column_name FROM ({PARSED_FEED_SQL}) WHERE ok) GROUP BY ALL),
f AS (SELECT feed_file, lead(feed_file) OVER (ORDER BY MIN(file_modified_at), feed_file) AS next FROM energy_feed GROUP BY feed_file),
p AS (SELECT f.next AS feed_file, k.column_name FROM k JOIN f USING (feed_file) WHERE f.next IS NOT NULL)
SELECT COALESCE(k.feed_file, p.feed_file) AS feed_file, COALESCE(k.column_name, p.column_name) AS column_name,
       COALESCE(k.lines, 0) AS lines, CASE WHEN p.feed_file IS NULL THEN 'added' WHEN k.feed_file IS NULL THEN 'lost' END AS change
FROM k FULL JOIN p ON k.feed_file = p.feed_file AND k.column_name = p.column_name
"""

TRACE_LANDED_RECORDS_SQL = f"""
WITH t AS (SELECT *, feed_file IN ({_LISTED_FILES_SQL}) AS listed, row_number() OVER (PARTITION BY ab_id) AS copy
           FROM ({TYPED_FEED_SQL})),
s AS (SELECT t.*, h.found FROM t LEFT JOIN (SELECT DISTINCT {_COLS}, true AS found FROM obs_history) h ON
        {" AND ".join(f"h.{c} IS NOT DISTINCT FROM t.{c}" for c in _COLS.split(", "))}),
r AS (SELECT *, CASE WHEN NOT listed THEN 'skipped' WHEN copy > 1 THEN 'copies' WHEN reason = 'malformed' THEN 'malformed'
        WHEN reason IS NOT NULL THEN 'rejected' WHEN found THEN 'stored' END AS step FROM s),
n AS (SELECT *, row_number() OVER (PARTITION BY step IS NULL, {_COLS} ORDER BY file_modified_at, feed_file, line_no, ab_id) AS k FROM r)
SELECT feed_file, COUNT(*) AS lines, {", ".join(f"COUNT(*) FILTER (step = '{x}') AS {x}" for x in ("skipped", "copies", "malformed", "rejected", "stored"))},
       COUNT(*) FILTER (step IS NULL AND k > 1) AS repeated, COUNT(*) FILTER (step IS NULL AND k = 1) AS added,
       COUNT(*) FILTER (step IS NULL AND k = 1 AND {" + ".join(f"({c} IS NULL)::INT" for c in _COLS.split(", "))} <= 1) AS to_gold
FROM n GROUP BY feed_file
"""
