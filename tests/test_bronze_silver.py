"""Bronze landing and silver appends on made-up feed lines with malformed ones among them."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from wattlake.contracts import FEED_LINE_SCHEMA, OBSERVATION_COLUMNS
from wattlake.lake import Lake
from wattlake.operators import feed as feed_ops
from wattlake.plans import bronze, silver

T = datetime(2024, 6, 1, 10, 0, 0)
CLEAN = "_raw_electricity_20240601_0000000.jsonl"
BROKEN = "_raw_electricity_20240602_0000001.jsonl"
EMPTY = "_raw_electricity_20240603_0000002.jsonl"

# Made-up feed lines: a clean file with number literals written in several
# ways, a copy, a rejected payload and text at the length limit, and a file
# holding a truncated line.
LINES = [
    ("r1", T, CLEAN, T, 1, '{"freq": "A", "ref_area": " 004", "commodity": "7000", "transaction": "013", "unit_measure": "GWHR", "time_period": "2000", "value": 1054.250, "unit_mult": 0, "obs_status": "A", "conversion_factor": 3.60}'),
    ("r2", T, CLEAN, T, 2, '{"freq": "A", "ref_area": "4.0", "commodity": "7000", "transaction": "13", "unit_measure": "GWHR", "time_period": "2001", "value": "12", "unit_mult": 0, "obs_status": null, "extra": 1}'),
    ("r1", T, CLEAN, T, 3, '{"freq": "A", "ref_area": " 004", "commodity": "7000", "transaction": "013", "unit_measure": "GWHR", "time_period": "2000", "value": 1054.250, "unit_mult": 0, "obs_status": "A", "conversion_factor": 3.60}'),
    ("r3", T, CLEAN, T, 4, '{"freq": "A", "ref_area": "4.5", "commodity": "7000", "transaction": "NA", "unit_measure": "GWHR", "time_period": "2002", "value": 1, "unit_mult": 0, "obs_status": "A", "conversion_factor": 1}'),
    ("r4", T, CLEAN, T, 5, '{"freq": "A", "ref_area": "8", "commodity": "7000", "transaction": "01", "unit_measure": "GWHR", "time_period": "2003-12", "value": 1, "unit_mult": 0, "obs_status": "A", "conversion_factor": 1}'),
    ("r5", T, CLEAN, T, 6, '{"freq": "A", "ref_area": "8", "commodity": "7000", "transaction": "01", "unit_measure": "GWHR", "time_period": "2004", "value": 2, "unit_mult": 0, "obs_status": "' + "x" * 256 + '", "conversion_factor": 1}'),
    ("s1", T, BROKEN, T, 1, '{"freq": "A", "ref_area": "012", "commodity": "7000", "transaction": "01", "unit_measure": "GWHR", "time_period": "2005", "value": 3, "unit_mult": 0, "obs_status": "A", "conversion_factor": 1}'),
    ("s2", T, BROKEN, T, 2, '{"freq": "A", "ref_area": "01'),
]
MANIFEST = [(CLEAN, "electricity", T, T, 1000), (BROKEN, "electricity", T, T, 400), (EMPTY, "electricity", T, T, 0)]


def frames(spark):
    feed = spark.createDataFrame(LINES, FEED_LINE_SCHEMA)
    manifest = spark.createDataFrame(
        MANIFEST, "file_name string, feed string, modified_at timestamp, landed_at timestamp, size_bytes long"
    )
    return feed, manifest


def test_typing_reasons(spark):
    feed, _ = frames(spark)
    got = {r.ab_id: (r.reason, r.ref_area, r.value) for r in feed_ops.type_feed(feed).collect()}
    assert got["r1"] == (None, 4, 1054.25)
    assert got["r2"] == (None, 4, 12.0)
    assert got["r3"][0] == "ref_area"
    assert got["r4"][0] == "time_period"
    assert got["r5"][0] == "too_long"
    assert got["s2"][0] == "malformed"


def test_bronze_keeps_literals_and_sets_bad_lines_aside(spark, scratch_dir):
    feed, manifest = frames(spark)
    lake = Lake(spark, os.path.join(scratch_dir, "lake-bronze"))
    rows = bronze.land_electricity(feed, manifest, lake).orderBy("source_file", "line_no").collect()
    assert [(r.source_file, r.line_no) for r in rows] == [*[(CLEAN, n) for n in range(1, 7)], (BROKEN, 1)]
    assert rows[0].value == "1054.250" and rows[0].ref_area == " 004" and rows[0].conversion_factor == "3.60"
    assert rows[1].value == "12" and rows[1].obs_status is None and rows[1].conversion_factor is None
    assert [r.file_name for r in lake.read("bronze", "electricity_skipped_files").collect()] == [EMPTY]
    malformed = lake.read("quarantine", "electricity_malformed_lines").collect()
    assert [(r.feed_file, r.line_no, r.data) for r in malformed] == [(BROKEN, 2, LINES[-1][-1])]


def test_land_if_absent_leaves_existing_table(spark, scratch_dir):
    feed, manifest = frames(spark)
    lake = Lake(spark, os.path.join(scratch_dir, "lake-if-absent"))
    first = bronze.land_electricity(feed.filter(F.col("ab_id") == "r1"), manifest, lake, if_absent=True)
    assert first.count() == 2
    bronze.land_electricity(feed, manifest, lake, if_absent=True)
    assert lake.read("bronze", "electricity").count() == 2
    bronze.land_electricity(feed, manifest, lake)
    assert lake.read("bronze", "electricity").count() == 7


def test_silver_append_is_idempotent(spark, scratch_dir):
    feed, manifest = frames(spark)
    lake = Lake(spark, os.path.join(scratch_dir, "lake-append"))
    history = spark.createDataFrame(
        [(7, "A", 4, "7000", "13", "GWHR", 2001, 12.0, 0, None, None)],
        "id long, freq string, ref_area int, commodity string, transaction string, unit_measure string, "
        "time_period int, value double, unit_mult int, obs_status string, conversion_factor double",
    )
    new = silver.append_observations(feed, manifest, history, lake).collect()
    assert sorted(r.id for r in new) == [8, 9]
    assert {(r.ref_area, r.transaction, r.value) for r in new} == {(4, "013", 1054.25), (12, "01", 3.0)}
    silver.append_observations(feed, manifest, history, lake)
    assert silver.observation_table(lake, "electricity_appended").read().count() == 2
    rejects = {r.ab_id: r.reason for r in lake.read("quarantine", "electricity_rejects").collect()}
    assert rejects == {"r3": "ref_area", "r4": "time_period", "r5": "too_long", "s2": "malformed"}


def test_texts_and_types_of_one_parse_equal_those_of_two(spark):
    feed, _ = frames(spark)
    both = feed_ops.type_feed_with_texts(feed)
    for apart in (feed_ops.type_feed(feed), feed_ops.payload_texts(feed, literal_keys=tuple(OBSERVATION_COLUMNS))):
        assert sorted(map(str, both.select(apart.columns).collect())) == sorted(map(str, apart.collect()))


def test_new_observations_are_shuffled_once_to_find_them(spark, scratch_dir):
    columns = "freq string, ref_area int, commodity string, transaction string, unit_measure string, time_period int, value double, unit_mult int, obs_status string, conversion_factor double"
    row = ("A", 4, "7000", "13", "GWHR", 2001, 12.0, 0, None, None)
    landed = spark.createDataFrame([row, row, (*row[:5], None, *row[6:]), (*row[:6], 13.0, *row[7:]), (*row[:6], 13.0, *row[7:])], columns)
    known = spark.createDataFrame([row, (*row[:5], None, *row[6:]), (*row[:6], 14.0, *row[7:])], columns)
    table = silver.observation_table(Lake(spark, os.path.join(scratch_dir, "lake-missing")), "electricity")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        missing = table.missing(landed, known)
        plan = missing._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert [r.value for r in missing.collect()] == [13.0]
    assert plan.count("Exchange hashpartitioning") == 1 and "Sort" not in plan
