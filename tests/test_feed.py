"""Feed, bronze and silver jobs against the same results stated in SQL on the sf0.01 tables."""

from __future__ import annotations

from datetime import datetime

import pytest
from oracle import compare_with_sql

from wattlake.contracts import OBSERVATION_SCHEMA
from wattlake.operators.tracing import line_outcomes, merged_lines
from wattlake.queries import feed

CASES = [
    (feed.apply_feed_contract, feed.APPLY_FEED_CONTRACT_SQL),
    (feed.land_bronze_feeds, feed.LAND_BRONZE_FEEDS_SQL),
    (feed.validate_feeds, feed.VALIDATE_FEEDS_SQL),
    (feed.quarantine_bad_lines, feed.QUARANTINE_BAD_LINES_SQL),
    (feed.file_lineage_summary, feed.FILE_LINEAGE_SUMMARY_SQL),
    (feed.feed_lag_report, feed.FEED_LAG_REPORT_SQL),
    (feed.area_spelling_report, feed.AREA_SPELLING_REPORT_SQL),
    (feed.latest_revision, feed.LATEST_REVISION_SQL),
    (feed.revision_diff, feed.REVISION_DIFF_SQL),
    (feed.observation_validity_history, feed.OBSERVATION_VALIDITY_HISTORY_SQL),
    (feed.upsert_observations, feed.UPSERT_OBSERVATIONS_SQL),
    (feed.build_silver_observations, feed.BUILD_SILVER_OBSERVATIONS_SQL),
    (feed.assign_observation_ids, feed.ASSIGN_OBSERVATION_IDS_SQL),
    (feed.merge_feed_files, feed.MERGE_FEED_FILES_SQL),
    (feed.trace_landed_records, feed.TRACE_LANDED_RECORDS_SQL),
    (feed.silver_country_codes, feed.SILVER_COUNTRY_CODES_SQL),
    (feed.silver_code_lists, feed.SILVER_CODE_LISTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    compare_with_sql(job(spark, sf_dir), sql, sf_dir)


def test_days_are_utc_whatever_the_session_time_zone(spark, sf_dir):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        validated = feed.validate_feeds(spark, sf_dir).toPandas()
        lag = feed.feed_lag_report(spark, sf_dir).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    from oracle import assert_same_rows, duckdb_result

    assert_same_rows(validated, duckdb_result(feed.VALIDATE_FEEDS_SQL, sf_dir))
    assert_same_rows(lag, duckdb_result(feed.FEED_LAG_REPORT_SQL, sf_dir))


def test_merged_table_has_a_column_for_each_key(spark):
    # Made-up lines: keys that differ in case, a repeated key, a nested value and a malformed line.
    lines = ['{"a": 1, "A": "x"}', '{"a": 1, "a": 2, " b": {"c": [1]}}', '{"A": null}', '{"a"']
    feed_lines = spark.createDataFrame([("f", i, text) for i, text in enumerate(lines)], "feed_file string, line_no int, data string")
    merged = merged_lines(feed_lines, ["A", " b", "a"])
    assert merged.columns == ["_feed_file", "_line_no", "A", " b", "a_2"]
    assert sorted(tuple(r)[1:] for r in merged.collect()) == [(0, "x", None, "1"), (1, None, '{"c":[1]}', "1"), (2, None, None, None)]


def test_odd_lines_are_traced(spark):
    # Made-up lines: copies, an id with two texts, payloads without values, empty and missing texts, a missing time and file.
    early, late, one = datetime(2024, 6, 1), datetime(2024, 6, 2), '{"ref_area": "4", "value": 0.0}'
    lines = [
        ("a", "f1", late, 1, one),
        ("a", "f1", late, 1, one),
        ("a", "f1", late, 1, '{"ref_area": "4", "value": -0.0}'),
        ("b", "f1", None, 1, "{}"),
        ("c", "f1", late, 2, "{}"),
        ("d", "f2", early, 1, one),
        ("e", "f2", early, 2, "{}"),
        ("f", "f2", early, 3, ""),
        ("f", "f2", early, 3, None),
        ("g", "f2", early, 4, '{"value": "x"}'),
        ("h", "f2", early, 5, '{"ref_area": "8"}'),
        ("h", "f2", early, 6, '{"ref_area": "8"}'),
        ("i", "f3", early, 1, one),
        ("j", None, early, 1, one),
    ]
    feed_lines = spark.createDataFrame(lines, "ab_id string, feed_file string, file_modified_at timestamp, line_no int, data string")
    listed = [("f1", "electricity", 9), ("f2", "electricity", 9), ("f3", "electricity", 0), (None, "electricity", 9)]
    manifest = spark.createDataFrame(listed, "file_name string, feed string, size_bytes long")
    history = spark.createDataFrame([(None, 8, *[None] * 8)], OBSERVATION_SCHEMA)
    traced = line_outcomes(feed_lines, manifest, history)
    assert traced.columns[1:] == ["lines", "skipped", "copies", "malformed", "rejected", "stored", "repeated", "added", "to_gold"]
    assert {r[0]: tuple(r)[1:] for r in traced.collect()} == {
        "f1": (5, 0, 1, 0, 0, 0, 3, 1, 0),
        "f2": (7, 0, 0, 2, 1, 2, 1, 1, 0),
        "f3": (1, 1, 0, 0, 0, 0, 0, 0, 0),
        None: (1, 1, 0, 0, 0, 0, 0, 0, 0),
    }
    assert line_outcomes(feed_lines.limit(0), manifest, history).count() == 0
