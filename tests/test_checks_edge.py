"""Edge cases of the checks and the silver country list, on made-up rows."""

from __future__ import annotations

import os

from wattlake.lake import Lake
from wattlake.operators.quality import check_max_length, check_primary_key, drop_sparse_rows
from wattlake.plans import silver


def test_lengths_count_code_points(spark):
    rows = [("ä" * 255,), ("ä" * 256,), ("x" * 254 + "\U0001F600",), ("x" * 255 + "\U0001F600",), (None,)]
    df = spark.createDataFrame(rows, "label string")
    out = {r.value: r.char_length for r in check_max_length(df, {"label": 255}, "t").collect()}
    assert out == {"ä" * 256: 256, "x" * 255 + "\U0001F600": 256}


def test_primary_key_reports_nulls_and_repeats(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k int")
    out = {(r.k, r.violation): r.row_count for r in check_primary_key(df, ["k"]).collect()}
    assert out == {(1, "duplicate"): 2, (None, "null"): 2}


def test_nan_counts_as_missing_but_empty_text_does_not(spark):
    df = spark.createDataFrame(
        [(1, "", float("nan")), (2, "a", None), (3, "", 1.0)], "id int, label string, value double"
    )
    kept = sorted(r.id for r in drop_sparse_rows(df, 3).collect())
    assert kept == [3]
    assert sorted(r.id for r in drop_sparse_rows(df, 2).collect()) == [1, 2, 3]


def test_silver_countries_set_aside_unusable_codes(spark, scratch_dir):
    # Made-up country rows: spellings of one code, a fraction, a blank row and a trailing space.
    rows = [("Arden", "4.0", "ARD"), ("Arden", "004", "ARD"), ("Arden ", " 4", "ARD"), ("Half", "4.5", "HLF"),
            (None, None, None), ("Borovia", "N.5", None), ("Calder, the", "12", "CALDR")]
    df = spark.createDataFrame(
        [(None, "iso.csv", n, c, i) for n, c, i in rows],
        "file_modified_at timestamp, source_file string, country_or_area string, m49_code string, iso_alpha3_code string",
    )
    lake = Lake(spark, os.path.join(scratch_dir, "lake-countries"))
    stored = sorted(tuple(r) for r in silver.silver_countries(df, lake).collect())
    assert stored == [(4, "Arden", "ARD"), (4, "Arden ", "ARD"), (12, "Calder, the", "CALDR")]
    rejects = sorted(str(r.m49_code) for r in lake.read("quarantine", "countrycodes_rejects").collect())
    assert rejects == ["4.5", "N.5", "None"]
    dupes = [r.m49code for r in lake.read("reports", "silver_countrycodes_key_violations").collect()]
    assert dupes == [4]
    long_iso = [r.value for r in lake.read("reports", "silver_countrycodes_long_iso_codes").collect()]
    assert long_iso == ["CALDR"]
