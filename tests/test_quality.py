"""Quality checks and reports against the same results stated in SQL; the CSV export by round trip."""

from __future__ import annotations

import pytest
from oracle import compare_with_sql
from pyspark.sql import functions as F

from wattlake.contracts import SILVER_OBSERVATION_SCHEMA
from wattlake.lake import read_table
from wattlake.queries import quality
from wattlake.sinks import files

CASES = [
    (quality.check_primary_keys, quality.CHECK_PRIMARY_KEYS_SQL),
    (quality.check_max_lengths, quality.CHECK_MAX_LENGTHS_SQL),
    (quality.distinct_observations, quality.DISTINCT_OBSERVATIONS_SQL),
    (quality.drop_sparse_observations, quality.DROP_SPARSE_OBSERVATIONS_SQL),
    (quality.missing_code_report, quality.MISSING_CODE_REPORT_SQL),
    (quality.code_collision_report, quality.CODE_COLLISION_REPORT_SQL),
    (quality.label_case_conflicts, quality.LABEL_CASE_CONFLICTS_SQL),
    (quality.duplicate_observation_report, quality.DUPLICATE_OBSERVATION_REPORT_SQL),
    (quality.normalize_units, quality.NORMALIZE_UNITS_SQL),
    (quality.unit_mix_report, quality.UNIT_MIX_REPORT_SQL),
    (quality.infer_bronze_types, quality.INFER_BRONZE_TYPES_SQL),
    (quality.preview_table, quality.PREVIEW_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    compare_with_sql(job(spark, sf_dir), sql, sf_dir)


def test_export_round_trip(spark, sf_dir, scratch_dir):
    lines = quality.export_table_csv(spark, sf_dir)
    history = read_table(spark, sf_dir, "obs_history").select(*SILVER_OBSERVATION_SCHEMA.names)
    back = lines.select(F.from_csv("line", SILVER_OBSERVATION_SCHEMA.toDDL(), files.CSV_READ_OPTIONS).alias("r")).select("r.*")
    assert back.exceptAll(history).isEmpty()
    assert history.exceptAll(back).isEmpty()


def test_export_keeps_text_exactly(spark, scratch_dir):
    # Made-up rows for the test: quotes, commas, spaces, non-ASCII text and nulls.
    rows = [
        (1, "A", 4, 'say "hi", ok', "013", " GWHR ", 2000, 1.5, 0, "note\nwith break", 3.6),
        (2, None, None, "", "NA", "TJ", None, None, None, None, None),
        (3, "A", 8, "Kraftwärme – heat", "13", "GWHR", 2001, 1e-4, -3, "E", 0.0036),
    ]
    df = spark.createDataFrame(rows, SILVER_OBSERVATION_SCHEMA)
    target = f"{scratch_dir}/export-exact"
    files.export_table_csv(df, target)
    back = files.read_csv_typed(spark, target, SILVER_OBSERVATION_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    lines = {r.line for r in files.csv_lines(spark, target, df.columns).collect()}
    assert lines == {
        '1,A,4,"say ""hi"", ok",013, GWHR ,2000,1.5,0,"note\nwith break",3.6',
        '2,,,"",NA,TJ,,,,,',
        "3,A,8,Kraftwärme – heat,13,GWHR,2001,1.0E-4,-3,E,0.0036",
    }
    with pytest.raises(Exception):
        files.export_table_csv(df, target)


def test_preview_orders_by_id(spark, sf_dir):
    out = quality.preview_table(spark, sf_dir).orderBy("position").collect()
    assert [r.position for r in out] == list(range(1, 21))
    assert [r.id for r in out] == sorted(r.id for r in out)
    assert out[0].id == read_table(spark, sf_dir, "obs_history").agg(F.min("id")).first()[0]
