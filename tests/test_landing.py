"""Landing folder to silver on made-up feed files; CSV, catalog and JDBC option helpers."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from wattlake.plans.gold import GOLD_TABLES, refresh_from_landing
from wattlake.lake import Lake
from wattlake.plans import silver
from wattlake.queries.gold import load_catalog_tables
from wattlake.sinks import tables
from wattlake.sources import files, jdbc, landing


def envelope(ab_id: str, emitted_ms: int, data: dict) -> str:
    body = json.dumps(data, ensure_ascii=False)
    return f'{{"_airbyte_ab_id": "{ab_id}", "_airbyte_emitted_at": {emitted_ms}, "_airbyte_data": {body}}}'


def obs(area, year, value, transaction="01"):
    return {
        "freq": "A", "ref_area": area, "commodity": "7000", "transaction": transaction, "unit_measure": "GWHR",
        "time_period": year, "value": value, "unit_mult": 0, "obs_status": "A", "conversion_factor": 3.6,
    }


@pytest.fixture()
def landing_dir():
    # Made-up landed feed files; names start with an underscore as the sync service writes them.
    root = tempfile.mkdtemp(prefix="wattlake-landing-", dir="/tmp")
    good = [
        envelope("e1", 1717200000000, obs("004", "2000", 10)),
        envelope("e2", 1717200001000, obs("4.0", "2001", 20)),
        envelope("e1", 1717200000000, obs("004", "2000", 10)),
    ]
    with open(os.path.join(root, "_raw_electricity_20240601_0000000.jsonl"), "w") as fh:
        fh.write("\n".join(good) + "\n")
    # The truncated line is set aside; the line before it is loaded.
    with open(os.path.join(root, "_raw_electricity_20240602_0000001.jsonl"), "w") as fh:
        fh.write(envelope("e3", 1717300000000, obs("008", "2002", 5)) + "\n" + '{"_airbyte_ab_id": "e4", "_airbyte_da\n')
    open(os.path.join(root, "_raw_electricity_20240603_0000002.jsonl"), "w").close()
    with open(os.path.join(root, "_raw_commodity_20240601.jsonl"), "w") as fh:
        fh.write(envelope("c1", 1717200000000, {"code": "7000", "commodity": "Electricity"}) + "\n")
        fh.write(envelope("c2", 1717200000000, {"code": "7000H", "commodity": "Hydro, run-of-river"}) + "\n")
    with open(os.path.join(root, "_raw_transaction_20240601.jsonl"), "w") as fh:
        fh.write(envelope("t1", 1717200000000, {"code": "013", "transaction": "Output – refined"}) + "\n")
        fh.write(envelope("t2", 1717200000000, {"code": "NA", "transaction": "Use"}) + "\n")
    with open(os.path.join(root, "_raw_iso_20240601.jsonl"), "w") as fh:
        fh.write(envelope("i1", 1717200000000, {"Country or Area": "Arden", "M49 code": 4.0, "ISO-alpha3 code": "ARD"}) + "\n")
        fh.write(envelope("i2", 1717200000000, {"Country or Area": None, "M49 code": None, "ISO-alpha3 code": None}) + "\n")
    return root


def test_hidden_files_are_read(spark, landing_dir):
    lines = landing.landed_lines(spark, landing_dir)
    assert lines.select("file_name").distinct().count() == 5
    assert lines.filter(F.col("file_name").startswith("_raw_electricity_20240601")).count() == 3


def test_envelopes_keep_payload_literals(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lit", "_raw_electricity_1.jsonl")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write('{"_airbyte_ab_id": "x", "_airbyte_emitted_at": 1717200000000, "_airbyte_data": {"value": 1054.250}}\n')
    out = landing.unwrap_envelopes(landing.landed_lines(spark, os.path.dirname(path))).first()
    assert out.data == '{"value": 1054.250}'
    assert out.ab_id == "x" and out.emitted_at.year == 2024


def test_build_silver_from_landing_and_rerun(spark, landing_dir, scratch_dir):
    lake = Lake(spark, os.path.join(scratch_dir, "lake-build-silver"))
    first = silver.build_silver(spark, landing_dir, lake)
    status = {r.file_name: r.status for r in first["feed_status"].collect() if r.file_name}
    assert status["_raw_electricity_20240601_0000000.jsonl"] == "ok"
    assert status["_raw_electricity_20240602_0000001.jsonl"] == "malformed"
    assert status["_raw_electricity_20240603_0000002.jsonl"] == "empty"
    stored = first["electricity"].collect()
    assert sorted((r.ref_area, r.time_period, r.value) for r in stored) == [(4, 2000, 10.0), (4, 2001, 20.0), (8, 2002, 5.0)]
    assert sorted(r.id for r in stored) == [1, 2, 3]
    labels = {(r.list_name, r.code): r.label for r in first["code_lists"].collect()}
    assert labels[("transaction", "013")] == "Output – refined"
    assert labels[("commodity", "7000H")] == "Hydro, run-of-river"
    assert [(r.m49code, r.isoalpha3code) for r in first["countrycodes"].collect()] == [(4, "ARD")]
    second = silver.build_silver(spark, landing_dir, lake)
    assert second["appended"].count() == 0
    assert second["electricity"].count() == 3


def test_gold_from_landing(spark, landing_dir, scratch_dir):
    lake = Lake(spark, os.path.join(scratch_dir, "lake-refresh-gold"))
    rows = {r.table_name: r.row_count for r in refresh_from_landing(spark, landing_dir, lake).collect()}
    assert set(rows) == set(GOLD_TABLES)
    assert rows["countrycodes"] == 1
    assert rows["electricity_complete"] == lake.read("gold", "electricity_complete").count()


def test_csv_strings_keep_codes_and_lineage(spark, scratch_dir):
    path = os.path.join(scratch_dir, "csv", "transaction.csv")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write('code,transaction\n013,"Output, ""refined"""\nNA,Use\n13, spaced \n')
    df = files.add_file_lineage(files.scan_csv_strings(spark, path))
    rows = {r.code: r for r in df.collect()}
    assert rows["013"].transaction == 'Output, "refined"'
    assert rows["NA"].transaction == "Use"
    assert rows["13"].transaction == " spaced "
    assert rows["013"].source_file == "transaction.csv"
    inferred = files.scan_csv_inferred(spark, path)
    assert dict(inferred.dtypes)["code"] == "string"
    union = files.union_feed_files([df.select("code"), df.select("code", "transaction")])
    assert union.count() == 6


def test_layer_tables_from_contracts(spark, scratch_dir):
    lake = Lake(spark, os.path.join(scratch_dir, "lake-ddl"))
    names = tables.create_layer_tables(spark, lake)
    assert "gold.electricity_per_year" in names and "silver.electricity" in names
    assert spark.table("silver.electricity").columns[0] == "id"
    again = tables.create_layer_tables(spark, lake)
    assert again == names
    rows = spark.createDataFrame([("013", "Output"), ("13", "Capacity")], "code string, transaction string")
    tables.reload_table(rows, "gold.transaction", lake)
    tables.reload_table(rows.limit(1), "gold.transaction", lake)
    # A load that breaks off leaves the table as it was.
    with pytest.raises(PySparkException):
        tables.reload_table(rows.withColumn("code", F.raise_error(F.lit("made to fail"))), "gold.transaction", lake)
    assert spark.table("gold.transaction").count() == 1
    tables.append_rows(rows.select("transaction", "code"), "gold.transaction")
    assert spark.table("gold.transaction").count() == 3


def test_jdbc_range_options():
    opts = jdbc.range_read_options("silver.electricity", 1, 1000, 8)
    assert opts == {
        "dbtable": "silver.electricity",
        "partitionColumn": "id",
        "lowerBound": "1",
        "upperBound": "1001",
        "numPartitions": "8",
    }
    assert jdbc.range_read_options("t", 5, 6, 8)["numPartitions"] == "2"
    assert jdbc.range_read_options("t", None, None, 8) == {"dbtable": "t"}


def test_manifest_names_feeds_from_file_names(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "manifest")
    os.makedirs(folder, exist_ok=True)
    names = [
        "_raw_electricity_20240601_0000000.jsonl",
        "_airbyte_raw_commodity.jsonl",
        "_raw_iso_20240601.jsonl",
        "_raw_transaction_20240601.jsonl",
        "notes.txt",
    ]
    for n in names:
        with open(os.path.join(folder, n), "w") as fh:
            fh.write("{}\n" if n != "_raw_iso_20240601.jsonl" else "")
    got = {r.file_name: (r.feed, r.size_bytes) for r in landing.landing_manifest(spark, folder).collect()}
    assert got["_raw_electricity_20240601_0000000.jsonl"] == ("electricity", 3)
    assert got["_airbyte_raw_commodity.jsonl"] == ("commodity", 3)
    assert got["_raw_iso_20240601.jsonl"] == ("iso", 0)
    assert got["notes.txt"][0] is None
    lines = landing.landed_lines(spark, folder)
    assert landing.feed_files(lines, "transaction").count() == 1
    assert landing.feed_files(lines, "iso").count() == 0


def test_silver_from_bronze_csv(spark, scratch_dir):
    # Made-up bronze CSV files: lineage first in one, last in the others.
    folder = os.path.join(scratch_dir, "bronze-csv")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "commodity.csv"), "w") as fh:
        fh.write('code,commodity,_ab_source_file_last_modified,_ab_source_file_url\n7000,"Oils, fats",2024-05-28T20:18:11Z,c.csv\n7000H,hydro,2024-05-28T20:18:11Z,c.csv\n')
    with open(os.path.join(folder, "transaction.csv"), "w") as fh:
        fh.write("code,transaction,_ab_source_file_last_modified,_ab_source_file_url\n013,Output – refined,2024-05-28T20:18:11Z,t.csv\nNA,Use,2024-05-28T20:18:11Z,t.csv\n")
    with open(os.path.join(folder, "iso.csv"), "w") as fh:
        fh.write("_ab_source_file_last_modified,_ab_source_file_url,Country or Area,M49 code,ISO-alpha3 code\n"
                 "2024-05-28T20:18:11Z,i.csv,,,\n2024-05-28T20:18:11Z,i.csv,Arden,4.0,ARD\n2024-05-28T20:18:11Z,i.csv,Half,4.5,HLF\n")
    lake = Lake(spark, os.path.join(scratch_dir, "lake-bronze-csv"))
    out = silver.silver_from_bronze_csv(
        spark, f"{folder}/commodity.csv", f"{folder}/transaction.csv", f"{folder}/iso.csv", lake
    )
    labels = {(r.list_name, r.code): r.label for r in out["code_lists"].collect()}
    assert labels == {
        ("commodity", "7000"): "Oils, fats",
        ("commodity", "7000H"): "hydro",
        ("transaction", "013"): "Output – refined",
        ("transaction", "NA"): "Use",
    }
    assert [tuple(r) for r in out["countrycodes"].collect()] == [(4, "Arden", "ARD")]
    assert lake.read("quarantine", "countrycodes_rejects").count() == 2


def test_large_files_are_read_in_ranges_with_exact_line_numbers(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "ranges")
    os.makedirs(folder, exist_ok=True)
    # Lines of uneven length, one empty line, a final line without newline, and an empty file.
    lines = [("x" * (i % 37)) + f"|{i + 1}" for i in range(3000)]
    lines[1500] = ""
    with open(os.path.join(folder, "_raw_electricity_big.jsonl"), "w") as fh:
        fh.write("\n".join(lines))
    open(os.path.join(folder, "_raw_electricity_empty.jsonl"), "w").close()
    with open(os.path.join(folder, "_raw_electricity_small.jsonl"), "w") as fh:
        fh.write("a\r\nb\n")
    for split_bytes in (1000, 4096, 1 << 26):
        out = landing.landed_lines(spark, folder, split_bytes=split_bytes).collect()
        big = sorted((r.line_no, r.line) for r in out if r.file_name == "_raw_electricity_big.jsonl")
        assert big == [(i + 1, line) for i, line in enumerate(lines)], split_bytes
        small = sorted((r.line_no, r.line) for r in out if r.file_name == "_raw_electricity_small.jsonl")
        assert small == [(1, "a"), (2, "b")]
        assert not [r for r in out if r.file_name == "_raw_electricity_empty.jsonl"]


def test_catalog_tables_can_be_loaded_again(spark, small_dir):
    first = sorted(map(tuple, load_catalog_tables(spark, small_dir).collect()))
    assert sorted(map(tuple, load_catalog_tables(spark, small_dir).collect())) == first
    assert len({r[:2] for r in first}) == 11
    kinds = {(r[1], r[2]): r[4] for r in first}
    assert kinds["electricity", "id"] == "long" and kinds["electricity", "transaction"] == "string"
