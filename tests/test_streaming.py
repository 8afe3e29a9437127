"""Streaming jobs on small landed files built here: batch equality, restarts and late records."""

from __future__ import annotations

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from wattlake.contracts import FEED_LINE_SCHEMA, OBSERVATION_SCHEMA
from wattlake.lake import Lake
from wattlake.sinks.observations import LoadConflict, ObservationTable

T0 = datetime(2024, 6, 1, 12, 0, 0)


def payload(area: str, year: str, value, status: str = "A", commodity: str = "7000", transaction: str = "01") -> str:
    v = "null" if value is None else str(value)
    return (
        f'{{"freq": "A", "ref_area": "{area}", "commodity": "{commodity}", "transaction": "{transaction}", '
        f'"unit_measure": "GWHR", "time_period": "{year}", "value": {v}, "unit_mult": 0, '
        f'"obs_status": "{status}", "conversion_factor": 3.6}}'
    )


def line(ab_id: str, emitted: datetime, file: str, modified: datetime, no: int, data: str):
    return (ab_id, emitted, file, modified, no, data)


# Made-up landed files for the tests: three files, with copies across files,
# a record re-sent under a new id, one record emitted long before its file and
# one malformed line in the last file.
FILES = {
    "_raw_electricity_20240601_0000000.jsonl": (
        T0,
        [
            ("a1", T0 - timedelta(hours=5), payload("004", "2000", 10)),
            ("a2", T0 - timedelta(hours=4), payload("4.0", "2001", 20)),
            ("a3", T0 - timedelta(hours=3), payload("008", "2000", "1.5")),
        ],
    ),
    "_raw_electricity_20240610_0000001.jsonl": (
        T0 + timedelta(days=9),
        [
            ("a3", T0 - timedelta(hours=3), payload("008", "2000", "1.5")),
            ("b1", T0 + timedelta(days=8), payload("004", "2002", 30)),
            ("b2", T0 - timedelta(days=5), payload("004", "2003", 40)),
            ("b3", T0 + timedelta(days=8, hours=1), payload("004", "2000", 10)),
        ],
    ),
    "_raw_electricity_20240620_0000002.jsonl": (
        T0 + timedelta(days=19),
        [
            ("c1", T0 + timedelta(days=18), payload("012", "2004", 5)),
            ("c2", T0 + timedelta(days=1), payload("012", "2005", None, status="E")),
            ("c3", T0 + timedelta(days=18), '{"freq": "A", "ref_area": "0'),
        ],
    ),
}


def rows_of(name: str):
    modified, records = FILES[name]
    return [line(ab, em, name, modified, i + 1, data) for i, (ab, em, data) in enumerate(records)]


def land(landing: str, name: str) -> None:
    """Write one file the way the sync service does: enveloped JSON lines under a name with an underscore."""
    os.makedirs(landing, exist_ok=True)
    path = os.path.join(landing, name)
    with open(path, "w", encoding="utf-8") as f:
        for ab_id, emitted, data in FILES[name][1]:
            millis = int(emitted.replace(tzinfo=timezone.utc).timestamp() * 1000)
            f.write(f'{{"_airbyte_ab_id": "{ab_id}", "_airbyte_emitted_at": {millis}, "_airbyte_data": {data}}}\n')
    stamp = FILES[name][0].replace(tzinfo=timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="wattlake-stream-", dir="/tmp")


def all_lines(spark):
    rows = [r for name in FILES for r in rows_of(name)]
    return spark.createDataFrame(rows, FEED_LINE_SCHEMA)


def test_small_tables_have_few_files(spark, run_dir):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        rows = spark.createDataFrame([(*OBSERVATION[:6], float(v), *OBSERVATION[7:]) for v in range(400)], OBSERVATION_SCHEMA)
        table = ObservationTable(spark, f"{run_dir}/silver")
        table.append(rows, "first")
        assert len(table.read().inputFiles()) == 8
        assert table.missing(rows).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


OBSERVATION = ("A", 4, "7000", "01", "GWHR", 2000, 10.0, 0, None, 3.6)


def test_stored_years_are_read_without_shuffling_them(spark, run_dir):
    table = ObservationTable(spark, f"{run_dir}/silver")
    rows = [(*OBSERVATION[:5], year, float(v), 0, None, 3.6) for year in (2000, 2001, None) for v in range(4)]
    stored = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    table.append(stored, "first")
    table.append(stored.limit(1), "first")
    batch = spark.createDataFrame([rows[0], rows[0], (*OBSERVATION[:5], 2000, 99.0, 0, None, 3.6), rows[-1]], OBSERVATION_SCHEMA)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Plans cut long filters short, and column numbers grow with the session.
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        missing = table.missing(batch)
        assert [r.value for r in missing.collect()] == [99.0]
        plan = missing._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    stored_side = plan[plan.index("Final Plan") : plan.index("Initial Plan")].split("SortMergeJoin")[1]
    scan = stored_side[stored_side.index("FileScan parquet") :]
    assert "time_period" in scan and "2000" in scan and "2001" not in scan
    before_scan = stored_side[: stored_side.index("FileScan parquet")].rsplit("+- *", 3)
    assert "Exchange" not in "".join(before_scan[-2:])
    table.append(missing, "second")
    ids = sorted(r.id for r in table.read().collect())
    assert ids == list(range(1, 14))


def test_one_of_two_writers_appends_and_publishes(spark, run_dir):
    table = ObservationTable(spark, f"{run_dir}/silver")
    rows = spark.createDataFrame([OBSERVATION], OBSERVATION_SCHEMA)
    table.append(rows, "first")
    lake = Lake(spark, f"{run_dir}/lake")

    def append(k):
        try:
            table.append(rows.withColumn("value", F.lit(float(k))), f"load-{k}")
        except LoadConflict:
            return False
        return True

    with ThreadPoolExecutor(4) as pool:
        published = list(pool.map(lambda k: lake.publish_if_absent(rows, "bronze", "once"), range(4)))
        appended = list(pool.map(append, range(4)))
    assert sum(published) == 1 and lake.read("bronze", "once").count() == 1
    stored = table.read().collect()
    assert len(stored) == 1 + sum(appended) == len({r.id for r in stored}) and any(appended)
