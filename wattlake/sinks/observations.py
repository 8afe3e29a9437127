"""The silver observation table, kept so that a load touches only the years it brings.

Files lie in a folder for each load and year, and in buckets by the observations' content.  Looking for observations
that are already stored therefore reads no other years, and doesn't shuffle the stored rows.

A load counts from the moment its note is in place.  The note has a number of its own, so of two writers that
append at once only one succeeds, and it holds the largest id, so that the next load needn't look for it.
"""

from __future__ import annotations

import hashlib
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.contracts import OBSERVATION_COLUMNS, SILVER_OBSERVATION_SCHEMA
from wattlake.lake import create_unless_exists, glob
from wattlake.operators.ids import with_dense_index
from wattlake.operators.quality import distinct_rows_missing

_ROW_KEY = "row_key"
LEAST_BUCKETS = 8
BUCKET_ROWS = 1 << 18
"""Rows of the first load for each bucket.  Every load has a file for each of its years and buckets, so small tables need few."""


class LoadConflict(RuntimeError):
    """Another writer appended at the same time; nothing of this load counts, and it can be run again."""


class Load(NamedTuple):
    """A committed load: its number, its name, the folder of its rows, the largest id so far, and the table's buckets."""

    number: int
    name: str
    folder: str
    largest_id: int
    buckets: int


class ObservationTable:
    """Silver observations under `path`, a folder that holds nothing else."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.table = "observations_" + hashlib.md5(self.path.encode()).hexdigest()

    def loads(self) -> list[Load]:
        """All committed loads, first to last."""
        found = []
        for note in glob(self.spark, f"{self.path}/_loads/[0-9]*/*~*"):
            number, text = note.split("/")[-2:]
            name, folder, largest, buckets = text.split("~")
            found.append(Load(int(number), name, folder, int(largest), int(buckets)))
        return sorted(found)

    def _stored(self, loads: list[Load]) -> DataFrame:
        if not self.spark.catalog.tableExists(self.table):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SILVER_OBSERVATION_SCHEMA if f.name != "time_period")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.table} ({columns}, {_ROW_KEY} BIGINT, load STRING, time_period INT) USING parquet "
                f"PARTITIONED BY (load, time_period) CLUSTERED BY ({_ROW_KEY}) INTO {loads[0].buckets} BUCKETS LOCATION '{self.path}'"
            )
            self.spark.catalog.recoverPartitions(self.table)
        return self.spark.table(self.table).where(F.col("load").isin([load.folder for load in loads]))

    def read(self) -> DataFrame:
        """All stored observations with their ids."""
        loads = self.loads()
        if not loads:
            return self.spark.createDataFrame([], SILVER_OBSERVATION_SCHEMA)
        return self._stored(loads).select("id", *OBSERVATION_COLUMNS)

    def missing(self, observations: DataFrame, known: DataFrame | None = None) -> DataFrame:
        """The distinct observations that are neither stored nor among those `known` otherwise; nulls are equal to each other.

        The years of the batch are collected.  As four-digit numbers they are at most 10,000.
        """
        new = observations.select(*OBSERVATION_COLUMNS)
        new = new.distinct() if known is None else distinct_rows_missing(new, known, OBSERVATION_COLUMNS)
        loads = self.loads()
        if not loads:
            return new
        years = [row[0] for row in observations.select("time_period").distinct().collect()]
        same_years = F.col("time_period").isin([y for y in years if y is not None])
        if None in years:
            same_years = same_years | F.col("time_period").isNull()
        stored = self._stored(loads).where(same_years).select(*[F.col(c).alias(f"s_{c}") for c in [_ROW_KEY, *OBSERVATION_COLUMNS]])
        # One expression over all columns, so that only the key decides how rows are distributed.
        equal = F.least(*[F.col(c).eqNullSafe(F.col(f"s_{c}")).cast("int") for c in OBSERVATION_COLUMNS]) == 1
        keyed = new.withColumn(_ROW_KEY, F.xxhash64(*OBSERVATION_COLUMNS)).repartition(loads[0].buckets, _ROW_KEY)
        return keyed.join(stored, (F.col(_ROW_KEY) == F.col(f"s_{_ROW_KEY}")) & equal, "left_anti").drop(_ROW_KEY)

    def largest_id(self) -> int:
        """The largest id so far, 0 for an empty table."""
        loads = self.loads()
        return loads[-1].largest_id if loads else 0

    def append(self, observations: DataFrame, name: str) -> None:
        """Store observations as the load `name`, unless there is one of that name already.

        Those without an `id` get the numbers after the largest one.  If others append at once, one load succeeds and the rest fail.
        """
        loads = self.loads()
        if any(load.name == name for load in loads):
            return
        largest = loads[-1].largest_id if loads else 0
        if "id" not in observations.columns:
            observations = with_dense_index(observations, OBSERVATION_COLUMNS, name="id", start=largest + 1)
        buckets = loads[0].buckets if loads else max(LEAST_BUCKETS, observations.count() // BUCKET_ROWS)
        load = Load(len(loads), name, uuid.uuid4().hex[:16], largest, buckets)
        rows = observations.select("id", *OBSERVATION_COLUMNS).withColumn(_ROW_KEY, F.xxhash64(*OBSERVATION_COLUMNS))
        # The load is written as a table of its own, whose files then also belong to the whole table.
        own = f"{self.table}_{load.folder}"
        writer = rows.repartition(buckets, _ROW_KEY).write.format("parquet").partitionBy("time_period").bucketBy(buckets, _ROW_KEY)
        writer.option("path", f"{self.path}/load={load.folder}").saveAsTable(own)
        first, last = self.spark.table(own).agg(F.min("id"), F.max("id")).first()
        self.spark.sql(f"DROP TABLE {own}")
        self._stored([load])
        self.spark.catalog.recoverPartitions(self.table)
        if loads and first is not None and first <= largest:
            raise LoadConflict(f"the ids of this load were taken by another one in {self.path}")
        note = "~".join(map(str, (name, load.folder, max(largest, last or 0), buckets)))
        if not create_unless_exists(self.spark, f"{self.path}/_loads/{load.number:08d}", note):
            raise LoadConflict(f"another load was appended to {self.path}")
