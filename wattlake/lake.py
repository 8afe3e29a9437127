"""Where the lake's layers live, and how tables are read and replaced.

Every location is derived from the session: the lake root comes from
`spark.wattlake.lake.root`, else from the warehouse directory; scratch data
that cuts lineage goes under `spark.checkpoint.dir`, the cluster's shared
checkpoint folder.  Nothing here uses a machine-local temporary folder.
"""

from __future__ import annotations

import errno
import hashlib
import os
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

LAKE_ROOT_KEY = "spark.wattlake.lake.root"
CHECKPOINT_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(_join(data_dir, f"{name}.parquet"))


def table_for(data_dir: str, name: str) -> str:
    """The name of a lake table that belongs to one folder of input tables."""
    return f"{name}_{hashlib.md5(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists on its file system (local, HDFS, object store)."""
    fs, jpath = _hadoop(spark, path)
    return bool(fs.exists(jpath))


def _hadoop(spark: SparkSession, path: str):
    """The path's file system and the path as an object of it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a pattern; none if its folder is missing."""
    fs, jpath = _hadoop(spark, pattern)
    return [str(status.getPath().toString()) for status in fs.globStatus(jpath) or []]


def move_unless_exists(spark: SparkSession, source: str, target: str) -> bool:
    """Give a folder its final name in one step; False if that name is taken.

    The folder must not be empty.  HDFS and local disks let only one of several callers succeed.  Object stores
    don't rename in one step, so there writers must be kept apart by other means.
    """
    jvm = spark.sparkContext._jvm
    fs, from_path = _hadoop(spark, source)
    to_path = _hadoop(spark, target)[1]
    fs.mkdirs(to_path.getParent())
    if fs.getScheme() == "file":
        # Hadoop copies into an existing local folder instead of failing.
        try:
            os.rename(from_path.toUri().getPath(), to_path.toUri().getPath())
        except OSError as error:
            if error.errno not in (errno.ENOTEMPTY, errno.EEXIST):
                raise
            return False
        return True
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(from_path, to_path, options)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in str(error.java_exception.getClass()):
            raise
        return False
    return True


def create_unless_exists(spark: SparkSession, folder: str, file: str) -> bool:
    """Create a folder with one empty file in it, both in one step; False if the folder is there already."""
    parent, name = folder.rsplit("/", 1)
    staged = f"{parent}/_{name}-{uuid.uuid4().hex}"
    fs, path = _hadoop(spark, f"{staged}/{file}")
    fs.create(path).close()
    return move_unless_exists(spark, staged, folder)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Falls back to a `_checkpoints` folder under the lake root only when the
    session names none (as in local runs).
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = _join(Lake(spark).root, "_checkpoints")
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the checkpoint root."""
    return _join(checkpoint_root(spark), "wattlake", f"{purpose}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` once to shared scratch storage and read it back.

    Cuts the lineage so that later actions see exactly the same rows (and do
    not recompute an expensive or order-sensitive plan), and survives
    executor loss because the data sits on shared storage.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class Scratch:
    """Tables that only the next steps of a job read; leaving the `with` block removes them.

    Inside the block, Spark also removes the shuffle files of each query as it ends.  So a job of many steps needs the disk of its
    largest step instead of that of all steps.  What outlives the block is stored with `materialize`.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._stored: list[str] = []

    def __enter__(self) -> Scratch:
        self._cleanup = self.spark.conf.get(SHUFFLE_CLEANUP_KEY, None)
        self.spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
        return self

    def store(self, df: DataFrame, purpose: str) -> DataFrame:
        """Write `df` once and read it back."""
        path = scratch_path(self.spark, purpose)
        self._stored.append(path)
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def __exit__(self, *_) -> None:
        if self._cleanup is None:
            self.spark.conf.unset(SHUFFLE_CLEANUP_KEY)
        else:
            self.spark.conf.set(SHUFFLE_CLEANUP_KEY, self._cleanup)
        for stored in self._stored:
            fs, path = _hadoop(self.spark, stored)
            fs.delete(path, True)


class Lake:
    """Layered table storage: each table is a folder `<root>/<layer>/<table>` of complete versions.

    A new version is written beside the earlier ones and counts from the moment its write is
    committed, so a table changes in one step and frames read earlier stay readable.  Old versions
    are left in place; remove them by age with the storage's own retention rules.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        if root is None:
            root = spark.conf.get(LAKE_ROOT_KEY, None)
        if root is None:
            root = _join(spark.conf.get("spark.sql.warehouse.dir"), "wattlake")
        self.root = root

    def path(self, layer: str, table: str) -> str:
        return _join(self.root, layer, table)

    def new_version(self, layer: str, table: str) -> str:
        """A folder for the next version; later ones sort after earlier ones."""
        return _join(self.path(layer, table), f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")

    def version(self, layer: str, table: str) -> str | None:
        """The folder of the latest committed version, if there is one."""
        return max((path.rsplit("/", 1)[0] for path in glob(self.spark, _join(self.path(layer, table), "v*", "_SUCCESS"))), default=None)

    def read(self, layer: str, table: str) -> DataFrame:
        version = self.version(layer, table)
        if version is None:
            raise FileNotFoundError(f"no table {layer}.{table} under {self.root}")
        return self.spark.read.parquet(version)

    def exists(self, layer: str, table: str) -> bool:
        return self.version(layer, table) is not None

    def replace(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Make `df` the table's contents; returns the stored rows."""
        path = self.new_version(layer, table)
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def append(self, df: DataFrame, layer: str, table: str) -> None:
        """Add rows to the table, or start it with them.

        The new version holds the earlier rows too, so that readers find either all new rows or none.
        """
        self.replace(self.read(layer, table).unionByName(df) if self.exists(layer, table) else df, layer, table)

    def publish_if_absent(self, df: DataFrame, layer: str, table: str) -> bool:
        """Write only when the table does not exist yet; True when written.

        Of several writers at once, exactly one publishes: all but the first to finish find the name of the first version taken.
        """
        if self.exists(layer, table):
            return False
        staged = _join(self.path(layer, table), f"_unpublished-{uuid.uuid4().hex}")
        df.write.parquet(staged)
        return move_unless_exists(self.spark, staged, _join(self.path(layer, table), f"v{0:020d}-first"))
