"""Landed feed files: listing, reading JSON-lines envelopes and file lineage.

The sync service names its files with a leading underscore
(`_raw_<feed>_<date>_<n>.jsonl`), and Spark's file readers treat such names
as hidden and return no rows for them.  `landed_lines` therefore reads them
through a small Python data source, in one go or as a stream.  It lists the folder on the driver (names
and sizes only) and reads byte ranges of the files in separate tasks.
Everything after that, unwrapping the envelope and typing the payload, is
Spark expressions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from wattlake.contracts import FEEDS

FEED_FILE_PATTERN = re.compile(r"^_?(?:airbyte_)?raw_(?P<feed>[a-z]+)")


def _filesystem(path: str):
    from pyarrow import fs

    if "://" in path and not path.startswith("file://"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file://")


def list_landed_files(path: str) -> list[tuple[str, str, datetime, int]]:
    """(name, full path, modification time, size) of every file below `path`, names with an underscore included.

    Names that begin with a dot belong to checksums and unfinished transfers and are left out.
    """
    from pyarrow import fs

    filesystem, root = _filesystem(path)
    infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    out = []
    for info in infos:
        if info.type != fs.FileType.File or info.base_name.startswith("."):
            continue
        modified = info.mtime
        if modified is not None and modified.tzinfo is None:
            modified = modified.replace(tzinfo=timezone.utc)
        out.append((info.base_name, info.path, modified, int(info.size or 0)))
    return sorted(out, key=lambda f: (f[2] or datetime.min.replace(tzinfo=timezone.utc), f[0]))


# Bytes per read task; a larger file is read by several tasks.
DEFAULT_SPLIT_BYTES = 256 * 1024 * 1024
_CHUNK = 1 << 22

LINE_SCHEMA = "file_name string, file_path string, file_modified_at timestamp, line_no int, line string"


class _FileRange(InputPartition):
    """The lines of a file whose first byte lies from `start` up to, but not at, `end`."""

    def __init__(self, name: str, path: str, modified: float | None, start: int, end: int):
        super().__init__((path, start))
        self.name, self.path, self.modified, self.start, self.end = name, path, modified, start, end


def _ranges(files: Iterable[tuple[str, str, float | None, int]], split_bytes: int) -> list[_FileRange]:
    """The byte ranges of files given by name, path, modification time and size."""
    return [
        _FileRange(name, path, modified, start, min(size, start + split_bytes))
        for name, path, modified, size in files
        for start in range(0, size, split_bytes)
    ]


def _numbered_lines(f, start: int, end: int) -> Iterator[tuple[int, list[bytes]]]:
    """The lines that begin from `start` up to `end`, in parts, each with the number of its first line.

    The line breaks before `start` are counted here, so ranges of one file don't wait for each other.
    """
    number, at, last = 1, 0, b"\n"
    while at < start:
        data = f.read(min(_CHUNK, start - at))
        number, at, last = number + data.count(b"\n"), at + len(data), data[-1:]
    begun, rest = last != b"\n", b""
    while at < end or begun:
        data = f.read(_CHUNK)
        lines = (rest + data).split(b"\n")
        rest = lines.pop() if data else b""
        if not data and not lines[-1]:
            lines.pop()
        if begun and lines:
            at += len(lines.pop(0)) + 1
            number, begun = number + 1, False
        starts = at + np.cumsum([0, *(len(x) + 1 for x in lines)])
        mine = int(np.searchsorted(starts[:-1], end))
        if mine:
            yield number, lines[:mine]
        number, at = number + len(lines), int(starts[-1])
        if not data:
            return


def _read_range(root: str, part: _FileRange) -> Iterator[pa.RecordBatch]:
    filesystem, _ = _filesystem(root)
    modified = None if part.modified is None else datetime.fromtimestamp(part.modified, timezone.utc)
    with filesystem.open_input_stream(part.path) as f:
        for number, lines in _numbered_lines(f, part.start, part.end):
            n = len(lines)
            texts = pa.array([x.rstrip(b"\r").decode("utf-8", "replace") for x in lines], pa.string())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part.name] * n),
                    pa.array([part.path] * n),
                    pa.array([modified] * n, pa.timestamp("us", "UTC")),
                    pa.array(np.arange(number, number + n, dtype=np.int32)),
                    texts,
                ],
                names=["file_name", "file_path", "file_modified_at", "line_no", "line"],
            )


def _listed(root: str) -> list[tuple[str, str, float | None, int]]:
    return [(name, path, modified and modified.timestamp(), size) for name, path, modified, size in list_landed_files(root)]


class _LandedLinesReader(DataSourceReader):
    def __init__(self, root: str, split_bytes: int):
        self.root, self.split_bytes = root, split_bytes

    def partitions(self):
        return _ranges(_listed(self.root), self.split_bytes)

    def read(self, part: _FileRange | None):
        # Without any file to read, Spark still asks once.
        return iter(()) if part is None else _read_range(self.root, part)


class _LandedLinesStream(DataSourceStreamReader):
    """Follows a folder by a log of its files.  An offset is the number of log entries read.

    Each entry names files that are in no earlier one, in order of modification time, and never changes.  So a file
    is read once, whatever its name or age, and a replayed batch reads the same files.
    """

    def __init__(self, root: str, log: str, split_bytes: int, files_per_entry: int):
        self.root, self.log, self.split_bytes, self.files_per_entry = root, log, split_bytes, files_per_entry
        self.filesystem, self.log_path = _filesystem(log)
        self.filesystem.create_dir(self.log_path, recursive=True)
        self.entries = sum(1 for info in self._infos() if info.base_name.endswith(".json"))
        self.known = {file[1] for number in range(1, self.entries + 1) for file in self._entry(number)}

    def _infos(self):
        from pyarrow import fs

        return self.filesystem.get_file_info(fs.FileSelector(self.log_path))

    def _entry(self, number: int) -> list[list]:
        with self.filesystem.open_input_stream(f"{self.log_path}/{number:08d}.json") as f:
            return json.loads(f.read())

    def initialOffset(self) -> dict:
        return {"entries": 0}

    def latestOffset(self) -> dict:
        new = [file for file in _listed(self.root) if file[1] not in self.known]
        if new:
            new = new[: self.files_per_entry or None]
            path = f"{self.log_path}/{self.entries + 1:08d}"
            with self.filesystem.open_output_stream(f"{path}.part") as f:
                f.write(json.dumps(new).encode())
            self.filesystem.move(f"{path}.part", f"{path}.json")
            self.entries += 1
            self.known |= {file[1] for file in new}
        return {"entries": self.entries}

    def partitions(self, start: dict, end: dict):
        files = (tuple(file) for number in range(start["entries"] + 1, end["entries"] + 1) for file in self._entry(number))
        return _ranges(files, self.split_bytes)

    def read(self, part: _FileRange):
        return _read_range(self.root, part)


class LandedLinesSource(DataSource):
    """Data source `landed_lines`: text lines of every file under `path`, hidden names included.

    Files are read in byte ranges of `splitBytes`, each by its own task, and handed over in Arrow batches.  As a stream, it
    keeps its log of files in the folder `log`, and takes at most `filesPerTrigger` files at a time.
    """

    @classmethod
    def name(cls) -> str:
        return "landed_lines"

    def schema(self) -> str:
        return LINE_SCHEMA

    def _split_bytes(self) -> int:
        return int(self.options.get("splitBytes", DEFAULT_SPLIT_BYTES))

    def reader(self, schema) -> DataSourceReader:
        return _LandedLinesReader(self.options["path"], self._split_bytes())

    def streamReader(self, schema) -> DataSourceStreamReader:
        files = int(self.options.get("filesPerTrigger", 0))
        return _LandedLinesStream(self.options["path"], self.options["log"], self._split_bytes(), files)


def landed_lines(spark: SparkSession, path: str, split_bytes: int = DEFAULT_SPLIT_BYTES) -> DataFrame:
    """All lines of the files landed under `path`, with file name, path, modification time and line number."""
    spark.dataSource.register(LandedLinesSource)
    return spark.read.format("landed_lines").option("path", path).option("splitBytes", str(split_bytes)).load()


def landed_stream(spark: SparkSession, path: str, log: str, files_per_trigger: int = 0) -> DataFrame:
    """The same lines as a stream of files as they land; `log` is a folder that belongs to this stream's checkpoint."""
    spark.dataSource.register(LandedLinesSource)
    reader = spark.readStream.format("landed_lines").option("path", path).option("log", log)
    return reader.option("filesPerTrigger", str(files_per_trigger)).load()


def landing_manifest(spark: SparkSession, path: str) -> DataFrame:
    """One row per landed file: file_name, feed (from the name), modified_at, landed_at, size_bytes.

    Built from the listing on the driver, which holds file names and sizes only.
    """
    rows = []
    for name, _, modified, size in list_landed_files(path):
        match = FEED_FILE_PATTERN.match(name)
        feed = match.group("feed") if match and match.group("feed") in FEEDS else None
        stamp = modified.replace(tzinfo=None) if modified else None
        rows.append((name, feed, stamp, stamp, size))
    return spark.createDataFrame(
        rows, "file_name string, feed string, modified_at timestamp, landed_at timestamp, size_bytes long"
    )


def _emitted_at(text: Column) -> Column:
    """Envelope emission time: epoch milliseconds, or an ISO-8601 text."""
    return F.when(text.rlike(r"^[0-9]+$"), F.timestamp_millis(text.try_cast("long"))).otherwise(F.try_to_timestamp(text))


def unwrap_envelopes(lines: DataFrame, id_field: str = "_airbyte_ab_id", time_field: str = "_airbyte_emitted_at", data_field: str = "_airbyte_data") -> DataFrame:
    """Envelope lines to feed lines: ab_id, emitted_at, feed_file, file_modified_at, line_no, data.

    `data` keeps the payload object's text as landed (number literals
    unchanged) when it is the envelope's last field, which is how the sync
    service writes it; otherwise Spark's rendering of the object.  A line
    that is not a JSON object keeps its whole text as `data` for the
    malformed-line checks downstream; an envelope without a payload has an empty one.
    """
    envelope = F.from_json("line", f"`{id_field}` string, `{time_field}` string, `{data_field}` string")
    raw_payload = F.regexp_extract("line", '"' + data_field + r'"\s*:\s*(\{.*\})\s*\}\s*$', 1)
    enveloped = F.coalesce(envelope[id_field], envelope[time_field]).isNotNull()
    # A truncated payload spoils the whole line for a parser, but the fields before it are still legible.
    legible = lambda pattern: F.nullif(F.regexp_extract("line", pattern, 1), F.lit(""))
    field = lambda name: F.coalesce(envelope[name], legible(rf'^\s*\{{[^{{}}]*"{name}"\s*:\s*"?([^",{{}}]*)'))
    broken = legible(rf'^\s*\{{[^{{}}]*"{data_field}"\s*:\s*(\{{.*)\}}\s*$')
    data = F.coalesce(F.nullif(raw_payload, F.lit("")), envelope[data_field], F.when(enveloped, "").otherwise(F.coalesce(broken, "line")))
    return lines.select(
        field(id_field).alias("ab_id"),
        _emitted_at(field(time_field)).alias("emitted_at"),
        F.col("file_name").alias("feed_file"),
        "file_modified_at",
        "line_no",
        data.alias("data"),
    )


def feed_files(lines: DataFrame, feed: str) -> DataFrame:
    """Lines of the files whose name marks them as part of `feed`."""
    return lines.filter(F.col("file_name").rlike(rf"^_?(airbyte_)?raw_{re.escape(feed)}([_.]|$)"))


def payload_rows(feed_lines: DataFrame, schema: str) -> DataFrame:
    """Payload keys of each feed line as columns, read with an explicit contract.

    Missing keys become null and keys outside the contract are dropped.
    """
    return feed_lines.select("feed_file", "file_modified_at", "line_no", F.from_json("data", schema).alias("_p")).select(
        "feed_file", "file_modified_at", "line_no", "_p.*"
    )
