"""Landing to bronze: unwrap electricity feed lines into text rows with file lineage.

Empty files are skipped; each skip is logged and kept in a skip table.
Malformed lines go to quarantine one by one, and the rest of their file lands.
The bronze table is replaced as a snapshot, or, in land-if-absent mode,
written only when it does not exist.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.contracts import OBSERVATION_COLUMNS
from wattlake.lake import Lake, materialize
from wattlake.operators import feed as feed_ops

log = logging.getLogger(__name__)

BRONZE = "bronze"
QUARANTINE = "quarantine"


def land_electricity(
    feed: DataFrame,
    manifest: DataFrame,
    lake: Lake,
    if_absent: bool = False,
    table: str = "electricity",
) -> DataFrame:
    """Write the bronze electricity table from the well-formed lines; returns the bronze rows.

    The payloads are parsed once: the parsed text is stored in the shared
    checkpoint folder, and both the quarantined lines and the bronze rows are
    read from there.
    """
    parsed = feed_ops.payload_texts(feed_ops.listed_lines(feed, manifest), literal_keys=tuple(OBSERVATION_COLUMNS))
    raw = {c: F.when(~F.col("ok"), F.col(c)) for c in ("data", "ab_id")}
    return land_texts(materialize(parsed.withColumns(raw).drop("emitted_at"), "bronze-texts"), manifest, lake, if_absent, table)


def land_texts(texts: DataFrame, manifest: DataFrame, lake: Lake, if_absent: bool = False, table: str = "electricity") -> DataFrame:
    """`land_electricity` for stored lines whose payloads are parsed already."""
    skipped = lake.replace(feed_ops.empty_files(manifest), BRONZE, f"{table}_skipped_files")
    for row in skipped.toLocalIterator():
        log.warning("skipped empty landed file %s", row.file_name)
    malformed = texts.filter(~F.col("ok")).select("ab_id", "feed_file", "line_no", "data")
    lake.replace(malformed, QUARANTINE, f"{table}_malformed_lines")
    bronze = feed_ops.bronze_rows(texts.filter("ok"))
    if if_absent:
        if lake.publish_if_absent(bronze, BRONZE, table):
            return lake.read(BRONZE, table)
        log.warning("bronze table %s exists; left unchanged", table)
        return bronze
    return lake.replace(bronze, BRONZE, table)
