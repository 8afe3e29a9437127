"""Operators over landed feed lines: typing, file checks, bronze unwrapping and lineage.

A landed line carries its envelope (`ab_id`, `emitted_at`, file name and
modification time, line number) and the payload as JSON text.  A
malformed line is set aside alone; the other lines of its file stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.contracts import CODE_LIST_FEEDS, OBSERVATION_COLUMNS
from wattlake.functions.codes import utc_date, whole_number_int
from wattlake.functions.payload import (
    is_json_object,
    number_literals,
    parse_payload,
    payload_text,
    rejection_reason,
    typed_fields,
)

LATE_AFTER = "24 hours"


def payload_texts(feed: DataFrame, literal_keys: tuple[str, ...] = (), rendered: bool = False) -> DataFrame:
    """Each line with `ok` (one JSON object) and `t_<key>` text for the ten declared keys.

    Keys in `literal_keys` keep number literals exactly as written; others
    take Spark's rendering of the number, which types to the same value.
    With `rendered`, that rendering also stands in `r_<key>`.
    """
    parses = [parse_payload("data").alias("_p")]
    if literal_keys:
        parses.append(number_literals("data").alias("_numbers"))
    # Filters on parsed fields are not moved below a generator.  Below a projection, each would parse the line again.
    parsed = feed.select("*", F.inline(F.array(F.struct(*parses))))
    parsed = parsed.withColumn("ok", is_json_object("data", F.col("_p")))
    texts = []
    for key in OBSERVATION_COLUMNS:
        text = payload_text(F.col("_p"), F.col("_numbers"), key) if key in literal_keys else F.col("_p")[key]
        texts.append(F.when(F.col("ok"), text).alias(f"t_{key}"))
        if rendered:
            texts.append(F.when(F.col("ok"), F.col("_p")[key]).alias(f"r_{key}"))
    return parsed.select(*feed.columns, "ok", *texts)


def type_feed(feed: DataFrame) -> DataFrame:
    """Typed payload of every line: envelope, `accepted`, `reason` and the ten typed columns."""
    return _typed(payload_texts(feed), "t_", [*feed.columns, "ok"])


def type_feed_with_texts(feed: DataFrame) -> DataFrame:
    """The columns of `type_feed` and, from the same parse, each key's text with literals as written (`t_<key>`)."""
    texts = payload_texts(feed, literal_keys=tuple(OBSERVATION_COLUMNS), rendered=True)
    return _typed(texts, "r_", [*feed.columns, "ok", *[f"t_{k}" for k in OBSERVATION_COLUMNS]])


def _typed(texts: DataFrame, prefix: str, keep: list[str]) -> DataFrame:
    """The columns to keep, and the typed payload of the texts in `<prefix><key>`."""
    text = {k: F.col(f"{prefix}{k}") for k in OBSERVATION_COLUMNS}
    typed = typed_fields(text)
    reason = rejection_reason(F.col("ok"), text, typed)
    return texts.select(
        *keep,
        reason.alias("reason"),
        *[typed[k].alias(k) for k in OBSERVATION_COLUMNS],
    ).withColumn("accepted", F.col("reason").isNull())


def raw_text_for_rejects(typed: DataFrame, columns: tuple[str, ...] = ("data",)) -> DataFrame:
    """Keep the raw payload text, or the given columns, only on rejected lines.

    Accepted lines are fully described by their typed columns; dropping their
    raw text before a typed feed is stored avoids writing the feed twice.
    """
    return typed.withColumns({c: F.when(~F.col("accepted"), F.col(c)) for c in columns})


def file_checks(checked: DataFrame) -> DataFrame:
    """(feed_file, lines, bad_lines) from lines that carry an `ok` flag; copies counted."""
    return checked.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("ok"), 0).otherwise(1)).cast("long").alias("bad_lines"),
    )


def bad_lines_per_file(feed: DataFrame) -> DataFrame:
    """(feed_file, lines, bad_lines) for every file with lines; copies counted."""
    return file_checks(feed.select("feed_file", is_json_object("data", parse_payload("data")).alias("ok")))


def listed_lines(lines: DataFrame, manifest: DataFrame, feed_name: str = "electricity") -> DataFrame:
    """Lines of the files that the manifest lists under `feed_name` with a size above zero."""
    listed = manifest.filter((F.col("feed") == feed_name) & (F.col("size_bytes") > 0))
    return lines.join(listed.select(F.col("file_name").alias("feed_file")), "feed_file", "left_semi")


def empty_files(manifest: DataFrame, feed_name: str = "electricity") -> DataFrame:
    """Names of the empty files that the manifest lists under `feed_name`."""
    return manifest.filter((F.col("feed") == feed_name) & (F.col("size_bytes") == 0)).select("file_name").distinct()


def unwrap_bronze(feed: DataFrame) -> DataFrame:
    """Bronze text rows: the ten payload keys as text (literals as written) plus lineage."""
    return bronze_rows(payload_texts(feed, literal_keys=tuple(OBSERVATION_COLUMNS)))


def bronze_rows(texts: DataFrame) -> DataFrame:
    """Bronze columns from `payload_texts` output."""
    return texts.select(
        *[F.col(f"t_{k}").alias(k) for k in OBSERVATION_COLUMNS],
        F.col("feed_file").alias("source_file"),
        F.col("file_modified_at").alias("source_modified_at"),
        F.col("line_no").cast("int").alias("line_no"),
    )


def validate_feeds(manifest: DataFrame, feed: DataFrame, checks: DataFrame | None = None) -> DataFrame:
    """Status of every landed file, plus a 'missing' row per day a code-list feed lacks.

    A landing day is the UTC date of the file's modification time.  Days on
    which some code-list feed landed but another did not get one row per
    absent feed, with no file name.  `checks` are precomputed per-file line
    counts (`file_checks`); without them the feed is parsed here.
    """
    counts = checks if checks is not None else bad_lines_per_file(feed)
    files = manifest.select(
        utc_date("modified_at").alias("landing_day"), "feed", "file_name", "size_bytes"
    ).join(counts.withColumnRenamed("feed_file", "file_name"), "file_name", "left")
    is_elec = F.col("feed") == "electricity"
    lines = F.when(is_elec, F.coalesce(F.col("lines"), F.lit(0))).cast("long")
    bad = F.when(is_elec, F.coalesce(F.col("bad_lines"), F.lit(0))).cast("long")
    status = (
        F.when(F.col("size_bytes") == 0, "empty")
        .when(bad > 0, "malformed")
        .when(is_elec, "ok")
        .otherwise("unchecked")
    )
    per_file = files.select("landing_day", "feed", "file_name", lines.alias("lines"), bad.alias("bad_lines"), status.alias("status"))

    code_lists = manifest.filter(F.col("feed").isin(*CODE_LIST_FEEDS)).select(
        utc_date("modified_at").alias("landing_day"), "feed"
    )
    days = code_lists.select("landing_day").distinct()
    expected = days.withColumn("feed", F.explode(F.array(*[F.lit(f) for f in CODE_LIST_FEEDS])))
    missing = expected.join(code_lists.distinct(), ["landing_day", "feed"], "left_anti").select(
        "landing_day",
        "feed",
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("long").alias("lines"),
        F.lit(None).cast("long").alias("bad_lines"),
        F.lit("missing").alias("status"),
    )
    return per_file.unionByName(missing)


def quarantine_lines(feed: DataFrame) -> DataFrame:
    """One row per record (distinct ab_id) whose data is not exactly one JSON object."""
    ok = is_json_object("data", parse_payload("data"))
    return one_per_record(feed.filter(~ok).select("ab_id", "feed_file", "line_no", "data"))


def file_lineage(feed: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct records, copies, late records and emission range.

    Two plain aggregations (per record, then per file) instead of two
    distinct counts, which would duplicate every row before the shuffle.
    """
    late = F.col("emitted_at") < F.col("file_modified_at") - F.expr(f"INTERVAL {LATE_AFTER}")
    per_record = feed.groupBy("feed_file", "ab_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(late.cast("int")).alias("_late"),
        F.min("emitted_at").alias("_first"),
        F.max("emitted_at").alias("_last"),
        F.max("file_modified_at").alias("_modified"),
    )
    return per_record.groupBy("feed_file").agg(
        F.max("_modified").alias("file_modified_at"),
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("records"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("long").alias("copies"),
        F.sum("_late").cast("long").alias("late_records"),
        F.min("_first").alias("first_emitted"),
        F.max("_last").alias("last_emitted"),
    )


def one_per_record(feed: DataFrame) -> DataFrame:
    """One line per distinct ab_id.

    Copies of a record are whole-row copies, so `distinct` on the given
    columns keeps one of each; it aggregates by hashing, with no buffers.
    """
    return feed.distinct()


def feed_lag(feed: DataFrame) -> DataFrame:
    """Per landing day: records, mean and max lag from emission to landing, late records."""
    records = one_per_record(feed.select("ab_id", "emitted_at", "file_modified_at"))
    lag = (F.unix_micros("file_modified_at") - F.unix_micros("emitted_at")) / F.lit(1_000_000.0)
    return (
        records.withColumn("lag", lag)
        .groupBy(utc_date("file_modified_at").alias("landing_day"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.avg("lag").alias("mean_lag_seconds"),
            F.max("lag").cast("long").alias("max_lag_seconds"),
            F.sum(F.when(F.col("lag") > 86_400, 1).otherwise(0)).cast("long").alias("late_records"),
        )
    )


def area_texts(feed: DataFrame) -> DataFrame:
    """Area code as written (`raw_text`) of every parsable record that has one.

    Lines are parsed where they are read, so that only record ids and short texts are shuffled to drop copies.
    """
    texts = payload_texts(feed.select("ab_id", "data"), literal_keys=("ref_area",))
    areas = texts.select("ab_id", F.col("t_ref_area").alias("raw_text")).filter(F.col("raw_text").isNotNull())
    return one_per_record(areas)


def area_spellings(feed: DataFrame, countries: DataFrame) -> DataFrame:
    """Every raw spelling of the area code among parsable records, typed and checked."""
    spellings = area_texts(feed).groupBy("raw_text").agg(F.count(F.lit(1)).alias("record_count"))
    known = countries.select(F.col("m49code").alias("_known")).distinct()
    typed = spellings.withColumn("m49code", whole_number_int("raw_text"))
    return typed.join(known, F.col("m49code") == F.col("_known"), "left").select(
        "raw_text",
        "m49code",
        F.col("_known").isNotNull().alias("listed"),
        F.col("record_count").cast("long").alias("record_count"),
    )
