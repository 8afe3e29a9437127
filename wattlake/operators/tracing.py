"""What happened to landed lines: columns that files gained or lost, and where each line ended up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.contracts import OBSERVATION_COLUMNS
from wattlake.functions.payload import is_json_object, parse_payload
from wattlake.operators.feed import listed_lines, type_feed
from wattlake.operators.quality import null_safe_anti_join


def column_changes(feed: DataFrame) -> DataFrame:
    """Columns of each landed file, the top-level keys of its well-formed lines, compared with the file before it.

    Files follow each other by modification time, then name.  Returns `feed_file`, `column_name`, `lines` with
    that key, and `change`: 'added', 'lost' (then 0 lines) or null.  Only one row per file is ordered as a whole.
    """
    well_formed = is_json_object("data", parse_payload("data"))
    keys = F.explode(F.array_distinct(F.json_object_keys(F.when(well_formed, F.col("data")))))
    found = feed.select("feed_file", keys.alias("column_name")).groupBy("feed_file", "column_name").agg(F.count("*").alias("lines"))
    files = feed.groupBy("feed_file").agg(F.min("file_modified_at").alias("modified"))
    after = F.lead("feed_file").over(Window.orderBy("modified", "feed_file"))
    had = found.join(files.select("feed_file", after.alias("next")), "feed_file").where("next is not null")
    had = had.select(F.col("next").alias("feed_file"), "column_name", F.lit(True).alias("had"))
    change = F.when(F.col("had").isNull(), "added").when(F.col("lines").isNull(), "lost")
    both = found.join(had, ["feed_file", "column_name"], "full")
    return both.select("feed_file", "column_name", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), change.alias("change"))


def merged_lines(feed: DataFrame, keys: list[str]) -> DataFrame:
    """Every well-formed line with a text column for each of `keys`, null where the line lacks it.

    Keys that differ only in case get a number after them, since most tables can't tell such columns apart.
    """
    members = F.from_json("data", "map<string, string>")
    names, used = [], set()
    for key in keys:
        name, again = key, 2
        while name.lower() in used:
            name, again = f"{key}_{again}", again + 1
        used.add(name.lower())
        names.append(name)
    lines = feed.where(is_json_object("data", parse_payload("data"))).select("feed_file", "line_no", members.alias("_members"))
    # The first of repeated keys counts; a map lookup needs none of the map's own rules for them.
    value = lambda key: F.get(F.map_values("_members"), F.array_position(F.map_keys("_members"), key).cast("int") - 1)
    return lines.select(F.col("feed_file").alias("_feed_file"), F.col("line_no").alias("_line_no"), *[value(k).alias(n) for k, n in zip(keys, names, strict=True)])


def line_outcomes(feed: DataFrame, manifest: DataFrame, history: DataFrame) -> DataFrame:
    """How many lines of each landed file were dropped at which step, and how many reached silver and gold.

    A line counts under the first that applies: `skipped` (its file is not listed, or as empty), `copies` of a record,
    `malformed`, `rejected`, `stored` already, `repeated` from an earlier record, else `added`.  `to_gold` counts
    the added ones that lack at most one value.
    """
    lines = feed.groupBy("feed_file").agg(F.count("*").alias("lines"))
    listed = listed_lines(lines, manifest).withColumnRenamed("lines", "listed")
    typed = type_feed(listed_lines(feed, manifest).select("feed_file", "file_modified_at", "line_no", "ab_id", "data"))
    # Lines are parsed where they are read.  Only a hash of their long texts is shuffled: it tells copies from other
    # records with the same place.
    texts = F.xxhash64("ab_id", "data").alias("texts")
    records = typed.select("feed_file", "file_modified_at", "line_no", texts, "reason", *OBSERVATION_COLUMNS).distinct()
    count = lambda condition: F.count_if(condition).alias
    by_reason = records.groupBy("feed_file").agg(
        F.count("*").alias("records"),
        count(F.col("reason") == "malformed")("malformed"),
        count(F.col("reason") != "malformed")("rejected"),
        count(F.col("reason").isNull())("accepted"),
    )
    # One row for each observation and file, so that an observation sent again and again stays small.  Rejected records
    # are left out afterwards, or the lines would be parsed and shuffled once more.
    accepted = records.groupBy(*OBSERVATION_COLUMNS, "file_modified_at", "feed_file").agg(count(F.col("reason").isNull())("n"))
    new = null_safe_anti_join(accepted.where("n > 0"), history, OBSERVATION_COLUMNS)
    added = F.row_number().over(Window.partitionBy(*OBSERVATION_COLUMNS).orderBy("file_modified_at", "feed_file")) == 1
    nulls = sum((F.col(c).isNull().cast("int") for c in OBSERVATION_COLUMNS), F.lit(0))
    by_file = new.select("feed_file", "n", added.alias("added"), (nulls <= 1).alias("full")).groupBy("feed_file")
    new_records = by_file.agg(F.sum("n").alias("new"), count(F.col("added"))("added"), count(F.col("added") & F.col("full"))("to_gold"))
    joined = lines.join(listed, "feed_file", "left").join(by_reason, "feed_file", "left").join(new_records, "feed_file", "left").na.fill(0)
    return joined.select(
        "feed_file",
        "lines",
        (F.col("lines") - F.col("listed")).alias("skipped"),
        (F.col("listed") - F.col("records")).alias("copies"),
        "malformed",
        "rejected",
        (F.col("accepted") - F.col("new")).alias("stored"),
        (F.col("new") - F.col("added")).alias("repeated"),
        "added",
        "to_gold",
    )
