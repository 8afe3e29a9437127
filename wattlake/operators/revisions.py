"""Revisions of observations: the latest landed version of each key, diffs and merges.

The latest version per key is a plain aggregation: the maximum of a struct
ordered by (emitted_at, feed_file, line_no, ab_id) picks the winning record
with partial aggregation before the shuffle, so a key with many versions
never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.contracts import OBSERVATION_COLUMNS, OBSERVATION_KEY
from wattlake.operators.ids import with_dense_index
from wattlake.operators.quality import null_safe_anti_join

_CARRIED = ["unit_measure", "value", "obs_status", "unit_mult", "conversion_factor", "emitted_at", "ab_id"]


def accepted_records(typed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Accepted typed payloads, one per distinct ab_id, with `columns` (ab_id added).

    Copies of a record are whole-row copies, so a plain `distinct` on the
    record's columns (a hash aggregation without buffers) keeps one of each.
    """
    cols = ["ab_id", *[c for c in (columns or OBSERVATION_COLUMNS) if c != "ab_id"]]
    return typed.filter(F.col("accepted")).select(*cols).distinct()


def latest_revision(typed: DataFrame, carry_all: bool = False) -> DataFrame:
    """One row per observation key (nulls equal): the most recently emitted accepted record.

    Ties on emitted_at go to the larger feed_file, then line_no, then ab_id.
    `versions` counts distinct records with the key.  With `carry_all`, the
    winner's unit_mult and conversion_factor are kept too.
    """
    # Copies of a record are whole-row copies: a hash `distinct` leaves one row
    # per record, so versions is a plain count and no distinct count is needed.
    records = (
        typed.filter(F.col("accepted"))
        .select(*OBSERVATION_KEY, "feed_file", "line_no", *_CARRIED)
        .distinct()
    )
    winner = F.max(
        F.struct(
            F.col("emitted_at").alias("o_emitted_at"),
            F.col("feed_file").alias("o_feed_file"),
            F.col("line_no").alias("o_line_no"),
            F.col("ab_id").alias("o_ab_id"),
            *[F.col(c).alias(c) for c in _CARRIED],
        )
    )
    latest = records.groupBy(*OBSERVATION_KEY).agg(
        winner.alias("_w"), F.count(F.lit(1)).cast("long").alias("versions")
    )
    extra = ["unit_mult", "conversion_factor"] if carry_all else []
    return latest.select(
        *OBSERVATION_KEY,
        *[F.col(f"_w.{c}").alias(c) for c in ["unit_measure", "value", "obs_status", *extra, "emitted_at", "ab_id"]],
        "versions",
    )


def latest_stored(history: DataFrame) -> DataFrame:
    """Per fully non-null key, the stored row with the largest id: (key, old_id, old_value)."""
    keyed = history
    for k in OBSERVATION_KEY:
        keyed = keyed.filter(F.col(k).isNotNull())
    return keyed.groupBy(*OBSERVATION_KEY).agg(
        F.max("id").alias("old_id"), F.max_by("value", "id").alias("old_value")
    )


def revision_diff(latest: DataFrame, history: DataFrame) -> DataFrame:
    """Keys whose latest landed value differs from the latest stored value (null-aware)."""
    new = latest.select(*OBSERVATION_KEY, F.col("ab_id").alias("new_ab_id"), F.col("value").alias("new_value"))
    joined = latest_stored(history).join(new, OBSERVATION_KEY)
    return joined.filter(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        *OBSERVATION_KEY, "old_id", "old_value", "new_ab_id", "new_value"
    )


def upsert(latest: DataFrame, history: DataFrame) -> DataFrame:
    """Merge the latest landed revision of each fully keyed observation into the history.

    History rows whose key no source row matches stay unchanged ('history');
    each source key gives one row ('feed') that takes the smallest stored id of
    its key, or a new id above every stored id.
    """
    source = latest
    for k in OBSERVATION_KEY:
        source = source.filter(F.col(k).isNotNull())
    source = source.select(*OBSERVATION_KEY, "unit_measure", "value", "unit_mult", "obs_status", "conversion_factor")
    stored_ids = history.groupBy(*OBSERVATION_KEY).agg(F.min("id").alias("id"))
    matched = source.join(stored_ids, OBSERVATION_KEY, "left")
    max_id = history.agg(F.max("id")).first()[0] or 0
    known = matched.filter(F.col("id").isNotNull())
    fresh = with_dense_index(
        matched.filter(F.col("id").isNull()).drop("id"), OBSERVATION_KEY, name="id", start=max_id + 1
    )
    feed_rows = known.unionByName(fresh).withColumn("source", F.lit("feed"))
    kept = history.join(source.select(*OBSERVATION_KEY), OBSERVATION_KEY, "left_anti").withColumn(
        "source", F.lit("history")
    )
    columns = ["id", "source", *OBSERVATION_COLUMNS]
    return kept.select(*columns).unionByName(feed_rows.select(*columns))


def new_observations(typed_accepted: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct typed observations (ten columns, nulls equal) that no stored row equals."""
    distinct = typed_accepted.select(*OBSERVATION_COLUMNS).dropDuplicates()
    return null_safe_anti_join(distinct, history.select(*OBSERVATION_COLUMNS), OBSERVATION_COLUMNS)


def number_after(
    df: DataFrame,
    history: DataFrame,
    order: list[str] | None = None,
    tie_breakers: list[str] | None = None,
) -> DataFrame:
    """Dense ids continuing after the largest stored id, following `order` (nulls first).

    `tie_breakers` only spread rows that tie on `order` over several tasks;
    they stay in the output for the caller to drop.
    """
    max_id = history.agg(F.max("id")).first()[0] or 0
    numbered = with_dense_index(
        df, order or OBSERVATION_COLUMNS, name="id", start=max_id + 1, tie_breakers=tie_breakers
    )
    return numbered.select("id", *[c for c in df.columns if c != "id"])


def newest_extracted(typed: DataFrame) -> DataFrame:
    """One row per observation key: that of the newest extract file, by the date in its name, then by name and position."""
    date = F.regexp_extract("source_file", "[0-9]{8}", 0)
    carried = [c for c in OBSERVATION_COLUMNS if c not in OBSERVATION_KEY]
    newest = F.max_by(F.struct(*carried), F.struct(date, "source_file", "series_pos", "obs_pos"))
    return typed.groupBy(*OBSERVATION_KEY).agg(newest.alias("_newest")).select(*OBSERVATION_KEY, "_newest.*")


def compare_with_stored(newest: DataFrame, history: DataFrame) -> DataFrame:
    """`newest` with `stored_value` and `status`: 'new' (key not stored), 'same' or 'revised'."""
    joined = newest.join(latest_stored(history), OBSERVATION_KEY, "left")
    status = F.when(F.col("old_id").isNull(), "new").when(F.col("value") == F.col("old_value"), "same").otherwise("revised")
    return joined.select(*OBSERVATION_COLUMNS, F.col("old_value").alias("stored_value"), status.alias("status"))


def validity_history(typed: DataFrame, history: DataFrame) -> DataFrame:
    """Every value an observation has had, with the time from which and until which it was valid.

    Stored rows count from `loaded_at`, accepted payloads from `emitted_at`.  At the same instant payloads
    win over stored rows, then the later line or larger id wins.  A repeated value opens no new period, and
    the last period has no end.  Records without a full key or a time are left out.
    """
    stored = history.select(
        *OBSERVATION_KEY,
        F.col("loaded_at").alias("valid_from"),
        "value",
        F.expr("struct(0 AS landed, '' AS feed_file, 0 AS line_no, '' AS ab_id, id)").alias("_order"),
    )
    landed = typed.filter("accepted").select(
        *OBSERVATION_KEY,
        F.col("emitted_at").alias("valid_from"),
        "value",
        F.expr("struct(1 AS landed, feed_file, line_no, ab_id, 0L AS id)").alias("_order"),
    )
    records = stored.unionByName(landed).dropna(subset=[*OBSERVATION_KEY, "valid_from"])
    instants = records.groupBy(*OBSERVATION_KEY, "valid_from").agg(F.max_by("value", "_order").alias("value"))
    in_time = Window.partitionBy(*OBSERVATION_KEY).orderBy("valid_from")
    repeated = F.lag("valid_from").over(in_time).isNotNull() & F.col("value").eqNullSafe(F.lag("value").over(in_time))
    changes = instants.withColumn("_repeated", repeated).filter(~F.col("_repeated"))
    return changes.select(*OBSERVATION_KEY, "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "value")
