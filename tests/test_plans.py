"""Physical-plan properties the jobs rely on at scale: pruned scans, few shuffles, partial top-k."""

from __future__ import annotations

import re

from wattlake.lake import read_table
from wattlake.operators import series, sketches
from wattlake.queries import feed, gold


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|RoundRobinPartitioning|SinglePartition)", plan))


def test_series_are_reduced_before_the_shuffle_and_the_scan_is_pruned(spark, sf_dir):
    df = series.yearly_growth(series.current_observations(read_table(spark, sf_dir, "obs_history")))
    plan = _plan(df)
    assert "partial_max" in plan[plan.rindex("Exchange hashpartitioning") :]
    read = re.findall(r"ReadSchema: struct<([^>]*)>", _formatted(spark, df))
    assert read and all("loaded_at" not in r and "obs_status" not in r for r in read)
    assert "isnotnull(value" in _formatted(spark, df).lower().replace("`", "")


def test_top_k_and_sampling_limit_rows_before_the_shuffle(spark, sf_dir):
    current = series.current_observations(read_table(spark, sf_dir, "obs_history"))
    for df in (series.top_producers(current, 5), sketches.stratified_sample(current, "commodity", 100, 1)):
        # A partial limit per task below the shuffle and a final one above it.
        assert _plan(df).count("WindowGroupLimit") == 2


def test_no_observation_data_goes_through_one_partition(spark, sf_dir):
    build = gold.gold_build(spark, sf_dir)
    for df in (build.wide_frame(), feed.latest_revision(spark, sf_dir), series.current_observations(build.observations)):
        assert "SinglePartition" not in _plan(df)


def test_feed_typing_reads_only_needed_columns(spark, sf_dir):
    df = feed.latest_revision(spark, sf_dir)
    read = re.findall(r"ReadSchema: struct<([^>]*)>", _formatted(spark, df))
    assert read and all("file_modified_at" not in r for r in read)


def test_landed_records_are_traced_without_shuffling_their_texts(spark, sf_dir):
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)", _plan(feed.trace_landed_records(spark, sf_dir)))
    assert any("line_no#" in k for k in keys)
    assert not any("data#" in k or "ab_id#" in k for k in keys)
