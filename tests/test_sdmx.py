"""Extract jobs against the same results stated in SQL; the XML reader on generated messages."""

from __future__ import annotations

import pytest

from wattlake.operators import sdmx as sdmx_ops


def _message(prefix: str, series_xml: str) -> str:
    return (
        '<?xml version="1.0" encoding="UTF-8"?>\n'
        '<message:GenericData xmlns:message="urn:msg" xmlns:' + prefix + '="urn:generic">\n'
        "<message:Header><message:ID>x</message:ID></message:Header>\n"
        "<message:DataSet>\n" + series_xml + "</message:DataSet>\n</message:GenericData>\n"
    )


def _series(prefix: str, key: list[tuple[str, str]], unit: str | None, obs: list[tuple[str, str, list]]) -> str:
    p = prefix
    key_xml = "".join(f'<{p}:Value id="{i}" value="{v}"/>' for i, v in key)
    attr_xml = f'<{p}:Attributes><{p}:Value id="UNIT_MEASURE" value="{unit}"/></{p}:Attributes>' if unit else ""
    obs_xml = ""
    for period, value, attrs in obs:
        a = "".join(f'<{p}:Value id="{i}" value="{v}"/>' for i, v in attrs)
        obs_xml += (
            f'<{p}:Obs><{p}:ObsDimension value="{period}"/><{p}:ObsValue value="{value}"/>'
            f"<{p}:Attributes>{a}</{p}:Attributes></{p}:Obs>"
        )
    return f"<{p}:Series><{p}:SeriesKey>{key_xml}</{p}:SeriesKey>{attr_xml}{obs_xml}</{p}:Series>\n"


ATTRS = [("UNIT_MULT", "0"), ("OBS_STATUS", "A"), ("CONVERSION_FACTOR", "3.6")]


def test_series_key_and_period_filters(spark, sf_dir):
    from pyspark.sql import functions as F

    from wattlake.lake import read_table

    history = read_table(spark, sf_dir, "obs_history").withColumn(
        "ref_area", F.format_string("%03d", F.col("ref_area"))
    )
    pick = history.filter("commodity IS NOT NULL AND transaction IS NOT NULL AND time_period = 2000").first()
    sliced = sdmx_ops.filter_period(
        sdmx_ops.filter_series_key(history, "A", [], [pick.commodity], [pick.transaction]), 1990, 2022
    )
    rows = sliced.collect()
    assert rows
    assert all(r.commodity == pick.commodity and r.transaction == pick.transaction for r in rows)
    assert all(1990 <= r.time_period <= 2022 and r.freq == "A" for r in rows)
    expected = history.filter(
        (F.col("freq") == "A") & (F.col("commodity") == pick.commodity) & (F.col("transaction") == pick.transaction)
        & F.col("time_period").between(1990, 2022)
    ).count()
    assert len(rows) == expected
    plan = sdmx_ops.filter_period(read_table(spark, sf_dir, "obs_history"), 1990, 2022)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(time_period,1990)" in plan


def test_split_requests_hold_each_area_once(spark):
    base = "https://stats.example.org/data/DF_ENERGY/"
    requests = spark.createDataFrame(
        [
            ("many", "A", [*[f"{i:03d}" for i in range(30)], None, "003"], ["7000"], ["01", "02"], 1990, 2022, base + "old"),
            ("all", "A", [], ["7000", "7000"], None, 2000, 2001, base + "old"),
        ],
        "request_name string, freq string, areas array<string>, commodities array<string>, transactions array<string>, "
        "start_period int, end_period int, url string",
    )
    rows = {(r.request_name, r.group_no): r for r in sdmx_ops.split_requests(requests).collect()}
    assert set(rows) == {("many", 1), ("many", 2), ("all", 1)}
    assert rows["many", 1].areas + rows["many", 2].areas == [f"{i:03d}" for i in range(30)]
    end = "&dimensionAtObservation=TIME_PERIOD"
    assert rows["many", 2].url == (
        base + "A.025+026+027+028+029.7000.01+02/ALL/?detail=full&startPeriod=1990-01-01&endPeriod=2022-12-31" + end
    )
    assert rows["all", 1].url == base + "A..7000./ALL/?detail=full&startPeriod=2000-01-01&endPeriod=2001-12-31" + end
