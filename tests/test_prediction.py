"""Production prediction: its error against the plain rule, and that later years inform nothing."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel

from wattlake.lake import Lake
from wattlake.operators import prediction
from wattlake.queries import series

SCHEMA = "id long, ref_area int, commodity string, time_period int, value double"


def test_error_is_near_or_below_the_plain_rule(spark, sf_dir):
    rows = series.predict_production(spark, sf_dir).collect()
    assert rows and all(r.predicted >= 0 and r.time_period >= 2018 for r in rows)
    report = Lake(spark).read("reports", "production_error").first()
    assert report.observations == len(rows)
    assert report.model_error <= 1.1 * report.plain_error
    assert PipelineModel.load(report.model_path).stages


def test_later_values_do_not_change_predictions(spark):
    # Made-up production of two countries; the second has no year before 2018.
    past = [(i, 4, "7000", 2008 + i, 100.0 + i) for i in range(10)]

    def predictions(later_value):
        later = [(20, 4, "7000", 2018, later_value), (21, 4, "7000", 2019, later_value), (22, 8, "7000", 2018, later_value)]
        rows = spark.createDataFrame(past + later, SCHEMA)
        return {r.id: r.predicted for r in prediction.predict(rows, 2018, prediction.fit(rows, 2018)).collect()}

    low, high = predictions(1.0), predictions(1e9)
    assert set(low) == {20, 21, 22} and low == pytest.approx(high)
    assert low[20] == pytest.approx(109, rel=0.1)


def test_without_earlier_years(spark):
    # One earlier year leaves nothing to learn a model from; no earlier year leaves nothing at all.
    later = (2, 4, "7000", 2018, 7.0)
    one = spark.createDataFrame([(1, 8, "7000", 2017, 5.0), later], SCHEMA)
    assert prediction.fit(one, 2018) is None
    assert [r.predicted for r in prediction.predict(one, 2018, None).collect()] == [5.0]
    assert [r.predicted for r in prediction.predict(spark.createDataFrame([later], SCHEMA), 2018, None).collect()] == [None]
