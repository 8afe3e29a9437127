"""Production prediction: one linear model for all countries and commodities, learned from earlier years.

The model predicts how far production moves from the plain rule, which repeats the latest known value
of the country and commodity.  It learns from several past years as if each were the present: what was
known before that year against what followed.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.operators.series import PRODUCTION

FEATURES = ["plain", "usual", "commodity_usual", "years_ahead", "unknown"]
# Past years that each serve once as the present while learning.
PAST_STARTS = 8


def production(current: DataFrame) -> DataFrame:
    """Current production observations of at least zero."""
    used = current.filter((F.col("transaction") == PRODUCTION) & (F.col("value") >= 0))
    return used.select("id", "ref_area", "commodity", "time_period", "value")


def with_past(rows: DataFrame, known: DataFrame, starts: list[int]) -> DataFrame:
    """`rows` from each start year on, with what `known` says of their country and commodity before that year.

    Adds `start`, `plain_value` (the latest earlier value, or the median of all earlier values if there is
    none) and the features of the model.  Values are compared by their logarithms.
    """
    begin = F.explode(F.array(*[F.lit(s) for s in starts])).alias("start")
    past = known.select("*", begin).filter(F.col("time_period") < F.col("start")).withColumn("log", F.log1p("value"))
    own = past.groupBy("start", "ref_area", "commodity").agg(
        F.max_by("value", "time_period").alias("latest"), F.avg("log").alias("own_usual")
    )
    per_commodity = past.groupBy("start", "commodity").agg(F.avg("log").alias("of_commodity"))
    overall = past.groupBy("start").agg(F.percentile("value", 0.5).alias("median"))
    joined = (
        rows.select("*", begin)
        .filter(F.col("time_period") >= F.col("start"))
        .join(overall, "start")
        .join(per_commodity, ["start", "commodity"], "left")
        .join(own, ["start", "ref_area", "commodity"], "left")
    )
    plain = F.log1p("plain_value")
    usual = F.coalesce("own_usual", "of_commodity", plain)
    return joined.withColumn("plain_value", F.coalesce("latest", "median")).select(
        *rows.columns,
        "start",
        "plain_value",
        plain.alias("plain"),
        usual.alias("usual"),
        F.coalesce("of_commodity", plain).alias("commodity_usual"),
        (F.col("time_period") - F.col("start")).cast("double").alias("years_ahead"),
        F.col("latest").isNull().cast("double").alias("unknown"),
    )


def fit(observations: DataFrame, first_year: int) -> PipelineModel | None:
    """The model learned from the years before `first_year`; None when no year has an earlier one to learn from."""
    known = observations.filter((F.col("time_period") < first_year) & (F.col("value") < float("inf")))
    examples = with_past(known, known, [first_year - back for back in range(1, PAST_STARTS + 1)])
    examples = examples.withColumn("move", F.log1p("value") - F.col("plain"))
    if examples.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    # The Huber loss keeps single wild values from bending the model.
    regression = LinearRegression(labelCol="move", predictionCol="predicted_move", loss="huber", regParam=0.001)
    prepared = assembler.transform(examples).select("features", "move").persist()
    model = PipelineModel([assembler, regression.fit(prepared)])
    prepared.unpersist()
    return model


def predict(observations: DataFrame, first_year: int, model: PipelineModel | None) -> DataFrame:
    """Observations from `first_year` on with `predicted` and `plain_value`, both from earlier years only.

    Without a model the plain rule predicts; without any earlier value both are null.
    """
    known = observations.filter((F.col("time_period") < first_year) & (F.col("value") < float("inf")))
    later = observations.filter(F.col("time_period") >= first_year)
    rows = with_past(later, known, [first_year])
    if model is None:
        rows = rows.withColumn("predicted", F.col("plain_value"))
    else:
        moved = F.expm1(F.col("plain") + F.col("predicted_move"))
        rows = model.transform(rows).withColumn("predicted", F.greatest(moved, F.lit(0.0)))
    found = rows.select("id", "predicted", "plain_value")
    return later.join(found, "id", "left")


def log_error(predicted: Column) -> Column:
    """Mean distance between the logarithms of predicted and observed values."""
    return F.avg(F.abs(F.log1p(predicted) - F.log1p("value")))
