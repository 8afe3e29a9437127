"""The transaction (energy flow) code hierarchy, defined by code prefixes.

A code's parent is the longest other code of the set that is a proper prefix
of it ('013' has parent '01', never '13').  Because every shorter prefix in
the set is then an ancestor, the full ancestor closure is one equi-join of
each code's proper prefixes against the code set: no recursion, and the
result has at most (code length - 1) rows per code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.operators.star import bounded_broadcast


def ancestor_closure(codes: DataFrame) -> DataFrame:
    """(code, ancestor, depth) for every ancestor reachable by parent links; depth 1 is the parent.

    `codes` has one column `code`; nulls and repeats are ignored.
    """
    distinct = codes.filter(F.col("code").isNotNull()).select("code").distinct()
    prefixes = distinct.filter(F.char_length("code") > 1).select(
        "code", F.explode(F.sequence(F.lit(1), F.char_length("code") - 1)).alias("_len")
    ).withColumn("_prefix", F.substring(F.col("code"), F.lit(1), F.col("_len")))
    known = bounded_broadcast(distinct.select(F.col("code").alias("ancestor")))
    links = prefixes.join(known, F.col("_prefix") == F.col("ancestor"))
    depth = F.row_number().over(Window.partitionBy("code").orderBy(F.col("_len").desc()))
    return links.select("code", "ancestor", depth.cast("int").alias("depth"))


def rollup_values(current: DataFrame, flow_codes: DataFrame, codes_in_use: DataFrame | None = None) -> DataFrame:
    """Values rolled up the hierarchy: each flow includes all its sub-flows, to any depth.

    The code set is the listed codes plus the transaction codes in use
    (`codes_in_use`, one column `code`; taken from `current` when not given).
    Each observation meets its code's ancestor list (one small row per code)
    and is exploded into its own code and every ancestor, so the
    observations are read once.  One row per (ref_area, commodity,
    time_period, code) with `own` (the value at the code itself) and
    `rolled` (own plus all descendants).
    """
    in_use = codes_in_use if codes_in_use is not None else current.select(F.col("transaction").alias("code"))
    codes = flow_codes.select("code").unionByName(in_use.select("code"))
    ancestors = (
        ancestor_closure(codes)
        .groupBy(F.col("code").alias("transaction"))
        .agg(F.collect_list("ancestor").alias("_ancestors"))
    )
    joined = current.join(bounded_broadcast(ancestors), "transaction", "left")
    targets = F.concat(F.array(F.col("transaction")), F.coalesce(F.col("_ancestors"), F.array().cast("array<string>")))
    spread = joined.select("ref_area", "commodity", "time_period", "transaction", "value", F.explode(targets).alias("code"))
    return spread.groupBy("ref_area", "commodity", "time_period", "code").agg(
        F.sum(F.when(F.col("code") == F.col("transaction"), F.col("value"))).alias("own"),
        F.sum("value").alias("rolled"),
    )


def world_totals(current: DataFrame, flow_codes: DataFrame, codes_in_use: DataFrame) -> DataFrame:
    """World energy per commodity, main flow and year in terajoules, without counting a flow beside its parts.

    `current` carries `unit_measure` and `unit_mult`; only GWHR and TJ are energy.  An observation is left out
    if its area, commodity and year also have one of a flow above its own, which contains it.  The main flow is
    the topmost flow above an observation's own.
    """
    links = ancestor_closure(flow_codes.select("code").unionByName(codes_in_use.select("code")))
    above = links.groupBy(F.col("code").alias("transaction")).agg(
        F.collect_list("ancestor").alias("_above"), F.max_by("ancestor", "depth").alias("_top")
    )
    unit = F.when(F.col("unit_measure") == "GWHR", 3.6).when(F.col("unit_measure") == "TJ", 1.0)
    tj = F.col("value") * F.pow(F.lit(10.0), F.coalesce("unit_mult", F.lit(0))) * unit
    energy = current.withColumn("_tj", tj).filter(unit.isNotNull()).join(above, "transaction", "left")
    present = F.collect_set("transaction").over(Window.partitionBy("ref_area", "commodity", "time_period"))
    contained = F.coalesce(F.arrays_overlap("_above", "_present"), F.lit(False))
    counted = energy.withColumn("_present", present).filter(~contained)
    main_flow = F.coalesce("_top", "transaction").alias("main_flow")
    per_area = counted.groupBy("commodity", main_flow, "time_period", "ref_area").agg(F.sum("_tj").alias("_tj"))
    return per_area.groupBy("commodity", "main_flow", "time_period").agg(
        F.sum("_tj").alias("total_tj"), F.count(F.lit(1)).alias("countries")
    )
