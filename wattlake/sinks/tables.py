"""Catalog tables of the lake's layers, generated from the contracts.

The DDL is derived from the table contracts rather than written by hand, so
the silver and gold tables always match what the jobs write.  Tables are
Parquet tables at the lake's paths; reloads replace a table's contents and
keep its definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlake.contracts import COUNTRY_SCHEMA, SILVER_OBSERVATION_SCHEMA
from wattlake.lake import Lake

_TEXT = T.StringType()


def _mart(key: str, key_type: T.DataType, names: list[str]) -> T.StructType:
    return T.StructType(
        [T.StructField("id", T.LongType()), T.StructField(key, key_type)]
        + [T.StructField(n, T.DoubleType()) for n in names]
    )


LAYER_TABLES: dict[str, dict[str, T.StructType]] = {
    "silver": {
        "countrycodes": COUNTRY_SCHEMA,
        "commodity": T.StructType([T.StructField("code", _TEXT), T.StructField("commodity", _TEXT)]),
        "transaction": T.StructType([T.StructField("code", _TEXT), T.StructField("transaction", _TEXT)]),
        "electricity": SILVER_OBSERVATION_SCHEMA,
    },
    "gold": {
        "countrycodes": COUNTRY_SCHEMA,
        "commodity": T.StructType([T.StructField("code", _TEXT), T.StructField("commodity", _TEXT)]),
        "transaction": T.StructType([T.StructField("code", _TEXT), T.StructField("transaction", _TEXT)]),
        "electricity_complete": T.StructType(
            [
                T.StructField("id", T.LongType()),
                *[T.StructField(c, _TEXT) for c in ["freq", "country_name", "country_codes", "commodity_code"]],
                *[T.StructField(c, _TEXT) for c in ["commodity_name", "transaction_code", "transaction_name", "unit_measure"]],
                T.StructField("time_period", T.IntegerType()),
                T.StructField("value", T.DoubleType()),
                T.StructField("obs_status", _TEXT),
            ]
        ),
        "electricity_per_year": _mart(
            "time_period",
            T.IntegerType(),
            ["total_energy_per_year", "max_energy_per_year", "min_energy_per_year", "avg_energy_per_year"],
        ),
        "electricity_per_country": _mart(
            "country_codes",
            _TEXT,
            ["total_energy_per_country", "max_energy_per_country", "min_energy_per_country", "avg_energy_per_country"],
        ),
        "electricity_per_commodity": _mart(
            "commodity_name",
            _TEXT,
            ["energy_per_commodity", "max_energy_per_commodity", "min_energy_per_commodity", "avg_energy_per_commodity"],
        ),
    },
}


def create_table_ddl(layer: str, table: str, schema: T.StructType, location: str) -> str:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return f"CREATE TABLE IF NOT EXISTS `{layer}`.`{table}` ({columns}) USING parquet LOCATION '{location}'"


def create_layer_tables(spark: SparkSession, lake: Lake) -> list[str]:
    """Create the layer namespaces and every silver and gold table if missing; returns their names."""
    names = []
    for layer, tables in LAYER_TABLES.items():
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{layer}`")
        for table, schema in tables.items():
            spark.sql(create_table_ddl(layer, table, schema, lake.path(f"catalog/{layer}", f"{table}/empty")))
            names.append(f"{layer}.{table}")
    return names


def reload_table(df: DataFrame, name: str, lake: Lake) -> None:
    """Replace a catalog table's rows with `df`, matching columns by name and keeping the table's definition.

    The rows are written beside the earlier ones, and the table moves over to them in one step.  A load that fails
    before leaves it as it was.
    """
    spark = df.sparkSession
    layer, table = name.split(".")
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spark.table(name).schema])
    path = lake.new_version(f"catalog/{layer}", table)
    typed.write.parquet(path)
    spark.sql(f"ALTER TABLE `{layer}`.`{table}` SET LOCATION '{path}'")


def table_columns(spark: SparkSession, name: str) -> DataFrame:
    """The columns of a catalog table as it declares them, and in how many rows each is filled."""
    layer, table = name.split(".")
    stored = spark.table(name)
    shown = lambda kind: {"bigint": "long"}.get(kind.simpleString(), kind.simpleString())
    filled = stored.agg(*[F.count(f"`{c}`") for c in stored.columns]).first()
    rows = [(layer, table, f.name.lower(), i + 1, shown(f.dataType), n) for i, (f, n) in enumerate(zip(stored.schema, filled, strict=True))]
    return spark.createDataFrame(
        rows, "schema_name string, table_name string, column_name string, position int, data_type string, filled long"
    )


def append_rows(df: DataFrame, name: str) -> None:
    """Append `df` to a catalog table, matching columns by name."""
    target = df.sparkSession.table(name)
    df.select(*target.columns).write.insertInto(name, overwrite=False)
