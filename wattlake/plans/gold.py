"""Silver to gold: clean code lists, the labelled wide table and three marts.

The wide table is written once and every mart is computed from the stored
copy, so the star join runs once per build instead of once per output.  Each
gold table is replaced whole, so a rerun over the same silver data leaves
every table unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.contracts import OBSERVATION_COLUMNS
from wattlake.lake import Lake, materialize
from wattlake.operators import feed as feed_ops
from wattlake.operators import star, summaries
from wattlake.operators.quality import check_primary_key
from wattlake.plans import bronze, silver
from wattlake.plans.silver import build_silver

GOLD = "gold"
REPORTS = "reports"

# Gold tables in build order.
GOLD_TABLES = [
    "transaction",
    "commodity",
    "countrycodes",
    "electricity_complete",
    "electricity_per_year",
    "electricity_per_country",
    "electricity_per_commodity",
]


# The column that adds up to the value of all observations, for the tables that have one.
TOTAL_COLUMNS = {
    "electricity_complete": "value",
    "electricity_per_year": "total_energy_per_year",
    "electricity_per_country": "total_energy_per_country",
    "electricity_per_commodity": "energy_per_commodity",
}


class GoldBuild:
    """One gold build over silver observations and the raw code lists.

    Results are memoized per instance: each table is computed and written at
    most once.  Marts are computed from the stored wide table when it has been
    written in this build, so a full build joins only once.  Without a lake,
    results are kept in scratch storage and no gold table changes.
    """

    def __init__(
        self,
        observations: DataFrame,
        area_list: DataFrame,
        commodity_list: DataFrame,
        flow_list: DataFrame,
        lake: Lake | None,
        typed_countries: DataFrame | None = None,
        check_sizes: bool = False,
    ):
        self.observations = observations
        self.area_list = area_list
        self.commodity_list = commodity_list
        self.flow_list = flow_list
        self.lake = lake
        self.typed_countries = typed_countries
        self.check_sizes = check_sizes
        self._stored: dict[str, DataFrame] = {}

    @classmethod
    def from_silver(cls, silver: dict[str, DataFrame], lake: Lake) -> "GoldBuild":
        """A build over the four silver tables (countrycodes, commodity, transaction, electricity).

        Silver countries are already typed.  Sources such as JDBC tables
        carry no size statistics, so code-list sizes are checked before they
        are broadcast.
        """
        return cls(
            silver["electricity"],
            None,
            silver["commodity"],
            silver["transaction"],
            lake,
            typed_countries=silver["countrycodes"],
            check_sizes=True,
        )

    def _store(self, table: str, frame: DataFrame) -> DataFrame:
        if table not in self._stored:
            self._stored[table] = self.lake.replace(frame, GOLD, table) if self.lake else materialize(frame, table)
        return self._stored[table]

    def _stored_or(self, table: str, build) -> DataFrame:
        return self._stored[table] if table in self._stored else build()

    # Clean code lists, as lazy frames and as stored tables.
    def flow_frame(self) -> DataFrame:
        return self._stored_or("transaction", lambda: star.clean_code_list(self.flow_list, "transaction"))

    def commodity_frame(self) -> DataFrame:
        return self._stored_or("commodity", lambda: star.clean_code_list(self.commodity_list, "commodity"))

    def country_frame(self) -> DataFrame:
        if self.typed_countries is not None:
            return self._stored_or("countrycodes", lambda: star.clean_typed_countries(self.typed_countries))
        return self._stored_or("countrycodes", lambda: star.clean_countries(self.area_list))

    def flows(self) -> DataFrame:
        return self._store("transaction", self.flow_frame())

    def commodities(self) -> DataFrame:
        return self._store("commodity", self.commodity_frame())

    def countries(self) -> DataFrame:
        stored = self._store("countrycodes", self.country_frame())
        # Codes on more than one row multiply fact rows in the join: report them.
        if self.lake:
            self.lake.replace(check_primary_key(stored, ["m49code"]), REPORTS, "gold_countrycodes_key_violations")
        return stored

    def wide_frame(self) -> DataFrame:
        if "electricity_complete" in self._stored:
            return self._stored["electricity_complete"]
        return star.label_observations(
            star.gold_fact(self.observations),
            self.country_frame(),
            self.commodity_frame(),
            self.flow_frame(),
            check_sizes=self.check_sizes,
        )

    def wide(self) -> DataFrame:
        return self._store("electricity_complete", self.wide_frame())

    def _mart(self, table: str, spec) -> DataFrame:
        key, names = spec
        frame = summaries.mart(self.wide_frame(), key, names).withColumn("id", F.col("position").cast("long"))
        return self._store(table, frame).select("position", key, *names)

    def per_year(self) -> DataFrame:
        return self._mart("electricity_per_year", summaries.PER_YEAR)

    def per_country(self) -> DataFrame:
        return self._mart("electricity_per_country", summaries.PER_COUNTRY)

    def per_commodity(self) -> DataFrame:
        return self._mart("electricity_per_commodity", summaries.PER_COMMODITY)

    def tables(self) -> dict[str, DataFrame]:
        """Build all seven tables."""
        steps = [
            self.flows,
            self.commodities,
            self.countries,
            self.wide,
            self.per_year,
            self.per_country,
            self.per_commodity,
        ]
        return {name: step() for name, step in zip(GOLD_TABLES, steps)}

    def run(self) -> DataFrame:
        """Build all seven tables; one row per table with its row count."""
        counts = [(name, table.count()) for name, table in self.tables().items()]
        spark = self.observations.sparkSession
        return spark.createDataFrame(counts, "table_name string, row_count long")


def mart_totals(build: GoldBuild) -> DataFrame:
    """Grand total and row count of each mart and of the wide table.

    The four totals must agree within float rounding: every wide row falls in
    exactly one group of each mart.
    """
    build.wide()  # stored first, so that the marts read it instead of joining again
    year = build.per_year().agg(
        F.lit("year").alias("mart"), F.sum("total_energy_per_year").alias("grand_total"), F.count(F.lit(1)).alias("groups")
    )
    country = build.per_country().agg(
        F.lit("country").alias("mart"),
        F.sum("total_energy_per_country").alias("grand_total"),
        F.count(F.lit(1)).alias("groups"),
    )
    commodity = build.per_commodity().agg(
        F.lit("commodity").alias("mart"),
        F.sum("energy_per_commodity").alias("grand_total"),
        F.count(F.lit(1)).alias("groups"),
    )
    wide = build.wide().agg(
        F.lit("wide").alias("mart"), F.sum("value").alias("grand_total"), F.count(F.lit(1)).alias("groups")
    )
    return year.unionByName(country).unionByName(commodity).unionByName(wide).select(
        "mart", F.col("grand_total").cast("double").alias("grand_total"), F.col("groups").cast("long").alias("groups")
    )


def build_gold_from_jdbc(spark, url: str, properties: dict[str, str], lake: Lake, num_partitions: int | None = None) -> DataFrame:
    """Read the silver tables over JDBC (observations in parallel id ranges) and rebuild gold."""
    from wattlake.sources import jdbc

    return GoldBuild.from_silver(jdbc.read_silver(spark, url, properties, num_partitions), lake).run()


def refresh_from_landing(spark, landing_dir: str, lake: Lake) -> DataFrame:
    """Take a landing folder through silver to all seven gold tables; one row per table with its row count."""
    return GoldBuild.from_silver(build_silver(spark, landing_dir, lake), lake).run()


def refresh_from_feeds(
    feed: DataFrame,
    manifest: DataFrame,
    history: DataFrame,
    area_list: DataFrame,
    commodity_list: DataFrame,
    flow_list: DataFrame,
    lake: Lake,
    table: str = "electricity_appended",
) -> DataFrame:
    """Take landed feed lines and code lists through bronze and silver to all seven gold tables.

    Observations that silver lacks are appended first, so they reach gold in the same run; a second run over
    the same landing changes no table.  Returns `table_name`, `row_count` and `value_total` per gold table.
    """
    # Bronze takes the texts and silver the typed values of one parse.
    parsed = feed_ops.type_feed_with_texts(feed_ops.listed_lines(feed, manifest)).drop("emitted_at")
    parsed = materialize(feed_ops.raw_text_for_rejects(parsed, ("data", "ab_id")), "parsed-feed")
    bronze.land_texts(parsed, manifest, lake)
    silver.append_typed(parsed, history, lake, table)
    columns = ["id", *OBSERVATION_COLUMNS]
    appended = silver.observation_table(lake, table).read()
    countries = silver.silver_countries(area_list, lake)
    silver.silver_code_lists(commodity_list, flow_list, lake)
    build = GoldBuild.from_silver(
        {
            "electricity": history.select(*columns).unionByName(appended.select(*columns)),
            "commodity": lake.read(silver.SILVER, "commodity"),
            "transaction": lake.read(silver.SILVER, "transaction"),
            "countrycodes": countries,
        },
        lake,
    )
    rows = [
        table.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            (F.sum(TOTAL_COLUMNS[name]) if name in TOTAL_COLUMNS else F.lit(None)).cast("double").alias("value_total"),
        )
        for name, table in build.tables().items()
    ]
    return reduce(DataFrame.unionByName, rows)
