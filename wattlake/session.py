"""Session settings the jobs rely on.

Production clusters bring their own session; `configure` only fills in the
settings that the jobs depend on for correct results (UTC session time zone)
and the adaptive-execution switches that keep shuffles sized to the data.
`local_session` is for laptops and tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that change results: timestamps are UTC throughout the lake.
REQUIRED = {
    "spark.sql.session.timeZone": "UTC",
}

# Settings that only change performance; applied when the cluster left them unset.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming deduplication keeps one entry per record id; RocksDB keeps that
    # state on local disk instead of the executor heap.  It applies to new
    # checkpoints; a restarted query keeps the provider it was started with.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to an existing session and return it."""
    for key, value in REQUIRED.items():
        spark.conf.set(key, value)
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_session(
    app_name: str = "wattlake",
    cores: int = 8,
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A single-JVM session for development and tests, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**REQUIRED, **RECOMMENDED, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)
