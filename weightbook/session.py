"""Spark session setup with the settings the jobs are tuned for. None of these settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs and streaming micro-batches repeat the same stages, so cache and share their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local session with ``local_cores`` cores, or use the master set by ``spark-submit``."""
    builder = SparkSession.builder.appName("weightbook").config(map=STARTUP_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            map={
                "spark.driver.memory": "8g",
                "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
                "spark.buffer.pageSize": "4m",
                "spark.ui.showConsoleProgress": "false",
            }
        )
    return apply_defaults(builder.config(map=dict(settings or {})).getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the settings from `get_missing_defaults` to an existing session."""
    for key, value in get_missing_defaults(spark).items():
        spark.conf.set(key, value)
    return spark


def get_missing_defaults(spark: SparkSession) -> dict[str, object]:
    """Return the job defaults for settings that are not explicitly configured on the session."""
    sc = spark.sparkContext
    defaults = {
        # Split skewed join partitions even if that adds a shuffle to the next stage.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # JSON and paths compress so well that even a small shuffle block is expensive to process.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Avoid launching a separate listing task for every partition directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": sc.defaultParallelism,
    }
    if sc.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = sc.defaultParallelism
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
