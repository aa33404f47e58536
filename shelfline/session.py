"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of cached results to avoid writing many small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The JVM does not JIT-compile longer methods, so Spark should split them, e.g. for the Avro encoders.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The streaming pipeline exceeds the default codegen cache size and would recompile classes on every trigger.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression dominates micro-batch planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    spark.conf.set(SHUFFLE_PARTITIONS, get_shuffle_partitions(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, defaulting to the number of cores in local mode."""
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
