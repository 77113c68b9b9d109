"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Tree training shuffles plain JVM objects, which Kryo serializes much faster.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # An export compiles several hundred classes, many repeated; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_spark_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Set master, memory and shuffle partitions via ``spark-submit``."""
    builder = SparkSession.builder.appName("loanrisk")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
