"""SparkSession builder with defaults tuned for the jobs. Results do not depend on them."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Defaults only: settings from the caller, spark-submit or spark-defaults.conf take precedence.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One report compiles more stages than the default 100 cache entries, and loops reuse theirs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows query planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    overrides = list((settings or {}).items())
    # Settings from spark-submit can only be read after the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for key, value in DEFAULT_SPARK_CONF.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
