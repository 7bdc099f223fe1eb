"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configs, which must be set before the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # One load generates more classes than the default codegen cache holds, so every rerun would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults, applied only if the cluster or the caller has not set them.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so they run ten times slower. Tables with many bands hit this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the ``spark-submit`` setting is used."""
    builder = SparkSession.builder.appName("hazemart").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key in _DEFAULT_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, _DEFAULT_SETTINGS[key])
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
