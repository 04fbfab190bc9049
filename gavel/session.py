"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile larger methods, and codegen for 84 input columns can exceed this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single micro-batch or validation fold generates more than the default 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured with `DEFAULT_SETTINGS`, overridden by `settings`.

    If `master` is omitted, `spark-submit` determines it. In local mode, shuffles default to one
    partition per core. The rest of the library works with any session: it never changes the
    configuration, and no result depends on the session time zone.
    """
    config = {**DEFAULT_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("gavel").config(map=config)
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    sc = spark.sparkContext
    if sc.master.startswith("local") and not sc.getConf().contains(_SHUFFLE_PARTITIONS):
        spark.conf.set(_SHUFFLE_PARTITIONS, sc.defaultParallelism)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which determines how finely operators split hot keys."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))
