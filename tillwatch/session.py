"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS: Mapping[str, str] = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let Spark delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries rebuild the same plans in every micro-batch; these two settings reduce that overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session from `SETTINGS` and `overrides`. In local mode, shuffle partitions default to the core count."""
    spark = (
        SparkSession.builder.appName("tillwatch")
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
    if (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get(_PARTITIONS_SETTING, None) is None
    ):
        spark.conf.set(_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark
