"""Spark session defaults for these jobs. The library also works with any other session."""

from pyspark.sql import SparkSession

from quadbyte.workspace import is_local_mode

_DEFAULTS = {
    # Long-running streams rely on Spark cleaning up unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing each expression's Python call site doubles the calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, **settings: str) -> SparkSession:
    """Get or create a session on ``master``, defaulting to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("quadbyte").config(map=_DEFAULTS | settings)
    if master is not None:
        builder = builder.master(master)
    spark = builder.getOrCreate()

    # Spark's default of 200 shuffle partitions targets clusters and only slows down local mode.
    sc = spark.sparkContext
    partitions_key = "spark.sql.shuffle.partitions"
    if is_local_mode(spark) and not sc.getConf().contains(partitions_key):
        spark.conf.set(partitions_key, sc.defaultParallelism)
    return spark
