"""Build a SparkSession with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    # Recording a call site for every Column method makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# These apply unless the cluster or the caller has set them.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# One JVM runs many short jobs on small files: use small input splits, and reuse memory and generated classes.
LOCAL_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m -XX:MetaspaceSize=400m",
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}

ARROW_BATCH_BYTES = 4 * 2**20


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to `ARROW_BATCH_BYTES`, unless a limit is already configured.

    By default a task and its Python worker would each hold several copies of 64 MB of text.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, ARROW_BATCH_BYTES)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start or reuse a session. Master, sizes and `spark.checkpoint.dir` are left to `spark-submit`."""
    settings = {**STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("noontable").config(map=settings).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if key not in settings and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def build_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with the given number of cores."""
    parallelism_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**LOCAL_SETTINGS, **parallelism_settings, **(settings or {})})
