"""Spark session configuration, the shared directory and reliable checkpoints."""

import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

JOB_DEFAULTS = {
    # For duplicate keys in a JSON object, keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Text costs far more to process than to shuffle, so even small shuffles should use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Cap the Arrow batch size so long texts do not exhaust Python worker memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Keep streaming state on disk instead of on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("askloom").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_job_defaults(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_job_defaults(spark: SparkSession) -> None:
    """Apply ``JOB_DEFAULTS`` without overriding configs that are already set.

    Local sessions also default to one shuffle partition per core, since streaming keeps a state store per partition.
    """
    local_defaults = (
        {"spark.sql.shuffle.partitions": str(get_task_slots(spark))}
        if _is_local(spark)
        else {}
    )
    for key, value in (JOB_DEFAULTS | local_defaults).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, where one machine does everything, falls back to a temporary folder.
    """
    if configured_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None):
        return configured_dir.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        if not _is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="askloom-"))
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple:
    """Materialize ``df`` and compute aggregate metrics (by default, the row count) in the same pass."""
    observation = Observation()
    named_metrics = {
        f"measure_{i}": metric for i, metric in enumerate(metrics or [F.count("*")])
    }
    materialized_df = materialize(
        df.observe(
            observation, *(metric.alias(name) for name, metric in named_metrics.items())
        )
    )
    return materialized_df, *(observation.get[name] or 0 for name in named_metrics)


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def create_single_row_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a single-row DataFrame from constant expressions, without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(*columns)
