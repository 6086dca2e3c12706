"""Session-level utilities for shared scratch space, reliable checkpoints and parallelism."""

import gc
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Config key for a comma-separated list of local folders mounted on every cluster node.
SHARED_FOLDERS_CONF = "spark.quadbyte.sharedFolders"

_NARROW_ROWS_PER_TASK = 250_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def checkpoint_root(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    On a cluster such a folder would vanish with its machine, so the setting is required.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir := spark.conf.get("spark.checkpoint.dir", None):
        if not current_dir.startswith(
            f"{_qualify_hadoop_path(spark, configured_dir)}/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local_mode(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quadbyte-"))
    return sc.getCheckpointDir()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so every task resolves the same location.

    On a cluster, a local path refers to a different disk on each executor. It is rejected unless
    it is under the checkpoint directory, the warehouse, or a mount in ``SHARED_FOLDERS_CONF``.
    """
    uri = _qualify_hadoop_path(spark, path)
    if uri.startswith("file:") and not is_local_mode(spark):
        conf_keys = (
            "spark.checkpoint.dir",
            "spark.sql.warehouse.dir",
            SHARED_FOLDERS_CONF,
        )
        folders = [
            entry for key in conf_keys for entry in spark.conf.get(key, "").split(",")
        ]
        folders.append(spark.sparkContext.getCheckpointDir())
        roots = (
            _qualify_hadoop_path(spark, folder.strip()).rstrip("/")
            for folder in folders
            if folder
        )
        if not any(f"{uri}/".startswith(f"{root}/") for root in roots):
            raise ValueError(
                f"{path} is local; if all executors mount it, set {SHARED_FOLDERS_CONF}"
            )
    return uri


def _qualify_hadoop_path(spark: SparkSession, path: str) -> str:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem.makeQualified(hadoop_path).toString()


def output_folder(spark: SparkSession, output_path: str | None, job_name: str) -> str:
    """Return the qualified ``output_path``, defaulting to a unique path in shared scratch space."""
    if output_path is not None:
        return qualify_path(spark, output_path)
    return f"{checkpoint_root(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Like :func:`materialize_narrow`, but also return ``aggregates`` computed in the same pass."""
    metrics = [
        metric.alias(f"_{i}") for i, metric in enumerate([F.count("*"), *aggregates])
    ]
    observed = rows.observe("figures", *metrics)
    checkpointed = materialize(observed)

    # An Observation object would wait for a listener event, which a busy cluster may drop.
    metrics_row = observed._jdf.queryExecution().observedMetrics().apply("figures")
    row_count, *values = map(metrics_row.get, range(len(metrics)))
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        checkpointed.coalesce(max(parallelism, row_count // _NARROW_ROWS_PER_TASK)),
        values,
    )


def materialize_narrow(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame with a few small columns, then coalesce it to avoid tiny tasks."""
    return materialize_with_metrics(rows)[0]


def write_scratch_table(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared scratch space.

    Unlike a checkpoint, the table is compressed and supports column pruning. Upstream shuffle files
    are cleaned up immediately, which matters when a job continues after shuffling its entire input.
    """
    spark = rows.sparkSession
    folder = output_folder(spark, None, name)
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(rows.schema).parquet(folder)


def release_unused_resources(spark: SparkSession) -> None:
    """Free broadcasts, shuffles and checkpoints that are no longer referenced by any DataFrame.

    Spark only cleans them up after garbage collection, so force one to keep multi-step jobs from
    accumulating them.
    """
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for work whose cost Spark cannot estimate from row sizes."""
    parallelism = spark.sparkContext.defaultParallelism
    if is_local_mode(spark):
        return parallelism
    return max(parallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
