"""Spark session helpers, and checkpointing to shared storage so that intermediate results survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Input size per task. Below the minimum, an extra task is not worth its overhead; above the maximum, scans split well enough.
MIN_TASK_BYTES = 64 << 10
MAX_TASK_BYTES = 64 << 20

_EXPENSIVE_OPERATOR_PATTERN = re.compile(
    r"^[ :+-]*(?:Aggregate|Join|Window|Sort|Repartition|\w*(?:Python|Arrow))",
    re.MULTILINE,
)


def build_session(app_name: str = "tamiz") -> SparkSession:
    """Get or create the Spark session for the CLI. Master and resources are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session on the same cluster with the config of `spark` plus `overrides`. The original is unchanged."""
    _ensure_checkpoint_dir(spark)
    session = spark.newSession()
    defaults = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if defaults.get(key) != value:
            # Spark rejects changes to application-level settings, which both sessions share anyway.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


@contextmanager
def overridden(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings for the actions within the block, and restore the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tamiz-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so that it is computed once, however often it is read."""
    _ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_if_expensive(df: DataFrame) -> DataFrame:
    """Checkpoint `df` unless it is cheap to recompute, i.e. it reads stored data with no shuffle or Python operator."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return checkpoint_dataframe(df) if _EXPENSIVE_OPERATOR_PATTERN.search(plan) else df


def stage_as_parquet(df: DataFrame, partition_by: Collection[str] = ()) -> DataFrame:
    """Materialise `df` as Parquet: slower to write than `checkpoint_dataframe`, but faster for reading few columns or rows.

    The staging directory is deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, "staged")
    df.write.partitionBy(*partition_by).parquet(path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate for `df`. For a plain scan, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    A table with few row groups is otherwise scanned by only a few tasks. Large inputs are returned
    unchanged, so this shuffles at most `MAX_TASK_BYTES` per core.
    """
    size_bytes = estimate_size_bytes(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_cores, size_bytes // MIN_TASK_BYTES)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size_bytes < n_cores * MAX_TASK_BYTES
        else df
    )


def run_concurrently(action: Callable, items: Collection) -> list:
    """Run a Spark action for each of a few items, one thread per item, in the caller's job group."""
    inherit_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [pool.submit(inherit_properties(action), item) for item in items]
    return [future.result() for future in futures]


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
