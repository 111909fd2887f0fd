"""Helpers for Spark session setup, shared scratch storage, checkpointing and parallelism."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

T = TypeVar("T")

# Results do not depend on these settings, so every function also accepts a session built elsewhere.
SPARK_CONFIG = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, config_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("finloom").config(
        map=SPARK_CONFIG | (config_overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory, accessible to all executors, that holds checkpoints and scratch tables.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only local sessions fall back to a
    temporary directory, which is deleted when the process exits.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="finloom-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if (
        current_checkpoint_dir is None
        or urlsplit(shared_dir).path.rstrip("/") not in current_checkpoint_dir
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(df: DataFrame, *aggregates: Column) -> tuple:
    """Checkpoint ``df`` and return it, followed by the numeric ``aggregates`` computed in the same pass."""
    observed_df = df.observe(
        "stored", *(expr.alias(f"value_{i}") for i, expr in enumerate(aggregates))
    )
    checkpointed_df = materialize(observed_df)
    # Read metrics from the plan: an Observation would block forever if a busy cluster dropped its listener event.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("stored")
    return checkpointed_df, *map(metrics.get, range(len(aggregates)))


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint several independent DataFrames concurrently."""
    spark = dfs[0].sparkSession
    get_shared_dir(spark)
    return run_concurrently(spark, [df.checkpoint for df in dfs])


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of concurrent task slots, based on Spark's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that feeds an expensive stage and so must not be coalesced."""
    return max(
        get_task_slots(spark),
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0),
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan to one partition per task slot if it has fewer; otherwise return it unchanged."""
    task_slots = get_task_slots(df.sparkSession)
    return df.repartition(task_slots) if df.rdd.getNumPartitions() < task_slots else df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
