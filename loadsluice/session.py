"""Spark session utilities: configuration, scratch space and concurrent writes."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import lru_cache, reduce
from threading import RLock
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

# Recommended Spark settings. The CLI applies them at session startup, but no job requires them.
SUGGESTED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile methods above this size, so have Spark fall back to smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single quality gate run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_run_scratch: ContextVar[str | None] = ContextVar("run_scratch", default=None)
_settings_lock = RLock()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any `settings` not already set on the session, and unset them on exit."""
    with _settings_lock:
        missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in missing_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local or local-cluster mode."""
    return spark.sparkContext.master.split("[")[0] in ("local", "local-cluster")


def default_task_count(spark: SparkSession) -> int:
    """Return the task count for work whose input rows (e.g. file names) don't reflect its size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for `location`, on any storage Spark supports."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory.

    It is deleted when the enclosing `own_scratch` context exits, or otherwise on application exit.
    """
    return f"{_run_scratch.get() or _scratch_root(spark)}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Create a per-run scratch directory and delete it on exit. Save results elsewhere first."""
    scratch_dir = new_scratch_path(spark, "run")
    fs, scratch_path = hadoop_path(spark, scratch_dir)
    fs.mkdirs(scratch_path)
    token = _run_scratch.set(scratch_dir)
    try:
        yield
    finally:
        _run_scratch.reset(token)
        fs.delete(scratch_path, True)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to shared scratch space and read it back with `spark` (default: its own session).

    This truncates lineage in a way that survives executor loss, and gives the optimizer accurate
    size statistics.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize `df` and count the rows matching `condition`."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, expr(f"count(if({condition}, 1, NULL)) AS n"))
    )
    return materialized_df, observation.get["n"]


def run_concurrently(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def materialize_each(
    spark: SparkSession, builders: Iterable[Callable[[], DataFrame]]
) -> DataFrame:
    """Build and materialize each DataFrame as a separate concurrent job, then union the results.

    Query planning is single-threaded, so several small plans start much sooner than one large plan.
    """
    return union(
        run_concurrently(
            spark, [lambda b=build: materialize(b()) for build in builders]
        )
    )


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


@lru_cache(maxsize=8)
def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadsluice-"))
        checkpoint_dir = sc.getCheckpointDir()
    fs, root_path = hadoop_path(
        spark, f"{checkpoint_dir.rstrip('/')}/loadsluice-{uuid4().hex}"
    )
    fs.mkdirs(root_path)
    fs.deleteOnExit(root_path)
    return fs.makeQualified(root_path).toString()
