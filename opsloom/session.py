"""Spark session configuration and shared storage for intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Streaming and iterative jobs reuse plans, and wide rows generate methods too large to compile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # JVM case mappings save each executor the seconds it takes to load ICU's Unicode tables.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of each expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MAX_CONCURRENT_ACTIONS = 8
_staged_in_scope: ContextVar[list[str]] = ContextVar("staged_in_scope")


def build_session(
    app_name: str = "opsloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="opsloom-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/opsloom/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialise `rows` as Parquet in the shared directory and read them back.

    The result is computed once and survives executor loss. Unlike a plain checkpoint, it also
    has accurate size statistics, so Spark broadcasts it only if it really is small.
    """
    spark = rows.sparkSession
    path = new_shared_path(spark, "stage")
    rows.write.parquet(path)
    _staged_in_scope.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that `stage` created within this context."""
    token = _staged_in_scope.set(staged_paths := [])
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        sc = spark.sparkContext
        for path in map(sc._jvm.org.apache.hadoop.fs.Path, staged_paths):
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def stage_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage `rows` and collect aggregate metrics during the write, avoiding a second job."""
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return stage(rows.observe(observation, *aliased_metrics)), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lost partitions are recomputed.

    The cache is populated eagerly so that joins are planned with accurate size statistics.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all, and raise the first failure."""
    targets = map(inheritable_thread_target(spark), actions)
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
