"""Intermediate tables staged in the cluster's shared folder.

Staging a table truncates its lineage, so losing an executor reruns one task instead of every
previous iteration. It also lets several branches reuse one result, and gives the optimizer
accurate size statistics for that result.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from hearthwalk.sources import files

_process_folders: dict[str, str] = {}
_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per session: the number of open contexts that enabled shuffle cleanup, and the original setting.
_cleanups: dict[SparkSession, tuple[int, str]] = {}
_cleanups_lock = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="hearthwalk-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Its contents are deleted when Spark exits."""
    return f"{_scope_folder.get() or _get_process_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` to scratch storage and read them back, using ``spark`` if given."""
    spark = spark or rows.sparkSession
    return _materialize(rows, spark, new_scratch_path(spark, "staged"))


def stage_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``build_df`` and delete any intermediate tables it staged."""
    path = new_scratch_path(spark, "staged")
    with scope(spark):
        return _materialize(build_df(), spark, path)


def stage_with_shuffle_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Like ``stage_with_cleanup``, but also delete each query's shuffle files when it finishes."""
    with short_lived_shuffles(spark):
        return stage_with_cleanup(spark, build_df)


def release(staged: DataFrame) -> None:
    """Delete a table returned by ``stage``. It must not be read afterwards."""
    file_system, hadoop_path = files.resolve_hadoop_path(
        staged.sparkSession, _staged_paths.pop(staged)
    )
    file_system.delete(hadoop_path, True)


def stage_and_measure(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Stage ``rows`` and evaluate the named aggregates over them in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    staged = stage(rows.observe(observation, *metrics))
    return staged, observation.get


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged in this context on exit. Required for long-running streams."""
    folder = new_scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete each query's shuffle files as soon as it finishes.

    Otherwise they remain until garbage collection and accumulate on disk in iterative jobs.
    """
    with _cleanups_lock:
        ref_count, original_value = _cleanups.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_KEY),
        )
        _cleanups[spark] = ref_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        with _cleanups_lock:
            ref_count, original_value = _cleanups.pop(spark)
            if ref_count > 1:
                _cleanups[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)


def _materialize(rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    rows.write.parquet(path)
    staged = spark.read.schema(rows.schema).parquet(path)
    _staged_paths[staged] = path
    return staged


def _get_process_folder(spark: SparkSession) -> str:
    """Return this process's subfolder of the shared folder, creating it on first use."""
    root = get_checkpoint_folder(spark)
    if root not in _process_folders:
        file_system, hadoop_path = files.resolve_hadoop_path(
            spark, f"{root}/hearthwalk-{uuid.uuid4().hex}"
        )
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        _process_folders[root] = file_system.makeQualified(hadoop_path).toString()
    return _process_folders[root]
