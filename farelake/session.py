"""SparkSession setup and shared utilities for scratch storage, caching and concurrent jobs."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

# These settings only affect performance and diagnostics; job results do not depend on them.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so wide projections run faster when split.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Multi-batch loads reuse the same few hundred generated classes for every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _ProcessState:
    """Process-local state for active scratch scopes and config overrides."""

    def __init__(self) -> None:
        self.scope_folders: ContextVar[list | None] = ContextVar(
            "scope_folders", default=None
        )
        self.lock = threading.Lock()
        self.claims: Counter[tuple[SparkSession, str]] = Counter()
        self.values_before: dict[tuple[SparkSession, str], str | None] = {}

    def __reduce__(self) -> tuple:
        """Pickle as an empty instance so that driver state is not sent to executors."""
        return _ProcessState, ()


_process_state = _ProcessState()


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. `master` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("farelake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM rather than on separate executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="farelake-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and fully qualified Hadoop Path for `path`."""
    raw_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(raw_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, resolved the same way as by Spark's readers."""
    return hadoop_path(spark, path)[1].toString()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the shared directory, deleted on application exit."""
    file_system, path = hadoop_path(
        spark, f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return path.toString()


def materialized(frame: DataFrame) -> DataFrame:
    """Materialize `frame` in the shared directory so that it survives executor loss.

    Like a checkpoint, this truncates lineage, so upstream shuffle files are freed immediately.
    Writing Parquet also enables column pruning and gives later joins an accurate size for
    broadcast decisions. The files are retained until the enclosing `scratch_scope` exits,
    or until the application ends if there is no scope.
    """
    return _materialize_in_scope(_process_state.scope_folders.get(), frame)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the files written by `materialized` within a `with` block when the block exits.

    Yields a function that materializes a DataFrame in the parent scope, for use after the block.
    """
    materialize_in_parent = partial(
        _materialize_in_scope, _process_state.scope_folders.get()
    )
    scratch_dirs: list[tuple[SparkSession, str]] = []
    token = _process_state.scope_folders.set(scratch_dirs)
    try:
        yield materialize_in_parent
    finally:
        _process_state.scope_folders.reset(token)
        for spark, scratch_dir in scratch_dirs:
            file_system, path = hadoop_path(spark, scratch_dir)
            file_system.cancelDeleteOnExit(path)
            file_system.delete(path, True)


def _materialize_in_scope(scope: list | None, frame: DataFrame) -> DataFrame:
    spark = frame.sparkSession
    scratch_dir = create_scratch_dir(spark)
    if scope is not None:
        scope.append((spark, scratch_dir))
    with temporary_setting(spark, SHUFFLE_CLEANUP_CONF, "true"):
        frame.write.parquet(f"{scratch_dir}/rows")
    return spark.read.schema(frame.schema).parquet(f"{scratch_dir}/rows")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` in memory or on disk for the duration of a `with` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark config value for the duration of a `with` block.

    Threads may apply the same override concurrently; the last to exit restores the original value.
    """
    override_key = (spark, key)
    with _process_state.lock:
        if not _process_state.claims[override_key]:
            _process_state.values_before[override_key] = spark.conf.get(key, None)
        _process_state.claims[override_key] += 1
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _process_state.lock:
            _process_state.claims[override_key] -= 1
            if not _process_state.claims[override_key]:
                del _process_state.claims[override_key]
                if (
                    original_value := _process_state.values_before.pop(override_key)
                ) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently so that straggler tasks do not idle the cluster.

    Results are returned in input order. If a job fails, its error is raised after the rest finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        targets = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of parameters or metadata with exact size statistics for the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
