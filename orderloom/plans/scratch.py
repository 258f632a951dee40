"""Intermediate results persisted to shared storage so that they survive executor loss.

The root directory is set by ``spark.checkpoint.dir``. Data is written to randomly named
subdirectories, and nothing else under the root is modified.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession

from orderloom import filesystem
from orderloom.errors import ConfigurationError
from orderloom.plans.inspection import get_scan_locations
from orderloom.sinks.buckets import BucketSpec, read_bucketed, write_bucketed
from orderloom.sinks.files import write_parquet

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_subfolder: ContextVar[str] = ContextVar(
    "subfolder", default=f"orderloom-{uuid.uuid4().hex}"
)
_active_scratch_tables: ContextVar[list["ScratchTable"] | None] = ContextVar(
    "tables", default=None
)
_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions may leave it unset."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise ConfigurationError(
                    f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="orderloom-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
        return spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return filesystem.join(
        get_checkpoint_dir(spark),
        _scratch_subfolder.get(),
        f"{label}-{uuid.uuid4().hex}",
    )


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch subdirectory within the context and delete it on exit.

    DataFrames created in the context may read from it, so they must be consumed before exit.
    Outside this context, the tables backing a job's result remain until the cluster expires them.
    """
    subfolder = f"orderloom-{uuid.uuid4().hex}"
    path = filesystem.join(get_checkpoint_dir(spark), subfolder)
    token = _scratch_subfolder.set(subfolder)
    try:
        yield
    finally:
        _scratch_subfolder.reset(token)
        filesystem.remove(spark, path)


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique path under the checkpoint directory and delete it on exit."""
    path = new_scratch_path(spark, label)
    try:
        yield path
    finally:
        filesystem.remove(spark, path)


class ScratchTable:
    """A DataFrame materialized as Parquet.

    ``rows`` reads the stored copy, which truncates lineage and gives Spark accurate size
    statistics. With ``buckets``, joins and aggregations on the bucket keys need no shuffle.
    """

    def __init__(
        self, source: DataFrame, buckets: BucketSpec | None = None, **options: str
    ):
        self._spark = source.sparkSession
        self.path = new_scratch_path(self._spark, "table")
        if (active_tables := _active_scratch_tables.get()) is not None:
            active_tables.append(self)
        if buckets:
            write_bucketed(source, self.path, buckets, **options)
            self.rows = read_bucketed(self._spark, self.path, source.schema, buckets)
        else:
            write_parquet(source, self.path, **options)
            self.rows = self._spark.read.schema(source.schema).parquet(self.path)

    @cached_property
    def n_rows(self) -> int:
        """The row count, which Spark reads from the Parquet footers."""
        return self.rows.count()

    def drop(self) -> None:
        """Delete the stored files. Call only once ``rows`` is no longer needed."""
        filesystem.remove(self._spark, self.path)


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to drop its scratch tables on exit, except those that its result reads."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        parent_tables = _active_scratch_tables.get()
        tables = []
        referenced_names = set()
        token = _active_scratch_tables.set(tables)
        try:
            result = job(*args, **kwargs)
            if tables:
                referenced_names = {
                    filesystem.get_basename(path) for path in get_scan_locations(result)
                }
            return result
        finally:
            _active_scratch_tables.reset(token)
            for table in tables:
                if filesystem.get_basename(table.path) not in referenced_names:
                    table.drop()
                elif parent_tables is not None:
                    parent_tables.append(table)

    return wrapper


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and return the stored copy for reuse."""
    return ScratchTable(rows).rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache a DataFrame on the executors within the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


@contextmanager
def without_leftover_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as each action in the context completes.

    Otherwise they stay on the executors' disks until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_ordered(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserve partitioning and the row order within partitions."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()
