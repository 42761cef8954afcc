"""Scratch storage for intermediate results in the shared checkpoint directory, where they survive executor loss."""

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelwright.sources import files
from reelwright.sources.layout import dictionary_options

T = TypeVar("T")
R = TypeVar("R")

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="reelwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _application_folder(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/reelwright-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under a per-application directory that can be cleaned up as a whole."""
    return f"{_scoped_scratch_folder.get() or _application_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so that long-running streams don't accumulate them."""
    with files.temporary_folder(spark, _application_folder(spark)) as scratch_dir:
        token = _scoped_scratch_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def bind_scratch_scope(func: Callable[[T], R]) -> Callable[[T], R]:
    """Wrap ``func`` to use the caller's scratch scope in another thread, so their results share the same lifetime."""
    scratch_dir = _scoped_scratch_folder.get()

    def wrapper(value: T) -> R:
        token = _scoped_scratch_folder.set(scratch_dir)
        try:
            return func(value)
        finally:
            _scoped_scratch_folder.reset(token)

    return wrapper


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark deletes shuffle files no DataFrame references any more.

    Spark cleans them up only after a driver GC, which may not run for half an hour on an idle driver.
    """
    gc.collect()
    spark._jvm.System.gc()


def materialize(frame: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Compute a DataFrame once, write it to scratch storage and read it back, optionally with a different schema.

    Unlike with ``checkpoint()``, downstream reads keep column pruning and predicate pushdown, and the planner
    chooses broadcast joins based on the actual data size.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.options(**dictionary_options(frame)).parquet(path)
    return spark.read.schema(schema or frame.schema).parquet(path)
