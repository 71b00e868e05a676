"""Scratch space that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Callable
from contextlib import AbstractContextManager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lagoa.session import scoped_defaults
from lagoa.sources.filesystem import Folder

# Scratch folders created during this thread's innermost `materialize_and_cleanup` call.
_created_folders: ContextVar[list[tuple[Folder, str]]] = ContextVar("made")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lagoa-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder in the shared scratch space that is deleted when the application exits."""
    scratch_root = Folder(spark, get_scratch_root(spark))
    path = scratch_root.create_scratch(f"lagoa-{label}")
    _created_folders.get([]).append((scratch_root, path.rpartition("/")[2]))
    return path


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each write deletes its shuffle files on completion."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return scoped_defaults(spark, {config_key: "true"})


def materialize(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Write `rows` to the shared scratch space and return a DataFrame that reads them back.

    This truncates lineage, survives executor loss, and gives Spark accurate size statistics, so
    it broadcasts the data only when it is small. `options` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, label)
    with eager_shuffle_cleanup(spark):
        rows.write.mode("append").options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_cleanup(build_fn: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of `build_fn`, then delete the scratch folders that it created."""
    scratch_folders: list[tuple[Folder, str]] = []
    token = _created_folders.set(scratch_folders)
    try:
        rows = build_fn()
    finally:
        _created_folders.reset(token)
    materialized_df = materialize(rows, label)
    for scratch_root, name in scratch_folders:
        scratch_root.remove(name)
    return materialized_df
