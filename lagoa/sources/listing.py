"""List the files under a folder as a DataFrame."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.operators.spreading import repartition_by_hash
from lagoa.sources.filesystem import Folder
from lagoa.sources.task_io import map_files, task_filesystem
from lagoa.sources.workspace import materialize

_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
        "is_file": pa.bool_(),
    }
)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a recursive snapshot of file paths, sizes and modification times (UTC).

    Unlike Spark's file sources, this includes empty files, which a load must report, and holds no
    file list on the driver. Subfolders are distributed across tasks, and no file is opened.
    """
    location = Folder(spark, folder).location()
    root_df = spark.range(0, 1, 1, 1).select(F.lit(location).alias("file_path"))
    top_level_df = map_files(
        root_df, lambda entry: _list_entries(entry, recursive=False), _ENTRY_SCHEMA
    )
    entries_df = map_files(
        repartition_by_hash(top_level_df, "file_path"),
        lambda entry: (
            [entry] if entry["is_file"] else _list_entries(entry, recursive=True)
        ),
        _ENTRY_SCHEMA,
    )
    return materialize(entries_df.filter("is_file").drop("is_file"), "listing")


def _list_entries(folder: dict, recursive: bool) -> Iterator[dict]:
    filesystem, path = task_filesystem(folder["file_path"])
    selector = FileSelector(path, allow_not_found=True, recursive=recursive)
    for entry in filesystem.get_file_info(selector):
        yield {
            "file_path": folder["file_path"] + entry.path.removeprefix(path),
            "size_bytes": entry.size,
            "modified_at": entry.mtime,
            "is_file": entry.is_file,
        }
