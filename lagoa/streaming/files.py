"""Streaming ingestion of report files into bronze.

The table schema evolves to include new columns. Every file's layout is recorded, so
`rejected_files` works for these streams just as it does for a full load.
"""

from collections.abc import Callable
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lagoa.model import REPORT_COLUMNS
from lagoa.operators.spreading import repartition_small_scan
from lagoa.plans.bronze import (
    FILE_LAYOUTS,
    fields_to_columns,
    detect_file_layouts,
    split_lines,
    get_bronze_columns,
)
from lagoa.plans.lake import SOURCE_FILE, Lake
from lagoa.sources.datasets import REPORT_SCHEMA, open_dataset
from lagoa.sources.landing import SPLIT_BYTES, LandedFiles, filter_reports
from lagoa.sources.listing import list_files
from lagoa.streaming.runtime import (
    FOLDER_OPTIONS,
    append_idempotent,
    backfill,
    persisted,
    start,
)

_ROW_STREAM = "append_files"
_FOLDER_STREAM = "follow_landing"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def follow_landing(
    lake: Lake, folder: str, interval: str | None = None, piece_bytes: int = SPLIT_BYTES
) -> StreamingQuery:
    """Ingest reports that arrive in a folder or its subfolders, skipping those already in bronze.

    Only paths and sizes are streamed. Tasks then read each file in splits, as in a full load, so
    there is no limit on file size.
    """
    load_batch = _make_batch_loader(lake, _FOLDER_STREAM)
    layout_log = lake.control(FILE_LAYOUTS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # An empty file triggers a batch, but Spark emits no row for it.
        empty_files = list_files(batch.sparkSession, folder).filter(
            F.col("size_bytes") == 0
        )
        files = filter_reports(batch.unionByName(empty_files.select(batch.columns)))
        if layout_log.exists():
            files = files.join(layout_log.read(), "file_path", "left_anti")
        with persisted(files):
            load_batch(LandedFiles.from_listing(files, piece_bytes), batch_id)

    file_stream = lake.spark.readStream.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, **FOLDER_OPTIONS
    )
    listing = file_stream.select(
        F.col("path").alias("file_path"), F.col("length").alias("size_bytes")
    )
    return start(lake, _FOLDER_STREAM, listing, write_batch, interval)


def append_files(
    lake: Lake, files: DataFrame, interval: str | None = None, ids_repeat: bool = True
) -> StreamingQuery:
    """Ingest a stream of (file_id, file_path, content) rows, loading each file_id exactly once.

    The checkpoint prevents duplicates across restarts. Set `ids_repeat` if the source itself has
    duplicate ids; only then are a shuffle and stateful deduplication over all ids needed.
    """
    load_batch = _make_batch_loader(lake, _ROW_STREAM)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with persisted(batch) if ids_repeat else nullcontext():
            load_batch(
                LandedFiles.from_rows(repartition_small_scan(batch, "file_id")),
                batch_id,
            )

    reports = filter_reports(files)
    if ids_repeat:
        reports = reports.dropDuplicates(["file_id"])
    return start(lake, _ROW_STREAM, reports, write_batch, interval)


def _make_batch_loader(
    lake: Lake, stream_name: str
) -> Callable[[LandedFiles, int], None]:
    schema = StructType.fromDDL(REPORT_SCHEMA).add(SOURCE_FILE, "long")
    bronze = lake.bronze().create_if_missing(schema)
    layout_log = lake.control(FILE_LAYOUTS)

    def load_batch(landed_files: LandedFiles, batch_id: int) -> None:
        layouts = detect_file_layouts(landed_files.heads)
        parsed_df = fields_to_columns(
            split_lines(landed_files), get_bronze_columns(layouts)
        )
        # A file counts as loaded once its layout is recorded, so write its rows first.
        append_idempotent(bronze, parsed_df, stream_name, batch_id)
        append_idempotent(layout_log, layouts, stream_name, batch_id)

    return load_batch


def stream_landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed files into bronze and return its rows with their source file ids."""
    lake = Lake.scratch(spark)
    files = open_dataset(spark, data_dir, "landing_files")
    backfill(files, "landed_at", partial(append_files, lake, ids_repeat=False))
    return (
        lake.bronze()
        .read()
        .select(F.col(SOURCE_FILE).alias("file_id"), *REPORT_COLUMNS)
    )
