"""Read and write landed report files, stored either in a folder or as table rows."""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.functions.delimited import first_line
from lagoa.functions.text import base_name
from lagoa.model import NON_REPORT_WORDS, REPORT_PREFIX, REPORT_SUFFIX
from lagoa.operators.spreading import repartition_by_hash
from lagoa.sources.filesystem import Folder
from lagoa.sources.listing import list_files
from lagoa.sources.task_io import map_files, task_filesystem, write_file

SPLIT_BYTES = 4 * 1024 * 1024
TASK_BYTES = 256 * 1024 * 1024

_SPLIT_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_path": pa.string(),
        "piece": pa.int64(),
        "content": pa.binary(),
    }
)
_LISTING_SCHEMA = pa.schema(
    {"file_id": pa.int64(), "file_path": pa.string(), "size_bytes": pa.int64()}
)


def is_report_name(file_name: Column) -> Column:
    """Check whether a file name identifies a report rather than a totals, layout or notes file."""
    lowercase_name = F.lower(file_name)
    is_report = file_name.startswith(REPORT_PREFIX) & lowercase_name.endswith(
        REPORT_SUFFIX
    )
    for word in NON_REPORT_WORDS:
        is_report &= ~lowercase_name.contains(word)
    return is_report


def file_id_from_path() -> Column:
    """Derive `file_id` by hashing `file_path`, for files without an assigned ID."""
    return F.xxhash64("file_path").alias("file_id")


def filter_reports(files_df: DataFrame) -> DataFrame:
    """Keep the rows whose file_path ends in a report file name."""
    return files_df.filter(is_report_name(base_name("file_path")))


def extract_report_headers(files_df: DataFrame) -> DataFrame:
    """Return each report's file_id and file_path, with only its header line as content."""
    header = first_line(F.col("content")).alias("content")
    return filter_reports(files_df).select("file_id", "file_path", header)


def land_reports(files_df: DataFrame, folder: str) -> DataFrame:
    """Write the reports in `files_df` to `folder` when the returned listing is evaluated.

    File names and paths may not be unique, so each file goes in a subfolder named by its file_id.
    """
    location = Folder(files_df.sparkSession, folder).location()

    def write_report(file: dict) -> Iterator[dict]:
        path = f"{location}/{file['file_id']}/{file['file_path'].rpartition('/')[2]}"
        yield {
            **file,
            "file_path": path,
            "size_bytes": write_file(path, [file["content"]]),
        }

    return map_files(filter_reports(files_df), write_report, _LISTING_SCHEMA)


@dataclass(frozen=True)
class LandedFiles:
    """The headers and input splits of the report files to load.

    `heads` has one row per file (file_id, file_path, content), with the header line as content.
    `pieces` has one row per split (file_id, piece, content) and covers every line. Each split
    starts with its file's header, so tasks can parse the splits of a large file independently.
    """

    heads: DataFrame
    pieces: DataFrame
    count: int
    one_piece_each: bool

    @classmethod
    def from_rows(
        cls, files_df: DataFrame, split_bytes: int = SPLIT_BYTES
    ) -> "LandedFiles":
        """Load reports from a DataFrame of file_id, file_path and content.

        Files are parsed in the task that scans them. Only those over `split_bytes` are shuffled.
        """
        reports_df = filter_reports(files_df).select(
            "file_id", "file_path", F.lit(0).cast("bigint").alias("piece"), "content"
        )
        is_large = F.octet_length("content") > split_bytes
        file_count, large_count = reports_df.agg(
            F.count("*"), F.count_if(is_large)
        ).first()

        def split_file(file: dict) -> Iterator[dict]:
            source = io.BytesIO(file["content"])
            for index in range(len(file["content"]) // split_bytes + 1):
                yield {
                    **file,
                    "piece": index,
                    "content": _read_split(source, index, split_bytes),
                }

        splits_df = reports_df
        if large_count:
            large_file_splits_df = repartition_by_hash(
                map_files(reports_df.filter(is_large), split_file, _SPLIT_SCHEMA),
                "file_id",
                "piece",
            )
            splits_df = reports_df.filter(~is_large).unionByName(large_file_splits_df)
        return cls(
            extract_report_headers(files_df),
            splits_df.drop("file_path"),
            file_count,
            large_count == 0,
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
    ) -> "LandedFiles":
        """Load reports from a folder recursively. Non-report files are never opened."""
        return cls.from_listing(filter_reports(list_files(spark, folder)), split_bytes)

    @classmethod
    def from_listing(
        cls, listing_df: DataFrame, split_bytes: int = SPLIT_BYTES
    ) -> "LandedFiles":
        """Load every file in a materialized listing of file_path (with scheme) and size_bytes.

        If the listing has no file_id column, IDs are derived by hashing the path.
        """
        if "file_id" not in listing_df.columns:
            listing_df = listing_df.withColumn("file_id", file_id_from_path())
        size = F.col("size_bytes")
        file_count, total_bytes, max_bytes = listing_df.agg(
            F.count("*"), F.sum(size), F.max(size)
        ).first()
        parallelism = listing_df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, (total_bytes or 0) // TASK_BYTES)

        def read_splits(split_index: Column, length: int) -> DataFrame:
            def fetch_split(split: dict) -> Iterator[dict]:
                filesystem, path = task_filesystem(split["file_path"])
                with io.BufferedReader(filesystem.open_input_file(path)) as source:
                    yield {
                        **split,
                        "content": _read_split(source, split["piece"], length),
                    }

            splits_df = listing_df.select(
                "file_id", "file_path", split_index.alias("piece")
            )
            return map_files(
                splits_df.repartition(num_partitions, "file_id", "piece"),
                fetch_split,
                _SPLIT_SCHEMA,
            )

        split_indices = F.explode(F.sequence(F.lit(0), F.floor(size / split_bytes)))
        return cls(
            heads=read_splits(F.lit(0), 0).drop("piece"),
            pieces=read_splits(split_indices, split_bytes).drop("file_path"),
            count=file_count,
            one_piece_each=(max_bytes or 0) < split_bytes,
        )


def _read_split(source: BinaryIO, split_index: int, length: int) -> bytes:
    """Return the header line followed by the data lines that start in the split's byte range."""
    start = split_index * length
    source.seek(0)
    header = source.readline()
    if start > len(header):
        source.seek(start - 1)
        source.readline()
    body = source.read(max(0, start + length - source.tell()))
    if body and not body.endswith(b"\n"):
        body += source.readline()
    return header + body
