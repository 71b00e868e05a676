"""Validate and extract zip archives on executors.

An archive is a row of archive_id, fetched_at and either its bytes (`content`) or its `location` and
`size_bytes` on the shared file system. Members are streamed, so none has to fit in memory and no
extracted data is shuffled: Spark selects the members to extract by name. A large archive on the
file system is sharded across tasks, each of which processes a subset of its members.
"""

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.operators.spreading import repartition_by_hash
from lagoa.sources.filesystem import Folder
from lagoa.sources.listing import list_files
from lagoa.sources.task_io import map_files, task_filesystem, write_file

# Target compressed size of an archive shard, large enough to justify its own task.
SHARE_BYTES = 16 * 1024 * 1024

_BLOCK_BYTES = 1024 * 1024

_MEMBER_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "fetched_at": pa.timestamp("us"),
        "location": pa.string(),
        "share": pa.int32(),
        "position": pa.int32(),
        "member_path": pa.string(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
        "error": pa.string(),
    }
)

_LANDED_FILE_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "archive_id": pa.int64(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
        "file_path": pa.string(),
    }
)

# Exceptions the zip reader raises on truncated, corrupt, encrypted or non-zip input.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List every file under a download folder as an archive, using its mtime as `fetched_at`."""
    return list_files(spark, folder).select(
        F.xxhash64("file_path").alias("archive_id"),
        F.col("modified_at").alias("fetched_at"),
        F.col("file_path").alias("location"),
        "size_bytes",
    )


def list_members(archives_df: DataFrame) -> DataFrame:
    """Return one row per archive member, reading each in full to verify its checksum.

    A shard that fails validation produces a single row with the reason in `error`. An empty shard
    also produces a row, so every archive appears in the result.
    """
    shards_df = _shard_archives(archives_df)
    if "content" not in archives_df.columns:
        shards_df = repartition_by_hash(shards_df, "archive_id", "share")
    return map_files(shards_df, _scan_members, _MEMBER_SCHEMA)


def filter_readable_members(members_df: DataFrame) -> DataFrame:
    """Keep only the members of archives that had no read errors."""
    return members_df.join(
        members_df.filter(F.isnotnull("error")), "archive_id", "left_anti"
    )


def unpack_members(
    archives_df: DataFrame, members_df: DataFrame, folder: str
) -> DataFrame:
    """Extract the members in `members_df` into `folder`, naming each by its `file_name`.

    Returns one metadata row per file. Files are written lazily, when the result is evaluated.
    """
    location = Folder(archives_df.sparkSession, folder).location()
    members_by_shard_df = members_df.groupBy("archive_id", "share").agg(
        F.collect_list(F.struct("position", "file_name")).alias("wanted")
    )
    shards_df = archives_df.join(members_by_shard_df, "archive_id")
    if "content" not in archives_df.columns:
        shards_df = repartition_by_hash(shards_df, "archive_id", "share")
    return map_files(
        shards_df, lambda archive: _unpack(archive, location), _LANDED_FILE_SCHEMA
    )


def _shard_archives(archives_df: DataFrame) -> DataFrame:
    """Return one row per archive shard, with its index (`share`) and the shard count (`shares`).

    Archives with inline content get a single shard to avoid duplicating their bytes.
    """
    if "content" in archives_df.columns:
        return archives_df.withColumns({"shares": F.lit(1), "share": F.lit(0)})
    shard_counts_df = archives_df.withColumn(
        "shares", (F.col("size_bytes") / SHARE_BYTES).cast("int") + 1
    )
    return shard_counts_df.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )


@contextmanager
def _open_archive(archive: dict) -> Iterator[zipfile.ZipFile]:
    if "content" in archive:
        source = io.BytesIO(archive["content"])
    else:
        filesystem, path = task_filesystem(archive["location"])
        source = filesystem.open_input_file(path)
        if source.size() <= _BLOCK_BYTES:
            with source:
                source = io.BytesIO(source.read())
    with source, zipfile.ZipFile(source) as zip_file:
        yield zip_file


def _scan_members(archive: dict) -> list[dict]:
    metadata = {
        name: archive.get(name)
        for name in ("archive_id", "fetched_at", "location", "share")
    }
    # An I/O error on in-memory bytes means corruption. On a file it may be transient, so let it
    # propagate and have Spark retry the task.
    corruption_errors = (
        (*_CORRUPT_ARCHIVE_ERRORS, OSError)
        if "content" in archive
        else _CORRUPT_ARCHIVE_ERRORS
    )
    try:
        with _open_archive(archive) as zip_file:
            entries = list(enumerate(zip_file.infolist()))
            members = [
                {**metadata, "position": position, **_checksum_member(zip_file, entry)}
                for position, entry in entries[archive["share"] :: archive["shares"]]
            ]
    except corruption_errors as error:
        return [{**metadata, "error": f"{type(error).__name__}: {error}"}]
    return members or [metadata]


def _checksum_member(zip_file: zipfile.ZipFile, entry: zipfile.ZipInfo) -> dict:
    digest = hashlib.sha256()
    size = sum(map(len, _read_blocks(zip_file, entry, digest)))
    return {
        "member_path": entry.filename,
        "size_bytes": size,
        "sha256": digest.hexdigest(),
    }


def _unpack(archive: dict, location: str) -> Iterator[dict]:
    with _open_archive(archive) as zip_file:
        for member in archive["wanted"]:
            path, digest = f"{location}/{member['file_name']}", hashlib.sha256()
            size = write_file(
                path,
                _read_blocks(zip_file, zip_file.infolist()[member["position"]], digest),
            )
            yield {
                "file_name": member["file_name"],
                "archive_id": archive["archive_id"],
                "size_bytes": size,
                "sha256": digest.hexdigest(),
                "file_path": path,
            }


def _read_blocks(
    zip_file: zipfile.ZipFile, entry: zipfile.ZipInfo, digest
) -> Iterator[bytes]:
    with zip_file.open(entry) as stream:
        while block := stream.read(_BLOCK_BYTES):
            digest.update(block)
            yield block
