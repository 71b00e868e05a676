"""Read and write individual files from executor tasks."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

_LOCATION_PATTERN = re.compile(
    r"(?P<scheme>\w+):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.DOTALL
)

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_BATCH_ROWS = 10_000
_BATCH_BYTES = 8 * 1024 * 1024

# Remote file system connections and their root paths, cached by URI.
_filesystem_cache: dict[str, tuple[pyarrow.fs.FileSystem, str]] = {}


def map_files(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: pa.Schema
) -> DataFrame:
    """Flat-map `func` over rows that each describe a file or folder.

    Results are flushed every few megabytes of `content` to limit task memory usage.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for result in (
            result for row in _iter_batch_rows(batches) for result in func(row)
        ):
            buffer.append({name: result.get(name) for name in schema.names})
            buffered_bytes += len(buffer[-1].get("content", b""))
            if len(buffer) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(
        process_batches, from_arrow_schema(schema, prefer_timestamp_ntz=True)
    )


def task_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified location to an Arrow file system and path."""
    parts = _LOCATION_PATTERN.fullmatch(location)
    if parts is None:
        raise ValueError(f"not an absolute location with a scheme: {location}")
    if parts["scheme"] == "file":
        return pyarrow.fs.LocalFileSystem(), parts["path"]
    uri = f"{_ARROW_SCHEMES.get(parts['scheme'], parts['scheme'])}://{parts['authority'] or ''}/"
    if uri not in _filesystem_cache:
        _filesystem_cache[uri] = pyarrow.fs.FileSystem.from_uri(uri)
    filesystem, root = _filesystem_cache[uri]
    return filesystem, root.rstrip("/") + parts["path"]


def write_file(location: str, blocks: Iterable[bytes]) -> int:
    """Write a file and return its size in bytes.

    Writes to a temporary file and renames it on completion, so failed or duplicate tasks are safe.
    """
    filesystem, path = task_filesystem(location)
    folder = path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        size = sum(map(file.write, blocks))
    filesystem.move(temp_path, path)
    return size


def _iter_batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]
