"""Serialize query results to JSON objects or files on the executors."""

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CSV_OPTIONS = {
    "header": True,
    "sep": ";",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def rename_by_position(result: DataFrame) -> DataFrame:
    """Rename the columns to c0, c1, ... to disambiguate duplicate column names."""
    return result.toDF(*(f"c{index}" for index in range(len(result.columns))))


def to_json_rows(result: DataFrame) -> DataFrame:
    """Serialize rows to `row_json`, including nulls. For duplicate names, keep the last column."""
    last_index = {name: index for index, name in enumerate(result.columns)}
    row_struct = F.struct(
        *(F.col(f"c{index}").alias(name) for name, index in last_index.items())
    )
    row_json = F.to_json(row_struct, {"ignoreNullFields": "false"})
    return rename_by_position(result).select(row_json.alias("row_json"))


def write_json_lines(result: DataFrame, folder: str) -> None:
    """Write a result of any size as JSON Lines. `folder` must not already exist."""
    to_json_rows(result).write.text(folder)


def write_result(result: DataFrame, folder: str, file_format: str) -> None:
    """Write a result in a format that external tools can read. `folder` must not already exist.

    `file_format` is 'json' for JSON Lines, 'csv' for semicolon-delimited files with headers, or any
    other format the session supports, such as 'parquet', 'orc' or, if installed, 'delta'.
    """
    if file_format == "json":
        write_json_lines(result, folder)
    else:
        result.write.save(
            folder, file_format, **(_CSV_OPTIONS if file_format == "csv" else {})
        )


def iterate_rows(result: DataFrame) -> Iterator[dict]:
    """Iterate over the result rows as dicts, fetching one partition at a time."""
    return (json.loads(row.row_json) for row in to_json_rows(result).toLocalIterator())
