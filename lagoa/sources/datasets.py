"""Job input datasets, each stored as a Parquet file or folder at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from lagoa.model import REPORT_COLUMNS

REPORT_SCHEMA = ", ".join(f"{name} string" for name in REPORT_COLUMNS)
FEED_SCHEMA = (
    "line_id bigint, delivery_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, "
    + REPORT_SCHEMA
)
FILE_SCHEMA = (
    "file_id bigint, file_path string, landed_at timestamp_ntz, content binary"
)
ARCHIVE_SCHEMA = "archive_id bigint, fetched_at timestamp_ntz, content binary"
REQUEST_SCHEMA = "request_id bigint, body string"

_SCHEMAS = {
    "acessos_bronze": REPORT_SCHEMA,
    "acessos_feed": FEED_SCHEMA,
    "landing_files": FILE_SCHEMA,
    "source_archives": ARCHIVE_SCHEMA,
    "sql_requests": REQUEST_SCHEMA,
}


def open_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input dataset, applying its declared schema if it has one."""
    reader = spark.read.schema(_SCHEMAS[name]) if name in _SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")
