"""Extract downloaded archives into a flat landing folder."""

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lagoa.functions.numbers import sum_or_zero
from lagoa.functions.text import base_name
from lagoa.operators.ranking import top_n_per_key
from lagoa.operators.spreading import repartition_small_scan
from lagoa.plans.lake import Lake
from lagoa.sources.archives import list_members, filter_readable_members, unpack_members
from lagoa.sources.datasets import open_dataset
from lagoa.sources.landing import is_report_name
from lagoa.sources.tables import TableProperties, Table
from lagoa.sources.workspace import materialize

log = logging.getLogger(__name__)

ARCHIVE_MEMBERS = "archive_members"
LANDED_FILES = "landed_files"

# Maximum file name length supported by local file systems and HDFS.
MAX_NAME_BYTES = 255


def land_archives(
    lake: Lake,
    archives: DataFrame,
    file_names: Collection[str] | None = None,
    notes: TableProperties | None = None,
) -> Table:
    """Extract the report files (or exactly `file_names`) and return the landed files table.

    Members are deduplicated by file name, keeping the latest download. Ties are broken by the
    highest archive_id, then by the last position in the archive. Downstream stages load only the
    files in the returned table and ignore anything else in the landing folder.
    """
    members = select_members_to_land(lake, archives, file_names)
    unpacked = unpack_members(archives, members, lake.landing_folder)
    return lake.control(LANDED_FILES).overwrite(unpacked, notes=notes)


def select_members_to_land(
    lake: Lake, archives: DataFrame, file_names: Collection[str] | None = None
) -> DataFrame:
    """Validate and record all archive members, and return the ones to extract.

    Logs a warning for unreadable archives and for file names that are too long.
    """
    error_metrics = Observation()
    observed_members = list_members(archives).observe(
        error_metrics,
        F.count("error").alias("unreadable"),
        F.count_if(_is_name_too_long()).alias("overlong"),
    )
    members = lake.control(ARCHIVE_MEMBERS).overwrite(observed_members).read()
    if error_metrics.get["unreadable"]:
        log.warning("some archives are unreadable; see the report unreadable_archives")
    if error_metrics.get["overlong"]:
        log.warning(
            "some members have names too long to land; see the report unlandable_members"
        )
    return _select_latest_members(members, file_names)


def unlandable_members(lake: Lake) -> DataFrame:
    """Return the members skipped by the last extraction because their names are too long."""
    members = lake.control(ARCHIVE_MEMBERS).read()
    return members.filter(_is_name_too_long()).select(
        "archive_id", "member_path", "size_bytes"
    )


def unreadable_archives(lake: Lake) -> DataFrame:
    """Return the archives skipped by the last extraction, each with its error."""
    failures = lake.control(ARCHIVE_MEMBERS).read().filter(F.isnotnull("error"))
    return failures.groupBy("archive_id", "fetched_at", "location").agg(
        F.min("error").alias("error")
    )


def archive_yields(members: DataFrame) -> DataFrame:
    """Summarize each archive's contribution to the landing folder.

    `status` is 'unreadable', 'no_report', 'superseded' (later downloads replace all of its
    reports) or 'in_use'. Only 'in_use' archives are needed to rebuild the lake.
    """
    is_report = is_report_name(base_name("member_path")) & ~_is_name_too_long()
    listed_stats = members.groupBy("archive_id").agg(
        F.count("error").alias("errors"), F.count_if(is_report).alias("listed_reports")
    )
    landed_stats = (
        _select_latest_members(members)
        .groupBy("archive_id")
        .agg(
            F.count("*").alias("landed_reports"),
            sum_or_zero("size_bytes").alias("landed_bytes"),
        )
    )
    is_readable = F.col("errors") == 0
    status = (
        F.when(~is_readable, "unreadable")
        .when(F.col("listed_reports") == 0, "no_report")
        .when(F.isnull("landed_reports"), "superseded")
        .otherwise("in_use")
    )
    report_count = F.when(is_readable, F.col("listed_reports")).alias("reports")
    return (
        listed_stats.join(landed_stats, "archive_id", "left")
        .select(
            "archive_id",
            status.alias("status"),
            report_count,
            "landed_reports",
            "landed_bytes",
        )
        .fillna(0)
    )


def _select_latest_members(
    members: DataFrame, file_names: Collection[str] | None = None
) -> DataFrame:
    readable_members = filter_readable_members(members).withColumn(
        "file_name", base_name("member_path")
    )
    return top_n_per_key(
        readable_members.filter(
            _is_requested_file(F.col("file_name"), file_names) & ~_is_name_too_long()
        ),
        ["file_name"],
        [F.desc("fetched_at"), F.desc("archive_id"), F.desc("position")],
    )


def _is_name_too_long() -> Column:
    return F.octet_length(base_name("member_path")) > MAX_NAME_BYTES


def _is_requested_file(name: Column, file_names: Collection[str] | None) -> Column:
    return is_report_name(name) if file_names is None else name.isin(*file_names)


def read_source_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        open_dataset(spark, data_dir, "source_archives"), "archive_id"
    )


def archive_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all reports and list each file with its source archive, size and checksum."""
    landed_table = land_archives(
        Lake.scratch(spark), read_source_archives(spark, data_dir)
    )
    return landed_table.read().select("file_name", "archive_id", "size_bytes", "sha256")


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all archives without extracting them, to find failed and obsolete downloads."""
    return archive_yields(
        materialize(list_members(read_source_archives(spark, data_dir)), "members")
    )
