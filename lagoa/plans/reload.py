"""Incrementally update a loaded lake from newer downloads.

The lake stores the checksum of each landed file, and bronze and silver rows include a source file
id. Only new and republished reports are therefore extracted and parsed, and only the Parquet files
containing their previous versions are rewritten. Gold is then fully rebuilt from silver.
"""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.plans.bronze import (
    FILE_LAYOUTS,
    fields_to_columns,
    detect_file_layouts,
    split_lines,
    get_bronze_columns,
)
from lagoa.plans.extract import (
    LANDED_FILES,
    read_source_archives,
    select_members_to_land,
)
from lagoa.plans.lake import SOURCE_FILE, Lake
from lagoa.plans.load import Load, NothingLanded
from lagoa.plans.silver import conform
from lagoa.session import run_concurrently
from lagoa.sources.archives import unpack_members
from lagoa.sources.landing import LandedFiles, file_id_from_path
from lagoa.sources.workspace import materialize

FIRST_LOAD_BEFORE = "2026-04-08"

_FILE_VERSIONS_SCHEMA = "file_name string, sha256 string, file_path string"
_FILE_TOTALS_SCHEMA = "file_name string, row_count bigint, total_acessos bigint"
_FILE_ACTIONS_SCHEMA = "file_name string, archive_id bigint, action string"


def reload_changed(lake: Lake, archives: DataFrame, **options) -> DataFrame:
    """Reload changed files so the tables match a full `Load` of `archives` with `options`.

    Return each `file_name` with its `archive_id` and an `action`: 'new', 'replaced', 'unchanged',
    or 'removed' if it is no longer in any archive. If all are unchanged, no table is written.

    Falls back to a full load if the lake's state does not match a single completed load with the
    same options, or if the load is strict or partitioned by month.
    """
    load = Load(lake, **options)
    landed_table = lake.control(LANDED_FILES)
    previous_files = (
        landed_table.read()
        if landed_table.exists()
        else lake.spark.createDataFrame([], _FILE_VERSIONS_SCHEMA)
    )
    file_changes = materialize(
        _classify_file_changes(select_members_to_land(lake, archives), previous_files),
        "editions",
    )
    if file_changes.filter(F.col("action") != "removed").isEmpty():
        raise NothingLanded("no readable archive holds a report file")
    if previous_id := load.continues():
        if file_changes.filter(F.col("action") != "unchanged").isEmpty():
            load = replace(load, load_id=previous_id)
        elif previous_id == load.load_id:
            raise ValueError(
                f"load {previous_id} is finished; changed files need a new load id"
            )
        else:
            _replace_changed_files(load, archives, file_changes)
    load.from_archives(archives)
    return file_changes.select("file_name", "archive_id", "action")


def silver_by_file(lake: Lake) -> DataFrame:
    """Return `row_count` and `total_acessos` for each landed file that has rows in silver."""
    if not lake.silver().exists():
        return lake.spark.createDataFrame([], _FILE_TOTALS_SCHEMA)
    file_lookup = (
        lake.control(LANDED_FILES)
        .read()
        .select("file_name", file_id_from_path().alias(SOURCE_FILE))
    )
    aggregations = (
        F.count("*").alias("row_count"),
        F.sum("acessos").alias("total_acessos"),
    )
    file_totals = lake.silver().read().groupBy(SOURCE_FILE).agg(*aggregations)
    return file_lookup.join(file_totals, SOURCE_FILE).drop(SOURCE_FILE)


def _classify_file_changes(members: DataFrame, previous_files: DataFrame) -> DataFrame:
    loaded_files = previous_files.select(
        "file_name", "file_path", F.col("sha256").alias("loaded_sha256")
    )
    action = (
        F.when(F.isnull("loaded_sha256"), "new")
        .when(F.isnull("sha256"), "removed")
        .when(F.col("sha256") == F.col("loaded_sha256"), "unchanged")
        .otherwise("replaced")
    )
    return members.join(loaded_files, "file_name", "full").withColumn("action", action)


def _replace_changed_files(
    load: Load, archives: DataFrame, file_changes: DataFrame
) -> None:
    """Complete the landing, bronze and silver stages of `load`, processing only changed files."""
    lake, action = load.lake, F.col("action")
    incoming_files = file_changes.filter(action.isin("new", "replaced"))
    stale_file_ids = file_changes.filter(action.isin("replaced", "removed")).select(
        file_id_from_path()
    )
    unpacked = materialize(
        unpack_members(archives, incoming_files, lake.landing_folder), "unpacked"
    )
    listing = (
        file_changes.filter(action == "unchanged")
        .select(unpacked.columns)
        .union(unpacked)
    )
    lake.control(LANDED_FILES).overwrite(listing, notes=load.notes)

    files = LandedFiles.from_listing(unpacked)
    layouts = (
        lake.control(FILE_LAYOUTS)
        .replace_rows(stale_file_ids, detect_file_layouts(files.heads))
        .read()
    )
    bronze_rows = materialize(
        fields_to_columns(split_lines(files), get_bronze_columns(layouts)), "lines"
    )
    delete_keys = stale_file_ids.toDF(SOURCE_FILE)
    silver_rows = conform(bronze_rows, load.thousands_separator)
    run_concurrently(
        lake.spark,
        [
            lambda: lake.bronze().replace_rows(delete_keys, bronze_rows, load.notes),
            lambda: lake.silver().replace_rows(delete_keys, silver_rows, load.notes),
        ],
    )


def etl_reload_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the early downloads, reload from all archives, and report the outcome for each file."""
    lake = Lake.scratch(spark)
    archives = read_source_archives(spark, data_dir)
    is_before_cutoff = F.col("fetched_at") < F.lit(FIRST_LOAD_BEFORE).cast(
        "timestamp_ntz"
    )
    with suppress(NothingLanded):
        Load(lake).from_archives(archives.filter(is_before_cutoff))
    counts_before = silver_by_file(lake).select(
        "file_name", F.col("row_count").alias("rows_before")
    )
    counts_before = materialize(counts_before, "rows-before")
    try:
        actions = reload_changed(Lake(spark, lake.root), archives)
    except NothingLanded:
        actions = spark.createDataFrame([], _FILE_ACTIONS_SCHEMA)
    counts_after = silver_by_file(lake).withColumnRenamed("row_count", "rows_after")
    return (
        actions.join(counts_before, "file_name", "left")
        .join(counts_after, "file_name", "left")
        .fillna(0, ["rows_before", "rows_after"])
    )
