"""Ingest landed files into the bronze table as strings, mapping columns by each file's header."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagoa.functions import delimited
from lagoa.functions.text import base_name, quoted
from lagoa.model import HEADER_NAMES, REPORT_COLUMNS
from lagoa.operators.joins import join_null_safe
from lagoa.operators.spreading import repartition_small_scan
from lagoa.plans.extract import LANDED_FILES
from lagoa.plans.lake import SOURCE_FILE, Lake
from lagoa.session import built_once, run_concurrently
from lagoa.sources.datasets import open_dataset
from lagoa.sources.landing import (
    LandedFiles,
    is_report_name,
    land_reports,
    filter_reports,
    extract_report_headers,
)
from lagoa.sources.tables import TableProperties, Table
from lagoa.sources.workspace import materialize

log = logging.getLogger(__name__)

FILE_LAYOUTS = "file_layouts"
MALFORMED_LINES = "malformed_lines"


def detect_file_layouts(
    headers_df: DataFrame, header_names: Mapping[str, str] = HEADER_NAMES
) -> DataFrame:
    """Return one row per file with its encoding, `headers`, column `names` and `status`.

    The status is 'no_header' for a blank or missing first line, 'clash' if two headers normalize to
    the same column name, and otherwise 'ok'. Only 'ok' files are loaded.
    """
    decoded = _decode_files(headers_df, header_names)
    return decoded.select(
        "file_id", "file_path", "status", "encoding", "headers", "names"
    )


def get_bronze_columns(layouts: DataFrame) -> list[str]:
    """Return the standard columns, followed by any extra columns found in accepted files."""
    names = layouts.filter(F.col("status") == "ok").select(
        F.explode("names").alias("name")
    )
    detected_cols = {row.name for row in names.distinct().collect()}
    return [*REPORT_COLUMNS, *sorted(detected_cols - set(REPORT_COLUMNS))]


def split_lines(
    files: LandedFiles, header_names: Mapping[str, str] = HEADER_NAMES
) -> DataFrame:
    """Parse the accepted files into one row per data line.

    Each row has the raw `line`, its `fields` and the header's column count (`width`). `places`
    holds the field index of each standard column, or -1 if it is missing. `further` maps the file's
    extra columns to their field indexes.
    """

    def field_index(name: Column) -> Column:
        return (F.array_position("names", name) - 1).cast("int")

    standard_cols = F.lit(list(REPORT_COLUMNS))
    extra_cols = F.array_except("names", standard_cols)
    layout = {
        "places": F.transform(standard_cols, field_index),
        "further": F.map_from_arrays(extra_cols, F.transform(extra_cols, field_index)),
        "width": F.array_size("names"),
    }
    accepted_lines = F.when(F.col("status") == "ok", F.col("lines"))
    return (
        _decode_files(files.pieces, header_names)
        .withColumns({**layout, "lines": accepted_lines})
        .select(
            "file_id",
            "piece",
            *layout,
            F.posexplode_outer("lines").alias("row", "line"),
        )
        .filter((F.col("row") > 0) & delimited.is_data_line(F.col("line")))
        .withColumn("fields", delimited.split_fields(F.col("line")))
    )


def fields_to_columns(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project fields to string columns and add the source file. Empty or missing ones are null."""

    def column_expr(name: str) -> str:
        if name in REPORT_COLUMNS:
            index_expr = f"places[{REPORT_COLUMNS.index(name)}]"
        else:
            index_expr = f"further[string(X'{name.encode().hex()}')]"
        return f"nullif(get(fields, {index_expr}), '') AS {quoted(name)}"

    return lines.selectExpr(
        *map(column_expr, columns), f"file_id AS {quoted(SOURCE_FILE)}"
    )


def load_bronze(
    lake: Lake,
    files: LandedFiles,
    strict: bool = False,
    header_names: Mapping[str, str] = HEADER_NAMES,
    notes: TableProperties | None = None,
) -> Table:
    """Overwrite the bronze table with the lines of `files`, without shuffling them.

    Short lines are padded with nulls and long ones are truncated. A `strict` load quarantines both
    instead.
    """
    layouts = (
        lake.control(FILE_LAYOUTS)
        .overwrite(detect_file_layouts(files.heads, header_names))
        .read()
    )
    columns = get_bronze_columns(layouts)
    lines = split_lines(files, header_names)
    bronze = lake.bronze()
    actions = [partial(_warn_of_rejected_files, lake)]
    if strict:
        # With plain equality, Spark would infer a filter on `width` that decodes each file again.
        well_formed = F.array_size("fields").eqNullSafe(F.col("width"))
        malformed = _locate_malformed_lines(lines.filter(~well_formed), files)
        actions.append(
            partial(lake.quarantine(MALFORMED_LINES).overwrite, malformed, notes=notes)
        )
        lines = lines.filter(well_formed)
    actions.append(
        partial(bronze.overwrite, fields_to_columns(lines, columns), notes=notes)
    )
    run_concurrently(lake.spark, actions)
    return bronze


def rejected_files(lake: Lake) -> DataFrame:
    """Return the report files that were not loaded into bronze, with the rejection reason."""
    layouts = lake.control(FILE_LAYOUTS).read()
    return layouts.filter(F.col("status") != "ok").select(
        "file_id", "file_path", "status"
    )


def named_headers(headers_df: DataFrame) -> DataFrame:
    """Return one row per file and header, with its normalized column name and a collision flag."""

    def describe_header(header: Column, index: Column) -> Column:
        name = F.col("names")[index]
        other_name_count = F.array_size(F.array_remove("names", name))
        return F.struct(
            (index + 1).alias("position"),
            header.alias("header"),
            name.alias("column_name"),
            (F.array_size("names") - other_name_count > 1).alias("clash"),
        )

    return detect_file_layouts(headers_df).select(
        "file_id", F.inline(F.transform("headers", describe_header))
    )


def audit_files(files: LandedFiles) -> DataFrame:
    """Report each file's encoding, schema drift from the standard columns, and data line count."""
    expected = F.lit(list(REPORT_COLUMNS))
    audit_cols = {
        "encoding": F.col("encoding"),
        "missing_columns": F.sort_array(F.array_except(expected, "names")),
        "extra_columns": F.sort_array(F.array_except("names", expected)),
        "reordered": F.array_intersect("names", expected)
        != F.array_intersect(expected, "names"),
        "data_lines": F.array_size(F.filter("lines", delimited.is_data_line)).cast(
            "bigint"
        )
        - 1,
    }
    chunks = _decode_files(files.pieces, HEADER_NAMES).select(
        "file_id",
        "status",
        *(
            F.when(F.isnotnull("names"), expr).alias(name)
            for name, expr in audit_cols.items()
        ),
    )
    if files.one_piece_each:
        return chunks
    return chunks.groupBy(*chunks.columns[:-1]).agg(
        F.sum("data_lines").alias("data_lines")
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return the reports that are byte-for-byte duplicates of an earlier file (`original_id`).

    A load reads every duplicate, so their accesses are double-counted. Only checksums are shuffled.
    """
    checksums = filter_reports(files).select(
        "file_id",
        "file_path",
        "landed_at",
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )
    checksums = materialize(checksums, "checksums")
    original_id = F.min(F.struct("landed_at", "file_id"))["file_id"].alias(
        "original_id"
    )
    originals = checksums.groupBy("sha256").agg(
        original_id, F.count("*").alias("files")
    )
    return (
        join_null_safe(checksums, originals.filter(F.col("files") > 1), ["sha256"])
        .filter(F.col("file_id") != F.col("original_id"))
        .select("file_id", "file_path", "original_id", "size_bytes")
    )


def _decode_files(files: DataFrame, header_names: Mapping[str, str]) -> DataFrame:
    """Decode file `content` into `encoding`, `lines`, `headers`, `names` and `status` columns."""
    for name, expr in _decoding_expressions(tuple(header_names.items())).items():
        files = files.withColumn(name, expr)
    return files


@built_once
def _decoding_expressions(
    header_names: tuple[tuple[str, str], ...],
) -> Mapping[str, Column]:
    content = F.col("content")
    header_map = dict(header_names)
    has_collision = F.array_size(F.array_distinct("names")) < F.array_size("names")
    return {
        "encoding": F.when(delimited.is_utf8(content), "UTF-8").otherwise("Latin-1"),
        "lines": delimited.decode_lines(content),
        "headers": delimited.parse_header(F.get("lines", 0)),
        "names": F.transform(
            "headers", lambda header: delimited.column_name(header, header_map)
        ),
        "status": F.when(F.isnull("names"), "no_header")
        .when(has_collision, "clash")
        .otherwise("ok"),
    }


def _locate_malformed_lines(malformed: DataFrame, files: LandedFiles) -> DataFrame:
    line_no = F.col("row").cast("bigint") + 1
    if not files.one_piece_each:
        # Exclude the header and the trailing empty string that every non-final chunk decodes to.
        line_count = F.array_size(delimited.decode_lines(F.col("content"))) - 2
        file_window = Window.partitionBy("file_id").orderBy("piece")
        preceding_chunks = file_window.rowsBetween(Window.unboundedPreceding, -1)
        offsets = files.pieces.select(
            "file_id", "piece", line_count.alias("own_lines")
        ).select(
            "file_id",
            "piece",
            F.sum("own_lines").over(preceding_chunks).alias("lines_before"),
        )
        malformed = malformed.join(offsets, ["file_id", "piece"])
        line_no += F.coalesce("lines_before", F.lit(0))
    field_count = F.array_size("fields")
    return malformed.select(
        "file_id",
        line_no.alias("line_no"),
        F.when(field_count < F.col("width"), "short").otherwise("long").alias("reason"),
        field_count.alias("field_count"),
        "line",
    )


def _warn_of_rejected_files(lake: Lake) -> None:
    if rejected_count := rejected_files(lake).count():
        log.warning(
            "%d report files were rejected; see control/%s",
            rejected_count,
            FILE_LAYOUTS,
        )


def read_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        open_dataset(spark, data_dir, "landing_files"), "file_id"
    )


def read_landed_files(spark: SparkSession, data_dir: str) -> LandedFiles:
    return LandedFiles.from_rows(read_file_rows(spark, data_dir))


def landing_file_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which landed files are reports to load, based only on their file names."""
    name = base_name("file_path")
    return open_dataset(spark, data_dir, "landing_files").select(
        "file_id", name.alias("file_name"), is_report_name(name).alias("selected")
    )


def header_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the normalized column name for each report header and flag name collisions."""
    return named_headers(
        extract_report_headers(open_dataset(spark, data_dir, "landing_files"))
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each landed report's encoding, schema drift and line count before it is loaded."""
    return audit_files(read_landed_files(spark, data_dir))


def landing_file_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed reports that are byte-for-byte duplicates, which a load would double-count."""
    return find_duplicate_files(open_dataset(spark, data_dir, "landing_files"))


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports to a landing folder, load bronze, and return its standard columns."""
    lake = Lake.scratch(spark)
    landed = land_reports(read_file_rows(spark, data_dir), lake.landing_folder)
    listing = lake.control(LANDED_FILES).overwrite(landed).read()
    return (
        load_bronze(lake, LandedFiles.from_listing(listing))
        .read()
        .select(*REPORT_COLUMNS)
    )


def bronze_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze in strict mode and return lines quarantined for too few or too many fields."""
    lake = Lake.scratch(spark)
    load_bronze(lake, read_landed_files(spark, data_dir), strict=True)
    return lake.quarantine(MALFORMED_LINES).read()
