"""Tests for the full load: output, reruns, and resuming after a stop or failure."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lagoa.crosscheck import build_duckdb_statement
from lagoa.model import REPORT_COLUMNS
from lagoa.plans import load
from lagoa.plans.gold import DIMENSIONS, FACT
from lagoa.plans.lake import BRONZE_TABLE, SILVER_TABLE
from lagoa.plans.load import Load, NothingLanded
from lagoa.sources.datasets import ARCHIVE_SCHEMA, REPORT_SCHEMA
from tests import plain_files
from tests.odd_data import write_datasets
from tests.support import (
    START,
    make_arrow_table,
    assert_matches_crosscheck,
    assert_same_rows,
    database,
    make_df,
    make_line,
    power_cut,
    make_report_file,
    report_name,
    fetch_crosscheck_rows,
    to_tuples,
    make_zip,
)

GOLD_TABLES = (*DIMENSIONS, FACT)


def make_archive_df(spark, batch, *lines):
    content = make_zip((report_name(batch), make_report_file(*lines)))
    return make_df(spark, [(1, START, content)], ARCHIVE_SCHEMA)


def get_table_versions(lake):
    tables = {
        name: lake.table(layer, name) for name, layer in load.TABLE_LAYERS.items()
    }
    return {
        name: table.state().stamps for name, table in tables.items() if table.exists()
    }


def fact_totals(lake):
    return to_tuples(lake.gold(FACT).read().select("sk_tempo", "total_acessos"))


def make_reference_database(sample_dir, reports):
    bronze = make_arrow_table(plain_files.expected_bronze_rows(reports), REPORT_SCHEMA)
    return database(sample_dir, acessos_bronze=bronze)


@pytest.fixture(scope="module")
def sample_reports(sample_dir):
    files = pq.read_table(f"{sample_dir}/landing_files.parquet").to_pylist()
    return plain_files.read_reports(files)


def test_full_load_of_sample_matches_reference_fact(spark, sample_dir):
    archives = pq.read_table(f"{sample_dir}/source_archives.parquet").to_pylist()
    landed = plain_files.expected_landed_members(archives).values()
    reports = [plain_files.Report.read(*member) for member in landed]
    fact_df = load.etl_full_run(spark, sample_dir)
    assert_matches_crosscheck(
        fact_df, make_reference_database(sample_dir, reports), FACT
    )


def test_resumed_load_of_sample_matches_reference_totals(
    spark, sample_dir, sample_reports
):
    connection = make_reference_database(sample_dir, sample_reports)
    silver = fetch_crosscheck_rows(connection, "silver_load")
    fact = fetch_crosscheck_rows(connection, FACT)
    expected = [
        ("bronze", BRONZE_TABLE, len(silver), None),
        ("silver", SILVER_TABLE, len(silver), sum(row[-2] or 0 for row in silver)),
        *(
            ("gold", name, len(fetch_crosscheck_rows(connection, name)), None)
            for name in DIMENSIONS
        ),
        ("gold", FACT, len(fact), sum(row[6] or 0 for row in fact)),
    ]
    assert_same_rows(load.etl_resume_after_stop(spark, sample_dir), expected)


def test_describe_layers_covers_every_column(spark, sample_dir, sample_reports):
    connection = make_reference_database(sample_dir, sample_reports)
    relations = {
        BRONZE_TABLE: connection.sql("FROM acessos_bronze"),
        SILVER_TABLE: connection.sql(build_duckdb_statement("silver_load")),
        **{name: connection.sql(build_duckdb_statement(name)) for name in GOLD_TABLES},
    }
    spark_types = {"VARCHAR": "string", "INTEGER": "int"}
    expected = [
        (
            table,
            name,
            spark_types.get(dtype, dtype.lower()),
            len(values) - values.count(None),
        )
        for table, rel in relations.items()
        for name, dtype, values in zip(
            rel.columns, map(str, rel.types), zip(*rel.fetchall())
        )
    ]
    accepted = [report for report in sample_reports if report.status == "ok"]
    extra_columns = {name for report in accepted for name in report.names} - set(
        REPORT_COLUMNS
    )
    assert extra_columns
    for name in extra_columns:
        non_null_count = sum(
            value is not None
            for (value,) in plain_files.expected_bronze_rows(accepted, [name])
        )
        expected += [
            (table, name, "string", non_null_count)
            for table in (BRONZE_TABLE, SILVER_TABLE)
        ]
    assert_same_rows(load.describe_layers(spark, sample_dir), expected)


def test_source_headers_do_not_collide_with_metadata_columns(spark, tmp_path):
    content = b"_Month;-Year;_file_id;lake-month;Lake File\n1;2;3;4;5\n"
    data_dir = write_datasets(
        tmp_path, {"landing_files": [(1, report_name(1), START, content)]}
    )
    profile_df = load.describe_layers(spark, data_dir).filter("filled_rows > 0")
    names = ["_month", "_year", "_file_id", "lake_month", "lake_file"]
    tables = (BRONZE_TABLE, SILVER_TABLE)
    assert_same_rows(
        profile_df, [(table, name, "string", 1) for table in tables for name in names]
    )


def test_new_load_overwrites_tables_and_ignores_stale_files(spark, lake):
    Load(lake).from_archives(make_archive_df(spark, "old", make_line(mes=1, acessos=5)))
    Load(lake).from_archives(
        make_archive_df(spark, "new: 100%", make_line(mes=2), make_line(mes=2))
    )
    assert (Path(lake.landing_folder) / report_name("old")).exists()
    assert fact_totals(lake) == [(202402, 20)]

    versions_before = get_table_versions(lake)
    with pytest.raises(NothingLanded):
        Load(lake).from_archives(make_archive_df(spark, "Total", make_line()))
    assert get_table_versions(lake) == versions_before


def test_full_load_without_reports_returns_empty_fact(spark, tmp_path, caplog):
    data_dir = write_datasets(tmp_path, {})
    assert_matches_crosscheck(
        load.etl_full_run(spark, data_dir), database(data_dir), FACT
    )
    assert "the load failed" in caplog.text


def test_resumed_load_skips_completed_tables(spark, lake):
    archives_df = make_archive_df(spark, 1, make_line())
    built = Load(lake, "monday").from_archives(archives_df, stop_after="dim_geo")
    assert (
        built
        == list(get_table_versions(lake))
        == [BRONZE_TABLE, SILVER_TABLE, "dim_tempo", "dim_geo"]
    )
    versions_at_stop = get_table_versions(lake)
    assert Load(lake, "monday").from_archives(archives_df) == [
        "dim_empresa",
        "dim_tecnologia",
        FACT,
    ]
    assert Load(lake, "monday").from_archives(archives_df) == []
    assert get_table_versions(lake) | versions_at_stop == get_table_versions(lake)
    assert fact_totals(lake) == [(202401, 10)]


@pytest.mark.parametrize(
    ("victim", "redone"),
    [
        ("dim_empresa", ["dim_empresa", FACT]),
        ("invalid_rows", [SILVER_TABLE, *GOLD_TABLES]),
    ],
)
def test_resumed_load_rebuilds_partially_written_table(spark, lake, victim, redone):
    archives_df = make_archive_df(spark, 1, make_line(), make_line(uf="XX"))
    run = Load(lake, strict=True)
    with power_cut(before_publishing=victim):
        run.from_archives(archives_df)
    assert list(Path(lake.root).glob(f"*/_work/{victim}/*/new/*.parquet"))
    assert run.from_archives(archives_df) == redone
    assert fact_totals(lake) == [(202401, 10)]
