"""Tests for incrementally reloading a lake from newer archives."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from lagoa.plans.bronze import rejected_files
from lagoa.plans.lake import SILVER_TABLE, Lake
from lagoa.plans.load import TABLE_LAYERS, Load, read_stored_tables
from lagoa.plans.reload import etl_reload_changed_files, reload_changed
from lagoa.sources.datasets import ARCHIVE_SCHEMA
from tests import plain_files
from tests.odd_data import write_datasets
from tests.support import (
    assert_same_rows,
    make_df,
    make_line,
    power_cut,
    make_report_file,
    report_name,
    make_zip,
)

EARLY = datetime(2026, 4, 7)
LATE = datetime(2026, 4, 8)
KEPT, REVISED, BROKEN, ADDED = map(report_name, "ABCD")

ARCHIVES = [
    (
        1,
        EARLY,
        make_zip(
            (KEPT, make_report_file(make_line(acessos=1))),
            (REVISED, b"Ano;Nota\n2024;x\n2024;y\n"),
            (BROKEN, make_report_file(make_line(mes=3, acessos=4))),
        ),
    ),
    (
        2,
        LATE,
        make_zip(
            (KEPT, make_report_file(make_line(acessos=1))),
            (REVISED, make_report_file(make_line(mes=2, acessos=20))),
            (BROKEN, b"Ano;Ano\n1;1\n"),
            (ADDED, b"Acessos;Lote\n5;a\n6;b\n"),
        ),
    ),
]


def assert_matches_full_load(lake, archives_df):
    reference_lake = Lake.scratch(lake.spark)
    Load(reference_lake).from_archives(archives_df)
    for actual_df, expected_df in zip(
        read_stored_tables(lake).values(), read_stored_tables(reference_lake).values()
    ):
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df, expected_df)


def test_reload_skips_unchanged_files_and_rerun_writes_nothing(spark, lake):
    archives_df = make_df(spark, ARCHIVES, ARCHIVE_SCHEMA)
    reload_changed(lake, archives_df.filter("archive_id = 1"))
    # Truncate the unchanged report to detect whether it is extracted or parsed again.
    Path(lake.landing_folder, KEPT).write_bytes(b"")

    reload_changed(lake, archives_df)
    assert Path(lake.landing_folder, KEPT).read_bytes() == b""
    assert [Path(row.file_path).name for row in rejected_files(lake).collect()] == [
        BROKEN
    ]
    assert_matches_full_load(lake, archives_df)

    def get_table_states():
        return [lake.table(layer, name).state() for name, layer in TABLE_LAYERS.items()]

    states_before = get_table_states()
    assert {row.action for row in reload_changed(lake, archives_df).collect()} == {
        "unchanged"
    }
    assert get_table_states() == states_before


def test_interrupted_reload_can_be_retried(spark, lake):
    archives_df = make_df(spark, ARCHIVES, ARCHIVE_SCHEMA)
    Load(lake).from_archives(archives_df.filter("archive_id = 1"))
    with power_cut(before_publishing=SILVER_TABLE):
        reload_changed(lake, archives_df)
    reload_changed(lake, archives_df)
    assert_matches_full_load(lake, archives_df)


def test_reload_reports_action_and_counts_per_file(spark, tmp_path):
    result_df = etl_reload_changed_files(
        spark, write_datasets(tmp_path, {"source_archives": ARCHIVES})
    )
    expected = [
        (KEPT, 2, "unchanged", 1, 1, 1),
        (REVISED, 2, "replaced", 2, 1, 20),
        (BROKEN, 2, "replaced", 1, 0, None),
        (ADDED, 2, "new", 0, 2, 11),
    ]
    assert_same_rows(result_df, expected)


def test_reload_of_sample_matches_reference(spark, sample_dir):
    archives = pq.read_table(f"{sample_dir}/source_archives.parquet").to_pylist()
    initial = plain_files.expected_landed_members(
        [row for row in archives if row["fetched_at"] < LATE]
    )

    def count_rows(member):
        return (
            len(plain_files.expected_bronze_rows([plain_files.Report.read(*member)]))
            if member
            else 0
        )

    def get_action(old, new):
        return "new" if not old else "unchanged" if old[1] == new[1] else "replaced"

    expected = [
        (
            name,
            member[0],
            get_action(initial.get(name), member),
            count_rows(initial.get(name)),
            count_rows(member),
        )
        for name, member in plain_files.expected_landed_members(archives).items()
    ]
    assert_same_rows(
        etl_reload_changed_files(spark, sample_dir).drop("total_acessos"), expected
    )


def test_reload_without_archives_returns_no_rows(spark, tmp_path):
    assert etl_reload_changed_files(spark, write_datasets(tmp_path, {})).collect() == []
