"""Tests for extracting archives into the landing folder."""

import os
import random
import zipfile
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lagoa.plans.extract import (
    archive_audit,
    archive_extract,
    land_archives,
    unlandable_members,
    unreadable_archives,
)
from lagoa.sources.archives import list_archives
from lagoa.sources.datasets import ARCHIVE_SCHEMA
from tests import plain_files
from tests.odd_data import write_datasets
from tests.support import START, assert_same_rows, make_df, report_name, make_zip

A, B, C, D = (report_name(lot) for lot in ("A", "B", "C", "D: 100% ação"))

LARGE_MEMBER = ("manual.pdf", random.Random(0).randbytes(3_000_000))

# Synthetic downloads; archives 5 to 8 are deliberately corrupted.
DOWNLOADS = [
    (
        1,
        2,
        make_zip(
            (A, b"latest"),
            (f"total/{B}", b"tied, lower id"),
            ("dados/", b""),
            LARGE_MEMBER,
        ),
    ),
    (
        2,
        2,
        make_zip(
            (B, b"tied, first"), (f"x/{B}", b"tied, last"), (report_name("Total"), b"1")
        ),
    ),
    (
        3,
        1,
        make_zip(
            (A, b"older"),
            (C, b"first"),
            (C, b""),
            (D, b"\xff"),
            ("leia-me.txt", b"note"),
        ),
    ),
    (4, 9, make_zip()),
    (5, 9, b"<html>503</html>"),
    (6, 9, make_zip((A, b"cut off"))[:-12]),
    (7, 9, b""),
    (
        8,
        9,
        make_zip(
            (A, b"fine"), ("note", b"sound"), compression=zipfile.ZIP_STORED
        ).replace(b"sound", b"wrong"),
    ),
]
ARCHIVES = [
    {
        "archive_id": archive_id,
        "fetched_at": START + timedelta(days),
        "content": content,
    }
    for archive_id, days, content in DOWNLOADS
]
EXPECTED_LANDED = {A: b"latest", B: b"tied, last", C: b"", D: b"\xff"}


def read_landing_contents(lake):
    return {
        path.name: path.read_bytes() for path in Path(lake.landing_folder).iterdir()
    }


def test_extracts_latest_readable_member_per_file_name(spark, lake):
    landed_df = land_archives(lake, make_df(spark, ARCHIVES, ARCHIVE_SCHEMA)).read()
    assert read_landing_contents(lake) == EXPECTED_LANDED
    assert_same_rows(
        landed_df.drop("file_path"), plain_files.expected_landed_listing(ARCHIVES)
    )
    assert sorted(row.archive_id for row in unreadable_archives(lake).collect()) == [
        5,
        6,
        7,
        8,
    ]


def test_overlong_file_name_is_reported_and_skipped(spark, lake):
    long_name = report_name("ç" * 150)
    archives_df = make_df(
        spark, [(1, START, make_zip((long_name, b"1"), (A, b"2")))], ARCHIVE_SCHEMA
    )
    land_archives(lake, archives_df)
    assert read_landing_contents(lake) == {A: b"2"}
    assert_same_rows(unlandable_members(lake), [(1, long_name, 1)])


def test_explicit_file_names_override_default_filter(spark, lake):
    archives_df = make_df(spark, ARCHIVES, ARCHIVE_SCHEMA)
    land_archives(lake, archives_df, file_names=[A, "leia-me.txt", "absent.csv"])
    assert read_landing_contents(lake) == {A: b"latest", "leia-me.txt": b"note"}


@pytest.mark.parametrize("share_bytes", [100, 1 << 24])
def test_extracts_archives_from_folder(spark, lake, tmp_path, monkeypatch, share_bytes):
    monkeypatch.setattr("lagoa.sources.archives.SHARE_BYTES", share_bytes)
    (tmp_path / "downloads").mkdir()
    for archive_id, days, content in DOWNLOADS:
        path = tmp_path / "downloads" / f"{archive_id}.zip"
        path.write_bytes(content)
        os.utime(path, (0, days * 86_400 + archive_id))
    land_archives(lake, list_archives(spark, str(tmp_path / "downloads")))
    assert read_landing_contents(lake) == EXPECTED_LANDED
    unreadable = sorted(
        Path(row.location).stem for row in unreadable_archives(lake).collect()
    )
    assert unreadable == ["5", "6", "7", "8"]


def test_extracts_sample_archives(spark, sample_dir):
    archives = pq.read_table(f"{sample_dir}/source_archives.parquet").to_pylist()
    assert_same_rows(
        archive_extract(spark, sample_dir),
        plain_files.expected_landed_listing(archives),
    )


def test_audit_reports_status_of_every_archive(spark, tmp_path):
    superseded = {
        "archive_id": 9,
        "fetched_at": START,
        "content": make_zip((A, b"oldest")),
    }
    data_dir = write_datasets(tmp_path, {"source_archives": [*ARCHIVES, superseded]})
    expected = [
        (1, "in_use", 2, 1, 6),
        (2, "in_use", 2, 1, 10),
        (3, "in_use", 4, 2, 1),
        (4, "no_report", 0, 0, 0),
        *((archive_id, "unreadable", 0, 0, 0) for archive_id in (5, 6, 7, 8)),
        (9, "superseded", 1, 0, 0),
    ]
    assert_same_rows(archive_audit(spark, data_dir), expected)
