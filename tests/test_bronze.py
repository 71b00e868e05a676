"""Tests for bronze ingestion, checked against a pure-Python reference reader."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lagoa.model import REPORT_COLUMNS
from lagoa.plans import bronze
from lagoa.plans.lake import SOURCE_FILE
from lagoa.plans.silver import load_silver
from lagoa.sources.datasets import FILE_SCHEMA
from lagoa.sources.landing import LandedFiles
from lagoa.streaming.files import stream_landing_to_bronze
from tests import plain_files
from tests.odd_data import write_datasets
from tests.support import (
    HEADER,
    START,
    assert_same_rows,
    make_df,
    make_line,
    make_report_file,
    report_name,
    to_tuples,
)

# Synthetic test files, some with deliberately corrupted bytes.
CONTENTS = [
    make_report_file(
        make_line(), make_line(), make_line(empresa='"Alfa; Beta"', uf="")
    ),
    b"\xef\xbb\xbf" + make_report_file(make_line(mes=2)).replace(b"\n", b"\r\n"),
    make_report_file(make_line(mes=3)).decode().encode("latin-1"),
    f"{HEADER}\n{HEADER}\n".encode(),
    HEADER.encode(),
    b"",
    b"\r\nAno\n2024\n",
    b"\xef\xbb\xbf \t\nAno\n",
    b"Ano;ano \n1;2\n",
    b"UF;Ano\nCE;2024\n\n \t\r\nSP\nRS;2023;x\nBA;;\n;\n RJ ; 1 ",
    b"Empresa;Ano\nbad \xff\xe2\x82 bytes;1\nlone\rreturn;2\n\xef\xbb\xbfmark;3\n",
    b'"Ano";"Empresa"\r\n"1";"say ""hi""; twice"\r\n"";""\r\n"2";a"b;c"d\r\n',
    "Âmbito; Situação-Cadastral ;MÊS;a.b;c`d;file_id;line;fields;\n1;2;3;4;5;6;7;8;9\n".encode(),
    b"Empresa\n" + b'"' + b"x;" * 40_000 + b'"\n\xc2\xa0\n',
]

FILES = [
    {
        "file_id": n,
        "file_path": f"{n}/{report_name(1)}",
        "landed_at": START,
        "content": content,
    }
    for n, content in enumerate(CONTENTS)
] + [
    {
        "file_id": 99,
        "file_path": report_name("Total"),
        "landed_at": START,
        "content": b"X\n1\n",
    }
]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    files = FILES if request.param == "odd" else []
    return write_datasets(tmp_path_factory.mktemp("files"), {"landing_files": files})


@pytest.fixture(scope="module")
def reports(data_dir):
    return plain_files.read_reports(
        pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist()
    )


def test_bronze_contains_all_data_lines(spark, data_dir, reports):
    assert_same_rows(
        bronze.bronze_load(spark, data_dir), plain_files.expected_bronze_rows(reports)
    )


def test_normalizes_headers(spark, data_dir, reports):
    expected = [row for report in reports for row in report.named_headers()]
    assert_same_rows(bronze.header_normalization(spark, data_dir), expected)


def test_audit_describes_each_file(spark, data_dir, reports):
    expected = [report.audit() for report in reports]
    assert_same_rows(bronze.landing_file_audit(spark, data_dir), expected)


def test_quarantines_malformed_lines(spark, data_dir, reports):
    expected = [row for report in reports for row in report.malformed()]
    assert_same_rows(bronze.bronze_line_quarantine(spark, data_dir), expected)


def test_streaming_load_matches_batch_load(spark, data_dir, reports):
    expected = [
        (r.file_id, *row)
        for r in reports
        for row in plain_files.expected_bronze_rows([r])
    ]
    assert_same_rows(stream_landing_to_bronze(spark, data_dir), expected)


def test_extra_columns_propagate_to_silver_and_rejected_files_are_reported(spark, lake):
    table = bronze.load_bronze(
        lake, LandedFiles.from_rows(make_df(spark, FILES, FILE_SCHEMA))
    )
    extra_columns = [
        "",
        "a.b",
        "c`d",
        "fields",
        "file_id",
        "line",
        "situacao_cadastral",
        "âmbito",
    ]
    columns = [*REPORT_COLUMNS, *extra_columns]
    assert table.read().columns == [*columns, SOURCE_FILE]
    expected = plain_files.expected_bronze_rows(
        plain_files.read_reports(FILES), columns
    )
    assert_same_rows(table.read().drop(SOURCE_FILE), expected)
    assert (
        load_silver(lake, table.read(), by_month=True).read().columns[16:24]
        == extra_columns
    )
    assert_same_rows(
        bronze.rejected_files(lake).select("file_id", "status"),
        [(5, "no_header"), (6, "no_header"), (7, "no_header"), (8, "clash")],
    )


def test_thousands_of_headerless_files_do_not_block_valid_file(spark):
    contents = [
        make_report_file(make_line()),
        *(f"a{n};b{n}\n".encode() for n in range(5_001)),
    ]
    rows = [(n, report_name(n), START, content) for n, content in enumerate(contents)]
    files = LandedFiles.from_rows(make_df(spark, rows, FILE_SCHEMA))
    assert (
        len(bronze.get_bronze_columns(bronze.detect_file_layouts(files.heads)))
        == 16 + 10_002
    )
    (only_line,) = bronze.split_lines(files).collect()
    assert (only_line.places, only_line.further) == (list(range(16)), {})


def test_strict_mode_loads_or_quarantines_every_line(spark, lake):
    files = LandedFiles.from_rows(make_df(spark, FILES, FILE_SCHEMA))
    loaded_count = bronze.load_bronze(lake, files, strict=True).read().count()
    quarantined_count = lake.quarantine(bronze.MALFORMED_LINES).read().count()
    assert quarantined_count == 3
    assert loaded_count + quarantined_count == len(
        plain_files.expected_bronze_rows(plain_files.read_reports(FILES))
    )


def test_accepts_custom_header_mapping(spark, lake):
    files_df = make_df(
        spark, [(1, report_name(1), START, b"Year;UF\n2024;CE\n")], FILE_SCHEMA
    )
    table = bronze.load_bronze(
        lake, LandedFiles.from_rows(files_df), header_names={"Year": "ano"}
    )
    assert to_tuples(table.read().select("ano", "uf")) == [("2024", "CE")]


@pytest.mark.parametrize("piece_bytes", [7, 150, 1 << 20])
def test_folder_load_is_independent_of_split_size(spark, lake, tmp_path, piece_bytes):
    folder = tmp_path / "landing 100%"
    for file in FILES:
        (folder / file["file_path"]).parent.mkdir(parents=True, exist_ok=True)
        (folder / file["file_path"]).write_bytes(file["content"])
    files = LandedFiles.from_folder(spark, str(folder), piece_bytes)
    id_map = {
        row.file_id: int(Path(row.file_path).parent.name)
        for row in files.heads.collect()
    }
    reports = plain_files.read_reports(FILES)

    def remap_file_ids(df):
        return [(id_map[file_id], *rest) for file_id, *rest in df.collect()]

    bronze_df = bronze.load_bronze(lake, files).read().select(*REPORT_COLUMNS)
    assert_same_rows(bronze_df, plain_files.expected_bronze_rows(reports))
    assert_same_rows(
        remap_file_ids(bronze.audit_files(files)),
        [report.audit() for report in reports],
    )
    bronze.load_bronze(lake, files, strict=True)
    assert_same_rows(
        remap_file_ids(lake.quarantine(bronze.MALFORMED_LINES).read()),
        [row for report in reports for row in report.malformed()],
    )


@pytest.mark.parametrize("piece_bytes", [7, 150])
def test_from_rows_splits_large_files_across_partitions(spark, lake, piece_bytes):
    files = LandedFiles.from_rows(
        make_df(spark, FILES, FILE_SCHEMA).coalesce(1), piece_bytes
    )
    reports = plain_files.read_reports(FILES)
    partitions_df = (
        files.pieces.filter("file_id = 13")
        .selectExpr("spark_partition_id()")
        .distinct()
    )
    assert partitions_df.count() > 1
    assert_same_rows(bronze.audit_files(files), [report.audit() for report in reports])
    loaded_count = bronze.load_bronze(lake, files, strict=True).read().count()
    malformed = [row for report in reports for row in report.malformed()]
    assert_same_rows(lake.quarantine(bronze.MALFORMED_LINES).read(), malformed)
    assert loaded_count + len(malformed) == len(
        plain_files.expected_bronze_rows(reports)
    )
