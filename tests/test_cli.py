"""End-to-end CLI tests, from downloaded archives to query results."""

import csv
import json
import os

import pyarrow.parquet as pq
import pytest

from lagoa.cli import main
from lagoa.sources.datasets import FEED_SCHEMA, REQUEST_SCHEMA
from tests.support import (
    make_arrow_table,
    make_feed_line,
    make_line,
    make_report_file,
    report_name,
    make_zip,
)

TOTALS_SQL = "SELECT sk_tempo, sum(total_acessos) AS total FROM fato_acessos GROUP BY 1 ORDER BY 1"


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command, *args, code=0):
        assert main([command, str(tmp_path / "lake"), *map(str, args)]) == code
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_load_deliver_and_query(run, tmp_path):
    downloads = tmp_path / "downloads"
    inbox = tmp_path / "inbox"
    downloads.mkdir()
    inbox.mkdir()
    report = make_report_file(make_line(mes=1, acessos=3), make_line(mes=2, acessos=4))
    (downloads / "reports.zip").write_bytes(make_zip((report_name(2024), report)))
    feed_table = make_arrow_table(
        [make_feed_line(1, 1, 0, mes=2, acessos=9)], FEED_SCHEMA
    )
    pq.write_table(feed_table, inbox / "1.parquet")

    load_summary = run("load", "--archives", downloads, "--by-month")
    assert [row["total_acessos"] for row in load_summary] == [
        None,
        7,
        None,
        None,
        None,
        None,
        7,
    ]
    assert len(run("tables")) == 5
    assert len(run("preview", "dim_tempo", "--limit", 1)) == 1

    run("stream", "revisions", inbox)
    assert [row["published_acessos"] for row in run("preview", "revision_alerts")] == [
        4
    ]

    run("deliver", inbox)
    totals = [{"sk_tempo": 202401, "total": 3}, {"sk_tempo": 202402, "total": 9}]
    assert run("sql", TOTALS_SQL) == totals
    assert [row["hhi"] for row in run("report", "concentration")] == [10_000, 10_000]
    assert [row["lost_acessos"] for row in run("report", "reconcile")] == [0, 0]
    assert run("report", "largest_holdings", "--output", tmp_path / "top") == []
    assert (
        sum(
            len(part.read_text().splitlines())
            for part in (tmp_path / "top").glob("part*")
        )
        == 2
    )


def test_requests_exports_and_status(spark, run, tmp_path):
    landing = tmp_path / "landing"
    queue = tmp_path / "queue.parquet"
    landing.mkdir()
    (landing / report_name(2024)).write_bytes(
        make_report_file(make_line(empresa='" A; ""B"""'))
    )
    for load_id in ("first", "second"):
        run("load", "--landing", landing, "--load-id", load_id)

    pq.write_table(
        make_arrow_table(
            [(1, json.dumps({"sql": TOTALS_SQL})), (2, "?")], REQUEST_SCHEMA
        ),
        queue,
    )
    statuses = {row["request_id"]: row["status"] for row in run("requests", queue)}
    assert statuses == {1: "ok", 2: "bad_request"}
    ok_row, error_row = sorted(
        run("requests", queue, "--rows"), key=lambda row: row["request_id"]
    )
    assert (error_row["row_no"], error_row["status"]) == (
        0,
        "bad_request",
    ) and error_row["message"]
    assert json.loads(ok_row["row_json"]) == {"sk_tempo": 202401, "total": 10}

    run("export", tmp_path / "plain")
    for folder in (tmp_path / "plain", tmp_path / "lake" / "gold"):
        assert pq.read_table(folder / "fato_acessos")["total_acessos"].to_pylist() == [
            10
        ]
    run("export", tmp_path / "text", "--format", "csv")
    (part,) = (tmp_path / "text" / "dim_empresa").glob("part*")
    providers = csv.DictReader(part.read_text().splitlines(), delimiter=";")
    assert [row["empresa"] for row in providers] == [' A; "B"']

    gold_status = [row for row in run("status") if row["layer"] == "gold"]
    assert [(row["load_id"], len(row["leftovers"])) for row in gold_status] == [
        ("second", 1)
    ] * 5


def test_streams_landing_folder_and_compacts_bronze(spark, run, lake, tmp_path):
    landing = tmp_path / "landing"
    (landing / "later").mkdir(parents=True)
    (landing / report_name("Total")).write_bytes(make_report_file(make_line(mes=9)))
    for month, folder in ((1, landing), (2, landing / "later")):
        (folder / report_name(2024)).write_bytes(make_report_file(make_line(mes=month)))
        # The second file to arrive has a modification time years earlier than the first.
        os.utime(folder / report_name(2024), (0, 1_700_000_000 // month))
        run("stream", "landing", landing)
    run("compact", "bronze", lake.bronze().name)
    run("stream", "landing", landing)
    assert len(lake.bronze().read().inputFiles()) == 1
    assert sorted(row.mes for row in lake.bronze().read().collect()) == ["1", "2"]


def test_incremental_update_and_conformed_star(run, tmp_path):
    downloads = tmp_path / "downloads"
    downloads.mkdir()
    for month in (1, 2):
        report = (report_name(month), make_report_file(make_line(mes=month)))
        (downloads / f"{month}.zip").write_bytes(make_zip(report))
        files = run("update", "--archives", downloads)
    actions = {row["file_name"]: row["action"] for row in files}
    assert actions == {report_name(1): "unchanged", report_name(2): "new"}
    run("conformed")
    assert run("sql", "SELECT sum(total_acessos) AS n FROM conformed_acessos") == [
        {"n": 20}
    ]
    assert len(run("sql", "SHOW TABLES")) == 10


def test_failures_return_exit_code_one(run, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / report_name("Total")).write_text("Ano\n2024\n")
    run("load", "--landing", tmp_path / "landing", code=1)
    run("load", "--archives", tmp_path / "landing", code=1)
    run("preview", "dim_tempo", code=1)
    run("sql", "DROP TABLE dim_tempo", code=1)
    assert run("tables") == []


def test_builds_star_schema_from_json_spec(spark, run, tmp_path):
    spark.range(10).selectExpr("id % 2 AS side", "id").write.parquet(
        str(tmp_path / "flat")
    )
    spec = {
        "name": "sums",
        "dimensions": [{"name": "sides", "key": "side", "attributes": ["side"]}],
        "grain": ["side"],
        "columns": ["side"],
        "measures": {"total": "sum(id)"},
    }
    (tmp_path / "spec.json").write_text(json.dumps(spec))
    run("star", tmp_path / "spec.json", tmp_path / "flat")
    assert [row["total"] for row in run("sql", "FROM sums ORDER BY side")] == [20, 25]
