"""Streaming results match batch results regardless of micro-batch boundaries or failures."""

import pyarrow.parquet as pq
import pytest

from lagoa.crosscheck import build_duckdb_statement
from lagoa.plans.bronze import FILE_LAYOUTS, load_bronze, rejected_files
from lagoa.plans.gold import access_star
from lagoa.plans.lake import SOURCE_FILE, drop_internal_columns
from lagoa.sources.datasets import FEED_SCHEMA, FILE_SCHEMA, REPORT_SCHEMA
from lagoa.sources.landing import LandedFiles
from lagoa.streaming import feed
from lagoa.streaming.files import append_files, follow_landing
from lagoa.streaming.runtime import append_idempotent, read_parquet_stream
from tests.odd_data import make_edge_case_feed, make_edge_case_lines
from tests.support import (
    START,
    make_arrow_table,
    assert_same_rows,
    database,
    make_feed_line,
    make_line,
    power_cut,
    make_report_file,
    report_name,
    make_silver_df,
    to_tuples,
)


class StreamHarness:
    """Writes rows to a source directory and runs a stream until all available input is processed."""

    def __init__(self, lake, folder, start_stream, schema=FEED_SCHEMA):
        self.lake = lake
        self.folder = folder / "inbox"
        self.stream = start_stream
        self.schema = schema
        self.folder.mkdir()

    def receive(self, rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(rows, self.schema), self.folder / f"{file_index}.parquet"
        )
        self.catch_up()

    def catch_up(self):
        source_df = read_parquet_stream(self.lake.spark, str(self.folder), self.schema)
        self.stream(self.lake, source_df).awaitTermination()


def load_lines(lake, lines):
    silver_df = lake.silver().overwrite(make_silver_df(lake.spark, lines)).read()
    lake.gold("dim_empresa").overwrite(access_star().members(silver_df)["dim_empresa"])


@pytest.mark.parametrize(
    ("stream", "layer", "table", "statement"),
    [
        (feed.append_lines, "silver", feed.DELIVERED_LINES, "stream_silver_append"),
        (feed.track_totals, "gold", feed.LIVE_TOTALS, "stream_totals_upsert"),
        (feed.monitor_days, "gold", feed.DAILY_VOLUME, "stream_daily_windows"),
        (feed.watch_revisions, "gold", feed.REVISION_ALERTS, "stream_revision_alerts"),
        (feed.extend_providers, "gold", "dim_empresa", "stream_new_dimension_members"),
    ],
)
def test_out_of_order_feed_matches_batch_after_crashes(
    spark, lake, tmp_path, stream, layer, table, statement
):
    bronze_lines = make_edge_case_lines(300, seed=7)
    feed_lines = make_edge_case_feed(bronze_lines, 300, seed=8)
    load_lines(lake, bronze_lines)
    harness = StreamHarness(lake, tmp_path, stream)

    harness.receive(feed_lines[:100])
    with power_cut(before_publishing=table):
        harness.receive(feed_lines[100:200])
    harness.catch_up()
    with power_cut(after_publishing=table):
        harness.receive(feed_lines[200:300])
    harness.receive(feed_lines[250:] + feed_lines[:50])

    expected = database(
        acessos_bronze=make_arrow_table(bronze_lines, REPORT_SCHEMA),
        acessos_feed=make_arrow_table(feed_lines, FEED_SCHEMA),
    ).sql(build_duckdb_statement(statement))
    added_only = stream is feed.extend_providers
    actual_df = (
        feed.read_added_providers(lake)
        if added_only
        else lake.table(layer, table).read()
    )
    assert expected.fetchall()
    assert_same_rows(actual_df.select(*expected.columns), expected.fetchall())


def test_later_record_retracts_revision_alert(lake, tmp_path):
    load_lines(lake, [make_line(acessos=100)])
    harness = StreamHarness(lake, tmp_path, feed.watch_revisions)
    harness.receive([make_feed_line(1, 1, 0, acessos=49)])
    assert to_tuples(
        lake.gold(feed.REVISION_ALERTS).read().select("delivered_acessos")
    ) == [(49,)]
    harness.receive([make_feed_line(2, 1, 0, acessos=1)])
    assert to_tuples(lake.gold(feed.REVISION_ALERTS).read()) == []


def test_extend_providers_inserts_only_new_members(lake, tmp_path):
    load_lines(lake, [make_line(empresa=None)])
    harness = StreamHarness(lake, tmp_path, feed.extend_providers)
    harness.receive(
        [make_feed_line(1, 1, 5, empresa=None), make_feed_line(2, 1, 5, empresa="Nova")]
    )
    harness.receive([make_feed_line(3, 2, 0, empresa="Nova")])
    members_df = drop_internal_columns(lake.gold("dim_empresa").read())
    assert members_df.columns == [
        "cnpj",
        "empresa",
        "grupo_economico",
        "porte_prestadora",
    ]
    assert_same_rows(members_df.select("empresa"), [(None,), ("Nova",)])
    assert to_tuples(feed.read_added_providers(lake).select("first_received_at")) == [
        (START,)
    ]
    state_before = lake.gold("dim_empresa").state()
    harness.receive([make_feed_line(4, 3, 9, empresa="Nova")])
    assert lake.gold("dim_empresa").state() == state_before


def test_append_files_loads_exactly_once_and_evolves_bronze_schema(lake, tmp_path):
    contents = [
        b"Ano\n1\n1\n",
        b"_file_id;Ano\nx;2\n",
        b"Ano;Ano\n3;3\n",
        b"Ano\n1\n1\n",
    ]
    files = [(n, report_name(1), START, content) for n, content in enumerate(contents)]
    harness = StreamHarness(lake, tmp_path, append_files, FILE_SCHEMA)
    harness.receive(files[:1] * 2)
    with power_cut(before_publishing=FILE_LAYOUTS):
        harness.receive(files[:3])
    harness.receive(files)
    assert_same_rows(
        lake.bronze().read().select(SOURCE_FILE, "ano", "_file_id"),
        [(0, "1", None), (0, "1", None), (1, "2", "x"), (3, "1", None), (3, "1", None)],
    )
    assert to_tuples(rejected_files(lake).select("file_id", "status")) == [(2, "clash")]


def test_follow_landing_skips_loaded_files_and_rejects_empty_files(
    spark, lake, tmp_path
):
    folder = tmp_path / "landing 100%"
    folder.mkdir()

    def run_stream():
        follow_landing(lake, str(folder), piece_bytes=300).awaitTermination()

    (folder / report_name("a ç")).write_bytes(make_report_file(make_line(acessos=0)))
    load_bronze(lake, LandedFiles.from_folder(spark, str(folder)))
    (folder / report_name("b")).write_bytes(
        make_report_file(*(make_line(acessos=n) for n in range(1, 30)))
    )
    with power_cut(before_publishing=FILE_LAYOUTS):
        run_stream()
    run_stream()
    (folder / report_name("empty")).write_bytes(b"")
    run_stream()
    assert_same_rows(
        lake.bronze().read().select("acessos"), [(str(n),) for n in range(30)]
    )
    assert to_tuples(rejected_files(lake).select("status")) == [("no_header",)]


@pytest.mark.parametrize(
    ("stream", "table"),
    [(feed.track_totals, feed.LIVE_TOTALS), (feed.extend_providers, "dim_empresa")],
)
def test_single_record_rewrites_only_one_bucket(lake, tmp_path, stream, table):
    load_lines(lake, [make_line()])
    harness = StreamHarness(lake, tmp_path, stream)
    harness.receive([make_feed_line(n, n, 5, cnpj=n) for n in range(60)])
    versions_before = lake.gold(table).state().stamps
    harness.receive([make_feed_line(99, 99, 6, cnpj=99)])
    (bucket,) = lake.gold(table).state().partitions_changed_since(versions_before)
    assert lake.gold(table).read({bucket}).count() < 40


def test_append_idempotent_raises_after_checkpoint_reset(spark, lake):
    for batch_id in (0, 1, 1):
        append_idempotent(lake.bronze(), spark.range(1), "stream", batch_id)
    with pytest.raises(RuntimeError, match="ahead of the checkpoint"):
        append_idempotent(lake.bronze(), spark.range(1), "stream", 0)
    assert lake.bronze().read().count() == 2
