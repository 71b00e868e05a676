"""Load, update and query a lake of broadband access reports.

Results are printed as one JSON object per line, or written to a folder with --output. The exit
code is 0 on success and 1 on any failure.
"""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from lagoa.jobs import get_report_registry, get_stream_registry
from lagoa.operators.star import InvalidStar, Star, write_star
from lagoa.plans.conformed import BrokenStar, load_conformed_star
from lagoa.plans.deliveries import restate_slices, upsert_lines
from lagoa.plans.gold import FACT
from lagoa.plans.lake import LAYERS, Lake
from lagoa.plans.load import TABLE_LAYERS, Load, NothingLanded, compute_table_totals
from lagoa.plans.refresh import refresh_gold
from lagoa.plans.reload import reload_changed
from lagoa.plans.silver import conform
from lagoa.serving.catalog import PREVIEW_ROWS, Catalog
from lagoa.serving.requests import TIME_LIMIT_SECONDS, answer_requests, request_results
from lagoa.serving.results import to_json_rows, write_result
from lagoa.serving.service import QueryService, RefusedStatement
from lagoa.session import build_session
from lagoa.sources.archives import list_archives
from lagoa.sources.datasets import ARCHIVE_SCHEMA, FEED_SCHEMA, REQUEST_SCHEMA
from lagoa.sources.tables import MissingTable, Table

log = logging.getLogger("lagoa")

_EXPECTED_FAILURES = (
    NothingLanded,
    MissingTable,
    RefusedStatement,
    InvalidStar,
    BrokenStar,
    AnalysisException,
)


def load(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Replace bronze, silver and gold from archives or from landed files."""
    run = Load(lake, **_load_settings(options))
    if options.landing:
        run.from_folder(options.landing, options.stop_after)
    else:
        run.from_archives(
            _read_archives(lake, options), options.file, options.stop_after
        )
    return compute_table_totals(lake)


def update(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Like load, but unpack and parse only the reports that are new or republished."""
    return reload_changed(
        lake, _read_archives(lake, options), **_load_settings(options)
    )


def conformed(lake: Lake, _: argparse.Namespace) -> None:
    """Add to gold a second star, whose totals equal silver's under any join."""
    load_conformed_star(lake, lake.silver().read())


def deliver(lake: Lake, options: argparse.Namespace) -> None:
    """Merge delivered lines into silver and refresh the affected months of gold."""
    lines = conform(lake.spark.read.schema(FEED_SCHEMA).parquet(options.feed))
    merge = upsert_lines if options.by_plan else restate_slices
    merge(lake, lines)
    log.info("rebuilt %d months of the fact", len(refresh_gold(lake)))


def stream(lake: Lake, options: argparse.Namespace) -> None:
    """Follow the report files or the Parquet files of rows that arrive in a folder."""
    get_stream_registry()[options.name](
        lake, options.inbox, options.interval
    ).awaitTermination()


def star(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Build a star from any flat table and a JSON specification."""
    spec = Star.from_dict(json.loads(Path(options.spec).read_text(encoding="utf-8")))
    write_star(
        spec, Table(lake.spark, options.source).read(), lake.gold, options.unique_fact
    )
    return tables(lake, options)


def tables(lake: Lake, _: argparse.Namespace) -> DataFrame:
    """List the served tables with their sizes."""
    return Catalog(lake.spark, lake.gold_folder).sizes()


def preview(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Show a few rows of a served table."""
    return Catalog(lake.spark, lake.gold_folder).preview(options.table, options.limit)


def sql(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Run one read-only query, SHOW TABLES or DESCRIBE over the served tables."""
    return QueryService(lake.spark, lake.gold_folder).query(options.statement)


def requests(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Answer a queue of SQL requests with their outcomes, or with their rows."""
    answer = request_results if options.rows else answer_requests
    queue = lake.spark.read.schema(REQUEST_SCHEMA).parquet(options.queue)
    return answer(QueryService(lake.spark, lake.gold_folder), queue, options.time_limit)


def report(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Run an audit, an analysis or a standard SQL report."""
    return get_report_registry()[options.name](lake)


def export(lake: Lake, options: argparse.Namespace) -> None:
    """Copy the served tables to another folder, in any format."""
    Catalog(lake.spark, lake.gold_folder).export(options.folder, options.format)


def status(lake: Lake, _: argparse.Namespace) -> DataFrame:
    """Show the load that wrote each table, and the leftover folders that nothing reads."""
    return lake.status()


def compact(lake: Lake, options: argparse.Namespace) -> None:
    """Rewrite a table that many small batches have been appended to."""
    lake.table(options.layer, options.table).compact()


def _read_archives(lake: Lake, options: argparse.Namespace) -> DataFrame:
    if options.archives:
        return list_archives(lake.spark, options.archives)
    return lake.spark.read.schema(ARCHIVE_SCHEMA).parquet(options.archive_table)


def _load_settings(options: argparse.Namespace) -> dict:
    names = ("load_id", "strict", "thousands_separator", "by_month", "unique_fact")
    return {name: value for name in names if (value := getattr(options, name, None))}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lagoa", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        sub.add_argument("root", help="the root folder of the lake")
        sub.add_argument(
            "--output", metavar="FOLDER", help="write the result to this new folder"
        )
        sub.add_argument(
            "--format", default="json", help="what to write: json, csv, parquet, ..."
        )
        sub.add_argument(
            "--ui", action="store_true", help="serve Spark's web page while running"
        )
        sub.set_defaults(run=run)
        return sub

    def loading(run: Callable):
        sub = command(run)
        sub.add_argument(
            "--thousands-separator", metavar="CHAR", help="understand it in speeds"
        )
        sub.add_argument(
            "--unique-fact", action="store_true", help="never repeat a fact group"
        )
        source = sub.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--archives", metavar="FOLDER", help="downloaded zip archives"
        )
        source.add_argument(
            "--archive-table", metavar="PARQUET", help="archives held as rows"
        )
        return sub, source

    sub, source = loading(load)
    source.add_argument(
        "--landing", metavar="FOLDER", help="report files, already unpacked"
    )
    sub.add_argument(
        "--file", action="append", help="unpack only this name; may be repeated"
    )
    sub.add_argument("--load-id", help="name the load; the same id again resumes it")
    sub.add_argument(
        "--stop-after", choices=TABLE_LAYERS, default=FACT, metavar="TABLE"
    )
    sub.add_argument(
        "--strict", action="store_true", help="quarantine bad lines and rows"
    )
    sub.add_argument(
        "--by-month", action="store_true", help="lay silver out for deliveries"
    )
    loading(update)
    command(conformed)

    sub = command(deliver)
    sub.add_argument("feed", help="Parquet file or folder of delivered lines")
    sub.add_argument(
        "--by-plan", action="store_true", help="replace plans, not whole slices"
    )

    sub = command(stream)
    sub.add_argument("name", choices=get_stream_registry())
    sub.add_argument("inbox")
    sub.add_argument(
        "--interval", help="keep running, e.g. '1 minute'; else stop when caught up"
    )

    sub = command(star)
    sub.add_argument(
        "spec", help="JSON file with the fields of lagoa.operators.star.Star"
    )
    sub.add_argument("source", help="path of the flat table")
    sub.add_argument(
        "--unique-fact", action="store_true", help="never repeat a fact group"
    )

    command(tables)
    sub = command(preview)
    sub.add_argument("table")
    sub.add_argument("--limit", type=int, default=PREVIEW_ROWS)
    command(sql).add_argument("statement")
    sub = command(requests)
    sub.add_argument("queue", help="Parquet file or folder of request_id and body")
    sub.add_argument(
        "--rows", action="store_true", help="give the results, not their sizes"
    )
    sub.add_argument(
        "--time-limit", type=float, default=TIME_LIMIT_SECONDS, metavar="SECONDS"
    )
    names = sorted(get_report_registry())
    command(report).add_argument(
        "name", choices=names, metavar="name", help=", ".join(names)
    )

    sub = command(export)
    sub.add_argument("folder")
    sub.set_defaults(format="parquet")
    command(status)
    sub = command(compact)
    sub.add_argument("layer", choices=LAYERS)
    sub.add_argument("table")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session("lagoa", {"spark.ui.enabled": str(options.ui).lower()})
    lake = Lake(spark, options.root, read_only=options.run in (report, status))
    try:
        result = options.run(lake, options)
        if result is not None and options.output:
            write_result(result, options.output, options.format)
        elif result is not None:
            for row in to_json_rows(result).toLocalIterator():
                print(row.row_json)
    except _EXPECTED_FAILURES as failure:
        log.error("%s: %s", type(failure).__name__, failure)
        return 1
    return 0
