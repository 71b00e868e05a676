"""Tests for listing, previewing and querying served tables, and for rejecting invalid requests."""

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lagoa.crosscheck import build_duckdb_statement
from lagoa.model import REPORT_COLUMNS
from lagoa.plans.gold import DIMENSIONS, FACT
from lagoa.plans.lake import MONTH
from lagoa.serving import catalog, discovery, in_place, requests
from lagoa.serving.catalog import Catalog
from lagoa.serving.results import iterate_rows, write_json_lines
from lagoa.serving.service import QueryService
from lagoa.sources.datasets import REQUEST_SCHEMA
from lagoa.sources.tables import MissingTable, Table
from tests.support import assert_same_rows, database, executed_plan, make_df, to_tuples

# Maps each statement to its expected (row count, column count).
ACCEPTED_STATEMENTS = {
    "SELECT * FROM towns": (3, 2),
    "select TOWNS.id from Towns order by 1 ; -- done; really": (3, 1),
    "/* a; b; */ SELECT id, id FROM towns -- DROP TABLE towns;;": (3, 2),
    "SELECT `name` FROM `towns` WHERE name LIKE '%;%;%'": (1, 1),
    "SELECT * FROM (SELECT 1 AS numeric) t": (1, 1),
    "WITH starts_with(a) AS (SELECT 1) SELECT * FROM starts_with": (1, 1),
    "/* a /* b */ c; */ SELECT id FROM towns;": (3, 1),
    r"SELECT id FROM plain WHERE string(id) RLIKE r'^\d{2}$'": (2, 1),
    "SELECT 1 FROM towns a, towns b WHERE a.id = b.id": (3, 1),
    "SELECT 1 FROM towns WHERE length('FROM towns') = 10": (3, 1),
    "WITH towns AS (SELECT 1 AS one) SELECT * FROM towns": (1, 1),
    "WITH RECURSIVE n(i) AS (SELECT 1 UNION ALL SELECT i + 1 FROM n WHERE i < 3) FROM n": (
        3,
        1,
    ),
    "SELECT (SELECT max(id) FROM towns), map(1, 2), NULL": (1, 3),
    "SELECT * FROM nothing JOIN towns USING (id) ORDER BY id": (0, 2),
    "SELECT * FROM towns LIMIT 0": (0, 2),
    "SELECT r'C:\\' AS path, 'it''s; fine;' AS remark": (1, 2),
    "VALUES (1), (1)": (2, 1),
}

# The attack payloads here are synthetic test data. {gold} and {trace} are path placeholders.
REJECTED_STATEMENTS = [
    "",
    "-- only a comment",
    "How many towns are there?",
    "towns",
    "SELECT missing FROM towns",
    "SELECT * FROM missing",
    "SELECT 1 / (id - 2) FROM towns",
    "SELECT CAST(name AS INT) FROM towns",
    "SELECT 1; SELECT 2",
    "SELECT 1;;",
    "SELECT id FROM towns) a JOIN (SELECT 1",
    "DROP VIEW towns",
    "CREATE OR REPLACE TEMP VIEW towns AS SELECT 1",
    "CREATE TABLE copy LOCATION '{trace}' AS SELECT * FROM towns",
    "INSERT INTO towns VALUES (9, 'x')",
    "WITH t AS (SELECT * FROM towns) INSERT INTO towns SELECT * FROM t",
    "FROM towns INSERT INTO towns SELECT *",
    "INSERT OVERWRITE DIRECTORY '{trace}' USING parquet SELECT 1",
    "EXECUTE IMMEDIATE 'DROP VIEW towns'",
    "BEGIN DROP VIEW towns; END",
    "SET spark.sql.runSQLOnFiles = true",
    "SHOW TABLES",
    "EXPLAIN SELECT 1",
    "SELECT * FROM parquet.`{gold}/plain`",
    "SELECT * FROM callers_view",
    "SELECT * FROM global_temp.shared_view",
    "SELECT * FROM catalog_table",
    "SELECT * FROM IDENTIFIER('catalog' || '_table')",
    "SELECT * FROM towns WHERE id IN (SELECT id FROM default.catalog_table)",
    "SELECT TRANSFORM (id) USING 'touch {trace}' FROM towns",
    "SELECT reflect('java.lang.System', 'getProperty', 'user.home')",
]

BAD_BODIES = [
    None,
    "",
    '{"sql": "SELECT 1"',
    '{"sql": "SELECT 1"} x',
    '{"sql": "SELECT 1", "x": NaN}',
    '["SELECT 1"]',
    '{"SQL": "SELECT 1"}',
    '{"sql": 1}',
    '{"sql": null}',
]


@pytest.fixture(scope="module")
def gold(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("gold")
    towns = [(1, 'São "A"; B;\n', 7), (2, None, 7), (3, "", 8)]
    towns_df = make_df(spark, towns, f"id int, name string, `{MONTH}` int")
    Table(spark, f"{folder}/towns").overwrite(towns_df, MONTH)
    Table(spark, f"{folder}/nothing").overwrite(spark.range(0))
    spark.range(12).write.parquet(f"{folder}/plain")
    (folder / "half_written" / "_temporary").mkdir(parents=True)
    (folder / "notes.txt").write_text("not a table")
    return str(folder)


@pytest.fixture
def unserved_data(spark):
    spark.range(1).createTempView("callers_view")
    spark.range(1).createGlobalTempView("shared_view")
    spark.range(1).write.saveAsTable("catalog_table")
    yield
    spark.catalog.dropTempView("callers_view")
    spark.catalog.dropGlobalTempView("shared_view")
    spark.sql("DROP TABLE catalog_table")


@pytest.fixture(scope="module")
def sample_gold(sample_dir):
    connection = database(sample_dir)
    for name in (FACT, *DIMENSIONS):
        connection.execute(f"CREATE TABLE {name} AS {build_duckdb_statement(name)}")
    return connection


def queue(spark, bodies):
    return make_df(spark, list(enumerate(bodies)), REQUEST_SCHEMA)


def body(statement):
    return json.dumps({"sql": statement})


def test_catalog_lists_only_committed_tables(spark, gold):
    expected = [("nothing", 1, 0), ("plain", 1, 12), ("towns", 2, 3)]
    assert_same_rows(Catalog(spark, gold).sizes(), expected)
    assert to_tuples(Catalog(spark, f"{gold}/absent").sizes()) == []


def test_preview_applies_limit_and_rejects_unknown_tables(spark, gold):
    gold_catalog = Catalog(spark, gold)
    assert [
        gold_catalog.preview(*args).count() for args in (["plain"], ["PLAIN", 4])
    ] == [10, 4]
    for name in ("../gold/towns", "half_written", "towns; DROP VIEW towns"):
        with pytest.raises(MissingTable):
            gold_catalog.preview(name)


def test_only_single_read_only_queries_are_accepted(
    spark, gold, unserved_data, tmp_path
):
    canary_path = tmp_path / "trace"
    files_before = sorted(Path(gold).rglob("*"))
    rejected = (
        statement.format(gold=gold, trace=canary_path)
        for statement in REJECTED_STATEMENTS
    )
    expected = {
        **dict.fromkeys(map(body, rejected), ("error", None, None)),
        **dict.fromkeys(BAD_BODIES, ("bad_request", None, None)),
        **{
            body(statement): ("ok", *shape)
            for statement, shape in ACCEPTED_STATEMENTS.items()
        },
    }
    bodies = list(expected)
    service = QueryService(spark, gold, discovery=False)
    responses = requests.answer_requests(service, queue(spark, bodies)).collect()
    assert {bodies[row.request_id]: row[1:4] for row in responses} == expected
    assert all((row.message is None) == (row.status == "ok") for row in responses)
    assert not canary_path.exists()
    assert sorted(Path(gold).rglob("*")) == files_before
    assert not spark.catalog.tableExists("towns")
    assert spark.catalog.functionExists("reflect")


def test_only_served_tables_can_be_discovered(spark, gold, unserved_data):
    service = QueryService(spark, gold)
    assert to_tuples(service.query(" show Tables ;")) == [
        ("nothing",),
        ("plain",),
        ("towns",),
    ]
    for statement in ("DESCRIBE towns", "desc table `TOWNS`; -- please"):
        assert to_tuples(service.query(statement)) == [
            ("id", 1, "int"),
            ("name", 2, "string"),
        ]
    for name in ("catalog_table", "global_temp.shared_view", "absent"):
        with pytest.raises(MissingTable, match=name):
            service.query(f"DESCRIBE {name}")


def test_running_service_detects_overwritten_and_new_tables(spark, lake):
    lake.gold("first").overwrite(spark.range(1))
    service = QueryService(spark, lake.gold_folder)
    lake.gold("first").overwrite(spark.range(2).toDF("n"))
    lake.gold("second").overwrite(spark.range(3))
    assert to_tuples(service.query("SELECT count(n) FROM first, second")) == [(6,)]


def test_hints_are_ignored(spark, gold):
    result_df = QueryService(spark, gold).query(
        "SELECT /*+ REPARTITION(1) */ * FROM plain"
    )
    assert "Exchange" not in executed_plan(result_df)


def test_timeout_cancels_only_the_slow_request(spark, gold):
    slow_request = body("SELECT max(hash(id)) FROM range(0, 1000000000000000, 1, 1)")
    requests_df = queue(spark, [slow_request, body("FROM towns")])
    responses_df = requests.answer_requests(
        QueryService(spark, gold), requests_df, time_limit=6
    )
    assert_same_rows(
        responses_df.select("request_id", "status", "message"),
        [(0, "error", "cancelled after 6 seconds"), (1, "ok", None)],
    )


@pytest.mark.parametrize("distinct", [0, 4, 5])
def test_all_requests_are_answered_across_page_boundaries(
    spark, gold, monkeypatch, distinct
):
    monkeypatch.setattr(requests, "PAGE_SIZE", 2)
    limits = list(range(distinct)) * 2
    requests_df = queue(
        spark, [body(f"SELECT * FROM plain LIMIT {limit}") for limit in limits]
    )
    responses_df = requests.answer_requests(QueryService(spark, gold), requests_df)
    assert_same_rows(responses_df.select("request_id", "row_count"), enumerate(limits))


def test_each_request_returns_ordered_rows_or_empty_marker_or_error(spark, gold):
    ascending = body(
        "SELECT id FROM range(0, 40, 1, 5) WHERE id NOT BETWEEN 8 AND 20 ORDER BY id"
    )
    failing = [
        body("SELECT 1 / (id - 11) FROM plain"),
        body("SELECT receita FROM towns"),
    ]
    bodies = [ascending, ascending, body("FROM nothing"), *failing, None]
    results = requests.request_results(QueryService(spark, gold), queue(spark, bodies))
    results = sorted(results.collect())
    numbered = list(enumerate([*range(8), *range(21, 40)], start=1))
    assert [row[:4] for row in results] == [
        *(
            (request, row_no, "ok", f'{{"id":{n}}}')
            for request in (0, 1)
            for row_no, n in numbered
        ),
        (2, 0, "ok", None),
        (3, 0, "error", None),
        (4, 0, "error", None),
        (5, 0, "bad_request", None),
    ]
    assert all((row.message is None) == (row.status == "ok") for row in results)
    assert "DIVIDE_BY_ZERO" in results[-3].message and "receita" in results[-2].message


def test_json_preserves_nulls_and_text_and_keeps_last_duplicate_column(
    spark, gold, tmp_path
):
    statement = "SELECT 0 AS id, name AS `a.b`, id FROM towns ORDER BY 3"
    result_df = QueryService(spark, gold).query(statement)
    expected = [
        {"id": 1, "a.b": 'São "A"; B;\n'},
        {"id": 2, "a.b": None},
        {"id": 3, "a.b": ""},
    ]
    assert list(iterate_rows(result_df)) == expected
    write_json_lines(result_df, str(tmp_path / "out"))
    text = "".join(
        part.read_text() for part in sorted((tmp_path / "out").glob("part-*"))
    )
    assert [json.loads(row) for row in text.splitlines()] == expected
    assert text.count('"id"') == 3


def test_sample_request_results_match_duckdb(spark, sample_dir, sample_gold):
    expected = {}
    sql_requests = pq.read_table(f"{sample_dir}/sql_requests.parquet").to_pylist()
    for request in sql_requests:
        try:
            statement = json.loads(request["body"])["sql"].strip()
            result = sample_gold.execute("FROM query(?)", [statement]).fetchall()
        except Exception:
            continue
        expected[request["request_id"]] = (statement, result)
    assert len(expected) > 10

    successful_df = requests.serve_sql_requests(spark, sample_dir).filter(
        "status = 'ok'"
    )
    counts = [(request_id, len(rows)) for request_id, (_, rows) in expected.items()]
    assert_same_rows(successful_df.select("request_id", "row_count"), counts)

    responses = requests.serve_rows_or_reason(spark, sample_dir).collect()
    assert len({row.request_id for row in responses}) == len(sql_requests)
    any_statement_df = requests.serve_any_statement(spark, sample_dir)
    assert_same_rows(
        any_statement_df.drop("row_json", "message"), [row[:3] for row in responses]
    )
    results = [row for row in responses if row.row_no]
    assert Counter(row.request_id for row in results) == Counter(dict(counts))
    for request_id, (statement, rows) in expected.items():
        if "LIMIT" not in statement:
            columns = sample_gold.sql(statement).columns
            records = [
                json.loads(row.row_json)
                for row in results
                if row.request_id == request_id
            ]
            assert_same_rows(
                [[record[name] for name in columns] for record in records], rows
            )


def test_schema_discovery_on_sample_matches_duckdb(spark, sample_dir, sample_gold):
    spark_types = {"VARCHAR": "string", "INTEGER": "int"}
    expected = [
        (table, name, position, spark_types.get(dtype, dtype.lower()), distinct_count)
        for table in (*DIMENSIONS, FACT)
        for position, (name, dtype, *_) in enumerate(
            sample_gold.sql(f"DESC {table}").fetchall(), 1
        )
        for distinct_count in sample_gold.sql(
            f"SELECT count(DISTINCT {name}) FROM {table}"
        ).fetchall()[0]
    ]
    assert_same_rows(discovery.serve_schema_discovery(spark, sample_dir), expected)


def test_sample_gold_is_readable_in_place_after_each_run(spark, sample_dir):
    feed = pq.read_table(
        f"{sample_dir}/acessos_feed.parquet", columns=list(REPORT_COLUMNS)
    )
    expected = []
    for run_no, tables in enumerate(({"acessos_bronze": feed}, {}), start=1):
        connection = database(sample_dir, **tables)
        for name in (*DIMENSIONS, FACT):
            rel = connection.sql(build_duckdb_statement(name))
            total_expr = "sum(total_acessos)" if name == FACT else "NULL"
            count, total = rel.aggregate(f"count(*), {total_expr}").fetchall()[0]
            expected.append((run_no, name, sorted(rel.columns), count, total, count))
    assert_same_rows(in_place.gold_read_in_place(spark, sample_dir), expected)


def test_sample_previews_return_subset_of_table_rows(spark, sample_dir, sample_gold):
    previews = catalog.serve_table_preview(spark, sample_dir).collect()
    for name in (*DIMENSIONS, FACT):
        preview = {
            row.row_no: json.loads(row.row_json)
            for row in previews
            if row.table_name == name
        }
        assert sorted(preview) == list(range(1, 11))
        table_rows = Counter(
            map(_round_floats, sample_gold.sql(f"FROM {name}").fetchall())
        )
        assert (
            Counter(_round_floats(row.values()) for row in preview.values())
            <= table_rows
        )


def _round_floats(row):
    return tuple(
        round(value, 2) if isinstance(value, float) else value for value in row
    )
