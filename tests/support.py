"""Test data builders and assertion helpers."""

import io
import math
import os
import re
import warnings
import uuid
import zipfile
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lagoa.crosscheck import build_duckdb_statement
from lagoa.plans.silver import conform
from lagoa.sources.datasets import FEED_SCHEMA, REPORT_SCHEMA
from lagoa.sources.filesystem import Folder

START = datetime(2026, 1, 1)

HEADER = (
    "Ano;Mês;Grupo Econômico;Empresa;CNPJ;Porte da Prestadora;UF;Município;Código IBGE Município;"
    "Faixa de Velocidade;Velocidade;Tecnologia;Meio de Acesso;Tipo de Pessoa;Tipo de Produto;"
    "Acessos"
)

# The provider, its id and the municipality are made up for the tests.
_DEFAULT_LINE = {
    "ano": "2024",
    "mes": "1",
    "grupo_economico": "OUTROS",
    "empresa": "Rede Exemplo Ltda",
    "cnpj": "00000000000001",
    "porte_prestadora": "Pequeno Porte",
    "uf": "CE",
    "municipio": "Vila São Exemplo",
    "codigo_ibge": "9000001",
    "faixa_velocidade": "50Mbps a 300Mbps",
    "velocidade": "100,00",
    "tecnologia": "FTTH",
    "meio_de_acesso": "Fibra",
    "tipo_pessoa": "Pessoa Física",
    "tipo_produto": "INTERNET",
    "acessos": "10",
}


def make_line(**overrides):
    """Build a valid report line with column overrides, converting numbers to strings."""
    str_values = {
        name: value if value is None else str(value)
        for name, value in overrides.items()
    }
    return {**_DEFAULT_LINE, **str_values}


def make_feed_line(line_id, delivery_id, sent, received=None, **overrides):
    """Build a feed line. `sent` and `received` are hours since the start of 2026."""
    return {
        "line_id": line_id,
        "delivery_id": delivery_id,
        "sent_at": None if sent is None else START + timedelta(hours=sent),
        "received_at": START
        + timedelta(hours=received if received is not None else sent or 0),
        **make_line(**overrides),
    }


def make_report_file(*lines):
    return "\n".join([HEADER, *(";".join(row.values()) for row in lines), ""]).encode()


def report_name(lot):
    return f"Acessos_Banda_Larga_Fixa_{lot}.csv"


def make_zip(*members, compression=zipfile.ZIP_DEFLATED):
    """Build a ZIP archive from (name, bytes) members. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        warnings.simplefilter("ignore")
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_arrow_table(rows, schema):
    """Build an Arrow table from dict or tuple rows and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_bronze_df(spark, lines):
    return make_df(spark, lines, REPORT_SCHEMA)


def make_silver_df(spark, lines):
    return conform(make_bronze_df(spark, lines))


def make_feed_df(spark, lines):
    return conform(make_df(spark, lines, FEED_SCHEMA))


def to_tuples(rows):
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(to_tuples(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(actual_row, expected_row)
    assert len(actual) == len(expected)


def edit_distance(a, b, limit=3):
    """Compute the Levenshtein distance from its recursive definition, capped at `limit`."""
    prefix_len = len(os.path.commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    if not (a and b and limit):
        return min(len(a + b), limit)
    suffix_pairs = ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    return 1 + min(edit_distance(*pair, limit - 1) for pair in suffix_pairs)


def database(data_dir=None, **tables):
    """Open an in-process DuckDB with a view for each dataset in `data_dir` and each Arrow table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet") if data_dir else ():
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    for name, table in tables.items():
        connection.register(name, table)
    return connection


def fetch_crosscheck_rows(connection, name):
    return connection.sql(build_duckdb_statement(name)).fetchall()


def assert_matches_crosscheck(df, connection, name):
    """Assert that `df` has the same columns and rows as the cross-check query `name`.

    A star join can duplicate a row thousands of times, so distinct rows are fetched with counts.
    """
    statement = build_duckdb_statement(name)
    assert df.columns == connection.sql(statement).columns
    expected = connection.sql(f"SELECT *, count(*) FROM ({statement}) GROUP BY ALL")
    assert_same_rows(df.groupBy(*df.columns).count(), expected.fetchall())


@contextmanager
def settings(spark, overrides):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def power_cut(before_publishing=None, after_publishing=None):
    """Inject a failure just before or after a table commit and expect the block to raise it."""
    original_publish = Folder.publish_text

    def publish_with_failure(folder, name, text):
        table_name = Path(folder.path).name
        if table_name != before_publishing:
            original_publish(folder, name, text)
        if table_name in (before_publishing, after_publishing):
            raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(Folder, "publish_text", publish_with_failure)
        yield


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with stage metrics for the block's Spark jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Spark may already have evicted skipped stages from the status store.
    for stage_id in filter(sc.statusTracker().getStageInfo, stage_ids):
        stages.append(scala_sc.statusStore().lastStageAttempt(stage_id))


@contextmanager
def stage_totals(spark):
    """Yield a dict that is populated on exit with the block's shuffled rows and spilled bytes."""
    totals = {"shuffled_rows": 0, "spilled_bytes": 0}
    with stages_run(spark) as stages:
        yield totals
    for stage in stages:
        totals["shuffled_rows"] += stage.shuffleWriteRecords()
        totals["spilled_bytes"] += stage.diskBytesSpilled()


def executed_plan(df):
    """Execute `df` and return its final adaptive (AQE) physical plan as text."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(r"(?m)^([ :]*)\+- == Initial Plan ==\n(?:\1   .*\n)*", "", plan)


def _row_sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(actual, wanted):
    if isinstance(actual, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(actual) == len(wanted) and all(map(_is_close, actual, wanted))
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted
