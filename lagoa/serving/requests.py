"""Process queued SQL requests, each a request_id and a JSON body such as {"sql": "SELECT ..."}."""

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from lagoa.operators.joins import join_null_safe
from lagoa.serving.catalog import build_gold_folder
from lagoa.serving.reports import statement
from lagoa.serving.results import to_json_rows, rename_by_position, write_json_lines
from lagoa.serving.service import QueryService, RefusedStatement
from lagoa.session import cancelled_after, run_concurrently
from lagoa.sources.datasets import open_dataset
from lagoa.sources.filesystem import Folder
from lagoa.sources.tables import MissingTable
from lagoa.sources.workspace import create_scratch_folder

# Statements must be planned on the driver, which holds this many in memory at a time.
PAGE_SIZE = 1000

TIME_LIMIT_SECONDS = 3600

_OUTCOME_SCHEMA = pa.schema(
    {
        "body": pa.string(),
        "status": pa.string(),
        "row_count": pa.int64(),
        "column_count": pa.int32(),
        "message": pa.string(),
    }
)

_BAD_REQUEST = {
    "status": "bad_request",
    "message": "the body must be a JSON object with the statement as its string member 'sql'",
}

_REQUEST_ERRORS = (
    RefusedStatement,
    MissingTable,
    PySparkException,
    Py4JJavaError,
    RecursionError,
    TimeoutError,
    UnicodeError,
)

# monotonically_increasing_id() is the partition ID followed by this many bits of row position.
_ROW_POSITION_BITS = 33

# Takes a request body and its lazy result, evaluates the result and returns extra outcome fields.
_ResultHandler = Callable[[str, DataFrame], dict]


def parse_request_sql(body: str | None) -> str | None:
    """Return the SQL text from a request body, or None if the body is invalid."""
    try:
        request = json.loads(body or "", parse_constant=int)
    except (ValueError, RecursionError):
        return None
    sql = request.get("sql") if isinstance(request, dict) else None
    return sql if isinstance(sql, str) else None


def answer_requests(
    service: QueryService, requests: DataFrame, time_limit: float = TIME_LIMIT_SECONDS
) -> DataFrame:
    """Run each request to completion and report its status and result size.

    Request bodies are deduplicated and run concurrently. A request that fails, or times out after
    `time_limit` seconds, does not affect the others.
    """
    outcomes_df = _execute_requests(service, requests, _measure_result, time_limit)
    return join_null_safe(requests, outcomes_df, ["body"]).drop("body")


def request_results(
    service: QueryService, requests: DataFrame, time_limit: float = TIME_LIMIT_SECONDS
) -> DataFrame:
    """Like `answer_requests`, but return every result row as JSON.

    `row_no` is 1-based and follows the query's order. A request with an empty result or a status
    other than 'ok' gets a single row with `row_no` 0 and the error, if any, in `message`.
    """
    spark = requests.sparkSession
    results_dir = create_scratch_folder(spark, "results")

    def save_result(body: str, result: DataFrame) -> dict:
        body_hash = hashlib.sha256(body.encode()).hexdigest()
        df = to_json_rows(result).withColumn("row_id", F.monotonically_increasing_id())
        # Stage in a dot-prefixed folder, which readers skip, so a failed write is never visible.
        df.withColumn("body_hash", F.lit(body_hash)).write.parquet(
            f"{results_dir}/.{body_hash}"
        )
        Folder(spark, results_dir).rename(f".{body_hash}", body_hash)
        return {}

    outcomes_df = _execute_requests(service, requests, save_result, time_limit)
    status_df = join_null_safe(requests, outcomes_df, ["body"])
    status_df = status_df.withColumn("body_hash", F.sha2("body", 256))
    results = spark.read.schema("body_hash string, row_id bigint, row_json string")
    results = results.parquet(results_dir, recursiveFileLookup=True).withColumns(
        {
            "part": F.shiftright("row_id", _ROW_POSITION_BITS),
            "place": F.col("row_id") % 2**_ROW_POSITION_BITS,
        }
    )
    # Include the partition ID in the join key so a large result keeps its original parallelism.
    running_count = F.sum("count").over(Window.partitionBy("body_hash").orderBy("part"))
    offsets_df = results.groupBy("body_hash", "part").count()
    offsets_df = offsets_df.withColumn("before", running_count - F.col("count"))
    joined_df = status_df.join(offsets_df, "body_hash", "left").join(
        results, ["body_hash", "part"], "left"
    )
    row_no = F.zeroifnull(F.col("before") + F.col("place") + 1).alias("row_no")
    return joined_df.select("request_id", row_no, "status", "row_json", "message")


def _execute_requests(
    service: QueryService, requests: DataFrame, run: _ResultHandler, time_limit: float
) -> DataFrame:
    spark = requests.sparkSession
    folder = create_scratch_folder(spark, "outcomes")
    for page in _paginate_bodies(requests):
        service.refresh()
        actions = (
            partial(_execute_request, service, body, run, time_limit) for body in page
        )
        arrow_table = pa.Table.from_pylist(
            run_concurrently(spark, actions), _OUTCOME_SCHEMA
        )
        outcomes_df = spark.createDataFrame(arrow_table)
        outcomes_df.coalesce(1).write.mode("append").parquet(folder)
    return spark.read.schema(outcomes_df.schema).parquet(folder)


def _paginate_bodies(requests: DataFrame) -> Iterator[list[str | None]]:
    """Yield the distinct request bodies in pages. Always yields at least one, possibly empty."""
    bodies = requests.select("body").distinct().toLocalIterator()
    while True:
        page = [row.body for row in islice(bodies, PAGE_SIZE)]
        yield page
        if len(page) < PAGE_SIZE:
            return


def _execute_request(
    service: QueryService, body: str | None, run: _ResultHandler, time_limit: float
) -> dict:
    sql = parse_request_sql(body)
    if sql is None:
        return {"body": body, **_BAD_REQUEST}
    try:
        with cancelled_after(service.catalog.spark, time_limit):
            return {"body": body, "status": "ok", **run(body, service.plan(sql))}
    except _REQUEST_ERRORS as error:
        cause = error.java_exception if isinstance(error, Py4JJavaError) else error
        message = str(cause).strip().partition("\n")[0] or type(error).__name__
        return {"body": body, "status": "error", "message": message}


def _measure_result(body: str, result: DataFrame) -> dict:
    """Evaluate every column, which count() would skip, and return the row and column counts."""
    observation = Observation()
    observed_df = rename_by_position(result).observe(
        observation, F.count("*").alias("rows")
    )
    observed_df.write.save(format="noop", mode="append")
    return {"row_count": observation.get["rows"], "column_count": len(result.columns)}


def serve_sql_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the queued requests against the gold tables, accepting only read-only queries."""
    service = QueryService(spark, build_gold_folder(spark, data_dir), discovery=False)
    return answer_requests(service, open_dataset(spark, data_dir, "sql_requests"))


def serve_rows_or_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queued query's full result, a placeholder row if it is empty, or its error."""
    service = QueryService(spark, build_gold_folder(spark, data_dir), discovery=False)
    return request_results(service, open_dataset(spark, data_dir, "sql_requests"))


def serve_any_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows or an error for each queued statement, including SHOW TABLES and DESCRIBE."""
    service = QueryService(spark, build_gold_folder(spark, data_dir))
    return request_results(service, open_dataset(spark, data_dir, "sql_requests"))


def serve_result_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all providers' monthly totals as JSON Lines and read them back."""
    service = QueryService(spark, build_gold_folder(spark, data_dir))
    folder = f"{create_scratch_folder(spark, 'export')}/provider_totals"
    write_json_lines(service.query(statement("provider_totals")), folder)
    return spark.read.json(
        folder,
        schema="sk_tempo int, cnpj string, total_acessos bigint, empresa string, "
        "grupo_economico string, porte_prestadora string",
        mode="FAILFAST",
    )
