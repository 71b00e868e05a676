"""Schema discovery through SQL alone, for clients with no prior knowledge of the served tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.functions.text import quoted
from lagoa.operators.profile import union_all
from lagoa.plans.gold import load_gold
from lagoa.plans.lake import Lake
from lagoa.plans.silver import read_bronze_rows, load_silver
from lagoa.serving.service import QueryService
from lagoa.session import run_concurrently


def profile_tables(service: QueryService) -> DataFrame:
    """Return the metadata and distinct count of every column in every served table."""
    tables = [row.table_name for row in service.query("SHOW TABLES").collect()]
    actions = (partial(_profile_table, service, table) for table in tables)
    return union_all(run_concurrently(service.catalog.spark, actions))


def _profile_table(service: QueryService, table: str) -> DataFrame:
    schema_df = service.query(f"DESCRIBE {quoted(table)}")
    count_exprs = ", ".join(
        f"count(DISTINCT {quoted(row.column_name)})" for row in schema_df.collect()
    )
    distinct_counts = service.query(
        f"SELECT {count_exprs} FROM {quoted(table)}"
    ).first()
    return schema_df.select(
        F.lit(table.lower()).alias("table_name"),
        F.lower("column_name").alias("column_name"),
        "position",
        "data_type",
        F.lit(list(distinct_counts))[F.col("position") - 1]
        .cast("bigint")
        .alias("distinct_values"),
    )


def serve_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver and gold, then profile gold as a SQL assistant would: SHOW, DESCRIBE, SELECT."""
    lake = Lake.scratch(spark)
    load_gold(lake, load_silver(lake, read_bronze_rows(spark, data_dir)).read())
    return profile_tables(QueryService(spark, lake.gold_folder))
