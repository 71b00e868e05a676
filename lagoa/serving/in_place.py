"""Check that external engines reading a table by path see the same data as the query service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.functions.text import quoted
from lagoa.model import REPORT_COLUMNS
from lagoa.operators.profile import union_all
from lagoa.plans.gold import FACT, load_gold
from lagoa.plans.lake import Lake
from lagoa.plans.silver import load_silver
from lagoa.serving.service import QueryService
from lagoa.sources.datasets import open_dataset
from lagoa.sources.workspace import materialize


def compare_direct_reads(spark: SparkSession, service: QueryService) -> DataFrame:
    """Return each table's columns, row count and accesses read as Parquet, plus `served_rows`."""
    names = [row.table_name for row in service.query("SHOW TABLES").collect()]
    count_exprs = ", ".join(f"(SELECT count(*) FROM {quoted(name)})" for name in names)

    def read_table_stats(name: str, served_count: int) -> DataFrame:
        df = spark.read.parquet(f"{service.catalog.folder}/{name}")
        accesses = (
            F.col("total_acessos") if name == FACT else F.lit(None).cast("bigint")
        )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.lit(sorted(df.columns)).alias("column_names"),
            F.count("*").alias("row_count"),
            F.sum(accesses).alias("total_acessos"),
            F.lit(served_count).cast("bigint").alias("served_rows"),
        )

    return union_all(
        map(read_table_stats, names, service.query(f"SELECT {count_exprs}").first())
    )


def gold_read_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same lake from the feed and then from bronze, reading gold by path after each run.

    The query service is created once, before either run.
    """
    root = Lake.scratch(spark).root
    service = QueryService(spark, Lake(spark, root).gold_folder)
    comparisons = []
    for run_no, dataset in enumerate(("acessos_feed", "acessos_bronze"), start=1):
        lake = Lake(spark, root)
        bronze = open_dataset(spark, data_dir, dataset).select(*REPORT_COLUMNS)
        load_gold(lake, load_silver(lake, bronze).read())
        stats_df = compare_direct_reads(spark, service).select(
            F.lit(run_no).alias("run_no"), "*"
        )
        comparisons.append(materialize(stats_df, "readings"))
    return union_all(comparisons)
