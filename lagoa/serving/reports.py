"""Standard reports. Most are Spark SQL files in `statements/` that reference tables by name.

A statement may reference the gold tables, `acessos` (the silver rows) and `dated_acessos` (silver
rows with a valid month, exposed as sk_tempo). Joins that Spark SQL cannot express efficiently
(as-of, range, full grid) are implemented here as DataFrame functions instead.
"""

from collections.abc import Mapping
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.functions.numbers import sum_or_zero
from lagoa.functions.text import quoted
from lagoa.model import SLICE_KEY
from lagoa.operators.joins import fill_grid, join_ranges
from lagoa.operators.sequences import join_as_of
from lagoa.plans.deliveries import read_feed_rows, deduplicate_lines
from lagoa.plans.silver import filter_dated_rows, read_silver_rows
from lagoa.serving.catalog import Catalog, build_gold_folder
from lagoa.sources.datasets import open_dataset
from lagoa.sources.workspace import materialize

# Speed ranges, in Mbit/s, that define the five published bands.
SPEED_RANGES = """
    VALUES (1, 0, 1), (2, 1, 10), (3, 10, 50), (4, 50, 300), (5, 300, double('infinity'))
    AS ranges (range_no, above, up_to)
"""

# The only statement that reads an `events` table instead of lake tables.
EVENT_REPORT = "event_property_summary"


def lake_statement_names() -> list[str]:
    sql_files = (files(__package__) / "statements").iterdir()
    return sorted(
        {file.name.removesuffix(".sql") for file in sql_files} - {EVENT_REPORT}
    )


def statement(name: str) -> str:
    """Return the SQL text of a standard report."""
    return (files(__package__) / "statements" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def run_report(
    spark: SparkSession, name: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a report with `tables` bound as CTEs, so no temp views are left behind."""
    bindings = {f"table_{index}": df for index, df in enumerate(tables.values())}
    ctes = (
        f"{quoted(table)} AS (TABLE {{{key}}})" for table, key in zip(tables, bindings)
    )
    escaped_sql = statement(name).replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {', '.join(ctes)} (\n{escaped_sql})", **bindings)


def build_silver_views(silver: DataFrame) -> dict[str, DataFrame]:
    return {"acessos": silver, "dated_acessos": filter_dated_rows(silver)}


def coverage_grid(silver: DataFrame) -> DataFrame:
    """Count providers and access months for every year, municipality and medium; 0 if unserved."""
    coverage_df = (
        filter_dated_rows(silver, "codigo_ibge", "meio_de_acesso")
        .groupBy("ano", "codigo_ibge", "meio_de_acesso")
        .agg(
            F.count_distinct("cnpj").alias("providers"),
            F.sum("acessos").alias("access_months"),
        )
    )
    grid_df = fill_grid(
        materialize(coverage_df, "cells"), ["codigo_ibge", "meio_de_acesso", "ano"]
    )
    return grid_df.select(coverage_df.columns).fillna(0, ["providers", "access_months"])


def bands_by_range(silver: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count rows and sum accesses by declared band and speed range (range_no, above, up_to)."""
    speed_totals_df = silver.groupBy("faixa_velocidade", "velocidade").agg(
        F.count("*").alias("row_count"), F.sum("acessos").alias("total_acessos")
    )
    return (
        join_ranges(speed_totals_df, ranges, "velocidade", "above", "up_to")
        .groupBy("faixa_velocidade", "range_no")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("total_acessos").alias("total_acessos"),
        )
    )


def deliveries_with_prior(silver: DataFrame, feed: DataFrame) -> DataFrame:
    """As-of join each delivery total to the latest prior month of its provider and municipality."""
    join_keys = ["cnpj", "codigo_ibge"]
    delivery_totals_df = (
        filter_dated_rows(
            deduplicate_lines(feed, "delivery_id", *SLICE_KEY, "acessos"), *join_keys
        )
        .groupBy("delivery_id", *join_keys, "sk_tempo")
        .agg(sum_or_zero("acessos").alias("total_acessos"))
    )
    history_df = (
        filter_dated_rows(silver, *join_keys)
        .groupBy(*join_keys, F.col("sk_tempo").alias("prior_month"))
        .agg(sum_or_zero("acessos").alias("prior_acessos"))
    )
    return join_as_of(
        delivery_totals_df, history_df, join_keys, "sk_tempo", "prior_month"
    )


def _run_gold_report(
    spark: SparkSession, data_dir: str, name: str, unique: bool
) -> DataFrame:
    return run_report(
        spark, name, Catalog(spark, build_gold_folder(spark, data_dir, unique)).tables
    )


def _run_silver_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return run_report(
        spark, name, build_silver_views(read_silver_rows(spark, data_dir))
    )


def sql_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored star schema by month, region, provider size and medium."""
    return _run_gold_report(spark, data_dir, "star_totals", unique=False)


def sql_semi_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """List providers that have fact rows but none for fibre. Duplicate facts have no effect."""
    return _run_gold_report(spark, data_dir, "providers_without_fibre", unique=True)


def sql_filter_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the 2024 and 2025 fact rows for business customers by maximum speed."""
    return _run_gold_report(spark, data_dir, "business_speed_classes", unique=True)


def sql_group_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise, per month, the providers that serve at least three municipalities."""
    return _run_gold_report(spark, data_dir, "regional_providers", unique=True)


def sql_subqueries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider access totals that exceed both their market's mean and the overall mean."""
    return _run_gold_report(spark, data_dir, "above_average_holdings", unique=True)


def sql_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 access totals by provider, municipality and month."""
    return _run_gold_report(spark, data_dir, "largest_holdings", unique=True)


def sql_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which municipalities each provider retained, entered or exited each year."""
    return _run_silver_report(spark, data_dir, "yearly_presence")


def sql_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly accesses and speeds by municipality, state, region and country."""
    return _run_silver_report(spark, data_dir, "geography_rollup")


def sql_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of monthly accesses and providers by medium, customer type and size."""
    return _run_silver_report(spark, data_dir, "segment_cube")


def sql_rank_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five largest providers per state and month."""
    return _run_silver_report(spark, data_dir, "top_providers")


def sql_mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's monthly and yearly growth, moving average and running maximum."""
    return _run_silver_report(spark, data_dir, "provider_growth")


def sql_set_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare providers' residential coverage with their business coverage."""
    return _run_silver_report(spark, data_dir, "customer_kind_overlap")


def sql_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each state's monthly accesses into one column per access medium."""
    return _run_silver_report(spark, data_dir, "accesses_by_medium")


def sql_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the IDs, names and calendar dates of monthly provider rows for display."""
    return _run_silver_report(spark, data_dir, "provider_labels")


def sql_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect a monthly series and an array of speeds per provider, municipality and year."""
    return _run_silver_report(spark, data_dir, "yearly_series")


def sql_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a field of the events' JSON properties, tolerating malformed JSON."""
    events = open_dataset(spark, data_dir, "events")
    return run_report(spark, EVENT_REPORT, {"events": events})


def sql_cross_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage for every year, municipality and medium, including unserved combinations."""
    return coverage_grid(read_silver_rows(spark, data_dir))


def sql_range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the range that each reported speed falls in with its declared band."""
    return bands_by_range(read_silver_rows(spark, data_dir), spark.sql(SPEED_RANGES))


def sql_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each delivery total to the most recent prior total in silver."""
    return deliveries_with_prior(
        read_silver_rows(spark, data_dir), read_feed_rows(spark, data_dir)
    )
