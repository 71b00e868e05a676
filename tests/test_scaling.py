"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from lagoa.analytics import census, forecast, irregularities
from lagoa.analytics.holdings import aggregate_operation_totals
from lagoa.operators.joins import fill_grid, join_null_safe
from lagoa.operators.ranking import top_n_per_key
from lagoa.operators.spreading import get_shuffle_partitions, repartition_by_hash
from lagoa.plans import audits, bronze, quality
from lagoa.plans.deliveries import read_feed_rows, create_monthly_lake
from lagoa.plans.gold import FACT, access_star
from lagoa.plans.lake import MONTH, Lake
from lagoa.plans.silver import read_silver_rows
from lagoa.serving import reports
from lagoa.session import JOB_DEFAULTS
from lagoa.sources.datasets import open_dataset
from lagoa.sources.landing import LandedFiles
from tests.support import (
    assert_same_rows,
    executed_plan,
    make_df,
    make_line,
    settings,
    make_silver_df,
)

# Make Spark plan a few thousand rows as it would plan terabytes of data.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
LONG_PLAN_SETTINGS = {"spark.sql.maxMetadataStringLength": "1000"}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(0, 60_000, 1, 8).withColumn("key", key.cast("string"))


def get_scanned_columns(df):
    with settings(df.sparkSession, LONG_PLAN_SETTINGS):
        (schema,) = re.findall(r"ReadSchema: struct<(.*)>", executed_plan(df))
    return set(re.findall(r"(\w+):", schema))


def test_file_selection_does_not_scan_content_column(spark, sample_dir):
    selection_df = bronze.landing_file_selection(spark, sample_dir)
    assert get_scanned_columns(selection_df) == {"file_id", "file_path"}


def test_dimension_scan_prunes_columns_and_pushes_down_filter(spark, sample_dir):
    providers_df = access_star().members(read_silver_rows(spark, sample_dir))[
        "dim_empresa"
    ]
    assert get_scanned_columns(providers_df) == set(providers_df.columns)
    assert "PushedFilters: [IsNotNull(cnpj)]" in executed_plan(providers_df)


def test_line_parsing_uses_no_shuffle_or_python_udf(spark, sample_dir):
    files = LandedFiles.from_rows(open_dataset(spark, sample_dir, "landing_files"))
    plan = executed_plan(bronze.fields_to_columns(bronze.split_lines(files), ["ano"]))
    assert not re.search("Exchange|Python|Arrow", plan)


def test_each_numeric_column_is_parsed_once(spark, sample_dir):
    plan = executed_plan(
        aggregate_operation_totals(read_silver_rows(spark, sample_dir))
    )
    assert sorted(re.findall(r"ltrim\((\w+)#", plan)) == ["acessos", "ano", "mes"]


def test_fact_uses_skew_join_and_does_not_shuffle_on_provider_name(spark, lake, skewed):
    sample_df = make_silver_df(spark, [make_line()])
    defaults = {
        name: F.lit(value) for name, value in sample_df.first().asDict().items()
    }
    overrides = {
        "cnpj": F.col("key"),
        "tipo_produto": F.md5(F.col("id").cast("string")),
    }
    silver_df = lake.silver().overwrite(skewed.withColumns(defaults | overrides)).read()
    star = access_star()
    dim_tables = {
        name: lake.gold(name).overwrite(df)
        for name, df in star.members(silver_df).items()
    }
    with settings(spark, LARGE_DATA_SETTINGS):
        plan = executed_plan(
            star.fact(silver_df, {name: t.read() for name, t in dim_tables.items()})
        )
    assert "SortMergeJoin(skew=true) [cnpj" in plan
    assert not re.search(r"Exchange hashpartitioning\(.*empresa", plan)


def test_null_safe_join_to_aggregate_uses_skew_join(spark, skewed):
    with settings(spark, LARGE_DATA_SETTINGS):
        plan = executed_plan(
            join_null_safe(skewed, skewed.groupBy("key").count(), ["key"])
        )
    assert "skew=true" in plan


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir, skewed):
    top_providers_df = reports.sql_rank_providers(spark, sample_dir)
    for result_df in (top_n_per_key(skewed, ["key"], ["id"]), top_providers_df):
        assert re.search("WindowGroupLimit .* Partial", executed_plan(result_df))


def test_repartition_is_preserved_after_aggregation_on_same_key(skewed):
    partition_ids_df = repartition_by_hash(
        skewed.select("key").distinct(), "key"
    ).select(F.spark_partition_id())
    assert len(set(partition_ids_df.collect())) == get_shuffle_partitions(skewed)


@pytest.mark.parametrize("job", [reports.sql_range_join, reports.sql_asof])
def test_range_and_as_of_joins_are_planned_as_equi_joins(spark, sample_dir, job):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert not re.search(
            "Cartesian|NestedLoop", executed_plan(job(spark, sample_dir))
        )


def test_fill_grid_balances_partitions_without_broadcast(spark, skewed):
    cells_df = skewed.select("key", (F.col("id") % 7).alias("kind")).distinct()
    with settings(spark, LARGE_DATA_SETTINGS):
        # With only the axis columns selected, Spark eliminates the join that follows the grid.
        grid_df = fill_grid(cells_df, ["key", "kind"])
        row_counts = [
            row[1] for row in grid_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(row_counts) == 7_000 and max(
        row_counts
    ) < 2 * 7_000 / get_shuffle_partitions(cells_df)


@pytest.mark.parametrize("job", [audits.fact_orphans, quality.repeated_report_lines])
def test_audits_scan_silver_once_and_aggregate_before_any_shuffle(
    spark, sample_dir, job
):
    with settings(spark, LARGE_DATA_SETTINGS | LONG_PLAN_SETTINGS):
        plan_above_scan, _ = executed_plan(job(spark, sample_dir)).split(
            "acessos_bronze.parquet"
        )
    assert "partial_" in plan_above_scan.rpartition("Exchange")[2]


def test_regional_providers_report_avoids_expand_and_sort(spark):
    business = "Pessoa Jurídica"
    household = "Pessoa Física"
    rows = [
        *[(202401, "A", "1", 7, business, 5)] * 2,
        (202401, "A", "2", 7, household, 1),
        (202401, "A", "3", None, None, None),
        (202401, "A", None, 8, business, 100),
        *[
            (202402, "A", ibge_code, 7, business, 1)
            for ibge_code in ("1", "2", "2", None)
        ],
        *[
            (None, None, ibge_code, None, household, None)
            for ibge_code in ("1", "2", "")
        ],
    ]
    schema = (
        "sk_tempo int, cnpj string, codigo_ibge string, sk_tecnologia int, "
        "tipo_pessoa string, total_acessos bigint"
    )
    report_df, empty_report_df = (
        reports.run_report(
            spark, "regional_providers", {FACT: make_df(spark, fact_rows, schema)}
        )
        for fact_rows in (rows, [])
    )
    assert_same_rows(
        report_df, [(202401, "A", 3, 2, 111, 110), (None, None, 3, 0, None, None)]
    )
    assert_same_rows(empty_report_df, [])
    assert not re.search("Expand|Sort|ObjectHashAggregate", executed_plan(report_df))


def test_hll_sketches_are_partially_aggregated_before_single_shuffle(spark, sample_dir):
    plan = executed_plan(
        census.build_monthly_sketches(read_silver_rows(spark, sample_dir))
    )
    _, map_side_plan = plan.split("Exchange")
    assert "partial_hll_sketch_agg" in map_side_plan


def test_reports_on_stored_silver_prune_month_partitions(spark, sample_dir):
    silver_df = create_monthly_lake(spark, sample_dir).silver().read()
    series_df = forecast._fit_series(silver_df, F.lit(2025 * 12 + 5), forecast.HORIZON)
    pending_df = irregularities.find_pending_reports(
        silver_df, read_feed_rows(spark, sample_dir)
    )
    with settings(spark, LONG_PLAN_SETTINGS):
        for result_df, bound in ((series_df, "<= 6"), (pending_df, "= 202512")):
            scan_pattern = rf"PartitionFilters: \[[^]]*{MONTH}[^]]*{bound}.*GreaterThan\(acessos,0\)"
            assert re.search(scan_pattern, executed_plan(result_df))


def test_reading_and_writing_leave_session_config_unchanged(
    spark, sample_dir, tmp_path
):
    session = spark.newSession()
    Lake(session, str(tmp_path)).silver().overwrite(
        read_silver_rows(session, sample_dir).limit(1)
    )
    assert not any(session.conf.get(key, None) for key in JOB_DEFAULTS)
