"""Tests for scan, shuffle and spill limits in loads, merges, refreshes and audits."""

from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from lagoa.operators.bloom import MAX_BLOOM_BLOCKS, split_by_bloom_filter
from lagoa.plans.deliveries import restate_slices, upsert_lines
from lagoa.plans.gold import FACT
from lagoa.plans.quality import repeated_plans, repeated_report_lines
from lagoa.plans.refresh import refresh_gold
from lagoa.plans.silver import load_silver, overwrite_with_new_schema
from lagoa.session import scoped_defaults
from lagoa.sources.tables import Table
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    make_feed_line,
    make_feed_df,
    make_df,
    make_line,
    settings,
    make_silver_df,
    stage_totals,
    stages_run,
)

SPILL_THRESHOLD_KEY = "spark.shuffle.spill.numElementsForceSpillThreshold"
ROW_COUNT = 6_000


@pytest.fixture
def short_of_memory(spark):
    """Disable automatic broadcast joins and force sorts of more than 500 rows to spill."""
    env_conf = spark.sparkContext._jsc.sc().env().conf()
    env_conf.set(SPILL_THRESHOLD_KEY, "500")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
    env_conf.remove(SPILL_THRESHOLD_KEY)


def make_provider_lines(spark):
    """Build one line per provider, with IDs starting at 0, spread across three months."""
    defaults = make_bronze_df(spark, [make_line()]).first().asDict()
    columns = {name: F.lit(value) for name, value in defaults.items()}
    overrides = {
        "cnpj": F.col("id").cast("string"),
        "mes": (F.col("id") % 3 + 1).cast("string"),
    }
    return spark.range(0, ROW_COUNT, 1, 1).withColumns(columns | overrides).drop("id")


def test_upsert_does_not_shuffle_or_sort_unchanged_rows(spark, lake, short_of_memory):
    feed_df = make_feed_df(
        spark, [make_feed_line(n, n, 0, cnpj=str(n), mes=n + 1) for n in range(3)]
    )
    with stage_totals(spark) as totals:
        load_silver(lake, make_provider_lines(spark), by_month=True)
        merged_df = upsert_lines(lake, feed_df).read()
    expected = [(str(n), n if n < 3 else None) for n in range(ROW_COUNT)]
    assert_same_rows(merged_df.select("cnpj", "line_id"), expected)
    assert totals["spilled_bytes"] == 0 and totals["shuffled_rows"] < 100


def test_refresh_builds_fact_from_small_splits(
    spark, lake, short_of_memory, monkeypatch
):
    key = "spark.sql.files.maxPartitionBytes"
    original_overwrite = Table.overwrite
    split_sizes = {}

    def overwrite_spy(table, *args, **kwargs):
        split_sizes[table.name] = spark.conf.get(key, None)
        return original_overwrite(table, *args, **kwargs)

    load_silver(lake, make_provider_lines(spark), by_month=True)
    monkeypatch.setattr(Table, "overwrite", overwrite_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        with stage_totals(spark) as totals:
            refresh_gold(lake)
    assert lake.gold(FACT).read().count() == ROW_COUNT and totals["spilled_bytes"] == 0
    assert split_sizes[FACT] == "16m" and spark.conf.get(key, None) is None


def test_restatement_shuffles_each_feed_line_once(spark, lake):
    load_silver(lake, make_provider_lines(spark), by_month=True)
    feed_df = make_feed_df(
        spark, [make_feed_line(n, 1, 0, cnpj="0", mes=1) for n in range(1_000)]
    )
    with stage_totals(spark) as totals:
        merged_df = restate_slices(lake, feed_df).read()
    assert_same_rows(
        merged_df.groupBy("delivery_id").count(), [(None, ROW_COUNT - 1), (1, 1_000)]
    )
    assert 1_000 <= totals["shuffled_rows"] < 1_200


def test_restatement_scans_feed_at_most_three_times(spark, lake):
    load_silver(lake, make_bronze_df(spark, [make_line()]), by_month=True)
    lines_df = make_feed_df(spark, [make_feed_line(n, 1, 0) for n in range(1_000)])
    feed_df = lake.control("feed").overwrite(lines_df).read()
    with stages_run(spark) as stages:
        merged_df = restate_slices(lake, feed_df).read()
    assert_same_rows(merged_df.groupBy("delivery_id").count(), [(1, 1_000)])
    assert 1_000 <= sum(stage.inputRecords() for stage in stages) < 3_100


def test_refresh_does_not_rescan_history_per_dimension(spark, lake):
    months = [(year, month) for year in (2022, 2023) for month in range(1, 13)]
    provider_count = 50
    lines = [
        make_line(ano=ano, mes=mes, cnpj=n)
        for ano, mes in months
        for n in range(provider_count)
    ]
    load_silver(lake, make_bronze_df(spark, lines), by_month=True)
    refresh_gold(lake)
    restate_slices(lake, make_feed_df(spark, [make_feed_line(1, 1, 0)]))
    with stages_run(spark) as stages:
        assert refresh_gold(lake) == {202401}
    history_count = len(months) * provider_count
    assert lake.gold(FACT).read().count() == history_count + 1
    assert (
        history_count
        <= sum(stage.inputRecords() for stage in stages)
        < 3 * history_count
    )


def test_migration_to_year_partitions_does_not_spill(spark, tmp_path, short_of_memory):
    df = make_provider_lines(spark).withColumn("ano", F.concat(F.lit("202"), "mes"))
    df.write.parquet(f"{tmp_path}/acessos_bronze.parquet")
    with stage_totals(spark) as totals:
        yearly_df = overwrite_with_new_schema(spark, str(tmp_path))
    expected = [(year, ROW_COUNT // 3) for year in (2021, 2022, 2023)]
    assert_same_rows(yearly_df.select("ano", "row_count"), expected)
    assert totals == {"shuffled_rows": 0, "spilled_bytes": 0}


def test_unique_plans_are_shuffled_only_as_hashes(spark, tmp_path, short_of_memory):
    df = make_provider_lines(spark)
    df.union(df.filter(F.col("cnpj") == "7")).write.parquet(
        f"{tmp_path}/acessos_bronze.parquet"
    )
    with stages_run(spark) as stages:
        duplicates = repeated_report_lines(spark, str(tmp_path)).collect()
    assert [(row.cnpj, row.row_count) for row in duplicates] == [("7", 2)]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < ROW_COUNT + 100
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 16 * ROW_COUNT
    assert sum(stage.inputRecords() for stage in stages) < 2 * ROW_COUNT + 100


def test_repeated_plans_scales_task_count_with_input_size(spark, lake):
    silver_df = load_silver(lake, make_provider_lines(spark).repartition(20)).read()
    large_input_conf = {
        "spark.sql.files.openCostInBytes": "16m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with settings(spark, large_input_conf), stages_run(spark) as stages:
        repeated_plans(silver_df)
    assert [
        stage.numTasks() for stage in stages if stage.shuffleReadRecords() == ROW_COUNT
    ] == [20]


def test_repeated_plans_resolves_hash_collisions_by_value(spark):
    # Hashing skips nulls, so these two different plans have the same hash.
    unique_lines = [
        make_line(tecnologia="X", meio_de_acesso=None),
        make_line(tecnologia=None, meio_de_acesso="X"),
    ]
    duplicate_lines = [
        *(make_line(cnpj="A", acessos=count) for count in (1, 1, 2, None)),
        *(make_line(cnpj="B", velocidade=speed) for speed in ("100", "100,00")),
        *(make_line(cnpj="C", velocidade=speed) for speed in ("0", "-0,0")),
        *[dict.fromkeys(make_line())] * 2,
    ]
    actual_df = repeated_plans(make_silver_df(spark, unique_lines + duplicate_lines))
    assert_same_rows(
        actual_df.select(
            "cnpj", "row_count", "distinct_counts", "total_acessos", "max_acessos"
        ),
        [
            ("A", 4, 2, 4, 2),
            ("B", 2, 1, 20, 10),
            ("C", 2, 1, 20, 10),
            (None, 2, 0, None, None),
        ],
    )
    for lines in ([make_line()], []):
        assert_same_rows(repeated_plans(make_silver_df(spark, lines)), [])


def test_single_task_writes_many_partitions_without_data_loss(spark, lake):
    df = spark.range(0, 700, 1, 1).withColumn("year", F.col("id") % 70)
    assert_same_rows(lake.silver().overwrite(df, "year").read(), df)


@pytest.mark.parametrize(
    ("max_blocks", "most"), [(MAX_BLOOM_BLOCKS, 2_100), (1, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, max_blocks, most
):
    keys_df = spark.range(0, 20_000, 10).select(F.col("id").cast("int"))
    split_dfs = split_by_bloom_filter(spark.range(20_000), keys_df, ["id"], max_blocks)
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))
    assert all(row_id % 10 for row_id in unmatched_ids) and len(candidate_ids) <= most


def test_bloom_filter_matches_nulls_and_signed_zeros_and_preserves_duplicates(spark):
    matching = [(None, 1.0), (None, 1.0), ("a", -0.0), (None, None)]
    schema = "a string, b float"
    df = make_df(spark, [*matching, ("b", 2.0)], schema)
    keys_df = make_df(spark, [(None, 1.0), ("a", 0.0), (None, None)], schema)
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, ["a", "b"])
    assert_same_rows(candidates_df, matching)
    assert_same_rows(unmatched_df, [("b", 2.0)])
    assert_same_rows(split_by_bloom_filter(df, keys_df.limit(0), ["a", "b"])[1], df)


def test_scoped_defaults_persist_until_last_overlapping_scope_exits(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as stack:
        with scoped_defaults(spark, {key: "2"}):
            stack.enter_context(scoped_defaults(spark, {key: "2"}))
        assert spark.conf.get(key, None) == "2"
    assert spark.conf.get(key, None) is None
