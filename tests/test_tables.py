"""Tests for table storage and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lagoa.sources.filesystem import Folder
from lagoa.sources.tables import MissingTable, Table
from lagoa.sources.task_io import task_filesystem
from lagoa.sources.workspace import (
    materialize,
    materialize_and_cleanup,
    get_scratch_root,
)
from tests.support import assert_same_rows, database, executed_plan, make_df, to_tuples

YEAR_SCHEMA = "year int, name string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_self_overwrite_supports_schema_change(spark, tmp_path, file_format):
    table = Table(spark, str(tmp_path / "t"), file_format)
    table.overwrite(
        make_df(
            spark, [("1", "a"), (None, "b"), ("-2", "c")], "year string, old string"
        )
    )
    table.overwrite(
        table.read().select(F.col("year").cast("int"), F.upper("old")), "year"
    )
    reloaded_df = Table(spark, table.path).read()
    assert reloaded_df.dtypes == [("year", "int"), ("upper(old)", "string")]
    assert_same_rows(reloaded_df, [(1, "A"), (None, "B"), (-2, "C")])


def test_failed_overwrite_preserves_existing_data(spark, table):
    table.overwrite(spark.range(3))
    failing_df = table.read().select(
        F.when(F.col("id") == 2, F.raise_error("lost")).otherwise("x")
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df)
    assert_same_rows(table.read(), [(0,), (1,), (2,)])
    assert_same_rows(spark.read.parquet(table.path), [(0,), (1,), (2,)])


@pytest.mark.parametrize("partition_by", [None, "year"])
def test_external_readers_see_only_latest_overwrite(spark, table, partition_by):
    table.overwrite(spark.range(3).withColumn("old", F.lit(1)), "old")
    rows = [(1, "a"), (2, "b")]
    Table(spark, table.path).overwrite(make_df(spark, rows, YEAR_SCHEMA), partition_by)
    parquet_df = spark.read.parquet(table.path)
    assert (
        {*parquet_df.columns}
        == {*pq.read_table(table.path).schema.names}
        == {"name", "year"}
    )
    assert_same_rows(parquet_df.select("year", "name"), rows)
    glob_result = database().sql(f"SELECT year, name FROM '{table.path}/**/*.parquet'")
    assert_same_rows(glob_result.fetchall(), rows)


@pytest.mark.parametrize("renames_done", range(2, 8))
def test_commit_interrupted_between_renames_is_rolled_forward(
    spark, table, monkeypatch, renames_done
):
    table.overwrite(make_df(spark, [(1, "a"), (2, "b"), (3, "c")], YEAR_SCHEMA), "year")
    original_rename = Folder.rename
    allowed_renames = iter(range(renames_done))

    def rename_or_fail(folder, name, new_name):
        next(allowed_renames)
        original_rename(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(Folder, "rename", rename_or_fail)
        table.replace_partitions(
            make_df(spark, [(2, "B"), (4, "D")], YEAR_SCHEMA), {2, 3, 4}, {"batch": 1}
        )
    reopened = Table(spark, table.path)
    assert reopened.notes() == {"batch": 1}
    assert_same_rows(reopened.read(), [(1, "a"), (2, "B"), (4, "D")])


def test_open_table_sees_commits_from_other_writers(spark, table):
    table.overwrite(spark.range(1))
    Table(spark, table.path).overwrite(spark.range(2)).overwrite(spark.range(3))
    assert table.append(spark.range(1)).read().count() == 4


def test_partitions_are_read_and_replaced_independently(spark, table):
    table.overwrite(
        make_df(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")], YEAR_SCHEMA), "year"
    )
    versions_before = table.state().stamps
    untouched_files = table.read({1}).inputFiles()
    table.replace_partitions(
        make_df(spark, [(2, "B"), (4, "E")], YEAR_SCHEMA), {2, 3, 4}
    )
    assert_same_rows(table.read(), [(1, "a"), (2, "B"), (4, "E"), (None, "d")])
    assert to_tuples(table.read({None})) == [(None, "d")]
    assert to_tuples(table.read({3})) == []
    assert table.read({1}).inputFiles() == untouched_files
    assert table.state().partitions_changed_since(versions_before) == {2, 3, 4}
    assert "PartitionFilters: [isnotnull(year" in executed_plan(
        table.read().filter("year = 2")
    )
    with pytest.raises(ValueError, match="were to be kept"):
        table.replace_partitions(make_df(spark, [(1, "stray")], YEAR_SCHEMA), {2})


def test_replace_rows_rewrites_only_affected_files(spark, table):
    untouched_files = (
        table.append(make_df(spark, [(1, "a")], YEAR_SCHEMA)).read().inputFiles()
    )
    table.append(make_df(spark, [(2, "b"), (3, "c")], YEAR_SCHEMA).coalesce(1))
    table.replace_rows(
        make_df(spark, [(2,)], "year int"), make_df(spark, [(4, "d")], YEAR_SCHEMA)
    )
    assert_same_rows(table.read(), [(1, "a"), (3, "c"), (4, "d")])
    assert set(untouched_files) < set(table.read().inputFiles())


def test_empty_partitioned_table_preserves_schema(spark, table):
    stored_df = table.overwrite(make_df(spark, [], YEAR_SCHEMA), "year").read()
    assert (stored_df.dtypes, stored_df.count()) == (
        [("year", "int"), ("name", "string")],
        0,
    )


def test_append_adds_columns_but_rejects_type_changes(spark, table):
    table.append(make_df(spark, [(1, "a")], YEAR_SCHEMA), notes={"first": 1})
    table.append(
        make_df(spark, [(True, 2)], "new boolean, year int"), notes={"second": 2}
    )
    assert_same_rows(table.read(), [(1, "a", None), (2, None, True)])
    assert table.notes() == {"first": 1, "second": 2}
    with pytest.raises(ValueError, match="year is stored as int"):
        table.append(make_df(spark, [("3",)], "year string"))


def test_replaced_data_is_deleted_only_by_the_run_that_wrote_it(spark, table):
    Table(spark, table.path).overwrite(spark.range(7))
    table.append(spark.range(1)).overwrite(spark.range(2)).overwrite(spark.range(3))
    stale_df = spark.read.parquet(*(f"{folder}/old" for folder in table.leftovers()))
    assert (stale_df.count(), table.read().count()) == (8, 3)


def test_compaction_preserves_rows_and_metadata(spark, table):
    table.overwrite(make_df(spark, [(1, "a"), (2, "b")], YEAR_SCHEMA), "year")
    table.replace_partitions(
        make_df(spark, [(2, "B")], YEAR_SCHEMA), {2}, notes={"batch": 4}
    )
    assert_same_rows(table.compact().read(), [(1, "a"), (2, "B")])
    assert (table.notes(), table.leftovers()) == ({"batch": 4}, [])


def test_externally_written_table_is_readable_once_committed(spark, table):
    Path(table.path, "_temporary").mkdir(parents=True)
    assert not table.exists()
    with pytest.raises(MissingTable):
        table.read()
    spark.range(4).write.mode("append").parquet(table.path)
    assert table.read().count() == 4


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("pointer", "ação")
    with pytest.raises(FileExistsError):
        folder.publish_text("pointer", "other")
    assert folder.read_text("pointer") == "ação"


def test_task_filesystem_treats_paths_literally_and_requires_scheme():
    assert task_filesystem("file:/lake/100%20 #1?.csv")[1] == "/lake/100%20 #1?.csv"
    with pytest.raises(ValueError, match="scheme"):
        task_filesystem("lake/file.csv")


def test_materialize_writes_to_scratch_root(spark):
    scratch_path = Folder(spark, get_scratch_root(spark)).location().partition(":")[2]
    assert all(
        scratch_path in path
        for path in materialize(spark.range(3), "test").inputFiles()
    )


def test_materialize_and_cleanup_deletes_only_its_own_intermediates(spark):
    upstream_df = materialize(spark.range(3), "earlier")
    result_df = materialize_and_cleanup(
        lambda: materialize(upstream_df.filter("id > 0"), "passing"), "result"
    )
    assert (upstream_df.count(), result_df.count()) == (3, 2)
    assert not any(
        "passing" in name
        for name in Folder(spark, get_scratch_root(spark)).subfolders()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=cluster_context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch"}, sparkContext=cluster_context
    )
    assert get_scratch_root(configured_spark) == "hdfs:///scratch"
