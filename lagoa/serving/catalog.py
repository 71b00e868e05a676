"""Catalog of served tables: all committed tables directly under a folder."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.operators.profile import union_all
from lagoa.plans.gold import load_gold
from lagoa.plans.lake import Lake, drop_internal_columns
from lagoa.plans.silver import read_silver_rows
from lagoa.serving.results import to_json_rows, write_result
from lagoa.session import run_concurrently
from lagoa.sources.filesystem import Folder
from lagoa.sources.tables import MissingTable, Table

PREVIEW_ROWS = 10


class Catalog:
    """A snapshot of a folder's tables, taken on creation. Table names are case-insensitive."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._editions = self._stored_editions()
        tables = map(self._open, self._editions)
        self.tables = {
            table.name: drop_internal_columns(table.read()) for table in tables
        }
        self._names = {name.lower(): name for name in self.tables}

    def __contains__(self, name: str) -> bool:
        return name.lower() in self._names

    def is_outdated(self) -> bool:
        """Return whether a table was replaced, added or removed since the catalog was opened."""
        return self._stored_editions() != self._editions

    def names(self) -> DataFrame:
        """Return one row per table, with its `table_name`."""
        names = pa.array(list(self.tables), pa.string())
        return self.spark.createDataFrame(pa.table({"table_name": names}))

    def columns(self, name: str) -> DataFrame:
        """Return a table's schema as rows of `column_name`, 1-based `position` and `data_type`."""
        names, types = zip(*self.table(name).dtypes)
        positions = pa.array(range(1, len(names) + 1), pa.int32())
        metadata = pa.table(
            {"column_name": names, "position": positions, "data_type": types}
        )
        return self.spark.createDataFrame(metadata)

    def table(self, name: str) -> DataFrame:
        if name not in self:
            raise MissingTable(f"no table is served under the name {name!r}")
        return self.tables[self._names[name.lower()]]

    def preview(self, name: str, limit: int = PREVIEW_ROWS) -> DataFrame:
        """Return up to `limit` arbitrary rows of a table."""
        return self.table(name).limit(limit)

    def export(self, folder: str, file_format: str) -> None:
        """Export each table as plain files to a new subfolder of `folder`, for external tools."""
        writes = (
            partial(write_result, df, f"{folder}/{name}", file_format)
            for name, df in self.tables.items()
        )
        run_concurrently(self.spark, writes)

    def sizes(self) -> DataFrame:
        """Return the column count and row count of each table."""
        if not self.tables:
            schema = "table_name string, column_count int, row_count bigint"
            return self.spark.createDataFrame([], schema)
        return union_all(
            df.agg(
                F.lit(name).alias("table_name"),
                F.lit(len(df.columns)).alias("column_count"),
                F.count("*").alias("row_count"),
            )
            for name, df in self.tables.items()
        )

    def _open(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", read_only=True)

    def _stored_editions(self) -> dict:
        names = Folder(self.spark, self.folder).subfolders()
        return {
            name: version for name in names if (version := self._open(name).edition())
        }


def build_gold_folder(spark: SparkSession, data_dir: str, unique: bool = False) -> str:
    """Build the gold tables from the bronze dataset in a new lake and return their folder."""
    lake = Lake.scratch(spark)
    load_gold(lake, read_silver_rows(spark, data_dir), unique)
    return lake.gold_folder


def serve_list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver and gold, then list the tables in the gold folder with column and row counts."""
    lake = Lake.scratch(spark)
    load_gold(lake, lake.silver().overwrite(read_silver_rows(spark, data_dir)).read())
    return Catalog(spark, lake.gold_folder).sizes()


def serve_table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first few rows of each gold table as JSON objects with row numbers."""
    catalog = Catalog(spark, build_gold_folder(spark, data_dir))
    return union_all(
        to_json_rows(catalog.preview(name))
        .agg(F.collect_list("row_json").alias("shown"))
        .select(
            F.lit(name).alias("table_name"),
            F.posexplode("shown").alias("row_no", "row_json"),
        )
        for name in catalog.tables
    ).withColumn("row_no", F.col("row_no") + 1)
