"""Directory layout of the tables under a data lake's root."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lagoa.sources.filesystem import Folder
from lagoa.sources.tables import Table
from lagoa.sources.workspace import create_scratch_folder

LAYERS = ("bronze", "silver", "gold", "quarantine", "control")

BRONZE_TABLE = "acessos_banda_larga_fixa"
SILVER_TABLE = "acessos"

# Internal columns used by batch and streaming loads and hidden from readers. They cannot collide
# with report columns, because hyphens in report headers are normalized to underscores.
MONTH = "lake-month"
YEAR = "lake-year"
BUCKET = "lake-bucket"
SOURCE_FILE = "lake-file"
FIRST_RECEIVED = "lake-first-received"
NEW_PROVIDER = "lake-new-provider"


def drop_internal_columns(df: DataFrame) -> DataFrame:
    return df.drop(MONTH, YEAR, BUCKET, SOURCE_FILE, FIRST_RECEIVED, NEW_PROVIDER)


@dataclass(frozen=True)
class Lake:
    """A data lake with the following layers under one root folder:

    bronze/landing   raw report files, as published
    bronze           report rows, as strings
    silver           report rows, cast to their data types
    gold             the star schema, which is the layer exposed to SQL queries
    quarantine       rows rejected by a strict load
    control          load metadata and state, such as archive members and file layouts
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"
    read_only: bool = False

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared scratch space, kept until the application ends."""
        return cls(spark, create_scratch_folder(spark, "lake"))

    @property
    def landing_folder(self) -> str:
        return f"{self.root}/bronze/landing"

    @property
    def gold_folder(self) -> str:
        return f"{self.root}/gold"

    def bronze(self) -> Table:
        return self.table("bronze", BRONZE_TABLE)

    def silver(self) -> Table:
        return self.table("silver", SILVER_TABLE)

    def gold(self, name: str) -> Table:
        return self.table("gold", name)

    def quarantine(self, name: str) -> Table:
        return self.table("quarantine", name)

    def control(self, name: str) -> Table:
        return self.table("control", name)

    def table(self, layer: str, name: str) -> Table:
        return Table(
            self.spark, f"{self.root}/{layer}/{name}", self.file_format, self.read_only
        )

    def status(self) -> DataFrame:
        """List each stored table with its load id and leftover data for a retention job."""
        rows = [
            (layer, name, state.notes.get("load"), table.leftovers())
            for layer in LAYERS
            for name in Folder(self.spark, f"{self.root}/{layer}").subfolders()
            if (state := (table := self.table(layer, name)).state())
        ]
        schema = (
            "layer string, table_name string, load_id string, leftovers array<string>"
        )
        return self.spark.createDataFrame(rows, schema)
