"""Full load from archives or landed files to gold, resumable after any interruption."""

import logging
import uuid
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.operators.profile import describe_columns, union_all
from lagoa.operators.star import write_dimensions, write_fact
from lagoa.plans.bronze import MALFORMED_LINES, read_landed_files, load_bronze
from lagoa.plans.extract import LANDED_FILES, read_source_archives, land_archives
from lagoa.plans.gold import DIMENSIONS, FACT, access_star
from lagoa.plans.lake import BRONZE_TABLE, SILVER_TABLE, Lake, drop_internal_columns
from lagoa.plans.silver import INVALID_ROWS, conform, load_silver
from lagoa.sources.datasets import REPORT_SCHEMA
from lagoa.sources.landing import LandedFiles
from lagoa.sources.tables import TableProperties, Table

log = logging.getLogger(__name__)

# Maps each table of a load to its layer, in build order.
TABLE_LAYERS = {
    BRONZE_TABLE: "bronze",
    SILVER_TABLE: "silver",
    **dict.fromkeys((*DIMENSIONS, FACT), "gold"),
}

_ACCESS_COLUMNS = {SILVER_TABLE: "acessos", FACT: "total_acessos"}


class NothingLanded(RuntimeError):
    """Raised when there are no report files to load. The data tables are left unchanged."""


@dataclass(frozen=True)
class Load:
    """A single load of a lake. Each stage reads the stored output of the previous stage.

    Every table is committed with `load_id`, so rerunning a load with the same id skips the
    completed tables and builds the rest.
    """

    lake: Lake
    load_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    strict: bool = False
    thousands_separator: str | None = None
    by_month: bool = False
    unique_fact: bool = False

    def from_archives(
        self,
        archives: DataFrame,
        file_names: Collection[str] | None = None,
        stop_after: str = FACT,
    ) -> list[str]:
        """Extract and load the reports in `archives`. Return the names of the tables built."""
        landed_table = self.lake.control(LANDED_FILES)
        if not self._finished(landed_table):
            land_archives(self.lake, archives, file_names, self.notes)
        files = LandedFiles.from_listing(landed_table.read())
        if not files.count:
            raise NothingLanded("no readable archive holds a report file")
        return self.from_files(files, stop_after)

    def from_folder(self, folder: str, stop_after: str = FACT) -> list[str]:
        """Load the reports under a landing folder. Return the names of the tables built."""
        files = LandedFiles.from_folder(self.lake.spark, folder)
        if not files.count:
            raise NothingLanded(f"there is no report file in {folder}")
        return self.from_files(files, stop_after)

    def from_files(self, files: LandedFiles, stop_after: str = FACT) -> list[str]:
        """Build the pending tables up to and including `stop_after`, and return their names."""
        lake = self.lake
        properties = self.notes
        star = access_star()
        order = list(TABLE_LAYERS)
        pending = [
            name
            for name in self._unfinished()
            if order.index(name) <= order.index(stop_after)
        ]
        log.info("load %s builds %s", self.load_id, ", ".join(pending) or "nothing")
        if BRONZE_TABLE in pending:
            load_bronze(lake, files, self.strict, notes=properties)
        if SILVER_TABLE in pending:
            bronze = lake.bronze().read()
            load_silver(
                lake,
                bronze,
                self.thousands_separator,
                self.strict,
                self.by_month,
                properties,
            )
        if set(pending) & set(DIMENSIONS):
            write_dimensions(star, lake.silver().read(), lake.gold, pending, properties)
        if FACT in pending:
            write_fact(
                star, lake.silver().read(), lake.gold, self.unique_fact, properties
            )
        return pending

    @property
    def notes(self) -> TableProperties:
        """The table properties committed with each table of this load."""
        options = [
            self.strict,
            self.thousands_separator,
            self.by_month,
            self.unique_fact,
        ]
        return {"load": self.load_id, "options": options}

    def continues(self) -> str | None:
        """Return the previous load's id if this run can update its bronze and silver per file."""
        lake = self.lake
        tables = (lake.control(LANDED_FILES), lake.bronze(), lake.silver())
        previous_id = tables[0].notes().get("load")
        is_compatible = all(
            table.notes() == {**self.notes, "load": previous_id} for table in tables
        )
        return (
            previous_id
            if is_compatible and not (self.strict or self.by_month)
            else None
        )

    def _finished(self, table: Table, quarantine_name: str | None = None) -> bool:
        if (
            quarantine_name
            and self.strict
            and not self._finished(self.lake.quarantine(quarantine_name))
        ):
            return False
        return table.notes().get("load") == self.load_id

    def _unfinished(self) -> list[str]:
        """Return the tables this load has not committed, plus their downstream tables."""
        if not self._finished(self.lake.bronze(), MALFORMED_LINES):
            return [BRONZE_TABLE, SILVER_TABLE, *DIMENSIONS, FACT]
        if not self._finished(self.lake.silver(), INVALID_ROWS):
            return [SILVER_TABLE, *DIMENSIONS, FACT]
        pending_dimensions = [
            name for name in DIMENSIONS if not self._finished(self.lake.gold(name))
        ]
        if pending_dimensions or not self._finished(self.lake.gold(FACT)):
            return [*pending_dimensions, FACT]
        return []


def read_stored_tables(lake: Lake) -> dict[str, DataFrame]:
    """Read the existing tables of a load, keyed by name and without their internal columns."""
    tables = (lake.table(layer, name) for name, layer in TABLE_LAYERS.items())
    return {
        table.name: drop_internal_columns(table.read())
        for table in tables
        if table.exists()
    }


def compute_table_totals(lake: Lake) -> DataFrame:
    """Return each stored table's row count and, where applicable, its total accesses."""
    return union_all(
        df.agg(
            F.lit(TABLE_LAYERS[name]).alias("layer"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.sum(_ACCESS_COLUMNS.get(name, F.lit(None).cast("int"))).alias(
                "total_acessos"
            ),
        )
        for name, df in read_stored_tables(lake).items()
    )


def table_schemas(lake: Lake) -> DataFrame:
    """List the columns of every stored table with their data types and non-null counts."""
    return union_all(
        describe_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in read_stored_tables(lake).items()
    )


def etl_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the downloaded archives through all layers and return the stored fact table.

    If no reports are extracted, log the error and return an empty DataFrame.
    """
    lake = Lake.scratch(spark)
    try:
        Load(lake).from_archives(read_source_archives(spark, data_dir))
    except NothingLanded as error:
        log.error("the load failed: %s", error)
        star = access_star()
        empty_silver = conform(spark.createDataFrame([], REPORT_SCHEMA))
        return star.fact(empty_silver, star.members(empty_silver))
    return lake.gold(FACT).read()


def etl_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files, stop partway through gold, resume, and return per-table totals."""
    lake = Lake.scratch(spark)
    files = read_landed_files(spark, data_dir)
    partial_run = Load(lake)
    partial_run.from_files(files, stop_after="dim_geo")
    Load(lake, partial_run.load_id).from_files(files)
    return compute_table_totals(lake)


def describe_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files and describe the columns of all seven tables."""
    lake = Lake.scratch(spark)
    Load(lake).from_files(read_landed_files(spark, data_dir))
    return table_schemas(lake)
