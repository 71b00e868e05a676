"""Tables stored as plain Parquet folders, with a crash-safe commit protocol.

Spark's built-in overwrite deletes the target first, so a failed job loses the table and a job
cannot overwrite a table that it reads. Here writes are staged in a work folder next to the table,
and renamed into place only when complete:

    gold/fato_acessos/part-....parquet         current data only, readable by any tool
    gold/fato_acessos/_table.json              schema, and properties identifying the writing job
    gold/_work/fato_acessos/<stamp>/new, old   a commit's staged data, and the data it replaced

Renames are recorded in a write-ahead log, so the next job can complete them after a crash. A table
supports one writer at a time. Writes never shuffle: each task writes one file per partition that it
holds, keeping up to 64 open concurrently to avoid a sort. Apply a "rebalance" hint first if the
data is small or scattered across tasks.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructField, StructType

from lagoa.functions.text import quoted
from lagoa.session import scoped_defaults
from lagoa.sources.filesystem import Folder

TableProperties = Mapping[str, Any]
Partition = int | None

_STATE_FILE = "_table.json"
_MOVES_FILE = "moves.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Keep one file open per partition in each task. Spark would otherwise sort the task's rows first
# and spill several times the table's size. It still sorts the remaining rows past this limit.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


class MissingTable(LookupError):
    """Raised when no committed table exists at a path."""


@dataclass(frozen=True)
class TableState:
    """Table metadata. `stamps` maps each partition folder to the ID of its latest commit.

    An unpartitioned table has a single commit ID, keyed by the empty string.
    """

    file_format: str
    schema: dict
    partition_by: str | None
    stamps: dict[str, str]
    notes: dict

    def partitions(self) -> set[Partition]:
        return set(map(_parse_partition, self.stamps))

    def folders_of(self, partitions: Collection[Partition]) -> list[str]:
        return [
            folder for folder in self.stamps if _parse_partition(folder) in partitions
        ]

    def partitions_changed_since(self, commit_ids: Mapping[str, str]) -> set[Partition]:
        return {
            _parse_partition(folder)
            for folder, _ in self.stamps.items() ^ commit_ids.items()
        }


class Table:
    """A file-based table. Also reads committed Parquet, ORC or Delta folders from other writers.

    Replaced data is deleted if this instance wrote it. Data from other runs is retained in the work
    folder; see `leftovers`. Use `read_only` when reading concurrently with a writer, so that the
    reader does not replay the writer's pending renames.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        read_only: bool = False,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.file_format = file_format
        self._read_only = read_only
        self._folder = Folder(spark, self.path)
        parent, _, self.name = self._folder.location().rpartition("/")
        self._parent = Folder(spark, parent)
        self._work = Folder(spark, f"{parent}/_work/{self.name}")
        self._last_written: TableState | None = None
        self._own_entries: set[str] = set()

    def state(self) -> TableState | None:
        """Return the table metadata, or None if the folder is missing or another tool wrote it.

        Completes any interrupted commit first, unless the table is read-only.
        """
        if not self._read_only and self._work.contains(_MOVES_FILE):
            self._move(json.loads(self._work.read_text(_MOVES_FILE)))
        if self._folder.contains(_STATE_FILE):
            return TableState(**json.loads(self._folder.read_text(_STATE_FILE)))
        return None

    def notes(self) -> TableProperties:
        state = self.state()
        return state.notes if state else {}

    def exists(self) -> bool:
        return bool(self.state() or self._foreign_format())

    def edition(self) -> TableState | int | None:
        """Return a version token that changes with the data, or None if there is no table."""
        return self.state() or (self._foreign_format() and self._folder.modified_at())

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table or the given partitions. Call again after that data is replaced."""
        state = self.state() if partitions is None else self._laid_out(partitioned=True)
        if state is None:
            return self._read_foreign()
        if partitions is None:
            return self._scan(state, [""])
        return self._scan(state, state.folders_of(partitions))

    def create_if_missing(
        self,
        schema: StructType,
        partition_by: str | None = None,
        notes: TableProperties | None = None,
    ) -> "Table":
        """Create an empty table if one does not already exist."""
        if self.state():
            return self
        state = TableState(
            self.file_format,
            _fields_to_json(schema),
            partition_by,
            {},
            dict(notes or {}),
        )
        return self._commit(uuid.uuid4().hex, state)

    def overwrite(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        notes: TableProperties | None = None,
    ) -> "Table":
        """Replace the data, schema and partitioning. `rows` may be derived from this table."""
        state = TableState(
            self.file_format, _fields_to_json(rows.schema), partition_by, {}, {}
        )
        return self._commit(*self._stage(rows, state, notes))

    def append(self, rows: DataFrame, notes: TableProperties | None = None) -> "Table":
        """Append rows with schema evolution. New columns are null in existing rows."""
        if self.state() is None:
            return self.overwrite(rows, notes=notes)
        state = self._laid_out(partitioned=False)
        return self._commit(
            *self._stage(rows, _evolve_schema(state, rows.schema), notes), replaced=[]
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[Partition],
        notes: TableProperties | None = None,
    ) -> "Table":
        """Overwrite the given partitions with `rows`, dropping any that receive no rows."""
        state = self._laid_out(partitioned=True)
        replaced = state.folders_of(partitions)
        retained_commit_ids = {
            name: state.stamps[name] for name in state.stamps.keys() - replaced
        }
        commit_id, state = self._stage(
            rows,
            replace(_evolve_schema(state, rows.schema), stamps=retained_commit_ids),
            notes,
        )
        if not retained_commit_ids.items() <= state.stamps.items():
            raise ValueError(
                f"rows belong to partitions of {self.path} that were to be kept"
            )
        return self._commit(commit_id, state, replaced)

    def replace_rows(
        self, keys_df: DataFrame, rows: DataFrame, notes: TableProperties | None = None
    ) -> "Table":
        """Delete the rows matching `keys_df` and insert `rows`, rewriting only the affected files.

        The table takes on the schema of `rows`.
        """
        state = replace(
            self._laid_out(partitioned=False), schema=_fields_to_json(rows.schema)
        )
        file_keys_df = self._scan(state, [""]).select(
            "_metadata.file_name", *keys_df.columns
        )
        affected_files_df = (
            file_keys_df.join(keys_df, keys_df.columns, "left_semi")
            .select("file_name")
            .distinct()
        )
        affected_files = [row.file_name for row in affected_files_df.collect()]
        unmatched_df = self._scan(state, affected_files).join(
            keys_df, keys_df.columns, "left_anti"
        )
        rows = rows.union(unmatched_df.selectExpr(*map(quoted, rows.columns)))
        return self._commit(*self._stage(rows, state, notes), affected_files)

    def compact(self) -> "Table":
        """Compact the table into fewer files. Streaming adds small files with every micro-batch."""
        state = self.state()
        if state is None:
            raise MissingTable(self.path)
        rows = self.read().hint(
            "rebalance", *map(quoted, filter(None, [state.partition_by]))
        )
        return self.overwrite(rows, state.partition_by, state.notes)

    def leftovers(self) -> list[str]:
        """List orphaned folders holding failed writes or replaced data from other runs."""
        return [f"{self._work.path}/{name}" for name in self._work.subfolders()]

    def _scan(self, state: TableState, entries: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(state.schema)
        reader = self.spark.read.format(state.file_format).schema(schema)
        paths = [f"{self.path}/{entry}" for entry in entries]
        if state.partition_by is None or not paths:
            return reader.load(paths)
        return reader.load(paths, basePath=self.path).selectExpr(
            *map(quoted, schema.names)
        )

    def _stage(
        self, rows: DataFrame, state: TableState, notes: TableProperties | None
    ) -> tuple[str, TableState]:
        """Write rows to a new staging folder and return the commit ID and updated state."""
        commit_id = uuid.uuid4().hex
        partition_col = state.partition_by
        if partition_col and not isinstance(
            rows.schema[partition_col].dataType, IntegralType
        ):
            raise ValueError(f"the partition column {partition_col} must hold integers")
        staging_folder = self._staged(commit_id)
        with scoped_defaults(
            rows.sparkSession, _UNSORTED_WRITES if partition_col else {}
        ):
            rows.write.save(
                staging_folder.path, state.file_format, partitionBy=partition_col
            )
        commit_ids = state.stamps | dict.fromkeys(
            staging_folder.subfolders() if partition_col else [""], commit_id
        )
        return commit_id, replace(
            state, stamps=commit_ids, notes={**state.notes, **(notes or {})}
        )

    def _staged(self, commit_id: str) -> Folder:
        return Folder(self.spark, f"{self._work.path}/{commit_id}/new")

    def _commit(
        self, commit_id: str, state: TableState, replaced: Sequence[str] | None = None
    ) -> "Table":
        """Swap in staged data for the `replaced` files or partitions (the whole table if None)."""
        if self.state() != self._last_written:
            self._own_entries = set()
        staging_folder = self._staged(commit_id)
        work_path = f"_work/{self.name}/{commit_id}"
        staging_folder.publish_text(_STATE_FILE, json.dumps(asdict(state)))
        to_add = set(staging_folder.entries())
        if replaced is None:
            to_remove = set(self._folder.entries())
            swaps = [("", self._parent.contains(self.name), True)]
        else:
            Folder(self.spark, f"{self._work.path}/{commit_id}/old").create()
            to_remove, to_add = {*replaced, _STATE_FILE}, to_add - {"_SUCCESS"}
            names = sorted(to_remove | to_add, key=lambda name: name == _STATE_FILE)
            swaps = [(f"/{name}", name in to_remove, name in to_add) for name in names]
        moves = []
        for entry, should_remove, should_add in swaps:
            if should_remove:
                moves.append((self.name + entry, f"{work_path}/old{entry}"))
            if should_add:
                moves.append((f"{work_path}/new{entry}", self.name + entry))
        moves.append((f"_work/{self.name}/{_MOVES_FILE}", f"{work_path}/{_MOVES_FILE}"))
        self._work.publish_text(_MOVES_FILE, json.dumps(moves))
        self._move(moves)

        if to_remove <= self._own_entries:
            self._work.remove(commit_id)
        self._last_written, self._own_entries = (
            state,
            (self._own_entries - to_remove) | to_add,
        )
        return self

    def _move(self, moves: Sequence[Sequence[str]]) -> None:
        for source, target in moves:
            if not self._parent.contains(target):
                self._parent.rename(source, target)

    def _laid_out(self, partitioned: bool) -> TableState:
        state = self.state()
        if state is None:
            raise MissingTable(self.path)
        if bool(state.partition_by) != partitioned:
            raise ValueError(
                f"{self.path} is {'not ' if partitioned else ''}partitioned"
            )
        return state

    def _foreign_format(self) -> str | None:
        if self._folder.contains("_delta_log"):
            return "delta"
        return self.file_format if self._folder.contains("_SUCCESS") else None

    def _read_foreign(self) -> DataFrame:
        file_format = self._foreign_format()
        if file_format is None:
            raise MissingTable(self.path)
        return self.spark.read.load(self.path, file_format)


def collect_partitions(rows: DataFrame, partition_col: str) -> set[Partition]:
    """Collect the distinct partition values in `rows`."""
    return {row[0] for row in rows.select(partition_col).distinct().collect()}


def _parse_partition(folder: str) -> Partition:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else int(value)


def _fields_to_json(fields: Collection[StructField]) -> dict:
    return StructType(
        [StructField(field.name, field.dataType) for field in fields]
    ).jsonValue()


def _evolve_schema(state: TableState, incoming_schema: StructType) -> TableState:
    """Return the state with new columns appended to its schema. Type changes are rejected."""
    stored_schema = StructType.fromJson(state.schema)
    stored_types = {
        field.name: field.dataType.simpleString() for field in stored_schema
    }
    for field in incoming_schema:
        if stored_types.get(field.name) not in (None, field.dataType.simpleString()):
            raise ValueError(
                f"column {field.name} is stored as {stored_types[field.name]}"
            )
    new_fields = (field for field in incoming_schema if field.name not in stored_types)
    return replace(state, schema=_fields_to_json([*stored_schema, *new_fields]))
