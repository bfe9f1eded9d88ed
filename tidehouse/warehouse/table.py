"""Tables in the Spark catalog.

Spark's ``INSERT`` moves files into a table one by one, so an interrupted job can leave a partial write
visible. That is harmless where a rerun repairs it, and those operations use plain ``INSERT``. Where it
would lose data (a watermark that has advanced, a table rewritten from itself), the rows are first
*staged* in a new folder and the catalog is then *switched* to that location with ``ALTER TABLE``, which
is atomic per partition. Staged rows are appended to an existing partition by renaming their files, so an
append never copies existing data. Each table is assumed to have a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import StructType

from tidehouse.functions.logic import all_of
from tidehouse.operators.skew import cluster_for_write
from tidehouse.session import default_settings, union_all
from tidehouse.warehouse.folders import Folder, VersionedStore, materialize, escape_glob
from tidehouse.warehouse.sql_text import literal, partition_clause, table_name
from tidehouse.warehouse.storage import (
    LINES_TABLE,
    PARQUET,
    Storage,
    is_delimited_text,
    infer_storage,
)

VERSIONS_DIR = "_versions"
# Approximate target file size when appending to an existing partition.
APPENDED_FILE_BYTES = 256 * 2**20

_SWITCHED = "_SWITCHED"
_DRAFT_PREFIX = "draft-of-"
_MOVING_DIR = "_moving"
_RESETS_DIR = "_resets"
# AQE coalesces a few megabytes into one task, which would then write the files of every partition sequentially.
_PARALLELISM_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

PartitionValues = tuple[str, ...]


class SchemaMismatch(ValueError):
    """Raised when the input's column names or types do not match the target table."""


@dataclass(frozen=True)
class Version:
    """Data staged for a table: whole partitions, or all rows of an unpartitioned table."""

    table: Table
    label: str

    @cached_property
    def folder(self) -> Folder:
        """The staging folder for this version."""
        return self.table.home / VERSIONS_DIR / self.label

    def is_staged(self) -> bool:
        """Return whether the data has been fully written."""
        return self.folder.exists()

    def is_switched(self) -> bool:
        """Return whether this version has been committed to the table."""
        return (self.folder / _SWITCHED).exists()

    def serves(self, values: PartitionValues) -> bool:
        """Return whether a partition's catalog location already points to this version."""
        return f"/{VERSIONS_DIR}/{unquote(self.label)}/" in unquote(
            f"{self.table.partition_folder(values).path}/"
        )

    def read(self) -> DataFrame:
        """Read the staged rows, including those that a commit moved into existing partitions."""
        table = self.table
        marker = self.folder / _SWITCHED
        schema = table.schema
        partition_columns = table.partition_columns
        moves = json.loads(marker.read_file() or "[]") if marker.exists() else []
        dfs = []
        data_schema = StructType(
            [field for field in schema if field.name not in partition_columns]
        )
        if len(moves) < len(self.partitions()):
            dfs.append(
                table.storage.read(
                    table.spark, [self.folder.path], schema, partition_columns
                )
            )
        for values, target_path, file_names in moves:
            paths = [escape_glob(f"{target_path}/{name}") for name in file_names]
            moved_df = table.storage.read(table.spark, paths, data_schema, [])
            dfs.append(
                _with_partition_columns(moved_df, dict(zip(partition_columns, values)))
            )
        return union_all(dfs or [table.read().limit(0)])

    def partitions(self) -> dict[PartitionValues, Folder]:
        """Return the folder of each staged partition."""
        folders = {(): self.folder}
        for column in self.table.partition_columns:
            folders = {
                (*values, *_parse_partition_values(name)): folder / name
                for values, folder in folders.items()
                for name in folder.children()
                if name.startswith(f"{column}=")
            }
        return folders


class Table:
    """A catalog table, identified by a name such as ``ods.orders``. Partition values are non-empty strings."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name
        self._entry: dict | None = None

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def describe(self, partition_spec: Mapping[str, str] | None = None) -> dict:
        """Fetch the current catalog metadata for the backing table or one of its partitions."""
        clause = partition_clause(partition_spec) if partition_spec else ""
        return json.loads(
            self._sql("DESCRIBE TABLE EXTENDED", f"{clause} AS JSON").first()[0]
        )

    @property
    def schema(self) -> StructType:
        """The table schema, with partition columns last."""
        return self.read().schema

    @property
    def partition_columns(self) -> list[str]:
        """The partition columns, outermost first."""
        return self._definition().get("partition_columns", [])

    @property
    def home(self) -> Folder:
        """The root folder that the table was created in."""
        return Folder(
            self.spark, self._definition()["location"].rsplit(f"/{VERSIONS_DIR}/", 1)[0]
        )

    @property
    def storage(self) -> Storage:
        """The storage format used to stage data for this table."""
        return infer_storage(self._definition())

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self.spark.table(self.name)

    def read_partition(self, partition_spec: Mapping[str, str]) -> DataFrame:
        """Read one partition; the others are pruned without listing their files."""
        return self.read().filter(
            all_of(col(name) == value for name, value in partition_spec.items())
        )

    def read_partitions(self, partitions: Collection[PartitionValues]) -> DataFrame:
        """Read the given partitions."""
        columns = self.partition_columns
        partition_literals = [lit(list(values)) for values in partitions]
        # The metastore can only prune partitions using single-column predicates.
        pruning_filter = all_of(
            col(name).isin(*set(column_values))
            for name, column_values in zip(columns, zip(*partitions))
        )
        return self.read().filter(
            pruning_filter & array(*columns).isin(partition_literals)
        )

    def partition_names(self) -> DataFrame:
        """Return the partition names in the catalog, such as ``day=20241106/hour=01``."""
        return self._sql("SHOW PARTITIONS").toDF("partition_name")

    def partitions(self) -> list[PartitionValues]:
        """Return the values of every partition registered in the catalog."""
        return [
            _parse_partition_values(row[0])
            for row in self._sql("SHOW PARTITIONS").collect()
        ]

    def partitions_named_by(self, df: DataFrame) -> list[PartitionValues]:
        """Return the distinct partition values in ``df``, whether or not those partitions exist."""
        return [
            tuple(row)
            for row in df.select(*self.partition_columns).distinct().collect()
        ]

    def partition_folder(self, values: PartitionValues) -> Folder:
        """Return a partition's catalog location. Pass empty ``values`` for an unpartitioned table."""
        return Folder(
            self.spark,
            self.describe(dict(zip(self.partition_columns, values)))["location"],
        )

    def partition_values(self, partition_spec: Mapping[str, str]) -> PartitionValues:
        """Return a partition spec's values in table order. The spec must cover all partition columns."""
        if partition_spec.keys() != set(self.partition_columns):
            raise ValueError(f"{self.name} is partitioned by {self.partition_columns}")
        return tuple(partition_spec[column] for column in self.partition_columns)

    def run_label(self, run_id: str) -> str:
        """Return the label that makes a run, such as a daily load, idempotent until ``forget_runs`` is called."""
        reset_count = len((self.home / _RESETS_DIR).children())
        return f"{reset_count}-{run_id}" if reset_count else run_id

    def forget_runs(self) -> None:
        """Reset the run labels so that all runs can be replayed, because their data is about to be discarded."""
        (self.home / _RESETS_DIR).mark(generate_version_label())

    def unfinished_labels(self, prefix: str) -> list[str]:
        """Return the labels starting with ``prefix`` that an interrupted job staged but did not commit."""
        labels = {
            name.removeprefix(_DRAFT_PREFIX)
            for name in (self.home / VERSIONS_DIR).children()
        }
        return sorted(
            name
            for name in labels
            if name.startswith(prefix) and not Version(self, name).is_switched()
        )

    def refresh(self) -> None:
        """Invalidate the session's cached file listing for the table."""
        self._sql("REFRESH TABLE")

    def require_schema(self, schema: StructType) -> None:
        """Raise ``SchemaMismatch`` unless ``schema`` has this table's columns, in any order."""
        actual = _get_column_types(schema)
        expected = _get_column_types(self.schema)
        if actual != expected:
            raise SchemaMismatch(
                f"{self.name} has the columns {expected}, but the rows have {actual}"
            )

    def create(
        self,
        schema: StructType,
        partition_by: Sequence[str] = (),
        storage: Storage = PARQUET,
    ) -> Table:
        """Create an empty table if it does not exist; ``schema`` includes the partition columns."""
        storage.declare(self.spark, self.name, schema, partition_by)
        return self

    def recreate(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        storage: Storage = PARQUET,
    ) -> Table:
        """Replace the table's schema and data with ``df``, discarding all previous partitions.

        An existing table keeps its storage format and is not modified until ``df`` is fully materialized.
        """
        if not self.exists():
            self.create(df.schema, partition_by, storage).fill(df, partition_by)
        elif (_get_column_types(df.schema), list(partition_by)) == (
            _get_column_types(self.schema),
            self.partition_columns,
        ):
            version = self.stage(df)
            self.forget_runs()
            self.switch(version, replacing=self._listed())
        else:
            storage, df = self.storage, materialize(df)
            if not df.filter(storage.unfit(df.schema, partition_by)).isEmpty():
                raise ValueError(f"the format of {self.name} cannot hold the new rows")
            self._drop()
            self.create(df.schema, partition_by, storage).rewrite(df)
        return self

    def fill(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Table:
        """Insert ``df`` as new files, creating the table if needed. Does not check for duplicate keys."""
        self.create(df.schema, partition_by).require_schema(df.schema)
        if is_delimited_text(self._definition()):
            self.append(df)
        else:
            df.select(*self.schema.names).write.insertInto(self.name)
        return self

    def insert_values(self, rows: Sequence[Sequence[object]]) -> None:
        """Insert literal rows, given in the table's column order. Does not check for duplicate keys."""
        schema = self.schema
        if any(len(row) != len(schema) for row in rows):
            raise SchemaMismatch(f"every row needs a value for each of {schema.names}")
        params, row_exprs = {}, []
        for row_index, row in enumerate(rows):
            # Use named parameters, because Spark 4.1 binds a long list of positional ones out of order.
            param_names = [f"row{row_index}_{position}" for position in range(len(row))]
            params.update(zip(param_names, row))
            casts = (
                f"CAST(:{name} AS {field.dataType.simpleString()})"
                for name, field in zip(param_names, schema)
            )
            row_exprs.append(f"({', '.join(casts)})")
        if row_exprs:
            self.fill(
                self.spark.sql(f"VALUES {', '.join(row_exprs)}", params)
                .toDF(*schema.names)
                .coalesce(1)
            )

    def overwrite_named_partitions(self, df: DataFrame) -> None:
        """Replace or create only the partitions present in ``df`` (dynamic partition overwrite)."""
        if is_delimited_text(self._definition()):
            self.switch(self.stage(df))
            return
        self.require_schema(df.schema)
        self.finish_appends()
        self.spark.sql(
            "INSERT OVERWRITE IDENTIFIER(:name) WITH ('partitionOverwriteMode' = 'dynamic') SELECT * FROM {rows}",
            {"name": self.name},
            rows=df.select(*self.schema.names),
        )

    def overwrite_partition(
        self, df: DataFrame, partition_spec: Mapping[str, str]
    ) -> None:
        """Atomically replace one partition; ``df`` may read from this same table."""
        self.switch(
            self.stage(_with_partition_columns(df, partition_spec)),
            replacing=[self.partition_values(partition_spec)],
        )

    def drop_partitions(self, partitions: Collection[PartitionValues]) -> None:
        """Drop partitions from the catalog in ascending order."""
        if partitions:
            self._sql(
                "ALTER TABLE",
                f"DROP {', '.join(map(self._clause, sorted(partitions)))}",
            )

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows to their partitions and return them as stored. See ``add_files`` for failure recovery.

        An append with a ``label`` is idempotent: it is applied at most once, however often it is retried.
        """
        version = self.stage_append(df, label)
        self.add_files(version)
        return version.read()

    def append_fitting(self, df: DataFrame, quarantine: Table) -> None:
        """Append the rows that this table's format can store, and quarantine the rest in a Parquet table."""
        is_invalid = self.storage.unfit(self.schema, self.partition_columns)
        quarantine.create(self.schema, self.partition_columns).append(
            df.filter(is_invalid)
        )
        self.append(df.filter(~is_invalid))

    def append_partition(
        self, df: DataFrame, partition_spec: Mapping[str, str], label: str | None = None
    ) -> DataFrame:
        """Append ``df`` to a single static partition. See ``append``."""
        return self.append(_with_partition_columns(df, partition_spec), label)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the whole table; ``df`` may read from this same table.

        The overwrite is atomic for an unpartitioned table, and otherwise only atomic per partition.
        """
        self.switch(self.stage(df), replacing=self._listed())

    def stage(self, df: DataFrame, label: str | None = None) -> Version:
        """Write ``df`` to a staging folder without committing it. A label that is already staged is not rewritten."""
        self.require_schema(df.schema)
        self.finish_appends()
        version = Version(self, label or generate_version_label())
        self.storage.publish(
            df.select(*self.schema.names), self.partition_columns, version.folder
        )
        return version

    def stage_clustered(self, df: DataFrame, label: str | None = None) -> Version:
        """Stage data that spans many partitions, writing few files per partition and using all cores."""
        with default_settings(
            df.sparkSession, _PARALLELISM_CONF if self.partition_columns else {}
        ):
            return self.stage(cluster_for_write(df, self.partition_columns), label)

    def stage_append(self, df: DataFrame, label: str | None = None) -> Version:
        """Stage ``df`` for ``add_files``, evaluating it once. Files are coalesced if any target partition exists."""
        version = Version(self, label or generate_version_label())
        if not version.is_staged():
            is_new_draft = not Version(self, _DRAFT_PREFIX + version.label).is_staged()
            draft = self.stage(df, _DRAFT_PREFIX + version.label)
            if draft.partitions().keys() & self._listed():
                self.stage(
                    draft.read().coalesce(
                        1 + draft.folder.size() // APPENDED_FILE_BYTES
                    ),
                    version.label,
                )
                if is_new_draft:
                    VersionedStore(kept=0).add(draft.folder)
            else:
                draft.folder.rename(version.folder)
        return version

    def switch(
        self, version: Version, replacing: Iterable[PartitionValues] = ()
    ) -> None:
        """Commit a staged version by pointing the catalog at it. If interrupted, call again to resume.

        Partitions in ``replacing`` that have no staged data are dropped.
        """
        if version.is_switched():
            return
        if self.partition_columns:
            self._switch_partitions(version, version.partitions(), set(replacing))
        elif not version.serves(()):
            self._sql("ALTER TABLE", f"SET LOCATION {literal(version.folder.path)}")
        version.folder.mark(_SWITCHED)

    def add_files(self, version: Version) -> None:
        """Add staged files to their partitions without modifying existing files.

        Adding a new partition or a single file is atomic. If a multi-file move is interrupted,
        calling this again or calling ``finish_appends`` moves the remaining files.
        """
        if version.is_switched():
            return
        staged = version.partitions()
        existing = self._listed()
        manifest = self.home / _MOVING_DIR / version.label
        if not manifest.exists():
            overlapping = [
                values
                for values in sorted(staged.keys() & existing)
                if not version.serves(values)
            ]
            if not overlapping:
                self.switch(version)
                return
            moves = [
                (
                    values,
                    self.partition_folder(values).path,
                    staged[values].data_files(),
                )
                for values in overlapping
            ]
            (self.home / _MOVING_DIR).write_file(
                version.label, json.dumps(moves).encode()
            )
        for values, target_path, _ in json.loads(manifest.read_file()):
            folder = staged.pop(tuple(values))
            for name in folder.data_files():
                (folder / name).rename(Folder(self.spark, target_path) / name)
        self.refresh()
        if staged:
            self._switch_partitions(version, staged, set())
        manifest.rename(version.folder / _SWITCHED)

    def finish_appends(self) -> None:
        """Complete any interrupted ``add_files`` calls. Every write to the table does this first."""
        for label in (self.home / _MOVING_DIR).data_files():
            self.add_files(Version(self, label))

    def _switch_partitions(
        self,
        version: Version,
        staged: Mapping[PartitionValues, Folder],
        replacing: set[PartitionValues],
    ) -> None:
        """Switch partitions in ascending order, so an interruption never leaves a gap before a committed one."""
        existing = set(self.partitions())
        remaining = [
            values
            for values in sorted(staged)
            if values not in existing or not version.serves(values)
        ]
        for exists, group in groupby(remaining, key=existing.__contains__):
            updates = [
                (self._clause(values), literal(staged[values].path)) for values in group
            ]
            if exists:
                for clause, location in updates:
                    self._sql("ALTER TABLE", f"{clause} SET LOCATION {location}")
            else:
                add_clauses = " ".join(
                    f"{clause} LOCATION {location}" for clause, location in updates
                )
                self._sql("ALTER TABLE", f"ADD {add_clauses}")
        self.drop_partitions((replacing & existing) - staged.keys())

    def _listed(self) -> set[PartitionValues]:
        """Return the partitions in the catalog; an unpartitioned table counts as one partition with no values."""
        return set(self.partitions()) if self.partition_columns else {()}

    def _definition(self) -> dict:
        """Return the cached catalog metadata of the backing table, including its ``name``."""
        name = self.name
        while self._entry is None:
            metadata = json.loads(
                self.spark.sql(
                    f"DESCRIBE TABLE EXTENDED {table_name(name)} AS JSON"
                ).first()[0]
            )
            if LINES_TABLE in metadata.get("table_properties", {}):
                name = metadata["table_properties"][LINES_TABLE]
            else:
                self._entry = metadata | {"name": name}
        return self._entry

    def _drop(self) -> None:
        if self._definition()["name"] != self.name:
            self.spark.sql(f"DROP VIEW {table_name(self.name)}")
        self._sql("DROP TABLE")
        self._entry = None

    def _clause(self, values: PartitionValues) -> str:
        return partition_clause(dict(zip(self.partition_columns, values)))

    def _sql(self, command: str, clauses: str = "") -> DataFrame:
        return self.spark.sql(
            f"{command} {table_name(self._definition()['name'])} {clauses}"
        )


def generate_version_label() -> str:
    """Generate a unique version label that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _with_partition_columns(
    df: DataFrame, partition_spec: Mapping[str, str]
) -> DataFrame:
    if conflicts := partition_spec.keys() & set(df.columns):
        raise SchemaMismatch(
            f"the rows already have the partition columns {sorted(conflicts)}"
        )
    return df.withColumns(
        {column: lit(value) for column, value in partition_spec.items()}
    )


def _get_column_types(schema: StructType) -> list[tuple[str, str]]:
    return sorted((field.name, field.dataType.simpleString()) for field in schema)


def _parse_partition_values(name: str) -> PartitionValues:
    return tuple(unquote(segment.partition("=")[2]) for segment in name.split("/"))
