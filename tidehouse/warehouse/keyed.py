"""Merge-on-read tables with one row per key, where each write is committed atomically as a new partition.

Rows are stored in ``<name>_layers``, whose first partition is the *base*. Each later partition is a delta *layer*
holding only the upserts and deletes of one write. The table name itself is a view that returns the latest row per
key, so it can be queried with plain SQL. To keep reads cheap, a single aggregation merges the delta layers whenever
there are too many, which rewrites every row changed since the base. ``compact`` also rewrites the base.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from tidehouse.warehouse.sql_text import quoted, table_name
from tidehouse.warehouse.table import PartitionValues, Table, Version

DELETED_COLUMN = "_deleted"
# A Hive metastore cannot filter on a partition column whose name starts with an underscore.
LAYER_COLUMN = "tidehouse_layer"

_BASE_LAYER = "0" * 12


class KeyedTable:
    """A table whose rows are uniquely identified by ``keys``, compared with null-safe equality.

    Delta layers are merged automatically once there are more than ``max_layers`` of them.
    """

    def __init__(self, table: Table, keys: Sequence[str], max_layers: int = 8) -> None:
        self.table = table
        self.keys = keys
        self.max_layers = max_layers
        self.layers = Table(table.spark, f"{table.name}_layers")

    def create(self, schema: StructType) -> KeyedTable:
        """Create an empty table if it does not exist."""
        if self.table.exists():
            if not self.layers.exists():
                raise ValueError(
                    f"{self.table.name} is a plain table; build a keyed one from it under another name"
                )
            return self
        self.layers.create(
            StructType([*schema])
            .add(DELETED_COLUMN, "boolean")
            .add(LAYER_COLUMN, "string"),
            [LAYER_COLUMN],
        )
        columns, keys = (
            ", ".join(map(quoted, names)) for names in (schema.names, self.keys)
        )
        join_condition = " AND ".join(
            f"base.{key} <=> newer.{key}" for key in map(quoted, self.keys)
        )
        from_layers = f"FROM {table_name(self.layers.name)} WHERE {LAYER_COLUMN}"
        from_deltas = f"{from_layers} > '{_BASE_LAYER}'"
        row_number = (
            f"row_number() OVER (PARTITION BY {keys} ORDER BY {LAYER_COLUMN} DESC)"
        )
        self.table.spark.sql(
            f"""CREATE VIEW {table_name(self.table.name)} AS
            SELECT {columns} FROM (SELECT * {from_layers} = '{_BASE_LAYER}') base ANTI JOIN (SELECT * {from_deltas}) newer ON {join_condition}
            UNION ALL SELECT {columns} FROM (SELECT *, {row_number} AS _age {from_deltas}) WHERE _age = 1 AND NOT {DELETED_COLUMN}"""
        )
        return self

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.table.read()

    def state(self) -> str:
        """Return an identifier for the current table version, which changes whenever the data does."""
        layers = sorted(self.layers.partitions())
        return (
            self.layers.partition_folder(layers[-1]).path.split("/")[-2]
            if layers
            else "empty"
        )

    def write(self, changes_df: DataFrame, label: str | None = None) -> None:
        """Upsert rows, one per key, and delete the keys for which ``DELETED_COLUMN`` is true.

        Existing rows are not read. A write with a ``label`` is applied at most once.
        """
        self.commit(self.stage(changes_df, label))

    def stage(self, changes_df: DataFrame, label: str | None = None) -> Version:
        """Stage changes as a new layer without making them visible. This is the first phase of ``write``."""
        layer = self._next_layer()
        layer_df = (
            changes_df
            if DELETED_COLUMN in changes_df.columns
            else changes_df.withColumn(DELETED_COLUMN, lit(False))
        )
        if layer == _BASE_LAYER:
            layer_df = layer_df.filter(~col(DELETED_COLUMN))
        return self.layers.stage(layer_df.withColumn(LAYER_COLUMN, lit(layer)), label)

    def commit(self, version: Version) -> None:
        """Commit a staged layer. This is the second phase of ``write``, and is safe to retry if interrupted."""
        self.layers.switch(version)
        delta_layers = [
            layer for layer in self.layers.partitions() if layer != (_BASE_LAYER,)
        ]
        if len(delta_layers) > self.max_layers:
            self._fold(delta_layers, self._next_layer())

    def compact(self) -> None:
        """Overwrite the base with the latest row per key and drop all delta layers. Safe to retry if interrupted."""
        layers = self.layers.partitions()
        if any(layer != (_BASE_LAYER,) for layer in layers):
            self._fold(layers, _BASE_LAYER)

    def _fold(self, layers: list[PartitionValues], target_layer: str) -> None:
        """Merge ``layers`` into ``target_layer``. The old layers are redundant but harmless until dropped."""
        layers_df = self.layers.read_partitions(layers)
        latest_df = (
            layers_df.groupBy(*self.keys)
            .agg(max_by(struct("*"), LAYER_COLUMN).alias("_row"))
            .select("_row.*")
        )
        if target_layer == _BASE_LAYER:
            latest_df = latest_df.filter(~col(DELETED_COLUMN))
        self.layers.switch(
            self.layers.stage(latest_df.withColumn(LAYER_COLUMN, lit(target_layer))),
            replacing=layers,
        )

    def _next_layer(self) -> str:
        layer_number = max(
            (int(layer) + 1 for (layer,) in self.layers.partitions()), default=0
        )
        return str(layer_number).zfill(len(_BASE_LAYER))
