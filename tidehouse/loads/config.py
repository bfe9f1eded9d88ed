"""TOML configuration for sources and their target tables. See ``examples/feeds.toml`` for an example."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from tidehouse.loads.incremental import Feed
from tidehouse.sources.jdbc import Database, DatabaseTable
from tidehouse.warehouse.storage import get_storage_by_name
from tidehouse.warehouse.table import Table


@dataclass(frozen=True)
class DatabaseConfig:
    """The ``[database]`` section. The password is read from the environment variable named by ``password_env``."""

    url: str
    user: str | None = None
    password_env: str | None = None
    connections: int = 4
    binary_collation: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def connect(self, spark: SparkSession) -> Database:
        """Create a ``Database`` with the configured credentials."""
        options = {name: str(value) for name, value in self.options.items()}
        if self.user:
            options["user"] = self.user
        if self.password_env:
            options["password"] = os.environ[self.password_env]
        return Database(
            spark, self.url, options, self.connections, self.binary_collation
        )


@dataclass(frozen=True)
class FeedConfig:
    """A ``[[feeds]]`` section. ``source`` is a database table, unless ``path`` points to Parquet files."""

    source: str
    target: str
    day_columns: Sequence[str] = ("modified_time",)
    split_by: str | None = None
    path: str | None = None
    format: str = "parquet"
    separator: str = "\t"


@dataclass(frozen=True)
class LoadConfig:
    """The feed and database settings from a configuration file."""

    entries: Sequence[FeedConfig]
    database: DatabaseConfig | None = None

    @classmethod
    def read(cls, path: str | Path, only: Collection[str] = ()) -> LoadConfig:
        """Parse a configuration file, optionally filtering its feeds to the sources listed in ``only``."""
        raw_config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        entries = [FeedConfig(**section) for section in raw_config.get("feeds", [])]
        if unknown_sources := set(only) - {entry.source for entry in entries}:
            raise ValueError(f"{path} has no feed for {sorted(unknown_sources)}")
        database = (
            DatabaseConfig(**raw_config["database"])
            if "database" in raw_config
            else None
        )
        return cls(
            [entry for entry in entries if not only or entry.source in only], database
        )

    def connect(self, spark: SparkSession) -> Database:
        """Return the configured database."""
        if self.database is None:
            raise ValueError("the configuration has no [database] section")
        return self.database.connect(spark)

    def feeds(self, spark: SparkSession) -> list[Feed]:
        """Build a ``Feed`` for each configured entry."""
        return [self._feed(spark, entry) for entry in self.entries]

    def _feed(self, spark: SparkSession, entry: FeedConfig) -> Feed:
        source_table = (
            None
            if entry.path
            else DatabaseTable(self.connect(spark), entry.source, entry.split_by)
        )
        source_df = (
            source_table.read() if source_table else spark.read.parquet(entry.path)
        )
        storage = get_storage_by_name(entry.format, entry.separator)
        return Feed(
            entry.source,
            source_df,
            Table(spark, entry.target),
            entry.day_columns,
            source_table,
            storage,
        )
