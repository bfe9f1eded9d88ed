"""Read and write relational database tables over JDBC.

The caller supplies the URL and credentials. Table names are passed to the database verbatim.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tidehouse.operators.audits import compute_range_bounds
from tidehouse.session import caching, is_local
from tidehouse.warehouse.folders import Folder

log = logging.getLogger(__name__)

STAGING_ATTEMPTS = 3
# Taking ids modulo a prime avoids partition skew when they increase in steps of 2, 10 or 1024.
_PRIME = 8191
# JDBC type codes for CHAR, VARCHAR, LONGVARCHAR and their national character variants.
_JDBC_TEXT_TYPES = (1, 12, -1, -15, -9, -16)
# Linguistic collations sort punctuation before digits or ignore it, and interleave upper and lower case.
_COLLATION_PROBES = ("-2", "1", "9", "?", "Z", "_", "a", "~")
# The SQLSTATE that Derby raises after successfully dropping a database.
_DATABASE_DROPPED_SQLSTATE = "08006"


@dataclass(frozen=True)
class Database:
    """A JDBC connection. ``options`` takes ``user``, ``password`` and Spark's other JDBC options.

    Spark does not re-evaluate pushed-down filters, but many databases do not sort text by code point
    as Spark does. Collations are therefore checked on each read. Non-binary columns are read with
    ``binary_collation``, such as MySQL's ``utf8mb4_bin``; if it is unset, predicate pushdown is disabled
    for that table.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4
    binary_collation: str | None = None

    def read(
        self, table: str, split_by: str | None = None, where: str | None = None
    ) -> DataFrame:
        """Read a table with its source schema, optionally filtered by a SQL condition.

        If ``split_by`` names an integer column, the read is modulo-partitioned across connections. This
        needs no bounds query and also balances incremental loads, whose ids fall in a narrow range.
        """
        if where:
            table = f"(SELECT * FROM {table} WHERE {where}) narrowed"
        if split_by is None or self.connections == 1:
            return self._read(table)
        column = self.quoted(split_by)
        bucket_expr = (
            f"COALESCE(MOD(ABS(MOD({column}, {_PRIME})), {self.connections}), 0)"
        )
        return self._read(
            table, [f"{bucket_expr} = {bucket}" for bucket in range(self.connections)]
        )

    def read_in_ranges(self, table: str, split_by: str, slices: int) -> DataFrame:
        """Read a full table, range-partitioned on an integer column into slices of roughly equal row count.

        With an index, each range avoids a full table scan. The bounds are quantiles from an initial
        pass over that column alone, since equal-width ranges are skewed when ids have gaps.
        """
        if slices < 1:
            raise ValueError("there must be at least one slice")
        quantiles = (
            compute_range_bounds(self.read(table, split_by), split_by, slices).collect()
            if slices > 1
            else []
        )
        bounds = sorted({row.bound_id for row in quantiles})
        if not bounds:
            return self._read(table)
        column = self.quoted(split_by)
        inner_predicates = [
            f"{column} > {low} AND {column} <= {high}" for low, high in pairwise(bounds)
        ]
        outer_predicates = [
            f"{column} <= {bounds[0]} OR {column} IS NULL",
            f"{column} > {bounds[-1]}",
        ]
        return self._read(table, inner_predicates + outer_predicates)

    def extract(
        self, table: str, output: Folder, split_by: str, slices: int
    ) -> DataFrame:
        """Copy a full table to a new Parquet folder with ``read_in_ranges``, and return the copy."""
        if output.exists():
            raise FileExistsError(f"{output.path} already holds an extract")
        output.publish(self.read_in_ranges(table, split_by, slices))
        return output.read()

    def append(
        self, df: DataFrame, table: str, column_types: Mapping[str, str] | None = None
    ) -> None:
        """Append rows to a table in one transaction, without checking for duplicate keys.

        A missing table is created, using any given ``column_types``, such as ``VARCHAR(8)``.
        """
        self._publish(df, table, column_types or {}, clear_first=False)

    def overwrite(
        self, df: DataFrame, table: str, column_types: Mapping[str, str] | None = None
    ) -> None:
        """Replace a table's rows in one transaction, keeping its definition, indexes and grants.

        A missing table is created, using any given ``column_types``, such as ``VARCHAR(8)``.
        """
        self._publish(df, table, column_types or {}, clear_first=True)

    def quoted(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    def _publish(
        self,
        df: DataFrame,
        table: str,
        column_types: Mapping[str, str],
        clear_first: bool,
    ) -> None:
        """Write to a staging table, validate its row count, then copy it to the target in one transaction.

        Spark commits each task separately. Writing directly to the target would leave a partial
        write after a failure, and duplicate rows after a lost executor.
        """
        column_ddl = ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in column_types.items()
        )
        create_options = {"createTableColumnTypes": column_ddl} if column_ddl else {}
        df.limit(0).write.jdbc(
            self.url, table, "ignore", {**self.options, **create_options}
        )

        staging = f"tidehouse_{uuid.uuid4().hex[:20]}"
        df.limit(0).write.jdbc(self.url, staging, "error", dict(self.options))
        try:
            with caching() as cache:
                self._fill(staging, cache(df))
            names = ", ".join(map(self.quoted, df.columns))
            values = ", ".join(
                self._converted(name, column_types.get(name)) for name in df.columns
            )
            delete_statements = [f"DELETE FROM {table}"] if clear_first else []
            self._transact(
                *delete_statements,
                f"INSERT INTO {table} ({names}) SELECT {values} FROM {staging}",
            )
        finally:
            self._transact(f"DROP TABLE {staging}")

    def _fill(self, staging: str, df: DataFrame) -> None:
        expected_count = df.count()
        options = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.options,
        }
        for _ in range(STAGING_ATTEMPTS):
            df.write.jdbc(self.url, staging, "append", options)
            actual_count = self._read(
                f"(SELECT COUNT(*) AS n FROM {staging}) counted"
            ).first()[0]
            if actual_count == expected_count:
                return
            log.warning(
                "a repeated task left %d rows instead of %d; writing them again",
                actual_count,
                expected_count,
            )
            self._transact(f"DELETE FROM {staging}")
        raise RuntimeError(
            f"could not write exactly {expected_count} rows in {STAGING_ATTEMPTS} attempts"
        )

    def _transact(self, *statements: str) -> None:
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    with closing(connection.createStatement()) as stmt:
                        stmt.execute(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connection(self) -> closing[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def _read(self, table: str, predicates: Sequence[str] | None = None) -> DataFrame:
        def load(source: str, **options: str) -> DataFrame:
            properties = {"fetchsize": "10000", **self.options, **options}
            return self.spark.read.jdbc(
                self.url, source, predicates=predicates, properties=properties
            )

        df = load(table)
        nonbinary = self._ordered_otherwise(table)
        if not nonbinary:
            return df
        if not self.binary_collation:
            log.warning(
                "%s does not order %s by code point and is read whole; set binary_collation",
                table,
                nonbinary,
            )
            return load(table, pushDownPredicate="false")
        names = map(self.quoted, df.columns)
        columns = (
            (
                f"{name} COLLATE {self.binary_collation} AS {name}"
                if name in nonbinary
                else name
            )
            for name in names
        )
        collated_query = f"(SELECT {', '.join(columns)} FROM {table}) collated"
        if self._ordered_otherwise(collated_query):
            raise ValueError(
                f"the collation {self.binary_collation} does not order by code point"
            )
        return load(collated_query)

    def _ordered_otherwise(self, table: str) -> list[str]:
        """Return the quoted names of text columns with a non-binary collation, without reading any rows."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as stmt:
            meta = stmt.executeQuery(f"SELECT * FROM {table} WHERE 1 = 0").getMetaData()
            ordinals = [
                n
                for n in range(1, meta.getColumnCount() + 1)
                if meta.getColumnType(n) in _JDBC_TEXT_TYPES
            ]
            # Derby's LONG VARCHAR does not support comparisons.
            ordinals = [
                n for n in ordinals if meta.getColumnTypeName(n) != "LONG VARCHAR"
            ]
            text_columns = [self.quoted(meta.getColumnLabel(n)) for n in ordinals]

            def has_binary_collation(name: str) -> bool:
                # A literal coalesced with the column inherits the column's collation.
                in_order = " AND ".join(
                    f"COALESCE(MAX({name}), '{a}') < '{b}'"
                    for a, b in pairwise(_COLLATION_PROBES)
                )
                result = stmt.executeQuery(
                    f"SELECT CASE WHEN {in_order} THEN 1 ELSE 0 END FROM {table} WHERE 1 = 0"
                )
                return result.next() and result.getInt(1) == 1

            return [
                column for column in text_columns if not has_binary_collation(column)
            ]

    def _converted(self, column: str, sql_type: str | None) -> str:
        """Quote a column, casting it on Derby, which cannot implicitly convert Spark's staged CLOBs to VARCHAR."""
        needs_cast = sql_type and self.url.startswith("jdbc:derby:")
        return (
            f"CAST({self.quoted(column)} AS {sql_type})"
            if needs_cast
            else self.quoted(column)
        )


@dataclass(frozen=True)
class DatabaseTable:
    """A source table with an optional integer partition column for parallel reads."""

    database: Database
    name: str
    split_by: str | None = None

    def read(self, where: str | None = None) -> DataFrame:
        """Read the table with modulo partitioning, which balances incremental loads across connections."""
        return self.database.read(self.name, self.split_by, where)

    def read_in_ranges(self) -> DataFrame:
        """Read the table with range partitioning, so that a bulk read scans it only once."""
        if self.split_by is None:
            return self.read()
        return self.database.read_in_ranges(
            self.name, self.split_by, self.database.connections
        )


@contextmanager
def embedded_database(spark: SparkSession, attributes: str = "") -> Iterator[Database]:
    """Yield an empty in-memory Derby database for testing jobs in local mode.

    It opens no port, so executors in other processes cannot connect to it. It is dropped on exit.
    ``attributes`` are appended to the JDBC URL that creates it.
    """
    if not is_local(spark):
        raise RuntimeError(
            "executors cannot reach an embedded database; pass a Database that they can connect to"
        )
    url = f"jdbc:derby:memory:tidehouse_{uuid.uuid4().hex}"
    connect = spark._jvm.java.sql.DriverManager.getConnection
    connect(f"{url};create=true;{attributes}").close()
    try:
        yield Database(spark, url)
    finally:
        try:
            connect(f"{url};drop=true")
        except Py4JJavaError as exc:
            if exc.java_exception.getSQLState() != _DATABASE_DROPPED_SQLSTATE:
                raise
