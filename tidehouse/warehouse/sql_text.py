"""Quoting of identifiers and literals for SQL statements that Spark cannot parameterize."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Backtick-quote a column name or one part of a table name."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str) -> str:
    """Return ``value`` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_name(name: str) -> str:
    """Return an ``IDENTIFIER`` clause for a table name, which may be qualified with its database."""
    return f"IDENTIFIER({literal(name)})"


def column_list(schema: StructType) -> str:
    """Return the DDL column definitions for a schema."""
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )


def partition_clause(partition_spec: Mapping[str, str]) -> str:
    """Return the ``PARTITION`` clause for a partition spec."""
    assignments = ", ".join(
        f"{quoted(name)} = {literal(value)}" for name, value in partition_spec.items()
    )
    return f"PARTITION ({assignments})"
