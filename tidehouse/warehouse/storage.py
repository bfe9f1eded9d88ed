"""Table storage formats, with the DDL, writer and reader for each."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, lit, raise_error, when
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    StructType,
)

from tidehouse.functions.logic import any_of
from tidehouse.functions.text import BYTE_ORDER_MARK, NULL_MARKER
from tidehouse.warehouse.folders import Folder
from tidehouse.warehouse.sql_text import column_list, literal, quoted, table_name

COLUMNAR_FORMATS = ("parquet", "orc")
FORMAT_NAMES = (*COLUMNAR_FORMATS, "hive-parquet", "hive-orc", "text")
# The default field separator for Hive text tables.
HIVE_SEPARATOR = "\x01"
# The table property that links a delimited text view to its backing table of raw lines.
LINES_TABLE = "tidehouse.lines"


@dataclass(frozen=True)
class Columnar:
    """Parquet or ORC storage, as a Spark data source table or, if ``hive`` is set, a Hive SerDe table."""

    file_format: str = "parquet"
    hive: bool = False

    def declare(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        partition_by: Sequence[str],
    ) -> None:
        """Create an empty table if it does not exist."""
        _create_table(
            spark,
            name,
            schema,
            partition_by,
            f"{'STORED AS' if self.hive else 'USING'} {self.file_format}",
        )

    def unfit(self, schema: StructType, partition_by: Sequence[str]) -> Column:
        """Return a predicate for rows the format cannot store, which is always false for columnar formats."""
        return lit(False)

    def publish(
        self, df: DataFrame, partition_by: Sequence[str], folder: Folder
    ) -> None:
        """Write ``df`` to a folder atomically and at most once."""
        folder.publish(df, partition_by, self.file_format)

    def read(
        self,
        spark: SparkSession,
        paths: list[str],
        schema: StructType,
        partition_by: Sequence[str],
    ) -> DataFrame:
        """Read a published folder or a subset of its files."""
        return spark.read.load(paths, self.file_format, schema)


@dataclass(frozen=True)
class DelimitedText:
    """Hive's default format, ``ROW FORMAT DELIMITED``: one line of UTF-8 per row, with no quoting.

    Hive writes values containing the separator or a line break unescaped, which corrupts the rows
    on read. This class fails the write instead.
    """

    separator: str = "\t"
    null_marker: str = NULL_MARKER

    def __post_init__(self) -> None:
        if (
            len(self.separator.encode()) != 1
            or self.separator in f"\r\n{self.null_marker}"
        ):
            raise ValueError(
                f"{self.separator!r} cannot separate the fields of a text table"
            )

    def declare(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        partition_by: Sequence[str],
    ) -> None:
        """Create an empty table if it does not exist.

        Without Hive, Spark has no delimited format that distinguishes null from an empty string. In that case the
        files belong to a backing table of raw lines, ``<name>_lines``, and ``name`` is a view that parses them.
        """
        fields = self._fields(schema, partition_by)
        separator = literal(self.separator)
        null_marker = literal(self.null_marker)
        if spark.conf.get("spark.sql.catalogImplementation") == "hive":
            row_format = f"ROW FORMAT DELIMITED FIELDS TERMINATED BY {separator} NULL DEFINED AS {null_marker}"
            _create_table(
                spark, name, schema, partition_by, f"{row_format} STORED AS TEXTFILE"
            )
        elif not spark.catalog.tableExists(name):
            lines_table = f"{name}_lines"
            options = (
                f"'field.delim' {separator}, 'serialization.null.format' {null_marker}"
            )
            _create_table(
                spark,
                lines_table,
                _build_line_schema(schema, partition_by),
                partition_by,
                f"USING text OPTIONS ({options})",
            )
            spark.sql(
                f"CREATE VIEW {table_name(name)} TBLPROPERTIES ('{LINES_TABLE}' = {literal(lines_table)}) "
                f"AS SELECT {', '.join(self._split(fields, partition_by))} FROM {table_name(lines_table)}"
            )

    def unfit(self, schema: StructType, partition_by: Sequence[str]) -> Column:
        """Return a predicate for rows with a value that collides with a delimiter, the null marker or a leading BOM."""
        string_cols = self._texts(schema, partition_by)
        has_delimiter = any_of(
            col.contains(delimiter)
            for col in string_cols
            for delimiter in (self.separator, "\n", "\r")
        )
        has_marker = any_of(
            col == self.null_marker for col in string_cols
        ) | string_cols[0].startswith(BYTE_ORDER_MARK)
        return coalesce(has_delimiter | has_marker, lit(False))

    def publish(
        self, df: DataFrame, partition_by: Sequence[str], folder: Folder
    ) -> None:
        """Write ``df`` to a folder atomically and at most once. Its columns must be in table order."""
        fields = (
            coalesce(col, lit(self.null_marker))
            for col in self._texts(df.schema, partition_by)
        )
        error = raise_error("a value cannot be told from the markup of a text table")
        line = when(self.unfit(df.schema, partition_by), error).otherwise(
            concat_ws(self.separator, *fields)
        )
        folder.publish(
            df.select(line.alias("line"), *partition_by), partition_by, "text"
        )

    def read(
        self,
        spark: SparkSession,
        paths: list[str],
        schema: StructType,
        partition_by: Sequence[str],
    ) -> DataFrame:
        """Read a published folder or a subset of its files."""
        lines_df = spark.read.load(
            paths, "text", _build_line_schema(schema, partition_by)
        )
        return lines_df.selectExpr(
            *self._split(self._fields(schema, partition_by), partition_by)
        )

    def _split(
        self, fields: Sequence[StructField], partition_by: Sequence[str]
    ) -> list[str]:
        split_expr = f"split(line, {literal(re.escape(self.separator))})"
        null_marker = literal(self.null_marker)
        string_exprs = (
            f"nullif(get({split_expr}, {position}), {null_marker})"
            for position in range(len(fields))
        )
        cast_exprs = (
            f"try_cast({expr} AS {f.dataType.simpleString()}) {quoted(f.name)}"
            for expr, f in zip(string_exprs, fields)
        )
        return [*cast_exprs, *map(quoted, partition_by)]

    def _texts(self, schema: StructType, partition_by: Sequence[str]) -> list[Column]:
        return [
            F.col(quoted(field.name)).cast("string")
            for field in self._fields(schema, partition_by)
        ]

    @staticmethod
    def _fields(schema: StructType, partition_by: Sequence[str]) -> list[StructField]:
        for field in schema:
            if not isinstance(field.dataType, AtomicType) or isinstance(
                field.dataType, BinaryType
            ):
                raise ValueError(
                    f"{field.name} is of a type that needs a table stored as one of {COLUMNAR_FORMATS}"
                )
        return [field for field in schema if field.name not in partition_by]


Storage = Columnar | DelimitedText
PARQUET = Columnar()


def get_storage_by_name(name: str, separator: str = "\t") -> Storage:
    """Return the storage format for ``name``, which must be one of ``FORMAT_NAMES``."""
    if name not in FORMAT_NAMES:
        raise ValueError(f"the format must be one of {FORMAT_NAMES}, not {name}")
    return (
        DelimitedText(separator)
        if name == "text"
        else Columnar(name.removeprefix("hive-"), name.startswith("hive"))
    )


def is_delimited_text(metadata: Mapping) -> bool:
    """Return whether ``DESCRIBE TABLE ... AS JSON`` metadata describes a ``DelimitedText`` table."""
    io_classes = f"{metadata.get('serde_library')} {metadata.get('input_format')}"
    is_hive_text = (
        metadata.get("provider") == "hive"
        and "LazySimpleSerDe" in io_classes
        and "TextInputFormat" in io_classes
    )
    is_plain = "bucket_columns" not in metadata and "escape.delim" not in metadata.get(
        "storage_properties", {}
    )
    return is_plain and (is_hive_text or metadata.get("provider") == "text")


def infer_storage(metadata: Mapping) -> Storage:
    """Infer a table's storage format from its ``DESCRIBE TABLE ... AS JSON`` metadata."""
    provider = metadata.get("provider")
    properties = metadata.get("storage_properties", {})
    if is_delimited_text(metadata):
        separator = properties.get("field.delim", HIVE_SEPARATOR)
        return DelimitedText(
            separator, properties.get("serialization.null.format", NULL_MARKER)
        )
    for file_format in COLUMNAR_FORMATS:
        if (
            file_format in f"{provider} {metadata.get('serde_library')}".lower()
            and "bucket_columns" not in metadata
        ):
            return Columnar(file_format, hive=provider == "hive")
    raise ValueError(
        f"{metadata['table_name']} must be stored as Parquet, ORC or plain Hive text, without buckets"
    )


def _create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_by: Sequence[str],
    storage_clause: str,
) -> None:
    partitioning = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name(name)} ({column_list(schema)}) {storage_clause} {partitioning}"
    )


def _build_line_schema(schema: StructType, partition_by: Sequence[str]) -> StructType:
    return StructType(
        [StructField("line", StringType()), *(schema[name] for name in partition_by)]
    )
