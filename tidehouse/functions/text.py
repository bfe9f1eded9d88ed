"""Strict parsing of raw text. Invalid values become null instead of failing the job."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, replace, split, when
from pyspark.sql.types import DataType, IntegralType, StructType

NULL_MARKER = "\\N"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def parse_integer(text: Column, data_type: DataType | str = "int") -> Column:
    """Parse an optional sign and ASCII digits, without trimming. Return null if malformed or out of range."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))


def remove_line_breaks(text: Column) -> Column:
    """Remove all CR and LF characters."""
    return replace(replace(text, lit("\r")), lit("\n"))


def parse_delimited_fields(
    line: Column, schema: StructType, separator: str = "\t"
) -> list[Column]:
    """Split a line into one column per field of ``schema``, with no trimming or quote handling.

    Missing fields and ``\\N`` become null, extra fields are ignored and empty strings are preserved.
    Integer fields must be an optional sign and 1 to 18 ASCII digits; anything else becomes null.
    """
    parts = split(remove_line_breaks(line), re.escape(separator), len(schema) + 1)
    return [
        _cast_field(get(parts, position), field.dataType).alias(field.name)
        for position, field in enumerate(schema)
    ]


def _cast_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return when(text.rlike(r"\A[+-]?[0-9]{1,18}\z"), text.try_cast(data_type))
    return when(text != NULL_MARKER, text.try_cast(data_type))
