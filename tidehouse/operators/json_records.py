"""Decode and encode typed records as JSON, mapping between JSON field names and column names."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when

from tidehouse.functions.json_values import JsonText
from tidehouse.functions.logic import all_of

# Regex for the literals of each non-string type.
_TYPE_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
    "boolean": r"true|false",
}
FIELD_TYPES = ("string", *_TYPE_PATTERNS)


@dataclass(frozen=True)
class JsonField:
    """Maps a top-level JSON field to a column. ``default`` is used when the field is null or missing."""

    json_name: str
    column: str
    data_type: str
    default: object = None

    def __post_init__(self) -> None:
        if self.data_type not in FIELD_TYPES:
            raise ValueError(f"{self.column}: the type must be one of {FIELD_TYPES}")


def decode_records(
    df: DataFrame, json_column: str, fields: Sequence[JsonField], coerce: bool = True
) -> DataFrame:
    """Parse the JSON object in ``json_column``, adding one column per field and a ``decoded`` flag.

    If the input is not a strictly valid JSON object or any field has a type mismatch, ``decoded``
    is false and every field is null. With ``coerce``, quoting is ignored: string columns accept
    number and boolean literals, and numeric and boolean columns accept quoted values.
    """
    payload = JsonText(
        json_column, list(dict.fromkeys(field.json_name for field in fields))
    )
    parsed_df = payload.parse(df).withColumns(
        {field.column: _parse_field(payload, field, coerce) for field in fields}
    )
    types_match = all_of(
        col(field.column).isNotNull() | payload.token(field.json_name).isin("", "null")
        for field in fields
    )
    validated_df = parsed_df.withColumn(
        "decoded", (payload.root_kind() == "object") & types_match
    )
    field_values = [
        when(
            col("decoded"),
            coalesce(field.column, lit(field.default).cast(field.data_type)),
        )
        for field in fields
    ]
    aliased_columns = (
        column.alias(field.column) for field, column in zip(fields, field_values)
    )
    return validated_df.select(*df.columns, *aliased_columns, "decoded")


def encode_record(fields: Sequence[JsonField]) -> Column:
    """Serialize a row as compact single-line JSON, preserving the order of ``fields`` and omitting nulls."""
    record = struct(*(col(field.column).alias(field.json_name) for field in fields))
    return to_json(record, {"ignoreNullFields": "true"})


def _parse_field(payload: JsonText, field: JsonField, coerce: bool) -> Column:
    """Parse a JSON field as its declared type, returning null on a type mismatch."""
    token = payload.token(field.json_name)
    string_value = payload.string(field.json_name)
    unquoted_literal = when(
        ~token.startswith('"') & ~token.isin("", "null", "{", "["), token
    )
    if field.data_type == "string":
        return coalesce(string_value, unquoted_literal) if coerce else string_value
    raw_value = coalesce(unquoted_literal, string_value) if coerce else unquoted_literal
    return when(
        raw_value.rlike(rf"\A({_TYPE_PATTERNS[field.data_type]})\z"),
        raw_value.try_cast(field.data_type),
    )
