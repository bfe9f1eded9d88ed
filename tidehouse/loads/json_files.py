"""Load JSON records as typed rows and export typed rows as JSON Lines files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tidehouse.operators.json_records import JsonField, decode_records, encode_record
from tidehouse.warehouse.folders import Folder


def write_decoded(
    df: DataFrame, json_column: str, fields: Sequence[JsonField], output: Folder
) -> DataFrame:
    """Decode the JSON in ``json_column``, write the result to a new folder and read it back.

    Records that fail to decode go to the ``decoded=false`` partition. Only those records retain their raw JSON.
    """
    decoded_df = decode_records(df, json_column, fields)
    output.create(
        decoded_df.withColumn(json_column, when(~col("decoded"), col(json_column))),
        ["decoded"],
    )
    return output.read(decoded_df.schema)


def write_encoded(df: DataFrame, fields: Sequence[JsonField], output: Folder) -> None:
    """Write rows to a new folder of text files, with one JSON record per line."""
    output.create(df.select(encode_record(fields)), file_format="text")
