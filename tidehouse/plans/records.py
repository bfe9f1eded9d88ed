"""Plans for raw records: JSON person documents and lines from incoming text files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidehouse.loads.json_files import write_decoded, write_encoded
from tidehouse.operators.json_records import JsonField, decode_records, encode_record
from tidehouse.plans.workspace import Workspace
from tidehouse.streaming.lines import relay_lines
from tidehouse.warehouse.folders import materialize

# Map the external JSON keys of a person record to column names and types.
NAME = JsonField("name2", "name", "string")
AGE = JsonField("age2", "age", "int")


def person_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON body into a typed person record, defaulting a missing age to 0.

    Bodies that fail to decode are written to a separate partition, ``decoded=false``.
    """
    workspace = Workspace(spark, data_dir)
    fields = [NAME, replace(AGE, default=0)]
    return write_decoded(
        workspace.export("person_json"), "body", fields, workspace.folder / "people"
    ).drop("body")


def person_json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correctly typed person records with a non-null age as compact JSON, also writing them as JSON Lines."""
    workspace = Workspace(spark, data_dir)
    decoded_df = decode_records(
        workspace.export("person_json"), "body", [NAME, AGE], coerce=False
    )
    people_df = materialize(
        decoded_df.filter(col("age").isNotNull()).select("record_id", "name", "age")
    )
    write_encoded(people_df, [NAME, AGE], workspace.folder / "people")
    return people_df.select("record_id", encode_record([NAME, AGE]).alias("json_text"))


def line_stream_ingest(
    spark: SparkSession, data_dir: str, files_per_batch: int = 100
) -> DataFrame:
    """Stream all lines to the output folder in rate-limited micro-batches and return its contents."""
    workspace = Workspace(spark, data_dir)
    output_folder = workspace.folder / "output"
    relay_lines(
        workspace.stream("location_lines", files_per_batch).drop("dropped_at"),
        output_folder,
        workspace.run,
    )
    return output_folder.read()
